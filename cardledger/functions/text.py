"""Column expressions for statement text: stripping, issuer, year, amounts, dates, rules."""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions import rules

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space mark, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
_WS_RANGES = [(0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
              (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
WHITESPACE = "".join(chr(c) for lo, hi in _WS_RANGES for c in range(lo, hi + 1))
# Runs of Unicode white space, the token separator.
TOKEN_SEPARATOR = r"(?U)\s+"
# No letter, digit or underscore of any script on either side.
_WORD_BEFORE = r"(?<![\p{L}\p{N}_])"
_WORD_AFTER = r"(?![\p{L}\p{N}_])"
_YEAR = _WORD_BEFORE + r"(20[0-9]{2})" + _WORD_AFTER
# Four tokens joined by single ASCII spaces and followed by one, then the rest.
_HEAD_AND_REST = r"(?sU)^\S+ \S+ \S+ \S+ (.*)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def rstrip_ws(c: Column | str) -> Column:
    """Remove trailing Unicode white space."""
    return F.call_function("rtrim", F.lit(WHITESPACE), _col(c))


def tokens(line: Column | str) -> Column:
    """Split a stripped line on runs of Unicode white space."""
    return F.split(_col(line), TOKEN_SEPARATOR)


def _quote(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in s)


def statement_year(text: Column | str, default_year: int) -> Column:
    """First standalone 2000-2099 number in the text, else ``default_year``."""
    found = F.nullif(F.regexp_extract(_col(text), _YEAR, 1), F.lit(""))
    return F.coalesce(found.cast("int"), F.lit(default_year))


def year_found(text: Column | str) -> Column:
    return F.coalesce(_col(text), F.lit("")).rlike(_YEAR)


def detect_issuer(text: Column | str) -> Column:
    """Issuer label from the upper-cased text; first rule that applies wins."""
    upper = F.upper(F.coalesce(_col(text), F.lit("")))
    expr = None
    for issuer, substrings, words in rules.ISSUER_RULES:
        conds = [upper.contains(s) for s in substrings]
        conds += [upper.rlike(_WORD_BEFORE + _quote(w) + _WORD_AFTER) for w in words]
        cond = conds[0]
        for c in conds[1:]:
            cond = cond | c
        expr = F.when(cond, F.lit(issuer)) if expr is None else expr.when(cond, F.lit(issuer))
    return expr.otherwise(F.lit(rules.UNKNOWN_ISSUER))


def contains_month(line: Column | str) -> Column:
    c = _col(line)
    cond = c.contains(rules.MONTH_ABBREVIATIONS[0])
    for m in rules.MONTH_ABBREVIATIONS[1:]:
        cond = cond | c.contains(m)
    return cond


def amount_token(line: Column | str) -> Column:
    """Leftmost trailing amount substring of a line, null when there is none."""
    return F.nullif(F.regexp_extract(_col(line), rules.AMOUNT_AT_END, 1), F.lit(""))


def token_amount(token: Column | str) -> Column:
    """Amount token without '$' and commas as DECIMAL(18,2); null on overflow."""
    return F.translate(_col(token), "$,", "").try_cast("decimal(18,2)")


def head_rest(line: Column | str) -> Column:
    """Text after a clean four-token head and its space; null if the head is not clean."""
    c = _col(line)
    return F.when(c.rlike(_HEAD_AND_REST), F.regexp_extract(c, _HEAD_AND_REST, 1))


def _month_map() -> Column:
    pairs = [(name, i + 1) for i, name in enumerate(rules.MONTH_NAMES)]
    pairs += [(name[:3], i + 1) for i, name in enumerate(rules.MONTH_NAMES)]
    pairs += list(rules.MONTH_EXTRA_SPELLINGS.items())
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in dict(pairs).items()))


def entry_date(month_token: Column, day_token: Column, year: Column) -> Column:
    """Date from a month word, a day number and the statement year; null if invalid."""
    month = F.try_element_at(_month_map(), F.lower(month_token))
    day = F.when(day_token.rlike(r"^[0-9]+$"), day_token.try_cast("int"))
    first = F.make_date(year, month, F.lit(1))
    return F.when(day.between(1, F.dayofmonth(F.last_day(first))), F.date_add(first, day - 1))


def payment_flag(description: Column | str) -> Column:
    """True when the upper-cased description contains a payment wording."""
    d = F.upper(F.coalesce(_col(description), F.lit("")))
    return reduce(or_, [d.contains(word) for word in rules.PAYMENT_WORDS])


def categorize(description: Column | str, category: Column | str,
               keywords: list[tuple[str, str]] = rules.CATEGORY_RULES) -> Column:
    """Category of the first keyword rule the upper-cased description matches, else the given one."""
    up = F.upper(_col(description))
    return F.coalesce(*[F.when(up.contains(word), F.lit(cat)) for word, cat in keywords], _col(category))


def printed_category(toks: Column | str) -> Column:
    """Second-last token when it is ASCII letters and hyphens only, else null."""
    t = F.try_element_at(_col(toks), F.lit(-2))
    return F.when(t.rlike(rules.PRINTED_CATEGORY), t)


def cut_printed(description: Column | str, printed: Column | str) -> Column:
    """Remove a printed category from the end of the description."""
    d, p = _col(description), _col(printed)
    return F.when(
        p.isNotNull() & d.endswith(p),
        rstrip_ws(F.left(d, F.length(d) - F.length(p))),
    ).otherwise(d)
