"""Canonical field strings and the row fingerprint that decides whether a row is stored.

The fingerprint is the lower-case hex SHA-256 of
``bank|trans_date|post_date|description|category|amount`` where text is
stripped and upper-cased, dates are ``yyyy-MM-dd``, the amount has exactly two
decimals and every null is the empty string. Payments use an empty category
slot. All of it is a native expression, so hashing stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.text import strip_ws


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_text(c: Column | str) -> Column:
    return F.coalesce(F.upper(strip_ws(_col(c))), F.lit(""))


def norm_date(c: Column | str) -> Column:
    return F.coalesce(F.date_format(_col(c), "yyyy-MM-dd"), F.lit(""))


def norm_amount(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("decimal(18,2)").cast("string"), F.lit(""))


def normalized_fields(bank, trans_date, post_date, description, category, amount) -> list[Column]:
    """The six canonical strings, in fingerprint order; ``category=None`` is an empty slot."""
    cat = F.lit("") if category is None else norm_text(category)
    return [
        norm_text(bank),
        norm_date(trans_date),
        norm_date(post_date),
        norm_text(description),
        cat,
        norm_amount(amount),
    ]


def row_fingerprint(bank="bank", trans_date="trans_date", post_date="post_date",
                    description="description", category="category", amount="amount") -> Column:
    """Row identity hash; pass ``category=None`` for payments."""
    fields = normalized_fields(bank, trans_date, post_date, description, category, amount)
    # Never null, so joins on it need no check for nulls, for which Spark would hash rows that other joins leave out.
    return F.coalesce(F.sha2(F.concat_ws("|", *fields), 256), F.lit(""))
