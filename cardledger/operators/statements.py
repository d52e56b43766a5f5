"""Statement text to ledger entries.

The parse runs as one plan over all statements at once:

1. pages are gathered per upload (one shuffle on ``doc_id``) into a text;
2. the statement year and issuer are read from the whole text;
3. the text is exploded into numbered lines, which are checked with native
   expressions (month word, trailing amount, token count, clean head);
4. a window over each statement's lines, ordered by line number, carries the
   section opened by the latest marker line. It reuses the ``doc_id``
   partitioning of step 1, so it adds no shuffle;
5. entries are routed to payments or charges and their fields extracted.

A statement is one uploaded file, so gathering its pages in one task is
bounded by the size of a file, never by an account or a key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import rules
from cardledger.functions import text as T

ENTRY_COLUMNS = ["bank", "trans_date", "post_date", "description", "category", "amount"]
# A statement may print dates up to this long after its upload, such as those of instalments.
DAYS_AFTER_UPLOAD = 31


def statement_texts(uploads: DataFrame, pages: DataFrame) -> DataFrame:
    """One text row per upload: its pages in page order joined by newlines.

    A page without text counts as empty; an upload without pages has the empty
    text. Pages of unknown uploads are ignored. Output keeps ``uploaded_at``
    so that later steps can order rows by arrival.
    """
    gathered = pages.groupBy("doc_id").agg(
        F.array_sort(
            F.collect_list(F.struct(F.col("page_no"), F.coalesce(F.col("page_text"), F.lit("")).alias("t")))
        ).alias("_pages")
    )
    joined = uploads.select("doc_id", "account_id", "uploaded_at").join(gathered, "doc_id", "left")
    return joined.select(
        "doc_id",
        "account_id",
        "uploaded_at",
        F.coalesce(F.concat_ws("\n", F.transform("_pages", lambda p: p["t"])), F.lit("")).alias("text"),
    )


def current_year() -> int:
    return _dt.date.today().year


def with_statement_facts(texts: DataFrame, default_year: int | None = None) -> DataFrame:
    """Add ``year``, ``year_found`` and ``issuer`` read from each whole text."""
    year = current_year() if default_year is None else int(default_year)
    return texts.withColumns(
        {
            "year": T.statement_year("text", year),
            "year_found": T.year_found("text"),
            "issuer": T.detect_issuer("text"),
        }
    )


def statement_lines(texts: DataFrame) -> DataFrame:
    """Non-blank stripped lines with their 1-based position among all parts.

    Keeps every column of ``texts`` except the text itself.
    """
    keep = [c for c in texts.columns if c != "text"]
    stripped = F.transform(F.split(F.col("text"), "\n", -1), T.strip_ws)
    parts = texts.select(*keep, F.posexplode(stripped).alias("_pos", "line"))
    return parts.filter(F.col("line") != "").select(
        *keep, (F.col("_pos") + 1).cast("int").alias("line_no"), "line"
    )


def _marker_section():
    line = F.col("line")
    closing = line.contains(rules.SECTION_CLOSING_MARKERS[0])
    for m in rules.SECTION_CLOSING_MARKERS[1:]:
        closing = closing | line.contains(m)
    return (
        F.when(line.contains(rules.SECTION_PAYMENTS_MARKER), F.lit("payments"))
        .when(line.contains(rules.SECTION_CHARGES_MARKER), F.lit("charges"))
        .when(closing, F.lit("none"))
    )


def with_line_checks(lines: DataFrame) -> DataFrame:
    """Add the per-line facts the parser decides on, all as native expressions."""
    facts = {
        "_opens": _marker_section(),
        "has_month": T.contains_month("line"),
        "token": T.amount_token("line"),
        "_toks": T.tokens("line"),
        "_rest": T.head_rest("line"),
    }
    # As one generated row, since Spark would match all patterns again in each filter on plain columns.
    out = lines.select("*", F.inline(F.array(F.struct(*[fact.alias(name) for name, fact in facts.items()]))))
    out = out.withColumns(
        {
            "is_marker": F.col("_opens").isNotNull(),
            "amount": T.token_amount("token"),
            "n_tokens": F.size("_toks"),
        }
    )
    return out.withColumn(
        "is_candidate",
        ~F.col("is_marker")
        & F.col("has_month")
        & F.col("amount").isNotNull()
        & (F.col("n_tokens") >= 6)
        & F.col("_rest").isNotNull(),
    )


def with_sections(checked: DataFrame) -> DataFrame:
    """Section in force on each line: the latest earlier marker of the same statement.

    Marker lines carry the section they open. Lines before any marker are in
    section 'none'. The frame may be pre-filtered to markers and the lines of
    interest: only marker rows decide sections.
    """
    w = Window.partitionBy("doc_id").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.col("_opens"), ignorenulls=True).over(w)
    return checked.withColumn(
        "section", F.when(F.col("is_marker"), F.col("_opens")).otherwise(F.coalesce(earlier, F.lit("none")))
    )


def with_entry_fields(checked: DataFrame) -> DataFrame:
    """Dates, raw description and payment wording of each line.

    These do not depend on the section, so they are computed before the
    section window and travel through its shuffle as plain columns.
    """
    toks = F.col("_toks")
    rest = F.col("_rest")
    raw_desc = F.when(
        F.length(rest) >= F.length("token"),
        T.strip_ws(F.left(rest, F.length(rest) - F.length("token"))),
    ).otherwise(F.lit(""))
    out = checked.withColumns(
        {
            "trans_date": T.entry_date(F.try_element_at(toks, F.lit(1)), F.try_element_at(toks, F.lit(2)), F.col("year")),
            "post_date": T.entry_date(F.try_element_at(toks, F.lit(3)), F.try_element_at(toks, F.lit(4)), F.col("year")),
            "raw_description": raw_desc,
            "_printed": T.printed_category(toks),
        }
    )
    return out.withColumn("_pays", T.payment_flag("raw_description")).drop("_toks", "_rest")


def with_route(sectioned: DataFrame) -> DataFrame:
    """Route each line by section and wording, then cut and rule the charge category."""
    out = sectioned.withColumn(
        "kind",
        F.when((F.col("section") == "payments") | F.col("_pays"), F.lit("payment")).when(
            F.col("section") == "charges", F.lit("charge")
        ),
    )
    is_charge = F.col("kind") == "charge"
    out = out.withColumn("printed", F.when(is_charge, F.col("_printed")))
    out = out.withColumn(
        "description",
        F.when(is_charge, T.cut_printed("raw_description", "printed")).otherwise(F.col("raw_description")),
    )
    return out.withColumns(
        {
            "category": F.when(is_charge, T.categorize("description", "printed")),
            "bank": F.lit(rules.PARSER_ISSUER),
        }
    )


def parsed_lines(texts: DataFrame, default_year: int | None = None, entries_only: bool = True) -> DataFrame:
    """Every statement line with checks, section and (for candidates) entry fields.

    With ``entries_only`` the frame is cut to marker and candidate lines before
    the section window, which keeps the sort small: prose lines never become
    entries and never open sections.
    """
    lines = statement_lines(with_statement_facts(texts, default_year))
    checked = with_line_checks(lines)
    if entries_only:
        checked = checked.filter(F.col("is_marker") | F.col("is_candidate"))
    return with_route(with_sections(with_entry_fields(checked)))


def statement_entries(texts: DataFrame, default_year: int | None = None) -> DataFrame:
    """All routed entries of all statements: charges and payments, repeats kept."""
    lines = parsed_lines(texts, default_year, entries_only=True)
    return lines.filter(F.col("is_candidate") & F.col("kind").isNotNull()).select(
        "doc_id",
        "line_no",
        "kind",
        "account_id",
        "uploaded_at",
        "bank",
        "trans_date",
        "post_date",
        "description",
        "category",
        "amount",
    )


def charges_of(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("kind") == "charge").select(
        "doc_id", "account_id", "line_no", "bank", "trans_date", "post_date", "description", "category", "amount"
    )


def payments_of(entries: DataFrame) -> DataFrame:
    return entries.filter(F.col("kind") == "payment").select(
        "doc_id", "account_id", "line_no", "bank", "trans_date", "post_date", "description", "amount"
    )


def possible_date(date: Column, latest: Column) -> Column:
    """``date``, or if it is after ``latest`` the last date up to it with the same month and day."""
    years = F.year(date) - F.year(latest)
    # Two leap years are at most eight years apart.
    earlier = [F.add_months(date, -12 * (years + k)) for k in range(9)]
    same_day = [F.when((d <= latest) & (F.dayofmonth(d) == F.dayofmonth(date)), d) for d in earlier]
    return F.when(date > latest, F.coalesce(*same_day)).otherwise(date)


def repaired_dates(entries: DataFrame, days_after_upload: int = DAYS_AFTER_UPLOAD) -> DataFrame:
    """Entries dated long after their upload, with the dates they belong to.

    One year serves a whole statement, so a December charge on a January
    statement, or a card number read as the year, puts entries in the future.
    """
    latest = F.date_add(F.to_date("uploaded_at"), days_after_upload)
    return entries.where((F.col("trans_date") > latest) | (F.col("post_date") > latest)).withColumns(
        {f"true_{c}": possible_date(F.col(c), latest) for c in ("trans_date", "post_date")}
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Month-bearing non-marker lines that give no entry, with the first failed check.

    ``lines`` is the output of ``parsed_lines(..., entries_only=False)``.
    """
    reason = (
        F.when(F.col("amount").isNull(), F.lit("no_amount"))
        .when(F.col("n_tokens") < 6, F.lit("few_tokens"))
        .when(~F.col("is_candidate"), F.lit("bad_head"))
        .when(F.col("kind").isNull(), F.lit("no_section"))
    )
    return (
        lines.filter(~F.col("is_marker") & F.col("has_month"))
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
    )


def charges_of_with_order(entries: DataFrame) -> DataFrame:
    """Charges with their arrival order (upload time, upload, line) for storing."""
    return entries.filter(F.col("kind") == "charge").select(
        "uploaded_at", "doc_id", "line_no", "account_id", *ENTRY_COLUMNS
    )


def payments_of_with_order(entries: DataFrame) -> DataFrame:
    """Payments with their arrival order (upload time, upload, line) for storing."""
    return entries.filter(F.col("kind") == "payment").select(
        "uploaded_at", "doc_id", "line_no", "account_id", *[c for c in ENTRY_COLUMNS if c != "category"]
    )
