"""Statement jobs: from uploaded statement pages to texts, lines, entries and reports.

Each function takes a session and a folder holding the statement tables
(``statement_uploads``, ``statement_pages``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.text import WHITESPACE
from cardledger.operators import reports
from cardledger.operators import statements as S
from cardledger.sources import tables


def texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.statement_texts(tables.uploads(spark, tables_dir), tables.pages(spark, tables_dir))


def statement_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One statement text per upload, pages joined in page order."""
    return texts(spark, tables_dir).select("doc_id", "account_id", "text")


def statement_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped non-blank lines of every statement with their position."""
    return S.statement_lines(texts(spark, tables_dir)).select("doc_id", "line_no", "line")


def statement_year(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """The year that dates a statement's entries, and whether the text named one."""
    facts = S.with_statement_facts(texts(spark, tables_dir), default_year)
    return facts.select("doc_id", "year", F.col("year_found").alias("found"))


def detect_issuer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card issuer of each uploaded statement, read from its words."""
    facts = S.with_statement_facts(texts(spark, tables_dir))
    return facts.select("doc_id", "account_id", "issuer")


def _all_lines(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    return S.parsed_lines(texts(spark, tables_dir), default_year, entries_only=False)


def _entry_lines(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    return S.parsed_lines(texts(spark, tables_dir), default_year, entries_only=True)


def statement_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section in force on every line, and whether the line is a marker."""
    return _all_lines(spark, tables_dir).select("doc_id", "line_no", "section", "is_marker")


def candidate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines shaped like ledger entries, with their section."""
    lines = _entry_lines(spark, tables_dir)
    return lines.filter("is_candidate").select("doc_id", "line_no", "line", "section")


def trailing_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The signed amount printed at the end of each line that has one."""
    lines = S.with_line_checks(S.statement_lines(texts(spark, tables_dir)))
    return lines.filter(F.col("amount").isNotNull()).select("doc_id", "line_no", "token", "amount")


def entry_dates(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Transaction and posting dates of each candidate line."""
    lines = _entry_lines(spark, tables_dir, default_year)
    return lines.filter("is_candidate").select("doc_id", "line_no", "trans_date", "post_date")


def line_fields(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Dates, raw description and amount of every candidate line."""
    lines = _entry_lines(spark, tables_dir, default_year)
    return lines.filter("is_candidate").select(
        "doc_id", "line_no", "section", "trans_date", "post_date",
        F.col("raw_description").alias("description"), "amount",
    )


def route_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each candidate line is a payment or a charge; dropped lines give no row."""
    lines = _entry_lines(spark, tables_dir)
    return lines.filter(F.col("is_candidate") & F.col("kind").isNotNull()).select("doc_id", "line_no", "kind")


def printed_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed category of each charge line, and the description without it."""
    lines = _entry_lines(spark, tables_dir)
    return lines.filter(F.col("is_candidate") & (F.col("kind") == "charge")).select(
        "doc_id", "line_no", "description", "printed"
    )


def entries(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    return S.statement_entries(texts(spark, tables_dir), default_year)


def ingest_statement_charges(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """The typed charge ledger parsed from all statements, nothing deduplicated."""
    return S.charges_of(entries(spark, tables_dir, default_year))


def ingest_statement_payments(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """The typed payment ledger parsed from all statements, nothing deduplicated."""
    return S.payments_of(entries(spark, tables_dir, default_year))


def combine_statements(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Charges and payments of all statements in one frame, every repeat kept."""
    return entries(spark, tables_dir, default_year).select(
        "doc_id", "line_no", "kind", "account_id", "bank", "trans_date", "post_date",
        "description", "category", "amount",
    )


def category_spend_from_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and charge count per account and trimmed category, straight from uploads."""
    charges = S.charges_of(entries(spark, tables_dir))
    return reports.category_spend(charges, with_count=True)


def statement_dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per account from parsed statements, before storing."""
    e = entries(spark, tables_dir)
    return reports.dashboard_kpis_from_entries(e)


def statement_date_repair(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Parsed entries filed under an impossible later year, and the dates they belong to."""
    ledger = F.when(F.col("kind") == "charge", "charges").otherwise("payments").alias("ledger")
    return S.repaired_dates(entries(spark, tables_dir, default_year)).select(
        ledger, "doc_id", "line_no", "account_id", "trans_date", "post_date", "true_trans_date", "true_post_date", "amount"
    )


def rejected_entry_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines naming a month that give no ledger row, with the first check they failed."""
    return S.rejected_lines(_all_lines(spark, tables_dir)).select("doc_id", "line_no", "line", "reason")


def statement_parse_audit(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """What the parser found in each upload, to spot statements it cannot read."""
    docs = S.with_statement_facts(texts(spark, tables_dir), default_year)
    lines = S.parsed_lines(texts(spark, tables_dir), default_year, entries_only=False)
    reason_ok = (
        ~F.col("is_marker") & F.col("has_month") & ~(F.col("is_candidate") & F.col("kind").isNotNull())
    )
    is_charge = F.col("is_candidate") & (F.col("kind") == "charge")
    is_payment = F.col("is_candidate") & (F.col("kind") == "payment")
    per_doc = lines.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_candidate").alias("candidates"),
        F.count_if(is_charge).alias("charges"),
        F.count_if(is_payment).alias("payments"),
        F.sum(F.when(is_charge, F.col("amount"))).alias("charge_total"),
        F.sum(F.when(is_payment, F.col("amount"))).alias("payment_total"),
        F.count_if(reason_ok).alias("rejected"),
    )
    zero = F.lit(0).cast("bigint")
    out = docs.select("doc_id", "account_id", "issuer", "year", "year_found").join(per_doc, "doc_id", "left")
    return out.select(
        "doc_id", "account_id", "issuer", "year", "year_found",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("candidates", zero).alias("candidates"),
        F.coalesce("charges", zero).alias("charges"),
        F.coalesce("payments", zero).alias("payments"),
        F.coalesce("charge_total", F.lit(0).cast("decimal(28,2)")).alias("charge_total"),
        F.coalesce("payment_total", F.lit(0).cast("decimal(28,2)")).alias("payment_total"),
        F.coalesce("rejected", zero).alias("rejected"),
    )


def issuer_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads and pages per account and detected issuer."""
    up = tables.uploads(spark, tables_dir)
    txt = S.statement_texts(up, tables.pages(spark, tables_dir))
    issuers = S.with_statement_facts(txt).select("doc_id", "issuer")
    return (
        up.select("doc_id", "account_id", "page_count")
        .join(issuers, "doc_id")
        .groupBy("account_id", "issuer")
        .agg(F.count(F.lit(1)).alias("statements"), F.sum(F.col("page_count").cast("bigint")).alias("pages"))
    )


def duplicate_upload_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose statement text equals an earlier upload of the same account.

    One row per later copy, naming the first upload (earliest ``uploaded_at``,
    then smallest ``doc_id``). Uploads without text are not compared. Texts
    are compared by their SHA-256, grouped per (account, hash) with partial
    aggregation, so a much re-uploaded file collapses before the shuffle.
    """
    up = tables.uploads(spark, tables_dir)
    txt = S.statement_texts(up, tables.pages(spark, tables_dir)).filter(F.col("text") != "")
    hashed = txt.select("doc_id", "account_id", "uploaded_at", F.sha2("text", 256).alias("_h"))
    first = hashed.groupBy("account_id", "_h").agg(F.min(F.struct("uploaded_at", "doc_id")).alias("_first"))
    copies = hashed.join(first, ["account_id", "_h"]).filter(F.col("doc_id") != F.col("_first.doc_id"))
    return copies.join(up.select("doc_id", "file_name"), "doc_id").select(
        "doc_id", "account_id", "file_name", "uploaded_at",
        F.col("_first.doc_id").alias("first_doc_id"), F.col("_first.uploaded_at").alias("first_uploaded_at"),
    )


def parse_coverage_trend(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Per account and upload month: month-bearing lines, entries parsed and their share.

    A falling share means uploads the parser cannot read (another layout or
    issuer) are arriving.
    """
    up = tables.uploads(spark, tables_dir)
    lines = S.parsed_lines(S.statement_texts(up, tables.pages(spark, tables_dir)), default_year, entries_only=False)
    month_lines = ~F.col("is_marker") & F.col("has_month")
    is_entry = F.col("is_candidate") & F.col("kind").isNotNull()
    per_upload = lines.groupBy("doc_id").agg(F.count_if(month_lines).alias("m"), F.count_if(is_entry).alias("e"))
    # From the uploads on, so that scanned files without any text lower the share's month too.
    out = up.join(per_upload, "doc_id", "left").groupBy(
        "account_id", F.trunc(F.to_date("uploaded_at"), "month").alias("month")
    ).agg(F.coalesce(F.sum("m"), F.lit(0)).alias("month_lines"), F.coalesce(F.sum("e"), F.lit(0)).alias("entries"))
    return out.withColumn(
        "coverage",
        F.when(F.col("month_lines") > 0, F.col("entries") / F.col("month_lines")).otherwise(F.lit(None).cast("double")),
    )


# DuckDB SQL for the re-upload audit, over views named after the tables.
DUPLICATE_UPLOAD_AUDIT_SQL = """
WITH t AS (
  SELECT u.doc_id, u.account_id, u.file_name, u.uploaded_at,
         coalesce(string_agg(coalesce(p.page_text, ''), chr(10) ORDER BY p.page_no), '') AS text
  FROM statement_uploads u LEFT JOIN statement_pages p USING (doc_id)
  GROUP BY u.doc_id, u.account_id, u.file_name, u.uploaded_at),
f AS (
  SELECT account_id, text, arg_min(doc_id, (uploaded_at, doc_id)) AS first_doc_id,
         min(uploaded_at) AS first_uploaded_at
  FROM t WHERE text <> '' GROUP BY 1, 2)
SELECT t.doc_id, t.account_id, t.file_name, t.uploaded_at, f.first_doc_id, f.first_uploaded_at
FROM t JOIN f USING (account_id, text)
WHERE t.doc_id <> f.first_doc_id
"""

_TEXTS_SQL = """
SELECT u.doc_id, u.account_id,
       coalesce(string_agg(coalesce(p.page_text, ''), chr(10) ORDER BY p.page_no), '') AS text
FROM statement_uploads u LEFT JOIN statement_pages p USING (doc_id)
GROUP BY u.doc_id, u.account_id
"""

STATEMENT_TEXT_SCAN_SQL = _TEXTS_SQL

STATEMENT_LINES_SQL = (
    "WITH t AS (" + _TEXTS_SQL + "), p AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS part, "
    "generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM t) "
    "SELECT doc_id, CAST(line_no AS INTEGER) AS line_no, trim(part, '" + WHITESPACE + "') AS line "
    "FROM p WHERE line <> ''"
)

# Whole words in RE2, which has no look-behind: a non-word character or an end on each side.
_ISSUER_CASE_SQL = r"""
CASE WHEN contains(upper(text), 'CIBC') THEN 'CIBC'
     WHEN regexp_matches(upper(text), '(^|[^\pL\pN_])ROYAL BANK([^\pL\pN_]|$)')
       OR regexp_matches(upper(text), '(^|[^\pL\pN_])RBC([^\pL\pN_]|$)') THEN 'RBC'
     WHEN contains(upper(text), 'SCOTIA') THEN 'SCOTIA'
     WHEN contains(upper(text), 'TORONTO-DOMINION')
       OR regexp_matches(upper(text), '(^|[^\pL\pN_])TD([^\pL\pN_]|$)') THEN 'TD'
     WHEN contains(upper(text), 'BANK OF MONTREAL') OR contains(upper(text), 'BMO') THEN 'BMO'
     ELSE 'UNKNOWN' END
"""

DETECT_ISSUER_SQL = "WITH t AS (" + _TEXTS_SQL + ") SELECT doc_id, account_id, " + _ISSUER_CASE_SQL + " AS issuer FROM t"

ISSUER_MIX_SQL = (
    "WITH t AS (" + _TEXTS_SQL + "), i AS (SELECT doc_id, " + _ISSUER_CASE_SQL + " AS issuer FROM t) "
    "SELECT u.account_id, i.issuer, count(*) AS statements, CAST(sum(u.page_count) AS BIGINT) AS pages "
    "FROM statement_uploads u JOIN i USING (doc_id) GROUP BY 1, 2"
)

STATEMENT_YEAR_SQL = (
    "WITH t AS (" + _TEXTS_SQL + r"), y AS (SELECT doc_id, "
    r"nullif(regexp_extract(text, '(^|[^\pL\pN_])(20[0-9]{2})([^\pL\pN_]|$)', 2), '') AS found_year FROM t) "
    "SELECT doc_id, CAST(coalesce(CAST(found_year AS INTEGER), year(current_date)) AS INTEGER) AS year, "
    "found_year IS NOT NULL AS found FROM y"
)

TRAILING_AMOUNT_SQL = (
    "WITH l AS (" + STATEMENT_LINES_SQL + r"), t AS (SELECT doc_id, line_no, "
    r"nullif(regexp_extract(line, '(-?\$?[0-9][0-9,]*\.?[0-9]{0,2})$', 1), '') AS token FROM l) "
    "SELECT doc_id, line_no, token, amount FROM (SELECT *, "
    "TRY_CAST(replace(replace(token, '$', ''), ',', '') AS DECIMAL(18,2)) AS amount FROM t) "
    "WHERE amount IS NOT NULL"
)

STATEMENT_SECTIONS_SQL = (
    "WITH l AS (" + STATEMENT_LINES_SQL + "), m AS (SELECT doc_id, line_no, "
    "CASE WHEN contains(line, 'Your payments') THEN 'payments' "
    "WHEN contains(line, 'Your new charges and credits') THEN 'charges' "
    "WHEN contains(line, 'Important Notice') OR contains(line, 'Spend Report') OR contains(line, 'Prepared for:') "
    "OR contains(line, 'Trademark') THEN 'none' END AS opens FROM l) "
    "SELECT doc_id, line_no, coalesce(opens, last_value(opens IGNORE NULLS) OVER (PARTITION BY doc_id "
    "ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'none') AS section, "
    "opens IS NOT NULL AS is_marker FROM m"
)


def _month_number_sql(tok: str) -> str:
    """DuckDB CASE giving the month number of an English month word (any case), else NULL."""
    names = ["january", "february", "march", "april", "may", "june",
             "july", "august", "september", "october", "november", "december"]
    arms = [f"WHEN '{n}' THEN {i + 1} WHEN '{n[:3]}' THEN {i + 1}" for i, n in enumerate(names)]
    return f"CASE lower({tok}) " + " ".join(arms) + " WHEN 'sept' THEN 9 END"


def _date_sql(mon: str, day: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({day}, '[0-9]+') AND {_month_number_sql(mon)} IS NOT NULL THEN "
        f"TRY_CAST(printf('%04d-%02d-%02d', year, {_month_number_sql(mon)}, TRY_CAST({day} AS INTEGER)) AS DATE) END"
    )


_NOT_WS = "[^" + WHITESPACE + "]+"
_HEAD_LEN = "(length(toks[1]) + length(toks[2]) + length(toks[3]) + length(toks[4]) + 4)"
_MONTH_WORDS = " OR ".join(f"contains(line, '{m}')" for m in
                           ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])

_CHECKED_LINES_SQL = (
    "WITH l AS (" + STATEMENT_LINES_SQL + "), y AS (" + STATEMENT_YEAR_SQL + "), s AS (" + STATEMENT_SECTIONS_SQL
    + "), b AS (SELECT l.doc_id, l.line_no, l.line, s.section, s.is_marker, y.year, u.account_id, "
    "(" + _MONTH_WORDS + ") AS has_month, "
    r"nullif(regexp_extract(l.line, '(-?\$?[0-9][0-9,]*\.?[0-9]{0,2})$', 1), '') AS token, "
    "string_split_regex(l.line, '[" + WHITESPACE + "]+') AS toks, "
    "regexp_matches(l.line, '^" + _NOT_WS + " " + _NOT_WS + " " + _NOT_WS + " " + _NOT_WS + " ') AS head_ok "
    "FROM l JOIN s USING (doc_id, line_no) JOIN y USING (doc_id) JOIN statement_uploads u USING (doc_id)), "
    "c AS (SELECT *, TRY_CAST(replace(replace(token, '$', ''), ',', '') AS DECIMAL(18,2)) AS amount, "
    "len(toks) AS n_tokens FROM b) "
    "SELECT *, NOT is_marker AND has_month AND amount IS NOT NULL AND n_tokens >= 6 AND head_ok "
    "AS is_candidate FROM c"
)

PARSED_LINES_SQL = (
    "WITH k AS (" + _CHECKED_LINES_SQL + "), "
    "f AS (SELECT *, " + _date_sql("toks[1]", "toks[2]") + " AS trans_date, " + _date_sql("toks[3]", "toks[4]")
    + " AS post_date, CASE WHEN length(line) - length(token) >= " + _HEAD_LEN + " THEN trim(substr(line, "
    + _HEAD_LEN + " + 1, length(line) - length(token) - " + _HEAD_LEN + "), '" + WHITESPACE + "') ELSE '' END "
    "AS raw_description, CASE WHEN regexp_full_match(toks[-2], '[A-Za-z-]+') THEN toks[-2] END AS p "
    "FROM k WHERE is_candidate), "
    "r AS (SELECT *, CASE WHEN section = 'payments' OR contains(upper(raw_description), 'PAYMENT') "
    "OR contains(upper(raw_description), 'E-PMT') THEN 'payment' WHEN section = 'charges' THEN 'charge' END "
    "AS kind FROM f), "
    "d AS (SELECT *, CASE WHEN kind = 'charge' THEN p END AS printed, CASE WHEN kind = 'charge' AND p IS NOT NULL "
    "AND ends_with(raw_description, p) THEN rtrim(left(raw_description, length(raw_description) - length(p)), '"
    + WHITESPACE + "') ELSE raw_description END AS description FROM r) "
    "SELECT *, CASE WHEN kind <> 'charge' THEN NULL WHEN description = '' THEN printed "
    "WHEN contains(upper(description), 'DENTAL') THEN 'Health' "
    "WHEN contains(upper(description), 'DENTIST') THEN 'Health' "
    "WHEN contains(upper(description), 'PHARMACY') THEN 'Health' "
    "WHEN contains(upper(description), 'UBER EATS') THEN 'Restaurants' "
    "WHEN contains(upper(description), 'PIZZA') THEN 'Restaurants' "
    "WHEN contains(upper(description), 'STARBUCKS') THEN 'Restaurants' "
    "WHEN contains(upper(description), 'TIM HORTONS') THEN 'Restaurants' "
    "WHEN contains(upper(description), 'LOBLAW') THEN 'Grocery' "
    "WHEN contains(upper(description), 'WALMART') THEN 'Grocery' "
    "WHEN contains(upper(description), 'COSTCO') THEN 'Grocery' "
    "WHEN contains(upper(description), 'NETFLIX') THEN 'Subscriptions' "
    "WHEN contains(upper(description), 'SPOTIFY') THEN 'Subscriptions' ELSE printed END AS category FROM d"
)

CANDIDATE_LINES_SQL = "SELECT doc_id, line_no, line, section FROM (" + PARSED_LINES_SQL + ")"
ENTRY_DATES_SQL = "SELECT doc_id, line_no, trans_date, post_date FROM (" + PARSED_LINES_SQL + ")"
LINE_FIELDS_SQL = (
    "SELECT doc_id, line_no, section, trans_date, post_date, raw_description AS description, amount "
    "FROM (" + PARSED_LINES_SQL + ")"
)
ROUTE_ENTRIES_SQL = "SELECT doc_id, line_no, kind FROM (" + PARSED_LINES_SQL + ") WHERE kind IS NOT NULL"
PRINTED_CATEGORY_SQL = (
    "SELECT doc_id, line_no, description, printed FROM (" + PARSED_LINES_SQL + ") WHERE kind = 'charge'"
)
INGEST_STATEMENT_CHARGES_SQL = (
    "SELECT doc_id, account_id, line_no, 'CIBC' AS bank, trans_date, post_date, description, category, amount "
    "FROM (" + PARSED_LINES_SQL + ") WHERE kind = 'charge'"
)
INGEST_STATEMENT_PAYMENTS_SQL = (
    "SELECT doc_id, account_id, line_no, 'CIBC' AS bank, trans_date, post_date, description, amount "
    "FROM (" + PARSED_LINES_SQL + ") WHERE kind = 'payment'"
)
COMBINE_STATEMENTS_SQL = (
    "SELECT doc_id, line_no, kind, account_id, 'CIBC' AS bank, trans_date, post_date, description, category, "
    "amount FROM (" + PARSED_LINES_SQL + ") WHERE kind IS NOT NULL"
)
CATEGORY_SPEND_FROM_STATEMENTS_SQL = (
    "SELECT account_id, coalesce(nullif(trim(category, ' '), ''), 'Uncategorized') AS category, "
    "CAST(sum(amount) AS DECIMAL(28,2)) AS total_spend, count(*) AS txn_count "
    "FROM (" + PARSED_LINES_SQL + ") WHERE kind = 'charge' GROUP BY 1, 2"
)
STATEMENT_DASHBOARD_KPIS_SQL = (
    "SELECT account_id, CAST(coalesce(sum(CASE WHEN kind = 'charge' THEN amount END), 0) AS DECIMAL(28,2)) "
    "AS total_spend, count(*) FILTER (WHERE kind = 'charge') AS txn_count, "
    "CAST(coalesce(sum(CASE WHEN kind = 'payment' THEN amount END), 0) AS DECIMAL(28,2)) AS total_payments, "
    "count(DISTINCT CASE WHEN kind = 'charge' THEN date_trunc('month', trans_date) END) AS months_covered, "
    "CAST(coalesce(sum(CASE WHEN kind = 'charge' THEN amount END), 0) "
    "- coalesce(sum(CASE WHEN kind = 'payment' THEN amount END), 0) AS DECIMAL(29,2)) AS diff "
    "FROM (" + PARSED_LINES_SQL + ") WHERE kind IS NOT NULL GROUP BY 1"
)

REJECTED_ENTRY_LINES_SQL = (
    "WITH k AS (" + _CHECKED_LINES_SQL + "), p AS (SELECT doc_id, line_no, kind FROM (" + PARSED_LINES_SQL + ")) "
    "SELECT k.doc_id, k.line_no, k.line, CASE WHEN k.amount IS NULL THEN 'no_amount' "
    "WHEN k.n_tokens < 6 THEN 'few_tokens' WHEN NOT k.head_ok THEN 'bad_head' ELSE 'no_section' END AS reason "
    "FROM k LEFT JOIN p USING (doc_id, line_no) "
    "WHERE NOT k.is_marker AND k.has_month AND NOT (k.is_candidate AND p.kind IS NOT NULL)"
)

STATEMENT_PARSE_AUDIT_SQL = (
    "WITH i AS (" + DETECT_ISSUER_SQL + "), y AS (" + STATEMENT_YEAR_SQL + "), k AS (" + _CHECKED_LINES_SQL + "), "
    "p AS (" + PARSED_LINES_SQL + "), r AS (" + REJECTED_ENTRY_LINES_SQL + "), "
    "kl AS (SELECT doc_id, count(*) AS lines, count(*) FILTER (WHERE is_candidate) AS candidates FROM k GROUP BY 1), "
    "pl AS (SELECT doc_id, count(*) FILTER (WHERE kind = 'charge') AS charges, "
    "count(*) FILTER (WHERE kind = 'payment') AS payments, sum(CASE WHEN kind = 'charge' THEN amount END) AS ct, "
    "sum(CASE WHEN kind = 'payment' THEN amount END) AS pt FROM p GROUP BY 1), "
    "rl AS (SELECT doc_id, count(*) AS rejected FROM r GROUP BY 1) "
    "SELECT i.doc_id, i.account_id, i.issuer, y.year, y.found AS year_found, coalesce(kl.lines, 0) AS lines, "
    "coalesce(kl.candidates, 0) AS candidates, coalesce(pl.charges, 0) AS charges, "
    "coalesce(pl.payments, 0) AS payments, CAST(coalesce(pl.ct, 0) AS DECIMAL(28,2)) AS charge_total, "
    "CAST(coalesce(pl.pt, 0) AS DECIMAL(28,2)) AS payment_total, coalesce(rl.rejected, 0) AS rejected "
    "FROM i JOIN y USING (doc_id) LEFT JOIN kl USING (doc_id) LEFT JOIN pl USING (doc_id) LEFT JOIN rl USING (doc_id)"
)

PARSE_COVERAGE_TREND_SQL = (
    "WITH k AS (" + _CHECKED_LINES_SQL + "), p AS (SELECT doc_id, line_no, kind FROM (" + PARSED_LINES_SQL + ")), "
    "u AS (SELECT account_id, doc_id, CAST(date_trunc('month', CAST(uploaded_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month "
    "FROM statement_uploads) "
    "SELECT u.account_id, u.month, count(*) FILTER (WHERE NOT k.is_marker AND k.has_month) AS month_lines, "
    "count(*) FILTER (WHERE p.kind IS NOT NULL) AS entries, "
    "CASE WHEN count(*) FILTER (WHERE NOT k.is_marker AND k.has_month) > 0 THEN "
    "count(*) FILTER (WHERE p.kind IS NOT NULL) / count(*) FILTER (WHERE NOT k.is_marker AND k.has_month) END "
    "AS coverage FROM u LEFT JOIN k ON k.doc_id = u.doc_id LEFT JOIN p ON p.doc_id = k.doc_id AND p.line_no = k.line_no GROUP BY 1, 2"
)
