import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from cardledger.operators import reports
from cardledger.operators import statements as S

from golden import GOLDEN_ENTRIES, GOLDEN_LINES, golden_tables


def _entries(spark, **kw):
    uploads, pages = golden_tables(spark, **kw)
    return S.statement_entries(S.statement_texts(uploads, pages), default_year=1999)


def test_golden_entries(spark):
    rows = _entries(spark).orderBy("line_no").collect()
    got = [
        (r.line_no - 1, r.kind, r.trans_date, r.post_date, r.description, r.category, r.amount)
        for r in rows
    ]
    assert got == GOLDEN_ENTRIES


def test_golden_totals(spark):
    e = _entries(spark)
    kpis = reports.dashboard_kpis_from_entries(e).collect()[0]
    assert kpis.total_spend == D("428.69")
    assert kpis.txn_count == 11
    assert kpis.total_payments == D("1758.66")
    assert kpis.months_covered == 2
    assert kpis.diff == D("-1329.97")
    cats = {r.category: r.total_spend for r in reports.category_spend(S.charges_of(e)).collect()}
    assert cats == {
        "Retail": D("382.00"), "EATS": D("25.00"), "Health": D("18.20"), "NETFLIX": D("16.99"),
        "Restaurants": D("11.50"), "Uncategorized": D("8.00"), "Grocery": D("-33.00"),
    }
    months = {r.month: r.total_spend for r in reports.monthly_spend(S.charges_of(e)).collect()}
    assert months == {dt.date(2024, 1, 1): D("391.69"), dt.date(2024, 12, 1): D("30.00"), None: D("7.00")}


def test_lines_positions_count_blank_parts(spark):
    uploads, _ = golden_tables(spark)
    pages = spark.createDataFrame(
        [(10, 1, "  first \n\n\tsecond "), (10, 2, None), (10, 3, "third")],
        "doc_id BIGINT, page_no INT, page_text STRING",
    )
    lines = S.statement_lines(S.statement_texts(uploads, pages)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "first"), (3, "second"), (5, "third")]


def test_upload_without_pages_has_empty_text(spark):
    uploads, pages = golden_tables(spark)
    texts = S.statement_texts(uploads, pages.filter("doc_id = -1")).collect()
    assert [r.text for r in texts] == [""]


def test_section_does_not_cross_statements(spark):
    up = spark.createDataFrame(
        [(1, 5, dt.datetime(2024, 1, 1)), (2, 5, dt.datetime(2024, 1, 2))],
        "doc_id BIGINT, account_id BIGINT, uploaded_at TIMESTAMP",
    )
    pages = spark.createDataFrame(
        [
            (1, 1, "Your new charges and credits\nJan 01 Jan 02 SHOP ONE Retail 1.00"),
            (2, 1, "Jan 03 Jan 04 SHOP TWO Retail 2.00"),
        ],
        "doc_id BIGINT, page_no INT, page_text STRING",
    )
    e = S.statement_entries(S.statement_texts(up, pages), default_year=2024).collect()
    assert [(r.doc_id, r.kind) for r in e] == [(1, "charge")]


def test_issuer_and_year(spark):
    df = spark.createDataFrame(
        [(1, "rbc and cibc"), (2, "Royal Bank"), (3, "TD, Nova Scotia"), (4, "td visa"),
         (5, "Bank of Montreal"), (6, "ACME LTD"), (7, "card 4500 2019, May 2024"), (8, "May 1999"),
         (9, "ref 120245"), (10, "")],
        "doc_id BIGINT, text STRING",
    )
    out = S.with_statement_facts(df, default_year=2030).orderBy("doc_id").collect()
    assert [r.issuer for r in out] == [
        "CIBC", "RBC", "SCOTIA", "TD", "BMO", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN"
    ]
    assert [r.year for r in out][6:9] == [2019, 2030, 2030]
    assert [r.year_found for r in out][6:9] == [True, False, False]


def test_dates_accept_full_names_and_reject_bad_days(spark):
    from cardledger.functions.text import entry_date

    df = spark.createDataFrame(
        [("JAN", "01"), ("January", "5"), ("Sept", "30"), ("Feb", "30"), ("Janv", "1"), ("Jan", "5,"),
         ("feb", "29")],
        "m STRING, d STRING",
    )
    got = [r.x for r in df.select(entry_date(F.col("m"), F.col("d"), F.lit(2024)).alias("x")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 5), dt.date(2024, 9, 30), None, None, None,
                   dt.date(2024, 2, 29)]


def test_rejected_reasons(spark):
    uploads, pages = golden_tables(spark)
    lines = S.parsed_lines(S.statement_texts(uploads, pages), 2024, entries_only=False)
    got = {r.line_no - 1: r.reason for r in S.rejected_lines(lines).collect()}
    assert got == {1: "few_tokens", 2: "no_section", 3: "no_section", 21: "no_amount", 22: "bad_head",
                   23: "few_tokens", 26: "no_section"}
