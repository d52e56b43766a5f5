"""One case for each rule by which a statement line becomes an entry; all lines are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.operators import statements as S

NBSP = " "
JAN1, JAN2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

# line -> (trans_date, post_date, description, category, amount), or the first check that it fails
CASES = [
    ("Jan 01 Jan 02 SHOP Retail 9.99", (JAN1, JAN2, "SHOP", "Retail", D("9.99"))),
    ("Jan 01 Jan 02 SHOP Retail $1,234.56", (JAN1, JAN2, "SHOP", "Retail", D("1234.56"))),
    ("Jan 01 Jan 02 SHOP Retail -$45", (JAN1, JAN2, "SHOP", "Retail", D("-45.00"))),
    ("Jan 01 Jan 02  SHOP Retail 9.99", (JAN1, JAN2, "SHOP", "Retail", D("9.99"))),
    ("Jan 01 Jan 02 ÉPICERIE Retail 9.99", (JAN1, JAN2, "ÉPICERIE", "Retail", D("9.99"))),
    ("january 1 Jan 2 SHOP Retail 9.99", (JAN1, JAN2, "SHOP", "Retail", D("9.99"))),
    ("Jan 41 Jan 02 SHOP Retail 9.99", (None, JAN2, "SHOP", "Retail", D("9.99"))),
    ("Jan 01 Jan 02 SHOP No.5 9.99", (JAN1, JAN2, "SHOP No.5", None, D("9.99"))),
    ("Jan 01 Jan 02 SHOP Retail 9.99 CR", "no_amount"),
    ("Jan 01 Jan 02 SHOP (45.00)", "no_amount"),
    ("Jan 01 Jan 02 9.99", "few_tokens"),
    ("Jan  01 Jan 02 SHOP Retail 9.99", "bad_head"),
    ("Jan\t01 Jan 02 SHOP Retail 9.99", "bad_head"),
    (f"Jan{NBSP}01 Jan 02 SHOP Retail 9.99", "bad_head"),
    ("Jan 01 Jan 02\tSHOP Retail 9.99", "bad_head"),
    (f"Jan 01 Jan 02{NBSP}SHOP Retail 9.99", "bad_head"),
    ("JAN 01 JAN 02 SHOP Retail 9.99", None),
    ("01 01 01 02 SHOP Retail 9.99", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    uploads = spark.createDataFrame([(1, 1, dt.datetime(2024, 2, 1))], "doc_id BIGINT, account_id BIGINT, uploaded_at TIMESTAMP")
    text = "\n".join(["Your new charges and credits", *(line for line, _ in CASES)])
    pages = spark.createDataFrame([(1, 1, text)], "doc_id BIGINT, page_no INT, page_text STRING")
    texts = S.statement_texts(uploads, pages)
    entries = {r.line_no - 2: r for r in S.statement_entries(texts, default_year=2024).collect()}
    rejected = {r.line_no - 2: r.reason for r in S.rejected_lines(S.parsed_lines(texts, 2024, entries_only=False)).collect()}
    return entries, rejected


@pytest.mark.parametrize("number", range(len(CASES)), ids=[line for line, _ in CASES])
def test_line(parsed, number):
    entries, rejected = parsed
    wanted = CASES[number][1]
    if isinstance(wanted, tuple):
        row = entries[number]
        assert (row.trans_date, row.post_date, row.description, row.category, row.amount) == wanted
    else:
        assert number not in entries
        assert rejected.get(number) == wanted


def test_amount_too_large_for_the_ledger(spark):
    from cardledger.functions.text import amount_token, token_amount

    lines = spark.createDataFrame([("x 99999999999999999999.00",), ("x 12.345",), ("none",)], "line STRING")
    found = lines.select(amount_token("line").alias("t")).select("t", token_amount(F.col("t")).alias("a")).collect()
    assert [(r.t, r.a) for r in found] == [("99999999999999999999.00", None), ("345", D("345.00")), (None, None)]
