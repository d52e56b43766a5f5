import datetime as dt
import os
import shutil
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.operators import forecast as FC
from cardledger.operators import reports
from cardledger.operators.anomalies import FEATURES, eligible_groups
from cardledger.operators.isolation_forest import raw_scores
from cardledger.plans import anomalies, reviews, statements

VALUES = "account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, description STRING, category STRING, amount DECIMAL(18,2)"
DAY = dt.date(2024, 3, 1)


def test_restated_charges(spark, tmp_path):
    # Made-up purchases: one restated twice, a true repeat, a restated refund, one without amount.
    stored = [
        (1, 1, "CIBC", DAY, DAY, "Shop A", "Retail", D("10.00"), None), (2, 1, "cibc ", DAY, DAY, "SHOP A", None, D("10.00"), None),
        (3, 1, "CIBC", DAY, DAY, "SHOP B", "Retail", D("5.00"), None), (4, 2, "CIBC", DAY, DAY, "SHOP C", "Retail", D("-7.00"), None),
        (5, 2, "CIBC", DAY, None, "SHOP D", "Retail", None, None),
    ]
    batch = [
        (9, 1, 1, "CIBC", DAY, DAY, "SHOP A", "Grocery", D("10.00"), None), (10, 1, 1, "CIBC", DAY, DAY, "SHOP B", "retail ", D("5.00"), None),
        (11, 1, 2, "CIBC", DAY, DAY, "SHOP C", "Grocery", D("-7.00"), None), (12, 1, 2, "CIBC", DAY, None, "SHOP D", "Other", None, None),
    ]
    spark.createDataFrame(stored, f"entry_id BIGINT, {VALUES}, stored_at TIMESTAMP").write.parquet(str(tmp_path / "charge_ledger.parquet"))
    spark.createDataFrame(batch, f"seq BIGINT, batch_id BIGINT, {VALUES}, arrived_at TIMESTAMP").write.parquet(str(tmp_path / "charge_batch.parquet"))
    found = {r.description: (r.account_id, r.categories, r.amount, r.extra_amount) for r in reviews.restated_charges(spark, str(tmp_path)).collect()}
    assert found == {
        "SHOP A": (1, ["RETAIL", "", "GROCERY"], D("10.00"), D("20.00")),
        "SHOP C": (2, ["RETAIL", "GROCERY"], D("-7.00"), D("-7.00")),
        "SHOP D": (2, ["RETAIL", "OTHER"], None, D("0.00")),
    }


def test_flags_include_accounts_added_during_the_session(spark, sf0001, tmp_path):
    ledger = tmp_path / "charge_ledger.parquet"
    stored = spark.read.parquet(f"{sf0001}/charge_ledger.parquet")
    stored.write.parquet(str(ledger))
    before = anomalies.flag_by_contamination(spark, str(tmp_path)).count()
    one = stored.where("trans_date is not null and amount is not null").limit(60)
    more = one.withColumn("account_id", F.lit(987654).cast("bigint")).withColumn("entry_id", F.col("entry_id") + 10**9)
    more.coalesce(1).write.parquet(str(tmp_path / "more"))
    for name in os.listdir(tmp_path / "more"):
        if name.startswith("part-"):
            shutil.copy(tmp_path / "more" / name, ledger / name)
    after = anomalies.flag_by_contamination(spark, str(tmp_path))
    assert after.where("account_id = 987654").count() == 60
    assert after.count() == before + 60


def test_large_accounts_get_the_scores_of_small_ones(spark):
    rows = [(n, 1 + n % 2, *[float((n * 37 * (k + 1)) % 101) for k in range(len(FEATURES))]) for n in range(300)]
    rows += [(1000, 1, *[4000.0] * len(FEATURES))]
    frame = spark.createDataFrame(rows, "entry_id BIGINT, account_id BIGINT, " + ", ".join(f"{f} DOUBLE" for f in FEATURES))
    groups = eligible_groups(frame)
    scores = [
        {r.entry_id: r.raw for r in raw_scores(frame, FEATURES, groups, ["account_id"], n_trees=50, subsample=256, rows_per_task=n).collect()}
        for n in (1000, 60)
    ]
    assert scores[0] == pytest.approx(scores[1])
    assert len(scores[0]) == 301 and min(scores[0], key=scores[0].get) == 1000


def test_forests_of_small_accounts_are_dealt_over_tasks(spark):
    rows = [(n, n % 80, *[float(n * k % 37) for k in range(len(FEATURES))]) for n in range(80 * 30)]
    frame = spark.createDataFrame(rows, "entry_id BIGINT, account_id BIGINT, " + ", ".join(f"{f} DOUBLE" for f in FEATURES))
    scores = raw_scores(frame, FEATURES, eligible_groups(frame), ["account_id"], n_trees=5)
    per_task = [r["count"] for r in scores.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == len(rows) and max(per_task) < len(rows) / 2


def test_incoming_charges_with_equal_batch_numbers_are_scored_once(spark):
    # Made-up charges of two accounts whose batches both count from 0.
    stored = [(n, n % 2, DAY, "SHOP A", "Retail", D(10 + n % 7)) for n in range(80)]
    arrived = [(seq, account, DAY, "SHOP A", "Retail", D(amount)) for seq, amount in enumerate((12, 480)) for account in (0, 1)]
    columns = "account_id BIGINT, trans_date DATE, description STRING, category STRING, amount DECIMAL(18,2)"
    scored = anomalies.scored_incoming(
        spark.createDataFrame(stored, f"entry_id BIGINT, {columns}"), spark.createDataFrame(arrived, f"seq BIGINT, {columns}")
    ).collect()
    assert sorted((r.seq, r.account_id) for r in scored) == [(0, 0), (0, 1), (1, 0), (1, 1)]


@pytest.mark.parametrize("high", [2.0, 0.5])
def test_forecast_keeps_a_yearly_pattern_from_charges_on(spark, high):
    months = [dt.date(2020 + i // 12, i % 12 + 1, 5) for i in range(48)]
    rows = [
        (start * 12 + peak, month, D(100 * (high if month.month == peak + 1 else 1)))
        for start in range(12) for peak in range(0, 12, 3) for month in months[start : start + 36]
    ]
    charges = spark.createDataFrame(rows, "account_id BIGINT, trans_date DATE, amount DECIMAL(18,2)")
    smoothed = FC.smoothed_spend(charges)
    pattern = {(r.account_id, r.ds.month): r.y for r in smoothed.orderBy("ds").collect()}
    for r in FC.forecast_spend(FC.forecast_calendar(smoothed, horizon=4)).where("y is null").collect():
        assert abs(r.yhat - pattern[r.account_id, r.ds.month]) <= 0.05 * pattern[r.account_id, r.ds.month]


def test_forecasts_are_dealt_over_tasks(spark):
    rows = [(account, dt.date(2023, month, 5), D(account + month)) for account in range(60) for month in range(1, 8)]
    charges = spark.createDataFrame(rows, "account_id BIGINT, trans_date DATE, amount DECIMAL(18,2)")
    found = FC.forecast_spend(FC.forecast_calendar(FC.smoothed_spend(charges)))
    per_task = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 60 * 10 and max(per_task) < 300


@pytest.mark.parametrize("limit", [0, 5, 2000])
def test_recent_rows_equal_row_number(spark, limit):
    rows = [(n, 1 if n % 2 else n % 9, "B", None if n % 11 == 0 else DAY + dt.timedelta(n % 13), DAY, "D", "C", D(n)) for n in range(3000)]
    ledger = spark.createDataFrame(rows, f"entry_id BIGINT, {VALUES}")
    found = {(r.account_id, r.position): r.entry_id for r in reports.recent_rows(ledger, limit).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[3] is not None, -(r[3] or DAY).toordinal(), -r[0]))
    wanted, place = {}, {}
    for r in ordered:
        place[r[1]] = place.get(r[1], 0) + 1
        if not limit or place[r[1]] <= limit:
            wanted[r[1], place[r[1]]] = r[0]
    assert found == wanted


def test_approximate_flags_are_near_the_quantile(spark, sf0001):
    flags = anomalies.approx_contamination_flags(spark, sf0001).groupBy("account_id").agg(
        F.count("*").alias("n"), F.count_if("is_anomaly").alias("flagged"))
    assert all(r.flagged <= 0.03 * r.n + 1 for r in flags.collect())


def test_coverage_counts_uploads_without_text(spark, tmp_path):
    uploads = [(1, 7, 1, "scan.pdf", dt.datetime(2024, 5, 2), 1, None)]
    spark.createDataFrame(uploads, "doc_id BIGINT, account_id BIGINT, upload_batch BIGINT, file_name STRING, uploaded_at TIMESTAMP, page_count INT, byte_size BIGINT").write.parquet(str(tmp_path / "statement_uploads.parquet"))
    spark.createDataFrame([(1, 1, None)], "doc_id BIGINT, page_no INT, page_text STRING").write.parquet(str(tmp_path / "statement_pages.parquet"))
    found = [tuple(r) for r in statements.parse_coverage_trend(spark, str(tmp_path)).collect()]
    assert found == [(7, dt.date(2024, 5, 1), 0, 0, None)]
