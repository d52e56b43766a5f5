import datetime as dt
import math
from decimal import Decimal as D

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cardledger.operators import anomalies as A
from cardledger.operators import forecast as FC
from cardledger.operators.isolation_forest import drawn_places, grow_forest, path_lengths
from cardledger.operators.ordering import positions
from cardledger.plans.anomalies import scored_charges

LEDGER = (
    "entry_id BIGINT, account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, "
    "description STRING, category STRING, amount DECIMAL(18,2), stored_at TIMESTAMP"
)


def _ledger(spark, rows):
    full = [(i + 1, acc, "CIBC", d, d, desc, cat, amt, None) for i, (acc, d, desc, cat, amt) in enumerate(rows)]
    return spark.createDataFrame(full, LEDGER)


def test_log_amount_edges(spark):
    df = spark.createDataFrame([(D("0"),), (D("-0.50"),), (D("-1"),), (D("-45"),)], "amount DECIMAL(18,2)")
    got = [r.x for r in df.select(A.log_amount().alias("x")).collect()]
    assert got[0] == 0.0 and abs(got[1] - math.log(0.5)) < 1e-9 and got[2] == 0.0 and got[3] == 0.0


def test_category_deviation_falls_back_to_overall_median(spark):
    d = dt.date(2024, 1, 1)
    clean = _ledger(spark, [(1, d, "X", "A", D("10")), (1, d, "Y", "A", D("20")), (1, d, "Z", None, D("100"))])
    out = A.with_deviations(clean, A.amount_medians(clean)).orderBy("entry_id").collect()
    assert [r.cat_median_delta for r in out] == [-5.0, 5.0, 80.0]


def test_merchant_key_stops_at_newline_and_upper_cases(spark):
    df = spark.createDataFrame([("straße shop\nline two",), (None,), ("x" * 40,)], "description STRING")
    got = [r.m for r in df.select(A.merchant_key().alias("m")).collect()]
    assert got == ["STRASSE SHOP", "", "X" * 30]


def test_kpis_percentages(spark):
    d = dt.date(2024, 1, 1)
    clean = _ledger(spark, [(1, d, "A", "c", D("10")), (1, d, "B", "c", D("30")), (1, d, "C", "c", D("60"))])
    flagged = clean.withColumn("is_anomaly", F.col("entry_id") == 3)
    k = A.anomaly_kpis(clean, flagged).collect()[0]
    assert k.flagged == 1 and abs(k.pct_rows - 100 / 3) < 1e-9
    assert k.flagged_amount == D("60.00") and abs(k.pct_amount - 60.0) < 1e-9


def test_positions_equal_brute_force_with_a_hot_group(spark):
    rng = np.random.default_rng(3)
    acc = np.where(rng.random(3000) < 0.5, 7, rng.integers(1, 20, 3000))
    pdf = pd.DataFrame({"account_id": acc, "v": rng.integers(0, 50, 3000), "entry_id": np.arange(3000)})
    df = spark.createDataFrame(pdf)
    got = positions(df, ["account_id"], [F.col("v").desc(), F.col("entry_id").asc()], num_partitions=6).toPandas()
    pdf = pdf.sort_values(["account_id", "v", "entry_id"], ascending=[True, False, True])
    pdf["want"] = pdf.groupby("account_id").cumcount() + 1
    merged = got.merge(pdf[["entry_id", "want"]], on="entry_id")
    assert len(merged) == 3000 and (merged["position"] == merged["want"]).all()


def test_quantile_matches_numpy(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"account_id": rng.integers(1, 4, 500), "raw": rng.normal(size=500),
                        "entry_id": np.arange(500)})
    got = {r.account_id: r.q for r in A.group_quantile(spark.createDataFrame(pdf), "raw", 0.03).collect()}
    for acc, grp in pdf.groupby("account_id"):
        assert abs(got[acc] - np.quantile(grp["raw"], 0.03)) < 1e-12


def test_quantile_of_a_hot_group_with_ties(spark):
    rng = np.random.default_rng(6)
    n = 120_000
    pdf = pd.DataFrame({"account_id": np.where(rng.random(n) < 0.5, 1, rng.integers(2, 400, n)), "raw": np.round(rng.normal(size=n), 3) ** 3})
    pdf.loc[pdf.account_id == 5, "raw"] = 1.0
    pdf = pd.concat([pdf, pd.DataFrame({"account_id": [999, 1000, 1000], "raw": [2.0, 1.0, 5.0]})])
    for p in (0.0, 0.03, 0.5, 1.0):
        frame = A.group_quantile(spark.createDataFrame(pdf), "raw", p)
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert "rangepartitioning" not in plan
        got = {r.account_id: r.q for r in frame.collect()}
        for account, group in pdf.groupby("account_id"):
            assert abs(got[account] - np.quantile(group["raw"], p)) < 1e-12


def _charges(n, outliers, account=1):
    """Invented charges; the first ``outliers`` rows are 100 times the usual amount."""
    rng = np.random.default_rng(11)
    base = dt.date(2023, 1, 1)
    rows = []
    for i in range(n):
        amt = D(str(round(float(rng.uniform(5, 60)), 2)))
        if i < outliers:
            amt = amt * 100
        d = base + dt.timedelta(days=int(rng.integers(0, 365)))
        rows.append((account, d, f"SHOP {i % 7}", ["Retail", "Grocery", None][i % 3], amt))
    return rows


def test_isolation_forest_guard_and_planted_outliers(spark):
    small = _charges(29, 0) + [(1, None, "UNDATED", "Retail", D("5.00"))] * 5
    assert scored_charges(A.clean_ledger(_ledger(spark, small))).count() == 0
    rows = _charges(1000, 10, account=2) + _charges(30, 0, account=3)
    scored = scored_charges(A.clean_ledger(_ledger(spark, rows)))
    per = {r.account_id: (r.n, r.f) for r in scored.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("f")).collect()}
    assert per[3][0] == 30
    n, flagged = per[2]
    assert n == 1000 and flagged <= math.ceil(0.03 * n)
    lowest = scored.filter("account_id = 2").orderBy("anomaly_score").limit(10).collect()
    assert sum(1 for r in lowest if r.amount >= D("500")) >= 8
    assert all(r.anomaly_score < 0 for r in scored.filter("is_anomaly").collect())


def test_rows_that_grew_a_tree_keep_the_leaf_they_ended_in():
    rng = np.random.default_rng(13)
    x = np.column_stack([rng.normal(size=300), rng.integers(0, 7, 300), np.ones(300)]).astype(np.float32)
    x[:40] = x[0]
    for n in (30, 256, 300):
        places = drawn_places(1, n, 20, 256, 42)
        forest, ended = grow_forest(x[:n], places, np.random.default_rng(1))
        assert sorted(ended[0]) == sorted((places + np.arange(20)[:, None] * n).ravel())
        assert (path_lengths(x[:n], *forest, ended) == path_lengths(x[:n], *forest)).all()


def _series(spark, values):
    rows = []
    for i, v in enumerate(values):
        year, month = 2020 + i // 12, i % 12 + 1
        rows.append((1, dt.date(year, month, 1), float(v)))
    return spark.createDataFrame(rows, "account_id BIGINT, ds DATE, y DOUBLE")


def test_smoothing_reaches_across_gaps(spark):
    d = [dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 5, 5), dt.date(2024, 6, 5)]
    clean = _ledger(spark, [(1, x, "S", "c", D(v)) for x, v in zip(d, ["100", "200", "600", "100"])])
    got = [r.y for r in FC.smoothed_spend(clean).orderBy("ds").collect()]
    assert got == [100.0, 150.0, 300.0, 300.0]


def test_forecast_constant_series(spark):
    cal = FC.forecast_calendar(_series(spark, [100.0] * 36), horizon=4)
    out = FC.forecast_spend(cal).orderBy("ds").collect()
    assert len(out) == 40
    for r in out:
        assert abs(r.yhat - 100.0) < 1.0
        assert 0 <= r.yhat_lower <= r.yhat <= r.yhat_upper
    assert out[-1].y is None and out[-1].n_months == 36


def test_forecast_recovers_yearly_pattern(spark):
    values = [1000 + 200 * math.sin(2 * math.pi * (i % 12) / 12) for i in range(48)]
    series = _series(spark, values)
    cal = FC.forecast_calendar(series, horizon=4)
    out = FC.forecast_spend(cal).orderBy("ds").collect()
    future = [r for r in out if r.y is None]
    assert len(future) == 4
    for k, r in enumerate(future):
        want = values[(48 + k) % 12]
        assert abs(r.yhat - want) / want < 0.05


def test_forecast_skips_short_histories(spark):
    cal = FC.forecast_calendar(_series(spark, [5.0]), horizon=3)
    assert FC.forecast_spend(cal).count() == 0
    assert FC.forecast_calendar(_series(spark, [5.0, 6.0]), horizon=0).count() == 2


def test_merchant_medians_equal_a_plain_grouping(spark, data_root):
    import os

    from cardledger.plans import anomalies as P

    clean = P.clean_ledger(spark, os.path.join(data_root, "odd"))
    got = A.amount_medians(clean).filter("level = 'merchant'").select("account_id", "group_key", "median_amount", "rows")
    want = clean.groupBy("account_id", A.merchant_key().alias("group_key")).agg(
        F.median(F.col("amount").cast("double")).alias("median_amount"), F.count(F.lit(1)).alias("rows")
    )
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_approx_medians_within_rank_tolerance(spark, data_root):
    import os

    from cardledger.plans import anomalies as P

    clean = P.clean_ledger(spark, os.path.join(data_root, "odd"))
    approx = A.amount_medians(clean, exact=False, accuracy=1000).filter("level = 'all'")
    rows = clean.select("account_id", F.col("amount").cast("double").alias("a"))
    ranks = rows.join(approx.select("account_id", "median_amount", "rows"), "account_id").groupBy(
        "account_id", "rows").agg(
        F.count_if(F.col("a") < F.col("median_amount")).alias("lt"),
        F.count_if(F.col("a") <= F.col("median_amount")).alias("le"),
    )
    for r in ranks.collect():
        slack = 0.01 * r.rows + 1
        assert r.lt - slack <= r.rows / 2 <= r.le + slack


def test_dense_ids_are_consecutive(spark):
    from cardledger.operators.ordering import dense_ids

    df = spark.range(0, 1000, numPartitions=7).filter("id % 3 <> 0").checkpoint()
    numbered, n = dense_ids(df, 101)
    ids = sorted(r.entry_id for r in numbered.collect())
    assert n == len(ids) and ids == list(range(101, 101 + n))


def test_review_list_and_kpis_share_one_scoring(spark):
    from cardledger.plans.anomalies import anomaly_review

    clean = A.clean_ledger(_ledger(spark, _charges(400, 8, account=5)))
    top, kpis = anomaly_review(clean)
    k = kpis.collect()[0]
    listed = top.collect()
    assert k.flagged == len(listed) and len(listed) <= 50
    assert sorted(r.rank for r in listed) == list(range(1, len(listed) + 1))
    assert all(r.anomaly_score < 0 for r in listed)
