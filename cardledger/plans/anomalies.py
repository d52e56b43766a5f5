"""Anomaly jobs over the stored charge ledger: features, baselines, flags and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import anomalies as A
from cardledger.operators.isolation_forest import raw_scores
from cardledger.operators.joins import join_lookup
from cardledger.plans.store import added_charges
from cardledger.session import checkpoint_dir
from cardledger.sources import tables

PASSTHROUGH = ["trans_date", "description", "category", "amount"]


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.clean_ledger(tables.charge_ledger(spark, tables_dir))


def clean_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored charges with a transaction date and an amount, as the models read them."""
    return _clean(spark, tables_dir)


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment batch with standard names and the default category and description columns."""
    return A.standardize_columns(tables.payment_batch(spark, tables_dir))


def merchant_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant key each stored charge is compared within."""
    return tables.charge_ledger(spark, tables_dir).select("entry_id", "account_id", A.merchant_key().alias("merchant"))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day of month, day of week and month of each cleaned charge."""
    return A.calendar_features(_clean(spark, tables_dir)).select("entry_id", "day_of_month", "day_of_week", "month")


def log_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scaled amount of each cleaned charge, 0 for amounts of -1 or less."""
    return _clean(spark, tables_dir).select("entry_id", A.log_amount().alias("log_amount"))


def amount_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median amount per account by category, merchant key and overall."""
    return A.amount_medians(_clean(spark, tables_dir))


def approx_amount_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate medians from mergeable quantile sketches, for very large accounts."""
    return A.amount_medians(_clean(spark, tables_dir), exact=False, accuracy=1000)


def _deviations(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return A.with_deviations(clean, A.amount_medians(clean))


def category_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each cleaned charge from its category's median in its account."""
    return _deviations(spark, tables_dir).select("entry_id", "account_id", "cat_median", "cat_median_delta")


def merchant_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of each cleaned charge from its merchant key's median in its account."""
    return _deviations(spark, tables_dir).select("entry_id", "account_id", "merch_median", "merch_median_delta")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.anomaly_features(_clean(spark, tables_dir))


def anomaly_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven model features of every cleaned charge."""
    f = _features(spark, tables_dir)
    return f.select("entry_id", "account_id", F.col("amount_f").alias("amount"), *A.FEATURES[1:])


def _stand_in_flags(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    """Flags from the stand-in score -|category deviation|, accounts with enough rows."""
    clean = _clean(spark, tables_dir)
    devs = A.with_deviations(clean, A.amount_medians(clean))
    eligible = A.eligible_groups(clean)
    scored = join_lookup(devs, eligible.select("account_id"), ["account_id"], "left_semi").withColumn(
        "raw", -F.abs(F.col("cat_median_delta"))
    )
    checkpoint_dir(spark)
    # The quantile and the flags both read the scores; compute the baselines once.
    scored = scored.select("entry_id", "account_id", *PASSTHROUGH, "raw").checkpoint(eager=True)
    return A.flag_by_contamination(scored, exact=exact)


def flag_by_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred scores and flags at the exact 3% quantile of each account's stand-in score."""
    return _stand_in_flags(spark, tables_dir, exact=True).select(
        "entry_id", "account_id", "amount", "anomaly_score", "is_anomaly"
    )


def approx_contamination_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same flags with a sketch-based quantile threshold, for very large accounts."""
    return _stand_in_flags(spark, tables_dir, exact=False).select(
        "entry_id", "account_id", "amount", "anomaly_score", "is_anomaly"
    )


def _top(flagged: DataFrame) -> DataFrame:
    return A.top_anomalies(flagged).select(
        "account_id", "rank", "entry_id", "trans_date", "description", "category", "amount", "anomaly_score"
    )


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's fifty lowest-scored flagged charges (stand-in score)."""
    return _top(_stand_in_flags(spark, tables_dir, exact=True))


def anomaly_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged count and spend per account (stand-in score)."""
    return A.anomaly_kpis(_clean(spark, tables_dir), _stand_in_flags(spark, tables_dir, exact=True))


def scored_charges(clean: DataFrame, contamination: float = A.CONTAMINATION) -> DataFrame:
    """Isolation-forest scores and flags of every cleaned charge of accounts with enough rows."""
    feats = A.anomaly_features(clean).drop("amount").withColumnRenamed("amount_f", "amount")
    model_features = A.FEATURES
    eligible = A.eligible_groups(clean)
    checkpoint_dir(clean.sparkSession)
    # The forest is the costly step; its scores feed both the quantile and the flags.
    raw = raw_scores(feats, model_features, eligible, ["account_id"]).checkpoint(eager=True)
    # Flagged before they meet the charges, so the large join runs once.
    flags = A.flag_by_contamination(raw.select("entry_id", "account_id", "raw"), contamination=contamination)
    return clean.select("entry_id", "account_id", *PASSTHROUGH).join(flags.drop("account_id"), "entry_id")


def detect_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Isolation-forest scores and flags of every cleaned charge, per account."""
    return scored_charges(_clean(spark, tables_dir)).select(
        "entry_id", "account_id", *PASSTHROUGH, "anomaly_score", "is_anomaly"
    )


def scored_incoming(clean: DataFrame, incoming: DataFrame, contamination: float = A.CONTAMINATION) -> DataFrame:
    """Scores of ``incoming`` charges by the forest of their account's stored ones.

    Medians, forest and threshold come from the stored charges alone, so a
    score does not depend on what else arrives. Charges without date or amount,
    and those of accounts with few stored charges, are left out.
    """
    by = ["account_id"]
    checkpoint_dir(clean.sparkSession)
    medians = A.amount_medians(clean).checkpoint()
    stored = A.anomaly_features(clean, medians=medians).withColumn("is_new", F.lit(False))
    new = A.anomaly_features(A.clean_ledger(incoming), medians=medians)
    # Batches may count their rows alike, so the scores are joined back by an id of their own.
    new = new.withColumns({"is_new": F.lit(True), "entry_id": F.monotonically_increasing_id()}).checkpoint()
    model = ["entry_id", "is_new", *by, F.col("amount_f").alias("amount"), *A.FEATURES[1:]]
    feats = stored.select(*model).unionByName(new.select(*model))
    raw = raw_scores(feats, A.FEATURES, A.eligible_groups(clean), by).checkpoint()
    threshold = A.group_quantile(raw.where("not is_new"), "raw", contamination)
    scores = raw.where("is_new").select("entry_id", "raw")
    return (
        join_lookup(new.join(scores, "entry_id"), threshold, by)
        .withColumn("anomaly_score", F.col("raw") - F.col("q"))
        .withColumn("is_anomaly", F.col("anomaly_score") < 0)
    )


def incoming_charge_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How unusual each charge of the incoming batch is that the ledger does not hold yet."""
    return scored_incoming(_clean(spark, tables_dir), added_charges(spark, tables_dir)).select(
        "account_id", "row_hash", "seq", *PASSTHROUGH, "cat_median_delta", "merch_median_delta", "anomaly_score", "is_anomaly"
    )


def anomaly_review(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Score once, then derive the review list and the KPIs from the same scores.

    The flagged charges, which both outputs read, are checkpointed, so they see
    one model run; the KPIs (one row per account) are materialised as well.
    """
    checkpoint_dir(clean.sparkSession)
    flagged = scored_charges(clean).where("is_anomaly").checkpoint(eager=True)
    kpis = A.anomaly_kpis(clean, flagged).checkpoint(eager=True)
    return _top(flagged), kpis


def anomaly_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's fifty most suspicious flagged charges by isolation forest."""
    top, _kpis = anomaly_review(_clean(spark, tables_dir))
    return top


# DuckDB SQL for the exactly stated anomaly inputs, over
# views named after the tables. Tests compare the Spark queries with these.

CLEAN_LEDGER_SQL = """
SELECT * FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL
"""

CALENDAR_FEATURES_SQL = """
SELECT entry_id, CAST(day(trans_date) AS INTEGER) AS day_of_month,
       CAST(isodow(trans_date) - 1 AS INTEGER) AS day_of_week, CAST(month(trans_date) AS INTEGER) AS month
FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL
"""

LOG_AMOUNT_SQL = """
SELECT entry_id, CASE WHEN amount > -1 THEN ln(1 + CAST(amount AS DOUBLE)) ELSE 0.0 END AS log_amount
FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL
"""

CATEGORY_MEDIANS_SQL = """
SELECT account_id, 'category' AS level, category AS group_key,
       median(CAST(amount AS DOUBLE)) AS median_amount, count(*) AS rows
FROM charge_ledger
WHERE trans_date IS NOT NULL AND amount IS NOT NULL AND category IS NOT NULL
GROUP BY 1, 3
UNION ALL
SELECT account_id, 'all', NULL, median(CAST(amount AS DOUBLE)), count(*)
FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL
GROUP BY 1
"""

CATEGORY_DEVIATION_SQL = """
WITH c AS (SELECT * FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL),
     cat AS (SELECT account_id, category, median(CAST(amount AS DOUBLE)) AS m
             FROM c WHERE category IS NOT NULL GROUP BY 1, 2),
     allm AS (SELECT account_id, median(CAST(amount AS DOUBLE)) AS m FROM c GROUP BY 1)
SELECT c.entry_id, c.account_id, coalesce(cat.m, allm.m) AS cat_median,
       CAST(c.amount AS DOUBLE) - coalesce(cat.m, allm.m) AS cat_median_delta
FROM c LEFT JOIN cat ON c.account_id = cat.account_id AND c.category = cat.category
       JOIN allm ON c.account_id = allm.account_id
"""

FLAG_BY_CONTAMINATION_SQL = """
WITH c AS (SELECT * FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL),
     big AS (SELECT account_id FROM c GROUP BY 1 HAVING count(*) >= 30),
     cat AS (SELECT account_id, category, median(CAST(amount AS DOUBLE)) AS m
             FROM c WHERE category IS NOT NULL GROUP BY 1, 2),
     allm AS (SELECT account_id, median(CAST(amount AS DOUBLE)) AS m FROM c GROUP BY 1),
     s AS (SELECT c.entry_id, c.account_id, c.amount,
                  -abs(CAST(c.amount AS DOUBLE) - coalesce(cat.m, allm.m)) AS raw
           FROM c LEFT JOIN cat ON c.account_id = cat.account_id AND c.category = cat.category
                  JOIN allm ON c.account_id = allm.account_id
           WHERE c.account_id IN (SELECT account_id FROM big)),
     q AS (SELECT account_id, quantile_cont(raw, 0.03) AS q FROM s GROUP BY 1)
SELECT s.entry_id, s.account_id, s.amount, s.raw - q.q AS anomaly_score, s.raw - q.q < 0 AS is_anomaly
FROM s JOIN q USING (account_id)
"""

MERCHANT_KEY_SQL = """
SELECT entry_id, account_id,
       left(split_part(replace(upper(coalesce(description, '')), 'ẞ', 'SS'), chr(10), 1), 30) AS merchant
FROM charge_ledger
"""

STANDARDIZE_COLUMNS_SQL = "SELECT *, 'Uncategorized' AS category FROM payment_batch"

_CLEAN_SQL = "SELECT * FROM charge_ledger WHERE trans_date IS NOT NULL AND amount IS NOT NULL"
_MERCHANT_SQL = "left(split_part(replace(upper(coalesce(description, '')), 'ẞ', 'SS'), chr(10), 1), 30)"

AMOUNT_MEDIANS_SQL = (
    "WITH c AS (" + _CLEAN_SQL + ") "
    "SELECT account_id, 'category' AS level, category AS group_key, median(CAST(amount AS DOUBLE)) AS median_amount, "
    "count(*) AS rows FROM c WHERE category IS NOT NULL GROUP BY 1, 3 "
    "UNION ALL SELECT account_id, 'merchant', " + _MERCHANT_SQL + ", median(CAST(amount AS DOUBLE)), count(*) "
    "FROM c GROUP BY 1, 3 "
    "UNION ALL SELECT account_id, 'all', NULL, median(CAST(amount AS DOUBLE)), count(*) FROM c GROUP BY 1"
)

_FEATURES_SQL = (
    "WITH c AS (SELECT *, " + _MERCHANT_SQL + " AS merchant FROM (" + _CLEAN_SQL + ")), "
    "cat AS (SELECT account_id, category, median(CAST(amount AS DOUBLE)) AS m FROM c "
    "WHERE category IS NOT NULL GROUP BY 1, 2), "
    "mer AS (SELECT account_id, merchant, median(CAST(amount AS DOUBLE)) AS m FROM c GROUP BY 1, 2), "
    "allm AS (SELECT account_id, median(CAST(amount AS DOUBLE)) AS m FROM c GROUP BY 1) "
    "SELECT c.*, coalesce(cat.m, allm.m) AS cat_median, mer.m AS merch_median FROM c "
    "LEFT JOIN cat ON c.account_id = cat.account_id AND c.category = cat.category "
    "JOIN mer ON c.account_id = mer.account_id AND c.merchant = mer.merchant "
    "JOIN allm ON c.account_id = allm.account_id"
)

MERCHANT_DEVIATION_SQL = (
    "WITH f AS (" + _FEATURES_SQL + ") SELECT entry_id, account_id, merch_median, "
    "CAST(amount AS DOUBLE) - merch_median AS merch_median_delta FROM f"
)

ANOMALY_FEATURES_SQL = (
    "WITH f AS (" + _FEATURES_SQL + ") SELECT entry_id, account_id, CAST(amount AS DOUBLE) AS amount, "
    "CASE WHEN amount > -1 THEN ln(1 + CAST(amount AS DOUBLE)) ELSE 0.0 END AS log_amount, "
    "CAST(day(trans_date) AS DOUBLE) AS day_of_month, CAST(isodow(trans_date) - 1 AS DOUBLE) AS day_of_week, "
    "CAST(month(trans_date) AS DOUBLE) AS month, CAST(amount AS DOUBLE) - cat_median AS cat_median_delta, "
    "CAST(amount AS DOUBLE) - merch_median AS merch_median_delta FROM f"
)

_FLAGS_WITH_ROWS_SQL = (
    "WITH f AS (" + _FEATURES_SQL + "), big AS (SELECT account_id FROM f GROUP BY 1 HAVING count(*) >= 30), "
    "s AS (SELECT entry_id, account_id, trans_date, description, category, amount, "
    "-abs(CAST(amount AS DOUBLE) - cat_median) AS raw FROM f WHERE account_id IN (SELECT account_id FROM big)), "
    "q AS (SELECT account_id, quantile_cont(raw, 0.03) AS q FROM s GROUP BY 1) "
    "SELECT s.*, s.raw - q.q AS anomaly_score, s.raw - q.q < 0 AS is_anomaly FROM s JOIN q USING (account_id)"
)

TOP_ANOMALIES_SQL = (
    "WITH g AS (" + _FLAGS_WITH_ROWS_SQL + "), r AS (SELECT *, row_number() OVER (PARTITION BY account_id "
    "ORDER BY anomaly_score, entry_id) AS rank FROM g WHERE is_anomaly) "
    "SELECT account_id, CAST(rank AS INTEGER) AS rank, entry_id, trans_date, description, category, amount, "
    "anomaly_score FROM r WHERE rank <= 50"
)

ANOMALY_KPIS_SQL = (
    "WITH g AS (" + _FLAGS_WITH_ROWS_SQL + "), c AS (" + _CLEAN_SQL + "), "
    "base AS (SELECT account_id, count(*) AS n, sum(amount) AS total FROM c GROUP BY 1), "
    "fl AS (SELECT account_id, count(*) AS flagged, sum(amount) AS flagged_amount FROM g WHERE is_anomaly GROUP BY 1) "
    "SELECT base.account_id, coalesce(fl.flagged, 0) AS flagged, "
    "coalesce(fl.flagged, 0) * 100.0 / base.n AS pct_rows, "
    "CAST(coalesce(fl.flagged_amount, 0) AS DECIMAL(28,2)) AS flagged_amount, "
    "CASE WHEN base.total <> 0 THEN CAST(coalesce(fl.flagged_amount, 0) AS DOUBLE) * 100.0 "
    "/ CAST(base.total AS DOUBLE) ELSE 0.0 END AS pct_amount "
    "FROM base LEFT JOIN fl USING (account_id)"
)
