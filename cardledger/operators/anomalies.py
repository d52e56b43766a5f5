"""Features, baselines and contamination flags for unusual-charge detection.

All per-account baselines are grouped aggregations joined back to the rows
(never windows over an account, which would put a large account in one
task). Joins go through ``join_lookup``, which leaves it to adaptive execution
to broadcast a baseline table that is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import rules
from cardledger.operators.joins import join_lookup
from cardledger.operators.ordering import top_per_group
from cardledger.session import checkpoint_dir

BY = ["account_id"]
CONTAMINATION = 0.03
MIN_ROWS = 30
TOP_FLAGGED = 50
#: Accuracy of the sketch that narrows an exact quantile down.
NEAR = 10_000
FEATURES = ["amount", "log_amount", "day_of_month", "day_of_week", "month", "cat_median_delta", "merch_median_delta"]


def standardize_columns(df: DataFrame) -> DataFrame:
    """Lower-case names with spaces as underscores; add default category and description columns."""
    out = df.toDF(*[c.lower().replace(" ", "_") for c in df.columns])
    if "category" not in out.columns:
        out = out.withColumn("category", F.lit(rules.DEFAULT_CATEGORY))
    if "description" not in out.columns:
        out = out.withColumn("description", F.lit(rules.DEFAULT_DESCRIPTION))
    return out


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Rows with a readable transaction date and amount; text columns are coerced first."""
    types = dict(ledger.dtypes)
    out = ledger
    if types.get("trans_date") == "string":
        out = out.withColumn("trans_date", F.col("trans_date").try_cast("date"))
    if types.get("amount") == "string":
        out = out.withColumn("amount", F.col("amount").try_cast("decimal(18,2)"))
    return out.filter(F.col("trans_date").isNotNull() & F.col("amount").isNotNull())


def merchant_key(description: str = "description") -> Column:
    """Upper-cased description up to its first newline, first 30 characters; null as ''."""
    first_line = F.substring_index(F.upper(F.coalesce(F.col(description), F.lit(""))), "\n", 1)
    return F.left(first_line, F.lit(rules.MODEL_MERCHANT_KEY_CHARS))


def calendar_features(df: DataFrame) -> DataFrame:
    """Day of month, day of week (Monday 0) and month of ``trans_date``."""
    return df.withColumns(
        {
            "day_of_month": F.dayofmonth("trans_date"),
            "day_of_week": F.weekday("trans_date"),
            "month": F.month("trans_date"),
        }
    )


def log_amount(amount: str = "amount") -> Column:
    """ln(1 + amount) above -1, else 0.0."""
    a = F.col(amount).cast("double")
    return F.when(a > -1, F.log1p(a)).otherwise(F.lit(0.0))


def amount_medians(clean: DataFrame, by: list[str] = BY, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Median amount per group at three levels: category, merchant key and all rows.

    ``exact`` reads the median from a histogram of each group's amounts: rows
    are counted per (group, amount) with partial aggregation, and a running
    count over the group's distinct amounts finds the one or two middle values
    (averaged for an even count). Work per group is bounded by its distinct
    amounts, which are cent values, never by its rows. Otherwise an
    approximate quantile sketch whose rank error is at most rows / accuracy.
    """
    levels = F.array(
        F.struct(F.lit("category").alias("level"), F.col("category").alias("group_key")),
        F.struct(F.lit("merchant").alias("level"), merchant_key().alias("group_key")),
        F.struct(F.lit("all").alias("level"), F.lit(None).cast("string").alias("group_key")),
    )
    keyed = (
        clean.select(*by, F.col("amount").cast("double").alias("a"), F.explode(levels).alias("g"))
        .select(*by, "g.level", "g.group_key", "a")
        .filter(~((F.col("level") == "category") & F.col("group_key").isNull()))
    )
    group = [*by, "level", "group_key"]
    if not exact:
        return keyed.groupBy(*group).agg(
            F.percentile_approx("a", 0.5, accuracy).cast("double").alias("median_amount"),
            F.count(F.lit(1)).alias("rows"),
        )
    hist = keyed.groupBy(*group, "a").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*group).orderBy("a")
    hist = hist.withColumns(
        {
            "cum": F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
            "n": F.sum("c").over(Window.partitionBy(*group)),
        }
    )
    k1 = F.floor((F.col("n") - 1) / 2) + 1
    k2 = F.ceil((F.col("n") - 1) / 2) + 1
    covers = lambda k: (F.col("cum") - F.col("c") < k) & (k <= F.col("cum"))
    return hist.filter(covers(k1) | covers(k2)).groupBy(*group).agg(
        ((F.max(F.when(covers(k1), F.col("a"))) + F.max(F.when(covers(k2), F.col("a")))) / 2).alias("median_amount"),
        F.first("n").alias("rows"),
    )


def with_deviations(clean: DataFrame, medians: DataFrame, by: list[str] = BY) -> DataFrame:
    """Add category and merchant medians and the amount's distance from each.

    A null category takes the group's overall median; categories match
    exactly (case and padding kept). The medians (one row per group and key)
    are checkpointed once, since all three levels are read from them.
    """
    checkpoint_dir(clean.sparkSession)
    medians = medians.checkpoint(eager=True)
    cat = medians.filter(F.col("level") == "category").select(
        *by, F.col("group_key").alias("category"), F.col("median_amount").alias("_cat_median")
    )
    mer = medians.filter(F.col("level") == "merchant").select(
        *by, F.col("group_key").alias("merchant"), F.col("median_amount").alias("merch_median")
    )
    overall = medians.filter(F.col("level") == "all").select(*by, F.col("median_amount").alias("_all_median"))
    rows = clean.withColumn("merchant", merchant_key())
    rows = join_lookup(rows, cat, [*by, "category"], "left")
    rows = join_lookup(rows, mer, [*by, "merchant"], "left")
    rows = join_lookup(rows, overall, by, "left")
    amount = F.col("amount").cast("double")
    return rows.withColumns(
        {
            "cat_median": F.coalesce(F.col("_cat_median"), F.col("_all_median")),
            "merch_median": F.coalesce(F.col("merch_median"), F.col("_all_median")),
        }
    ).withColumns(
        {
            "cat_median_delta": amount - F.col("cat_median"),
            "merch_median_delta": amount - F.col("merch_median"),
        }
    ).drop("_cat_median", "_all_median")


def anomaly_features(clean: DataFrame, by: list[str] = BY, medians: DataFrame | None = None) -> DataFrame:
    """The seven unscaled model features of every cleaned row, missing values as 0.0.

    Keeps the row's other columns next to the features.
    """
    medians = medians if medians is not None else amount_medians(clean, by)
    rows = calendar_features(with_deviations(clean, medians, by)).withColumn("log_amount", log_amount())
    feats = {f: F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in FEATURES if f != "amount"}
    feats["amount_f"] = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    return rows.withColumns(feats)


def eligible_groups(clean: DataFrame, by: list[str] = BY, min_rows: int = MIN_ROWS) -> DataFrame:
    """Groups with at least ``min_rows`` cleaned rows, with their row count ``n``."""
    return clean.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_rows)


def group_quantile(df: DataFrame, value: str, p: float, by: list[str] = BY, exact: bool = True,
                   accuracy: int = 100000) -> DataFrame:
    """Quantile ``p`` of ``value`` per group, as column ``q``; null values do not count.

    Exact: the two neighbouring values around position (n - 1) * p, linearly
    interpolated. A mergeable sketch gives a narrow range that holds them; only
    values in it are told apart, those outside are counted. So neither a sort nor
    a task holds a whole group. Approximate: the sketch's own quantile.
    """
    if not exact:
        return df.groupBy(*by).agg(F.percentile_approx(F.col(value), p, accuracy).alias("q"))
    margin = 4 / NEAR
    ends = F.array(F.lit(max(p - margin, 0.0)), F.lit(min(p + margin, 1.0)))
    rows = df.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"))
    ranges = rows.groupBy(*by).agg(F.count("*").alias("_n"), F.percentile_approx("_v", ends, NEAR).alias("_ends"))
    side = F.when(F.col("_v") < F.col("_ends")[0], -1).when(F.col("_v") > F.col("_ends")[1], 1).otherwise(0)
    values = (
        join_lookup(rows, ranges, by)
        .withColumn("_side", side)
        .groupBy(*by, "_n", "_side", F.when(F.col("_side") == 0, F.col("_v")).alias("_at"))
        # Of the values on either side, the one next to the range is known.
        .agg(F.count("*").alias("_rows"), F.when(F.col("_side") < 0, F.max("_v")).otherwise(F.min("_v")).alias("_v"))
    )
    until = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_side", "_at"))
    placed = values.withColumn("_until", until).withColumns({
        "_first": F.when(F.col("_side") < 0, F.col("_until") - 1).otherwise(F.col("_until") - F.col("_rows")),
        "_last": F.when(F.col("_side") > 0, F.col("_until") - F.col("_rows")).otherwise(F.col("_until") - 1),
    })
    h = (F.col("_n") - 1) * F.lit(p)
    low = F.floor(h).cast("long")
    high = F.least(low + 1, F.col("_n") - 1)
    missed = F.raise_error(F.lit("the quantile lies outside its sketched range"))
    found = placed.groupBy(*by, "_n").agg(
        F.max(F.when(low.between(F.col("_first"), F.col("_last")), F.col("_v"))).alias("_low"),
        F.max(F.when(high.between(F.col("_first"), F.col("_last")), F.col("_v"))).alias("_high"),
    )
    low_v, high_v = (F.coalesce(F.col(c), missed.cast("double")) for c in ("_low", "_high"))
    return found.select(*by, (low_v + (h - F.floor(h)) * (high_v - low_v)).alias("q"))


def flag_by_contamination(scored: DataFrame, raw: str = "raw", contamination: float = CONTAMINATION,
                          by: list[str] = BY, exact: bool = True) -> DataFrame:
    """Centre raw scores on their per-group contamination quantile and flag those below it.

    ``anomaly_score = raw - q`` and ``is_anomaly = anomaly_score < 0``.
    """
    q = group_quantile(scored, raw, contamination, by, exact=exact)
    out = join_lookup(scored, q, by)
    return out.withColumn("anomaly_score", F.col(raw) - F.col("q")).withColumn(
        "is_anomaly", F.col("anomaly_score") < 0
    ).drop("q")


def top_anomalies(flagged: DataFrame, by: list[str] = BY, k: int = TOP_FLAGGED) -> DataFrame:
    """Each group's ``k`` flagged rows with the lowest score (ties by entry_id), ranked from 1."""
    return top_per_group(
        flagged.filter("is_anomaly"), by, [F.col("anomaly_score").asc(), F.col("entry_id").asc()], k
    )


def anomaly_kpis(clean: DataFrame, flagged: DataFrame, by: list[str] = BY) -> DataFrame:
    """Flagged count and amount per group, as counts and as percentages of the cleaned rows.

    Groups without flags (for example under the minimum size) report zeros.
    """
    z = F.lit(0).cast("decimal(28,2)")
    base = clean.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("amount"), z).alias("_total")
    )
    flags = flagged.filter("is_anomaly").groupBy(*by).agg(
        F.count(F.lit(1)).alias("flagged"), F.sum("amount").alias("flagged_amount")
    )
    out = base.join(flags, by, "left").withColumns(
        {
            "flagged": F.coalesce(F.col("flagged"), F.lit(0).cast("bigint")),
            "flagged_amount": F.coalesce(F.col("flagged_amount"), z),
        }
    )
    pct_amount = F.when(
        F.col("_total") != 0, F.col("flagged_amount").cast("double") * 100.0 / F.col("_total").cast("double")
    ).otherwise(F.lit(0.0))
    return out.select(
        *by,
        "flagged",
        (F.col("flagged").cast("double") * 100.0 / F.col("_n").cast("double")).alias("pct_rows"),
        "flagged_amount",
        pct_amount.alias("pct_amount"),
    )

