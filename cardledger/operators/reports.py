"""Spend reports over charge and payment ledgers, per account.

Every report is a grouped aggregation with partial (map-side) aggregation,
so a hot account costs one combined row per task before the shuffle. Reports
that combine both ledgers union them with a tag and aggregate once, so an
account present in only one ledger keeps its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions import rules
from cardledger.functions.fingerprint import row_fingerprint
from cardledger.operators.ordering import positions_by, top_per_group

BY = ["account_id"]
# Largest k for which Spark cuts groups before the shuffle (windowGroupLimitThreshold).
GROUP_LIMIT = 1000
#: Storage ids that are ordered at a time within one date.
ID_BLOCK = 100_000
TOP_MERCHANTS = 200



def _zero_sum(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0).cast("decimal(28,2)"))


def month_start(c: str = "trans_date") -> Column:
    """First day of the date's month; null for null dates."""
    return F.trunc(F.col(c), "month")


def view_category(c: str = "category") -> Column:
    """Category as the report views group it: space-trimmed, blank as 'Uncategorized'."""
    return F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(rules.DEFAULT_CATEGORY))


def spend_totals(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Signed charge total (refunds net off, 0 if none) and charge count."""
    return charges.groupBy(*by).agg(
        _zero_sum(F.col("amount")).alias("total_spend"), F.count(F.lit(1)).alias("txn_count")
    )


def payment_totals(payments: DataFrame, by: list[str] = BY) -> DataFrame:
    """Signed payment total (0 if none) and payment count."""
    return payments.groupBy(*by).agg(
        _zero_sum(F.col("amount")).alias("total_payments"), F.count(F.lit(1)).alias("payment_count")
    )


def months_covered(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Distinct calendar months with a dated charge; 0 for only undated rows."""
    return charges.groupBy(*by).agg(F.count_distinct(month_start()).cast("bigint").alias("months_covered"))


def _tagged(charges: DataFrame, payments: DataFrame, by: list[str], extra: list[Column] | None = None) -> DataFrame:
    extra = extra or []
    c = charges.select(*by, *extra, F.col("amount"), F.lit(True).alias("_is_charge"))
    p = payments.select(*by, *extra, F.col("amount"), F.lit(False).alias("_is_charge"))
    return c.unionByName(p)


def spend_vs_payments(charges: DataFrame, payments: DataFrame, by: list[str] = BY) -> DataFrame:
    """Charge total against payment total, 0 for a ledger without rows."""
    both = _tagged(charges, payments, by)
    out = both.groupBy(*by).agg(
        _zero_sum(F.when(F.col("_is_charge"), F.col("amount"))).alias("total_spend"),
        _zero_sum(F.when(~F.col("_is_charge"), F.col("amount"))).alias("total_payments"),
    )
    return out.withColumn("diff", F.col("total_spend") - F.col("total_payments"))


def _kpis(tagged: DataFrame, by: list[str]) -> DataFrame:
    is_charge = F.col("_is_charge")
    out = tagged.groupBy(*by).agg(
        _zero_sum(F.when(is_charge, F.col("amount"))).alias("total_spend"),
        F.count_if(is_charge).alias("txn_count"),
        _zero_sum(F.when(~is_charge, F.col("amount"))).alias("total_payments"),
        F.count_distinct(F.when(is_charge, F.col("_month"))).cast("bigint").alias("months_covered"),
    )
    return out.withColumn("diff", F.col("total_spend") - F.col("total_payments"))


def dashboard_kpis(charges: DataFrame, payments: DataFrame, by: list[str] = BY) -> DataFrame:
    """Spend, charge count, payments, months covered and spend minus payments."""
    return _kpis(_tagged(charges, payments, by, [month_start().alias("_month")]), by)


def dashboard_kpis_from_entries(entries: DataFrame, by: list[str] = BY) -> DataFrame:
    """The same figures from parsed entries with a ``kind`` column."""
    tagged = entries.select(
        *by, "amount", month_start().alias("_month"), (F.col("kind") == "charge").alias("_is_charge")
    )
    return _kpis(tagged, by)


def monthly_trend(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Spend per 'yyyy-MM' label of dated charges; undated rows are left out."""
    return (
        charges.filter(F.col("trans_date").isNotNull())
        .groupBy(*by, F.date_format("trans_date", "yyyy-MM").alias("month"))
        .agg(_zero_sum(F.col("amount")).alias("spend"))
    )


def category_breakdown(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Spend per raw stored category; null categories are left out."""
    return (
        charges.filter(F.col("category").isNotNull())
        .groupBy(*by, "category")
        .agg(_zero_sum(F.col("amount")).alias("spend"))
    )


def monthly_spend(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Spend per first-of-month date; undated charges form a null month."""
    return charges.groupBy(*by, month_start().alias("month")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total_spend")
    )


def category_spend(charges: DataFrame, by: list[str] = BY, with_count: bool = False) -> DataFrame:
    """Spend per space-trimmed category, blanks as 'Uncategorized'."""
    aggs = [F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total_spend")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("txn_count"))
    return charges.groupBy(*by, view_category().alias("category")).agg(*aggs)


def account_monthly_category_spend(charges: DataFrame, by: list[str] = BY) -> DataFrame:
    """Spend and count per month (null for undated) and view category."""
    return charges.groupBy(*by, month_start().alias("month"), view_category().alias("category")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total_spend"),
        F.count(F.lit(1)).alias("txn_count"),
    )


def monthly_spend_vs_payments(charges: DataFrame, payments: DataFrame, by: list[str] = BY) -> DataFrame:
    """Per month, charges against payments; months present in either ledger."""
    both = _tagged(charges, payments, by, [month_start().alias("month")])
    out = both.groupBy(*by, "month").agg(
        _zero_sum(F.when(F.col("_is_charge"), F.col("amount"))).alias("spend"),
        _zero_sum(F.when(~F.col("_is_charge"), F.col("amount"))).alias("payments"),
    )
    return out.withColumn("diff", F.col("spend") - F.col("payments"))


def merchant_hint(c: str = "description") -> Column:
    """First 80 characters of the description, null as ''."""
    return F.left(F.coalesce(F.col(c), F.lit("")), F.lit(rules.TOP_MERCHANT_KEY_CHARS))


def top_merchants(charges: DataFrame, by: list[str] = BY, k: int = TOP_MERCHANTS) -> DataFrame:
    """Each group's ``k`` biggest merchants by spend, then count, then key."""
    per_merchant = charges.groupBy(*by, merchant_hint().alias("merchant_hint")).agg(
        F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("total_spend"),
        F.count(F.lit(1)).alias("txn_count"),
    )
    ranked = top_per_group(
        per_merchant, by,
        [F.desc("total_spend"), F.desc("txn_count"), F.asc("merchant_hint")], k,
    )
    return ranked.select(*by, "rank", "merchant_hint", "total_spend", "txn_count")


def recent_rows(ledger: DataFrame, limit: int | None = None, by: list[str] = BY,
                with_category: bool = True) -> DataFrame:
    """Rows newest first (trans_date descending, nulls first, then entry_id descending).

    ``limit`` of None or 0 keeps every row; a positive limit keeps the first
    positions of each group. The fingerprint is added as ``row_hash``.
    """
    hashed = ledger.withColumn(
        "row_hash", row_fingerprint(category="category" if with_category else None)
    )
    if limit and limit <= GROUP_LIMIT:
        order = [F.col("trans_date").desc_nulls_first(), F.col("entry_id").desc()]
        out = top_per_group(hashed, by, order, int(limit), name="position")
    else:
        # Blocks of ids divide a date with very many rows, such as that of all undated ones.
        block = F.floor(F.col("entry_id") / ID_BLOCK)
        out = positions_by(hashed, by, [F.col("trans_date"), block], [F.col("entry_id").desc()])
        out = out.filter(F.col("position") <= int(limit)) if limit else out
    cols = [*by, "position", "entry_id", "bank", "trans_date", "post_date", "description"]
    if with_category:
        cols.append("category")
    return out.select(*cols, "amount", "row_hash")
