"""Which payments settle which charges, and which purchase a refund belongs to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.operators.joins import join_lookup


def _owed(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Dated rows of both ledgers: what the account owes more (above 0) or less by each."""
    columns = ["entry_id", "account_id", "trans_date"]
    return (
        charges.select(*columns, F.lit(0).alias("ledger"), F.col("amount").alias("owed"))
        .unionByName(payments.select(*columns, F.lit(1).alias("ledger"), (-F.col("amount")).alias("owed")))
        .where("trans_date is not null and owed <> 0")
        .withColumn("owed", F.col("owed").cast("decimal(28,2)"))
    )


def payoff_dates(charges: DataFrame, payments: DataFrame) -> DataFrame:
    """For each charge the day by which the account's credits had paid for it, oldest debts first.

    Sums run along an account's days, then along the debts of one day, so no
    task holds more than one account's days or one day's debts. Each credit is
    taken to the days whose debts it pays, which are few in all: it starts
    where the one before it ended.
    """
    rows = _owed(charges, payments)
    daily = rows.groupBy("account_id", "trans_date").agg(
        F.sum(F.greatest("owed", F.lit(0))).alias("debt"), F.sum(F.greatest(-F.col("owed"), F.lit(0))).alias("credit")
    )
    account = Window.partitionBy("account_id")
    along = account.orderBy("trans_date")
    sums = daily.select(
        "account_id", "trans_date", "debt", "credit", F.sum("debt").over(along).alias("debts"),
        F.sum("credit").over(along).alias("credits"), F.sum("credit").over(account).alias("all_credits"),
    )
    # Days with debts and days with credits in one row of amounts: the days before a credit's amount are those it outlasts.
    common = ["account_id", "trans_date", "all_credits"]
    steps = sums.where("debt > 0").select(*common, "debt", F.col("debts").alias("reach"), F.lit(1).alias("is_debt")).unionByName(
        sums.where("credit > 0").select(*common, F.lit(None).cast("decimal(38,2)").alias("debt"), F.col("credits").alias("reach"), F.lit(0).alias("is_debt"))
    )
    by_reach = account.orderBy("reach", "is_debt")
    steps = steps.withColumn("day", F.sum("is_debt").over(by_reach))
    days = steps.where("is_debt = 1").select("account_id", "trans_date", "day", (F.col("reach") - F.col("debt")).alias("earlier"), "all_credits")
    credits = steps.where("is_debt = 0").withColumn("from", F.coalesce(F.lag("day").over(account.orderBy("reach")), F.lit(0)))
    paying = credits.select("account_id", F.explode(F.sequence(F.col("from") + 1, F.col("day") + 1)).alias("day"), "reach", F.col("trans_date").alias("credit_date"))

    debts = join_lookup(rows.where("owed > 0"), days, ["account_id", "trans_date"])
    of_day = Window.partitionBy("account_id", "day")
    debts = debts.withColumn("reach", F.col("earlier") + F.sum("owed").over(of_day.orderBy("ledger", "entry_id").rowsBetween(Window.unboundedPreceding, 0)))
    # The largest amounts first, so that a debt comes after the credits that reach it; the earliest of these paid it.
    reached = of_day.orderBy(F.desc("reach"), F.col("credit_date").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    settled = debts.unionByName(paying, allowMissingColumns=True).withColumn("paid", F.min("credit_date").over(reached))
    paid_on = F.when(F.col("paid").isNotNull(), F.greatest("paid", "trans_date"))
    left = F.least("owed", F.greatest(F.col("reach") - F.col("all_credits"), F.lit(0)))
    return settled.where("ledger = 0").select(
        "entry_id", "account_id", "trans_date", F.col("owed").cast("decimal(18,2)").alias("amount"), paid_on.alias("paid_on"),
        F.datediff(paid_on, "trans_date").alias("days_carried"), left.cast("decimal(18,2)").alias("open_amount"),
    )
