"""Reviews of charges: spend counted twice or not at all, merchants that charge month after month, missing categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions.fingerprint import norm_text, row_fingerprint
from cardledger.functions.text import categorize, strip_ws
from cardledger.operators import anomalies as A
from cardledger.operators.joins import join_lookup
from cardledger.plans.anomalies import MERCHANT_KEY_SQL
from cardledger.plans.reports import CATEGORIZE_SQL, _fingerprint_sql, _norm_text_sql
from cardledger.plans.statements import INGEST_STATEMENT_CHARGES_SQL, ingest_statement_charges
from cardledger.plans.store import added_charges
from cardledger.sources import tables

MIN_MONTHS = 3


def restated_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges stored more than once only because their category changed, and the spend counted twice.

    Looks at the stored charges as they are once the incoming batch is saved.
    A category is part of a charge's fingerprint, so a changed category rule
    stores the same purchase again.
    """
    ledger = tables.charge_ledger(spark, tables_dir)
    added = added_charges(spark, tables_dir)
    values = ["account_id", "bank", "trans_date", "post_date", "description", "category", "amount"]
    rows = ledger.select(*values, F.struct(F.lit(0).alias("load"), F.col("entry_id").alias("at")).alias("stored")).unionByName(
        added.select(*values, F.struct(F.lit(1).alias("load"), F.col("seq").alias("at")).alias("stored"))
    )
    named = rows.select(
        "account_id", row_fingerprint(category=None).alias("charge_hash"), norm_text("category").alias("category"),
        "trans_date", norm_text("description").alias("description"), F.col("amount").cast("decimal(18,2)").alias("amount"), "stored",
    )
    same = ["trans_date", "description", "amount"]
    per_category = named.groupBy("account_id", "charge_hash", "category").agg(
        F.min("stored").alias("stored"), *[F.first(c).alias(c) for c in same]
    )
    return (
        per_category.groupBy("account_id", "charge_hash")
        .agg(
            *[F.first(c).alias(c) for c in same],
            F.array_sort(F.collect_list(F.struct("stored", "category")))["category"].alias("categories"),
        )
        .where(F.size("categories") > 1)
        .withColumn("extra_amount", (F.coalesce("amount", F.lit(0)) * (F.size("categories") - 1)).cast("decimal(28,2)"))
    )


def recurring_charges(spark: SparkSession, tables_dir: str, min_months: int = MIN_MONTHS) -> DataFrame:
    """Unbroken runs of months in which a merchant charged an account, and what they cost.

    Charges are first summed by month, so a run is found among a merchant's
    months, not among its charges.
    """
    charges = A.clean_ledger(tables.charge_ledger(spark, tables_dir)).where("amount > 0")
    monthly = (
        charges.select("account_id", A.merchant_key().alias("merchant"), F.trunc("trans_date", "month").alias("month"), "amount")
        .where(strip_ws(F.col("merchant")) != "")
        .groupBy("account_id", "merchant", "month")
        .agg(F.count("*").alias("n"), F.sum("amount").alias("total"), F.min("amount").alias("low"), F.max("amount").alias("high"))
    )
    # Within a run the month number and the row number grow together.
    place = F.row_number().over(Window.partitionBy("account_id", "merchant").orderBy("month"))
    run = F.year("month") * 12 + F.month("month") - place
    return (
        monthly.withColumn("run", run)
        .groupBy("account_id", "merchant", "run")
        .agg(
            F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count("*").cast("int").alias("months"),
            F.sum("n").alias("charges"), F.sum("total").cast("decimal(28,2)").alias("total"),
            F.min("low").alias("min_amount"), F.max("high").alias("max_amount"),
        )
        .where(F.col("months") >= min_months)
        .drop("run")
    )


def uncounted_repeats(spark: SparkSession, tables_dir: str, default_year: int | None = None) -> DataFrame:
    """Purchases that one statement lists several times, and the spend that the ledger misses of them.

    The ledger keeps one charge for each account and fingerprint. The upload
    with most of them counts, so a file uploaded again adds nothing.
    """
    charges = ingest_statement_charges(spark, tables_dir, default_year).withColumn("row_hash", row_fingerprint())
    same = ["trans_date", "description", "amount"]
    listed = (
        charges.withColumn("description", norm_text("description"))
        .groupBy("account_id", "row_hash", "doc_id")
        .agg(F.count("*").alias("times"), *[F.first(c).alias(c) for c in same])
        .where("times > 1")
    )
    most = F.min(F.struct((-F.col("times")).alias("less"), F.col("doc_id"))).alias("most")
    return listed.groupBy("account_id", "row_hash").agg(most, *[F.first(c).alias(c) for c in same]).select(
        "account_id", "row_hash", "most.doc_id", *same, (-F.col("most.less")).alias("times"),
        (F.col("amount") * (-F.col("most.less") - 1)).cast("decimal(28,2)").alias("missing_spend"),
    )


def category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every charge without a category, the one that most charges of its merchant have in all accounts.

    Votes are counted for each merchant and category first, so that a merchant
    with very many charges is no large group.
    """
    charges = tables.charge_ledger(spark, tables_dir).select(
        "entry_id", "account_id", A.merchant_key().alias("merchant"), norm_text(categorize("description", "category")).alias("category")
    )
    named = charges.where((F.col("category") != "") & (strip_ws(F.col("merchant")) != ""))
    votes = named.groupBy("merchant", "category").agg(F.count("*").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("less"), F.col("category"))).alias("best")
    choice = votes.groupBy("merchant").agg(best, F.sum("n").alias("voters"))
    return join_lookup(charges.where("category = ''").drop("category"), choice, ["merchant"], "left").select(
        "entry_id", "account_id", "merchant", F.col("best.category").alias("suggestion"),
        F.coalesce(-F.col("best.less"), F.lit(0)).alias("votes"), F.coalesce("voters", F.lit(0)).alias("voters"),
    )


# DuckDB SQL for these reviews, over views named after the tables.
UNCOUNTED_REPEATS_SQL = (
    "WITH c AS (SELECT *, " + _fingerprint_sql("category") + " AS row_hash, " + _norm_text_sql("description") + " AS named "
    "FROM (" + INGEST_STATEMENT_CHARGES_SQL + ")), "
    "u AS (SELECT account_id, row_hash, doc_id, trans_date, named, amount, count(*) AS times FROM c GROUP BY ALL HAVING count(*) > 1) "
    "SELECT account_id, row_hash, doc_id, trans_date, named AS description, amount, times, CAST(amount * (times - 1) AS DECIMAL(28,2)) AS missing_spend "
    "FROM u QUALIFY row_number() OVER (PARTITION BY account_id, row_hash ORDER BY times DESC, doc_id) = 1"
)

CATEGORY_SUGGESTIONS_SQL = (
    "WITH c AS (SELECT m.*, " + _norm_text_sql("new_category") + " AS category FROM (" + MERCHANT_KEY_SQL + ") m "
    "JOIN (" + CATEGORIZE_SQL + ") USING (entry_id)), "
    "v AS (SELECT merchant, category, count(*) AS n FROM c WHERE category <> '' AND regexp_matches(merchant, '\\S') GROUP BY ALL), "
    "b AS (SELECT merchant, category AS suggestion, n AS votes, CAST(sum(n) OVER (PARTITION BY merchant) AS BIGINT) AS voters FROM v "
    "QUALIFY row_number() OVER (PARTITION BY merchant ORDER BY n DESC, category) = 1) "
    "SELECT entry_id, account_id, merchant, suggestion, coalesce(votes, 0) AS votes, coalesce(voters, 0) AS voters "
    "FROM c LEFT JOIN b USING (merchant) WHERE c.category = ''"
)

RECURRING_CHARGES_SQL = r"""
WITH c AS (
  SELECT account_id, left(split_part(replace(upper(coalesce(description, '')), 'ẞ', 'SS'), chr(10), 1), 30) AS merchant,
         CAST(date_trunc('month', trans_date) AS DATE) AS month, amount
  FROM charge_ledger WHERE trans_date IS NOT NULL AND amount > 0),
m AS (
  SELECT account_id, merchant, month, count(*) AS n, sum(amount) AS total, min(amount) AS low, max(amount) AS high
  FROM c WHERE regexp_matches(merchant, '\S') GROUP BY ALL),
r AS (
  SELECT *, year(month) * 12 + month(month)
         - row_number() OVER (PARTITION BY account_id, merchant ORDER BY month) AS run FROM m)
SELECT account_id, merchant, min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS INTEGER) AS months,
       CAST(sum(n) AS BIGINT) AS charges, CAST(sum(total) AS DECIMAL(28,2)) AS total,
       min(low) AS min_amount, max(high) AS max_amount
FROM r GROUP BY account_id, merchant, run HAVING count(*) >= 3
"""
