"""Report jobs over the stored ledgers (``charge_ledger``, ``payment_ledger``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import text as T
from cardledger.functions.fingerprint import normalized_fields, row_fingerprint
from cardledger.operators import reports as R
from cardledger.sources import tables


def spend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed charge total and charge count per account."""
    return R.spend_totals(tables.charge_ledger(spark, tables_dir))


def payment_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed payment total and payment count per account."""
    return R.payment_totals(tables.payment_ledger(spark, tables_dir))


def months_covered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct calendar months with a dated charge, per account."""
    return R.months_covered(tables.charge_ledger(spark, tables_dir))


def spend_vs_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge total against payment total per account."""
    return R.spend_vs_payments(tables.charge_ledger(spark, tables_dir), tables.payment_ledger(spark, tables_dir))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline figures per account from the stored ledgers."""
    return R.dashboard_kpis(tables.charge_ledger(spark, tables_dir), tables.payment_ledger(spark, tables_dir)).select(
        "account_id", "total_spend", "txn_count", "total_payments", "months_covered", "diff"
    )


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per account and 'yyyy-MM' month label, dated charges only."""
    return R.monthly_trend(tables.charge_ledger(spark, tables_dir))


def category_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per account and raw stored category."""
    return R.category_breakdown(tables.charge_ledger(spark, tables_dir))


def monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per account and month start, undated charges in a null month."""
    return R.monthly_spend(tables.charge_ledger(spark, tables_dir))


def category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per account and trimmed category, blanks as Uncategorized."""
    return R.category_spend(tables.charge_ledger(spark, tables_dir))


def top_merchants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account's 200 biggest merchants by spend."""
    return R.top_merchants(tables.charge_ledger(spark, tables_dir))


def account_monthly_category_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend and count per account, month and category."""
    return R.account_monthly_category_spend(tables.charge_ledger(spark, tables_dir))


def monthly_spend_vs_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges against payments per account and month."""
    return R.monthly_spend_vs_payments(
        tables.charge_ledger(spark, tables_dir), tables.payment_ledger(spark, tables_dir)
    )


def recent_transactions(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Each account's stored charges newest first, with fingerprints."""
    return R.recent_rows(tables.charge_ledger(spark, tables_dir), limit, with_category=True)


def recent_payments(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    """Each account's stored payments newest first, with fingerprints."""
    return R.recent_rows(tables.payment_ledger(spark, tables_dir), limit, with_category=False)


def categorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category after the keyword override rules, per stored charge."""
    ledger = tables.charge_ledger(spark, tables_dir)
    return ledger.select("entry_id", T.categorize("description", "category").alias("new_category"))


def payment_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored row of either ledger reads like a card payment."""
    c = tables.charge_ledger(spark, tables_dir).select(
        F.lit("charges").alias("ledger"), "entry_id", T.payment_flag("description").alias("is_payment")
    )
    p = tables.payment_ledger(spark, tables_dir).select(
        F.lit("payments").alias("ledger"), "entry_id", T.payment_flag("description").alias("is_payment")
    )
    return c.unionByName(p)


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical strings of each stored charge's fingerprint fields."""
    ledger = tables.charge_ledger(spark, tables_dir)
    fields = normalized_fields("bank", "trans_date", "post_date", "description", "category", "amount")
    names = ["n_bank", "n_trans_date", "n_post_date", "n_description", "n_category", "n_amount"]
    return ledger.select("entry_id", *[f.alias(n) for f, n in zip(fields, names)])


def row_fingerprint_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity hash of every stored row of either ledger."""
    c = tables.charge_ledger(spark, tables_dir).select(
        F.lit("charges").alias("ledger"), "entry_id", "account_id", row_fingerprint().alias("row_hash")
    )
    p = tables.payment_ledger(spark, tables_dir).select(
        F.lit("payments").alias("ledger"), "entry_id", "account_id", row_fingerprint(category=None).alias("row_hash")
    )
    return c.unionByName(p)


def duplicate_fingerprint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints held twice or more by one account's ledger; empty when consistent."""
    fps = row_fingerprint_query(spark, tables_dir)
    return (
        fps.groupBy("ledger", "account_id", "row_hash")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("entry_id").alias("first_entry_id"))
        .filter(F.col("copies") >= 2)
    )


# DuckDB SQL stating what the report queries return, over
# views named after the tables. Tests compare the Spark queries with these.

SPEND_TOTALS_SQL = """
SELECT account_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_spend, count(*) AS txn_count
FROM charge_ledger GROUP BY account_id
"""

PAYMENT_TOTALS_SQL = """
SELECT account_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_payments, count(*) AS payment_count
FROM payment_ledger GROUP BY account_id
"""

MONTHS_COVERED_SQL = """
SELECT account_id, count(DISTINCT date_trunc('month', trans_date)) AS months_covered
FROM charge_ledger GROUP BY account_id
"""

SPEND_VS_PAYMENTS_SQL = """
WITH c AS (SELECT account_id, sum(amount) AS s FROM charge_ledger GROUP BY 1),
     p AS (SELECT account_id, sum(amount) AS s FROM payment_ledger GROUP BY 1),
     a AS (SELECT account_id FROM c UNION SELECT account_id FROM p)
SELECT a.account_id,
       CAST(coalesce(c.s, 0) AS DECIMAL(28,2)) AS total_spend,
       CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS total_payments,
       CAST(coalesce(c.s, 0) - coalesce(p.s, 0) AS DECIMAL(29,2)) AS diff
FROM a LEFT JOIN c USING (account_id) LEFT JOIN p USING (account_id)
"""

DASHBOARD_KPIS_SQL = """
WITH c AS (SELECT account_id, sum(amount) AS s, count(*) AS n,
                  count(DISTINCT date_trunc('month', trans_date)) AS m
           FROM charge_ledger GROUP BY 1),
     p AS (SELECT account_id, sum(amount) AS s FROM payment_ledger GROUP BY 1),
     a AS (SELECT account_id FROM c UNION SELECT account_id FROM p)
SELECT a.account_id,
       CAST(coalesce(c.s, 0) AS DECIMAL(28,2)) AS total_spend,
       coalesce(c.n, 0) AS txn_count,
       CAST(coalesce(p.s, 0) AS DECIMAL(28,2)) AS total_payments,
       coalesce(c.m, 0) AS months_covered,
       CAST(coalesce(c.s, 0) - coalesce(p.s, 0) AS DECIMAL(29,2)) AS diff
FROM a LEFT JOIN c USING (account_id) LEFT JOIN p USING (account_id)
"""

MONTHLY_TREND_SQL = """
SELECT account_id, strftime(trans_date, '%Y-%m') AS month,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS spend
FROM charge_ledger WHERE trans_date IS NOT NULL GROUP BY 1, 2
"""

CATEGORY_BREAKDOWN_SQL = """
SELECT account_id, category, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS spend
FROM charge_ledger WHERE category IS NOT NULL GROUP BY 1, 2
"""

MONTHLY_SPEND_SQL = """
SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_spend
FROM charge_ledger GROUP BY 1, 2
"""

CATEGORY_SPEND_SQL = """
SELECT account_id, coalesce(nullif(trim(category, ' '), ''), 'Uncategorized') AS category,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_spend
FROM charge_ledger GROUP BY 1, 2
"""

TOP_MERCHANTS_SQL = """
SELECT account_id, CAST(rank AS INTEGER) AS rank, merchant_hint, total_spend, txn_count FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY total_spend DESC, txn_count DESC, merchant_hint) AS rank
  FROM (SELECT account_id, left(coalesce(description, ''), 80) AS merchant_hint,
               CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_spend, count(*) AS txn_count
        FROM charge_ledger GROUP BY 1, 2))
WHERE rank <= 200
"""

ACCOUNT_MONTHLY_CATEGORY_SPEND_SQL = """
SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month,
       coalesce(nullif(trim(category, ' '), ''), 'Uncategorized') AS category,
       CAST(sum(coalesce(amount, 0)) AS DECIMAL(28,2)) AS total_spend, count(*) AS txn_count
FROM charge_ledger GROUP BY 1, 2, 3
"""

MONTHLY_SPEND_VS_PAYMENTS_SQL = """
WITH t AS (
  SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE) AS month, amount, true AS is_charge
  FROM charge_ledger
  UNION ALL
  SELECT account_id, CAST(date_trunc('month', trans_date) AS DATE), amount, false FROM payment_ledger)
SELECT account_id, month,
       CAST(coalesce(sum(CASE WHEN is_charge THEN amount END), 0) AS DECIMAL(28,2)) AS spend,
       CAST(coalesce(sum(CASE WHEN NOT is_charge THEN amount END), 0) AS DECIMAL(28,2)) AS payments,
       CAST(coalesce(sum(CASE WHEN is_charge THEN amount END), 0)
            - coalesce(sum(CASE WHEN NOT is_charge THEN amount END), 0) AS DECIMAL(29,2)) AS diff
FROM t GROUP BY 1, 2
"""

RECENT_TRANSACTIONS_POSITIONS_SQL = """
SELECT account_id,
       CAST(row_number() OVER (PARTITION BY account_id ORDER BY trans_date DESC NULLS FIRST, entry_id DESC)
            AS INTEGER) AS position,
       entry_id
FROM charge_ledger
"""

# Unicode white space as a DuckDB string literal, and text canonicalisation in DuckDB SQL:
# stripped, upper-cased (DuckDB upper-cases the sharp s to a capital sharp s, Spark to SS).
_WS_SQL = "'" + T.WHITESPACE + "'"


def _norm_text_sql(col: str) -> str:
    return f"coalesce(replace(upper(trim({col}, {_WS_SQL})), 'ẞ', 'SS'), '')"


def _fingerprint_sql(category: str | None) -> str:
    cat = _norm_text_sql(category) if category else "''"
    return (
        "sha256(concat_ws('|', " + _norm_text_sql("bank") + ", coalesce(strftime(trans_date, '%Y-%m-%d'), ''), "
        "coalesce(strftime(post_date, '%Y-%m-%d'), ''), " + _norm_text_sql("description") + ", " + cat
        + ", coalesce(CAST(amount AS VARCHAR), '')))"
    )


NORMALIZE_FIELDS_SQL = (
    "SELECT entry_id, " + _norm_text_sql("bank") + " AS n_bank, coalesce(strftime(trans_date, '%Y-%m-%d'), '') "
    "AS n_trans_date, coalesce(strftime(post_date, '%Y-%m-%d'), '') AS n_post_date, "
    + _norm_text_sql("description") + " AS n_description, " + _norm_text_sql("category")
    + " AS n_category, coalesce(CAST(amount AS VARCHAR), '') AS n_amount FROM charge_ledger"
)

ROW_FINGERPRINT_SQL = (
    "SELECT 'charges' AS ledger, entry_id, account_id, " + _fingerprint_sql("category") + " AS row_hash "
    "FROM charge_ledger UNION ALL "
    "SELECT 'payments', entry_id, account_id, " + _fingerprint_sql(None) + " FROM payment_ledger"
)

CATEGORIZE_SQL = """
SELECT entry_id,
       CASE WHEN description IS NULL OR description = '' THEN category
            WHEN contains(upper(description), 'DENTAL') THEN 'Health'
            WHEN contains(upper(description), 'DENTIST') THEN 'Health'
            WHEN contains(upper(description), 'PHARMACY') THEN 'Health'
            WHEN contains(upper(description), 'UBER EATS') THEN 'Restaurants'
            WHEN contains(upper(description), 'PIZZA') THEN 'Restaurants'
            WHEN contains(upper(description), 'STARBUCKS') THEN 'Restaurants'
            WHEN contains(upper(description), 'TIM HORTONS') THEN 'Restaurants'
            WHEN contains(upper(description), 'LOBLAW') THEN 'Grocery'
            WHEN contains(upper(description), 'WALMART') THEN 'Grocery'
            WHEN contains(upper(description), 'COSTCO') THEN 'Grocery'
            WHEN contains(upper(description), 'NETFLIX') THEN 'Subscriptions'
            WHEN contains(upper(description), 'SPOTIFY') THEN 'Subscriptions'
            ELSE category END AS new_category
FROM charge_ledger
"""

PAYMENT_FLAG_SQL = """
SELECT 'charges' AS ledger, entry_id,
       contains(upper(coalesce(description, '')), 'PAYMENT') OR contains(upper(coalesce(description, '')), 'E-PMT')
       AS is_payment
FROM charge_ledger
UNION ALL
SELECT 'payments', entry_id,
       contains(upper(coalesce(description, '')), 'PAYMENT') OR contains(upper(coalesce(description, '')), 'E-PMT')
FROM payment_ledger
"""

DUPLICATE_FINGERPRINT_AUDIT_SQL = (
    "WITH f AS (" + ROW_FINGERPRINT_SQL + ") "
    "SELECT ledger, account_id, row_hash, count(*) AS copies, min(entry_id) AS first_entry_id "
    "FROM f GROUP BY 1, 2, 3 HAVING count(*) >= 2"
)

RECENT_TRANSACTIONS_SQL = (
    "SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id "
    "ORDER BY trans_date DESC NULLS FIRST, entry_id DESC) AS INTEGER) AS position, entry_id, bank, trans_date, "
    "post_date, description, category, amount, " + _fingerprint_sql("category") + " AS row_hash FROM charge_ledger"
)

RECENT_PAYMENTS_SQL = (
    "SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id "
    "ORDER BY trans_date DESC NULLS FIRST, entry_id DESC) AS INTEGER) AS position, entry_id, bank, trans_date, "
    "post_date, description, amount, " + _fingerprint_sql(None) + " AS row_hash FROM payment_ledger"
)

REPORT_VIEWS_SQL = (
    "SELECT 'v_monthly_spend' AS view_name, count(*) AS rows FROM (" + MONTHLY_SPEND_SQL + ") "
    "UNION ALL SELECT 'v_category_spend', count(*) FROM (" + CATEGORY_SPEND_SQL + ") "
    "UNION ALL SELECT 'v_top_merchants', count(*) FROM (" + TOP_MERCHANTS_SQL + ")"
)
