"""Jobs that settle charges: with payments, and refunds with the purchases they pay back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import settlement
from cardledger.sources import tables


def charge_payoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each charge was paid off, if payments go to the oldest charges first, and what is still owed of it.

    Refunds count as credits and reversed payments as debts. Rows without a
    date or an amount take no part.
    """
    return settlement.payoff_dates(tables.charge_ledger(spark, tables_dir), tables.payment_ledger(spark, tables_dir))


# DuckDB SQL for these jobs, over views named after the tables.
CHARGE_PAYOFF_SQL = """
WITH r AS (
  SELECT entry_id, account_id, trans_date, 0 AS ledger, amount AS owed FROM charge_ledger
  UNION ALL SELECT entry_id, account_id, trans_date, 1, -amount FROM payment_ledger),
d AS (
  SELECT *, sum(owed) OVER (PARTITION BY account_id ORDER BY trans_date, ledger, entry_id ROWS UNBOUNDED PRECEDING) AS reach
  FROM r WHERE trans_date IS NOT NULL AND owed > 0),
c AS (
  SELECT account_id, trans_date AS credit_date, sum(sum(-owed)) OVER (PARTITION BY account_id ORDER BY trans_date) AS paid
  FROM r WHERE trans_date IS NOT NULL AND owed < 0 GROUP BY account_id, trans_date),
t AS (SELECT account_id, max(paid) AS total FROM c GROUP BY ALL)
SELECT d.entry_id, d.account_id, d.trans_date, d.owed AS amount,
       CASE WHEN c.credit_date < d.trans_date THEN d.trans_date ELSE c.credit_date END AS paid_on,
       CAST(paid_on - d.trans_date AS INTEGER) AS days_carried,
       CAST(least(d.owed, greatest(d.reach - coalesce(t.total, 0), 0)) AS DECIMAL(18,2)) AS open_amount
FROM d ASOF LEFT JOIN c ON d.account_id = c.account_id AND d.reach <= c.paid LEFT JOIN t ON d.account_id = t.account_id
WHERE d.ledger = 0
"""
