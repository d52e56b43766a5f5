"""What each merchant receives, however its name is spelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import merchants
from cardledger.sources import tables


def merchant_groups(spark: SparkSession, tables_dir: str, share: float = merchants.ALIKE) -> DataFrame:
    """Spellings of merchants' names brought together, with accounts, charges and spend over all accounts."""
    return merchants.merchant_groups(tables.charge_ledger(spark, tables_dir), share)


# DuckDB SQL for this job, over views named after the tables. It compares every two names.
MERCHANT_GROUPS_SQL = r"""
WITH RECURSIVE s AS (
  SELECT trim(left(trim(regexp_replace(replace(upper(description), 'ẞ', 'SS'), '[^\p{L}]+', ' ', 'g')), 30)) AS name, account_id, amount
  FROM charge_ledger),
n AS (
  SELECT name, count(*) AS charges, list_distinct([name[i:i+2] for i in range(1, length(name) - 1)]) AS pieces
  FROM s WHERE name <> '' GROUP BY name),
l AS (
  SELECT a.name AS a, b.name AS b FROM n a JOIN n b ON a.name <> b.name AND length(a.name) > 2 AND length(b.name) > 2
  WHERE 4 * len(list_intersect(a.pieces, b.pieces)) >= 3 * len(list_distinct(a.pieces || b.pieces))),
reach AS (SELECT name AS a, name AS b FROM n UNION SELECT reach.a, l.b FROM reach JOIN l ON reach.b = l.a),
m AS (SELECT a AS name, min(b) AS component FROM reach GROUP BY a),
g AS (SELECT component, first(name ORDER BY charges DESC, name) AS merchant, list(name ORDER BY name) AS names FROM m JOIN n USING (name) GROUP BY component)
SELECT merchant, names, count(DISTINCT account_id) AS accounts, count(*) AS charges, CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS total_spend
FROM s JOIN m USING (name) JOIN g USING (component) GROUP BY merchant, names
"""
