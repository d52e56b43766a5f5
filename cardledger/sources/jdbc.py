"""Ledgers kept in an external database, reached through Spark's JDBC source.

The caller supplies the connection URL and properties; nothing here names a
server or a credential. Reads are split into ranges of ``account_id`` so the
stored fingerprints arrive in parallel; writes go in batches of 1,000 rows.

The insert-if-absent logic is the same as for catalog tables: stored
``(account_id, row_hash)`` keys are read, the batch is classified against them
and checkpointed, and only new rows are appended. The database's unique key
on ``(account_id, row_hash)`` backs the check against concurrent writers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import store as ST
from cardledger.session import checkpoint_dir

WRITE_BATCH_ROWS = 1000


def read_table(spark: SparkSession, url: str, table: str, properties: dict,
               partition_column: str = "account_id", partitions: int | None = None) -> DataFrame:
    """Every row of a database table, read in parallel ranges of ``partition_column``."""
    bounds = spark.read.jdbc(
        url, f"(SELECT min({partition_column}) AS lo, max({partition_column}) AS hi FROM {table}) b",
        properties=properties,
    ).collect()[0]
    if bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=properties)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
        numPartitions=n, properties=properties,
    )


def append_table(df: DataFrame, url: str, table: str, properties: dict) -> int:
    """Append a frame as it is; the table is created with default types when missing."""
    n = df.count()
    df.write.jdbc(url, table, mode="append", properties={**properties, "batchsize": str(WRITE_BATCH_ROWS)})
    return n


def ensure_unique_key(spark: SparkSession, url: str, table: str, properties: dict, statement: str) -> None:
    """Run a caller-supplied DDL statement (for example a unique index on
    ``(account_id, row_hash)``) through the JDBC session-init hook."""
    (spark.read.format("jdbc").options(url=url, query="SELECT 1 AS ok", sessionInitStatement=statement,
                                      **properties).load().collect())


def upsert_table(batch: DataFrame, url: str, table: str, properties: dict, ledger: str = "charges",
                 order: list[str] | None = None) -> DataFrame:
    """Insert batch rows whose fingerprint the table does not hold; return the rows inserted."""
    order = order or ["seq"]
    spark = batch.sparkSession
    keep = list(dict.fromkeys(["account_id", *order]))
    prepared = ST.prepare(batch, ledger, keep=keep)
    stored = read_table(spark, url, table, properties).select("account_id", "row_hash")
    checkpoint_dir(spark)
    classified = ST.classify(prepared, [stored], order).checkpoint(eager=True)
    inserted = ST.inserted_of(classified)
    rows = inserted.select(*[c for c in inserted.columns if c not in order or c == "seq"])
    if rows.limit(1).count():
        rows.withColumn("stored_at", F.current_timestamp()).write.jdbc(
            url, table, mode="append", properties={**properties, "batchsize": str(WRITE_BATCH_ROWS)}
        )
    return inserted
