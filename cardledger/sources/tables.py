"""Declared schemas of the statement and ledger tables, and readers for them.

Tables are read with their schema declared rather than inferred, so a file
with a drifted type fails loudly instead of silently changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STATEMENT_UPLOADS = (
    "doc_id BIGINT, account_id BIGINT, upload_batch BIGINT, file_name STRING, "
    "uploaded_at TIMESTAMP, page_count INT, byte_size BIGINT"
)
STATEMENT_PAGES = "doc_id BIGINT, page_no INT, page_text STRING"
CHARGE_LEDGER = (
    "entry_id BIGINT, account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, "
    "description STRING, category STRING, amount DECIMAL(18,2), stored_at TIMESTAMP"
)
PAYMENT_LEDGER = (
    "entry_id BIGINT, account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, "
    "description STRING, amount DECIMAL(18,2), stored_at TIMESTAMP"
)
CHARGE_BATCH = (
    "seq BIGINT, batch_id BIGINT, account_id BIGINT, bank STRING, trans_date DATE, "
    "post_date DATE, description STRING, category STRING, amount DECIMAL(18,2), arrived_at TIMESTAMP"
)
PAYMENT_BATCH = (
    "seq BIGINT, batch_id BIGINT, account_id BIGINT, bank STRING, trans_date DATE, "
    "post_date DATE, description STRING, amount DECIMAL(18,2), arrived_at TIMESTAMP"
)

SCHEMAS = {
    "statement_uploads": STATEMENT_UPLOADS,
    "statement_pages": STATEMENT_PAGES,
    "charge_ledger": CHARGE_LEDGER,
    "payment_ledger": PAYMENT_LEDGER,
    "charge_batch": CHARGE_BATCH,
    "payment_batch": PAYMENT_BATCH,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "statement_uploads")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "statement_pages")


def charge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "charge_ledger")


def payment_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "payment_ledger")


def charge_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "charge_batch")


def payment_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "payment_batch")
