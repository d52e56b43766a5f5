"""Structured Streaming upserts into a ``LedgerStore``.

Each micro-batch runs the same insert-if-absent upsert as the batch jobs,
inside ``foreachBatch``, under the load id ``<stream>-<epoch>``:

* the stream's checkpoint records which input offsets were committed, so a
  restart resumes after the last committed micro-batch;
* a micro-batch replayed after a failure finds the rows it already wrote
  (each write is one atomic load) and inserts nothing again;
* rows are never dropped for lateness: there is no watermark, because the
  state that decides "already stored" is the ledger itself, not an
  in-memory aggregation that would have to be bounded.

An optional monthly-spend aggregate is kept current per micro-batch: the
monthly totals of the rows a load inserted are written as that load's own
partition of a delta table (overwritten, never appended, so a replay cannot
count a load twice), and current monthly spend is the sum over the deltas.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators import statements as S
from cardledger.operators import store as ST
from cardledger.operators.reports import monthly_spend
from cardledger.session import checkpoint_dir
from cardledger.sources.catalog import LedgerStore

BATCH_ORDER = ["seq"]
STATEMENT_ORDER = ["uploaded_at", "doc_id", "line_no"]
MONTHLY_DELTAS = "monthly_spend_deltas"


def _checkpoint(store: LedgerStore, name: str) -> str:
    return f"{store.location}/_streams/{name}"


def ensure_monthly_deltas(store: LedgerStore) -> str:
    """The delta table of the ledger's present revision, made from the stored loads if it is new.

    Merging loads keeps every row and its load, so the table stays right. A
    revision such as new categories can remove rows, and gets a new table.
    """
    name = f"{MONTHLY_DELTAS}_{store.state('charges').revisions}"
    if not store.exists(name):
        loads = monthly_spend(store.read("charges"), ["account_id", "load_id"]).select("account_id", "month", "total_spend", "load_id")
        path = f"{store.location}/{name}-{uuid.uuid4().hex[:12]}"
        loads.write.partitionBy("load_id").format("parquet").option("path", path).saveAsTable(store.table(name))
    return name


def _record_monthly_delta(store: LedgerStore, load_id: str) -> None:
    """Replace exactly one load's partition of the delta table."""
    name, view = ensure_monthly_deltas(store), f"_delta_{uuid.uuid4().hex}"
    monthly_spend(store.read("charges").where(F.col("load_id") == load_id)).createOrReplaceTempView(view)
    try:
        store.spark.sql(
            f"INSERT OVERWRITE TABLE {store.table(name)} PARTITION (load_id = '{load_id}') "
            f"SELECT account_id, month, total_spend FROM {view}"
        )
    finally:
        store.spark.catalog.dropTempView(view)


def current_monthly_spend(store: LedgerStore) -> DataFrame:
    """Monthly spend per account as the sum of all recorded deltas."""
    return store.spark.table(store.table(ensure_monthly_deltas(store))).groupBy("account_id", "month").agg(
        F.sum("total_spend").cast("decimal(28,2)").alias("total_spend")
    )


def upsert_charge_stream(stream: DataFrame, store: LedgerStore, name: str = "charge-stream",
                         keep_monthly: bool = False, available_now: bool = True) -> StreamingQuery:
    """Start a stream that upserts arriving charge rows into the store's charge ledger."""
    if keep_monthly:
        ensure_monthly_deltas(store)

    def each(batch: DataFrame, epoch: int) -> None:
        load_id = f"{name}-{epoch}"
        ST.upsert(store, "charges", batch, BATCH_ORDER, load_id=load_id)
        if keep_monthly:
            # Also when nothing was inserted: a replay finds the rows of the stopped run stored, but not their delta.
            _record_monthly_delta(store, load_id)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", _checkpoint(store, name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName(f"{store.database}_{name}".replace("-", "_")).start()


def ingest_statement_stream(uploads: DataFrame, read_pages: Callable[[], DataFrame], store: LedgerStore,
                            name: str = "statement-stream", default_year: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Start a stream that parses arriving uploads (with their stored pages) into both ledgers.

    ``read_pages`` is called for every micro-batch, so pages count that were
    stored after the stream started. Of these only the pages of the batch's
    uploads are gathered.
    """

    def each(batch: DataFrame, epoch: int) -> None:
        pages = read_pages().join(batch.select("doc_id").distinct(), "doc_id", "left_semi")
        entries = S.statement_entries(S.statement_texts(batch, pages), default_year).checkpoint()
        ST.upsert(store, "charges", S.charges_of_with_order(entries), STATEMENT_ORDER,
                  load_id=f"{name}-charges-{epoch}")
        ST.upsert(store, "payments", S.payments_of_with_order(entries), STATEMENT_ORDER,
                  load_id=f"{name}-payments-{epoch}")

    checkpoint_dir(store.spark)
    writer = uploads.writeStream.foreachBatch(each).option("checkpointLocation", _checkpoint(store, name))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.queryName(f"{store.database}_{name}".replace("-", "_")).start()


def stream_loads(store: LedgerStore, ledger: str, name: str) -> DataFrame:
    """Rows a named stream stored in a ledger."""
    return store.read(ledger).filter(F.col("load_id").startswith(f"{name}-"))


def read_landing(spark: SparkSession, path: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A file stream over a landing folder of Parquet files, oldest files first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)
