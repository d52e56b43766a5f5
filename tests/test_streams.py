import datetime as dt
import uuid
from decimal import Decimal as D

from cardledger.operators import store as ST
from cardledger.operators.reports import monthly_spend
from cardledger.sources import tables
from cardledger.sources.catalog import LedgerStore
from cardledger.streaming import upserts as U


def _store(spark, path):
    store = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", str(path), buckets=2)
    store.ensure()
    return store


def test_monthly_spend_after_a_stop_before_its_delta(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    day = dt.date(2024, 3, 1)
    # Purchases made up for the test.
    rows = [(n, 1, 1, "CIBC", day, day, f"SHOP {n}", "Retail", D("2.00"), dt.datetime(2024, 3, 2)) for n in range(20)]
    batch = spark.createDataFrame(rows, tables.CHARGE_BATCH)
    batch.coalesce(1).write.parquet(str(tmp_path / "landing"))
    U.ensure_monthly_deltas(store)
    # The stopped run: its rows are stored, its delta and the stream's progress are not.
    ST.upsert(store, "charges", batch, U.BATCH_ORDER, load_id="charge-stream-0")
    U.upsert_charge_stream(U.read_landing(spark, str(tmp_path / "landing"), tables.CHARGE_BATCH), store, keep_monthly=True).awaitTermination()
    assert store.read("charges").count() == 20
    assert U.current_monthly_spend(store).collect() == monthly_spend(store.read("charges")).collect()


def test_pages_that_arrive_after_the_stream_began(spark, tmp_path):
    store = _store(spark, tmp_path / "store")
    uploads, pages = str(tmp_path / "uploads"), str(tmp_path / "pages")

    def arrive(doc_id):
        text = f"Your new charges and credits\nJan 01 Jan 02 SHOP{doc_id} Retail 9.99"
        spark.createDataFrame([(doc_id, 1, text)], tables.STATEMENT_PAGES).write.mode("append").parquet(pages)
        row = (doc_id, 1, 1, "made-up.pdf", dt.datetime(2024, 2, doc_id), 1, None)
        spark.createDataFrame([row], tables.STATEMENT_UPLOADS).coalesce(1).write.mode("append").parquet(uploads)

    arrive(1)
    stream = U.ingest_statement_stream(
        U.read_landing(spark, uploads, tables.STATEMENT_UPLOADS), lambda: spark.read.schema(tables.STATEMENT_PAGES).parquet(pages),
        store, default_year=2024, available_now=False,
    )
    try:
        stream.processAllAvailable()
        arrive(2)
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert {r.doc_id for r in store.read("charges").collect()} == {1, 2}
