import datetime as dt
import hashlib
import tempfile
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.functions.fingerprint import row_fingerprint
from cardledger.operators import statements as S
from cardledger.operators import store as ST
from cardledger.plans.store import save_batches, save_statements
from cardledger.sources.catalog import LedgerStore, hashed_keys

from golden import golden_tables


def _store(spark):
    store = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"))
    store.ensure()
    return store


def test_fingerprint_vectors(spark):
    df = spark.createDataFrame(
        [("CIBC", dt.date(2024, 1, 5), dt.date(2024, 1, 6), "STARBUCKS #12 TORONTO ON", "Restaurants", D("5.75")),
         (" cibc\t", dt.date(2024, 1, 5), dt.date(2024, 1, 6), "starbucks #12 toronto on ", "RESTAURANTS ", D("5.75")),
         (None, None, None, None, None, None)],
        "bank STRING, trans_date DATE, post_date DATE, description STRING, category STRING, amount DECIMAL(18,2)",
    )
    got = [r.h for r in df.select(row_fingerprint().alias("h")).collect()]
    assert got[0] == "fc1c99b14cb4d956fabe615b6bc19d28842e354efacb2a85b8b28e3baf28a79c"
    assert got[1] == got[0]
    assert got[2] == "1867f76f89b18a0f04c72020a91ed03b5557354322022ed5b08d045d20b8689c"
    pay = spark.createDataFrame(
        [("CIBC", dt.date(2024, 1, 2), dt.date(2024, 1, 3), "PAYMENT - THANK YOU", D("500.00"))],
        "bank STRING, trans_date DATE, post_date DATE, description STRING, amount DECIMAL(18,2)",
    )
    h = pay.select(row_fingerprint(category=None).alias("h")).collect()[0].h
    assert h == hashlib.sha256(b"CIBC|2024-01-02|2024-01-03|PAYMENT - THANK YOU||500.00").hexdigest()


def test_golden_statement_save_and_replay(spark):
    uploads, pages = golden_tables(spark)
    entries = S.statement_entries(S.statement_texts(uploads, pages), default_year=1999)
    store = _store(spark)
    first = {r.ledger: r for r in save_statements(store, entries).collect()}
    assert (first["charges"].parsed, first["charges"].collapsed, first["charges"].inserted) == (11, 1, 10)
    assert (first["payments"].parsed, first["payments"].inserted) == (4, 4)
    again = {r.ledger: r for r in save_statements(store, entries).collect()}
    assert (again["charges"].known, again["charges"].inserted) == (11, 0)
    assert (again["payments"].known, again["payments"].inserted) == (4, 0)
    stored = store.read("charges")
    assert stored.count() == 10
    assert stored.select("entry_id").distinct().count() == 10
    views = {r.view_name: r.rows for r in store.define_views().collect()}
    assert views["v_category_spend"] == 7


def _batch(spark, rows):
    return spark.createDataFrame(
        rows,
        "seq BIGINT, account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, "
        "description STRING, category STRING, amount DECIMAL(18,2)",
    )


def test_batch_upsert_keeps_smallest_seq_and_counts(spark):
    d = dt.date(2024, 3, 1)
    # Invented purchases: a repeat in case and padding, a redelivery, another account.
    rows = [
        (5, 1, "CIBC", d, d, "SHOP A", "Retail", D("10.00")),
        (3, 1, "cibc ", d, d, " shop a", "retail", D("10.00")),
        (3, 1, "cibc ", d, d, " shop a", "retail", D("10.00")),
        (7, 2, "CIBC", d, d, "SHOP A", "Retail", D("10.00")),
        (9, 1, "CIBC", d, d, "SHOP A", "Grocery", D("10.00")),
    ]
    store = _store(spark)
    pay = spark.createDataFrame([], "seq BIGINT, account_id BIGINT, bank STRING, trans_date DATE, "
                                    "post_date DATE, description STRING, amount DECIMAL(18,2)")
    counts = {r.ledger: r for r in save_batches(store, _batch(spark, rows), pay).collect()}
    c = counts["charges"]
    assert (c.received, c.known, c.collapsed, c.inserted) == (5, 0, 2, 3)
    kept = store.read("charges").filter("account_id = 1 and upper(category) = 'RETAIL'").collect()
    assert [r.seq for r in kept] == [3]
    assert kept[0].bank == "cibc "
    again = {r.ledger: r for r in save_batches(store, _batch(spark, rows), pay).collect()}
    assert (again["charges"].known, again["charges"].inserted) == (5, 0)


def test_missing_columns_fail_before_writing(spark):
    df = spark.createDataFrame([(1, "CIBC")], "seq BIGINT, bank STRING")
    with pytest.raises(ValueError, match="trans_date"):
        ST.prepare(df, "charges")


def test_spaced_column_names_are_accepted(spark):
    df = spark.createDataFrame(
        [(1, 1, "CIBC", dt.date(2024, 1, 1), dt.date(2024, 1, 2), "X", D("1.00"))],
        "seq BIGINT, account_id BIGINT, Bank STRING, `Trans date` DATE, `Post date` DATE, Description STRING, "
        "Amount DECIMAL(18,2)",
    )
    out = ST.prepare(df, "charges", keep=["seq", "account_id"]).collect()[0]
    assert out.category is None and out.trans_date == dt.date(2024, 1, 1)


def test_append_as_is_keeps_repeats(spark):
    store = _store(spark)
    d = dt.date(2024, 3, 1)
    rows = [(1, 1, "CIBC", d, d, "SHOP", "Retail", D("1.00"))] * 3
    assert store.append_as_is("charges", _batch(spark, rows)) == 3
    assert store.read("charges").count() == 3
    assert store.read("charges").filter(F.col("row_hash").isNull()).count() == 0
    again = ST.upsert(store, "charges", _batch(spark, rows), ["seq"])
    assert (again.known, again.inserted_count) == (3, 0)


def test_attached_ledgers_are_not_copied(spark, sf0001):
    stored = spark.read.parquet(f"{sf0001}/charge_ledger.parquet")
    store = _store(spark)
    store.attach("charges", f"{sf0001}/charge_ledger.parquet")
    assert store.read("charges").select(*stored.columns).exceptAll(stored).count() == 0
    assert store.read("charges").count() == stored.count()
    known = ST.upsert(store, "charges", stored.withColumn("seq", F.col("entry_id")), ["seq"])
    assert (known.known, known.inserted_count) == (stored.count(), 0)
    assert not any(store.state("charges").writes.values())


def test_a_load_has_at_most_one_file_per_bucket(spark):
    store = _store(spark)
    d = dt.date(2024, 3, 1)
    rows = [(n, n % 7, "CIBC", d, d, f"SHOP {n}", "Retail", D("1.00")) for n in range(300)]
    result = ST.upsert(store, "charges", _batch(spark, rows).repartition(5), ["seq"])
    load = store.read("charges").where(F.col("load_id") == result.load_id)
    assert load.count() == 300
    assert len(load.inputFiles()) <= store.buckets


def test_stored_keys_are_not_shuffled(spark):
    store = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"), buckets=5)
    store.ensure()
    d = dt.date(2024, 3, 1)
    row = _batch(spark, [(1, 1, "CIBC", d, d, "A", "B", D("1.00"))])
    store.append_as_is("charges", row)
    batch = ST.prepare(row, "charges", keep=["account_id", "seq"])
    dealt = batch.repartition(store.buckets, "account_id", "row_hash")
    plan = ST.classify(dealt, store.fingerprints("charges", batch), ["seq"])._jdf.queryExecution().executedPlan().toString()
    stored_side = plan[plan.index("FileScan") - 600:plan.index("FileScan")]
    assert plan.count("Exchange hashpartitioning") == 1, stored_side


def test_ensure_on_an_empty_catalog_then_again(spark):
    store = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"))
    first = {r.table_name: (r.existed, r.rows) for r in store.ensure().collect()}
    assert first == {"charges": (False, 0), "payments": (False, 0)}
    second = {r.table_name: (r.existed, r.rows) for r in store.ensure().collect()}
    assert second == {"charges": (True, 0), "payments": (True, 0)}


def test_views_follow_the_ledger(spark):
    store = _store(spark)
    views = store.define_views()
    assert {r.view_name: r.rows for r in views.collect()}["v_monthly_spend"] == 0
    d = dt.date(2024, 3, 1)
    pay = spark.createDataFrame([], "seq BIGINT, account_id BIGINT, bank STRING, trans_date DATE, "
                                    "post_date DATE, description STRING, amount DECIMAL(18,2)")
    save_batches(store, _batch(spark, [(1, 1, "CIBC", d, d, "SHOP", "Retail", D("4.00"))]), pay).collect()
    monthly = spark.table(store.table("v_monthly_spend")).collect()
    assert [(r.account_id, r.month, r.total_spend) for r in monthly] == [(1, dt.date(2024, 3, 1), D("4.00"))]


def test_rerun_after_a_stop_between_the_ledgers(spark):
    uploads, pages = golden_tables(spark)
    entries = S.statement_entries(S.statement_texts(uploads, pages), default_year=1999)
    store = _store(spark)
    # A save that stopped after the charges were written.
    ST.upsert(store, "charges", S.charges_of_with_order(entries), ["uploaded_at", "doc_id", "line_no"])
    rerun = {r.ledger: r for r in save_statements(store, entries).collect()}
    assert (rerun["charges"].known, rerun["charges"].inserted) == (11, 0)
    assert rerun["payments"].inserted == 4
    assert store.read("charges").count() == 10 and store.read("payments").count() == 4


def test_a_stopped_write_is_not_seen(spark, monkeypatch):
    store = _store(spark)
    d = dt.date(2024, 3, 1)
    batch = _batch(spark, [(1, 1, "CIBC", d, d, "SHOP", "Retail", D("1.00"))])

    def stop(*_args, **_changes):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store, "commit", stop)
        ST.upsert(store, "charges", batch, ["seq"], load_id="stream-1")
    assert store.read("charges").count() == 0
    assert ST.upsert(store, "charges", batch, ["seq"], load_id="stream-1").inserted_count == 1
    assert store.read("charges").count() == 1


def test_reading_hashes_nothing(spark, sf0001):
    store = _store(spark)
    store.attach("charges", f"{sf0001}/charge_ledger.parquet")
    for frame in (store.read("charges"), spark.table(store.table("charges")), store.define_views()):
        assert "sha2" not in frame._jdf.queryExecution().toString()


def test_only_rows_the_batch_can_meet_are_hashed(spark):
    d, later = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    stored = _batch(spark, [
        (1, 1, "CIBC", d, d, "SHOP", "Retail", D("1.00")), (2, 1, "CIBC", None, d, "SHOP", "Retail", D("1.00")),
        (3, 1, "CIBC", later, d, "SHOP", "Retail", D("1.00")), (4, 2, "CIBC", d, d, "SHOP", "Retail", D("1.00")),
    ])
    batch = ST.prepare(_batch(spark, [
        (5, 1, "cibc", d, d, "shop ", "Retail", D("1.00")), (6, 1, "CIBC", None, d, "SHOP", "Retail", D("1.00")),
        (7, 1, "CIBC", d, d, "OTHER", "Retail", D("1.00")), (8, 3, "CIBC", d, d, "SHOP", "Retail", D("1.00")),
    ]), "charges", keep=["seq", "account_id"])
    assert hashed_keys(stored, batch, "category").count() == 2
    assert sorted(r.seq for r in ST.new_rows(batch, stored).collect()) == [7, 8]
