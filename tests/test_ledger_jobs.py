"""Jobs over stored ledgers and uploads, on small made-up rows."""

import datetime as dt
import tempfile
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardledger.operators import forecast as FC
from cardledger.operators import reports
from cardledger.operators import statements as S
from cardledger.operators import store as ST
from cardledger.plans import anomalies, forecast, store
from cardledger.sources import tables
from cardledger.sources.catalog import LedgerStore
from cardledger.streaming import upserts

VALUES = "account_id BIGINT, bank STRING, trans_date DATE, post_date DATE, description STRING, category STRING, amount DECIMAL(18,2)"
DAY = dt.date(2024, 3, 1)


def _write(spark, folder, stored, batch):
    spark.createDataFrame(stored, f"entry_id BIGINT, {VALUES}, stored_at TIMESTAMP").write.parquet(f"{folder}/charge_ledger.parquet")
    spark.createDataFrame(batch, f"seq BIGINT, batch_id BIGINT, {VALUES}, arrived_at TIMESTAMP").write.parquet(f"{folder}/charge_batch.parquet")


def test_recategorized_charges_merge(spark, tmp_path):
    stored = [
        (1, 1, "B", DAY, DAY, "Netflix", "Fun", D(9), None), (2, 1, "B", DAY, DAY, "NETFLIX", None, D(9), None),
        (3, 1, "B", DAY, DAY, "SHOP", "", D(5), None), (4, 2, "B", DAY, DAY, "COSTCO", "Grocery", D(5), None),
    ]
    batch = [(1, 1, 1, "B", DAY, DAY, "netflix ", "Other", D(9), None), (2, 1, 2, "B", DAY, DAY, "PIZZA", "x", None, None)]
    _write(spark, tmp_path, stored, batch)
    found = {(r.source, r.id): (r.old_category, r.new_category, r.stays) for r in store.recategorize_ledger_job(spark, str(tmp_path)).collect()}
    assert found == {
        ("stored", 1): ("Fun", "Subscriptions", True), ("stored", 2): (None, "Subscriptions", False),
        ("inserted", 1): ("Other", "Subscriptions", False), ("inserted", 2): ("x", "Restaurants", True),
    }


def test_rules_change_the_store_once(spark):
    ledgers = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"))
    ledgers.ensure()
    batch = spark.createDataFrame(
        [(1, 1, "B", DAY, DAY, "GYM", "a", D(1)), (2, 1, "B", DAY, DAY, "GYM", "b", D(1)), (3, 1, "B", DAY, DAY, "BAR", None, D(1))], f"seq BIGINT, {VALUES}")
    ST.upsert(ledgers, "charges", batch, ["seq"])
    assert ST.recategorize(ledgers, [("GYM", "Health")]).count() == 2
    assert {(r.seq, r.category) for r in ledgers.read("charges").collect()} == {(1, "Health"), (3, None)}
    assert ST.recategorize(ledgers, [("GYM", "Health")]).isEmpty()
    # Later loads meet the new fingerprints, also through a new handle on the same files.
    again = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", ledgers.location)
    again.ensure()
    known = ST.upsert(again, "charges", batch.withColumn("category", F.when(F.col("seq") < 3, "Health")), ["seq"])
    assert (known.known, known.inserted_count) == (3, 0)


@pytest.mark.parametrize("rewrite", [lambda ledgers: ledgers.merge_loads("charges"), lambda ledgers: ST.recategorize(ledgers, [("GYM", "Health")])])
def test_a_save_during_a_rewrite_is_kept(spark, monkeypatch, rewrite):
    ledgers = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"))
    ledgers.ensure()
    rows = [(n, 1, "B", DAY, DAY, f"GYM {n}", "a", D(1)) for n in range(3)]
    for row in rows[:2]:
        ST.upsert(ledgers, "charges", spark.createDataFrame([row], f"seq BIGINT, {VALUES}"), ["seq"])
    write = ledgers.write_rows

    def write_late(*args, **kwargs):
        done = write(*args, **kwargs)
        monkeypatch.undo()
        ST.upsert(ledgers, "charges", spark.createDataFrame(rows[1:], f"seq BIGINT, {VALUES}"), ["seq"])
        return done

    monkeypatch.setattr(ledgers, "write_rows", write_late)
    rewrite(ledgers)
    assert sorted(r.seq for r in ledgers.read("charges").collect()) == [0, 1, 2]
    assert len({r.entry_id for r in ledgers.read("charges").collect()}) == 3


def test_monthly_totals_outlast_rewrites(spark):
    ledgers = LedgerStore(spark, f"t_{uuid.uuid4().hex[:10]}", tempfile.mkdtemp(prefix="cardledger-store-"))
    ledgers.ensure()
    for epoch, description in enumerate(("GYM", "GYM ", "BAR")):
        batch = spark.createDataFrame([(epoch, 1, "B", DAY, DAY, description, f"c{epoch}", D(40 + epoch // 2 * 2))], f"seq BIGINT, {VALUES}")
        ST.upsert(ledgers, "charges", batch, ["seq"], load_id=f"s-{epoch}")
        upserts._record_monthly_delta(ledgers, f"s-{epoch}")

    def totals(frame):
        return [(r.account_id, r.month, r.total_spend) for r in frame.collect()]

    for rewrite in (lambda: ledgers.merge_loads("charges"), lambda: ST.recategorize(ledgers, [("GYM", "Health")])):
        rewrite()
        # The stream repeats its last epoch, whose row is stored.
        ST.upsert(ledgers, "charges", batch, ["seq"], load_id="s-2")
        upserts._record_monthly_delta(ledgers, "s-2")
        assert totals(upserts.current_monthly_spend(ledgers)) == totals(reports.monthly_spend(ledgers.read("charges")))
    assert totals(upserts.current_monthly_spend(ledgers)) == [(1, DAY, D(82))]


def test_withdrawn_uploads_leave_what_the_others_would_have_stored(spark, sf0001):
    uploads, pages = tables.uploads(spark, sf0001), tables.pages(spark, sf0001)
    entries = S.statement_entries(S.statement_texts(uploads, pages))
    # Some files are uploaded again later, in a session that is not withdrawn.
    again = entries.where("doc_id % 3 = 0").withColumns({"doc_id": F.col("doc_id") + 10**6, "uploaded_at": F.col("uploaded_at") + F.expr("interval 1 day")})
    entries = entries.unionByName(again).checkpoint()
    odd = uploads.where("upload_batch % 2 = 1").select("doc_id")
    both, alone = store.scratch_store(spark), store.scratch_store(spark)
    store.save_statements(both, entries)
    store.save_statements(alone, entries.join(odd, "doc_id", "left_anti"))
    assert store.withdraw_uploads(both, entries, odd).where("stays").count() > 0
    for _ in range(2):
        for ledger in ("charges", "payments"):
            left, wanted = (s.read(ledger).drop("entry_id", "stored_at", "load_id") for s in (both, alone))
            assert left.exceptAll(wanted).isEmpty() and wanted.exceptAll(left).isEmpty()
        assert store.withdraw_uploads(both, entries, odd).isEmpty()


def test_backtest_sees_no_later_charges(spark, tmp_path):
    months = [dt.date(2021 + i // 12, i % 12 + 1, 9) for i in range(30) if i != 20]
    rows = [(i, 1, "B", m, m, "X", "c", D(100 + 7 * i), None) for i, m in enumerate(months)] + [(99, 2, "B", DAY, DAY, "X", "c", D(1), None)]
    _write(spark, tmp_path, rows, [])
    found = {(r.origin, r.ds): r for r in forecast.forecast_backtest_job(spark, str(tmp_path)).collect()}
    origins = sorted({o for o, _ in found})
    assert origins == [m.replace(day=1) for m in months[-13:-1]]
    assert {ds for o, ds in found if o == origins[0]} == {dt.date(2022, 6, 1), dt.date(2022, 7, 1), dt.date(2022, 8, 1)}
    ledger = tables.charge_ledger(spark, str(tmp_path))
    origin = origins[4]
    past = FC.smoothed_spend(ledger.where(F.col("trans_date") < F.add_months(F.lit(origin), 1)).where("account_id = 1"))
    for r in FC.forecast_spend(FC.forecast_calendar(past, 4)).where(F.col("ds") > origin).collect():
        if (origin, r.ds) in found:
            own = found[origin, r.ds]
            assert (own.yhat, own.yhat_lower, own.yhat_upper) == pytest.approx((r.yhat, r.yhat_lower, r.yhat_upper))
            assert own.n_months == r.n_months and own.naive == past.where(F.col("ds") == origin).first().y
            assert own.in_band == (own.yhat_lower <= own.actual <= own.yhat_upper)


def test_alerts_do_not_depend_on_other_arrivals(spark, tmp_path):
    rows = [(i, 1, "B", DAY + dt.timedelta(i % 90), DAY, f"SHOP {i % 5}", "c", D(10 + i % 17), None) for i in range(400)]
    rows += [(1000 + i, 2, "B", DAY, DAY, f"S{i}", "c", D(5), None) for i in range(29)]
    new = [(i, 1, 1, "B", DAY + dt.timedelta(i % 60), None, "SHOP 1", None if i % 2 else "new", D(12 + i % 5), None) for i in range(40)]
    new += [(50, 1, 1, "B", DAY, None, "SHOP 1", "c", D(800), None), (51, 1, 2, "B", DAY, None, "S", "c", D(1), None), (52, 1, 1, "B", None, None, "S", "c", D(1), None)]
    scores = []
    for name, batch in (("all", new), ("few", new[30:])):
        _write(spark, tmp_path / name, rows, batch)
        scores.append({r.seq: r for r in anomalies.incoming_charge_alerts(spark, str(tmp_path / name)).collect()})
    assert set(scores[0]) == {*range(40), 50}
    assert min(scores[0].values(), key=lambda r: r.anomaly_score).seq == 50 and scores[0][50].is_anomaly
    assert all(scores[0][seq] == r for seq, r in scores[1].items())


def test_impossible_dates_move_to_an_earlier_year(spark):
    uploaded = dt.datetime(2023, 1, 20)
    cases = {
        dt.date(2023, 2, 20): None, dt.date(2023, 2, 21): dt.date(2022, 2, 21), dt.date(2023, 12, 30): dt.date(2022, 12, 30),
        dt.date(2048, 2, 29): dt.date(2020, 2, 29), dt.date(2099, 1, 5): dt.date(2023, 1, 5), dt.date(2010, 1, 5): None,
    }
    entries = spark.createDataFrame([(uploaded, d, None) for d in cases], "uploaded_at TIMESTAMP, trans_date DATE, post_date DATE")
    found = {r.trans_date: (r.true_trans_date, r.true_post_date) for r in S.repaired_dates(entries).collect()}
    assert found == {d: (true, None) for d, true in cases.items() if true}
