"""Insert-if-absent loading of charge and payment batches into a ``LedgerStore``.

The upsert is one plan over the whole batch:

1. ``prepare`` validates columns and adds the fingerprint (a native hash);
2. the batch is grouped by ``(account_id, row_hash)`` with partial
   aggregation, keeping the first row by arrival order and the row count --
   a repeated purchase collapses map-side, whatever its key's size;
3. a left join with the stored keys marks known fingerprints. The stored
   ledger is bucketed on the same keys, so only the batch is shuffled;
4. the classified keys are checkpointed before anything is written, so the
   counts and the inserted rows cannot change once the ledger grows;
5. new rows get dense storage ids after the last registered load (from
   per-partition counts of the checkpoint, no sort) and are appended as one
   new load.

Stored rows are never updated. Rerunning the same batch inserts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.fingerprint import row_fingerprint
from cardledger.functions.text import categorize
from cardledger.operators.ordering import dense_ids
from cardledger.session import checkpoint_dir
from cardledger.sources.catalog import LedgerStore, hashed_keys, new_load_id, value_columns

REQUIRED = ["bank", "trans_date", "post_date", "description", "amount"]
_ALIASES = {"trans_date": ["trans_date", "trans date"], "post_date": ["post_date", "post date"]}


def resolve_columns(df: DataFrame, with_category: bool) -> dict[str, str | None]:
    """Map standard ledger names to the frame's columns, ignoring letter case.

    Raises ``ValueError`` naming every missing required column. A missing
    category maps to None.
    """
    by_lower = {c.lower(): c for c in df.columns}
    found: dict[str, str | None] = {}
    wanted = REQUIRED + (["category"] if with_category else [])
    for name in wanted:
        found[name] = next((by_lower[a] for a in _ALIASES.get(name, [name]) if a in by_lower), None)
    missing = [n for n in REQUIRED if found[n] is None]
    if missing:
        raise ValueError(f"incoming ledger frame is missing required columns: {', '.join(missing)}")
    return found


def prepare(df: DataFrame, ledger: str, keep: list[str] | None = None) -> DataFrame:
    """Project a frame to the stored layout of ``ledger`` and add ``row_hash``.

    ``keep`` names extra columns to carry (arrival order, account). Values are
    kept unchanged; an absent category is null.
    """
    with_category = ledger == "charges"
    found = resolve_columns(df, with_category)
    cols: list[Column] = [F.col(c) for c in (keep or [])]
    for name in value_columns(ledger):
        src = found.get(name)
        cols.append(F.col(f"`{src}`").alias(name) if src else F.lit(None).cast("string").alias(name))
    out = df.select(*cols)
    return out.withColumn("row_hash", row_fingerprint(category="category" if with_category else None))


def new_rows(prepared: DataFrame, stored: DataFrame, category: str | None = "category") -> DataFrame:
    """Batch rows whose fingerprint no stored row of the account has; batch repeats kept.

    Only stored rows with an account and date of the batch are hashed.
    """
    stored_keys = hashed_keys(stored, prepared, category)
    return prepared.join(stored_keys, ["account_id", "row_hash"], "left_anti").select(*prepared.columns)


def classify(prepared: DataFrame, stored_keys: list[DataFrame], order: list[str]) -> DataFrame:
    """One row per batch ``(account_id, row_hash)``: its row count, first row and whether it is stored.

    Each table of stored keys is joined by itself, so bucketed ones need no shuffle.
    """
    payload = [c for c in prepared.columns if c not in ("account_id", "row_hash")]
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order]))
    grouped = prepared.groupBy("account_id", "row_hash").agg(F.count(F.lit(1)).alias("_rows"), first.alias("_first"))
    found = F.lit(False)
    for k, keys in enumerate(stored_keys):
        known = keys.distinct().withColumn(f"_known{k}", F.lit(True))
        grouped = grouped.join(known, ["account_id", "row_hash"], "left")
        found = found | F.coalesce(F.col(f"_known{k}"), F.lit(False))
    return grouped.select("account_id", "row_hash", "_rows", "_first", found.alias("_known"))


def counts_of(classified: DataFrame) -> DataFrame:
    """received, known, collapsed and inserted counts of a classified batch."""
    z = F.lit(0).cast("bigint")
    return classified.agg(
        F.coalesce(F.sum("_rows"), z).alias("received"),
        F.coalesce(F.sum(F.when(F.col("_known"), F.col("_rows"))), z).alias("known"),
        F.coalesce(F.sum(F.when(~F.col("_known"), F.col("_rows") - 1)), z).alias("collapsed"),
        F.count_if(~F.col("_known")).alias("inserted"),
    )


def inserted_of(classified: DataFrame) -> DataFrame:
    return classified.filter(~F.col("_known")).select("account_id", "row_hash", "_first.*")


@dataclass
class UpsertResult:
    """Rows inserted by an upsert (read from a checkpoint, stable after the write) and its counts."""

    inserted: DataFrame
    received: int
    known: int
    collapsed: int
    inserted_count: int
    load_id: str


def upsert(store: LedgerStore, ledger: str, batch: DataFrame, order: list[str],
           keep: list[str] | None = None, load_id: str | None = None) -> UpsertResult:
    """Insert the batch rows of ``ledger`` whose fingerprint the store does not hold.

    ``order`` names the arrival-order columns; the first row by that order
    wins within a fingerprint. Validation happens before anything is written.
    If another job changes the ledger meanwhile, the batch is checked again.
    """
    keep = list(dict.fromkeys(["account_id", *order, *(keep or [])]))
    rows = prepare(batch, ledger, keep=keep)
    # Dealt like the stored keys, so only the batch moves, whatever the session's partition count.
    prepared = rows.repartition(store.buckets, "account_id", "row_hash")
    checkpoint_dir(batch.sparkSession)
    load_id = load_id or new_load_id(ledger)
    while True:
        state = store.state(ledger)
        classified = classify(prepared, store.fingerprints(ledger, rows, state), order).checkpoint(eager=True)
        c = counts_of(classified).collect()[0]
        inserted = inserted_of(classified)
        if c["inserted"]:
            numbered, n = dense_ids(inserted, state.next_entry_id)
            if not store.add(ledger, numbered.withColumn("stored_at", F.current_timestamp()), load_id, state, n):
                continue
        return UpsertResult(inserted, int(c["received"]), int(c["known"]), int(c["collapsed"]), int(c["inserted"]), load_id)


def recategorize(store: LedgerStore, keywords: list[tuple[str, str]]) -> DataFrame:
    """Store all charges with the categories that keyword rules give them; list those changed or removed.

    A category is part of the fingerprint, so every charge gets a new one.
    Charges that thereby become equal are merged: the first stays, rows
    without a batch order before those with one. The listing reads the
    contents before the change, whose files stay.
    """
    first = Window.partitionBy("account_id", "row_hash").orderBy(F.asc_nulls_first("seq"), "entry_id")
    while True:
        state = store.state("charges")
        charges = (
            store.read("charges", state)
            .withColumn("new_category", categorize("description", "category", keywords))
            .withColumn("row_hash", row_fingerprint(category="new_category"))
            .withColumn("stays", F.row_number().over(first) == 1)
            .withColumnsRenamed({"category": "old_category"})
        )
        if store.replace("charges", charges.where("stays").withColumn("category", F.col("new_category")), state):
            break
    return charges.where(~F.col("stays") | ~F.col("old_category").eqNullSafe(F.col("new_category")))


def withdraw(store: LedgerStore, ledger: str, entries: DataFrame, withdrawn: DataFrame, order: list[str]) -> DataFrame:
    """Take the rows that came from withdrawn uploads out of a ledger, and list them.

    ``entries`` are the parsed rows of all uploads, ``withdrawn`` has the
    doc_id of those to take back. A row that a remaining upload also has stays,
    with the values of the first such row by ``order``. Withdrawing again
    changes nothing. The listing reads the contents before the change, whose
    files stay.
    """
    prepared = prepare(entries, ledger, keep=["account_id", *order]).join(withdrawn, "doc_id", "left_anti")
    first = classify(prepared, [], order).select("account_id", "row_hash", F.col("_first").alias("_new")).checkpoint()
    taken = withdrawn.select("doc_id", F.lit(True).alias("_taken")).distinct()

    def change(rows: DataFrame) -> DataFrame:
        marked = rows.join(taken, "doc_id", "left").join(first, ["account_id", "row_hash"], "left")
        kept = marked.where(F.col("_taken").isNull() | F.col("_new").isNotNull())
        values = {c: F.when(F.col("_taken"), F.col("_new")[c]).otherwise(F.col(c)) for c in ("doc_id", "line_no", *value_columns(ledger))}
        return kept.withColumns(values).select(*rows.columns)

    while True:
        state = store.state(ledger)
        before = store.read(ledger, state).join(withdrawn, "doc_id", "left_semi")
        if store.revise(ledger, state, withdrawn, change):
            break
    return before.join(first, ["account_id", "row_hash"], "left").select(
        F.lit(ledger).alias("ledger"), "account_id", "row_hash", "doc_id", "line_no", F.col("_new").isNotNull().alias("stays"),
        F.col("_new.doc_id").alias("new_doc_id"), F.col("_new.line_no").alias("new_line_no"),
    )
