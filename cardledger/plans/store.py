"""Store jobs: fingerprints, insert-if-absent loads, table upkeep and report views.

The jobs that write take the tables of ``tables_dir`` as the ledgers' current
state: the stored ledgers are attached in place to a fresh ``LedgerStore``
under the session's checkpoint folder, and the job writes its new rows there.
The given folder is only read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.rules import CATEGORY_RULES
from cardledger.operators import statements as S
from cardledger.operators import store as ST
from cardledger.plans.reports import _fingerprint_sql
from cardledger.plans.statements import PARSED_LINES_SQL
from cardledger.session import checkpoint_dir, scratch_path
from cardledger.sources import tables
from cardledger.sources.catalog import LEDGERS, LedgerStore, hashed_keys

BATCH_ORDER = ["seq"]
STATEMENT_ORDER = ["uploaded_at", "doc_id", "line_no"]


def scratch_store(spark: SparkSession, name: str = "ledgers") -> LedgerStore:
    """An empty store in a new database under the checkpoint folder."""
    store = LedgerStore(spark, f"cardledger_{uuid.uuid4().hex[:12]}", scratch_path(spark, name))
    store.ensure()
    return store


def seeded_store(spark: SparkSession, tables_dir: str, ledgers=("charges", "payments")) -> LedgerStore:
    """A store whose first rows are the stored ledgers of ``tables_dir``, read in place."""
    store = scratch_store(spark)
    if "charges" in ledgers:
        store.attach("charges", f"{tables_dir}/charge_ledger.parquet")
    if "payments" in ledgers:
        store.attach("payments", f"{tables_dir}/payment_ledger.parquet")
    return store


def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming charges validated and projected to the stored layout with fingerprints."""
    return ST.prepare(tables.charge_batch(spark, tables_dir), "charges", keep=["seq", "account_id"])


def prepare_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming payments validated and projected to the stored layout with fingerprints."""
    return ST.prepare(tables.payment_batch(spark, tables_dir), "payments", keep=["seq", "account_id"])


def new_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming charges whose fingerprint the account's stored ledger does not hold."""
    return ST.new_rows(prepare_transactions(spark, tables_dir), tables.charge_ledger(spark, tables_dir))


def added_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that saving ``charge_batch`` would add to the stored charges, without saving it."""
    batch = prepare_transactions(spark, tables_dir)
    stored = hashed_keys(tables.charge_ledger(spark, tables_dir), batch, "category")
    return ST.inserted_of(ST.classify(batch, [stored], BATCH_ORDER))


def _inserted(result: ST.UpsertResult, ledger: str) -> DataFrame:
    values = ["bank", "trans_date", "post_date", "description"] + (["category"] if ledger == "charges" else [])
    return result.inserted.select("account_id", "row_hash", "seq", *values, "amount")


def upsert_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges of ``charge_batch`` inserted into the stored charge ledger."""
    store = seeded_store(spark, tables_dir, ("charges",))
    result = ST.upsert(store, "charges", tables.charge_batch(spark, tables_dir), BATCH_ORDER)
    return _inserted(result, "charges")


def upsert_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments of ``payment_batch`` inserted into the stored payment ledger."""
    store = seeded_store(spark, tables_dir, ("payments",))
    result = ST.upsert(store, "payments", tables.payment_batch(spark, tables_dir), BATCH_ORDER)
    return _inserted(result, "payments")


def _count_rows(spark: SparkSession, rows: list[tuple], first: str) -> DataFrame:
    return spark.createDataFrame(
        rows, f"ledger STRING, {first} BIGINT, known BIGINT, collapsed BIGINT, inserted BIGINT"
    )


def save_batches(store: LedgerStore, charges: DataFrame, payments: DataFrame) -> DataFrame:
    """Upsert a charge batch and a payment batch, refresh the views, report the counts."""
    spark = charges.sparkSession
    # Validate both frames before writing either ledger.
    ST.resolve_columns(charges, True)
    ST.resolve_columns(payments, False)
    c = ST.upsert(store, "charges", charges, BATCH_ORDER)
    p = ST.upsert(store, "payments", payments, BATCH_ORDER)
    store.define_views()
    return _count_rows(
        spark,
        [("charges", c.received, c.known, c.collapsed, c.inserted_count),
         ("payments", p.received, p.known, p.collapsed, p.inserted_count)],
        "received",
    )


def batch_save_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store incoming charge and payment batches, skipping known rows and repeats."""
    store = seeded_store(spark, tables_dir)
    return save_batches(store, tables.charge_batch(spark, tables_dir), tables.payment_batch(spark, tables_dir))


def save_statements(store: LedgerStore, entries: DataFrame) -> DataFrame:
    """Upsert parsed statement entries into both ledgers in upload order; report counts.

    The entries are checkpointed once: both ledgers read them, and a parse
    should not run twice.
    """
    spark = entries.sparkSession
    checkpoint_dir(spark)
    entries = entries.checkpoint(eager=True)
    c = ST.upsert(store, "charges", S.charges_of_with_order(entries), STATEMENT_ORDER)
    p = ST.upsert(store, "payments", S.payments_of_with_order(entries), STATEMENT_ORDER)
    store.define_views()
    return _count_rows(
        spark,
        [("charges", c.received, c.known, c.collapsed, c.inserted_count),
         ("payments", p.received, p.known, p.collapsed, p.inserted_count)],
        "parsed",
    )


def statement_save_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all uploads and store their entries without re-inserting stored rows."""
    store = seeded_store(spark, tables_dir)
    texts = S.statement_texts(tables.uploads(spark, tables_dir), tables.pages(spark, tables_dir))
    return save_statements(store, S.statement_entries(texts))


def ensure_ledgers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create missing ledger tables; here both exist, loaded with the stored ledgers."""
    store = seeded_store(spark, tables_dir)
    return store.ensure()


def read_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the stored charge ledger, read back from the catalog table."""
    store = seeded_store(spark, tables_dir, ("charges",))
    cols = tables.charge_ledger(spark, tables_dir).columns
    return store.read("charges").select(*cols)


def append_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append a batch as it is to the charge ledger and read the whole ledger back."""
    store = seeded_store(spark, tables_dir, ("charges",))
    store.append_as_is("charges", tables.charge_batch(spark, tables_dir))
    rows = store.read("charges")
    return rows.select(
        F.when(F.col("load_id") == "given", F.lit("stored")).otherwise(F.lit("appended")).alias("source"),
        "account_id", "bank", "trans_date", "post_date", "description", "category", "amount",
    )


def report_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Define the three report views over the stored charges and count their rows."""
    store = seeded_store(spark, tables_dir, ("charges",))
    return store.define_views()


def recategorize_ledger_job(spark: SparkSession, tables_dir: str,
                            keywords: list[tuple[str, str]] = CATEGORY_RULES) -> DataFrame:
    """Save the incoming batch, then apply category rules to all stored charges and list what changed."""
    store = seeded_store(spark, tables_dir, ("charges",))
    ST.upsert(store, "charges", tables.charge_batch(spark, tables_dir), BATCH_ORDER)
    changes = ST.recategorize(store, keywords)
    store.define_views()
    from_batch = F.col("seq").isNotNull()
    return changes.select(
        F.when(from_batch, "inserted").otherwise("stored").alias("source"), F.coalesce("seq", "entry_id").alias("id"),
        "account_id", "old_category", "new_category", "row_hash", "stays",
    )


def withdraw_uploads(store: LedgerStore, entries: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Take the entries of withdrawn uploads (doc_id) out of both ledgers, refresh the views, and list them."""
    charges = ST.withdraw(store, "charges", S.charges_of_with_order(entries), withdrawn, STATEMENT_ORDER)
    payments = ST.withdraw(store, "payments", S.payments_of_with_order(entries), withdrawn, STATEMENT_ORDER)
    store.define_views()
    return charges.unionByName(payments)


def withdraw_uploads_job(spark: SparkSession, tables_dir: str, sessions: list[int] | None = None) -> DataFrame:
    """Save all statements, then take those of some upload sessions back out; by default of all odd ones."""
    store = seeded_store(spark, tables_dir)
    uploads = tables.uploads(spark, tables_dir)
    entries = S.statement_entries(S.statement_texts(uploads, tables.pages(spark, tables_dir))).checkpoint()
    save_statements(store, entries)
    chosen = F.pmod("upload_batch", F.lit(2)) == 1 if sessions is None else F.col("upload_batch").isin(sessions)
    return withdraw_uploads(store, entries, uploads.where(chosen).select("doc_id"))


def compact_ledgers(store: LedgerStore) -> DataFrame:
    """Merge the files that a store's loads left behind, and report each ledger's rows and files."""
    rows = []
    for ledger in LEDGERS:
        loads, before = store.loads(ledger), len(store.read(ledger).inputFiles())
        store.merge_loads(ledger)
        merged = store.read(ledger)
        held = merged.agg(F.count("*"), F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)")).first()
        rows.append((ledger, loads, *held, before, len(merged.inputFiles())))
    store.define_views()
    return store.spark.createDataFrame(
        rows, "ledger STRING, loads BIGINT, row_count BIGINT, amount_total DECIMAL(28,2), files_before BIGINT, files_after BIGINT"
    )


# DuckDB SQL for the rows an insert-if-absent load adds, over views named after the tables.
_BATCH_HASH_SQL = "SELECT *, " + _fingerprint_sql("category") + " AS row_hash FROM charge_batch"
_STORED_KEYS_SQL = "SELECT DISTINCT account_id, " + _fingerprint_sql("category") + " AS row_hash FROM charge_ledger"

NEW_ROWS_SQL = (
    "WITH b AS (" + _BATCH_HASH_SQL + "), s AS (" + _STORED_KEYS_SQL + ") "
    "SELECT seq, account_id, bank, trans_date, post_date, description, category, amount, row_hash "
    "FROM b WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.account_id = b.account_id AND s.row_hash = b.row_hash)"
)

UPSERT_CHARGES_SQL = (
    "WITH b AS (" + _BATCH_HASH_SQL + "), s AS (" + _STORED_KEYS_SQL + "), "
    "n AS (SELECT * FROM b WHERE NOT EXISTS "
    "(SELECT 1 FROM s WHERE s.account_id = b.account_id AND s.row_hash = b.row_hash)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY account_id, row_hash ORDER BY seq) AS k FROM n) "
    "SELECT account_id, row_hash, seq, bank, trans_date, post_date, description, category, amount "
    "FROM r WHERE k = 1"
)

PREPARE_TRANSACTIONS_SQL = (
    "SELECT seq, account_id, bank, trans_date, post_date, description, category, amount, "
    + _fingerprint_sql("category") + " AS row_hash FROM charge_batch"
)

PREPARE_PAYMENTS_SQL = (
    "SELECT seq, account_id, bank, trans_date, post_date, description, amount, "
    + _fingerprint_sql(None) + " AS row_hash FROM payment_batch"
)

UPSERT_PAYMENTS_SQL = (
    "WITH b AS (SELECT *, " + _fingerprint_sql(None) + " AS row_hash FROM payment_batch), "
    "s AS (SELECT DISTINCT account_id, " + _fingerprint_sql(None) + " AS row_hash FROM payment_ledger), "
    "n AS (SELECT * FROM b WHERE NOT EXISTS "
    "(SELECT 1 FROM s WHERE s.account_id = b.account_id AND s.row_hash = b.row_hash)), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY account_id, row_hash ORDER BY seq) AS k FROM n) "
    "SELECT account_id, row_hash, seq, bank, trans_date, post_date, description, amount FROM r WHERE k = 1"
)

READ_TABLE_SQL = "SELECT * FROM charge_ledger"

APPEND_TABLE_SQL = """
SELECT 'stored' AS source, account_id, bank, trans_date, post_date, description, category, amount FROM charge_ledger
UNION ALL
SELECT 'appended', account_id, bank, trans_date, post_date, description, category, amount FROM charge_batch
"""

ENSURE_LEDGERS_SQL = """
SELECT 'charges' AS table_name, true AS existed, count(*) AS rows FROM charge_ledger
UNION ALL
SELECT 'payments', true, count(*) FROM payment_ledger
"""

BATCH_SAVE_JOB_SQL = (
    "WITH cb AS (SELECT account_id, " + _fingerprint_sql("category") + " AS h FROM charge_batch), "
    "cs AS (SELECT DISTINCT account_id, " + _fingerprint_sql("category") + " AS h FROM charge_ledger), "
    "pb AS (SELECT account_id, " + _fingerprint_sql(None) + " AS h FROM payment_batch), "
    "ps AS (SELECT DISTINCT account_id, " + _fingerprint_sql(None) + " AS h FROM payment_ledger), "
    "c AS (SELECT cb.*, cs.h IS NOT NULL AS known FROM cb LEFT JOIN cs USING (account_id, h)), "
    "p AS (SELECT pb.*, ps.h IS NOT NULL AS known FROM pb LEFT JOIN ps USING (account_id, h)) "
    "SELECT 'charges' AS ledger, count(*) AS received, count(*) FILTER (WHERE known) AS known, "
    "count(*) FILTER (WHERE NOT known) - count(DISTINCT (account_id, h)) FILTER (WHERE NOT known) AS collapsed, "
    "count(DISTINCT (account_id, h)) FILTER (WHERE NOT known) AS inserted FROM c "
    "UNION ALL SELECT 'payments', count(*), count(*) FILTER (WHERE known), "
    "count(*) FILTER (WHERE NOT known) - count(DISTINCT (account_id, h)) FILTER (WHERE NOT known), "
    "count(DISTINCT (account_id, h)) FILTER (WHERE NOT known) FROM p"
)

_PARSED_HASHED_SQL = (
    "SELECT p.*, u.uploaded_at, CASE WHEN kind = 'charge' THEN " + _fingerprint_sql("category") + " ELSE "
    + _fingerprint_sql(None) + " END AS row_hash FROM (SELECT *, 'CIBC' AS bank FROM ("
    + PARSED_LINES_SQL + ") WHERE kind IS NOT NULL) p JOIN statement_uploads u USING (doc_id)"
)

STATEMENT_SAVE_JOB_SQL = (
    "WITH e AS (" + _PARSED_HASHED_SQL + "), "
    "cs AS (SELECT DISTINCT account_id, " + _fingerprint_sql("category") + " AS row_hash FROM charge_ledger), "
    "ps AS (SELECT DISTINCT account_id, " + _fingerprint_sql(None) + " AS row_hash FROM payment_ledger), "
    "k AS (SELECT e.kind, e.account_id, e.row_hash, "
    "CASE WHEN e.kind = 'charge' THEN cs.row_hash IS NOT NULL ELSE ps.row_hash IS NOT NULL END AS known FROM e "
    "LEFT JOIN cs ON e.kind = 'charge' AND cs.account_id = e.account_id AND cs.row_hash = e.row_hash "
    "LEFT JOIN ps ON e.kind = 'payment' AND ps.account_id = e.account_id AND ps.row_hash = e.row_hash) "
    "SELECT CASE kind WHEN 'charge' THEN 'charges' ELSE 'payments' END AS ledger, count(*) AS parsed, "
    "count(*) FILTER (WHERE known) AS known, "
    "count(*) FILTER (WHERE NOT known) - count(DISTINCT (account_id, row_hash)) FILTER (WHERE NOT known) "
    "AS collapsed, count(DISTINCT (account_id, row_hash)) FILTER (WHERE NOT known) AS inserted "
    "FROM k GROUP BY kind"
)

WITHDRAW_UPLOADS_SQL = (
    "WITH e AS (SELECT p.*, CASE kind WHEN 'charge' THEN 'charges' ELSE 'payments' END AS ledger, upload_batch % 2 = 1 AS withdrawn "
    "FROM (" + _PARSED_HASHED_SQL + ") p JOIN (SELECT doc_id, upload_batch FROM statement_uploads) USING (doc_id)), "
    "s AS (SELECT 'charges' AS ledger, account_id, " + _fingerprint_sql("category") + " AS row_hash FROM charge_ledger "
    "UNION SELECT 'payments', account_id, " + _fingerprint_sql(None) + " FROM payment_ledger), "
    "saved AS (SELECT * FROM e ANTI JOIN s USING (ledger, account_id, row_hash) "
    "QUALIFY row_number() OVER (PARTITION BY ledger, account_id, row_hash ORDER BY uploaded_at, doc_id, line_no) = 1), "
    "rest AS (SELECT ledger, account_id, row_hash, doc_id AS new_doc_id, line_no AS new_line_no FROM e WHERE NOT withdrawn "
    "QUALIFY row_number() OVER (PARTITION BY ledger, account_id, row_hash ORDER BY uploaded_at, doc_id, line_no) = 1) "
    "SELECT ledger, account_id, row_hash, doc_id, line_no, new_doc_id IS NOT NULL AS stays, new_doc_id, new_line_no "
    "FROM saved LEFT JOIN rest USING (ledger, account_id, row_hash) WHERE withdrawn"
)
