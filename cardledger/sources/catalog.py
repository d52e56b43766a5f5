"""Ledger tables in the Spark catalog.

A ``LedgerStore`` owns two ledgers, ``charges`` and ``payments``, and three
report views, all in one catalog database whose files live under a folder the
caller names. Each ledger can be read as a view of its name.

Layout choices, made for ledgers far larger than any batch:

* Ledger tables are bucketed on ``(account_id, row_hash)``. The insert-if-absent
  check joins a batch with the stored fingerprints; with bucketed storage the
  stored side is read bucket by bucket with no shuffle, and only the batch
  moves.
* Every write is a partition of its own, which nobody reads until it is
  committed. A commit names the writes that make up the ledger from then on,
  and succeeds only if the ledger is still in the state the writer has read.
  Otherwise the writer looks again, so writers at the same time neither store
  a charge twice nor lose one, and a job that stops midway changes nothing.
* An existing ledger given as Parquet files is attached, not copied. Its rows
  have no stored fingerprints; those that a batch could meet are hashed when it
  arrives, until ``merge_loads`` stores the ledger anew.
* Rows keep the name of the load that brought them, also when they are
  rewritten.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.fingerprint import row_fingerprint
from cardledger.sources.commit_log import CommitLog

LEDGERS = ("charges", "payments")

_VALUE_COLUMNS = {
    "charges": ["bank", "trans_date", "post_date", "description", "category", "amount"],
    "payments": ["bank", "trans_date", "post_date", "description", "amount"],
}
_TYPES = {
    "entry_id": "BIGINT",
    "account_id": "BIGINT",
    "seq": "BIGINT",
    "doc_id": "BIGINT",
    "line_no": "INT",
    "bank": "STRING",
    "trans_date": "DATE",
    "post_date": "DATE",
    "description": "STRING",
    "category": "STRING",
    "amount": "DECIMAL(18,2)",
    "stored_at": "TIMESTAMP",
    "row_hash": "STRING",
    "load_id": "STRING",
    "write_id": "STRING",
}


def ledger_columns(ledger: str) -> list[str]:
    """The columns of a ledger.

    ``seq`` (batch arrival order) or ``doc_id`` and ``line_no`` (statement
    line) record where a stored row came from; imported rows have none.
    """
    return ["entry_id", "account_id", "seq", "doc_id", "line_no", *_VALUE_COLUMNS[ledger],
            "stored_at", "row_hash", "load_id"]


def value_columns(ledger: str) -> list[str]:
    return list(_VALUE_COLUMNS[ledger])


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def hashed_keys(stored: DataFrame, batch: DataFrame, category: str | None) -> DataFrame:
    """``(account_id, row_hash)`` of the stored rows that have an account and date of the batch.

    Equal fingerprints have equal dates, so no other stored row can match; undated rows meet undated ones.
    """
    met = batch.select(F.col("account_id").alias("_account"), F.col("trans_date").alias("_date")).distinct()
    near = stored.join(met, (F.col("account_id") == F.col("_account")) & F.col("trans_date").eqNullSafe(F.col("_date")), "left_semi")
    return near.select("account_id", row_fingerprint(category=category).alias("row_hash"))


@dataclass(frozen=True)
class LedgerState:
    """What a ledger consists of: the writes of each of its tables and, perhaps, attached Parquet files."""

    number: int
    writes: dict[str, list[str]] = field(default_factory=dict)
    given: str | None = None
    next_entry_id: int = 1
    #: How often the contents were changed by more than new rows.
    revisions: int = 0


class LedgerStore:
    """The charge and payment ledgers of one catalog database."""

    def __init__(self, spark: SparkSession, database: str, location: str, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._logs = {ledger: CommitLog(spark, f"{self.location}/{ledger}_commits") for ledger in LEDGERS}

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(name))

    def state(self, ledger: str) -> LedgerState:
        """The ledger as it is now. Its tables are entered in the catalog if another session made them."""
        number, found = self._logs[ledger].latest()
        for name in found.get("writes", ()):
            self._create_table(ledger, name)
        return LedgerState(number, **found)

    def commit(self, ledger: str, state: LedgerState, **changes) -> bool:
        """Change the ledger, unless it is no longer in the given state."""
        new = asdict(replace(state, **changes))
        done = self._logs[ledger].commit(new.pop("number") + 1, new)
        if done:
            self._publish(ledger)
        return done

    def _publish(self, ledger: str) -> None:
        """Let the ledger's view, and those built on it, show its latest state."""
        shown = None
        while shown != (state := self.state(ledger)):
            columns = ledger_columns(ledger)
            parts = []
            for name, writes in state.writes.items():
                committed = ", ".join(f"'{write}'" for write in writes) or "NULL"
                parts.append(f"SELECT {', '.join(columns)} FROM {self.table(name)} WHERE write_id IN ({committed})")
            if state.given:
                own = self.spark.read.parquet(state.given).columns
                given = {c: c if c in own else f"CAST(NULL AS {_TYPES[c]}) AS {c}" for c in columns} | {"load_id": "'given' AS load_id"}
                parts.append(f"SELECT {', '.join(given.values())} FROM parquet.`{state.given}`")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(ledger)} AS {' UNION ALL '.join(parts)}")
            shown = state

    def _create_table(self, ledger: str, name: str) -> None:
        """Create a table of the ledger if missing; one over existing files gets its writes recovered."""
        if self.exists(name):
            return
        cols = ", ".join(f"{c} {_TYPES[c]}" for c in [*ledger_columns(ledger), "write_id"])
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({cols}) USING parquet "
            f"PARTITIONED BY (write_id) CLUSTERED BY (account_id, row_hash) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.location}/{name}'"
        )
        try:
            self.spark.sql(f"ALTER TABLE {self.table(name)} RECOVER PARTITIONS")
        except Exception as err:
            # A new table has no folder yet, hence no writes to recover.
            if "does not exist" not in str(err):
                raise

    def _new_table(self, ledger: str) -> str:
        name = f"{ledger}_{uuid.uuid4().hex[:12]}"
        self._create_table(ledger, name)
        return name

    def ensure(self) -> DataFrame:
        """Create missing ledger tables; report per table whether it existed and its rows."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        existed = {}
        for name in LEDGERS:
            state = self.state(name)
            existed[name] = bool(state.writes)
            if state.writes:
                self._publish(name)
            else:
                table = self._new_table(name)
                self.commit(name, state, writes={table: []})
        frames = [
            self.read(name).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"), F.lit(existed[name]).alias("existed"), "rows"
            )
            for name in LEDGERS
        ]
        return frames[0].unionByName(frames[1])

    def attach(self, ledger: str, path: str) -> None:
        """Take the Parquet files at ``path`` as rows of the ledger, without copying or hashing them.

        They are read in place as load ``given``.
        """
        last = self.spark.read.parquet(path).agg(F.max("entry_id")).first()[0] or 0
        state = self.state(ledger)
        while not self.commit(ledger, state, given=path, next_entry_id=max(last + 1, state.next_entry_id)):
            state = self.state(ledger)

    def _given(self, ledger: str, state: LedgerState) -> DataFrame:
        stored = self.spark.read.parquet(state.given)
        own = {c: F.col(c) if c in stored.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in ledger_columns(ledger)}
        return stored.select(*(own | {"load_id": F.lit("given").alias("load_id")}).values())

    def _written(self, ledger: str, state: LedgerState) -> list[DataFrame]:
        return [self.spark.table(self.table(name)).where(F.col("write_id").isin(writes)) for name, writes in state.writes.items()]

    def read(self, ledger: str, state: LedgerState | None = None) -> DataFrame:
        """All rows of the ledger: those attached and those of every load.

        Attached rows have no stored fingerprint; ``row_hash`` is null for them.
        """
        state = state or self.state(ledger)
        parts = [part.drop("write_id") for part in self._written(ledger, state)]
        parts += [self._given(ledger, state)] if state.given else []
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def fingerprints(self, ledger: str, batch: DataFrame, state: LedgerState | None = None) -> list[DataFrame]:
        """Stored ``(account_id, row_hash)`` keys that the batch could meet.

        Stored fingerprints are read bucket by bucket. Of attached rows, only
        those of an account and date in the batch are hashed.
        """
        state = state or self.state(ledger)
        keys = [part.select("account_id", "row_hash") for part in self._written(ledger, state)]
        if state.given:
            category = "category" if ledger == "charges" else None
            keys.append(hashed_keys(self._given(ledger, state), batch, category))
        return keys

    def write_rows(self, ledger: str, rows: DataFrame, load_id: str | Column, table: str, apart: bool = False) -> list[str]:
        """Write rows in ledger layout, a file for each bucket; absent columns are null.

        Returns the names of the writes, which no reader sees before a commit
        names them. A column as ``load_id`` gives each row its own load; with
        ``apart``, each load is a write with its own files.
        """
        cols = [F.col(c) if c in rows.columns else F.lit(None).cast(_TYPES[c]).alias(c) for c in ledger_columns(ledger) if c != "load_id"]
        write_id, load = f"write-{uuid.uuid4().hex}", F.lit(load_id).alias("load_id")
        dealt = rows.select(*cols, load).repartition(self.buckets, "account_id", "row_hash")
        own = F.concat(F.lit(f"{write_id}-"), F.col("load_id")) if apart else F.lit(write_id)
        dealt.withColumn("write_id", own).write.insertInto(self.table(table))
        return [f"{write_id}-{row.load_id}" for row in rows.select(load).distinct().collect()] if apart else [write_id]

    def add(self, ledger: str, rows: DataFrame, load_id: str | Column, state: LedgerState, numbered: int = 0, apart: bool = False) -> bool:
        """Add rows to the ledger, of which ``numbered`` got the next storage ids; False if it has changed since ``state``."""
        table = next(reversed(state.writes))
        writes = state.writes | {table: [*state.writes[table], *self.write_rows(ledger, rows, load_id, table, apart)]}
        return self.commit(ledger, state, writes=writes, next_entry_id=state.next_entry_id + numbered)

    def replace(self, ledger: str, rows: DataFrame, state: LedgerState) -> bool:
        """Make ``rows``, in ledger layout with fingerprints, the whole contents; False if the ledger has changed since ``state``.

        The earlier files stay for jobs that still read them.
        """
        name = self._new_table(ledger)
        writes = self.write_rows(ledger, rows, F.col("load_id"), name)
        return self.commit(ledger, state, writes={name: writes}, given=None, revisions=state.revisions + 1)

    def revise(self, ledger: str, state: LedgerState, touched: DataFrame, change: Callable[[DataFrame], DataFrame]) -> bool:
        """Change stored rows of some uploads; False if the ledger has changed since ``state``.

        ``touched`` has the uploads' doc_id. ``change`` gets all rows of the
        writes that hold some of theirs and returns what is to be stored instead;
        other writes and attached rows stay as they are.
        """
        old, parts = set(), []
        for part in self._written(ledger, state):
            # At most one name for each write of the ledger.
            held = {r.write_id for r in part.join(touched, "doc_id", "left_semi").select("write_id").distinct().collect()}
            if held:
                parts.append(part.where(F.col("write_id").isin(list(held))).drop("write_id"))
                old |= held
        if not old:
            return True
        table = next(reversed(state.writes))
        new = self.write_rows(ledger, change(reduce(DataFrame.unionByName, parts)), F.col("load_id"), table)
        writes = {name: [w for w in own if w not in old] for name, own in state.writes.items()}
        return self.commit(ledger, state, writes=writes | {table: writes[table] + new}, revisions=state.revisions + 1)

    def loads(self, ledger: str) -> int:
        """How many writes make up the ledger, attached files counting as one."""
        state = self.state(ledger)
        return sum(map(len, state.writes.values())) + bool(state.given)

    def merge_loads(self, ledger: str) -> None:
        """Rewrite a ledger of several loads with one file for each bucket, every row unchanged.

        Loads that arrive meanwhile stay beside the merged ones.
        """
        merged = self.state(ledger)
        if sum(map(len, merged.writes.values())) + bool(merged.given) < 2:
            return
        own = row_fingerprint(category="category" if ledger == "charges" else None)
        name = self._new_table(ledger)
        rows = self.read(ledger, merged).withColumn("row_hash", F.coalesce("row_hash", own))
        new = self.write_rows(ledger, rows, F.col("load_id"), name)
        old = {write for writes in merged.writes.values() for write in writes}
        while True:
            state = self.state(ledger)
            if state.revisions != merged.revisions or not old <= {w for writes in state.writes.values() for w in writes}:
                raise RuntimeError(f"{ledger} was rewritten by another job while its loads were merged")
            late = {table: [w for w in writes if w not in old] for table, writes in state.writes.items()}
            writes = {table: writes for table, writes in late.items() if writes} | {name: new}
            if self.commit(ledger, state, writes=writes, given=None if state.given == merged.given else state.given):
                return

    def append_as_is(self, ledger: str, df: DataFrame, load_id: str | None = None) -> int:
        """Append any frame, matching columns by name, whether or not its rows are stored already.

        Columns the frame lacks are stored as null. The rows get fingerprints,
        so a later upsert recognises them. Returns the rows appended.
        """
        load_id = load_id or new_load_id("append")
        cols = [F.col(c) if c in df.columns else F.lit(None).cast(_TYPES[c]).alias(c)
                for c in ledger_columns(ledger) if c not in ("load_id", "row_hash")]
        category = "category" if ledger == "charges" else None
        rows = df.select(*cols).withColumn("row_hash", row_fingerprint(category=category))
        while not self.add(ledger, rows, load_id, self.state(ledger)):
            pass
        return self.read(ledger).where(F.col("load_id") == load_id).count()

    def define_views(self) -> DataFrame:
        """Create or replace the three report views; report the rows each returns now. They follow the ledger as it grows."""
        charges = self.table("charges")
        views = {
            "v_monthly_spend": (
                f"SELECT account_id, trunc(trans_date, 'MM') AS month, "
                f"sum(coalesce(amount, 0)) AS total_spend FROM {charges} GROUP BY 1, 2"
            ),
            "v_category_spend": (
                f"SELECT account_id, coalesce(nullif(trim(category), ''), 'Uncategorized') AS category, "
                f"sum(coalesce(amount, 0)) AS total_spend FROM {charges} GROUP BY 1, 2"
            ),
            "v_top_merchants": (
                "SELECT account_id, rank, merchant_hint, total_spend, txn_count FROM ("
                " SELECT *, CAST(row_number() OVER (PARTITION BY account_id"
                "  ORDER BY total_spend DESC, txn_count DESC, merchant_hint) AS INT) AS rank FROM ("
                "  SELECT account_id, left(coalesce(description, ''), 80) AS merchant_hint,"
                f"  sum(coalesce(amount, 0)) AS total_spend, count(*) AS txn_count FROM {charges} GROUP BY 1, 2))"
                " WHERE rank <= 200"
            ),
        }
        frames = []
        for name, body in views.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name)} AS {body}")
            frames.append(
                self.spark.table(self.table(name)).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(name).alias("view_name"), "rows"
                )
            )
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out
