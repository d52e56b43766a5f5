"""Ranked search: the documents that match each item's words best.

The index is divided by terms: rare terms belong to the first owner, frequent
ones to the last. Bundles of items visit the owners one after the other and
carry a sparse list of documents with the scores so far. What the later owners
can still add is known for each run of documents, so documents that cannot
reach the best any more stay behind, and only those.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import scratch_path, ship_package

#: ASCII letters and digits and all bytes of other characters make up terms; only ASCII letters change case.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
#: Each owner has the terms that occur in less than this share of the documents, and no earlier owner has.
OWNERS = (1 / 256, 1 / 16, 2.0)
#: Documents of a run, items of a bundle, and bytes of the items that are searched at a time.
RUN, BUNDLE, ITEM_BYTES = 8192, 256, 1 << 23
#: Bytes of a text that are divided into terms at a time.
BLOCK = 1 << 20
COUNTS = "doc_id long, length long, terms binary, counts binary"
POSTINGS = "run long, bundle int, owner int, doc_ids binary, rest binary, terms binary, ends binary, places binary, scores binary"
BUNDLES = "run long, bundle int, doc_ids binary, complete binary, ends binary, places binary, scores binary"


def _types(schema: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in schema.split(", "))])


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, with repeats, some at a time."""
    spaced, start = text.translate(TERM_BYTES), 0
    while start < len(spaced):
        end = spaced.find(b" ", start + BLOCK)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def _count(batches: Iterator[pa.RecordBatch], numbers: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """Each document's length and how often it holds the items' terms; documents without a term are left out."""
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            length, found = 0, Counter()
            for terms in terms_of(text.as_py() or b""):
                length += len(terms)
                found.update(map(numbers.get, terms))
            found.pop(None, None)
            if length:
                terms, counts = np.array(list(found), "<i4"), np.array(list(found.values()), "<i4")
                rows.append({"doc_id": doc_id, "length": length, "terms": terms.tobytes(), "counts": counts.tobytes()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _types(COUNTS))


def _statistics(batches: Iterator[pa.RecordBatch], terms: int) -> Iterator[pa.RecordBatch]:
    """Documents that hold each term; after the last term, all documents and all their terms."""
    found = np.zeros(terms + 2, np.int64)
    for batch in batches:
        held = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<i4")
        found[:terms] += np.bincount(held, minlength=terms)
        found[terms] += batch.num_rows
        found[terms + 1] += sum(batch.column(0).to_pylist())
    seen = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(found[seen])], ["term", "n"])


class Items:
    """Items of one search: their ids and, for each, its term numbers."""

    def __init__(self, rows: list, bundle: int) -> None:
        found: dict[int | None, set[bytes]] = {}
        for item_id, text in rows:
            found.setdefault(item_id, set()).update(*terms_of(bytes(text or b"")))
        self.ids, self.bundle = list(found), bundle
        self.numbers = {term: number for number, term in enumerate(sorted(set().union(*found.values())))}
        self.terms = [np.array(sorted(map(self.numbers.get, own)), np.int64) for own in found.values()]

    def bundles(self) -> Iterator[tuple[int, list[np.ndarray]]]:
        for start in range(0, len(self.ids), self.bundle):
            yield start // self.bundle, self.terms[start : start + self.bundle]


def _index(
    batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, owners: np.ndarray, documents: int, total: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Postings of each run of documents, for each bundle and owner, with what each document's terms add."""
    run = TaskContext.get().partitionId() << 32

    def rows_of(held: list[tuple]) -> Iterator[dict]:
        doc_ids, lengths, terms, counts = zip(*held, strict=True)
        place = np.repeat(np.arange(len(held), dtype="<u2"), [len(own) // 4 for own in terms])
        term, count = (np.frombuffer(b"".join(own), "<i4").astype(np.int64) for own in (terms, counts))
        damping = 50 + 50 * np.array(lengths, np.int64) * documents // total
        score = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * damping[place]))
        order = np.argsort(term, kind="stable")
        place, term, score = place[order], term[order], score[order]
        first = np.searchsorted(term, np.arange(len(weights) + 1))
        most = np.zeros(len(weights), np.int64)
        np.maximum.at(most, term, score)
        for bundle, own in items.bundles():
            used = np.unique(np.concatenate(own))
            for owner in range(len(OWNERS)):
                held_here = used[(owners[used] == owner) & (first[used + 1] > first[used])]
                parts = [slice(first[t], first[t + 1]) for t in held_here]
                yield {
                    "run": run, "bundle": bundle, "owner": owner,
                    "doc_ids": np.array(doc_ids, "<i8").tobytes() if owner == 0 else None,
                    "rest": np.array([most[t[owners[t] > owner]].sum() for t in own], "<i8").tobytes(),
                    "terms": held_here.astype("<i4").tobytes(),
                    "ends": np.cumsum([0, *(p.stop - p.start for p in parts)]).astype("<i8").tobytes(),
                    "places": b"".join(place[p].tobytes() for p in parts),
                    "scores": b"".join(score[p].astype("<i8").tobytes() for p in parts),
                }

    held: list[tuple] = []
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            held.append(row)
            if len(held) == size:
                for found in rows_of(held):
                    yield pa.RecordBatch.from_pylist([found], _types(POSTINGS))
                held, run = [], run + 1
    if held:
        for found in rows_of(held):
            yield pa.RecordBatch.from_pylist([found], _types(POSTINGS))


def _visit(carried: pa.Table, postings: pa.Table, items: dict[int, list[np.ndarray]], top: int) -> pa.Table:
    """One bundle at one owner, for one run of documents: add scores and leave behind what can't reach the best.

    An item is complete once every document that can still be among its best is on its list.
    """
    new = postings.to_pylist()[0]
    terms, places, scores = (np.frombuffer(new[name], kind) for name, kind in (("terms", "<i4"), ("places", "<u2"), ("scores", "<i8")))
    ends, rest = np.frombuffer(new["ends"], "<i8"), np.frombuffer(new["rest"], "<i8")
    before = carried.to_pylist()[0] if carried.num_rows else None
    doc_ids = before["doc_ids"] if before else new["doc_ids"]
    own = items[new["bundle"]]
    if before:
        known, sums = np.frombuffer(before["places"], "<u2"), np.frombuffer(before["scores"], "<i8")
        until, complete = np.frombuffer(before["ends"], "<i8"), np.frombuffer(before["complete"], bool)
    kept, done = [], np.zeros(len(own), bool)
    for k, item in enumerate(own):
        total = np.zeros(len(doc_ids) // 8, np.int64)
        for t in np.flatnonzero(np.isin(terms, item)):
            total[places[ends[t] : ends[t + 1]]] += scores[ends[t] : ends[t + 1]]
        listed = slice(until[k], until[k + 1]) if before else slice(0)
        if before:
            total[known[listed]] += sums[listed]
        done[k] = bool(before and complete[k])
        left = known[listed].astype(np.int64) if done[k] else np.flatnonzero(total)
        if len(left) > top:
            least = np.partition(total[left], -top)[-top]
            if rest[k] < least:
                left, done[k] = left[total[left] + rest[k] >= least], True
        kept.append((left.astype("<u2"), total[left].astype("<i8")))
    row = {
        "run": new["run"], "bundle": new["bundle"], "doc_ids": doc_ids, "complete": done.tobytes(),
        "ends": np.cumsum([0, *(len(left) for left, _ in kept)]).astype("<i8").tobytes(),
        "places": b"".join(left.tobytes() for left, _ in kept), "scores": b"".join(own.tobytes() for _, own in kept),
    }
    return pa.Table.from_pylist([row], _types(BUNDLES))


def _best(batches: Iterator[pa.RecordBatch], items: Items, top: int) -> Iterator[pa.RecordBatch]:
    """Each item's best documents of a run."""
    for batch in batches:
        for row in batch.to_pylist():
            doc_ids, ends = np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["ends"], "<i8")
            docs, scores = doc_ids[np.frombuffer(row["places"], "<u2")], np.frombuffer(row["scores"], "<i8")
            found = []
            for k, (start, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
                order = start + np.lexsort((docs[start:end], -scores[start:end]))[:top]
                found.append((np.full(len(order), k), docs[order], scores[order]))
            item, doc, score = (np.concatenate(column) for column in zip(*found, strict=True))
            own = [items.ids[row["bundle"] * items.bundle + k] for k in item.tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])


def _search(documents: DataFrame, items: Items, top: int, run: int) -> DataFrame:
    spark = documents.sparkSession
    counts_path, index_path = scratch_path(spark, "term-counts"), scratch_path(spark, "term-postings")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text")).mapInArrow(
        partial(_count, numbers=items.numbers), COUNTS
    ).write.option("compression", "zstd").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    terms = len(items.numbers)
    # At most one row for each term of these items.
    found = counts.select("length", "terms").mapInArrow(partial(_statistics, terms=terms), "term long, n long").groupBy("term").agg(F.sum("n"))
    held = np.zeros(terms + 2, np.int64)
    for term, n in found.collect():
        held[term] = n
    n, total = int(held[terms]), int(held[terms + 1])
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in held[:terms].tolist()], np.int64)
    owners = np.searchsorted(np.array(OWNERS), held[:terms] / max(n, 1), side="right")
    counts.where("doc_id is not null").mapInArrow(
        partial(_index, items=items, weights=weights, owners=owners, documents=n, total=total, size=run), POSTINGS
    ).write.partitionBy("owner").option("compression", "zstd").parquet(index_path)
    index = spark.read.schema(POSTINGS).parquet(index_path)
    own = dict(items.bundles())

    def visit(carried: pa.Table, postings: pa.Table) -> pa.Table:
        return _visit(carried, postings, own, top)

    bundles = spark.createDataFrame([], BUNDLES)
    for owner in range(len(OWNERS)):
        postings = index.where(F.col("owner") == owner)
        bundles = bundles.groupBy("run", "bundle").cogroup(postings.groupBy("run", "bundle")).applyInArrow(visit, BUNDLES)
    return bundles.mapInArrow(partial(_best, items=items, top=top), "item_id long, doc_id long, score long")


def best_matches(documents: DataFrame, items: DataFrame, top: int = 50, run: int = RUN, bundle: int = BUNDLE) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents that score highest for each item, ties in doc_id order.

    An item's terms count once each; a term adds more the rarer it is, the more
    often the document holds it and the shorter the document is. Documents that
    hold none of the terms are not ranked. Rows with one item_id are one item;
    documents with one doc_id are ranked each by itself; documents without a
    doc_id count in the statistics only. Null and empty texts have no terms.
    ``run`` documents (at most 65,536) and ``bundle`` items are scored at a time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    items = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    searches = 1 + size // ITEM_BYTES
    found = None
    for search in range(searches):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(searches)) == search).collect()
        own = _search(documents, Items(rows, bundle), top, run)
        found = found.union(own) if found else own
    best = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return best_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
