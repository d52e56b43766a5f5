"""Packing documents into training sequences with their lexical neighbours."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import tokens
from cardledger.session import scratch_path, ship_package

#: Tokens of a sequence.
WINDOW = 4096
#: Tokens after which a shard of the index is closed and packed.
SHARD_TOKENS = 1 << 19
#: BM25's saturation of repeated terms and its share of length normalisation.
K1, B = 1.2, 0.75
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    """Ids of each document and a sketch that is alike for documents with alike terms."""
    encoder = tokens.load(tokenizer)
    for batch in batches:
        sketches, rows = np.zeros((batch.num_rows, 2), np.uint32), []
        for k, text in enumerate(batch.column(1)):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
            sketches[k] = (ids * np.uint32(2654435761)).min(), (ids * np.uint32(2246822519) ^ np.uint32(0x9E3779B9)).min()
            rows.append(ids.astype("<u2").tobytes() if ids.max() < 1 << 16 else b"\0" + ids.tobytes())
        sketch = sketches[:, 0].astype(np.int64) << 31 | sketches[:, 1].astype(np.int64) >> 1
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sketch), pa.array(rows, pa.binary())], ["doc_id", "sketch", "ids"])


def _ids(packed: bytes) -> np.ndarray:
    """Ids are stored in two bytes each, or in four after a marker byte where a document needs them."""
    return np.frombuffer(packed[1:], "<u4") if len(packed) % 2 else np.frombuffer(packed, "<u2").astype("<u4")


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term the documents that hold it; under term -1 all documents and, as ``total``, all ids."""
    found, documents, total = np.zeros(1 << 16, np.int64), 0, 0
    for batch in batches:
        for packed in batch.column(0):
            ids = _ids(packed.as_py())
            terms = np.unique(ids)
            if terms[-1] >= len(found):
                found = np.pad(found, (0, int(terms[-1]) + 1 - len(found)))
            found[terms] += 1
            documents, total = documents + 1, total + len(ids)
    held = np.flatnonzero(found)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(held, -1)), pa.array(np.append(found[held], documents)), pa.array(np.append(held * 0, total))],
        ["term", "documents", "total"],
    )


class _Shard:
    """A BM25 inverted index over some documents, which are packed by it and then forgotten."""

    def __init__(self, documents: list[tuple[int | None, np.ndarray]], idf: np.ndarray, mean_length: float) -> None:
        self.documents = documents
        self.terms = [np.unique(ids, return_counts=True) for _, ids in documents]
        sizes = np.array([len(t) for t, _ in self.terms])
        term = np.concatenate([t for t, _ in self.terms])
        counts = np.concatenate([c for _, c in self.terms]).astype(np.float32)
        owner = np.repeat(np.arange(len(documents), dtype=np.int32), sizes)
        length = np.array([len(ids) for _, ids in documents], np.float32)[owner]
        weight = idf[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * length / mean_length))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.searchsorted(term[order], np.arange(len(idf) + 1))
        self.unused = np.ones(len(documents), bool)

    def neighbours(self, document: int) -> np.ndarray:
        """The unused documents, the best match of this document's terms first."""
        terms = self.terms[document][0]
        first, size = self.first[terms], self.first[terms + 1] - self.first[terms]
        places = np.arange(size.sum()) + np.repeat(first - np.concatenate(([0], np.cumsum(size)[:-1])), size)
        score = np.bincount(self.owner[places], self.weight[places], len(self.documents))
        left = np.flatnonzero(self.unused)
        return left[np.argsort(-score[left], kind="stable")]

    def line(self, seed: int, start: int) -> Iterator[tuple[int, int]]:
        """What fills a window: the seed from ``start`` on, then its neighbours."""
        yield seed, start
        for document in self.neighbours(seed).tolist():
            yield document, 0

    def windows(self, size: int) -> Iterator[list[tuple[int, int, int]]]:
        """Windows as lists of (document, start, length); only the last may be short."""
        rest = None
        while rest or self.unused.any():
            window, room = [], size
            line, rest = self.line(*(rest or (int(self.unused.argmax()), 0))), None
            for document, start in line:
                self.unused[document] = False
                length = len(self.documents[document][1])
                taken = min(room, length - start)
                window.append((document, start, taken))
                room -= taken
                if start + taken < length:
                    rest = document, start + taken
                if not room:
                    break
            yield window


def _short_sequences(window: list[tuple[int, int, int]]) -> Iterator[list[tuple[int, int, int]]]:
    """Cut a short window into sequences whose lengths are powers of two, the largest first."""
    left, pieces = sum(n for _, _, n in window), list(window)
    while left:
        room, own = 1 << int(math.log2(left)), []
        left -= room
        while room:
            document, start, length = pieces.pop(0)
            own.append((document, start, min(length, room)))
            if length > room:
                pieces.insert(0, (document, start + room, length - room))
            room -= min(length, room)
        yield own


def _pack(batches: Iterator[pa.RecordBatch], window: int, shard_tokens: int, idf: np.ndarray, mean: float) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 40

    def packed(documents: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        nonlocal sequence
        rows: list[tuple] = []
        for full in _Shard(documents, idf, mean).windows(window):
            for own in [full] if sum(n for _, _, n in full) == window else _short_sequences(full):
                offset = 0
                for document, start, length in own:
                    doc_id, ids = documents[document]
                    rows.append((doc_id, start, length, len(ids), sequence, offset, ids[start : start + length].tobytes()))
                    offset += length
                sequence += 1
        kinds = [pa.int64()] * 6 + [pa.binary()]
        return pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
        )

    held, size = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(2), strict=True):
            held.append((doc_id, _ids(ids.as_py())))
            size += len(held[-1][1])
            if size >= shard_tokens:
                yield packed(held)
                held, size = [], 0
    if held:
        yield packed(held)


def pack_with_neighbours(
    documents: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """One row for each piece of a document in a sequence, with its ids (little-endian, 32 bits each).

    Documents are dealt by a sketch of their terms, so alike ones meet, and cut
    into shards of about ``shard_tokens`` ids. Each shard has a BM25 index with
    term statistics of all documents. A document seeds a window; its unused
    neighbours fill it, best first; the one that no longer fits is cut, and the
    rest of it seeds the next window. The end of a shard is cut into sequences
    whose lengths are powers of two, so no sequence needs padding.

    A null text is only the end id. Null doc_ids and repeated rows are packed
    like others; an empty table gives no pieces.
    """
    spark = documents.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "packing-ids")
    documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_tokenize, tokenizer=tokenizer, end_id=end_id), "doc_id long, sketch long, ids binary"
    ).write.option("compression", "zstd").parquet(path)
    encoded = spark.read.parquet(path)
    # At most one row for each entry of the vocabulary.
    counts = (
        encoded.select("ids")
        .mapInArrow(_term_counts, "term long, documents long, total long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"), F.sum("total").alias("total"))
        .collect()
    )
    everything = next((r for r in counts if r.term == -1), None)
    n, total = (everything.documents, everything.total) if everything else (0, 0)
    held = np.zeros(max([r.term for r in counts], default=0) + 1)
    for r in counts:
        if r.term >= 0:
            held[r.term] = r.documents
    idf = np.log1p((n - held + 0.5) / (held + 0.5)).astype(np.float32)
    return (
        encoded.repartitionByRange("sketch", "doc_id")
        .sortWithinPartitions("sketch", "doc_id")
        .mapInArrow(partial(_pack, window=window, shard_tokens=shard_tokens, idf=idf, mean=total / max(1, n)), PIECES)
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens: each piece's place and checksum."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack_with_neighbours(documents, tokens.default_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
