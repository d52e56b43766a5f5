"""Token ids in a file format that gives any token without decoding a block.

Each document's ids are stored as directly addressable codes. Level 0 holds the
lowest eight bits of every id, level 1 the next eight bits of those ids that
have more, and so on. A bitmap for each level marks the ids that continue on
the next one, and a directory holds how many are marked before every 512th
bit, so the place of an id on the next level is one lookup and one short count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm import tokens
from cardledger.session import scratch_path, ship_package

#: Bits of the continuation bitmap for each entry of the rank directory.
RANK_BITS = 512
LEVELS = "array<struct<chunks: binary, more: binary, ranks: binary>>"
_LEVEL_TYPE = pa.list_(pa.struct([("chunks", pa.binary()), ("more", pa.binary()), ("ranks", pa.binary())]))


def encode_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of one id sequence; none for an empty one."""
    levels, rest = [], ids.astype("<u4")
    while len(rest):
        high = rest >> 8
        more = np.packbits(high > 0, bitorder="little")
        marked = np.add.reduceat(np.bitwise_count(more), np.arange(0, len(more), RANK_BITS // 8), dtype=np.int64)
        ranks = np.concatenate(([0], np.cumsum(marked)[:-1])).astype("<u4")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": more.tobytes(), "ranks": ranks.tobytes()})
        rest = high[high > 0]
    return levels


def decode_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of one document."""
    ids = np.zeros(0, "<u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], np.uint8).astype("<u4")
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(chunks), bitorder="little").astype(bool)
        chunks[more] |= ids << 8
        ids = chunks
    return ids


def token_at(levels: list[dict[str, bytes]], position: int) -> int:
    """One id of a document, read from a byte or two on each level."""
    if not levels or not 0 <= position < len(levels[0]["chunks"]):
        raise IndexError(position)
    found = 0
    for k, level in enumerate(levels):
        found |= level["chunks"][position] << 8 * k
        byte, bit = divmod(position, 8)
        if not level["more"][byte] >> bit & 1:
            break
        entry = position // RANK_BITS
        before = int.from_bytes(level["ranks"][entry * 4 : entry * 4 + 4], "little")
        between = level["more"][entry * RANK_BITS // 8 : byte] + bytes([level["more"][byte] & (1 << bit) - 1])
        position = before + int.from_bytes(between, "little").bit_count()
    return found


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder, shard, start = tokens.load(tokenizer), TaskContext.get().partitionId(), 0
    for batch in batches:
        starts, counts, codes = [], [], []
        for text in batch.column(1):
            ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
            starts.append(start)
            counts.append(len(ids))
            codes.append(encode_levels(ids))
            start += len(ids)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([shard] * len(starts), pa.int32()), pa.array(starts, pa.int64()),
             pa.array(counts, pa.int64()), pa.array(codes, _LEVEL_TYPE)],
            ["doc_id", "shard", "shard_start", "n_tokens", "levels"],
        )


def write_token_codes(documents: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending doc_id order.

    ``path/documents`` holds a row for each document, each file a run of
    doc_ids; ``path/shards`` says where each run starts. A null text counts as
    empty, so its document is only the end id. Null doc_ids come first and
    repeated rows follow each other. An empty table gives files without rows.
    """
    ship_package(documents.sparkSession)
    encoded = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(
            partial(_encode, tokenizer=tokenizer, end_id=end_id),
            f"doc_id long, shard int, shard_start long, n_tokens long, levels {LEVELS}",
        )
    )
    encoded.write.option("compression", "zstd").parquet(f"{path}/documents")
    sizes = documents.sparkSession.read.parquet(f"{path}/documents").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each file, so the running total is small whatever the corpus.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    sizes.select("shard", F.coalesce(before, F.lit(0)).alias("first")).write.parquet(f"{path}/shards")


def read_token_codes(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, levels): ``start`` counts the ids of all documents before this one."""
    shards = spark.read.parquet(f"{path}/shards")
    return (
        spark.read.parquet(f"{path}/documents")
        .join(shards, "shard")
        .select("doc_id", (F.col("first") + F.col("shard_start")).alias("start"), "n_tokens", "levels")
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [zlib.crc32(decode_levels(levels.as_py()).tobytes()) for levels in batch.column(3)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents to files, read them back, and give each document's place and checksum."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    path = scratch_path(spark, "token-codes")
    write_token_codes(documents, path, tokens.default_path("byte_bpe_50k.json"))
    return read_token_codes(spark, path).mapInArrow(_digests, "doc_id long, start long, n_tokens long, ids_crc32 long")
