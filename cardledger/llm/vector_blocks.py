"""Searches of many query vectors against all vectors, block by block."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import ship_package

#: Rows of a block of candidates and of a block of queries.
CANDIDATE_ROWS, QUERY_ROWS = 8_192, 4_096

#: (ids, vectors) of candidates and of queries to (query row, candidate row, score).
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def sound_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without null vectors, empty ones and those with a null or non-finite component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )


def _matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = block["vec_id"].to_numpy()
    values = block["vector"].combine_chunks().flatten().to_numpy() if len(ids) else np.zeros(0)
    return ids, values.reshape(len(ids), -1)


def best_of_all(vectors: DataFrame, queries: DataFrame, k: int, search: Search, score: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best vectors of each query but itself, ties to the smaller vec_id.

    Both tables have vec_id and vector; vectors are compared with those of
    their own length. Of equal vectors only the k + 1 smallest vec_ids can be
    in any result, so a vector that many rows share is cut to these before
    anything is compared. ``search`` gets every pair of a candidate block and a
    query block once and returns at least the k best pairs of each query in
    that block; the best of the blocks are merged. ``score`` is its SQL type.
    """
    ship_package(vectors.sparkSession)
    width = F.size("vector").alias("width")
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    candidates = vectors.select("vec_id", "vector").withColumn("place", place).where(F.col("place") <= k + 1).drop("place")
    n, m = vectors.count(), queries.count()
    blocks, parts = max(1, math.ceil(n / CANDIDATE_ROWS)), max(1, math.ceil(m / QUERY_ROWS))
    keys = ["width", "block", "part"]
    left = candidates.select("vec_id", "vector", width, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = queries.select("vec_id", "vector", width, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part"))

    def pairs(own: pa.Table, asked: pa.Table) -> pa.Table:
        kinds = [pa.int64(), pa.int64(), pa.float64() if score == "double" else pa.int64()]
        if not len(own) or not len(asked):
            return pa.table([pa.array([], kind) for kind in kinds], ["query_id", "vec_id", "score"])
        own, asked = own.sort_by("vec_id"), asked.sort_by("vec_id")
        (ids, vectors_), (query_ids, queries_) = _matrix(own), _matrix(asked)
        row, found, value = search(ids, vectors_, query_ids, queries_)
        return pa.table([pa.array(query_ids[row]), pa.array(ids[found]), pa.array(value, kinds[2])], ["query_id", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(pairs, f"query_id long, vec_id long, score {score}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
