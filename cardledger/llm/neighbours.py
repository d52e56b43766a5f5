"""Approximate nearest neighbours by inner product: multi-index hashing of learned binary codes."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.vector_blocks import best_of_all, sound_vectors

#: Vectors on which rotations and radius are fitted, the first in hash order.
FIT_SAMPLE = 10_000
#: Sample queries whose true neighbours set the radius, and the share of them that it must hold.
FIT_QUERIES, HELD = 500, 0.98
#: Rotations whose signs make up a code, and rounds that fit each.
ROTATIONS, ROUNDS = 4, 20


@dataclass(frozen=True)
class BinaryCodes:
    """Binary codes of vectors, and the Hamming radius that holds their nearest neighbours.

    The largest inner product is turned into the smallest angle by one more
    dimension that gives all candidates the length ``reach``. A code is the
    signs of the centred vector under several rotations, each learned so that
    little is lost by rounding to signs.
    """

    reach: float
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    @staticmethod
    def lift(vectors: np.ndarray, reach: float) -> np.ndarray:
        gap = np.sqrt(np.maximum(0, reach**2 - (vectors**2).sum(axis=1)))
        return np.column_stack((vectors, gap)) / reach

    @classmethod
    def fit(cls, sample: np.ndarray, reach: float, total: int, k: int) -> BinaryCodes:
        lifted = cls.lift(sample, reach)
        centre = lifted.mean(axis=0)
        turned, rotations = lifted - centre, []
        for seed in range(ROTATIONS):
            rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(lifted.shape[1],) * 2))[0]
            for _ in range(ROUNDS):
                left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ rotation))
                rotation = left @ right
            rotations.append(rotation)
        fitted = cls(reach, centre, np.concatenate(rotations, axis=1), 0)
        # A query's k nearest of all vectors are about its first k * sample / total in the sample.
        near = min(len(sample) - 1, max(1, round(k * len(sample) / max(1, total))))
        if near < 1:
            return fitted
        asked = np.arange(min(FIT_QUERIES, len(sample)))
        product = sample[asked] @ sample.T
        product[asked, asked] = -np.inf
        true = np.argsort(-product, axis=1)[:, :near]
        codes, own = fitted.encode(sample), fitted.encode(sample[asked], query=True)
        apart = np.bitwise_count(own[:, None, :] ^ codes[true]).sum(axis=2, dtype=np.int64)
        return cls(reach, centre, fitted.rotation, int(np.quantile(apart, HELD)))

    def encode(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """The codes as bytes, a row for each vector. A query has nothing in the additional dimension."""
        if query:
            length = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
            lifted = np.column_stack((vectors / length, np.zeros(len(vectors))))
        else:
            lifted = self.lift(vectors, self.reach)
        return np.packbits((lifted - self.centre) @ self.rotation > 0, axis=1)


class SubstringIndex:
    """For every byte of the codes and each of its 256 values, the codes that are close there.

    A code within the radius of a query can't differ by more than the radius
    divided by the number of bytes in all of them at once. So the union of one
    list for each byte holds every code within the radius.
    """

    def __init__(self, codes: np.ndarray, radius: int) -> None:
        self.codes, self.radius = codes, radius
        each = radius // codes.shape[1]
        values = np.arange(256, dtype=np.uint8)[:, None]
        self.close = [np.packbits(np.bitwise_count(values ^ column) <= each, axis=1) for column in codes.T]

    def within(self, code: np.ndarray, least: int) -> np.ndarray:
        """Rows within the radius, or the ``least`` closest ones if there are fewer."""
        probed = np.bitwise_or.reduce([lists[value] for lists, value in zip(self.close, code, strict=True)])
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        rows = rows[np.bitwise_count(self.codes[rows] ^ code).sum(axis=1, dtype=np.int64) <= self.radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        apart = np.bitwise_count(self.codes ^ code).sum(axis=1, dtype=np.int64)
        return np.argsort(apart, kind="stable")[:least]


def probe(models: dict[int, BinaryCodes], k: int, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, inner product) of each query's k best within the radius of its code."""
    model = models.get(vectors.shape[1])
    if model:
        index, codes = SubstringIndex(model.encode(vectors), model.radius), model.encode(queries, query=True)
    rows, found, scores = [], [], []
    for row, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
        near = index.within(codes[row], k + 1) if model else np.arange(len(ids))
        near = near[ids[near] != query_id]
        score = (vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        rows.append(np.full(len(best), row))
        found.append(near[best])
        scores.append(score[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def approximate_neighbours(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows whose vec_id is divisible by ``every``.

    ``score`` is the inner product of the vectors as given, in double
    precision. Every vector is indexed; codes and radius are fitted on at most
    ``FIT_SAMPLE`` of them. Null, empty and zero vectors and those with a null
    or non-finite component take no part, and neither do rows without a vec_id.
    A query gets min(k, other vectors) results; an empty table gives no rows.
    """
    sound = sound_vectors(embeddings).where(F.exists("vector", lambda x: x != 0))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    # One row for each vector length in use.
    sizes = {r.width: r for r in sound.groupBy(F.size("vector").alias("width")).agg(F.max(length).alias("reach"), F.count("*").alias("n")).collect()}
    sample = [np.array(r.vector) for r in sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_SAMPLE).collect()]
    models = {}
    for width, size in sizes.items():
        own = [v for v in sample if len(v) == width]
        if len(own) > math.sqrt(FIT_SAMPLE):
            models[width] = BinaryCodes.fit(np.stack(own), size.reach, size.n, k)
    return best_of_all(sound, sound.where(F.col("vec_id") % every == 0), k, partial(probe, models, k), "double")


def nearest_by_inner_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return approximate_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
