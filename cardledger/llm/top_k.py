"""Exact top-k by integer inner product: branch and bound over blocks of dimensions."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.vector_blocks import best_of_all, sound_vectors

#: Dimensions that are added up between two looks at the bounds.
DIMENSIONS = 8


def branch_and_bound(k: int, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, candidate row, score) of each query's k highest inner products, ties to the earlier candidate.

    The vectors lie column by column. Products are added up one block of
    dimensions at a time, the blocks of the query's largest mass first. What
    the others can still add or take is at most the product of both remaining
    lengths (Cauchy-Schwarz). Candidates that so can't reach the k-th best
    certain total are dropped, and the survivors are compacted. All sums are
    whole numbers below 2^53, hence exact in double precision.
    """
    cuts = [slice(i, i + DIMENSIONS) for i in range(0, vectors.shape[1], DIMENSIONS)]
    columns = [np.ascontiguousarray(vectors[:, cut].T) for cut in cuts]
    masses = np.stack([(c**2).sum(axis=0) for c in columns])
    rows, found, scores = [], [], []
    for row, (query_id, query) in enumerate(zip(query_ids.tolist(), queries, strict=True)):
        mass = np.array([(query[cut] ** 2).sum() for cut in cuts])
        order = np.argsort(-mass, kind="stable")
        alive = np.flatnonzero(ids != query_id)
        total, rest = np.zeros(len(alive)), masses.sum(axis=0)[alive]
        for step, at in enumerate(order):
            total += query[cuts[at]] @ columns[at][:, alive]
            rest = rest - masses[at][alive]
            if len(alive) > k and step + 1 < len(order):
                reach = np.sqrt(np.maximum(rest, 0) * mass[order[step + 1 :]].sum()) * (1 + 1e-9)
                certain = np.partition(total - reach, -k)[-k]
                keep = total + reach >= certain
                alive, total, rest = alive[keep], total[keep], rest[keep]
        best = np.lexsort((alive, -total))[:k]
        rows.append(np.full(len(best), row))
        found.append(alive[best])
        scores.append(total[best])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores).astype(np.int64)


def exact_top_k(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows whose vec_id is divisible by ``every``.

    Each component x counts as floor(scale * x). Null and empty vectors and
    those with a null or non-finite component take no part, as query or as
    candidate, and neither do rows without a vec_id. Sums must stay below 2^53.
    Fewer than k other vectors are all returned; an empty table gives no rows.
    """
    whole = sound_vectors(embeddings).withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return best_of_all(whole, whole.where(F.col("vec_id") % every == 0), k, partial(branch_and_bound, k), "long")


def nearest_by_integer_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth embedding."""
    return exact_top_k(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
