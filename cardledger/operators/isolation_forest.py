"""Isolation forest per account, fitted on and applied to all rows of the account.

Each tree draws ``min(subsample, n)`` of the account's ``n`` rows without
replacement (Liu, Ting and Zhou, 2008), by their place in ``entry_id`` order.

An account of at most ``rows_per_task`` rows is fitted and scored inside one
grouped task, so its trees never leave that task. In a larger account the rows
are numbered across tasks and joined with the drawn places; one task grows the
trees from these, at most ``trees * subsample`` rows. The account's rows are
then scored in slices, each with a copy of the trees. Both ways draw the same
rows and give the same scores.

Rows marked ``is_new`` are scored like the others, but no tree draws them.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.joins import join_lookup
from cardledger.operators.ordering import positions
from cardledger.session import checkpoint_dir, ship_package

N_TREES = 200
SUBSAMPLE = 256
SEED = 42
ROWS_PER_TASK = 200_000
#: Fitting is slow for its little data, so accounts are dealt to tasks of about so many rows.
ROWS_PER_PARTITION = 50_000
_EULER = 0.5772156649

FOREST_SCHEMA = "account_id BIGINT, tree INT, psi INT, feature ARRAY<INT>, threshold ARRAY<DOUBLE>, size ARRAY<INT>"
SCORE_SCHEMA = "entry_id BIGINT, account_id BIGINT, is_new BOOLEAN, raw DOUBLE"
_SCORE_CHUNK = 128


def average_path(k):
    """Expected path length of an unsuccessful search among k points, c(k)."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    out[k == 2] = 1.0
    big = k > 2
    kb = k[big]
    out[big] = 2.0 * (np.log(kb - 1.0) + _EULER) - 2.0 * (kb - 1.0) / kb
    return out


def drawn_places(account: int, n: int, n_trees: int, subsample: int, seed: int) -> np.ndarray:
    """For each tree the places (from 0) of its rows among the account's ``n``."""
    if n <= subsample:
        return np.tile(np.arange(n), (n_trees, 1))
    rng = np.random.default_rng([seed, account & 0x7FFFFFFF, 0])
    return np.stack([rng.choice(n, size=subsample, replace=False) for _ in range(n_trees)])


def _take(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``values`` at ``places``, which are known to exist; checking them would take as long again."""
    return values.take(places, mode="clip")


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of each span."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def _level(level: int) -> slice:
    """The places of a level's nodes in the implicit layout."""
    return slice(2 ** level - 1, 2 ** (level + 1) - 1)


def grow_forest(x: np.ndarray, places: np.ndarray, rng: np.random.Generator):
    """Grow one isolation tree from the rows of ``x`` at each of ``places`` (trees, rows), level by level.

    Trees are complete binary trees in implicit layout (children of node i are
    2i+1 and 2i+2) of depth ceil(log2(psi)). A node splits on a feature drawn
    uniformly among those not constant in it, at a uniform point of its
    range; a node with one row, no such feature or at full depth is a leaf.
    Returns (feature, threshold, size) arrays of shape (n_trees, nodes);
    feature is -1 for leaves and unused slots. Also returns where each tree's
    rows ended: their places in a table (trees, rows of ``x``) and path lengths.
    """
    (n_trees, psi), (n_rows, n_feat) = places.shape, x.shape
    depth = int(math.ceil(math.log2(max(psi, 2))))
    shape = (n_trees, 2 ** (depth + 1) - 1)
    feature, threshold, size = np.full(shape, -1, dtype=np.int32), np.zeros(shape, dtype=np.float32), np.zeros(shape, dtype=np.int32)
    columns = np.ascontiguousarray(x.T, dtype=np.float32).ravel()
    below = average_path(np.arange(psi + 1))
    ended, lengths = [], []
    # The level's nodes in any order, counted through all trees; each node's rows lie side by side in ``rows``.
    rows, here, counts = places.ravel(), np.arange(n_trees), np.full(n_trees, psi)
    for level in range(depth + 1):
        held = np.zeros(n_trees << level, dtype=np.int32)
        held[here] = counts
        size[:, _level(level)] = held.reshape(n_trees, -1)
        starts = np.cumsum(counts) - counts
        splits = np.zeros(here.size, dtype=bool)
        if level < depth:
            # Draw one feature per node and reduce only that column; a node whose
            # draw is constant falls back to the spread of every feature, so the
            # split feature is uniform among the features not constant in it.
            # Random numbers are dealt in (tree, node) order.
            order = _take(np.cumsum(held > 0), here) - 1
            f = _take(rng.integers(0, n_feat, size=here.size), order)
            vals = _take(columns, rows + np.repeat(f * n_rows, counts))
            lo, hi = np.minimum.reduceat(vals, starts), np.maximum.reduceat(vals, starts)
            splits = hi > lo
            redo = np.flatnonzero((counts > 1) & ~splits)
            if redo.size:
                own = counts[redo]
                pick = _spans(starts[redo], own)
                sub_rows, sub_starts = _take(rows, pick), np.cumsum(own) - own
                sub = _take(columns, sub_rows + np.arange(n_feat)[:, None] * n_rows)
                sub_lo, sub_hi = np.minimum.reduceat(sub, sub_starts, axis=1), np.maximum.reduceat(sub, sub_starts, axis=1)
                spread = (sub_hi > sub_lo).T
                draw = np.empty((redo.size, n_feat))
                draw[np.argsort(order[redo])] = rng.random((redo.size, n_feat))
                draw[~spread] = -1.0
                g, k = draw.argmax(axis=1), np.arange(redo.size)
                f[redo], lo[redo], hi[redo], splits[redo] = g, sub_lo[g, k], sub_hi[g, k], spread.any(axis=1)
                vals[pick] = _take(columns, sub_rows + np.repeat(g * n_rows, own))
            part = _take(rng.random(here.size, dtype=np.float32), order)
        leaves = np.flatnonzero(~splits)
        own = counts[leaves]
        ended.append(_take(rows, _spans(starts[leaves], own)) + np.repeat((here[leaves] >> level) * n_rows, own))
        lengths.append(np.repeat(level + below[own], own))
        if leaves.size == here.size:
            break
        # Rows of a leaf are on neither side of NaN, so they go no further.
        t = np.where(splits, lo + part * (hi - lo), np.float32(np.nan))
        for table, values, unused in ((feature, np.where(splits, f, -1), -1), (threshold, np.where(splits, t, 0), 0)):
            dealt = np.full(held.size, unused, dtype=table.dtype)
            dealt[here] = values
            table[:, _level(level)] = dealt.reshape(n_trees, -1)
        t_of = np.repeat(t, counts)
        left = vals <= t_of
        n_left = np.add.reduceat(left, starts, dtype=np.int64)
        rows = np.concatenate((_take(rows, np.flatnonzero(left)), _take(rows, np.flatnonzero(vals > t_of))))
        counts = np.concatenate((n_left, np.where(splits, counts - n_left, 0)))
        some = np.flatnonzero(counts)
        here, counts = np.concatenate((2 * here, 2 * here + 1))[some], counts[some]
    return (feature, threshold, size), (np.concatenate(ended), np.concatenate(lengths))


def _forest(account: int, x: np.ndarray, places: np.ndarray, seed: int):
    """The trees of one account, and where their rows ended."""
    return grow_forest(x, places, np.random.default_rng([seed, account & 0x7FFFFFFF, 1]))


def fit_forest(features: list[str], n_trees: int = N_TREES, seed: int = SEED):
    """A grouped-map function: one account's drawn rows (with tree and slot) in, its trees out."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        account = int(pdf["account_id"].iloc[0])
        drawn = pdf.sort_values(["tree", "slot"])[features].to_numpy(dtype=float)
        places = np.arange(len(drawn)).reshape(n_trees, -1)
        (feature, threshold, size), _ = _forest(account, drawn, places, seed)
        return pd.DataFrame(
            {
                "account_id": account,
                "tree": np.arange(n_trees, dtype=np.int32),
                "psi": places.shape[1],
                "feature": list(feature),
                "threshold": list(threshold),
                "size": list(size),
            }
        )

    return fit


def path_lengths(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, size: np.ndarray, ended=None) -> np.ndarray:
    """Mean path length of each row over all trees (trees in implicit layout).

    ``ended`` may give places in the table (trees, rows) whose path lengths are known already.
    """
    n_trees, nodes = feature.shape
    depth = int(round(math.log2(nodes + 1))) - 1
    below = average_path(np.arange(size.max() + 1))
    # A row at a leaf goes on to the left down to the last level, where it finds the leaf's length.
    columns, splits, length = [], [], below[size[:, :1]]
    for level in range(depth):
        inner = feature[:, _level(level)] >= 0
        columns.append(np.where(inner, feature[:, _level(level)], 0).astype(np.int64).ravel())
        splits.append(np.where(inner, threshold[:, _level(level)], np.float32(np.inf)).ravel())
        length = np.where(np.repeat(inner, 2, axis=1), level + 1 + below[size[:, _level(level + 1)]], np.repeat(length, 2, axis=1))
    length, n_feat = length.ravel(), x.shape[1]
    values = np.where(np.isnan(x), np.float32(np.inf), x).ravel()

    def descend(node, first):
        for column, split in zip(columns, splits):
            right = _take(values, _take(column, node) + first) > _take(split, node)
            node = 2 * node + right
        return _take(length, node)

    out = np.empty(x.shape[0])
    if ended is not None:
        paths = np.full(n_trees * x.shape[0], np.nan)
        paths[ended[0]] = ended[1]
        ahead = np.flatnonzero(np.isnan(paths))
        tree = ahead // x.shape[0]
        paths[ahead] = descend(tree, (ahead - tree * x.shape[0]) * n_feat)
        out = paths.reshape(n_trees, -1).mean(axis=0)
    else:
        for start in range(0, x.shape[0], _SCORE_CHUNK):
            first = np.arange(start, min(start + _SCORE_CHUNK, x.shape[0])) * n_feat
            node = np.repeat(np.arange(n_trees)[:, None], first.size, axis=1)
            out[start:start + first.size] = descend(node, first).mean(axis=0)
    # The order of a sum depends on the chunk's size; rounded, equal rows get equal scores.
    return out.round(10)


def _raw(x: np.ndarray, psi: int, forest, ended=None) -> np.ndarray:
    """Raw scores of rows by trees of ``psi`` rows each."""
    return -np.power(2.0, -path_lengths(x.astype(np.float32), *forest, ended) / average_path([psi])[0])


def score_slice(features: list[str]):
    """A cogroup function: rows of one (account, slice) and the account's forest in, raw scores out."""

    def score(rows: pd.DataFrame, forest: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or forest.empty:
            return rows[["entry_id", "account_id", "is_new"]].head(0).assign(raw=pd.Series([], dtype=float))
        forest = forest.sort_values("tree")
        feature, size = np.stack(forest["feature"].to_numpy()), np.stack(forest["size"].to_numpy())
        threshold = np.stack(forest["threshold"].to_numpy()).astype(np.float32)
        raw = _raw(rows[features].to_numpy(dtype=float), int(forest["psi"].iloc[0]), (feature, threshold, size))
        return rows[["entry_id", "account_id", "is_new"]].assign(raw=raw)

    return score


def fit_and_score(features: list[str], n_trees: int = N_TREES, subsample: int = SUBSAMPLE, seed: int = SEED):
    """A grouped-map function for an account small enough for one task: pool, fit and score in place."""

    def run(rows: pa.Table) -> pa.Table:
        account = rows.column("account_id")[0].as_py()
        x = np.column_stack([rows.column(f).to_numpy() for f in features])
        stored = np.flatnonzero(~rows.column("is_new").to_numpy())
        stored = stored[np.argsort(rows.column("entry_id").to_numpy()[stored], kind="stable")]
        places = drawn_places(account, len(stored), n_trees, subsample, seed)
        forest, ended = _forest(account, x, stored[places], seed)
        # Among few rows, most were drawn by most trees and need not be led through them again.
        raw = _raw(x, places.shape[1], forest, ended if len(x) <= 4 * subsample else None)
        return rows.select(["entry_id", "account_id", "is_new"]).append_column("raw", pa.array(raw))

    return run


def draw_rows(n_trees: int, subsample: int, seed: int):
    """A map function: accounts with their row counts in, the drawn position (from 1) of each tree and slot out."""

    def draw(frames):
        for frame in frames:
            for account, n in zip(frame["account_id"], frame["n"]):
                places = drawn_places(int(account), int(n), n_trees, subsample, seed)
                tree, slot = np.indices(places.shape)
                yield pd.DataFrame({"account_id": account, "tree": tree.ravel(), "slot": slot.ravel(),
                                    "_pos": places.ravel() + 1})

    return draw


def raw_scores(feats: DataFrame, features: list[str], groups: DataFrame, by: list[str],
               n_trees: int = N_TREES, subsample: int = SUBSAMPLE, seed: int = SEED,
               rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Raw isolation scores ``raw`` of every row of the eligible ``groups`` (with row count ``n``).

    ``feats`` may mark rows as ``is_new``; these are not counted in ``n``.
    Groups of at most ``rows_per_task`` rows are fitted and scored inside one
    grouped task each. Larger groups are fitted once and scored slice by slice
    through a cogroup with a copy of their trees per slice.
    """
    ship_package(feats.sparkSession)
    checkpoint_dir(feats.sparkSession)
    groups = groups.select(*by, "n", F.col("n").alias("held"))
    if "is_new" in feats.columns:
        added = feats.where("is_new").groupBy(*by).agg(F.count("*").alias("added"))
        groups = groups.join(added, by, "left").select(*by, "n", (F.col("n") + F.coalesce("added", F.lit(0))).alias("held"))
    else:
        feats = feats.withColumn("is_new", F.lit(False))
    # The features are read by every step below; compute them once.
    rows = join_lookup(feats.select("entry_id", "is_new", *by, *features), groups, by).checkpoint()
    total, largest = rows.agg(F.count(F.lit(1)), F.max("held")).first()
    tasks = max(2 * feats.sparkSession.sparkContext.defaultParallelism, total // ROWS_PER_PARTITION)
    small = rows.filter(F.col("held") <= rows_per_task)
    scored_small = small.repartition(tasks, *by).groupBy(*by).applyInArrow(
        fit_and_score(features, n_trees, subsample, seed), SCORE_SCHEMA
    )
    large = rows.filter(F.col("held") > rows_per_task)
    if (largest or 0) <= rows_per_task:
        return scored_small
    sizes = large.select(*by, "n", "held").distinct()
    draws = sizes.mapInPandas(
        draw_rows(n_trees, subsample, seed), "account_id BIGINT, tree INT, slot INT, _pos INT"
    )
    numbered = positions(large.where("not is_new").select("entry_id", *by, *features), by, [F.col("entry_id")], name="_pos")
    forest = numbered.join(draws, [*by, "_pos"]).groupBy(*by).applyInPandas(
        fit_forest(features, n_trees, seed), FOREST_SCHEMA
    )
    slices = F.ceil(F.col("held") / F.lit(rows_per_task)).cast("int")
    salted_rows = large.withColumn("_slice", F.pmod(F.xxhash64("entry_id"), slices).cast("int"))
    salted_forest = join_lookup(forest, sizes, by).withColumn("_slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    scored_large = (
        salted_rows.groupBy(*by, "_slice")
        .cogroup(salted_forest.groupBy(*by, "_slice"))
        .applyInPandas(score_slice(features), SCORE_SCHEMA)
    )
    return scored_small.unionByName(scored_large)
