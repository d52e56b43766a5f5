"""Near-duplicate documents: SimHash fingerprints linked through vantage-point trees."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.components import connected_components
from cardledger.session import checkpoint_dir, ship_package

#: The trees' vantage points and radii are fitted on at most this many fingerprints, the first in hash order.
TREE_SAMPLE = 20_000
#: Fingerprints that a leaf of a tree should hold.
LEAF_SIZE = 2_048
#: Fingerprints of a leaf that one task compares; larger leaves are cut into slices, which meet two by two.
TASK_ROWS = 32_768
#: At most so many leaves are cut; beyond that, slices are larger.
CUT_LEAVES = 100_000
#: Cells of a distance matrix held at once.
CELLS = 1 << 21


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The 64-bit SimHash of a text's word shingles.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a text of fewer words than a shingle is one shingle. A bit is set where
    over half of the shingles' XXH64 hashes (seed 42) have it. A null text or
    one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[i:j], 42) for i, j in zip(starts[:n].tolist(), ends[-n:].tolist(), strict=True)), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        part = hashes[i : i + (1 << 16)].astype(">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "bits"])


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree over one segment of the fingerprints, its nodes in heap order."""

    shift: int
    mask: int
    tolerance: int
    depth: int
    vantage: np.ndarray
    radius: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, shift: int, width: int, tolerance: int, depth: int, seed: int) -> VantageTree:
        """Choose a vantage point for each node and the median distance to it as radius."""
        random = np.random.default_rng(seed)
        mask = (1 << width) - 1
        part = (sample >> np.uint64(shift)) & np.uint64(mask)
        vantage, radius = np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int64)
        node = np.ones(len(part), np.int64)
        for level in range(depth):
            for at in range(1 << level, 2 << level):
                own = part[node == at]
                vantage[at] = random.choice(own) if len(own) else random.integers(0, mask, dtype=np.uint64)
                if len(own):
                    radius[at] = int(np.median(np.bitwise_count(own ^ vantage[at])))
            far = np.bitwise_count(part ^ vantage[node]) > radius[node]
            node = node * 2 + far
        return cls(shift, mask, tolerance, depth, vantage, radius)

    def route(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, leaf, resident): the home leaf of each fingerprint, then the leaves it visits.

        Two fingerprints within the tolerance of each other differ by no more
        than that in their distance to any vantage point. So where such a pair
        is parted, the inner one lies near the boundary; it visits the outer
        side, and goes on to every subtree that the triangle inequality cannot
        rule out. Each close pair therefore meets in one leaf, in which at
        least one of the two is at home.
        """
        part = (bits >> np.uint64(self.shift)) & np.uint64(self.mask)
        row, node, home = np.arange(len(bits)), np.ones(len(bits), np.int64), np.ones(len(bits), bool)
        for _ in range(self.depth):
            gap = np.bitwise_count(part[row] ^ self.vantage[node]).astype(np.int64) - self.radius[node]
            inner = np.where(home, gap <= 0, gap <= self.tolerance)
            outer = gap > -self.tolerance
            outer_home = home & (gap > 0)
            row, node, home = (
                np.concatenate((row[inner], row[outer])),
                np.concatenate((node[inner] * 2, node[outer] * 2 + 1)),
                np.concatenate((home[inner], outer_home[outer])),
            )
        return row, node, home


def _leaf_sizes(batches: Iterator[pa.RecordBatch], trees: list[VantageTree]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, tree in enumerate(trees):
            leaf, n = np.unique(tree.route(batch.column(1).to_numpy().view(np.uint64))[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(leaf * len(trees) + k), pa.array(n)], ["leaf", "n"])


def _slices(nodes: DataFrame, trees: list[VantageTree], task_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The leaves too large for one task, in order, and how many slices each is cut into."""
    sizes = (
        nodes.mapInArrow(partial(_leaf_sizes, trees=trees), "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).checkpoint()
    )
    # No more than total / limit leaves can be larger than the limit, so few reach the driver.
    limit = max(task_rows, (sizes.agg(F.sum("n")).first()[0] or 0) // CUT_LEAVES)
    large = sorted((row.leaf, -(-2 * row.n // limit)) for row in sizes.where(F.col("n") > limit).collect())
    return np.array([leaf for leaf, _ in large], np.int64), np.array([n for _, n in large], np.int64)


def _route(batches: Iterator[pa.RecordBatch], trees: list[VantageTree], large: np.ndarray, slices: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each fingerprint in the leaves it visits; in a leaf with slices, once with each other slice."""

    def rows_of(leaf: np.ndarray, pair: np.ndarray, row: np.ndarray, home: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(leaf), pa.array(pair), pa.array(node[row]), pa.array(bits[row]), pa.array(home)]
        return pa.RecordBatch.from_arrays(columns, ["leaf", "pair", "node", "bits", "home"])

    for batch in batches:
        node, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for k, tree in enumerate(trees):
            row, leaf, home = tree.route(bits.view(np.uint64))
            leaf = leaf * len(trees) + k
            cut = np.isin(leaf, large)
            yield rows_of(leaf[~cut], np.zeros((~cut).sum(), np.int64), row[~cut], home[~cut])
            row, leaf, home = row[cut], leaf[cut], home[cut]
            n = slices[np.searchsorted(large, leaf)]
            own = (bits[row].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % n
            for other in range(n.max(initial=0)):
                met = (other < n) & (other != own)
                pair = np.minimum(own, other) * n + np.maximum(own, other)
                yield rows_of(leaf[met], pair[met], row[met], home[met])


def _union(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the classes of each pair; ``root`` names every row's smallest member."""
    while len(i):
        a, b = root[i], root[j]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (up := root[root])).any():
            root = up
        open_ = root[i] != root[j]
        i, j = i[open_], j[open_]
    return root


def _links(table: pa.Table, max_bits: int) -> pa.Table:
    """Links that join every class of fingerprints which are close within a leaf."""
    order = np.argsort(~table["home"].to_numpy(zero_copy_only=False), kind="stable")
    node, bits = table["node"].to_numpy()[order], table["bits"].to_numpy()[order].view(np.uint64)
    residents = int(table["home"].to_numpy(zero_copy_only=False).sum())
    root, step, i = np.arange(len(bits)), max(1, CELLS // max(1, len(bits))), 0
    while i < residents:
        block = slice(i, min(i + step, residents))
        close = np.bitwise_count(bits[block, None] ^ bits[None, i:]) <= max_bits
        # Pairs that are joined already add nothing, so a dense group costs no pairs beyond its first rows.
        close &= root[block, None] != root[None, i:]
        a, b = np.nonzero(close)
        if len(a):
            root = _union(root, a + i, b + i)
        i = block.stop
    moved = root != np.arange(len(root))
    return pa.table({"a": node[moved], "b": node[root[moved]]})


def simhash_groups(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4, segments: int = 3, task_rows: int = TASK_ROWS) -> DataFrame:
    """(doc_id, bits, component_id): documents grouped by chains of close fingerprints.

    Two fingerprints are linked if they differ in at most ``max_bits`` bits.
    Equal fingerprints are one node, named by its smallest doc_id. The nodes
    are cut into ``segments``: a linked pair agrees in one of them up to
    ``max_bits // segments`` bits, and a vantage-point tree over each segment
    brings such pairs into one leaf, where whole fingerprints are compared.
    A leaf of more than ``task_rows`` fingerprints, as a large group of near
    copies makes it, is cut into slices; every two of them are one task.

    A null or empty text has fingerprint 0 and is linked like any other; rows
    with a null doc_id are returned without a component; repeated rows appear
    as often as given. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    prints = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(partial(_fingerprints, shingle_words=shingle_words), "doc_id long, bits long")
        .checkpoint()
    )
    nodes = prints.where("doc_id is not null").groupBy("bits").agg(F.min("doc_id").alias("node")).select("node", "bits").checkpoint()
    rows = nodes.orderBy(F.xxhash64("bits"), "bits").limit(TREE_SAMPLE).collect()
    sample = np.array([r.bits for r in rows], np.int64).view(np.uint64)
    depth = max(0, math.ceil(math.log2(max(1, nodes.count()) / LEAF_SIZE)))
    cuts = [64 * k // segments for k in range(segments + 1)]
    trees = [
        VantageTree.fit(sample, low, high - low, max_bits // segments, depth, seed)
        for seed, (low, high) in enumerate(zip(cuts, cuts[1:], strict=False))
    ]
    large, slices = _slices(nodes, trees, task_rows)
    links = (
        nodes.mapInArrow(partial(_route, trees=trees, large=large, slices=slices), "leaf long, pair long, node long, bits long, home boolean")
        .groupBy("leaf", "pair")
        .applyInArrow(lambda leaf: _links(leaf, max_bits), "a long, b long")
    )
    classes = connected_components(links)
    named = nodes.join(classes, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits", "left").select(
        "doc_id", "bits", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def one_per_group(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents with one row left of each near-duplicate group: that of the smallest doc_id.

    All columns are kept. Of rows that repeat a doc_id the one with the first
    text stays, null before others; rows without a doc_id belong to no group and
    all stay.
    """
    groups = simhash_groups(documents, shingle_words, max_bits)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = documents.where(F.col("doc_id").isNotNull()).join(first, "doc_id", "left_semi").select(*documents.columns)
    # A hash of the whole row decides between equal texts, so that a repeated run keeps the same one.
    order = F.struct("text", F.xxhash64(*documents.columns))
    chosen = kept.groupBy("doc_id").agg(F.min_by(F.struct(*documents.columns), order).alias("row")).select("row.*")
    return chosen.unionByName(documents.where(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (hexadecimal) and near-duplicate group."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return simhash_groups(documents).select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
