"""Toxicity by the nearest labelled examples: exact TF-IDF cosine, distance-weighted votes."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import ship_package

#: Labelled documents that examples are taken from; beyond it, the first in hash order.
MAX_LABELLED = 20_000
#: A term tells the labels apart if it is in so many toxic examples at least, and so many times as often as in others.
MIN_DOCUMENTS, MIN_LIFT = 3, 5.0
#: Neighbours that vote, and the weight of the share of toxic documents beside theirs.
NEIGHBOURS, PRIOR_WEIGHT = 15, 0.05
#: Lengths of the word starts that count as terms beside whole words; they join inflected forms.
STARTS = (4, 5, 6, 7, 8)
#: What each word of a text weighs in the one term for all words, by which rare uses in a long text differ from a short rant.
WORD_WEIGHT = 0.05
#: Examples of one posting block; each block is skipped as a whole where its largest weights can't matter.
BLOCK = 64
WORDS = re.compile(r"\w+")
EVIDENCE = "array<struct<doc_id: long, similarity: double, toxic: int>>"
_EVIDENCE_TYPE = pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("toxic", pa.int32())]))


def word_terms(word: str) -> tuple[str, ...]:
    """The terms of a lower-case word: itself, and its starts marked by a dash."""
    return (word, *(word[:n] + "-" for n in STARTS if len(word) > n))


def _in_word(text: str, place: int) -> bool:
    return 0 <= place < len(text) and (text[place].isalnum() or text[place] == "_")


class Lexicon:
    """Finds the known terms of a text in one pass over its characters."""

    def __init__(self, terms: dict[str, int]) -> None:
        found: dict[str, list[int | None]] = {}
        for term, number in terms.items():
            found.setdefault(term.removesuffix("-"), [None, None])[term.endswith("-")] = number
        self.all_words = len(terms)
        self.automaton = ahocorasick.Automaton()
        for written, numbers in found.items():
            self.automaton.add_word(written, (len(written), numbers))
        if found:
            self.automaton.make_automaton()

    def count(self, text: str | None) -> Counter[int]:
        """How often each known term occurs in a text, as a word or as the start of a longer one.

        If any does, the number of all words is counted as one more term.
        """
        found: Counter[int] = Counter()
        if not text or not len(self.automaton):
            return found
        text = text.lower()
        for end, (length, numbers) in self.automaton.iter(text):
            if not _in_word(text, end - length):
                number = numbers[_in_word(text, end + 1)]
                if number is not None:
                    found[number] += 1
        if found:
            found[self.all_words] = len(text.split())
        return found


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(term, toxic, documents) over labelled texts, summed within the task."""
    found: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    sizes = [0, 0]
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            words = set(WORDS.findall((text.as_py() or "").lower()))
            found[toxic].update({t for w in words for t in word_terms(w)})
            sizes[toxic] += 1
    for toxic in (0, 1):
        terms = ["", *found[toxic]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms), pa.array([toxic] * len(terms)), pa.array([sizes[toxic], *found[toxic].values()], pa.int64())],
            ["term", "toxic", "documents"],
        )


def _document_counts(batches: Iterator[pa.RecordBatch], terms: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """(term, documents) over all texts, summed within the task; all documents under term -1."""
    lexicon, found = Lexicon(terms), Counter()
    for batch in batches:
        found[-1] += batch.num_rows
        for text in batch.column(0):
            found.update(lexicon.count(text.as_py()).keys())
    yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["term", "documents"])


def _term_rows(batches: Iterator[pa.RecordBatch], terms: dict[str, int]) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(terms)
    for batch in batches:
        found = [list(lexicon.count(text.as_py()).items()) for text in batch.column(2)]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2], pa.array([[t for t, _ in x] for x in found], pa.list_(pa.int32())), pa.array([[n for _, n in x] for x in found], pa.list_(pa.int32()))],
            ["doc_id", "toxic", "terms", "counts"],
        )


@dataclass
class ExampleIndex:
    """Labelled examples as unit TF-IDF vectors in an inverted index with block maxima."""

    terms: dict[str, int]
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    postings: dict[int, tuple[np.ndarray, np.ndarray]]
    ceilings: dict[int, tuple[np.ndarray, np.ndarray]]
    prior: float
    slope: float = 1.0
    shift: float = 0.0

    def vector(self, counts: Counter[int]) -> tuple[np.ndarray, np.ndarray]:
        """(terms, weights) of unit length."""
        terms = np.fromiter(counts, np.int64, len(counts))
        weights = np.fromiter(counts.values(), float, len(counts)) * self.idf[terms]
        return terms, weights / np.sqrt((weights**2).sum())

    def nearest(self, counts: Counter[int], k: int = NEIGHBOURS, leave_out: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine and the cosines, ties to the smaller place; only positive cosines.

        Blocks are read in order of the highest cosine that their largest
        weights allow, until none can still reach the k-th best found.
        """
        terms, weights = self.vector(counts)
        bounds = np.zeros(-(-len(self.ids) // BLOCK))
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            blocks, largest = self.ceilings[term]
            bounds[blocks] += weight * largest
        score, least = np.zeros(len(self.ids)), 0.0
        order = np.argsort(-bounds, kind="stable")
        i, step = 0, 4
        while i < len(order) and bounds[order[i]] > 0 and bounds[order[i]] >= least - 1e-12:
            chosen = np.zeros(len(bounds), bool)
            chosen[order[i : i + step]] = True
            i, step = i + step, step * 4
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                rows, values = self.postings[term]
                own = chosen[rows // BLOCK]
                score[rows[own]] += weight * values[own]
            if leave_out >= 0:
                score[leave_out] = 0
            if len(score) > k:
                least = np.partition(score, -k)[-k]
        best = np.lexsort((np.arange(len(score)), -score))[:k] if len(score) <= 4 * k else self._top(score, k)
        best = best[score[best] > 0]
        return best, score[best]

    @staticmethod
    def _top(score: np.ndarray, k: int) -> np.ndarray:
        rows = np.flatnonzero(score >= np.partition(score, -k)[-k])
        return rows[np.lexsort((rows, -score[rows]))][:k]

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> float:
        """The toxic share of the neighbours, weighted by squared cosine, with the prior's small weight beside."""
        weight = cosine**2
        return float((weight @ self.toxic[near] + PRIOR_WEIGHT * self.prior) / (weight.sum() + PRIOR_WEIGHT))

    def score(self, counts: Counter[int]) -> tuple[float, list[dict]]:
        """The calibrated probability of the toxic label, and the examples it rests on."""
        if not counts:
            return self.prior, []
        near, cosine = self.nearest(counts)
        share = min(1 - 1e-6, max(1e-6, self.vote(near, cosine)))
        score = 1 / (1 + np.exp(-(self.slope * np.log(share / (1 - share)) + self.shift)))
        evidence = [
            {"doc_id": int(self.ids[i]), "similarity": float(c), "toxic": int(self.toxic[i])} for i, c in zip(near, cosine, strict=True)
        ]
        return float(score), evidence

    def calibrate(self, counts: list[Counter[int]]) -> None:
        """Fit a logistic curve from each example's vote without itself to its label."""
        if not 0 < self.toxic.sum() < len(self.toxic):
            return
        share = np.clip([self.vote(*self.nearest(c, leave_out=i)) for i, c in enumerate(counts)], 1e-6, 1 - 1e-6)
        x = np.stack((np.log(share / (1 - share)), np.ones(len(share))), 1)
        yes = self.toxic.sum()
        goal = np.where(self.toxic == 1, (yes + 1) / (yes + 2), 1 / (len(self.toxic) - yes + 2))
        fit = np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
            pull = x.T @ (goal - p) - 0.1 * (fit - [1, 0])
            fit += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), pull), -1, 1)
        if fit[0] > 0:
            self.slope, self.shift = map(float, fit)


def fit_examples(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ExampleIndex:
    """The index of labelled examples.

    ``labels`` has doc_id and toxic (0 or 1; other values and null are left
    out; of a doc_id's several labels the highest counts). At most
    ``max_labelled`` of them are used. Terms are the words and word starts that
    are clearly more frequent in toxic examples; their inverse document
    frequency is that of all documents. Examples without such a term only set
    the score of documents without one.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    # The labelled ids are broadcast: their number has the bound above.
    labelled = texts.join(F.broadcast(chosen), "doc_id")
    counted = (
        labelled.select("text", "toxic")
        .mapInArrow(_count_terms, "term string, toxic long, documents long")
        .groupBy("term")
        .agg(F.sum(F.col("documents") * F.col("toxic")).alias("bad"), F.sum(F.col("documents") * (1 - F.col("toxic"))).alias("good"))
    )
    sizes = counted.where("term = ''").first()
    bad, good = (sizes.bad, sizes.good) if sizes else (0, 0)
    lift = ((F.col("bad") + 0.1) / (bad + 1)) / ((F.col("good") + 0.1) / (good + 1))
    # The bound on the labelled texts also bounds their terms.
    picked = (
        counted.where((F.col("term") != "") & (F.col("bad") >= MIN_DOCUMENTS) & (lift >= MIN_LIFT))
        .orderBy(F.desc("bad"), "term")
        .collect()
    )
    terms = {r.term: k for k, r in enumerate(picked)}
    # At most one row for each term.
    held = {
        r.term: r.n
        for r in texts.select("text")
        .mapInArrow(partial(_document_counts, terms=terms), "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("n"))
        .collect()
    }
    idf = np.log((1 + held.get(-1, 0)) / (1 + np.array([held.get(k, 0) for k in range(len(terms))]))) + 1
    idf = np.append(idf, WORD_WEIGHT)
    rows = (
        labelled.select("doc_id", "toxic", "text")
        .mapInArrow(partial(_term_rows, terms=terms), "doc_id long, toxic int, terms array<int>, counts array<int>")
        .where(F.size("terms") > 0)
        .orderBy("doc_id")
        .collect()
    )
    counts = [Counter(dict(zip(r.terms, r.counts, strict=True))) for r in rows]
    toxic = np.array([r.toxic for r in rows], np.int64)
    plain_bad, plain = max(0, bad - int(toxic.sum())), max(0, bad + good - len(rows))
    index = ExampleIndex(terms, idf, np.array([r.doc_id for r in rows], np.int64), toxic, {}, {}, (plain_bad + 1) / (plain + 20))
    lists: dict[int, tuple[list[int], list[float]]] = {k: ([], []) for k in range(len(idf))}
    for i, c in enumerate(counts):
        for term, weight in zip(*index.vector(c), strict=True):
            lists[int(term)][0].append(i)
            lists[int(term)][1].append(weight)
    index.postings = {k: (np.array(i, np.int64), np.array(w)) for k, (i, w) in lists.items()}
    for k, (i, w) in index.postings.items():
        blocks, first = np.unique(i // BLOCK, return_index=True)
        index.ceilings[k] = blocks, np.maximum.reduceat(w, first) if len(w) else w
    index.calibrate(counts)
    return index


def _score(batches: Iterator[pa.RecordBatch], index: ExampleIndex) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(index.terms)
    for batch in batches:
        found = [index.score(lexicon.count(text.as_py())) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], _EVIDENCE_TYPE)],
            ["doc_id", "score", "evidence"],
        )


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, evidence): each text's probability of the toxic label and its nearest examples.

    A text without a telling term, be it null, empty or plain, gets the share
    of toxic documents among such labelled ones, and no evidence. Null doc_ids
    and repeated rows are scored like others. Without any labels all scores are
    the prior of one in twenty; an empty table gives no rows.
    """
    index = fit_examples(documents, labels)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_score, index=index), f"doc_id long, score double, evidence {EVIDENCE}"
    )


def _keep(batches: Iterator[pa.RecordBatch], index: ExampleIndex, threshold: float) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(index.terms)
    for batch in batches:
        kept = [index.score(lexicon.count(text.as_py()))[0] < threshold for text in batch.column("text")]
        yield batch.filter(pa.array(kept, pa.bool_()))


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, all columns as they are."""
    index = fit_examples(documents, labels)
    return documents.mapInArrow(partial(_keep, index=index, threshold=threshold), documents.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: the CRC32 of its id as text is divisible by five."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a fifth of the labels is kept from learning so that they can test it."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return score_toxicity(documents, labels).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "evidence",
    )
