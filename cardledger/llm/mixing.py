"""Mixing a corpus to target weights of domains that documents belong to only in part."""

from __future__ import annotations

import math
import warnings
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import checkpoint_dir, ship_package

#: Share of the mixture's tokens for each domain.
TARGETS = {"good": 0.9, "poor": 0.1}
#: Labelled documents the classifier is fitted on; beyond it, the first in hash order.
MAX_LABELLED = 20_000
#: Beside what keeps the domain of largest weight whole, so that soft memberships lose none of it.
SPARE = 1.05
#: Largest relative error of a domain's words, and steps without a smaller error after which the targets count as out of reach.
TOLERANCE, PATIENCE = 0.001, 5
#: Features of a text: the share of each ASCII character, of other bytes, of different words, and its length.
FEATURES = 131


def features(text: str | None) -> tuple[np.ndarray, int]:
    """What the classifier sees of a whole text, and its number of words."""
    found = np.zeros(FEATURES)
    raw, words = (text or "").encode("utf-8", "surrogatepass"), (text or "").split()
    if raw:
        counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        found[:128] = np.sqrt(counts[:128] / len(raw))
        found[128] = math.sqrt(counts[128:].sum() / len(raw))
    found[129] = len(set(words)) / max(1, len(words))
    found[130] = math.log1p(len(words)) / 10
    return found, len(words)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression over text features."""

    domains: list[str]
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, domains: list[str], x: np.ndarray, y: np.ndarray, steps: int = 400) -> DomainClassifier:
        """Minimise the mean log loss with a small quadratic penalty, by steps with momentum."""
        mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(FEATURES), np.ones(FEATURES))
        x = np.column_stack(((x - mean) / scale, np.ones(len(x))))
        weights, speed, goal = np.zeros((FEATURES + 1, len(domains))), 0.0, np.eye(len(domains))[y]
        step = 1 / max(1.0, np.linalg.norm(x, 2) ** 2 / max(1, len(x)))
        for _ in range(steps if len(x) else 0):
            ahead = weights + 0.95 * speed
            pull = x.T @ (cls._softmax(x @ ahead) - goal) / len(x) + 1e-4 * ahead
            speed = 0.95 * speed - step * pull
            weights = weights + speed
        return cls(domains, mean, scale, weights)

    @staticmethod
    def _softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)

    def posteriors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(share of each domain, words) of each text."""
        rows = [features(text.as_py()) for text in texts]
        x = np.stack([row for row, _ in rows]) if rows else np.zeros((0, FEATURES))
        z = np.column_stack(((x - self.mean) / self.scale, np.ones(len(x)))) @ self.weights
        return self._softmax(z), np.array([n for _, n in rows], np.int64)


@dataclass(frozen=True)
class Mixture:
    """A classifier and the gradient steps that turn posteriors into rates.

    ``errors`` has the relative error that is left for each domain.
    """

    classifier: DomainClassifier
    steps: np.ndarray
    errors: Mapping[str, float] = field(default_factory=dict)

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        """Each document's rate: one, moved along every step and kept from falling below zero."""
        rates = np.ones(len(posteriors))
        for step in self.steps:
            rates = np.maximum(0, rates - posteriors @ step)
        return rates


def _copies(doc_ids: pa.Array, rates: np.ndarray, seed: int = 7) -> np.ndarray:
    """Whole numbers of copies with the rates as their expected values, always the same for a doc_id."""
    drawn = np.array([zlib.crc32(f"{seed}:{doc_id}".encode()) / 2**32 for doc_id in doc_ids.to_pylist()])
    return np.floor(rates + drawn).astype(np.int64)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(text.as_py())[0].tolist() for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["domain", "features"])


def _posterior_rows(batches: Iterator[pa.RecordBatch], classifier: DomainClassifier) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shares, words = classifier.posteriors(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(shares.tolist(), pa.list_(pa.float64()))], ["words", "shares"])


def _totals(batches: Iterator[pa.RecordBatch], mixture: Mixture) -> Iterator[pa.RecordBatch]:
    """Expected words of each domain under the mixture, and how far the domains overlap in documents that can still lose some."""
    k = len(mixture.classifier.domains)
    total, overlap = np.zeros(k), np.zeros((k, k))
    for batch in batches:
        if batch.num_rows:
            shares, words = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1), batch.column(0).to_numpy()
            rates = mixture.rates(shares)
            total += (rates * words) @ shares
            overlap += (shares * ((rates > 0) * words)[:, None]).T @ shares
    found = np.concatenate((total, overlap.ravel()))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], ["place", "words"])


def fit_mixture(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> Mixture:
    """Fit document rates whose expected words in each domain match the targets.

    ``labelled`` has doc_id and domain; rows of other domains and null ones are
    left out. The rates solve a nonnegative least squares problem over all
    documents by projected gradient steps, scaled by how far the domains
    overlap. A step needs only the domains' current totals and overlaps, a few
    small rows for each task, so rates are never stored: they follow from a
    document's posteriors and the list of steps. The fit ends when all targets
    are met, or with a warning when they come no closer.
    """
    spark = documents.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    domains = sorted(targets)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chosen = (
        labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min("domain").alias("domain"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_LABELLED)
    )
    # The labelled ids are broadcast, and their features collected: their number has the bound above.
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id").select("domain", "text").mapInArrow(_feature_rows, "domain string, features array<double>").toArrow()
    x = rows["features"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1) if len(rows) else np.zeros((0, FEATURES))
    classifier = DomainClassifier.fit(domains, x, np.array([domains.index(d) for d in rows["domain"].to_pylist()], np.int64))
    members = texts.select("text").mapInArrow(partial(_posterior_rows, classifier=classifier), "words long, shares array<double>").checkpoint()

    k = len(domains)

    def totals(mixture: Mixture) -> tuple[np.ndarray, np.ndarray]:
        rows = members.mapInArrow(partial(_totals, mixture=mixture), "place long, words double").groupBy("place").agg(F.sum("words").alias("words"))
        held = np.zeros(k + k * k)
        for place, words in rows.collect():
            held[place] = words
        return held[:k], held[k:].reshape(k, k)

    best = mixture = Mixture(classifier, np.zeros((0, k)))
    now, overlap = totals(mixture)
    weight = np.array([targets[d] for d in domains]) / sum(targets.values())
    goal = weight * SPARE * now[weight.argmax()] / weight.max()
    least, waited = math.inf, 0
    while now.any():
        errors = np.abs(now - goal) / np.maximum(goal, 1)
        waited = 0 if errors.max() < 0.99 * least else waited + 1
        if errors.max() < least:
            least, best = errors.max(), replace(mixture, errors=dict(zip(domains, errors.tolist(), strict=True)))
        if least <= TOLERANCE:
            break
        if waited == PATIENCE:
            warnings.warn(f"the documents can't be mixed to the target weights; relative errors: {best.errors}", stacklevel=2)
            break
        step = np.linalg.lstsq(overlap, now - goal, rcond=1e-9)[0]
        mixture = Mixture(classifier, np.vstack((mixture.steps, step)))
        now, overlap = totals(mixture)
    return best


def _rate_rows(batches: Iterator[pa.RecordBatch], mixture: Mixture) -> Iterator[pa.RecordBatch]:
    kinds = pa.map_(pa.string(), pa.float64())
    for batch in batches:
        shares, words = mixture.classifier.posteriors(batch.column(1))
        rates = mixture.rates(shares)
        named = [list(zip(mixture.classifier.domains, row, strict=True)) for row in shares.tolist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(words), pa.array(named, kinds), pa.array(rates), pa.array(_copies(batch.column(0), rates))],
            ["doc_id", "n_words", "domains", "rate", "copies"],
        )


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """(doc_id, n_words, domains, rate, copies) of every document.

    ``domains`` holds the posterior of each domain, ``rate`` how often the
    document belongs into the mixture, ``copies`` a whole number drawn from it.
    Null and empty texts have no words and a rate like others. Null doc_ids are
    drawn alike, and so are repeated rows. Without labels all posteriors are
    equal and rates too; an empty table gives no rows.
    """
    mixture = fit_mixture(documents, labelled, targets)
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        partial(_rate_rows, mixture=mixture), "doc_id long, n_words long, domains map<string, double>, rate double, copies long"
    )


def _repeat(batches: Iterator[pa.RecordBatch], mixture: Mixture) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rates = mixture.rates(mixture.classifier.posteriors(batch.column("text"))[0])
        copies = _copies(batch.column("doc_id"), rates)
        yield batch.take(pa.array(np.repeat(np.arange(batch.num_rows), copies)))


def mixed(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """The documents, each as often as its number of copies, all columns as they are."""
    return documents.mapInArrow(partial(_repeat, mixture=fit_mixture(documents, labelled, targets)), documents.schema)


def quality_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality labels: 1 is good, 0 is poor."""
    return labels.select("doc_id", F.when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor").alias("domain"))


def quality_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rate in a mixture of nine tenths good text."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mixing_rates(documents, quality_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")))
