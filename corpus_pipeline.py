"""From raw documents to packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, the rest
is mixed to target weights and packed with lexical neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.llm import mixing, packing, simhash, tokens, toxicity
from cardledger.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose nearest labelled examples are not toxic."""
    return toxicity.without_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose fingerprints are linked by four or fewer bits."""
    return simhash.one_per_group(docs, shingle_words=4, max_bits=4)


def mix_by_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their share in a mixture of nine tenths good text asks for."""
    return mixing.mixed(docs, mixing.quality_domains(spark.read.parquet(f"{tables_dir}/labels.parquet")))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of the documents in sequences of 4096 tokens, with their ids."""
    return packing.pack_with_neighbours(docs, tokens.default_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_by_quality),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
