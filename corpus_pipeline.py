"""From raw documents to packed training sequences.

Every stage works on all documents that the stage before it kept. Results are
written between stages, so a lost executor repeats no finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import exact_copies, mixing, near_copies, packing, quality
from tessera.llm.vocabulary import read_vocabulary
from tessera.session import scratch_path
from tessera.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and odd documents."""
    return quality.keep_quality(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_copies.drop_copies(docs, exact_copies.DigestIndex(spark, scratch_path(spark, "digest-index")))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources have their share, in random order."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 1024 tokens."""
    return packing.pack_documents(docs, read_vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("exact copies", distinct_texts),
    ("near copies", distinct_contents),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{i + 1}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
