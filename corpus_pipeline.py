"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the stage before it wrote. The first three drop
documents, the fourth orders them and the last packs them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm import duplicates, language, mixing, packing, quality
from tastemap.session import scratch_path
from tastemap.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, read_table(spark, source_dir, "labels"))


def known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language of the labelled ones."""
    return language.keep_known_languages(docs)


def without_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return duplicates.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, ordered so that each stretch holds the target mix."""
    return mixing.in_mixed_order(docs, position="position")


def packed_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 1024 tokens, in mixed order."""
    return packing.pack_documents(docs, order="position")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", good_documents),
    ("language identification", known_languages),
    ("near duplicates", without_duplicates),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the folder's documents; the last stage's table."""
    docs, folder = read_table(spark, source_dir, "documents"), scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
