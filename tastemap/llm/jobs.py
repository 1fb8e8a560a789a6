"""The corpus operators applied to the tables of an input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.llm import (
    classifier, duplicates, language, lexical, licenses, mixing, packing, quality, search,
    sharding, token_files, urls,
)
from tastemap.session import scratch_path
from tastemap.sources.tables import read_table


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    labels = read_table(spark, source_dir, "labels")
    return quality.judge_documents(read_table(spark, source_dir, "documents"), labels)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's slot in an order that mixes all sources."""
    return mixing.mixing_order(read_table(spark, source_dir, "documents"))


def licensed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in documents."""
    return licenses.find_licenses(read_table(spark, source_dir, "documents"))


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal size."""
    return sharding.balanced_shards(read_table(spark, source_dir, "documents"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, source_dir, "documents"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """URL verdict of every page."""
    return urls.judge_pages(read_table(spark, source_dir, "pages"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of exact and near duplicates."""
    return duplicates.duplicate_groups(read_table(spark, source_dir, "documents"))


def stored_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as token files and returns what the files hold."""
    docs = read_table(spark, source_dir, "documents")
    manifest = token_files.write_token_files(docs, scratch_path(spark, "tokens"))
    return token_files.read_token_files(manifest)


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return search.nearest_embeddings(read_table(spark, source_dir, "embeddings"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    docs = read_table(spark, source_dir, "documents")
    return lexical.rank_documents(docs, read_table(spark, source_dir, "benchmark"))


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's chance to be of good quality, by learned rules."""
    docs = read_table(spark, source_dir, "documents")
    return classifier.score_documents(docs, read_table(spark, source_dir, "labels"))
