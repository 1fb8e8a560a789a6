"""Jobs of the lenient preparation over the ``reviews`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemap.operators import cleaning
from tastemap.plans.catalog import catalog_for


def prepare_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared reviews: typed, validated, first review per (product, user)."""
    return catalog_for(spark, source_dir).prepared()


def typed_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw review typed by the lenient rules; nothing dropped."""
    return cleaning.typed_reviews(catalog_for(spark, source_dir).table("reviews"))


def valid_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed reviews passing the rules, repeated pairs kept."""
    return cleaning.valid_reviews(catalog_for(spark, source_dir).table("reviews"))


def rejected_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of dropped reviews with the first rule each fails."""
    return catalog_for(spark, source_dir).rejected()


def cleaning_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Six outcome counts that sum to the raw row count."""
    return cleaning.outcome_counts(catalog_for(spark, source_dir).classified_reviews())


def duplicate_review_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated valid (product, user) pairs and the row the preparation keeps."""
    return cleaning.duplicate_review_groups(catalog_for(spark, source_dir).table("reviews"))
