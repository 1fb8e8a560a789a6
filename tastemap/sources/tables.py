"""Access to the review tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_TABLES = ("reviews", "review_lines", "user_requests", "product_requests", "stop_words")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters push down."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
