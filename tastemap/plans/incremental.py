"""Incremental maintenance of the prepared reviews and product statistics.

``merge_new_reviews`` adds a batch of raw reviews to an existing prepared
table: a batch row is inserted only if it is valid and no earlier valid row
has its (productId, userId); existing rows never change. Rejected batch rows
go to the quarantine. Re-running a batch inserts nothing new, because its
rows' pairs are then already present.

``upsert_product_stats`` brings a product statistics table, kept as sums, up to
date with the reviews that a merge inserted: touched products are
updated, new products inserted, all others copied unchanged. Tables are
versioned folders (``version=N``); each upsert writes the next version and
readers take the latest, so a reader never sees a half-written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import cleaning

STATS_STATE_COLUMNS = ("productId", "title", "first_row_seq", "price_sum", "review_count", "score_sum")


def classify_batch(batch_raw: DataFrame, existing: DataFrame) -> DataFrame:
    """Batch rows with outcome: 'kept' (to insert) or the reason they are rejected."""
    classified = cleaning.classify_reviews(batch_raw)
    seen = existing.select("productId", "userId").distinct().withColumn("_seen", F.lit(True))
    kept = classified.filter(F.col("outcome") == "kept").join(seen, ["productId", "userId"], "left")
    kept = kept.withColumn(
        "outcome", F.when(F.col("_seen"), F.lit("duplicate")).otherwise(F.lit("kept"))
    ).drop("_seen")
    return classified.filter(F.col("outcome") != "kept").unionByName(kept)


def merge_new_reviews(
    spark: SparkSession, batch_raw: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Merge a raw batch into the prepared table at ``table_path``.

    Returns the batch's rows in the table, whether this run inserted them or an
    earlier one that was stopped before its statistics were updated.
    """
    existing = spark.read.parquet(table_path)
    # Rows that an earlier run of this batch inserted are not new, nor duplicates.
    fresh = batch_raw.join(existing.select("row_seq"), "row_seq", "left_anti")
    classified = classify_batch(fresh, existing)
    inserted = classified.filter(F.col("outcome") == "kept").select(
        "row_seq", *cleaning.PREPARED_COLUMNS
    )
    rejected = classified.filter(F.col("outcome") != "kept").select(
        "row_seq",
        F.col("outcome").alias("reason"),
        F.col("raw_productId").alias("productId"),
        F.col("raw_userId").alias("userId"),
        F.col("raw_price").alias("price"),
        F.col("raw_score").alias("score"),
    )
    try:
        old_q = spark.read.parquet(quarantine_path).select("row_seq")
        rejected = rejected.join(old_q, "row_seq", "left_anti")
    except Exception as err:  # first batch: the quarantine does not exist yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    # Materialise what to insert before appending to the table it was read against.
    inserted_path = table_path.rstrip("/") + "_staging"
    inserted.write.mode("overwrite").parquet(inserted_path)
    to_add = spark.read.parquet(inserted_path)
    to_add.write.mode("append").parquet(table_path)
    rejected.write.mode("append").parquet(quarantine_path)
    merged = spark.read.parquet(table_path)
    return merged.join(batch_raw.select("row_seq"), "row_seq", "left_semi")


def stats_state(prepared: DataFrame) -> DataFrame:
    """Product statistics kept as sums, from prepared rows."""
    return prepared.groupBy("productId").agg(
        F.min_by("title", "row_seq").alias("title"),
        F.min("row_seq").alias("first_row_seq"),
        F.sum("price").alias("price_sum"),
        F.count(F.lit(1)).alias("review_count"),
        F.sum("score").alias("score_sum"),
    )


def stats_view(state: DataFrame) -> DataFrame:
    """The product statistics columns from a sums table."""
    return state.select(
        "productId",
        "title",
        (F.col("price_sum") / F.col("review_count")).alias("price"),
        "review_count",
        (F.col("score_sum") / F.col("review_count")).alias("avg_score"),
    )


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version")).first()[0]
    return table.filter(F.col("version") == newest).drop("version")


def upsert_product_stats(
    spark: SparkSession, inserted: DataFrame, prepared: DataFrame, stats_path: str
) -> DataFrame:
    """Bring the products of newly inserted rows up to date in the versioned sums table.

    Their sums are taken anew from all ``prepared`` rows, so repeating an update
    changes nothing.
    """
    table = spark.read.parquet(stats_path)
    version = table.agg(F.max("version")).first()[0]
    current = table.filter(F.col("version") == version).drop("version")
    touched = inserted.select("productId").distinct()
    untouched = current.join(touched, "productId", "left_anti")
    merged = stats_state(prepared.join(touched, "productId", "left_semi"))
    nxt = untouched.unionByName(merged).withColumn("version", F.lit(version + 1))
    nxt.write.mode("append").partitionBy("version").parquet(stats_path)
    return latest_version(spark, stats_path)


def init_stats_table(prepared: DataFrame, stats_path: str) -> None:
    """Write version 0 of the sums table from a prepared table."""
    stats_state(prepared).withColumn("version", F.lit(0)).write.mode("overwrite").partitionBy(
        "version"
    ).parquet(stats_path)
