"""Incremental lenient preparation of arriving reviews, and its running aggregates.

``start_review_pipeline`` reads new review files from a folder as a stream
(in arrival order; rows within a micro-batch may be in any order, late rows
are never dropped) and, per micro-batch:

1. types and validates the rows, keeps the first valid row per
   (productId, userId) within the batch and drops pairs already prepared by
   earlier batches; inserts go to ``prepared/batch_id=N``, rejects (with the
   first failed rule) to ``quarantine/batch_id=N``;
2. folds the new prepared rows into running tables kept as sums or counts --
   product statistics, user activity, rating distribution and outcome counts
   -- written as ``version=N`` of each table.

Every write of batch N replaces only what batch N wrote, and version N is
derived from version N-1, so replaying a batch after a failure (the stream's
checkpoint decides which batches ran) reproduces the same state: nothing is
lost or counted twice. Readers take the latest complete version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import cleaning, stats
from tastemap.plans import incremental
from tastemap.session import has_partitions

REVIEW_SCHEMA = (
    "row_seq bigint, productId string, title string, price string, userId string, "
    "helpfulness string, score string, timestamp string"
)
#: The pipeline's tables. Those but ``prepared`` are running totals with versions.
SCHEMAS = {
    "prepared": "row_seq bigint, productId string, title string, price double, userId string, "
                "helpfulness string, score double, timestamp string",
    "product_stats": "productId string, title string, first_row_seq bigint, price_sum double, "
                     "review_count bigint, score_sum double",
    "user_activity": "userId string, review_count bigint",
    "rating_distribution": "score double, reviews bigint",
    "outcomes": "outcome string, rows bigint",
}


@dataclass
class ReviewState:
    """Folder layout of one review pipeline."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _table(self, spark: SparkSession, name: str, column: str, before: int | None) -> DataFrame:
        """All partitions of a table, or those before one; no rows if none is written yet."""
        if not has_partitions(spark, self.path(name)):
            return spark.createDataFrame([], f"{SCHEMAS[name]}, {column} int")
        table = spark.read.parquet(self.path(name))
        return table if before is None else table.filter(F.col(column) < before)

    def read(self, spark: SparkSession, name: str, before: int | None = None) -> DataFrame:
        """Latest version of a running table (older than ``before`` if given)."""
        table = self._table(spark, name, "version", before)
        newest = table.agg(F.max("version")).first()[0]
        return table.filter(F.col("version") == F.lit(newest)).drop("version")

    def prepared(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        return self._table(spark, "prepared", "batch_id", before).drop("batch_id")


def _write_partition(df: DataFrame, path: str, column: str, value: int) -> None:
    """Replace exactly one partition (``column=value``) of a table."""
    (
        df.withColumn(column, F.lit(value))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )


def _fold(previous: DataFrame, delta: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    both = previous.unionByName(delta)
    return both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def process_batch(spark: SparkSession, state: ReviewState, batch: DataFrame, batch_id: int) -> None:
    """Apply one micro-batch of raw reviews to the pipeline's tables."""
    classified = cleaning.classify_reviews(batch)
    seen = state.prepared(spark, before=batch_id).select(
        "productId", "userId", F.lit(True).alias("_seen"))
    classified = classified.join(seen, ["productId", "userId"], "left").withColumn(
        "outcome",
        F.when((F.col("outcome") == "kept") & F.col("_seen"), F.lit("duplicate")).otherwise(
            F.col("outcome")
        ),
    ).drop("_seen")
    staged = state.path(f"_staging/batch_id={batch_id}")
    classified.write.mode("overwrite").parquet(staged)
    classified = spark.read.parquet(staged)
    new = classified.filter(F.col("outcome") == "kept").select("row_seq", *cleaning.PREPARED_COLUMNS)
    rejected = classified.filter(F.col("outcome") != "kept").select(
        "row_seq",
        F.col("outcome").alias("reason"),
        F.col("raw_productId").alias("productId"),
        F.col("raw_userId").alias("userId"),
        F.col("raw_price").alias("price"),
        F.col("raw_score").alias("score"),
    )
    _write_partition(new, state.path("prepared"), "batch_id", batch_id)
    _write_partition(rejected, state.path("quarantine"), "batch_id", batch_id)

    def prev(name):
        return state.read(spark, name, before=batch_id)

    ps_prev = prev("product_stats")
    ps_delta = incremental.stats_state(new)
    touched = ps_delta.select("productId")
    both = ps_prev.join(touched, "productId", "left_semi").unionByName(ps_delta)
    merged = both.groupBy("productId").agg(
        F.min_by("title", "first_row_seq").alias("title"),
        F.min("first_row_seq").alias("first_row_seq"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("review_count").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
    )
    ps = ps_prev.join(touched, "productId", "left_anti").unionByName(merged)
    ua = _fold(prev("user_activity"), stats.user_activity(new), ["userId"], ["review_count"])
    rd = _fold(prev("rating_distribution"), stats.rating_distribution(new), ["score"], ["reviews"])
    oc = _fold(prev("outcomes"), cleaning.outcome_counts(classified), ["outcome"], ["rows"])
    for name, df in (("product_stats", ps), ("user_activity", ua), ("rating_distribution", rd), ("outcomes", oc)):
        _write_partition(df, state.path(name), "version", batch_id)


def start_review_pipeline(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start the pipeline over review files arriving under ``source``."""
    state = ReviewState(state_root)
    stream = (
        spark.readStream.schema(REVIEW_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(spark, state, df, batch_id)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ---------------------------------------------------------------------------
# result views over the pipeline's tables

def prepared_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    return state.prepared(spark)


def product_stats_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    return incremental.stats_view(state.read(spark, "product_stats"))


def rating_distribution_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    return state.read(spark, "rating_distribution").select("score", F.col("reviews").cast("long"))


def user_activity_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    return state.read(spark, "user_activity").select("userId", F.col("review_count").cast("long"))


def outcomes_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    return state.read(spark, "outcomes").select("outcome", F.col("rows").cast("long"))


def dataset_summary_view(spark: SparkSession, state: ReviewState) -> DataFrame:
    users = state.read(spark, "user_activity")
    products = state.read(spark, "product_stats")
    return users.agg(
        F.sum("review_count").cast("long").alias("reviews"), F.count(F.lit(1)).alias("users")
    ).select("reviews", "users", products.agg(F.count(F.lit(1))).scalar().alias("products"))


def top_products_view(spark: SparkSession, state: ReviewState, n: int = 10) -> DataFrame:
    return stats.top_products(product_stats_view(spark, state), n)
