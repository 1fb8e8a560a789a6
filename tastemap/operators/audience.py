"""Exact numbers of users and products over time, from bitmaps that can be merged.

Each month keeps one bit for every user and product that its reviews name.
Uniting the bitmaps of several months counts each user once, so any range of
months is answered from this one table without reading the reviews again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.cleaning import PREPARED_REVIEWS_SQL
from tastemap.operators.stats import review_month


def monthly_bitmaps(prepared: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """(kind, month, bucket, bitmap, reviews): who was there in each month.

    ``users`` and ``products`` number the ids from 0. A bucket holds 32,768
    numbers. Reviews without a usable time are in month 'undated'.
    """

    def of(kind: str, key: str, index: str, numbers: DataFrame) -> DataFrame:
        # Counted before the join, so a bestseller has one row a month.
        seen = prepared.groupBy(key, review_month().alias("month")).agg(
            F.count(F.lit(1)).alias("reviews"))
        return seen.join(numbers.select(key, index), key).groupBy(
            F.lit(kind).alias("kind"), "month", F.bitmap_bucket_number(index).alias("bucket")
        ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(index)).alias("bitmap"),
              F.sum("reviews").alias("reviews"))

    return of("user", "userId", "user_idx", users).unionByName(
        of("product", "productId", "product_idx", products))


def _total(column: str, kind: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))


def _united(bitmaps: DataFrame, *period: Column) -> DataFrame:
    return bitmaps.groupBy("kind", "bucket", *period).agg(
        F.bitmap_or_agg("bitmap").alias("bitmap"), F.sum("reviews").alias("reviews")
    ).withColumn("ids", F.bitmap_count("bitmap"))


def audience(bitmaps: DataFrame) -> DataFrame:
    """One row: reviews, users and products of all months given.

    Filter ``bitmaps`` by month for the audience of a stretch of time.
    """
    return _united(bitmaps).agg(
        _total("reviews", "user").alias("reviews"), _total("ids", "user").alias("users"),
        _total("ids", "product").alias("products"))


def audience_by_period(bitmaps: DataFrame) -> DataFrame:
    """The audience of every month and year with a dated review, and of all reviews.

    New users are those without a dated review in an earlier month or year.
    """
    result = audience(bitmaps).select(
        F.lit("all").alias("level"), F.lit("all").alias("period"), "*", F.col("users").alias("new_users"))
    before = Window.partitionBy("kind", "bucket").orderBy("period")
    for level, length in (("month", 7), ("year", 4)):
        period = F.substring("month", 1, length).alias("period")
        parts = _united(bitmaps.filter("month <> 'undated'"), period)
        # One row per period and bucket: a short window.
        ever = F.bitmap_count(F.bitmap_or_agg("bitmap").over(before))
        parts = parts.withColumn("ever", ever).withColumn(
            "new", F.col("ever") - F.coalesce(F.lag("ever").over(before), F.lit(0)))
        result = result.unionByName(parts.groupBy(F.lit(level).alias("level"), "period").agg(
            _total("reviews", "user").alias("reviews"), _total("ids", "user").alias("users"),
            _total("ids", "product").alias("products"), _total("new", "user").alias("new_users")))
    return result


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

AUDIENCE_BY_PERIOD_SQL = f"""
WITH dated AS (
  SELECT userId, productId, CASE
    WHEN regexp_full_match(timestamp, '[0-9]{{9,10}}')
      THEN strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000000), '%Y-%m')
    WHEN regexp_full_match(timestamp, '[0-9]{{12,13}}')
      THEN strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000), '%Y-%m') END AS month
  FROM ({PREPARED_REVIEWS_SQL}) p),
periods AS (
  SELECT 'month' AS level, month AS period, * FROM dated WHERE month IS NOT NULL
  UNION ALL SELECT 'year', month[1:4], * FROM dated WHERE month IS NOT NULL),
firsts AS (SELECT level, userId, min(period) AS period FROM periods GROUP BY level, userId)
SELECT 'all' AS level, 'all' AS period, count(*) AS reviews, count(DISTINCT userId) AS users,
       count(DISTINCT productId) AS products, count(DISTINCT userId) AS new_users FROM dated
UNION ALL
SELECT level, period, count(*), count(DISTINCT userId), count(DISTINCT productId),
       (SELECT count(*) FROM firsts f WHERE f.level = p.level AND f.period = p.period)
FROM periods p GROUP BY level, period
"""
