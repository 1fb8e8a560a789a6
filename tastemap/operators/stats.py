"""Statistics over prepared reviews: per product, per user, per rating, prices.

All aggregations are hash or sort aggregations with a partial (map-side)
phase, so a product or user that holds a large share of all reviews is
collapsed to one partial row per input partition before any shuffle.
Leaderboards use ``orderBy(...).limit(n)``, which Spark plans as a
``TakeOrderedAndProject`` (a bounded top-n per partition, then a merge), never
a global sort. Scalars (min, max, counts) are scalar subqueries that Catalyst
merges into one aggregation pass and evaluates once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.cleaning import PREPARED_REVIEWS_SQL

HISTOGRAM_BINS = 30
DENSITY_POINTS = 200


def product_stats(prepared: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """One row per product: first title (by order column), mean price, count, mean score."""
    return prepared.groupBy("productId").agg(
        F.min_by("title", order_col).alias("title"),
        F.avg("price").alias("price"),
        F.count(F.lit(1)).alias("review_count"),
        F.avg("score").alias("avg_score"),
    )


def dataset_summary(prepared: DataFrame) -> DataFrame:
    """Exact totals: reviews, distinct users, distinct products."""
    return prepared.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("userId").alias("users"),
        F.count_distinct("productId").alias("products"),
    )


def rating_distribution(prepared: DataFrame) -> DataFrame:
    """Review count per distinct score value."""
    return prepared.groupBy("score").agg(F.count(F.lit(1)).alias("reviews"))


def user_activity(prepared: DataFrame) -> DataFrame:
    """Review count per user (ids compared exactly)."""
    return prepared.groupBy("userId").agg(F.count(F.lit(1)).alias("review_count"))


def price_vs_rating(stats: DataFrame) -> DataFrame:
    """One point per product: mean price against mean rating, sized by count."""
    return stats.select("productId", "price", "avg_score", "review_count")


def review_month() -> Column:
    """The UTC month (YYYY-MM) of a review's ``timestamp``, or 'undated'.

    Times are Unix seconds (9 or 10 digits) or milliseconds (12 or 13).
    """
    time = F.col("timestamp")
    seconds = F.when(time.rlike(r"^[0-9]{9,10}\z"), time.try_cast("long")).when(
        time.rlike(r"^[0-9]{12,13}\z"), F.floor(time.try_cast("long") / 1000))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86400).cast("int"))
    return F.coalesce(F.substring(day.cast("string"), 1, 7), F.lit("undated"))


def monthly_ratings(prepared: DataFrame) -> DataFrame:
    """Ratings per product and UTC month, with the product's mean to date.

    Undated reviews have a row of their own and stay out of the mean to date.
    """
    months = prepared.groupBy("productId", review_month().alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("total"))
    # 'undated' sorts after every month. One row per month: a short window.
    to_date = Window.partitionBy("productId").orderBy("month").rowsBetween(
        Window.unboundedPreceding, 0)
    mean = F.sum("total").over(to_date) / F.sum("reviews").over(to_date)
    return months.select(
        "productId", "month", "reviews", (F.col("total") / F.col("reviews")).alias("avg_score"),
        F.when(F.col("month") != "undated", mean).alias("avg_score_to_date"),
    )


def _ranked(top: DataFrame, order) -> DataFrame:
    # ``top`` is already limited to n rows, so this window sorts n rows only.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_products(stats: DataFrame, n: int = 10) -> DataFrame:
    """Best-rated products: avg_score desc, review_count desc, productId asc."""
    if n < 1:
        raise ValueError("n must be at least 1")
    order = [F.desc("avg_score"), F.desc("review_count"), F.asc("productId")]
    top = stats.orderBy(*order).limit(n)
    return _ranked(top, order).select(
        "rank", "productId", "title", "price", "avg_score", "review_count"
    )


def most_active_users(activity: DataFrame, n: int = 10) -> DataFrame:
    """Users with the most reviews: review_count desc, userId asc."""
    if n < 1:
        raise ValueError("n must be at least 1")
    order = [F.desc("review_count"), F.asc("userId")]
    top = activity.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", "userId", "review_count")


def _price_range(prepared: DataFrame):
    """(lo, hi, n) of price as scalar-subquery columns."""
    bounds = prepared.agg(
        F.min("price").alias("lo"), F.max("price").alias("hi"), F.count(F.lit(1)).alias("n")
    )
    return bounds


def price_histogram(prepared: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of review-level prices; the last bin is closed.

    A constant price column widens the range by 0.5 on each side. Empty bins
    are reported with count 0; an empty input gives no rows.
    """
    spark = prepared.sparkSession
    bounds = _price_range(prepared)
    lo0 = bounds.select("lo").scalar()
    hi0 = bounds.select("hi").scalar()
    lo = F.when(lo0 == hi0, lo0 - 0.5).otherwise(lo0)
    hi = F.when(lo0 == hi0, hi0 + 0.5).otherwise(hi0)
    width = (hi - lo) / bins
    counts = (
        prepared.select(
            F.least(F.lit(bins), F.floor((F.col("price") - lo) / width) + 1)
            .cast("int")
            .alias("bin")
        )
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    grid = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .withColumn("lower", lo + (F.col("bin") - 1) * width)
        .withColumn("upper", lo + F.col("bin") * width)
        .filter(F.col("lower").isNotNull())
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce("reviews", F.lit(0)).alias("reviews"))
    )


def _price_weights(prepared: DataFrame) -> DataFrame:
    """Distinct prices with their row counts (the density is a weighted sum)."""
    return prepared.groupBy("price").agg(F.count(F.lit(1)).alias("w"))


def price_density(
    prepared: DataFrame,
    points: int = DENSITY_POINTS,
    bins: int = HISTOGRAM_BINS,
    weights: DataFrame | None = None,
) -> DataFrame:
    """Gaussian kernel density of prices at evenly spaced points (Scott bandwidth).

    ``density`` is the kernel estimate; ``curve`` scales it to the histogram
    (times n times the bin width). Rows with equal prices are collapsed to one
    weighted term first, so the work is points x distinct prices, never points
    x rows. ``weights`` may supply (price, w) from a sample; bounds and the
    bandwidth always come from ``prepared``. No rows when n < 2 or all prices
    are equal.
    """
    spark = prepared.sparkSession
    moments = prepared.agg(
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp("price").alias("sd"),
    )
    lo = moments.select("lo").scalar()
    hi = moments.select("hi").scalar()
    n = moments.select("n").scalar()
    sd = moments.select("sd").scalar()
    h = F.nullif(sd * F.pow(n.cast("double"), F.lit(-0.2)), F.lit(0.0))
    step = (hi - lo) / (points - 1)
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    grid = grid.withColumn("price", lo + F.col("point") * step).filter(
        (n >= 2) & (hi > lo) & (sd > 0)
    )
    weights = _price_weights(prepared) if weights is None else weights
    # Each distinct price contributes to every grid point: explode the fixed
    # grid per distinct price and fold it straight into a partial aggregate.
    contrib = weights.select(
        F.col("w"),
        F.col("price").alias("x"),
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
    ).select(
        "point",
        (F.col("w") * F.exp(-0.5 * F.pow(((lo + F.col("point") * step) - F.col("x")) / h, 2))).alias("k"),
        F.col("w"),
    )
    sums = contrib.groupBy("point").agg(F.sum("k").alias("ksum"), F.sum("w").alias("wsum"))
    density = F.col("ksum") / F.col("wsum") / (h * F.lit(math.sqrt(2 * math.pi)))
    return (
        grid.join(sums, "point", "inner")
        .select(
            "point",
            "price",
            density.alias("density"),
            (density * n * (hi - lo) / bins).alias("curve"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the prepared reviews.

PRODUCT_STATS_SQL = f"""
SELECT productId, arg_min(title, row_seq) AS title, avg(price) AS price,
       count(*) AS review_count, avg(score) AS avg_score
FROM ({PREPARED_REVIEWS_SQL}) p GROUP BY productId
"""

MONTHLY_PRODUCT_RATINGS_SQL = f"""
WITH dated AS (
  SELECT productId, score, CASE
    WHEN regexp_full_match(timestamp, '[0-9]{{9,10}}')
      THEN strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000000), '%Y-%m')
    WHEN regexp_full_match(timestamp, '[0-9]{{12,13}}')
      THEN strftime(make_timestamp(CAST(timestamp AS BIGINT) * 1000), '%Y-%m')
    ELSE 'undated' END AS month
  FROM ({PREPARED_REVIEWS_SQL}) p
)
SELECT m.productId, m.month, m.reviews, m.avg_score,
       CASE WHEN m.month <> 'undated' THEN (
         SELECT avg(d.score) FROM dated d WHERE d.productId = m.productId AND d.month <= m.month
       ) END AS avg_score_to_date
FROM (SELECT productId, month, count(*) AS reviews, avg(score) AS avg_score
      FROM dated GROUP BY productId, month) m
"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS reviews, count(DISTINCT userId) AS users,
       count(DISTINCT productId) AS products
FROM ({PREPARED_REVIEWS_SQL}) p
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT score, count(*) AS reviews FROM ({PREPARED_REVIEWS_SQL}) p GROUP BY score
"""

USER_ACTIVITY_SQL = f"""
SELECT userId, count(*) AS review_count FROM ({PREPARED_REVIEWS_SQL}) p GROUP BY userId
"""

PRICE_VS_RATING_SQL = f"""
SELECT productId, price, avg_score, review_count FROM ({PRODUCT_STATS_SQL}) s
"""

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_score DESC, review_count DESC, productId) AS INTEGER) AS rank,
       productId, title, price, avg_score, review_count
FROM ({PRODUCT_STATS_SQL}) s
ORDER BY avg_score DESC, review_count DESC, productId LIMIT 10
"""

MOST_ACTIVE_USERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY review_count DESC, userId) AS INTEGER) AS rank,
       userId, review_count
FROM ({USER_ACTIVITY_SQL}) a
ORDER BY review_count DESC, userId LIMIT 10
"""

PRICE_HISTOGRAM_SQL = f"""
WITH p AS ({PREPARED_REVIEWS_SQL}),
b AS (
  SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
         CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi
  FROM p HAVING count(*) > 0
),
g AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT g.bin, b.lo + (g.bin - 1) * ((b.hi - b.lo) / 30) AS lower,
       b.lo + g.bin * ((b.hi - b.lo) / 30) AS upper,
       (SELECT count(*) FROM p
         WHERE least(30, 1 + floor((p.price - b.lo) / ((b.hi - b.lo) / 30))) = g.bin) AS reviews
FROM g, b
"""

PRICE_DENSITY_SQL = f"""
WITH p AS ({PREPARED_REVIEWS_SQL}),
m AS (SELECT min(price) AS lo, max(price) AS hi, count(*) AS n,
             stddev_samp(price) * pow(count(*), -0.2) AS h FROM p),
g AS (SELECT CAST(i AS INTEGER) AS point, m.lo + i * (m.hi - m.lo) / 199 AS price
      FROM range(0, 200) t(i), m WHERE m.n >= 2 AND m.hi > m.lo)
SELECT g.point, g.price,
       avg(exp(-0.5 * pow((g.price - p.price) / m.h, 2))) / (m.h * sqrt(2 * pi())) AS density,
       avg(exp(-0.5 * pow((g.price - p.price) / m.h, 2))) / (m.h * sqrt(2 * pi()))
         * m.n * (m.hi - m.lo) / 30 AS curve
FROM g, p, m GROUP BY g.point, g.price, m.h, m.n, m.hi, m.lo
"""
