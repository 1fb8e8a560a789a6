"""Request handling, top-n selection, fallbacks and result shaping.

Requests are tables of ids, so one job answers a whole population. Unknown
ids get the popular list; results carry one schema whatever the route, with
a ``source`` column ('als', 'correlation', 'tfidf', 'backfill', 'popular').

The popular list is at most a handful of rows, so it is attached to each
request with ``explode`` over a scalar-subquery array, never by a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_STATS = ("title", "price", "review_count", "avg_score")


def distinct_requests(requests: DataFrame, key: str) -> DataFrame:
    """Distinct non-null ids of a request table (repeats give one result)."""
    return requests.select(key).filter(F.col(key).isNotNull()).distinct()


def top_n_per_key(
    scored: DataFrame,
    key: str,
    score: str,
    n: int,
    round_digits: int | None = None,
    tiebreak: str = "productId",
) -> DataFrame:
    """Keep the n best rows per ``key`` by score (desc, nulls last), then ``tiebreak``.

    ``rank`` numbers them 1..n. Scores may be compared rounded so that float
    noise cannot break ties. Planned as a partial ``WindowGroupLimit`` before
    the shuffle, so each partition forwards at most n rows per key.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    s = F.col(score) if round_digits is None else F.round(F.col(score), round_digits)
    w = Window.partitionBy(key).orderBy(s.desc_nulls_last(), F.col(tiebreak).asc())
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def attach_product_stats(scored: DataFrame, stats: DataFrame) -> DataFrame:
    """Add each recommended product's statistics (joined by key, never by position)."""
    return scored.join(stats.select("productId", *RESULT_STATS), "productId", "inner")


def popular_for(
    requests: DataFrame, top: DataFrame, key: str, score_col: str, n: int
) -> DataFrame:
    """Each request id gets the first n rows of the leaderboard ``top``.

    ``top`` has (rank, productId, title, price, avg_score, review_count). The
    score is null and the source 'popular'.
    """
    bounded = top.filter(F.col("rank") <= n)
    board = bounded.agg(
        F.array_sort(
            F.collect_list(F.struct("rank", "productId", *RESULT_STATS))
        ).alias("board")
    ).select("board").scalar()
    return (
        requests.select(key, F.explode(board).alias("p"))
        .select(
            key,
            F.col("p.rank").cast("int").alias("rank"),
            F.col("p.productId").alias("productId"),
            *[F.col(f"p.{c}").alias(c) for c in RESULT_STATS],
            F.lit(None).cast("double").alias(score_col),
            F.lit("popular").alias("source"),
        )
    )


def shape(df: DataFrame, key: str, score_col: str) -> DataFrame:
    """Final column order of recommendation-style results."""
    return df.select(
        key,
        F.col("rank").cast("int").alias("rank"),
        "productId",
        "title",
        "price",
        "review_count",
        "avg_score",
        F.col(score_col).cast("double").alias(score_col),
        "source",
    )


def backfill(
    picks: DataFrame,
    users: DataFrame,
    top: DataFrame,
    n: int,
    key: str = "userId",
    score_col: str = "recommendation_score",
    fill_score: float = 0.5,
    exclude: DataFrame | None = None,
) -> DataFrame:
    """Pad each user's picks to n with leaderboard products not already picked.

    ``picks`` has (key, productId, score_col, source); ``users`` lists every
    user to serve (those with no picks get n fill rows). Fill rows take the
    leaderboard order and the placeholder score. ``exclude`` optionally holds
    (key, productId) pairs that may not be used as fill (e.g. seen products).
    The leaderboard must hold at least 2n rows so a fill always exists.
    """
    counts = picks.groupBy(key).agg(F.count(F.lit(1)).alias("_have"))
    short = users.join(counts, key, "left").withColumn("_have", F.coalesce("_have", F.lit(0)))
    short = short.filter(F.col("_have") < n)
    board = (
        top.agg(F.array_sort(F.collect_list(F.struct("rank", "productId"))).alias("b"))
        .select("b")
        .scalar()
    )
    cand = short.select(key, "_have", F.explode(board).alias("p")).select(
        key, "_have", F.col("p.rank").alias("_lb"), F.col("p.productId").alias("productId")
    )
    cand = cand.join(picks.select(key, "productId"), [key, "productId"], "left_anti")
    if exclude is not None:
        cand = cand.join(exclude.select(key, "productId"), [key, "productId"], "left_anti")
    w = Window.partitionBy(key).orderBy("_lb")
    fill = (
        cand.withColumn("_k", F.row_number().over(w))
        .filter(F.col("_k") <= F.lit(n) - F.col("_have"))
        .select(key, "productId", F.lit(fill_score).alias(score_col), F.lit("backfill").alias("source"))
    )
    return picks.select(key, "productId", score_col, "source").unionByName(fill)
