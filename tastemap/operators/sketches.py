"""Approximate statistics for very large inputs, in bounded memory.

* distinct users and products: HyperLogLog sketches (DataSketches), merged
  across partitions; relative error well under 1% at lgConfigK = 14;
* most active users: a frequent-items sketch (``approx_top_k``) whose error
  is bounded by a small fraction of the row count;
* price density: the exact kernel formula over a uniform random sample,
  with the range and bandwidth of the whole input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators import stats

HLL_LG_K = 14
TOP_K_TRACKED = 10000
#: Rows of the price sample; inputs above this size get larger samples.
SAMPLE_ROWS = 400_000


def approx_dataset_summary(prepared: DataFrame) -> DataFrame:
    """Exact review count; sketch estimates of distinct users and products."""
    return prepared.agg(
        F.count(F.lit(1)).alias("reviews"),
        F.hll_sketch_estimate(F.hll_sketch_agg("userId", HLL_LG_K)).alias("users"),
        F.hll_sketch_estimate(F.hll_sketch_agg("productId", HLL_LG_K)).alias("products"),
    )


def approx_most_active_users(prepared: DataFrame, n: int = 10) -> DataFrame:
    """Top-n users by estimated review count (ties by userId)."""
    if n < 1:
        raise ValueError("n must be at least 1")
    # Track several times n items so the boundary is not cut short.
    sketch = prepared.agg(
        F.expr(f"approx_top_k(userId, {4 * n}, {TOP_K_TRACKED})").alias("top")
    )
    items = sketch.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("userId"), F.col("t.count").cast("long").alias("review_count")
    )
    w = Window.orderBy(F.desc("review_count"), F.asc("userId"))
    return (
        items.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("rank", "userId", "review_count")
    )


def sample_fraction(rows: int, target: int = SAMPLE_ROWS) -> float:
    """Bernoulli fraction giving at least ``target`` rows with high probability.

    The kernel's bandwidth shrinks with rows ** -0.2, so the target grows with
    rows ** 0.2; that keeps the sampling error the same for inputs of any size.
    """
    if rows <= target:
        return 1.0
    target = math.ceil(target * (rows / target) ** 0.2)
    margin = 6 * math.sqrt(target)
    return min(1.0, (target + margin) / rows)


def approx_price_density(prepared: DataFrame, seed: int = 42) -> DataFrame:
    """Price density from a uniform sample; grid and bandwidth from all rows."""
    rows = prepared.count()
    frac = sample_fraction(rows)
    sample = prepared if frac >= 1.0 else prepared.sample(fraction=frac, seed=seed)
    weights = sample.groupBy("price").agg(F.count(F.lit(1)).alias("w"))
    return stats.price_density(prepared, weights=weights)
