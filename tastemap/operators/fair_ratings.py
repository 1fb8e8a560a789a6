"""Product ratings freed from how strict their reviewers are.

Each score is read as the overall mean plus an offset of the user and one of the
product. The offsets minimise the squared errors plus a penalty on their own
squares, which keeps products with few reviews near the mean. The users'
offsets follow from the products', so only a linear system over the products is
solved, by conjugate gradients: each step is two joins and aggregations over
the ratings, and the driver sees two sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import written

PENALTY = 5.0
#: Steps end when the remaining error has fallen by this factor.
PRECISION = 1e-11
MOST_STEPS = 500


def _to_products(ratings: DataFrame, per_user: DataFrame) -> DataFrame:
    """(product_idx, through): the sum of ``share`` over each product's users."""
    return ratings.join(per_user, "user_idx").groupBy("product_idx").agg(
        F.sum("share").alias("through"))


def product_offsets(ratings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """(product_idx, fair_score): overall mean plus the product's offset.

    ``ratings`` has one row per review: user_idx, product_idx, score. An empty
    table gives no rows.
    """
    mean = ratings.agg(F.avg("score")).first()[0]
    ratings = written(ratings.select(
        "user_idx", "product_idx", (F.col("score") - F.lit(mean or 0.0)).alias("score")), "ratings")
    size = F.count(F.lit(1)) + penalty
    per_user = ratings.groupBy("user_idx").agg((F.sum("score") / size).alias("share"))
    # rest: what the offsets so far leave unexplained; move: the direction of the next step.
    state = (
        ratings.groupBy("product_idx").agg(F.sum("score").alias("total"), size.alias("size"))
        .join(_to_products(ratings, per_user), "product_idx")
        .select("product_idx", "size", F.lit(0.0).alias("offset"),
                (F.col("total") - F.col("through")).alias("rest"))
        .withColumn("move", F.col("rest") / F.col("size"))
    )
    state = written(state, "offsets")
    error = first = state.agg(F.sum(F.col("rest") * F.col("move"))).first()[0] or 0.0
    for _ in range(MOST_STEPS):
        if error <= first * PRECISION**2:
            return state.select("product_idx", (F.col("offset") + F.lit(mean or 0.0)).alias("fair_score"))
        per_user = ratings.join(state.select("product_idx", "move"), "product_idx").groupBy(
            "user_idx").agg((F.sum("move") / size).alias("share"))
        state = written(
            state.join(_to_products(ratings, per_user), "product_idx")
            .withColumn("pull", F.col("size") * F.col("move") - F.col("through")).drop("through"),
            "offsets")
        step = error / state.agg(F.sum(F.col("move") * F.col("pull"))).first()[0]
        state = state.select(
            "product_idx", "size", (F.col("offset") + step * F.col("move")).alias("offset"),
            (F.col("rest") - step * F.col("pull")).alias("rest"), "move")
        left = state.agg(F.sum(F.col("rest") * F.col("rest") / F.col("size"))).first()[0]
        state = state.withColumn("move", F.col("rest") / F.col("size") + left / error * F.col("move"))
        error = left
    raise RuntimeError(f"no solution after {MOST_STEPS} steps")
