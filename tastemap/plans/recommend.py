"""Recommendation jobs: factor model first, popular products for unknown users.

Each job serves a table of requested users at once. Routing is by data
condition only: a user absent from the prepared reviews gets the popular
list; a known user gets the factor model's best unreviewed products, padded
from the leaderboard when fewer than n exist. Known users without a model, or
missing from a saved one, get the products with the best rating correlation;
the correlation jobs serve that route on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemap.operators import co_reviews, collaborative, ranking, stats
from tastemap.plans.catalog import DumpCatalog, FactorModel, ReviewCatalog, catalog_for
from tastemap.session import scratch_path, written

N_RECOMMENDATIONS = 5
SCORE = "recommendation_score"


def _requests(cat: ReviewCatalog) -> DataFrame:
    return ranking.distinct_requests(cat.table("user_requests"), "userId")


def _leaderboard(cat: ReviewCatalog, n: int) -> DataFrame:
    # 2n rows: enough to pad any short list without reusing a pick.
    return stats.top_products(cat.product_stats(), 2 * n)


def als_picks(model: FactorModel, seen: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """(userId, productId, score, source='als') for known users (with user_idx).

    ``seen`` holds the interactions whose products are left out.
    """
    raw = collaborative.als_top_unseen(model.als, known.select("user_idx"), seen, n, model.products)
    picks = raw.join(model.products.select("product_idx", "productId"), "product_idx").join(
        known.select("user_idx", "userId"), "user_idx"
    )
    picks = picks.select("userId", "productId", F.col("score").alias(SCORE), F.lit("als").alias("source"))
    return ranking.top_n_per_key(picks, "userId", SCORE, n).drop("rank")


def _als_served(
    cat: ReviewCatalog, model: FactorModel, seen: DataFrame, known: DataFrame, n: int
) -> DataFrame:
    """The model's picks for ``known`` users, padded from the leaderboard."""
    picks = als_picks(model, seen, known, n)
    filled = ranking.backfill(
        picks, known.select("userId"), _leaderboard(cat, n), n, score_col=SCORE)
    ranked = ranking.top_n_per_key(filled, "userId", SCORE, n)
    return ranking.shape(ranking.attach_product_stats(ranked, cat.product_stats()), "userId", SCORE)


def recommend(cat: ReviewCatalog, requests: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Top-n recommendations for a table of requested userIds."""
    if n < 1:
        raise ValueError("n must be at least 1")
    model = cat.factor_model()
    if model is None:
        return correlation_recommend(cat, requests, n)
    users = model.users.select("userId", "user_idx")
    served = _als_served(cat, model, cat.interactions(), requests.join(users, "userId"), n)
    unknown = requests.join(users, "userId", "left_anti")
    cold = ranking.popular_for(unknown, _leaderboard(cat, n), "userId", SCORE, n)
    return served.unionByName(ranking.shape(cold, "userId", SCORE))


def recommend_with_model(
    cat: ReviewCatalog, requests: DataFrame, model: FactorModel | None, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """Top-n recommendations from a model that an earlier run saved.

    Reviews written since then still count as seen. Users whom the model does
    not know take the correlation route, or the popular one without reviews.
    """
    if model is None:
        return with_route(correlation_recommend(cat, requests, n))
    users = model.users.select("userId", "user_idx")
    seen = collaborative.interactions(cat.prepared(), model.users, model.products)
    served = _als_served(cat, model, seen, requests.join(users, "userId"), n)
    others = requests.join(users, "userId", "left_anti")
    return with_route(served.unionByName(correlation_recommend(cat, others, n)))


def with_route(served: DataFrame) -> DataFrame:
    """Name the route that served each user instead of each row's source."""
    route = F.when(F.col("source") == "backfill", "als").otherwise(F.col("source"))
    return served.withColumn("route", route).drop("source")


def recommend_from_dumps(
    spark: SparkSession, folder: str, requests: DataFrame, n: int = N_RECOMMENDATIONS
) -> DataFrame:
    """The whole run from a folder of CSV review dumps to recommendations.

    ``requests`` has the requested ``userId`` values, repeats and nulls included.
    """
    cat = DumpCatalog(spark, folder, scratch_path(spark, "dump-catalog"))
    return with_route(recommend(cat, ranking.distinct_requests(requests, "userId"), n))


def recommend_for_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-five recommendations for the users in ``user_requests``."""
    cat = catalog_for(spark, source_dir)
    return recommend(cat, _requests(cat))


def recommend_for_all_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top-five recommendations for every reviewing user, written as a table."""
    cat = catalog_for(spark, source_dir)
    users = cat.user_index().select("userId")
    path = cat.path("recommendations_all_users")
    recommend(cat, users).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def als_recommend(cat: ReviewCatalog, requests: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """The factor model's n best unreviewed products per known user; none without a model."""
    known = requests.join(cat.user_index().select("userId", "user_idx"), "userId")
    model = cat.factor_model()
    if model is None:
        picks = known.select("userId", F.lit("").alias("productId"), F.lit(0.0).alias(SCORE),
                             F.lit("als").alias("source")).limit(0)
    else:
        picks = als_picks(model, cat.interactions(), known, n)
    picks = ranking.top_n_per_key(picks, "userId", SCORE, n)
    return ranking.shape(ranking.attach_product_stats(picks, cat.product_stats()), "userId", SCORE)


def als_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The factor model's five best unreviewed products per known requested user."""
    cat = catalog_for(spark, source_dir)
    return als_recommend(cat, _requests(cat))


def cold_start_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Popular products for requested users without prepared reviews."""
    cat = catalog_for(spark, source_dir)
    unknown = _requests(cat).join(cat.user_index().select("userId"), "userId", "left_anti")
    board = _leaderboard(cat, N_RECOMMENDATIONS)
    return ranking.shape(
        ranking.popular_for(unknown, board, "userId", SCORE, N_RECOMMENDATIONS), "userId", SCORE
    )


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepared reviews written by the requested users."""
    cat = catalog_for(spark, source_dir)
    return cat.prepared().join(_requests(cat), "userId", "left_semi").select(
        "row_seq", "userId", "productId", "title", "price", "score"
    )


def als_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    """User and product factor vectors of the fitted model."""
    return collaborative.factor_table(catalog_for(spark, source_dir).als_model())


def interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_for(spark, source_dir).interactions()


def user_first_seen_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_for(spark, source_dir).user_index()


def product_first_seen_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return catalog_for(spark, source_dir).product_index()


# ---------------------------------------------------------------------------
# correlation fallback

def correlation_recommend(cat: ReviewCatalog, requests: DataFrame, n: int = N_RECOMMENDATIONS) -> DataFrame:
    """Model-free recommendations: best correlation scores, popular when unknown."""
    prepared = cat.prepared()
    known = requests.join(cat.user_index().select("userId"), "userId", "left_semi")
    unknown = requests.join(cat.user_index().select("userId"), "userId", "left_anti")
    cand = collaborative.correlation_candidates(prepared, known, n)
    top = ranking.top_n_per_key(cand, "userId", "score", n, round_digits=9)
    top = top.select("userId", "rank", "productId", F.col("score").alias(SCORE), F.lit("correlation").alias("source"))
    served = ranking.shape(ranking.attach_product_stats(top, cat.product_stats()), "userId", SCORE)
    cold = ranking.popular_for(unknown, _leaderboard(cat, n), "userId", SCORE, n)
    return served.unionByName(ranking.shape(cold, "userId", SCORE))


def correlation_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = catalog_for(spark, source_dir)
    known = _requests(cat).join(cat.user_index().select("userId"), "userId", "left_semi")
    return collaborative.correlation_scores(cat.prepared(), known)


def correlation_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    cat = catalog_for(spark, source_dir)
    return correlation_recommend(cat, _requests(cat))


def correlation_recommendations_all_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation-fallback recommendations for every reviewing user, written as a table."""
    cat = catalog_for(spark, source_dir)
    path = cat.path("correlation_recommendations_all_users")
    correlation_recommend(cat, cat.user_index().select("userId")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# users with similar ratings

def recommend_from_similar_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """What users with similar ratings liked, for the users in ``user_requests``.

    Users without reviews, or without anybody alike, get the popular products.
    """
    cat, n = catalog_for(spark, source_dir), N_RECOMMENDATIONS
    requests = _requests(cat)
    scores = co_reviews.scores_from_similar_users(cat.prepared(), requests, n)
    top = ranking.top_n_per_key(scores, "userId", "score", n, round_digits=9)
    top = written(top.select("userId", "rank", "productId", F.col("score").alias(SCORE),
                             F.lit("similar_users").alias("source")), "similar-users")
    served = ranking.shape(ranking.attach_product_stats(top, cat.product_stats()), "userId", SCORE)
    others = requests.join(top.select("userId"), "userId", "left_anti")
    popular = ranking.popular_for(others, _leaderboard(cat, n), "userId", SCORE, n)
    return served.unionByName(ranking.shape(popular, "userId", SCORE))
