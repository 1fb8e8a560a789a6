"""Collaborative filtering: interactions, the factor model, and a fallback.

* ``interactions``: (user_idx, product_idx, confidence = score / 5) for every
  prepared review, with first-seen indexes.
* ``train_als``: MLlib's blocked implicit-feedback ALS (Hu, Koren and
  Volinsky 2008), with regularisation scaled by each user's and product's
  interaction count (Zhou et al. 2008) and weight 1 + alpha * confidence.
* ``als_top_unseen``: the n best products a user has not reviewed, found
  exactly without scoring products whose factors are too short to matter.
* ``correlation_scores``: the fallback score -- the Pearson correlation,
  paired by position in file order, of a product's ratings with the user's
  ratings, defined only for products with as many ratings as the user. It is
  a weak signal, kept for parity with the recommender it re-implements.

Positions within users and products are computed with ``position_in_group``
(a distributed numbering), so neither a heavy user nor a bestselling product
is ever funnelled into one task.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.cleaning import PREPARED_REVIEWS_SQL
from tastemap.operators.correlations import correlated, sequences
from tastemap.operators.ids import dense_index, position_in_group
from tastemap.operators.retrieval import best_unseen
from tastemap.session import materialize, written

ALS_RANK = 50
ALS_REG = 0.01
ALS_ITERATIONS = 15
ALS_SEED = 42
ALS_ALPHA = 1.0


def interactions(prepared: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """(user_idx, product_idx, confidence) per prepared review."""
    return (
        prepared.select("userId", "productId", "score")
        .join(users.select("userId", "user_idx"), "userId")
        .join(products.select("productId", "product_idx"), "productId")
        .select("user_idx", "product_idx", (F.col("score") / 5.0).alias("confidence"))
    )


#: Interactions that one block of users or products holds on average.
ROWS_PER_BLOCK = 2_000_000


def train_als(
    inter: DataFrame,
    rank: int = ALS_RANK,
    reg: float = ALS_REG,
    iterations: int = ALS_ITERATIONS,
    seed: int = ALS_SEED,
    alpha: float = ALS_ALPHA,
    blocks: int | None = None,
) -> ALSModel:
    """Fit implicit-feedback ALS on an interaction table."""
    als = ALS(
        rank=rank,
        regParam=reg,
        maxIter=iterations,
        seed=seed,
        alpha=alpha,
        implicitPrefs=True,
        userCol="user_idx",
        itemCol="product_idx",
        ratingCol="confidence",
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    if blocks is None:
        blocks = max(10, -(-inter.count() // ROWS_PER_BLOCK))
    return als.setNumBlocks(blocks).fit(inter)


def factor_table(model: ALSModel) -> DataFrame:
    """(kind, idx, features): user and product factor vectors."""
    users = model.userFactors.select(F.lit("user").alias("kind"), F.col("id").alias("idx"), "features")
    items = model.itemFactors.select(
        F.lit("product").alias("kind"), F.col("id").alias("idx"), "features"
    )
    return users.unionByName(items).select(
        "kind", F.col("idx").cast("int").alias("idx"), F.col("features").cast("array<float>")
    )


def als_top_unseen(
    model: ALSModel,
    requested: DataFrame,
    inter: DataFrame,
    n: int,
    products: DataFrame | None = None,
) -> DataFrame:
    """(user_idx, product_idx, score): the n best unreviewed products per user.

    ``requested`` lists user_idx values; ``inter`` is the interaction table.
    Scores are x_u . y_i. Ties go by productId if ``products`` (product_idx,
    productId) is given, else by product_idx.
    """
    users = model.userFactors.withColumnRenamed("id", "user_idx").join(
        requested.distinct(), "user_idx", "left_semi")
    items = model.itemFactors.withColumnRenamed("id", "product_idx")
    if products is None:
        items = items.withColumn("name", F.col("product_idx"))
    else:
        items = items.join(
            products.select("product_idx", F.col("productId").alias("name")), "product_idx")
    return best_unseen(users, items, inter.select("user_idx", "product_idx"), n)


# ---------------------------------------------------------------------------
# correlation fallback

def _positions(prepared: DataFrame, key: str) -> DataFrame:
    """(key, pos, score, length): each row's position within its key, file order."""
    pos = position_in_group(prepared.select(key, "row_seq", "score"), key, "row_seq", "pos")
    lengths = prepared.groupBy(key).agg(F.count(F.lit(1)).alias("length"))
    return pos.join(lengths, key).select(key, "pos", "score", "length")


def correlation_scores(prepared: DataFrame, users: DataFrame) -> DataFrame:
    """(userId, productId, correlation) for unreviewed products of equal length.

    Pairs a user's i-th rating with the product's i-th rating (both in file
    order). Null when there is one pair or either side is constant.
    """
    own = prepared.join(users, "userId", "left_semi")
    asked = sequences(own, "userId")
    # Only products whose rating count equals some requested user's count.
    catalogue = prepared.groupBy("productId").agg(F.count(F.lit(1)).alias("length"))
    wanted = catalogue.join(asked.select("length").distinct(), "length", "left_semi")
    products = sequences(prepared.join(wanted.select("productId"), "productId", "left_semi"), "productId")
    # Of the products that a user reviewed, those of other lengths don't matter.
    seen = own.join(wanted, "productId").groupBy(F.col("userId").alias("id")).agg(
        F.collect_list(F.struct("length", "productId")).alias("all"))
    asked = asked.join(seen, "id", "left").withColumn("seen", F.coalesce(
        F.expr("transform(filter(all, x -> x.length = length), x -> x.productId)"),
        F.array().cast("array<string>"))).drop("all")
    return correlated(written(asked, "sequences"), written(products, "sequences")).select(
        F.col("id").alias("userId"), "productId", F.col("score").alias("correlation"))


def zero_candidates(prepared: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """(userId, productId) with score 0: the lowest-id unreviewed products of other length.

    A product whose rating count differs from the user's scores 0. Only the n
    lowest productIds among them can reach a top-n (zeros tie and break by
    id), so for each user length m we take the shortest prefix of the
    id-ordered catalogue holding n + m products of another length (m covers
    products the user reviewed) -- computed from per-length positions, without
    pairing users with the whole catalogue.
    """
    prod = prepared.groupBy("productId").agg(F.count(F.lit(1)).alias("length"))
    ranked = dense_index(prod, ["productId"], "g0", as_int=False).withColumn("g", F.col("g0") + 1)
    ranked = position_in_group(ranked, "length", "productId", "r")
    user_len = prepared.join(users, "userId", "left_semi").groupBy("userId").agg(
        F.count(F.lit(1)).alias("m")
    )
    ms = user_len.select("m").distinct()
    need = F.col("m") + F.lit(n)
    # Products of length m that sit inside the prefix push it further out.
    inside = (
        ranked.join(ms, ranked["length"] == ms["m"])
        .filter(F.col("g") - F.col("r") < need)
        .groupBy("m")
        .agg(F.count(F.lit(1)).alias("j"))
    )
    prefix = ms.join(inside, "m", "left").select(
        "m", (need + F.coalesce("j", F.lit(0))).alias("t")
    )
    slots = prefix.select("m", F.explode(F.sequence(F.lit(1).cast("long"), F.col("t").cast("long"))).alias("g"))
    cand = slots.join(ranked.select("g", "productId", "length"), "g").filter(F.col("length") != F.col("m"))
    per_user = user_len.join(cand.select("m", "productId"), "m")
    seen = prepared.select("userId", "productId")
    return per_user.join(seen, ["userId", "productId"], "left_anti").select("userId", "productId")


def _score_sequences(rows: DataFrame, key: str) -> DataFrame:
    """(key, length, sequence, constant): equal rating sequences share ``sequence``.

    ``sequence`` is a 128-bit hash over (position, score), built up from partial
    aggregates, so that no task holds a whole sequence.
    """
    return rows.groupBy(key, "length").agg(
        F.concat_ws(
            "/", F.bit_xor(F.xxhash64("pos", "score")), F.bit_xor(F.xxhash64("score", "pos"))
        ).alias("sequence"),
        (F.min("score") == F.max("score")).alias("constant"),
    )


def _one_of_each(rows: DataFrame, named: DataFrame, key: str) -> DataFrame:
    """(sequence, length, pos, score) of every varying sequence, once."""
    samples = named.filter(~F.col("constant")).groupBy("sequence", "length").agg(F.min(key).alias(key))
    return rows.join(samples.select(key, "sequence"), key).select("sequence", "length", "pos", "score")


def _null_candidates(
    people: DataFrame, products: DataFrame, catalogue: DataFrame, n: int
) -> DataFrame:
    """(userId, productId) without a correlation, where a top-n may need them.

    They rank last. A user with m reviews has n better candidates wherever
    n + m products have another rating count, so all such users are left out.
    """
    sizes = products.groupBy("length").agg(F.count(F.lit(1)).alias("size"))
    total = catalogue.agg(F.count(F.lit(1)).alias("total")).scalar()
    short = sizes.filter(total - F.col("size") < F.col("length") + n).select("length")
    same = products.join(short, "length", "left_semi")
    # A constant user correlates with nothing, any other user with no constant product.
    lists = same.withColumn("whole", F.lit(True)).unionByName(
        same.filter("constant").withColumn("whole", F.lit(False)))
    lists = lists.withColumn("list", F.concat_ws("/", "length", "whole"))
    lists = position_in_group(lists.select("list", "length", "productId"), "list", "productId", "r")
    return people.withColumn("list", F.concat_ws("/", "length", "constant")).join(
        lists.filter(F.col("r") <= F.col("length") + n).select("list", "productId"), "list"
    ).select("userId", "productId")


def correlation_candidates(prepared: DataFrame, users: DataFrame, n: int) -> DataFrame:
    """(userId, productId, score) covering every possible top-n member.

    Users and products with the same ratings in the same order correlate
    alike, so each two different sequences are compared once. A user with m
    reviews then needs only the n + m best products, as m may be reviewed.
    """
    user_rows = materialize(_positions(prepared.join(users, "userId", "left_semi"), "userId"))
    # Only products with as many ratings as some user has.
    catalogue = prepared.groupBy("productId").agg(F.count(F.lit(1)).alias("length"))
    wanted = catalogue.join(user_rows.select("length").distinct(), "length", "left_semi")
    product_rows = materialize(
        _positions(prepared.join(wanted.select("productId"), "productId", "left_semi"), "productId"))
    people = materialize(_score_sequences(user_rows, "userId"))
    products = materialize(_score_sequences(product_rows, "productId"))
    left = _one_of_each(user_rows, people, "userId")
    lowest = position_in_group(
        products.filter(~F.col("constant")).select("sequence", "length", "productId"),
        "sequence", "productId", "r",
    ).filter(F.col("r") <= F.col("length") + n)
    right = product_rows.join(lowest.select("productId"), "productId", "left_semi")
    order = F.col("pos").alias("row_seq")
    alike = correlated(
        written(sequences(left.select("sequence", order, "score"), "sequence"), "sequences"),
        written(sequences(right.select("productId", order, "score"), "productId"), "sequences"), n)
    best = Window.partitionBy("sequence").orderBy(F.round("score", 9).desc(), "productId")
    sizes = people.select("sequence", "length").distinct()
    top = (
        alike.withColumnRenamed("id", "sequence").withColumn("r", F.row_number().over(best))
        .join(sizes, "sequence").filter(F.col("r") <= F.col("length") + n)
        .select("sequence", "productId", "score")
    )
    scored = people.filter(~F.col("constant")).join(top, "sequence").select(
        "userId", "productId", "score")
    nulls = _null_candidates(people, products, catalogue, n).withColumn("score", F.lit(None).cast("double"))
    unseen = scored.unionByName(nulls).join(
        prepared.select("userId", "productId"), ["userId", "productId"], "left_anti")
    zeros = zero_candidates(prepared, users, n).withColumn("score", F.lit(0.0))
    return unseen.select("userId", "productId", "score").unionByName(zeros)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for indexes, interactions and user history.

USER_FIRST_SEEN_INDEX_SQL = f"""
SELECT userId, min(row_seq) AS first_row_seq,
       CAST(row_number() OVER (ORDER BY min(row_seq)) - 1 AS INTEGER) AS user_idx
FROM ({PREPARED_REVIEWS_SQL}) p GROUP BY userId
"""

PRODUCT_FIRST_SEEN_INDEX_SQL = f"""
SELECT productId, min(row_seq) AS first_row_seq,
       CAST(row_number() OVER (ORDER BY min(row_seq)) - 1 AS INTEGER) AS product_idx
FROM ({PREPARED_REVIEWS_SQL}) p GROUP BY productId
"""

INTERACTIONS_SQL = f"""
SELECT u.user_idx, i.product_idx, p.score / 5.0 AS confidence
FROM ({PREPARED_REVIEWS_SQL}) p
JOIN ({USER_FIRST_SEEN_INDEX_SQL}) u USING (userId)
JOIN ({PRODUCT_FIRST_SEEN_INDEX_SQL}) i USING (productId)
"""

USER_HISTORY_SQL = f"""
SELECT row_seq, userId, productId, title, price, score FROM ({PREPARED_REVIEWS_SQL}) p
WHERE userId IN (SELECT userId FROM user_requests WHERE userId IS NOT NULL)
"""
