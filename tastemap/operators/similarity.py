"""Title similarity: TF-IDF vectors of product titles and cosine neighbours.

Vectors are long tables ``(productId, term, weight)``. Cosine scores are summed
up where two blocks of titles meet, so no table of pairs is shuffled. Weighting follows the
smoothed form ``idf = ln((1 + N) / (1 + df)) + 1`` with ``N`` the number of
catalogue products (empty titles included), and every vector is scaled to
unit length (Salton and Buckley 1988).

Products scoring 0 (no shared term) rank after every positive score and tie
among themselves, broken by productId; only the lowest ids can reach a top-n,
so they are supplied from a bounded list of the 2n lowest catalogue ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.tokens import TOKEN_PATTERN, title_tokens
from tastemap.operators.stats import PRODUCT_STATS_SQL
from tastemap.operators.title_scores import block_scores


def title_terms(stats: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(productId, term, tf) after lower-casing, tokenising, removing stop words."""
    tokens = stats.select("productId", F.explode(title_tokens("title")).alias("term"))
    # The stop-word list is a fixed, small table.
    words = F.broadcast(stop_words.select(F.col("word").alias("term")))
    return (
        tokens.join(words, "term", "left_anti")
        .groupBy("productId", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def title_vocabulary(stats: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, df, idf) over the catalogue."""
    n = stats.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    return (
        terms.groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
        .withColumn("idf", F.log((1 + n) / (1 + F.col("df"))) + 1)
    )


def title_tfidf(terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(productId, term, weight) with unit length per product."""
    raw = terms.join(vocabulary.select("term", "idf"), "term").select(
        "productId", "term", (F.col("tf") * F.col("idf")).alias("w")
    )
    # A product's terms are bounded by its title length: a small window.
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("productId")))
    return raw.select("productId", "term", (F.col("w") / norm).alias("weight"))


def cosine_scores(queries: DataFrame, vectors: DataFrame, n: int | None = None) -> DataFrame:
    """(queryProductId, productId, cosine) for pairs sharing a term, q != p.

    ``queries`` lists queryProductId values that are catalogue products. With
    ``n``, pairs that can't be among a query's n best may be left out.
    """
    qv = vectors.join(
        queries.select(F.col("queryProductId").alias("productId")), "productId", "left_semi")
    return block_scores(qv, vectors, n)


def lowest_ids(stats: DataFrame, k: int):
    """Array column (scalar subquery) of the k lowest catalogue productIds."""
    low = stats.select("productId").orderBy("productId").limit(k)
    return low.agg(F.array_sort(F.collect_list("productId")).alias("ids")).select("ids").scalar()


def with_zero_fill(scored: DataFrame, queries: DataFrame, stats: DataFrame, n: int) -> DataFrame:
    """Add score-0 candidates so every query has n rows when the catalogue allows.

    A query with fewer than n positive neighbours needs at most n more ids
    outside itself and those neighbours: the 2n lowest ids always hold them.
    """
    counts = scored.groupBy("queryProductId").agg(F.count(F.lit(1)).alias("_pos"))
    short = queries.join(counts, "queryProductId", "left").filter(
        F.coalesce(F.col("_pos"), F.lit(0)) < n
    )
    zeros = short.select("queryProductId", F.explode(lowest_ids(stats, 2 * n)).alias("productId"))
    zeros = zeros.filter(F.col("productId") != F.col("queryProductId")).join(
        scored.select("queryProductId", "productId"), ["queryProductId", "productId"], "left_anti"
    )
    return scored.unionByName(zeros.withColumn("cosine", F.lit(0.0)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the title vectors.

TITLE_TERMS_SQL = f"""
SELECT productId, term, count(*) AS tf
FROM (SELECT productId, unnest(regexp_extract_all(lower(title), '{TOKEN_PATTERN}')) AS term
      FROM ({PRODUCT_STATS_SQL}) s) t
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY productId, term
"""

TITLE_VOCABULARY_SQL = f"""
SELECT term, count(*) AS df,
       ln((1 + (SELECT count(*) FROM ({PRODUCT_STATS_SQL}) s)) / (1 + count(*))) + 1 AS idf
FROM ({TITLE_TERMS_SQL}) t GROUP BY term
"""

TITLE_TFIDF_SQL = f"""
SELECT productId, term, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY productId)) AS weight
FROM ({TITLE_TERMS_SQL}) t JOIN ({TITLE_VOCABULARY_SQL}) v USING (term)
"""

TITLE_COSINE_SCORES_SQL = f"""
WITH v AS ({TITLE_TFIDF_SQL}),
q AS (SELECT DISTINCT productId FROM product_requests WHERE productId IS NOT NULL)
SELECT a.productId AS queryProductId, b.productId, sum(a.weight * b.weight) AS cosine
FROM v a JOIN v b ON a.term = b.term AND a.productId <> b.productId
WHERE a.productId IN (SELECT productId FROM q)
GROUP BY a.productId, b.productId
"""

LOOKUP_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_STATS_SQL}) s
WHERE productId IN (SELECT productId FROM product_requests WHERE productId IS NOT NULL)
"""
