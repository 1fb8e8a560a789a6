"""Lenient review preparation: typing, validation, de-duplication, quarantine.

Raw reviews carry every field as text. Preparation types ids, numbers and
titles (``typed_reviews``), keeps rows with both ids, a score in [1, 5] and a
positive price (``valid_reviews``) and then keeps only the first valid review
of each exact (productId, userId) pair (``prepare_reviews``). "First" is the
lowest value of an explicit order column -- ``row_seq`` (file order) for the
reviews table, ``line_id`` for CSV dumps -- never an accident of partitioning.

Scale notes: validation is a narrow projection and filter fused into the scan
stage. De-duplication is one shuffle on the (productId, userId) pair; the
ranking window is planned with a partial ``WindowGroupLimit`` that drops
repeats before the shuffle. A product holding a large share of all reviews
does not skew it, because its reviews spread over many distinct users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.functions.text import (
    MISSING_ID_TOKENS,
    WHITE_SPACE_CLASS,
    clean_title,
    lenient_id,
    lenient_number,
)

PREPARED_COLUMNS = (
    "productId",
    "title",
    "price",
    "userId",
    "helpfulness",
    "score",
    "timestamp",
)

# Rejection reasons in the order they are tested; a row gets the first.
REJECT_REASONS = ("missing_id", "missing_score", "score_out_of_range", "bad_price", "duplicate")
OUTCOMES = ("kept",) + REJECT_REASONS


def typed_reviews(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Every raw row with ids, numbers and title typed by the lenient rules."""
    return _typed(raw, order_col)


def _typed(raw: DataFrame, order_col: str, *others: Column) -> DataFrame:
    """Typed rows with ``others`` of their raw columns.

    Numbers are generated, not selected: the rules test them several times, and a
    filter on selected columns would parse them anew for each test.
    """
    numbers = F.struct(lenient_number("price").alias("price"), lenient_number("score").alias("score"))
    return raw.select("*", F.inline(F.array(numbers)).alias("_price", "_score")).select(
        F.col(order_col),
        lenient_id("productId").alias("productId"),
        clean_title("title").alias("title"),
        F.col("_price").alias("price"),
        lenient_id("userId").alias("userId"),
        F.col("helpfulness"),
        F.col("_score").alias("score"),
        F.col("timestamp"),
        *others,
    )


def _reason() -> Column:
    """First failed rule of a typed row, or null when the row is valid."""
    return (
        F.when(F.col("productId").isNull() | F.col("userId").isNull(), F.lit("missing_id"))
        .when(F.col("score").isNull(), F.lit("missing_score"))
        .when((F.col("score") < 1) | (F.col("score") > 5), F.lit("score_out_of_range"))
        .when(F.col("price").isNull() | ~(F.col("price") > 0), F.lit("bad_price"))
    )


def valid_condition() -> Column:
    """Both ids and a score present, 1 <= score <= 5 and price > 0."""
    return _reason().isNull()


def valid_reviews(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Typed rows passing the completeness, rating and price rules (repeats kept)."""
    return typed_reviews(raw, order_col).filter(valid_condition())


def first_per_pair(valid: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Keep the row with the lowest ``order_col`` of each (productId, userId)."""
    w = Window.partitionBy("productId", "userId").orderBy(F.col(order_col).asc())
    return (
        valid.withColumn("_pair_rank", F.row_number().over(w))
        .filter(F.col("_pair_rank") == 1)
        .drop("_pair_rank")
    )


def prepare_reviews(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """The lenient preparation: typed, validated, first review per pair."""
    return first_per_pair(valid_reviews(raw, order_col), order_col)


def classify_reviews(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Typed rows plus their raw text and their outcome ('kept' or a reason).

    Invalid rows never enter the de-duplication shuffle; only valid rows are
    ranked within their pair.
    """
    typed = _typed(
        raw, order_col,
        F.col("productId").alias("raw_productId"),
        F.col("userId").alias("raw_userId"),
        F.col("price").alias("raw_price"),
        F.col("score").alias("raw_score"),
    ).withColumn("outcome", _reason())
    invalid = typed.filter(F.col("outcome").isNotNull())
    w = Window.partitionBy("productId", "userId").orderBy(F.col(order_col).asc())
    ranked = (
        typed.filter(F.col("outcome").isNull())
        .withColumn(
            "outcome",
            F.when(F.row_number().over(w) == 1, F.lit("kept")).otherwise(F.lit("duplicate")),
        )
    )
    return invalid.unionByName(ranked)


def rejected_reviews(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Quarantine: rows the preparation drops, with the first rule each fails."""
    return classify_reviews(raw, order_col).filter(F.col("outcome") != "kept").select(
        F.col(order_col),
        F.col("outcome").alias("reason"),
        F.col("raw_productId").alias("productId"),
        F.col("raw_userId").alias("userId"),
        F.col("raw_price").alias("price"),
        F.col("raw_score").alias("score"),
    )


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Six rows (outcome, rows), zeros included, from one aggregation pass."""
    counts = classified.agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES]
    )
    pairs = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(
        F.expr(f"stack({len(OUTCOMES)}, {pairs}) AS (outcome, rows)")
    )


def cleaning_audit(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Row counts by outcome: 'kept' plus the five rejection reasons."""
    return outcome_counts(classify_reviews(raw, order_col))


def duplicate_review_groups(raw: DataFrame, order_col: str = "row_seq") -> DataFrame:
    """Pairs with two or more valid rows, and which row the preparation keeps."""
    return (
        valid_reviews(raw, order_col)
        .groupBy("productId", "userId")
        .agg(
            F.count(F.lit(1)).alias("valid_rows"),
            F.min(order_col).alias("kept_row_seq"),
            F.max(order_col).alias("last_row_seq"),
            F.count_distinct("score").alias("distinct_scores"),
        )
        .filter(F.col("valid_rows") >= 2)
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the preparation returns; the
# test-suite runs it over the same Parquet tables and compares results.

def _sql_missing_id(c: str) -> str:
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_ID_TOKENS)
    return f"CASE WHEN {c} IS NULL OR {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _sql_number(c: str) -> str:
    s = f"regexp_replace({c}, '[^0-9.]', '', 'g')"
    return (
        f"CASE WHEN {c} IS NULL OR {c} = 'unknown' OR {s} = '' "
        f"OR length({s}) - length(replace({s}, '.', '')) > 1 THEN NULL "
        f"ELSE TRY_CAST({s} AS DOUBLE) END"
    )


def _sql_title(c: str) -> str:
    ws = WHITE_SPACE_CLASS
    return f"regexp_replace(coalesce({c}, ''), '^{ws}+|{ws}+$', '', 'g')"


TYPED_REVIEWS_SQL = f"""
SELECT row_seq,
       {_sql_missing_id('productId')} AS productId,
       {_sql_title('title')} AS title,
       {_sql_number('price')} AS price,
       {_sql_missing_id('userId')} AS userId,
       helpfulness,
       {_sql_number('score')} AS score,
       timestamp
FROM reviews
"""

VALID_REVIEWS_SQL = f"""
SELECT * FROM ({TYPED_REVIEWS_SQL}) t
WHERE productId IS NOT NULL AND userId IS NOT NULL AND score IS NOT NULL
  AND score >= 1 AND score <= 5 AND price > 0
"""

PREPARED_REVIEWS_SQL = f"""
SELECT row_seq, productId, title, price, userId, helpfulness, score, timestamp
FROM ({VALID_REVIEWS_SQL}) v
QUALIFY row_number() OVER (PARTITION BY productId, userId ORDER BY row_seq) = 1
"""

REJECTED_REVIEWS_SQL = f"""
SELECT r.row_seq,
       CASE WHEN t.productId IS NULL OR t.userId IS NULL THEN 'missing_id'
            WHEN t.score IS NULL THEN 'missing_score'
            WHEN t.score < 1 OR t.score > 5 THEN 'score_out_of_range'
            WHEN t.price IS NULL OR NOT (t.price > 0) THEN 'bad_price'
            ELSE 'duplicate' END AS reason,
       r.productId, r.userId, r.price, r.score
FROM reviews r JOIN ({TYPED_REVIEWS_SQL}) t USING (row_seq)
WHERE r.row_seq NOT IN (SELECT row_seq FROM ({PREPARED_REVIEWS_SQL}) p)
"""

CLEANING_AUDIT_SQL = f"""
SELECT o.outcome, coalesce(c.rows, 0)::BIGINT AS rows
FROM (VALUES ('kept'), ('missing_id'), ('missing_score'), ('score_out_of_range'),
             ('bad_price'), ('duplicate')) o(outcome)
LEFT JOIN (
  SELECT reason AS outcome, count(*) AS rows FROM ({REJECTED_REVIEWS_SQL}) x GROUP BY 1
  UNION ALL
  SELECT 'kept', count(*) FROM ({PREPARED_REVIEWS_SQL}) p
) c USING (outcome)
"""

DUPLICATE_REVIEW_GROUPS_SQL = f"""
SELECT productId, userId, count(*) AS valid_rows, min(row_seq) AS kept_row_seq,
       max(row_seq) AS last_row_seq, count(DISTINCT score) AS distinct_scores
FROM ({VALID_REVIEWS_SQL}) v
GROUP BY productId, userId HAVING count(*) >= 2
"""
