"""Prices that the number parsing misread, found against each product's median.

``12,99`` is read as 1299 and ``Rs. 960`` as 0.96, far from what the product
costs in its other reviews. All work is on the counts of each product's
different prices, so a bestseller takes no more room than its price list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.operators.cleaning import PREPARED_REVIEWS_SQL

#: A price is misread if it is over this many times the median, or under its inverse.
FACTOR = 10
#: Products with fewer reviews have no misread price.
LEAST_REVIEWS = 3


def judged_prices(prepared: DataFrame) -> DataFrame:
    """(productId, price, reviews, typical_price, misread): each product's different prices.

    The typical price is the exact median; the lower of the middle two if the
    number of reviews is even.
    """
    counts = prepared.groupBy("productId", "price").agg(F.count(F.lit(1)).alias("reviews"))
    product = Window.partitionBy("productId")
    upto = product.orderBy("price").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("upto", F.sum("reviews").over(upto)).withColumn(
        "total", F.sum("reviews").over(product))
    upper = F.when(F.col("upto") * 2 >= F.col("total"), F.col("price"))
    ratio = F.round(F.col("price") / F.col("typical_price"), 9)
    return counts.withColumn("typical_price", F.min(upper).over(product)).select(
        "productId", "price", "reviews", "typical_price",
        ((F.col("total") >= LEAST_REVIEWS) & ((ratio > FACTOR) | (ratio < 1 / FACTOR))).alias("misread"))


def repaired_prices(judged: DataFrame) -> DataFrame:
    """Each product's mean price with and without its misread prices."""
    paid, right = F.col("price") * F.col("reviews"), ~F.col("misread")
    return judged.groupBy("productId").agg(
        F.sum("reviews").alias("reviews"),
        F.coalesce(F.sum(F.when(F.col("misread"), F.col("reviews"))), F.lit(0)).alias("misread_reviews"),
        F.first("typical_price").alias("typical_price"),
        (F.sum(paid) / F.sum("reviews")).alias("mean_price"),
        (F.sum(F.when(right, paid)) / F.sum(F.when(right, F.col("reviews")))).alias("repaired_price"),
    )


def misread_reviews(reviews: DataFrame, judged: DataFrame) -> DataFrame:
    """The reviews with a misread price: row_seq, product, price text and parsed price.

    ``reviews`` are the prepared ones, with the text in ``raw_price``.
    """
    wrong = judged.filter("misread").select("productId", "price", "typical_price")
    return reviews.join(wrong, ["productId", "price"]).select(
        "row_seq", "productId", "raw_price", "price", "typical_price")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

REPAIRED_PRICES_SQL = f"""
WITH p AS (SELECT productId, price FROM ({PREPARED_REVIEWS_SQL}) x),
m AS (SELECT productId, count(*) AS reviews, quantile_disc(price, 0.5) AS typical_price FROM p GROUP BY productId),
j AS (
  SELECT p.productId, price, reviews, typical_price,
         reviews >= 3 AND (round(price / typical_price, 9) > 10 OR round(price / typical_price, 9) < 0.1) AS misread
  FROM p JOIN m ON m.productId = p.productId)
SELECT productId, count(*) AS reviews, count(*) FILTER (misread) AS misread_reviews,
       min(typical_price) AS typical_price, avg(price) AS mean_price,
       avg(price) FILTER (NOT misread) AS repaired_price
FROM j GROUP BY productId
"""
