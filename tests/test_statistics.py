"""Fair ratings against a dense solution; audience of a range of months; misread reviews."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from tastemap.operators import audience, fair_ratings, prices
from tastemap.plans import reports
from tastemap.plans.catalog import catalog_for

RATING = "user_idx int, product_idx int, score double"


def _solved(rows):
    """Offsets of all users and products from one dense linear system."""
    users, products = max(r[0] for r in rows) + 1, max(r[1] for r in rows) + 1
    errors = np.zeros((len(rows), users + products))
    scores = np.array([r[2] for r in rows])
    for i, (user, product, _) in enumerate(rows):
        errors[i, user] = errors[i, users + product] = 1
    left = errors.T @ errors + 5 * np.eye(users + products)
    return scores.mean() + np.linalg.solve(left, errors.T @ (scores - scores.mean()))[users:]


def test_fair_ratings_equal_the_dense_solution(spark):
    pick = random.Random(5)
    rows = [(u, p, float(pick.randint(1, 5))) for u in range(60) for p in range(25)
            if p == 0 or u == 0 or pick.random() < 0.15]  # a bestseller and a busy user
    found = {r.product_idx: r.fair_score
             for r in fair_ratings.product_offsets(spark.createDataFrame(rows, RATING)).collect()}
    want = _solved(rows)
    assert len(found) == len(want) and all(abs(found[i] - x) < 1e-9 for i, x in enumerate(want))


@pytest.mark.parametrize("rows,want", [([], []), ([(0, 0, 4.1), (1, 0, 4.1), (1, 1, 4.1)], [4.1, 4.1])])
def test_fair_ratings_without_differences(spark, rows, want):
    found = fair_ratings.product_offsets(spark.createDataFrame(rows, RATING)).collect()
    assert [r.fair_score for r in found] == pytest.approx(want)


def test_audience_of_a_range_of_months(spark):
    cat = catalog_for(spark, data_dir("sf0.001"))
    bitmaps = audience.monthly_bitmaps(cat.prepared(), cat.user_index(), cat.product_index())
    inside = F.col("month").between("2010-03", "2012-07")
    from_reviews = cat.prepared().withColumn("month", audience.review_month()).filter(inside).agg(
        F.count(F.lit(1)), F.count_distinct("userId"), F.count_distinct("productId")).first()
    assert tuple(audience.audience(bitmaps.filter(inside)).first()) == tuple(from_reviews)
    assert from_reviews[0] > 0
    nobody = audience.audience_by_period(bitmaps.limit(0)).collect()
    assert [tuple(r) for r in nobody] == [("all", "all", 0, 0, 0, 0)]


def test_misread_reviews_are_kept_with_their_text(spark):
    folder = data_dir("sf0.01")
    counted = reports.repair_product_prices(spark, folder).agg(F.sum("misread_reviews")).first()[0]
    found = spark.read.parquet(catalog_for(spark, folder).path("misread_prices"))
    assert found.count() == counted > 0
    raw = spark.read.parquet(f"{folder}/reviews.parquet").select("row_seq", F.col("price").alias("text"))
    assert found.join(raw, "row_seq").filter(~F.col("raw_price").eqNullSafe(F.col("text"))).isEmpty()


def test_median_and_misread_prices(spark):
    rows = [("a", 12.99), ("a", 1299.0), ("a", 13.5), ("a", 12.0), ("b", 1.0), ("b", 100.0), ("c", 5.0)]
    judged = prices.judged_prices(spark.createDataFrame(rows, "productId string, price double"))
    found = {r.productId: r for r in prices.repaired_prices(judged).collect()}
    assert found["a"].typical_price == 12.99 and found["a"].misread_reviews == 1
    assert found["a"].repaired_price == pytest.approx((12.99 + 13.5 + 12) / 3)
    assert found["b"].typical_price == 1 and found["b"].misread_reviews == 0  # too few reviews to tell
