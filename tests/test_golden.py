"""Golden cases on small hand-built inputs, odd rows included."""

from __future__ import annotations

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tastemap.operators import cleaning, collaborative, ids, ranking, similarity, stats

RAW = "row_seq long, productId string, title string, price string, userId string, helpfulness string, score string, timestamp string"

# Made-up reviews covering each cleaning rule.
ROWS = [
    (1, "P1", "Red Kettle", "$10.00", "U1", "1/1", "5.0", "1"),
    (2, "P1", "Red Kettle v2", "20.00", "U2", "0/0", "3.0", "2"),
    (3, "P1", "Red Kettle", "30.00", "U1", "0/0", "1.0", "3"),
    (4, "P2", None, "$1,299.50", "U1", "0/0", "4 stars", "4"),
    (5, "P2", "Blue Mug", "unknown", "U2", "0/0", "4.0", "5"),
    (6, "P3", "Tea Pot", "0.00", "U2", "0/0", "4.0", "6"),
    (7, "P3", "Tea Pot", "-3", "U3", "0/0", "-2", "7"),
    (8, "P3", "Tea Pot", "5.00", "U1", "0/0", "4/5", "8"),
    (9, None, "Ghost", "5.00", "U1", "0/0", "4.0", "9"),
    (10, "P4", "Lamp", "5.00", "NA", "0/0", "4.0", "10"),
    (11, "P4", " Lamp ", "5.00", "U3", "0/0", "4.0", "yesterday"),
    (12, "P2", "Blue Mug", "0.50", "U2", "0/0", "2.0", "12"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW)


def test_prepare_keeps_first_valid_per_pair(raw):
    kept = sorted(r.row_seq for r in cleaning.prepare_reviews(raw).collect())
    assert kept == [1, 2, 4, 7, 11, 12]


def test_rejection_reasons(raw):
    got = {r.row_seq: r.reason for r in cleaning.rejected_reviews(raw).collect()}
    assert got == {
        3: "duplicate", 5: "bad_price", 6: "bad_price", 8: "score_out_of_range",
        9: "missing_id", 10: "missing_id",
    }
    audit = {r.outcome: r.rows for r in cleaning.cleaning_audit(raw).collect()}
    assert sum(audit.values()) == len(ROWS) and audit["missing_score"] == 0


def test_title_trim_and_stats(raw):
    st = {r.productId: r for r in stats.product_stats(cleaning.prepare_reviews(raw)).collect()}
    assert st["P1"].title == "Red Kettle" and st["P1"].price == 15.0 and st["P1"].avg_score == 4.0
    assert st["P2"].title == "" and st["P2"].price == 650.0 and st["P2"].review_count == 2
    assert st["P4"].title == "Lamp"
    top = [r.productId for r in stats.top_products(stats.product_stats(cleaning.prepare_reviews(raw)), 10).collect()]
    assert top == ["P1", "P4", "P2", "P3"]


def test_histogram_constant_and_empty(spark):
    one = spark.createDataFrame([(1, 3.0), (2, 3.0)], "row_seq long, price double")
    h = stats.price_histogram(one).orderBy("bin").collect()
    assert len(h) == 30 and h[0].lower == 2.5 and sum(r.reviews for r in h) == 2
    assert stats.price_density(one).count() == 0
    empty = spark.createDataFrame([], "row_seq long, price double")
    assert stats.price_histogram(empty).count() == 0


def test_dense_index_is_a_bijection(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k")).repartition(13)
    out = ids.dense_index(df, ["k"], "i").collect()
    pairs = sorted((r.k, r.i) for r in out)
    assert [i for _, i in pairs] == list(range(len(pairs)))


def test_position_in_group_with_a_hot_group(spark):
    # One group holds most rows; positions must still be 1..n in order.
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, o long").repartition(7)
    out = ids.position_in_group(df, "g", "o", "pos").collect()
    assert all(r.pos == r.o + 1 for r in out)


def test_correlation_fallback(spark):
    # Made-up ratings: the target rated A, B, C as 1, 3, 5.
    rows = [("T", "A", 1.0, 1), ("T", "B", 3.0, 2), ("T", "C", 5.0, 3)]
    seq = 10
    for prod, scores in {"D": [2, 3, 4], "E": [5, 3, 1], "F": [4, 4, 4], "G": [5, 1]}.items():
        for i, s in enumerate(scores):
            seq += 1
            rows.append((f"x{prod}{i}", prod, float(s), seq))
    prepared = spark.createDataFrame(rows, "userId string, productId string, score double, row_seq long")
    users = spark.createDataFrame([("T",)], "userId string")
    got = {r.productId: r.correlation for r in collaborative.correlation_scores(prepared, users).collect()}
    assert math.isclose(got["D"], 1.0) and math.isclose(got["E"], -1.0) and got["F"] is None
    assert "G" not in got
    cand = collaborative.correlation_candidates(prepared, users, 3)
    top = ranking.top_n_per_key(cand, "userId", "score", 3, round_digits=9).orderBy("rank").collect()
    assert [r.productId for r in top] == ["D", "G", "E"]


@pytest.mark.parametrize(("n_products", "n_users"), [(4, 12), (40, 60)])
def test_correlation_candidates_hold_the_best_of_all_products(spark, n_products, n_users):
    # Made-up ratings; with few products some users need those without a correlation.
    rng = random.Random(n_products)
    pairs = [(u, p) for u in range(n_users) for p in range(n_products) if rng.random() < 0.08 * (1 + p % 3)]
    rng.shuffle(pairs)
    rows = [(f"u{u:02}", f"p{p:02}", float(rng.randint(1, 3)), i) for i, (u, p) in enumerate(pairs)]
    prepared = spark.createDataFrame(rows, "userId string, productId string, score double, row_seq long")
    by_user, by_product = {}, {}
    for user, product, score, _ in rows:
        by_user.setdefault(user, []).append(score)
        by_product.setdefault(product, []).append(score)
    seen = {(user, product) for user, product, _, _ in rows}

    def correlation(a, b):
        if len(a) != len(b):
            return 0.0
        if len(set(a)) == 1 or len(set(b)) == 1:
            return None
        return round(statistics.correlation(a, b), 9) + 0.0

    want = {}
    for user, a in by_user.items():
        scored = [(correlation(a, b), p) for p, b in by_product.items() if (user, p) not in seen]
        scored.sort(key=lambda x: (x[0] is None, -(x[0] or 0.0), x[1]))
        want |= {(user, i + 1): p for i, (_, p) in enumerate(scored[:5])}
    cand = collaborative.correlation_candidates(prepared, prepared.select("userId").distinct(), 5)
    top = ranking.top_n_per_key(cand, "userId", "score", 5, round_digits=9).collect()
    assert {(r.userId, r["rank"]): r.productId for r in top} == want and len(top) == len(want)


def test_title_similarity_and_zero_fill(spark):
    cat = spark.createDataFrame(
        [("A", "red kettle"), ("B", "Red Kettle"), ("C", "red mug"), ("D", "the a"), ("E", "blue lamp")],
        "productId string, title string",
    )
    stop = spark.createDataFrame([("the",), ("a",)], "word string")
    terms = similarity.title_terms(cat, stop)
    vec = similarity.title_tfidf(terms, similarity.title_vocabulary(cat, terms))
    q = spark.createDataFrame([("A",), ("D",)], "queryProductId string")
    scored = similarity.with_zero_fill(similarity.cosine_scores(q, vec), q, cat, 3)
    top = ranking.top_n_per_key(scored, "queryProductId", "cosine", 3, round_digits=9)
    res = {}
    for r in top.orderBy("queryProductId", "rank").collect():
        res.setdefault(r.queryProductId, []).append((r.productId, round(r.cosine, 6)))
    assert res["A"] == [("B", 1.0), ("C", 0.355411), ("D", 0.0)]
    assert res["D"] == [("A", 0.0), ("B", 0.0), ("C", 0.0)]


def test_backfill_skips_existing_picks(spark):
    board = spark.createDataFrame(
        [(1, "P1"), (2, "P4"), (3, "P2"), (4, "P3"), (5, "P5"), (6, "P6")], "rank int, productId string"
    )
    picks = spark.createDataFrame([("U1", "P4", 0.2, "als")], "userId string, productId string, recommendation_score double, source string")
    users = spark.createDataFrame([("U1",), ("U9",)], "userId string")
    out = ranking.top_n_per_key(ranking.backfill(picks, users, board, 3), "userId", "recommendation_score", 3)
    got = {}
    for r in out.orderBy("userId", "rank").collect():
        got.setdefault(r.userId, []).append((r.productId, r.recommendation_score))
    assert got["U1"] == [("P1", 0.5), ("P2", 0.5), ("P4", 0.2)]
    assert [p for p, _ in got["U9"]] == ["P1", "P2", "P4"]


def test_als_recovers_planted_preferences(spark):
    # Two made-up groups of 20 users and 10 products; each user skips the
    # products with (u + p) % 5 == 0 of their own group.
    rows = []
    for g in range(2):
        for u in range(20):
            for p in range(10):
                if (u + p) % 5:
                    rows.append((g * 20 + u, g * 10 + p, 1.0))
    inter = spark.createDataFrame(rows, "user_idx int, product_idx int, confidence double")
    model = collaborative.train_als(inter, rank=2, reg=0.01, iterations=15)
    users = spark.createDataFrame([(i,) for i in range(40)], "user_idx int")
    fetched = collaborative.als_top_unseen(model, users, inter, 2)
    top = ranking.top_n_per_key(fetched, "user_idx", "score", 2, tiebreak="product_idx").collect()
    hits = sum(1 for r in top if (r.user_idx // 20) == (r.product_idx // 10))
    assert len(top) == 80 and hits == 80
