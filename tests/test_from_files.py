"""Jobs that start from a folder of CSV files, and answers from a saved model."""

from __future__ import annotations

import os
import tempfile

from tastemap.plans import recommend, reports
from tastemap.plans.catalog import DumpCatalog, load_model

HEADER = "productId,title,price,userId,helpfulness,score,timestamp\n"


def _folder(reviews):
    """Two dump files of the same name in different subfolders; rows made up for this test."""
    root = tempfile.mkdtemp(prefix="run-")
    for part in (0, 1):
        os.mkdir(f"{root}/part={part}")
        with open(f"{root}/part={part}/dump.csv", "w") as file:
            file.write(HEADER)
            for product, user, score in reviews[part::2]:
                file.write(f'{product},"Tea,\n{product}",2.5,{user},0/0,{score},1300000000\n')
    return root


REVIEWS = [(f"P{p}", f"U{u}", 1 + (u * p) % 5) for u in range(8) for p in range(9) if (u + p) % 3]


def test_files_to_recommendations_and_saved_model(spark):
    requests = spark.createDataFrame([("U1",), ("U1",), ("u1",), (None,)], "userId string")
    folder = _folder(REVIEWS)
    rows = recommend.recommend_from_dumps(spark, folder, requests).collect()
    seen = {p for p, u, _ in REVIEWS if u == "U1"}
    routes = {(r.userId, r.route) for r in rows}
    assert routes == {("U1", "als"), ("u1", "popular")}
    assert len({(r.userId, r.productId) for r in rows}) == len(rows) == 10
    assert {r.productId for r in rows if r.userId == "U1"} > {f"P{p}" for p in range(9)} - seen

    root = tempfile.mkdtemp(prefix="run-")
    old = DumpCatalog(spark, folder, f"{root}/old").factor_model()
    old.save(f"{root}/model")
    newer = DumpCatalog(spark, _folder(REVIEWS + [("P1", "U9", 4), ("P2", "U9", 2)]), f"{root}/new")
    asked = spark.createDataFrame([("U1",), ("U9",), ("X",)], "userId string")
    model = load_model(spark, f"{root}/model")
    found = recommend.recommend_with_model(newer, asked, model).collect()
    assert {(r.userId, r.route) for r in found} == {
        ("U1", "als"), ("U9", "correlation"), ("X", "popular")}
    assert load_model(spark, f"{root}/none") is None
    found = recommend.recommend_with_model(newer, asked, None).collect()
    assert {(r.userId, r.route) for r in found} == {
        ("U1", "correlation"), ("U9", "correlation"), ("X", "popular")}


def test_no_reviews_give_no_model(spark):
    requests = spark.createDataFrame([("U1",)], "userId string")
    assert recommend.recommend_from_dumps(spark, _folder([]), requests).collect() == []


def test_statistics_of_files(spark):
    rows = reports.statistics_from_dumps(spark, _folder(REVIEWS)).collect()
    found = {(r.section, r.position, r.item, r.measure): r.value for r in rows}
    assert len(found) == len(rows)
    assert found["dataset_summary", 0, "", "reviews"] == len(REVIEWS)
    assert found["dataset_summary", 0, "", "users"] == 8
    for section in ("rating_distribution", "price_histogram"):
        total = sum(v for k, v in found.items() if k[0] == section and k[3] == "reviews")
        assert total == len(REVIEWS)
