"""Block-wise title scores against brute force; all titles are made up."""

from __future__ import annotations

import random

import pytest

from tastemap.operators import title_scores


@pytest.mark.parametrize("n", [None, 3])
def test_block_scores_equal_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(title_scores, "TITLES", 90)
    monkeypatch.setattr(title_scores, "QUERIES", 20)
    monkeypatch.setattr(title_scores, "AT_ONCE", 1000)
    pick, titles = random.Random(2), {}
    for i in range(400):
        words = pick.sample(range(40), pick.randint(1, 5))
        titles[f"p{i:03}"] = {f"w{w}": (1 + w % 4) / 8 for w in words} | {"all": 0.125}
    rows = [(p, t, w) for p, title in titles.items() for t, w in title.items()]
    vectors = spark.createDataFrame(rows, "productId string, term string, weight double")
    queries = vectors.filter("productId < 'p050'")
    scores = title_scores.block_scores(queries, vectors, n)
    got = {}
    for r in scores.collect():
        assert (r.queryProductId, r.productId) not in got
        got[r.queryProductId, r.productId] = r.cosine
    for q in sorted(titles)[:50]:
        true = {p: sum(w * other.get(t, 0) for t, w in titles[q].items())
                for p, other in titles.items() if p != q}
        own = {p: s for (x, p), s in got.items() if x == q}
        best = sorted(true, key=lambda p: (-true[p], p))[:n]
        assert set(best) <= own.keys() and all(abs(own[p] - true[p]) < 1e-12 for p in own)
        assert sorted(own, key=lambda p: (-own[p], p))[:n] == best
    # Pairs are never shuffled: only blocks and their rows are.
    plan = scores._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert "MapInArrow" in plan[0]
