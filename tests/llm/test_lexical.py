"""Ranked word search against brute force, on texts made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from tastemap.llm import lexical

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _words(text):
    return WORD.findall((text or "").translate(UPPER))


def _brute_force(docs, items, k):
    bags = [(doc_id, Counter(_words(text))) for doc_id, text in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(word for _, bag in bags for word in bag)
    found = []
    for item_id, text in items:
        scored = []
        for doc_id, bag in bags:
            m, score = 25 + 75 * bag.total() * n_docs // max(1, n_words), 0
            for word in _words(text):
                if bag[word]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[word] + 1)))
                    score += w * (10**9 * bag[word] // (1000 * bag[word] + 8 * m))
            if score > 0:
                scored.append((-score, doc_id))
        scored.sort(key=lambda x: (x[0], x[1] is not None, x[1] or 0))
        found += [(item_id, i, d, -s) for i, (s, d) in enumerate(scored[:k], 1)]
    return found


def test_ranks_equal_brute_force(spark, monkeypatch):
    pick = random.Random(2)
    names = ["the", "The", "é", "É", "a1", "x", "中文", *(f"w{i}" for i in range(60))]

    def text(size):
        return "".join(w + pick.choice([" ", ", ", "\n", "-", "\x7f", "_"])
                       for w in pick.choices(names, range(len(names), 0, -1), k=size))

    docs = [(i, text(pick.randint(0, 40))) for i in range(300)]
    same = text(8) + "rare"
    docs += [(i, same) for i in range(400, 425)]  # ties beyond the last rank
    docs += [(500, None), (501, ""), (None, same), (502, text(60_000)), docs[3], (503, " ,;\n")]
    items = [(i, text(pick.randint(1, 25))) for i in range(40)]
    items += [(50, "rare"), (51, None), (52, ""), (53, "unheard"), (54, "RARE the the rare")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    asked = spark.createDataFrame([*items, items[0]], "item_id int, text string")
    expected = _brute_force(docs, items, 10)
    for limit in (lexical.QUERY_BYTES, 2000):  # at once, and in several rounds
        monkeypatch.setattr(lexical, "QUERY_BYTES", limit)
        found = [tuple(r) for r in lexical.rank_documents(table, asked).collect()]
        assert sorted(found, key=lambda r: r[:2]) == expected
    assert lexical.rank_documents(table.limit(0), asked).count() == 0
    assert lexical.rank_documents(table, asked.limit(0)).count() == 0


def test_reading_stops_early():
    rng = np.random.default_rng(1)
    values = np.sort(rng.integers(1, 10**6, 20_000))[::-1]
    lists = [lexical.Postings(np.arange(20_000), values), lexical.Postings(np.arange(20_000), values)]
    places, scores = lexical.best_of_block(lists, [2, 3], 20_000, 5, 1)
    best = np.lexsort((places, -scores))[:5]
    assert scores[best].tolist() == (5 * values[:5]).tolist() and places[best].tolist() == [*range(5)]
