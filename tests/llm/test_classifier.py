"""The rule ensemble on texts made up for these tests."""

from __future__ import annotations

import math
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tastemap.llm import classifier

DOCS = "doc_id long, text string, lang string, stats string, label int"


def _text(seed):
    """Every fourth text is junk: symbols, repeats or capitals."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(80)]
    if seed % 12 == 0:
        words = [w + "###" for w in words]
    elif seed % 12 == 4:
        words = words[:3] * 25
    elif seed % 12 == 8:
        words = [w.upper() + "!!" for w in words]
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, _text(i), "en", "clash", 1) for i in range(900)]
    rows += [(900, None, None, None, None), (901, "", "de", None, 0), (902, "a b " * 100_000, None, "", 0),
             rows[5], (None, "no id", None, None, None)]
    labels = [(i, int(i % 4 > 0), 0) for i in range(900)] + [(901, None, 0), (950, 1, 1)]
    return (spark.createDataFrame(rows, DOCS).repartition(4),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_held_out_documents_are_scored_right(tables):
    docs, labels = tables
    found = classifier.score_documents(docs, labels).collect()
    assert len(found) == docs.count()
    for row in found:
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        assert row.held_out == (zlib.crc32(str(row.doc_id or "").encode()) % 5 == 0) or not row.doc_id
    known = [r for r in found if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert sum(r.predicted == (r.doc_id % 4 > 0) for r in known) >= 0.98 * len(known) > 150


def test_column_equals_the_rules(spark, tables):
    docs, labels = tables
    rows = docs.select("doc_id", classifier.statistics(F.col("text")).alias("stats"))
    marked = rows.join(labels.filter("quality is not null"), "doc_id")
    model = classifier.learn_rules(marked.select("stats", F.col("quality").alias("label")))
    assert 1 <= len(model.weights) < 200
    for row in rows.select("stats", model.score(F.col("stats")).alias("score")).collect():
        total = model.base + sum(
            weight for rule, weight in model.weights
            if all(low < row.stats[name] <= high for name, low, high in rule.limits))
        assert math.isclose(row.score, 1 / (1 + math.exp(-total)))


def test_statistics_of_a_text(spark):
    row = spark.createDataFrame([("Ab! #c\nx y z x y z\n \nx y z x y z",)], "text string").select(
        classifier.statistics(F.col("text")).alias("s")).first().s
    assert (row.words, row.exclamations_per_word, row.symbols_per_word) == (14, 1 / 14, 1 / 14)
    assert (row.duplicate_lines_per_word, row.repeated_word_share) == (1 / 14, 12 / 14)
    assert (row.capital_share, row.word_length) == (1 / 17, 17 / 14)


def test_rules_of_a_tree():
    text = """  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     If (feature 0 <= 1.0E-3)
      Predict: 1.0
"""
    inf = float("inf")
    assert [rule.limits for rule in classifier.tree_rules(text, ["a", "b"])] == [
        (("a", -inf, 0.5),), (("a", -inf, 0.5), ("b", -inf, 2.0)),
        (("a", -inf, 0.5), ("b", 2.0, inf)), (("a", 0.5, inf),), (("a", 0.5, 0.001),)]


def test_missing_labels_give_one_score(tables):
    docs, labels = tables
    for marks, score in ((labels.limit(0), 0.5), (labels.filter("quality = 1"), None)):
        scores = {r.score for r in classifier.score_documents(docs, marks).collect()}
        assert len(scores) == 1 and (score in scores or min(scores) > 0.99)
    assert classifier.score_documents(docs.limit(0), labels).count() == 0
