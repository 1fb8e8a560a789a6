"""The whole pipeline on odd tables made up for this test."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCS = (
    "doc_id long, text string, lang string, source string, position long, cutoffs string, "
    "extra map<string, int>, doc string"
)


def _text(seed, words=80):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 9))) for _ in range(words))


def test_odd_tables_pass_every_stage(spark, tmp_path):
    rows = [(i, _text(i), ["en", None][i % 2], ["hot", None, "b"][i % 3], i, "x", {"a": 1}, None)
            for i in range(200)]
    rows += [rows[3], rows[3], (300, rows[4][1], *rows[4][2:]), (301, None, *rows[1][2:]),
             (302, "", *rows[1][2:]), (None, _text(900), *rows[1][2:]), (303, _text(901, 20_000), *rows[1][2:])]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(1, 1, 0), (2, None, None)], "doc_id long, quality int, toxic int")
    docs.write.parquet(f"{tmp_path}/full/documents.parquet")
    labels.write.parquet(f"{tmp_path}/full/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/full").collect()
    assert {r.doc_id for r in packed} == {*range(200), None, 303}
    assert len({(r.doc_id, r.piece) for r in packed}) == len(packed)
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    labels.limit(0).write.parquet(f"{tmp_path}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
