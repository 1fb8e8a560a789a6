"""Merging, statistics and written outputs keep their promises when repeated."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from table_checks import data_dir
from tastemap.operators import cleaning
from tastemap.plans import incremental


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_repeated_merge_and_upsert_change_nothing(spark):
    reviews = spark.read.parquet(f"{data_dir('sf0.001')}/reviews.parquet")
    middle = reviews.agg(F.median("row_seq")).first()[0]
    old, new = reviews.filter(F.col("row_seq") < middle), reviews.filter(F.col("row_seq") >= middle)
    root = tempfile.mkdtemp(prefix="run-")
    table, rejected, sums = f"{root}/prepared", f"{root}/rejected", f"{root}/sums"
    cleaning.prepare_reviews(old).write.parquet(table)
    incremental.init_stats_table(spark.read.parquet(table), sums)
    # The first run stops between the merge and the statistics.
    incremental.merge_new_reviews(spark, new, table, rejected)
    once = _rows(spark.read.parquet(table)), _rows(spark.read.parquet(rejected))
    for _ in range(2):
        merged = incremental.merge_new_reviews(spark, new, table, rejected)
        state = incremental.upsert_product_stats(spark, merged, spark.read.parquet(table), sums)
        assert (_rows(spark.read.parquet(table)), _rows(spark.read.parquet(rejected))) == once
        want = incremental.stats_state(cleaning.prepare_reviews(reviews))
        counts = ["productId", "title", "first_row_seq", "review_count", "score_sum"]
        assert _rows(state.select(counts)) == _rows(want.select(counts))
