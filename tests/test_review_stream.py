"""Review streams start from nothing, resume after a stop and count every row once."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from table_checks import assert_rows_match, data_dir
from tastemap.operators import cleaning, stats
from tastemap.streaming import reviews as streams


def _arrive(rows, source):
    rows.coalesce(1).write.mode("append").parquet(source)


def _run(spark, root):
    streams.start_review_pipeline(
        spark, f"{root}/in", f"{root}/state", f"{root}/checkpoint").awaitTermination()
    return streams.ReviewState(f"{root}/state")


def _views(spark, state):
    return {
        "prepared": streams.prepared_view(spark, state),
        "stats": streams.product_stats_view(spark, state),
        "ratings": streams.rating_distribution_view(spark, state),
        "users": streams.user_activity_view(spark, state),
        "top": streams.top_products_view(spark, state),
    }


def test_reviews_without_a_valid_row_then_a_restart(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.001')}/reviews.parquet")
    root = tempfile.mkdtemp(prefix="run-")
    invalid = raw.limit(20).withColumn("price", F.lit("unknown")).withColumn(
        "row_seq", -1 - F.col("row_seq"))
    _arrive(invalid, f"{root}/in")
    state = _run(spark, root)
    assert all(view.isEmpty() for view in _views(spark, state).values())
    assert tuple(streams.dataset_summary_view(spark, state).first())[1:] == (0, 0)
    assert streams.outcomes_view(spark, state).agg(F.sum("rows")).first()[0] == 20

    middle = raw.agg(F.median("row_seq")).first()[0]
    for part in (F.col("row_seq") < middle, F.col("row_seq") >= middle):
        _arrive(raw.filter(part), f"{root}/in")
        state = _run(spark, root)  # each run resumes from the checkpoint
    found, prepared = _views(spark, state), cleaning.prepare_reviews(raw)
    for name, want in (("prepared", prepared), ("stats", stats.product_stats(prepared)),
                       ("users", stats.user_activity(prepared))):
        assert_rows_match([tuple(r) for r in found[name].select(want.columns).collect()],
                          [tuple(r) for r in want.collect()])
