"""Connected components of a graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import materialize


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each ``a`` (or ``a`` itself) beside its edges."""
    least = edges.groupBy("a").agg(F.least(F.first("a"), F.min("b")).alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``edges`` (a, b).

    Each round links a node's larger neighbours to its smallest one, then its
    smaller neighbours, until every component is a star; that takes about the
    logarithm of the longest path. Loops, repeated and null edges change nothing.
    """
    edges = materialize(
        edges.filter("a is not null and b is not null")
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .filter("a <> b").distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            _nearest(both).filter(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        )
        near = _nearest(large)
        edges = materialize(
            near.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(near.select("a", F.col("m").alias("b")))
            .filter(F.col("a") != F.col("b")).distinct()
        )
        found = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state or not found[0]:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
