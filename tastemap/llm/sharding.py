"""Shards of near-equal bytes from a k-d tree over document metadata.

Each node of the tree is split along its widest dimension at the weighted
median, or, where it stands for an odd number of shards, at the quantile that
leaves both sides bytes in proportion to their shards. All nodes of a level are
split together by aggregations over small histograms. Rows that share the value
at the cut are told apart by a hash, so one value may hold most of the bytes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastemap.llm.running import running_total
from tastemap.session import materialize

#: Steps into which a dimension is divided; a node's histogram has no more rows.
STEPS = 1 << 12
#: A level's cuts are joined as a broadcast table, which so many shards bound.
MAX_SHARDS = 1 << 16


def _cut(cells: DataFrame, step: str, done: Column, out: str) -> DataFrame:
    """Per node: the last ``step`` that still belongs to the left side (-1: none).

    ``cells`` has the bytes per node and step; ``done`` is what the left side
    holds already. ``_before`` is the bytes up to and including that step.
    """
    upto = Window.partitionBy("_node").orderBy(step)
    total = done + F.sum("_bytes").over(upto)
    return (
        cells.withColumn("_upto", total)
        .withColumn("_fits", F.col("_upto") <= F.col("_goal"))
        .groupBy("_node")
        .agg(
            F.coalesce(F.max(F.when(F.col("_fits"), F.col(step))), F.lit(-1)).alias(out),
            F.coalesce(F.max(F.when(F.col("_fits"), F.col("_upto"))), F.max(done)).alias("_before"),
            F.min(F.when(~F.col("_fits"), F.col(step))).alias(f"{out}_next"),
        )
    )


def kd_shards(
    rows: DataFrame,
    dimensions: dict[str, Column],
    keys: list[str],
    shards: int | None = None,
    target_bytes: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (place in the shard, from 0) to every row.

    ``rows`` has a positive ``size``; ``keys`` tell rows apart. The number of
    shards is given, or follows from ``target_bytes``. Null dimensions count as
    the lowest value. An empty table gives an empty result.
    """
    names = [f"_d{i}" for i in range(len(dimensions))]
    values = [c.cast("double").alias(n) for n, c in zip(names, dimensions.values())]
    rows = materialize(rows.select("*", *values))
    facts = rows.agg(
        F.sum("size").alias("total"),
        *[F.min(n).alias(f"{n}_low") for n in names],
        *[F.max(n).alias(f"{n}_high") for n in names],
    ).first()
    if shards is None:
        shards = max(1, math.ceil((facts["total"] or 0) / target_bytes))
    if not 0 < shards <= MAX_SHARDS:
        raise ValueError(f"{shards} shards; between 1 and {MAX_SHARDS} are possible")

    def step(name: str) -> Column:
        low, high = facts[f"{name}_low"] or 0.0, facts[f"{name}_high"] or 0.0
        width = (high - low) or 1.0
        scaled = F.floor((F.col(name) - F.lit(low)) / F.lit(width) * F.lit(STEPS - 1))
        return F.coalesce(scaled, F.lit(0)).cast("int")

    tree = rows.withColumns({n: step(n) for n in names}).withColumns(
        {
            "_node": F.lit(0),
            "_shards": F.lit(shards),
            "_hash": F.pmod(F.xxhash64(*keys), F.lit(STEPS)).cast("int"),
        }
    )
    for _ in range(math.ceil(math.log2(shards))):
        spans = [F.struct((F.max(n) - F.min(n)).alias("span"), F.lit(i).alias("i"))
                 for i, n in enumerate(names)]
        goal = F.sum("size") * F.floor(F.first("_shards") / 2) / F.first("_shards")
        nodes = materialize(
            tree.filter("_shards > 1").groupBy("_node")
            .agg(F.greatest(*spans)["i"].alias("_axis") if len(spans) > 1
                 else F.lit(0).alias("_axis"), goal.alias("_goal"))
        )
        axis = F.coalesce(*[F.when(F.col("_axis") == i, F.col(n)) for i, n in enumerate(names)])
        placed = tree.join(F.broadcast(nodes), "_node", "left").withColumn("_step", axis)
        cells = placed.filter("_shards > 1").groupBy("_node", "_step").agg(
            F.sum("size").alias("_bytes"), F.first("_goal").alias("_goal"))
        first = materialize(_cut(cells, "_step", F.lit(0), "_last"))
        shared = placed.join(F.broadcast(first), "_node").filter("_step = _last_next")
        cells = shared.groupBy("_node", "_hash").agg(
            F.sum("size").alias("_bytes"), F.first("_goal").alias("_goal"),
            F.first("_before").alias("_done"))
        second = _cut(cells, "_hash", F.col("_done"), "_last_hash").select("_node", "_last_hash")
        cuts = materialize(first.join(second, "_node", "left"))
        left = (F.col("_step") <= F.col("_last")) | (
            (F.col("_step") == F.col("_last_next")) & (F.col("_hash") <= F.col("_last_hash")))
        half = F.floor(F.col("_shards") / 2).cast("int")
        split = F.col("_shards") > 1
        tree = placed.join(F.broadcast(cuts), "_node", "left").select(
            *rows.columns, "_hash",
            F.when(split & ~left, F.col("_node") + half).otherwise(F.col("_node")).alias("_node"),
            F.when(~split, F.col("_shards")).when(left, half)
            .otherwise(F.col("_shards") - half).alias("_shards"),
        )
    sharded = materialize(tree.withColumnRenamed("_node", "shard").drop("_shards", "_hash", *names))
    return running_total(sharded, "shard", keys, F.lit(1), "slot")


def shard_documents(
    docs: DataFrame, shards: int | None = None, target_bytes: int | None = None
) -> DataFrame:
    """Place documents in shards by length, language and source.

    A document weighs its UTF-8 bytes (none for a null text) plus 16 for its
    entry in the shard. Neighbours in length, language and source stay
    together, and so do copies of a text unless a cut passes through them.
    """
    text = F.col("text")
    rows = docs.select(
        F.col("doc_id").cast("long"),
        (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long").alias("size"),
        F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.pmod(F.xxhash64("lang"), F.lit(997)).alias("_lang"),
        F.pmod(F.xxhash64("source"), F.lit(997)).alias("_source"),
    )
    dimensions = {
        "length": F.log2("size"),
        "language": F.col("_lang"),
        "source": F.col("_source"),
    }
    return kd_shards(rows, dimensions, ["doc_id", "text_crc32", "size"], shards, target_bytes)


def balanced_shards(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with the law that the shards keep to."""
    return shard_documents(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"),
        F.col("shard").cast("int"), F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
