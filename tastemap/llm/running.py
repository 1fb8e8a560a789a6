"""Running totals inside groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A group is cut into so many hashed parts, each small enough for one task.
PARTS = 4096


def running_total(
    df: DataFrame, group: str, keys: list[str], value: Column, out: str, parts: int = PARTS
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the group's earlier rows.

    Rows of a group stand in a fixed order that a hash of ``keys`` decides;
    with a value of 1 the result numbers them from 0. Each hashed part of a
    group is summed on its own and starts where the parts before it end, so a
    group may hold most of the table. ``group`` must not be null. ``df`` is
    read twice; give a written or checkpointed table.
    """
    spread = df.withColumn("_value", value.cast("long")).withColumn(
        "_part", F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")
    )
    whole = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spread.groupBy(group, "_part")
        .agg(F.sum("_value").alias("_sum"))
        .select(group, "_part", F.coalesce(F.sum("_sum").over(whole), F.lit(0)).alias("_start"))
    )
    part = (
        Window.partitionBy(group, "_part").orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spread.join(starts, [group, "_part"])
        .withColumn(out, F.col("_start") + F.coalesce(F.sum("_value").over(part), F.lit(0)))
        .drop("_part", "_value", "_start")
    )
