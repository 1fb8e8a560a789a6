"""Dense integer ids for users and products.

Two numberings exist:

* ``first_seen_index`` numbers keys 0..n-1 in order of first appearance (the
  lowest order-column value), as the interaction matrix of the
  collaborative model needs;
* ``id_mapping`` numbers keys 0..n-1 in key order (Unicode code points), as
  the batch ETL writes beside its encoded reviews.

Both use ``dense_index``: a distributed numbering that never funnels keys
through one task or the driver. Keys are range-partitioned and sorted, the
partitioned result is checkpointed so the numbering is fixed once, each
partition's size is counted, and a running offset per partition (a table with
one row per partition, hence a proven broadcast bound) is added to the local
row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastemap.session import materialize

INT_MAX = 2**31 - 1


def dense_index(
    df: DataFrame, order_cols: list[str], out_col: str, as_int: bool = True
) -> DataFrame:
    """Add ``out_col`` numbering the rows 0..n-1 in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely. With ``as_int`` the numbering
    is an int (as MLlib ALS requires) and more than 2^31 - 1 keys raise an
    error; otherwise it is a long.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(
        ordered.withColumn("_part", F.spark_partition_id()).withColumn(
            "_local",
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), 33),
        )
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    position = F.col("_offset") + F.col("_local")
    checked = position
    if as_int:
        checked = F.when(position <= INT_MAX, position.cast("int")).otherwise(
            F.raise_error(F.lit(f"{out_col}: more than {INT_MAX} keys"))
        )
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(out_col, checked)
        .drop("_part", "_local", "_offset")
    )


def position_in_group(df: DataFrame, group_col: str, order_col: str, out_col: str) -> DataFrame:
    """1-based position of each row within its group, in ``order_col`` order.

    A ranking window would put a whole group in one task; a group holding a
    large share of all rows would then stall the job. Instead rows are
    numbered globally in (group, order) order -- the range partitioner splits a
    large group across many partitions -- and each group's first number
    (a partially aggregated minimum) is subtracted.
    """
    numbered = dense_index(df, [group_col, order_col], "_g", as_int=False)
    firsts = numbered.groupBy(group_col).agg(F.min("_g").alias("_g0"))
    return (
        numbered.join(firsts, group_col)
        .withColumn(out_col, F.col("_g") - F.col("_g0") + 1)
        .drop("_g", "_g0")
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null values of ``key``."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def first_seen_index(
    prepared: DataFrame, key: str, out_col: str, order_col: str = "row_seq"
) -> DataFrame:
    """(key, first_row_seq, out_col): keys numbered by first appearance."""
    firsts = prepared.groupBy(key).agg(F.min(order_col).alias("first_row_seq"))
    return dense_index(firsts, ["first_row_seq"], out_col).select(
        key, "first_row_seq", out_col
    )


def id_mapping(df: DataFrame, key: str, out_col: str) -> DataFrame:
    """(key, out_col): distinct keys numbered in code-point order of the key."""
    return dense_index(distinct_keys(df, key), [key], out_col).select(key, out_col)


def encode_ids(df: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Inner-join reviews to both mappings (adds their numeric id columns)."""
    return df.join(users, "userId").join(products, "productId")
