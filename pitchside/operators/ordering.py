"""Rows in a fixed order with their places, without sorting them all in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() holds the partition above these bits and the row's place in it below.
ROW_BITS = 33


def numbered(df: DataFrame, *keys: str, position: str = "position") -> DataFrame:
    """``df`` sorted by ``keys``, with each row's place from 1 on, without gaps, as its first column.

    The sort deals the rows out by ranges of the keys and is checkpointed, so
    a repeated task can't place them differently. A row's place is its place
    in its partition plus the rows of all partitions before; the table of
    those sums has one row per partition. Writing the result keeps the order
    across its files.
    """
    placed = df.orderBy(*keys).select(F.monotonically_increasing_id().alias("__row"), "*").checkpoint()
    partition = F.shiftright("__row", ROW_BITS)
    before = Window.orderBy("__partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(partition.alias("__partition"))
        .agg(F.count(F.lit(1)).alias("__rows"))
        .select("__partition", F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start"))
    )
    in_partition = F.col("__row").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (
        placed.withColumn("__partition", partition)
        .join(F.broadcast(starts), "__partition")
        .select((F.col("__start") + in_partition + 1).alias(position), *df.columns)
    )
