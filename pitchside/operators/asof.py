"""Forward as-of join: each left row gets the first right row dated on or after it.

Spark has no as-of join, and a plain ``>=`` join plans as a nested loop. The
join key here is a calendar date, so the work is split in two:

1. Reduce both sides to distinct dates. The right side keeps, per date, the
   lowest id (the tie rule). The number of distinct dates is bounded by the
   calendar span, not by the row count, and the reductions are partial
   aggregations, so this is cheap at any scale.
2. Resolve date -> next right date with windows over those distinct dates,
   partitioned by month. Within a month a running ``last(ignorenulls)`` over
   dates in descending order finds the next right date. A month with no later
   right date takes the first right date of the nearest later month that has
   one; only that table of months uses an unpartitioned window.
3. Equi-join the left rows to the resolved dates. Without ``by`` columns the
   resolved table has one row per distinct date, and a date column has at
   most 3,652,059 distinct values (0001-01-01 to 9999-12-31), a bound of
   under 100 MB whatever the data, so it is broadcast and the left side is
   not shuffled. Other types have no such bound and are refused. With ``by``
   columns the table grows with the groups, and adaptive execution chooses the
   join from its measured size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _month(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def next_date_map(
    left_dates: DataFrame,
    right: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Maps each distinct left date to the lowest right id on the first right date on or after it.

    ``left_dates`` has a column ``d`` (and the ``by`` columns); ``right`` has
    ``d`` and ``rid`` (and the ``by`` columns). Null dates never match.
    Returns ``(by..., d, rid)`` for left dates that have a next right row.
    """
    by = list(by)
    r = (
        right.where(F.col("d").isNotNull())
        .groupBy(*by, "d")
        .agg(F.min("rid").alias("rid"))
    )
    lft = left_dates.where(F.col("d").isNotNull()).select(*by, "d").distinct()
    both = (
        r.select(*by, "d", F.col("rid"), F.lit(0).alias("side"))
        .unionByName(lft.select(*by, "d", F.lit(None).cast("bigint").alias("rid"), F.lit(1).alias("side")))
        .withColumn("bucket", _month("d"))
    )
    # Inside a month: the running last right id in descending date order; on
    # the same date the right row sorts first, so the bound is inclusive.
    in_month = Window.partitionBy(*by, "bucket").orderBy(F.col("d").desc(), F.col("side").asc())
    resolved = both.withColumn(
        "rid_in_month",
        F.last("rid", ignorenulls=True).over(
            in_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    ).where(F.col("side") == 1)

    # One row per month present on either side, with the first right row of
    # the month (null when the month has none), then carried back from the
    # nearest later month that has one.
    months = both.groupBy(*by, "bucket").agg(
        F.min_by(F.col("rid"), F.when(F.col("side") == 0, F.struct("d", "rid"))).alias("first_rid")
    )
    later = (Window.partitionBy(*by) if by else Window).orderBy(F.col("bucket").desc())
    carried = months.withColumn(
        "carried_rid",
        F.last("first_rid", ignorenulls=True).over(later.rowsBetween(Window.unboundedPreceding, -1)),
    ).select(*by, "bucket", "carried_rid")

    return (
        resolved.join(carried, [*by, "bucket"], "left")
        .select(*by, "d", F.coalesce("rid_in_month", "carried_rid").alias("rid"))
        .where(F.col("rid").isNotNull())
    )


def asof_forward(
    left: DataFrame,
    left_date: str,
    right: DataFrame,
    right_date: str,
    right_id: str,
    out_col: str,
    by: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Adds ``out_col``: the lowest ``right_id`` among right rows on the earliest ``right_date`` >= ``left_date``.

    ``by`` columns, when given, must be equal on both sides. ``how='left'``
    keeps left rows without a match (null ``out_col``); ``'inner'`` drops them.
    """
    for side, column in ((left, left_date), (right, right_date)):
        if not isinstance(side.schema[column].dataType, T.DateType):
            raise TypeError(f"{column!r} must be a date, not {side.schema[column].dataType.simpleString()}")
    by = list(by)
    mapping = next_date_map(
        left.select(*by, F.col(left_date).alias("d")),
        right.select(*by, F.col(right_date).alias("d"), F.col(right_id).alias("rid")),
        by,
    ).withColumnRenamed("rid", out_col)
    mapping = mapping.withColumnRenamed("d", left_date)
    if not by:
        return left.join(F.broadcast(mapping), [left_date], how)
    return left.join(mapping, [*by, left_date], how)
