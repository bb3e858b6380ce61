"""Grouped and whole-table aggregates shared by the reports.

Rules that hold everywhere:

* A grouped aggregate drops rows whose group key is null.
* A sum over no values is 0; a mean over no values is null.
* Every aggregate is a plain Spark aggregate, so Spark combines partial
  results on the map side before the shuffle. That also keeps a hot key (the
  guest placeholder holds a tenth of the attendance rows) from landing whole
  in one task: each map task sends one partial row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.schemas import ACTION_CODES


def sum0(c: Column | str) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0))


def non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
    return df if cond is None else df.where(cond)


def grouped(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    """``groupBy(keys).agg(aggs)`` after dropping rows with a null key."""
    return non_null_keys(df, keys).groupBy(*keys).agg(*aggs)


def action_count_columns(action_col: str = "action") -> list[Column]:
    """One exact-code count per counted event code, in report order."""
    return [
        F.count_if(F.col(action_col) == F.lit(code)).alias(name) for name, code in ACTION_CODES
    ]


def counted_actions(match_actions: DataFrame) -> DataFrame:
    """Event rows whose code is one of the counted codes (pushed down to the scan)."""
    return match_actions.where(F.col("action").isin([code for _, code in ACTION_CODES]))


def action_counts(match_actions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Counts of the five event codes per key, for keys with at least one counted event."""
    return grouped(counted_actions(match_actions), keys, *action_count_columns())


def callup_summary(callups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Call-ups per key (repeats count), rated call-ups, rating sum and mean rating.

    The sum and count are kept so that later roll-ups can combine means exactly.
    """
    return grouped(
        callups,
        keys,
        F.count(F.lit(1)).alias("callups"),
        F.count("rating").alias("rated"),
        F.sum("rating").alias("rating_sum"),
        F.avg("rating").alias("avg_rating"),
    )
