"""Join helpers.

Dimension lookups in the reports are plain left equi-joins on the
dimension's key, after the facts are aggregated to that key: adaptive
execution picks a broadcast when the measured size of a side allows it and a
sort-merge join otherwise, and splits skewed partitions of the large side.
The only deliberate broadcast is of a one-row scalar, whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# So many attendance rows take some 300 MB of memory while a task sorts them.
ROWS_PER_TASK = 1_000_000


def tasks_for(df: DataFrame) -> int:
    """How many tasks should share the rows of ``df``.

    As many as the session has shuffle partitions, and more where a task would
    get over ``ROWS_PER_TASK`` rows, so that its memory and time stay the same
    however long the table is. The rows are counted: give a stored table,
    whose files say how many they have.
    """
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def dealt_by(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """``df`` dealt out by ``keys`` to ``tasks`` tasks (see ``tasks_for``).

    Attendance rows take a few bytes each when stored, but many times that while
    they are sorted or grouped. Spark merges partitions by their stored size
    unless their number is given, and a task would then hold millions of rows.
    """
    return df.repartition(tasks, *keys)


def join_scalar(df: DataFrame, scalar: DataFrame) -> DataFrame:
    """Makes the columns of a one-row aggregate available on every row.

    ``scalar`` must be a whole-table aggregate (exactly one row), so the
    broadcast side has a fixed size.
    """
    return df.crossJoin(F.broadcast(scalar))


def join_nullsafe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join on ``keys`` where null equals null; duplicates on the right fan out.

    The right key columns are dropped from the output.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"__r_{k}"))
        cond = term if cond is None else cond & term
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
