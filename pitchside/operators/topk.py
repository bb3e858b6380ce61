"""Top-k with ties kept, without a global sort of all rows.

rank = 1 + number of rows with a strictly larger value, and a row is kept when
rank <= k. The k-th largest value v_k (counting repeats) decides it: a row is
kept exactly when its value is >= v_k. v_k comes from ``orderBy().limit(k)``,
which Spark plans as a per-partition top-k followed by a merge of at most k
rows per partition. The ranks are then computed over the at most k distinct
kept values, a table of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose ``value`` ranks among the ``k`` largest, with an int ``rank`` column.

    Rows with a null ``value`` never rank.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ranked = df.where(F.col(value).isNotNull())
    threshold = (
        ranked.select(value)
        .orderBy(F.col(value).desc())
        .limit(k)
        .agg(F.min(value).alias("__threshold"))
    )
    kept = ranked.crossJoin(F.broadcast(threshold)).where(
        F.col(value) >= F.col("__threshold")
    ).drop("__threshold")
    # At most k distinct values are kept; rank each from the counts above it.
    counts = kept.groupBy(value).agg(F.count(F.lit(1)).alias("__n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        value,
        (F.coalesce(F.sum("__n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return kept.join(F.broadcast(ranks), value, "inner")
