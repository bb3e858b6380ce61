"""Row-level measures: match result labels, minutes share, zero fill, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value in the source data; Spark would order it above every number."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def classify_outcome(
    goals_for: Column | str,
    goals_against: Column | str,
    labels: Sequence[str],
    unknown_label: str | None = None,
) -> Column:
    """Win, loss or draw label from our goals and the opponent's.

    ``labels`` is (win, loss, draw). A missing score fails both comparisons and
    counts as a draw, unless ``unknown_label`` is given, which then labels it.
    """
    gf, ga = _col(goals_for), _col(goals_against)
    win, loss, draw = labels
    expr = F.when(gf > ga, F.lit(win)).when(gf < ga, F.lit(loss))
    if unknown_label is not None:
        expr = expr.when(gf.isNull() | ga.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(draw))


def minutes_share(total_minutes: Column | str, n_matches: Column | str, match_length: int) -> Column:
    """Minutes as a percentage of ``match_length`` minutes for every match.

    Computed as 100 * minutes / (match_length * matches), one division, no cap;
    0 when there are no matches.
    """
    minutes, n = _col(total_minutes), _col(n_matches)
    return F.when(
        n > 0,
        (F.lit(100) * minutes).cast("double") / (F.lit(match_length) * n).cast("double"),
    ).otherwise(F.lit(0.0))


def fill_zero(c: Column | str, zero: int | float = 0) -> Column:
    """Replaces a missing value with zero."""
    return F.coalesce(_col(c), F.lit(zero))


def percent_autoscale(c: Column | str, column_max: Column | str, scale: str = "auto") -> Column:
    """A 0-1 fraction as a percentage.

    ``scale='auto'`` multiplies by 100 when the column's largest value is at
    most 1, ``'fraction'`` always multiplies, ``'percent'`` never does.
    """
    x = _col(c)
    if scale == "fraction":
        return x * F.lit(100.0)
    if scale == "percent":
        return x
    if scale != "auto":
        raise ValueError(f"scale must be 'auto', 'fraction' or 'percent', not {scale!r}")
    return F.when(_col(column_max) <= F.lit(1.0), x * F.lit(100.0)).otherwise(x)
