"""Column expressions used by the reports; all are built-in Spark functions."""

from pitchside.functions.formatting import (
    cast_double,
    format_fixed2,
    format_percent,
    parse_percent,
    round2,
)
from pitchside.functions.measures import (
    classify_outcome,
    fill_zero,
    minutes_share,
    nan_to_null,
    percent_autoscale,
)

__all__ = [
    "cast_double",
    "classify_outcome",
    "fill_zero",
    "format_fixed2",
    "format_percent",
    "minutes_share",
    "nan_to_null",
    "parse_percent",
    "percent_autoscale",
    "round2",
]
