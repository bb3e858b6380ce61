"""Display formatting of numbers.

The season page prints every number with exactly two decimals of the exact
binary value, exact ties to even, no thousands separator and a leading '-'
for negatives (so 0.125 prints '0.12' and 2.675 prints '2.67'). A missing
number prints 'nan'.

Spark's ``round`` and ``bround`` round the shortest decimal form of a double
(2.675 gives 2.68), and ``format_string`` behaves the same way. The SQL
``format_number(x, '0.00')`` uses Java's DecimalFormat, which rounds the exact
binary value half-even, so it is the one used here. It is a JVM expression and
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchside.functions.measures import nan_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_fixed2(c: Column | str) -> Column:
    """Two-decimal text of a number; null and NaN print 'nan', infinities 'inf'/'-inf'."""
    x = _col(c).cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("nan"))
        .when(x == F.lit(float("inf")), F.lit("inf"))
        .when(x == F.lit(float("-inf")), F.lit("-inf"))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")))
    )


def format_percent(c: Column | str) -> Column:
    """Two-decimal text followed by ' %'; a missing value prints 'nan %'."""
    return F.concat(format_fixed2(c), F.lit(" %"))


def round2(c: Column | str) -> Column:
    """A number rounded to two decimals as the page prints it, back as a double.

    Null and NaN give null. When ``y = x * 100`` is a whole number below 2**52
    in double arithmetic, the exact product is within a quarter of it, so
    ``y`` is the exact two-decimal rounding and ``y / 100`` the double nearest
    to it: no text formatting is needed. Other values go through
    ``format_number``.
    """
    x = nan_to_null(_col(c).cast("double"))
    y = x * F.lit(100.0)
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when((y == F.rint(y)) & (F.abs(y) < F.lit(float(2**52))), y / F.lit(100.0))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")).cast("double"))
    )


def cast_double(c: Column | str) -> Column:
    """Numbers or numeric text as a double; NaN becomes null."""
    return nan_to_null(_col(c).cast("double"))


def parse_percent(c: Column | str) -> Column:
    """Turns percent text such as '33.06 %' back into 33.06; 'nan %' gives null."""
    text = F.trim(F.regexp_replace(_col(c), " %$", ""))
    return F.when(text == F.lit("nan"), F.lit(None).cast("double")).otherwise(
        cast_double(text)
    )
