"""Formatting and row-level measures against Python's own two-decimal formatting."""

from __future__ import annotations

import math
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitchside.functions import (
    cast_double,
    classify_outcome,
    format_fixed2,
    format_percent,
    minutes_share,
    parse_percent,
    round2,
)
from pitchside.schemas import MATCH_LABELS


def _values() -> list[float]:
    rng = random.Random(7)
    xs = [0.125, 2.675, 1.005, 1234.5, 0.375, -0.001, -1.5, 0.0, 1e15 + 0.5, 66.665, 33.0645]
    xs += [rng.randint(-10**6, 10**6) / 1000 for _ in range(3000)]
    xs += [rng.randint(0, 20000) / 200 for _ in range(1000)]
    xs += [rng.uniform(-1e6, 1e6) for _ in range(2000)]
    xs += [rng.randint(0, 2000) * 0.005 for _ in range(1000)]
    return xs


def test_format_fixed2_equals_python(spark):
    xs = _values()
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    got = df.select("x", format_fixed2("x").alias("f")).collect()
    for r in got:
        want = "nan" if r.x is None else f"{r.x:.2f}"
        assert r.f == want, (r.x, r.f, want)


def test_round2_equals_python_text_round_trip(spark):
    xs = _values()
    df = spark.createDataFrame([(x,) for x in xs] + [(None,), (float("nan"),)], "x double")
    for r in df.select("x", round2("x").alias("r")).collect():
        if r.x is None or math.isnan(r.x):
            assert r.r is None
        else:
            assert r.r == float(f"{r.x:.2f}"), (r.x, r.r)


def test_format_percent_and_parse_back(spark):
    df = spark.createDataFrame([(33.0645,), (100.0,), (None,)], "x double")
    rows = df.select(
        format_percent("x").alias("p"), parse_percent(format_percent("x")).alias("back")
    ).collect()
    assert [r.p for r in rows] == ["33.06 %", "100.00 %", "nan %"]
    assert [r.back for r in rows] == [33.06, 100.0, None]


def test_cast_double_turns_nan_into_null(spark):
    df = spark.createDataFrame([("1.5",), ("NaN",), (None,)], "s string")
    assert [r.v for r in df.select(cast_double("s").alias("v")).collect()] == [1.5, None, None]


def test_classify_outcome_missing_score_is_a_draw_unless_labelled(spark):
    df = spark.createDataFrame([(2, 1), (0, 3), (1, 1), (None, 2), (2, None)], "a int, b int")
    plain = [r.o for r in df.select(classify_outcome("a", "b", MATCH_LABELS).alias("o")).collect()]
    assert plain == ["Ganado", "Perdido", "Empatado", "Empatado", "Empatado"]
    labelled = df.select(classify_outcome("a", "b", MATCH_LABELS, "Sin resultado").alias("o"))
    assert [r.o for r in labelled.collect()] == [
        "Ganado",
        "Perdido",
        "Empatado",
        "Sin resultado",
        "Sin resultado",
    ]


def test_minutes_share_has_no_cap_and_zero_without_matches(spark):
    df = spark.createDataFrame([(82, 4), (1000, 1), (5, 0)], "m long, n long")
    got = [r.s for r in df.select(minutes_share("m", "n", 62).alias("s")).collect()]
    assert got == [100 * 82 / 248, 100 * 1000 / 62, 0.0]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.range(10).select(F.col("id").cast("double").alias("x"))
    plan = df.select(format_fixed2("x"), round2("x"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan



@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.one_of(
            st.floats(min_value=-1e9, max_value=1e9, allow_nan=False),
            st.integers(min_value=-10**6, max_value=10**6).map(lambda i: i / 1000),
            st.integers(min_value=0, max_value=4000).map(lambda i: i / 8),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_formatting_property(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    for r in df.select("x", format_fixed2("x").alias("f"), round2("x").alias("r")).collect():
        assert r.f == f"{r.x:.2f}"
        assert r.r == float(f"{r.x:.2f}")
