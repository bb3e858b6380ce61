"""The forward as-of join and tie-keeping top-k against brute force on random data."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchside.operators.asof import asof_forward
from pitchside.operators.topk import top_k_with_ties


def _random_dates(rng: random.Random, n: int, start: dt.date, span_days: int, null_share: float):
    out = []
    for _ in range(n):
        if rng.random() < null_share:
            out.append(None)
        else:
            out.append(start + dt.timedelta(days=rng.randrange(span_days)))
    return out


def _brute_force(lefts, rights):
    pairs = {}
    for lid, ld in lefts:
        if ld is None:
            continue
        cands = [(rd, rid) for rid, rd in rights if rd is not None and rd >= ld]
        if cands:
            pairs[lid] = min(cands)[1]
    return pairs


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_asof_forward_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    start = dt.date(2023, 1, 1)
    # Right dates cluster in a few months, leaving whole months empty.
    right_dates = _random_dates(rng, 60, start, 40, 0.1) + _random_dates(
        rng, 40, start + dt.timedelta(days=200), 30, 0.1
    )
    rights = [(rng.randrange(10**9), d) for d in right_dates]
    lefts = [(i, d) for i, d in enumerate(_random_dates(rng, 400, start - dt.timedelta(days=20), 320, 0.05))]
    left_df = spark.createDataFrame(lefts, "lid long, ld date")
    right_df = spark.createDataFrame(rights, "rid long, rd date")
    got = asof_forward(left_df, "ld", right_df, "rd", "rid", "match", how="left").collect()
    assert len(got) == len(lefts)
    expected = _brute_force(lefts, rights)
    assert {r.lid: r.match for r in got if r.match is not None} == expected


def test_asof_forward_with_no_right_rows(spark):
    left_df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "lid long, ld date")
    right_df = spark.createDataFrame([], "rid long, rd date")
    got = asof_forward(left_df, "ld", right_df, "rd", "rid", "match").collect()
    assert [(r.lid, r.match) for r in got] == [(1, None)]


def test_asof_forward_by_group(spark):
    left_df = spark.createDataFrame(
        [(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 1))], "lid long, g string, ld date"
    )
    right_df = spark.createDataFrame(
        [(10, "a", dt.date(2024, 3, 1)), (11, "b", dt.date(2024, 1, 2)), (12, "a", dt.date(2024, 5, 1))],
        "rid long, g string, rd date",
    )
    got = asof_forward(left_df, "ld", right_df, "rd", "rid", "match", by=["g"]).collect()
    assert {r.lid: r.match for r in got} == {1: 10, 2: 11}


def test_asof_plan_has_no_nested_loop_join(spark):
    left_df = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "lid long, ld date")
    right_df = spark.createDataFrame([(10, dt.date(2024, 1, 2))], "rid long, rd date")
    plan = (
        asof_forward(left_df, "ld", right_df, "rd", "rid", "match")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "NestedLoopJoin" not in plan


@pytest.mark.parametrize("k", [1, 3, 10])
def test_top_k_with_ties_equals_rank(spark, k):
    rng = random.Random(k)
    rows = [(i, rng.choice([None, 1, 1, 2, 3, 3, 3, 5, 8])) for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v long")
    got = {r.id: r.rank for r in top_k_with_ties(df, "v", k).collect()}
    values = [v for _, v in rows if v is not None]
    expected = {}
    for i, v in rows:
        if v is None:
            continue
        rank = 1 + sum(1 for w in values if w > v)
        if rank <= k:
            expected[i] = rank
    assert got == expected


def test_top_k_of_nothing(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert top_k_with_ties(df, "v", 10).count() == 0


_day = st.one_of(st.none(), st.integers(min_value=0, max_value=400))


@settings(max_examples=12, deadline=None)
@given(
    st.lists(_day, min_size=0, max_size=60),
    st.lists(st.tuples(st.integers(min_value=1, max_value=10**6), _day), min_size=0, max_size=40),
)
def test_asof_forward_property(spark, left_days, right_rows):
    base = dt.date(2023, 6, 1)

    def day(n):
        return None if n is None else base + dt.timedelta(days=n)

    lefts = [(i, day(n)) for i, n in enumerate(left_days)]
    rights = [(rid, day(n)) for rid, n in right_rows]
    left_df = spark.createDataFrame(lefts, "lid long, ld date")
    right_df = spark.createDataFrame(rights, "rid long, rd date")
    got = asof_forward(left_df, "ld", right_df, "rd", "rid", "match").collect()
    assert sorted(r.lid for r in got) == [i for i, _ in lefts]
    assert {r.lid: r.match for r in got if r.match is not None} == _brute_force(lefts, rights)


def test_asof_refuses_timestamps(spark):
    rows = spark.sql("select timestamp '2024-01-01 10:00:00' as t, 1L as id")
    with pytest.raises(TypeError, match="must be a date"):
        asof_forward(rows, "t", rows, "t", "id", "match")
