"""Plan shape of every report: no Python in the plan, nested-loop joins only
against one-row aggregates, filters and column pruning in the scans, and
results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from pitchside import runs
from pitchside.plans import players as P
from pitchside.sources.catalog import read_table
from tests.oracle import rows_of, same_rows

REPORTS = [
    "match_outcomes", "outcome_summary", "results_by_date", "goals_by_date", "team_totals",
    "team_outcome_summary", "team_kpis", "rating_by_outcome", "match_squad_summary",
    "match_action_counts", "team_action_counts", "goal_events", "player_action_counts",
    "player_season_stats", "player_match_minutes", "player_match_log", "top_scorers",
    "uncalled_players_with_minutes", "player_team_callups", "player_season_globals",
    "training_next_match", "trainings_without_next_match", "training_outcome_detail",
    "training_by_outcome", "player_training_by_outcome", "attendance_by_training",
    "training_load_by_date", "player_workload_ratio", "team_training_effect",
    "player_pair_results", "season_kpis", "chart_series", "player_season_stats_display",
]


def _physical(df):
    plan = df._jdf.queryExecution().executedPlan()
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.executedPlan()
    return plan


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _is_one_row(plan) -> bool:
    """True if the plan is a whole-table aggregate (one row), under projections and exchanges."""
    node = plan
    while True:
        name = node.nodeName()
        if name == "HashAggregate" or name == "ObjectHashAggregate" or name == "SortAggregate":
            return node.groupingExpressions().isEmpty()
        if node.children().size() != 1:
            return False
        node = node.children().apply(0)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, data_dir, name):
    df = getattr(runs, name)(spark, f"{data_dir}/sf0.01")
    text = _physical(df).toString()
    assert "Python" not in text
    for node in _nodes(_physical(df)):
        if node.nodeName() == "BroadcastNestedLoopJoin":
            build = node.right() if "Right" in node.buildSide().toString() else node.left()
            assert _is_one_row(build), f"{name}: nested-loop join against more than one row"
        if node.nodeName() == "CartesianProduct":
            raise AssertionError(f"{name}: cartesian product")


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    text = _physical(runs.player_action_counts(spark, f"{data_dir}/sf0.01")).toString()
    assert "PushedFilters: [In(action" in text or "PushedFilters: [IsNotNull(player_id), In(action" in text
    assert "ReadSchema: struct<player_id:bigint,action:string>" in text


def test_season_globals_scan_attendance_once(spark, data_dir):
    df = runs.player_season_globals(spark, f"{data_dir}/sf0.01")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("attended:double") == 1


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/odd"
    names = ("players", "match_minutes", "match_actions", "callups", "matches")
    tables = [read_table(spark, root, n) for n in names]
    once = P.player_season_stats(*tables)
    scattered = P.player_season_stats(*[t.repartition(13) for t in tables])
    single = P.player_season_stats(*[t.coalesce(1) for t in tables])
    base = rows_of(once)
    assert same_rows(rows_of(scattered), base) is None
    assert same_rows(rows_of(single), base) is None
