"""Streaks, opponents and next-match results on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pitchside.plans import matches as M
from pitchside.plans import training as T
from pitchside.schemas import MATCHES
from pitchside.sources.catalog import read_table
from tests import golden
from tests.oracle import rows_of, run_sql, same_rows


def _season(spark, rows):
    """Matches from (id, team, day of January or None, goals for, goals against, opponent)."""
    return spark.createDataFrame(
        [(i, t, day and dt.date(2024, 1, day), a, b, o) for i, t, day, a, b, o in rows], MATCHES
    )


def test_team_streaks(spark):
    scores = [(1, 0), (2, 0), (1, 1), (3, 1), (0, 2), (None, 1), (1, 1)]
    rows = [(i, 1, i + 1, a, b, None) for i, (a, b) in enumerate(scores)]
    rows += [(21, 2, 5, 1, 0, None), (20, 2, 5, 0, 1, None), (30, None, 5, 1, 0, None), (31, 3, None, 1, 0, None)]
    teams = spark.createDataFrame([(1, "Alpha")], "id long, name string")
    found = {r.team_id: tuple(r)[1:] for r in M.team_streaks(_season(spark, rows), teams).collect()}
    assert found == {1: ("Alpha", 2, 4, "Empatado", 2), 2: (None, 1, 1, "Ganado", 1)}


def test_team_streaks_equal_sql(spark, data_dir):
    root = f"{data_dir}/odd"
    found = M.team_streaks(read_table(spark, root, "matches"), read_table(spark, root, "teams"))
    columns, expected = run_sql(root, M.TEAM_STREAKS_SQL)
    assert found.columns == columns and same_rows(rows_of(found), expected) is None


def test_opponents_in_any_form(spark):
    names = ["León", " LEÓN ", "Leon", "león ", None, "  "]
    rows = [(i, 1, 1, i, 1, name) for i, name in enumerate(names)]
    found = {r.opponent: tuple(r)[1:] for r in M.opponent_results_unicode(_season(spark, rows)).collect()}
    assert found == {"león": (3, 1, 1, 1, 4, 3), "leon": (1, 1, 0, 0, 2, 1), "": (1, 1, 0, 0, 5, 1)}


def test_sessions_are_not_shuffled_by_match(spark, tmp_path):
    root = golden.write_season(spark, str(tmp_path / "s"))
    tables = [read_table(spark, root, t) for t in ("attendance", "trainings", "matches", "callups")]
    plan = T._session_results(tables[1], tables[2])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(match_id" not in plan and "BroadcastNestedLoopJoin" not in plan
