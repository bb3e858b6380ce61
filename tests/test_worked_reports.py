"""Reports on the hand-made season with events booked to matches, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pitchside.operators.ordering import numbered
from pitchside.plans import audit
from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.plans import training as T
from pitchside.sources.sink import published
from tests import golden
from tests.golden import d
from tests.oracle import rows_of, same_rows

# Made-up events: (player, code, match).
EVENTS = [
    (1, "gol", 10),
    (1, "gol", 10),
    (1, "Gol", 10),
    (1, "asistencia", 11),
    (1, "roja", 11),
    (2, "gol_encajado", 10),
    (2, "lesion", None),
    (3, "gol", 12),
    (None, "gol", 13),
]


@pytest.fixture(scope="module")
def t(spark):
    return golden.season(spark, match_actions=[(p, a, m, None, None) for p, a, m in EVENTS])


def check(df, expected):
    found = rows_of(df)
    problem = same_rows(found, expected)
    assert problem is None, f"{problem}; got {sorted(found, key=str)}"


def test_team_figures(t):
    check(
        M.team_kpis(t["matches"], t["callups"], t["teams"]),
        [(1, "Alpha", 2, 2, 4, 7.0), (2, "Beta", 1, 1, 0, None), (9, None, 1, 0, 0, None)],
    )
    check(
        M.team_action_counts(t["match_actions"], t["matches"], t["teams"]),
        [(1, "Alpha", 2, 1, 0, 0, 1), (2, "Beta", 1, 0, 0, 0, 0), (9, None, 1, 0, 0, 0, 0)],
    )


def test_match_figures(t):
    check(M.rating_by_outcome(t["callups"], t["matches"]), [("Ganado", 2, 2, 7.0), ("Perdido", 2, 1, 7.0)])
    check(
        M.match_squad_summary(t["matches"], t["callups"], t["match_minutes"]),
        [(10, 2, 2, 7.0, 124, 2), (11, 2, 1, 7.0, 20, 2), (12, 0, 0, None, 31, 1), (13, 0, 0, None, 0, 0)],
    )
    check(
        M.match_action_counts(t["match_actions"]),
        [(10, 2, 0, 0, 0, 1), (11, 0, 1, 0, 0, 0), (12, 1, 0, 0, 0, 0), (13, 1, 0, 0, 0, 0)],
    )
    check(
        M.goals_by_date(t["matches"]),
        [(d("2024-01-06"), 1, 1, 2, 1), (d("2024-01-13"), 2, 2, 1, 4), (d("2024-01-20"), 1, 0, 0, 2)],
    )


def test_opponents(spark):
    names = ["Rival  FC", " rival fc ", "Otro", " "]
    rows = [(*row[:5], name) for row, name in zip(golden.MATCHES, names, strict=True)]
    check(
        M.opponent_results(golden.season(spark, matches=rows)["matches"]),
        [("rival fc", 2, 1, 1, 0, 2, 4), ("otro", 1, 0, 0, 1, 1, 1)],
    )


def test_player_figures(t):
    goals = P.goal_events(t["match_actions"]).select("player_id", "match_id")
    check(goals, [(1, 10), (1, 10), (3, 12), (None, 13)])
    check(
        P.player_match_log(t["callups"], t["match_minutes"], t["match_actions"]),
        [
            (1, 10, 1, 8.0, 62, 2, 0, 0, 0, 0),
            (1, 11, 1, 7.0, 20, 0, 1, 0, 0, 0),
            (2, 10, 1, 6.0, 62, 0, 0, 0, 0, 1),
            (2, 11, 1, None, 0, 0, 0, 0, 0, 0),
            (3, 12, 0, None, 31, 1, 0, 0, 0, 0),
        ],
    )
    january = d("2024-01-01")
    check(
        P.player_form_by_month(t["callups"], t["match_minutes"], t["match_actions"], t["matches"]),
        [(1, january, 2, 82, 2, 1, 2, 7.5), (2, january, 2, 62, 0, 0, 2, 6.0), (3, january, 1, 31, 1, 0, 0, None)],
    )
    check(P.player_team_callups(t["callups"], t["matches"], t["teams"]), [(1, 1, "Alpha", 2, 2), (2, 1, "Alpha", 2, 2)])
    check(P.uncalled_players_with_minutes(t["players"], t["match_minutes"], t["callups"]), [(3, "Cris", 1, 31)])


def test_training_load(t):
    check(
        T.attendance_by_training(t["trainings"], t["attendance"]),
        [
            (100, d("2024-01-04"), 2, 0.5, 7.0, 4.0),
            (101, d("2024-01-13"), 2, 1.0, 7.0, 4.0),
            (102, d("2024-01-25"), 1, 0.0, None, None),
            (103, None, 1, 1.0, 5.0, 2.0),
        ],
    )
    check(
        T.training_load_by_date(t["trainings"], t["attendance"]),
        [(d("2024-01-04"), 1, 2, 7.0, 4.0), (d("2024-01-13"), 1, 2, 7.0, 4.0), (d("2024-01-25"), 1, 1, None, None)],
    )


def test_pairs_of_players(spark):
    more = [(1, 13, 5), (3, 13, None), (3, 13, 9), (1, 99, 10), (2, 99, 10), (None, 13, 3)]
    t = golden.season(spark, match_minutes=golden.MATCH_MINUTES + more)
    check(P.player_pair_results(t["match_minutes"], t["matches"]), [(1, 2, 2, 1, 1, 0), (1, 3, 1, 0, 0, 1)])


def test_workload_ratio(spark):
    first = d("2024-01-01")
    day = lambda n: first + dt.timedelta(days=n)
    trainings = [(0, day(0), None), (1, day(0), None), (6, day(6), None), (7, day(7), None)]
    trainings += [(27, day(27), None), (28, day(28), None), (50, None, None)]
    loads = [(0, 1, 1.0), (1, 1, 3.0), (6, 1, 5.0), (7, 1, None), (27, 1, 6.0), (28, 1, 8.0)]
    loads += [(50, 1, 9.0), (99, 1, 9.0), (0, None, 9.0), (28, 2, 4.0)]
    t = golden.season(spark, trainings=trainings, attendance=[(s, p, 1.0, rpe, None) for s, p, rpe in loads])
    check(
        T.player_workload_ratio(t["attendance"], t["trainings"]),
        [
            (1, day(0), 4.0, 4.0, 1.0, None),
            (1, day(6), 5.0, 9.0, 2.25, None),
            (1, day(7), 0.0, 5.0, 2.25, None),
            (1, day(27), 6.0, 6.0, 3.75, 1.6),
            (1, day(28), 8.0, 14.0, 4.75, 14 / 4.75),
            (2, day(28), 4.0, 4.0, 1.0, None),
        ],
    )


def test_training_effect_per_team(spark, t):
    effect = lambda t: T.team_training_effect(t["attendance"], t["trainings"], t["callups"], t["matches"])
    check(
        effect(t),
        [
            (1, "attended", 3, 0.5, 1.0, None, 0.75**0.5),
            (1, "rpe", 2, 7.0, 8.0, None, -1.0),
            (1, "attitude", 2, 4.0, 5.0, None, -1.0),
        ],
    )
    # Measures that never change, or that one row has, correlate with nothing.
    same = golden.season(spark, attendance=[(100, 1, 1.0, 7.0, 4.0), (101, 1, 1.0, 7.0, None), (100, 100, 0.0, 1.0, 1.0)])
    check(
        effect(same),
        [(1, "attended", 2, 1.0, 1.0, None, None), (1, "rpe", 2, 7.0, 7.0, None, None), (1, "attitude", 1, 4.0, None, None, None)],
    )


def test_audit_counts_and_sets_aside(spark, tmp_path):
    callups = golden.CALLUPS + [(5, 10, 1, 4.0), (6, None, 1, None), (7, None, 1, None)]
    events = [(p, a, m, None, None) for p, a, m in EVENTS]
    tables = golden.season(spark, callups=callups, match_actions=events)
    found = rows_of(audit.season_data_audit(spark, tables, str(tmp_path)))
    assert len(found) == 27
    assert sorted(row for row in found if row[3]) == [
        ("callups", "*", "repeated", 1),
        ("callups", "match_id", "missing", 2),
        ("match_actions", "*", "repeated", 1),
        ("match_actions", "action", "uncounted", 2),
        ("match_actions", "match_id", "missing", 1),
        ("match_actions", "player_id", "missing", 1),
        ("match_minutes", "*", "repeated", 1),
        ("match_minutes", "match_id", "missing", 1),
        ("matches", "goals_for", "missing", 1),
        ("matches", "team_id", "unknown", 1),
        ("trainings", "training_date", "missing", 1),
    ]
    # The match without a team also lacks a score, and is set aside once.
    aside = spark.read.parquet(published(spark, str(tmp_path), "matches")).collect()
    assert [(row.id, len(row.failed)) for row in aside] == [(13, 2)]
    assert spark.read.parquet(published(spark, str(tmp_path), "match_actions")).count() == 5


def test_places_run_on_across_files(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 7 as a", "id as b")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered(rows, "a", "b").write.parquet(str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(Path(tmp_path / "out").glob("*.parquet"))
    found = [tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()]
    expected = sorted((i % 7, i) for i in range(1000))
    assert len(files) > 1 and found == [(n, *row) for n, row in enumerate(expected, 1)]
    assert numbered(rows.limit(0), "a").count() == 0
