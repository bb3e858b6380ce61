"""Every report on the hand-made season, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchside.plans import display
from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.plans import season as S
from pitchside.plans import training as T
from tests import golden
from tests.oracle import rows_of, same_rows


@pytest.fixture(scope="module")
def t(spark):
    return golden.season(spark)


def stats(t, **kw):
    return P.player_season_stats(
        t["players"], t["match_minutes"], t["match_actions"], t["callups"], t["matches"], **kw
    )


def detail(t):
    return T.training_outcome_detail(
        t["attendance"], t["trainings"], t["matches"], t["callups"], t["players"]
    )


def by_outcome(t):
    return T.training_by_outcome(
        t["attendance"], t["trainings"], t["matches"], t["callups"], t["players"]
    )


def check(df, cols, expected, rel=1e-4):
    got = rows_of(df.select(*cols))
    problem = same_rows(got, expected, rel=rel)
    assert problem is None, f"{problem}; got {sorted(got, key=str)}"


def test_match_outcomes(t):
    check(
        M.match_outcomes(t["matches"]),
        ["id", "outcome"],
        [(10, "Ganado"), (11, "Perdido"), (12, "Empatado"), (13, "Empatado")],
    )


def test_outcome_summary(t):
    check(
        M.outcome_summary(t["matches"]),
        ["outcome", "matches"],
        [("Empatado", 2), ("Ganado", 1), ("Perdido", 1)],
    )


def test_outcome_summary_with_unknown_label(t):
    check(
        M.outcome_summary(t["matches"], unknown_label="Sin resultado"),
        ["outcome", "matches"],
        [("Empatado", 1), ("Ganado", 1), ("Perdido", 1), ("Sin resultado", 1)],
    )


def test_next_match_pairs_lowest_id_on_the_same_day(t):
    check(
        T.training_next_match(t["trainings"], t["matches"]),
        ["training_id", "match_id"],
        [(100, 10), (101, 11)],
    )
    check(
        T.trainings_without_next_match(t["trainings"], t["matches"]),
        ["training_id"],
        [(102,), (103,)],
    )


MEASURES = [
    "name",
    "total_minutes",
    "minutes_pct",
    "goals",
    "assists",
    "injuries",
    "yellow_cards",
    "goals_conceded",
    "avg_rating",
    "callups",
    "matches_played",
]


def test_player_season_stats_callup_rule(t):
    check(
        stats(t),
        MEASURES,
        [
            ("Ana", 82, 100 * 82 / 248, 2, 1, 0, 1, 0, 7.5, 2, 2),
            ("Bea", 62, 25.0, 0, 0, 1, 0, 1, 6.0, 2, 2),
            ("Cris", 0, 0.0, 0, 0, 0, 0, 0, 0.0, 0, 0),
            ("Dani", 0, 0.0, 0, 0, 0, 0, 0, 0.0, 0, 0),
        ],
    )


def test_player_season_stats_without_callup_rule(t):
    rows = {r["name"]: r for r in stats(t, require_callup=False).collect()}
    cris = rows["Cris"]
    assert (cris.total_minutes, cris.minutes_pct, cris.goals, cris.callups, cris.matches_played) == (
        31,
        12.5,
        1,
        0,
        1,
    )
    assert rows["Dani"].shirt_number == 0


def test_player_season_stats_display(t):
    rows = {r["name"]: r for r in display.player_season_stats_display(stats(t)).collect()}
    assert rows["Ana"].minutes_pct == "33.06 %"
    assert rows["Ana"].total_minutes == "82.00"
    assert rows["Bea"].alias == "0"
    assert rows["Dani"].shirt_number == 0


DETAIL = ["name", "attended_pct", "rpe", "attitude", "rating", "outcome"]
DETAIL_ROWS = [
    ("Ana", 100.0, 7.0, 4.0, 8.0, "Gana"),
    ("Bea", 0.0, None, None, 6.0, "Gana"),
    ("Ana", 100.0, 8.0, 5.0, 7.0, "Pierde"),
    ("Cris", 100.0, 6.0, 3.0, None, "Pierde"),
    ("Ana", 0.0, None, None, None, "Empata"),
    ("Bea", 100.0, 5.0, 2.0, None, "Empata"),
]


def test_training_outcome_detail(t):
    check(detail(t), DETAIL, DETAIL_ROWS)


def test_training_by_outcome(t):
    check(
        by_outcome(t),
        ["outcome", "avg_attended_pct", "avg_rpe", "avg_attitude"],
        [("Empata", 50.0, 5.0, 2.0), ("Gana", 50.0, 7.0, 4.0), ("Pierde", 100.0, 7.0, 4.0)],
    )


def test_player_season_globals(t):
    check(
        P.player_season_globals(t["players"], t["match_minutes"], t["attendance"]),
        ["name", "minutes_played", "attendance_pct", "avg_rpe", "avg_attitude"],
        [
            ("Ana", 87, 200 / 3, 7.5, 4.5),
            ("Bea", 62, 50.0, 5.0, 2.0),
            ("Cris", 31, 100.0, 6.0, 3.0),
            ("Dani", 0, 0.0, 0.0, 0.0),
        ],
    )


def test_team_totals(t):
    check(
        M.team_totals(t["matches"], t["teams"]),
        ["name", "matches", "goals_for", "goals_against"],
        [("Alpha", 2, 2, 4), ("Beta", 1, 1, 1), (None, 1, 0, 2)],
    )


def test_results_by_date_display(t):
    check(
        display.results_by_date_display(M.results_by_date(t["matches"])),
        ["match_date", "goals_for", "goals_against"],
        [
            (dt.date(2024, 1, 6), "2.00", "1.00"),
            (dt.date(2024, 1, 13), "0.00", "3.00"),
            (dt.date(2024, 1, 13), "1.00", "1.00"),
            (dt.date(2024, 1, 20), "nan", "2.00"),
        ],
    )


def test_player_match_minutes(t):
    check(
        P.player_match_minutes(t["match_minutes"], t["players"], t["matches"]),
        ["name", "match_id", "minutes"],
        [("Ana", 10, 62), ("Ana", 11, 20), ("Bea", 10, 62), ("Bea", 11, 0), ("Cris", 12, 31)],
    )


def test_season_kpis(t):
    check(
        S.season_kpis(t["matches"], t["callups"], t["attendance"]),
        ["total_matches", "total_goals_for", "total_callups", "avg_rating", "avg_rpe", "avg_attitude"],
        [(4, 3, 4, 7.0, 6.5, 3.5)],
    )


def test_chart_series_has_one_row_per_chart_and_source_row(t):
    charts = S.chart_series(
        M.outcome_summary(t["matches"]),
        stats(t),
        M.team_totals(t["matches"], t["teams"]),
        by_outcome(t),
    )
    rows = charts.collect()
    assert len(rows) == 3 + 20 + 6 + 9
    pct = {r.category: r.value for r in rows if r.chart.startswith("Porcentaje")}
    assert pct["Ana"] == 33.06
    team_rows = [r for r in rows if r.chart == "Goles a favor por equipo"]
    assert sorted((r.category is None, r.value) for r in team_rows) == [
        (False, 1.0),
        (False, 2.0),
        (True, 0.0),
    ]


def test_null_match_id_callup_matches_a_session_without_next_match(spark):
    t = golden.season(spark, callups=golden.CALLUPS + [(5, None, 1, 9.0)])
    rows = [r for r in detail(t).collect() if r.training_id == 102]
    assert [(r.name, r.rating) for r in rows] == [("Ana", 9.0)]


def test_repeated_callup_fans_out_detail_rows(spark):
    t = golden.season(spark, callups=golden.CALLUPS + [(6, 10, 1, 4.0)])
    assert detail(t).count() == 7
    # The grouped means weigh each detail row once, as the detail rows do.
    check(
        by_outcome(t),
        ["outcome", "avg_attended_pct", "avg_rpe", "avg_attitude"],
        [
            ("Empata", 50.0, 5.0, 2.0),
            ("Gana", 100 * 2 / 3, 7.0, 4.0),
            ("Pierde", 100.0, 7.0, 4.0),
        ],
    )


def test_attendance_given_as_percentages_reads_the_same(spark):
    scaled = [(a, p, x * 100, r, s) for a, p, x, r, s in golden.ATTENDANCE]
    t = golden.season(spark, attendance=scaled)
    check(detail(t), DETAIL, DETAIL_ROWS)
    check(
        by_outcome(t),
        ["outcome", "avg_attended_pct"],
        [("Empata", 50.0), ("Gana", 50.0), ("Pierde", 100.0)],
    )
    check(
        P.player_season_globals(t["players"], t["match_minutes"], t["attendance"]),
        ["name", "attendance_pct"],
        [("Ana", 200 / 3), ("Bea", 50.0), ("Cris", 100.0), ("Dani", 0.0)],
    )


def test_empty_matches(spark):
    t = golden.season(spark, matches=[])
    assert M.outcome_summary(t["matches"]).count() == 0
    assert M.team_totals(t["matches"], t["teams"]).count() == 0
    assert {r.minutes_pct for r in stats(t).collect()} == {0.0}
    assert {r.outcome for r in detail(t).collect()} == {"Empata"}


def test_session_crosses_an_empty_month(spark):
    t = golden.season(spark, trainings=golden.TRAININGS + [(104, golden.d("2023-11-15"), None)])
    check(
        T.training_next_match(t["trainings"], t["matches"]),
        ["training_id", "match_id"],
        [(100, 10), (101, 11), (104, 10)],
    )


def test_means_use_the_shown_two_decimal_values(spark):
    att = [
        (100, 1, 1.0, 1.004, 4.0),
        (100, 2, 0.0, 1.004, None),
        (101, 1, 1.0, 8.0, 5.0),
        (101, 3, 1.0, 6.0, 3.0),
        (102, 1, 0.0, None, None),
        (103, 2, 1.0, 5.0, 2.0),
    ]
    t = golden.season(spark, attendance=att)
    rows = {r.outcome: r for r in by_outcome(t).collect()}
    assert rows["Gana"].avg_rpe == pytest.approx(1.0, abs=1e-12)
