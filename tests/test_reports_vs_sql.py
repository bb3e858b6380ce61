"""Each report against the DuckDB SQL that states it, over the same tables.

Runs on the sf0.01 tables and on the odd tables, which carry nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from pitchside import runs
from pitchside.plans import audit, display, injuries, matches, players, rivals, season, team_pages, training
from pitchside.streaming import alerts
from tests.oracle import rows_of, run_sql, same_rows

CASES = {
    "match_outcomes": (runs.match_outcomes, matches.MATCH_OUTCOMES_SQL),
    "outcome_summary": (runs.outcome_summary, matches.OUTCOME_SUMMARY_SQL),
    "outcome_summary_unknown": (runs.outcome_summary_unknown, matches.OUTCOME_SUMMARY_UNKNOWN_SQL),
    "results_by_date": (runs.results_by_date, matches.RESULTS_BY_DATE_SQL),
    "goals_by_date": (runs.goals_by_date, matches.GOALS_BY_DATE_SQL),
    "team_totals": (runs.team_totals, matches.TEAM_TOTALS_SQL),
    "team_outcome_summary": (runs.team_outcome_summary, matches.TEAM_OUTCOME_SUMMARY_SQL),
    "team_kpis": (runs.team_kpis, matches.TEAM_KPIS_SQL),
    "rating_by_outcome": (runs.rating_by_outcome, matches.RATING_BY_OUTCOME_SQL),
    "match_squad_summary": (runs.match_squad_summary, matches.MATCH_SQUAD_SUMMARY_SQL),
    "match_action_counts": (runs.match_action_counts, matches.MATCH_ACTION_COUNTS_SQL),
    "team_action_counts": (runs.team_action_counts, matches.TEAM_ACTION_COUNTS_SQL),
    "opponent_results": (runs.opponent_results, matches.OPPONENT_RESULTS_SQL),
    "player_form_by_month": (runs.player_form_by_month, players.PLAYER_FORM_BY_MONTH_SQL),
    "goal_events": (runs.goal_events, players.GOAL_EVENTS_SQL),
    "player_action_counts": (runs.player_action_counts, players.PLAYER_ACTION_COUNTS_SQL),
    "player_season_stats": (runs.player_season_stats, players.PLAYER_SEASON_STATS_SQL),
    "player_season_stats_all_minutes": (
        runs.player_season_stats_all_minutes,
        players.PLAYER_SEASON_STATS_ALL_MINUTES_SQL,
    ),
    "player_match_minutes": (runs.player_match_minutes, players.PLAYER_MATCH_MINUTES_SQL),
    "player_match_log": (runs.player_match_log, players.PLAYER_MATCH_LOG_SQL),
    "top_scorers": (runs.top_scorers, players.TOP_SCORERS_SQL),
    "uncalled_players_with_minutes": (
        runs.uncalled_players_with_minutes,
        players.UNCALLED_PLAYERS_WITH_MINUTES_SQL,
    ),
    "player_team_callups": (runs.player_team_callups, players.PLAYER_TEAM_CALLUPS_SQL),
    "player_season_globals": (runs.player_season_globals, players.PLAYER_SEASON_GLOBALS_SQL),
    "training_next_match": (runs.training_next_match, training.TRAINING_NEXT_MATCH_SQL),
    "trainings_without_next_match": (
        runs.trainings_without_next_match,
        training.TRAININGS_WITHOUT_NEXT_MATCH_SQL,
    ),
    "training_outcome_detail": (runs.training_outcome_detail, training.TRAINING_OUTCOME_DETAIL_SQL),
    "training_by_outcome": (runs.training_by_outcome, training.TRAINING_BY_OUTCOME_SQL),
    "player_training_by_outcome": (
        runs.player_training_by_outcome,
        training.PLAYER_TRAINING_BY_OUTCOME_SQL,
    ),
    "attendance_by_training": (runs.attendance_by_training, training.ATTENDANCE_BY_TRAINING_SQL),
    "training_load_by_date": (runs.training_load_by_date, training.TRAINING_LOAD_BY_DATE_SQL),
    "season_kpis": (runs.season_kpis, season.SEASON_KPIS_SQL),
    "chart_series": (runs.chart_series, season.CHART_SERIES_SQL),
    "player_workload_ratio": (runs.player_workload_ratio, training.PLAYER_WORKLOAD_RATIO_SQL),
    "team_training_effect": (runs.team_training_effect, training.TEAM_TRAINING_EFFECT_SQL),
    "player_pair_results": (runs.player_pair_results, players.PLAYER_PAIR_RESULTS_SQL),
    "matches_to_injury": (runs.matches_to_injury, injuries.MATCHES_TO_INJURY_SQL),
    "injuries_by_workload": (runs.injuries_by_workload, injuries.INJURIES_BY_WORKLOAD_SQL),
    "goal_responses": (runs.goal_responses, rivals.GOAL_RESPONSES_SQL),
    "stream_absence_alerts": (runs.stream_absence_alerts, alerts.ABSENCE_ALERTS_SQL),
    "order_report": (runs.order_report, players.ORDERED_MATCH_MINUTES_SQL),
    "season_data_audit": (runs.season_data_audit, audit.SEASON_DATA_AUDIT_SQL),
    "team_pages_run": (runs.team_pages_run, team_pages.TEAM_PAGE_ROWS_SQL),
    "outcome_summary_display": (runs.outcome_summary_display, display.OUTCOME_SUMMARY_DISPLAY_SQL),
    "player_season_stats_display": (
        runs.player_season_stats_display,
        display.PLAYER_SEASON_STATS_DISPLAY_SQL,
    ),
    "training_outcome_detail_display": (
        runs.training_outcome_detail_display,
        display.TRAINING_OUTCOME_DETAIL_DISPLAY_SQL,
    ),
    "player_season_globals_display": (
        runs.player_season_globals_display,
        display.PLAYER_SEASON_GLOBALS_DISPLAY_SQL,
    ),
    "team_totals_display": (runs.team_totals_display, display.TEAM_TOTALS_DISPLAY_SQL),
    "results_by_date_display": (runs.results_by_date_display, display.RESULTS_BY_DATE_DISPLAY_SQL),
    "player_match_minutes_display": (
        runs.player_match_minutes_display,
        display.PLAYER_MATCH_MINUTES_DISPLAY_SQL,
    ),
    "season_kpis_display": (runs.season_kpis_display, display.SEASON_KPIS_DISPLAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, data_dir, folder, name):
    run, sql = CASES[name]
    root = f"{data_dir}/{folder}"
    df = run(spark, root)
    cols, expected = run_sql(root, sql)
    assert df.columns == cols, f"{name}: columns {df.columns} != {cols}"
    problem = same_rows(rows_of(df), expected)
    assert problem is None, f"{name} on {folder}: {problem}"
