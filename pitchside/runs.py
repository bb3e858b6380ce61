"""Job entry points: each report run over the season tables in a folder.

Every function here takes a SparkSession and the folder holding the tables
(``<root>/<table>.parquet``), binds the tables it needs with their declared
schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pitchside.operators.joins import tasks_for
from pitchside.operators.ordering import numbered
from pitchside.plans import (
    audit,
    control_totals,
    dashboard,
    display,
    exertion,
    injuries,
    lineups,
    repair,
    rivals,
    team_pages,
)
from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.plans import season as S
from pitchside.plans import training as T
from pitchside.schemas import SEASON_TABLES
from pitchside.sources import catalog as catalog_src
from pitchside.sources import changes, sink, snapshot, versions
from pitchside.sources.catalog import read_table
from pitchside.streaming import alerts
from pitchside.streaming import reports as streams


class _Tables:
    """The season tables of one folder, each bound once per job call."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._bound: dict[str, DataFrame] = {}

    def __call__(self, *names: str) -> list[DataFrame]:
        for n in names:
            if n not in self._bound:
                self._bound[n] = read_table(self.spark, self.root, n)
        return [self._bound[n] for n in names]


def _t(spark: SparkSession, root: str | _Tables, *names: str) -> list[DataFrame]:
    tables = root if isinstance(root, _Tables) else _Tables(spark, root)
    return tables(*names)


# Matches and teams.


def match_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return M.match_outcomes(*_t(spark, root, "matches"))


def outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.outcome_summary(*_t(spark, root, "matches"))


def outcome_summary_unknown(spark: SparkSession, root: str) -> DataFrame:
    return M.outcome_summary(*_t(spark, root, "matches"), unknown_label="Sin resultado")


def results_by_date(spark: SparkSession, root: str) -> DataFrame:
    return M.results_by_date(*_t(spark, root, "matches"))


def goals_by_date(spark: SparkSession, root: str) -> DataFrame:
    return M.goals_by_date(*_t(spark, root, "matches"))


def team_totals(spark: SparkSession, root: str) -> DataFrame:
    return M.team_totals(*_t(spark, root, "matches", "teams"))


def team_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.team_outcome_summary(*_t(spark, root, "matches", "teams"))


def team_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.team_kpis(*_t(spark, root, "matches", "callups", "teams"))


def rating_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return M.rating_by_outcome(*_t(spark, root, "callups", "matches"))


def match_squad_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.match_squad_summary(*_t(spark, root, "matches", "callups", "match_minutes"))


def match_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.match_action_counts(*_t(spark, root, "match_actions"))


def team_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return M.team_action_counts(*_t(spark, root, "match_actions", "matches", "teams"))


def opponent_results(spark: SparkSession, root: str) -> DataFrame:
    return M.opponent_results(*_t(spark, root, "matches"))


def opponent_results_unicode(spark: SparkSession, root: str) -> DataFrame:
    return M.opponent_results_unicode(*_t(spark, root, "matches"))


def team_streaks(spark: SparkSession, root: str) -> DataFrame:
    return M.team_streaks(*_t(spark, root, "matches", "teams"))


def goal_responses(spark: SparkSession, root: str) -> DataFrame:
    return rivals.goal_responses(*_t(spark, root, "match_actions", "matches", "teams"))


def opponent_misspellings(spark: SparkSession, root: str) -> DataFrame:
    return rivals.opponent_misspellings(opponent_results_unicode(spark, root))


# Players.


def player_form_by_month(spark: SparkSession, root: str) -> DataFrame:
    return P.player_form_by_month(
        *_t(spark, root, "callups", "match_minutes", "match_actions", "matches")
    )


def goal_events(spark: SparkSession, root: str) -> DataFrame:
    return P.goal_events(*_t(spark, root, "match_actions"))


def player_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.player_action_counts(*_t(spark, root, "match_actions"))


_STATS_TABLES = ("players", "match_minutes", "match_actions", "callups", "matches")


def player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.player_season_stats(*_t(spark, root, *_STATS_TABLES))


def player_season_stats_all_minutes(spark: SparkSession, root: str) -> DataFrame:
    return P.player_season_stats(*_t(spark, root, *_STATS_TABLES), require_callup=False)


def player_match_minutes(spark: SparkSession, root: str) -> DataFrame:
    return P.player_match_minutes(*_t(spark, root, "match_minutes", "players", "matches"))


def player_match_log(spark: SparkSession, root: str) -> DataFrame:
    return P.player_match_log(*_t(spark, root, "callups", "match_minutes", "match_actions"))


def top_scorers(spark: SparkSession, root: str) -> DataFrame:
    return P.top_scorers(*_t(spark, root, "match_actions", "players"))


def uncalled_players_with_minutes(spark: SparkSession, root: str) -> DataFrame:
    return P.uncalled_players_with_minutes(*_t(spark, root, "players", "match_minutes", "callups"))


def player_team_callups(spark: SparkSession, root: str) -> DataFrame:
    return P.player_team_callups(*_t(spark, root, "callups", "matches", "teams"))


def player_pair_results(spark: SparkSession, root: str) -> DataFrame:
    return P.player_pair_results(*_t(spark, root, "match_minutes", "matches"))


def player_goal_effect(spark: SparkSession, root: str) -> DataFrame:
    """Effects solved step by step; each step's tables are checkpointed in the shared folder."""
    shared_folder(spark, "player_goal_effect", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    return lineups.player_goal_effect(*_t(spark, root, "match_minutes", "matches"), save=lambda df: df.checkpoint())


def winning_player_groups(spark: SparkSession, root: str) -> DataFrame:
    return lineups.winning_player_groups(*_t(spark, root, "match_minutes", "matches"))


def player_season_globals(spark: SparkSession, root: str) -> DataFrame:
    return P.player_season_globals(*_t(spark, root, "players", "match_minutes", "attendance"))


# Training.

_DETAIL_TABLES = ("attendance", "trainings", "matches", "callups", "players")


def training_next_match(spark: SparkSession, root: str) -> DataFrame:
    return T.training_next_match(*_t(spark, root, "trainings", "matches"))


def trainings_without_next_match(spark: SparkSession, root: str) -> DataFrame:
    return T.trainings_without_next_match(*_t(spark, root, "trainings", "matches"))


def training_outcome_detail(spark: SparkSession, root: str) -> DataFrame:
    return T.training_outcome_detail(*_t(spark, root, *_DETAIL_TABLES))


def training_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return T.training_by_outcome(*_t(spark, root, *_DETAIL_TABLES))


def player_training_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return T.player_training_by_outcome(*_t(spark, root, *_DETAIL_TABLES))


def attendance_by_training(spark: SparkSession, root: str) -> DataFrame:
    return T.attendance_by_training(*_t(spark, root, "trainings", "attendance"))


def training_load_by_date(spark: SparkSession, root: str) -> DataFrame:
    return T.training_load_by_date(*_t(spark, root, "trainings", "attendance"))


def player_workload_ratio(spark: SparkSession, root: str) -> DataFrame:
    return T.player_workload_ratio(*_t(spark, root, "attendance", "trainings"))


def team_training_effect(spark: SparkSession, root: str) -> DataFrame:
    return T.team_training_effect(*_t(spark, root, "attendance", "trainings", "callups", "matches"))


# Injuries.


def matches_to_injury(spark: SparkSession, root: str) -> DataFrame:
    return injuries.matches_to_injury(*_t(spark, root, "players", "match_minutes", "match_actions", "matches"))


def injuries_by_workload(spark: SparkSession, root: str) -> DataFrame:
    tables = _Tables(spark, root)
    return injuries.injuries_by_workload(
        player_workload_ratio(spark, tables),
        *_t(spark, tables, "match_actions", "matches"),
        tasks=tasks_for(*_t(spark, tables, "attendance")),
    )


# Season figures and charts.


def season_kpis(spark: SparkSession, root: str) -> DataFrame:
    return S.season_kpis(*_t(spark, root, "matches", "callups", "attendance"))


def chart_series(spark: SparkSession, root: str) -> DataFrame:
    tables = _Tables(spark, root)
    return S.chart_series(
        outcome_summary(spark, tables),
        player_season_stats(spark, tables),
        team_totals(spark, tables),
        training_by_outcome(spark, tables),
    )


# Display forms.


def outcome_summary_display(spark: SparkSession, root: str) -> DataFrame:
    return display.outcome_summary_display(outcome_summary(spark, root))


def player_season_stats_display(spark: SparkSession, root: str) -> DataFrame:
    return display.player_season_stats_display(player_season_stats(spark, root))


def training_outcome_detail_display(spark: SparkSession, root: str) -> DataFrame:
    return display.training_outcome_detail_display(training_outcome_detail(spark, root))


def player_season_globals_display(spark: SparkSession, root: str) -> DataFrame:
    return display.player_season_globals_display(player_season_globals(spark, root))


def team_totals_display(spark: SparkSession, root: str) -> DataFrame:
    return display.team_totals_display(team_totals(spark, root))


def results_by_date_display(spark: SparkSession, root: str) -> DataFrame:
    return display.results_by_date_display(results_by_date(spark, root))


def player_match_minutes_display(spark: SparkSession, root: str) -> DataFrame:
    return display.player_match_minutes_display(player_match_minutes(spark, root))


def season_kpis_display(spark: SparkSession, root: str) -> DataFrame:
    return display.season_kpis_display(season_kpis(spark, root))


# Jobs that write: they keep their state in the cluster's shared checkpoint folder.


def shared_folder(spark: SparkSession, job: str, root: str) -> str:
    """``<spark.checkpoint.dir>/pitchside/<job>/<source key>``: where a job keeps its files.

    The folder is keyed by the source folder, so runs over different sources
    never share state.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/pitchside/{job}/{key}"


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    return catalog_src.load_catalog(spark, root)[1]


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the player season table as CSV and reads it back with its declared types."""
    stats = player_season_stats(spark, root)
    schema = stats.schema
    path = f"{shared_folder(spark, 'write_report', root)}/player_season_stats"
    sink.write_report(stats, path, "csv")
    return sink.read_report(spark, path, schema, "csv")


def order_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the minutes per player and match in the season page's order, with each row's place."""
    ordered = numbered(player_match_minutes(spark, root), "player_id", "match_id")
    path, _ = sink.publish(ordered, shared_folder(spark, "order_report", root), "player_match_minutes")
    return spark.read.parquet(path)


def season_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Counts rows that fail a check and sets them aside in the job's folder."""
    tables = dict(zip(SEASON_TABLES, _t(spark, root, *SEASON_TABLES), strict=True))
    return audit.season_data_audit(spark, tables, shared_folder(spark, "season_data_audit", root))


def snapshot_refresh(spark: SparkSession, root: str) -> DataFrame:
    folder = shared_folder(spark, "snapshot_refresh", root)
    return snapshot.snapshot_status(spark, snapshot.refresh(spark, root, folder))


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Takes a snapshot that stores only what changed since the last one."""
    return changes.snapshot_changes(spark, root, shared_folder(spark, "snapshot_changes", root))


def season_repair_run(spark: SparkSession, root: str) -> DataFrame:
    return repair.season_repair_run(spark, root, shared_folder(spark, "season_repair_run", root))[1]


def exertion_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Stores the summaries of new days, then reports on all stored days."""
    folder = shared_folder(spark, "exertion_percentiles", root)
    exertion.store_new_days(*_t(spark, root, "attendance", "trainings"), folder)
    return exertion.exertion_percentiles(exertion.stored_days(spark, folder))


def season_dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    out = shared_folder(spark, "season_dashboard_run", root)
    return dashboard.season_dashboard_run(spark, root, out).status(spark)


def season_dashboard_from_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The season page from the snapshot that ``snapshot_refresh`` keeps."""
    out = shared_folder(spark, "season_dashboard_from_snapshot", root)
    snapshots = shared_folder(spark, "snapshot_refresh", root)
    return dashboard.season_dashboard_from_snapshot(spark, root, snapshots, out).status(spark)


def page_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Compares the season page that ``season_dashboard_run`` published with the tables; publishes one if there is none."""
    out = shared_folder(spark, "season_dashboard_run", root)
    if any(versions.latest(spark, f"{out}/{name}") is None for name in control_totals.FIGURES):
        dashboard.season_dashboard_run(spark, root, out)
    page = {name: spark.read.parquet(sink.published(spark, out, name)) for name in control_totals.FIGURES}
    tables = _Tables(spark, root)
    reports = {
        "outcome_summary": outcome_summary(spark, tables),
        "player_season_stats": player_season_stats(spark, tables),
        "team_totals": team_totals(spark, tables),
        "player_match_minutes": player_match_minutes(spark, tables),
        "results_by_date": results_by_date(spark, tables),
        "training_outcome_detail": training_outcome_detail(spark, tables),
        "player_season_globals": player_season_globals(spark, tables),
    }
    return control_totals.control_totals(page, reports)


def team_pages_run(spark: SparkSession, root: str) -> DataFrame:
    """Writes a season page for every team and returns the rows of each of its outputs."""
    tables = _t(spark, root, "teams", "players", "matches", "callups", "match_actions", "match_minutes")
    pages = team_pages.team_pages(*tables)
    path = team_pages.write_team_pages(pages, shared_folder(spark, "team_pages_run", root))
    return team_pages.written_rows(tables[2], path, list(pages))


# Streaming jobs: each keeps its checkpoints and state in the shared folder.


def stream_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_outcome_summary(
        spark, root, shared_folder(spark, "stream_outcome_summary", root)
    )


def stream_player_action_counts(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_player_action_counts(
        spark, root, shared_folder(spark, "stream_player_action_counts", root)
    )


def stream_team_totals(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_team_totals(spark, root, shared_folder(spark, "stream_team_totals", root))


def stream_player_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_player_season_stats(
        spark, root, shared_folder(spark, "stream_player_season_stats", root)
    )


def stream_training_next_match(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_training_next_match(
        spark, root, shared_folder(spark, "stream_training_next_match", root)
    )


def stream_training_by_outcome(spark: SparkSession, root: str) -> DataFrame:
    return streams.stream_training_by_outcome(
        spark, root, shared_folder(spark, "stream_training_by_outcome", root)
    )


def stream_absence_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.stream_absence_alerts(spark, root, shared_folder(spark, "stream_absence_alerts", root))
