"""Season reports kept current while source rows arrive as streams.

Each report keeps small additive state per key in Structured Streaming
aggregations (no watermark: late rows count whenever they arrive) and
answers from that state with the same assembly code as the batch report:

* outcome and team counts: one aggregate per label or team;
* player season table: per-player call-up sums and event counts, per
  (player, match) minutes, and the landed match ids; matches are counted when
  answering;
* next match of a session: per-date lowest match id and the landed sessions;
  the as-of join runs over that state when answering, so a match arriving
  after the sessions it follows revises their pairing;
* training by outcome: landed rows, reported on when answering. A player has
  about one row per session and per match, so state per key would be as large
  as the tables.

Every function runs its streams until all available input is processed and
returns the current result as a DataFrame. Calling it again after new files
arrive resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions import classify_outcome
from pitchside.operators.aggregates import action_count_columns, counted_actions, sum0
from pitchside.operators.asof import asof_forward
from pitchside.plans import players as P
from pitchside.plans import training as T
from pitchside.schemas import MATCH_LABELS
from pitchside.sources.catalog import read_table
from pitchside.streaming.changelog import Changelog, read_stream, run_to_end

# Batches between compactions of a changelog's current view.
COMPACT_EVERY = 50


def _current(spark: SparkSession, log: Changelog, keys: list[str], schema) -> DataFrame:
    log.compact(spark, keys, schema, COMPACT_EVERY)
    return log.current(spark, keys, schema)


def stream_outcome_summary(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Matches per result label."""
    matches = read_stream(spark, source, "matches", max_files_per_trigger)
    counts = (
        matches.select(
            classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome")
        )
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    log = Changelog(state, "outcome_counts")
    run_to_end([log.track(counts)])
    return _current(spark, log, ["outcome"], counts.schema)


def stream_player_action_counts(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Counts of the five event codes per player."""
    actions = read_stream(spark, source, "match_actions", max_files_per_trigger)
    counts = (
        counted_actions(actions)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(*action_count_columns())
    )
    log = Changelog(state, "player_action_counts")
    run_to_end([log.track(counts)])
    return _current(spark, log, ["player_id"], counts.schema)


def stream_team_totals(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Matches and goals per team, named from the teams table when answering."""
    matches = read_stream(spark, source, "matches", max_files_per_trigger)
    totals = (
        matches.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        )
    )
    log = Changelog(state, "team_totals")
    run_to_end([log.track(totals)])
    teams = read_table(spark, source, "teams")
    return (
        _current(spark, log, ["team_id"], totals.schema)
        .join(teams.select(F.col("id").alias("team_id"), "name"), "team_id", "left")
        .select(
            "team_id",
            "name",
            "matches",
            F.coalesce("goals_for", F.lit(0)).cast("bigint").alias("goals_for"),
            F.coalesce("goals_against", F.lit(0)).cast("bigint").alias("goals_against"),
        )
    )


def stream_player_season_stats(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The player season table, call-up rule included."""
    callups = read_stream(spark, source, "callups", max_files_per_trigger)
    minutes = read_stream(spark, source, "match_minutes", max_files_per_trigger)
    actions = read_stream(spark, source, "match_actions", max_files_per_trigger)
    matches = read_stream(spark, source, "matches", max_files_per_trigger)

    callup_sums = (
        callups.where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(
            F.count(F.lit(1)).alias("callups"),
            F.sum("rating").alias("rating_sum"),
            F.count("rating").alias("rated"),
        )
    )
    pair_minutes = (
        minutes.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
        .groupBy("player_id", "match_id")
        .agg(F.sum("minutes").alias("minutes"))
    )
    event_counts = (
        counted_actions(actions)
        .where(F.col("player_id").isNotNull())
        .groupBy("player_id")
        .agg(*action_count_columns())
    )
    match_ids = matches.select("id")
    match_log = Changelog(state, "matches")

    logs = {
        "callups": (Changelog(state, "callup_sums"), callup_sums, ["player_id"]),
        "minutes": (Changelog(state, "pair_minutes"), pair_minutes, ["player_id", "match_id"]),
        "events": (Changelog(state, "event_counts"), event_counts, ["player_id"]),
    }
    run_to_end([match_log.land(match_ids), *[log.track(df) for log, df, _ in logs.values()]])
    cur = {k: _current(spark, log, keys, df.schema) for k, (log, df, keys) in logs.items()}

    minutes_part = cur["minutes"].groupBy("player_id").agg(
        F.sum("minutes").cast("bigint").alias("total_minutes"),
        F.count(F.lit(1)).alias("matches_played"),
    )
    n_matches = match_log.rows(spark, match_ids.schema).agg(F.count(F.lit(1)).alias("__n_matches"))
    return P.season_stats_from_parts(
        read_table(spark, source, "players"),
        P.combine_parts(cur["callups"], minutes_part, cur["events"]),
        n_matches,
    )


def stream_training_next_match(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """(training_id, match_id) for every session with a next match."""
    trainings = read_stream(spark, source, "trainings", max_files_per_trigger)
    matches = read_stream(spark, source, "matches", max_files_per_trigger)
    sessions = trainings.select(F.col("id").alias("training_id"), "training_date")
    first_by_date = (
        matches.where(F.col("match_date").isNotNull())
        .groupBy("match_date")
        .agg(F.min("id").alias("id"))
    )
    session_log = Changelog(state, "sessions")
    date_log = Changelog(state, "first_match_by_date")
    run_to_end([session_log.land(sessions), date_log.track(first_by_date)])
    return asof_forward(
        session_log.rows(spark, sessions.schema),
        "training_date",
        _current(spark, date_log, ["match_date"], first_by_date.schema),
        "match_date",
        "id",
        "match_id",
        how="inner",
    ).select("training_id", "match_id")


def stream_training_by_outcome(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Mean rounded attendance, exertion and attitude per next-match result."""
    attendance = read_stream(spark, source, "attendance", max_files_per_trigger)
    trainings = read_stream(spark, source, "trainings", max_files_per_trigger)
    matches = read_stream(spark, source, "matches", max_files_per_trigger)
    callups = read_stream(spark, source, "callups", max_files_per_trigger)

    rows = {
        "attendance": attendance,
        "sessions": trainings.select("id", "training_date"),
        "matches": matches.select("id", "match_date", "goals_for", "goals_against"),
        "callups": callups.select("match_id", "player_id"),
    }
    logs = {name: Changelog(state, name) for name in rows}
    run_to_end([logs[name].land(df) for name, df in rows.items()])
    return T.training_by_outcome(*[logs[name].rows(spark, df.schema) for name, df in rows.items()])
