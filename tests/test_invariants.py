"""Relations between reports that must hold on any data, checked on the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchside import runs
from pitchside.sources.catalog import read_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_outcome_counts_sum_to_matches(spark, root):
    n = read_table(spark, root, "matches").count()
    assert runs.outcome_summary(spark, root).agg(F.sum("matches")).first()[0] == n
    unknown = {r.outcome: r.matches for r in runs.outcome_summary_unknown(spark, root).collect()}
    plain = {r.outcome: r.matches for r in runs.outcome_summary(spark, root).collect()}
    assert sum(unknown.values()) == n
    assert unknown["Ganado"] == plain["Ganado"] and unknown["Perdido"] == plain["Perdido"]


@pytest.mark.parametrize(
    "job", ["player_season_stats", "player_season_stats_all_minutes", "player_season_globals"]
)
def test_one_row_per_player(spark, root, job):
    df = getattr(runs, job)(spark, root)
    players = read_table(spark, root, "players")
    assert df.count() == players.count() == df.select("player_id").distinct().count()


def test_call_up_rule_changes_only_uncalled_players(spark, root):
    a = runs.player_season_stats(spark, root).alias("a")
    b = runs.player_season_stats_all_minutes(spark, root).alias("b")
    differing = a.join(b, "player_id").where(
        (F.col("a.total_minutes") != F.col("b.total_minutes"))
        | (F.col("a.goals") != F.col("b.goals"))
        | (F.col("a.matches_played") != F.col("b.matches_played"))
    )
    assert differing.count() > 0
    assert differing.where(F.col("a.callups") > 0).count() == 0


def test_sessions_are_paired_or_listed_once(spark, root):
    paired = runs.training_next_match(spark, root).select("training_id")
    unpaired = runs.trainings_without_next_match(spark, root).select("training_id")
    sessions = read_table(spark, root, "trainings")
    both = paired.unionByName(unpaired)
    assert both.count() == sessions.count() == both.distinct().count()


def test_team_outcomes_sum_to_team_matches(spark, root):
    per_team = runs.team_outcome_summary(spark, root).groupBy("team_id").agg(
        F.sum("matches").alias("n")
    )
    totals = runs.team_totals(spark, root)
    mismatched = totals.join(per_team, "team_id", "full").where(
        F.col("n").isNull() | F.col("matches").isNull() | (F.col("n") != F.col("matches"))
    )
    assert mismatched.count() == 0


def test_detail_has_every_attendance_row(spark, root):
    detail = runs.training_outcome_detail(spark, root)
    attendance = read_table(spark, root, "attendance")
    assert detail.count() >= attendance.count()
    rows = runs.player_training_by_outcome(spark, root).agg(F.sum("rows")).first()[0]
    with_player = detail.where(F.col("player_id").isNotNull()).count()
    assert rows == with_player


def test_top_scorers_rank_rule(spark, root):
    top = runs.top_scorers(spark, root).collect()
    assert top and all(r.rank <= 10 for r in top)
    for r in top:
        assert r.rank == 1 + sum(1 for o in top if o.goals > r.goals)
