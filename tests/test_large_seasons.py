"""How the attendance reports deal their rows out to tasks, on small invented seasons."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pitchside.plans import injuries, training
from pitchside.schemas import ATTENDANCE, CALLUPS, GUEST_PLAYER_ID, MATCH_ACTIONS, MATCHES, PLAYERS, TRAININGS
from pitchside.streaming.alerts import absence_alerts

DAY = datetime.date(2024, 3, 1)


@pytest.fixture(scope="module")
def season(spark):
    """Sixty listings of the guest after the last match, and five call-ups of the guest without a match."""
    attendance = [(n, GUEST_PLAYER_ID, 1.0, float(n % 9), None) for n in range(60)]
    return (
        spark.createDataFrame(attendance, ATTENDANCE),
        spark.createDataFrame([(n, DAY, None) for n in range(60)], TRAININGS),
        spark.createDataFrame([(1, 1, DAY - datetime.timedelta(1), 1, 0, None)], MATCHES),
        spark.createDataFrame([(n, None, GUEST_PLAYER_ID, float(n)) for n in range(5)], CALLUPS),
        spark.createDataFrame([(GUEST_PLAYER_ID, "Guest", None, None, None)], PLAYERS),
    )


@pytest.fixture
def without_broadcasts(spark):
    kept = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in kept}
    for key, value in kept.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.usefixtures("without_broadcasts")
def test_repeated_rows_of_the_guest_are_made_in_several_tasks(season):
    rows = training.training_outcome_detail(*season).select("rating", F.spark_partition_id().alias("task")).collect()
    assert len(rows) == 60 * 5
    assert sorted({r.rating for r in rows}) == [0, 1, 2, 3, 4]
    assert len({r.task for r in rows}) > 1


@pytest.mark.parametrize(
    "report",
    [
        lambda a, t, m, c, p: training.training_by_outcome(a, t, m, c, p),
        lambda a, t, m, c, p: training.player_training_by_outcome(a, t, m, c, p),
        lambda a, t, m, c, p: training.player_workload_ratio(a, t),
        lambda a, t, m, c, p: absence_alerts(a, t.withColumnRenamed("id", "training_id"), 14),
    ],
    ids=["training_by_outcome", "player_training_by_outcome", "player_workload_ratio", "absence_alerts"],
)
def test_attendance_is_not_merged_into_few_tasks(season, report):
    assert "REPARTITION_BY_NUM" in report(*season)._jdf.queryExecution().executedPlan().toString()


def test_rated_days_are_not_merged_into_few_tasks(spark):
    days = [(1, DAY, 0.5), (1, DAY + datetime.timedelta(9), 0.6), (2, DAY, 1.0)]
    report = injuries.injuries_by_workload(
        spark.createDataFrame(days, "player_id bigint, training_date date, ratio double"),
        spark.createDataFrame([(1, "lesion", 7, 3, datetime.datetime(2024, 3, 3))], MATCH_ACTIONS),
        spark.createDataFrame([(7, 1, DAY + datetime.timedelta(2), 1, 0, None)], MATCHES),
    )
    assert {r.band: (r.player_days, r.injured_days) for r in report.collect()} == {
        "low": (2, 1), "usual": (1, 0), "raised": (0, 0), "high": (0, 0)
    }
    assert "REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "report",
    [
        lambda a, t, m, c, p: training.training_outcome_detail(a, t, m, c, p),
        lambda a, t, m, c, p: training.training_by_outcome(a, t, m, c, p),
        lambda a, t, m, c, p: training.player_training_by_outcome(a, t, m, c, p),
        lambda a, t, m, c, p: training.player_workload_ratio(a, t),
        lambda a, t, m, c, p: absence_alerts(a, t.withColumnRenamed("id", "training_id"), 14),
    ],
    ids=["training_outcome_detail", "training_by_outcome", "player_training_by_outcome", "player_workload_ratio", "absence_alerts"],
)
def test_longer_tables_are_dealt_to_more_tasks(season, report, monkeypatch):
    monkeypatch.setattr("pitchside.operators.joins.ROWS_PER_TASK", 2)
    plan = report(*season)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line]
    assert dealt
    assert all(", 30), REPARTITION_BY_NUM" in line for line in dealt)
