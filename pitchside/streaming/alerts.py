"""Alerts for players who stop coming to training, while sessions and attendance arrive as streams.

Rows may arrive in any order and however late, so nothing may be forgotten
after a time: both streams are landed, and each run compares the alerts that
now hold with those it published last. An alert is raised once, stands while
it holds, and is withdrawn when late rows disprove it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import dealt_by, tasks_for
from pitchside.sources import sink, versions
from pitchside.streaming.changelog import Changelog, read_stream, run_to_end

ALERT = ["player_id", "last_attended", "alert_date"]
RAISED, STANDING, WITHDRAWN = "raised", "standing", "withdrawn"


def absence_alerts(attended: DataFrame, sessions: DataFrame, days: int) -> DataFrame:
    """Attended dates that no other of the player follows within ``days``, once that time has passed.

    Time has passed when a session of any players is dated later.
    """
    tasks = tasks_for(attended)
    came = dealt_by(attended, tasks, "training_id").join(sessions.where(F.col("training_date").isNotNull()), "training_id")
    dates = dealt_by(
        came.select("player_id", F.col("training_date").alias("last_attended")), tasks, "player_id", "last_attended"
    ).distinct()
    following = F.lead("last_attended").over(Window.partitionBy("player_id").orderBy("last_attended"))
    now = sessions.agg(F.max("training_date").alias("now"))
    alert_date = F.date_add("last_attended", days)
    # The one row of ``now`` is broadcast.
    return (
        dealt_by(dates, tasks, "player_id")
        .select("player_id", "last_attended", alert_date.alias("alert_date"), following.alias("following"))
        .join(F.broadcast(now), F.col("alert_date") < F.col("now"))
        .where(F.col("following").isNull() | (F.col("following") > F.col("alert_date")))
        .select(*ALERT)
    )


def stream_absence_alerts(
    spark: SparkSession, source: str, state: str, max_files_per_trigger: int | None = None, days: int = 14
) -> DataFrame:
    """Reads both streams to their end and publishes the alerts as ``<state>/alerts``, with what became of each.

    Returns the alerts that hold. The publication is one whole version, so a
    run stopped at any point neither loses nor repeats an alert.
    """
    attendance = read_stream(spark, source, "attendance", max_files_per_trigger)
    trainings = read_stream(spark, source, "trainings", max_files_per_trigger)
    came = attendance.where(F.col("player_id").isNotNull() & (F.col("attended") > 0)).select("training_id", "player_id")
    held = trainings.select(F.col("id").alias("training_id"), "training_date")
    logs = Changelog(state, "attended"), Changelog(state, "sessions")
    run_to_end([log.land(rows) for log, rows in zip(logs, (came, held), strict=True)])

    now = absence_alerts(logs[0].rows(spark, came.schema), logs[1].rows(spark, held.schema), days)
    last = versions.latest(spark, f"{state.rstrip('/')}/alerts")
    before = spark.read.parquet(last.path).where(F.col("change") != WITHDRAWN).select(*ALERT) if last else now.limit(0)
    both = now.withColumn("new", F.lit(1)).join(before.withColumn("old", F.lit(1)), ALERT, "full")
    change = F.when(F.col("old").isNull(), RAISED).when(F.col("new").isNull(), WITHDRAWN).otherwise(STANDING)
    path, _ = sink.publish(both.select(*ALERT, change.alias("change")), state, "alerts")
    return spark.read.parquet(path).where(F.col("change") != WITHDRAWN).select(*ALERT)


ABSENCE_ALERTS_SQL = """
with dates as (
  select distinct a.player_id, t.training_date
  from attendance a join trainings t on t.id = a.training_id
  where a.player_id is not null and a.attended > 0 and not isnan(a.attended) and t.training_date is not null)
select player_id, training_date as last_attended, training_date + 14 as alert_date
from dates d
where training_date + 14 < (select max(training_date) from trainings)
  and not exists (select 1 from dates n where n.player_id = d.player_id
                  and n.training_date > d.training_date and n.training_date <= d.training_date + 14)
"""
