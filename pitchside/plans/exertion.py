"""Typical and extreme training exertion per day, month and season, from stored summaries of the days.

A day's summary is a quantile sketch of its values and their exact number. It
has a bounded size however many values the day has, and summaries add up to
those of longer periods. So a new day is read once, and earlier days' rows are
not read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources import versions

# Size of a sketch: ranks are off by some 0.2% of the values, with a day's summary of 50 kB at most.
SKETCH_SIZE = 1600
PERCENTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def summarise_days(attendance: DataFrame, trainings: DataFrame, since: dt.date | None = None) -> DataFrame:
    """(day, value_count, summary) of the exertion at all sessions from ``since`` on."""
    sessions = trainings.where(F.col("training_date").isNotNull()).select(F.col("id").alias("training_id"), F.col("training_date").alias("day"))
    if since is not None:
        sessions = sessions.where(F.col("day") >= F.lit(since))
    return (
        attendance.where(F.col("rpe").isNotNull())
        .join(sessions, "training_id")
        .groupBy("day")
        .agg(F.count("*").alias("value_count"), F.kll_sketch_agg_double("rpe", F.lit(SKETCH_SIZE)).alias("summary"))
    )


def stored_days(spark: SparkSession, folder: str) -> DataFrame | None:
    """The last summary stored of each day, or None."""
    paths = [v.path for v in versions.versions(spark, folder) if v.facts is not None]
    if not paths:
        return None
    latest = F.max_by(F.struct("value_count", "summary"), "stored").alias("last")
    return spark.read.parquet(*paths).groupBy("day").agg(latest).select("day", "last.*")


def store_new_days(attendance: DataFrame, trainings: DataFrame, folder: str, since: dt.date | None = None) -> None:
    """Summarises the days from ``since`` on, by default from the last stored day on, which may have grown.

    When rows of earlier days arrive late, give the first of those days as ``since``.
    """
    spark = attendance.sparkSession
    known = stored_days(spark, folder)
    if since is None and known is not None:
        since = known.agg(F.max("day")).first()[0]
    path = versions.begin(spark, folder)
    number = int(path.rsplit("/", 1)[1].split("-")[0])
    summarise_days(attendance, trainings, since).withColumn("stored", F.lit(number)).write.parquet(path)
    versions.complete(spark, path, {"since": str(since) if since else None})


def exertion_percentiles(days: DataFrame) -> DataFrame:
    """One row per day, month and season with a value, from the days' summaries alone.

    ``value_count`` is exact. The percentiles are values that occur.
    """
    periods = {"day": F.col("day"), "month": F.trunc("day", "month"), "season": F.lit(None).cast("date")}
    parts = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in periods.items()])
    return (
        days.select("*", F.inline(parts))
        .groupBy("period", "start")
        .agg(
            F.coalesce("start", F.min("day")).alias("period_start"),
            F.sum("value_count").alias("value_count"),
            F.kll_merge_agg_double("summary").alias("summary"),
        )
        .select(
            "period",
            "period_start",
            "value_count",
            *[F.kll_sketch_get_quantile_double("summary", F.lit(share)).alias(name) for name, share in PERCENTILES.items()],
        )
    )
