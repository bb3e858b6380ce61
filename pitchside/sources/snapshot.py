"""A snapshot of the eight season tables, refreshed when it is too old.

Each snapshot is a new versioned folder holding one Parquet dataset per
table. It becomes usable only when a row for it is appended to the snapshot
log, which happens after every table is written; a copy stopped half-way has
no log row and is never used. Reports then read the tables of the snapshot
in use instead of the live source.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pitchside.schemas import SEASON_TABLES
from pitchside.sources.catalog import read_table, table_path

MAX_AGE_SECONDS = 600

_LOG_SCHEMA = "snapshot string, path string, taken_at double"


@dataclass(frozen=True)
class Snapshot:
    path: str
    taken_at: float
    reused: bool


def _log(root: str) -> str:
    return f"{root.rstrip('/')}/_snapshots"


def latest_snapshot(spark: SparkSession, root: str) -> tuple[str, float] | None:
    """Folder and copy time of the latest complete snapshot under ``root``, or None."""
    try:
        rows = (
            spark.read.schema(_LOG_SCHEMA)
            .json(_log(root))
            .orderBy(F.col("taken_at").desc(), F.col("snapshot").desc())
            .limit(1)
            .collect()
        )
    except AnalysisException:
        return None
    return (rows[0]["path"], rows[0]["taken_at"]) if rows else None


def take_snapshot(
    spark: SparkSession, source_root: str, root: str, now: float, parallel_tables: int = 4
) -> str:
    """Copies all eight tables into a new snapshot folder and marks it complete.

    The table copies are independent jobs, submitted up to ``parallel_tables`` at once.
    """
    name = f"{int(now * 1000)}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/snapshot={name}"

    def copy(table: str) -> None:
        read_table(spark, source_root, table).write.mode("errorifexists").parquet(
            table_path(path, table)
        )

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        list(pool.map(copy, SEASON_TABLES))
    spark.createDataFrame([(name, path, now)], _LOG_SCHEMA).coalesce(1).write.mode(
        "append"
    ).json(_log(root))
    return path


def refresh(
    spark: SparkSession,
    source_root: str,
    root: str,
    max_age_seconds: float = MAX_AGE_SECONDS,
    now: float | None = None,
) -> Snapshot:
    """The snapshot in use at time ``now``: the latest complete one if at most
    ``max_age_seconds`` old, else a fresh copy of the source."""
    now = time.time() if now is None else now
    latest = latest_snapshot(spark, root)
    if latest is not None and 0 <= now - latest[1] <= max_age_seconds:
        return Snapshot(latest[0], latest[1], True)
    return Snapshot(take_snapshot(spark, source_root, root, now), now, False)


def snapshot_status(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """One row per table of the snapshot: its name, row count and whether it was reused."""
    parts = [
        spark.read.parquet(table_path(snapshot.path, t))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows", F.lit(snapshot.reused).alias("reused"))
        for t in SEASON_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
