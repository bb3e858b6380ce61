"""The season page run end to end.

Loads the eight season tables, builds every report the page shows and
writes, for each, the shown table (its display form), plus the chart series
and the season figures. Each output replaces the earlier one
only when fully written (``pitchside.sources.sink.publish``),
so a rerun replaces each output whole and a stopped run leaves no partial
output. A table that cannot be loaded fails exactly the outputs that read it; the
reasons are logged and kept next to the outputs, in ``_errors``.

The player season table and the training means feed two outputs each; each is
computed once and written as a work table under the output folder, which both
outputs read, so neither rescans the fact tables. The run removes its own
work folder when it ends.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitchside.plans import display
from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.plans import season as S
from pitchside.plans import training as T
from pitchside.sources import snapshot
from pitchside.sources.catalog import READ_ERRORS, Catalog, TableLoadError, load_tables
from pitchside.sources.sink import publish


class Inputs:
    """The loaded tables plus results shared by several outputs, built once on first use."""

    def __init__(self, spark: SparkSession, catalog: Catalog, work: str):
        self.spark = spark
        self.catalog = catalog
        self.work = work
        self._lock = threading.Lock()
        self._key_locks: dict[str, threading.Lock] = {}
        self._shared: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.catalog[name]

    def require(self, *names: str) -> list[DataFrame]:
        return self.catalog.require(*names)

    def shared(self, key: str, build: Callable[[Catalog], DataFrame]) -> DataFrame:
        """``build(catalog)`` computed once into a work table; later calls read it."""
        with self._lock:
            key_lock = self._key_locks.setdefault(key, threading.Lock())
        with key_lock:
            if key not in self._shared:
                path = f"{self.work}/{key}"
                build(self.catalog).write.mode("errorifexists").parquet(path)
                self._shared[key] = self.spark.read.parquet(path)
            return self._shared[key]


Builder = Callable[[Inputs], DataFrame]


def _build_stats(c: Catalog) -> DataFrame:
    return P.player_season_stats(
        *c.require("players", "match_minutes", "match_actions", "callups", "matches")
    )


def _build_training(c: Catalog) -> DataFrame:
    return T.training_by_outcome(*c.require("attendance", "trainings", "matches", "callups", "players"))


def _stats(c: Inputs) -> DataFrame:
    return c.shared("player_season_stats", _build_stats)


def _training(c: Inputs) -> DataFrame:
    return c.shared("training_by_outcome", _build_training)


# Output name -> (tables it reads, how to build it).
OUTPUTS: dict[str, tuple[tuple[str, ...], Builder]] = {
    "outcome_summary": (
        ("matches",),
        lambda c: display.outcome_summary_display(M.outcome_summary(c["matches"])),
    ),
    "player_season_stats": (
        ("players", "match_minutes", "match_actions", "callups", "matches"),
        lambda c: display.player_season_stats_display(_stats(c)),
    ),
    "team_totals": (
        ("matches", "teams"),
        lambda c: display.team_totals_display(M.team_totals(*c.require("matches", "teams"))),
    ),
    "player_match_minutes": (
        ("match_minutes", "players", "matches"),
        lambda c: display.player_match_minutes_display(
            P.player_match_minutes(*c.require("match_minutes", "players", "matches"))
        ),
    ),
    "results_by_date": (
        ("matches",),
        lambda c: display.results_by_date_display(M.results_by_date(c["matches"])),
    ),
    "training_outcome_detail": (
        ("attendance", "trainings", "matches", "callups", "players"),
        lambda c: display.training_outcome_detail_display(
            T.training_outcome_detail(
                *c.require("attendance", "trainings", "matches", "callups", "players")
            )
        ),
    ),
    "player_season_globals": (
        ("players", "match_minutes", "attendance"),
        lambda c: display.player_season_globals_display(
            P.player_season_globals(*c.require("players", "match_minutes", "attendance"))
        ),
    ),
    "chart_series": (
        (
            "matches",
            "players",
            "match_minutes",
            "match_actions",
            "callups",
            "teams",
            "attendance",
            "trainings",
        ),
        lambda c: S.chart_series(
            M.outcome_summary(c["matches"]),
            _stats(c),
            M.team_totals(*c.require("matches", "teams")),
            _training(c),
        ),
    ),
    "season_kpis": (
        ("matches", "callups", "attendance"),
        lambda c: S.season_kpis(*c.require("matches", "callups", "attendance")),
    ),
}


# Grouped outputs are written in the order of their keys.
ORDER: dict[str, tuple[str, ...]] = {
    "outcome_summary": ("outcome",),
    "team_totals": ("team_id",),
    "player_match_minutes": ("player_id", "match_id"),
}

_log = logging.getLogger(__name__)


@dataclass
class DashboardRun:
    """What a run wrote: (output, rows) per published output, and the failures."""

    written: list[tuple[str, int]] = field(default_factory=list)
    paths: dict[str, str] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def status(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.written, "output string, rows bigint")


def season_dashboard_run(
    spark: SparkSession, source_root: str, out_root: str, parallel_outputs: int = 4
) -> DashboardRun:
    """Builds and publishes every output under ``out_root``; see the module docstring.

    Outputs are independent Spark jobs, so up to ``parallel_outputs`` of them
    are submitted at once and share the cluster.
    """
    catalog = load_tables(spark, source_root)
    run = DashboardRun()
    todo = []
    for name, (needs, build) in OUTPUTS.items():
        missing = [t for t in needs if t not in catalog.tables]
        if missing:
            run.errors[name] = f"output {name!r} needs table {missing[0]!r}: " + catalog.errors.get(
                missing[0], "not loaded"
            )
        else:
            todo.append((name, build))

    work = f"{out_root.rstrip('/')}/_work/{uuid.uuid4().hex}"
    inputs = Inputs(spark, catalog, work)

    def one(item: tuple[str, Builder]) -> None:
        name, build = item
        try:
            shown = build(inputs)
            run.paths[name], rows = publish(shown.orderBy(*ORDER[name]) if name in ORDER else shown, out_root, name)
            run.written.append((name, rows))
        except (*READ_ERRORS, TableLoadError, OSError) as exc:
            run.errors[name] = f"output {name!r}: {exc}"

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallel_outputs)) as pool:
            list(pool.map(one, todo))
    finally:
        _remove_own_folder(spark, work)
    for message in run.errors.values():
        _log.error(message)
    publish(spark.createDataFrame(list(run.errors.items()), "output string, error string"), out_root, "_errors")
    return run


def season_dashboard_from_snapshot(
    spark: SparkSession, source_root: str, snapshots: str, out_root: str, max_age_seconds: float = snapshot.MAX_AGE_SECONDS
) -> DashboardRun:
    """The same outputs from the snapshot in use, so that all show one state of the source.

    A snapshot older than ``max_age_seconds`` is replaced by a new copy first.
    """
    return season_dashboard_run(spark, snapshot.refresh(spark, source_root, snapshots, max_age_seconds).path, out_root)


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Deletes the work folder this run created (and only that)."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        fs.delete(jvm_path, True)
