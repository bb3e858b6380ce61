"""Streaming reports end equal to the batch reports, across restarts.

Each source table is split in row order into three files. A stream first
sees only the first file of every table, is stopped, then the other files
arrive and the stream is started again from its checkpoint. A third run, after
a stop between writing the last batch and committing it, must count every row
once.
"""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pitchside import runs
from pitchside.schemas import SEASON_TABLES
from pitchside.streaming import reports as streams
from tests.oracle import rows_of, same_rows

PARTS = 3


def _split(spark, source: str, target: str, part: int) -> None:
    """Appends the ``part``-th third (in row order) of every table to ``target``."""
    for name in SEASON_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet").coalesce(1)
        ordered = df.withColumn("__i", F.monotonically_increasing_id())
        n = ordered.count()
        lo, hi = n * part // PARTS, n * (part + 1) // PARTS
        chunk = ordered.where((F.col("__i") >= lo) & (F.col("__i") < hi)).drop("__i")
        chunk.coalesce(1).write.mode("append").parquet(f"{target}/{name}.parquet")


def _forget_last_commits(state: str) -> int:
    """Puts every query back to where its last batch was written but not committed."""
    folders = list(Path(state).glob("*/_checkpoint/commits"))
    for folder in folders:
        last = max((f for f in folder.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
        last.unlink()
        (folder / f".{last.name}.crc").unlink(missing_ok=True)
    return len(folders)


CASES = {
    "stream_outcome_summary": runs.outcome_summary,
    "stream_player_action_counts": runs.player_action_counts,
    "stream_team_totals": runs.team_totals,
    "stream_player_season_stats": runs.player_season_stats,
    "stream_training_next_match": runs.training_next_match,
    "stream_training_by_outcome": runs.training_by_outcome,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_ends_equal_to_batch(spark, data_dir, tmp_path, name):
    source = f"{data_dir}/sf0.001"
    target = str(tmp_path / "src")
    state = str(tmp_path / "state")
    job = getattr(streams, name)
    _split(spark, source, target, 0)
    first = job(spark, target, state, max_files_per_trigger=1)
    assert first.count() > 0
    _split(spark, source, target, 1)
    _split(spark, source, target, 2)
    final = job(spark, target, state, max_files_per_trigger=1)
    expected = CASES[name](spark, source)
    assert final.columns == expected.columns
    assert same_rows(rows_of(final), rows_of(expected)) is None
    assert _forget_last_commits(state) > 0
    again = job(spark, target, state, max_files_per_trigger=1)
    assert same_rows(rows_of(again), rows_of(expected)) is None


def test_late_earlier_match_revises_a_pairing(spark, tmp_path):
    import datetime as dt

    src = str(tmp_path / "src")
    state = str(tmp_path / "state")
    trainings = spark.createDataFrame(
        [(1, dt.date(2024, 1, 1), None)], "id long, training_date date, notes string"
    )
    match_cols = "id long, team_id long, match_date date, goals_for int, goals_against int, opponent string"
    trainings.write.parquet(f"{src}/trainings.parquet")
    spark.createDataFrame([(20, 1, dt.date(2024, 2, 1), 1, 0, None)], match_cols).write.parquet(
        f"{src}/matches.parquet"
    )
    first = streams.stream_training_next_match(spark, src, state)
    assert [(r.training_id, r.match_id) for r in first.collect()] == [(1, 20)]
    spark.createDataFrame([(30, 2, dt.date(2024, 1, 5), 0, 0, None)], match_cols).write.mode(
        "append"
    ).parquet(f"{src}/matches.parquet")
    second = streams.stream_training_next_match(spark, src, state)
    assert [(r.training_id, r.match_id) for r in second.collect()] == [(1, 30)]


def test_compacted_changelog_gives_the_same_answer(spark, data_dir, tmp_path):
    from pitchside.operators.aggregates import action_count_columns, counted_actions
    from pitchside.streaming.changelog import Changelog, read_stream, run_to_end

    source = f"{data_dir}/sf0.001"
    target = str(tmp_path / "src")
    log = Changelog(str(tmp_path / "state"), "counts")

    def counts():
        actions = read_stream(spark, target, "match_actions", max_files_per_trigger=1)
        return (
            counted_actions(actions)
            .where(F.col("player_id").isNotNull())
            .groupBy("player_id")
            .agg(*action_count_columns())
        )

    _split(spark, source, target, 0)
    first = counts()
    run_to_end([log.track(first)])
    before = rows_of(log.current(spark, ["player_id"], first.schema))
    log.compact(spark, ["player_id"], first.schema, every=1)
    assert same_rows(rows_of(log.current(spark, ["player_id"], first.schema)), before) is None
    # Batches after the base are read on top of it.
    _split(spark, source, target, 1)
    _split(spark, source, target, 2)
    run_to_end([log.track(counts())])
    final = rows_of(log.current(spark, ["player_id"], first.schema))
    assert same_rows(final, rows_of(runs.player_action_counts(spark, source))) is None
