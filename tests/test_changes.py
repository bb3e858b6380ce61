"""Snapshots of changes: only changed ranges are stored, and all snapshots read like full copies."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest

from pitchside.plans import matches
from pitchside.schemas import ATTENDANCE, SEASON_TABLES
from pitchside.sources import changes, versions
from tests import golden


def _take(spark, source, root):
    rows = changes.snapshot_changes(spark, source, root, rows_per_range=10).collect()
    assert [r.table_name for r in rows] == list(SEASON_TABLES)
    return {r.table_name: (r.rows, r.added, r.removed) for r in rows}


def _put(spark, source, rows):
    spark.createDataFrame(rows, ATTENDANCE).write.mode("overwrite").parquet(f"{source}/attendance.parquet")


def test_changes_equal_a_comparison_of_all_rows(spark, tmp_path):
    source, root = golden.write_season(spark, str(tmp_path / "s")), str(tmp_path / "snapshots")
    draw = random.Random(3)
    value = lambda: draw.choice([None, float("nan"), 0.0, 1.0])
    old = [(draw.choice([None, *range(100)]), draw.randint(1, 3), value(), value(), None) for _ in range(300)]
    _put(spark, source, old)
    first = _take(spark, source, root)
    assert first["attendance"] == (300, 300, 0) and first["matches"] == (4, 4, 0)
    assert set(_take(spark, source, root).values()) == {(n, 0, 0) for n, _, _ in first.values()}

    # One range loses rows, one gains a repeat, a row without an id changes, and later ids arrive.
    new = [r for r in old if r[0] is None or r[0] >= 10]
    new.append(next(r for r in new if r[0] == 50))
    new[new.index(next(r for r in new if r[0] is None))] = (None, 9, 1.0, 1.0, 1.0)
    new += [(500 + i, 1, 1.0, None, 5.0) for i in range(20)]
    _put(spark, source, new)
    before, after = Counter(map(str, old)), Counter(map(str, new))
    expected = len(new), (after - before).total(), (before - after).total()
    assert _take(spark, source, root)["attendance"] == expected

    kept = versions.versions(spark, f"{root}/snapshot")
    read = lambda version: changes._read_ranges(spark, version.facts["attendance"]).collect()
    assert Counter(str(tuple(r)) for r in read(kept[0])) == after
    assert Counter(str(tuple(r)) for r in read(kept[2])) == before
    # The unchanged snapshot stored nothing, and the last one less than all ranges.
    stored = [len(list(Path(v.path).glob("attendance.parquet/*=*"))) for v in kept]
    assert stored[1] == 0 and 0 < stored[0] < stored[2]


def test_stopped_snapshot_is_ignored(spark, tmp_path, monkeypatch):
    source, root = golden.write_season(spark, str(tmp_path / "s")), str(tmp_path / "snapshots")
    with pytest.raises(FileNotFoundError):
        changes.read_snapshot(spark, root)
    _take(spark, source, root)
    golden.write_season(spark, source, matches=golden.MATCHES[:2])
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _take(spark, source, root)
    assert changes.read_snapshot(spark, root)["matches"].count() == 4
    assert _take(spark, source, root)["matches"] == (2, 0, 2)
    tables = changes.read_snapshot(spark, root)
    assert matches.results_by_date(tables["matches"]).count() == 2
