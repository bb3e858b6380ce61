"""Loading, JDBC scan, report sink, snapshots and the dashboard run, on test-built tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from pitchside.plans import dashboard
from pitchside.plans import players as P
from pitchside.schemas import MATCHES
from pitchside.sources import sink, snapshot, versions
from pitchside.sources.catalog import TableLoadError, load_catalog, read_table
from tests import golden
from tests.oracle import rows_of, same_rows


@pytest.fixture
def season_dir(spark, tmp_path):
    return golden.write_season(spark, str(tmp_path / "season"))


def test_load_catalog_reports_every_table(spark, tmp_path):
    root = golden.write_season(spark, str(tmp_path / "s"), skip=("trainings",))
    # players with a shirt number stored as text, which is not a number type
    bad = spark.createDataFrame(
        [(1, "Ana", "A", "nine", "FW")],
        "id long, name string, alias string, shirt_number string, position string",
    )
    bad.write.mode("overwrite").parquet(f"{root}/players.parquet")
    catalog, status = load_catalog(spark, root)
    rows = {r.table_name: r for r in status.collect()}
    assert len(rows) == 10
    assert rows["matches"].loaded and rows["matches"].rows == 4 and rows["matches"].error is None
    for name in ("trainings", "match_starters", "match_assists", "players"):
        assert not rows[name].loaded and rows[name].rows is None
        assert name in rows[name].error
    assert "shirt_number" in rows["players"].error
    assert "players" not in catalog.tables


def test_declared_types_and_nan_as_null(spark, tmp_path):
    root = str(tmp_path / "s")
    spark.createDataFrame(
        [(1, 10, 2, 8.5), (2, 10, 3, float("nan"))], "id int, match_id int, player_id int, rating float"
    ).write.parquet(f"{root}/callups.parquet")
    df = read_table(spark, root, "callups")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "bigint", "bigint", "double"]
    assert [r.rating for r in df.orderBy("id").collect()] == [8.5, None]


# Made-up text with the characters that break naive CSV writers.
AWKWARD_NAMES = ['Ana, "la 9"', "Bea\nsecond line", "", "  Cris  ", "Dani \\ back", "\\N"]


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_write_report_round_trip_and_replace(spark, tmp_path, fmt):
    names = AWKWARD_NAMES + [None]
    players = spark.createDataFrame(
        [(i + 1, n, None if i % 2 else "x,y", i, "FW") for i, n in enumerate(names)],
        "id long, name string, alias string, shirt_number int, position string",
    )
    t = golden.season(spark)
    report = P.player_season_stats(players, t["match_minutes"], t["match_actions"], t["callups"], t["matches"])
    path = str(tmp_path / "out")
    sink.write_report(report.limit(2), path, fmt)
    sink.write_report(report, path, fmt)
    back = sink.read_report(spark, path, report.schema, fmt)
    assert back.schema.simpleString() == report.schema.simpleString()
    assert same_rows(rows_of(back), rows_of(report)) is None


def test_snapshot_reuse_expiry_and_stopped_copy(spark, season_dir, tmp_path):
    root = str(tmp_path / "snaps")
    first = snapshot.refresh(spark, season_dir, root, now=1_000.0)
    assert not first.reused
    again = snapshot.refresh(spark, season_dir, root, now=1_500.0)
    assert again.reused and again.path == first.path
    status = {r.table_name: (r.rows, r.reused) for r in snapshot.snapshot_status(spark, again).collect()}
    assert status["attendance"] == (6, True) and len(status) == 8
    # A copy that stopped before it was marked complete is never used.
    stopped = f"{root}/snapshot=stopped"
    read_table(spark, season_dir, "teams").write.parquet(f"{stopped}/teams.parquet")
    assert snapshot.refresh(spark, season_dir, root, now=1_550.0).path == first.path
    later = snapshot.refresh(spark, season_dir, root, now=1_700.0)
    assert not later.reused and later.path != first.path


def test_dashboard_missing_table_fails_only_its_outputs(spark, tmp_path):
    src = golden.write_season(spark, str(tmp_path / "s"), skip=("trainings",))
    out = str(tmp_path / "out")
    run = dashboard.season_dashboard_run(spark, src, out)
    assert set(run.errors) == {"training_outcome_detail", "chart_series"}
    assert all("trainings" in e for e in run.errors.values())
    written = dict(run.written)
    assert written == {
        "outcome_summary": 3,
        "player_season_stats": 4,
        "team_totals": 3,
        "player_match_minutes": 5,
        "results_by_date": 4,
        "player_season_globals": 4,
        "season_kpis": 1,
    }
    kpis = spark.read.parquet(sink.published(spark, out, "season_kpis")).collect()[0]
    assert (kpis.total_matches, kpis.avg_rpe) == (4, 6.5)
    # The run removes the work tables it wrote for outputs sharing a result.
    work = tmp_path / "out" / "_work"
    assert not work.exists() or not any(work.iterdir())


def test_dashboard_rerun_replaces_each_output(spark, tmp_path):
    src = golden.write_season(spark, str(tmp_path / "s"))
    out = str(tmp_path / "out")
    dashboard.season_dashboard_run(spark, src, out)
    golden.write_season(spark, src, matches=golden.MATCHES[:2])
    run = dashboard.season_dashboard_run(spark, src, out)
    assert dict(run.written)["results_by_date"] == 2
    assert spark.read.parquet(sink.published(spark, out, "results_by_date")).count() == 2
    assert dict(run.written)["chart_series"] == spark.read.parquet(sink.published(spark, out, "chart_series")).count()
    assert spark.read.parquet(sink.published(spark, out, "training_outcome_detail")).where(
        F.col("outcome").isNull()
    ).count() == 0


def test_command_line_writes_a_job_result(spark, season_dir, tmp_path):
    from pitchside.__main__ import jobs, main

    assert {"player_season_stats", "season_dashboard_run", "stream_team_totals"} <= set(jobs())
    out = str(tmp_path / "teams")
    assert main(["team_totals", season_dir, out, "--format", "csv"]) == 0
    back = spark.read.option("header", True).csv(out)
    assert sorted(r.matches for r in back.collect()) == ["1", "1", "2"]


def _spoil(path: str) -> None:
    with open(path, "w", encoding="utf-8") as file:
        file.write("no Parquet file")


def test_unreadable_files_fail_their_table_only(spark, tmp_path):
    root = golden.write_season(spark, str(tmp_path / "s"), skip=("matches",))
    _spoil(f"{root}/matches.parquet")
    _spoil(f"{root}/teams.parquet/part-99999.parquet")
    rows = {r.table_name: r for r in load_catalog(spark, root)[1].collect()}
    assert len(rows) == 10
    for name in ("matches", "teams"):
        assert not rows[name].loaded and rows[name].rows is None and name in rows[name].error
    assert rows["players"].loaded and rows["players"].rows == 4

    run = dashboard.season_dashboard_run(spark, root, str(tmp_path / "out"))
    assert dict(run.written)["player_season_globals"] == 4
    assert {"outcome_summary", "team_totals", "season_kpis"} <= set(run.errors)
    stored = {r.output for r in spark.read.parquet(sink.published(spark, str(tmp_path / "out"), "_errors")).collect()}
    assert stored == set(run.errors)


def test_repaired_partition_is_read_with_its_new_schema(spark, tmp_path):
    path = str(tmp_path / "teams.parquet")
    spark.createDataFrame([(1,)], "id long").write.parquet(f"{path}/part=1")
    with pytest.raises(TableLoadError, match="name"):
        read_table(spark, str(tmp_path), "teams")
    spark.createDataFrame([(1, "Alpha")], "id long, name string").write.mode("overwrite").parquet(f"{path}/part=1")
    assert read_table(spark, str(tmp_path), "teams").collect() == [(1, "Alpha")]


def test_readers_find_one_whole_output_wherever_a_run_stops(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    good = spark.range(5)
    shown = lambda: spark.read.parquet(sink.published(spark, root, "numbers")).count()
    with pytest.raises(FileNotFoundError):
        shown()
    path, rows = sink.publish(good, root, "numbers")
    assert (path, rows, shown()) == (sink.published(spark, root, "numbers"), 5, 5)
    # Stopped while writing, before the mark, and within the mark.
    with pytest.raises(Exception, match="made to fail"):
        sink.publish(good.select(F.expr("if(id > 3, raise_error('made to fail'), id)").alias("id")), root, "numbers")
    assert shown() == 5
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sink.publish(good.limit(1), root, "numbers")
    assert shown() == 5
    unfinished = versions.versions(spark, f"{root}/numbers")[0]
    (tmp_path / "numbers" / unfinished.path.rsplit("/", 1)[1] / versions.MARK).write_text('{"ro')
    assert shown() == 5
    sink.publish(good.limit(2), root, "numbers")
    assert shown() == 2
    # What was replaced can still be read by those who opened it.
    assert spark.read.parquet(path).count() == 5


def test_dashboard_from_snapshot_ignores_later_changes(spark, season_dir, tmp_path):
    folders = season_dir, str(tmp_path / "snapshots"), str(tmp_path / "out")
    before = dict(dashboard.season_dashboard_from_snapshot(spark, *folders).written)
    spark.createDataFrame([(10, 1, None, 2, 1, None)], MATCHES).write.mode("overwrite").parquet(
        f"{season_dir}/matches.parquet"
    )
    assert dict(dashboard.season_dashboard_from_snapshot(spark, *folders).written) == before
    assert before["results_by_date"] == 4 and len(before) == 9
    renewed = dashboard.season_dashboard_from_snapshot(spark, *folders, max_age_seconds=-1)
    assert dict(renewed.written)["results_by_date"] == 1
    minutes = spark.read.parquet(sink.published(spark, folders[2], "player_match_minutes"))
    assert minutes.count() == dict(renewed.written)["player_match_minutes"]
