"""Jobs that keep what earlier runs found: exertion summaries, absence alerts and repaired tables."""

from __future__ import annotations

import datetime as dt

import pytest

from pitchside.plans import exertion, matches, repair
from pitchside.schemas import ATTENDANCE, TRAININGS
from pitchside.sources import sink, versions
from pitchside.sources.catalog import read_table
from pitchside.streaming.alerts import stream_absence_alerts
from tests import golden

MARCH = [dt.date(2024, 3, day) for day in range(1, 32)]


def test_new_days_need_no_second_look_at_old_ones(spark, tmp_path):
    folder = str(tmp_path / "days")
    sessions = spark.createDataFrame([(i, day, None) for i, day in enumerate([dt.date(2024, 2, 29), *MARCH[:3]])], TRAININGS)
    rows = lambda session, count: [(session, 1, 1.0, float(v), None) for v in range(count)]
    attendance = lambda found: spark.createDataFrame(found, ATTENDANCE)
    report = lambda: {(r.period, r.period_start): tuple(r)[2:] for r in exertion.exertion_percentiles(exertion.stored_days(spark, folder)).collect()}

    assert exertion.stored_days(spark, folder) is None
    exertion.store_new_days(attendance(rows(0, 10_000) + rows(1, 4)), sessions, folder)
    assert report()["day", MARCH[0]] == (4, 0.0, 1.0, 3.0)
    # The last day grows, a new one arrives, and the first day's rows are no longer there.
    exertion.store_new_days(attendance(rows(1, 5) + rows(2, 100) + [(3, 1, 1.0, None, None), (None, 1, 1.0, 1.0, 1.0)]), sessions, folder)
    found = report()
    assert set(found) == {("day", dt.date(2024, 2, 29)), ("day", MARCH[0]), ("day", MARCH[1]), ("month", dt.date(2024, 2, 1)), ("month", MARCH[0]), ("season", dt.date(2024, 2, 29))}
    assert (found["month", MARCH[0]][0], found["season", dt.date(2024, 2, 29)][0]) == (105, 10_105)
    count, *percentiles = found["day", dt.date(2024, 2, 29)]
    assert count == 10_000 and percentiles == sorted(percentiles)
    assert all(abs(value / count - share) <= 0.01 for value, share in zip(percentiles, exertion.PERCENTILES.values(), strict=True))
    # Rows that arrive late are counted when their day is given.
    exertion.store_new_days(attendance(rows(0, 7)), sessions, folder, since=dt.date(2024, 2, 29))
    assert report()["day", dt.date(2024, 2, 29)][0] == 7 and report()["day", MARCH[1]][0] == 100


def test_alerts_are_raised_once_and_withdrawn(spark, tmp_path, monkeypatch):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")

    def arrive(sessions, came):
        spark.createDataFrame([(s, MARCH[s - 1], None) for s in sessions], TRAININGS).write.mode("append").parquet(f"{source}/trainings.parquet")
        spark.createDataFrame([(s, p, a, None, None) for s, p, a in came], ATTENDANCE).write.mode("append").parquet(f"{source}/attendance.parquet")

    def alerts():
        return sorted((r.player_id, r.last_attended.day) for r in stream_absence_alerts(spark, source, state).collect())

    def changes():
        found = spark.read.parquet(sink.published(spark, state, "alerts")).collect()
        return sorted((r.player_id, r.last_attended.day, r.change) for r in found)

    arrive([1, 2, 15], [(1, 7, 1.0), (2, 8, 0.5), (15, 8, 0.0), (15, None, 1.0), (1, 9, None), (1, 9, float("nan"))])
    assert alerts() == []  # The 15th is not later than 14 days after the 1st.
    arrive([16], [])
    assert alerts() == [(7, 1)] and changes() == [(7, 1, "raised")]
    arrive([17], [])
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            alerts()
    assert alerts() == [(7, 1), (8, 2)] and changes() == [(7, 1, "standing"), (8, 2, "raised")]
    # A late row shows that player 7 was there on the 15th; then the player is gone for good.
    arrive([30], [(15, 7, 1.0)])
    assert alerts() == [(7, 15), (8, 2)]
    assert changes() == [(7, 1, "withdrawn"), (7, 15, "raised"), (8, 2, "standing")]
    assert alerts() == [(7, 15), (8, 2)] and changes() == [(7, 15, "standing"), (8, 2, "standing")]


def test_repaired_tables_need_no_further_repair(spark, tmp_path):
    # Made-up names and codes as people mistype them.
    source = golden.write_season(
        spark,
        str(tmp_path / "s"),
        teams=[(1, " Atlético   B\t"), (2, "Alpha"), (3, None)],
        match_actions=[(1, " GÓL", 10, 5, None), (1, "gol", 10, 5, None), (1, "gol!", 10, 5, None), (1, None, 10, 5, None)],
        callups=[(9, 10, 1, 5.0), (4, 10, 1, None), (5, None, 1, 5.0), (6, None, 1, 5.0)],
    )
    path, counts = repair.season_repair_run(spark, source, str(tmp_path / "repaired"))
    found = {(r.table_name, r.repair): r.rows for r in counts.collect()}
    assert found["teams", "names"] == 1 and found["match_actions", "codes"] == 1
    assert found["match_actions", "repeated"] == 1 and found["callups", "repeated"] == 1 and len(found) == 6
    assert {r.name for r in read_table(spark, path, "teams").collect()} == {"Atlético B", "Alpha", None}
    assert sorted(r.id for r in read_table(spark, path, "callups").collect()) == [4, 5, 6]
    assert matches.match_action_counts(read_table(spark, path, "match_actions")).first().goals == 1
    again, counts = repair.season_repair_run(spark, path, str(tmp_path / "repaired"))
    assert {r.rows for r in counts.collect()} == {0}
    assert versions.latest(spark, str(tmp_path / "repaired")).path == again
