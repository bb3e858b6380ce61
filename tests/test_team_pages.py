"""Team pages against the season reports run over one team's rows alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.plans import team_pages
from pitchside.sources import versions
from pitchside.sources.catalog import read_table
from tests import golden
from tests.oracle import rows_of, same_rows

TABLES = ("teams", "players", "matches", "callups", "match_actions", "match_minutes")


def _of_one_team(tables, team):
    """The page's outputs from the season reports, over tables cut down to one team."""
    teams, players, matches, *facts = tables
    matches = matches.where(F.col("team_id") == team)
    ids = [r.id for r in matches.collect()]
    callups, actions, minutes = (t.where(F.col("match_id").isin(ids)) for t in facts)
    involved = {r.player_id for t in (callups, actions, minutes) for r in t.select("player_id").collect()}
    players = players.where(F.col("id").isin([p for p in involved if p is not None]))
    return {
        "outcome_summary": M.outcome_summary(matches),
        "player_season_stats": P.player_season_stats(players, minutes, actions, callups, matches),
        "team_totals": M.team_totals(matches, teams),
        "player_match_minutes": P.player_match_minutes(minutes, players, matches),
        "results_by_date": M.results_by_date(matches),
    }


def test_each_page_equals_the_reports_over_its_team(spark, data_dir, tmp_path):
    tables = [read_table(spark, f"{data_dir}/odd", t) for t in TABLES]
    out = str(tmp_path / "pages")
    team_pages.write_team_pages(team_pages.team_pages(*tables), out)
    for team in sorted(r.team_id for r in tables[2].where("team_id is not null").select("team_id").distinct().collect())[::12]:
        for name, expected in _of_one_team(tables, team).items():
            page = team_pages.read_team_page(spark, out, team, name)
            assert page.columns == expected.columns
            assert same_rows(rows_of(page), rows_of(expected)) is None, (team, name)


def test_pages_are_replaced_together(spark, tmp_path, monkeypatch):
    root = golden.write_season(spark, str(tmp_path / "s"))
    tables = [read_table(spark, root, t) for t in TABLES]
    out = str(tmp_path / "pages")
    with pytest.raises(FileNotFoundError):
        team_pages.read_team_page(spark, out, 1, "team_totals")
    team_pages.write_team_pages(team_pages.team_pages(*tables), out)
    team = tables[2].where("team_id is not null").first().team_id
    shown = lambda: team_pages.read_team_page(spark, out, team, "results_by_date").count()
    before = shown()
    assert before > 0
    tables[2] = tables[2].limit(0)
    with monkeypatch.context() as stopped:
        stopped.setattr(versions, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            team_pages.write_team_pages(team_pages.team_pages(*tables), out)
    assert shown() == before
    path = team_pages.write_team_pages(team_pages.team_pages(*tables), out)
    assert shown() == 0
    assert team_pages.written_rows(tables[2], path, ["results_by_date"]).count() == 0


def test_an_event_of_any_kind_puts_a_player_on_the_page(spark, tmp_path):
    root = golden.write_season(spark, str(tmp_path / "s"))
    teams, players, matches, callups, actions, minutes = (read_table(spark, root, t) for t in TABLES)
    match, player = matches.where("team_id is not null").first(), players.first()
    card = spark.createDataFrame([(player.id, "roja", match.id, 5, None)], actions.schema)
    stats = P.team_season_stats(players, minutes.limit(0), card, callups.limit(0), matches).collect()
    assert [(r.team_id, r.player_id, r.callups, r.goals) for r in stats] == [(match.team_id, player.id, 0, 0)]


def test_teams_share_folders(spark, tmp_path):
    root = golden.write_season(spark, str(tmp_path / "s"))
    tables = [read_table(spark, root, t) for t in TABLES]
    assert tables[2].where("team_id is not null").select("team_id").distinct().count() > 1
    path = team_pages.write_team_pages(team_pages.team_pages(*tables), str(tmp_path / "pages"))
    folders = [p.name for p in (tmp_path / "pages").glob("*/results_by_date/*") if p.is_dir()]
    assert path and folders == ["shelf=0"]
