"""A season page for every team, with figures taken over that team's matches only.

All teams' pages are computed together, one job per output. A file for every
team would take longer to create than to fill, so some hundred teams share a
folder, ``<output>/shelf=<number>``. Its files are sorted by team and cut into
small pages with their lowest and highest team, so that one team's page is read
without the others. All pages of a run are one version, which is put in use
when it is whole.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions import classify_outcome
from pitchside.operators.aggregates import grouped, sum0
from pitchside.plans import matches as M
from pitchside.plans import players as P
from pitchside.schemas import MATCH_LABELS
from pitchside.sources import versions

TEAM = "team"
SHELF = "shelf"
TEAMS_PER_SHELF = 256
# Parquet keeps the lowest and highest value of so many rows, and readers skip those without the team.
ROWS_PER_PAGE = 1000


def _shelf(team: Column, shelves: int) -> Column:
    return F.pmod(F.xxhash64(team.cast("bigint")), F.lit(shelves))


def team_pages(
    teams: DataFrame,
    players: DataFrame,
    matches: DataFrame,
    callups: DataFrame,
    match_actions: DataFrame,
    match_minutes: DataFrame,
) -> dict[str, DataFrame]:
    """The five outputs of a page, each for all teams, with the column ``team`` beside its own."""
    own = matches.where(F.col("team_id").isNotNull())
    team = F.col("team_id").alias(TEAM)
    outcome = classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome")
    stats = P.team_season_stats(players, match_minutes, match_actions, callups, own)
    # Stints are added up by match before they meet its team, and players' names come last.
    minutes = grouped(match_minutes, ["player_id", "match_id"], sum0("minutes").cast("bigint").alias("minutes"))
    roster = players.select(F.col("id").alias("player_id"), "name", "alias", "shirt_number")
    return {
        "outcome_summary": own.select(team, outcome).groupBy(TEAM, "outcome").agg(F.count(F.lit(1)).alias("matches")),
        "player_season_stats": stats.withColumnRenamed("team_id", TEAM),
        "team_totals": M.team_totals(own, teams).select(team, "*"),
        "player_match_minutes": minutes.join(own.select(F.col("id").alias("match_id"), team, "match_date"), "match_id")
        .join(roster, "player_id", "left")
        .select(TEAM, "player_id", "name", "alias", "shirt_number", "match_id", "match_date", "minutes"),
        "results_by_date": own.select(team, F.col("id").alias("match_id"), "match_date", "goals_for", "goals_against"),
    }


def write_team_pages(pages: dict[str, DataFrame], out_root: str) -> str:
    """Writes all pages as a new version under ``out_root`` and puts it in use; returns its folder.

    Rows are gathered by shelf before writing, so that a shelf is a few files and
    not one from every task; a very large one is divided among several tasks.
    """
    spark = next(iter(pages.values())).sparkSession
    path = versions.begin(spark, out_root.rstrip("/"))
    shelves = pages["team_totals"].select(TEAM).distinct().count() // TEAMS_PER_SHELF + 1

    def write(item: tuple[str, DataFrame]) -> None:
        name, rows = item
        shelved = rows.withColumn(SHELF, _shelf(F.col(TEAM), shelves)).hint("rebalance", SHELF)
        writer = shelved.sortWithinPartitions(SHELF, TEAM).write.partitionBy(SHELF)
        writer.option("parquet.page.row.count.limit", str(ROWS_PER_PAGE)).parquet(f"{path}/{name}")

    with ThreadPoolExecutor(max_workers=len(pages)) as pool:
        list(pool.map(write, pages.items()))
    versions.complete(spark, path, {SHELF: shelves} | {name: rows.schema.jsonValue() for name, rows in pages.items()})
    return path


def read_team_page(spark: SparkSession, out_root: str, team_id: int, output: str) -> DataFrame:
    """One output of one team's page as last written; no rows if the team has none."""
    version = versions.latest(spark, out_root.rstrip("/"))
    if version is None:
        raise FileNotFoundError(f"no team pages under {out_root}")
    schema = T.StructType.fromJson(version.facts[output])
    shelf = spark.range(1).select(_shelf(F.lit(team_id), version.facts[SHELF])).first()[0]
    path = f"{version.path}/{output}/{SHELF}={shelf}"
    rows = spark.read.schema(schema).parquet(path) if versions.exists(spark, path) else spark.createDataFrame([], schema)
    return rows.where(F.col(TEAM) == team_id).drop(TEAM)


def written_rows(matches: DataFrame, path: str, outputs: list[str]) -> DataFrame:
    """(team_id, output, rows) for every team and output of the version ``path``, counted from its files."""
    spark = matches.sparkSession
    names = F.explode(F.array(*[F.lit(name) for name in outputs])).alias("output")
    expected = matches.where(F.col("team_id").isNotNull()).select("team_id").distinct().select("team_id", names)
    counts = None
    for name in outputs:
        files = spark.read.schema(f"{TEAM} bigint").parquet(f"{path}/{name}")
        one = files.groupBy(F.col(TEAM).alias("team_id")).agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit(name))
        counts = one if counts is None else counts.unionByName(one)
    return expected.join(counts, ["team_id", "output"], "left").select(
        "team_id", "output", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


TEAM_PAGE_ROWS_SQL = """
with own as (select distinct team_id, id as match_id from matches where team_id is not null),
     involved as (select match_id, player_id from callups
                  union select match_id, player_id from match_minutes
                  union select match_id, player_id from match_actions),
     counts as (
       select team_id, 'outcome_summary' as output,
              count(distinct case when goals_for > goals_against then 1 when goals_for < goals_against then 2 else 3 end) as n
       from matches group by team_id
       union all
       select team_id, 'player_season_stats', count(distinct player_id)
       from own join involved using (match_id) join players on players.id = player_id group by team_id
       union all
       select team_id, 'team_totals', 1 from own group by team_id
       union all
       select team_id, 'player_match_minutes', count(distinct (player_id, match_id))
       from own join match_minutes using (match_id) where player_id is not null group by team_id
       union all
       select team_id, 'results_by_date', count(*) from matches group by team_id)
select t.team_id, o.output, coalesce(c.n, 0) as rows
from (select distinct team_id from own) t
cross join (select distinct output from counts) o
left join counts c on c.team_id = t.team_id and c.output = o.output
"""
