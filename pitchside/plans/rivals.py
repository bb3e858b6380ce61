"""Matches seen from both sides: answers to goals, and opponents whose names are misspelt."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.aggregates import sum0
from pitchside.schemas import GOAL_CODE

CONCEDED_CODE = "gol_encajado"
# Stands for any one character. Names have single spaces only, so no name contains it.
ANY = "\n"


def goal_responses(match_actions: DataFrame, matches: DataFrame, teams: DataFrame, within: int = 10) -> DataFrame:
    """Per team, how often a goal scored or conceded is answered in the ``within`` minutes after it.

    Events are counted per match and minute first. A goal is answered if the
    same match has one of the other kind 1 to ``within`` minutes later; what
    happens in the same minute has no known order. Repeated events count each.
    """
    minutes = (
        match_actions.where(F.col("minute").isNotNull() & F.col("action").isin(GOAL_CODE, CONCEDED_CODE))
        .groupBy("match_id", "minute")
        .agg(
            F.count_if(F.col("action") == GOAL_CODE).alias("scored"),
            F.count_if(F.col("action") == CONCEDED_CODE).alias("conceded"),
        )
    )
    after = Window.partitionBy("match_id").orderBy("minute").rangeBetween(1, within)
    answered = minutes.select(
        "match_id",
        "scored",
        "conceded",
        F.when(F.sum("conceded").over(after) > 0, F.col("scored")).alias("conceded_after_scoring"),
        F.when(F.sum("scored").over(after) > 0, F.col("conceded")).alias("scored_after_conceding"),
    )
    counts = ["scored", "conceded", "conceded_after_scoring", "scored_after_conceding"]
    per_match = answered.groupBy("match_id").agg(*[sum0(c).alias(c) for c in counts])
    owned = matches.where(F.col("team_id").isNotNull()).select(F.col("id").alias("match_id"), "team_id")
    return (
        per_match.join(owned, "match_id")
        .groupBy("team_id")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .join(teams.select(F.col("id").alias("team_id"), "name"), "team_id", "left")
        .select("team_id", "name", *counts)
    )


GOAL_RESPONSES_SQL = """
with events as (
  select m.team_id, a.match_id, a.minute, a.action
  from match_actions a join matches m on m.id = a.match_id
  where a.minute is not null and m.team_id is not null and a.action in ('gol', 'gol_encajado')),
answered as (
  select team_id, action, exists (
    select 1 from events o where o.match_id = e.match_id and o.action <> e.action
      and o.minute between e.minute + 1 and e.minute + 10) as answered
  from events e)
select e.team_id, any_value(t.name) as name,
       count(*) filter (action = 'gol') as scored,
       count(*) filter (action = 'gol_encajado') as conceded,
       count(*) filter (action = 'gol' and answered) as conceded_after_scoring,
       count(*) filter (action = 'gol_encajado' and answered) as scored_after_conceding
from answered e left join teams t on t.id = e.team_id
group by e.team_id
"""


def single_error_pairs(names: DataFrame) -> DataFrame:
    """All pairs (a, b) of different names that one typing error turns into each other.

    ``names`` has one column of distinct texts. Pairs meet in equality joins
    on what the error leaves: the name with one place open for a replaced
    character, without one character, or with two neighbours swapped. So every
    pair that meets is a result, and each meets once.
    """
    (name,) = names.columns
    places = F.when(F.length(name) > 0, F.sequence(F.lit(1), F.length(name)))
    place = lambda edited: F.array_distinct(F.transform(places, lambda i: edited(i)))
    before = lambda i: F.substring(name, F.lit(1), i - 1)
    rest = lambda i: F.substring(name, i, F.length(name))
    opened = names.select(F.col(name).alias("a"), F.explode(place(lambda i: F.concat(before(i), F.lit(ANY), rest(i + 1)))).alias("form"))
    replaced = opened.join(opened.withColumnRenamed("a", "b"), "form").where("a < b")
    shorter = names.select(F.col(name).alias("a"), F.explode(place(lambda i: F.concat(before(i), rest(i + 1)))).alias("b"))
    first, second = (lambda i: F.substring(name, i, F.lit(1))), (lambda i: F.substring(name, i + 1, F.lit(1)))
    exchange = lambda i: F.when(first(i) < second(i), F.concat(before(i), second(i), first(i), rest(i + 2)))
    swapped = names.select(F.col(name).alias("a"), F.explode(place(exchange)).alias("b")).where("b <> a and length(b) = length(a)")
    other = names.select(F.col(name).alias("b"))
    return replaced.select("a", "b").union(shorter.union(swapped).join(other, "b").select("a", "b"))


def opponent_misspellings(opponents: DataFrame) -> DataFrame:
    """Pairs of opponent names one typing error apart, the more frequent name first.

    ``opponents`` has the distinct names in ``opponent`` and the number of
    their matches in ``matches``. Equally frequent names are in code point order.
    """
    pairs = single_error_pairs(opponents.select("opponent"))
    for side in ("a", "b"):
        count = opponents.select(F.col("opponent").alias(side), F.struct((-F.col("matches")).alias("rank"), F.col("opponent").alias("name")).alias(f"{side}_name"))
        pairs = pairs.join(count, side)
    name, suspect = F.least("a_name", "b_name"), F.greatest("a_name", "b_name")
    return pairs.select(name.alias("name"), suspect.alias("suspect")).select(
        "name.name",
        F.col("suspect.name").alias("suspect"),
        (-F.col("name.rank")).alias("name_matches"),
        (-F.col("suspect.rank")).alias("suspect_matches"),
    )
