"""Match and team reports: results, outcome counts, team totals and team figures.

Each function takes the season tables it needs as DataFrames and returns a
lazy DataFrame. The ``*_SQL`` constants state the same reports in DuckDB SQL
over views named like the tables; the tests compare both.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import classify_outcome
from pitchside.operators.aggregates import action_counts, callup_summary, grouped, sum0
from pitchside.schemas import MATCH_LABELS


def match_outcomes(matches: DataFrame) -> DataFrame:
    """Every match with 'Ganado', 'Perdido' or 'Empatado' (a missing score is a draw)."""
    return matches.select(
        "id",
        "team_id",
        "match_date",
        "goals_for",
        "goals_against",
        classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome"),
    )


MATCH_OUTCOMES_SQL = """
select id, team_id, match_date, goals_for, goals_against,
       case when goals_for > goals_against then 'Ganado'
            when goals_for < goals_against then 'Perdido'
            else 'Empatado' end as outcome
from matches
"""


def outcome_summary(matches: DataFrame, unknown_label: str | None = None) -> DataFrame:
    """Matches per result label; labels no match has give no row.

    With ``unknown_label``, matches with a missing score are counted under
    that label instead of as draws.
    """
    return (
        matches.select(
            classify_outcome("goals_for", "goals_against", MATCH_LABELS, unknown_label).alias(
                "outcome"
            )
        )
        .groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )


OUTCOME_SUMMARY_SQL = """
select outcome, count(*) as matches
from (select case when goals_for > goals_against then 'Ganado'
                  when goals_for < goals_against then 'Perdido'
                  else 'Empatado' end as outcome
      from matches)
group by outcome
"""

OUTCOME_SUMMARY_UNKNOWN_SQL = """
select outcome, count(*) as matches
from (select case when goals_for > goals_against then 'Ganado'
                  when goals_for < goals_against then 'Perdido'
                  when goals_for is null or goals_against is null then 'Sin resultado'
                  else 'Empatado' end as outcome
      from matches)
group by outcome
"""


def results_by_date(matches: DataFrame) -> DataFrame:
    """Date and score of every match, neither grouped nor filtered."""
    return matches.select(
        F.col("id").alias("match_id"), "match_date", "goals_for", "goals_against"
    )


RESULTS_BY_DATE_SQL = """
select id as match_id, match_date, goals_for, goals_against from matches
"""


def goals_by_date(matches: DataFrame) -> DataFrame:
    """Per match date: matches, matches with both scores, and goal totals."""
    return grouped(
        matches,
        ["match_date"],
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goals_for").isNotNull() & F.col("goals_against").isNotNull()).alias(
            "scored"
        ),
        sum0("goals_for").cast("bigint").alias("goals_for"),
        sum0("goals_against").cast("bigint").alias("goals_against"),
    )


GOALS_BY_DATE_SQL = """
select match_date, count(*) as matches,
       count(*) filter (where goals_for is not null and goals_against is not null) as scored,
       cast(coalesce(sum(goals_for), 0) as bigint) as goals_for,
       cast(coalesce(sum(goals_against), 0) as bigint) as goals_against
from matches where match_date is not null
group by match_date
"""


def _team_names(teams: DataFrame) -> DataFrame:
    return teams.select(F.col("id").alias("team_id"), "name")


def team_totals(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Matches and goal sums per team id seen in matches, with the team name.

    Aggregating first leaves one row per team, so the name lookup joins two
    tables of team grain.
    """
    totals = grouped(
        matches,
        ["team_id"],
        F.count(F.lit(1)).alias("matches"),
        sum0("goals_for").cast("bigint").alias("goals_for"),
        sum0("goals_against").cast("bigint").alias("goals_against"),
    )
    return totals.join(_team_names(teams), "team_id", "left").select(
        "team_id", "name", "matches", "goals_for", "goals_against"
    )


TEAM_TOTALS_SQL = """
select m.team_id, t.name, m.matches, m.goals_for, m.goals_against
from (select team_id, count(*) as matches,
             cast(coalesce(sum(goals_for), 0) as bigint) as goals_for,
             cast(coalesce(sum(goals_against), 0) as bigint) as goals_against
      from matches where team_id is not null group by team_id) m
left join teams t on t.id = m.team_id
"""


def team_outcome_summary(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Won, lost and drawn match counts per team."""
    counts = (
        matches.where(F.col("team_id").isNotNull())
        .select(
            "team_id",
            classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome"),
        )
        .groupBy("team_id", "outcome")
        .agg(F.count(F.lit(1)).alias("matches"))
    )
    return counts.join(_team_names(teams), "team_id", "left").select(
        "team_id", "name", "outcome", "matches"
    )


TEAM_OUTCOME_SUMMARY_SQL = """
select c.team_id, t.name, c.outcome, c.matches
from (select team_id, outcome, count(*) as matches
      from (select team_id,
                   case when goals_for > goals_against then 'Ganado'
                        when goals_for < goals_against then 'Perdido'
                        else 'Empatado' end as outcome
            from matches where team_id is not null)
      group by team_id, outcome) c
left join teams t on t.id = c.team_id
"""


def team_kpis(matches: DataFrame, callups: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team: matches, goals for, call-ups to its matches and their mean rating.

    Call-ups are first reduced to one row per match, so the join to matches
    is between two tables of match grain.
    """
    per_match = callup_summary(callups.select("match_id", "rating"), ["match_id"]).select(
        F.col("match_id").alias("id"),
        "callups",
        "rated",
        "rating_sum",
    )
    per_team = (
        matches.where(F.col("team_id").isNotNull())
        .select("id", "team_id", "goals_for")
        .join(per_match, "id", "left")
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            sum0("goals_for").cast("bigint").alias("goals_for"),
            sum0("callups").cast("bigint").alias("callups"),
            F.sum("rating_sum").alias("__rating_sum"),
            F.sum("rated").alias("__rated"),
        )
    )
    return per_team.join(_team_names(teams), "team_id", "left").select(
        "team_id",
        "name",
        "matches",
        "goals_for",
        "callups",
        F.when(F.col("__rated") > 0, F.col("__rating_sum") / F.col("__rated")).alias("avg_rating"),
    )


TEAM_KPIS_SQL = """
select m.team_id, t.name, m.matches, m.goals_for, coalesce(c.callups, 0) as callups, c.avg_rating
from (select team_id, count(*) as matches,
             cast(coalesce(sum(goals_for), 0) as bigint) as goals_for
      from matches where team_id is not null group by team_id) m
left join (select mm.team_id, count(*) as callups, avg(c.rating) as avg_rating
           from callups c join matches mm on c.match_id = mm.id
           where mm.team_id is not null group by mm.team_id) c on c.team_id = m.team_id
left join teams t on t.id = m.team_id
"""


def rating_by_outcome(callups: DataFrame, matches: DataFrame) -> DataFrame:
    """Mean coach rating of call-ups by the result of the match they were for.

    Call-ups are reduced per match before the join, then weighted back.
    """
    per_match = callup_summary(callups.select("match_id", "rating"), ["match_id"])
    outcomes = matches.select(
        F.col("id").alias("match_id"),
        classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome"),
    )
    return (
        per_match.join(outcomes, "match_id", "inner")
        .groupBy("outcome")
        .agg(
            F.sum("callups").cast("bigint").alias("callups"),
            F.sum("rated").cast("bigint").alias("rated"),
            F.sum("rating_sum").alias("__sum"),
        )
        .select(
            "outcome",
            "callups",
            "rated",
            F.when(F.col("rated") > 0, F.col("__sum") / F.col("rated")).alias("avg_rating"),
        )
    )


RATING_BY_OUTCOME_SQL = """
select outcome, count(*) as callups, count(rating) as rated, avg(rating) as avg_rating
from (select c.rating,
             case when m.goals_for > m.goals_against then 'Ganado'
                  when m.goals_for < m.goals_against then 'Perdido'
                  else 'Empatado' end as outcome
      from callups c join matches m on c.match_id = m.id)
group by outcome
"""


def match_squad_summary(
    matches: DataFrame, callups: DataFrame, match_minutes: DataFrame
) -> DataFrame:
    """Per match: squad size, rated call-ups, mean rating, minutes logged and players used."""
    squad = callup_summary(callups.select("match_id", "rating"), ["match_id"])
    used = grouped(
        match_minutes,
        ["match_id"],
        sum0("minutes").cast("bigint").alias("minutes_logged"),
        F.count_distinct("player_id").alias("players_used"),
    )
    return (
        matches.select(F.col("id").alias("match_id"))
        .join(squad, "match_id", "left")
        .join(used, "match_id", "left")
        .select(
            "match_id",
            F.coalesce("callups", F.lit(0)).cast("bigint").alias("callups"),
            F.coalesce("rated", F.lit(0)).cast("bigint").alias("rated"),
            "avg_rating",
            F.coalesce("minutes_logged", F.lit(0)).cast("bigint").alias("minutes_logged"),
            F.coalesce("players_used", F.lit(0)).cast("bigint").alias("players_used"),
        )
    )


MATCH_SQUAD_SUMMARY_SQL = """
select m.id as match_id, coalesce(c.callups, 0) as callups, coalesce(c.rated, 0) as rated,
       c.avg_rating, coalesce(u.minutes_logged, 0) as minutes_logged,
       coalesce(u.players_used, 0) as players_used
from matches m
left join (select match_id, count(*) as callups, count(rating) as rated, avg(rating) as avg_rating
           from callups group by match_id) c on c.match_id = m.id
left join (select match_id, cast(coalesce(sum(minutes), 0) as bigint) as minutes_logged,
                  count(distinct player_id) as players_used
           from match_minutes group by match_id) u on u.match_id = m.id
"""


def match_action_counts(match_actions: DataFrame) -> DataFrame:
    """Counts of the five event codes per match id, for matches with a counted event."""
    return action_counts(match_actions, ["match_id"])


_CODE_COUNTS = """
       count(*) filter (where action = 'gol') as goals,
       count(*) filter (where action = 'asistencia') as assists,
       count(*) filter (where action = 'lesion') as injuries,
       count(*) filter (where action = 'amarilla') as yellow_cards,
       count(*) filter (where action = 'gol_encajado') as goals_conceded"""

MATCH_ACTION_COUNTS_SQL = f"""
select match_id,{_CODE_COUNTS}
from match_actions
where match_id is not null and action in ('gol', 'asistencia', 'lesion', 'amarilla', 'gol_encajado')
group by match_id
"""


def team_action_counts(
    match_actions: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Counts of the five event codes per team, booking each event to its match's team.

    Events are first counted per match, so the join to matches is between two
    tables of match grain; the team roll-up then sums five counts.
    """
    per_match = match_action_counts(match_actions)
    names = [name for name in per_match.columns if name != "match_id"]
    per_team = (
        per_match.join(
            matches.where(F.col("team_id").isNotNull()).select(
                F.col("id").alias("match_id"), "team_id"
            ),
            "match_id",
            "inner",
        )
        .groupBy("team_id")
        .agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    )
    return per_team.join(_team_names(teams), "team_id", "left").select(
        "team_id", "name", *names
    )


TEAM_ACTION_COUNTS_SQL = f"""
select c.team_id, t.name, c.goals, c.assists, c.injuries, c.yellow_cards, c.goals_conceded
from (select m.team_id,{_CODE_COUNTS}
      from match_actions a join matches m on a.match_id = m.id
      where m.team_id is not null
        and a.action in ('gol', 'asistencia', 'lesion', 'amarilla', 'gol_encajado')
      group by m.team_id) c
left join teams t on t.id = c.team_id
"""

# The matches table as declared: what a full scan of it returns.
MATCHES_SQL = """
select id, team_id, match_date, goals_for, goals_against, opponent from matches
"""


def opponent_key(c: str = "opponent") -> F.Column:
    """Opponent text compared without case or spacing differences."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")))


def opponent_results(matches: DataFrame) -> DataFrame:
    """Per opponent (names compared without case or spacing differences): results and goals.

    Matches with a null or blank opponent are left out; a missing score counts
    as a draw, as everywhere else; goal sums skip missing scores (0 if none).
    """
    keyed = matches.select(
        opponent_key().alias("opponent"),
        classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome"),
        "goals_for",
        "goals_against",
    ).where(F.col("opponent").isNotNull() & (F.col("opponent") != F.lit("")))
    win, loss, draw = MATCH_LABELS
    return keyed.groupBy("opponent").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome") == F.lit(win)).alias("won"),
        F.count_if(F.col("outcome") == F.lit(loss)).alias("lost"),
        F.count_if(F.col("outcome") == F.lit(draw)).alias("drawn"),
        sum0("goals_for").cast("bigint").alias("goals_for"),
        sum0("goals_against").cast("bigint").alias("goals_against"),
    )


OPPONENT_RESULTS_SQL = r"""
select opponent, count(*) as matches,
       count(*) filter (where goals_for > goals_against) as won,
       count(*) filter (where goals_for < goals_against) as lost,
       count(*) - count(*) filter (where goals_for > goals_against)
                - count(*) filter (where goals_for < goals_against) as drawn,
       cast(coalesce(sum(goals_for), 0) as bigint) as goals_for,
       cast(coalesce(sum(goals_against), 0) as bigint) as goals_against
from (select lower(trim(regexp_replace(opponent, '\s+', ' ', 'g'))) as opponent,
             goals_for, goals_against from matches)
where opponent is not null and opponent <> ''
group by opponent
"""


def opponent_results_unicode(matches: DataFrame) -> DataFrame:
    """Results and goals per opponent, names compared without case, spacing or the form of their accents.

    Names come out in lower case with single spaces and composed accents; null
    names are left out. Rows are added up by stored name first, so only
    distinct names pass through Python.
    """

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        compose = lambda text: unicodedata.normalize("NFC", text)
        return names.map(lambda name: compose(" ".join(compose(name).lower().split())))

    win, loss, _ = MATCH_LABELS
    outcome = classify_outcome("goals_for", "goals_against", MATCH_LABELS)
    counts = {
        "matches": F.lit(1),
        "wins": (outcome == win).cast("int"),
        "losses": (outcome == loss).cast("int"),
        "draws": (~outcome.isin(win, loss)).cast("int"),
        "goals_for": F.col("goals_for"),
        "goals_against": F.col("goals_against"),
    }
    stored = (
        matches.where(F.col("opponent").isNotNull())
        .select("opponent", *[value.cast("bigint").alias(name) for name, value in counts.items()])
        .groupBy("opponent")
        .agg(*[F.sum(name).alias(name) for name in counts])
    )
    return (
        stored.withColumn("opponent", plain("opponent"))
        .groupBy("opponent")
        .agg(*[sum0(name).cast("bigint").alias(name) for name in counts])
    )


def team_streaks(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per team: its longest winning and unbeaten runs, and the run it is on now.

    Matches run by date, then id; a missing score counts as a draw. A run's
    length at a match is the match's number less that of the last match that
    broke such a run.
    """
    win, loss, _ = MATCH_LABELS
    order = Window.partitionBy("team_id").orderBy("match_date", "id")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since = lambda broken: F.col("number") - F.coalesce(F.max(F.when(broken, F.col("number"))).over(so_far), F.lit(0))
    numbered = matches.where(F.col("team_id").isNotNull() & F.col("match_date").isNotNull()).select(
        "team_id",
        "match_date",
        "id",
        classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome"),
        F.row_number().over(order).cast("bigint").alias("number"),
    )
    runs = numbered.withColumn("changed", ~F.col("outcome").eqNullSafe(F.lag("outcome").over(order))).select(
        "team_id",
        "outcome",
        "number",
        since(F.col("outcome") != win).alias("wins"),
        since(F.col("outcome") == loss).alias("unbeaten"),
        (since(F.col("changed")) + 1).alias("same"),
    )
    return (
        runs.groupBy("team_id")
        .agg(
            F.max("wins").alias("longest_win_run"),
            F.max("unbeaten").alias("longest_unbeaten_run"),
            F.max_by("outcome", "number").alias("current_outcome"),
            F.max_by("same", "number").alias("current_run"),
        )
        .join(teams.select(F.col("id").alias("team_id"), "name"), "team_id", "left")
        .select("team_id", "name", "longest_win_run", "longest_unbeaten_run", "current_outcome", "current_run")
    )


TEAM_STREAKS_SQL = """
with m as (
  select team_id, case when goals_for > goals_against then 'Ganado'
                       when goals_for < goals_against then 'Perdido' else 'Empatado' end as outcome,
         row_number() over (partition by team_id order by match_date, id) as n
  from matches where team_id is not null and match_date is not null),
r as (
  select a.team_id, a.n as first, b.n as last,
         count(*) filter (where x.outcome <> 'Ganado') as not_won,
         count(*) filter (where x.outcome = 'Perdido') as lost,
         count(distinct x.outcome) as kinds
  from m a join m b on a.team_id = b.team_id and a.n <= b.n
  join m x on x.team_id = a.team_id and x.n between a.n and b.n
  group by 1, 2, 3),
l as (select team_id, max(n) as n, max_by(outcome, n) as outcome from m group by 1)
select l.team_id, any_value(t.name) as name,
       coalesce(max(last - first + 1) filter (where not_won = 0), 0) as longest_win_run,
       coalesce(max(last - first + 1) filter (where lost = 0), 0) as longest_unbeaten_run,
       any_value(l.outcome) as current_outcome,
       max(last - first + 1) filter (where kinds = 1 and last = l.n) as current_run
from l join r using (team_id) left join teams t on t.id = l.team_id
group by l.team_id
"""
