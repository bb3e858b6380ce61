"""Player reports: season measures, event counts, minutes, match log, top scorers.

Every per-player report aggregates each fact table to player grain first and
only then joins the roster, so each join is between tables of player grain.
The aggregates come out of their shuffle hash-partitioned by ``player_id``,
which the following joins on ``player_id`` reuse, so the roster is the only
side shuffled for the joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions import classify_outcome, fill_zero, minutes_share, percent_autoscale
from pitchside.operators.aggregates import (
    action_counts,
    counted_actions,
    grouped,
    sum0,
)
from pitchside.operators.joins import join_scalar
from pitchside.operators.topk import top_k_with_ties
from pitchside.schemas import ACTION_CODES, GOAL_CODE, MATCH_LABELS, MATCH_MINUTES_LENGTH

ACTION_MEASURES = [name for name, _ in ACTION_CODES]

SEASON_STATS_COLUMNS = [
    "player_id",
    "name",
    "alias",
    "shirt_number",
    "position",
    "total_minutes",
    "minutes_pct",
    *ACTION_MEASURES,
    "avg_rating",
    "callups",
    "matches_played",
]


def _roster(players: DataFrame, *cols: str) -> DataFrame:
    return players.select(F.col("id").alias("player_id"), *cols)


def goal_events(match_actions: DataFrame) -> DataFrame:
    """The event rows whose code is exactly the goal code, all columns, repeats kept."""
    return match_actions.where(F.col("action") == F.lit(GOAL_CODE)).select(
        "player_id", "action", "match_id", "minute", "recorded_at"
    )


GOAL_EVENTS_SQL = """
select player_id, action, match_id, minute, recorded_at from match_actions where action = 'gol'
"""


def player_action_counts(match_actions: DataFrame) -> DataFrame:
    """Counts of the five event codes per player with at least one counted event."""
    return action_counts(match_actions, ["player_id"])


_CODE_COUNTS = """
       count(*) filter (where action = 'gol') as goals,
       count(*) filter (where action = 'asistencia') as assists,
       count(*) filter (where action = 'lesion') as injuries,
       count(*) filter (where action = 'amarilla') as yellow_cards,
       count(*) filter (where action = 'gol_encajado') as goals_conceded"""

PLAYER_ACTION_COUNTS_SQL = f"""
select player_id,{_CODE_COUNTS}
from match_actions
where player_id is not null and action in ('gol', 'asistencia', 'lesion', 'amarilla', 'gol_encajado')
group by player_id
"""


PART_COLUMNS = ["callups", "rating_sum", "rated", "total_minutes", "matches_played", *ACTION_MEASURES]


def season_parts(
    callups: DataFrame,
    match_minutes: DataFrame,
    match_actions: DataFrame,
    keys: Sequence[str] = ("player_id",),
) -> DataFrame:
    """Per player, the additive pieces of the season table, in one aggregation.

    With more ``keys``, which all three tables must have, the pieces are per
    combination of these.

    The rows of the three fact tables are projected onto one shape and
    aggregated together by player: call-ups (repeats and null match ids
    count), rating sum and count, minutes over stints with a match id, the
    distinct matches with a stint (whatever the minutes) and the five event
    counts. A sum over no rows of a table stays null, so a player without
    call-ups has a null ``callups``. Spark plans the distinct count as a
    partial aggregate on (player, match) followed by one on player: two
    shuffles of map-side-combined rows for all three tables.
    """
    long_null = F.lit(None).cast("bigint")
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")

    def counted(code: str) -> F.Column:
        return F.when(F.col("action") == F.lit(code), one).otherwise(zero)

    c = callups.select(
        *keys,
        one.alias("callups"),
        F.col("rating").alias("rating_sum"),
        F.when(F.col("rating").isNotNull(), one).otherwise(zero).alias("rated"),
        long_null.alias("minutes"),
        long_null.alias("played_match"),
        *[long_null.alias(m) for m in ACTION_MEASURES],
    )
    m = match_minutes.where(F.col("match_id").isNotNull()).select(
        *keys,
        long_null.alias("callups"),
        F.lit(None).cast("double").alias("rating_sum"),
        long_null.alias("rated"),
        F.col("minutes").cast("bigint").alias("minutes"),
        F.col("match_id").alias("played_match"),
        *[long_null.alias(x) for x in ACTION_MEASURES],
    )
    a = match_actions.select(
        *keys,
        long_null.alias("callups"),
        F.lit(None).cast("double").alias("rating_sum"),
        long_null.alias("rated"),
        long_null.alias("minutes"),
        long_null.alias("played_match"),
        *[counted(code).alias(name) for name, code in ACTION_CODES],
    )
    return grouped(
        c.unionByName(m).unionByName(a),
        keys,
        F.sum("callups").alias("callups"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated").alias("rated"),
        F.sum("minutes").alias("total_minutes"),
        F.count_distinct("played_match").alias("matches_played"),
        *[F.sum(x).alias(x) for x in ACTION_MEASURES],
    )


def combine_parts(*parts: DataFrame) -> DataFrame:
    """Per-player parts from separate sources (each with some of ``PART_COLUMNS``), added up."""
    shaped = [
        p.select(
            "player_id",
            *[
                (F.col(c) if c in p.columns else F.lit(None)).cast(
                    "double" if c == "rating_sum" else "bigint"
                ).alias(c)
                for c in PART_COLUMNS
            ],
        )
        for p in parts
    ]
    out = shaped[0]
    for p in shaped[1:]:
        out = out.unionByName(p)
    return out.groupBy("player_id").agg(*[F.sum(c).alias(c) for c in PART_COLUMNS])


def player_season_stats(
    players: DataFrame,
    match_minutes: DataFrame,
    match_actions: DataFrame,
    callups: DataFrame,
    matches: DataFrame,
    require_callup: bool = True,
    match_length: int = MATCH_MINUTES_LENGTH,
) -> DataFrame:
    """Ten season measures per player.

    With ``require_callup`` (the season page's rule) a player without any
    call-up gets 0 in all ten measures, whatever minutes or events they have.
    ``minutes_pct`` is the minutes as a share of ``match_length`` minutes for
    every distinct match in ``matches``.
    """
    n_matches = matches.agg(F.count_distinct("id").alias("__n_matches"))
    return season_stats_from_parts(
        players,
        season_parts(callups, match_minutes, counted_actions(match_actions)),
        n_matches,
        require_callup=require_callup,
        match_length=match_length,
    )


def season_stats_from_parts(
    players: DataFrame,
    parts: DataFrame,
    n_matches: DataFrame,
    require_callup: bool = True,
    match_length: int = MATCH_MINUTES_LENGTH,
) -> DataFrame:
    """Assembles the season table from per-player parts and the one-row match count.

    ``parts`` has player_id and ``PART_COLUMNS`` (see ``season_parts``);
    ``n_matches`` is one row with ``__n_matches``. The parts come out of
    their aggregation hash-partitioned by player, so the roster is the only
    side shuffled for the join.
    """
    wide = _roster(players, "name", "alias", "shirt_number", "position").join(
        parts, "player_id", "left"
    )
    return join_scalar(wide, n_matches).select(*_season_columns(require_callup, match_length))


def _season_columns(require_callup: bool, match_length: int) -> list[Column]:
    """The season table's columns from the roster's, the parts' and ``__n_matches``."""
    has_callup = F.col("callups").isNotNull() if require_callup else F.lit(True)

    def measure(value, zero):
        return F.when(has_callup, F.coalesce(value, F.lit(zero))).otherwise(F.lit(zero))

    total_minutes = F.coalesce(F.col("total_minutes"), F.lit(0)).cast("bigint")
    avg_rating = F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated"))
    return [
        F.col("player_id"),
        F.col("name"),
        F.col("alias"),
        fill_zero("shirt_number").cast("int").alias("shirt_number"),
        F.col("position"),
        measure(total_minutes, 0).cast("bigint").alias("total_minutes"),
        measure(
            minutes_share(total_minutes, F.col("__n_matches"), match_length), 0.0
        ).alias("minutes_pct"),
        *[measure(F.col(m), 0).cast("bigint").alias(m) for m in ACTION_MEASURES],
        measure(avg_rating, 0.0).cast("double").alias("avg_rating"),
        fill_zero("callups").cast("bigint").alias("callups"),
        measure(F.col("matches_played"), 0).cast("bigint").alias("matches_played"),
    ]


def team_season_stats(
    players: DataFrame,
    match_minutes: DataFrame,
    match_actions: DataFrame,
    callups: DataFrame,
    matches: DataFrame,
    match_length: int = MATCH_MINUTES_LENGTH,
) -> DataFrame:
    """The season table of each team: team_id and the columns of ``player_season_stats``.

    Only what belongs to a team's matches counts for it. A team's players are
    those with a call-up, a stint or an event of any kind in them, so someone
    who helped out elsewhere is in both tables.
    """
    owned = matches.where(F.col("team_id").isNotNull() & F.col("id").isNotNull()).select(
        F.col("id").alias("match_id"), "team_id"
    ).distinct()
    facts = (t.join(owned, "match_id") for t in (callups, match_minutes, match_actions))
    n_matches = owned.groupBy("team_id").agg(F.count(F.lit(1)).alias("__n_matches"))
    return (
        season_parts(*facts, keys=("team_id", "player_id"))
        .join(n_matches, "team_id")
        .join(_roster(players, "name", "alias", "shirt_number", "position"), "player_id")
        .select("team_id", *_season_columns(True, match_length))
    )


def _season_stats_sql(require_callup: bool) -> str:
    mask = "c.callups is not null" if require_callup else "true"
    return f"""
with c as (select player_id, count(*) as callups, avg(rating) as avg_rating
           from callups where player_id is not null group by player_id),
     m as (select player_id, cast(coalesce(sum(minutes), 0) as bigint) as total_minutes,
                  count(distinct match_id) as matches_played
           from match_minutes where player_id is not null and match_id is not null
           group by player_id),
     a as (select player_id,{_CODE_COUNTS}
           from match_actions
           where player_id is not null
             and action in ('gol', 'asistencia', 'lesion', 'amarilla', 'gol_encajado')
           group by player_id),
     n as (select count(distinct id) as n from matches)
select p.id as player_id, p.name, p.alias, coalesce(p.shirt_number, 0) as shirt_number, p.position,
       case when {mask} then coalesce(m.total_minutes, 0) else 0 end as total_minutes,
       case when {mask} and n.n > 0 then 100 * coalesce(m.total_minutes, 0) / (62 * n.n)
            else 0.0 end as minutes_pct,
       case when {mask} then coalesce(a.goals, 0) else 0 end as goals,
       case when {mask} then coalesce(a.assists, 0) else 0 end as assists,
       case when {mask} then coalesce(a.injuries, 0) else 0 end as injuries,
       case when {mask} then coalesce(a.yellow_cards, 0) else 0 end as yellow_cards,
       case when {mask} then coalesce(a.goals_conceded, 0) else 0 end as goals_conceded,
       case when {mask} then coalesce(c.avg_rating, 0.0) else 0.0 end as avg_rating,
       coalesce(c.callups, 0) as callups,
       case when {mask} then coalesce(m.matches_played, 0) else 0 end as matches_played
from players p
left join c on c.player_id = p.id
left join m on m.player_id = p.id
left join a on a.player_id = p.id
cross join n
"""


PLAYER_SEASON_STATS_SQL = _season_stats_sql(True)
PLAYER_SEASON_STATS_ALL_MINUTES_SQL = _season_stats_sql(False)


def player_match_minutes(
    match_minutes: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Minutes per (player, match) pair with both ids known, with player details and match date."""
    per_pair = grouped(
        match_minutes,
        ["player_id", "match_id"],
        sum0("minutes").cast("bigint").alias("minutes"),
    )
    return (
        per_pair.join(_roster(players, "name", "alias", "shirt_number"), "player_id", "left")
        .join(matches.select(F.col("id").alias("match_id"), "match_date"), "match_id", "left")
        .select("player_id", "name", "alias", "shirt_number", "match_id", "match_date", "minutes")
    )


PLAYER_MATCH_MINUTES_SQL = """
select s.player_id, p.name, p.alias, p.shirt_number, s.match_id, m.match_date, s.minutes
from (select player_id, match_id, cast(coalesce(sum(minutes), 0) as bigint) as minutes
      from match_minutes where player_id is not null and match_id is not null
      group by player_id, match_id) s
left join players p on p.id = s.player_id
left join matches m on m.id = s.match_id
"""


def pair_facts(callups: DataFrame, match_minutes: DataFrame, match_actions: DataFrame) -> DataFrame:
    """Per (player, match) pair found in any of the three tables, the additive facts.

    Columns: called_up, rating_sum, rated, stints, minutes and the five event
    counts, each summed over the pair's rows (null where the pair has no row
    in that table). The rows of the three tables are projected onto these
    columns, unioned and aggregated once, so Spark combines them per map
    task and shuffles once on the pair key; no outer joins are needed.
    """
    keys = ["player_id", "match_id"]
    long_null = F.lit(None).cast("bigint")
    double_null = F.lit(None).cast("double")
    one = F.lit(1).cast("bigint")

    def counted(code: str) -> F.Column:
        return F.when(F.col("action") == F.lit(code), one).otherwise(F.lit(0).cast("bigint"))

    c = callups.select(
        *keys,
        one.alias("called_up"),
        F.col("rating").alias("rating_sum"),
        F.when(F.col("rating").isNotNull(), one).otherwise(F.lit(0).cast("bigint")).alias("rated"),
        long_null.alias("stints"),
        long_null.alias("minutes"),
        *[long_null.alias(m) for m in ACTION_MEASURES],
    )
    m = match_minutes.select(
        *keys,
        long_null.alias("called_up"),
        double_null.alias("rating_sum"),
        long_null.alias("rated"),
        one.alias("stints"),
        F.col("minutes").cast("bigint").alias("minutes"),
        *[long_null.alias(x) for x in ACTION_MEASURES],
    )
    a = match_actions.select(
        *keys,
        long_null.alias("called_up"),
        double_null.alias("rating_sum"),
        long_null.alias("rated"),
        long_null.alias("stints"),
        long_null.alias("minutes"),
        *[counted(code).alias(name) for name, code in ACTION_CODES],
    )
    facts = ["called_up", "rating_sum", "rated", "stints", "minutes", *ACTION_MEASURES]
    return grouped(c.unionByName(m).unionByName(a), keys, *[F.sum(x).alias(x) for x in facts])


def player_match_log(
    callups: DataFrame, match_minutes: DataFrame, match_actions: DataFrame
) -> DataFrame:
    """Per (player, match) pair found in any of the three tables: call-ups, rating, minutes, events."""
    return pair_facts(callups, match_minutes, match_actions).select(
        "player_id",
        "match_id",
        fill_zero("called_up").cast("bigint").alias("called_up"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("rating"),
        fill_zero("minutes").cast("bigint").alias("minutes"),
        *[fill_zero(x).cast("bigint").alias(x) for x in ACTION_MEASURES],
    )


def player_form_by_month(
    callups: DataFrame, match_minutes: DataFrame, match_actions: DataFrame, matches: DataFrame
) -> DataFrame:
    """Per player and calendar month of the match date: the month's form.

    Facts are booked to the month of their match (matches with a null or
    unknown date are left out). matches_played counts matches with a stint,
    whatever the minutes; minutes and the event counts are sums (0 if none);
    callups counts call-up rows and avg_rating is their mean rating (null if
    none). The pair facts are of (player, match) grain, so the join to
    matches is against the match table's own grain.
    """
    months = matches.where(F.col("match_date").isNotNull()).select(
        F.col("id").alias("match_id"), F.trunc("match_date", "month").alias("month")
    )
    booked = pair_facts(callups, match_minutes, match_actions).join(months, "match_id", "inner")
    return booked.groupBy("player_id", "month").agg(
        F.count_if(F.col("stints") > 0).alias("matches_played"),
        sum0("minutes").cast("bigint").alias("minutes"),
        sum0("goals").cast("bigint").alias("goals"),
        sum0("assists").cast("bigint").alias("assists"),
        sum0("called_up").cast("bigint").alias("callups"),
        F.when(F.sum("rated") > 0, F.sum("rating_sum") / F.sum("rated")).alias("avg_rating"),
    )


PLAYER_FORM_BY_MONTH_SQL = """
with f as (
  select player_id, match_id, 1 as stint, minutes, 0 as goal, 0 as assist, 0 as callup, null as rating
  from match_minutes where player_id is not null and match_id is not null
  union all
  select player_id, match_id, 0, null, case when action = 'gol' then 1 else 0 end,
         case when action = 'asistencia' then 1 else 0 end, 0, null
  from match_actions where player_id is not null and match_id is not null
  union all
  select player_id, match_id, 0, null, 0, 0, 1, rating
  from callups where player_id is not null and match_id is not null)
select f.player_id, cast(date_trunc('month', m.match_date) as date) as month,
       count(distinct case when f.stint = 1 then f.match_id end) as matches_played,
       cast(coalesce(sum(f.minutes), 0) as bigint) as minutes,
       cast(sum(f.goal) as bigint) as goals, cast(sum(f.assist) as bigint) as assists,
       cast(sum(f.callup) as bigint) as callups, avg(f.rating) as avg_rating
from f join matches m on m.id = f.match_id
where m.match_date is not null
group by f.player_id, cast(date_trunc('month', m.match_date) as date)
"""


PLAYER_MATCH_LOG_SQL = f"""
with k as (select player_id, match_id from callups where player_id is not null and match_id is not null
           union
           select player_id, match_id from match_minutes where player_id is not null and match_id is not null
           union
           select player_id, match_id from match_actions where player_id is not null and match_id is not null),
     c as (select player_id, match_id, count(*) as called_up, avg(rating) as rating
           from callups group by player_id, match_id),
     m as (select player_id, match_id, cast(coalesce(sum(minutes), 0) as bigint) as minutes
           from match_minutes group by player_id, match_id),
     a as (select player_id, match_id,{_CODE_COUNTS}
           from match_actions group by player_id, match_id)
select k.player_id, k.match_id, coalesce(c.called_up, 0) as called_up, c.rating,
       coalesce(m.minutes, 0) as minutes,
       coalesce(a.goals, 0) as goals, coalesce(a.assists, 0) as assists,
       coalesce(a.injuries, 0) as injuries, coalesce(a.yellow_cards, 0) as yellow_cards,
       coalesce(a.goals_conceded, 0) as goals_conceded
from k
left join c on c.player_id = k.player_id and c.match_id = k.match_id
left join m on m.player_id = k.player_id and m.match_id = k.match_id
left join a on a.player_id = k.player_id and a.match_id = k.match_id
"""


def top_scorers(match_actions: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """Players whose goal count ranks among the ``k`` highest, ties at the boundary kept."""
    goals = grouped(
        match_actions.where(F.col("action") == F.lit(GOAL_CODE)),
        ["player_id"],
        F.count(F.lit(1)).alias("goals"),
    )
    ranked = top_k_with_ties(goals, "goals", k)
    return ranked.join(_roster(players, "name"), "player_id", "left").select(
        "player_id", "name", "goals", "rank"
    )


TOP_SCORERS_SQL = """
select g.player_id, p.name, g.goals, g.rank
from (select player_id, goals, cast(rank() over (order by goals desc) as integer) as rank
      from (select player_id, count(*) as goals from match_actions
            where action = 'gol' and player_id is not null group by player_id)) g
left join players p on p.id = g.player_id
where g.rank <= 10
"""


def uncalled_players_with_minutes(
    players: DataFrame, match_minutes: DataFrame, callups: DataFrame
) -> DataFrame:
    """Players with match minutes but no call-up at all: their stints and minutes."""
    stints = grouped(
        match_minutes,
        ["player_id"],
        F.count(F.lit(1)).alias("stints"),
        sum0("minutes").cast("bigint").alias("total_minutes"),
    )
    called = callups.where(F.col("player_id").isNotNull()).select("player_id").distinct()
    return (
        _roster(players, "name")
        .join(stints, "player_id", "inner")
        .join(called, "player_id", "left_anti")
        .select("player_id", "name", "stints", "total_minutes")
    )


UNCALLED_PLAYERS_WITH_MINUTES_SQL = """
select p.id as player_id, p.name, s.stints, s.total_minutes
from players p
join (select player_id, count(*) as stints, cast(coalesce(sum(minutes), 0) as bigint) as total_minutes
      from match_minutes where player_id is not null group by player_id) s on s.player_id = p.id
where not exists (select 1 from callups c where c.player_id = p.id)
"""


def player_team_callups(callups: DataFrame, matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Per (player, team) pair: call-ups for the team's matches and distinct matches."""
    per_pair = grouped(
        callups,
        ["player_id", "match_id"],
        F.count(F.lit(1)).alias("n"),
    )
    booked = per_pair.join(
        matches.where(F.col("team_id").isNotNull()).select(F.col("id").alias("match_id"), "team_id"),
        "match_id",
        "inner",
    )
    per_team = booked.groupBy("player_id", "team_id").agg(
        F.sum("n").cast("bigint").alias("callups"),
        F.count(F.lit(1)).alias("matches"),
    )
    return per_team.join(
        teams.select(F.col("id").alias("team_id"), F.col("name").alias("team_name")),
        "team_id",
        "left",
    ).select("player_id", "team_id", "team_name", "callups", "matches")


PLAYER_TEAM_CALLUPS_SQL = """
select s.player_id, s.team_id, t.name as team_name, s.callups, s.matches
from (select c.player_id, m.team_id, count(*) as callups, count(distinct c.match_id) as matches
      from callups c join matches m on c.match_id = m.id
      where c.player_id is not null and m.team_id is not null
      group by c.player_id, m.team_id) s
left join teams t on t.id = s.team_id
"""


def player_season_globals(
    players: DataFrame,
    match_minutes: DataFrame,
    attendance: DataFrame,
    scale: str = "auto",
) -> DataFrame:
    """Per player: all minutes played and mean training attendance, exertion and attitude.

    Minutes include stints without a match id. Missing means are 0. With
    ``scale='auto'`` the attendance mean is shown as a percentage when its
    largest value over all players is at most 1.
    """
    # Stints and attendance rows aggregated together by player: one shuffle.
    double_null = F.lit(None).cast("double")
    rows = match_minutes.select(
        "player_id",
        F.col("minutes").cast("bigint").alias("minutes"),
        double_null.alias("attended"),
        double_null.alias("rpe"),
        double_null.alias("attitude"),
    ).unionByName(
        attendance.select(
            "player_id", F.lit(None).cast("bigint").alias("minutes"), "attended", "rpe", "attitude"
        )
    )
    per_player = grouped(
        rows,
        ["player_id"],
        F.sum("minutes").alias("minutes_played"),
        F.avg("attended").alias("attendance_pct"),
        F.avg("rpe").alias("avg_rpe"),
        F.avg("attitude").alias("avg_attitude"),
    )
    filled = (
        _roster(players, "name", "alias", "shirt_number")
        .join(per_player, "player_id", "left")
        .select(
            "player_id",
            "name",
            "alias",
            fill_zero("shirt_number").cast("int").alias("shirt_number"),
            fill_zero("minutes_played").cast("bigint").alias("minutes_played"),
            fill_zero("attendance_pct", 0.0).alias("attendance_pct"),
            fill_zero("avg_rpe", 0.0).alias("avg_rpe"),
            fill_zero("avg_attitude", 0.0).alias("avg_attitude"),
        )
    )
    if scale == "auto":
        # Taking the other measures along keeps this aggregation the same as
        # the report's own, so Spark runs it once for both.
        largest = F.max(F.struct("attendance_pct", "minutes_played", "avg_rpe", "avg_attitude"))
        filled = join_scalar(filled, filled.agg(largest["attendance_pct"].alias("__max")))
    else:
        filled = filled.withColumn("__max", F.lit(None).cast("double"))
    return filled.select(
        "player_id",
        "name",
        "alias",
        "shirt_number",
        "minutes_played",
        percent_autoscale("attendance_pct", "__max", scale).alias("attendance_pct"),
        "avg_rpe",
        "avg_attitude",
    )


PLAYER_SEASON_GLOBALS_SQL = """
with g as (
  select p.id as player_id, p.name, p.alias, coalesce(p.shirt_number, 0) as shirt_number,
         coalesce(m.minutes_played, 0) as minutes_played,
         coalesce(a.attendance_pct, 0.0) as attendance_pct,
         coalesce(a.avg_rpe, 0.0) as avg_rpe, coalesce(a.avg_attitude, 0.0) as avg_attitude
  from players p
  left join (select player_id, cast(coalesce(sum(minutes), 0) as bigint) as minutes_played
             from match_minutes where player_id is not null group by player_id) m
         on m.player_id = p.id
  left join (select player_id, avg(attended) as attendance_pct, avg(rpe) as avg_rpe,
                    avg(attitude) as avg_attitude
             from attendance where player_id is not null group by player_id) a
         on a.player_id = p.id)
select player_id, name, alias, shirt_number, minutes_played,
       case when (select max(attendance_pct) from g) <= 1 then attendance_pct * 100
            else attendance_pct end as attendance_pct,
       avg_rpe, avg_attitude
from g
"""


def player_pair_results(match_minutes: DataFrame, matches: DataFrame) -> DataFrame:
    """How the matches ended that two players both played in, for every such pair.

    Players are paired within a match, where there are only as many as a
    squad has; stints of one player in a match count once.
    """
    win, loss, draw = MATCH_LABELS
    played = (
        match_minutes.where(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
        .select("match_id", "player_id")
        .distinct()
    )
    results = matches.select(
        F.col("id").alias("match_id"), classify_outcome("goals_for", "goals_against", MATCH_LABELS).alias("outcome")
    )
    pairs = (
        played.withColumnRenamed("player_id", "player_a")
        .join(results, "match_id")
        .join(played.withColumnRenamed("player_id", "player_b"), "match_id")
        .where("player_a < player_b")
    )
    return pairs.groupBy("player_a", "player_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("outcome") == win).alias("wins"),
        F.count_if(F.col("outcome") == loss).alias("losses"),
        F.count_if(F.col("outcome") == draw).alias("draws"),
    )


PLAYER_PAIR_RESULTS_SQL = """
with s as (select distinct player_id, match_id from match_minutes)
select a.player_id as player_a, b.player_id as player_b, count(*) as matches,
       count(*) filter (where m.goals_for > m.goals_against) as wins,
       count(*) filter (where m.goals_for < m.goals_against) as losses,
       count(*) filter (where m.goals_for is null or m.goals_against is null
                           or m.goals_for = m.goals_against) as draws
from s a join s b on a.match_id = b.match_id and a.player_id < b.player_id
join matches m on m.id = a.match_id
group by a.player_id, b.player_id
"""

# The minutes table in the order of the season page, with each row's place.
ORDERED_MATCH_MINUTES_SQL = f"""
select row_number() over (order by player_id, match_id) as position, *
from ({PLAYER_MATCH_MINUTES_SQL})
"""
