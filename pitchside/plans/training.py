"""Training reports: the next match of each session and training load against results.

A session's next match is the match with the earliest date on or after the
session's date, over all teams, lowest id on ties. That is a forward as-of
join on a date (``pitchside.operators.asof``).

The detail report repeats an attendance row once per call-up of the player
for that next match (null equals null), so the grouped reports never build
that fan-out: they count call-ups per (match, player) first and weight each
attendance row by that count, which gives the same means without the
repeated rows and without a hot key multiplying in one task.

However many matches there are, only one per date is ever a next match. Its
squads are a small table, which is sent to the attendance rows. Rows without a
next match meet the call-ups without a match by player.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions import classify_outcome, percent_autoscale, round2
from pitchside.operators.aggregates import grouped, sum0
from pitchside.operators.asof import asof_forward, next_date_map
from pitchside.operators.joins import dealt_by, join_nullsafe, join_scalar, tasks_for
from pitchside.schemas import GUEST_PLAYER_ID, TRAINING_LABELS

# What a coach notes about a player at a session.
TRAINING_MEASURES = ("attended", "rpe", "attitude")


def training_next_match(trainings: DataFrame, matches: DataFrame) -> DataFrame:
    """(training_id, match_id) for every session that has a next match."""
    sessions = trainings.select(F.col("id").alias("training_id"), "training_date")
    return asof_forward(
        sessions,
        "training_date",
        matches.select("id", "match_date"),
        "match_date",
        "id",
        "match_id",
        how="inner",
    ).select("training_id", "match_id")


TRAINING_NEXT_MATCH_SQL = """
select t.id as training_id, n.match_id
from trainings t
join (select match_date, min(id) as match_id from matches
      where match_date is not null group by match_date) n
  on n.match_date = (select min(m.match_date) from matches m where m.match_date >= t.training_date)
where t.training_date is not null
"""


def trainings_without_next_match(trainings: DataFrame, matches: DataFrame) -> DataFrame:
    """Sessions with no match on the same or a later date, undated sessions included."""
    latest = matches.agg(F.max("match_date").alias("__latest"))
    followed = F.coalesce(F.col("training_date") <= F.col("__latest"), F.lit(False))
    return join_scalar(trainings.select(F.col("id").alias("training_id"), "training_date"), latest).where(
        ~followed
    ).select("training_id", "training_date")


TRAININGS_WITHOUT_NEXT_MATCH_SQL = """
select t.id as training_id, t.training_date
from trainings t
where t.training_date is null
   or not exists (select 1 from matches m where m.match_date >= t.training_date)
"""


def _session_results(trainings: DataFrame, matches: DataFrame) -> DataFrame:
    """(training_id, match_id, outcome) for sessions with a next match.

    Results are joined to the dates, not to the sessions: a season has few
    match dates, and shuffling every session by its next match would put all
    of them in a few tasks. Both broadcasts have one row per date at most.
    """
    dates = next_date_map(
        trainings.select(F.col("training_date").alias("d")),
        matches.select(F.col("match_date").alias("d"), F.col("id").alias("rid")),
    )
    results = F.broadcast(dates).join(matches, F.col("rid") == matches["id"]).select(
        F.col("d").alias("training_date"),
        F.col("rid").alias("match_id"),
        classify_outcome("goals_for", "goals_against", TRAINING_LABELS).alias("outcome"),
    )
    return (
        trainings.select(F.col("id").alias("training_id"), "training_date")
        .join(F.broadcast(results), "training_date")
        .select("training_id", "match_id", "outcome")
    )


def _next_match_callups(callups: DataFrame, trainings: DataFrame, matches: DataFrame) -> DataFrame:
    """The call-ups for matches that are the next one of a session: the squads of one match per date at most."""
    dates = next_date_map(
        trainings.select(F.col("training_date").alias("d")),
        matches.select(F.col("match_date").alias("d"), F.col("id").alias("rid")),
    )
    return callups.join(F.broadcast(dates.select(F.col("rid").alias("match_id")).distinct()), "match_id", "left_semi")


def _draw_if_missing(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(TRAINING_LABELS[2]))


# The guest's rows are dealt out in so many shares at least, as one player's rows would all meet in one task.
GUEST_SHARES = 256


def _guest_share(guest: F.Column, others: F.Column) -> F.Column:
    return F.when(F.col("player_id") == GUEST_PLAYER_ID, guest).otherwise(others)


def training_outcome_detail(
    attendance: DataFrame,
    trainings: DataFrame,
    matches: DataFrame,
    callups: DataFrame,
    players: DataFrame,
    scale: str = "auto",
) -> DataFrame:
    """Each attendance row with the next match's result and the player's rating in it.

    One row per attendance row and matching call-up for (next match, player),
    null equal to null; a row without a call-up appears once with a null
    rating. ``attended_pct`` is scaled to a percentage by ``scale`` (see
    ``percent_autoscale``), with the largest attendance value deciding 'auto'.
    """
    tasks = tasks_for(attendance)
    share_count = max(GUEST_SHARES, tasks)
    squads = _next_match_callups(callups, trainings, matches).select("match_id", "player_id", "rating")
    rows = join_nullsafe(
        dealt_by(attendance, tasks, "training_id").join(_session_results(trainings, matches), "training_id", "left"),
        F.broadcast(squads),
        ["match_id", "player_id"],
        "left",
    ).withColumn("share", _guest_share(F.pmod(F.xxhash64(*attendance.columns), F.lit(share_count)).cast("int"), F.lit(0)))
    # What is known of a player: the names, and the ratings that belong to no match.
    unplaced = (
        callups.where(F.col("match_id").isNull())
        .groupBy("player_id")
        .agg(F.collect_list(F.struct("rating")).alias("unplaced"))
    )
    people = join_nullsafe(
        unplaced.withColumnRenamed("player_id", "called_id"),
        players.where(F.col("id").isNotNull()).select(F.col("id").alias("called_id"), F.col("id"), "name", "alias", "shirt_number"),
        ["called_id"],
        "full",
    ).select(F.coalesce("called_id", "id").alias("player_id"), "name", "alias", "shirt_number", "unplaced")
    shares = _guest_share(F.sequence(F.lit(0), F.lit(share_count - 1)), F.array(F.lit(0)))
    people = people.select("*", F.explode(shares).alias("share"))
    # A missing player equals a missing player, so rows are dealt out and joined by whether there is one, too.
    whose = {"player": F.coalesce("player_id", F.lit(0)), "is_known": F.col("player_id").isNotNull()}
    keys = [*whose, "share"]
    # Rows are repeated last, so that no repeated row is shuffled.
    named = (
        dealt_by(rows.withColumns(whose), tasks, *keys)
        .join(people.withColumns(whose).drop("player_id"), keys, "left")
        .select("*", F.explode_outer(F.when(F.col("match_id").isNull(), F.col("unplaced"))).alias("one"))
        .withColumn("rating", F.coalesce("rating", "one.rating"))
    )
    if scale == "auto":
        named = join_scalar(
            named, largest_attended(attendance).withColumnRenamed("__global_max", "__max")
        )
    else:
        named = named.withColumn("__max", F.lit(None).cast("double"))
    return named.select(
        "training_id",
        "player_id",
        "match_id",
        "name",
        "alias",
        "shirt_number",
        percent_autoscale("attended", "__max", scale).alias("attended_pct"),
        "rpe",
        "attitude",
        "rating",
        _draw_if_missing("outcome").alias("outcome"),
    )


_DETAIL_CTE = """
with nm as (
  select t.id as training_id, n.match_id
  from trainings t
  join (select match_date, min(id) as match_id from matches
        where match_date is not null group by match_date) n
    on n.match_date = (select min(m.match_date) from matches m where m.match_date >= t.training_date)
  where t.training_date is not null),
d as (
  select a.training_id, a.player_id, nm.match_id, p.name, p.alias, p.shirt_number,
         case when (select max(attended) from attendance) <= 1 then a.attended * 100
              else a.attended end as attended_pct,
         a.rpe, a.attitude, c.rating,
         case when m.goals_for > m.goals_against then 'Gana'
              when m.goals_for < m.goals_against then 'Pierde'
              else 'Empata' end as outcome
  from attendance a
  left join nm on nm.training_id = a.training_id
  left join callups c on c.match_id is not distinct from nm.match_id
                     and c.player_id is not distinct from a.player_id
  left join matches m on m.id = nm.match_id
  left join players p on p.id = a.player_id)
"""

TRAINING_OUTCOME_DETAIL_SQL = (
    _DETAIL_CTE
    + """
select training_id, player_id, match_id, name, alias, shirt_number, attended_pct,
       rpe, attitude, rating, outcome
from d
"""
)


def attendance_partials(attendance: DataFrame, *keys: str) -> DataFrame:
    """Per attendance row, its ``keys`` and the additive pieces of the training means.

    Each value is rounded to two decimals first, as the page shows it. Sums
    of these columns over any set of rows give that set's means, so they can
    be combined across rows and groups.
    """
    att = F.col("attended")

    def present(c: F.Column) -> F.Column:
        return F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return attendance.select(
        *keys,
        F.lit(1).cast("bigint").alias("rows"),
        round2(att * F.lit(100.0)).alias("att_pct_sum"),
        round2(att).alias("att_sum"),
        present(att).alias("att_n"),
        round2("rpe").alias("rpe_sum"),
        present(F.col("rpe")).alias("rpe_n"),
        round2("attitude").alias("attitude_sum"),
        present(F.col("attitude")).alias("attitude_n"),
    )


PARTIAL_SUMS = ("rows", "att_pct_sum", "att_sum", "att_n", "rpe_sum", "rpe_n", "attitude_sum", "attitude_n")


def callup_counts(callups: DataFrame) -> DataFrame:
    """Call-ups per (match, player); null keys form their own groups, as null equals null."""
    return callups.groupBy("match_id", "player_id").agg(F.count(F.lit(1)).alias("callups"))


def weighted_attendance(
    attendance: DataFrame, trainings: DataFrame, matches: DataFrame, callups: DataFrame, by_player: bool = False
) -> DataFrame:
    """Sums of the attendance partials per outcome (and player) and weight.

    The weight is the number of detail rows an attendance row stands for:
    its call-ups for (next match, player), or 1 without one. Rows are added up
    before those without a next match look for their weight, so that few are
    left, also of the guest player.
    """
    squads = callup_counts(_next_match_callups(callups, trainings, matches))
    rows = dealt_by(attendance, tasks_for(attendance), "training_id").join(_session_results(trainings, matches), "training_id", "left")
    rows = join_nullsafe(rows, F.broadcast(squads), ["match_id", "player_id"], "left").withColumn(
        "placed", F.col("match_id").isNotNull()
    )
    if not by_player:
        rows = rows.withColumn("player_id", F.when(~F.col("placed"), F.col("player_id")))
    keys = ["player_id", "outcome", "placed", "callups"]
    sums = attendance_partials(rows, *keys).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in PARTIAL_SUMS])
    unplaced = callup_counts(callups.where(F.col("match_id").isNull())).select(
        "player_id", F.lit(False).alias("placed"), F.col("callups").alias("unplaced")
    )
    return join_nullsafe(sums, unplaced, ["player_id", "placed"], "left").select(
        "player_id",
        _draw_if_missing("outcome").alias("outcome"),
        F.coalesce("callups", "unplaced", F.lit(1)).alias("__w"),
        *PARTIAL_SUMS,
    )


def means_from_partials(
    df: DataFrame, keys: list[str], scale: str, largest: DataFrame | None = None
) -> DataFrame:
    """Weighted means of the rounded attendance, exertion and attitude per key.

    With ``scale='auto'`` the attendance is a percentage when ``largest``, a
    one-row frame with column ``__global_max`` holding the largest attendance
    value of all rows, is at most 1.
    """
    agg = df.groupBy(*keys).agg(*[F.sum(F.col("__w") * F.col(c)).alias(c) for c in PARTIAL_SUMS])
    if scale == "auto":
        if largest is None:
            raise ValueError("scale='auto' needs the largest attendance value")
        agg = join_scalar(agg, largest)
        percent = F.col("__global_max") <= F.lit(1.0)
    elif scale == "fraction":
        percent = F.lit(True)
    elif scale == "percent":
        percent = F.lit(False)
    else:
        raise ValueError(f"scale must be 'auto', 'fraction' or 'percent', not {scale!r}")

    def mean(total: str, n: str) -> F.Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    return agg.select(
        *keys,
        F.col("rows").cast("bigint").alias("rows"),
        F.when(percent, mean("att_pct_sum", "att_n"))
        .otherwise(mean("att_sum", "att_n"))
        .alias("avg_attended_pct"),
        mean("rpe_sum", "rpe_n").alias("avg_rpe"),
        mean("attitude_sum", "attitude_n").alias("avg_attitude"),
    )


def largest_attended(attendance: DataFrame) -> DataFrame:
    """One row: the largest attendance value (a one-column scan and a partial max)."""
    return attendance.agg(F.max("attended").alias("__global_max"))


def training_by_outcome(
    attendance: DataFrame,
    trainings: DataFrame,
    matches: DataFrame,
    callups: DataFrame,
    players: DataFrame | None = None,
    scale: str = "auto",
) -> DataFrame:
    """Mean attendance, exertion and attitude of the detail rows per next-match result.

    Each value is first rounded to two decimals, as the page shows it; every
    detail row weighs once, so call-up fan-out and repeated rows count
    repeatedly. ``players`` only names rows in the detail report and does not
    change these means.
    """
    weighted = weighted_attendance(attendance, trainings, matches, callups)
    return means_from_partials(weighted, ["outcome"], scale, largest_attended(attendance)).select(
        "outcome", "avg_attended_pct", "avg_rpe", "avg_attitude"
    )


TRAINING_BY_OUTCOME_SQL = (
    _DETAIL_CTE
    + """
select outcome,
       avg(cast(printf('%.2f', attended_pct) as double)) as avg_attended_pct,
       avg(cast(printf('%.2f', rpe) as double)) as avg_rpe,
       avg(cast(printf('%.2f', attitude) as double)) as avg_attitude
from d group by outcome
"""
)


def player_training_by_outcome(
    attendance: DataFrame,
    trainings: DataFrame,
    matches: DataFrame,
    callups: DataFrame,
    players: DataFrame,
    scale: str = "auto",
) -> DataFrame:
    """Per player and next-match result: detail rows and the three rounded means.

    Rows without a player are grouped too, so that the percent scale is
    decided over all detail rows, and dropped afterwards.
    """
    weighted = weighted_attendance(attendance, trainings, matches, callups, by_player=True)
    means = means_from_partials(
        weighted, ["player_id", "outcome"], scale, largest_attended(attendance)
    ).where(
        F.col("player_id").isNotNull()
    )
    return means.join(
        players.select(F.col("id").alias("player_id"), "name"), "player_id", "left"
    ).select("player_id", "name", "outcome", "rows", "avg_attended_pct", "avg_rpe", "avg_attitude")


PLAYER_TRAINING_BY_OUTCOME_SQL = (
    _DETAIL_CTE
    + """
select g.player_id, p.name, g.outcome, g.rows, g.avg_attended_pct, g.avg_rpe, g.avg_attitude
from (select player_id, outcome, count(*) as rows,
             avg(cast(printf('%.2f', attended_pct) as double)) as avg_attended_pct,
             avg(cast(printf('%.2f', rpe) as double)) as avg_rpe,
             avg(cast(printf('%.2f', attitude) as double)) as avg_attitude
      from d where player_id is not null group by player_id, outcome) g
left join players p on p.id = g.player_id
"""
)


def attendance_by_training(trainings: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per session: attendance rows listed and the means of attended, exertion and attitude."""
    per_session = grouped(
        attendance,
        ["training_id"],
        F.count(F.lit(1)).alias("listed"),
        F.avg("attended").alias("avg_attended"),
        F.avg("rpe").alias("avg_rpe"),
        F.avg("attitude").alias("avg_attitude"),
    )
    return (
        trainings.select(F.col("id").alias("training_id"), "training_date")
        .join(per_session, "training_id", "left")
        .select(
            "training_id",
            "training_date",
            F.coalesce("listed", F.lit(0)).cast("bigint").alias("listed"),
            "avg_attended",
            "avg_rpe",
            "avg_attitude",
        )
    )


ATTENDANCE_BY_TRAINING_SQL = """
select t.id as training_id, t.training_date, coalesce(a.listed, 0) as listed,
       a.avg_attended, a.avg_rpe, a.avg_attitude
from trainings t
left join (select training_id, count(*) as listed, avg(attended) as avg_attended,
                  avg(rpe) as avg_rpe, avg(attitude) as avg_attitude
           from attendance group by training_id) a on a.training_id = t.id
"""


def training_load_by_date(trainings: DataFrame, attendance: DataFrame) -> DataFrame:
    """Per training date: sessions, attendance rows listed, mean exertion and attitude."""
    per_session = grouped(
        attendance,
        ["training_id"],
        F.count(F.lit(1)).alias("listed"),
        F.sum("rpe").alias("rpe_sum"),
        F.count("rpe").alias("rpe_n"),
        F.sum("attitude").alias("attitude_sum"),
        F.count("attitude").alias("attitude_n"),
    )
    per_date = (
        trainings.where(F.col("training_date").isNotNull())
        .select(F.col("id").alias("training_id"), "training_date")
        .join(per_session, "training_id", "left")
        .groupBy("training_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            sum0("listed").cast("bigint").alias("listed"),
            F.sum("rpe_sum").alias("rpe_sum"),
            F.sum("rpe_n").alias("rpe_n"),
            F.sum("attitude_sum").alias("attitude_sum"),
            F.sum("attitude_n").alias("attitude_n"),
        )
    )
    return per_date.select(
        "training_date",
        "sessions",
        "listed",
        F.when(F.col("rpe_n") > 0, F.col("rpe_sum") / F.col("rpe_n")).alias("avg_rpe"),
        F.when(F.col("attitude_n") > 0, F.col("attitude_sum") / F.col("attitude_n")).alias(
            "avg_attitude"
        ),
    )


TRAINING_LOAD_BY_DATE_SQL = """
select t.training_date, count(distinct t.id) as sessions, count(a.training_id) as listed,
       avg(a.rpe) as avg_rpe, avg(a.attitude) as avg_attitude
from trainings t
left join attendance a on a.training_id = t.id
where t.training_date is not null
group by t.training_date
"""


def player_workload_ratio(
    attendance: DataFrame, trainings: DataFrame, acute_days: int = 7, chronic_days: int = 28
) -> DataFrame:
    """Per player and training day: the last week's exertion against the usual week's.

    A day's load is the sum of the exertion the player reported that day. The
    acute load covers ``acute_days`` calendar days up to and including the
    day; the chronic load covers ``chronic_days`` and is scaled to the same
    length. The ratio is null while the player's first training day is too
    recent to fill the longer span, and where the chronic load is 0.
    """
    sessions = trainings.where(F.col("training_date").isNotNull()).select(
        F.col("id").alias("training_id"), "training_date"
    )
    # A player has hardly more than one row a day, so adding up before the shuffle would only fill memory.
    tasks = tasks_for(attendance)
    listed = dealt_by(
        attendance.where(F.col("player_id").isNotNull()).select("training_id", "player_id", "rpe"), tasks, "training_id"
    )
    days = (
        dealt_by(listed.join(sessions, "training_id").drop("training_id"), tasks, "player_id", "training_date")
        .groupBy("player_id", "training_date")
        .agg(sum0("rpe").alias("day_load"))
    )
    player = Window.partitionBy("player_id")
    by_day = player.orderBy(F.unix_date("training_date"))
    covered = F.date_diff("training_date", F.min("training_date").over(player)) >= chronic_days - 1
    return dealt_by(days, tasks, "player_id").select(
        "player_id",
        "training_date",
        "day_load",
        F.sum("day_load").over(by_day.rangeBetween(1 - acute_days, 0)).alias("acute_load"),
        (F.sum("day_load").over(by_day.rangeBetween(1 - chronic_days, 0)) * acute_days / chronic_days).alias(
            "chronic_load"
        ),
        covered.alias("covered"),
    ).select(
        "player_id",
        "training_date",
        "day_load",
        "acute_load",
        "chronic_load",
        F.when(F.col("covered") & (F.col("chronic_load") != 0), F.col("acute_load") / F.col("chronic_load")).alias(
            "ratio"
        ),
    )


PLAYER_WORKLOAD_RATIO_SQL = """
with d as (
  select a.player_id, t.training_date, coalesce(sum(a.rpe), 0) as day_load
  from attendance a join trainings t on t.id = a.training_id
  where a.player_id is not null and t.training_date is not null
  group by a.player_id, t.training_date),
w as (
  select d.player_id, d.training_date, d.day_load,
         sum(e.day_load) filter (where e.training_date > d.training_date - 7) as acute_load,
         sum(e.day_load) filter (where e.training_date > d.training_date - 28) / 4 as chronic_load,
         min(e.training_date) as first_date
  from d join d e on e.player_id = d.player_id and e.training_date <= d.training_date
  group by d.player_id, d.training_date, d.day_load)
select player_id, training_date, day_load, acute_load, chronic_load,
       case when chronic_load <> 0 and training_date - first_date >= 27
            then acute_load / chronic_load end as ratio
from w
"""


def team_training_effect(
    attendance: DataFrame, trainings: DataFrame, callups: DataFrame, matches: DataFrame
) -> DataFrame:
    """Per team and training measure: its mean before wins, losses and draws, and its correlation with ratings.

    A session counts towards the next match that the player was called up
    for (earliest date on or after the session, lowest id on ties). The guest
    placeholder stands for players of all teams and is left out, so what is
    sorted together are one player's own sessions and matches.
    """
    win, loss, draw = TRAINING_LABELS
    called = (
        callups.where((F.col("player_id") != GUEST_PLAYER_ID) & F.col("match_id").isNotNull())
        .groupBy("player_id", "match_id")
        .agg(F.avg("rating").alias("rating"))
        .join(
            matches.where(F.col("match_date").isNotNull()).select(
                F.col("id").alias("match_id"),
                F.col("match_date").alias("date"),
                "team_id",
                classify_outcome("goals_for", "goals_against", TRAINING_LABELS).alias("outcome"),
            ),
            "match_id",
        )
        .select("player_id", "date", "match_id", F.struct("team_id", "outcome", "rating").alias("match"))
    )
    trained = (
        attendance.where(F.col("player_id") != GUEST_PLAYER_ID)
        .join(
            trainings.where(F.col("training_date").isNotNull()).select(
                F.col("id").alias("training_id"), F.col("training_date").alias("date")
            ),
            "training_id",
        )
        .select("player_id", "date", *TRAINING_MEASURES)
    )
    # From the last day back to the first, a session follows its next match.
    back = Window.partitionBy("player_id").orderBy(F.desc("date"), F.desc_nulls_last("match_id"))
    following = F.last("match", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = (
        called.unionByName(trained, allowMissingColumns=True)
        .withColumn("next", following)
        .where(F.col("match_id").isNull() & F.col("next.team_id").isNotNull())
        .select("next.*", *TRAINING_MEASURES)
    )

    def effect(measure: str) -> F.Column:
        value, rating = F.col(measure), F.col("rating")
        rated_value, valued_rating = F.when(rating.isNotNull(), value), F.when(value.isNotNull(), rating)
        varies = (F.min(rated_value) < F.max(rated_value)) & (F.min(valued_rating) < F.max(valued_rating))
        # corr() fails on constant values, whatever condition it stands under.
        correlation = F.covar_pop(rated_value, valued_rating) / (
            F.stddev_pop(rated_value) * F.stddev_pop(valued_rating)
        )
        mean = lambda outcome: F.avg(F.when(F.col("outcome") == outcome, value))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("value_count"),
            mean(win).alias("avg_before_win"),
            mean(loss).alias("avg_before_loss"),
            mean(draw).alias("avg_before_draw"),
            F.when(varies, correlation).alias("rating_correlation"),
        )

    return (
        rows.groupBy("team_id")
        .agg(F.array(*[effect(measure) for measure in TRAINING_MEASURES]).alias("effects"))
        .select("team_id", F.inline("effects"))
    )


TEAM_TRAINING_EFFECT_SQL = """
with c as (
  select c.player_id, m.id as match_id, m.match_date, m.team_id, avg(c.rating) as rating,
         case when m.goals_for > m.goals_against then 'win'
              when m.goals_for < m.goals_against then 'loss' else 'draw' end as outcome
  from callups c join matches m on m.id = c.match_id
  where c.player_id <> 100 and m.match_date is not null
  group by all),
s as (
  select a.player_id, t.training_date, a.attended, a.rpe, a.attitude,
         row_number() over () as row
  from attendance a join trainings t on t.id = a.training_id
  where a.player_id <> 100 and t.training_date is not null),
n as (
  select s.row, arg_min(c, (c.match_date, c.match_id)) as c
  from s join c on c.player_id = s.player_id and c.match_date >= s.training_date
  group by s.row),
v as (
  select n.c.team_id as team_id, n.c.outcome as outcome, n.c.rating as rating, x.measure, x.value
  from n join (select row, 'attended' as measure, attended as value from s
               union all select row, 'rpe', rpe from s
               union all select row, 'attitude', attitude from s) x on x.row = n.row
  where n.c.team_id is not null)
select team_id, measure, count(value) as value_count,
       avg(value) filter (where outcome = 'win') as avg_before_win,
       avg(value) filter (where outcome = 'loss') as avg_before_loss,
       avg(value) filter (where outcome = 'draw') as avg_before_draw,
       case when count(distinct value) filter (where rating is not null) > 1
             and count(distinct rating) filter (where value is not null) > 1
            then corr(value, rating) end as rating_correlation
from v group by team_id, measure
"""
