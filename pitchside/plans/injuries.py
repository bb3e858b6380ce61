"""Injuries: after how many matches they come, and whether overload precedes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.joins import dealt_by
from pitchside.plans.training import PLAYER_WORKLOAD_RATIO_SQL
from pitchside.schemas import GUEST_PLAYER_ID

INJURY_CODE = "lesion"
UNKNOWN_POSITION = "UNKNOWN"

# Bands of the workload ratio, each with its upper limit: the limits of the first and the last are open.
BANDS = ("low", "usual", "raised", "high")
LOW_BELOW, USUAL_TO, RAISED_TO = 0.8, 1.3, 1.5


def matches_to_injury(
    players: DataFrame, match_minutes: DataFrame, match_actions: DataFrame, matches: DataFrame
) -> DataFrame:
    """Per position, the share of players still uninjured after each number of matches.

    A player is followed from match to match up to the first injury. Players
    whose season ends without one count as long as they were followed, and not
    as injured then. The share after n matches is the product, over all n so
    far, of the share of players at risk who stayed uninjured. The guest
    placeholder, which is many people, is left out.
    """
    dated = matches.where(F.col("match_date").isNotNull()).select(F.col("id").alias("match_id"), "match_date")
    known = players.where(F.col("id") != GUEST_PLAYER_ID).select(
        F.col("id").alias("player_id"),
        F.upper(F.regexp_replace("position", r"^\s+|\s+$", "")).alias("position"),
    )
    played = match_minutes.select("player_id", "match_id", F.lit(0).alias("injury"))
    injured = match_actions.where(F.col("action") == INJURY_CODE).select("player_id", "match_id", F.lit(1).alias("injury"))
    rows = played.unionByName(injured).where(F.col("player_id") != GUEST_PLAYER_ID)
    in_order = Window.partitionBy("player_id").orderBy("match_date", "match_id")
    # Matches up to the first injury, or all of them.
    followed = (
        rows.groupBy("player_id", "match_id")
        .agg(F.max("injury").alias("injury"))
        .join(dated, "match_id")
        .withColumn("number", F.row_number().over(in_order))
        .groupBy("player_id")
        .agg(F.count("*").alias("matches"), F.min(F.when(F.col("injury") == 1, F.col("number"))).alias("injured_at"))
    )
    position = F.when(F.length("position") > 0, F.col("position")).otherwise(UNKNOWN_POSITION)
    ends = (
        followed.join(known, "player_id")
        .groupBy(position.alias("position"), F.coalesce("injured_at", "matches").cast("bigint").alias("match_number"))
        .agg(F.count("*").alias("ended"), F.count("injured_at").alias("injured"))
    )
    onwards = Window.partitionBy("position").orderBy(F.col("match_number").desc())
    so_far = Window.partitionBy("position").orderBy("match_number")
    return (
        ends.withColumn("at_risk", F.sum("ended").over(onwards))
        .where("injured > 0")
        .select(
            "position",
            "match_number",
            "at_risk",
            "injured",
            F.product(1 - F.col("injured") / F.col("at_risk")).over(so_far).alias("uninjured_share"),
        )
    )


MATCHES_TO_INJURY_SQL = """
with games as (
  select player_id, match_id, max(injury) as injury
  from (select player_id, match_id, 0 as injury from match_minutes
        union all select player_id, match_id, 1 from match_actions where action = 'lesion')
  group by player_id, match_id),
numbered as (
  select g.player_id, g.injury, row_number() over (partition by g.player_id order by m.match_date, m.id) as n
  from games g join matches m on m.id = g.match_id where m.match_date is not null),
followed as (
  select player_id, min(n) filter (injury = 1) as injured_at, max(n) as played from numbered group by player_id),
lives as (
  select coalesce(nullif(upper(regexp_replace(p.position, '^\\s+|\\s+$', '', 'g')), ''), 'UNKNOWN') as position,
         injured_at, coalesce(injured_at, played) as followed
  from followed f join players p on p.id = f.player_id where p.id <> 100),
steps as (
  select i.position, i.injured_at as match_number, i.injured,
         (select count(*) from lives l where l.position = i.position and l.followed >= i.injured_at) as at_risk
  from (select position, injured_at, count(*) as injured from lives where injured_at is not null group by all) i)
select position, match_number, at_risk, injured,
       (select product(1 - e.injured / e.at_risk) from steps e
        where e.position = s.position and e.match_number <= s.match_number) as uninjured_share
from steps s
"""


def injuries_by_workload(
    workload: DataFrame, match_actions: DataFrame, matches: DataFrame, days: int = 7, tasks: int | None = None
) -> DataFrame:
    """How often players get injured within ``days`` days after training, by the band of their workload ratio.

    ``workload`` is the report of workload ratios per player and training day;
    days without a ratio and the guest placeholder are left out. All four
    bands have a row. Each injury is sent to the days before it, so that it
    meets them by equality. ``tasks`` share the rated days: as many as the
    session has shuffle partitions, if not given.
    """
    tasks = tasks or int(workload.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ratio = F.col("ratio")
    band = (
        F.when(ratio < LOW_BELOW, BANDS[0]).when(ratio <= USUAL_TO, BANDS[1]).when(ratio <= RAISED_TO, BANDS[2]).otherwise(BANDS[3])
    )
    rated = workload.where(ratio.isNotNull() & (F.col("player_id") != GUEST_PLAYER_ID)).select(
        "player_id", "training_date", band.alias("band")
    )
    injured = (
        match_actions.where((F.col("action") == INJURY_CODE) & F.col("player_id").isNotNull())
        .join(matches.select(F.col("id").alias("match_id"), "match_date"), "match_id")
        .where(F.col("match_date").isNotNull())
        .select("player_id", "match_date")
        .distinct()
        .select("player_id", F.explode(F.sequence(F.date_sub("match_date", days), F.date_sub("match_date", 1))).alias("training_date"))
        .distinct()
        .withColumn("injured", F.lit(1))
    )
    counted = (
        dealt_by(rated, tasks, "player_id", "training_date")
        .join(injured, ["player_id", "training_date"], "left")
        .groupBy("band")
        .agg(F.count("*").alias("player_days"), F.count("injured").alias("injured_days"))
    )
    every = workload.sparkSession.createDataFrame([(b,) for b in BANDS], "band string")
    return every.join(counted, "band", "left").select(
        "band",
        F.coalesce("player_days", F.lit(0)).alias("player_days"),
        F.coalesce("injured_days", F.lit(0)).alias("injured_days"),
        (F.col("injured_days") / F.col("player_days")).alias("injured_share"),
    )


INJURIES_BY_WORKLOAD_SQL = f"""
with rated as (
  select player_id, training_date,
         case when ratio < 0.8 then 'low' when ratio <= 1.3 then 'usual' when ratio <= 1.5 then 'raised' else 'high' end as band
  from ({PLAYER_WORKLOAD_RATIO_SQL}) where ratio is not null and player_id <> 100),
judged as (
  select band, exists (
    select 1 from match_actions a join matches m on m.id = a.match_id
    where a.player_id = r.player_id and a.action = 'lesion'
      and m.match_date between r.training_date + 1 and r.training_date + 7) as injured
  from rated r)
select b.band, count(j.band) as player_days, count(j.band) filter (j.injured) as injured_days,
       case when count(j.band) > 0 then count(j.band) filter (j.injured) / count(j.band) end as injured_share
from (values ('low'), ('usual'), ('raised'), ('high')) b(band) left join judged j on j.band = b.band
group by b.band
"""
