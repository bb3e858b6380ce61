"""Season-wide figures and the chart series.

``season_kpis`` is three whole-table aggregates, each one row, put side by
side with cross joins of one-row frames. ``chart_series`` turns the reports
behind the season's eleven bar charts into one long (chart, category, value)
table with ``unpivot`` and ``unionByName``, one row per chart and source row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import round2
from pitchside.operators.aggregates import sum0


def season_kpis(matches: DataFrame, callups: DataFrame, attendance: DataFrame) -> DataFrame:
    """Matches, goals for, call-ups, and mean rating, exertion and attitude of the season."""
    m = matches.agg(
        F.count_distinct("id").alias("total_matches"),
        sum0("goals_for").cast("bigint").alias("total_goals_for"),
    )
    c = callups.agg(
        F.count("id").alias("total_callups"),
        F.avg("rating").alias("avg_rating"),
    )
    a = attendance.agg(F.avg("rpe").alias("avg_rpe"), F.avg("attitude").alias("avg_attitude"))
    return m.crossJoin(c).crossJoin(a).select(
        "total_matches", "total_goals_for", "total_callups", "avg_rating", "avg_rpe", "avg_attitude"
    )


SEASON_KPIS_SQL = """
select (select count(distinct id) from matches) as total_matches,
       (select cast(coalesce(sum(goals_for), 0) as bigint) from matches) as total_goals_for,
       (select count(id) from callups) as total_callups,
       (select avg(rating) from callups) as avg_rating,
       (select avg(rpe) from attendance) as avg_rpe,
       (select avg(attitude) from attendance) as avg_attitude
"""

# Chart titles of the season page, as (title, source column).
OUTCOME_CHART = ("Cantidad de partidos por resultado", "matches")
PLAYER_CHARTS = (
    ("Partidos jugados por jugador", "matches_played"),
    ("Minutos jugados por jugador", "total_minutes"),
    ("Goles por jugador", "goals"),
    ("Asistencias por jugador", "assists"),
    ("Porcentaje minutos jugados por jugador", "minutes_pct"),
)
TEAM_CHARTS = (
    ("Goles a favor por equipo", "goals_for"),
    ("Goles en contra por equipo", "goals_against"),
)
TRAINING_CHARTS = (
    ("Asistencia media a entrenos según resultado", "avg_attended_pct"),
    ("RPE medio según resultado", "avg_rpe"),
    ("Actitud media según resultado", "avg_attitude"),
)


def _long(df: DataFrame, category: str, charts, rounded: bool) -> DataFrame:
    """One row per source row and chart: the chart title, the category and the value."""
    values = [
        (round2(c) if rounded else F.col(c).cast("double")).alias(title) for title, c in charts
    ]
    wide = df.select(F.col(category).cast("string").alias("category"), *values)
    return wide.unpivot(
        "category", [title for title, _ in charts], "chart", "value"
    ).select("chart", "category", "value")


def chart_series(
    outcome_summary: DataFrame,
    player_season_stats: DataFrame,
    team_totals: DataFrame,
    training_by_outcome: DataFrame,
) -> DataFrame:
    """The data behind the eleven bar charts as (chart, category, value).

    Player measures are rounded to two decimals as the page shows them.
    Repeated or missing names stay separate rows.
    """
    return (
        _long(outcome_summary, "outcome", (OUTCOME_CHART,), rounded=False)
        .unionByName(_long(player_season_stats, "name", PLAYER_CHARTS, rounded=True))
        .unionByName(_long(team_totals, "name", TEAM_CHARTS, rounded=False))
        .unionByName(_long(training_by_outcome, "outcome", TRAINING_CHARTS, rounded=False))
    )


def chart_series_sql(
    outcome_summary_sql: str,
    player_season_stats_sql: str,
    team_totals_sql: str,
    training_by_outcome_sql: str,
) -> str:
    """DuckDB SQL of the chart series over the SQL of its four source reports."""

    def r2(c: str) -> str:
        return f"cast(printf('%.2f', cast({c} as double)) as double)"

    player_parts = "\nunion all\n".join(
        f"select '{title}' as chart, name as category, {r2(c)} as value from ps"
        for title, c in PLAYER_CHARTS
    )
    team_parts = "\nunion all\n".join(
        f"select '{title}' as chart, name as category, cast({c} as double) as value from tt"
        for title, c in TEAM_CHARTS
    )
    training_parts = "\nunion all\n".join(
        f"select '{title}' as chart, outcome as category, cast({c} as double) as value from tb"
        for title, c in TRAINING_CHARTS
    )
    return f"""
with os as ({outcome_summary_sql}),
     ps as ({player_season_stats_sql}),
     tt as ({team_totals_sql}),
     tb as ({training_by_outcome_sql})
select '{OUTCOME_CHART[0]}' as chart, outcome as category, cast(matches as double) as value from os
union all
{player_parts}
union all
{team_parts}
union all
{training_parts}
"""


def _chart_series_sql() -> str:
    from pitchside.plans.matches import OUTCOME_SUMMARY_SQL, TEAM_TOTALS_SQL
    from pitchside.plans.players import PLAYER_SEASON_STATS_SQL
    from pitchside.plans.training import TRAINING_BY_OUTCOME_SQL

    return chart_series_sql(
        OUTCOME_SUMMARY_SQL, PLAYER_SEASON_STATS_SQL, TEAM_TOTALS_SQL, TRAINING_BY_OUTCOME_SQL
    )


CHART_SERIES_SQL = _chart_series_sql()
