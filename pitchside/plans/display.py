"""Display forms of the reports: the tables as the season page shows them.

Every measure prints with exactly two decimals (``format_fixed2``), those
marked as percentages with a trailing ' %' (``format_percent``). Where the
page zero-fills its table, a missing text cell prints '0'; elsewhere text
stays as it is and a missing number prints 'nan'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.functions import format_fixed2, format_percent
from pitchside.plans.players import ACTION_MEASURES


def _text_or_zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("0")).alias(c)


def outcome_summary_display(outcome_summary: DataFrame) -> DataFrame:
    return outcome_summary.select("outcome", format_fixed2("matches").alias("matches"))


def player_season_stats_display(stats: DataFrame) -> DataFrame:
    fixed = ["total_minutes"]
    rest = [*ACTION_MEASURES, "avg_rating", "callups", "matches_played"]
    return stats.select(
        _text_or_zero("name"),
        _text_or_zero("alias"),
        F.coalesce("shirt_number", F.lit(0)).cast("int").alias("shirt_number"),
        _text_or_zero("position"),
        *[format_fixed2(c).alias(c) for c in fixed],
        format_percent("minutes_pct").alias("minutes_pct"),
        *[format_fixed2(c).alias(c) for c in rest],
    )


def training_outcome_detail_display(detail: DataFrame) -> DataFrame:
    return detail.select(
        "name",
        "alias",
        "shirt_number",
        format_percent("attended_pct").alias("attended_pct"),
        format_fixed2("rpe").alias("rpe"),
        format_fixed2("attitude").alias("attitude"),
        format_fixed2("rating").alias("rating"),
        "outcome",
    )


def player_season_globals_display(globals_: DataFrame) -> DataFrame:
    return globals_.select(
        _text_or_zero("name"),
        _text_or_zero("alias"),
        F.coalesce("shirt_number", F.lit(0)).cast("int").alias("shirt_number"),
        format_fixed2("minutes_played").alias("minutes_played"),
        format_percent("attendance_pct").alias("attendance_pct"),
        format_fixed2("avg_rpe").alias("avg_rpe"),
        format_fixed2("avg_attitude").alias("avg_attitude"),
    )


def team_totals_display(team_totals: DataFrame) -> DataFrame:
    return team_totals.select(
        "name",
        *[format_fixed2(c).alias(c) for c in ("matches", "goals_for", "goals_against")],
    )


def results_by_date_display(results: DataFrame) -> DataFrame:
    return results.select(
        "match_date",
        format_fixed2("goals_for").alias("goals_for"),
        format_fixed2("goals_against").alias("goals_against"),
    )


def player_match_minutes_display(minutes: DataFrame) -> DataFrame:
    return minutes.select(
        "name",
        "alias",
        "shirt_number",
        "match_id",
        "match_date",
        format_fixed2("minutes").alias("minutes"),
    )


def season_kpis_display(kpis: DataFrame) -> DataFrame:
    return kpis.select(*[format_fixed2(c).alias(c) for c in kpis.columns])


def fixed2_sql(c: str) -> str:
    """DuckDB form of ``format_fixed2``."""
    return f"coalesce(printf('%.2f', cast({c} as double)), 'nan')"


def percent_sql(c: str) -> str:
    """DuckDB form of ``format_percent``."""
    return f"{fixed2_sql(c)} || ' %'"


def display_sql(source_sql: str, columns: list[tuple[str, str]]) -> str:
    """DuckDB SQL of a display form: ``columns`` are (name, kind) with kind
    'keep', 'zero_text', 'zero_int', 'fixed2' or 'percent'."""
    exprs = []
    for name, kind in columns:
        if kind == "keep":
            exprs.append(name)
        elif kind == "zero_text":
            exprs.append(f"coalesce({name}, '0') as {name}")
        elif kind == "zero_int":
            exprs.append(f"coalesce({name}, 0) as {name}")
        elif kind == "fixed2":
            exprs.append(f"{fixed2_sql(name)} as {name}")
        elif kind == "percent":
            exprs.append(f"{percent_sql(name)} as {name}")
        else:
            raise ValueError(kind)
    return f"select {', '.join(exprs)} from ({source_sql})"


def _display_sqls() -> dict[str, str]:
    from pitchside.plans.matches import OUTCOME_SUMMARY_SQL, RESULTS_BY_DATE_SQL, TEAM_TOTALS_SQL
    from pitchside.plans.players import (
        PLAYER_MATCH_MINUTES_SQL,
        PLAYER_SEASON_GLOBALS_SQL,
        PLAYER_SEASON_STATS_SQL,
    )
    from pitchside.plans.season import SEASON_KPIS_SQL
    from pitchside.plans.training import TRAINING_OUTCOME_DETAIL_SQL

    return {
        "outcome_summary_display": display_sql(
            OUTCOME_SUMMARY_SQL, [("outcome", "keep"), ("matches", "fixed2")]
        ),
        "player_season_stats_display": display_sql(
            PLAYER_SEASON_STATS_SQL,
            [
                ("name", "zero_text"),
                ("alias", "zero_text"),
                ("shirt_number", "zero_int"),
                ("position", "zero_text"),
                ("total_minutes", "fixed2"),
                ("minutes_pct", "percent"),
                *[(m, "fixed2") for m in ACTION_MEASURES],
                ("avg_rating", "fixed2"),
                ("callups", "fixed2"),
                ("matches_played", "fixed2"),
            ],
        ),
        "training_outcome_detail_display": display_sql(
            TRAINING_OUTCOME_DETAIL_SQL,
            [
                ("name", "keep"),
                ("alias", "keep"),
                ("shirt_number", "keep"),
                ("attended_pct", "percent"),
                ("rpe", "fixed2"),
                ("attitude", "fixed2"),
                ("rating", "fixed2"),
                ("outcome", "keep"),
            ],
        ),
        "player_season_globals_display": display_sql(
            PLAYER_SEASON_GLOBALS_SQL,
            [
                ("name", "zero_text"),
                ("alias", "zero_text"),
                ("shirt_number", "zero_int"),
                ("minutes_played", "fixed2"),
                ("attendance_pct", "percent"),
                ("avg_rpe", "fixed2"),
                ("avg_attitude", "fixed2"),
            ],
        ),
        "team_totals_display": display_sql(
            TEAM_TOTALS_SQL,
            [("name", "keep"), ("matches", "fixed2"), ("goals_for", "fixed2"), ("goals_against", "fixed2")],
        ),
        "results_by_date_display": display_sql(
            RESULTS_BY_DATE_SQL,
            [("match_date", "keep"), ("goals_for", "fixed2"), ("goals_against", "fixed2")],
        ),
        "player_match_minutes_display": display_sql(
            PLAYER_MATCH_MINUTES_SQL,
            [
                ("name", "keep"),
                ("alias", "keep"),
                ("shirt_number", "keep"),
                ("match_id", "keep"),
                ("match_date", "keep"),
                ("minutes", "fixed2"),
            ],
        ),
        "season_kpis_display": display_sql(
            SEASON_KPIS_SQL,
            [
                (c, "fixed2")
                for c in (
                    "total_matches",
                    "total_goals_for",
                    "total_callups",
                    "avg_rating",
                    "avg_rpe",
                    "avg_attitude",
                )
            ],
        ),
    }


_SQL = _display_sqls()
OUTCOME_SUMMARY_DISPLAY_SQL = _SQL["outcome_summary_display"]
PLAYER_SEASON_STATS_DISPLAY_SQL = _SQL["player_season_stats_display"]
TRAINING_OUTCOME_DETAIL_DISPLAY_SQL = _SQL["training_outcome_detail_display"]
PLAYER_SEASON_GLOBALS_DISPLAY_SQL = _SQL["player_season_globals_display"]
TEAM_TOTALS_DISPLAY_SQL = _SQL["team_totals_display"]
RESULTS_BY_DATE_DISPLAY_SQL = _SQL["results_by_date_display"]
PLAYER_MATCH_MINUTES_DISPLAY_SQL = _SQL["player_match_minutes_display"]
SEASON_KPIS_DISPLAY_SQL = _SQL["season_kpis_display"]
