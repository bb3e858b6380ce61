"""A small hand-made season whose report rows are worked out by hand.

All names and numbers are made up for the tests. The rows exercise the odd
cases: a player without call-ups, a match without a score and a team id
missing from the teams table, two matches on one day, sessions without a next
match or date, stints without a match id or with 0 minutes, event codes that
do not count and an event without a player.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pitchside.schemas import SEASON_TABLES


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


TEAMS = [(1, "Alpha"), (2, "Beta"), (3, "Gamma")]
PLAYERS = [
    (1, "Ana", "A", 9, "FW"),
    (2, "Bea", None, 1, "GK"),
    (3, "Cris", "C", 5, "DF"),
    (4, "Dani", "D", None, "MF"),
]
MATCHES = [
    (10, 1, d("2024-01-06"), 2, 1, None),
    (11, 1, d("2024-01-13"), 0, 3, None),
    (12, 2, d("2024-01-13"), 1, 1, None),
    (13, 9, d("2024-01-20"), None, 2, None),
]
CALLUPS = [(1, 10, 1, 8.0), (2, 11, 1, 7.0), (3, 10, 2, 6.0), (4, 11, 2, None)]
MATCH_ACTIONS = [
    (1, "gol"),
    (1, "gol"),
    (1, "asistencia"),
    (1, "amarilla"),
    (1, "roja"),
    (2, "gol_encajado"),
    (2, "lesion"),
    (3, "gol"),
    (None, "gol"),
]
MATCH_MINUTES = [
    (1, 10, 31),
    (1, 10, 31),
    (1, 11, 20),
    (1, None, 5),
    (2, 10, 62),
    (2, 11, 0),
    (3, 12, 31),
]
TRAININGS = [
    (100, d("2024-01-04"), None),
    (101, d("2024-01-13"), None),
    (102, d("2024-01-25"), None),
    (103, None, None),
]
ATTENDANCE = [
    (100, 1, 1.0, 7.0, 4.0),
    (100, 2, 0.0, None, None),
    (101, 1, 1.0, 8.0, 5.0),
    (101, 3, 1.0, 6.0, 3.0),
    (102, 1, 0.0, None, None),
    (103, 2, 1.0, 5.0, 2.0),
]


def season(spark: SparkSession, **changes) -> dict[str, DataFrame]:
    """The golden tables as DataFrames; keyword arguments replace a table's rows."""
    rows = {
        "teams": TEAMS,
        "players": PLAYERS,
        "matches": MATCHES,
        "callups": CALLUPS,
        "match_actions": [(p, a, None, None, None) for p, a in MATCH_ACTIONS],
        "match_minutes": MATCH_MINUTES,
        "trainings": TRAININGS,
        "attendance": ATTENDANCE,
    }
    rows.update(changes)
    return {
        name: spark.createDataFrame(rows[name], SEASON_TABLES[name]) for name in SEASON_TABLES
    }


def write_season(spark: SparkSession, root: str, skip: tuple[str, ...] = (), **changes) -> str:
    """Writes the golden tables as ``<root>/<table>.parquet`` folders, leaving out ``skip``."""
    for name, df in season(spark, **changes).items():
        if name not in skip:
            df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
