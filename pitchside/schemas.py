"""Declared schemas of the season source tables and the domain constants.

Every report binds columns by these English names. Types are the ones the
reports rely on: identifiers are 64-bit, goals and minutes are integers,
marks and percentages are doubles, dates are dates.
"""

from __future__ import annotations

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
DOUBLE = T.DoubleType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


TEAMS = _schema(("id", BIGINT), ("name", STRING))
PLAYERS = _schema(
    ("id", BIGINT),
    ("name", STRING),
    ("alias", STRING),
    ("shirt_number", INT),
    ("position", STRING),
)
MATCHES = _schema(
    ("id", BIGINT),
    ("team_id", BIGINT),
    ("match_date", DATE),
    ("goals_for", INT),
    ("goals_against", INT),
    ("opponent", STRING),
)
CALLUPS = _schema(("id", BIGINT), ("match_id", BIGINT), ("player_id", BIGINT), ("rating", DOUBLE))
MATCH_MINUTES = _schema(("player_id", BIGINT), ("match_id", BIGINT), ("minutes", INT))
MATCH_ACTIONS = _schema(
    ("player_id", BIGINT),
    ("action", STRING),
    ("match_id", BIGINT),
    ("minute", INT),
    ("recorded_at", TIMESTAMP),
)
TRAININGS = _schema(("id", BIGINT), ("training_date", DATE), ("notes", STRING))
ATTENDANCE = _schema(
    ("training_id", BIGINT),
    ("player_id", BIGINT),
    ("attended", DOUBLE),
    ("rpe", DOUBLE),
    ("attitude", DOUBLE),
)

# The eight tables the reports read, with their declared schemas.
SEASON_TABLES: dict[str, T.StructType] = {
    "teams": TEAMS,
    "players": PLAYERS,
    "matches": MATCHES,
    "callups": CALLUPS,
    "match_actions": MATCH_ACTIONS,
    "match_minutes": MATCH_MINUTES,
    "trainings": TRAININGS,
    "attendance": ATTENDANCE,
}

# Two more source tables are part of the catalog, but no report reads them and
# their columns are not known, so they are loaded as they are.
PASSTHROUGH_TABLES = ("match_starters", "match_assists")

# All ten catalog tables in source order.
CATALOG_TABLES = (
    "teams",
    "players",
    "matches",
    "callups",
    "match_actions",
    "match_starters",
    "match_assists",
    "match_minutes",
    "trainings",
    "attendance",
)

# Columns that must be unique and non-null (the table key).
TABLE_KEYS = {
    "teams": "id",
    "players": "id",
    "matches": "id",
    "callups": "id",
    "trainings": "id",
}

# Match event codes counted by the reports, as (measure column, exact code).
# Codes compare exactly: case, spaces and accents matter.
ACTION_CODES: tuple[tuple[str, str], ...] = (
    ("goals", "gol"),
    ("assists", "asistencia"),
    ("injuries", "lesion"),
    ("yellow_cards", "amarilla"),
    ("goals_conceded", "gol_encajado"),
)
GOAL_CODE = "gol"

# Result labels seen from our team's side: match tables use the past tense,
# training tables the present tense. Order: win, loss, draw.
MATCH_LABELS = ("Ganado", "Perdido", "Empatado")
TRAINING_LABELS = ("Gana", "Pierde", "Empata")

# A full match lasts 62 minutes.
MATCH_MINUTES_LENGTH = 62

# The guest or trialist placeholder player. It is an ordinary id for every
# report; it is named here because it is by far the hottest key.
GUEST_PLAYER_ID = 100
