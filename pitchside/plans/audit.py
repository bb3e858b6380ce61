"""Checks of the season tables before reporting: what is missing, unknown, uncounted or repeated.

Each table is read once: every row gets the list of checks it fails, rows
with a failure are written to a quarantine table, and the counts come from
there. The source tables stay as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.schemas import ACTION_CODES
from pitchside.sources.sink import publish

# Columns that name a row of another table.
REFERENCES = {
    "matches": {"team_id": "teams"},
    "callups": {"match_id": "matches", "player_id": "players"},
    "match_minutes": {"match_id": "matches", "player_id": "players"},
    "match_actions": {"match_id": "matches", "player_id": "players"},
    "trainings": {},
    "attendance": {"training_id": "trainings", "player_id": "players"},
}
# Further columns that reports need a value in.
NEEDED = {"matches": ("match_date", "goals_for", "goals_against"), "trainings": ("training_date",)}
# Columns that tell rows apart; () stands for all of them.
DISTINCT = {"callups": ("match_id", "player_id"), "match_minutes": (), "match_actions": (), "attendance": ()}


def checks(table: str) -> list[tuple[str, str]]:
    """(column, problem) of every check of a table."""
    found = [(column, problem) for column in REFERENCES[table] for problem in ("missing", "unknown")]
    found += [(column, "missing") for column in NEEDED.get(table, ())]
    if table == "match_actions":
        found.append(("action", "uncounted"))
    if table in DISTINCT:
        found.append(("*", "repeated"))
    return found


def _repeated(df: DataFrame, keys: tuple[str, ...]) -> F.Column:
    """True for every row after the first of those that agree in ``keys``, or in all columns without keys.

    With keys, the row with the lowest id is the first, and rows with a null
    key agree with no other.
    """
    if not keys:
        return F.row_number().over(Window.partitionBy(*df.columns).orderBy(df.columns[0])) > 1
    unknown = F.when(F.greatest(*[F.col(k).isNull() for k in keys]), F.col("id"))
    return F.row_number().over(Window.partitionBy(*keys, unknown).orderBy("id")) > 1


def failing_rows(table: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of ``table`` that fail a check, once each, with ``failed``: the (column_name, problem) of each check."""
    df = tables[table]
    failures = {}
    rows = df
    if table in DISTINCT:
        rows = rows.withColumn("__repeated", _repeated(df, DISTINCT[table]))
        failures["*", "repeated"] = F.col("__repeated")
    for column, other in REFERENCES[table].items():
        known = tables[other].select(F.col("id").alias(f"__{column}"))
        rows = rows.join(known, F.col(column) == F.col(f"__{column}"), "left")
        failures[column, "missing"] = F.col(column).isNull()
        failures[column, "unknown"] = F.col(column).isNotNull() & F.col(f"__{column}").isNull()
    for column in NEEDED.get(table, ()):
        failures[column, "missing"] = F.col(column).isNull()
    if table == "match_actions":
        counted = F.col("action").isin([code for _, code in ACTION_CODES])
        failures["action", "uncounted"] = ~F.coalesce(counted, F.lit(False))
    failed = F.array_compact(
        F.array(
            *[
                F.when(failures[check], F.struct(F.lit(check[0]).alias("column_name"), F.lit(check[1]).alias("problem")))
                for check in checks(table)
            ]
        )
    )
    return rows.select(*df.columns, failed.alias("failed")).where(F.size("failed") > 0)


def season_data_audit(spark: SparkSession, tables: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Failing rows per check, 0 included; the rows themselves go to ``<quarantine>/<table>``."""
    with ThreadPoolExecutor(max_workers=4) as pool:
        paths = dict(
            zip(
                REFERENCES,
                pool.map(lambda name: publish(failing_rows(name, tables), quarantine, name)[0], REFERENCES),
                strict=True,
            )
        )
    names = "table_name string, column_name string, problem string"
    result = spark.createDataFrame([(table, *check) for table in REFERENCES for check in checks(table)], names)
    found = None
    for table, path in paths.items():
        part = spark.read.parquet(path).select(F.lit(table).alias("table_name"), F.inline("failed"))
        found = part if found is None else found.union(part)
    keys = ["table_name", "column_name", "problem"]
    counts = found.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return result.join(counts, keys, "left").select(*keys, F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


def _reference_sql(table: str, column: str, other: str) -> str:
    return f"""
select '{table}' as table_name, '{column}' as column_name, 'missing' as problem, count(*) as rows
from {table} where {column} is null
union all
select '{table}', '{column}', 'unknown', count(*)
from {table} where {column} is not null and {column} not in (select id from {other})"""


def _missing_sql(table: str, column: str) -> str:
    return f"\nselect '{table}', '{column}', 'missing', count(*) from {table} where {column} is null"


def _repeated_sql(table: str) -> str:
    return f"""
select '{table}', '*', 'repeated', (select count(*) from {table}) - (select count(*) from (select distinct * from {table}))"""


SEASON_DATA_AUDIT_SQL = "\nunion all".join(
    [_reference_sql(table, *reference) for table, columns in REFERENCES.items() for reference in columns.items()]
    + [_missing_sql(table, column) for table, columns in NEEDED.items() for column in columns]
    + [_repeated_sql(table) for table in ("match_minutes", "match_actions", "attendance")]
    + [
        """
select 'callups', '*', 'repeated', count(*) - count(distinct (match_id, player_id))
from callups where match_id is not null and player_id is not null""",
        """
select 'match_actions', 'action', 'uncounted', count(*) from match_actions
where action is null or action not in ('gol', 'asistencia', 'lesion', 'amarilla', 'gol_encajado')""",
    ]
)
