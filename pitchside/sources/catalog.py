"""Loading the season tables with their declared schemas.

A table is one Parquet dataset named ``<root>/<table>.parquet``. Loading is
lazy: only the Parquet footers are read when a table is bound, so column
pruning and filter pushdown still reach the scan through the cast projection.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.schemas import CATALOG_TABLES, SEASON_TABLES

# Source types that convert to the declared type without loss of meaning.
_WIDENING = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DecimalType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType, T.DecimalType),
    T.DoubleType: (
        T.DoubleType,
        T.FloatType,
        T.DecimalType,
        T.IntegerType,
        T.LongType,
        T.ShortType,
        T.ByteType,
        T.BooleanType,
    ),
    T.StringType: (T.StringType, T.CharType, T.VarcharType),
    T.DateType: (T.DateType, T.TimestampType, T.TimestampNTZType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


# What Spark raises for a missing path, and for files that it can't make sense of.
READ_ERRORS = (PySparkException, Py4JError)


def _reason(error: Exception) -> str:
    """The first line of an error that says something."""
    return next((line.strip() for line in str(error).splitlines() if line.strip()), type(error).__name__)


class TableLoadError(Exception):
    """A source table could not be read with its declared columns and types."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"table {table!r}: {reason}")
        self.table = table


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def conform(df: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """Projects a source frame onto the declared schema.

    Casts each declared column to its declared type, turns NaN into null and
    drops columns beyond the declared ones. Raises ``TableLoadError`` naming
    the table if a column is missing or has a type that does not convert.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in schema.fields:
        if f.name not in source:
            raise TableLoadError(table, f"missing column {f.name!r}")
        src_type = source[f.name]
        allowed = _WIDENING.get(type(f.dataType), (type(f.dataType),))
        if not isinstance(src_type, allowed):
            raise TableLoadError(
                table,
                f"column {f.name!r} has type {src_type.simpleString()}, "
                f"declared {f.dataType.simpleString()}",
            )
        c = F.col(f.name)
        if src_type != f.dataType:
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType) and isinstance(src_type, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Reads one season table with its declared schema (see ``conform``)."""
    path = table_path(root, table)
    try:
        df = spark.read.parquet(path)
    except READ_ERRORS as exc:
        raise TableLoadError(table, f"cannot read {path}: {_reason(exc)}") from exc
    schema = SEASON_TABLES.get(table)
    if schema is None:
        return df
    return conform(df, table, schema)


@dataclass
class Catalog:
    """Season tables by name, plus the load error of each table that failed."""

    tables: dict[str, DataFrame] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self.tables:
            return self.tables[name]
        raise TableLoadError(name, self.errors.get(name, "not loaded"))

    def require(self, *names: str) -> list[DataFrame]:
        """The named tables, or ``TableLoadError`` naming the first one missing."""
        return [self[n] for n in names]


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str] = tuple(SEASON_TABLES)
) -> Catalog:
    """Binds each named table; a table that fails is recorded, never raised."""
    catalog = Catalog()
    for name in names:
        try:
            catalog.tables[name] = read_table(spark, root, name)
        except TableLoadError as exc:
            catalog.errors[name] = str(exc)
    return catalog


def catalog_status(
    spark: SparkSession, catalog: Catalog, names: Iterable[str] = CATALOG_TABLES, parallel_tables: int = 4
) -> DataFrame:
    """One row per table: whether it loaded, its row count and the load error.

    Each table is counted by a job of its own, so files that can't be read
    fail their table only.
    """

    def status(name: str) -> tuple[str, bool, int | None, str | None]:
        try:
            return name, True, catalog[name].count(), None
        except TableLoadError as exc:
            return name, False, None, str(exc)
        except READ_ERRORS as exc:
            return name, False, None, str(TableLoadError(name, f"cannot be read: {_reason(exc)}"))

    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        rows = list(pool.map(status, names))
    return spark.createDataFrame(rows, "table_name string, loaded boolean, rows bigint, error string")


def load_catalog(spark: SparkSession, root: str) -> tuple[Catalog, DataFrame]:
    """Loads all ten catalog tables and reports each table's status.

    The eight season tables are conformed to their declared schemas; the two
    pass-through tables are loaded as they are.
    """
    catalog = load_tables(spark, root, CATALOG_TABLES)
    return catalog, catalog_status(spark, catalog)


__all__ = [
    "Catalog",
    "TableLoadError",
    "catalog_status",
    "conform",
    "load_catalog",
    "load_tables",
    "read_table",
    "table_path",
]
