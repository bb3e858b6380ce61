"""Repaired copies of the season tables, on which every report can run.

Names get composed accents and single spaces, event codes that differ only in
case, accents or spaces at their ends get their exact form, and double entries
go. Everything else stays as it is, columns and types included.
"""

from __future__ import annotations

import unicodedata
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pitchside.schemas import SEASON_TABLES
from pitchside.sources import versions
from pitchside.sources.catalog import table_path

NAMES = {"teams": ["name"], "players": ["name", "alias"], "matches": ["opponent"]}
# The event codes of the source: goal, assist, yellow card, red card, injury, goal conceded.
CODES = ("gol", "asistencia", "amarilla", "roja", "lesion", "gol_encajado")
# One of these per repair and table, in the order of the report.
REPAIRS = [*[(table, "names") for table in NAMES], ("match_actions", "codes"), ("match_actions", "repeated"), ("callups", "repeated")]


def tidy_name(name: str) -> str:
    """Composed accents, no white space at the ends and one space for each run of it within."""
    return " ".join(unicodedata.normalize("NFC", name).split())


def exact_code(text: str) -> str:
    """The event code that ``text`` spells, or the text itself."""
    letters = unicodedata.normalize("NFD", text.strip().lower())
    plain = "".join(c for c in letters if not unicodedata.combining(c))
    return plain if plain in CODES else text


def _rewritten(column: str, rule) -> Column:
    @F.pandas_udf("string")
    def rewrite(texts: pd.Series) -> pd.Series:
        return texts.map(rule, na_action="ignore")

    return rewrite(column)


def _repaired(table: str, source: DataFrame, seen: dict[str, Observation]) -> DataFrame:
    """The table after its repairs; ``seen`` gets how many rows were rewritten, and read before repeats go."""
    rule = tidy_name if table in NAMES else exact_code
    columns = NAMES.get(table, ["action"] if table == "match_actions" else [])
    if columns:
        after = source.withColumns({f"_{c}": _rewritten(c, rule) for c in columns})
        changed = F.lit(False)
        for c in columns:
            changed = changed | ~F.col(c).eqNullSafe(F.col(f"_{c}"))
        seen["rewritten"] = Observation()
        after = after.observe(seen["rewritten"], F.count_if(changed).alias("rows"), F.count("*").alias("read"))
        source = after.select(*[F.col(f"_{c}").alias(c) if c in columns else F.col(c) for c in source.columns])
    if table == "match_actions":
        return source.dropDuplicates()
    if table == "callups":
        seen["rewritten"] = Observation()
        source = source.observe(seen["rewritten"], F.count("*").alias("read"))
        # Rows without a match or a player stay: a key of their own id keeps them apart.
        whole = F.col("match_id").isNotNull() & F.col("player_id").isNotNull()
        row = F.struct(*source.columns)
        keys = ["match_id", "player_id", F.when(~whole, F.col("id")).alias("_id")]
        return source.groupBy(*keys).agg(F.min_by(row, F.col("id")).alias("_row")).select("_row.*")
    return source


def season_repair_run(spark: SparkSession, source_root: str, folder: str) -> tuple[str, DataFrame]:
    """Writes all eight tables repaired, as one new version, and reports the rows changed or removed.

    Returns the version's folder, from which reports read like from the
    source's, and a row per table and repair. The source stays as it is; the
    version is in use once all tables are written.
    """
    path = versions.begin(spark, folder)

    def write(table: str) -> tuple[int, int]:
        """Rows rewritten, and rows removed."""
        seen: dict[str, Observation] = {}
        kept = Observation()
        repaired = _repaired(table, spark.read.parquet(table_path(source_root, table)), seen)
        repaired.observe(kept, F.count("*").alias("rows")).write.parquet(table_path(path, table))
        if not seen:
            return 0, 0
        found = seen["rewritten"].get
        return found.get("rows", 0), found["read"] - kept.get["rows"]

    with ThreadPoolExecutor(max_workers=4) as pool:
        counts = dict(zip(SEASON_TABLES, pool.map(write, SEASON_TABLES), strict=True))
    versions.complete(spark, path, {"tables": list(SEASON_TABLES)})
    rows = [(table, repair, counts[table][repair == "repeated"]) for table, repair in REPAIRS]
    return path, spark.createDataFrame(rows, "table_name string, repair string, rows bigint")
