"""What the corpus operators share: the word rule, whole-row records and saved intermediate results."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return. bytes.split() follows the same rule.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def as_record(df: DataFrame) -> Column:
    """The whole input row as one struct, so that added columns can't clash with its names."""
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in df.columns])


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it.

    On a single machine, a session without one gets a temporary folder. On a
    cluster that is an error, as executors would write where others can't read.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.match(r"local(\[|$)", context.master):
            raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, its lineage cut."""
    shared_folder(df.sparkSession)
    return df.checkpoint()
