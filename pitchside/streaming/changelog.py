"""Streaming building blocks: table streams, exactly-once changelog sinks, serving views.

A source table is read as a Structured Streaming file source, conformed to
its declared schema. Aggregating streams write their updated rows per
micro-batch into ``<folder>/changes/batch=<id>``; landing streams write their
new rows into ``<folder>/rows/batch=<id>``. Each batch folder is written
with overwrite, so a micro-batch replayed after a failure rewrites the same
folder with the same rows: together with the query checkpoint, every source
row counts exactly once. The current value of a key is its row from the
highest batch.

So that answering does not read every batch of a long-running stream, the
current view is compacted now and then into ``<folder>/base/upto=<id>``;
an answer reads the latest base and only the batch folders after it, which
partition pruning skips to. Old folders are left in place.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from pitchside.schemas import SEASON_TABLES
from pitchside.sources.catalog import conform, table_path


def read_stream(
    spark: SparkSession,
    root: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Reads ``<root>/<table>.parquet`` (one file or a folder of files) as a stream.

    Files are taken in arrival order; ``max_files_per_trigger`` bounds how
    many go into one micro-batch.
    """
    path = table_path(root, table)
    static = spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_folder(spark, path):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        stream = reader.option("pathGlobFilter", f"{table}.parquet").parquet(parent)
    else:
        stream = reader.parquet(path)
    schema = SEASON_TABLES.get(table)
    return conform(stream, table, schema) if schema is not None else stream


def _fs(spark: SparkSession, path: str):
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (one metadata call to the file system)."""
    jvm_path, fs = _fs(spark, path)
    return fs.getFileStatus(jvm_path).isDirectory()


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the ``batch=<id>`` folders under ``path`` (one listing call)."""
    jvm_path, fs = _fs(spark, path)
    if not fs.exists(jvm_path):
        return []
    ids = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch="):
            ids.append(int(name[len("batch="):]))
    return sorted(ids)


class Changelog:
    """A folder of per-batch output of one streaming query, with its checkpoint."""

    def __init__(self, root: str, name: str):
        self.path = f"{root.rstrip('/')}/{name}"
        self.checkpoint = f"{self.path}/_checkpoint"

    def _batch_writer(self, sub: str):
        target = f"{self.path}/{sub}"

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

        return write

    def _start(self, stream: DataFrame, mode: str, sub: str) -> StreamingQuery:
        return (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._batch_writer(sub))
            .trigger(availableNow=True)
            .start()
        )

    def track(self, aggregate: DataFrame) -> StreamingQuery:
        """Starts a streaming aggregate whose updated rows go to ``changes``."""
        return self._start(aggregate, "update", "changes")

    def land(self, rows: DataFrame) -> StreamingQuery:
        """Starts a stream whose new rows are appended under ``rows``."""
        return self._start(rows, "append", "rows")

    def _read(self, spark: SparkSession, sub: str, schema: T.StructType) -> DataFrame | None:
        try:
            return spark.read.schema(
                T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
            ).parquet(f"{self.path}/{sub}")
        except AnalysisException:
            return None

    def _latest_base(self, spark: SparkSession) -> int | None:
        try:
            rows = (
                spark.read.schema("upto long")
                .json(f"{self.path}/_bases")
                .agg(F.max("upto").alias("upto"))
                .collect()
            )
        except AnalysisException:
            return None
        return rows[0]["upto"] if rows else None

    def current(self, spark: SparkSession, keys: Sequence[str], schema: T.StructType) -> DataFrame:
        """The latest row of every key.

        A key appears at most once per batch and once in a base, so when only
        one batch or only a base is to be read, its rows are the answer.
        """
        upto = self._latest_base(spark)
        newer = [b for b in _batch_ids(spark, f"{self.path}/changes") if upto is None or b > upto]
        names = [f.name for f in schema.fields]
        if upto is not None and not newer:
            return spark.read.schema(schema).parquet(f"{self.path}/base/upto={upto}")
        if upto is None and len(newer) == 1:
            return spark.read.schema(schema).parquet(f"{self.path}/changes/batch={newer[0]}").select(
                *names
            )
        changes = self._read(spark, "changes", schema)
        if changes is None:
            return spark.createDataFrame([], schema)
        if upto is not None:
            base = spark.read.schema(schema).parquet(f"{self.path}/base/upto={upto}")
            changes = changes.where(F.col("batch") > F.lit(upto)).unionByName(
                base.withColumn("batch", F.lit(upto).cast("bigint"))
            )
        values = [f.name for f in schema.fields if f.name not in keys]
        return (
            changes.groupBy(*keys)
            .agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
            .select(*keys, *[F.col(f"__v.{v}").alias(v) for v in values])
        )

    def compact(
        self, spark: SparkSession, keys: Sequence[str], schema: T.StructType, every: int = 50
    ) -> None:
        """Writes the current view as a new base once ``every`` batches have
        been written since the latest base. Call it while the stream is stopped."""
        changes = self._read(spark, "changes", schema)
        if changes is None:
            return
        found = changes.agg(F.max("batch").alias("b")).collect()[0]["b"]
        if found is None:
            return
        last_batch = int(found)
        upto = self._latest_base(spark)
        if last_batch - (upto if upto is not None else -1) < every:
            return
        view = self.current(spark, keys, schema)
        view.write.mode("overwrite").parquet(f"{self.path}/base/upto={last_batch}")
        spark.createDataFrame([(last_batch,)], "upto long").coalesce(1).write.mode(
            "append"
        ).json(f"{self.path}/_bases")

    def rows(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All landed rows."""
        df = self._read(spark, "rows", schema)
        if df is None:
            return spark.createDataFrame([], schema)
        return df.select(*[f.name for f in schema.fields])


def run_to_end(queries: Iterable[StreamingQuery]) -> None:
    """Waits until each query has processed everything available, then raises its error if any."""
    queries = list(queries)
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        error = q.exception()
        if error is not None:
            raise RuntimeError(f"streaming query failed: {error}")
