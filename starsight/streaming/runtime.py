"""Stream sources, run locations and the stored state and results of the stream jobs.

Aggregating streams run in update mode: each micro-batch emits the groups whose
aggregates changed, with their full current values.  These go to one of ``KEPT_BATCHES``
places used in turn, so a micro-batch replayed after a failure rewrites its own place and
nothing is counted twice.  When all places are full, the latest row of every group goes to
the base table, after which they may be overwritten: what is stored and read grows with the
groups, not with the number of micro-batches.  The report made of these groups is written to
a result table that switches to its new rows in one step.

    <table>/changes/place=<n>/   changed groups of the last micro-batches
    <table>/base/                every group as of the last full round
    <table>/result/              the report's rows

All of it lies under the shared checkpoint folder, keyed by stream and source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight import schema
from starsight.plans import versions
from starsight.session import checkpoint_root, source_tag

# Bumped whenever the layout of stored stream state changes, so that old state is
# never resumed by code that reads it differently.
STATE_VERSION = "4"

#: Micro-batches whose changes are kept apart before they are merged into the base table.
KEPT_BATCHES = 16


def table_glob(folder: str, table: str) -> str:
    """Path of a table in a folder as a glob pattern (a one-character class), which the
    file stream source accepts whether the table is one file or a directory of files."""
    name = f"{table}.parquet"
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"


def sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files under ``path``, oldest files first."""
    reader = spark.readStream.schema(schema.SALES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing lines (file name, line number, line) arriving as Parquet files; each
    landed file holds every line of one or more CSV files."""
    reader = spark.readStream.schema(schema.LANDING_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamRun:
    """Where one stream keeps its checkpoint and its output table."""

    checkpoint: str
    table: str


def stream_run(spark: SparkSession, name: str, *sources: str) -> StreamRun:
    base = f"{checkpoint_root(spark)}/starsight/streams/{name}/{source_tag(STATE_VERSION, *sources)}"
    return StreamRun(f"{base}/checkpoint", f"{base}/table")


def run_aggregate(
    aggregate: DataFrame,
    run: StreamRun,
    keys: list[str],
    report: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    interval: str = "1 minute",
    after_batch: Callable[[DataFrame], None] | None = None,
) -> DataFrame | object:
    """Run an aggregating stream in update mode, keep its groups current in the tables of
    ``run``, and write ``report`` of them to its result table.

    With ``available_now`` the stream processes everything that has arrived, in as many
    micro-batches as the source's limits give, stops, and the result table is written and
    returned; otherwise it keeps running, writes the result table after every micro-batch,
    and the query handle is returned.  ``after_batch`` gets the current groups after each.
    """
    spark, struct = aggregate.sparkSession, aggregate.schema

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        changes.write.mode("overwrite").parquet(f"{run.table}/changes/place={batch_id % KEPT_BATCHES}")
        if batch_id % KEPT_BATCHES == KEPT_BATCHES - 1:
            versions.replace(spark, _latest(spark, run, struct, keys), f"{run.table}/base")
        if after_batch:
            after_batch(current_rows(spark, run, struct, keys))
        if not available_now:
            versions.replace(spark, report(current_rows(spark, run, struct, keys)), f"{run.table}/result")

    writer = aggregate.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", run.checkpoint)
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    rows = report(current_rows(spark, run, struct, keys))
    return spark.read.schema(rows.schema).parquet(versions.replace(spark, rows, f"{run.table}/result"))


def run_merged(
    lines: DataFrame,
    run: StreamRun,
    to_rows: Callable[[DataFrame], DataFrame],
    regroup: Callable[[DataFrame], DataFrame],
    report: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
    interval: str = "1 minute",
) -> DataFrame | object:
    """Like :func:`run_aggregate`, for a state whose rows merge by regrouping them.

    Each micro-batch only stores the state rows of its own lines, and none are held in memory
    between micro-batches.  When all places are full, their rows are merged into the base table,
    which names the last micro-batch in it, so that a replayed one is not merged twice.
    """
    spark = lines.sparkSession
    struct = to_rows(spark.createDataFrame([], lines.schema)).schema
    stored = T.StructType([*struct.fields, T.StructField("batch_id", T.LongType())])

    def current() -> tuple[DataFrame, int]:
        """The state rows of all micro-batches, and the last one merged into the base table."""
        base = versions.read(spark, f"{run.table}/base", stored)
        merged = base.agg(F.max("batch_id")).first()[0]
        merged = -1 if merged is None else merged
        changes = read_or_empty(spark, f"{run.table}/changes", stored).where(F.col("batch_id") > merged)
        return base.select(*struct.names).unionByName(changes.select(*struct.names)), merged

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id > current()[1]:
            numbered = lambda rows: rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            numbered(regroup(to_rows(batch))).write.mode("overwrite").parquet(f"{run.table}/changes/place={batch_id % KEPT_BATCHES}")
            if batch_id % KEPT_BATCHES == KEPT_BATCHES - 1:
                versions.replace(spark, numbered(regroup(current()[0])), f"{run.table}/base")
        if not available_now:
            versions.replace(spark, report(current()[0]), f"{run.table}/result")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    if not available_now:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    rows = report(current()[0])
    return spark.read.schema(rows.schema).parquet(versions.replace(spark, rows, f"{run.table}/result"))


def read_or_empty(spark: SparkSession, path: str, struct: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(struct).parquet(path)
    except AnalysisException as error:
        if not versions.path_is_missing(error):
            raise
        return spark.createDataFrame([], struct)


def _latest(spark: SparkSession, run: StreamRun, struct: T.StructType, keys: list[str]) -> DataFrame:
    """The latest row of every group, with the number of its micro-batch."""
    stored = T.StructType([*struct.fields, T.StructField("batch_id", T.LongType())])
    rows = read_or_empty(spark, f"{run.table}/changes", stored).select(*stored.names).unionByName(versions.read(spark, f"{run.table}/base", stored))
    values = [f.name for f in stored.fields if f.name not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v")).select(*keys, *(F.col("_v")[c].alias(c) for c in values))


def current_rows(spark: SparkSession, run: StreamRun, struct: T.StructType, keys: list[str]) -> DataFrame:
    """The current row of every group of a stream."""
    return _latest(spark, run, struct, keys).select(*struct.names)
