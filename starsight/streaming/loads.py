"""Stream jobs that write rows rather than aggregates: replay-safe de-duplication of
arriving order lines, and continuous loading of landed order-line files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight import schema
from starsight.schema import SALES_COLUMNS
from starsight.sources import landing as landing_files
from starsight.streaming.runtime import StreamRun, read_or_empty

_CLEAN = T.StructType(schema.SALES.fields + [T.StructField("loaded_month", T.DateType())])


def stream_dedup_sales_lines(spark: SparkSession, lines: DataFrame, run: StreamRun, available_now: bool = True) -> DataFrame:
    """Append each distinct order line once to a cleaned table, dropping copies that
    arrive later, however late.

    The cleaned table itself is the de-duplication state: it is partitioned by the
    month of ``loaded_at``, which a replayed copy shares with its first occurrence, so
    each micro-batch compares its lines only with the partitions of its own load
    months instead of holding every line ever seen in streaming state.  A micro-batch replayed
    after a failure finds its own committed rows and appends nothing twice.
    """
    table = run.table

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*SALES_COLUMNS).distinct().withColumn("loaded_month", F.trunc("loaded_at", "month"))
        stored = read_or_empty(spark, table, _CLEAN)
        months = fresh.select("loaded_month").distinct()
        stored = stored.join(months, stored["loaded_month"].eqNullSafe(months["loaded_month"]), "left_semi")
        same = [fresh[c].eqNullSafe(stored[c]) for c in SALES_COLUMNS + ["loaded_month"]]
        new = fresh.join(stored, same, "left_anti")
        new.write.mode("append").partitionBy("loaded_month").parquet(table)

    query = (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", run.checkpoint)
        .trigger(availableNow=True)
        .start()
        if available_now
        else lines.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint).start()
    )
    if not available_now:
        return query
    query.awaitTermination()
    return read_or_empty(spark, table, _CLEAN).select(*SALES_COLUMNS)


def stream_load_sales_files(spark: SparkSession, landing: DataFrame, run: StreamRun, available_now: bool = True) -> DataFrame:
    """Load order-line files as they land: good lines are appended to the fact table
    and bad lines to a quarantine, each micro-batch into its own folder, so a replayed
    micro-batch rewrites its folder and no file is loaded twice.  Every landed file
    must hold whole CSV files, since line 1 of each is its header."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = landing_files.parse_lines(batch, "sales")
        good = parsed.where(F.col("reason").isNull()).select(*schema.SALES_FILE.fieldNames())
        bad = parsed.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "entity", "reason")
        good.write.mode("overwrite").parquet(f"{run.table}/fact_sales/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{run.table}/quarantine/batch_id={batch_id}")

    writer = landing.writeStream.foreachBatch(write).option("checkpointLocation", run.checkpoint)
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    stored = read_or_empty(
        spark, f"{run.table}/fact_sales", T.StructType(schema.SALES_FILE.fields + [T.StructField("batch_id", T.LongType())])
    )
    return stored.select(*schema.SALES_FILE.fieldNames())
