"""Incremental reports: fold only the order lines loaded since the last run into a
stored, mergeable state, and derive the report from that state.

Lines are taken in whole ``loaded_at`` calendar days, oldest first.  A run reads the last
committed progress entry and folds the later days that are over into the state.  Each
batch of days is written to the slot that the committed state does not use and then
committed by a progress entry naming that slot and the last folded day, so a run that
stops goes on from the last batch it committed.  The newest day may still get lines: it is
part of every result but is committed only when a later day has begun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.operators import reports
from starsight.operators.common import dated
from starsight.streaming.runtime import read_or_empty

_PROGRESS = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("slot", T.IntegerType()),
    ]
)


def _last_commit(spark: SparkSession, base: str):
    rows = read_or_empty(spark, f"{base}/progress", _PROGRESS).orderBy(F.col("version").desc()).limit(1).collect()
    return rows[0] if rows else None


def fold_new_days(
    spark: SparkSession,
    sales: DataFrame,
    base: str,
    to_rows: Callable[[DataFrame], DataFrame],
    regroup: Callable[[DataFrame], DataFrame],
    state_schema: T.StructType,
    through_day=None,
    days_per_commit: int = 1000,
) -> DataFrame:
    """Fold the days after the last committed one into the state kept at ``base`` and return
    the state of all lines, those of the newest day and without a load time included.  The
    rows of these last lines are not regrouped with the stored ones: the report does that."""
    commit = _last_commit(spark, base)
    day = F.to_date("loaded_at")
    pending = sales if commit is None else sales.where((day > F.lit(commit["last_day"])) | day.isNull())
    if through_day is not None:
        pending = pending.where((day <= F.lit(through_day).cast("date")) | day.isNull())
    days = sorted(r["d"] for r in pending.select(day.alias("d")).distinct().where("d is not null").collect())
    if commit is not None:
        current = spark.read.schema(state_schema).parquet(f"{base}/state/slot={commit['slot']}")
    else:
        current = spark.createDataFrame([], state_schema)
    version = 0 if commit is None else commit["version"] + 1
    over = days[:-1]
    for at in range(0, len(over), days_per_commit):
        batch = over[at : at + days_per_commit]
        slot = version % 2
        merged = regroup(current.unionByName(to_rows(pending.where(day.between(batch[0], batch[-1])))))
        merged.write.mode("overwrite").parquet(f"{base}/state/slot={slot}")
        entry = spark.createDataFrame([(version, batch[-1], slot)], _PROGRESS)
        entry.write.mode("overwrite").parquet(f"{base}/progress/version={version}")
        current = spark.read.schema(state_schema).parquet(f"{base}/state/slot={slot}")
        version += 1
    rest = pending.where((day == F.lit(days[-1])) | day.isNull()) if days else pending
    return current.unionByName(to_rows(rest))


def incremental_customer_report(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, base: str, as_of=None, through_day=None
) -> DataFrame:
    """The customer report kept current by folding in only newly loaded days."""

    def to_rows(lines: DataFrame) -> DataFrame:
        return reports.customer_state_rows(dated(lines).select(*reports._LINE_COLUMNS))

    schema = to_rows(sales).schema
    state = fold_new_days(spark, sales, base, to_rows, reports.regroup_customer_state, schema, through_day)
    return reports.customer_kpis(reports.customer_figures_from_state(state, customers, as_of), as_of)


def incremental_product_report(
    spark: SparkSession, sales: DataFrame, products: DataFrame, base: str, as_of=None, through_day=None
) -> DataFrame:
    """The unit-cost product report kept current by folding in only newly loaded days.
    The product table is read as it stands at each run."""

    schema = reports.product_state_rows(sales).schema
    state = fold_new_days(spark, sales, base, reports.product_state_rows, reports.regroup_product_state, schema, through_day)
    return reports.product_report_from_state(state, products, as_of)
