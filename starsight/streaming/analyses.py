"""Stream jobs whose final result, once every line has arrived, equals the batch
analysis over the whole table.

Each stream keeps a streaming aggregate at the finest grain its result needs (for a
distinct count, the distinct pairs themselves), and the report is rolled up from the
current groups and written to the stream's result table.  Late lines update the groups they belong to, however late:
no watermark drops them, and the state is exactly what the result needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.functions import month_start
from starsight.operators import reports
from starsight.operators.common import dated, join_products
from starsight.operators.performance import _against_own_history
from starsight.operators.timeliness import month_cutoff, monthly_sales_on_time
from starsight.functions import percent_text
from starsight.plans import versions
from starsight.streaming.runtime import StreamRun, run_aggregate, run_merged
from pyspark.sql import Window


def _period_state(lines: DataFrame, period, name: str) -> DataFrame:
    return dated(lines).groupBy(period.alias(name), "customer_key").agg(
        F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales")
    )


def _period_result(state: DataFrame, name: str) -> DataFrame:
    return state.groupBy(name).agg(
        F.count("customer_key").alias("total_customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    )


def _sorted(result, *order):
    """The rows of a finished run in order; the handle of one that goes on as it is."""
    return result.orderBy(*order) if isinstance(result, DataFrame) else result


def stream_monthly_sales(spark: SparkSession, lines: DataFrame, run: StreamRun, available_now: bool = True) -> DataFrame:
    """Monthly distinct customers, units and sales, kept current as lines arrive.

    State is one row per (month, customer), so each month's distinct customers are a
    count of its state rows."""
    agg = _period_state(lines, month_start(F.col("order_date")), "order_month")
    result = run_aggregate(agg, run, ["order_month", "customer_key"], lambda state: _period_result(state, "order_month"), available_now)
    return _sorted(result, "order_month")


def stream_sales_by_year(spark: SparkSession, lines: DataFrame, run: StreamRun, available_now: bool = True) -> DataFrame:
    """Yearly distinct customers, units and sales, kept current as lines arrive."""
    agg = _period_state(lines, F.year("order_date").cast("int"), "order_year")
    result = run_aggregate(agg, run, ["order_year", "customer_key"], lambda state: _period_result(state, "order_year"), available_now)
    return _sorted(result, "order_year")


def stream_monthly_running_sales(spark: SparkSession, lines: DataFrame, run: StreamRun, available_now: bool = True) -> DataFrame:
    """Monthly sales and their never-resetting running total; a late line changes its
    month and every later running total."""
    agg = dated(lines).groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
    running = F.sum("total_sales").over(Window.orderBy("order_month")).cast("bigint").alias("running_total_sales")
    return run_aggregate(agg, run, ["order_month"], lambda monthly: monthly.select("order_month", "total_sales", running), available_now)


def stream_product_yearly_performance(
    spark: SparkSession, lines: DataFrame, products: DataFrame, run: StreamRun, available_now: bool = True
) -> DataFrame:
    """Yearly product sales against the product's own average and previous year; the
    product table is static and joined to each micro-batch."""
    joined = join_products(dated(lines).select("product_key", "order_date", "sales_amount"), products, ["product_name"])
    agg = joined.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name").agg(
        F.sum("sales_amount").cast("bigint").alias("current_sales")
    )
    return run_aggregate(agg, run, ["order_year", "product_name"], lambda yearly: _against_own_history(yearly, "product_name"), available_now)


def stream_category_share(
    spark: SparkSession, lines: DataFrame, products: DataFrame, run: StreamRun, available_now: bool = True
) -> DataFrame:
    """Category sales (all lines) and their rounded shares, largest first."""
    joined = join_products(lines.select("product_key", "sales_amount"), products, ["category"])
    agg = joined.groupBy("category").agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))

    def shares(per_category: DataFrame) -> DataFrame:
        overall = per_category.withColumn("overall_sales", F.sum("total_sales").over(Window.partitionBy()).cast("bigint"))
        return overall.withColumn("pct_of_total", percent_text(F.col("total_sales"), F.col("overall_sales")))

    result = run_aggregate(agg, run, ["category"], shares, available_now)
    return _sorted(result, F.col("total_sales").desc(), F.col("category").asc_nulls_first())


def stream_customer_report(
    spark: SparkSession, lines: DataFrame, customers: DataFrame, run: StreamRun, as_of=None, available_now: bool = True
) -> DataFrame:
    """The customer KPI report kept current as lines arrive; the customer table is
    static.  The stream keeps the mergeable customer state (one row per customer and
    order, and per customer and product), and the report is rolled up from it."""
    to_rows = lambda batch: reports.customer_state_rows(dated(batch).select(*reports._LINE_COLUMNS))
    report = lambda current: reports.customer_kpis(reports.customer_figures_from_state(current, customers, as_of), as_of)
    return run_merged(lines, run, to_rows, reports.regroup_customer_state, report, available_now)


def stream_product_report(
    spark: SparkSession, lines: DataFrame, products: DataFrame, run: StreamRun, as_of=None, available_now: bool = True
) -> DataFrame:
    """The unit-cost product report kept current as lines arrive; the product table is
    static.  The stream keeps the mergeable product state (one row per product and order,
    and per product and customer), and the report is rolled up from it."""
    report = lambda current: reports.product_report_from_state(current, products, as_of)
    return run_merged(lines, run, reports.product_state_rows, reports.regroup_product_state, report, available_now)


CLOSED_MONTHS = "order_month date, on_time_sales long, closed_at timestamp_ntz"


def _close_months(months: DataFrame, path: str, grace_days: int) -> None:
    """Write the on-time sales of each month whose cut-off the latest arrival has passed.  A
    month is closed once and keeps its entry."""
    spark = months.sparkSession
    closed = versions.read(spark, path, spark.createDataFrame([], CLOSED_MONTHS).schema)
    latest = months.agg(F.max("last_loaded")).first()[0]
    due = months.where(month_cutoff(F.col("order_month"), grace_days) <= F.lit(latest).cast("timestamp_ntz"))
    new = due.join(closed, "order_month", "left_anti")
    if not new.isEmpty():
        entries = new.select("order_month", "on_time_sales", F.lit(latest).cast("timestamp_ntz").alias("closed_at"))
        versions.replace(spark, closed.unionByName(entries), path)


def closed_months(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The months closed so far: their on-time sales then, and the arrival that closed them."""
    return versions.read(spark, f"{run.table}/closed", spark.createDataFrame([], CLOSED_MONTHS).schema)


def stream_monthly_sales_on_time(
    spark: SparkSession, lines: DataFrame, run: StreamRun, grace_days: int = 30, available_now: bool = True
) -> DataFrame:
    """Monthly on-time sales, with late lines reported apart.

    A month is closed as soon as a line arrives that was loaded at or after its cut-off: its
    on-time sales are then written once to the table of closed months, and later lines only
    add to the late columns.  The result also shows months that are still open, so that it
    equals the batch analysis at any time.  A line loaded before the cut-off but delivered
    after the close, such as one that is sent again, still counts as on time in the result;
    the entry of the closed month then shows what was known at the close.
    """
    on_time = monthly_sales_on_time(lines, grace_days, F.max("loaded_at").alias("last_loaded"))
    result = run_aggregate(
        on_time,
        run,
        ["order_month"],
        lambda months: months.drop("last_loaded"),
        available_now,
        after_batch=lambda months: _close_months(months, f"{run.table}/closed", grace_days),
    )
    return _sorted(result, "order_month")
