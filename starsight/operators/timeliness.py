"""Timeliness of order lines: arrival relative to the close of their order month, and
shipping relative to the order and due dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.functions import month_start
from starsight.operators.common import dated


def month_cutoff(order_date: Column, grace_days: int) -> Column:
    """Midnight of the first day after the order month, plus ``grace_days`` days."""
    return F.date_add(F.add_months(month_start(order_date), 1), grace_days).cast("timestamp_ntz")


def monthly_sales_on_time(sales: DataFrame, grace_days: int = 30, *more: Column) -> DataFrame:
    """Per order month: sales of lines loaded before the month's cut-off, and the count
    and sales of lines loaded later, with any ``more`` aggregates.  Works on a batch or a
    streaming DataFrame."""
    on_time = F.col("loaded_at") < month_cutoff(F.col("order_date"), grace_days)
    return dated(sales).groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum(F.when(on_time, F.col("sales_amount"))).cast("bigint").alias("on_time_sales"),
        F.count(F.when(~on_time, F.lit(1))).cast("bigint").alias("late_lines"),
        F.sum(F.when(~on_time, F.col("sales_amount"))).cast("bigint").alias("late_sales"),
        *more,
    )


# Reference SQL (DuckDB), with a grace period of 30 days.
def shipping_performance_by_month(sales: DataFrame) -> DataFrame:
    """Per order month, for dated lines: how many lines there are, how many have
    shipped, the mean and longest days from order to shipping, how many shipped after
    their due date, and how many have no shipping date; ascending by month.  One
    partially aggregated pass over the lines."""
    days = F.datediff(F.col("shipping_date"), F.col("order_date"))
    return (
        dated(sales)
        .groupBy(month_start(F.col("order_date")).alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("shipping_date").alias("shipped_lines"),
            F.sum(days).alias("_days"),
            F.max(days).alias("max_days_to_ship"),
            F.count(F.when(F.col("shipping_date") > F.col("due_date"), True)).alias("late_lines"),
            F.count(F.when(F.col("shipping_date").isNull(), True)).alias("unshipped_lines"),
        )
        .select(
            "order_month",
            "lines",
            "shipped_lines",
            F.try_divide(F.col("_days").cast("double"), F.col("shipped_lines").cast("double")).alias("avg_days_to_ship"),
            "max_days_to_ship",
            "late_lines",
            "unshipped_lines",
        )
        .orderBy("order_month")
    )


# Reference SQL (DuckDB).
SHIPPING_PERFORMANCE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(shipping_date) AS BIGINT) AS shipped_lines,
       CASE WHEN count(shipping_date) > 0
            THEN CAST(sum(date_diff('day', order_date, shipping_date)) AS DOUBLE) / CAST(count(shipping_date) AS DOUBLE)
       END AS avg_days_to_ship,
       CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_days_to_ship,
       CAST(count(*) FILTER (WHERE shipping_date > due_date) AS BIGINT) AS late_lines,
       CAST(count(*) FILTER (WHERE shipping_date IS NULL) AS BIGINT) AS unshipped_lines
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

MONTHLY_SALES_ON_TIME_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(sum(sales_amount) FILTER (WHERE loaded_at < CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP)) AS BIGINT) AS on_time_sales,
       CAST(count(*) FILTER (WHERE NOT (loaded_at < CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP))) AS BIGINT) AS late_lines,
       CAST(sum(sales_amount) FILTER (WHERE NOT (loaded_at < CAST(date_trunc('month', order_date) + INTERVAL 1 MONTH + INTERVAL 30 DAY AS TIMESTAMP))) AS BIGINT) AS late_sales
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
