"""Sales over time: yearly and monthly trends, period labels and running totals.

All trends read order lines only, with no join: lines whose keys match no dimension
row still count, and a line stored twice counts twice.  Each aggregates first and
windows afterwards, so a running total's single-partition window sees one row per
period, never raw lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import month_start, period_label, truncated_mean, year_start
from starsight.operators.common import dated

# Sketch size for approximate distinct counts: 2^14 slots give about 0.8% relative
# error, and below a few thousand values the sketch keeps exact coupons.
HLL_LG_K = 14


def _distinct_customers(approximate: bool) -> Column:
    if approximate:
        return F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).cast("bigint")
    return F.countDistinct("customer_key")


def _period_trend(sales: DataFrame, period: Column, name: str, approximate: bool = False) -> DataFrame:
    return (
        dated(sales)
        .groupBy(period.alias(name))
        .agg(
            _distinct_customers(approximate).alias("total_customers"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
        )
        .orderBy(name)
    )


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Distinct customers, units and sales per calendar year, ascending."""
    return _period_trend(sales, F.year("order_date").cast("int"), "order_year")


def sales_by_month(sales: DataFrame) -> DataFrame:
    """Distinct customers, units and sales per calendar month (its first day), ascending."""
    return _period_trend(sales, month_start(F.col("order_date")), "order_month")


def sales_by_period_label(sales: DataFrame, as_written: bool = False, pattern: str | None = None) -> DataFrame:
    """The monthly trend keyed by a text label such as ``2021-Mar``, ascending as text.
    Another date ``pattern``, such as ``yyyy-'Q'q``, groups by its labels instead.

    With ``as_written`` the label uses the source's pattern, whose month part reads
    minutes, so every label is ``<year>-00`` and the grouping is yearly.
    """
    return _period_trend(sales, F.date_format("order_date", pattern) if pattern else period_label(F.col("order_date"), as_written), "period_label")


def approx_customers_by_month(sales: DataFrame) -> DataFrame:
    """``sales_by_month`` with a sketch-based distinct customer count: one mergeable
    sketch per month instead of a shuffle of every (month, customer) pair."""
    return _period_trend(sales, month_start(F.col("order_date")), "order_month", approximate=True)


def approx_customers_by_year(sales: DataFrame) -> DataFrame:
    """``sales_by_year`` with a sketch-based distinct customer count."""
    return _period_trend(sales, F.year("order_date").cast("int"), "order_year", approximate=True)


def running_total(period_totals: DataFrame, order_col: str, value_col: str = "total_sales") -> Column:
    """Cumulative sum of an aggregated column over all earlier periods, never resetting.

    Call only on aggregated rows: the window has no partition, so it runs in one task.
    """
    return F.sum(value_col).over(Window.orderBy(order_col))


def monthly_running_sales(sales: DataFrame) -> DataFrame:
    """Monthly sales with a cumulative total across all months."""
    monthly = dated(sales).groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
    return monthly.select(
        "order_month",
        "total_sales",
        running_total(monthly, "order_month").cast("bigint").alias("running_total_sales"),
    )


def yearly_running_sales(sales: DataFrame) -> DataFrame:
    """Yearly sales, their cumulative total, and the year's truncated mean unit price and
    line amount (plain per-year means, not moving averages)."""
    yearly = dated(sales).groupBy(year_start(F.col("order_date")).alias("year_start")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        truncated_mean(F.col("price")).alias("avg_price"),
        truncated_mean(F.col("sales_amount")).alias("avg_sales"),
    )
    return yearly.select(
        "year_start",
        "total_sales",
        running_total(yearly, "year_start").cast("bigint").alias("running_total_sales"),
        "avg_price",
        "avg_sales",
    )


# Reference SQL (DuckDB) for the trends, over tables registered under their names.
SALES_BY_YEAR_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SALES_BY_PERIOD_LABEL_SQL = """
SELECT strftime(order_date, '%Y-%b') AS period_label,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SALES_BY_PERIOD_LABEL_AS_WRITTEN_SQL = """
SELECT strftime(order_date, '%Y') || '-00' AS period_label,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

MONTHLY_RUNNING_SALES_SQL = """
SELECT order_month, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_month) AS BIGINT) AS running_total_sales
FROM (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
"""

YEARLY_RUNNING_SALES_SQL = """
SELECT year_start, total_sales,
       CAST(sum(total_sales) OVER (ORDER BY year_start) AS BIGINT) AS running_total_sales,
       avg_price, avg_sales
FROM (SELECT CAST(date_trunc('year', order_date) AS DATE) AS year_start,
             CAST(sum(sales_amount) AS BIGINT) AS total_sales,
             CAST(sum(price) // count(price) AS BIGINT) AS avg_price,
             CAST(sum(sales_amount) // count(sales_amount) AS BIGINT) AS avg_sales
      FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
"""
