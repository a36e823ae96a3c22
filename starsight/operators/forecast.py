"""Monthly sales forecast: a least-squares linear trend over the monthly totals times a
multiplicative calendar-month seasonal index.

The order lines are first aggregated to one row per month by Spark; the fit works on
those rows with window aggregates (one small partition, one row per month), so
nothing is collected and the plan scales with the fact table only through the first
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import month_boundaries, month_start
from starsight.operators.common import dated


def monthly_sales_forecast(sales: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast total sales for the ``horizon`` months after the last order month.

    trend(t) = a + b t is fitted by least squares on the monthly totals, t counting
    months from the first order month; each calendar month's seasonal index is the
    mean of its actual-to-trend ratios (1 where the trend is not positive).  Months
    without lines count as zero sales in the fit.  Output: one row per future month
    with the forecast, its trend and seasonal index.  A falling trend ends at zero sales.
    """
    monthly = dated(sales).groupBy(month_start(F.col("order_date")).alias("order_month")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("double").alias("y")
    )
    everything = Window.partitionBy()
    first = F.min("order_month").over(everything)
    last = F.max("order_month").over(everything)
    span = month_boundaries(first, last)
    # Fill empty months with zero so that gaps pull the trend down as they should.
    calendar = (
        monthly.select(first.alias("first"), span.alias("span"))
        .limit(1)
        .select("first", F.explode(F.sequence(F.lit(0), F.col("span"))).alias("t"))
        .select(F.add_months(F.col("first"), F.col("t")).alias("order_month"), F.col("t").cast("double").alias("t"))
    )
    series = calendar.join(monthly, "order_month", "left").select(
        "order_month", "t", F.coalesce(F.col("y"), F.lit(0.0)).alias("y")
    )
    n = F.count("*").over(everything)
    st, sy = F.sum("t").over(everything), F.sum("y").over(everything)
    stt, sty = F.sum(F.col("t") * F.col("t")).over(everything), F.sum(F.col("t") * F.col("y")).over(everything)
    denom = n * stt - st * st
    slope = F.when(denom != 0, (n * sty - st * sy) / denom).otherwise(F.lit(0.0))
    fitted = series.withColumn("b", slope).withColumn("a", (sy - F.col("b") * st) / n)
    trend = F.col("a") + F.col("b") * F.col("t")
    ratio = F.when(trend > 0, F.col("y") / trend)
    with_season = fitted.withColumn(
        "seasonal_index",
        F.coalesce(F.avg(ratio).over(Window.partitionBy(F.month("order_month"))), F.lit(1.0)),
    )
    season = with_season.groupBy(F.month("order_month").alias("calendar_month")).agg(
        F.first("seasonal_index").alias("seasonal_index")
    )
    origin = (
        with_season.withColumn("t_last", F.max("t").over(everything))
        .where(F.col("t") == F.col("t_last"))
        .select("order_month", "t", "a", "b")
    )
    future = origin.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "order_month", "t", "a", "b"
    ).select(
        F.add_months(F.col("order_month"), F.col("step")).alias("forecast_month"),
        F.greatest(F.col("a") + F.col("b") * (F.col("t") + F.col("step")), F.lit(0.0)).alias("trend_sales"),
    )
    return (
        future.join(season, F.month("forecast_month") == F.col("calendar_month"), "left")
        .select(
            "forecast_month",
            F.round(F.col("trend_sales") * F.coalesce(F.col("seasonal_index"), F.lit(1.0))).cast("bigint").alias(
                "forecast_sales"
            ),
            F.round("trend_sales").cast("bigint").alias("trend_sales"),
            F.round(F.coalesce(F.col("seasonal_index"), F.lit(1.0)), 4).alias("seasonal_index"),
        )
        .orderBy("forecast_month")
    )
