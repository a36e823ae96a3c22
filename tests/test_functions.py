"""Column helpers whose obvious Spark spelling differs from the reports' rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starsight.functions import (
    age_band,
    cost_band,
    customer_name,
    customer_segment,
    guarded_div,
    int_div,
    month_boundaries,
    month_start,
    percent_text,
    period_label,
    product_segment,
    truncated_mean,
    versus_average,
    year_boundaries,
)


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).collect()[0]["x"]


def test_month_boundaries_count_calendar_boundaries(spark):
    a, b = F.lit(dt.date(2012, 1, 31)), F.lit(dt.date(2013, 1, 1))
    assert one(spark, month_boundaries(a, b)) == 12
    assert one(spark, month_boundaries(F.lit(dt.date(2013, 6, 1)), F.lit(dt.date(2013, 6, 30)))) == 0
    assert one(spark, year_boundaries(F.lit(dt.date(1994, 12, 31)), F.lit(dt.date(2014, 2, 1)))) == 20


def test_integer_division_truncates_toward_zero(spark):
    assert one(spark, int_div(F.lit(7), F.lit(2))) == 3
    assert one(spark, int_div(F.lit(-7), F.lit(2))) == -3
    assert one(spark, guarded_div(F.lit(-7), F.lit(0), F.lit(-7))) == -7
    assert one(spark, guarded_div(F.lit(None).cast("bigint"), F.lit(2), F.lit(0))) is None


def test_truncated_mean(spark):
    df = spark.createDataFrame([(-3,), (-4,), (None,)], "x int")
    assert df.agg(truncated_mean(F.col("x"))).collect()[0][0] == -3
    empty = spark.createDataFrame([(None,)], "x int")
    assert empty.agg(truncated_mean(F.col("x"))).collect()[0][0] is None


def test_name_keeps_the_blank_and_reads_null_as_empty(spark):
    assert one(spark, customer_name(F.lit("Bo"), F.lit(None).cast("string"))) == "Bo "
    assert one(spark, customer_name(F.lit(None).cast("string"), F.lit(None).cast("string"))) == " "


def test_percent_divides_before_multiplying(spark):
    # 29 / 200 is just below 0.145 in binary, so dividing first rounds down.
    assert one(spark, percent_text(F.lit(29), F.lit(200))) == "14%"
    assert one(spark, percent_text(F.lit(1), F.lit(8))) == "13%"
    assert one(spark, percent_text(F.lit(60001), F.lit(70002))) == "86%"
    assert one(spark, percent_text(F.lit(None).cast("bigint"), F.lit(10))) == "%"
    assert one(spark, percent_text(F.lit(5), F.lit(0))) == "%"


def test_month_start_is_a_date_and_labels(spark):
    d = F.lit(dt.date(2013, 3, 17))
    assert one(spark, month_start(d)) == dt.date(2013, 3, 1)
    assert one(spark, period_label(d)) == "2013-Mar"
    assert one(spark, period_label(d, as_written=True)) == "2013-00"


def test_bands_and_segments(spark):
    assert [one(spark, cost_band(F.lit(v))) for v in (99, 100, 500, 501, 1000, 1001)] == [
        "<100",
        "100-500",
        "100-500",
        "500-1000",
        "500-1000",
        ">1000",
    ]
    assert one(spark, cost_band(F.lit(None).cast("int"))) == ">1000"
    assert [one(spark, age_band(F.lit(v))) for v in (19, 20, 39, 49, 50)] == ["<20", "20-29", "30-39", "40-49", ">=50"]
    assert one(spark, age_band(F.lit(None).cast("int"))) == ">=50"
    assert one(spark, customer_segment(F.lit(12), F.lit(5001))) == "VIP"
    assert one(spark, customer_segment(F.lit(12), F.lit(5000))) == "Regular"
    assert one(spark, customer_segment(F.lit(0), F.lit(10))) == "New"
    assert one(spark, customer_segment(F.lit(0), F.lit(10), as_written=True)) == "Regular"
    assert one(spark, customer_segment(F.lit(None).cast("int"), F.lit(10))) == "New"
    assert [one(spark, product_segment(F.lit(v))) for v in (50001, 50000, 10000, 9999)] == [
        "High PerFormance",
        "Mid PerFormance",
        "Mid PerFormance",
        "Low Performance",
    ]
    assert one(spark, versus_average(F.lit(None).cast("bigint"))) == "Average"
