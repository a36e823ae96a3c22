"""Properties that must hold for any order lines: totals reconcile across grains, and
the partitioning of the input changes nothing."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starsight import schema
from starsight.operators import reports, segments, trends

day = st.dates(min_value=dt.date(2019, 1, 1), max_value=dt.date(2021, 12, 31))
line = st.tuples(
    st.sampled_from(["SO1", "SO2", "SO3", "SO4", "SO5"]),
    st.integers(1, 4),
    st.one_of(st.none(), st.integers(1, 6)),
    st.one_of(st.none(), day),
    st.one_of(st.none(), st.integers(-50, 5000)),
    st.one_of(st.none(), st.integers(0, 255)),
)
lines = st.lists(line, min_size=1, max_size=40)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, rows):
    full = [(o, p, c, d, None, None, a, q, a, dt.datetime(2022, 1, 1)) for o, p, c, d, a, q in rows]
    return spark.createDataFrame(full, schema.SALES)


def customers_frame(spark):
    rows = [(k, k, f"C{k}", "N", None, None, None, None, dt.date(1980, 1, k), None) for k in range(1, 5)]
    return spark.createDataFrame(rows, schema.CUSTOMERS)


@SETTINGS
@given(rows=lines)
def test_totals_reconcile(spark, rows):
    sales = frame(spark, rows)
    dated = [r for r in rows if r[3] is not None]
    amounts = [r[4] for r in dated if r[4] is not None]
    dated_total = sum(amounts) if amounts else None

    running = trends.monthly_running_sales(sales).orderBy(F.col("order_month").desc()).collect()
    if dated:
        assert running[0]["running_total_sales"] == dated_total

    months = trends.sales_by_month(sales).collect()
    years = {r["order_year"]: r for r in trends.sales_by_year(sales).collect()}
    for year, row in years.items():
        in_year = [m for m in months if m["order_month"].year == year]
        sales_sum = [m["total_sales"] for m in in_year if m["total_sales"] is not None]
        assert row["total_sales"] == (sum(sales_sum) if sales_sum else None)
        assert row["total_customers"] <= sum(m["total_customers"] for m in in_year)

    report = reports.customer_report(sales, customers_frame(spark), as_of="2023-01-01")
    report_total = report.agg(F.sum("total_sales")).collect()[0][0]
    assert report_total == dated_total


@SETTINGS
@given(rows=lines, parts=st.integers(1, 7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    sales = frame(spark, rows)
    shuffled = sales.repartition(parts)
    customers = customers_frame(spark)
    for build in (
        lambda s: reports.customer_report(s, customers, as_of="2023-01-01"),
        lambda s: segments.customer_segments(s, customers),
        lambda s: trends.yearly_running_sales(s),
    ):
        assert sorted(map(str, build(sales).collect())) == sorted(map(str, build(shuffled).collect()))


def test_cost_bands_count_every_keyed_product(spark):
    rows = [(k, None, None, None, None, None, None, None, cost, None, None) for k, cost in enumerate([None, 0, 99, 100, 500, 501, 1000, 1001, 2400])]
    products = spark.createDataFrame(rows + [(None,) + (None,) * 10], schema.PRODUCTS)
    bands = segments.product_cost_segments(products).collect()
    assert sum(r["total_products"] for r in bands) == len(rows)
