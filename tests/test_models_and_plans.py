"""Analyses without reference SQL, checked against brute force, exact recovery or
bounds; and the shape of the physical plans."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from starsight import schema
from starsight.operators import checks, forecast, performance, reports, trends
from starsight.operators.components import connected_components
from starsight.sources import read_star
from tests.fixtures import EDGE_CUSTOMERS, EDGE_SALES, table


def sales_rows(spark, rows):
    """Order lines from (order_number, product_key, customer_key, order_date, amount)."""
    full = [(o, p, c, d, None, None, a, 1, a, dt.datetime(2024, 1, 1)) for o, p, c, d, a in rows]
    return spark.createDataFrame(full, schema.SALES)


def test_components_of_a_long_chain(spark):
    # The smallest key stands at the far end of the chain.
    path = [*range(2, 401), 1]
    edges = spark.createDataFrame([*zip(path, path[1:]), (1000, 1001), (1001, 1000), (7, 7)], "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1, 401), 1) | {1000: 1000, 1001: 1000}


def test_forecast_of_falling_sales_ends_at_zero(spark):
    rows = [(f"SO{m}", 1, 1, dt.date(2024, m, 1), 700 - 100 * m) for m in range(1, 7)]
    got = forecast.monthly_sales_forecast(sales_rows(spark, rows), horizon=4).collect()
    assert [r["forecast_sales"] for r in got] == [0, 0, 0, 0]


def test_building_a_report_starts_no_job(spark):
    sales = sales_rows(spark, [("O1", 1, 1, dt.date(2024, 1, 1), 5)])
    products = spark.createDataFrame([(1, "Bikes")], "product_key long, category string")
    spark.sparkContext.setJobGroup("building", "category share")
    performance.category_share(sales, products)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")


def test_forecast_recovers_trend_and_season(spark):
    # Invented monthly totals: exact linear trend times a fixed seasonal pattern.
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.0, 1.1, 1.0, 0.9, 1.1]
    rows = []
    for t in range(48):
        month = dt.date(2020 + t // 12, t % 12 + 1, 1)
        trend = 1000.0 + 50.0 * t
        rows.append((f"SO{t}", 1, 1, month, int(round(trend * season[t % 12]))))
    got = forecast.monthly_sales_forecast(sales_rows(spark, rows), horizon=12).collect()
    assert [r["forecast_month"] for r in got] == [dt.date(2024, m, 1) for m in range(1, 13)]
    for r in got:
        t = 48 + r["forecast_month"].month - 1
        truth = (1000.0 + 50.0 * t) * season[t % 12]
        assert abs(r["forecast_sales"] - truth) / truth < 0.03


def test_approximate_counts_stay_within_five_percent(spark, data_root):
    for folder in (f"{data_root}/sf0.01", f"{data_root}/odd"):
        sales = read_star(spark, folder).sales
        exact = {r[0]: r[1] for r in trends.sales_by_month(sales).collect()}
        for r in trends.approx_customers_by_month(sales).collect():
            assert abs(r["total_customers"] - exact[r["order_month"]]) <= 0.05 * exact[r["order_month"]]
    small = sales_rows(spark, [(f"SO{i}", 1, i % 19, dt.date(2024, 1, 1), 1) for i in range(200)])
    assert trends.approx_customers_by_year(small).collect()[0]["total_customers"] == 19


def test_approximate_product_report_close_to_exact(spark, data_root):
    t = read_star(spark, f"{data_root}/sf0.01")
    exact = {
        (r["product_name"], r["category"], r["subcategory"], r["cost"]): r
        for r in reports.product_report(t.sales, t.products, "2025-01-01").collect()
    }
    for r in reports.approx_product_report(t.sales, t.products, "2025-01-01").collect():
        e = exact[(r["product_name"], r["category"], r["subcategory"], r["cost"])]
        assert r["total_sales"] == e["total_sales"] and r["product_segment"] == e["product_segment"]
        assert abs(r["total_customers"] - e["total_customers"]) <= 0.05 * e["total_customers"]
        assert abs(r["total_orders"] - e["total_orders"]) <= 0.05 * e["total_orders"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: reports.customer_report(t.sales, t.customers, "2025-01-01"),
        lambda t: reports.product_report(t.sales, t.products, "2025-01-01"),
        lambda t: trends.sales_by_month(t.sales),
    ],
)
def test_plans_stay_in_the_jvm_and_prune_the_scan(spark, data_root, build):
    df = build(read_star(spark, f"{data_root}/sf0.01"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNotNull(order_date)" in text or "isnotnull(order_date" in text
    assert "loaded_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_reports_read_the_order_lines_once(spark, data_root):
    t = read_star(spark, f"{data_root}/sf0.01")
    for df in (
        reports.customer_report(t.sales, t.customers, "2025-01-01"),
        checks.orphan_sales_lines(t.sales, t.customers, t.products),
        checks.warehouse_control_totals(t.sales, t.customers, t.products),
    ):
        assert df._jdf.queryExecution().sparkPlan().toString().count("fact_sales.parquet") == 1


def test_control_totals(spark):
    day = dt.date(2024, 1, 1)
    rows = [("O1", 1, 1, day, 5), ("O1", 1, 1, day, 5), ("O2", 9, 1, None, 7), ("O3", None, 8, day, None), ("O4", 2, None, day, 1)]
    customers = spark.createDataFrame([(1,), (1,), (None,)], "customer_key long")
    products = spark.createDataFrame([(1,), (2,), (None,)], "product_key long")
    totals = lambda sales: [tuple(r) for r in checks.warehouse_control_totals(sales, customers, products).collect()]
    assert totals(sales_rows(spark, rows)) == [(5, 1, 2, 2, 18, 11)]
    assert totals(sales_rows(spark, rows).limit(0)) == [(0, 0, 0, 0, None, None)]


def test_period_labels_of_another_pattern(spark):
    sales = sales_rows(spark, [("O1", 1, 1, dt.date(2024, 2, 1), 5), ("O2", 1, 2, dt.date(2024, 3, 1), 6)])
    assert [tuple(r) for r in trends.sales_by_period_label(sales, pattern="yyyy-'Q'q").collect()] == [("2024-Q1", 2, 2, 11)]


def test_edge_sales_running_total_ends_at_dated_total(spark):
    sales = table(spark, EDGE_SALES, schema.SALES)
    last = trends.monthly_running_sales(sales).orderBy(F.col("order_month").desc()).first()
    dated_total = sales.where("order_date IS NOT NULL").agg(F.sum("sales_amount")).first()[0]
    assert last["running_total_sales"] == dated_total
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    report_total = reports.customer_report(sales, customers, "2014-02-01").agg(F.sum("total_sales")).first()[0]
    assert report_total == dated_total
