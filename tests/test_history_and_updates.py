"""Subtotals, dated product versions, profit and warehouse updates on hand-derived rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starsight import schema
from starsight.operators import cube, history, reports, segments
from starsight.plans import update, versions, warehouse
from tests.fixtures import edge_tables, table

HEADERS = {"customers": schema.CUSTOMERS.names, "products": schema.PRODUCTS.names, "sales": schema.SALES_FILE.names}


def files(spark, lines: dict[str, list[str]]):
    """Landing lines of invented files, each with its header."""
    rows = []
    for name, body in lines.items():
        rows += [(name, i, text) for i, text in enumerate([",".join(HEADERS[name.split("_")[0]]), *body], 1)]
    return spark.createDataFrame(rows, schema.LANDING_LINES)


def day(text):
    return text and dt.date.fromisoformat(text)


def test_cube_tells_missing_values_from_subtotals(spark):
    customers = table(spark, "customer_key,country\n1,X\n2,X\n2,X\n3,\n", schema.CUSTOMERS)
    products = table(spark, "product_key,category\n1,A\n2,\n", schema.PRODUCTS)
    sales = table(
        spark,
        "order_number,product_key,customer_key,order_date,sales_amount,quantity\n"
        "O1,1,1,2012-01-05,10,1\nO1,2,1,2012-01-05,5,1\nO2,1,2,2012-02-05,7,1\nO3,9,3,2013-01-05,,2\nO4,1,1,,99,9\n",
        schema.SALES,
    )
    got = {}
    for year, country, category, *rest in map(tuple, cube.sales_cube(sales, customers, products).collect()):
        level = [v if not flag else "all" for v, flag in zip((year, country, category), rest[:3])]
        assert all(v is None for v, flag in zip((year, country, category), rest[:3]) if flag) and tuple(level) not in got
        got[tuple(level)] = tuple(rest[3:])
    # Customers, orders, units, sales; the line of customer 2 matches two rows.
    both, first, last = (2, 2, 3, 24), (1, 1, 1, 5), (1, 1, 2, None)
    assert got == {
        (2012, "X", "A"): both, (2012, "X", None): first, (2013, None, None): last,
        (2012, "X", "all"): (2, 2, 4, 29), (2013, None, "all"): last,
        (2012, "all", "A"): both, (2012, "all", None): first, (2013, "all", None): last,
        ("all", "X", "A"): both, ("all", "X", None): first, ("all", None, None): last,
        (2012, "all", "all"): (2, 2, 4, 29), (2013, "all", "all"): last,
        ("all", "X", "all"): (2, 2, 4, 29), ("all", None, "all"): last,
        ("all", "all", "A"): both, ("all", "all", None): (2, 2, 3, 5), ("all", "all", "all"): (3, 3, 6, 29),
    }


PRODUCTS = "product_key,product_name,category,cost\n1,Bell,Gear,5\n1,Bell,Gear,5\n2,Lamp,Gear,8\n2,Lamp II,Gear,8\n3,Rack,,\n"
NEWER = {"products_20240301_b.csv": ["1,,,Bell,,Gear,,,7,,", "4,,,Pump,,Gear,,,3,,"]}
OLDER = {
    "products_20240101_a.csv": ["1,,,Bell,,Gear,,,6,,", "2,,,Lamp,,Gear,,,8,,", "x,,,Bad,,,,,1,,"],
    "products_20240201_a.csv": ["1,,,Bell,,Gear,,,9,,", "1,,,Bell,,Gear,,,6,,"],
}


def spans(rows):
    return Counter((r["product_key"], r["product_name"], r["cost"], r["valid_from"], r["valid_to"]) for r in rows.collect())


def test_versions_of_products_by_file_date(spark, scratch_dir):
    products = table(spark, PRODUCTS, schema.PRODUCTS)
    store = lambda lines: warehouse.replace_table(spark, history.product_history(products, files(spark, lines)), f"{scratch_dir}/history")
    march = day("2024-03-01")
    assert spans(store(NEWER)) == Counter(
        [(1, "Bell", 5, None, march), (1, "Bell", 7, march, None), (2, "Lamp", 8, None, None), (2, "Lamp II", 8, None, None),
         (3, "Rack", None, None, None), (4, "Pump", 3, march, None)]
    )
    # Older files arrive afterwards.  The one of February repeats January's last values, and
    # of two lines for a product the last counts; product 2 had two opening versions.
    january = day("2024-01-01")
    complete = Counter(
        [(1, "Bell", 5, None, january), (1, "Bell", 6, january, march), (1, "Bell", 7, march, None), (2, "Lamp", 8, None, january),
         (2, "Lamp II", 8, None, january), (2, "Lamp", 8, january, None), (3, "Rack", None, None, None), (4, "Pump", 3, march, None)]
    )
    assert spans(store(NEWER | OLDER)) == spans(store(NEWER | OLDER)) == complete


def test_profit_at_the_cost_of_the_day(spark):
    known = history.product_history(table(spark, PRODUCTS, schema.PRODUCTS), files(spark, NEWER | OLDER))
    sales = table(
        spark,
        "order_number,product_key,order_date,sales_amount,quantity\n"
        "O1,1,2023-12-31,20,2\nO2,1,2024-01-01,20,2\nO3,1,2024-02-29,10,1\nO3,1,2024-02-29,10,1\nO4,1,2024-03-01,10,1\n"
        "O5,2,2023-12-01,10,1\nO6,3,2024-03-05,10,1\nO7,4,2024-02-28,10,1\nO8,1,2024-03-09,,1\nO9,1,,10,1\n",
        schema.SALES,
    )
    got = {(str(r[0]), r[1]): tuple(r)[2:] for r in history.monthly_profit_by_category(sales, known).collect()}
    assert got == {
        # Product 2 has two versions in December, so its line counts twice.
        ("2023-12-01", "Gear"): (40, 26, 14, 35.0, 0),
        ("2024-01-01", "Gear"): (20, 12, 8, 40.0, 0),
        ("2024-02-01", "Gear"): (20, 12, 8, 40.0, 0),
        ("2024-03-01", "Gear"): (10, 7, 3, 30.0, 1),
        ("2024-03-01", None): (None, None, None, None, 1),
    }


class Stopped(Exception):
    """Stands for a job that is killed."""


def test_files_are_appended_once_whatever_stops(spark, scratch_dir, monkeypatch):
    customers = table(spark, "customer_key,country\n1,X\n2,Y\n", schema.CUSTOMERS)
    products = table(spark, "product_key,category\n1,A\n", schema.PRODUCTS)
    sales = table(spark, "order_number,product_key,customer_key,sales_amount,quantity\nO1,1,1,10,1\nO2,1,9,10,1\n", schema.SALES)
    first = {
        "sales_20240101_a.csv": ["N1,1,2,2024-01-01,,,4,1,4", "N1,1,2,2024-01-01,,,4,1,4", "N2,1,2,2024-13-01,,,4,1,4"],
        "sales_20240102_b.csv": [],
        "customers_20240101_a.csv": ["2,,,,,Z,,,,", "9,,,,,Z,,,,", "bad"],
    }
    second = first | {"sales_20240103_c.csv": ["N3,1,9,,,,1,2,1"]}
    run = lambda lines: sorted(map(tuple, update.update_warehouse(spark, sales, customers, products, files(spark, lines), scratch_dir).collect()))

    def stop(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(update, "_commit", stop)  # the lines are written, the ledger is not
        run(first)
    assert os.listdir(f"{scratch_dir}/sales_loads") == ["lines"]
    expected = [("X", "A", 1, 1, 10), ("Z", "A", 2, 3, 18)]
    assert run(first) == run(first) == expected
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(versions, "_switch", stop)
        run(second)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(update, "_commit", stop)
        run(second)
    assert run(second) == run(second) == [("X", "A", 1, 1, 10), ("Z", "A", 3, 5, 19)]
    ledger = update.loaded_files(spark, f"{scratch_dir}/sales_loads").collect()
    assert sorted(map(tuple, ledger)) == [("sales_20240101_a.csv", 2, 1, 1), ("sales_20240102_b.csv", 0, 0, 1), ("sales_20240103_c.csv", 1, 0, 2)]
    bad = warehouse.read_quarantine(spark, scratch_dir).select("file_name", "line_number").collect()
    assert sorted(map(tuple, bad)) == [("customers_20240101_a.csv", 4), ("sales_20240101_a.csv", 4)]
    added = update.updated_sales(spark, sales, f"{scratch_dir}/sales_loads").where(F.col("order_number").startswith("N"))
    assert added.where("loaded_at IS NULL").count() == 0 and added.count() == 3


def test_distinct_counts_do_not_repeat_lines_per_level_or_column(spark):
    sales, customers, products = edge_tables(spark)
    for result in (cube.sales_cube(sales, customers, products), warehouse.profile_columns(sales, "fact_sales")):
        assert "Expand" not in result._jdf.queryExecution().optimizedPlan().toString()


def test_unit_cost_reports_use_figures_that_are_there(spark):
    sales, _, products = edge_tables(spark)
    figures = reports.unit_cost_figures(sales, products)
    for report in (reports.product_report, reports.multi_date_products):
        assert sorted(map(str, report(None, None, figures=figures).collect())) == sorted(map(str, report(sales, products).collect()))


def test_orders_are_counted_apart_from_sums(spark):
    sales, customers, products = edge_tables(spark)
    monthly = segments.country_monthly_sales(sales, customers)
    placed = cube.sales_by_country_and_category(sales, customers, products)
    for result in (monthly, placed):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        counting = [line for line in plan.splitlines() if "Aggregate" in line and "count(distinct order_number" in line]
        assert len(counting) == 1 and "sum(" not in counting[0] and "Expand" not in plan
