"""Landing-line parsing, strict CSV reads, full refreshes, the live report view."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starsight import schema
from starsight.operators import reports
from starsight.plans import versions, warehouse
from starsight.sources import landing
from tests.fixtures import EDGE_CUSTOMERS, EDGE_SALES, table

HEADER = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"


def lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, text) for name, body in files.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, schema.LANDING_LINES)


def test_landing_rules(spark):
    # Invented order lines covering each rule of the loader.
    data = lines(
        spark,
        {
            "sales_20240101_a.csv": [
                "﻿" + HEADER + "\r",
                "SO1,10,20,2024-01-02,2024-01-05,2024-01-14,100,1,100\r",
                "\r",
                "",
                HEADER + "\r",
                "SO2,10,20,2024-02-30,,,100,1,100\r",
                "SO3,10,20,2024/01/02,,,100,1,100",
                "SO4,10,20,,,,,255,",
                "SO5,10,20,,,,,256,",
                "SO6,10,20,,,,,-1,",
                "SO7,1x,20,,,,,1,",
                "SO8,10,20,,,,,1",
                'SO9,10,20,,,,"1,5",1,',
                "SO10,10,99999999999999999999,,,,,1,",
                "O'11,-5,20,2024-01-03,,,2147483647,0,-2147483648",
                "SO12,10,20,,,,2147483648,1,",
            ]
        },
    )
    good = landing.good_rows(data, "sales").orderBy("order_number").collect()
    assert [r["order_number"] for r in good] == ["O'11", "SO1", "SO4"]
    assert good[0]["product_key"] == -5 and good[0]["sales_amount"] == 2147483647
    assert good[2]["quantity"] == 255 and good[2]["order_date"] is None
    bad = {r["line_number"]: r["reason"] for r in landing.rejected_lines(data).collect()}
    assert sorted(bad) == [5, 6, 7, 9, 10, 11, 12, 13, 14, 16]
    assert bad[9] == "bad integer in quantity" and bad[6] == "bad date in order_date"
    assert bad[12].startswith("expected 9 fields")
    summary = landing.landing_file_summary(data).collect()[0]
    assert (summary["data_lines"], summary["good_lines"], summary["bad_lines"], summary["has_crlf"]) == (13, 3, 10, True)


def test_text_is_kept_exactly(spark):
    # Invented customer lines with blanks, quotes and placeholder text.
    head = ",".join(schema.CUSTOMERS.fieldNames())
    data = lines(spark, {"customers_20240101_a.csv": [head, '7,8,CN-8,Al  ,"Q",n/a,S,n/a,1990-01-01,2020-02-02']})
    row = landing.good_rows(data, "customers").collect()[0]
    assert (row["first_name"], row["last_name"], row["country"]) == ("Al  ", '"Q"', "n/a")


def test_newest_file_wins_in_merges(spark):
    head = ",".join(schema.PRODUCTS.fieldNames())
    current = spark.createDataFrame(
        [(1, 1, "P1", "Old", None, None, None, None, 5, None, None), (2, 2, "P2", "Keep", None, None, None, None, 5, None, None)]
        * 2,
        schema.PRODUCTS,
    )
    data = lines(
        spark,
        {
            "products_20240301_b.csv": [head, "1,1,P1,Newest,,,,,7,,"],
            "products_20240101_a.csv": [head, "1,1,P1,Older,,,,,6,,", "3,3,P3,Added,,,,,1,,", "3,3,P3,Added again,,,,,2,,"],
        },
    )
    merged = landing.merge_by_key(current, data, "products", "product_key")
    got = sorted((r["product_key"], r["product_name"]) for r in merged.collect())
    assert got == [(1, "Newest"), (2, "Keep"), (2, "Keep"), (3, "Added again")]
    again = landing.merge_by_key(merged, data, "products", "product_key")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))


def write_csv(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as handle:
        handle.write(text)
    return path


def test_strict_csv_and_full_refresh(spark, scratch_dir):
    db = "edge_refresh"
    location = os.path.join(scratch_dir, "dw")
    warehouse.create_star_schema(spark, db, location, replace=True)
    with pytest.raises(ValueError):
        warehouse.create_star_schema(spark, db, location)
    good = write_csv(scratch_dir, "good.csv", HEADER + "\r\nSO1,1,2,2024-01-01,,,5,255,5\r\nSO2,1,2,,,,,1,\r\n")
    ranges = {"quantity": (0, 255)}
    first = warehouse.reload_table(spark, warehouse.read_csv(spark, good, schema.SALES_FILE, ranges=ranges).withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz")
    ), db, "fact_sales")
    assert first.count() == 2
    again = warehouse.reload_table(spark, warehouse.read_csv(spark, good, schema.SALES_FILE, ranges=ranges).withColumn(
        "loaded_at", F.lit(None).cast("timestamp_ntz")
    ), db, "fact_sales")
    assert again.count() == 2
    for text in ("SO3,1,2,2024-01-01,,,5,256,5", "SO3,x,2,2024-01-01,,,5,1,5", "SO3,1,2,2024-13-01,,,5,1,5", "SO3,1,2"):
        bad = write_csv(scratch_dir, "bad.csv", HEADER + "\n" + text + "\n")
        with pytest.raises(Exception):
            warehouse.reload_table(
                spark,
                warehouse.read_csv(spark, bad, schema.SALES_FILE, ranges=ranges).withColumn(
                    "loaded_at", F.lit(None).cast("timestamp_ntz")
                ),
                db,
                "fact_sales",
            )
        assert spark.table(f"{db}.fact_sales").count() == 2


def test_view_is_live_and_renamable(spark, scratch_dir):
    db = "edge_view"
    location = os.path.join(scratch_dir, "dw")
    warehouse.create_star_schema(spark, db, location, replace=True)
    sales = table(spark, EDGE_SALES, schema.SALES)
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    warehouse.reload_table(spark, customers, db, "dim_customers")
    warehouse.reload_table(spark, sales.where("order_number <> 'O13'"), db, "fact_sales")
    view = warehouse.publish_report_view(spark, db, "report_draft", as_of="2014-02-01")
    want = reports.customer_report(sales.where("order_number <> 'O13'"), customers, as_of="2014-02-01")
    assert sorted(map(str, view.collect())) == sorted(map(str, want.collect()))
    warehouse.reload_table(spark, sales, db, "fact_sales")
    renamed = warehouse.rename_view(spark, db, "report_draft", "customer_report")
    fresh = reports.customer_report(sales, customers, as_of="2014-02-01")
    assert sorted(map(str, renamed.select(*fresh.columns).collect())) == sorted(map(str, fresh.collect()))
    assert not spark.catalog.tableExists(f"{db}.report_draft")


def test_csv_export_round_trip(spark, scratch_dir):
    sales = table(spark, EDGE_SALES, schema.SALES)
    customers = table(spark, EDGE_CUSTOMERS + '9,"C,9",Zed,"O""Hare",1990-01-01\n', schema.CUSTOMERS)
    report = reports.customer_report(sales.union(sales.limit(0)), customers, as_of="2014-02-01")
    back = warehouse.export_csv(spark, report, os.path.join(scratch_dir, "out"))
    assert sorted(map(str, back.collect())) == sorted(map(str, report.collect()))
    again = warehouse.export_csv(spark, report, os.path.join(scratch_dir, "out"))
    assert again.count() == report.count()


def test_snapshot_replaces_only_its_partition(spark, scratch_dir):
    sales = table(spark, EDGE_SALES, schema.SALES)
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    path = os.path.join(scratch_dir, "history")
    first = warehouse.snapshot(spark, reports.customer_report(sales, customers, "2014-02-01"), "2014-02-01", path).count()
    warehouse.snapshot(spark, reports.customer_report(sales, customers, "2015-02-01"), "2015-02-01", path)
    rerun = warehouse.snapshot(spark, reports.customer_report(sales, customers, "2014-02-01"), "2014-02-01", path)
    assert rerun.count() == first == 7
    assert versions.read(spark, path).count() == 14


def test_stray_carriage_returns_in_integers_are_rejected(spark):
    # Invented lines: a carriage return inside the row, and a doubled one at its end.
    data = lines(spark, {"sales_20240101_a.csv": [HEADER, "SO1,1\r,20,,,,5,1,5", "SO2,1,20,,,,5,1,5\r\r", "SO3,1,20,,,,5,1,5\r"]})
    assert [r["order_number"] for r in landing.good_rows(data, "sales").collect()] == ["SO3"]
    assert [(r["line_number"], r["reason"]) for r in landing.rejected_lines(data).orderBy("line_number").collect()] == [
        (2, "bad integer in product_key"),
        (3, "bad integer in price"),
    ]


def test_a_failing_job_leaves_the_old_table(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    warehouse.replace_table(spark, spark.range(3), path)
    failing = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error(F.lit("bad row"))).alias("id"))
    with pytest.raises(Exception, match="bad row"):
        warehouse.replace_table(spark, failing, path)
    assert versions.read(spark, path).count() == 3


class Stopped(Exception):
    """Stands for a job that is killed."""


def test_a_stop_at_any_point_leaves_all_old_or_all_new_rows(spark, scratch_dir, monkeypatch):
    db = f"stop_{os.path.basename(scratch_dir).replace('-', '_').lower()}"
    warehouse.create_star_schema(spark, db, f"{scratch_dir}/dw")
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    warehouse.reload_table(spark, customers.limit(3), db, "dim_customers")
    rows = lambda: spark.table(f"{db}.dim_customers").count()

    def stop(*_):
        raise Stopped

    # During the last write: the new rows are there, but not yet their version.
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(versions, "_switch", stop)
        warehouse.reload_table(spark, customers, db, "dim_customers")
    assert rows() == versions.read(spark, f"{scratch_dir}/dw/dim_customers").count() == 3
    # After it: a new session finds the new version.
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(warehouse, "_show", stop)
        warehouse.reload_table(spark, customers, db, "dim_customers")
    assert rows() == 3 and versions.read(spark, f"{scratch_dir}/dw/dim_customers").count() == 8
    warehouse.create_star_schema(spark, db, f"{scratch_dir}/dw", replace=True)
    assert rows() == 8
    for n in (2, 5, 4):
        assert warehouse.reload_table(spark, customers.limit(n), db, "dim_customers").count() == n
    assert sorted(os.listdir(f"{scratch_dir}/dw/dim_customers/rows")) == ["slot=0", "slot=1"]


def test_a_failing_snapshot_or_export_leaves_the_old_files(spark, scratch_dir):
    good = spark.range(5).withColumn("text", F.lit("a,b"))
    failing = good.withColumn("text", F.when(F.col("id") == 4, F.raise_error(F.lit("bad row"))).otherwise("x"))
    warehouse.export_csv(spark, good, f"{scratch_dir}/out")
    warehouse.snapshot(spark, good, "2024-01-01", f"{scratch_dir}/history")
    for write in (lambda: warehouse.export_csv(spark, failing, f"{scratch_dir}/out"), lambda: warehouse.snapshot(spark, failing, "2024-01-01", f"{scratch_dir}/history")):
        with pytest.raises(Exception, match="bad row"):
            write()
    assert spark.read.csv(f"{scratch_dir}/out", header=True).count() == versions.read(spark, f"{scratch_dir}/history").count() == 5


def test_reload_from_csv_profiles_every_column(spark, scratch_dir):
    files = {
        "dim_customers": ["1,10,C1, Ann,\"Lee\",n/a,,F,1980-01-02,2020-01-01"] * 2,
        "dim_products": ["9,90,P9,Bike,B,Bikes,Road,No,7,R,2020-01-01", "10,100,P10,,B,Bikes,Road,No,12,R,2020-01-01"],
        "fact_sales": ["SO1,9,1,2024-01-01,,2024-01-09,14,2,7"],
    }
    for name, lines in files.items():
        header = ",".join(warehouse.CSV_LAYOUTS[name].names)
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/part.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([header, *lines]) + "\n")
    db = f"csv_{os.path.basename(scratch_dir).replace('-', '_').lower()}"
    for _ in range(2):
        rows = warehouse.reload_from_csv(spark, scratch_dir, db, f"{scratch_dir}/warehouse").collect()
        got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in rows}
        assert len(got) == 30
        assert got["dim_customers", "first_name"] == (2, 0, 1, " Ann", " Ann")
        assert got["dim_customers", "last_name"] == (2, 0, 1, '"Lee"', '"Lee"')
        assert got["dim_customers", "marital_status"] == (2, 2, 0, None, None)
        assert got["dim_products", "cost"] == (2, 0, 2, "7", "12")
        assert got["dim_products", "product_name"] == (2, 1, 1, "Bike", "Bike")
        assert got["fact_sales", "shipping_date"] == (1, 1, 0, None, None)
