"""Streams fed file by file, with late and replayed lines and restarts, and
incremental reports folded day by day; each must end equal to the batch analysis."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from starsight import schema
from starsight.operators import checks, performance, reports, trends
from starsight.operators.timeliness import monthly_sales_on_time
from starsight.plans import incremental, versions
from starsight.streaming import analyses, loads, runtime
from tests.fixtures import EDGE_CUSTOMERS, EDGE_PRODUCTS, EDGE_SALES, table


def arriving_sales(spark):
    """The edge sales with load times: most lines arrive a day after the order, two
    arrive a year late, and one line is replayed in a later batch."""
    base = table(spark, EDGE_SALES, schema.SALES)
    stamped = base.withColumn(
        "loaded_at",
        F.when(F.col("order_number").isin("O2", "O9"), F.lit(dt.datetime(2014, 3, 1, 8)))
        .when(F.col("order_date").isNull(), F.lit(dt.datetime(2014, 1, 2, 9)))
        .otherwise(F.col("order_date").cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")),
    )
    replay = stamped.where("order_number = 'O3'")
    return stamped, replay


def land(folder: str, batches: list) -> None:
    """Write each batch of lines as its own Parquet file, in arrival order."""
    for i, part in enumerate(batches):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"batch_{i:03d}"))


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_streams_end_equal_to_batch(spark, scratch_dir):
    stamped, replay = arriving_sales(spark)
    on_time = stamped.where(~F.col("order_number").isin("O2", "O9"))
    late = stamped.where(F.col("order_number").isin("O2", "O9"))
    landing_dir = os.path.join(scratch_dir, "landing")
    products = table(spark, EDGE_PRODUCTS, schema.PRODUCTS)
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    whole = stamped.unionByName(replay)

    land(landing_dir, [on_time.where("order_date < '2013-01-01'")])
    first = runtime.sales_stream(spark, landing_dir + "/*", max_files_per_trigger=1)
    run = runtime.stream_run(spark, "test_monthly", landing_dir)
    partial = analyses.stream_monthly_sales(spark, first, run)
    assert bag(partial) == bag(trends.sales_by_month(on_time.where("order_date < '2013-01-01'")))

    # More files arrive, including late lines and a replayed batch; the stream resumes.
    for i, part in enumerate([on_time.where("order_date >= '2013-01-01' OR order_date IS NULL"), late, replay]):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing_dir, f"later_{i}"))
    resumed = analyses.stream_monthly_sales(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), run)
    assert bag(resumed) == bag(trends.sales_by_month(whole))

    stream = runtime.sales_stream(spark, landing_dir + "/*", 1)
    cases = [
        (analyses.stream_sales_by_year(spark, stream, runtime.stream_run(spark, "t_year", landing_dir)), trends.sales_by_year(whole)),
        (
            analyses.stream_monthly_running_sales(spark, stream, runtime.stream_run(spark, "t_run", landing_dir)),
            trends.monthly_running_sales(whole),
        ),
        (
            analyses.stream_product_yearly_performance(spark, stream, products, runtime.stream_run(spark, "t_perf", landing_dir)),
            performance.product_yearly_performance(whole, products),
        ),
        (
            analyses.stream_category_share(spark, stream, products, runtime.stream_run(spark, "t_share", landing_dir)),
            performance.category_share(whole, products),
        ),
        (
            analyses.stream_customer_report(
                spark, stream, customers, runtime.stream_run(spark, "t_report", landing_dir), as_of="2014-02-01"
            ),
            reports.customer_report(whole, customers, as_of="2014-02-01"),
        ),
        (
            analyses.stream_product_report(
                spark, stream, products, runtime.stream_run(spark, "t_product_report", landing_dir), as_of="2014-02-01"
            ),
            reports.product_report(whole, products, as_of="2014-02-01"),
        ),
        (
            analyses.stream_monthly_sales_on_time(spark, stream, runtime.stream_run(spark, "t_on_time", landing_dir), 30),
            monthly_sales_on_time(whole, 30),
        ),
    ]
    for got, want in cases:
        assert bag(got) == bag(want.select(*got.columns))


def test_stored_state_does_not_grow_with_the_micro_batches(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(runtime, "KEPT_BATCHES", 2)
    stamped, _ = arriving_sales(spark)
    landing_dir = os.path.join(scratch_dir, "landing")
    parts = [stamped.where("order_number <= 'O2'"), stamped.where("order_number = 'O3'")] + [stamped.where("order_number = 'O5'")] * 3
    land(landing_dir, parts)
    run = runtime.stream_run(spark, "t_size", landing_dir)
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    for _ in range(2):
        got = analyses.stream_sales_by_year(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), run)
        assert bag(got) == bag(trends.sales_by_year(whole)) == bag(versions.read(spark, f"{run.table}/result"))
    assert sorted(os.listdir(run.table.removeprefix("file:") + "/changes")) == ["place=0", "place=1"]


def test_months_close_when_arrivals_pass_their_cutoff(spark, scratch_dir):
    line = "order_number,order_date,sales_amount,loaded_at\n"
    arrivals = ["A,2024-01-05,10,2024-01-06\nB,2024-01-20,5,2024-03-01\n", "C,2024-02-03,7,2024-03-02T00:00:00\n", "D,2024-01-09,3,2024-04-05\nE,2024-03-01,,2024-04-01\n"]
    landing_dir, closed = os.path.join(scratch_dir, "landing"), []
    run = runtime.stream_run(spark, "t_close", landing_dir)
    for i, rows in enumerate(arrivals):
        table(spark, line + rows, schema.SALES).coalesce(1).write.parquet(os.path.join(landing_dir, f"f{i}"))
        got = analyses.stream_monthly_sales_on_time(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), run, 30)
        closed.append({r["order_month"].month: (r["on_time_sales"], str(r["closed_at"])) for r in analyses.closed_months(spark, run).collect()})
    # January's cut-off is 2 March at midnight: only the second arrival reaches it.
    january, february = (15, "2024-03-02 00:00:00"), (7, "2024-04-05 00:00:00")
    assert closed == [{}, {1: january}, {1: january, 2: february}]
    assert [tuple(r)[1:] for r in got.collect()] == [(15, 1, 3), (7, 0, None), (None, 0, None)]


def test_late_lines_are_reported_apart(spark):
    stamped, _ = arriving_sales(spark)
    rows = {r["order_month"]: r for r in monthly_sales_on_time(stamped, 30).collect()}
    jan = rows[dt.date(2013, 1, 1)]
    assert (jan["on_time_sales"], jan["late_lines"], jan["late_sales"]) == (2000, 1, 1)
    june = rows[dt.date(2013, 6, 1)]
    assert june["late_lines"] == 1 and june["late_sales"] == -3


def test_stream_dedup_drops_late_copies_and_survives_restart(spark, scratch_dir):
    stamped, replay = arriving_sales(spark)
    landing_dir = os.path.join(scratch_dir, "landing")
    land(landing_dir, [stamped, replay])
    run = runtime.stream_run(spark, "t_dedup", landing_dir)
    out = loads.stream_dedup_sales_lines(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), run)
    assert bag(out) == bag(checks.dedupe_sales_lines(stamped))
    replay.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing_dir, "batch_999"))
    again = loads.stream_dedup_sales_lines(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), run)
    assert bag(again) == bag(checks.dedupe_sales_lines(stamped))


def test_stream_load_picks_each_file_once(spark, scratch_dir):
    header = "order_number,product_key,customer_key,order_date,shipping_date,due_date,sales_amount,quantity,price"
    # Invented landing files.
    files = [
        [("sales_20240101_a.csv", 1, header), ("sales_20240101_a.csv", 2, "SO1,1,2,2024-01-01,,,5,1,5")],
        [("sales_20240102_b.csv", 1, header), ("sales_20240102_b.csv", 2, "SO2,1,2,2024-01-02,,,5,300,5"),
         ("sales_20240102_b.csv", 3, "SO3,1,2,2024-01-02,,,5,3,5")],
    ]
    landing_dir = os.path.join(scratch_dir, "landing")
    run = runtime.stream_run(spark, "t_load", landing_dir)
    spark.createDataFrame(files[0], schema.LANDING_LINES).coalesce(1).write.parquet(os.path.join(landing_dir, "f0"))
    first = loads.stream_load_sales_files(spark, runtime.landing_stream(spark, landing_dir + "/*", 1), run)
    assert [r["order_number"] for r in first.collect()] == ["SO1"]
    spark.createDataFrame(files[1], schema.LANDING_LINES).coalesce(1).write.parquet(os.path.join(landing_dir, "f1"))
    second = loads.stream_load_sales_files(spark, runtime.landing_stream(spark, landing_dir + "/*", 1), run)
    assert sorted(r["order_number"] for r in second.collect()) == ["SO1", "SO3"]
    quarantine = spark.read.parquet(f"{run.table}/quarantine").collect()
    assert [(r["file_name"], r["line_number"]) for r in quarantine] == [("sales_20240102_b.csv", 2)]


def test_incremental_reports_fold_day_by_day(spark, scratch_dir):
    stamped, replay = arriving_sales(spark)
    whole = stamped.unionByName(replay)
    customers = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS)
    products = table(spark, EDGE_PRODUCTS, schema.PRODUCTS)
    base_c, base_p = os.path.join(scratch_dir, "c"), os.path.join(scratch_dir, "p")
    for day in ["2012-06-01", "2013-06-15", "2013-06-15", None, None]:
        got_c = incremental.incremental_customer_report(spark, whole, customers, base_c, "2014-02-01", through_day=day)
        got_p = incremental.incremental_product_report(spark, whole, products, base_p, "2014-02-01", through_day=day)
    assert bag(got_c) == bag(reports.customer_report(whole, customers, as_of="2014-02-01"))
    assert bag(got_p) == bag(reports.product_report(whole, products, as_of="2014-02-01"))


def test_incremental_reports_take_later_lines_of_a_day_and_new_names(spark, scratch_dir):
    stamped, _ = arriving_sales(spark)
    customers, products = table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS), table(spark, EDGE_PRODUCTS, schema.PRODUCTS)
    same_day = stamped.withColumn("loaded_at", F.lit(dt.datetime(2014, 3, 1, 8)))
    evening = same_day.where("order_number = 'O3'").withColumn("loaded_at", F.lit(dt.datetime(2014, 3, 1, 18)))
    renamed = products.withColumn("product_name", F.concat("product_name", F.lit(" II")))
    base = os.path.join(scratch_dir, "r")
    whole = same_day.unionByName(evening)
    for sales, catalogue in ((same_day, products), (whole, renamed)):
        got_c = incremental.incremental_customer_report(spark, sales, customers, base + "c", "2014-02-01")
        got_p = incremental.incremental_product_report(spark, sales, catalogue, base + "p", "2014-02-01")
    assert bag(got_c) == bag(reports.customer_report(whole, customers, as_of="2014-02-01"))
    assert bag(got_p) == bag(reports.product_report(whole, renamed, as_of="2014-02-01"))


def test_product_stream_holds_no_state_between_batches_and_merges_each_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(runtime, "KEPT_BATCHES", 2)
    stamped, _ = arriving_sales(spark)
    landing_dir, products = os.path.join(scratch_dir, "landing"), table(spark, EDGE_PRODUCTS, schema.PRODUCTS)
    land(landing_dir, [stamped.where("order_number <= 'O2'"), stamped.where("order_number > 'O2'"), stamped.where("order_number = 'O3'")])
    run = runtime.stream_run(spark, "t_merged", landing_dir)
    whole = stamped.unionByName(stamped.where("order_number = 'O3'"))
    for _ in range(2):
        got = analyses.stream_product_report(spark, runtime.sales_stream(spark, landing_dir + "/*", 1), products, run, "2014-02-01")
        assert bag(got) == bag(reports.product_report(whole, products, as_of="2014-02-01"))
        # A job that stopped before its last commit gets that micro-batch again.
        last = max(int(name) for name in os.listdir(run.checkpoint.removeprefix("file:") + "/commits") if name.isdigit())
        for name in (f"{last}", f".{last}.crc"):
            path = os.path.join(run.checkpoint.removeprefix("file:"), "commits", name)
            if os.path.exists(path):
                os.remove(path)
    assert not os.path.exists(run.checkpoint.removeprefix("file:") + "/state")


def test_new_days_are_regrouped_once_per_commit(spark, scratch_dir):
    stamped, _ = arriving_sales(spark)
    calls = []

    def regroup(state):
        calls.append(state)
        return reports.regroup_product_state(state)

    three_days = stamped.withColumn("loaded_at", F.expr("timestamp_ntz'2014-01-01 00:00:00' + make_dt_interval(length(order_number) % 3)"))
    days = three_days.select(F.to_date("loaded_at")).distinct().count()
    struct = reports.product_state_rows(stamped).schema
    incremental.fold_new_days(spark, three_days, os.path.join(scratch_dir, "f"), reports.product_state_rows, regroup, struct, days_per_commit=1)
    assert len(calls) == days - 1
