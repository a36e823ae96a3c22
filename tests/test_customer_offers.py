"""Recommendations against brute force, and repurchase scores on made-up customers."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starsight import schema
from starsight.operators.repurchase import _buying_days, customer_repurchase_scores


def test_repurchase_periods_are_summed_up_in_one_pass(spark):
    # Made-up lines: order A goes on for two days, and one line has no order number.
    rows = [("A", "2024-01-01", 5), ("A", "2024-01-01", 1), ("A", "2024-01-03", 2), (None, "2024-01-03", 4), ("B", "2024-01-03", None)]
    lines = spark.createDataFrame(rows, "order_number string, order_date string, sales_amount int")
    days = _buying_days(lines.withColumn("customer_key", F.lit(1)).withColumn("order_date", F.col("order_date").cast("date")))
    assert sorted((r["order_date"].day, r["amount"], r["n_orders"]) for r in days.collect()) == [(1, 6, 1), (3, 6, 1)]


def test_repurchase_scores_rank_customers_and_ignore_later_lines(spark):
    # Made-up customers who order every 20 to 2,000 days, some of whom stop for good.
    pick, rows = random.Random(9), []
    for customer in range(500):
        pace, day = 20 * 100 ** pick.random(), pick.randint(0, 900)
        while day < 2190 and pick.random() > 0.04:
            rows.append((f"O{len(rows)}", customer, day))
            day += max(int(pick.expovariate(1 / pace)), 1)
    rows += [("N1", None, 2000), ("N2", 7, None)]
    lines = spark.createDataFrame(rows, "order_number string, customer_key long, day int").select(
        "order_number", "customer_key", F.date_add(F.lit("2019-01-01").cast("date"), F.col("day")).alias("order_date"), F.lit(10).alias("sales_amount")
    )
    got = {r["customer_key"]: r for r in customer_repurchase_scores(lines, "2024-07-01").collect()}
    cut = 2008  # days from 2019-01-01 to the cutoff
    before = {c for _, c, d in rows if c is not None and d is not None and d < cut}
    again = {c for _, c, d in rows if c in before and d is not None and cut <= d < cut + 184}
    assert got.keys() == before and {c for c, r in got.items() if r["bought_again"]} == again
    pairs = [(got[a]["score"], got[b]["score"]) for a in again for b in before - again]
    assert sum((a > b) + (a == b) / 2 for a, b in pairs) >= 0.8 * len(pairs)
    without = customer_repurchase_scores(lines.where("order_date < '2024-07-01'"), "2024-07-01").collect()
    assert len(without) == len(got) and all(abs(r["score"] - got[r["customer_key"]]["score"]) <= 0.05 for r in without)


def test_repurchase_scores_without_a_past(spark):
    nobody = spark.createDataFrame([], schema.SALES)
    assert customer_repurchase_scores(nobody, "2024-07-01").count() == 0
    one = spark.createDataFrame([("O1", 1, "2024-06-30", 5)], "order_number string, customer_key long, order_date string, sales_amount int")
    one = one.withColumn("order_date", F.col("order_date").cast("date"))
    assert [tuple(r) for r in customer_repurchase_scores(one, "2024-07-01").collect()] == [(1, 0.5, False)]
