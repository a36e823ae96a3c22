"""Hand-derived results on a tiny star schema covering thresholds, NULLs, orphans and
the literal ('as written') variants of the analyses.  Reports use as_of 2014-02-01."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import types as T

from starsight import schema
from starsight.operators import checks, performance, reports, segments, timeliness, trends
from tests.fixtures import edge_tables, expected, table

AS_OF = "2014-02-01"
D = T.DateType()
L = T.LongType()
I = T.IntegerType()
S = None  # text, compared as read (an empty field stays '')


@pytest.fixture(scope="module")
def edge(spark):
    return edge_tables(spark)


def rows(df, text_nulls=()):
    out = []
    for r in df.collect():
        out.append(tuple(("" if v is None and c in text_nulls else v) for c, v in zip(df.columns, r, strict=True)))
    return out


def same_bag(a, b):
    assert Counter(a) == Counter(b), (sorted(map(str, a)), sorted(map(str, b)))


def test_sales_by_year(edge):
    sales, _, _ = edge
    got = rows(trends.sales_by_year(sales))
    assert got == [(2012, 3, 204, 8100), (2013, 7, 25, 57001), (2014, 1, 1, 101)]


def test_monthly_trend_and_running_total(edge):
    sales, _, _ = edge
    month = rows(trends.sales_by_month(sales))
    running = {r[0]: r[2] for r in rows(trends.monthly_running_sales(sales))}
    got = [m + (running[m[0]],) for m in month]
    want = expected(
        """order_month,total_customers,total_quantity,total_sales,running_total_sales
2012-01-01,2,203,8000,8000
2012-12-01,1,1,100,8100
2013-01-01,2,3,2001,10101
2013-06-01,4,21,55000,65101
2013-08-01,1,1,,65101
2014-01-01,1,1,101,65202
""",
        {"order_month": D, "total_customers": L, "total_quantity": L, "total_sales": L, "running_total_sales": L},
    )
    assert got == want


def test_period_labels(edge):
    sales, _, _ = edge
    labels = [r[0] for r in rows(trends.sales_by_period_label(sales))]
    assert labels == sorted(["2012-Jan", "2012-Dec", "2013-Jan", "2013-Jun", "2013-Aug", "2014-Jan"])
    as_written = rows(trends.sales_by_period_label(sales, as_written=True))
    assert as_written == [("2012-00", 3, 204, 8100), ("2013-00", 7, 25, 57001), ("2014-00", 1, 1, 101)]


def test_yearly_running_sales(edge):
    sales, _, _ = edge
    got = rows(trends.yearly_running_sales(sales))
    same_bag(
        got,
        [
            (dt.date(2012, 1, 1), 8100, 8100, 1526, 2025),
            (dt.date(2013, 1, 1), 57001, 65101, 1350, 7125),
            (dt.date(2014, 1, 1), 101, 65202, 101, 101),
        ],
    )


PERF = {
    "order_year": I,
    "product_name": S,
    "current_sales": L,
    "avg_sales": L,
    "diff_from_avg": L,
    "avg_label": S,
    "prev_year_sales": L,
}


def test_product_yearly_performance(edge):
    sales, _, products = edge
    want = expected(
        """order_year,product_name,current_sales,avg_sales,diff_from_avg,avg_label,prev_year_sales
2012,Alpha,5000,25000,-20000,Below Average,
2013,Alpha,45001,25000,20001,Above Average,5000
2012,Beta,2000,5000,-3000,Below Average,
2013,Beta,8000,5000,3000,Above Average,2000
2013,Delta,4000,4000,0,Average,
2012,Gamma,1100,600,500,Above Average,
2014,Gamma,101,600,-499,Below Average,1100
""",
        PERF,
    )
    same_bag(rows(performance.product_yearly_performance(sales, products)), want)
    want_written = expected(
        """order_year,product_name,current_sales,avg_sales,diff_from_avg,avg_label,prev_year_sales
2012,Alpha,1100,600,500,Above Average,
2014,Alpha,101,600,-499,Below Average,1100
2013,Beta,4000,4000,0,Average,
""",
        PERF,
    )
    same_bag(rows(performance.product_yearly_performance(sales, products, as_written=True)), want_written)


def test_category_share_and_order(edge):
    sales, _, products = edge
    got = rows(performance.category_share(sales, products))
    assert got == [("Bikes", 60001, 70002, "86%"), ("Gear", 6001, 70002, "9%"), (None, 4000, 70002, "6%")]
    written = rows(performance.category_share(sales, products, as_written=True))
    assert [r[0] for r in written] == ["Gear", "Bikes", None]


def test_cost_segments(edge):
    _, _, products = edge
    got = rows(segments.product_cost_segments(products))
    assert Counter(got) == Counter([("100-500", 2), (">1000", 2), ("500-1000", 1), ("<100", 1)])
    assert [r[1] for r in got] == sorted([r[1] for r in got], reverse=True)


def test_customer_segments(edge):
    sales, customers, _ = edge
    got = rows(segments.customer_segments(sales, customers))
    assert got == [("New", 4), ("Regular", 2), ("VIP", 1)]


CUSTOMER = {
    "customer_key": L,
    "customer_number": S,
    "customer_name": S,
    "age": I,
    "age_bin": S,
    "lifespan": I,
    "customer_segment": S,
    "total_orders": L,
    "total_sales": L,
    "total_products": L,
    "last_order_date": D,
    "recency": I,
    "avg_order_value": L,
    "avg_monthly_sales": L,
    "total_quantity": L,
}

CUSTOMER_ROWS = """customer_key,customer_number,customer_name,age,age_bin,lifespan,customer_segment,total_orders,total_sales,total_products,last_order_date,recency,avg_order_value,avg_monthly_sales,total_quantity
1,C1,Ana Ruiz,20,20-29,12,VIP,2,5001,2,2013-01-01,13,2500,416,2
2,C2,"Bo ",19,<20,12,Regular,2,5000,2,2013-01-15,13,2500,416,204
3,C3,Cy Okoye,,>=50,13,Regular,2,201,1,2014-01-01,1,100,15,2
4,C4,Di Sato,39,30-39,0,New,1,300,1,2013-06-10,8,300,300,3
5,C5,Eli Voss,49,40-49,0,New,1,45000,1,2013-06-20,8,45000,45000,9
6,C6,Fay Wu,50,>=50,0,New,2,-7,1,2013-06-30,8,-3,-7,2
,," ",,>=50,2,New,2,9707,3,2013-08-05,6,4853,4853,8
"""


def test_customer_report(edge):
    sales, customers, _ = edge
    got = rows(reports.customer_report(sales, customers, as_of=AS_OF), text_nulls=("customer_number",))
    same_bag(got, expected(CUSTOMER_ROWS, CUSTOMER))


def test_customer_report_as_written(edge):
    sales, customers, _ = edge
    report = reports.customer_report(sales, customers, as_of=AS_OF, as_written=True)
    assert "total_quantity" not in report.columns
    segments_by_key = {r["customer_key"]: r["customer_segment"] for r in report.collect()}
    assert segments_by_key[3] == "New"
    assert segments_by_key[4] == "Regular" and segments_by_key[6] == "Regular"


PRODUCT = {
    "product_name": S,
    "category": S,
    "total_customers": L,
    "subcategory": S,
    "cost": I,
    "first_order_date": D,
    "last_order_date": D,
    "lifespan": I,
    "recency": I,
    "product_segment": S,
    "avg_order_revenue": L,
    "avg_monthly_revenue": L,
    "total_orders": L,
    "total_quantity": L,
    "total_sales": L,
}


TOTAL_COST = {("total_cost" if k == "cost" else k): (L if k == "cost" else v) for k, v in PRODUCT.items()}


def test_product_report_total_cost(edge):
    sales, _, products = edge
    want = expected(
        """product_name,category,total_customers,subcategory,total_cost,first_order_date,last_order_date,lifespan,recency,product_segment,avg_order_revenue,avg_monthly_revenue,total_orders,total_quantity,total_sales
Alpha,Bikes,2,Road,3001,2012-01-31,2013-06-20,17,8,High PerFormance,16667,2941,3,11,50001
Beta,Bikes,2,Road,1500,2012-01-15,2013-06-05,17,8,Mid PerFormance,3333,588,3,10,10000
Gamma,Gear,2,Caps,300,2012-01-15,2014-01-01,24,1,Low Performance,400,50,3,202,1201
Delta,,3,,396,2013-06-01,2013-06-30,0,8,Low Performance,1000,4000,4,6,4000
""",
        TOTAL_COST,
    )
    got = rows(reports.product_report_total_cost(sales, products, as_of=AS_OF), text_nulls=("category", "subcategory"))
    same_bag(got, want)


def test_product_report(edge):
    sales, _, products = edge
    want = expected(
        """product_name,category,total_customers,subcategory,cost,first_order_date,last_order_date,lifespan,recency,product_segment,avg_order_revenue,avg_monthly_revenue,total_orders,total_quantity,total_sales
Alpha,Bikes,2,Road,1000,2012-01-31,2013-06-20,17,8,Mid PerFormance,25000,2941,2,10,50000
Alpha,Bikes,1,Road,1001,2013-01-01,2013-01-01,0,13,Low Performance,1,1,1,1,1
Beta,Bikes,2,Road,500,2012-01-15,2013-06-05,17,8,Mid PerFormance,3333,588,3,10,10000
Gamma,Gear,2,Caps,100,2012-01-15,2014-01-01,24,1,Low Performance,400,50,3,202,1201
Delta,,3,,99,2013-06-01,2013-06-30,0,8,Low Performance,1000,4000,4,6,4000
""",
        PRODUCT,
    )
    got = rows(reports.product_report(sales, products, as_of=AS_OF), text_nulls=("category", "subcategory"))
    same_bag(got, want)
    written = reports.product_report(sales, products, as_of=AS_OF, as_written=True).collect()
    assert all(r["subcategory"] == r["total_customers"] for r in written)


def test_multi_date_products_keeps_groups_with_two_dates(edge):
    sales, _, products = edge
    got = {(r["product_name"], r["cost"]) for r in reports.multi_date_products(sales, products).collect()}
    assert got == {("Alpha", 1000), ("Beta", 500), ("Gamma", 100), ("Delta", 99)}


def test_category_yearly_growth(edge):
    sales, _, products = edge
    got = rows(performance.category_yearly_growth(sales, products))
    # Bikes 2012: O1 + O3 (Beta); 2013: O2, O4, O8, O12 (Beta).  Gear skips 2013, so
    # 2014 compares with 2012.  The NULL category (Delta) sells only in 2013.
    want = [
        (2013, None, 4000, None, None, None, None, None),
        (2012, "Bikes", 7000, None, None, None, None, None),
        (2013, "Bikes", 53001, 2012, 7000, 46001, pytest.approx(46001 * 100 / 7000), "Increase"),
        (2012, "Gear", 1100, None, None, None, None, None),
        (2014, "Gear", 101, 2012, 1100, -999, pytest.approx(-999 * 100 / 1100), "Decrease"),
    ]
    assert got == want


def test_category_yearly_growth_flat_and_zero_years(spark):
    products = table(spark, "product_key,category\n1,Caps\n", schema.PRODUCTS)
    sales = table(
        spark,
        "order_number,product_key,order_date,sales_amount\n"
        "A,1,2020-03-01,0\nB,1,2021-03-01,50\nC,1,2022-03-01,50\n",
        schema.SALES,
    )
    got = rows(performance.category_yearly_growth(sales, products))
    assert got == [
        (2020, "Caps", 0, None, None, None, None, None),
        (2021, "Caps", 50, 2020, 0, 50, None, "Increase"),
        (2022, "Caps", 50, 2021, 50, 0, 0.0, "No Change"),
    ]


def retention_tables(spark):
    customers = table(spark, "customer_key,customer_number\n1,C1\n1,C1\n2,C2\n3,C3\n4,C4\n", schema.CUSTOMERS)
    # Customer 1 buys twice in January and once in March; customer 4 only has an
    # undated line; customer 9 is not registered; one line has no customer.
    sales = table(
        spark,
        "order_number,customer_key,order_date,sales_amount\n"
        "A,1,2020-01-05,10\nB,1,2020-01-20,10\nC,1,2020-03-01,10\n"
        "D,2,2020-01-31,10\nE,2,2020-02-01,10\n"
        "F,3,2020-02-10,10\nG,3,2021-02-10,10\n"
        "H,4,,10\nI,9,2020-01-01,10\nJ,,2020-01-01,10\n",
        schema.SALES,
    )
    return sales, customers


def test_customer_retention_curve(spark):
    sales, customers = retention_tables(spark)
    got = rows(segments.customer_retention_curve(sales, customers))
    jan, feb = dt.date(2020, 1, 1), dt.date(2020, 2, 1)
    assert got == [
        (jan, 0, 2, 2, 1.0),
        (jan, 1, 1, 2, 0.5),
        (jan, 2, 1, 2, 0.5),
        (feb, 0, 1, 1, 1.0),
        (feb, 12, 1, 1, 1.0),
    ]


def test_product_abc_classes_across_block_counts(spark):
    # Product 9 is not catalogued; 2 and 3 tie; 6 has only a NULL amount; 1 has two
    # catalogue rows.
    products = table(spark, "product_key\n1\n1\n2\n3\n4\n5\n6\n7\n", schema.PRODUCTS)
    sales = table(
        spark,
        "order_number,product_key,sales_amount\n"
        "A,1,500\nB,1,300\nC,2,100\nD,3,100\nE,4,60\nF,5,-10\nG,6,\nH,9,1000\nI,7,50\n",
        schema.SALES,
    )
    # Overall 1100.  Ahead shares: 1: 0, 2: 800/1100, 3: 900/1100, 4: 1000/1100,
    # 7: 1060/1100, 5: 1110/1100, 6: 1100/1100.
    want = [
        (1, 800, 800, 800 / 1100, "A"),
        (2, 100, 900, 900 / 1100, "A"),
        (3, 100, 1000, 1000 / 1100, "B"),
        (4, 60, 1060, 1060 / 1100, "B"),
        (7, 50, 1110, 1110 / 1100, "C"),
        (5, -10, 1100, 1.0, "C"),
        (6, None, 1100, 1.0, "C"),
    ]
    for blocks in (1, 2, 3, 16):
        got = rows(segments.product_abc_classes(sales, products, blocks=blocks))
        assert got == want, blocks


def test_win_back_list(edge):
    sales, customers, _ = edge
    report = reports.customer_report(sales, customers, as_of=AS_OF)
    # Last orders: 1 and 2 in January 2013 (13 months before), 4, 5 and 6 in June 2013
    # (8 months), 3 in January 2014 (1 month); 7 has no dated line; 98 and 99 are not
    # registered.
    got = [(r["customer_key"], r["recency"], r["total_sales"]) for r in reports.win_back_list(report, 6).collect()]
    assert got == [(5, 8, 45000), (1, 13, 5001), (2, 13, 5000), (4, 8, 300), (6, 8, -7)]
    assert [r["customer_key"] for r in reports.win_back_list(report, 8).collect()] == [1, 2]


def test_new_and_returning_customers(spark):
    sales, customers = retention_tables(spark)
    got = rows(segments.new_and_returning_customers(sales, customers))
    # January: 1 and 2 are new.  February: 2 returns, 3 is new.  March: 1 returns.
    # February 2021: 3 returns.
    assert got == [
        (dt.date(2020, 1, 1), 2, 2, 0, 0.0),
        (dt.date(2020, 2, 1), 2, 1, 1, 0.5),
        (dt.date(2020, 3, 1), 1, 0, 1, 1.0),
        (dt.date(2021, 2, 1), 1, 0, 1, 1.0),
    ]


def test_shipping_performance_by_month(spark):
    sales = table(
        spark,
        "order_number,order_date,shipping_date,due_date\n"
        "A,2020-01-01,2020-01-04,2020-01-13\nB,2020-01-20,2020-02-05,2020-02-01\n"
        "C,2020-01-31,,2020-02-12\nD,,2020-01-09,2020-01-13\nE,2020-02-01,2020-02-01,2020-02-13\n",
        schema.SALES,
    )
    got = rows(timeliness.shipping_performance_by_month(sales))
    # January: A ships in 3 days, B in 16 days and after its due date, C has not
    # shipped; D has no order date.  February: E ships the same day.
    assert got == [
        (dt.date(2020, 1, 1), 3, 2, 9.5, 16, 1, 1),
        (dt.date(2020, 2, 1), 1, 1, 0.0, 0, 0, 0),
    ]


def test_mispriced_sales_lines(spark):
    sales = table(
        spark,
        "order_number,sales_amount,quantity,price\n"
        "A,10,2,5\nB,9,2,5\nC,-1,1,4\nD,,1,4\nE,4,,4\nB,9,2,5\nF,65025,255,255\n",
        schema.SALES,
    )
    found = checks.mispriced_sales_lines(sales).collect()
    got = sorted((r["order_number"], r["expected_amount"], r["amount_difference"]) for r in found)
    # B is short by one and stored twice; C is negative; D and E cannot be checked.
    assert got == [("B", 10, -1), ("B", 10, -1), ("C", 4, -5)]


def test_country_monthly_sales(edge):
    sales, customers, _ = edge
    got = rows(segments.country_monthly_sales(sales, customers))
    # The edge register has no countries.  Customer 7 has only an undated line; 98
    # and 99 are not registered.
    assert got == [
        (None, dt.date(2012, 1, 1), 2, 2, 203, 8000),
        (None, dt.date(2012, 12, 1), 1, 1, 1, 100),
        (None, dt.date(2013, 1, 1), 2, 2, 3, 2001),
        (None, dt.date(2013, 6, 1), 3, 4, 14, 45293),
        (None, dt.date(2014, 1, 1), 1, 1, 1, 101),
    ]
