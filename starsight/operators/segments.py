"""Segmentation: unit-cost bands of the catalogue, customer segments by history and
spend, and the breakdowns built on them.

Customer-level figures are computed from order lines aggregated to customer grain and
only then joined to the customer table, so the join never sees raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import (
    age_band,
    as_date,
    cost_band,
    customer_segment,
    month_boundaries,
    month_start,
    product_segment,
    year_boundaries,
)
from starsight.operators.common import customer_copies, dated, join_products, times
from starsight.operators.reports import PRODUCT_GROUP, _product_lines
from starsight.session import checkpoint_root


def product_cost_segments(products: DataFrame, bounds: tuple[int, int, int] = (100, 500, 1000)) -> DataFrame:
    """Catalogue rows (sold or not) per unit-cost band, largest band first."""
    return (
        products.groupBy(cost_band(F.col("cost"), bounds).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.col("total_products").desc(), "cost_range")
    )


def _spend_and_history(lines: DataFrame) -> DataFrame:
    """Per customer key: spend (all given lines) and first / last non-NULL order date."""
    return lines.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_segments(sales: DataFrame, customers: DataFrame, min_months: int = 12, vip_spend: int = 5000) -> DataFrame:
    """Number of buying customers per segment, largest first.  All lines count toward
    spend, dated or not; lifespan spans the dated ones."""
    per_customer = _spend_and_history(sales).join(customer_copies(customers), "customer_key")
    lifespan = month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    segment = customer_segment(lifespan, times("spend"), min_months, vip_spend)
    return (
        per_customer.groupBy(segment.alias("customer_segment"))
        .agg(F.count("customer_key").alias("total_customers"))
        .orderBy(F.col("total_customers").desc(), "customer_segment")
    )


def customer_segments_by_country(
    sales: DataFrame, customers: DataFrame, min_months: int = 12, vip_spend: int = 5000
) -> DataFrame:
    """Segment counts per customer country; each (customer, country) pair counts once."""
    per_customer = _spend_and_history(sales).join(customer_copies(customers, "country"), "customer_key")
    lifespan = month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    segment = customer_segment(lifespan, times("spend"), min_months, vip_spend)
    return per_customer.groupBy("country", segment.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("total_customers")
    )


def sales_by_country_year(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Yearly distinct customers, units and sales per customer country (dated lines
    matched to customers), ascending by country (NULL first) and year."""
    yearly = (
        dated(sales)
        .groupBy("customer_key", F.year("order_date").cast("int").alias("order_year"))
        .agg(F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales"))
    )
    joined = yearly.join(customer_copies(customers, "country"), "customer_key")
    return (
        joined.groupBy("country", "order_year")
        .agg(
            F.countDistinct("customer_key").alias("total_customers"),
            F.sum(times("quantity")).cast("bigint").alias("total_quantity"),
            F.sum(times("sales")).cast("bigint").alias("total_sales"),
        )
        .orderBy(F.col("country").asc_nulls_first(), "order_year")
    )


def country_monthly_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly distinct customers, distinct orders, units and sales per customer
    country (dated lines matched to customers), ascending by country (NULL first) and
    month.

    Lines are summed per (customer, month) before meeting the customer table, and
    repeated customer rows multiply the sums.  Each of these rows is one customer of the
    month, so only orders are counted as distinct values, apart from the sums."""
    lines = dated(sales).withColumn("order_month", month_start(F.col("order_date")))
    places = customer_copies(customers, "country")
    months = lines.groupBy("customer_key", "order_month").agg(F.sum("quantity").alias("quantity"), F.sum("sales_amount").alias("sales"))
    buyers = months.join(places, "customer_key").groupBy("country", "order_month").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum(times("quantity")).alias("total_quantity"),
        F.sum(times("sales")).alias("total_sales"),
    )
    orders = lines.join(places, "customer_key").groupBy("country", "order_month").agg(F.countDistinct("order_number").alias("total_orders"))
    figures = ["total_customers", "total_orders", "total_quantity", "total_sales"]
    return (
        buyers.unionByName(orders, allowMissingColumns=True)
        .groupBy("country", "order_month")
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in figures))
        .orderBy(F.col("country").asc_nulls_first(), "order_month")
    )


def age_bin_sales(sales: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Buying customers, orders and sales per age band as of ``as_of`` (default today).

    Lines are first reduced to (customer, order) grain; distinct orders are still
    counted across customers of a band."""
    clock = as_date(as_of)
    orders = dated(sales).groupBy("customer_key", "order_number").agg(F.sum("sales_amount").alias("sales"))
    bands = customer_copies(customers, age_band(year_boundaries(F.col("birthdate"), clock)).alias("age_bin"))
    return (
        orders.join(bands, "customer_key")
        .groupBy("age_bin")
        .agg(
            F.countDistinct("customer_key").alias("total_customers"),
            F.countDistinct("order_number").alias("total_orders"),
            F.sum(times("sales")).cast("bigint").alias("total_sales"),
        )
    )


def first_order_cohorts(sales: DataFrame, customers: DataFrame, min_months: int = 12) -> DataFrame:
    """Customers per month of first order, how many of them reach ``min_months`` of
    history, and their total sales, ascending by cohort month."""
    per_customer = (
        dated(sales)
        .groupBy("customer_key")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("sales_amount").alias("spend"),
        )
        .join(customer_copies(customers), "customer_key")
    )
    lifespan = month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    return (
        per_customer.groupBy(month_start(F.col("first_order_date")).alias("cohort_month"))
        .agg(
            F.count("customer_key").alias("new_customers"),
            F.count(F.when(lifespan >= min_months, True)).alias("long_lived"),
            F.sum(times("spend")).cast("bigint").alias("cohort_sales"),
        )
        .orderBy("cohort_month")
    )


def _active_months(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (customer_key, order_month) of registered customers' dated lines, with
    each customer's first month as ``cohort_month``.

    Lines shrink to distinct (customer, month) pairs by a partial aggregate before any
    shuffle, so a customer holding a third of all lines becomes at most one row per
    month; the cohort of each customer is a window over those few rows.  The register
    is met with an inner join on distinct keys after that reduction (a semi join would
    be pushed below it, onto the raw lines)."""
    registered = customers.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    active = (
        dated(sales)
        .select("customer_key", month_start(F.col("order_date")).alias("order_month"))
        .distinct()
        .join(registered, "customer_key")
    )
    return active.withColumn("cohort_month", F.min("order_month").over(Window.partitionBy("customer_key")))


def customer_retention_curve(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Retention by first-order cohort: for every cohort month and every month offset
    at which any of its customers bought again (0 is the first month itself), how many
    of the cohort's customers bought in that month, the cohort's size, and their ratio.
    Only registered customers count; a customer is counted once however many rows the
    register holds for them (see :func:`_active_months`)."""
    curve = (
        _active_months(sales, customers)
        .groupBy(
            "cohort_month",
            F.months_between("order_month", "cohort_month").cast("int").alias("months_since_first"),
        )
        .agg(F.count("customer_key").alias("active_customers"))
    )
    size = F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        curve.withColumn("cohort_customers", size)
        .withColumn("retention_rate", F.col("active_customers").cast("double") / F.col("cohort_customers").cast("double"))
        .orderBy("cohort_month", "months_since_first")
    )


def new_and_returning_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Registered customers buying in each month, split into those buying for the
    first time and those who had bought in an earlier month, with the returning
    share, ascending by month."""
    return (
        _active_months(sales, customers)
        .groupBy("order_month")
        .agg(
            F.count("customer_key").alias("buyers"),
            F.count(F.when(F.col("order_month") == F.col("cohort_month"), True)).alias("new_customers"),
            F.count(F.when(F.col("order_month") > F.col("cohort_month"), True)).alias("returning_customers"),
        )
        .withColumn(
            "returning_share", F.col("returning_customers").cast("double") / F.col("buyers").cast("double")
        )
        .orderBy("order_month")
    )


def product_abc_classes(
    sales: DataFrame, products: DataFrame, a_share: float = 0.8, b_share: float = 0.95, blocks: int | None = None
) -> DataFrame:
    """Pareto classes of the catalogued products by sales (all lines, dated or not):
    each product's total, the cumulative sales and share of all sales down to and
    including it in ranking order (sales descending, NULL last, then key), and its
    class: 'A' while the products ranked ahead of it hold less than ``a_share`` of all
    sales, 'B' below ``b_share``, else 'C' (NULL when all sales sum to zero).  A
    product counts once however many catalogue rows it has; lines of uncatalogued
    products are left out.

    The running sum over the whole ranking is computed in ``blocks`` contiguous
    ranges (default: the shuffle partition count): rows are range-partitioned by the
    ranking, each block's running sum is a window over that block only, and the sales
    of the blocks ahead come from a window over one total per block.  No task sees
    more than one block of products.  The block ids are checkpointed so that every use
    of them agrees.
    """
    spark = sales.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = products.where(F.col("product_key").isNotNull()).select("product_key").distinct()
    totals = (
        sales.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
        .join(known, "product_key")
    )
    ranking = [F.col("total_sales").desc_nulls_last(), F.col("product_key").asc()]
    checkpoint_root(spark)
    ranged = totals.repartitionByRange(n, *ranking).withColumn("block", F.spark_partition_id()).checkpoint()
    ahead_blocks = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("block")
        .agg(F.coalesce(F.sum("total_sales"), F.lit(0)).alias("block_sales"))
        .withColumn("before_block", F.coalesce(F.sum("block_sales").over(ahead_blocks), F.lit(0)))
        .withColumn("overall", F.sum("block_sales").over(Window.partitionBy()))
        .drop("block_sales")
    )
    ahead_in_block = Window.partitionBy("block").orderBy(*ranking).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.col("before_block") + F.coalesce(F.sum("total_sales").over(ahead_in_block), F.lit(0))
    cumulative = (F.col("sales_ahead") + F.coalesce(F.col("total_sales"), F.lit(0))).cast("bigint")
    share_ahead = F.try_divide(F.col("sales_ahead").cast("double"), F.col("overall").cast("double"))
    return (
        ranged.join(F.broadcast(offsets), "block")
        .withColumn("sales_ahead", ahead)
        .select(
            "product_key",
            "total_sales",
            cumulative.alias("cum_sales"),
            F.try_divide(cumulative.cast("double"), F.col("overall").cast("double")).alias("cum_share"),
            F.when(F.col("overall") == 0, F.lit(None).cast("string"))
            .when(share_ahead < a_share, "A")
            .when(share_ahead < b_share, "B")
            .otherwise("C")
            .alias("abc_class"),
        )
        .orderBy(*ranking)
    )


def customer_age_segment_matrix(report: DataFrame) -> DataFrame:
    """Customer-report rows per (age band, segment), without the unmatched-lines row."""
    return (
        report.where(F.col("customer_key").isNotNull())
        .groupBy("age_bin", "customer_segment")
        .agg(F.count(F.lit(1)).alias("total_customers"), F.sum("total_sales").cast("bigint").alias("total_sales"))
    )


def segment_category_sales(
    sales: DataFrame, customers: DataFrame, products: DataFrame, min_months: int = 12, vip_spend: int = 5000
) -> DataFrame:
    """Sales per product category within each customer segment.

    Segments come from dated lines matched to customers.  Lines are reduced to
    (customer, product) grain before meeting the segments, then matched to products."""
    lines = dated(sales)
    per_customer = _spend_and_history(lines).join(customer_copies(customers), "customer_key")
    lifespan = month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    segments = per_customer.select(
        "customer_key",
        "copies",
        customer_segment(lifespan, times("spend"), min_months, vip_spend).alias("customer_segment"),
    )
    pairs = lines.groupBy("customer_key", "product_key").agg(F.sum("sales_amount").alias("sales"))
    joined = join_products(pairs.join(segments, "customer_key"), products, ["category"])
    return joined.groupBy("customer_segment", "category").agg(
        F.countDistinct("customer_key").alias("total_customers"),
        F.sum(times("sales")).cast("bigint").alias("total_sales"),
    )


def product_segment_counts(sales: DataFrame, products: DataFrame, high: int = 50000, mid: int = 10000) -> DataFrame:
    """Sold product groups (name, category, subcategory, unit cost) per performance
    segment, with their summed sales."""
    groups = _product_lines(sales, products).groupBy(*PRODUCT_GROUP, "cost").agg(
        F.sum("sales_amount").alias("total_sales")
    )
    return groups.groupBy(product_segment(F.col("total_sales"), high, mid).alias("product_segment")).agg(
        F.count(F.lit(1)).alias("total_products"), F.sum("total_sales").cast("bigint").alias("total_sales")
    )


# Reference SQL (DuckDB).
PRODUCT_COST_SEGMENTS_SQL = """
SELECT CASE WHEN cost < 100 THEN '<100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE '>1000' END AS cost_range,
       CAST(count(product_key) AS BIGINT) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""

CUSTOMER_SEGMENTS_SQL = """
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS spend,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM dim_customers c JOIN fact_sales f ON c.customer_key = f.customer_key
  GROUP BY c.customer_key)
SELECT CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       CAST(count(customer_key) AS BIGINT) AS total_customers
FROM s GROUP BY 1 ORDER BY 2 DESC
"""

CUSTOMER_SEGMENTS_BY_COUNTRY_SQL = """
WITH s AS (
  SELECT c.customer_key, c.country, sum(f.sales_amount) AS spend,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM dim_customers c JOIN fact_sales f ON c.customer_key = f.customer_key
  GROUP BY c.customer_key, c.country)
SELECT country,
       CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       CAST(count(*) AS BIGINT) AS total_customers
FROM s GROUP BY 1, 2
"""

SALES_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(count(DISTINCT c.customer_key) AS BIGINT) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

COUNTRY_MONTHLY_SALES_SQL = """
SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
       CAST(count(DISTINCT c.customer_key) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

AGE_BIN_SALES_SQL = """
WITH b AS (
  SELECT f.customer_key, f.order_number, f.sales_amount,
         date_diff('year', c.birthdate, DATE '2025-01-01') AS age
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL)
SELECT CASE WHEN age < 20 THEN '<20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '>=50' END AS age_bin,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
       CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM b GROUP BY 1
"""

FIRST_ORDER_COHORTS_SQL = """
WITH s AS (
  SELECT c.customer_key, min(f.order_date) AS first_date, max(f.order_date) AS last_date,
         sum(f.sales_amount) AS spend
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY c.customer_key)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month,
       CAST(count(*) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE date_diff('month', first_date, last_date) >= 12) AS BIGINT) AS long_lived,
       CAST(sum(spend) AS BIGINT) AS cohort_sales
FROM s GROUP BY 1 ORDER BY 1
"""

CUSTOMER_RETENTION_CURVE_SQL = """
WITH a AS (
  SELECT DISTINCT f.customer_key, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month
  FROM fact_sales f
  WHERE f.order_date IS NOT NULL
    AND f.customer_key IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)),
c AS (
  SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month FROM a),
r AS (
  SELECT cohort_month, CAST(date_diff('month', cohort_month, order_month) AS INTEGER) AS months_since_first,
         CAST(count(*) AS BIGINT) AS active_customers
  FROM c GROUP BY 1, 2)
SELECT cohort_month, months_since_first, active_customers,
       max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS cohort_customers,
       CAST(active_customers AS DOUBLE)
         / CAST(max(CASE WHEN months_since_first = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS DOUBLE)
         AS retention_rate
FROM r ORDER BY cohort_month, months_since_first
"""

NEW_AND_RETURNING_CUSTOMERS_SQL = """
WITH a AS (
  SELECT DISTINCT f.customer_key, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month
  FROM fact_sales f
  WHERE f.order_date IS NOT NULL
    AND f.customer_key IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)),
c AS (
  SELECT customer_key, order_month, min(order_month) OVER (PARTITION BY customer_key) AS cohort_month FROM a)
SELECT order_month, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE order_month = cohort_month) AS BIGINT) AS new_customers,
       CAST(count(*) FILTER (WHERE order_month > cohort_month) AS BIGINT) AS returning_customers,
       CAST(count(*) FILTER (WHERE order_month > cohort_month) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS returning_share
FROM c GROUP BY 1 ORDER BY 1
"""

PRODUCT_ABC_CLASSES_SQL = """
WITH t AS (
  SELECT f.product_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f
  WHERE f.product_key IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
  GROUP BY 1),
r AS (
  SELECT *,
         coalesce(sum(total_sales) OVER (ORDER BY total_sales DESC NULLS LAST, product_key
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS sales_ahead,
         coalesce(sum(total_sales) OVER (), 0) AS overall
  FROM t)
SELECT product_key, total_sales,
       CAST(sales_ahead + coalesce(total_sales, 0) AS BIGINT) AS cum_sales,
       CASE WHEN overall <> 0 THEN CAST(sales_ahead + coalesce(total_sales, 0) AS DOUBLE) / CAST(overall AS DOUBLE) END AS cum_share,
       CASE WHEN overall = 0 THEN NULL
            WHEN CAST(sales_ahead AS DOUBLE) / CAST(overall AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(sales_ahead AS DOUBLE) / CAST(overall AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM r ORDER BY total_sales DESC NULLS LAST, product_key
"""

SEGMENT_CATEGORY_SALES_SQL = """
WITH s AS (
  SELECT c.customer_key, sum(f.sales_amount) AS spend,
         date_diff('month', min(f.order_date), max(f.order_date)) AS lifespan
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY c.customer_key),
seg AS (
  SELECT customer_key, CASE WHEN lifespan >= 12 AND spend > 5000 THEN 'VIP'
            WHEN lifespan >= 12 AND spend <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment
  FROM s)
SELECT seg.customer_segment, p.category,
       CAST(count(DISTINCT c.customer_key) AS BIGINT) AS total_customers,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f
JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN seg ON seg.customer_key = c.customer_key
JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_SEGMENT_COUNTS_SQL = """
WITH g AS (
  SELECT p.product_name, p.category, p.subcategory, p.cost, sum(f.sales_amount) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN total_sales > 50000 THEN 'High PerFormance'
            WHEN total_sales BETWEEN 10000 AND 50000 THEN 'Mid PerFormance'
            ELSE 'Low Performance' END AS product_segment,
       CAST(count(*) AS BIGINT) AS total_products, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM g GROUP BY 1
"""


def _matrix_sql() -> str:
    from starsight.operators.reports import CUSTOMER_REPORT_SQL

    return (
        "SELECT age_bin, customer_segment, CAST(count(*) AS BIGINT) AS total_customers, "
        f"CAST(sum(total_sales) AS BIGINT) AS total_sales FROM ({CUSTOMER_REPORT_SQL}) "
        "WHERE customer_key IS NOT NULL GROUP BY 1, 2"
    )


CUSTOMER_AGE_SEGMENT_MATRIX_SQL = _matrix_sql()
