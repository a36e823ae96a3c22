"""Comparisons and shares: each entity's year against its own average and previous
year, category shares of the total, running totals per category, per-line and
per-band breakdowns, and top sellers per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import cost_band, int_div, month_start, percent_text, versus_average
from starsight.operators.common import customer_copies, dated, join_products, times


def _against_own_history(yearly: DataFrame, entity: str) -> DataFrame:
    """Adds the entity's truncated mean year, the difference from it, its label, and the
    previous present year's value (which may lie more than one year back)."""
    whole = Window.partitionBy(entity)
    ordered = Window.partitionBy(entity).orderBy("order_year")
    mean = F.when(
        F.count("current_sales").over(whole) > 0,
        int_div(F.sum("current_sales").over(whole), F.count("current_sales").over(whole)),
    )
    return (
        yearly.withColumn("avg_sales", mean)
        .withColumn("diff_from_avg", (F.col("current_sales") - F.col("avg_sales")).cast("bigint"))
        .select(
            "order_year",
            entity,
            "current_sales",
            "avg_sales",
            "diff_from_avg",
            versus_average(F.col("diff_from_avg")).alias("avg_label"),
            F.lag("current_sales").over(ordered).alias("prev_year_sales"),
        )
    )


def product_yearly_performance(sales: DataFrame, products: DataFrame, as_written: bool = False) -> DataFrame:
    """Each product name's yearly sales against its own average year and its previous
    selling year.  Products sharing a name merge.

    ``as_written`` matches the line's product key against the catalogue's
    source-system ``product_id``, as the original analysis does.
    """
    lines = join_products(
        dated(sales).select("product_key", "order_date", "sales_amount"),
        products,
        ["product_name"],
        on="product_id" if as_written else "product_key",
    )
    yearly = lines.groupBy(F.year("order_date").cast("int").alias("order_year"), "product_name").agg(
        F.sum("sales_amount").cast("bigint").alias("current_sales")
    )
    return _against_own_history(yearly, "product_name")


def customer_yearly_performance(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Each customer's yearly sales against their own average and previous buying year.

    Lines are summed per (year, customer) before meeting the customer table, and
    repeated customer rows multiply the sums."""
    yearly = (
        dated(sales)
        .groupBy(F.year("order_date").cast("int").alias("order_year"), "customer_key")
        .agg(F.sum("sales_amount").alias("current_sales"))
        .join(customer_copies(customers), "customer_key")
        .select("order_year", "customer_key", times("current_sales").alias("current_sales"))
    )
    return _against_own_history(yearly, "customer_key")


def category_share(sales: DataFrame, products: DataFrame, as_written: bool = False) -> DataFrame:
    """Each category's sales (all lines, dated or not) and rounded share of the total,
    largest first.  ``as_written`` orders by the share text instead, so '9%' precedes
    '86%'."""
    per_category = join_products(sales.select("product_key", "sales_amount"), products, ["category"]).groupBy(
        "category"
    ).agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("bigint")
    out = per_category.select(
        "category",
        "total_sales",
        overall.alias("overall_sales"),
    ).withColumn("pct_of_total", percent_text(F.col("total_sales"), F.col("overall_sales")))
    order = F.col("pct_of_total").desc() if as_written else F.col("total_sales").desc()
    return out.orderBy(order, F.col("category").asc_nulls_first())


def category_yearly_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's sales and rounded share within each calendar year."""
    lines = join_products(dated(sales).select("product_key", "order_date", "sales_amount"), products, ["category"])
    yearly = lines.groupBy(F.year("order_date").cast("int").alias("order_year"), "category").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
    return (
        yearly.withColumn("year_sales", F.sum("total_sales").over(Window.partitionBy("order_year")).cast("bigint"))
        .withColumn("pct_of_year", percent_text(F.col("total_sales"), F.col("year_sales")))
        .orderBy(F.col("order_year"), F.col("total_sales").desc(), F.col("category").asc_nulls_first())
    )


def category_yearly_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's yearly sales against its previous selling year: that year and
    its sales (the previous row, which may lie more than one year back), the
    difference, the growth in percent (NULL without a previous year or when it sold
    nothing) and 'Increase' / 'Decrease' / 'No Change' (NULL without a previous year).

    Lines are summed per (year, category) first, so the window sees one row per
    category and year."""
    lines = join_products(dated(sales).select("product_key", "order_date", "sales_amount"), products, ["category"])
    yearly = lines.groupBy(F.year("order_date").cast("int").alias("order_year"), "category").agg(
        F.sum("sales_amount").cast("bigint").alias("current_sales")
    )
    ordered = Window.partitionBy("category").orderBy("order_year")
    diff = F.col("current_sales") - F.col("prev_year_sales")
    growth = F.try_divide(diff.cast("double") * F.lit(100.0), F.col("prev_year_sales").cast("double"))
    return (
        yearly.withColumn("prev_year", F.lag("order_year").over(ordered))
        .withColumn("prev_year_sales", F.lag("current_sales").over(ordered))
        .select(
            "order_year",
            "category",
            "current_sales",
            "prev_year",
            "prev_year_sales",
            diff.cast("bigint").alias("diff_from_prev"),
            F.when(F.col("prev_year_sales") != 0, growth).alias("growth_pct"),
            F.when(diff > 0, "Increase").when(diff < 0, "Decrease").when(diff == 0, "No Change").alias("change_label"),
        )
        .orderBy(F.col("category").asc_nulls_first(), "order_year")
    )


def subcategory_share(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each subcategory's sales and rounded share within its category (all lines)."""
    lines = join_products(sales.select("product_key", "sales_amount"), products, ["category", "subcategory"])
    per_sub = lines.groupBy("category", "subcategory").agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
    return (
        per_sub.withColumn(
            "category_sales", F.sum("total_sales").over(Window.partitionBy("category")).cast("bigint")
        )
        .withColumn("pct_of_category", percent_text(F.col("total_sales"), F.col("category_sales")))
        .orderBy(F.col("category").asc_nulls_first(), F.col("total_sales").desc(), F.col("subcategory"))
    )


def monthly_running_sales_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly sales per category with a per-category running total that never resets."""
    lines = join_products(dated(sales).select("product_key", "order_date", "sales_amount"), products, ["category"])
    monthly = lines.groupBy("category", month_start(F.col("order_date")).alias("order_month")).agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
    running = F.sum("total_sales").over(Window.partitionBy("category").orderBy("order_month"))
    return monthly.select("category", "order_month", "total_sales", running.cast("bigint").alias("running_total_sales"))


def product_line_yearly_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly distinct products, units and sales per product line; the placeholder line
    'n/a' and a missing line are separate groups."""
    lines = join_products(
        dated(sales).select("product_key", "order_date", "quantity", "sales_amount"), products, ["product_line"]
    )
    return (
        lines.groupBy("product_line", F.year("order_date").cast("int").alias("order_year"))
        .agg(
            F.countDistinct("product_key").alias("total_products"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
        )
        .orderBy(F.col("product_line").asc_nulls_first(), "order_year")
    )


def cost_band_sales(sales: DataFrame, products: DataFrame, bounds: tuple[int, int, int] = (100, 500, 1000)) -> DataFrame:
    """Lines, units and sales by the unit-cost band of the product sold (all lines)."""
    lines = join_products(sales.select("product_key", "quantity", "sales_amount"), products, ["cost"])
    return (
        lines.groupBy(cost_band(F.col("cost"), bounds).alias("cost_range"))
        .agg(
            F.count(F.lit(1)).alias("total_lines"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
        )
        .orderBy(F.col("total_sales").desc(), "cost_range")
    )


def top_products_by_category(sales: DataFrame, products: DataFrame, top_n: int = 5) -> DataFrame:
    """The ``top_n`` best-selling product keys of each category, ranked 1, 2, 3 by sales
    (NULL last, ties by key).  Ranking runs on one row per (category, product), so a
    category's window holds its catalogue, never its lines."""
    lines = join_products(sales.select("product_key", "quantity", "sales_amount"), products, ["category"])
    totals = lines.groupBy("category", "product_key").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(F.col("total_sales").desc_nulls_last(), F.col("product_key"))
    )
    return (
        totals.withColumn("sales_rank", rank.cast("int"))
        .where(F.col("sales_rank") <= top_n)
        .select("category", "sales_rank", "product_key", "total_sales", "total_quantity")
    )


_PERFORMANCE_SQL = """
WITH yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.{key}
  WHERE f.order_date IS NOT NULL
  GROUP BY 1, 2),
w AS (
  SELECT *, CAST(sum(current_sales) OVER (PARTITION BY product_name)
             // count(current_sales) OVER (PARTITION BY product_name) AS BIGINT) AS avg_sales
  FROM yearly)
SELECT order_year, product_name, current_sales, avg_sales,
       current_sales - avg_sales AS diff_from_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Average'
            WHEN current_sales - avg_sales < 0 THEN 'Below Average' ELSE 'Average' END AS avg_label,
       lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS prev_year_sales
FROM w
"""

# Reference SQL (DuckDB) for the yearly product comparison, by key and as written.
PRODUCT_YEARLY_PERFORMANCE_SQL = _PERFORMANCE_SQL.format(key="product_key")
PRODUCT_YEARLY_PERFORMANCE_AS_WRITTEN_SQL = _PERFORMANCE_SQL.format(key="product_id")

_SHARE_SQL = """
WITH c AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY 1)
SELECT category, total_sales, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales,
       concat(CAST(CAST(round(CAST(total_sales AS DOUBLE) / sum(total_sales) OVER () * 100, 0) AS BIGINT) AS VARCHAR), '%') AS pct_of_total
FROM c ORDER BY {order}
"""

CATEGORY_SHARE_SQL = _SHARE_SQL.format(order="total_sales DESC")
CATEGORY_SHARE_AS_WRITTEN_SQL = _SHARE_SQL.format(order="pct_of_total DESC")

CATEGORY_YEARLY_SHARE_SQL = """
WITH c AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, category, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY order_year) AS BIGINT) AS year_sales,
       concat(CAST(CAST(round(CAST(total_sales AS DOUBLE) / sum(total_sales) OVER (PARTITION BY order_year) * 100, 0) AS BIGINT) AS VARCHAR), '%') AS pct_of_year
FROM c ORDER BY order_year, total_sales DESC
"""

CATEGORY_YEARLY_GROWTH_SQL = """
WITH y AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
l AS (
  SELECT *, lag(order_year) OVER (PARTITION BY category ORDER BY order_year) AS prev_year,
         lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS prev_year_sales
  FROM y)
SELECT order_year, category, current_sales, prev_year, prev_year_sales,
       CAST(current_sales - prev_year_sales AS BIGINT) AS diff_from_prev,
       CASE WHEN prev_year_sales <> 0
            THEN CAST(current_sales - prev_year_sales AS DOUBLE) * CAST(100.0 AS DOUBLE) / CAST(prev_year_sales AS DOUBLE)
       END AS growth_pct,
       CASE WHEN current_sales > prev_year_sales THEN 'Increase'
            WHEN current_sales < prev_year_sales THEN 'Decrease'
            WHEN current_sales = prev_year_sales THEN 'No Change' END AS change_label
FROM l ORDER BY category NULLS FIRST, order_year
"""

SUBCATEGORY_SHARE_SQL = """
WITH c AS (
  SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2)
SELECT category, subcategory, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY category) AS BIGINT) AS category_sales,
       concat(CAST(CAST(round(CAST(total_sales AS DOUBLE) / sum(total_sales) OVER (PARTITION BY category) * 100, 0) AS BIGINT) AS VARCHAR), '%') AS pct_of_category
FROM c ORDER BY category NULLS FIRST, total_sales DESC
"""

MONTHLY_RUNNING_SALES_BY_CATEGORY_SQL = """
WITH m AS (
  SELECT p.category, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_month, total_sales,
       CAST(sum(total_sales) OVER (PARTITION BY category ORDER BY order_month) AS BIGINT) AS running_total_sales
FROM m
"""

PRODUCT_LINE_YEARLY_SALES_SQL = """
SELECT p.product_line, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(count(DISTINCT f.product_key) AS BIGINT) AS total_products,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2
"""

COST_BAND_SALES_SQL = """
SELECT CASE WHEN p.cost < 100 THEN '<100' WHEN p.cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN p.cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE '>1000' END AS cost_range,
       CAST(count(*) AS BIGINT) AS total_lines,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1 ORDER BY total_sales DESC
"""

TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH t AS (
  SELECT p.category, f.product_key, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST, product_key) AS INTEGER) AS sales_rank
  FROM t)
SELECT category, sales_rank, product_key, total_sales, total_quantity FROM r WHERE sales_rank <= 5
"""

CUSTOMER_YEARLY_PERFORMANCE_SQL = """
WITH yearly AS (
  SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.customer_key,
         CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, CAST(sum(current_sales) OVER (PARTITION BY customer_key)
             // count(current_sales) OVER (PARTITION BY customer_key) AS BIGINT) AS avg_sales
  FROM yearly)
SELECT order_year, customer_key, current_sales, avg_sales,
       current_sales - avg_sales AS diff_from_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Average'
            WHEN current_sales - avg_sales < 0 THEN 'Below Average' ELSE 'Average' END AS avg_label,
       lag(current_sales) OVER (PARTITION BY customer_key ORDER BY order_year) AS prev_year_sales
FROM w
"""
