"""Sales by several groupings at once: every level of year, country and category."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.operators.common import customer_copies, dated, product_copies

_LEVELS = ["order_year", "country", "category"]


def _placed(sales: DataFrame, customers: DataFrame, products: DataFrame, how: str) -> DataFrame:
    """Lines with country and category, and in ``copies`` how many combinations of dimension
    rows with these each line matches."""
    places = customer_copies(customers, "country").withColumnRenamed("copies", "customer_copies")
    kinds = product_copies(products, "category").withColumnRenamed("copies", "product_copies")
    copies = F.coalesce("customer_copies", F.lit(1)) * F.coalesce("product_copies", F.lit(1))
    return sales.join(kinds, "product_key", how).join(places, "customer_key", how).withColumn("copies", copies)


def sales_cube(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct customers, distinct orders, units and sales of dated lines for each of the
    eight choices of grouping columns among order year, customer country and product
    category.  A column left out is NULL and flagged (``all_years``, ...), which tells a
    subtotal from the group of missing values.

    Distinct counts of a level don't add up to those of the next.  So the lines are first
    reduced to the finest groups that each order and each customer falls in.  These few groups
    are then regrouped for every level at once, order by order and customer by customer, and
    only counts are added up across them.
    """
    lines = _placed(dated(sales), customers, products, "left")
    as_struct = lambda kind, value, quantity, amount: F.struct(
        F.lit(kind).alias("kind"), value.cast("string").alias("value"), quantity.alias("quantity"), amount.alias("sales")
    )
    nothing = F.lit(None).cast("bigint")
    finest = lines.select(
        F.year("order_date").alias("order_year"),
        "country",
        "category",
        F.inline(
            F.array(
                as_struct("order", F.col("order_number"), nothing, nothing),
                as_struct("customer", F.col("customer_key"), nothing, nothing),
                # Sums do add up: one row per finest group, dealt out by category.
                as_struct("sums", F.col("category"), F.col("quantity") * F.col("copies"), F.col("sales_amount") * F.col("copies")),
            )
        ),
    ).where("kind = 'sums' OR value IS NOT NULL")
    sums = (F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales"))
    finest = finest.groupBy(*_LEVELS, "kind", "value").agg(*sums)
    groups = finest.groupBy("kind", "value").agg(F.collect_list(F.struct(*_LEVELS, "quantity", "sales")).alias("groups"))
    flags = ["all_years", "all_countries", "all_categories"]

    def at_level(chosen: tuple[str, ...]) -> Column:
        def seen(group: Column) -> Column:
            return F.struct(
                *(F.when(F.lit(c in chosen), group[c]).alias(c) for c in _LEVELS),
                *(F.lit(c not in chosen).alias(flag) for c, flag in zip(_LEVELS, flags, strict=True)),
                group["quantity"].alias("quantity"),
                group["sales"].alias("sales"),
            )

        placed = F.transform("groups", seen)
        return F.when(F.col("kind") == "sums", placed).otherwise(F.array_distinct(placed))

    levels = [at_level(chosen) for n in range(len(_LEVELS) + 1) for chosen in combinations(_LEVELS, n)]
    return groups.select("kind", F.inline(F.flatten(F.array(*levels)))).groupBy(*_LEVELS, *flags).agg(
        F.count_if(F.col("kind") == "customer").alias("total_customers"),
        F.count_if(F.col("kind") == "order").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    )


def sales_by_country_and_category(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders, units and sales per customer country and product category, over all
    lines that match a row of both tables.

    Orders are counted apart from the sums, which then need no memory for each order.
    """
    groups = _placed(sales, customers, products, "inner").groupBy("country", "category")
    sums = groups.agg(
        F.sum(F.col("quantity") * F.col("copies")).alias("total_quantity"),
        F.sum(F.col("sales_amount") * F.col("copies")).alias("total_sales"),
    )
    orders = groups.agg(F.count_distinct("order_number").alias("total_orders"))
    figures = ["total_orders", "total_quantity", "total_sales"]
    return (
        sums.unionByName(orders, allowMissingColumns=True)
        .groupBy("country", "category")
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in figures))
    )


# Reference SQL (DuckDB).
SALES_CUBE_SQL = """
SELECT order_year, country, category,
       grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       count(DISTINCT customer_key) AS total_customers, count(DISTINCT order_number) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM (SELECT year(order_date) AS order_year, country, category, f.customer_key, order_number, quantity, sales_amount
      FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
                        LEFT JOIN dim_products p ON f.product_key = p.product_key
      WHERE order_date IS NOT NULL)
GROUP BY CUBE (order_year, country, category)
"""
