"""Data checks on the loaded tables: orphan and undated lines, repeated dimension keys,
replayed lines, and control totals.

Lines are matched against the distinct keys of a dimension, so repeated dimension rows
never repeat lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.schema import SALES_COLUMNS


def orphan_sales_lines(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every line whose customer or product key is NULL or matches no dimension row, with
    ``missing_customer`` and ``missing_product`` flags; repeats kept.  The lines are read
    once and meet the distinct keys of each dimension."""
    flagged = sales
    for dim, key, flag in ((customers, "customer_key", "missing_customer"), (products, "product_key", "missing_product")):
        known = dim.where(F.col(key).isNotNull()).select(key).distinct().withColumn("known", F.lit(True))
        flagged = flagged.join(known, key, "left").withColumn(flag, F.col("known").isNull()).drop("known")
    return flagged.where("missing_customer or missing_product").select(*SALES_COLUMNS, "missing_customer", "missing_product")


def undated_sales_lines(sales: DataFrame) -> DataFrame:
    """Every line without an order date, repeats kept."""
    return sales.where(F.col("order_date").isNull())


def _repeated_keys(dim: DataFrame, key: str, table: str, sales: DataFrame) -> DataFrame:
    counts = dim.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    repeated = counts.where(F.col("row_count") >= 2)
    versions = dim.where(F.col(key).isNotNull()).distinct().groupBy(key).agg(
        F.count(F.lit(1)).alias("distinct_versions")
    )
    lines = sales.groupBy(key).agg(F.count(F.lit(1)).alias("affected_lines"))
    return (
        repeated.join(versions, key)
        .join(lines, key, "left")
        .select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key"),
            "row_count",
            "distinct_versions",
            F.coalesce(F.col("affected_lines"), F.lit(0)).cast("bigint").alias("affected_lines"),
        )
    )


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer and product keys stored on two or more rows, with how many distinct
    versions they have and how many order lines they multiply."""
    return _repeated_keys(customers, "customer_key", "dim_customers", sales).unionByName(
        _repeated_keys(products, "product_key", "dim_products", sales)
    )


def mispriced_sales_lines(sales: DataFrame) -> DataFrame:
    """Every line whose stored amount differs from price times quantity, with the
    expected amount and the difference (stored minus expected); lines missing any of
    the three values cannot be checked and are left out.  Repeats kept."""
    expected = (F.col("price").cast("bigint") * F.col("quantity").cast("bigint")).alias("expected_amount")
    return (
        sales.where(F.col("sales_amount").isNotNull() & F.col("price").isNotNull() & F.col("quantity").isNotNull())
        .select(*SALES_COLUMNS, expected)
        .where(F.col("sales_amount").cast("bigint") != F.col("expected_amount"))
        .withColumn("amount_difference", F.col("sales_amount").cast("bigint") - F.col("expected_amount"))
    )


def replayed_sales_lines(sales: DataFrame) -> DataFrame:
    """Groups of lines equal in every column (NULLs equal) stored more than once."""
    return (
        sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dedupe_sales_lines(sales: DataFrame) -> DataFrame:
    """The distinct lines over all columns, each once; lines differing in any column,
    the load time included, all stay."""
    return sales.select(*SALES_COLUMNS).distinct()


def warehouse_control_totals(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of validation totals: lines, undated lines, lines without a customer or
    product row, and total and dated sales.  Repeated dimension rows change nothing.

    The lines are read once and summed per customer and per product key before the keys
    are looked up, so no line is joined."""
    keys = {"customer_key": customers, "product_key": products}
    tagged = sales.select(
        "order_date",
        F.col("sales_amount").cast("bigint").alias("amount"),
        F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("key")) for k in keys))),
    )
    dated_line = F.col("order_date").isNotNull()
    per_key = tagged.groupBy("kind", "key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~dated_line).alias("undated"),
        F.sum("amount").alias("amount"),
        F.sum(F.when(dated_line, F.col("amount"))).alias("dated_amount"),
    )
    known = None
    for k, dim in keys.items():
        part = dim.select(F.lit(k).alias("kind"), F.col(k).cast("bigint").alias("key"), F.lit(True).alias("known")).distinct()
        known = part if known is None else known.unionByName(part)
    by_customer, missing = F.col("kind") == "customer_key", F.col("known").isNull()

    def count(which, lines="lines"):
        return F.coalesce(F.sum(F.when(which, F.col(lines))), F.lit(0)).cast("bigint")

    return per_key.join(known, ["kind", "key"], "left").agg(
        count(by_customer).alias("total_lines"),
        count(by_customer, "undated").alias("undated_lines"),
        count(by_customer & missing).alias("lines_without_customer"),
        count(~by_customer & missing).alias("lines_without_product"),
        F.sum(F.when(by_customer, F.col("amount"))).cast("bigint").alias("total_sales"),
        F.sum(F.when(by_customer, F.col("dated_amount"))).cast("bigint").alias("dated_sales"),
    )


# Reference SQL (DuckDB).
ORPHAN_SALES_LINES_SQL = """
SELECT f.*,
       f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS missing_customer,
       f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS missing_product
FROM fact_sales f
WHERE f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
   OR f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
"""

UNDATED_SALES_LINES_SQL = "SELECT * FROM fact_sales WHERE order_date IS NULL"

DUPLICATE_DIMENSION_KEYS_SQL = """
WITH c AS (
  SELECT 'dim_customers' AS table_name, customer_key AS key, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_customers d WHERE d.customer_key = x.customer_key)) AS distinct_versions
  FROM dim_customers x WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) >= 2),
p AS (
  SELECT 'dim_products' AS table_name, product_key AS key, count(*) AS row_count,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM dim_products d WHERE d.product_key = x.product_key)) AS distinct_versions
  FROM dim_products x WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) >= 2)
SELECT table_name, CAST(key AS BIGINT) AS key, CAST(row_count AS BIGINT) AS row_count,
       CAST(distinct_versions AS BIGINT) AS distinct_versions,
       CAST((SELECT count(*) FROM fact_sales f WHERE f.customer_key = c.key) AS BIGINT) AS affected_lines
FROM c
UNION ALL
SELECT table_name, CAST(key AS BIGINT), CAST(row_count AS BIGINT), CAST(distinct_versions AS BIGINT),
       CAST((SELECT count(*) FROM fact_sales f WHERE f.product_key = p.key) AS BIGINT)
FROM p
"""

REPLAYED_SALES_LINES_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sales_amount, quantity, price, loaded_at, CAST(count(*) AS BIGINT) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) >= 2
"""

DEDUPE_SALES_LINES_SQL = "SELECT DISTINCT * FROM fact_sales"

MISPRICED_SALES_LINES_SQL = """
SELECT *, CAST(price AS BIGINT) * CAST(quantity AS BIGINT) AS expected_amount,
       CAST(sales_amount AS BIGINT) - CAST(price AS BIGINT) * CAST(quantity AS BIGINT) AS amount_difference
FROM fact_sales
WHERE sales_amount IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
  AND CAST(sales_amount AS BIGINT) <> CAST(price AS BIGINT) * CAST(quantity AS BIGINT)
"""

WAREHOUSE_CONTROL_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS undated_lines,
       CAST(count(*) FILTER (WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)) AS BIGINT) AS lines_without_customer,
       CAST(count(*) FILTER (WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)) AS BIGINT) AS lines_without_product,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sales_amount) FILTER (WHERE order_date IS NOT NULL) AS BIGINT) AS dated_sales
FROM fact_sales
"""

SCAN_TABLE_SQL = "SELECT * FROM fact_sales"
