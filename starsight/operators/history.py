"""Dated versions of the product catalogue, and profit at the unit cost of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight import schema
from starsight.functions import month_start
from starsight.operators.common import dated
from starsight.sources import landing as landing_files

_COLUMNS = schema.PRODUCTS.names


def product_history(products: DataFrame, landing: DataFrame) -> DataFrame:
    """Every version of every product, with the first day it is valid (``valid_from``) and
    the day the next one starts (``valid_to``).

    The catalogue's different rows open the history, with no first day.  Then come the good
    lines of product files, by the date in the file's name; the last line for a product
    counts on each day, and it starts a new version if anything differs from the one before.
    Files that arrive late take their place by date, since all of them are read each time.
    A file without a real date in its name has no place in time and is left out.
    """
    opening = products.select(*_COLUMNS).distinct()
    name_date = F.regexp_extract("file_name", "^products_([0-9]{8})", 1)
    lines = (
        landing_files.good_rows_with_position(landing, "products")
        .withColumn("day", F.try_to_timestamp(F.nullif(name_date, F.lit("")), F.lit("yyyyMMdd")).cast("date"))
        .where("product_key IS NOT NULL AND day IS NOT NULL")
        .groupBy("product_key", "day")
        .agg(F.max_by(F.struct(*_COLUMNS), F.struct("file_name", "line_number")).alias("version"))
    )
    # A product with several opening versions has none that a line could repeat.
    single = opening.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"), F.any_value(F.struct(*_COLUMNS)).alias("version"))
    single = single.where("n = 1 AND product_key IS NOT NULL").select("product_key", F.lit(None).cast("date").alias("day"), "version")
    before = F.lag("version").over(Window.partitionBy("product_key").orderBy(F.col("day").asc_nulls_first()))
    started = (
        lines.unionByName(single)
        .withColumn("before", before)
        .where(F.col("day").isNotNull() & ~F.col("version").eqNullSafe(F.col("before")))
        .select(*(F.col("version")[c].alias(c) for c in _COLUMNS), F.col("day").alias("valid_from"))
    )
    product = Window.partitionBy("product_key")
    following = F.lead("valid_from").over(product.orderBy(F.col("valid_from").asc_nulls_first()))
    known = opening.where("product_key IS NOT NULL").withColumn("valid_from", F.lit(None).cast("date")).unionByName(started)
    dated_versions = known.withColumn(
        "valid_to", F.when(F.col("valid_from").isNull(), F.min("valid_from").over(product)).otherwise(following)
    )
    without_key = opening.where("product_key IS NULL")
    return dated_versions.unionByName(without_key, allowMissingColumns=True)


def monthly_profit_by_category(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales, cost, profit and margin per order month and category, each line costed with the
    product version valid on its order date, and the number of lines that can't be costed.

    Lines are summed per product and day before they meet the versions, so a product on a
    large share of all lines brings no more rows than there are days.
    """
    complete = F.col("sales_amount").isNotNull() & F.col("quantity").isNotNull()
    days = dated(sales).groupBy("product_key", "order_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(complete).alias("complete"),
        F.sum(F.when(complete, F.col("sales_amount"))).alias("sales"),
        F.sum(F.when(complete, F.col("quantity"))).alias("quantity"),
    )
    valid = history.select("product_key", "category", "cost", "valid_from", "valid_to")
    day, has_cost = F.col("order_date"), F.col("cost").isNotNull()
    matched = days.join(valid, "product_key").where(
        (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))
    )
    sums = matched.groupBy(month_start(day).alias("order_month"), "category").agg(
        F.sum(F.when(has_cost, F.col("sales"))).cast("bigint").alias("total_sales"),
        F.sum(F.col("quantity") * F.col("cost")).cast("bigint").alias("total_cost"),
        F.sum(F.col("lines") - F.when(has_cost, F.col("complete")).otherwise(0)).cast("bigint").alias("uncosted_lines"),
    )
    profit = F.col("total_sales") - F.col("total_cost")
    return sums.select(
        "order_month",
        "category",
        "total_sales",
        "total_cost",
        profit.alias("profit"),
        F.try_divide(F.lit(100.0) * profit, F.col("total_sales").cast("double")).alias("margin_pct"),
        "uncosted_lines",
    )


# Reference SQL (DuckDB).
_LIST = ", ".join(_COLUMNS)
PRODUCT_HISTORY_SQL = f"""
WITH good AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, '^products_([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS day
  FROM ({landing_files.good_lines_sql("products")}) WHERE product_key IS NOT NULL),
last_lines AS (
  SELECT {_LIST}, day FROM good WHERE day IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_key, day ORDER BY file_name DESC, line_number DESC) = 1),
opening AS (SELECT DISTINCT {_LIST} FROM dim_products),
chain AS (
  SELECT * FROM last_lines
  UNION ALL
  SELECT {_LIST}, NULL FROM opening QUALIFY count(*) OVER (PARTITION BY product_key) = 1),
started AS (
  SELECT {_LIST}, day AS valid_from FROM chain
  QUALIFY day IS NOT NULL AND ROW({_LIST}) IS DISTINCT FROM lag(ROW({_LIST})) OVER (PARTITION BY product_key ORDER BY day NULLS FIRST))
SELECT *, lead(valid_from) OVER (PARTITION BY product_key ORDER BY valid_from) AS valid_to FROM started
UNION ALL
SELECT {_LIST}, NULL, (SELECT min(valid_from) FROM started s WHERE s.product_key = o.product_key) FROM opening o
"""

MONTHLY_PROFIT_BY_CATEGORY_SQL = f"""
WITH history AS ({PRODUCT_HISTORY_SQL}),
lines AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, h.category, sales_amount, quantity, h.cost,
         sales_amount IS NOT NULL AND quantity IS NOT NULL AND h.cost IS NOT NULL AS costed
  FROM fact_sales f JOIN history h ON f.product_key = h.product_key
   AND (valid_from IS NULL OR valid_from <= order_date) AND (valid_to IS NULL OR valid_to > order_date)
  WHERE order_date IS NOT NULL),
sums AS (
  SELECT order_month, category, CAST(sum(sales_amount) FILTER (WHERE costed) AS BIGINT) AS total_sales,
         CAST(sum(CAST(quantity AS BIGINT) * cost) FILTER (WHERE costed) AS BIGINT) AS total_cost,
         count(*) FILTER (WHERE NOT costed) AS uncosted_lines
  FROM lines GROUP BY 1, 2)
SELECT order_month, category, total_sales, total_cost, total_sales - total_cost AS profit,
       CASE WHEN total_sales <> 0 THEN 100.0::DOUBLE * (total_sales - total_cost) / CAST(total_sales AS DOUBLE) END AS margin_pct,
       uncosted_lines
FROM sums
"""
