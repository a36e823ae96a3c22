"""Updating an existing warehouse from newly landed files, without loading any file twice.

Order lines are appended load by load.  A load holds the parsed lines of all files that no
earlier load had; its list of files, written last, is the ledger entry that makes it count.
A load that stopped before that is written again by the next run.

    <path>/lines/load=<n>/rejected=<true or false>/   the parsed lines of each load
    <path>/files/load=<n>/                            the ledger: its files, with line counts
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight import schema
from starsight.operators.cube import sales_by_country_and_category
from starsight.plans import versions, warehouse
from starsight.sources import landing as landing_files

LEDGER = "file_name string, good_lines long, bad_lines long, load int"
_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        *schema.SALES.fields,
        T.StructField("load", T.IntegerType()),
        T.StructField("rejected", T.BooleanType()),
    ]
)


def loaded_files(spark: SparkSession, path: str) -> DataFrame:
    """The ledger: every order-line file loaded so far, with its load and line counts."""
    try:
        return spark.read.schema(LEDGER).parquet(f"{path}/files")
    except AnalysisException as error:
        if not versions.path_is_missing(error):
            raise
        return spark.createDataFrame([], LEDGER)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The parsed lines of all loads in the ledger."""
    last = loaded_files(spark, path).agg(F.max("load")).first()[0]
    if last is None:
        return spark.createDataFrame([], _LINES)
    return spark.read.schema(_LINES).parquet(f"{path}/lines").where(F.col("load") <= last)


def append_new_files(spark: SparkSession, landing: DataFrame, path: str) -> None:
    """Load the order-line files of ``landing`` that are not in the ledger."""
    ledger = loaded_files(spark, path)
    files = landing.where(F.col("file_name").startswith("sales_")).select("file_name").distinct()
    new = files.join(ledger, "file_name", "left_anti")
    if new.isEmpty():
        return
    load = (ledger.agg(F.max("load")).first()[0] or 0) + 1
    lines = landing_files.parse_lines(landing.join(new, "file_name", "left_semi"), "sales")
    rejected = F.col("reason").isNotNull()
    (
        lines.withColumns({"loaded_at": F.localtimestamp(), "rejected": rejected, "line": F.when(rejected, F.col("line"))})
        .select(*(f.name for f in _LINES.fields if f.name != "load"))
        .write.mode("overwrite")
        .partitionBy("rejected")
        .parquet(f"{path}/lines/load={load}")
    )
    written = spark.read.schema(_LINES).parquet(f"{path}/lines/load={load}")
    counts = written.groupBy("file_name").agg(F.count_if(~F.col("rejected")).alias("good_lines"), F.count_if("rejected").alias("bad_lines"))
    _commit(new.join(counts, "file_name", "left").fillna(0), path, load)


def _commit(files: DataFrame, path: str, load: int) -> None:
    files.coalesce(1).write.mode("overwrite").parquet(f"{path}/files/load={load}")


def updated_sales(spark: SparkSession, sales: DataFrame, path: str) -> DataFrame:
    """The stored order lines ``sales`` and those of all loads."""
    return sales.unionByName(_lines(spark, path).where(~F.col("rejected")).select(*schema.SALES_COLUMNS))


def update_warehouse(
    spark: SparkSession, sales: DataFrame, customers: DataFrame, products: DataFrame, landing: DataFrame, location: str
) -> DataFrame:
    """Merge landed customers and products into their tables, append the lines of new
    order-line files, put rejected lines in quarantine, and return sales by country and
    category from the updated tables.

    ``customers`` and ``products`` are the stored tables, which may be those at ``location``;
    for each key the newest file wins.  A rerun, or a rerun after a stop at any point, gives
    the same tables.
    """
    loads = f"{location}/sales_loads"
    customers = warehouse.merge_files(spark, customers, landing, "customers", "customer_key", f"{location}/dim_customers")
    products = warehouse.merge_files(spark, products, landing, "products", "product_key", f"{location}/dim_products")
    append_new_files(spark, landing, loads)
    for entity in ("customers", "products"):
        bad = landing_files.parse_lines(landing, entity).where(F.col("reason").isNotNull())
        warehouse.quarantine(spark, bad, entity, location)
    warehouse.quarantine(spark, _lines(spark, loads).where("rejected"), "sales", location)
    return sales_by_country_and_category(updated_sales(spark, sales, loads), customers, products)


# Reference SQL (DuckDB): the same figures after a first update.
UPDATE_WAREHOUSE_SQL = f"""
WITH customers AS ({landing_files.MERGE_CUSTOMER_FILES_SQL}),
products AS ({landing_files.MERGE_PRODUCT_FILES_SQL}),
sales AS (SELECT order_number, product_key, customer_key, quantity, sales_amount FROM fact_sales
          UNION ALL SELECT order_number, product_key, customer_key, quantity, sales_amount FROM ({landing_files.LOAD_SALES_CSV_SQL}))
SELECT country, category, count(DISTINCT order_number) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM sales f JOIN customers c ON f.customer_key = c.customer_key JOIN products p ON f.product_key = p.product_key
GROUP BY 1, 2
"""
