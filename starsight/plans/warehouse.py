"""Building, loading and publishing the warehouse.

Tables lie under one warehouse location and are registered in the session catalog as
external tables, so that SQL and views can name them.  Every write is a full refresh of its
table (or of one partition) and takes effect in one step (:mod:`starsight.plans.versions`):
a job that stops at any point leaves the old rows or the new ones, and a rerun leaves the
same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight import schema
from starsight.operators.reports import CUSTOMER_REPORT_COLUMNS
from starsight.plans import versions
from starsight.session import source_tag, warehouse_root
from starsight.sources import landing as landing_files

STAR_TABLES = ("dim_customers", "dim_products", "fact_sales")

#: Columns of the CSV files of each table; the load time of order lines is added on arrival.
CSV_LAYOUTS = {"dim_customers": schema.CUSTOMERS, "dim_products": schema.PRODUCTS, "fact_sales": schema.SALES_FILE}


def default_location(spark: SparkSession, source: str) -> str:
    """Warehouse location for the tables built from one source folder."""
    return f"{warehouse_root(spark)}/starsight/{source_tag(source)}"


def default_database(source: str) -> str:
    return f"starsight_{source_tag(source)}"


def _ddl(struct: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields)


def create_star_schema(spark: SparkSession, db: str, location: str, replace: bool = False, if_absent: bool = False) -> None:
    """Create the namespace and the three typed tables at ``location``.

    An existing namespace is an error unless ``replace`` (drop it first, with its
    views) or ``if_absent`` (keep it and add only missing tables).  Nothing is dropped
    otherwise.  Table data lives below ``location/<table>`` and survives a drop.
    """
    if spark.catalog.databaseExists(db):
        if replace:
            spark.sql(f"DROP DATABASE `{db}` CASCADE")
        elif not if_absent:
            raise ValueError(f"warehouse {db} exists; pass replace=True to rebuild it")
    # A folder of its own, since dropping a database removes its folder.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}/database'")
    for name in STAR_TABLES:
        path = f"{location}/{name}"
        folder = versions.current_folder(spark, path) or versions.slot_folder(path, 0)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({_ddl(schema.TABLES[name])}) USING parquet LOCATION '{folder}'"
        )


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, which may read it, in one step; returns the
    stored rows."""
    return spark.read.schema(df.schema).parquet(versions.replace(spark, df, path))


def reload_table(spark: SparkSession, df: DataFrame, db: str, table: str) -> DataFrame:
    """Full refresh of a catalog table from ``df``, matching columns by position as a
    positional load does; queries see the old rows until all new ones are written."""
    target = spark.table(f"`{db}`.`{table}`")
    if len(df.columns) != len(target.columns):
        raise ValueError(f"{table} has {len(target.columns)} columns; the input has {len(df.columns)}")
    typed = df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.schema.fields, strict=True)]
    )
    return _show(spark, db, table, versions.replace(spark, typed, _location_of(spark, db, table).split("/rows/slot=")[0]))


def _show(spark: SparkSession, db: str, table: str, folder: str) -> DataFrame:
    """Let a catalog table read the rows in ``folder``."""
    spark.sql(f"ALTER TABLE `{db}`.`{table}` SET LOCATION '{folder}'")
    spark.catalog.refreshTable(f"`{db}`.`{table}`")
    return spark.table(f"`{db}`.`{table}`")


def _location_of(spark: SparkSession, db: str, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{table}`").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows and columns of a catalog table or view, unchanged."""
    return spark.table(name)


def read_csv(spark: SparkSession, path: str, struct: T.StructType, sep: str = ",", header: bool = True, ranges: dict | None = None) -> DataFrame:
    """Strict positional CSV read into a declared schema.

    Quotes are data, an empty field is NULL, and the first malformed row fails the
    read (every column is parsed, so even a bare count checks every field).  Integer
    columns narrower than their Spark type take their range from ``ranges``.
    """
    df = (
        spark.read.schema(struct)
        .options(header=header, sep=sep, quote="", escape="", mode="FAILFAST", enforceSchema=True)
        .options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .csv(path)
    )
    # The range check replaces the column itself, so it runs wherever the column is read.
    for name, (lo, hi) in (ranges or {}).items():
        value = F.col(name)
        failure = F.raise_error(F.concat(F.lit(f"{name} out of range [{lo}, {hi}]: "), value.cast("string")))
        df = df.withColumn(
            name,
            F.when(value.isNotNull() & ~value.between(lo, hi), failure.cast(df.schema[name].dataType)).otherwise(value),
        )
    return df


def reload_from_csv(spark: SparkSession, folder: str, db: str, location: str) -> DataFrame:
    """Replace each warehouse table in full with the CSV files in ``folder/<table>`` and
    return a profile of every loaded column.  Repeated rows are kept; a malformed row
    fails the load and leaves that table as it was."""
    create_star_schema(spark, db, location, if_absent=True)
    profile = None
    for name, layout in CSV_LAYOUTS.items():
        rows = read_csv(spark, f"{folder.rstrip('/')}/{name}", layout)
        if name == "fact_sales":
            rows = rows.withColumn("loaded_at", F.localtimestamp())
        part = profile_columns(reload_table(spark, rows, db, name).select(*layout.names), name)
        profile = part if profile is None else profile.unionByName(part)
    return profile


def profile_columns(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: rows, NULLs, distinct values, and the smallest and
    largest value in the column's own order, as text.  Each column is read and counted by
    itself, so no line is repeated for every column."""
    profile = None
    for c in table.columns:
        values = table.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        part = values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
        ).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), "*")
        profile = part if profile is None else profile.unionByName(part)
    return profile


# Loads from landing lines.
def _parsed(spark: SparkSession, landing: DataFrame, entity: str, location: str) -> DataFrame:
    """The entity's lines, parsed once and stored, with the bad ones put in quarantine."""
    layout = landing_files.LAYOUTS[entity]
    lines = landing_files.parse_lines(landing, entity)
    parsed = replace_table(spark, lines.select("file_name", "line_number", "line", "reason", *layout.schema.names), f"{location}/parsed/{entity}")
    quarantine(spark, parsed.where(F.col("reason").isNotNull()), entity, location)
    return parsed.where(F.col("reason").isNull())


def quarantine(spark: SparkSession, bad: DataFrame, entity: str, location: str) -> None:
    """Replace the entity's part of the quarantine with the rejected lines ``bad``."""
    rows = bad.select("file_name", "line_number", "line", "reason")
    versions.replace(spark, rows, f"{location}/quarantine_lines", f"entity={entity}")


def load_entity(spark: SparkSession, landing: DataFrame, entity: str, location: str) -> DataFrame:
    """Parse one entity's landing files, replace its table in full with the good rows
    and its part of the quarantine with the bad lines; returns the stored table."""
    layout = landing_files.LAYOUTS[entity]
    good = _parsed(spark, landing, entity, location).select(*layout.schema.names)
    return replace_table(spark, good, f"{location}/{layout.table}")


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    return versions.read(spark, f"{location}/quarantine_lines").select(
        "file_name", "line_number", "line", F.col("entity").cast("string").alias("entity"), "reason"
    )


def quarantine_bad_lines(spark: SparkSession, landing: DataFrame, location: str) -> DataFrame:
    """Write every rejected landing line, with file, position, entity and reason, one
    partition per entity; returns the stored quarantine."""
    for entity in landing_files.LAYOUTS:
        _parsed(spark, landing, entity, location)
    return read_quarantine(spark, location)


def load_warehouse(spark: SparkSession, landing: DataFrame, db: str, location: str) -> DataFrame:
    """Create the namespace and tables if absent, load all three entities from the
    landing lines, quarantine bad lines, and report rows loaded and rejected per table.

    Each table is replaced in full, so running it again, or after a stop, gives the
    same tables and counts.
    """
    create_star_schema(spark, db, location, if_absent=True)
    for entity, layout in landing_files.LAYOUTS.items():
        load_entity(spark, landing, entity, location)
        _show(spark, db, layout.table, versions.current_folder(spark, f"{location}/{layout.table}"))
    rejected = read_quarantine(spark, location).groupBy("entity").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )
    loaded = None
    for entity, layout in landing_files.LAYOUTS.items():
        part = spark.table(f"`{db}`.`{layout.table}`").agg(F.count(F.lit(1)).alias("rows_loaded")).select(
            F.lit(layout.table).alias("table_name"), F.lit(entity).alias("entity"), "rows_loaded"
        )
        loaded = part if loaded is None else loaded.unionByName(part)
    return loaded.join(rejected, "entity", "left").select(
        "table_name",
        F.col("rows_loaded").cast("bigint").alias("rows_loaded"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("bigint").alias("rows_rejected"),
    )


def merge_files(spark: SparkSession, current: DataFrame, landing: DataFrame, entity: str, key: str, path: str) -> DataFrame:
    """Upsert the entity's good landing lines into its table by ``key``, newest file
    winning, and store the result; ``current`` may be the table itself."""
    merged = landing_files.merge_by_key(current, landing, entity, key)
    return replace_table(spark, merged, path)


# The customer report as Spark SQL over catalog tables, for a view recomputed on each
# read.  Same plan shape as the DataFrame report: lines aggregated per customer key,
# then joined to one row per customer; unmatched lines form one row.
CUSTOMER_REPORT_VIEW_SQL = """
WITH lines AS (
  SELECT customer_key, order_number, product_key, order_date, sales_amount, quantity
  FROM {db}.fact_sales WHERE order_date IS NOT NULL),
dim AS (
  SELECT customer_key, customer_number, concat_ws('', first_name, ' ', last_name) AS customer_name,
         CAST(year({clock}) - year(birthdate) AS INT) AS age, count(1) AS copies
  FROM {db}.dim_customers WHERE customer_key IS NOT NULL
  GROUP BY customer_key, customer_number, concat_ws('', first_name, ' ', last_name),
           CAST(year({clock}) - year(birthdate) AS INT)),
per_key AS (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
         count(DISTINCT product_key) AS total_products, sum(quantity) AS total_quantity,
         min(order_date) AS first_order_date, max(order_date) AS last_order_date
  FROM lines GROUP BY customer_key),
figures AS (
  SELECT d.customer_key, d.customer_number, d.customer_name, d.age, p.total_orders,
         CAST(p.total_sales * d.copies AS BIGINT) AS total_sales, p.total_products,
         CAST(p.total_quantity * d.copies AS BIGINT) AS total_quantity, p.first_order_date, p.last_order_date
  FROM per_key p JOIN dim d ON p.customer_key = d.customer_key
  UNION ALL
  SELECT CAST(NULL AS BIGINT), CAST(NULL AS STRING), ' ', CAST(NULL AS INT),
         count(DISTINCT order_number), CAST(sum(sales_amount) AS BIGINT), count(DISTINCT product_key),
         CAST(sum(quantity) AS BIGINT), min(order_date), max(order_date)
  FROM (SELECT 1 AS unmatched, l.* FROM lines l
        LEFT ANTI JOIN (SELECT DISTINCT customer_key FROM dim) k ON l.customer_key = k.customer_key) o
  GROUP BY unmatched),
spans AS (
  SELECT *, CAST((year(last_order_date) - year(first_order_date)) * 12
                 + month(last_order_date) - month(first_order_date) AS INT) AS lifespan
  FROM figures)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN '<20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '>=50' END AS age_bin,
       lifespan,
       CASE WHEN lifespan >= {min_months} AND total_sales > {vip_spend} THEN 'VIP'
            WHEN lifespan >= {min_months} AND total_sales <= {vip_spend} THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       total_orders, total_sales, total_products, last_order_date,
       CAST((year({clock}) - year(last_order_date)) * 12 + month({clock}) - month(last_order_date) AS INT) AS recency,
       CASE WHEN total_orders = 0 THEN 0 ELSE total_sales div total_orders END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales div lifespan END AS avg_monthly_sales,
       total_quantity
FROM spans
"""


def publish_report_view(
    spark: SparkSession, db: str, name: str = "customer_report", as_of=None, min_months: int = 12, vip_spend: int = 5000
) -> DataFrame:
    """Publish the customer report as a view over ``db``'s tables, recomputed on each
    read.  Without ``as_of`` the view measures against the day of the read."""
    clock = "current_date()" if as_of is None else f"DATE '{as_of}'"
    body = CUSTOMER_REPORT_VIEW_SQL.format(db=f"`{db}`", clock=clock, min_months=int(min_months), vip_spend=int(vip_spend))
    spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {body}")
    return spark.table(f"`{db}`.`{name}`").select(*CUSTOMER_REPORT_COLUMNS)


def rename_view(spark: SparkSession, db: str, old: str, new: str) -> DataFrame:
    """Rename a view; afterwards it answers under the new name only."""
    spark.sql(f"ALTER VIEW `{db}`.`{old}` RENAME TO `{db}`.`{new}`")
    return spark.table(f"`{db}`.`{new}`")


def register_source_tables(spark: SparkSession, db: str, folder: str, names=STAR_TABLES) -> None:
    """Expose a folder's Parquet tables as views in ``db`` so that SQL can name them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    for name in names:
        columns = ", ".join(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.TABLES[name].fields
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS SELECT {columns} "
            f"FROM parquet.`{folder.rstrip('/')}/{name}.parquet`"
        )


# CSV export of a report: RFC-style quoting (a quote inside a value is doubled), NULL
# as an empty field, blanks kept.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV files to ``path``, replacing its contents, and return
    the rows read back with ``df``'s schema.

    The rows are computed and stored beside ``path`` first, so a failing report leaves the
    old files.  The files then replace them one after another, since other programs read the
    folder as it is; after a stop at that point, run the export again."""
    stored = replace_table(spark, df, f"{path.rstrip('/')}__rows")
    stored.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)
    return spark.read.schema(df.schema).options(**_CSV_OPTIONS).csv(path)


def snapshot(spark: SparkSession, report: DataFrame, as_of, path: str) -> DataFrame:
    """Store ``report`` as the ``as_of`` partition of a history table, replacing only
    that partition; returns the stored rows of that partition."""
    folder = versions.replace(spark, report, path, f"as_of={as_of}")
    stored = spark.read.schema(report.schema).parquet(folder)
    return stored.select(F.lit(str(as_of)).cast("date").alias("as_of"), *report.columns)


def refresh_tables(spark: SparkSession, builders: dict[str, Callable[[], DataFrame]], location: str) -> DataFrame:
    """Recompute each named result and replace its table under ``location``; returns
    one row per table with its stored row count."""
    out = None
    for name, build in builders.items():
        stored = replace_table(spark, build(), f"{location}/{name}")
        part = stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = part if out is None else out.unionByName(part)
    return out
