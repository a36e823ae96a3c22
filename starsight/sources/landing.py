"""Parsing raw CSV landing lines into typed rows, and rejecting malformed ones.

The input holds one row per physical line of each landed file (``file_name``,
``line_number``, ``line``).  A file's entity is named by its prefix (``customers_``,
``products_``, ``sales_``).  Line 1 of every file is its header and is skipped; one
trailing carriage return is removed and lines left empty are ignored.  A data line
splits at every comma, with no quote handling, and is good when it has exactly as many
fields as the entity has columns, every integer field is empty or an optional minus and
digits within the column's range, and every date field is empty or a real calendar
date written ``yyyy-MM-dd``.  Empty fields become NULL and text is kept exactly.

Everything is a narrow per-line projection of built-in functions: parsing never
shuffles, and good and bad lines come from the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight import schema

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


@dataclass(frozen=True)
class Layout:
    """Column layout of one entity's files: its schema and each integer column's range."""

    entity: str
    table: str
    schema: T.StructType
    ranges: dict

    @property
    def prefix(self) -> str:
        return f"{self.entity}_"

    @property
    def width(self) -> int:
        return len(self.schema.fields)


def _ranges(struct: T.StructType, overrides: dict | None = None) -> dict:
    out = {}
    for f in struct.fields:
        if isinstance(f.dataType, T.LongType):
            out[f.name] = INT64
        elif isinstance(f.dataType, (T.IntegerType, T.ShortType)):
            out[f.name] = INT32
    out.update(overrides or {})
    return out


LAYOUTS = {
    "customers": Layout("customers", "dim_customers", schema.CUSTOMERS, _ranges(schema.CUSTOMERS)),
    "products": Layout("products", "dim_products", schema.PRODUCTS, _ranges(schema.PRODUCTS)),
    # Quantity is an unsigned byte in the source system: 0 to 255.
    "sales": Layout("sales", "fact_sales", schema.SALES_FILE, _ranges(schema.SALES_FILE, {"quantity": (0, 255)})),
}


def entity_of(file_name: Column) -> Column:
    """The entity a landed file feeds, from its name's prefix; NULL when none."""
    expr = F.lit(None).cast("string")
    for name, layout in LAYOUTS.items():
        expr = F.when(file_name.startswith(layout.prefix), F.lit(name)).otherwise(expr)
    return expr


def without_trailing_cr(line: Column) -> Column:
    """The line with one trailing carriage return removed."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _field_problem(name: str, dtype: T.DataType, raw: Column, layout: Layout) -> Column:
    """A short reason when a non-empty field breaks its column's type, else NULL."""
    if name in layout.ranges:
        lo, hi = layout.ranges[name]
        value = raw.try_cast("decimal(38,0)")
        ok = raw.rlike(r"\A-?[0-9]+\z") & value.isNotNull() & value.between(F.lit(lo), F.lit(hi))
        return F.when(~ok, F.lit(f"bad integer in {name}"))
    if isinstance(dtype, T.DateType):
        ok = raw.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).isNotNull()
        return F.when(~ok, F.lit(f"bad date in {name}"))
    return F.lit(None).cast("string")


def _typed(name: str, dtype: T.DataType, raw: Column) -> Column:
    if isinstance(dtype, T.DateType):
        value = F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")).cast("date")
    elif isinstance(dtype, T.StringType):
        value = raw
    else:
        value = raw.try_cast(dtype)
    return F.when(raw != "", value).alias(name)


def data_lines(landing: DataFrame, layout: Layout) -> DataFrame:
    """The entity's data lines: past line 1, trailing CR removed, empty ones dropped."""
    return (
        landing.where(F.col("file_name").startswith(layout.prefix) & (F.col("line_number") > 1))
        .withColumn("text", without_trailing_cr(F.col("line")))
        .where(F.col("text") != "")
    )


def parse_lines(landing: DataFrame, entity: str) -> DataFrame:
    """Every data line of the entity with its typed columns and ``reason``, which is
    NULL for good lines and a short text for bad ones."""
    layout = LAYOUTS[entity]
    lines = data_lines(landing, layout).withColumn("fields", F.split(F.col("text"), ",", -1))
    raw = {f.name: F.get(F.col("fields"), i) for i, f in enumerate(layout.schema.fields)}
    count = F.size(F.col("fields"))
    problems = [
        F.when(raw[f.name] != "", _field_problem(f.name, f.dataType, raw[f.name], layout))
        for f in layout.schema.fields
    ]
    reason = F.when(
        count != layout.width,
        F.format_string(f"expected {layout.width} fields, found %d", count),
    ).otherwise(F.coalesce(*problems))
    return lines.select(
        "file_name",
        "line_number",
        "line",
        F.lit(entity).alias("entity"),
        reason.alias("reason"),
        *[_typed(f.name, f.dataType, raw[f.name]) for f in layout.schema.fields],
    )


def good_rows(landing: DataFrame, entity: str) -> DataFrame:
    """Typed rows of the entity's good lines, in the table's column order, repeats kept."""
    layout = LAYOUTS[entity]
    return parse_lines(landing, entity).where(F.col("reason").isNull()).select(*layout.schema.fieldNames())


def good_rows_with_position(landing: DataFrame, entity: str) -> DataFrame:
    """Good rows with the file name and line number they came from."""
    layout = LAYOUTS[entity]
    return (
        parse_lines(landing, entity)
        .where(F.col("reason").isNull())
        .select("file_name", "line_number", *layout.schema.fieldNames())
    )


def rejected_lines(landing: DataFrame) -> DataFrame:
    """Every bad data line of the three entities: file, position, line as stored,
    entity and reason."""
    out = None
    for entity in LAYOUTS:
        bad = parse_lines(landing, entity).where(F.col("reason").isNotNull()).select(
            "file_name", "line_number", "line", "entity", "reason"
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def landing_file_summary(landing: DataFrame) -> DataFrame:
    """Per landed file: entity, data lines, good and bad lines, and whether any line
    ends in a carriage return.  Files of no known entity get NULL good and bad counts."""
    files = landing.groupBy("file_name").agg(
        F.bool_or(F.col("line").endswith("\r")).alias("has_crlf"),
        F.count(F.when((F.col("line_number") > 1) & (without_trailing_cr(F.col("line")) != ""), True)).alias(
            "data_lines"
        ),
    )
    verdicts = None
    for entity in LAYOUTS:
        part = parse_lines(landing, entity).select("file_name", F.col("reason").isNull().alias("good"))
        verdicts = part if verdicts is None else verdicts.unionByName(part)
    counts = verdicts.groupBy("file_name").agg(
        F.count(F.when(F.col("good"), True)).alias("good_lines"),
        F.count(F.when(~F.col("good"), True)).alias("bad_lines"),
    )
    entity = entity_of(F.col("file_name"))
    return files.join(counts, "file_name", "left").select(
        "file_name",
        entity.alias("entity"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        F.when(entity.isNotNull(), F.coalesce(F.col("good_lines"), F.lit(0))).cast("bigint").alias("good_lines"),
        F.when(entity.isNotNull(), F.coalesce(F.col("bad_lines"), F.lit(0))).cast("bigint").alias("bad_lines"),
        "has_crlf",
    )


def latest_versions(landing: DataFrame, entity: str, key: str) -> DataFrame:
    """For each non-NULL key among the entity's good lines, the values of its latest
    line: latest by the eight-digit date after the prefix in the file name, then by
    file name, then by line number.

    Uses ``max_by`` rather than a ranking window, so partial aggregation keeps a key
    that recurs in many files from piling up in one task.
    """
    layout = LAYOUTS[entity]
    rows = good_rows_with_position(landing, entity).where(F.col(key).isNotNull())
    order = F.struct(
        F.regexp_extract(F.col("file_name"), f"^{layout.prefix}([0-9]{{8}})", 1).alias("file_date"),
        F.col("file_name"),
        F.col("line_number"),
    )
    columns = layout.schema.fieldNames()
    return (
        rows.groupBy(key)
        .agg(F.max_by(F.struct(*columns), order).alias("v"))
        .select(*[F.col(f"v.{c}").alias(c) for c in columns])
    )


def merge_by_key(current: DataFrame, landing: DataFrame, entity: str, key: str) -> DataFrame:
    """Upsert: one row per key found in good landing lines (its latest version), and
    every current row whose key is in none of them, repeats and NULL keys included."""
    latest = latest_versions(landing, entity, key)
    kept = current.join(latest.select(key), key, "left_anti")
    return kept.select(*LAYOUTS[entity].schema.fieldNames()).unionByName(latest)


# Reference SQL (DuckDB) for the loads, written out from the layouts above.
def _duck_field_ok(i: int, f: T.StructField, layout: Layout) -> str:
    raw = f"f[{i + 1}]"
    if f.name in layout.ranges:
        lo, hi = layout.ranges[f.name]
        return f"({raw} = '' OR (regexp_full_match({raw}, '-?[0-9]+') AND TRY_CAST({raw} AS HUGEINT) BETWEEN {lo} AND {hi}))"
    if isinstance(f.dataType, T.DateType):
        return f"({raw} = '' OR (regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({raw}, '%Y-%m-%d') IS NOT NULL))"
    return "TRUE"


def _duck_value(i: int, f: T.StructField) -> str:
    raw = f"f[{i + 1}]"
    duck_type = {
        T.LongType: "BIGINT",
        T.IntegerType: "INTEGER",
        T.ShortType: "SMALLINT",
        T.DateType: "DATE",
        T.StringType: "VARCHAR",
    }[type(f.dataType)]
    return f"CAST(NULLIF({raw}, '') AS {duck_type}) AS {f.name}"


def _duck_parsed(layout: Layout) -> str:
    checks = " AND ".join(_duck_field_ok(i, f, layout) for i, f in enumerate(layout.schema.fields))
    return f"""
  SELECT file_name, line_number, line, f, len(f) = {layout.width} AND {checks} AS good
  FROM (SELECT file_name, line_number, line, string_split(text, ',') AS f
        FROM (SELECT *, CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END AS text
              FROM landing_lines WHERE starts_with(file_name, '{layout.prefix}') AND line_number > 1)
        WHERE text <> '')"""


def _duck_load_sql(entity: str) -> str:
    layout = LAYOUTS[entity]
    values = ", ".join(_duck_value(i, f) for i, f in enumerate(layout.schema.fields))
    return f"SELECT {values} FROM ({_duck_parsed(layout)}) WHERE good"


def good_lines_sql(entity: str) -> str:
    """The entity's good lines with their file name and line number."""
    layout = LAYOUTS[entity]
    values = ", ".join(_duck_value(i, f) for i, f in enumerate(layout.schema.fields))
    return f"SELECT file_name, line_number, {values} FROM ({_duck_parsed(layout)}) WHERE good"


LOAD_CUSTOMERS_CSV_SQL = _duck_load_sql("customers")
LOAD_PRODUCTS_CSV_SQL = _duck_load_sql("products")
LOAD_SALES_CSV_SQL = _duck_load_sql("sales")

LANDING_FILE_SUMMARY_SQL = (
    "WITH verdicts AS ("
    + " UNION ALL ".join(f"SELECT file_name, good FROM ({_duck_parsed(layout)})" for layout in LAYOUTS.values())
    + """),
files AS (
  SELECT file_name, bool_or(right(line, 1) = chr(13)) AS has_crlf,
         count(*) FILTER (WHERE line_number > 1
                          AND (CASE WHEN right(line, 1) = chr(13) THEN left(line, length(line) - 1) ELSE line END) <> '') AS data_lines
  FROM landing_lines GROUP BY file_name)
SELECT f.file_name,
       CASE WHEN starts_with(f.file_name, 'customers_') THEN 'customers'
            WHEN starts_with(f.file_name, 'products_') THEN 'products'
            WHEN starts_with(f.file_name, 'sales_') THEN 'sales' END AS entity,
       CAST(f.data_lines AS BIGINT) AS data_lines,
       CAST(CASE WHEN starts_with(f.file_name, 'customers_') OR starts_with(f.file_name, 'products_') OR starts_with(f.file_name, 'sales_')
            THEN (SELECT count(*) FROM verdicts v WHERE v.file_name = f.file_name AND v.good) END AS BIGINT) AS good_lines,
       CAST(CASE WHEN starts_with(f.file_name, 'customers_') OR starts_with(f.file_name, 'products_') OR starts_with(f.file_name, 'sales_')
            THEN (SELECT count(*) FROM verdicts v WHERE v.file_name = f.file_name AND NOT v.good) END AS BIGINT) AS bad_lines,
       f.has_crlf
FROM files f
"""
)


def _duck_merge_sql(entity: str, key: str, table: str) -> str:
    layout = LAYOUTS[entity]
    values = ", ".join(_duck_value(i, f) for i, f in enumerate(layout.schema.fields))
    columns = ", ".join(layout.schema.fieldNames())
    return f"""
WITH good AS (SELECT file_name, line_number, {values} FROM ({_duck_parsed(layout)}) WHERE good),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key}
             ORDER BY regexp_extract(file_name, '^{layout.prefix}([0-9]{{8}})', 1) DESC, file_name DESC, line_number DESC) AS rn
  FROM good WHERE {key} IS NOT NULL)
SELECT {columns} FROM ranked WHERE rn = 1
UNION ALL
SELECT {columns} FROM {table} WHERE {key} IS NULL OR {key} NOT IN (SELECT {key} FROM ranked)
"""


MERGE_CUSTOMER_FILES_SQL = _duck_merge_sql("customers", "customer_key", "dim_customers")
MERGE_PRODUCT_FILES_SQL = _duck_merge_sql("products", "product_key", "dim_products")

LOAD_WAREHOUSE_SQL = " UNION ALL ".join(
    f"SELECT '{layout.table}' AS table_name, CAST(count(*) FILTER (WHERE good) AS BIGINT) AS rows_loaded, "
    f"CAST(count(*) FILTER (WHERE NOT good) AS BIGINT) AS rows_rejected FROM ({_duck_parsed(layout)})"
    for layout in LAYOUTS.values()
)
