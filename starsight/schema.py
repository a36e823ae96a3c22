"""Column layouts of the star schema.

The three warehouse tables are loaded by position, so the field order here is part of
the contract of every loader.  Keys are 64-bit; money is in whole currency units.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

# The nine columns that order-line files carry, in file order.
SALES_FILE = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.IntegerType()),
    ]
)

# The stored fact table adds the arrival time of each line's load batch.
SALES = T.StructType(SALES_FILE.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

LANDING_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
    "landing_lines": LANDING_LINES,
}

SALES_COLUMNS = [f.name for f in SALES.fields]
