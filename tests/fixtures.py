"""Small hand-made star-schema tables for edge cases.

All values are invented for the tests.  Columns not given are NULL.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starsight import schema

EDGE_CUSTOMERS = """customer_key,customer_number,first_name,last_name,birthdate
1,C1,Ana,Ruiz,1994-12-31
2,C2,Bo,,1995-01-01
3,C3,Cy,Okoye,
4,C4,Di,Sato,1975-06-15
5,C5,Eli,Voss,1965-03-03
6,C6,Fay,Wu,1964-12-31
7,C7,Gus,Ames,1980-01-01
8,C8,Hal,Berg,1980-01-01
"""

EDGE_PRODUCTS = """product_key,product_id,product_name,category,subcategory,cost
1,3,Alpha,Bikes,Road,1000
2,4,Beta,Bikes,Road,500
3,103,Gamma,Gear,Caps,100
4,104,Delta,,,99
5,105,Alpha,Bikes,Road,1001
6,106,Unsold,Gear,Caps,
"""

EDGE_SALES = """order_number,product_key,customer_key,order_date,sales_amount,quantity,price
O1,1,1,2012-01-31,5000,1,5000
O2,5,1,2013-01-01,1,1,1
O3,2,2,2012-01-15,2000,2,1000
O3,3,2,2012-01-15,1000,200,5
O4,2,2,2013-01-15,2000,2,1000
O5,3,3,2012-12-31,100,1,100
O6,3,3,2014-01-01,101,1,101
O7,4,4,2013-06-10,300,3,100
O8,1,5,2013-06-20,45000,9,5000
O9,4,6,2013-06-01,-3,1,-3
O10,4,6,2013-06-30,-4,1,-4
O11,3,7,,4800,1,4800
O12,2,98,2013-06-05,6000,6,1000
O12,4,98,2013-06-05,3707,1,3707
O13,77,99,2013-08-05,,1,
"""


def _convert(value: str, dtype: T.DataType):
    if value == "":
        return None
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(value)
    if isinstance(dtype, T.TimestampNTZType):
        return dt.datetime.fromisoformat(value)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return int(value)
    return value


def table(spark: SparkSession, text: str, struct: T.StructType) -> DataFrame:
    """A DataFrame of ``struct`` from CSV text naming some of its columns."""
    reader = csv.DictReader(io.StringIO(text))
    types = {f.name: f.dataType for f in struct.fields}
    rows = [
        tuple(_convert(rec[f.name], types[f.name]) if f.name in rec else None for f in struct.fields) for rec in reader
    ]
    return spark.createDataFrame(rows, struct)


def expected(text: str, columns_types: dict) -> list[tuple]:
    """Rows of an expected-result CSV block, typed like the result columns."""
    out = []
    for rec in csv.DictReader(io.StringIO(text)):
        out.append(tuple(_convert(rec[c], t) if t is not None else rec[c] for c, t in columns_types.items()))
    return out


def edge_tables(spark: SparkSession):
    return (
        table(spark, EDGE_SALES, schema.SALES),
        table(spark, EDGE_CUSTOMERS, schema.CUSTOMERS),
        table(spark, EDGE_PRODUCTS, schema.PRODUCTS),
    )
