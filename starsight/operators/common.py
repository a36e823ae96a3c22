"""Building blocks shared by the analyses: the dated-line filter and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.functions import as_date


def dated(sales: DataFrame) -> DataFrame:
    """Order lines with an order date; every dated analysis starts here."""
    return sales.where(F.col("order_date").isNotNull())


def within(sales: DataFrame, start=None, end=None) -> DataFrame:
    """Dated lines with ``start <= order_date <= end``; an open end is unbounded."""
    out = dated(sales)
    if start is not None:
        out = out.where(F.col("order_date") >= as_date(start))
    if end is not None:
        out = out.where(F.col("order_date") <= as_date(end))
    return out


def join_products(lines: DataFrame, products: DataFrame, columns: list[str], on: str = "product_key") -> DataFrame:
    """Inner-join lines to product attributes.  A line matching k product rows appears
    k times; unmatched lines drop.  ``on='product_id'`` matches the line's product key
    against the catalogue's source-system number instead.  The planner broadcasts a small
    catalogue by its measured size, and splits hot products of a shuffled one."""
    dim = products.where(F.col(on).isNotNull()).select(F.col(on).alias("product_key"), *columns)
    return lines.join(dim, "product_key")


def customer_copies(customers: DataFrame, *columns) -> DataFrame:
    """Customer rows grouped by key and the attributes an analysis needs, with the
    number of stored rows in ``copies``.

    Analyses aggregate the order lines to customer grain first and join this
    afterwards, multiplying sums by ``copies``: the same result as joining every line
    to every matching row, but the join sees one row per customer instead of every
    line, and a customer holding a third of all lines is just one row.
    """
    return (
        customers.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", *columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def product_copies(products: DataFrame, *columns) -> DataFrame:
    """Like :func:`customer_copies`, for catalogue rows."""
    return (
        products.where(F.col("product_key").isNotNull())
        .groupBy("product_key", *columns)
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def times(col: str, factor: str = "copies"):
    """``col`` multiplied by a row multiplicity, as bigint; NULL stays NULL."""
    return (F.col(col) * F.col(factor)).cast("bigint")
