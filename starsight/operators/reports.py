"""Customer and product KPI reports.

The customer report groups by dimension attributes (key, number, name, age), with all
unmatched order lines collapsed into one row.  The order lines are read once and reduced
to distinct orders and products per customer key; keys without a customer row then merge
into one, and only per-customer figures meet the customer table's attributes, with
repeated customer rows multiplying the sums.

The product reports group by product attributes, so products with equal attributes
merge; the product table is small enough to broadcast and is joined per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import (
    age_band,
    as_date,
    customer_name,
    customer_segment,
    guarded_div,
    month_boundaries,
    product_segment,
    year_boundaries,
)
from starsight.operators.common import dated, join_products, times, within

CUSTOMER_REPORT_COLUMNS = [
    "customer_key",
    "customer_number",
    "customer_name",
    "age",
    "age_bin",
    "lifespan",
    "customer_segment",
    "total_orders",
    "total_sales",
    "total_products",
    "last_order_date",
    "recency",
    "avg_order_value",
    "avg_monthly_sales",
    "total_quantity",
]

_LINE_COLUMNS = ["customer_key", "order_number", "product_key", "order_date", "sales_amount", "quantity"]


def customer_state(lines: DataFrame) -> DataFrame:
    """Mergeable per-customer state of dated lines: one row per (customer_key, kind,
    value), where kind 'order' rows carry an order number with that order's sums and
    dates, and kind 'product' rows a product key.

    Distinct orders and products of any set of customers are then plain row counts (or
    distinct counts across customers), and two states merge by regrouping, which lets
    batch, streaming and incremental runs share one roll-up.  Each line expands into
    two rows in one scan, the same work Spark's own rewrite of two distinct counts does.
    """
    return regroup_customer_state(customer_state_rows(lines))


def customer_state_rows(lines: DataFrame) -> DataFrame:
    """The rows that dated lines add to a customer state, not yet regrouped."""
    return lines.select(
        "customer_key",
        F.inline(
            F.array(
                F.struct(
                    F.lit("order").alias("kind"),
                    F.col("order_number").alias("value"),
                    F.col("sales_amount").cast("bigint").alias("sales"),
                    F.col("quantity").cast("bigint").alias("quantity"),
                    F.col("order_date").alias("first_order_date"),
                    F.col("order_date").alias("last_order_date"),
                ),
                F.struct(
                    F.lit("product").alias("kind"),
                    F.col("product_key").cast("string").alias("value"),
                    F.lit(None).cast("bigint").alias("sales"),
                    F.lit(None).cast("bigint").alias("quantity"),
                    F.lit(None).cast("date").alias("first_order_date"),
                    F.lit(None).cast("date").alias("last_order_date"),
                ),
            )
        ),
    )


def regroup_customer_state(state: DataFrame) -> DataFrame:
    """Collapse state rows (or the union of several states) to one row per
    (customer_key, kind, value)."""
    return state.groupBy("customer_key", "kind", "value").agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def _figures_of_state(state: DataFrame) -> DataFrame:
    def count_kind(kind: str):
        return F.count(F.when(F.col("kind") == kind, F.col("value")))

    return state.groupBy("customer_key").agg(
        count_kind("order").alias("total_orders"),
        F.sum("sales").cast("bigint").alias("total_sales"),
        count_kind("product").alias("total_products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def customer_figures_from_state(state: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Per report row (customer key, number, name, age): distinct orders and products,
    sums, first and last order dates, from a regrouped customer state."""
    clock = as_date(as_of)
    dim = (
        customers.where(F.col("customer_key").isNotNull())
        .select(
            "customer_key",
            "customer_number",
            customer_name(F.col("first_name"), F.col("last_name")).alias("customer_name"),
            year_boundaries(F.col("birthdate"), clock).alias("age"),
        )
        .groupBy("customer_key", "customer_number", "customer_name", "age")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # Lines without a customer row share one report row, so their state is merged under a
    # NULL key and an order or product that several of them name counts once.
    known = dim.select("customer_key", F.lit(True).alias("known")).distinct()
    named = state.join(known, "customer_key", "left")
    named = named.withColumn("customer_key", F.when(F.col("known"), F.col("customer_key"))).drop("known")
    rows = _figures_of_state(regroup_customer_state(named)).join(dim, "customer_key", "left")
    return rows.withColumn("copies", F.coalesce("copies", F.lit(1))).select(
        "customer_key",
        "customer_number",
        F.coalesce("customer_name", F.lit(" ")).alias("customer_name"),
        "age",
        "total_orders",
        times("total_sales").alias("total_sales"),
        "total_products",
        times("total_quantity").alias("total_quantity"),
        "first_order_date",
        "last_order_date",
    )


def customer_report_figures(lines: DataFrame, customers: DataFrame, as_of=None) -> DataFrame:
    """Report figures of the given dated lines (see :func:`customer_state`)."""
    return customer_figures_from_state(customer_state(lines.select(*_LINE_COLUMNS)), customers, as_of)


def customer_kpis(figures: DataFrame, as_of=None, min_months: int = 12, vip_spend: int = 5000, as_written: bool = False) -> DataFrame:
    """Derives bands, segment, lifespan, recency and averages from report figures."""
    clock = as_date(as_of)
    lifespan = month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    out = figures.withColumn("lifespan", lifespan).select(
        "customer_key",
        "customer_number",
        "customer_name",
        "age",
        age_band(F.col("age")).alias("age_bin"),
        "lifespan",
        customer_segment(F.col("lifespan"), F.col("total_sales"), min_months, vip_spend, as_written).alias(
            "customer_segment"
        ),
        "total_orders",
        "total_sales",
        "total_products",
        "last_order_date",
        month_boundaries(F.col("last_order_date"), clock).alias("recency"),
        guarded_div(F.col("total_sales"), F.col("total_orders"), F.lit(0)).alias("avg_order_value"),
        guarded_div(F.col("total_sales"), F.col("lifespan"), F.col("total_sales")).alias("avg_monthly_sales"),
        "total_quantity",
    )
    return out.drop("total_quantity") if as_written else out


def customer_report(
    sales: DataFrame,
    customers: DataFrame,
    as_of=None,
    min_months: int = 12,
    vip_spend: int = 5000,
    as_written: bool = False,
    start=None,
    end=None,
) -> DataFrame:
    """One KPI row per buying customer as of ``as_of`` (default today).

    Dated lines are left-matched to customers; the key, number, name and age come from
    the customer table, and all unmatched lines form one row with a NULL key and the
    name ' '.  ``as_written`` applies the literal segment rule (Regular for lifespans of
    at most ``min_months``) and leaves out ``total_quantity``.  ``start`` and ``end``
    restrict the lines to a period of order dates.
    """
    figures = customer_report_figures(within(sales, start, end), customers, as_of)
    return customer_kpis(figures, as_of, min_months, vip_spend, as_written)


def win_back_list(report: DataFrame, months: int = 6) -> DataFrame:
    """Registered buyers whose last order lies more than ``months`` month boundaries
    before the report's close date, most valuable first, for win-back campaigns: the
    customer-report rows of such customers (the unmatched-lines row is not a customer)
    with their recency, segment and value."""
    return (
        report.where(F.col("customer_key").isNotNull() & (F.col("recency") > months))
        .select(
            "customer_key",
            "customer_number",
            "customer_name",
            "customer_segment",
            "last_order_date",
            "recency",
            "total_orders",
            "total_sales",
            "avg_order_value",
        )
        .orderBy(F.col("total_sales").desc_nulls_last(), "customer_key")
    )


PRODUCT_GROUP = ["product_name", "category", "subcategory"]


def _product_lines(sales: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    lines = within(sales, start, end).select(
        "product_key", "customer_key", "order_number", "order_date", "sales_amount", "quantity"
    )
    return join_products(lines, products, PRODUCT_GROUP + ["cost"])


def product_groups(products: DataFrame, keys: list[str]) -> DataFrame:
    """Each catalogue row with a compact group id shared by all rows with equal
    ``keys`` (NULLs equal): ``group_hash``, a 64-bit hash of the attributes, and
    ``group_rank``, the attribute tuple's dense rank among tuples with that hash, which
    keeps the id exact should two tuples ever share a hash.  Both are deterministic, so
    every use of the mapping agrees, and the ranking window is partitioned by the hash,
    so it never gathers the catalogue into one task."""
    order = [F.col(c).asc_nulls_first() for c in keys]
    return (
        products.where(F.col("product_key").isNotNull())
        .select("product_key", *dict.fromkeys(keys + ["cost"]))
        .withColumn("group_hash", F.xxhash64(*[F.col(c) for c in keys]))
        .withColumn("group_rank", F.dense_rank().over(Window.partitionBy("group_hash").orderBy(*order)))
    )


def _product_figures(
    sales: DataFrame, products: DataFrame, keys: list[str], start=None, end=None, approximate: bool = False
) -> DataFrame:
    """Figures per product group.  Lines are joined to a (product_key, group id, cost)
    mapping and aggregated on the numeric group id, so the shuffles carry two numbers
    instead of the group's text attributes, which are joined back to the aggregated
    rows from the catalogue."""
    mapping = product_groups(products, keys)
    lines = within(sales, start, end).select(
        "product_key", "customer_key", "order_number", "order_date", "sales_amount", "quantity"
    )
    group = ["group_hash", "group_rank"]
    joined = lines.join(mapping.select("product_key", *group, F.col("cost").alias("line_cost")), "product_key")
    if approximate:
        from starsight.operators.trends import HLL_LG_K

        customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", HLL_LG_K)).cast("bigint")
        orders = F.hll_sketch_estimate(F.hll_sketch_agg("order_number", HLL_LG_K)).cast("bigint")
    else:
        customers = F.countDistinct("customer_key")
        orders = F.countDistinct("order_number")
    figures = joined.groupBy(*group).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        customers.alias("total_customers"),
        orders.alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("line_cost").cast("bigint").alias("total_cost"),
    )
    attributes = mapping.select(*group, *keys).distinct()
    return figures.join(attributes, group).drop(*group)


def unit_cost_figures(sales: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Figures per sold product group (name, category, subcategory, unit cost), which the
    unit-cost product report and :func:`multi_date_products` are made of."""
    return _product_figures(sales, products, PRODUCT_GROUP + ["cost"], start, end)


def multi_date_products(sales: DataFrame, products: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """Data check: product groups (name, category, subcategory, unit cost) sold on more
    than one distinct date, with first and last dates and totals.  ``figures`` are those of
    :func:`unit_cost_figures` if a job has them already."""
    figures = figures or unit_cost_figures(sales, products)
    return figures.where(F.col("first_order_date") != F.col("last_order_date")).select(
        *PRODUCT_GROUP,
        "cost",
        "first_order_date",
        "last_order_date",
        "total_customers",
        "total_orders",
        "total_quantity",
        "total_sales",
    )


def product_state_rows(sales: DataFrame) -> DataFrame:
    """The rows that lines add to the mergeable product state, not yet regrouped: (product_key,
    kind, value), where kind 'order' names an order, kind 'customer' a customer key, and kind
    'total' carries sums and dates.  Kept per product key, the state stays valid when products
    are renamed."""
    nothing = [F.lit(None).cast(t).alias(c) for c, t in _TOTALS.items()]
    return dated(sales).where("product_key is not null").select(
        "product_key",
        F.inline(
            F.array(
                F.struct(F.lit("order").alias("kind"), F.col("order_number").alias("value"), *nothing),
                F.struct(F.lit("customer").alias("kind"), F.col("customer_key").cast("string").alias("value"), *nothing),
                F.struct(
                    F.lit("total").alias("kind"),
                    F.lit(None).cast("string").alias("value"),
                    F.col("sales_amount").cast("bigint").alias("sales"),
                    F.col("quantity").cast("bigint").alias("quantity"),
                    F.col("order_date").alias("first_order_date"),
                    F.col("order_date").alias("last_order_date"),
                ),
            )
        ),
    )


_TOTALS = {"sales": "bigint", "quantity": "bigint", "first_order_date": "date", "last_order_date": "date"}


def regroup_product_state(state: DataFrame, *by: str) -> DataFrame:
    """Collapse state rows (or the union of several states) to one row per product key, or
    per group ``by``, kind and value."""
    return state.groupBy(*(by or ["product_key"]), "kind", "value").agg(
        F.sum("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
    )


def product_report_from_state(state: DataFrame, products: DataFrame, as_of=None, high: int = 50000, mid: int = 10000) -> DataFrame:
    """The unit-cost product report from product state rows, regrouped or not, by the
    catalogue as it stands."""
    keys, group = [*PRODUCT_GROUP, "cost"], ["group_hash", "group_rank"]
    mapping = product_groups(products, keys)
    joined = state.join(mapping.select("product_key", *group), "product_key")
    figures = regroup_product_state(joined, *group).groupBy(*group).agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.count(F.when(F.col("kind") == "customer", F.col("value"))).alias("total_customers"),
        F.count(F.when(F.col("kind") == "order", F.col("value"))).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales").cast("bigint").alias("total_sales"),
    )
    figures = figures.join(mapping.select(*group, *keys).distinct(), group).drop(*group)
    return _product_kpis(figures, "cost", as_of, high, mid, False)


def _product_kpis(figures: DataFrame, cost_column: str, as_of, high: int, mid: int, as_written: bool) -> DataFrame:
    clock = as_date(as_of)
    sub = F.col("total_customers").alias("subcategory") if as_written else F.col("subcategory")
    return figures.withColumn(
        "lifespan", month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    ).select(
        "product_name",
        "category",
        "total_customers",
        sub,
        cost_column,
        "first_order_date",
        "last_order_date",
        "lifespan",
        month_boundaries(F.col("last_order_date"), clock).alias("recency"),
        product_segment(F.col("total_sales"), high, mid).alias("product_segment"),
        guarded_div(F.col("total_sales"), F.col("total_orders"), F.lit(0)).alias("avg_order_revenue"),
        guarded_div(F.col("total_sales"), F.col("lifespan"), F.col("total_sales")).alias("avg_monthly_revenue"),
        "total_orders",
        "total_quantity",
        "total_sales",
    )


def product_report_total_cost(
    sales: DataFrame, products: DataFrame, as_of=None, high: int = 50000, mid: int = 10000, as_written: bool = False
) -> DataFrame:
    """One KPI row per sold product group (name, category, subcategory) with the unit
    cost summed once per line.  ``as_written`` repeats the customer count in the
    subcategory column, as the original report does."""
    figures = _product_figures(sales, products, PRODUCT_GROUP)
    return _product_kpis(figures, "total_cost", as_of, high, mid, as_written)


def product_report(
    sales: DataFrame,
    products: DataFrame,
    as_of=None,
    high: int = 50000,
    mid: int = 10000,
    as_written: bool = False,
    start=None,
    end=None,
    figures: DataFrame | None = None,
) -> DataFrame:
    """One KPI row per sold product group (name, category, subcategory, unit cost).
    ``start`` and ``end`` restrict the lines to a period of order dates.  ``figures`` are those
    of :func:`unit_cost_figures` if a job has them already."""
    figures = figures or unit_cost_figures(sales, products, start, end)
    return _product_kpis(figures, "cost", as_of, high, mid, as_written)


def approx_product_report(sales: DataFrame, products: DataFrame, as_of=None, high: int = 50000, mid: int = 10000) -> DataFrame:
    """The unit-cost product report with sketch-estimated distinct customers and orders;
    dates, sums and the segment stay exact."""
    figures = _product_figures(sales, products, PRODUCT_GROUP + ["cost"], approximate=True)
    clock = as_date(as_of)
    return figures.withColumn(
        "lifespan", month_boundaries(F.col("first_order_date"), F.col("last_order_date"))
    ).select(
        *PRODUCT_GROUP,
        "cost",
        "total_customers",
        "total_orders",
        "first_order_date",
        "last_order_date",
        "lifespan",
        month_boundaries(F.col("last_order_date"), clock).alias("recency"),
        product_segment(F.col("total_sales"), high, mid).alias("product_segment"),
        guarded_div(F.col("total_sales"), F.col("total_orders"), F.lit(0)).alias("avg_order_revenue"),
        "total_quantity",
        "total_sales",
    )


# Reference SQL (DuckDB) for the reports, with as_of 2025-01-01.  It joins every line
# and groups by dimension attributes directly, which is the plain reading of the rules.
_CUSTOMER_REPORT_SQL = """
WITH base AS (
  SELECT f.order_number, f.product_key, f.order_date, f.sales_amount, f.quantity,
         c.customer_key, c.customer_number,
         concat(c.first_name, ' ', c.last_name) AS customer_name,
         CAST(date_diff('year', c.birthdate, DATE '2025-01-01') AS INTEGER) AS age
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL {period}),
agg AS (
  SELECT customer_key, customer_number, customer_name, age,
         CAST(count(DISTINCT order_number) AS BIGINT) AS total_orders,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales,
         CAST(count(DISTINCT product_key) AS BIGINT) AS total_products,
         CAST(sum(quantity) AS BIGINT) AS total_quantity,
         max(order_date) AS last_order_date,
         CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS lifespan
  FROM base GROUP BY 1, 2, 3, 4)
SELECT customer_key, customer_number, customer_name, age,
       CASE WHEN age < 20 THEN '<20' WHEN age BETWEEN 20 AND 29 THEN '20-29'
            WHEN age BETWEEN 30 AND 39 THEN '30-39' WHEN age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '>=50' END AS age_bin,
       lifespan,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP'
            WHEN lifespan {regular} 12 AND total_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       total_orders, total_sales, total_products, last_order_date,
       CAST(date_diff('month', last_order_date, DATE '2025-01-01') AS INTEGER) AS recency,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN lifespan = 0 THEN total_sales ELSE total_sales // lifespan END AS BIGINT) AS avg_monthly_sales
       {quantity}
FROM agg
"""

CUSTOMER_REPORT_SQL = _CUSTOMER_REPORT_SQL.format(period="", regular=">=", quantity=", total_quantity")
CUSTOMER_REPORT_AS_WRITTEN_SQL = _CUSTOMER_REPORT_SQL.format(period="", regular="<=", quantity="")
CUSTOMER_REPORT_FOR_PERIOD_SQL = _CUSTOMER_REPORT_SQL.format(
    period="AND f.order_date BETWEEN DATE '2024-05-01' AND DATE '2024-12-31'", regular=">=", quantity=", total_quantity"
)

_PRODUCT_FIGURES_SQL = """
WITH agg AS (
  SELECT p.product_name, p.category, p.subcategory, {cost_key}
         min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
         CAST(count(DISTINCT f.customer_key) AS BIGINT) AS total_customers,
         CAST(count(DISTINCT f.order_number) AS BIGINT) AS total_orders,
         CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
         {cost_sum}
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL {period}
  GROUP BY ALL)
"""

_PRODUCT_REPORT_SQL = (
    _PRODUCT_FIGURES_SQL
    + """
SELECT product_name, category, total_customers, {sub} AS subcategory, {cost_out},
       first_order_date, last_order_date,
       CAST(date_diff('month', first_order_date, last_order_date) AS INTEGER) AS lifespan,
       CAST(date_diff('month', last_order_date, DATE '2025-01-01') AS INTEGER) AS recency,
       CASE WHEN total_sales > 50000 THEN 'High PerFormance'
            WHEN total_sales BETWEEN 10000 AND 50000 THEN 'Mid PerFormance'
            ELSE 'Low Performance' END AS product_segment,
       CAST(CASE WHEN total_orders = 0 THEN 0 ELSE total_sales // total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN date_diff('month', first_order_date, last_order_date) = 0 THEN total_sales
            ELSE total_sales // date_diff('month', first_order_date, last_order_date) END AS BIGINT) AS avg_monthly_revenue,
       total_orders, total_quantity, total_sales
FROM agg
"""
)

PRODUCT_REPORT_SQL = _PRODUCT_REPORT_SQL.format(cost_key="p.cost,", cost_sum="", period="", sub="subcategory", cost_out="cost")
PRODUCT_REPORT_AS_WRITTEN_SQL = _PRODUCT_REPORT_SQL.format(
    cost_key="p.cost,", cost_sum="", period="", sub="total_customers", cost_out="cost"
)
PRODUCT_REPORT_FOR_PERIOD_SQL = _PRODUCT_REPORT_SQL.format(
    cost_key="p.cost,",
    cost_sum="",
    period="AND f.order_date BETWEEN DATE '2024-05-01' AND DATE '2024-12-31'",
    sub="subcategory",
    cost_out="cost",
)
PRODUCT_REPORT_TOTAL_COST_SQL = _PRODUCT_REPORT_SQL.format(
    cost_key="", cost_sum=", CAST(sum(p.cost) AS BIGINT) AS total_cost", period="", sub="subcategory", cost_out="total_cost"
)
PRODUCT_REPORT_TOTAL_COST_AS_WRITTEN_SQL = _PRODUCT_REPORT_SQL.format(
    cost_key="", cost_sum=", CAST(sum(p.cost) AS BIGINT) AS total_cost", period="", sub="total_customers", cost_out="total_cost"
)

MULTI_DATE_PRODUCTS_SQL = (
    _PRODUCT_FIGURES_SQL.format(cost_key="p.cost,", cost_sum="", period="")
    + """
SELECT product_name, category, subcategory, cost, first_order_date, last_order_date,
       total_customers, total_orders, total_quantity, total_sales
FROM agg WHERE first_order_date <> last_order_date
"""
)

CUSTOMER_REPORT_SNAPSHOT_SQL = f"SELECT DATE '2025-01-01' AS as_of, * FROM ({CUSTOMER_REPORT_SQL})"

# Reference SQL (DuckDB): the win-back list at close date 2025-01-01, 6 months.
CUSTOMER_WIN_BACK_LIST_SQL = f"""
SELECT customer_key, customer_number, customer_name, customer_segment, last_order_date, recency,
       total_orders, total_sales, avg_order_value
FROM ({CUSTOMER_REPORT_SQL}) r
WHERE customer_key IS NOT NULL AND recency > 6
ORDER BY total_sales DESC NULLS LAST, customer_key
"""
