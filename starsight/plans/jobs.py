"""One job per analysis over a folder of star-schema Parquet tables.

Each job takes ``(spark, folder)`` and returns the lazy result DataFrame, with the
standard run parameters below as defaults.  Reports are measured against a fixed
close date rather than the wall clock, so that a rerun of a job gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsight.operators import (
    basket,
    checks,
    clusters,
    cube,
    forecast,
    history,
    performance,
    recommendations,
    reports,
    repurchase,
    segments,
    timeliness,
    trends,
)
from starsight.plans import incremental, update, warehouse
from starsight.session import checkpoint_root, source_tag
from starsight.sources import landing as landing_files
from starsight.sources import read_star, read_table
from starsight.streaming import analyses as stream_analyses
from starsight.streaming import loads as stream_loads
from starsight.streaming import runtime

# Standard run parameters.
CLOSE_DATE = "2025-01-01"  # date that ages, recency and report snapshots are measured at
PERIOD_START = "2024-05-01"  # period of the period-restricted reports
PERIOD_END = "2024-12-31"
TOP_N = 5  # products listed per category
MIN_ORDERS = 5  # orders two products must share to count as bought together
GRACE_DAYS = 30  # days after a month closes that its lines still count as on time
REPURCHASE_CUTOFF = "2024-07-01"  # date from which repurchase scores look ahead
WIN_BACK_MONTHS = 6  # months without an order after which a customer is listed for win-back


# Trends.
def sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_year(read_star(spark, folder).sales)


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_month(read_star(spark, folder).sales)


def sales_by_period_label(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_period_label(read_star(spark, folder).sales)


def sales_by_period_label_as_written(spark: SparkSession, folder: str) -> DataFrame:
    return trends.sales_by_period_label(read_star(spark, folder).sales, as_written=True)


def monthly_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.monthly_running_sales(read_star(spark, folder).sales)


def yearly_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    return trends.yearly_running_sales(read_star(spark, folder).sales)


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_customers_by_month(read_star(spark, folder).sales)


def approx_customers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return trends.approx_customers_by_year(read_star(spark, folder).sales)


# Comparisons and shares.
def product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.product_yearly_performance(t.sales, t.products)


def product_yearly_performance_as_written(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.product_yearly_performance(t.sales, t.products, as_written=True)


def customer_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.customer_yearly_performance(t.sales, t.customers)


def category_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.category_share(t.sales, t.products)


def category_share_as_written(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.category_share(t.sales, t.products, as_written=True)


def category_yearly_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.category_yearly_share(t.sales, t.products)


def category_yearly_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.category_yearly_growth(t.sales, t.products)


def subcategory_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.subcategory_share(t.sales, t.products)


def monthly_running_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.monthly_running_sales_by_category(t.sales, t.products)


def product_line_yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.product_line_yearly_sales(t.sales, t.products)


def cost_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return performance.cost_band_sales(t.sales, t.products)


def top_products_by_category(spark: SparkSession, folder: str, top_n: int = TOP_N) -> DataFrame:
    t = read_star(spark, folder)
    return performance.top_products_by_category(t.sales, t.products, top_n)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by year, customer country and product category, with every subtotal."""
    t = read_star(spark, folder)
    return cube.sales_cube(t.sales, t.customers, t.products)


def monthly_profit_by_category(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return history.monthly_profit_by_category(t.sales, history.product_history(t.products, t.landing))


# Segments.
def product_cost_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.product_cost_segments(read_star(spark, folder).products)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.customer_segments(t.sales, t.customers)


def customer_segments_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.customer_segments_by_country(t.sales, t.customers)


def sales_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.sales_by_country_year(t.sales, t.customers)


def country_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.country_monthly_sales(t.sales, t.customers)


def age_bin_sales(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return segments.age_bin_sales(t.sales, t.customers, as_of)


def first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.first_order_cohorts(t.sales, t.customers)


def customer_retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.customer_retention_curve(t.sales, t.customers)


def new_and_returning_customers(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.new_and_returning_customers(t.sales, t.customers)


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.product_abc_classes(t.sales, t.products)


def customer_age_segment_matrix(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    return segments.customer_age_segment_matrix(customer_report(spark, folder, as_of))


def segment_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.segment_category_sales(t.sales, t.customers, t.products)


def product_segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return segments.product_segment_counts(t.sales, t.products)


# Reports.
def customer_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.customer_report(t.sales, t.customers, as_of)


def customer_report_as_written(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.customer_report(t.sales, t.customers, as_of, as_written=True)


def customer_report_for_period(
    spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END, as_of=CLOSE_DATE
) -> DataFrame:
    t = read_star(spark, folder)
    return reports.customer_report(t.sales, t.customers, as_of, start=start, end=end)


def customer_win_back_list(spark: SparkSession, folder: str, as_of=CLOSE_DATE, months: int = WIN_BACK_MONTHS) -> DataFrame:
    return reports.win_back_list(customer_report(spark, folder, as_of), months)


def multi_date_products(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return reports.multi_date_products(t.sales, t.products)


def product_report_total_cost(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.product_report_total_cost(t.sales, t.products, as_of)


def product_report_total_cost_as_written(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.product_report_total_cost(t.sales, t.products, as_of, as_written=True)


def product_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.product_report(t.sales, t.products, as_of)


def product_report_as_written(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.product_report(t.sales, t.products, as_of, as_written=True)


def product_report_for_period(
    spark: SparkSession, folder: str, start=PERIOD_START, end=PERIOD_END, as_of=CLOSE_DATE
) -> DataFrame:
    t = read_star(spark, folder)
    return reports.product_report(t.sales, t.products, as_of, start=start, end=end)


def approx_product_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    return reports.approx_product_report(t.sales, t.products, as_of)


# Data checks.
def shipping_performance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return timeliness.shipping_performance_by_month(read_star(spark, folder).sales)


def scan_table(spark: SparkSession, folder: str, name: str = "fact_sales") -> DataFrame:
    """Every row and column of one table, unchanged."""
    return read_table(spark, folder, name)


def orphan_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return checks.orphan_sales_lines(t.sales, t.customers, t.products)


def undated_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return checks.undated_sales_lines(read_star(spark, folder).sales)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return checks.duplicate_dimension_keys(t.customers, t.products, t.sales)


def mispriced_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return checks.mispriced_sales_lines(read_star(spark, folder).sales)


def replayed_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    return checks.replayed_sales_lines(read_star(spark, folder).sales)


def warehouse_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    t = read_star(spark, folder)
    return checks.warehouse_control_totals(t.sales, t.customers, t.products)


# Warehouse loads and publication.  Tables built from a source folder live under
# warehouse.default_location(spark, folder), registered in default_database(folder).
def _location(spark: SparkSession, folder: str) -> str:
    return warehouse.default_location(spark, folder)


def load_customers_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of dim_customers from the landing files; bad lines quarantined."""
    return warehouse.load_entity(spark, read_star(spark, folder).landing, "customers", _location(spark, folder))


def load_products_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of dim_products from the landing files; bad lines quarantined."""
    return warehouse.load_entity(spark, read_star(spark, folder).landing, "products", _location(spark, folder))


def load_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Full refresh of fact_sales from the landing files; bad lines quarantined."""
    return warehouse.load_entity(spark, read_star(spark, folder).landing, "sales", _location(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line the three loads reject, written to the quarantine table."""
    return warehouse.quarantine_bad_lines(spark, read_star(spark, folder).landing, _location(spark, folder))


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the folder's landing lines; rows loaded and rejected."""
    return warehouse.load_warehouse(
        spark, read_star(spark, folder).landing, warehouse.default_database(folder), _location(spark, folder)
    )


def landing_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return landing_files.landing_file_summary(read_star(spark, folder).landing)


def merge_customer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed customer lines into the folder's customer register."""
    t = read_star(spark, folder)
    path = f"{_location(spark, folder)}/merged/dim_customers"
    return warehouse.merge_files(spark, t.customers, t.landing, "customers", "customer_key", path)


def merge_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the landed product lines into the folder's product catalogue."""
    t = read_star(spark, folder)
    path = f"{_location(spark, folder)}/merged/dim_products"
    return warehouse.merge_files(spark, t.products, t.landing, "products", "product_key", path)


def product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dated versions of every product and return them."""
    t = read_star(spark, folder)
    path = f"{_location(spark, folder)}/product_history"
    return warehouse.replace_table(spark, history.product_history(t.products, t.landing), path)


def update_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the folder's warehouse up to date with its landing files; sales by country and
    category afterwards."""
    t = read_star(spark, folder)
    return update.update_warehouse(spark, t.sales, t.customers, t.products, t.landing, f"{_location(spark, folder)}/updated")


def publish_customer_report_view(spark: SparkSession, folder: str, as_of=CLOSE_DATE, name: str = "customer_report") -> DataFrame:
    """Publish the customer report as a live view over the folder's tables and read it.

    The view is first created under a working name and then renamed, as a release
    would do."""
    db = warehouse.default_database(folder) + "_published"
    warehouse.register_source_tables(spark, db, folder, ("fact_sales", "dim_customers"))
    spark.sql(f"DROP VIEW IF EXISTS `{db}`.`{name}`")
    warehouse.publish_report_view(spark, db, f"{name}_draft", as_of=as_of)
    return warehouse.rename_view(spark, db, f"{name}_draft", name)


def export_customer_report_csv(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    """Write the customer report as header CSV files and read it back."""
    path = f"{_location(spark, folder)}/exports/customer_report_csv"
    return warehouse.export_csv(spark, customer_report(spark, folder, as_of), path)


def customer_report_snapshot(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    """Store the customer report as the ``as_of`` partition of its history table."""
    path = f"{_location(spark, folder)}/history/customer_report"
    return warehouse.snapshot(spark, customer_report(spark, folder, as_of), as_of, path)


def dedupe_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the order lines with exact repeats collapsed, as a cleaned fact table."""
    path = f"{_location(spark, folder)}/fact_sales_clean"
    return warehouse.replace_table(spark, checks.dedupe_sales_lines(read_star(spark, folder).sales), path)


def refresh_sales_marts(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    """Recompute the thirteen core analyses and replace one result table each.  Two of them
    are made of the same figures per product group, which are computed once and stored."""
    t = read_star(spark, folder)
    checkpoint_root(spark)
    figures = reports.unit_cost_figures(t.sales, t.products).checkpoint()
    builders = {
        "sales_by_year": lambda: sales_by_year(spark, folder),
        "sales_by_month": lambda: sales_by_month(spark, folder),
        "sales_by_period_label": lambda: sales_by_period_label(spark, folder),
        "monthly_running_sales": lambda: monthly_running_sales(spark, folder),
        "yearly_running_sales": lambda: yearly_running_sales(spark, folder),
        "product_yearly_performance": lambda: product_yearly_performance(spark, folder),
        "category_share": lambda: category_share(spark, folder),
        "product_cost_segments": lambda: product_cost_segments(spark, folder),
        "customer_segments": lambda: customer_segments(spark, folder),
        "customer_report": lambda: customer_report(spark, folder, as_of),
        "multi_date_products": lambda: reports.multi_date_products(t.sales, t.products, figures),
        "product_report_total_cost": lambda: product_report_total_cost(spark, folder, as_of),
        "product_report": lambda: reports.product_report(t.sales, t.products, as_of, figures=figures),
    }
    return warehouse.refresh_tables(spark, builders, f"{_location(spark, folder)}/marts")


def _marts_sql() -> str:
    sources = {
        "sales_by_year": trends.SALES_BY_YEAR_SQL,
        "sales_by_month": trends.SALES_BY_MONTH_SQL,
        "sales_by_period_label": trends.SALES_BY_PERIOD_LABEL_SQL,
        "monthly_running_sales": trends.MONTHLY_RUNNING_SALES_SQL,
        "yearly_running_sales": trends.YEARLY_RUNNING_SALES_SQL,
        "product_yearly_performance": performance.PRODUCT_YEARLY_PERFORMANCE_SQL,
        "category_share": performance.CATEGORY_SHARE_SQL,
        "product_cost_segments": segments.PRODUCT_COST_SEGMENTS_SQL,
        "customer_segments": segments.CUSTOMER_SEGMENTS_SQL,
        "customer_report": reports.CUSTOMER_REPORT_SQL,
        "multi_date_products": reports.MULTI_DATE_PRODUCTS_SQL,
        "product_report_total_cost": reports.PRODUCT_REPORT_TOTAL_COST_SQL,
        "product_report": reports.PRODUCT_REPORT_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM ({sql})) AS BIGINT) AS row_count"
        for name, sql in sources.items()
    )


# Reference SQL (DuckDB): the row count of each mart table.
REFRESH_SALES_MARTS_SQL = _marts_sql()


# Stream jobs.  Each reads the folder's fact_sales (or landing_lines) as a file
# stream, processes whatever has arrived, and returns the current result; a rerun
# resumes from its checkpoint.
def _sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return runtime.sales_stream(spark, runtime.table_glob(folder, "fact_sales"))


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "monthly_sales", folder)
    return stream_analyses.stream_monthly_sales(spark, _sales_stream(spark, folder), run)


def stream_sales_by_year(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "sales_by_year", folder)
    return stream_analyses.stream_sales_by_year(spark, _sales_stream(spark, folder), run)


def stream_monthly_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "monthly_running_sales", folder)
    return stream_analyses.stream_monthly_running_sales(spark, _sales_stream(spark, folder), run)


def stream_product_yearly_performance(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "product_yearly_performance", folder)
    products = read_star(spark, folder).products
    return stream_analyses.stream_product_yearly_performance(spark, _sales_stream(spark, folder), products, run)


def stream_category_share(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "category_share", folder)
    products = read_star(spark, folder).products
    return stream_analyses.stream_category_share(spark, _sales_stream(spark, folder), products, run)


def stream_customer_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    run = runtime.stream_run(spark, "customer_report", folder)
    customers = read_star(spark, folder).customers
    return stream_analyses.stream_customer_report(spark, _sales_stream(spark, folder), customers, run, as_of)


def stream_product_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    run = runtime.stream_run(spark, "product_report", folder)
    products = read_star(spark, folder).products
    return stream_analyses.stream_product_report(spark, _sales_stream(spark, folder), products, run, as_of)


def monthly_sales_on_time(spark: SparkSession, folder: str, grace_days: int = GRACE_DAYS) -> DataFrame:
    run = runtime.stream_run(spark, f"monthly_sales_on_time_{grace_days}", folder)
    return stream_analyses.stream_monthly_sales_on_time(spark, _sales_stream(spark, folder), run, grace_days)


def stream_dedup_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "dedup_sales_lines", folder)
    return stream_loads.stream_dedup_sales_lines(spark, _sales_stream(spark, folder), run)


def stream_load_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    run = runtime.stream_run(spark, "load_sales_files", folder)
    lines = runtime.landing_stream(spark, runtime.table_glob(folder, "landing_lines"))
    return stream_loads.stream_load_sales_files(spark, lines, run)


# Incremental reports; state is kept under the shared checkpoint folder.
def _incremental_base(spark: SparkSession, name: str, folder: str) -> str:
    return f"{checkpoint_root(spark)}/starsight/incremental/{name}/{source_tag(runtime.STATE_VERSION, folder)}"


def incremental_customer_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    base = _incremental_base(spark, "customer_report", folder)
    return incremental.incremental_customer_report(spark, t.sales, t.customers, base, as_of)


def incremental_product_report(spark: SparkSession, folder: str, as_of=CLOSE_DATE) -> DataFrame:
    t = read_star(spark, folder)
    base = _incremental_base(spark, "product_report", folder)
    return incremental.incremental_product_report(spark, t.sales, t.products, base, as_of)


# Basket analyses, forecast and clusters.
def frequently_bought_together(spark: SparkSession, folder: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    return basket.frequently_bought_together(read_star(spark, folder).sales, min_orders)


def basket_lift(spark: SparkSession, folder: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    return basket.basket_lift(read_star(spark, folder).sales, min_orders)


def customer_product_recommendations(
    spark: SparkSession, folder: str, top_n: int = TOP_N, min_orders: int = MIN_ORDERS
) -> DataFrame:
    return recommendations.customer_product_recommendations(read_star(spark, folder).sales, top_n, min_orders)


def customer_repurchase_scores(spark: SparkSession, folder: str, cutoff=REPURCHASE_CUTOFF, months: int = 6) -> DataFrame:
    return repurchase.customer_repurchase_scores(read_star(spark, folder).sales, cutoff, months)


def product_co_purchase_groups(spark: SparkSession, folder: str, min_orders: int = MIN_ORDERS) -> DataFrame:
    return basket.product_co_purchase_groups(read_star(spark, folder).sales, min_orders)


def monthly_sales_forecast(spark: SparkSession, folder: str, horizon: int = 12) -> DataFrame:
    return forecast.monthly_sales_forecast(read_star(spark, folder).sales, horizon)


def customer_rfm_clusters(spark: SparkSession, folder: str, as_of=CLOSE_DATE, k: int = 4) -> DataFrame:
    t = read_star(spark, folder)
    return clusters.customer_rfm_clusters(t.sales, t.customers, as_of, k)
