"""Ready-to-run jobs over a folder of landed feeds.

Each function takes a ``SparkSession`` and the folder holding the landed feeds
(``customers.parquet``, ``order_lines.parquet``, ...) and returns a lazy
``DataFrame``. Jobs over the star build it from the feeds: clean, load the
dimensions (their keys are numbered once, which runs a Spark job), and join
the fact lazily. Production reports would instead read a published star with
``retailstar.sources.tables.read_star``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailstar.operators import cleaning
from retailstar.operators.dimensions import (
    Calendar,
    customer_dimension as _customer_dimension,
    product_dimension as _product_dimension,
    supplier_dimension as _supplier_dimension,
)
from retailstar.operators.fact import LOOKUPS, Star, build_star
from retailstar.operators.fact import sales_detail as _sales_detail
from retailstar.plans import customers as customer_plans
from retailstar.plans import payments as payment_plans
from retailstar.plans import products as product_plans
from retailstar.plans import revenue as revenue_plans
from retailstar.sources.feeds import FeedStore

CALENDAR = Calendar(dt.date(2023, 1, 1), dt.date(2024, 12, 31))


def feeds(spark: SparkSession, root: str) -> FeedStore:
    """The landed feeds under ``root``."""
    return FeedStore(spark, root)


def cleaned(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """One landed feed, cleaned."""
    return cleaning.CLEANERS[entity](feeds(spark, root).read(entity))


def star(spark: SparkSession, root: str, with_sales_key: bool = False,
         calendar: Calendar = CALENDAR, lookups: tuple[str, ...] = LOOKUPS, dimensions: tuple[str, ...] | None = None) -> Star:
    """The star built from the landed feeds under ``root``; its fact joins only the dimensions in ``lookups``.

    No other dimension is built unless ``dimensions`` names it.
    """
    return build_star(
        cleaned(spark, root, "customers"), cleaned(spark, root, "products"),
        cleaned(spark, root, "order_lines"), cleaned(spark, root, "payments"),
        calendar, with_sales_key=with_sales_key, lookups=lookups, dimensions=dimensions,
        line_count=0 if with_sales_key else feeds(spark, root).read("order_lines").count())


# Feeds and cleaning

def read_source_feed(spark: SparkSession, root: str) -> DataFrame:
    """The order line feed as landed, with null markers read as NULL."""
    return feeds(spark, root).read("order_lines")


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with trimmed, title-cased names, lower-case emails, upper-case states and
    digit-and-hyphen phones; no row dropped.
    """
    return cleaned(spark, root, "customers")


def clean_products(spark: SparkSession, root: str) -> DataFrame:
    """The product catalogue with price, cost and weight parsed from text and trimmed, title-cased
    categories; no row dropped.
    """
    return cleaned(spark, root, "products")


def clean_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with quantity and charges parsed and status normalised; only positive whole
    quantities kept.
    """
    return cleaned(spark, root, "order_lines")


def clean_payments(spark: SparkSession, root: str) -> DataFrame:
    """Payments with amount and fee parsed and method and status normalised; only positive amounts
    kept.
    """
    return cleaned(spark, root, "payments")


# Dimensions and fact

def _replace_table(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Publish ``df`` as the newest version of a table in a new folder, and read it back."""
    from retailstar.session import new_work_dir
    from retailstar.sources.tables import table_sink

    spark = df.sparkSession
    return spark.read.parquet(table_sink(df, new_work_dir(spark, name), "replace", partition_by))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Load the customer table: one row per customer id from its newest landing file, keyed by the
    id's rank, with the load time. Ids whose newest rows disagree are written beside it.
    """
    _replace_table(customer_dimension_conflicts(spark, root), "dim_customers_conflicts")
    return _replace_table(_customer_dimension(cleaned(spark, root, "customers")), "dim_customers")


def product_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Load the product table: one row per product id with current price and cost, keyed by the id's
    rank, with the load time.
    """
    return _replace_table(_product_dimension(cleaned(spark, root, "products")), "dim_products")


def supplier_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Keyed, cleaned suppliers, flagged active when their contract covers 2024-12-31."""
    return _supplier_dimension(cleaned(spark, root, "suppliers"), as_of=dt.date(2024, 12, 31))


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Load the sales fact, partitioned by order month: one row per order line and payment of its
    order, with surrogate and date keys.
    """
    from retailstar.operators.fact import FACT_COLUMNS

    fact = star(spark, root, with_sales_key=True).fact_sales
    return _replace_table(fact, "fact_sales", ("order_month",)).select(*FACT_COLUMNS)


def sales_detail(spark: SparkSession, root: str) -> DataFrame:
    """Fact lines with customer and product names (rows without both keys drop out)."""
    return _sales_detail(star(spark, root, with_sales_key=True))


# Revenue reports

def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per order month: orders, gross, shipping, tax and total revenue, mean line
    value, lines.
    """
    return revenue_plans.monthly_revenue(star(spark, root, lookups=("products",)))


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per order month with the previous listed month and the growth rate."""
    return revenue_plans.revenue_growth(star(spark, root, lookups=("products",)))


def business_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures: delivered revenue and orders, all customers, mean delivered
    line value.
    """
    return revenue_plans.business_kpis(star(spark, root, lookups=("products",), dimensions=("customers",)))


def trailing_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per calendar month from six months before 2024-10-15, zero for months
    without sales.
    """
    return revenue_plans.trailing_revenue(star(spark, root, lookups=("products",)), as_of=dt.date(2024, 10, 15), months=6)


def month_of_year_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders and line revenue per month of the year, all statuses, years pooled."""
    return revenue_plans.month_of_year_revenue(star(spark, root, lookups=("products",)))


def orders_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per customer state, all statuses."""
    return revenue_plans.orders_by_state(star(spark, root, lookups=("customers",)))


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Line revenue per product category, all statuses."""
    return revenue_plans.revenue_by_category(star(spark, root, lookups=("products",)))


def fulfillment_times(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines and mean days from order to shipment and from shipment to delivery."""
    return revenue_plans.fulfillment_times(star(spark, root, lookups=()))


# Product reports

def product_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Delivered units, revenue, cost, gross profit and margin per product at current cost."""
    return product_plans.product_profitability(star(spark, root, lookups=("products",)))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest delivered line revenue."""
    return product_plans.top_products_by_revenue(star(spark, root, lookups=("products",)), k=10)


def top_products_by_quantity(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most delivered units."""
    return product_plans.top_products_by_quantity(star(spark, root, lookups=("products",)), k=10)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    """Delivered sales per product category: products, orders, units, revenue and averages."""
    return product_plans.category_performance(star(spark, root, lookups=("products",)))


def supplier_profitability(spark: SparkSession, root: str) -> DataFrame:
    """Delivered units, revenue, cost, profit and margin per supplier of the sold products."""
    return product_plans.supplier_profitability(star(spark, root, lookups=("products",)), supplier_dimension(spark, root))


# Orders as they stand now

def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each order month's delivered revenue changed at later month-end closes; written as a snapshot,
    a history of closes and the latest revenue per month.
    """
    from retailstar.plans.restatements import publish_restatements, revenue_restatements as restate
    from retailstar.session import new_work_dir

    prices = _product_dimension(cleaned(spark, root, "products"))
    changes = restate(feeds(spark, root).read("order_lines"), prices)
    return spark.read.parquet(publish_restatements(changes, new_work_dir(spark, "restatements"), CALENDAR.end)["snapshot"])


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weekly delivered lines per category in the last quarter of 2024: forecast from earlier sales, and sold."""
    from retailstar.plans.forecast import demand_forecast as forecast
    from retailstar.plans.orders import delivered_lines

    categories = _product_dimension(cleaned(spark, root, "products")).select("product_id", "category")
    lines = delivered_lines(feeds(spark, root).read("order_lines")).select("product_id", "order_date")
    return forecast(lines.join(categories, "product_id"), dt.date(2023, 1, 2), dt.date(2024, 9, 30), dt.date(2024, 12, 29))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per order: amount due, amount paid, their difference and whether it is paid in full."""
    from retailstar.plans import orders

    f = feeds(spark, root)
    return orders.payment_reconciliation(f.read("order_lines"), f.read("payments"), cleaned(spark, root, "products"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of products delivered in the same order, with their lift over chance."""
    from retailstar.plans import orders

    return orders.products_bought_together(feeds(spark, root).read("order_lines"))


def reorder_list(spark: SparkSession, root: str) -> DataFrame:
    """Products at or below their reorder level on 2024-12-31, with supplier and 90 days of sales."""
    from retailstar.plans import orders

    f = feeds(spark, root)
    return orders.reorder_list(f.read("products"), supplier_dimension(spark, root), f.read("order_lines"),
                               as_of=dt.date(2024, 12, 31))


# Customer reports

def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: delivered orders, items, lifetime revenue, mean line value, first and last
    order.
    """
    return customer_plans.customer_lifetime_value(star(spark, root))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customers segmented by delivered orders and spend, summarised per segment."""
    return customer_plans.customer_segments(star(spark, root), spend=(1000, 500, 200))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers classified one-time, consistent or intermittent by active order months, per class.
    """
    return customer_plans.customer_retention(star(spark, root, lookups=("customers",)))


def geographic_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue per customer state and city."""
    return customer_plans.geographic_revenue(star(spark, root))


# Payment reports

def payment_method_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per payment method over all fact rows: orders, amounts, fees and success rate."""
    return payment_plans.payment_method_performance(star(spark, root, lookups=()))


def monthly_payment_trends(spark: SparkSession, root: str) -> DataFrame:
    """Completed payments per payment month and method."""
    return payment_plans.monthly_payment_trends(star(spark, root, lookups=()))


def transaction_fees(spark: SparkSession, root: str) -> DataFrame:
    """Completed payments per method: counts, amounts, fee statistics and effective fee rate."""
    return payment_plans.transaction_fees(star(spark, root, lookups=()))


def payment_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Completed payments banded by amount, with each band's share of all completed rows."""
    return payment_plans.payment_distribution(star(spark, root, lookups=()), edges=(100, 300, 500, 1000))


def daily_payments(spark: SparkSession, root: str) -> DataFrame:
    """Per payment day: orders, amount, successful and failed payments and success rate."""
    return payment_plans.daily_payments(star(spark, root, lookups=()))


def payment_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles, median, 95th and 99th percentiles of completed payment amounts per
    method.
    """
    return payment_plans.payment_amount_quantiles(cleaned(spark, root, "payments"))


# Inventory

def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Signed stock movements with running stock per product and warehouse."""
    from retailstar.operators.inventory import inventory_ledger as ledger

    return ledger(feeds(spark, root).read("inventory_movements"))


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Units and cost received, sold, adjusted and on hand per product and warehouse."""
    from retailstar.operators.inventory import inventory_valuation as valuation

    return valuation(feeds(spark, root).read("inventory_movements"))


# Line versions and customer history

ARRIVAL_CUTOFF = dt.datetime(2024, 7, 1)


def order_lines_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge the order line feed into a latest-version table in two arrival batches.

    Rows that arrived before the median arrival time are merged first, the
    rest second, and the second batch is merged once more under its own name,
    as a retried load would. Returns the published table.
    """
    from retailstar.operators.versions import read_current, upsert_into
    from retailstar.session import new_work_dir

    from pyspark.sql import functions as F

    lines = feeds(spark, root).read("order_lines")
    cutoff_us = lines.select(F.unix_micros(F.col("ingested_at").cast("timestamp")).alias("t")) \
        .approxQuantile("t", [0.5], 0.001)[0]
    early = F.unix_micros(F.col("ingested_at").cast("timestamp")) < F.lit(int(cutoff_us))
    table = new_work_dir(spark, "order_lines_latest")
    upsert_into(spark, table, lines.filter(early), "batch-1")
    upsert_into(spark, table, lines.filter(~early), "batch-2")
    upsert_into(spark, table, lines.filter(~early), "batch-2")
    return read_current(spark, table)


def table_change_stats(spark: SparkSession, root: str) -> DataFrame:
    """Changes between the latest-version line table as of 2024-07-01 and as of now."""
    from retailstar.operators.versions import change_stats_since

    return change_stats_since(feeds(spark, root).read("order_lines"), ARRIVAL_CUTOFF)


def customer_dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each customer's attributes with validity dates (Type 2)."""
    from retailstar.operators.dimensions import customer_dimension_history as history

    return history(cleaned(spark, root, "customers"))


# Storage and the full load

def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a new folder under the shared root; one row per star table."""
    from retailstar.pipeline.warehouse import build_warehouse as build
    from retailstar.session import new_work_dir

    target = new_work_dir(spark, "warehouse")
    result = build(spark, feeds(spark, root), target, CALENDAR, run_id=1,
                   history_path=f"{target}/history")
    return result.row_counts


def daily_etl_run(spark: SparkSession, root: str) -> DataFrame:
    """The scheduled run against the landed feeds; one row per step."""
    from retailstar.pipeline.warehouse import daily_etl_run as daily
    from retailstar.session import new_work_dir

    return daily(spark, feeds(spark, root), new_work_dir(spark, "daily"),
                 as_of=dt.datetime(2026, 1, 1), calendar=CALENDAR, run_id=1, retries=1,
                 retry_delay=1.0)


def create_star_tables(spark: SparkSession, root: str) -> DataFrame:
    """Drop and recreate the typed, empty star tables, and describe them.

    One row per table: name, column count and row count.
    """
    from pyspark.sql import functions as F

    from retailstar.quality.checks import union_all
    from retailstar.session import new_work_dir
    from retailstar.sources.tables import create_star_tables as create

    location = new_work_dir(spark, "star_tables")
    database = "retail_star"
    create(spark, database, location)
    return union_all([
        spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"),
                F.lit(len(spark.table(f"{database}.{name}").columns)).alias("column_count"),
                "row_count")
        for name in ("dim_customers", "dim_products", "dim_dates", "fact_sales")])


AD_HOC_SQL = """
SELECT d.year, d.month, COUNT(*) AS lines, SUM(f.total_price) AS revenue
FROM fact_sales f JOIN dim_dates d ON f.order_date_key = d.date_key
WHERE f.order_status = :status
GROUP BY d.year, d.month
ORDER BY d.year, d.month
"""


def ad_hoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """A caller's parameterised SQL over a published star: delivered lines and revenue per month."""
    from retailstar.session import new_work_dir
    from retailstar.sources.sql import sql_query
    from retailstar.sources.tables import read_star, write_pointer, write_star

    folder = new_work_dir(spark, "star")
    write_star(star(spark, root, with_sales_key=True), f"{folder}/first")
    write_pointer(spark, folder, f"{folder}/first")
    return sql_query(spark, read_star(spark, folder, CALENDAR), AD_HOC_SQL, {"status": "delivered"})


# Source checks

def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per required source: landed files, bytes, newest modification and MISSING, STALE or FRESH as
    of 2026-01-01.
    """
    from retailstar.quality.checks import source_freshness as freshness

    return freshness(feeds(spark, root).table("feed_files"), as_of=dt.datetime(2026, 1, 1))


def source_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pre-load audit of raw customers, products and order lines, with critical issues flagged."""
    from retailstar.quality.checks import source_audit as audit

    f = feeds(spark, root)
    return audit(f.read("customers"), f.read("products"), f.read("order_lines"))


def validate_table(spark: SparkSession, root: str) -> DataFrame:
    """Null share per column of the order line feed against the 5 percent limit."""
    from retailstar.quality.checks import validate_table as validate

    return validate(
        feeds(spark, root).read("order_lines"),
        required=["order_id", "customer_id", "product_id", "quantity", "order_date", "order_status"],
        min_rows=1, max_null_pct=5.0,
        optional=["ship_date", "delivery_date", "shipping_cost", "tax_amount", "discount_amount",
                  "promotion_code"])


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Share of whole rows repeating an earlier row, per landed feed."""
    from retailstar.quality.checks import duplicate_rows as dups

    f = feeds(spark, root)
    names = ["customers", "products", "suppliers", "order_lines", "payments", "inventory_movements"]
    return dups({n: f.read(n) for n in names})


# Star checks

def _star_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star's four tables, with the fact's sales_key."""
    return star(spark, root, with_sales_key=True).tables()


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with the lowest ids, for eyeballing a load."""
    cols = ["customer_id", "first_name", "last_name", "email", "city", "state"]
    return revenue_plans.table_preview(_customer_dimension(cleaned(spark, root, "customers")), cols, 10, ["customer_id"])


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each star table."""
    from retailstar.quality.checks import table_row_counts as counts

    return counts(star(spark, root, lookups=(), dimensions=LOOKUPS).tables())


def issue_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of four fact issues: NULL customer and product keys, negative quantities and
    non-positive prices.
    """
    from retailstar.quality.checks import issue_counts as issues

    return issues(star(spark, root).fact_sales)


def _expected(spark: SparkSession, root: str) -> dict:
    """Expected star row counts: the cleaned feeds' rows and the calendar's days."""
    return {"dim_customers": cleaned(spark, root, "customers"),
            "dim_products": cleaned(spark, root, "products"),
            "dim_dates": CALENDAR.days,
            "fact_sales": cleaned(spark, root, "order_lines")}


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each star table's row count against its expected count."""
    from retailstar.quality.checks import check_row_counts as counts

    return counts(star(spark, root, lookups=(), dimensions=LOOKUPS).tables(), _expected(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the required star columns."""
    from retailstar.quality.checks import check_not_null as not_null

    return not_null(star(spark, root).tables())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose customer or product key is NULL or unknown."""
    from retailstar.quality.checks import check_foreign_keys as fks

    s = star(spark, root)
    return fks(s.fact_sales, s.dim_customers, s.dim_products)


def check_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a negative quantity or a non-positive unit price."""
    from retailstar.quality.checks import check_ranges as ranges

    return ranges(star(spark, root, lookups=("products",)).fact_sales)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeated or NULL values in each star table's keys."""
    from retailstar.quality.checks import check_unique_keys as unique

    return unique(_star_tables(spark, root))


def quality_suite(spark: SparkSession, root: str) -> DataFrame:
    """The eighteen post-load checks in one result."""
    from retailstar.quality.checks import quality_suite as suite

    return suite(star(spark, root).tables(), _expected(spark, root))


def quality_score(spark: SparkSession, root: str) -> DataFrame:
    """Passed checks, score and gate of the post-load checks."""
    from retailstar.quality.checks import quality_score as score

    return score(quality_suite(spark, root))


def warehouse_audit(spark: SparkSession, root: str) -> DataFrame:
    """One-row audit of the star with a critical flag."""
    from retailstar.quality.checks import warehouse_audit as audit

    return audit(star(spark, root).tables())


def check_business_rules(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows breaking each business rule."""
    from retailstar.quality.checks import check_business_rules as rules

    return rules(star(spark, root, lookups=("products",)).fact_sales)


def check_formats(spark: SparkSession, root: str) -> DataFrame:
    """Customers with invalid email, phone or state formats."""
    from retailstar.quality.checks import check_formats as formats

    return formats(_customer_dimension(cleaned(spark, root, "customers")))


# Run records

def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Record one load run (run id 1) in a new history table and return the row."""
    from retailstar.pipeline.history import record_run, run_metrics as metrics
    from retailstar.quality.checks import quality_score as score, quality_suite as suite
    from retailstar.schemas import FEED_LABELS
    from retailstar.session import new_work_dir

    started = dt.datetime.now()
    f = feeds(spark, root)
    raw = {FEED_LABELS[n]: f.read(n) for n in FEED_LABELS}
    clean = {FEED_LABELS[n]: cleaning.CLEANERS[n](f.read(n)) for n in FEED_LABELS}
    s = star(spark, root)
    results = suite(s.tables(), _expected(spark, root))
    m = metrics(raw, clean, s.fact_sales, score(results), run_id=1)
    return record_run(m, new_work_dir(spark, "history"), started, results)


def latest_run(spark: SparkSession, root: str) -> DataFrame:
    """Per job in the run history: number of runs and the newest run."""
    from retailstar.pipeline.history import latest_run as latest

    return latest(feeds(spark, root).read("etl_runs"))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """The error log summarised per error type, with advice for known types."""
    from retailstar.pipeline.history import error_summary as summary

    return summary(feeds(spark, root).read("etl_errors"))


def load_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file of the sales feeds: rows read, rows kept and fact rows produced."""
    from retailstar.pipeline.history import load_lineage as lineage
    from retailstar.schemas import FEED_LABELS

    f = feeds(spark, root)
    return lineage({FEED_LABELS[n]: f.read(n) for n in FEED_LABELS})


def customer_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customer ids whose rows in their newest landing file disagree on dimension attributes.

    The dimension keeps one of those rows (the greatest); this report lists the
    ids so the choice can be reviewed: customer_id, source_file, variants.
    """
    from retailstar.operators.dimensions import CUSTOMER_ATTRS, conflicting_keys

    return conflicting_keys(cleaned(spark, root, "customers"), "customer_id", CUSTOMER_ATTRS)


def product_dimension_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Product ids whose newest catalogue rows disagree on dimension attributes or supplier.

    product_id, source_file, variants: the rows behind a product's current
    price and cost that need review.
    """
    from retailstar.operators.dimensions import PRODUCT_ATTRS, conflicting_keys

    return conflicting_keys(cleaned(spark, root, "products"), "product_id", PRODUCT_ATTRS + ["supplier_id"])
