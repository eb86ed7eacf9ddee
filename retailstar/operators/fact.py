"""The sales fact and the star it belongs to.

One fact row per pair of an order line and a payment of the same order; a line
without a payment gives one row with NULL payment columns. L lines and K
payments of an order therefore give L x K rows, so payment totals repeat per
line and line revenue repeats per payment. The reports keep this meaning.

Plan shape: the two dimension lookups use two-column projections and run
before the payment join, so they never see fan-out rows; adaptive execution
turns them into broadcast joins when a dimension is small and splits skewed
partitions (one account can hold a tenth of all lines) when it is not. Reports
over many lines hash a large dimension instead, so they never sort the lines
of a frequent key. Date keys are day numbers computed from the calendar, so they need no join. The
large shuffles are the order-id join of lines and payments and, for the
stored fact, one layout by order month before the keys are numbered.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.dimensions import Calendar, date_dimension
from retailstar.operators.keys import keys_by_group

FACT_COLUMNS = [
    "sales_key", "order_id", "customer_key", "product_key", "order_date_key", "ship_date_key",
    "delivery_date_key", "payment_date_key", "quantity", "unit_price", "total_price",
    "shipping_cost", "tax_amount", "payment_amount", "transaction_fee", "order_status",
    "payment_method", "payment_status",
]


# The dimensions whose keys the fact holds.
LOOKUPS = ("customers", "products")
# Parts of an order month that fact rows are numbered in; a month's rows can spread over as many tasks.
SLICES = 1024
# Lines that one task joins to their payments and groups by order; this bounds its memory.
LINES_PER_TASK = 200_000
# Rows up to which a dimension is copied to every task when many lines look up their keys in it.
BROADCAST_ROWS = 100_000


def line_parts(spark: SparkSession, count: int) -> int:
    """In how many parts ``count`` lines are joined, of about ``LINES_PER_TASK`` lines; 0 if there are fewer than that for each core."""
    parts = -(-count // LINES_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return 0
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions")))


def spread_lookup(lines: DataFrame, dimension: DataFrame, key: str, count: int) -> tuple[DataFrame, DataFrame]:
    """Prepare ``count`` lines and a dimension for a lookup by ``key`` that never sorts the lines.

    A small dimension is copied to every task. A larger one is dealt out by
    key and hashed, and the lines stream past it, so a product or customer
    with a large share of all lines takes no more memory than another. Few
    lines are left as they are.
    """
    parts = line_parts(lines.sparkSession, count)
    if not parts:
        return lines, dimension
    if dimension.count() <= BROADCAST_ROWS:
        return lines, F.broadcast(dimension)
    return lines.repartition(parts, key), dimension.hint("shuffle_hash")


def spread_orders(lines: DataFrame, payments: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Prepare ``count`` lines and their payments for a join in parts of about ``LINES_PER_TASK`` lines.

    The join and reports that count orders then work on whole orders part by
    part, and more lines make more parts, not larger ones. All payments are
    never copied to every task, however few of their columns a report needs.
    Few lines are left as they are.
    """
    parts = line_parts(lines.sparkSession, count)
    if not parts:
        return lines, payments
    return lines.repartition(parts, "order_id"), payments.hint("merge")


def attach_payments(lines: DataFrame, payments: DataFrame, lineage: bool = False) -> DataFrame:
    """Left-join each line to every cleaned payment of its order (payment fan-out).

    Adds payment_date, payment_amount, transaction_fee, payment_method and
    payment_status; a line without payments keeps one row with NULLs.
    """
    cols = ["order_id", "payment_date", F.col("amount").alias("payment_amount"),
            "transaction_fee", "payment_method", "payment_status"]
    if lineage:
        cols.append(F.col("source_file").alias("payment_source_file"))
    return lines.join(payments.select(*cols), "order_id", "left")


def attach_price(lines: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Add the product's current catalogue price as ``unit_price`` and its ``product_key``.

    An unknown product gives NULLs. The dimension side is a three-column
    projection with one row per product.
    """
    products = dim_products.select("product_id", "product_key", F.col("price").alias("unit_price"))
    return lines.join(products, "product_id", "left")


def lookup_customer_keys(lines: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Add ``customer_key``; an unknown customer keeps the line with a NULL key."""
    return lines.join(dim_customers.select("customer_id", "customer_key"), "customer_id", "left")


def lookup_dimension_keys(lines: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Map customer and product ids to surrogate keys (with the current price)."""
    return attach_price(lookup_customer_keys(lines, dim_customers), dim_products)


DATE_ROLES = {"order_date": "order_date_key", "ship_date": "ship_date_key",
              "delivery_date": "delivery_date_key", "payment_date": "payment_date_key"}


def lookup_date_keys(df: DataFrame, calendar: Calendar = Calendar(), roles: dict = None) -> DataFrame:
    """Add the calendar's ``date_key`` for each date role; NULL or out-of-calendar dates give NULL.

    Keys are day numbers, so the lookup is arithmetic rather than four joins.
    """
    roles = roles or DATE_ROLES
    return df.withColumns({key: calendar.key(date) for date, key in roles.items() if date in df.columns})


def sales_measures(df: DataFrame) -> DataFrame:
    """Project the fact's columns: total_price = quantity x unit_price, plus order_month.

    Columns of dimensions that were not looked up are left out.
    """
    absent = {c for c in ("customer_key", "product_key", "unit_price") if c not in df.columns}
    if "unit_price" in absent:
        df = df.withColumn("unit_price", F.lit(None).cast("decimal(10,2)"))
        absent.add("total_price")
    if "customer_key" in absent:
        df = df.withColumn("customer_key", F.lit(None).cast("bigint"))
    if "product_key" in absent:
        df = df.withColumn("product_key", F.lit(None).cast("bigint"))
    out = [
        "order_id", "customer_key", "product_key", "order_date_key", "ship_date_key",
        "delivery_date_key", "payment_date_key", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).try_cast("decimal(10,2)").alias("total_price"),
        "shipping_cost", "tax_amount", "payment_amount", "transaction_fee",
        "order_status", "payment_method", "payment_status",
        (F.year("order_date") * 100 + F.month("order_date")).alias("order_month"),
    ]
    out += [c for c in ("line_source_file", "payment_source_file") if c in df.columns]
    return df.select(*out).drop(*absent)


def fact_rows(clean_lines: DataFrame, clean_payments: DataFrame, dim_customers: DataFrame,
              dim_products: DataFrame, calendar: Calendar = Calendar(),
              lineage: bool = False, lookups: tuple[str, ...] = LOOKUPS, line_count: int = 0) -> DataFrame:
    """The fact without ``sales_key``, plus ``order_month`` (yyyymm of the order date).

    Dimension keys are looked up before the payment join, so those joins never
    see fan-out rows. With ``lineage`` the landing files of the line and of the
    payment are kept as ``line_source_file`` and ``payment_source_file``.
    ``lookups`` names the dimensions to look up; without one, the fact lacks
    its columns, and a large join that no report needs is saved. Given their
    number, ``line_count``, many lines are spread over more tasks.
    """
    line_cols = ["order_id", "customer_id", "product_id", "quantity", "order_date", "ship_date",
                 "delivery_date", "order_status", "shipping_cost", "tax_amount"]
    if lineage:
        line_cols.append(F.col("source_file").alias("line_source_file"))
    lines = clean_lines.select(*line_cols)
    if "customers" in lookups:
        lines = lookup_customer_keys(*spread_lookup(lines, dim_customers, "customer_id", line_count))
    if "products" in lookups:
        lines = attach_price(*spread_lookup(lines, dim_products, "product_id", line_count))
    lines, payments = spread_orders(lines, clean_payments, line_count)
    return (
        lines.transform(attach_payments, payments, lineage)
        .transform(lookup_date_keys, calendar)
        .transform(sales_measures)
    )


def by_order_month(rows: DataFrame, partitions: int, months: int) -> DataFrame:
    """Lay fact rows out by order month before numbering and writing.

    Rows are hash-partitioned on (order_month, a salt from order_id), with
    enough salt values that the calendar's months fill the partitions. Each
    task then holds a few months, so a month-partitioned write makes few large
    files instead of one small file per task and month, and a month holding a
    third of all rows is still spread over ``partitions / months`` tasks.
    """
    salts = max(1, partitions // max(1, months))
    salt = F.pmod(F.xxhash64("order_id"), F.lit(salts))
    return rows.repartition(partitions, "order_month", salt)


def fact_sales(clean_lines: DataFrame, clean_payments: DataFrame, dim_customers: DataFrame,
               dim_products: DataFrame, calendar: Calendar = Calendar()) -> DataFrame:
    """The sales fact with ``sales_key`` (distinct values 1..N) and ``order_month``.

    Keys follow the order month, a slice of it by order id, and the row's
    values, so the same rows get the same keys under any settings. Tasks hold
    whole slices of few months, as in ``by_order_month``.
    """
    rows = fact_rows(clean_lines, clean_payments, dim_customers, dim_products, calendar)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    months = (calendar.end.year - calendar.start.year) * 12 + calendar.end.month - calendar.start.month + 1
    piece = F.pmod(F.xxhash64("order_id"), F.lit(SLICES))
    laid_out = (rows.withColumn("_slice", F.coalesce("order_month", F.lit(0)) * SLICES + piece)
                .withColumn("_task", F.col("_slice") % min(SLICES, max(1, partitions // max(1, months))))
                .repartition(partitions, "order_month", "_task"))
    values = ["order_id", *(c for c in rows.columns if c != "order_id")]
    keyed = keys_by_group(laid_out, "sales_key", "_slice", ["order_month", "_task"], values)
    return keyed.select(*FACT_COLUMNS, "order_month")


@dataclass
class Star:
    """The four warehouse tables and the calendar they were built with.

    ``fact_sales`` may lack ``sales_key`` when only reports are needed, and
    dimensions that a report doesn't use may be ``None``;
    ``product_suppliers`` maps each product to the supplier of the row its
    dimension row came from.
    """

    dim_customers: DataFrame | None
    dim_products: DataFrame | None
    dim_dates: DataFrame
    fact_sales: DataFrame
    calendar: Calendar = field(default_factory=Calendar)
    product_suppliers: DataFrame | None = None

    def tables(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "dim_dates": self.dim_dates, "fact_sales": self.fact_sales}

    def dates(self, prefix: str = "") -> DataFrame:
        """The calendar for a join, broadcast: its size is fixed by its date range."""
        d = self.dim_dates
        if prefix:
            d = d.select(*[F.col(c).alias(f"{prefix}{c}") for c in d.columns])
        return F.broadcast(d)


def build_star(clean_customers: DataFrame, clean_products: DataFrame, clean_lines: DataFrame,
               clean_payments: DataFrame, calendar: Calendar = Calendar(),
               loaded_at: dt.datetime | None = None, with_sales_key: bool = True,
               lookups: tuple[str, ...] = LOOKUPS, dimensions: tuple[str, ...] | None = None,
               line_count: int = 0) -> Star:
    """Build the star from cleaned feeds (lazily, except for key numbering).

    Without ``with_sales_key``, the fact looks up only the dimensions in
    ``lookups``, and only those in ``dimensions`` (by default the same) are
    numbered; the others are ``None``. ``line_count`` is as in ``fact_rows``.
    """
    from retailstar.operators.dimensions import customer_dimension, product_dimension

    from retailstar.concurrency import run_together

    loaded_at = loaded_at or dt.datetime.now()
    spark = clean_customers.sparkSession
    wanted = LOOKUPS if with_sales_key else {*lookups, *(dimensions or ())}
    loads = {
        "customers": lambda: customer_dimension(clean_customers, loaded_at),
        "products": lambda: product_dimension(clean_products, loaded_at, with_supplier=True),
    }
    dims = run_together({name: load for name, load in loads.items() if name in wanted})
    dim_c, dim_p_full = dims.get("customers"), dims.get("products")
    dim_p = dim_p_full.drop("supplier_id") if dim_p_full is not None else None
    dim_d = date_dimension(spark, calendar, loaded_at)
    if with_sales_key:
        fact = fact_sales(clean_lines, clean_payments, dim_c, dim_p, calendar)
    else:
        fact = fact_rows(clean_lines, clean_payments, dim_c, dim_p, calendar, lookups=lookups, line_count=line_count)
    return Star(dim_c, dim_p, dim_d, fact, calendar,
                dim_p_full.select("product_id", "supplier_id") if dim_p_full is not None else None)


def star_join(star: Star, dims: tuple = ("customers", "products"), date_role: str | None = "order") -> DataFrame:
    """The fact inner-joined to the chosen dimensions; rows with a NULL or unknown key drop out.

    ``dims`` picks from ``customers`` and ``products``; ``date_role`` (order,
    ship, delivery or payment) adds that role's calendar columns with the
    role as prefix, through a broadcast of the calendar.
    """
    f = star.fact_sales
    if "customers" in dims:
        f = f.join(star.dim_customers.drop("created_at", "updated_at"), "customer_key")
    if "products" in dims:
        f = f.join(star.dim_products.drop("created_at", "updated_at"), "product_key")
    if date_role:
        d = star.dates(prefix=f"{date_role}_").drop(f"{date_role}_created_at")
        f = f.join(d, f[f"{date_role}_date_key"] == d[f"{date_role}_date_key"]).drop(d[f"{date_role}_date_key"])
    return f


def sales_detail(star: Star) -> DataFrame:
    """Fact lines with customer and product names; rows with a NULL or unknown key drop out."""
    c = star.dim_customers.select("customer_key", "first_name", "last_name")
    p = star.dim_products.select("product_key", "product_name")
    return (star.fact_sales.join(c, "customer_key").join(p, "product_key")
            .select("sales_key", "first_name", "last_name", "product_name", "quantity",
                    "total_price"))
