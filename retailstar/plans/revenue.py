"""Revenue reports over the star.

``REV`` is a line's price plus shipping plus tax (NULL when a part is NULL).
Averages are over lines, not orders. Fan-out rows (one per payment of the
order) count each time, exactly as they sit in the fact. The calendar joins
are broadcast joins against a table whose size is fixed by its date range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.measures import MONEY_SUM, mean_of, money_sum, percent, revenue
from retailstar.operators.fact import Star

DELIVERED = "delivered"


def delivered(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("order_status") == DELIVERED)


def scoped_sales(fact: DataFrame, order_status: str | None = None,
                 payment_status: str | None = None) -> DataFrame:
    """The fact rows in a report's scope, with line revenue ``rev`` added.

    A NULL status never matches a requested status.
    """
    if order_status is not None:
        fact = fact.filter(F.col("order_status") == order_status)
    if payment_status is not None:
        fact = fact.filter(F.col("payment_status") == payment_status)
    return fact.withColumn("rev", revenue())


def table_preview(df: DataFrame, columns: list[str], n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows of a projection under a given sort order (a top-n, not a full sort)."""
    return df.orderBy(*order_by).limit(n).select(*columns)


def _with_order_month(star: Star, fact: DataFrame) -> DataFrame:
    d = star.dates().select("date_key", "year", "month", "month_name")
    return fact.join(d, fact["order_date_key"] == d["date_key"])


def monthly_revenue(star: Star) -> DataFrame:
    """Delivered revenue per order month: orders, gross, shipping, tax and total revenue."""
    f = delivered(star.fact_sales).select(
        "order_id", "order_date_key", "total_price", "shipping_cost", "tax_amount",
        revenue().alias("rev"))
    return (
        _with_order_month(star, f)
        .groupBy("year", "month", "month_name")
        .agg(
            F.countDistinct("order_id").alias("total_orders"),
            money_sum("total_price").alias("gross_revenue"),
            money_sum("shipping_cost").alias("shipping_revenue"),
            money_sum("tax_amount").alias("tax_revenue"),
            money_sum("rev").alias("total_revenue"),
            mean_of("rev").alias("avg_order_value"),
            F.count(F.lit(1)).alias("total_line_items"),
        )
        .orderBy("year", "month")
    )


def _monthly_rev(star: Star) -> DataFrame:
    f = delivered(star.fact_sales).select("order_date_key", revenue().alias("rev"))
    return (_with_order_month(star, f).groupBy("year", "month", "month_name")
            .agg(money_sum("rev").alias("total_revenue")))


def revenue_growth(star: Star) -> DataFrame:
    """Delivered revenue per month with the previous listed month and the growth rate.

    The window runs over the monthly totals (one row per month), not over fact
    rows, so its single partition is bounded by the calendar.
    """
    w = Window.orderBy("year", "month")
    m = _monthly_rev(star).withColumn("prev_month_revenue", F.lag("total_revenue").over(w))
    return m.select(
        "year", "month", "month_name", "total_revenue", "prev_month_revenue",
        percent(F.col("total_revenue") - F.col("prev_month_revenue"),
                F.col("prev_month_revenue")).alias("growth_rate_percent"),
    ).orderBy("year", "month")


def business_kpis(star: Star) -> DataFrame:
    """One row: delivered revenue and orders, all customers, unrounded mean delivered line value.

    The fact and the customer dimension are combined by a union feeding one
    aggregate, so no join is needed for the one-row result.
    """
    f = delivered(star.fact_sales).select(
        F.lit(False).alias("_cust"), "order_id", revenue().alias("rev"))
    c = star.dim_customers.select(
        F.lit(True).alias("_cust"), F.lit(None).cast("bigint").alias("order_id"),
        F.lit(None).cast("decimal(12,2)").alias("rev"))
    rows = f.unionByName(c)
    total = F.sum("rev")
    return rows.agg(
        F.coalesce(total, F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
        F.count_if(F.col("_cust")).alias("total_customers"),
        F.coalesce(F.try_divide(total, F.count("rev")).cast("double"), F.lit(0.0)).alias("avg_order_value"),
    )


def trailing_revenue(star: Star, as_of: dt.date = dt.date(2024, 10, 15), months: int = 6) -> DataFrame:
    """Delivered revenue per calendar month from ``months`` before ``as_of`` to the calendar end.

    Months without sales show 0. Fact rows are summed per day first, and when
    the fact carries its ``order_month`` partition column the filter prunes
    whole partitions.
    """
    cal = star.calendar
    first_day = _shift_months(as_of, -months)
    days = star.dates().filter(F.col("date_value") >= F.lit(first_day)).select(
        "date_key", "year", "month", "month_name")
    f = delivered(star.fact_sales)
    if "order_month" in f.columns:
        f = f.filter(F.col("order_month") >= first_day.year * 100 + first_day.month)
    per_day = (f.filter(F.col("order_date_key") >= cal.key(F.lit(max(first_day, cal.start))))
               .groupBy("order_date_key").agg(F.sum(revenue()).alias("rev")))
    return (
        days.join(per_day, days["date_key"] == per_day["order_date_key"], "left")
        .groupBy("year", "month", "month_name")
        .agg(F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY_SUM).alias("monthly_revenue"))
        .orderBy("year", "month")
    )


def _shift_months(d: dt.date, months: int) -> dt.date:
    """``add_months`` on the driver: the same day ``months`` later, clamped to the month end."""
    import calendar as _cal

    y, m = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m + 1
    return dt.date(y, m, min(d.day, _cal.monthrange(y, m)[1]))


def month_of_year_revenue(star: Star) -> DataFrame:
    """Orders and line revenue per month of the year, all statuses, years pooled."""
    f = star.fact_sales.select("order_id", "order_date_key", "total_price")
    return (
        _with_order_month(star, f)
        .groupBy("month", "month_name")
        .agg(F.countDistinct("order_id").alias("orders"), money_sum("total_price").alias("revenue"))
        .orderBy("month")
        .select("month_name", "orders", "revenue")
    )


def orders_by_state(star: Star) -> DataFrame:
    """Distinct orders per customer state, all statuses.

    Fact rows are first reduced to distinct (customer, order) pairs, so the
    join with the dimension never sees a hot customer's repeated lines.
    """
    pairs = star.fact_sales.select("customer_key", "order_id").distinct()
    c = star.dim_customers.select("customer_key", "state")
    return (pairs.join(c, "customer_key").groupBy("state")
            .agg(F.countDistinct("order_id").alias("orders")))


def revenue_by_category(star: Star) -> DataFrame:
    """Line revenue (quantity x unit price) per product category, all statuses."""
    per_product = (star.fact_sales.groupBy("product_key")
                   .agg(F.sum(F.col("quantity") * F.col("unit_price")).alias("rev")))
    p = star.dim_products.select("product_key", "category")
    return (per_product.join(p, "product_key").groupBy("category")
            .agg(F.sum("rev").cast(MONEY_SUM).alias("revenue")))


def fulfillment_times(star: Star) -> DataFrame:
    """Per order month: lines and mean days from order to shipment and shipment to delivery.

    Dates are recovered from the day-number keys of the calendar's three roles.
    """
    cal = star.calendar
    f = star.fact_sales.filter(F.col("order_date_key").isNotNull())
    order_d = cal.date_of("order_date_key")
    ship_d = cal.date_of("ship_date_key")
    deliv_d = cal.date_of("delivery_date_key")
    ship_days = F.when(F.col("ship_date_key").isNotNull(), F.datediff(ship_d, order_d))
    deliver_days = F.when(F.col("ship_date_key").isNotNull() & F.col("delivery_date_key").isNotNull(),
                          F.datediff(deliv_d, ship_d))
    return (
        f.select(F.year(order_d).alias("year"), F.month(order_d).alias("month"),
                 ship_days.alias("ship_days"), deliver_days.alias("deliver_days"))
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.avg("ship_days").alias("avg_days_to_ship"),
             F.avg("deliver_days").alias("avg_days_to_deliver"))
        .orderBy("year", "month")
    )
