"""Reports on orders as they stand now: what they cost and paid, what sells together, what to reorder.

All take order lines as landed and use each line's latest version only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.measures import MONEY_SUM
from retailstar.operators.cleaning import clean_order_lines, clean_payments, parse_order_lines
from retailstar.operators.dimensions import PRODUCT_ATTRS, latest_rows
from retailstar.operators.versions import latest_versions


def delivered_lines(order_lines: DataFrame) -> DataFrame:
    """Cleaned latest line versions that were delivered."""
    return clean_order_lines(latest_versions(order_lines)).where("order_status = 'delivered'")


def payment_reconciliation(order_lines: DataFrame, payments: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Per order: the amount due at current prices, the completed payments, their difference and a status.

    The amount due leaves out cancelled lines. It is NULL where another line
    lacks a positive quantity, a price or a charge, or where the order has no
    lines. Lines are summed per order before they meet the payments.
    """
    prices = latest_rows(clean_products, "product_id", [*PRODUCT_ATTRS, "supplier_id"]).select("product_id", "price")
    lines = parse_order_lines(latest_versions(order_lines)).join(prices, "product_id", "left")
    line_due = F.when(F.col("quantity") > 0, F.col("quantity") * F.col("price")
                      + F.col("shipping_cost") + F.col("tax_amount") - F.col("discount_amount"))
    counted = ~F.col("order_status").eqNullSafe("cancelled")
    due = (lines.select("order_id", counted.alias("counted"), line_due.alias("due")).groupBy("order_id")
           .agg(F.count_if(F.col("counted") & F.col("due").isNull()).alias("unknown"),
                F.sum(F.when(F.col("counted"), F.col("due"))).alias("due"))
           .select("order_id", F.lit(True).alias("has_lines"),
                   F.when(F.col("unknown") == 0, F.coalesce("due", F.lit(0))).cast(MONEY_SUM).alias("amount_due")))
    paid = (clean_payments(payments).where("payment_status = 'completed'").select("payment_id", "order_id", "amount").distinct()
            .groupBy("order_id").agg(F.sum("amount").alias("paid")))
    # an order with payments but none completed is listed too
    orders = payments.select("order_id").distinct().join(paid, "order_id", "left")
    both = due.join(orders, "order_id", "full_outer").withColumn(
        "amount_paid", F.coalesce("paid", F.lit(0)).cast(MONEY_SUM))
    return both.withColumn("difference", (F.col("amount_paid") - F.col("amount_due")).cast(MONEY_SUM)).select(
        "order_id", "amount_due", "amount_paid", "difference",
        F.when(F.col("has_lines").isNull(), "no_order").when(F.col("amount_due").isNull(), "unpriced")
        .when(F.col("difference") == 0, "matched").when(F.col("amount_paid") == 0, "unpaid")
        .when(F.col("difference") < 0, "underpaid").otherwise("overpaid").alias("status"))


def products_bought_together(order_lines: DataFrame) -> DataFrame:
    """Every pair of products delivered in one order, with its orders and its lift over chance.

    Products pair up within their order only, so the work grows with the
    number of orders: an order holds a handful of lines.
    """
    held = delivered_lines(order_lines).select("order_id", "product_id").distinct()
    orders = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    total = held.agg(F.count_distinct("order_id").alias("total"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    return (pairs.join(orders.toDF("product_a", "orders_a"), "product_a")
            .join(orders.toDF("product_b", "orders_b"), "product_b")
            .join(F.broadcast(total))  # one row
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (F.col("orders_together").cast("double") * F.col("total")
                     / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def reorder_list(products: DataFrame, suppliers: DataFrame, order_lines: DataFrame, as_of: dt.date,
                 days: int = 90) -> DataFrame:
    """Products at or below their reorder level, with their supplier and the sales of the last ``days`` days.

    Stock comes from a product's newest catalogue file. Where that file's rows
    disagree, the least stock, the highest reorder level and the lowest
    supplier id count. ``suppliers`` is the supplier dimension.
    """
    per_file = products.groupBy("product_id", "source_file").agg(
        F.min("stock_quantity").alias("stock_quantity"), F.max("reorder_level").alias("reorder_level"),
        F.min("supplier_id").alias("supplier_id"))
    stock = latest_rows(per_file, "product_id", ["stock_quantity", "reorder_level", "supplier_id"])
    sold = (delivered_lines(order_lines)
            .where(F.col("order_date").between(F.lit(as_of - dt.timedelta(days=days - 1)), F.lit(as_of)))
            .groupBy("product_id").agg(F.sum("quantity").alias("units")))
    names = suppliers.select("supplier_id", "supplier_name", F.col("email").alias("supplier_email"),
                             F.col("is_active").alias("supplier_active"))
    return (stock.where("stock_quantity <= reorder_level").join(names, "supplier_id", "left").join(sold, "product_id", "left")
            .select("product_id", "stock_quantity", "reorder_level", "supplier_id", "supplier_name", "supplier_email",
                    "supplier_active", F.coalesce("units", F.lit(0)).cast("bigint").alias("units_sold"),
                    F.try_divide(F.lit(float(days)) * F.col("stock_quantity"), F.col("units").cast("double"))
                    .alias("days_of_stock")))
