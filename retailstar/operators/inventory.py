"""Inventory ledger and valuation from the stock movement feed.

Movement ids identify a movement; repeated rows of one id are copies and
count once. Types and warehouse codes are normalised (trimmed; types
lower-case, warehouses upper-case).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import number_from_text, strip
from retailstar.operators.running import running_total

def movements(raw: DataFrame) -> DataFrame:
    """One row per movement id with normalised type and warehouse and ``signed_quantity``.

    ``signed_quantity`` is +quantity for stock_in, -quantity for stock_out,
    the quantity as given for stock_adjustment, and NULL for other types.
    """
    one = raw.dropDuplicates(["movement_id"])
    kind = F.lower(strip(F.col("movement_type")))
    q = F.col("quantity")
    signed = (F.when(kind == "stock_in", q).when(kind == "stock_out", -q)
              .when(kind == "stock_adjustment", q))
    return one.select(
        "movement_id", "product_id",
        F.upper(strip(F.col("warehouse_location"))).alias("warehouse_location"),
        "movement_date", kind.alias("movement_type"), q.alias("quantity"),
        signed.cast("int").alias("signed_quantity"),
        number_from_text(F.col("cost_per_unit"), "decimal(10,2)").alias("cost_per_unit"),
    )


def inventory_ledger(raw: DataFrame) -> DataFrame:
    """Signed movements with running stock per product and warehouse, in (date, id) order.

    The running sum is computed by ``running_total``, which range-partitions
    the movements so a product holding most of them is spread over many tasks.
    """
    m = movements(raw)
    keys = ["product_id", "warehouse_location"]
    out = running_total(m, keys, ["movement_date", "movement_id"], "signed_quantity", "running_stock")
    return out.select("movement_id", "product_id", "warehouse_location", "movement_date", "movement_type",
                      "signed_quantity", "running_stock")


def inventory_valuation(raw: DataFrame) -> DataFrame:
    """Units and cost received, sold, adjusted and on hand per product and warehouse.

    Costs are |quantity| x cost_per_unit, an adjustment signed by its
    quantity; the feed's unsigned total is not used. Empty sums are 0.
    """
    m = movements(raw)
    kind, q, cpu = F.col("movement_type"), F.col("quantity").cast("bigint"), F.col("cost_per_unit")
    cost = (F.abs(q).cast("decimal(20,0)") * cpu)
    adj_cost = F.when(q < 0, -cost).otherwise(cost)

    def total(c):
        return F.coalesce(F.sum(c), F.lit(0))

    agg = m.groupBy("product_id", "warehouse_location").agg(
        total(F.when(kind == "stock_in", q)).cast("bigint").alias("units_received"),
        total(F.when(kind == "stock_out", q)).cast("bigint").alias("units_sold"),
        total(F.when(kind == "stock_adjustment", q)).cast("bigint").alias("units_adjusted"),
        total(F.when(kind == "stock_in", cost)).cast("decimal(20,2)").alias("cost_received"),
        total(F.when(kind == "stock_out", cost)).cast("decimal(20,2)").alias("cost_sold"),
        total(F.when(kind == "stock_adjustment", adj_cost)).cast("decimal(20,2)").alias("cost_adjusted"),
    )
    return agg.select(
        "product_id", "warehouse_location", "units_received", "units_sold", "units_adjusted",
        (F.col("units_received") - F.col("units_sold") + F.col("units_adjusted")).alias("units_on_hand"),
        "cost_received", "cost_sold", "cost_adjusted",
        (F.col("cost_received") - F.col("cost_sold") + F.col("cost_adjusted")).cast("decimal(20,2)")
        .alias("cost_on_hand"),
    )
