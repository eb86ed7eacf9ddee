"""How reported revenue changed at later closes, as late lines and corrections arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.measures import MONEY_SUM
from retailstar.operators.cleaning import clean_order_lines
from retailstar.operators.versions import LINE_KEY
from retailstar.sources.tables import folder_names, table_sink


def revenue_restatements(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered revenue per order month, at every month-end close that changed it.

    A close knows what had arrived by the end of its month and counts each
    line's latest version; ``products`` gives the current price per
    ``product_id``. A line's version adds its units when it arrives and takes
    them back at the close that replaces it, so one pass over the lines covers
    all closes. Units are summed per product before they meet the prices.

    Columns: ``order_month``, ``close_month`` (first days), ``previous_revenue``,
    ``revenue`` and ``change``.
    """
    others = [c for c in order_lines.columns if c not in LINE_KEY]
    closes = (order_lines.withColumn("close_month", F.trunc("ingested_at", "month"))
              .groupBy(*LINE_KEY, "close_month").agg(F.max(F.struct("ingested_at", *[c for c in others if c != "ingested_at"])).alias("last"))
              .withColumn("replaced_in", F.lead("close_month").over(Window.partitionBy(*LINE_KEY).orderBy("close_month"))))
    sold = clean_order_lines(closes.select(*LINE_KEY, "close_month", "replaced_in", "last.*")).where("order_status = 'delivered'")
    steps = sold.select("product_id", F.trunc("order_date", "month").alias("order_month"), F.expr("""inline(filter(array(
        struct(close_month, CAST(quantity AS BIGINT) AS units),
        struct(replaced_in AS close_month, -CAST(quantity AS BIGINT) AS units)), s -> s.close_month IS NOT NULL))"""))
    units = steps.groupBy("product_id", "order_month", "close_month").agg(F.sum("units").alias("units")).where("units != 0")
    changes = (units.join(products.select("product_id", "price"), "product_id").groupBy("order_month", "close_month")
               .agg(F.sum(F.col("units").cast("decimal(20,0)") * F.col("price")).cast(MONEY_SUM).alias("change")).where("change != 0"))
    so_far = F.sum("change").over(Window.partitionBy("order_month").orderBy("close_month")).cast(MONEY_SUM)
    return changes.withColumn("revenue", so_far).select(
        "order_month", "close_month", (F.col("revenue") - F.col("change")).cast(MONEY_SUM).alias("previous_revenue"),
        "revenue", "change")


def publish_restatements(restatements: DataFrame, folder: str, as_of: dt.date) -> dict[str, str]:
    """Write the whole result as the snapshot of ``as_of``, append the new closes to the history, and replace the latest revenue.

    A snapshot that exists already raises before anything else is written.
    Closes up to the newest one of the history are not appended again.
    Returns the folder of each table: ``snapshot``, ``history``, ``latest``.
    """
    spark, folder = restatements.sparkSession, folder.rstrip("/")
    snapshot = table_sink(restatements, f"{folder}/snapshots/{as_of}", "fail")
    rows = new = spark.read.parquet(snapshot)
    if "history" in folder_names(spark, folder):
        known = spark.read.parquet(f"{folder}/history").agg(F.max("close_month")).first()[0]
        new = rows.where(F.col("close_month") > F.lit(known)) if known else rows
    latest = rows.groupBy("order_month").agg(F.max_by("revenue", "close_month").alias("revenue"))
    return {"snapshot": snapshot, "history": table_sink(new, f"{folder}/history", "append"),
            "latest": table_sink(latest, f"{folder}/latest", "replace")}
