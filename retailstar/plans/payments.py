"""Payment reports.

The fact repeats a payment once per line of its order (payment fan-out), and
these reports, like the warehouse they describe, count fact rows: a payment
of a three-line order contributes three times to amounts and row counts.
``payment_amount_quantiles`` is the exception; it reads each cleaned payment
once. A NULL payment method is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.measures import mean_of, money_sum, percent
from retailstar.operators.fact import Star

COMPLETED = "completed"
QUANTILES = (0.25, 0.5, 0.75, 0.95, 0.99)


def completed(fact: DataFrame) -> DataFrame:
    return fact.filter(F.col("payment_status") == COMPLETED)


def payment_method_performance(star: Star) -> DataFrame:
    """Per payment method over all fact rows: orders, amounts, fees, success rate."""
    ok = F.col("payment_status") == COMPLETED
    agg = star.fact_sales.groupBy("payment_method").agg(
        F.countDistinct("order_id").alias("total_orders"),
        money_sum("payment_amount").alias("total_payment_amount"),
        money_sum("transaction_fee").alias("total_transaction_fees"),
        mean_of("payment_amount").alias("avg_payment_amount"),
        mean_of("transaction_fee").alias("avg_transaction_fee"),
        F.count_if(ok).alias("successful_payments"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "payment_method", "total_orders", "total_payment_amount", "total_transaction_fees",
        "avg_payment_amount", "avg_transaction_fee",
        percent(F.col("total_transaction_fees"), F.col("total_payment_amount"), 3).alias("fee_percentage"),
        "successful_payments",
        percent(F.col("successful_payments"), F.col("_rows"), 2, integral=True).alias("success_rate_percent"),
    ).orderBy(F.col("total_payment_amount").desc_nulls_first(), F.col("payment_method").asc_nulls_last())


def monthly_payment_trends(star: Star) -> DataFrame:
    """Completed payments per payment month and method: orders, total and mean amount."""
    f = completed(star.fact_sales)
    d = star.dates().select("date_key", "year", "month", "month_name")
    return (
        f.join(d, f["payment_date_key"] == d["date_key"])
        .groupBy("year", "month", "month_name", "payment_method")
        .agg(F.countDistinct("order_id").alias("order_count"),
             money_sum("payment_amount").alias("total_amount"),
             mean_of("payment_amount").alias("avg_payment_amount"))
        .orderBy("year", "month", F.col("payment_method").asc_nulls_last())
    )


def transaction_fees(star: Star) -> DataFrame:
    """Completed payments per method: count, amount, fee total, mean, min, max and effective rate."""
    agg = completed(star.fact_sales).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("payment_amount").alias("total_payment_amount"),
        money_sum("transaction_fee").alias("total_fees"),
        mean_of("transaction_fee").alias("avg_fee_per_transaction"),
        F.min("transaction_fee").alias("min_fee"),
        F.max("transaction_fee").alias("max_fee"),
    )
    return agg.withColumn(
        "effective_fee_rate_percent",
        percent(F.col("total_fees"), F.col("total_payment_amount"), 3),
    ).orderBy(F.col("effective_fee_rate_percent").desc_nulls_first(),
              F.col("payment_method").asc_nulls_last())


def band_labels(edges: tuple) -> list[str]:
    """Labels of the amount bands cut at ``edges`` (upper edges exclusive)."""
    labels = [f"Under ${edges[0]}"]
    labels += [f"${lo} - ${hi - 1}" for lo, hi in zip(edges, edges[1:])]
    labels.append(f"${edges[-1]}+")
    return labels


def payment_distribution(star: Star, edges: tuple = (100, 300, 500, 1000)) -> DataFrame:
    """Completed payments banded by amount: count, mean, total and share of all completed rows.

    A NULL amount falls in the top band. The share's denominator is a window
    sum over the band rows (at most ``len(edges) + 1``), not a second scan.
    """
    labels = band_labels(edges)
    amount = F.col("payment_amount")
    band = F.when(amount < edges[0], 0)
    for i, hi in enumerate(edges[1:], start=1):
        band = band.when(amount < hi, i)
    band = band.otherwise(len(edges))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("_band") + 1)
    agg = (completed(star.fact_sales).groupBy(band.alias("_band"))
           .agg(F.count(F.lit(1)).alias("transaction_count"),
                mean_of("payment_amount").alias("avg_payment_amount"),
                money_sum("payment_amount").alias("total_amount")))
    everything = Window.partitionBy()
    return agg.select(
        label.alias("payment_range"),
        "transaction_count", "avg_payment_amount", "total_amount",
        percent(F.col("transaction_count"), F.sum("transaction_count").over(everything), 2,
                integral=True).alias("percentage_of_transactions"),
        "_band",
    ).orderBy("_band").drop("_band")


def daily_payments(star: Star) -> DataFrame:
    """Per payment day: orders, amount, successful and failed payments, success rate.

    Pending counts as failed; a NULL status counts as neither.
    """
    f = star.fact_sales.filter(F.col("payment_date_key").isNotNull())
    d = star.dates().select("date_key", "date_value", "day_name")
    status = F.col("payment_status")
    agg = (
        f.join(d, f["payment_date_key"] == d["date_key"])
        .groupBy("date_value", "day_name")
        .agg(F.countDistinct("order_id").alias("orders_processed"),
             money_sum("payment_amount").alias("total_processed_amount"),
             F.count_if(status == COMPLETED).alias("successful_payments"),
             F.count_if(status.isNotNull() & (status != COMPLETED)).alias("failed_payments"),
             F.count(F.lit(1)).alias("_rows"))
    )
    return agg.select(
        "date_value", "day_name", "orders_processed", "total_processed_amount",
        "successful_payments", "failed_payments",
        percent(F.col("successful_payments"), F.col("_rows"), 2, integral=True).alias("success_rate_percent"),
    ).orderBy("date_value")


def payment_amount_quantiles(clean_payments: DataFrame, qs: tuple = QUANTILES,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of completed payment amounts per method.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    partial (map-side) and a method holding most payments is no single task.
    With ``accuracy`` 10,000 a value's rank is within n / 10,000 of q x n.
    """
    f = completed(clean_payments).filter(F.col("amount").isNotNull())
    agg = f.groupBy("payment_method").agg(
        F.percentile_approx("amount", list(qs), accuracy).alias("_v"),
        F.count("amount").alias("rows"))
    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("_v")[i].alias("v"))
                      for i, q in enumerate(qs)])
    return agg.select("payment_method", F.explode(pairs).alias("_qv"), "rows").select(
        "payment_method", F.col("_qv.q").alias("q"),
        F.col("_qv.v").cast("decimal(10,2)").alias("value"), "rows")
