"""Run records, run history, error log summaries and measured lineage.

Run metadata lives in append-only tables rather than in an expiring cache:
one row per load run (with its check results stored beside it), queried with
ordinary aggregates.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.text import ntz
from retailstar.quality.checks import union_all
from retailstar.schemas import FEEDS

# Advice attached to the four known error types of the load.
ERROR_ADVICE = {
    "DataValidationError": "Review source data quality and implement additional validation rules",
    "DatabaseConnectionError": "Check database connectivity and connection pool settings",
    "DataTransformationError": "Review data transformation logic and handle edge cases",
    "DataQualityError": "Implement stricter data quality checks and monitoring",
}


def _counts(frames: dict[str, DataFrame], kind: str) -> DataFrame:
    return union_all([df.agg(F.count(F.lit(1)).alias("n"))
                      .select(F.lit(kind).alias("kind"), F.lit(name).alias("name"), "n")
                      for name, df in frames.items()])


def run_metrics(raw: dict[str, DataFrame], clean: dict[str, DataFrame], fact: DataFrame,
                score: DataFrame, run_id: int) -> DataFrame:
    """One run's record, without its clock readings.

    ``raw`` and ``clean`` map feed labels (customers, products, orders,
    payments) to the landed and cleaned feeds. ``score`` is the one-row result
    of ``quality_score``. The counts are one aggregate per table combined by a
    union; the maps hold one entry per feed.
    """
    counts = union_all([_counts(raw, "raw"), _counts(clean, "clean"),
                        _counts({"fact": fact}, "fact")])
    entry = F.struct(F.col("name"), F.col("n"))
    metrics = counts.agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("kind") == "raw", entry))))
        .alias("raw_rows"),
        F.map_from_entries(F.sort_array(F.collect_list(F.when(F.col("kind") == "clean", entry))))
        .alias("clean_rows"),
        F.sum(F.when(F.col("kind") == "fact", F.col("n"))).alias("fact_rows"),
    )
    s = score.select(F.col("score").alias("quality_score"),
                     F.when(F.col("gate") == "PASS", "success").otherwise("failed").alias("status"))
    both = union_all([
        metrics.select("raw_rows", "clean_rows", "fact_rows",
                       F.lit(None).cast("double").alias("quality_score"),
                       F.lit(None).cast("string").alias("status")),
        s.select(F.lit(None).cast("map<string,bigint>").alias("raw_rows"),
                 F.lit(None).cast("map<string,bigint>").alias("clean_rows"),
                 F.lit(None).cast("bigint").alias("fact_rows"), "quality_score", "status"),
    ])
    return both.agg(
        F.first("raw_rows", ignorenulls=True).alias("raw_rows"),
        F.first("clean_rows", ignorenulls=True).alias("clean_rows"),
        F.max("fact_rows").alias("fact_rows"),
        F.max("quality_score").alias("quality_score"),
        F.max("status").alias("status"),
    ).select(F.lit(run_id).cast("bigint").alias("run_id"), "*")


def record_run(metrics: DataFrame, history_path: str, started_at: dt.datetime,
               checks: DataFrame | None = None) -> DataFrame:
    """Compute the run's record, stamp its clock readings and append it to the history table.

    The record is checkpointed first so that ``finished_at`` is read after its
    counts are known. Check results, if given, are appended beside it under
    ``<history_path>/checks`` with the run id. Returns the appended row.
    """
    from retailstar.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(metrics.sparkSession)
    done = metrics.checkpoint(eager=True)
    finished_at = dt.datetime.now()
    row = done.select(
        "*",
        ntz(started_at).alias("started_at"),
        ntz(finished_at).alias("finished_at"),
        F.lit((finished_at - started_at).total_seconds()).cast("double").alias("duration_seconds"),
    )
    row.write.mode("append").parquet(f"{history_path.rstrip('/')}/runs")
    if checks is not None:
        run_id = done.select("run_id").first()[0]
        checks.withColumn("run_id", F.lit(run_id).cast("bigint")).write.mode("append").parquet(
            f"{history_path.rstrip('/')}/checks")
    return row


def record_outcome(spark: SparkSession, history_path: str, job_name: str, run_id: int, started_at: dt.datetime,
                   error: Exception | None = None, records: int | None = None, score: float | None = None) -> None:
    """Append a finished run to ``<history_path>/etl_runs`` and, if it failed, its error to ``<history_path>/etl_errors``.

    Both tables have the layout of the feeds of these names, so ``latest_run``
    and ``error_summary`` read them. The error's type is that of the exception.
    """
    finished = dt.datetime.now()
    folder = history_path.rstrip("/")
    run = (run_id, job_name, started_at, finished, "failed" if error else "success", (finished - started_at).total_seconds(),
           records, score, None)
    spark.createDataFrame([run], FEEDS["etl_runs"]).write.mode("append").parquet(f"{folder}/etl_runs")
    if error:
        row = (time.time_ns() // 1000, run_id, finished, type(error).__name__, job_name, "ERROR", str(error))
        spark.createDataFrame([row], FEEDS["etl_errors"]).write.mode("append").parquet(f"{folder}/etl_errors")


def latest_run(history: DataFrame) -> DataFrame:
    """Per job: number of runs and the newest run (latest start, ties by higher run id)."""
    newest = F.max(F.struct("started_at", "run_id", "finished_at", "status", "quality_score"))
    return history.groupBy("job_name").agg(F.count(F.lit(1)).alias("runs"), newest.alias("_n")) \
        .select("job_name", "runs",
                F.col("_n.run_id").alias("latest_run_id"),
                F.col("_n.started_at").alias("latest_started_at"),
                F.col("_n.finished_at").alias("latest_finished_at"),
                F.col("_n.status").alias("latest_status"),
                F.col("_n.quality_score").alias("latest_quality_score"))


def error_summary(errors: DataFrame) -> DataFrame:
    """Per error type: count, first and latest error, overall total and status, advice.

    The overall total is a window sum over the per-type rows (one per type).
    """
    from pyspark.sql import Window

    per_type = errors.groupBy("error_type").agg(
        F.count(F.lit(1)).alias("error_count"),
        F.min(F.struct("logged_at", "error_id")).alias("_first"),
        F.max(F.struct("logged_at", "error_id")).alias("_last"),
    )
    advice = F.lit(None).cast("string")
    for kind, text in reversed(list(ERROR_ADVICE.items())):
        advice = F.when(F.col("error_type") == kind, text).otherwise(advice)
    total = F.sum("error_count").over(Window.partitionBy())
    return per_type.select(
        "error_type", "error_count",
        F.col("_first.error_id").alias("first_error_id"),
        F.col("_first.logged_at").alias("first_logged_at"),
        F.col("_last.error_id").alias("latest_error_id"),
        F.col("_last.logged_at").alias("latest_logged_at"),
        total.alias("total_errors"),
        F.when(total > 0, "FAILED").otherwise("SUCCESS").alias("pipeline_status"),
        advice.alias("recommendation"),
    )


def load_lineage(raw: dict[str, DataFrame]) -> DataFrame:
    """Per landed file of each feed: rows read, rows kept by cleaning, and fact rows produced.

    ``raw`` maps feed labels (customers, products, orders, payments) to the
    landed feeds. Each feed is parsed once and counted per order and file, with
    the cleaner's keep rule counted beside the total. A kept line makes one fact
    row per kept payment of its order (one when there is none), and a kept
    payment one per kept line of its order, so fact rows come from those counts
    without building the fan-out join. An order meets its counts as one row per
    file, however many rows it has.
    """
    from retailstar.operators.cleaning import PARSERS, keep_rule
    from retailstar.schemas import FEED_LABELS

    entity = {label: name for name, label in FEED_LABELS.items()}
    with_facts = ("orders", "payments")
    rows = union_all([PARSERS[entity[label]](df).select(
        F.lit(label).alias("source"), "source_file", keep_rule(entity[label]).alias("kept"),
        (F.col("order_id") if label in with_facts else F.lit(None)).cast("bigint").alias("order_id"))
        for label, df in raw.items()])
    counts = rows.groupBy("order_id", "source", "source_file").agg(
        F.count(F.lit(1)).alias("rows_read"), F.count_if("kept").alias("rows_kept"))

    def of_order(label: str) -> Column:
        """Kept rows of the order in the other feed; rows without an order id meet none."""
        kept = F.sum(F.when(F.col("source") == label, F.col("rows_kept")).otherwise(0)).over(Window.partitionBy("order_id"))
        return F.when(F.col("order_id").isNull(), 0).otherwise(kept)

    partners = F.when(F.col("source") == "orders", F.greatest(of_order("payments"), F.lit(1))).when(
        F.col("source") == "payments", of_order("orders"))
    return (counts.withColumn("fact_rows", F.col("rows_kept") * partners).groupBy("source", "source_file")
            .agg(*[F.sum(c).alias(c) for c in ("rows_read", "rows_kept", "fact_rows")]))
