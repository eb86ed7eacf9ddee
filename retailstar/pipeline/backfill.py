"""Loading landed deliveries one after another.

Each delivery is a full refresh of its own. A delivery that can't be loaded or
whose star fails its checks is recorded with its error, the star published
before it stays readable, and the next delivery is tried.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.dimensions import Calendar
from retailstar.pipeline.history import record_outcome
from retailstar.pipeline.warehouse import build_warehouse, published_star
from retailstar.plans.revenue import business_kpis
from retailstar.quality.checks import DataQualityError, DataValidationError
from retailstar.schemas import FEED_LABELS, feed_schema
from retailstar.session import new_work_dir
from retailstar.sources.csv_files import read_csv_files
from retailstar.sources.tables import read_pointer

REQUIRED = {
    "customers": ("customer_id", "email"),
    "products": ("product_id", "price"),
    "order_lines": ("order_id", "customer_id", "product_id"),
    "payments": ("payment_id", "order_id"),
}
RESULT = ("delivery_date date, status string, error_type string, records_processed bigint, quality_score double, "
          "published_date date, published_revenue decimal(20,2)")


@dataclass(frozen=True)
class Delivery:
    """One delivery's CSV files by source, read once into typed tables."""

    spark: SparkSession
    root: str
    files: dict[str, list[str]]

    def staged(self) -> Delivery:
        """Write every feed as a typed table; raise for a source without files or a header without a required column."""
        lacking = [label for label in FEED_LABELS.values() if label not in self.files]
        if lacking:
            raise FileNotFoundError(f"no files of {', '.join(lacking)}")
        folder = new_work_dir(self.spark, "delivery")
        for entity, label in FEED_LABELS.items():
            try:
                feed = read_csv_files(self.spark, entity, self.root, self.files[label], REQUIRED[entity])
            except ValueError as e:
                raise DataValidationError(str(e)) from e
            feed.write.parquet(f"{folder}/{entity}")
        return Delivery(self.spark, folder, {})

    def read(self, entity: str) -> DataFrame:
        return self.spark.read.schema(feed_schema(entity)).parquet(f"{self.root}/{entity}")


def _published_date(spark: SparkSession, target: str) -> dt.date | None:
    """The delivery whose star is published: run folders start with their run id, here the date."""
    folder = (read_pointer(spark, target) or "").rsplit("/", 1)[-1]
    return dt.datetime.strptime(folder[:8], "%Y%m%d").date() if folder[:8].isdigit() else None


def backfill(spark: SparkSession, root: str, deliveries: DataFrame, target: str, calendar: Calendar = Calendar(),
             history_path: str | None = None) -> DataFrame:
    """Load every delivery below the landing folder ``root`` in order of its date; one row per delivery.

    ``deliveries`` lists the files: ``file_path`` (below ``root``), ``source``
    and ``delivery_date``; other sources than the four of sales are left out.
    ``error_type`` is ``FileNotFoundError`` for a source without files,
    ``DataValidationError`` for a feed without records or with a required column
    missing or over 5 % NULL, and ``DataQualityError`` for a failed check of the
    loaded star. ``published_date`` and ``published_revenue`` tell what is
    readable after the run. Runs and errors are appended under ``history_path``
    (``<target>/history`` by default) for ``latest_run`` and ``error_summary``.
    """
    history_path = history_path or f"{target.rstrip('/')}/history"
    files: dict[dt.date, dict[str, list[str]]] = {}
    listed = deliveries.where(F.col("source").isin(*FEED_LABELS.values())).orderBy("file_path")
    for r in listed.select("delivery_date", "source", "file_path").collect():  # one row per file
        files.setdefault(r["delivery_date"], {}).setdefault(r["source"], []).append(r["file_path"])
    rules = {name: (list(columns), [c for c in feed_schema(name).fieldNames() if c not in columns])
             for name, columns in REQUIRED.items()}
    rows, revenue = [], None
    if (before := published_star(spark, target, calendar)) is not None:
        revenue = business_kpis(before).first()["total_revenue"]
    for date, sources in sorted(files.items()):
        started, run_id, error, records, score = dt.datetime.now(), int(date.strftime("%Y%m%d")), None, None, None
        try:
            built = build_warehouse(spark, Delivery(spark, root, sources).staged(), target, calendar, run_id, validation=rules)
            records, score = built.star.fact_sales.count(), built.score["score"]
            if not built.published:
                failed = built.suite.where("status = 'FAIL'").select("check_name", "table_name", "subject").collect()  # 18 checks
                raise DataQualityError("failed checks: " + ", ".join(" ".join(r) for r in failed))
            revenue = business_kpis(built.star).first()["total_revenue"]
        except Exception as e:  # whatever stops one delivery is recorded, and the next one is loaded
            error = e
        record_outcome(spark, history_path, "delivery_backfill", run_id, started, error, records, score)
        rows.append((date, "failed" if error else "success", type(error).__name__ if error else None, records, score,
                     _published_date(spark, target), revenue))
    return spark.createDataFrame(rows, RESULT)
