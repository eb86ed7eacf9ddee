"""The full warehouse refresh and the scheduled daily run.

``build_warehouse`` validates and cleans the four sales feeds, writes the
dimensions and the fact to a new run folder, checks the written star and
publishes it only if the quality gate passes. A failed gate leaves the
previously published star untouched and readable.

``daily_etl_run`` is the scheduled job around it: freshness, source audit,
build, warehouse audit, lineage and run record, one run at a time, each step
retried on transient failures.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators import cleaning
from retailstar.operators.dimensions import Calendar, customer_dimension, date_dimension, product_dimension
from retailstar.operators.fact import Star, fact_sales
from retailstar.pipeline import history
from retailstar.quality import checks
from retailstar.schemas import FEED_LABELS
from retailstar.sources.feeds import FeedStore
from retailstar.sources.tables import read_pointer, read_star, write_pointer, write_star

# Per feed: columns that must exist, and columns allowed to be mostly NULL.
VALIDATION = {
    "customers": (["customer_id", "first_name", "last_name", "email"],
                  ["phone", "address", "registration_date", "customer_segment", "preferred_contact"]),
    "products": (["product_id", "product_name", "category", "price"],
                 ["weight_kg", "dimensions", "description", "supplier_id", "stock_quantity",
                  "reorder_level"]),
    "order_lines": (["order_id", "customer_id", "product_id", "quantity", "order_date", "order_status"],
                    ["ship_date", "delivery_date", "shipping_cost", "tax_amount", "discount_amount",
                     "promotion_code"]),
    "payments": (["payment_id", "order_id", "payment_method", "payment_status", "amount"],
                 ["payment_date", "transaction_fee", "payment_processor", "currency", "exchange_rate"]),
}
SALES_FEEDS = ("customers", "products", "order_lines", "payments")


def validate_feeds(raw: dict[str, DataFrame], max_null_pct: float = 5.0, validation: dict = VALIDATION) -> dict[str, DataFrame]:
    """Validate each feed; raise ``DataValidationError`` on an empty feed, missing column or NULL excess."""
    results = {}
    for name, df in raw.items():
        required, optional = validation[name]
        res = checks.validate_table(df, required, 1, max_null_pct, optional)
        try:
            checks.enforce_validation(df, res, required, 1)
        except checks.DataValidationError as e:
            raise checks.DataValidationError(f"{name}: {e}") from e
        results[name] = res
    return results


@dataclass
class BuildResult:
    run_folder: str
    published: bool
    row_counts: DataFrame
    suite: DataFrame
    score: dict
    star: Star
    raw: dict = field(default_factory=dict)
    clean: dict = field(default_factory=dict)


def build_warehouse(spark: SparkSession, feeds: FeedStore, target: str,
                    calendar: Calendar = Calendar(), run_id: int | None = None,
                    history_path: str | None = None, loaded_at: dt.datetime | None = None,
                    validation: dict = VALIDATION) -> BuildResult:
    """Full refresh of the star under ``target``; publish only when the quality gate passes.

    Steps: validate the four sales feeds, clean them, write the customer,
    product and date dimensions and the fact (partitioned by order month) to
    ``<target>/runs/<id>``, run the quality suite and score on the written
    tables, publish the run folder if the gate passes, and append a run record
    to ``history_path`` when given. ``feeds`` is anything that reads a feed by name.
    """
    started = dt.datetime.now()
    loaded_at = loaded_at or started
    run_id = run_id if run_id is not None else int(time.time())
    raw = {name: feeds.read(name) for name in SALES_FEEDS}
    validate_feeds(raw, validation=validation)
    clean = {name: cleaning.CLEANERS[name](df) for name, df in raw.items()}

    from retailstar.concurrency import run_together

    dims = run_together({
        "customers": lambda: customer_dimension(clean["customers"], loaded_at),
        "products": lambda: product_dimension(clean["products"], loaded_at, with_supplier=True),
    })
    dim_c, dim_p_full = dims["customers"], dims["products"]
    dim_p = dim_p_full.drop("supplier_id")
    dim_d = date_dimension(spark, calendar, loaded_at)
    fact = fact_sales(clean["order_lines"], clean["payments"], dim_c, dim_p, calendar)
    star = Star(dim_c, dim_p, dim_d, fact, calendar, dim_p_full.select("product_id", "supplier_id"))

    run_folder = f"{target.rstrip('/')}/runs/{run_id}-{uuid.uuid4().hex[:8]}"
    write_star(star, run_folder)
    written = read_star(spark, run_folder, calendar)

    expected = {"dim_customers": clean["customers"], "dim_products": clean["products"],
                "dim_dates": calendar.days, "fact_sales": clean["order_lines"]}
    suite = checks.quality_suite(written.tables(), expected).checkpoint(eager=True)
    score_df = checks.quality_score(suite)
    score = score_df.first().asDict()
    published = score["gate"] == checks.PASS
    if published:
        write_pointer(spark, target, run_folder)

    if history_path:
        labelled_raw = {FEED_LABELS[k]: v for k, v in raw.items()}
        labelled_clean = {FEED_LABELS[k]: v for k, v in clean.items()}
        metrics = history.run_metrics(labelled_raw, labelled_clean, written.fact_sales, score_df, run_id)
        history.record_run(metrics, history_path, started, suite)

    counts = checks.table_row_counts(written.tables()).withColumn("published", F.lit(published))
    return BuildResult(run_folder, published, counts, suite, score, written, raw, clean)


def published_star(spark: SparkSession, target: str, calendar: Calendar = Calendar()) -> Star | None:
    """The currently published star under ``target``, or ``None``."""
    return read_star(spark, target, calendar) if read_pointer(spark, target) else None


class RunLock:
    """One run at a time: an exclusive lock file created atomically on the shared file system.

    The lock is removed on exit only by the run that created it.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str = "_RUNNING"):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._held = False

    def __enter__(self):
        self._fs.mkdirs(self._path.getParent())
        try:
            out = self._fs.create(self._path, False)
        except Exception as e:
            if "FileAlreadyExists" not in str(e):
                raise
            raise RuntimeError(f"another run is in progress, or was killed and left {self._path.toString()}") from e
        out.close()
        self._held = True
        return self

    def __exit__(self, *exc):
        if self._held:
            self._fs.delete(self._path, False)
            self._held = False
        return False


@dataclass
class StepLog:
    rows: list = field(default_factory=list)

    def add(self, step, status, attempts, started, detail=""):
        self.rows.append((step, status, attempts, started, dt.datetime.now(), detail))

    def frame(self, spark: SparkSession, run_id: int) -> DataFrame:
        schema = ("step string, status string, attempts int, started_at timestamp_ntz, "
                  "finished_at timestamp_ntz, detail string")
        return spark.createDataFrame(self.rows, schema).select(F.lit(run_id).cast("bigint").alias("run_id"), "*")


def _attempt(log: StepLog, step: str, fn, retries: int, delay: float):
    """Run ``fn``; retry transient failures, never quality failures."""
    started = dt.datetime.now()
    for attempt in range(1, retries + 2):
        try:
            out = fn()
            log.add(step, "success", attempt, started)
            return out
        except checks.QualityError as e:
            log.add(step, "failed", attempt, started, str(e))
            raise
        except Exception as e:
            if attempt > retries:
                log.add(step, "failed", attempt, started, f"{type(e).__name__}: {e}")
                raise
            time.sleep(delay)


def daily_etl_run(spark: SparkSession, feeds: FeedStore, target: str, as_of: dt.datetime,
                  calendar: Calendar = Calendar(), run_id: int | None = None,
                  retries: int = 2, retry_delay: float = 300.0) -> DataFrame:
    """The scheduled daily job; returns one row per step with status, attempts and times.

    Steps: source freshness (missing sources fail the run, stale ones only
    warn), source audit (critical issues fail it), warehouse build (a failed
    quality gate fails it after its score is recorded), warehouse audit
    (critical issues fail it), lineage and the run record. Later steps are
    skipped once one fails. Only one run holds ``<target>/_RUNNING``. Every run
    is recorded under ``<target>/history``, with its error if it failed.
    """
    started, error, built = dt.datetime.now(), None, {}
    run_id = run_id if run_id is not None else int(time.time())
    log = StepLog()
    history_path = f"{target.rstrip('/')}/history"
    with RunLock(spark, target):
        try:
            def freshness():
                fresh = checks.source_freshness(feeds.table("feed_files"), as_of)
                stale = checks.enforce_freshness(fresh)
                return stale
            stale = _attempt(log, "check_data_freshness", freshness, retries, retry_delay)
            if stale:
                log.rows[-1] = log.rows[-1][:5] + (f"stale sources: {sorted(stale)}",)

            def audit():
                checks.enforce_no_critical(checks.source_audit(
                    feeds.read("customers"), feeds.read("products"), feeds.read("order_lines")))
            _attempt(log, "validate_source_data", audit, retries, retry_delay)

            def build():
                res = build_warehouse(spark, feeds, target, calendar, run_id, history_path)
                built.update(records=res.star.fact_sales.count(), score=res.score["score"])
                if not res.published:
                    # the score is already in the run history; the run stops here
                    raise checks.DataQualityError(
                        f"quality gate failed ({res.score['passed']} of {res.score['total']} checks passed); "
                        "the previous star stays published")
                return res
            result = _attempt(log, "run_etl_pipeline", build, retries, retry_delay)

            def warehouse_audit():
                row = checks.warehouse_audit(result.star.tables()).first()
                if row["critical"]:
                    raise checks.DataQualityError("critical warehouse issues: " + ", ".join(
                        f"{k}={row[k]}" for k in row.asDict() if not k.endswith("_count") and k != "critical" and row[k]))
            _attempt(log, "run_data_quality_checks", warehouse_audit, retries, retry_delay)

            def lineage():
                history.load_lineage({FEED_LABELS[k]: v for k, v in result.raw.items()}) \
                    .write.mode("append").parquet(f"{history_path}/lineage")
            _attempt(log, "generate_data_lineage", lineage, retries, retry_delay)
        except Exception as e:
            error = e
            # a failed step is already logged; anything else is recorded here
            if not log.rows or log.rows[-1][1] != "failed":
                log.add("run", "failed", 1, dt.datetime.now(), f"{type(e).__name__}: {e}")
        history.record_outcome(spark, history_path, "daily_load", run_id, started, error,
                               built.get("records"), built.get("score"))
    return log.frame(spark, run_id)
