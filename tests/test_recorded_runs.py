"""The daily run and the backfill record every outcome and keep the last good star readable."""

import datetime as dt
from decimal import Decimal

from feed_rows import CUSTOMER, PRODUCT, feed, line, payment
from test_csv_files import land

from retailstar.operators.dimensions import Calendar
from retailstar.pipeline.backfill import backfill
from retailstar.pipeline.history import error_summary, latest_run
from retailstar.pipeline.warehouse import daily_etl_run, published_star
from retailstar.sources.feeds import FeedStore


def landed(spark, folder, customers=(CUSTOMER,), payments=(payment(1, 1),)):
    for name, rows in (("customers", customers), ("products", [PRODUCT]), ("order_lines", [line(1), line(2)]), ("payments", payments)):
        feed(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    files = [(f"{s}/a.csv", s, 10, dt.datetime(2025, 12, 31)) for s in ("customers", "products", "orders", "payments")]
    feed(spark, "feed_files", [dict(zip(("file_path", "source", "size_bytes", "modified_at"), f, strict=True)) for f in files]) \
        .write.parquet(f"{folder}/feed_files.parquet")
    return FeedStore(spark, folder)


def test_daily_runs_are_recorded_whether_they_load_or_stop(spark, scratch):
    target = f"{scratch}/star"
    runs = {
        1: landed(spark, f"{scratch}/good"),
        2: landed(spark, f"{scratch}/repeated-id", customers=(CUSTOMER, CUSTOMER)),
        3: landed(spark, f"{scratch}/two-payments", payments=(payment(1, 1), payment(2, 1))),
    }
    steps = {}
    for run_id, feeds in runs.items():
        log = daily_etl_run(spark, feeds, target, dt.datetime(2026, 1, 1), Calendar(), run_id, retries=0)
        steps[run_id] = [(r.step, r.status) for r in log.collect()]
    assert len(steps[1]) == 5 and {status for _, status in steps[1]} == {"success"}
    assert steps[2][-1] == ("validate_source_data", "failed")
    assert steps[3][-1] == ("run_etl_pipeline", "failed")
    assert published_star(spark, target).fact_sales.count() == 2

    history = spark.read.parquet(f"{target}/history/etl_runs")
    assert {r.run_id: (r.status, r.records_processed, r.quality_score) for r in history.collect()} == {
        1: ("success", 2, 100.0), 2: ("failed", None, None), 3: ("failed", 3, 100 * 17 / 18)}
    newest = latest_run(history).first()
    assert (newest.job_name, newest.runs, newest.latest_run_id, newest.latest_status) == ("daily_load", 3, 3, "failed")
    errors = error_summary(spark.read.parquet(f"{target}/history/etl_errors")).collect()
    assert {r.error_type: r.error_count for r in errors} == {"DataValidationError": 1, "DataQualityError": 1}


def test_backfill_goes_on_after_failed_deliveries(spark, scratch):
    texts = {
        "customers": "customer_id,email\n1,a@b.co\n2,b@b.co\n",
        "products": "price,product_id,product_name\n10.00,1,p\n",
        "orders": "order_id,customer_id,product_id,quantity,order_date,order_status,shipping_cost,tax_amount\n"
                  "1,1,1,2,2024-01-02,delivered,1.00,0.50\n2,2,1,1,2024-01-03,pending,0,0\n",
        "payments": "payment_id,order_id,amount\n1,1,21.50\n",
    }
    changes = {
        1: {},
        2: {"payments": None},
        3: {"orders": texts["orders"].replace("product_id", "item_id")},
        4: {"customers": "customer_id,email\n1,\n2,b@b.co\n"},
        5: {"payments": texts["payments"] + "2,1,3.00\n"},  # two payments of one order make more fact rows than lines
        6: {"orders": texts["orders"].replace(",2,2024", ",3,2024")},
        7: {"products": "price,product_id,product_name\n"},
    }
    files = []
    for day, change in changes.items():
        for source, text in {**texts, **change, "returns": ""}.items():
            if text is not None:
                land(f"{scratch}/in", f"{source}/{day}.csv", text)
                files.append((f"{source}/{day}.csv", source, dt.date(2024, 2, day)))
    deliveries = spark.createDataFrame(files, "file_path string, source string, delivery_date date")
    got = backfill(spark, f"{scratch}/in", deliveries, f"{scratch}/star").orderBy("delivery_date").collect()
    first, last = (dt.date(2024, 2, 1), Decimal("21.50")), (dt.date(2024, 2, 6), Decimal("31.50"))
    assert [tuple(r)[1:] for r in got] == [
        ("success", None, 2, 100.0, *first),
        ("failed", "FileNotFoundError", None, None, *first),
        ("failed", "DataValidationError", None, None, *first),
        ("failed", "DataValidationError", None, None, *first),
        ("failed", "DataQualityError", 3, 100 * 17 / 18, *first),
        ("success", None, 2, 100.0, *last),
        ("failed", "DataValidationError", None, None, *last),
    ]
    assert latest_run(spark.read.parquet(f"{scratch}/star/history/etl_runs")).first().runs == 7
    messages = [r.message for r in spark.read.parquet(f"{scratch}/star/history/etl_errors").orderBy("run_id").collect()]
    assert "payments" in messages[0] and "orders/3.csv" in messages[1] and "email" in messages[2] and "fact_sales" in messages[3]
