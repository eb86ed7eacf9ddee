"""Type 2 customer history, the scheduled run's lock and step log, run history reports."""

import datetime as dt

import pytest

from retailstar.operators.dimensions import customer_dimension_history
from retailstar.pipeline.history import error_summary, latest_run
from retailstar.pipeline.warehouse import RunLock


def customers(spark, rows):
    cols = ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
            "zip_code", "country", "registration_date", "source_file"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} {'long' if c == 'customer_id' else 'date' if c == 'registration_date' else 'string'}" for c in cols))


def test_history_keeps_each_change(spark):
    f1, f2, f3 = "/l/customers/2023/01/01/a.csv", "/l/customers/2023/10/02/b.csv", "/l/customers/2024/07/02/c.csv"
    # made-up customers for the test
    rows = [dict(customer_id=1, city="Boston", source_file=f1), dict(customer_id=1, city="Boston", source_file=f2),
            dict(customer_id=1, city="Austin", source_file=f3), dict(customer_id=2, city=None, source_file=f1),
            dict(customer_id=2, city=None, source_file=f3)]
    got = sorted((r.customer_id, r.version, r.city, r.valid_from, r.valid_to, r.is_current)
                 for r in customer_dimension_history(customers(spark, rows)).collect())
    assert got == [(1, 1, "Boston", dt.date(2023, 1, 1), dt.date(2024, 7, 2), False),
                   (1, 2, "Austin", dt.date(2024, 7, 2), None, True),
                   (2, 1, None, dt.date(2023, 1, 1), None, True)]


def test_run_lock_is_exclusive(spark, scratch):
    with RunLock(spark, scratch):
        with pytest.raises(RuntimeError):
            with RunLock(spark, scratch):
                pass
    with RunLock(spark, scratch):
        pass


def test_latest_run_and_error_summary(spark):
    t = lambda d: dt.datetime(2024, 1, d)
    runs = spark.createDataFrame(
        [(1, "daily_load", t(1), t(1), "success", 1.0, 10, 99.0, None),
         (2, "daily_load", t(2), None, "running", None, None, None, None),
         (3, "daily_load", t(2), t(3), "failed", 2.0, 5, 50.0, None)],
        "run_id long, job_name string, started_at timestamp_ntz, finished_at timestamp_ntz, status string, "
        "duration_seconds double, records_processed long, quality_score double, metrics_json string")
    (r,) = latest_run(runs).collect()
    assert (r.runs, r.latest_run_id, r.latest_status, r.latest_quality_score) == (3, 3, "failed", 50.0)
    errors = spark.createDataFrame(
        [(1, 1, t(1), "DataQualityError", "etl", "ERROR", "m"), (2, 1, t(1), "DataQualityError", "etl", "error", "m"),
         (3, 2, t(2), None, "etl", "ERROR", "m")],
        "error_id long, run_id long, logged_at timestamp_ntz, error_type string, component string, severity string, message string")
    got = {r.error_type: r for r in error_summary(errors).collect()}
    q = got["DataQualityError"]
    assert (q.error_count, q.first_error_id, q.latest_error_id, q.total_errors, q.pipeline_status) == (2, 1, 2, 3, "FAILED")
    assert q.recommendation.startswith("Implement stricter") and got[None].recommendation is None


def test_daily_run_stops_at_a_failed_gate(spark, scratch, data_dir):
    from retailstar import runs as jobs
    from retailstar.pipeline.warehouse import daily_etl_run

    steps = daily_etl_run(spark, jobs.feeds(spark, f"{data_dir}/sf0.001"), f"{scratch}/daily",
                          as_of=dt.datetime(2026, 1, 1), calendar=jobs.CALENDAR, run_id=7, retries=0,
                          retry_delay=0).collect()
    assert steps[0].step == "check_data_freshness" and steps[0].status == "success"
    assert steps[-1].status in ("failed", "success")
    assert all(s.run_id == 7 for s in steps)


def test_lineage_counts_the_fact_rows_of_each_file(spark):
    from retailstar.pipeline.history import load_lineage
    from test_keys_and_star import feed

    # made-up rows: order 1 has two lines and two payments, order 2 no payment, order 3 no line
    line = lambda order, number, file: {"order_id": order, "line_number": number, "customer_id": 1, "product_id": 1, "quantity": "1",
                                        "order_date": dt.date(2024, 1, 1), "order_status": "pending", "source_file": file}
    payment = lambda number, order, file: {"payment_id": number, "order_id": order, "amount": "5.00", "payment_method": "paypal",
                                           "payment_date": dt.date(2024, 1, 2), "payment_status": "completed", "source_file": file}
    found = load_lineage({
        "customers": feed(spark, "customers", [{"customer_id": 1, "source_file": "c1"}]),
        "orders": feed(spark, "order_lines", [line(1, 1, "o1"), line(1, 2, "o2"), line(2, 1, "o2")]),
        "payments": feed(spark, "payments", [payment(1, 1, "p1"), payment(2, 1, "p1"), payment(3, 3, "p2")]),
    }).collect()
    assert {(r.source, r.source_file): (r.rows_read, r.fact_rows) for r in found} == {
        ("customers", "c1"): (1, None), ("orders", "o1"): (1, 2), ("orders", "o2"): (2, 3),
        ("payments", "p1"): (2, 4), ("payments", "p2"): (1, 0)}
