"""Feed reading from CSV and Parquet, missing feeds, landing listings, publishing and SQL."""

import csv
import datetime as dt
import os

import pytest

from retailstar.sources.feeds import FeedStore, read_feed
from retailstar.sources.landing import list_landed_files


def write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_csv_feed_keeps_text_and_zeros(spark, scratch):
    header = ["customer_id", "first_name", "last_name", "email", "phone", "address", "city", "state",
              "zip_code", "country", "registration_date", "customer_segment", "preferred_contact"]
    # made-up customers for the test; the second row has a missing trailing field
    write_csv(f"{scratch}/landing/customers/c1.csv", header, [
        ["1", " Ann ", "Lee", "a@b.co", "555-0100", "1 Main St", "Boston", "MA", "02101", "USA", "2023-01-05", "Premium", "email"],
        ["2", "NA", "Kim", "", "N/A", "2 Elm St", "Austin", "TX", "73301", "USA", "2023-02-01", "Basic"],
    ])
    df = read_feed(spark, "customers", f"{scratch}/landing/customers", fmt="csv")
    rows = {r.customer_id: r for r in df.collect()}
    assert rows[1].zip_code == "02101" and rows[1].first_name == " Ann "
    assert rows[1].registration_date == dt.date(2023, 1, 5)
    assert rows[2].first_name is None and rows[2].email is None and rows[2].phone is None
    assert rows[2].preferred_contact is None
    assert rows[1].source_file.endswith("c1.csv")


def test_missing_feed_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        FeedStore(spark, scratch).read("order_lines")
    with pytest.raises(FileNotFoundError):
        read_feed(spark, "payments", f"{scratch}/nowhere", fmt="csv")


def test_landing_listing_reads_metadata_only(spark, scratch):
    write_csv(f"{scratch}/landing/orders/2024/01/01/o1.csv", ["a"], [["1"]])
    write_csv(f"{scratch}/landing/payments/2024/01/01/p1.csv", ["a"], [["1"], ["2"]])
    got = {r.source: r for r in list_landed_files(spark, f"{scratch}/landing").collect()}
    assert set(got) == {"orders", "payments"}
    assert got["payments"].size_bytes == os.path.getsize(f"{scratch}/landing/payments/2024/01/01/p1.csv")


def test_sql_errors_raise(spark, data_dir):
    from retailstar import runs
    from retailstar.sources.sql import sql_query

    star = runs.star(spark, f"{data_dir}/sf0.001")
    n = sql_query(spark, star, "SELECT count(*) AS n FROM fact_sales WHERE order_status = :s",
                  {"s": "delivered"}).first().n
    assert n > 0
    with pytest.raises(Exception):
        sql_query(spark, star, "SELECT no_such_column FROM fact_sales").collect()


def test_csv_bad_date_raises(spark, scratch):
    header = ["order_id", "line_number", "customer_id", "product_id", "quantity", "order_date", "ship_date",
              "delivery_date", "order_status", "shipping_cost", "tax_amount", "discount_amount", "promotion_code"]
    write_csv(f"{scratch}/landing/orders/o1.csv", header,
              [["1", "1", "1", "1", "2", "2023-02-30", "", "", "pending", "1", "1", "", ""]])
    df = read_feed(spark, "order_lines", f"{scratch}/landing/orders", fmt="csv")
    with pytest.raises(Exception):
        df.collect()


def test_freshness_from_a_landing_folder(spark, scratch):
    import time

    from retailstar.sources.landing import landing_freshness

    write_csv(f"{scratch}/landing/orders/2024/01/01/o1.csv", ["a"], [["1"]])
    write_csv(f"{scratch}/landing/customers/2024/01/01/c1.csv", ["a"], [["1"]])
    old = time.time() - 3 * 24 * 3600
    os.utime(f"{scratch}/landing/customers/2024/01/01/c1.csv", (old, old))
    now = dt.datetime.now()
    got = {r.source: r.status for r in landing_freshness(spark, f"{scratch}/landing", now).collect()}
    assert got == {"orders": "FRESH", "customers": "STALE", "products": "MISSING", "payments": "MISSING"}


def test_csv_values_are_placed_by_header_with_standard_quoting(spark, scratch):
    # addresses made up for the test
    header = ["last_name", "customer_id", "first_name", "address", "email", "phone", "city", "state", "zip_code",
              "country", "registration_date", "customer_segment", "preferred_contact"]
    write_csv(f"{scratch}/c/c1.csv", header, [
        ["Doe", "7", "Jo", 'Flat "B", 1 Quay\nRear house', "", "", "Hull", "TX", "02101", "USA", "2024-01-02", "Basic", "sms"]])
    row = read_feed(spark, "customers", f"{scratch}/c", fmt="csv").first()
    assert (row.customer_id, row.first_name, row.last_name) == (7, "Jo", "Doe")
    assert row.address == 'Flat "B", 1 Quay\nRear house' and (row.city, row.zip_code) == ("Hull", "02101")


def test_missing_declared_column_raises_unless_allowed(spark, scratch):
    header = ["order_id", "customer_id", "product_id", "quantity", "order_date", "ship_date", "delivery_date",
              "order_status", "shipping_cost", "tax_amount", "discount_amount", "promotion_code"]
    write_csv(f"{scratch}/o/o1.csv", header, [
        ["1", "2", "3", "4", "2024-01-01", "", "", "pending", "1.00", "0.50", "0.00", ""]])
    with pytest.raises(ValueError, match="line_number"):
        read_feed(spark, "order_lines", f"{scratch}/o", fmt="csv")
    row = read_feed(spark, "order_lines", f"{scratch}/o", fmt="csv", may_lack=("line_number",)).first()
    assert (row.line_number, row.customer_id, row.product_id, row.tax_amount) == (None, 2, 3, "0.50")


def test_running_total_keeps_null_keys(spark):
    from retailstar.operators.running import running_total

    rows = spark.createDataFrame([(None, 1, 5), (None, 2, 6), (1, 1, 7)], "k int, o int, v int")
    got = {(r.k, r.o): r.t for r in running_total(rows, ["k"], ["o"], "v", "t").collect()}
    assert got == {(None, 1): 5, (None, 2): 11, (1, 1): 7}
