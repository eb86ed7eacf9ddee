"""Quality checks: each seen to pass and to fail."""

import datetime as dt
from decimal import Decimal

import pytest

from retailstar.quality import checks


def test_validate_table_null_limit(spark):
    five = spark.createDataFrame([(i, None if i < 5 else "x") for i in range(100)], "id long, v string")
    six = spark.createDataFrame([(i, None if i < 6 else "x") for i in range(100)], "id long, v string")
    r5 = {r.column_name: r for r in checks.validate_table(five, ["id"]).collect()}
    r6 = {r.column_name: r for r in checks.validate_table(six, ["id"]).collect()}
    assert r5["v"].status == "PASS" and r5["v"].null_percentage == 5.0
    assert r6["v"].status == "FAIL"
    checks.enforce_validation(five, checks.validate_table(five, ["id"]), ["id"])
    with pytest.raises(checks.QualityError):
        checks.enforce_validation(six, checks.validate_table(six, ["id"]), ["id"])
    with pytest.raises(checks.QualityError):
        checks.enforce_validation(five, checks.validate_table(five, ["id"]), ["id", "missing"])
    optional = checks.validate_table(six, ["id"], optional=["v"])
    assert {r.status for r in optional.collect()} == {"PASS"}


def test_duplicate_rows_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None)], "a long, b string")
    (r,) = checks.duplicate_rows({"t": df}).collect()
    assert (r.total_rows, r.duplicate_rows, r.duplicate_percentage, r.status) == (2, 1, 50.0, "WARN")


def test_duplicate_rows_tell_rows_of_equal_hash_apart(spark):
    # hashes skip NULLs, so the first two rows share one
    rows = [(None, "x"), ("x", None), ("x", "y"), ("x", "y"), ("x", "y"), ("z", "y")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.selectExpr("xxhash64(a, b)").distinct().count() == 3
    (r, empty) = checks.duplicate_rows({"t": df, "none": df.limit(0)}).collect()
    assert (r.total_rows, r.duplicate_rows) == (6, 2)
    assert (empty.total_rows, empty.duplicate_rows, empty.duplicate_percentage, empty.status) == (0, 0, 0.0, "PASS")


def _fact(spark, rows):
    schema = "customer_key long, product_key long, quantity int, unit_price decimal(10,2)"
    return spark.createDataFrame(rows, schema)


def test_ranges_and_audit_treat_zero_quantity_differently(spark):
    fact = _fact(spark, [(1, 1, 0, Decimal("1.00")), (1, 1, 2, None)])
    ranges = {r.subject: r.status for r in checks.check_ranges(fact).collect()}
    assert ranges == {"quantity": "PASS", "unit_price": "PASS"}
    dims = spark.createDataFrame([(1,)], "customer_key long")
    prods = spark.createDataFrame([(1,)], "product_key long")
    dates = spark.range(3)
    (a,) = checks.warehouse_audit({"dim_customers": dims, "dim_products": prods, "dim_dates": dates,
                                   "fact_sales": fact}).collect()
    assert a.invalid_quantities == 1 and a.critical is True and a.dim_dates_count == 3


def test_foreign_keys_count_nulls_and_unknown_keys(spark):
    fact = _fact(spark, [(1, 1, 1, Decimal("1")), (None, 1, 1, Decimal("1")), (7, 1, 1, Decimal("1"))])
    dims = spark.createDataFrame([(1,)], "customer_key long")
    prods = spark.createDataFrame([(1,)], "product_key long")
    got = {r.subject: (r.actual, r.status) for r in checks.check_foreign_keys(fact, dims, prods).collect()}
    assert got == {"customer_key": (2, "FAIL"), "product_key": (0, "PASS")}


def _star_of(spark, fact_rows):
    schema = "order_id long, customer_key long, product_key long, quantity int, unit_price decimal(10,2)"
    return {
        "dim_customers": spark.createDataFrame([(1, 10, "a@b.co"), (2, 20, None)], "customer_key long, customer_id long, email string"),
        "dim_products": spark.createDataFrame([(1, 5, "cup", Decimal("2"))],
                                              "product_key long, product_id long, product_name string, price decimal(10,2)"),
        "dim_dates": spark.range(3),
        "fact_sales": spark.createDataFrame(fact_rows, schema),
    }


def test_suite_counts_every_check_in_one_pass(spark):
    price = Decimal("2")
    tables = _star_of(spark, [(1, 1, 1, 1, price), (1, 9, 1, -1, price), (2, None, 1, 1, Decimal("0")), (3, None, None, 1, None)])
    suite = checks.quality_suite(tables, {"dim_customers": 2, "dim_products": tables["dim_products"], "dim_dates": 4, "fact_sales": 4})
    got = {(r.check_name, r.table_name, r.subject): (r.expected, r.actual, r.status) for r in suite.collect()}
    failed = {k: v[1] for k, v in got.items() if v[2] == "FAIL"}
    assert len(got) == 18
    assert failed == {
        ("row_count", "dim_dates", "*"): 3, ("not_null", "dim_customers", "email"): 1,
        ("not_null", "fact_sales", "customer_key"): 2, ("not_null", "fact_sales", "product_key"): 1,
        ("not_null", "fact_sales", "unit_price"): 1, ("foreign_key", "fact_sales", "customer_key"): 3,
        ("foreign_key", "fact_sales", "product_key"): 1, ("range", "fact_sales", "quantity"): 1,
        ("range", "fact_sales", "unit_price"): 1}
    (audit,) = checks.warehouse_audit(tables).collect()
    assert (audit.null_customer_keys, audit.orphaned_customer_refs, audit.null_product_keys, audit.orphaned_product_refs) == (2, 1, 1, 0)


def test_suite_of_an_empty_fact(spark):
    tables = _star_of(spark, [])
    suite = checks.quality_suite(tables, {"dim_customers": 2, "dim_products": 1, "dim_dates": 3, "fact_sales": 0}).collect()
    assert {(r.table_name, r.subject) for r in suite if r.status == "FAIL"} == {("dim_customers", "email")}
    assert all(r.actual == 0 for r in suite if r.table_name == "fact_sales")


def test_unique_keys_and_score(spark):
    t = spark.createDataFrame([(1,), (1,), (None,), (2,)], "k long")
    (r,) = checks.check_unique_keys({"t": t}, {"t": ["k"]}).collect()
    assert (r.actual, r.status) == (2, "FAIL")
    (s,) = checks.quality_score(checks.check_unique_keys({"t": t}, {"t": ["k"]})).collect()
    assert (s.passed, s.total, s.score, s.gate) == (0, 1, 0.0, "FAIL")
    with pytest.raises(checks.QualityError):
        checks.enforce_gate(checks.quality_score(checks.check_unique_keys({"t": t}, {"t": ["k"]})))


def test_formats(spark):
    # made-up contact data for the test
    rows = [("a@b.co", "555-012-3456", "NY"), ("bad@", "5550123", "ZZ"), ("x y@b.co", "1-555-012-3456", None),
            (None, "", "DC"), ("a@b", None, "ny")]
    df = spark.createDataFrame(rows, "email string, phone string, state string")
    (r,) = checks.check_formats(df).collect()
    assert (r.checked_rows, r.invalid_emails, r.invalid_phones, r.invalid_states) == (5, 3, 2, 2)


def test_freshness(spark):
    files = spark.createDataFrame([
        ("/l/customers/a.csv", "customers", 10, dt.datetime(2025, 12, 31, 12)),
        ("/l/products/a.csv", "products", 5, dt.datetime(2025, 1, 1)),
        ("/l/orders/a.csv", "orders", 7, dt.datetime(2025, 12, 31, 23)),
        ("/l/other/a.csv", "other", 7, dt.datetime(2025, 12, 31, 23))],
        "file_path string, source string, size_bytes long, modified_at timestamp_ntz")
    got = {r.source: (r.file_count, r.total_bytes, r.status)
           for r in checks.source_freshness(files, dt.datetime(2026, 1, 1)).collect()}
    assert got == {"customers": (1, 10, "FRESH"), "products": (1, 5, "STALE"),
                   "orders": (1, 7, "FRESH"), "payments": (0, 0, "MISSING")}
    with pytest.raises(checks.QualityError):
        checks.enforce_freshness(checks.source_freshness(files, dt.datetime(2026, 1, 1)))
