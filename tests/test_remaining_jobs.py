"""Jobs without a SQL statement, tested by brute force or round trip."""

import datetime as dt
from decimal import Decimal

from retailstar import runs
from retailstar.operators.dimensions import CUSTOMER_ATTRS, conflicting_keys
from retailstar.plans.payments import QUANTILES, payment_amount_quantiles


def test_quantiles_meet_the_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    clean = runs.clean_payments(spark, root)
    got = payment_amount_quantiles(clean).collect()
    amounts = {}
    for r in clean.filter("payment_status = 'completed'").select("payment_method", "amount").collect():
        if r.amount is not None:
            amounts.setdefault(r.payment_method, []).append(r.amount)
    assert len(got) == len(amounts) * len(QUANTILES)
    for r in got:
        values = sorted(amounts[r.payment_method])
        n = len(values)
        assert r.rows == n
        below = sum(1 for v in values if v < r.value)
        at_most = sum(1 for v in values if v <= r.value)
        assert at_most > below, (r.payment_method, r.q, r.value)  # the value is one of the amounts
        # q x n lies within the value's rank range, widened by the allowed rank error
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n


def test_conflicts_list_ids_whose_newest_rows_disagree(spark):
    cols = ["customer_id", "source_file"] + CUSTOMER_ATTRS
    schema = ", ".join(f"{c} {'long' if c == 'customer_id' else 'date' if c == 'registration_date' else 'string'}"
                       for c in cols)

    def row(cid, sf, city):
        return tuple({"customer_id": cid, "source_file": sf, "city": city}.get(c) for c in cols)

    df = spark.createDataFrame([row(1, "a", "X"), row(1, "b", "Y"), row(1, "b", "Z"),
                                row(2, "a", "X"), row(2, "b", "Y"), row(2, "b", "Y"),
                                row(3, "b", None), row(3, "b", "Q")], schema)
    got = sorted((r.customer_id, r.source_file, r.variants) for r in
                 conflicting_keys(df, "customer_id", CUSTOMER_ATTRS).collect())
    assert got == [(1, "b", 2), (3, "b", 2)]


def test_product_conflicts_include_the_supplier(spark, data_dir):
    from retailstar.operators.dimensions import PRODUCT_ATTRS

    cols = ["product_id", "source_file"] + PRODUCT_ATTRS + ["supplier_id"]
    types = {"product_id": "long", "supplier_id": "long", "created_date": "date", "price": "decimal(10,2)",
             "cost": "decimal(10,2)", "weight_kg": "decimal(8,3)"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in cols)
    rows = [tuple({"product_id": 1, "source_file": "b", "supplier_id": s}.get(c) for c in cols) for s in (7, 8)]
    got = [(r.product_id, r.variants) for r in
           conflicting_keys(spark.createDataFrame(rows, schema), "product_id", PRODUCT_ATTRS + ["supplier_id"]).collect()]
    assert got == [(1, 2)]


def test_star_tables_are_empty_and_typed(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    runs.create_star_tables(spark, root).collect()
    spark.sql("INSERT INTO retail_star.dim_dates (date_key, date_value) VALUES (1, DATE'2024-01-01')")
    (day,) = spark.table("retail_star.dim_dates").collect()
    assert day.is_holiday is False and day.created_at is not None
    got = {r.table_name: r for r in runs.create_star_tables(spark, root).collect()}
    assert {r.row_count for r in got.values()} == {0} and len(got) == 4
    assert got["fact_sales"].column_count == 19
    types = {f.name: f.dataType.simpleString() for f in spark.table("retail_star.fact_sales").schema.fields}
    assert types["unit_price"] == "decimal(10,2)" and types["sales_key"] == "bigint"


def test_preview_is_the_lowest_ids(spark, data_dir):
    root = f"{data_dir}/odd"
    got = [r.customer_id for r in runs.table_preview(spark, root).collect()]
    ids = sorted({r.customer_id for r in runs.clean_customers(spark, root).select("customer_id").collect()})
    assert got == ids[:10]


def test_reading_a_feed_twice_gives_the_same_rows(spark, data_dir):
    a = runs.read_source_feed(spark, f"{data_dir}/odd")
    b = runs.read_source_feed(spark, f"{data_dir}/odd")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    raw = spark.read.parquet(f"{data_dir}/odd/order_lines.parquet")
    assert a.count() == raw.count()
