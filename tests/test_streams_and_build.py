"""Streams equal their batch form across a restart; the warehouse publishes only after its gate."""

import datetime as dt
from retailstar.operators.dimensions import Calendar, product_dimension
from retailstar.pipeline.warehouse import build_warehouse, published_star
from retailstar.plans.revenue import monthly_revenue
from retailstar.schemas import feed_schema
from retailstar.sources.feeds import FeedStore


def raw(spark, entity, rows):
    schema = feed_schema(entity)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(i, **kw):
    base = dict(order_id=i, line_number=1, customer_id=1, product_id=1, quantity="1",
                order_date=dt.date(2023, 1 + i % 12, 3), order_status="delivered", shipping_cost="1.00",
                tax_amount="0.50", source_file=f"f{i}", ingested_at=dt.datetime(2024, 1, 1) + dt.timedelta(hours=i))
    base.update(kw)
    return base


def _feeds(spark, folder, duplicate_payment=False):
    # made-up customer for the test
    customers = [dict(customer_id=1, first_name="a", last_name="b", email="a@b.co", city="X", state="NY",
                      zip_code="01234", country="USA", source_file="c1")]
    products = [dict(product_id=1, product_name="p", category="c", subcategory="s", brand="b", price="10.00",
                     cost="5.00", created_date=dt.date(2023, 1, 1), source_file="p1")]
    lines = [line(i) for i in range(5)]
    payments = [dict(payment_id=i, order_id=i, payment_method="paypal", payment_status="completed",
                     payment_date=dt.date(2023, 2, 1), amount="12.00", source_file="y1",
                     ingested_at=dt.datetime(2024, 1, 1)) for i in range(5)]
    if duplicate_payment:
        payments.append(dict(payments[0], payment_id=99))
    for name, rows in (("customers", customers), ("products", products), ("order_lines", lines),
                       ("payments", payments)):
        raw(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    return FeedStore(spark, folder)


def test_warehouse_publishes_only_after_gate(spark, scratch):
    target = f"{scratch}/warehouse"
    good = build_warehouse(spark, _feeds(spark, f"{scratch}/good"), target, Calendar(), run_id=1,
                           history_path=f"{scratch}/history")
    assert good.published
    assert {r.table_name: (r.row_count, r.published) for r in good.row_counts.collect()} == {
        "dim_customers": (1, True), "dim_products": (1, True), "dim_dates": (731, True), "fact_sales": (5, True)}
    bad = build_warehouse(spark, _feeds(spark, f"{scratch}/bad", duplicate_payment=True), target, Calendar(),
                          run_id=2, history_path=f"{scratch}/history")
    assert not bad.published
    current = published_star(spark, target)
    assert current.fact_sales.count() == 5
    runs = {r.run_id: r for r in spark.read.parquet(f"{scratch}/history/runs").collect()}
    assert runs[1].status == "success" and runs[2].status == "failed"
    assert runs[2].raw_rows == {"customers": 1, "products": 1, "orders": 5, "payments": 6}
