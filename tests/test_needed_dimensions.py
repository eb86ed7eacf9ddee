"""Reports build and number only the dimensions that they use."""

import datetime as dt

from feed_rows import CUSTOMER, PRODUCT, feed, line, payment

from retailstar import runs
from retailstar.operators import dimensions


def test_a_payment_report_numbers_no_dimension(spark, scratch, monkeypatch):
    lines = [line(1), line(2, order_status="pending"), line(3, product_id=2, quantity="4"), line(4, quantity="2", order_date=dt.date(2023, 5, 1))]
    for name, rows in (("customers", [CUSTOMER]), ("products", [PRODUCT, {**PRODUCT, "product_id": 2, "price": "4.00"}]),
                       ("order_lines", lines), ("payments", [payment(1, 1), payment(2, 2, amount="8.00", payment_status="failed")])):
        feed(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    numbered = []
    count = dimensions.dense_keys
    monkeypatch.setattr(dimensions, "dense_keys", lambda df, name, **options: numbered.append(name) or count(df, name, **options))
    methods = {r.payment_method: r.total_orders for r in runs.payment_method_performance(spark, scratch).collect()}
    assert methods["paypal"] == 2 and numbered == []
    top = runs.top_products_by_revenue(spark, scratch).collect()
    assert [(r.product_id, r.order_count, r.total_quantity_sold, r.total_revenue) for r in top] == [(1, 2, 3, 30), (2, 1, 4, 16)]
    assert [r.product_id for r in runs.top_products_by_quantity(spark, scratch).collect()] == [2, 1]
    assert set(numbered) == {"product_key"}
    kpis = runs.business_kpis(spark, scratch).first()
    assert (kpis.total_customers, kpis.total_orders) == (1, 3)
    assert {r.table_name: r.row_count for r in runs.table_row_counts(spark, scratch).collect()} == {
        "dim_customers": 1, "dim_products": 2, "dim_dates": 731, "fact_sales": 4}
