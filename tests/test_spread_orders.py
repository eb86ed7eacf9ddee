"""Reports over many order lines work on whole orders part by part."""

import datetime as dt
import re

import pytest
from feed_rows import CUSTOMER, PRODUCT, feed, line, payment
from test_plans import plan_text

from retailstar import runs
from retailstar.operators import fact


def test_more_lines_make_more_parts_with_the_same_results(spark, scratch, monkeypatch):
    lines = [line(order, number, product_id=number, quantity=str(order)) for order in range(1, 11) for number in (1, 2)]
    payments = [payment(n, order) for n, order in enumerate([1, 1, 2, 3, 5, 8])]
    for name, rows in (("customers", [CUSTOMER]), ("products", [PRODUCT, {**PRODUCT, "product_id": 2}]),
                       ("order_lines", lines), ("payments", payments)):
        feed(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    for report in (runs.top_products_by_quantity, runs.top_products_by_revenue, runs.monthly_revenue):
        monkeypatch.undo()
        expected = report(spark, scratch).collect()
        monkeypatch.setattr(fact, "LINES_PER_TASK", 2, raising=False)
        spread = report(spark, scratch)
        assert spread.collect() == expected
        text = plan_text(spread)
        # lines and payments meet in 10 parts, and payments aren't copied to every task
        assert len(re.findall(r"hashpartitioning\(order_id#\d+L?, 10\)", text)) >= 2, text
        assert expected[0]["total_orders" if "total_orders" in spread.columns else "order_count"] == 10


@pytest.mark.parametrize("report", [runs.top_products_by_revenue, runs.monthly_revenue, runs.orders_by_state])
def test_lines_stream_past_a_large_dimension_unsorted(spark, scratch, monkeypatch, report):
    lines = [line(order) for order in range(1, 9)]
    lines += [line(order, product_id=order, customer_id=order, order_date=dt.date(2023, 2, 5)) for order in (9, 10)]
    for name, rows in (("customers", [CUSTOMER, {**CUSTOMER, "customer_id": 9, "state": "CA"}]),
                       ("products", [PRODUCT, {**PRODUCT, "product_id": 9}]),
                       ("order_lines", lines), ("payments", [payment(1, 1), payment(2, 1)])):
        feed(spark, name, rows).write.parquet(f"{scratch}/{name}.parquet")
    expected = report(spark, scratch).collect()
    monkeypatch.setattr(fact, "LINES_PER_TASK", 1)
    monkeypatch.setattr(fact, "BROADCAST_ROWS", 1, raising=False)
    spread = report(spark, scratch)
    assert sorted(spread.collect()) == sorted(expected) and len(expected) == 2
    key = "customer_id" if report is runs.orders_by_state else "product_id"
    text = plan_text(spread)
    assert re.search(rf"ShuffledHashJoin[^\n]*\n(?:[^\n]+\n)*?Left keys \[1\]: \[{key}#", text), text
    assert not re.search(rf"Sort *\nInput[^\n]*\nArguments: \[{key}#", text), text
