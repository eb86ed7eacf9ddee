"""Order reports on small cases worked out by hand."""

import datetime as dt
from decimal import Decimal

from retailstar.operators.cleaning import clean_products
from retailstar.plans.orders import payment_reconciliation, products_bought_together, reorder_list
from retailstar.schemas import feed_schema


def feed(spark, entity, rows):
    """A feed with the given values; columns that a row leaves out are NULL."""
    schema = feed_schema(entity)
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def line(order, number, product, quantity="1", status="delivered", day=dt.date(2024, 12, 1), at=1, charge="0.00"):
    return {"order_id": order, "line_number": number, "product_id": product, "quantity": quantity, "order_date": day,
            "order_status": status, "shipping_cost": charge, "tax_amount": "0.00", "discount_amount": "0.00",
            "ingested_at": dt.datetime(2024, 12, at)}


def payment(key, order, amount, status="completed"):
    return {"payment_id": key, "order_id": order, "amount": amount, "payment_status": status}


def test_orders_are_reconciled_with_payments(spark):
    products = feed(spark, "products", [{"product_id": 1, "price": "10.00", "source_file": "a"}])
    lines = feed(spark, "order_lines", [
        line(1, 1, 1, "2", charge="1.00"), line(1, 2, 9, status=" Cancelled"),  # 21.00, the other line does not count
        line(2, 1, 1, "5"), line(2, 1, 1, "1", at=2),  # the later version counts: 10.00
        line(3, 1, 1), line(4, 1, 9), line(5, 1, 1, "0"), line(6, 1, 1, status="cancelled"), line(7, 1, 1, status=None)])
    payments = feed(spark, "payments", [
        payment(1, 1, "21.00"), payment(1, 1, "21.00"), payment(2, 2, "4.00"), payment(3, 3, "10.00", "failed"),
        payment(4, 7, "12.00"), payment(5, 8, "0.00", "failed")])
    got = {r.order_id: r[1:] for r in payment_reconciliation(lines, payments, clean_products(products)).collect()}
    d = Decimal
    assert got == {
        1: (d("21.00"), d("21.00"), d("0.00"), "matched"), 2: (d("10.00"), d("4.00"), d("-6.00"), "underpaid"),
        3: (d("10.00"), d("0.00"), d("-10.00"), "unpaid"), 4: (None, d("0.00"), None, "unpriced"),
        5: (None, d("0.00"), None, "unpriced"), 6: (d("0.00"), d("0.00"), d("0.00"), "matched"),
        7: (d("10.00"), d("12.00"), d("2.00"), "overpaid"), 8: (None, d("0.00"), None, "no_order")}


def test_products_pair_up_once_per_order(spark):
    lines = feed(spark, "order_lines", [line(1, 1, 5), line(1, 2, 3), line(1, 3, 3), line(2, 1, 3), line(2, 2, 5),
                                        line(3, 1, 3), line(4, 1, 7), line(4, 2, 5, status="pending")])
    assert [tuple(r) for r in products_bought_together(lines).collect()] == [(3, 5, 2, 3, 2, 2 * 4 / (3 * 2))]


def test_reorder_list_takes_the_newest_stock(spark):
    stock = lambda p, f, n, level, s=None: {"product_id": p, "source_file": f, "stock_quantity": n, "reorder_level": level,
                                            "supplier_id": s}
    products = feed(spark, "products", [
        stock(1, "a", 99, 5), stock(1, "b", 9, 5, 8), stock(1, "b", 5, None, 7),  # 5 in stock, level 5, supplier 7
        stock(2, "a", 0, 0), stock(3, "a", None, 5), stock(4, "b", 6, 5)])
    suppliers = spark.createDataFrame([(7, "Seven", "s@x", True)], "supplier_id long, supplier_name string, email string, is_active boolean")
    lines = feed(spark, "order_lines", [line(1, 1, 1, "10", day=dt.date(2024, 10, 3)), line(2, 1, 1, "7", day=dt.date(2024, 10, 2))])
    got = sorted(tuple(r) for r in reorder_list(products, suppliers, lines, dt.date(2024, 12, 31)).collect())
    assert got == [(1, 5, 5, 7, "Seven", "s@x", True, 10, 45.0), (2, 0, 0, None, None, None, None, 0, None)]
