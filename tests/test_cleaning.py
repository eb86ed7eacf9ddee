"""Cleaning: hand-computed cases, odd values, and cleaning twice equals once."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.functions.text import NULL_MARKERS
from retailstar.operators import cleaning
from retailstar.schemas import feed_schema
from retailstar.sources.feeds import conform


def feed(spark, entity, rows):
    """A feed built from dicts; missing columns are NULL."""
    schema = feed_schema(entity)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return conform(spark.createDataFrame(full, schema), schema)


def test_names_are_stripped_and_title_cased(spark):
    df = feed(spark, "customers", [
        {"customer_id": 1, "first_name": "\to'neil ", "last_name": "ana-lise\n", "phone": "(555) 010-1x",
         "email": "  A.B@X.COM ", "state": " ny\t", "zip_code": " 02101 "},
        {"customer_id": 2, "first_name": "McDan", "last_name": "JOSÉ maría", "phone": None},
    ])
    out = {r.customer_id: r for r in cleaning.clean_customers(df).collect()}
    assert out[1].first_name == "O'Neil"
    assert out[1].last_name == "Ana-Lise"
    assert out[1].phone == "555010-1"
    assert out[1].email == "a.b@x.com"
    assert out[1].state == "NY"
    assert out[1].zip_code == "02101"
    assert out[2].first_name == "Mcdan"
    assert out[2].last_name == "José María"
    assert out[2].phone is None


def test_title_case_agrees_with_python(spark):
    words = ["o'neil", "ana-lise", "élodie", "1abc", "mary  ann", "e-readers", "t-shirts", "x"]
    df = feed(spark, "customers", [{"customer_id": i, "first_name": w} for i, w in enumerate(words)])
    got = {r.customer_id: r.first_name for r in cleaning.clean_customers(df).collect()}
    assert got == {i: w.title() for i, w in enumerate(words)}


def test_quantities_keep_positive_whole_numbers(spark):
    qty = ["2", "2.0", "0", "-1", "abc", "", None, " 3 ", "1.5", "NaN", "1e1"]
    df = feed(spark, "order_lines", [{"order_id": i, "line_number": 1, "quantity": q,
                                      "order_date": dt.date(2023, 5, 1)} for i, q in enumerate(qty)])
    got = sorted((r.order_id, r.quantity) for r in cleaning.clean_order_lines(df).collect())
    assert got == [(0, 2), (1, 2), (7, 3), (10, 10)]


def test_money_text_parsing(spark):
    prices = ["19.99", "$19.99", "12,50", "N/A", "abc", "NaN", "-3.5", "0", " 2.005 ", "1e2",
              "Infinity", "99999999999.99"]
    df = feed(spark, "products", [{"product_id": i, "price": p} for i, p in enumerate(prices)])
    got = {r.product_id: r.price for r in cleaning.clean_products(df).collect()}
    assert got == {0: Decimal("19.99"), 1: None, 2: None, 3: None, 4: None, 5: None,
                   6: Decimal("-3.50"), 7: Decimal("0.00"), 8: Decimal("2.01"), 9: Decimal("100.00"),
                   10: None, 11: None}


def test_payments_keep_positive_amounts(spark):
    df = feed(spark, "payments", [
        {"payment_id": 1, "order_id": 1, "amount": "0.00", "payment_status": "FAILED "},
        {"payment_id": 2, "order_id": 1, "amount": " 10.00", "payment_status": "\tCompleted"},
        {"payment_id": 3, "order_id": 2, "amount": None},
        {"payment_id": 4, "order_id": 2, "amount": "-5"},
    ])
    got = [(r.payment_id, r.payment_status) for r in cleaning.clean_payments(df).collect()]
    assert got == [(2, "completed")]


def test_null_markers_become_null_and_other_text_is_kept(spark):
    rows = [{"order_id": i, "line_number": 1, "order_status": m} for i, m in enumerate(NULL_MARKERS)]
    rows.append({"order_id": 100, "line_number": 1, "order_status": " na "})
    df = feed(spark, "order_lines", rows)
    got = {r.order_id: r.order_status for r in df.collect()}
    assert all(got[i] is None for i in range(len(NULL_MARKERS)))
    assert got[100] == " na "


def test_cleaning_twice_equals_once(spark, data_dir):
    from retailstar.sources.feeds import FeedStore

    feeds = FeedStore(spark, f"{data_dir}/odd")
    for entity in ("customers", "products", "order_lines", "payments"):
        once = cleaning.CLEANERS[entity](feeds.read(entity))
        # Re-render parsed numbers as text so the cleaner can read its own output.
        as_text = once.select(*[F.col(c).cast("string").alias(c) if c in
                                ("price", "cost", "weight_kg", "quantity", "shipping_cost", "tax_amount",
                                 "discount_amount", "amount", "transaction_fee") else F.col(c)
                                for c in once.columns])
        twice = cleaning.CLEANERS[entity](as_text)
        assert once.exceptAll(twice).count() == 0
        assert twice.exceptAll(once).count() == 0
