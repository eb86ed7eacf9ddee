"""Small landed feeds for tests. Customers, orders and payments in them are made up."""

import datetime as dt

from retailstar.schemas import feed_schema


def feed(spark, entity, rows):
    """A landed feed from dicts; columns that a row doesn't give are NULL."""
    schema = feed_schema(entity)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(order_id, number=1, **values):
    return {"order_id": order_id, "line_number": number, "customer_id": 1, "product_id": 1, "quantity": "1",
            "order_date": dt.date(2023, 1, 5), "order_status": "delivered", "shipping_cost": "1.00", "tax_amount": "0.50",
            "source_file": "o1", "ingested_at": dt.datetime(2023, 1, 6), **values}


def payment(payment_id, order_id, **values):
    return {"payment_id": payment_id, "order_id": order_id, "payment_method": "paypal", "payment_status": "completed",
            "payment_date": dt.date(2023, 1, 7), "amount": "12.00", "transaction_fee": "0.10", "source_file": "y1",
            "ingested_at": dt.datetime(2023, 1, 8), **values}


CUSTOMER = {"customer_id": 1, "first_name": "a", "last_name": "b", "email": "a@b.co", "city": "X", "state": "NY",
            "zip_code": "01234", "country": "USA", "source_file": "c1"}
PRODUCT = {"product_id": 1, "product_name": "p", "category": "c", "subcategory": "s", "brand": "b", "price": "10.00",
           "cost": "5.00", "created_date": dt.date(2023, 1, 1), "source_file": "p1"}
