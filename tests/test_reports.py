"""Report semantics on small hand-built stars."""

import datetime as dt
from decimal import Decimal


from retailstar.operators.dimensions import Calendar, date_dimension
from retailstar.operators.fact import Star
from retailstar.plans import payments, revenue

FACT_SCHEMA = (
    "sales_key bigint, order_id bigint, customer_key bigint, product_key bigint, order_date_key int, "
    "ship_date_key int, delivery_date_key int, payment_date_key int, quantity int, "
    "unit_price decimal(10,2), total_price decimal(10,2), shipping_cost decimal(10,2), "
    "tax_amount decimal(10,2), payment_amount decimal(10,2), transaction_fee decimal(10,2), "
    "order_status string, payment_method string, payment_status string")
CAL = Calendar()


def key(d):
    return (d - CAL.start).days + 1


def star_of(spark, facts, customer_ids=(), product_ids=()):
    rows = []
    for i, f in enumerate(facts):
        base = dict(sales_key=i + 1, order_id=i, customer_key=1, product_key=1, order_date_key=key(dt.date(2023, 1, 5)),
                    ship_date_key=None, delivery_date_key=None, payment_date_key=None, quantity=1,
                    unit_price=Decimal("1.00"), total_price=Decimal("1.00"), shipping_cost=Decimal("0.00"),
                    tax_amount=Decimal("0.00"), payment_amount=None, transaction_fee=None,
                    order_status="delivered", payment_method=None, payment_status=None)
        base.update(f)
        rows.append(tuple(base[c.split()[0]] for c in FACT_SCHEMA.split(", ")))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    cust = spark.createDataFrame([(k, k, f"n{k}", "x", "c", "NY") for k in (customer_ids or [1])],
                                 "customer_key long, customer_id long, first_name string, last_name string, city string, state string")
    prod = spark.createDataFrame([(k, k, f"p{k}", "Cat", "B", Decimal("1.00"), Decimal("0.50")) for k in (product_ids or [1])],
                                 "product_key long, product_id long, product_name string, category string, brand string, price decimal(10,2), cost decimal(10,2)")
    return Star(cust, prod, date_dimension(spark, CAL), fact, CAL)


def test_mean_is_exact_not_avg_rounded(spark):
    facts = [dict(order_id=1, total_price=Decimal("0.01"))] * 10000 + [dict(order_id=1, total_price=Decimal("0.00"))] * 10001
    (m,) = revenue.monthly_revenue(star_of(spark, facts)).collect()
    assert m.avg_order_value == Decimal("0.00")


def test_growth_skips_empty_months(spark):
    facts = [dict(order_date_key=key(dt.date(2023, 1, 10)), total_price=Decimal("100.00")),
             dict(order_date_key=key(dt.date(2023, 3, 10)), total_price=Decimal("150.00"))]
    rows = revenue.revenue_growth(star_of(spark, facts)).collect()
    assert [(r.month, r.prev_month_revenue, r.growth_rate_percent) for r in rows] == [
        (1, None, None), (3, Decimal("100.00"), Decimal("50.00"))]


def test_payment_bands(spark):
    amounts = ["99.99", "100.00", "999.99", "1000.00"]
    facts = [dict(payment_amount=Decimal(a), payment_status="completed") for a in amounts]
    rows = payments.payment_distribution(star_of(spark, facts)).collect()
    assert [(r.payment_range, r.percentage_of_transactions) for r in rows] == [
        ("Under $100", Decimal("25.00")), ("$100 - $299", Decimal("25.00")),
        ("$500 - $999", Decimal("25.00")), ("$1000+", Decimal("25.00"))]


def test_kpis_on_empty_fact(spark):
    (k,) = revenue.business_kpis(star_of(spark, [dict(order_status="pending")])).collect()
    assert (k.total_revenue, k.total_orders, k.avg_order_value) == (Decimal("0.00"), 0, 0.0)


def test_daily_payments_counts_pending_as_failed(spark):
    pk = key(dt.date(2023, 2, 1))
    facts = [dict(payment_date_key=pk, payment_status=s) for s in ("completed", "pending", "failed", None)]
    (r,) = payments.daily_payments(star_of(spark, facts)).collect()
    assert (r.successful_payments, r.failed_payments, r.success_rate_percent) == (1, 2, Decimal("25.00"))
