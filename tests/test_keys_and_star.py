"""Surrogate keys, dimensions and the fact: hand-computed cases."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.operators.dimensions import Calendar, date_dimension, latest_rows
from retailstar.operators.fact import build_star
from retailstar.operators.keys import dense_keys
from retailstar.schemas import feed_schema
from retailstar.sources.feeds import conform
from retailstar.operators import cleaning


def feed(spark, entity, rows):
    schema = feed_schema(entity)
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return conform(spark.createDataFrame(full, schema), schema)


def test_dense_keys_are_ranks_whatever_the_partitioning(spark):
    ids = [17, 3, 99, 42, 5, 1000, 8, -4]
    for parts in (1, 3, 8):
        df = spark.createDataFrame([(i,) for i in ids], "id long").repartition(parts)
        got = {r.id: r.k for r in dense_keys(df, "k", order_by=["id"], num_partitions=parts).collect()}
        assert got == {i: n + 1 for n, i in enumerate(sorted(ids))}


def test_dense_keys_without_order_are_one_to_n(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("v")).repartition(5)
    keys = [r.k for r in dense_keys(df, "k").collect()]
    assert sorted(keys) == list(range(1, 1001))


def test_fact_keys_do_not_depend_on_partitions(spark, data_dir):
    from retailstar import runs

    def keys(partitions):
        setting = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            return sorted(map(repr, runs.fact_sales(spark, f"{data_dir}/odd").collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", setting)

    few = keys(2)
    assert few == keys(60)
    numbers = sorted(int(row.split("sales_key=")[1].split(",")[0]) for row in few)
    assert numbers == list(range(1, len(few) + 1))


def test_date_dimension_default_range(spark):
    d = date_dimension(spark, Calendar()).orderBy("date_key").collect()
    assert len(d) == 731
    first = d[0]
    assert (first.date_key, first.date_value) == (1, dt.date(2023, 1, 1))
    assert (first.day_of_week, first.week_of_year, first.is_weekend) == (7, 52, True)
    assert (first.month_name, first.day_name, first.is_holiday) == ("January", "Sunday", False)


def test_latest_rows_take_the_newest_file(spark):
    df = spark.createDataFrame(
        [(1, "a", "/l/2023/01/01/x.csv"), (1, "b", "/l/2024/01/01/x.csv"), (1, "b", "/l/2024/01/01/x.csv"),
         (2, "z", "/l/2023/01/01/x.csv")], "id long, v string, source_file string")
    got = {r.id: r.v for r in latest_rows(df, "id", ["v"]).collect()}
    assert got == {1: "b", 2: "z"}


def _small_star(spark, calendar=Calendar()):
    customers = feed(spark, "customers", [
        {"customer_id": 10, "first_name": "ann", "source_file": "f1"},
        {"customer_id": 20, "first_name": "bob", "source_file": "f1"}])
    products = feed(spark, "products", [
        {"product_id": 1, "price": "100.00", "cost": "60.00", "created_date": dt.date(2023, 1, 1), "source_file": "f1"},
        {"product_id": 2, "price": "50.00", "cost": "10.00", "created_date": dt.date(2023, 1, 1), "source_file": "f1"}])
    lines = feed(spark, "order_lines", [
        # one order with two lines and two payments
        {"order_id": 1, "line_number": 1, "customer_id": 10, "product_id": 1, "quantity": "1",
         "order_date": dt.date(2023, 5, 1), "order_status": "delivered", "shipping_cost": "5", "tax_amount": "8"},
        {"order_id": 1, "line_number": 2, "customer_id": 10, "product_id": 2, "quantity": "1",
         "order_date": dt.date(2023, 5, 1), "order_status": "delivered", "shipping_cost": None, "tax_amount": "4"},
        # unknown customer, outside the calendar
        {"order_id": 2, "line_number": 1, "customer_id": 99, "product_id": 1, "quantity": "2",
         "order_date": dt.date(2022, 12, 30), "order_status": "delivered", "shipping_cost": "1", "tax_amount": "1"},
    ])
    payments = feed(spark, "payments", [
        {"payment_id": 1, "order_id": 1, "amount": "10.00", "payment_status": "failed", "payment_date": dt.date(2023, 5, 1)},
        {"payment_id": 2, "order_id": 1, "amount": "150.00", "payment_status": "completed", "payment_date": dt.date(2023, 5, 2)},
    ])
    return build_star(cleaning.clean_customers(customers), cleaning.clean_products(products),
                      cleaning.clean_order_lines(lines), cleaning.clean_payments(payments), calendar)


def test_fact_fans_out_and_keeps_orphans(spark):
    star = _small_star(spark)
    rows = star.fact_sales.collect()
    assert len(rows) == 5  # 2 lines x 2 payments, plus one line without payments
    assert sorted(r.sales_key for r in rows) == [1, 2, 3, 4, 5]
    orphan = [r for r in rows if r.order_id == 2][0]
    assert orphan.customer_key is None and orphan.order_date_key is None
    assert orphan.total_price == Decimal("200.00") and orphan.payment_amount is None
    keyed = {(r.order_id, r.product_key, r.payment_amount) for r in rows if r.order_id == 1}
    assert keyed == {(1, 1, Decimal("10.00")), (1, 1, Decimal("150.00")),
                     (1, 2, Decimal("10.00")), (1, 2, Decimal("150.00"))}
    assert {r.payment_date_key for r in rows if r.order_id == 1} == {121, 122}


def test_monthly_revenue_hand_case(spark):
    from retailstar.plans.revenue import business_kpis, monthly_revenue

    star = _small_star(spark)
    (m,) = monthly_revenue(star).collect()
    # lines (100, 5, 8) and (50, NULL, 4), each repeated for two payments
    assert (m.year, m.month, m.total_orders, m.total_line_items) == (2023, 5, 1, 4)
    assert m.gross_revenue == Decimal("300.00")
    assert m.total_revenue == Decimal("226.00")
    assert m.avg_order_value == Decimal("113.00")
    (k,) = business_kpis(star).collect()
    # the order dated outside the calendar counts here but not in the monthly report
    assert k.total_revenue == Decimal("428.00") and k.total_orders == 2 and k.total_customers == 2


def test_star_join_drops_rows_without_keys(spark):
    from retailstar.operators.fact import star_join
    from retailstar.plans.revenue import scoped_sales

    star = _small_star(spark)
    joined = star_join(star, ("customers", "products"), "order")
    assert joined.count() == 4  # the line with an unknown customer and undated order drops out
    assert {"order_month_name", "first_name", "product_id"} <= set(joined.columns)
    rev = scoped_sales(star.fact_sales, order_status="delivered", payment_status="completed")
    assert sorted(r.rev for r in rev.collect() if r.rev is not None) == [Decimal("113.00")]


def test_rebuilding_gives_the_same_keys(spark, data_dir):
    from retailstar import runs

    root = f"{data_dir}/odd"
    first = runs.star(spark, root, with_sales_key=True)
    second = runs.star(spark, root, with_sales_key=True)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        a = first.tables()[name].drop("created_at", "updated_at")
        b = second.tables()[name].drop("created_at", "updated_at")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
