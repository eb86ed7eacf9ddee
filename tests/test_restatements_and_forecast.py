"""Restated revenue computed by hand, and a forecast that sees only its training lines."""

import datetime as dt
from decimal import Decimal

import pytest
from feed_rows import feed, line

from retailstar.plans.forecast import demand_forecast
from retailstar.plans.restatements import publish_restatements, revenue_restatements


def restated(spark, rows):
    prices = spark.createDataFrame([(1, Decimal("10.00")), (2, None)], "product_id bigint, price decimal(10,2)")
    return revenue_restatements(feed(spark, "order_lines", rows), prices)


def test_restatements_by_hand(spark, scratch):
    jan, feb = dt.date(2023, 1, 5), dt.date(2023, 2, 5)
    at = lambda month, day=1: dt.datetime(2023, month, day)
    rows = [
        line(1, order_date=jan, quantity="2", order_status="pending", ingested_at=at(1, 5)),
        line(1, order_date=jan, quantity="2", ingested_at=at(1, 9)),  # replaced within the month: only this one counts
        line(1, order_date=jan, quantity="2", ingested_at=at(1, 9)),  # sent again
        line(1, order_date=jan, quantity="3", ingested_at=at(3)),  # corrected two closes later
        line(2, order_date=jan, quantity="1", ingested_at=at(2)),
        line(2, order_date=feb, quantity="1", ingested_at=at(4)),  # moves to another month
        line(3, order_date=jan, quantity="5", product_id=2, ingested_at=at(1)),  # no price
        line(4, order_date=feb, quantity="junk", ingested_at=at(2)),
        line(5, order_date=feb, quantity="1", ingested_at=at(2)),
        line(5, order_date=feb, quantity="1", order_status="cancelled", ingested_at=at(5)),
    ]
    got = restated(spark, rows)
    money = lambda *values: tuple(Decimal(v).quantize(Decimal("0.01")) for v in values)
    month = lambda m: dt.date(2023, m, 1)
    want = [(month(1), month(1), *money(0, 20, 20)), (month(1), month(2), *money(20, 30, 10)),
            (month(1), month(3), *money(30, 40, 10)), (month(1), month(4), *money(40, 30, -10)),
            (month(2), month(2), *money(0, 10, 10)), (month(2), month(4), *money(10, 20, 10)),
            (month(2), month(5), *money(20, 10, -10))]
    assert sorted(map(tuple, got.collect())) == want

    early = restated(spark, [r for r in rows if r["ingested_at"] < at(4)])
    publish_restatements(early, scratch, dt.date(2023, 3, 31))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        publish_restatements(early, scratch, dt.date(2023, 3, 31))
    paths = publish_restatements(got, scratch, dt.date(2023, 5, 31))
    assert sorted(map(tuple, spark.read.parquet(paths["history"]).collect())) == want
    assert {r.order_month: r.revenue for r in spark.read.parquet(paths["latest"]).collect()} == {month(1): 30, month(2): 10}


START, SPLIT, END = dt.date(2023, 1, 2), dt.date(2024, 9, 30), dt.date(2024, 12, 29)


def test_forecast_repeats_the_season_and_ignores_later_lines(spark):
    days = [START + dt.timedelta(days=i) for i in range((END - START).days + 1)]
    busy = lambda d: 30 if d.month in (11, 12) else 10
    sold = [("a", d) for d in days for _ in range(busy(d))] + [("b", d) for d in days if d < SPLIT and d.year == 2024]
    lines = spark.createDataFrame(sold + [(None, START), ("later", END)], "category string, order_date date")
    rows = demand_forecast(lines, START, SPLIT, END).collect()
    assert len(rows) == 26 and {r.category for r in rows} == {"a", "b"}
    of_a = {r.week_start: r for r in rows if r.category == "a"}
    assert min(of_a) == SPLIT and max(of_a) == dt.date(2024, 12, 23)
    assert all(abs(r.forecast_lines - r.actual_lines) < 0.1 * r.actual_lines for r in of_a.values())
    of_b = {r.week_start: r for r in rows if r.category == "b"}  # new this year: it takes the season of all
    assert of_b[dt.date(2024, 12, 2)].forecast_lines > 2 * of_b[SPLIT].forecast_lines > 0
    assert {r.actual_lines for r in of_b.values()} == {0}
    before = {(r.category, r.week_start): r.forecast_lines for r in rows}
    earlier = demand_forecast(lines.where(lines.order_date < SPLIT), START, SPLIT, END).collect()
    assert {(r.category, r.week_start): r.forecast_lines for r in earlier} == before


def test_forecast_without_a_year_before_is_the_weekly_mean(spark):
    lines = spark.createDataFrame([("a", SPLIT - dt.timedelta(days=i)) for i in range(1, 92)], "category string, order_date date")
    rows = demand_forecast(lines, START, SPLIT, END).collect()
    assert len(rows) == 13 and all(abs(r.forecast_lines - 1) < 1e-9 for r in rows)
