"""Inventory ledger and valuation against brute force; line version merging."""

import datetime as dt
import random
from decimal import Decimal

from retailstar.operators.inventory import inventory_ledger, inventory_valuation, movements


def test_ledger_matches_brute_force(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/inventory_movements.parquet")
    got = {r.movement_id: r.running_stock for r in inventory_ledger(raw).collect()}
    m = sorted(movements(raw).collect(), key=lambda r: (r.product_id, r.warehouse_location, r.movement_date, r.movement_id))
    expect, run, last = {}, 0, None
    for r in m:
        k = (r.product_id, r.warehouse_location)
        if k != last:
            run, last = 0, k
        run += r.signed_quantity or 0
        expect[r.movement_id] = run
    assert got == expect


def test_valuation_matches_brute_force(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/odd/inventory_movements.parquet")
    got = {(r.product_id, r.warehouse_location): r for r in inventory_valuation(raw).collect()}
    sums = {}
    for r in movements(raw).collect():
        s = sums.setdefault((r.product_id, r.warehouse_location), [0, 0, 0, Decimal(0), Decimal(0), Decimal(0)])
        q, c = r.quantity, r.cost_per_unit
        idx = {"stock_in": 0, "stock_out": 1, "stock_adjustment": 2}.get(r.movement_type)
        if idx is None or q is None:
            continue
        s[idx] += q
        if c is not None:
            s[idx + 3] += abs(q) * c * (-1 if idx == 2 and q < 0 else 1)
    assert set(got) == set(sums)
    for k, s in sums.items():
        r = got[k]
        assert (r.units_received, r.units_sold, r.units_adjusted) == tuple(s[:3])
        assert (r.cost_received, r.cost_sold, r.cost_adjusted) == tuple(s[3:])
        assert r.units_on_hand == s[0] - s[1] + s[2]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "order_id long, line_number int, status string, ingested_at timestamp_ntz")


def test_running_total_splits_a_hot_key(spark):
    from retailstar.operators.running import running_total

    # one key holds most rows, all on one day
    rows = [(1, 0, i, (i % 7) - 2) for i in range(3000)] + [(2, 0, i, 1) for i in range(50)] + [(3, 0, 0, None)]
    df = spark.createDataFrame(rows, "k long, d int, id long, v int")
    got = {(r.k, r.id): r.total for r in running_total(df, ["k"], ["d", "id"], "v", "total", slices=6).collect()}
    expect, run = {}, {}
    for k, d, i, v in sorted(rows):
        run[k] = run.get(k, 0) + (v or 0)
        expect[(k, i)] = run[k]
    assert got == expect
