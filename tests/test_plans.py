"""Plan properties: no Python evaluation, pruned scans, no unbounded single-partition windows."""

import contextlib
import io

import pytest

from retailstar import runs


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_revenue_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(runs.monthly_revenue(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "order_status" in line]
    assert scans, text
    for line in scans:
        assert "promotion_code" not in line and "discount_amount" not in line


def test_monthly_windows_run_over_aggregates(spark, data_dir):
    text = plan_text(runs.revenue_growth(spark, f"{data_dir}/sf0.001"))
    window_pos = text.index("Window")
    agg_pos = text.rindex("HashAggregate")
    # the single-partition window sits above the final monthly aggregate
    assert window_pos < agg_pos


@pytest.mark.parametrize("name, unused", [("monthly_revenue", {"customer_id"}),
                                          ("payment_method_performance", {"customer_id", "product_id"})])
def test_reports_join_only_the_dimensions_they_use(spark, data_dir, name, unused):
    text = plan_text(getattr(runs, name)(spark, f"{data_dir}/sf0.001"))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema") and "quantity" in line]
    assert scans, text
    assert not any(column in line for line in scans for column in unused)
