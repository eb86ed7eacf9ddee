"""Reports over the star, by name.

``REPORTS`` maps a report name to a function of a ``Star`` (with the
reports' default arguments), so the same reports run over a star built in
memory or one read back from storage with ``sources.tables.read_star``.
"""

from __future__ import annotations

from retailstar.plans import payments, revenue

REPORTS = {
    "monthly_revenue": revenue.monthly_revenue,
    "revenue_growth": revenue.revenue_growth,
    "business_kpis": revenue.business_kpis,
    "trailing_revenue": revenue.trailing_revenue,
    "month_of_year_revenue": revenue.month_of_year_revenue,
    "orders_by_state": revenue.orders_by_state,
    "revenue_by_category": revenue.revenue_by_category,
    "fulfillment_times": revenue.fulfillment_times,
    "payment_method_performance": payments.payment_method_performance,
    "monthly_payment_trends": payments.monthly_payment_trends,
    "transaction_fees": payments.transaction_fees,
    "payment_distribution": payments.payment_distribution,
    "daily_payments": payments.daily_payments,
}
