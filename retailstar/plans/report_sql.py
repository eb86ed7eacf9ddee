"""The reports, stated in DuckDB SQL over the star's common table expressions.

Independent statements of what each report returns, used to test the Spark
plans. Means and ratios are rounded half away from zero with exact integer
arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from retailstar.operators.star_sql import cents_div, mean2, ratio_div, with_star

REV = "(f.total_price + f.shipping_cost + f.tax_amount)"

MONTHLY_REVENUE_SQL = with_star(f"""
SELECT d.year, d.month, d.month_name, count(DISTINCT f.order_id) AS total_orders,
       sum(f.total_price) AS gross_revenue, sum(f.shipping_cost) AS shipping_revenue,
       sum(f.tax_amount) AS tax_revenue, sum({REV}) AS total_revenue,
       {mean2(REV)} AS avg_order_value, count(*) AS total_line_items
FROM fact_sales f JOIN dim_dates d ON f.order_date_key = d.date_key
WHERE f.order_status = 'delivered'
GROUP BY d.year, d.month, d.month_name
ORDER BY d.year, d.month""")

REVENUE_GROWTH_SQL = with_star(f"""
SELECT year, month, month_name, total_revenue, prev AS prev_month_revenue,
       {ratio_div('total_revenue - prev', 'prev', 2, '100')} AS growth_rate_percent
FROM (SELECT d.year, d.month, d.month_name, sum({REV}) AS total_revenue,
             lag(sum({REV})) OVER (ORDER BY d.year, d.month) AS prev
      FROM fact_sales f JOIN dim_dates d ON f.order_date_key = d.date_key
      WHERE f.order_status = 'delivered'
      GROUP BY d.year, d.month, d.month_name)
ORDER BY year, month""")

BUSINESS_KPIS_SQL = with_star(f"""
SELECT coalesce((SELECT sum({REV}) FROM fact_sales f WHERE f.order_status = 'delivered'), 0) AS total_revenue,
       (SELECT count(DISTINCT order_id) FROM fact_sales WHERE order_status = 'delivered') AS total_orders,
       (SELECT count(*) FROM dim_customers) AS total_customers,
       coalesce((SELECT CAST(sum({REV}) AS DOUBLE) / count({REV}) FROM fact_sales f
                 WHERE f.order_status = 'delivered'), 0) AS avg_order_value""")

TRAILING_REVENUE_SQL = with_star(f"""
SELECT d.year, d.month, d.month_name, coalesce(sum({REV}), 0) AS monthly_revenue
FROM dim_dates d
LEFT JOIN fact_sales f ON f.order_date_key = d.date_key AND f.order_status = 'delivered'
WHERE d.date_value >= DATE '2024-04-15'
GROUP BY d.year, d.month, d.month_name
ORDER BY d.year, d.month""")

MONTH_OF_YEAR_REVENUE_SQL = with_star("""
SELECT month_name, orders, revenue FROM (
  SELECT d.month, d.month_name, count(DISTINCT f.order_id) AS orders, sum(f.total_price) AS revenue
  FROM fact_sales f JOIN dim_dates d ON f.order_date_key = d.date_key
  GROUP BY d.month, d.month_name)
ORDER BY month""")

ORDERS_BY_STATE_SQL = with_star("""
SELECT c.state, count(DISTINCT f.order_id) AS orders
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.state""")

REVENUE_BY_CATEGORY_SQL = with_star("""
SELECT p.category, sum(f.quantity * f.unit_price) AS revenue
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category""")

CATEGORY_PERFORMANCE_SQL = with_star(f"""
SELECT p.category, count(DISTINCT p.product_id) AS unique_products,
       count(DISTINCT f.order_id) AS total_orders, sum(f.quantity) AS total_quantity_sold,
       sum(f.total_price) AS total_revenue, {mean2('f.total_price')} AS avg_line_item_value,
       {cents_div('sum(f.total_price) * 100', 'count(DISTINCT f.order_id)')} AS revenue_per_order
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_status = 'delivered'
GROUP BY p.category
ORDER BY total_revenue DESC NULLS FIRST, p.category""")

GEOGRAPHIC_REVENUE_SQL = with_star(f"""
SELECT c.state, c.city, count(DISTINCT c.customer_id) AS unique_customers,
       count(DISTINCT f.order_id) AS total_orders, sum({REV}) AS total_revenue,
       {mean2(REV)} AS avg_order_value,
       {cents_div(f'sum({REV}) * 100', 'count(DISTINCT c.customer_id)')} AS revenue_per_customer
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_status = 'delivered'
GROUP BY c.state, c.city
ORDER BY total_revenue DESC NULLS FIRST""")

_PROFIT = """
  sum(f.quantity) AS total_quantity_sold, sum(f.total_price) AS total_revenue,
  sum(f.quantity * p.cost) AS total_cost"""

PRODUCT_PROFITABILITY_SQL = with_star(f"""
SELECT product_id, product_name, category, brand, total_quantity_sold, total_revenue, total_cost,
       total_revenue - total_cost AS gross_profit,
       {ratio_div('total_revenue - total_cost', 'total_revenue', 2, '100')} AS gross_margin_percent
FROM (SELECT p.product_id, p.product_name, p.category, p.brand, {_PROFIT}
      FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
      WHERE f.order_status = 'delivered'
      GROUP BY p.product_id, p.product_name, p.category, p.brand
      HAVING sum(f.quantity) > 0)
ORDER BY gross_profit DESC NULLS FIRST, product_id""")

TOP_PRODUCTS_BY_REVENUE_SQL = with_star(f"""
SELECT p.product_id, p.product_name, p.category, p.brand, count(DISTINCT f.order_id) AS order_count,
       sum(f.quantity) AS total_quantity_sold, sum(f.total_price) AS total_revenue,
       {mean2('f.unit_price')} AS avg_selling_price,
       {cents_div('sum(f.total_price) * 100', 'sum(f.quantity)')} AS revenue_per_unit
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_status = 'delivered'
GROUP BY p.product_id, p.product_name, p.category, p.brand
ORDER BY total_revenue DESC NULLS FIRST, p.product_id
LIMIT 10""")

TOP_PRODUCTS_BY_QUANTITY_SQL = with_star(f"""
SELECT p.product_id, p.product_name, p.category, p.brand, sum(f.quantity) AS total_quantity_sold,
       count(DISTINCT f.order_id) AS order_count, sum(f.total_price) AS total_revenue,
       {cents_div('sum(f.quantity) * 100', 'count(f.quantity)')} AS avg_quantity_per_order
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_status = 'delivered'
GROUP BY p.product_id, p.product_name, p.category, p.brand
ORDER BY total_quantity_sold DESC NULLS FIRST, p.product_id
LIMIT 10""")

CUSTOMER_LIFETIME_VALUE_SQL = with_star(f"""
SELECT c.customer_id, c.first_name, c.last_name, c.city, c.state,
       count(DISTINCT f.order_id) AS total_orders, sum(f.quantity) AS total_items_purchased,
       sum({REV}) AS lifetime_value, {mean2(REV)} AS avg_order_value,
       min(d.date_value) AS first_order_date, max(d.date_value) AS last_order_date,
       CAST(date_diff('day', min(d.date_value), max(d.date_value)) AS INTEGER) AS customer_lifespan_days
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_dates d ON f.order_date_key = d.date_key
WHERE f.order_status = 'delivered'
GROUP BY c.customer_id, c.first_name, c.last_name, c.city, c.state
ORDER BY lifetime_value DESC NULLS FIRST, c.customer_id""")

CUSTOMER_SEGMENTS_SQL = with_star(f"""
SELECT customer_segment, count(*) AS customer_count,
       {cents_div('sum(s) * 100', 'count(s)')} AS avg_lifetime_value,
       {cents_div('sum(n) * 100', 'count(n)')} AS avg_orders_per_customer,
       {cents_div('sum(a) * 100', 'count(a)')} AS avg_order_value
FROM (SELECT CASE WHEN n >= 3 AND s >= 1000 THEN 'High Value'
                  WHEN n >= 2 AND s >= 500 THEN 'Medium Value'
                  WHEN n = 1 AND s >= 200 THEN 'One-time High Spender'
                  ELSE 'Low Value' END AS customer_segment, n, s, a
      FROM (SELECT c.customer_id, count(DISTINCT f.order_id) AS n, sum({REV}) AS s,
                   {mean2(REV)} AS a
            FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
            WHERE f.order_status = 'delivered'
            GROUP BY c.customer_id))
GROUP BY customer_segment""")

CUSTOMER_RETENTION_SQL = with_star(f"""
SELECT customer_type, count(*) AS customer_count,
       {cents_div('sum(active_months) * 100', 'count(*)')} AS avg_active_months,
       {cents_div('sum(span) * 100', 'count(*)')} AS avg_customer_lifespan_months
FROM (SELECT CASE WHEN active_months = 1 THEN 'One-time Customer'
                  WHEN span = active_months THEN 'Consistent Customer'
                  ELSE 'Intermittent Customer' END AS customer_type, active_months, span
      FROM (SELECT c.customer_id, count(DISTINCT d.year * 12 + d.month) AS active_months,
                   max(d.year * 12 + d.month) - min(d.year * 12 + d.month) + 1 AS span
            FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
            JOIN dim_dates d ON f.order_date_key = d.date_key
            WHERE f.order_status = 'delivered'
            GROUP BY c.customer_id))
GROUP BY customer_type""")

PAYMENT_METHOD_PERFORMANCE_SQL = with_star(f"""
SELECT payment_method, count(DISTINCT order_id) AS total_orders,
       sum(payment_amount) AS total_payment_amount, sum(transaction_fee) AS total_transaction_fees,
       {mean2('payment_amount')} AS avg_payment_amount, {mean2('transaction_fee')} AS avg_transaction_fee,
       {ratio_div('sum(transaction_fee)', 'sum(payment_amount)', 3, '100')} AS fee_percentage,
       count(*) FILTER (WHERE payment_status = 'completed') AS successful_payments,
       {ratio_div("count(*) FILTER (WHERE payment_status = 'completed')", 'count(*)', 2, '100')} AS success_rate_percent
FROM fact_sales
GROUP BY payment_method
ORDER BY total_payment_amount DESC NULLS FIRST, payment_method""")

MONTHLY_PAYMENT_TRENDS_SQL = with_star(f"""
SELECT d.year, d.month, d.month_name, f.payment_method, count(DISTINCT f.order_id) AS order_count,
       sum(f.payment_amount) AS total_amount, {mean2('f.payment_amount')} AS avg_payment_amount
FROM fact_sales f JOIN dim_dates d ON f.payment_date_key = d.date_key
WHERE f.payment_status = 'completed'
GROUP BY d.year, d.month, d.month_name, f.payment_method
ORDER BY d.year, d.month, f.payment_method NULLS LAST""")

TRANSACTION_FEES_SQL = with_star(f"""
SELECT payment_method, count(*) AS transaction_count, sum(payment_amount) AS total_payment_amount,
       sum(transaction_fee) AS total_fees, {mean2('transaction_fee')} AS avg_fee_per_transaction,
       min(transaction_fee) AS min_fee, max(transaction_fee) AS max_fee,
       {ratio_div('sum(transaction_fee)', 'sum(payment_amount)', 3, '100')} AS effective_fee_rate_percent
FROM fact_sales WHERE payment_status = 'completed'
GROUP BY payment_method
ORDER BY effective_fee_rate_percent DESC NULLS FIRST, payment_method""")

_ALL_COMPLETED = "(SELECT count(*) FROM fact_sales WHERE payment_status = 'completed')"

PAYMENT_DISTRIBUTION_SQL = with_star(f"""
SELECT payment_range, count(*) AS transaction_count, {mean2('payment_amount')} AS avg_payment_amount,
       sum(payment_amount) AS total_amount,
       {ratio_div('count(*)', _ALL_COMPLETED, 2, '100')} AS percentage_of_transactions
FROM (SELECT payment_amount,
             CASE WHEN payment_amount < 100 THEN 'Under $100'
                  WHEN payment_amount < 300 THEN '$100 - $299'
                  WHEN payment_amount < 500 THEN '$300 - $499'
                  WHEN payment_amount < 1000 THEN '$500 - $999'
                  ELSE '$1000+' END AS payment_range,
             CASE WHEN payment_amount < 100 THEN 1 WHEN payment_amount < 300 THEN 2
                  WHEN payment_amount < 500 THEN 3 WHEN payment_amount < 1000 THEN 4 ELSE 5 END AS band
      FROM fact_sales WHERE payment_status = 'completed')
GROUP BY payment_range, band
ORDER BY band""")

DAILY_PAYMENTS_SQL = with_star(f"""
SELECT d.date_value, d.day_name, count(DISTINCT f.order_id) AS orders_processed,
       sum(f.payment_amount) AS total_processed_amount,
       count(*) FILTER (WHERE f.payment_status = 'completed') AS successful_payments,
       count(*) FILTER (WHERE f.payment_status <> 'completed') AS failed_payments,
       {ratio_div("count(*) FILTER (WHERE f.payment_status = 'completed')", 'count(*)', 2, '100')} AS success_rate_percent
FROM fact_sales f JOIN dim_dates d ON f.payment_date_key = d.date_key
GROUP BY d.date_value, d.day_name
ORDER BY d.date_value""")

FULFILLMENT_TIMES_SQL = with_star("""
SELECT o.year, o.month, count(*) AS lines,
       avg(date_diff('day', o.date_value, s.date_value)) AS avg_days_to_ship,
       avg(CASE WHEN dd.date_value IS NOT NULL THEN date_diff('day', s.date_value, dd.date_value) END) AS avg_days_to_deliver
FROM fact_sales f JOIN dim_dates o ON f.order_date_key = o.date_key
LEFT JOIN dim_dates s ON f.ship_date_key = s.date_key
LEFT JOIN dim_dates dd ON f.delivery_date_key = dd.date_key
GROUP BY o.year, o.month
ORDER BY o.year, o.month""")

ISSUE_COUNTS_SQL = with_star("""
SELECT 'Null customer keys' AS check_name, count(*) FILTER (WHERE customer_key IS NULL) AS issue_count FROM fact_sales
UNION ALL SELECT 'Null product keys', count(*) FILTER (WHERE product_key IS NULL) FROM fact_sales
UNION ALL SELECT 'Negative quantities', count(*) FILTER (WHERE quantity < 0) FROM fact_sales
UNION ALL SELECT 'Zero or negative prices', count(*) FILTER (WHERE unit_price <= 0) FROM fact_sales""")

SALES_DETAIL_SQL = with_star("""
SELECT c.first_name, c.last_name, p.product_name, f.quantity, f.total_price
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
JOIN dim_products p ON f.product_key = p.product_key""")

CLEAN_ORDER_LINES_SQL = with_star("SELECT * FROM clean_order_lines")
CLEAN_PAYMENTS_SQL = with_star("SELECT * FROM clean_payments")
CLEAN_CUSTOMERS_SQL = with_star("SELECT * FROM clean_customers")
CLEAN_PRODUCTS_SQL = with_star("SELECT * FROM clean_products")
FACT_SALES_SQL = with_star("SELECT * EXCLUDE (order_month) FROM fact_sales")
PRODUCT_DIMENSION_SQL = with_star("SELECT * EXCLUDE (supplier_id) FROM dim_products")
CUSTOMER_DIMENSION_SQL = with_star("SELECT * FROM dim_customers")

REPORT_SQL = {
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "revenue_growth": REVENUE_GROWTH_SQL,
    "business_kpis": BUSINESS_KPIS_SQL,
    "trailing_revenue": TRAILING_REVENUE_SQL,
    "month_of_year_revenue": MONTH_OF_YEAR_REVENUE_SQL,
    "orders_by_state": ORDERS_BY_STATE_SQL,
    "revenue_by_category": REVENUE_BY_CATEGORY_SQL,
    "payment_method_performance": PAYMENT_METHOD_PERFORMANCE_SQL,
    "monthly_payment_trends": MONTHLY_PAYMENT_TRENDS_SQL,
    "transaction_fees": TRANSACTION_FEES_SQL,
    "payment_distribution": PAYMENT_DISTRIBUTION_SQL,
    "daily_payments": DAILY_PAYMENTS_SQL,
    "fulfillment_times": FULFILLMENT_TIMES_SQL,
    "issue_counts": ISSUE_COUNTS_SQL,
    "clean_order_lines": CLEAN_ORDER_LINES_SQL,
    "clean_payments": CLEAN_PAYMENTS_SQL,
    "clean_customers": CLEAN_CUSTOMERS_SQL,
    "clean_products": CLEAN_PRODUCTS_SQL,
}
