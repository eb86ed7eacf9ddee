"""The quality checks, stated in DuckDB SQL over the landed feeds and the star's CTEs.

Independent statements of what each check returns, used to test the Spark jobs.
"""

from __future__ import annotations

from retailstar.operators.star_sql import nm, num, with_star

NULL_PCT = "CAST(100.0 * {n} / {t} AS DOUBLE)"

SOURCE_AUDIT_SQL = with_star(f"""
SELECT 'customers' AS source, 'row_count' AS metric, count(*) AS value, false AS critical FROM raw_customers
UNION ALL SELECT 'customers', 'null_emails', count(*) FILTER (WHERE email IS NULL), false FROM raw_customers
UNION ALL SELECT 'customers', 'duplicate_ids', count(*) - count(DISTINCT customer_id),
                 count(*) - count(DISTINCT customer_id) > 0 FROM raw_customers
UNION ALL SELECT 'products', 'row_count', count(*), false FROM raw_products
UNION ALL SELECT 'products', 'null_prices', count(*) FILTER (WHERE {num('price', 'DOUBLE', 10)} IS NULL), false FROM raw_products
UNION ALL SELECT 'products', 'negative_prices', count(*) FILTER (WHERE {num('price', 'DOUBLE', 10)} < 0),
                 count(*) FILTER (WHERE {num('price', 'DOUBLE', 10)} < 0) > 0 FROM raw_products
UNION ALL SELECT 'orders', 'row_count', count(*), false FROM raw_order_lines
UNION ALL SELECT 'orders', 'null_quantities', count(*) FILTER (WHERE {num('quantity', 'DOUBLE', 10)} IS NULL), false FROM raw_order_lines
UNION ALL SELECT 'orders', 'negative_quantities', count(*) FILTER (WHERE {num('quantity', 'DOUBLE', 10)} < 0),
                 count(*) FILTER (WHERE {num('quantity', 'DOUBLE', 10)} < 0) > 0 FROM raw_order_lines""")

_ORDER_LINE_COLS = ["order_id", "line_number", "customer_id", "product_id", "quantity", "order_date",
                    "ship_date", "delivery_date", "order_status", "shipping_cost", "tax_amount",
                    "discount_amount", "promotion_code", "source_file", "ingested_at"]
_OPTIONAL = ["ship_date", "delivery_date", "shipping_cost", "tax_amount", "discount_amount", "promotion_code"]

VALIDATE_TABLE_SQL = with_star("\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(*) AS total_rows, "
    f"{NULL_PCT.format(n=f'count(*) FILTER (WHERE {c} IS NULL)', t='count(*)')} AS null_percentage, "
    + ("'PASS'" if c in _OPTIONAL else
       f"CASE WHEN {NULL_PCT.format(n=f'count(*) FILTER (WHERE {c} IS NULL)', t='count(*)')} > 5.0 THEN 'FAIL' ELSE 'PASS' END")
    + " AS status FROM raw_order_lines" for c in _ORDER_LINE_COLS))

DUPLICATE_ROWS_SQL = (
    "WITH raw_suppliers AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["supplier_name", "contact_person", "email", "phone", "address", "city",
                                    "state", "country", "supplier_type", "rating", "source_file"]) + ") FROM suppliers),\n"
    "raw_inventory AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["movement_type", "warehouse_location", "reason", "cost_per_unit",
                                    "total_cost", "source_file"]) + ") FROM inventory_movements),\n"
    "raw_customers AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["first_name", "last_name", "email", "phone", "address", "city", "state",
                                    "zip_code", "country", "customer_segment", "preferred_contact", "source_file"])
    + ") FROM customers),\n"
    "raw_products AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["product_name", "category", "subcategory", "brand", "price", "cost",
                                    "weight_kg", "dimensions", "description", "source_file"]) + ") FROM products),\n"
    "raw_order_lines AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["quantity", "order_status", "shipping_cost", "tax_amount",
                                    "discount_amount", "promotion_code", "source_file"]) + ") FROM order_lines),\n"
    "raw_payments AS (SELECT * REPLACE (" + ", ".join(
        f"{nm(c)} AS {c}" for c in ["payment_method", "payment_status", "amount", "transaction_fee",
                                    "payment_processor", "currency", "exchange_rate", "source_file"])
    + ") FROM payments),\n"
    "counts AS (" + "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {src}) AS total_rows, "
        f"(SELECT count(*) FROM {src}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {src})) AS duplicate_rows"
        for t, src in [("customers", "raw_customers"), ("products", "raw_products"), ("suppliers", "raw_suppliers"),
                       ("order_lines", "raw_order_lines"), ("payments", "raw_payments"),
                       ("inventory_movements", "raw_inventory")]) + ")\n"
    "SELECT table_name, total_rows, duplicate_rows, CAST(100.0 * duplicate_rows / total_rows AS DOUBLE) AS duplicate_percentage, "
    "CASE WHEN 100.0 * duplicate_rows / total_rows > 1.0 THEN 'WARN' ELSE 'PASS' END AS status FROM counts")

_CHECK = "SELECT '{check}' AS check_name, '{table}' AS table_name, '{subject}' AS subject, {expected} AS expected, actual, CASE WHEN actual = {expected} THEN 'PASS' ELSE 'FAIL' END AS status FROM (SELECT {actual} AS actual FROM {src})"

ROW_COUNT_CHECKS = "\nUNION ALL ".join([
    _CHECK.format(check="row_count", table="dim_customers", subject="*",
                  expected="(SELECT count(*) FROM clean_customers)", actual="count(*)", src="dim_customers"),
    _CHECK.format(check="row_count", table="dim_products", subject="*",
                  expected="(SELECT count(*) FROM clean_products)", actual="count(*)", src="dim_products"),
    _CHECK.format(check="row_count", table="dim_dates", subject="*", expected="731", actual="count(*)",
                  src="dim_dates"),
    _CHECK.format(check="row_count", table="fact_sales", subject="*",
                  expected="(SELECT count(*) FROM clean_order_lines)", actual="count(*)", src="fact_sales"),
])

_NOT_NULL = {"dim_customers": ["customer_id", "email"], "dim_products": ["product_id", "product_name", "price"],
             "fact_sales": ["order_id", "customer_key", "product_key", "quantity", "unit_price"]}

NOT_NULL_CHECKS = "\nUNION ALL ".join(
    _CHECK.format(check="not_null", table=t, subject=c, expected="0",
                  actual=f"count(*) FILTER (WHERE {c} IS NULL)", src=t)
    for t, cols in _NOT_NULL.items() for c in cols)

FOREIGN_KEY_CHECKS = "\nUNION ALL ".join([
    _CHECK.format(check="foreign_key", table="fact_sales", subject="customer_key", expected="0",
                  actual="count(*) FILTER (WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers))",
                  src="fact_sales"),
    _CHECK.format(check="foreign_key", table="fact_sales", subject="product_key", expected="0",
                  actual="count(*) FILTER (WHERE product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products))",
                  src="fact_sales"),
])

RANGE_CHECKS = "\nUNION ALL ".join([
    _CHECK.format(check="range", table="fact_sales", subject="quantity", expected="0",
                  actual="count(*) FILTER (WHERE quantity < 0)", src="fact_sales"),
    _CHECK.format(check="range", table="fact_sales", subject="unit_price", expected="0",
                  actual="count(*) FILTER (WHERE unit_price <= 0)", src="fact_sales"),
])

SUITE_CHECKS = "\nUNION ALL ".join([ROW_COUNT_CHECKS, NOT_NULL_CHECKS, FOREIGN_KEY_CHECKS, RANGE_CHECKS])

CHECK_ROW_COUNTS_SQL = with_star(ROW_COUNT_CHECKS)
CHECK_NOT_NULL_SQL = with_star(NOT_NULL_CHECKS)
CHECK_FOREIGN_KEYS_SQL = with_star(FOREIGN_KEY_CHECKS)
CHECK_RANGES_SQL = with_star(RANGE_CHECKS)
QUALITY_SUITE_SQL = with_star(SUITE_CHECKS)
QUALITY_SCORE_SQL = with_star(
    "SELECT count(*) FILTER (WHERE status = 'PASS') AS passed, count(*) AS total, "
    "CAST(100.0 * count(*) FILTER (WHERE status = 'PASS') / count(*) AS DOUBLE) AS score, "
    "CASE WHEN count(*) FILTER (WHERE status = 'FAIL') > 0 THEN 'FAIL' ELSE 'PASS' END AS gate "
    f"FROM ({SUITE_CHECKS})")

WAREHOUSE_AUDIT_SQL = with_star("""
SELECT (SELECT count(*) FROM dim_customers) AS dim_customers_count,
       (SELECT count(*) FROM dim_products) AS dim_products_count,
       (SELECT count(*) FROM dim_dates) AS dim_dates_count,
       (SELECT count(*) FROM fact_sales) AS fact_sales_count,
       (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL) AS null_customer_keys,
       (SELECT count(*) FROM fact_sales WHERE product_key IS NULL) AS null_product_keys,
       (SELECT count(*) FROM fact_sales WHERE customer_key IS NOT NULL
          AND customer_key NOT IN (SELECT customer_key FROM dim_customers)) AS orphaned_customer_refs,
       (SELECT count(*) FROM fact_sales WHERE product_key IS NOT NULL
          AND product_key NOT IN (SELECT product_key FROM dim_products)) AS orphaned_product_refs,
       (SELECT count(*) FROM fact_sales WHERE quantity <= 0) AS invalid_quantities,
       (SELECT count(*) FROM fact_sales WHERE unit_price <= 0) AS invalid_prices,
       (SELECT count(*) FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL OR quantity <= 0
          OR unit_price <= 0 OR customer_key NOT IN (SELECT customer_key FROM dim_customers)
          OR product_key NOT IN (SELECT product_key FROM dim_products)) > 0 AS critical""")

CHECK_BUSINESS_RULES_SQL = with_star("\nUNION ALL ".join(
    f"SELECT '{rule}' AS rule, count(*) FILTER (WHERE {cond}) AS breaches FROM fact_sales"
    for rule, cond in [
        ("quantity_positive", "quantity <= 0"),
        ("unit_price_positive", "unit_price <= 0"),
        ("payment_amount_positive", "payment_amount <= 0"),
        ("shipping_cost_non_negative", "shipping_cost < 0"),
        ("tax_amount_non_negative", "tax_amount < 0"),
        ("transaction_fee_non_negative", "transaction_fee < 0"),
        ("total_price_matches", "total_price <> quantity * unit_price"),
        ("ship_after_order", "ship_date_key < order_date_key"),
        ("order_status_allowed", "order_status NOT IN ('delivered', 'shipped', 'pending', 'cancelled')"),
        ("payment_method_allowed", "payment_method NOT IN ('credit_card', 'debit_card', 'paypal')"),
        ("payment_status_allowed", "payment_status NOT IN ('completed', 'pending', 'failed')"),
    ]))

_STATES = ("'AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD',"
           "'MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC',"
           "'SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC'")

CHECK_FORMATS_SQL = with_star(f"""
SELECT count(*) AS checked_rows,
       count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, '[^@\\s\\p{{Z}}\\x{{85}}]+@[^@\\s.\\p{{Z}}\\x{{85}}]+(\\.[^@\\s.\\p{{Z}}\\x{{85}}]+)+')) AS invalid_emails,
       count(*) FILTER (WHERE phone IS NOT NULL AND NOT (regexp_full_match(phone, '[0-9-]*') AND (
            length(replace(phone, '-', '')) = 10 OR (length(replace(phone, '-', '')) = 11
            AND starts_with(replace(phone, '-', ''), '1'))))) AS invalid_phones,
       count(*) FILTER (WHERE state IS NOT NULL AND state NOT IN ({_STATES})) AS invalid_states
FROM dim_customers""")

TABLE_ROW_COUNTS_SQL = with_star("""
SELECT 'dim_customers' AS table_name, count(*) AS row_count FROM dim_customers
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_dates', count(*) FROM dim_dates
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales""")

SOURCE_FRESHNESS_SQL = """
SELECT r.source, count(f.file_path) AS file_count, coalesce(sum(f.size_bytes), 0) AS total_bytes,
       max(f.modified_at) AS newest_modified_at,
       CASE WHEN count(f.file_path) = 0 THEN 'MISSING'
            WHEN max(f.modified_at) < TIMESTAMP '2026-01-01 00:00:00' - INTERVAL 24 HOUR THEN 'STALE'
            ELSE 'FRESH' END AS status
FROM (VALUES ('customers'), ('products'), ('orders'), ('payments')) r(source)
LEFT JOIN feed_files f ON f.source = r.source
GROUP BY r.source"""

CHECK_SQL = {
    "source_audit": SOURCE_AUDIT_SQL,
    "validate_table": VALIDATE_TABLE_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "check_row_counts": CHECK_ROW_COUNTS_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_foreign_keys": CHECK_FOREIGN_KEYS_SQL,
    "check_ranges": CHECK_RANGES_SQL,
    "quality_suite": QUALITY_SUITE_SQL,
    "quality_score": QUALITY_SCORE_SQL,
    "warehouse_audit": WAREHOUSE_AUDIT_SQL,
    "check_business_rules": CHECK_BUSINESS_RULES_SQL,
    "check_formats": CHECK_FORMATS_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "source_freshness": SOURCE_FRESHNESS_SQL,
}
