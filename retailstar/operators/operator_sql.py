"""Inventory, line-version, supplier and star-table results stated in DuckDB SQL.

Used to test the Spark operators. ``SUBSET_SQL`` entries leave out columns
whose values a statement cannot fix (load times, and the fact's
``sales_key``, whose numbering order is free).
"""

from __future__ import annotations

from retailstar.operators.star_sql import nm, num, strip, title, with_star

_MOVEMENTS = f"""
movements AS (
  SELECT movement_id, product_id, upper({strip(nm('warehouse_location'))}) AS warehouse_location,
         movement_date, lower({strip(nm('movement_type'))}) AS movement_type, quantity,
         CASE lower({strip(nm('movement_type'))}) WHEN 'stock_in' THEN quantity WHEN 'stock_out' THEN -quantity
              WHEN 'stock_adjustment' THEN quantity END AS signed_quantity,
         {num(nm('cost_per_unit'))} AS cost_per_unit
  FROM (SELECT * FROM inventory_movements QUALIFY row_number() OVER (PARTITION BY movement_id) = 1))"""

INVENTORY_LEDGER_SQL = f"""WITH {_MOVEMENTS}
SELECT movement_id, product_id, warehouse_location, movement_date, movement_type,
       CAST(signed_quantity AS INTEGER) AS signed_quantity,
       CAST(coalesce(sum(signed_quantity) OVER (PARTITION BY product_id, warehouse_location
            ORDER BY movement_date, movement_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS BIGINT) AS running_stock
FROM movements"""

INVENTORY_VALUATION_SQL = f"""WITH {_MOVEMENTS}
SELECT product_id, warehouse_location, units_received, units_sold, units_adjusted,
       units_received - units_sold + units_adjusted AS units_on_hand,
       cost_received, cost_sold, cost_adjusted, cost_received - cost_sold + cost_adjusted AS cost_on_hand
FROM (SELECT product_id, warehouse_location,
             coalesce(sum(quantity) FILTER (WHERE movement_type = 'stock_in'), 0) AS units_received,
             coalesce(sum(quantity) FILTER (WHERE movement_type = 'stock_out'), 0) AS units_sold,
             coalesce(sum(quantity) FILTER (WHERE movement_type = 'stock_adjustment'), 0) AS units_adjusted,
             coalesce(sum(abs(quantity) * cost_per_unit) FILTER (WHERE movement_type = 'stock_in'), 0) AS cost_received,
             coalesce(sum(abs(quantity) * cost_per_unit) FILTER (WHERE movement_type = 'stock_out'), 0) AS cost_sold,
             coalesce(sum(sign(quantity) * abs(quantity) * cost_per_unit)
                      FILTER (WHERE movement_type = 'stock_adjustment'), 0) AS cost_adjusted
      FROM movements GROUP BY product_id, warehouse_location)"""

_RAW_LINES = ", ".join(
    ["order_id", "line_number", "customer_id", "product_id", f"{nm('quantity')} AS quantity", "order_date",
     "ship_date", "delivery_date", f"{nm('order_status')} AS order_status",
     f"{nm('shipping_cost')} AS shipping_cost", f"{nm('tax_amount')} AS tax_amount",
     f"{nm('discount_amount')} AS discount_amount", f"{nm('promotion_code')} AS promotion_code",
     f"{nm('source_file')} AS source_file", "ingested_at"])


def _latest_lines(where: str = "TRUE") -> str:
    return (f"SELECT * FROM (SELECT {_RAW_LINES} FROM order_lines WHERE {where}) "
            "QUALIFY row_number() OVER (PARTITION BY order_id, line_number ORDER BY ingested_at DESC) = 1")


ORDER_LINES_UPSERT_SQL = _latest_lines()

TABLE_CHANGE_STATS_SQL = f"""
WITH b AS ({_latest_lines("ingested_at < TIMESTAMP '2024-07-01 00:00:00'")}), a AS ({_latest_lines()})
SELECT count(*) FILTER (WHERE b.order_id IS NULL) AS inserts,
       count(*) FILTER (WHERE a.order_id IS NOT NULL AND b.order_id IS NOT NULL AND
                        (a.customer_id, a.product_id, a.quantity, a.order_date, a.ship_date, a.delivery_date,
                         a.order_status, a.shipping_cost, a.tax_amount, a.discount_amount, a.promotion_code,
                         a.source_file, a.ingested_at) IS DISTINCT FROM
                        (b.customer_id, b.product_id, b.quantity, b.order_date, b.ship_date, b.delivery_date,
                         b.order_status, b.shipping_cost, b.tax_amount, b.discount_amount, b.promotion_code,
                         b.source_file, b.ingested_at)) AS updates,
       count(*) FILTER (WHERE a.order_id IS NULL) AS deletes,
       count(*) FILTER (WHERE a.order_id IS NOT NULL) AS live_rows
FROM a FULL OUTER JOIN b ON a.order_id = b.order_id AND a.line_number = b.line_number"""

_SUPPLIER_TEXT = ["supplier_name", "contact_person", "email", "phone", "city", "state", "country"]
_SUPPLIERS = f"""
clean_suppliers AS (
  SELECT supplier_id, {", ".join(f"{strip(nm(c))} AS {c}" for c in _SUPPLIER_TEXT)},
         {title(strip(nm('supplier_type')))} AS supplier_type,
         CASE WHEN {num(nm('rating'), 'DECIMAL(2,1)', 1)} BETWEEN 0 AND 5
              THEN {num(nm('rating'), 'DECIMAL(2,1)', 1)} END AS rating,
         contract_start, contract_end, source_file
  FROM suppliers),
dim_suppliers AS (
  SELECT CAST(row_number() OVER (ORDER BY supplier_id) AS BIGINT) AS supplier_key, supplier_id,
         {", ".join(_SUPPLIER_TEXT)}, supplier_type, rating, contract_start, contract_end,
         coalesce(contract_start <= DATE '2024-12-31' AND (contract_end IS NULL OR DATE '2024-12-31' <= contract_end)
                  AND (contract_end IS NULL OR contract_start <= contract_end), false) AS is_active
  FROM (SELECT * FROM clean_suppliers QUALIFY row_number() OVER (PARTITION BY supplier_id
        ORDER BY source_file DESC) = 1))"""

SUPPLIER_DIMENSION_SQL = f"WITH {_SUPPLIERS}\nSELECT * FROM dim_suppliers"

SUPPLIER_PROFITABILITY_SQL = with_star(f"""
SELECT s.supplier_id, s.supplier_name, sum(f.quantity) AS total_quantity_sold,
       sum(f.total_price) AS total_revenue, sum(f.quantity * p.cost) AS total_cost,
       sum(f.total_price) - sum(f.quantity * p.cost) AS gross_profit,
       round(100 * (sum(f.total_price) - sum(f.quantity * p.cost)) / nullif(sum(f.total_price), 0), 2)
         AS gross_margin_percent
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
JOIN ({SUPPLIER_DIMENSION_SQL.replace('WITH ', 'WITH ', 1)}) s ON p.supplier_id = s.supplier_id
WHERE f.order_status = 'delivered'
GROUP BY s.supplier_id, s.supplier_name
HAVING sum(f.quantity) > 0""")

OPERATOR_SQL = {
    "inventory_ledger": INVENTORY_LEDGER_SQL,
    "inventory_valuation": INVENTORY_VALUATION_SQL,
    "order_lines_upsert": ORDER_LINES_UPSERT_SQL,
    "table_change_stats": TABLE_CHANGE_STATS_SQL,
    "supplier_dimension": SUPPLIER_DIMENSION_SQL,
}

# Statements fixing only some of a result's columns: {name: (sql, columns)}.
SUBSET_SQL = {
    "customer_dimension": (with_star("SELECT * FROM dim_customers"),
                           ["customer_key", "customer_id", "first_name", "last_name", "email", "phone", "address",
                            "city", "state", "zip_code", "country", "registration_date"]),
    "product_dimension": (with_star("SELECT * FROM dim_products"),
                          ["product_key", "product_id", "product_name", "category", "subcategory", "brand",
                           "price", "cost", "weight_kg", "dimensions", "description", "created_date"]),
    "fact_sales": (with_star("SELECT * FROM fact_sales"),
                   ["order_id", "customer_key", "product_key", "order_date_key", "ship_date_key",
                    "delivery_date_key", "payment_date_key", "quantity", "unit_price", "total_price",
                    "shipping_cost", "tax_amount", "payment_amount", "transaction_fee", "order_status",
                    "payment_method", "payment_status"]),
    "sales_detail": (with_star("""SELECT c.first_name, c.last_name, p.product_name, f.quantity, f.total_price
        FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
        JOIN dim_products p ON f.product_key = p.product_key"""),
                     ["first_name", "last_name", "product_name", "quantity", "total_price"]),
    "supplier_profitability": (SUPPLIER_PROFITABILITY_SQL,
                               ["supplier_id", "supplier_name", "total_quantity_sold", "total_revenue",
                                "total_cost", "gross_profit"]),
}
