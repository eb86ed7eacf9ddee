"""The cleaned feeds and the star, stated in DuckDB SQL.

An independent statement of what the cleaners, dimensions and fact return,
used to test the Spark jobs. ``STAR_CTES`` defines common table expressions
over views named after the landed feeds (customers, products, order_lines,
payments, suppliers); ``with_star(select)`` wraps a query over them.

CTE names: clean_customers, clean_products, clean_order_lines, clean_payments,
dim_customers, dim_products, dim_dates, fact_sales (without sales_key,
with order_month).
"""

from __future__ import annotations

from retailstar.functions.text import NULL_MARKERS

CAL_START = "DATE '2023-01-01'"
CAL_END = "DATE '2024-12-31'"

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in NULL_MARKERS)
_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"
_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def nm(c: str) -> str:
    """NULL for a null marker."""
    return f"(CASE WHEN {c} IN ({_MARKERS}) THEN NULL ELSE {c} END)"


def strip(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def title(c: str) -> str:
    return (f"(CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform("
            f"range(1, length({c}) + 1), lambda i: CASE WHEN i = 1 OR NOT regexp_matches("
            f"substring({c}, i - 1, 1), '\\p{{L}}') THEN upper(substring({c}, i, 1)) "
            f"ELSE lower(substring({c}, i, 1)) END), '') END)")


def num(c: str, typ: str = "DECIMAL(10,2)", scale: int = 2) -> str:
    t = strip(c)
    exact = f"TRY_CAST({t} AS DECIMAL(38,10))"
    via_double = f"TRY_CAST(TRY_CAST({t} AS DOUBLE) AS DECIMAL(38,10))"
    return (f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN "
            f"TRY_CAST(round(coalesce({exact}, {via_double}), {scale}) AS {typ}) END)")


def whole(c: str) -> str:
    d = num(c, "DECIMAL(38,10)", 10)
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS INTEGER) END)"


def date_key(c: str) -> str:
    return f"(CASE WHEN {c} BETWEEN {CAL_START} AND {CAL_END} THEN CAST(date_diff('day', {CAL_START}, {c}) + 1 AS INTEGER) END)"


def _feed(name: str, text_cols: list[str], typed_cols: list[str]) -> str:
    cols = typed_cols + [f"{nm(c)} AS {c}" for c in text_cols]
    return f"raw_{name} AS (SELECT {', '.join(cols)} FROM {name})"


_RAW = ",\n".join([
    _feed("customers",
          ["first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code",
           "country", "customer_segment", "preferred_contact", "source_file"],
          ["customer_id", "registration_date"]),
    _feed("products",
          ["product_name", "category", "subcategory", "brand", "price", "cost", "weight_kg",
           "dimensions", "description", "source_file"],
          ["product_id", "created_date", "supplier_id", "stock_quantity", "reorder_level"]),
    _feed("order_lines",
          ["quantity", "order_status", "shipping_cost", "tax_amount", "discount_amount",
           "promotion_code", "source_file"],
          ["order_id", "line_number", "customer_id", "product_id", "order_date", "ship_date",
           "delivery_date", "ingested_at"]),
    _feed("payments",
          ["payment_method", "payment_status", "amount", "transaction_fee", "payment_processor",
           "currency", "exchange_rate", "source_file"],
          ["payment_id", "order_id", "payment_date", "ingested_at"]),
])

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "phone", "address", "city", "state",
                  "zip_code", "country", "registration_date"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory", "brand", "price", "cost",
                 "weight_kg", "dimensions", "description", "created_date"]


def _latest(src: str, key: str, attrs: list[str]) -> str:
    order = ", ".join(f"{a} DESC NULLS LAST" for a in attrs)
    cols = ", ".join(attrs)
    return (f"SELECT {key}, {cols} FROM (SELECT *, row_number() OVER (PARTITION BY {key} "
            f"ORDER BY source_file DESC, {order}) AS rn FROM {src}) WHERE rn = 1")


STAR_CTES = _RAW + f""",
clean_customers AS (
  SELECT customer_id,
         {title(strip('first_name'))} AS first_name,
         {title(strip('last_name'))} AS last_name,
         lower({strip('email')}) AS email,
         regexp_replace(phone, '[^0-9-]', '', 'g') AS phone,
         address, city,
         upper({strip('state')}) AS state,
         {strip('zip_code')} AS zip_code,
         country, registration_date, customer_segment, preferred_contact, source_file
  FROM raw_customers),
clean_products AS (
  SELECT product_id, {strip('product_name')} AS product_name,
         {title(strip('category'))} AS category, {title(strip('subcategory'))} AS subcategory,
         {strip('brand')} AS brand, {num('price')} AS price, {num('cost')} AS cost,
         {num('weight_kg', 'DECIMAL(8,3)', 3)} AS weight_kg, dimensions,
         {strip('description')} AS description, created_date, supplier_id, stock_quantity,
         reorder_level, source_file
  FROM raw_products),
clean_order_lines AS (
  SELECT * FROM (
    SELECT order_id, line_number, customer_id, product_id, {whole('quantity')} AS quantity,
           order_date, ship_date, delivery_date, lower({strip('order_status')}) AS order_status,
           {num('shipping_cost')} AS shipping_cost, {num('tax_amount')} AS tax_amount,
           {num('discount_amount')} AS discount_amount, promotion_code, source_file, ingested_at
    FROM raw_order_lines) WHERE quantity > 0),
clean_payments AS (
  SELECT * FROM (
    SELECT payment_id, order_id, lower({strip('payment_method')}) AS payment_method,
           lower({strip('payment_status')}) AS payment_status, payment_date,
           {num('amount')} AS amount, {num('transaction_fee')} AS transaction_fee,
           payment_processor, currency, exchange_rate, source_file, ingested_at
    FROM raw_payments) WHERE amount > 0),
latest_customers AS ({_latest('clean_customers', 'customer_id', CUSTOMER_ATTRS)}),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, *
  FROM latest_customers),
latest_products AS ({_latest('clean_products', 'product_id', PRODUCT_ATTRS + ['supplier_id'])}),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, *
  FROM latest_products),
dim_dates AS (
  SELECT CAST(date_diff('day', {CAL_START}, d) + 1 AS INTEGER) AS date_key, d AS date_value,
         year(d) AS year, quarter(d) AS quarter, month(d) AS month,
         strftime(d, '%B') AS month_name, day(d) AS day, isodow(d) AS day_of_week,
         strftime(d, '%A') AS day_name, week(d) AS week_of_year,
         isodow(d) >= 6 AS is_weekend, false AS is_holiday
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series({CAL_START}, {CAL_END}, INTERVAL 1 DAY))),
fact_sales AS (
  SELECT l.order_id, c.customer_key, p.product_key,
         {date_key('l.order_date')} AS order_date_key,
         {date_key('l.ship_date')} AS ship_date_key,
         {date_key('l.delivery_date')} AS delivery_date_key,
         {date_key('y.payment_date')} AS payment_date_key,
         l.quantity, p.price AS unit_price,
         TRY_CAST(l.quantity * p.price AS DECIMAL(10,2)) AS total_price,
         l.shipping_cost, l.tax_amount, y.amount AS payment_amount, y.transaction_fee,
         l.order_status, y.payment_method, y.payment_status,
         year(l.order_date) * 100 + month(l.order_date) AS order_month
  FROM clean_order_lines l
  LEFT JOIN dim_customers c ON l.customer_id = c.customer_id
  LEFT JOIN dim_products p ON l.product_id = p.product_id
  LEFT JOIN clean_payments y ON l.order_id = y.order_id)"""


def with_star(select: str) -> str:
    """``select`` preceded by the star's common table expressions."""
    return f"WITH {STAR_CTES},\nresult AS ({select})\nSELECT * FROM result"


def cents_div(num_cents: str, den: str) -> str:
    """Exact ``num / den`` in hundredths, rounded half away from zero, as DECIMAL(38,2).

    ``num_cents`` is an integer count of hundredths; ``den`` a positive integer.
    """
    n = f"CAST({num_cents} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    return (f"(CASE WHEN {d} IS NULL OR {d} = 0 OR {n} IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) / 100 END)")


def mean2(col: str) -> str:
    """Exact mean of a 2-place decimal column over non-NULL values, rounded to 2 places."""
    return cents_div(f"sum({col}) * 100", f"count({col})")


def ratio_div(num: str, den: str, scale: int, mult: str = "1") -> str:
    """``mult × num / den`` rounded half away from zero to ``scale`` places (exact)."""
    unit = 10 ** scale
    n = f"CAST(({num}) * {mult} * {unit} * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
            f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DECIMAL(38,0)) / {unit} END)")
