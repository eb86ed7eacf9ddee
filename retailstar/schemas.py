"""Declared schemas of the landed feeds, the history tables and the star.

Feeds are read with these schemas and never with schema inference, so ids keep
their width and codes such as zip ``02101`` keep their leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

FEEDS: dict[str, str] = {
    "customers": (
        "customer_id bigint, first_name string, last_name string, email string, phone string, "
        "address string, city string, state string, zip_code string, country string, "
        "registration_date date, customer_segment string, preferred_contact string, "
        "source_file string"
    ),
    "products": (
        "product_id bigint, product_name string, category string, subcategory string, "
        "brand string, price string, cost string, weight_kg string, dimensions string, "
        "description string, created_date date, supplier_id bigint, stock_quantity int, "
        "reorder_level int, source_file string"
    ),
    "suppliers": (
        "supplier_id bigint, supplier_name string, contact_person string, email string, "
        "phone string, address string, city string, state string, country string, "
        "supplier_type string, rating string, contract_start date, contract_end date, "
        "source_file string"
    ),
    "order_lines": (
        "order_id bigint, line_number int, customer_id bigint, product_id bigint, "
        "quantity string, order_date date, ship_date date, delivery_date date, "
        "order_status string, shipping_cost string, tax_amount string, "
        "discount_amount string, promotion_code string, source_file string, "
        "ingested_at timestamp_ntz"
    ),
    "payments": (
        "payment_id bigint, order_id bigint, payment_method string, payment_status string, "
        "payment_date date, amount string, transaction_fee string, payment_processor string, "
        "currency string, exchange_rate string, source_file string, ingested_at timestamp_ntz"
    ),
    "inventory_movements": (
        "movement_id bigint, product_id bigint, movement_type string, quantity int, "
        "movement_date date, reference_order_id bigint, warehouse_location string, "
        "reason string, cost_per_unit string, total_cost string, source_file string, "
        "ingested_at timestamp_ntz"
    ),
    "etl_runs": (
        "run_id bigint, job_name string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "status string, duration_seconds double, records_processed bigint, "
        "quality_score double, metrics_json string"
    ),
    "etl_errors": (
        "error_id bigint, run_id bigint, logged_at timestamp_ntz, error_type string, "
        "component string, severity string, message string"
    ),
    "feed_files": "file_path string, source string, size_bytes bigint, modified_at timestamp_ntz",
}

# Feed names as the run records and lineage call them.
FEED_LABELS = {
    "customers": "customers",
    "products": "products",
    "order_lines": "orders",
    "payments": "payments",
}

CHECK_RESULT = (
    "check_name string, table_name string, subject string, expected bigint, "
    "actual bigint, status string"
)

STAR_TABLES = ("dim_customers", "dim_products", "dim_dates", "fact_sales")


def schema_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def feed_schema(entity: str) -> StructType:
    if entity not in FEEDS:
        raise ValueError(f"unknown feed {entity!r}; known feeds: {sorted(FEEDS)}")
    return schema_of(FEEDS[entity])
