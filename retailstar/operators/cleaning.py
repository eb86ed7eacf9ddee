"""Cleaning of the landed feeds.

Each cleaner is a pure ``DataFrame -> DataFrame`` function of column
expressions: no joins, no shuffles, no deduplication and no filling. Only the
order line and payment cleaners drop rows (non-positive quantities and
amounts). Cleaning twice equals cleaning once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.text import number_from_text, strip, title, whole_number

MONEY = "decimal(10,2)"


def clean_customers(df: DataFrame) -> DataFrame:
    """Trim and title-case names, lower-case emails, upper-case states, keep digits and '-' in phones."""
    return df.withColumns({
        "first_name": title(strip(F.col("first_name"))),
        "last_name": title(strip(F.col("last_name"))),
        "email": F.lower(strip(F.col("email"))),
        "phone": F.regexp_replace(F.col("phone"), r"[^0-9-]", ""),
        "state": F.upper(strip(F.col("state"))),
        "zip_code": strip(F.col("zip_code")),
    })


def clean_products(df: DataFrame) -> DataFrame:
    """Parse price, cost and weight from text; trim names; title-case categories."""
    return df.withColumns({
        "product_name": strip(F.col("product_name")),
        "category": title(strip(F.col("category"))),
        "subcategory": title(strip(F.col("subcategory"))),
        "brand": strip(F.col("brand")),
        "price": number_from_text(F.col("price"), MONEY),
        "cost": number_from_text(F.col("cost"), MONEY),
        "weight_kg": number_from_text(F.col("weight_kg"), "decimal(8,3)"),
        "description": strip(F.col("description")),
    })


def parse_order_lines(df: DataFrame) -> DataFrame:
    """Order lines with quantity and charges parsed and status normalised; no row dropped.

    The quantity is parsed to a decimal in one projection and checked for a
    whole value in the next, so each text is parsed once.
    """
    return (
        df.withColumn("quantity", number_from_text(F.col("quantity"), "decimal(38,18)"))
        .withColumns({
            "quantity": whole_number(F.col("quantity"), "int"),
            "order_status": F.lower(strip(F.col("order_status"))),
            "shipping_cost": number_from_text(F.col("shipping_cost"), MONEY),
            "tax_amount": number_from_text(F.col("tax_amount"), MONEY),
            "discount_amount": number_from_text(F.col("discount_amount"), MONEY),
        })
    )


def clean_order_lines(df: DataFrame) -> DataFrame:
    """Parse quantity and charges, normalise status, keep lines with a positive whole quantity."""
    return parse_order_lines(df).filter(keep_rule("order_lines"))


def parse_payments(df: DataFrame) -> DataFrame:
    """Payments with amount and fee parsed and method and status normalised; no row dropped."""
    return df.withColumns({
        "payment_method": F.lower(strip(F.col("payment_method"))),
        "payment_status": F.lower(strip(F.col("payment_status"))),
        "amount": number_from_text(F.col("amount"), MONEY),
        "transaction_fee": number_from_text(F.col("transaction_fee"), MONEY),
    })


def clean_payments(df: DataFrame) -> DataFrame:
    """Parse amount and fee, normalise method and status, keep payments with a positive amount."""
    return parse_payments(df).filter(keep_rule("payments"))


def clean_suppliers(df: DataFrame) -> DataFrame:
    """Trim text, title-case the supplier type and parse the rating (0.0 to 5.0)."""
    text = ["supplier_name", "contact_person", "email", "phone", "address", "city",
            "state", "country"]
    rating = number_from_text(F.col("rating"), "decimal(2,1)")
    return df.withColumns({
        **{c: strip(F.col(c)) for c in text},
        "supplier_type": title(strip(F.col("supplier_type"))),
        "rating": F.when((rating >= 0) & (rating <= 5), rating),
    })


def keep_rule(entity: str) -> Column:
    """Which parsed rows cleaning keeps: positive quantities and amounts; other feeds keep all."""
    rules = {"order_lines": lambda: F.col("quantity") > 0, "payments": lambda: F.col("amount") > 0}
    return rules.get(entity, lambda: F.lit(True))()

# Parsing without dropping rows, per feed; the cleaner is the parser followed by keep_rule.
PARSERS = {
    "customers": clean_customers,
    "products": clean_products,
    "order_lines": parse_order_lines,
    "payments": parse_payments,
    "suppliers": clean_suppliers,
}

CLEANERS = {
    "customers": clean_customers,
    "products": clean_products,
    "order_lines": clean_order_lines,
    "payments": clean_payments,
    "suppliers": clean_suppliers,
}
