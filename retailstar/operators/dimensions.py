"""Dimension tables: calendar, customers, products, suppliers and customer history.

Business-key dimensions are loaded by full replacement (Type 1). Each holds one
row per business id, whose attributes come from the id's rows in the newest
landing file (landing paths sort by date). The surrogate key is the id's rank,
computed by ``dense_keys`` without a single-task window.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.text import ntz
from retailstar.operators.keys import dense_keys

CUSTOMER_ATTRS = ["first_name", "last_name", "email", "phone", "address", "city", "state",
                  "zip_code", "country", "registration_date"]
PRODUCT_ATTRS = ["product_name", "category", "subcategory", "brand", "price", "cost",
                 "weight_kg", "dimensions", "description", "created_date"]
SUPPLIER_ATTRS = ["supplier_name", "contact_person", "email", "phone", "city", "state",
                  "country", "supplier_type", "rating", "contract_start", "contract_end"]


@dataclass(frozen=True)
class Calendar:
    """A daily calendar from ``start`` to ``end``, both included.

    ``date_key`` is the day number counted from ``start`` (the first day is 1),
    so looking a date up is arithmetic rather than a join.
    """

    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def key(self, date_col: Column | str) -> Column:
        """The ``date_key`` of a date, NULL when the date is NULL or outside the calendar."""
        d = F.col(date_col) if isinstance(date_col, str) else date_col
        start, end = F.lit(self.start), F.lit(self.end)
        return F.when(d.between(start, end), F.datediff(d, start) + 1).cast("int")

    def date_of(self, key_col: Column | str) -> Column:
        """The date of a ``date_key``."""
        k = F.col(key_col) if isinstance(key_col, str) else key_col
        return F.date_add(F.lit(self.start), k - 1)


def date_dimension(spark: SparkSession, calendar: Calendar = Calendar(),
                   loaded_at: dt.datetime | None = None) -> DataFrame:
    """One row per calendar day with its parts.

    Monday is day 1, weeks are ISO weeks, names are full English names,
    Saturday and Sunday are weekend days and no day is a holiday.
    """
    loaded_at = loaded_at or dt.datetime.now()
    d = F.col("date_value")
    return (
        spark.range(calendar.days)
        .select((F.col("id") + 1).cast("int").alias("date_key"),
                F.date_add(F.lit(calendar.start), F.col("id").cast("int")).alias("date_value"))
        .select(
            "date_key", "date_value",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            F.date_format(d, "MMMM").alias("month_name"),
            F.dayofmonth(d).alias("day"),
            (F.weekday(d) + 1).alias("day_of_week"),
            F.date_format(d, "EEEE").alias("day_name"),
            F.weekofyear(d).alias("week_of_year"),
            (F.weekday(d) >= 5).alias("is_weekend"),
            F.lit(False).alias("is_holiday"),
            ntz(loaded_at).alias("created_at"),
        )
    )


def latest_rows(df: DataFrame, key: str, attrs: list[str], order_col: str = "source_file") -> DataFrame:
    """One row per ``key``: the attributes of its rows with the greatest ``order_col``.

    Exact repeats collapse. If rows of the newest file still differ, the
    greatest attribute tuple is kept so the result is repeatable. This is a
    partial (map-side) aggregation, so a hot key never reaches one task whole.
    """
    best = df.groupBy(key).agg(F.max(F.struct(order_col, *attrs)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{a}").alias(a) for a in attrs])


def conflicting_keys(df: DataFrame, key: str, attrs: list[str],
                     order_col: str = "source_file") -> DataFrame:
    """Ids whose rows in their newest file disagree: (key, order_col, variants)."""
    variants = (df.select(key, order_col, *attrs).distinct()
                .groupBy(key, order_col).count())
    latest = variants.groupBy(key).agg(F.max(F.struct(order_col, "count")).alias("_m"))
    return (latest.select(key, F.col(f"_m.{order_col}").alias(order_col),
                          F.col("_m.count").alias("variants"))
            .filter(F.col("variants") > 1))


def _keyed(rows: DataFrame, key: str, key_name: str, attrs: list[str],
           loaded_at: dt.datetime | None, extra: list[str] = ()) -> DataFrame:
    loaded_at = loaded_at or dt.datetime.now()
    ts = ntz(loaded_at)
    keyed = dense_keys(rows, key_name, order_by=[key])
    return keyed.select(key_name, key, *attrs, ts.alias("created_at"), ts.alias("updated_at"),
                        *extra)


def customer_dimension(clean_customers: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The customer dimension: one row per customer id with ``customer_key`` = rank of the id."""
    rows = latest_rows(clean_customers, "customer_id", CUSTOMER_ATTRS)
    return _keyed(rows, "customer_id", "customer_key", CUSTOMER_ATTRS, loaded_at)


def product_dimension(clean_products: DataFrame, loaded_at: dt.datetime | None = None,
                      with_supplier: bool = False) -> DataFrame:
    """The product dimension with current catalogue price and cost.

    ``with_supplier`` keeps the ``supplier_id`` of the same row the dimension
    kept, as a trailing column, for supplier reports.
    """
    rows = latest_rows(clean_products, "product_id", PRODUCT_ATTRS + ["supplier_id"])
    extra = ["supplier_id"] if with_supplier else []
    return _keyed(rows, "product_id", "product_key", PRODUCT_ATTRS, loaded_at, extra)


def supplier_dimension(clean_suppliers: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Keyed suppliers, flagged active when their contract covers ``as_of``.

    An open contract (no end date) stays active; one that ends before it
    starts is never active.
    """
    rows = latest_rows(clean_suppliers, "supplier_id", SUPPLIER_ATTRS)
    a = F.lit(as_of)
    active = ((F.col("contract_start") <= a)
              & (F.col("contract_end").isNull() | (a <= F.col("contract_end")))
              & (F.col("contract_end").isNull() | (F.col("contract_start") <= F.col("contract_end"))))
    keyed = dense_keys(rows, "supplier_key", order_by=["supplier_id"])
    return keyed.select("supplier_key", "supplier_id", *SUPPLIER_ATTRS,
                        F.coalesce(active, F.lit(False)).alias("is_active"))


def customer_dimension_history(clean_customers: DataFrame) -> DataFrame:
    """Type 2 customer dimension: every version of a customer's attributes.

    Each landing file gives a customer at most one state (the greatest
    attribute tuple when a file disagrees with itself). A new version starts
    whenever the state differs from the previous file's, comparing NULL equal
    to NULL. ``valid_from`` is the landing date in the file path (falling back
    to the file name order), ``valid_to`` is the next version's ``valid_from``
    (NULL for the current version).

    Rows per customer after the first step are bounded by the number of
    landing files, so the per-customer window never holds a large group.
    """
    per_file = (clean_customers
                .groupBy("customer_id", "source_file")
                .agg(F.max(F.struct(*CUSTOMER_ATTRS)).alias("_s"))
                .select("customer_id", "source_file", *[F.col(f"_s.{a}").alias(a) for a in CUSTOMER_ATTRS]))
    w = Window.partitionBy("customer_id").orderBy("source_file")
    state = F.struct(*CUSTOMER_ATTRS)
    changed = F.lag(state).over(w).eqNullSafe(state)
    starts = (per_file.withColumn("_same", F.coalesce(changed, F.lit(False)))
              .filter(~F.col("_same")).drop("_same"))
    landed = F.to_date(F.regexp_extract("source_file", r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")
    vw = Window.partitionBy("customer_id").orderBy("source_file")
    versions = starts.select(
        "customer_id", *CUSTOMER_ATTRS,
        F.row_number().over(vw).cast("int").alias("version"),
        F.col("source_file").alias("valid_from_file"),
        F.when(F.col("source_file").rlike(r"\d{4}/\d{2}/\d{2}"), landed).alias("valid_from"),
        F.lead("source_file").over(vw).alias("valid_to_file"),
    )
    versions = versions.withColumn(
        "valid_to",
        F.when(F.col("valid_to_file").rlike(r"\d{4}/\d{2}/\d{2}"),
               F.to_date(F.regexp_extract("valid_to_file", r"(\d{4}/\d{2}/\d{2})", 1), "yyyy/MM/dd")))
    versions = versions.withColumn("is_current", F.col("valid_to_file").isNull())
    keyed = dense_keys(versions, "customer_version_key", order_by=["customer_id", "version"])
    return keyed.select("customer_version_key", "customer_id", *CUSTOMER_ATTRS, "version",
                        "valid_from", "valid_to", "valid_from_file", "valid_to_file", "is_current")
