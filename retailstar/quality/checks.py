"""Data quality checks on landed feeds and on the loaded star.

Checks return rows; separate ``enforce_*`` functions raise. Row-level rules
on one table run as a single aggregate (one scan, ``count_if`` per rule).
Post-load checks share one result schema:
``check_name, table_name, subject, expected, actual, status``.

Results that combine several tables are built by a union feeding one
aggregate, never by cross joins.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions.text import ntz, number_from_text

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"

# The 50 US state codes and DC.
US_STATES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN", "IA",
    "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT",
    "VA", "WA", "WV", "WI", "WY", "DC",
)
ORDER_STATUSES = ("delivered", "shipped", "pending", "cancelled")
PAYMENT_METHODS = ("credit_card", "debit_card", "paypal")
PAYMENT_STATUSES = ("completed", "pending", "failed")


class QualityError(RuntimeError):
    """Raised when a check that gates a run fails."""


class DataValidationError(QualityError):
    """A landed feed can't be loaded as it is."""


class DataQualityError(QualityError):
    """The loaded star fails a check."""


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _unpivot(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into (name, value) rows."""
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(n).cast("bigint").alias(value_col))
                      for n in names])
    return one_row.select(F.inline(pairs))


def _result(rows: DataFrame, check: str, table: Column | str | None = None) -> DataFrame:
    """Shape (table_name?, subject, actual[, expected]) rows into check results with status."""
    expected = F.col("expected") if "expected" in rows.columns else F.lit(0).cast("bigint")
    table_col = F.col("table_name") if table is None else F.lit(table)
    return rows.select(
        F.lit(check).alias("check_name"), table_col.alias("table_name"), F.col("subject"),
        expected.alias("expected"), F.col("actual").cast("bigint").alias("actual"),
        F.when(F.col("actual") == expected, PASS).otherwise(FAIL).alias("status"),
    )


# Checks on landed feeds

def validate_table(df: DataFrame, required: list[str], min_rows: int = 1,
                   max_null_pct: float = 5.0, optional: list[str] = ()) -> DataFrame:
    """Null share per column: ``column_name, null_count, total_rows, null_percentage, status``.

    A column fails when it is not optional and more than ``max_null_pct``
    percent NULL. One aggregate computes every column's count.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    rows = agg.select(F.col("_total").alias("total_rows"), F.inline(pairs))
    pct = F.try_divide(F.col("null_count") * F.lit(100.0), F.col("total_rows")).cast("double")
    status = F.when(~F.col("column_name").isin(*optional) & (pct > max_null_pct), FAIL).otherwise(PASS)
    return rows.select("column_name", "null_count", "total_rows", pct.alias("null_percentage"),
                       status.alias("status"))


def enforce_validation(df: DataFrame, results: DataFrame, required: list[str],
                       min_rows: int = 1) -> None:
    """Raise when the table lacks a required column, is too short, or any column failed."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise DataValidationError(f"missing required columns: {missing}")
    summary = results.agg(F.max("total_rows").alias("rows"),
                          F.collect_list(F.when(F.col("status") == FAIL, F.col("column_name"))).alias("failed")
                          ).first()
    rows = summary["rows"] or 0
    if rows == 0:
        raise DataValidationError("table is empty")
    if rows < min_rows:
        raise DataValidationError(f"table has {rows} rows, fewer than {min_rows}")
    if summary["failed"]:
        raise DataValidationError(f"columns over the null limit: {sorted(summary['failed'])}")


def duplicate_rows(feeds: dict[str, DataFrame], max_pct: float = 1.0) -> DataFrame:
    """Per feed: rows, rows repeating an earlier row (NULL equals NULL), their share, status.

    Rows are counted by a 64-bit hash. Only rows whose hash repeats are
    compared as a whole, so a feed's long texts are not shuffled to find out
    that most rows differ.
    """
    frames = []
    for name, df in feeds.items():
        hashed = df.withColumn("_row_hash", F.xxhash64(*df.columns))
        per_hash = hashed.groupBy("_row_hash").count()
        alike = hashed.join(per_hash.filter("count > 1").select("_row_hash"), "_row_hash", "left_semi")
        copies = alike.groupBy(*df.columns).count()
        counts = (per_hash.select(F.col("count").alias("total_rows"), F.lit(0).cast("bigint").alias("duplicate_rows"))
                  .unionAll(copies.select(F.lit(0).cast("bigint"), F.col("count") - 1)))
        frames.append(counts.agg(F.sum("total_rows").alias("total_rows"), F.sum("duplicate_rows").alias("duplicate_rows"))
                      .select(F.lit(name).alias("table_name"), "total_rows", "duplicate_rows"))
    rows = union_all(frames)
    pct = F.try_divide(F.col("duplicate_rows") * F.lit(100.0), F.col("total_rows")).cast("double")
    return rows.select(
        "table_name", F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce("duplicate_rows", F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(pct, F.lit(0.0)).alias("duplicate_percentage"),
        F.when(pct > max_pct, WARN).otherwise(PASS).alias("status"))


def source_audit(customers: DataFrame, products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Audit raw feeds before loading: ``source, metric, value, critical``.

    Duplicate ids and negative prices or quantities are critical.
    """
    price = number_from_text(F.col("price"), "double")
    qty = number_from_text(F.col("quantity"), "double")
    c = customers.agg(F.count(F.lit(1)).alias("row_count"),
                      F.count_if(F.col("email").isNull()).alias("null_emails"),
                      (F.count(F.lit(1)) - F.countDistinct("customer_id")).alias("duplicate_ids"))
    p = products.agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(price.isNull()).alias("null_prices"),
                     F.count_if(price < 0).alias("negative_prices"))
    o = order_lines.agg(F.count(F.lit(1)).alias("row_count"),
                        F.count_if(qty.isNull()).alias("null_quantities"),
                        F.count_if(qty < 0).alias("negative_quantities"))
    rows = union_all([
        _unpivot(c, ["row_count", "null_emails", "duplicate_ids"], "metric", "value")
        .select(F.lit("customers").alias("source"), "*"),
        _unpivot(p, ["row_count", "null_prices", "negative_prices"], "metric", "value")
        .select(F.lit("products").alias("source"), "*"),
        _unpivot(o, ["row_count", "null_quantities", "negative_quantities"], "metric", "value")
        .select(F.lit("orders").alias("source"), "*"),
    ])
    critical = F.col("metric").isin("duplicate_ids", "negative_prices", "negative_quantities") & (F.col("value") > 0)
    return rows.select("source", "metric", F.coalesce("value", F.lit(0)).cast("bigint").alias("value"),
                       critical.alias("critical"))


def enforce_no_critical(audit: DataFrame) -> None:
    bad = audit.filter("critical").select("source", "metric", "value").collect()
    if bad:
        raise DataValidationError("critical source issues: " + ", ".join(f"{r.source}.{r.metric}={r.value}" for r in bad))


# Checks on the loaded star

def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) for each table."""
    return union_all([df.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count")
                      for name, df in tables.items()])


def check_row_counts(tables: dict[str, DataFrame], expected: dict[str, DataFrame | int]) -> DataFrame:
    """Each table's row count against its expected count (a number or a table to count)."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("n"))
                     .select(F.lit(name).alias("table_name"), F.lit("actual").alias("kind"), "n"))
        exp = expected[name]
        if isinstance(exp, int):
            exp_df = df.sparkSession.range(1).select(F.lit(exp).cast("bigint").alias("n"))
        else:
            exp_df = exp.agg(F.count(F.lit(1)).alias("n"))
        parts.append(exp_df.select(F.lit(name).alias("table_name"), F.lit("expected").alias("kind"), "n"))
    rows = (union_all(parts).groupBy("table_name")
            .agg(F.sum(F.when(F.col("kind") == "actual", F.col("n"))).alias("actual"),
                 F.sum(F.when(F.col("kind") == "expected", F.col("n"))).alias("expected")))
    return _result(rows.withColumn("subject", F.lit("*")), "row_count")


DEFAULT_NOT_NULL = {
    "dim_customers": ["customer_id", "email"],
    "dim_products": ["product_id", "product_name", "price"],
    "fact_sales": ["order_id", "customer_key", "product_key", "quantity", "unit_price"],
}


def check_not_null(tables: dict[str, DataFrame], columns: dict[str, list[str]] = None) -> DataFrame:
    """NULL count per required column; each must be zero."""
    columns = columns or DEFAULT_NOT_NULL
    frames = []
    for name, cols in columns.items():
        one = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(_unpivot(one, cols, "subject", "actual").select(F.lit(name).alias("table_name"), "*"))
    return _result(union_all(frames), "not_null")


def _fact_counts(fact: DataFrame, dims: dict[str, DataFrame], conditions: dict[str, str]) -> DataFrame:
    """One row: the fact's ``rows``, those meeting each SQL condition, and per key ``null_<key>`` and ``orphaned_<key>``.

    ``dims`` maps each key to the dimension that holds it. The fact is built
    and read once: it is grouped by each key and as a whole at the same time.
    A hot key is one row per task before the shuffle, and one row when it
    meets the dimensions' keys.
    """
    keys = list(dims)
    counted = [F.count_if(F.expr(condition)).alias(name) for name, condition in conditions.items()]
    grouped = fact.groupingSets([[F.col(k)] for k in keys] + [[]], *keys).agg(
        *[F.grouping(k).alias(f"_without_{k}") for k in keys], F.count(F.lit(1)).alias("rows"), *counted)
    by = reduce(lambda rest, k: F.when(F.col(f"_without_{k}") == 0, k).otherwise(rest), keys, F.lit(None).cast("string"))
    groups = grouped.select(by.alias("_by"), F.coalesce(*keys).alias("_key"), "rows", *conditions)
    known = union_all([dim.select(F.lit(k).alias("_by"), F.col(k).alias("_key")) for k, dim in dims.items()])
    groups = groups.join(known.distinct().withColumn("_known", F.lit(True)), ["_by", "_key"], "left")
    total = lambda value, where: F.coalesce(F.sum(F.when(where, F.col(value))), F.lit(0)).cast("bigint")
    by, key = F.col("_by"), F.col("_key")
    return groups.agg(
        *[total(name, by.isNull()).alias(name) for name in ("rows", *conditions)],
        *[total("rows", (by == k) & key.isNull()).alias(f"null_{k}") for k in keys],
        *[total("rows", (by == k) & key.isNotNull() & F.col("_known").isNull()).alias(f"orphaned_{k}") for k in keys])


def _fact_dims(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {"customer_key": tables["dim_customers"], "product_key": tables["dim_products"]}


def check_foreign_keys(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Fact rows whose customer or product key is NULL or finds no dimension row."""
    keys = {"customer_key": dim_customers, "product_key": dim_products}
    one = _fact_counts(fact, keys, {}).select(*[(F.col(f"null_{k}") + F.col(f"orphaned_{k}")).alias(k) for k in keys])
    return _result(_unpivot(one, list(keys), "subject", "actual"), "foreign_key", "fact_sales")


# Conditions that a fact row's measures must not meet.
OUT_OF_RANGE = {"quantity": "quantity < 0", "unit_price": "unit_price <= 0"}


def check_ranges(fact: DataFrame) -> DataFrame:
    """Fact rows with a negative quantity or a non-positive unit price; NULLs pass."""
    one = fact.agg(*[F.count_if(F.expr(condition)).alias(column) for column, condition in OUT_OF_RANGE.items()])
    return _result(_unpivot(one, list(OUT_OF_RANGE), "subject", "actual"), "range", "fact_sales")


DEFAULT_UNIQUE = {
    "dim_customers": ["customer_key", "customer_id"],
    "dim_products": ["product_key", "product_id"],
    "dim_dates": ["date_key", "date_value"],
    "fact_sales": ["sales_key"],
}


def check_unique_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]] = None) -> DataFrame:
    """Per key column: NULL rows plus rows repeating a non-NULL value."""
    keys = keys or DEFAULT_UNIQUE
    frames = []
    for name, cols in keys.items():
        for c in cols:
            per_value = tables[name].groupBy(c).count()
            bad = F.when(F.col(c).isNull(), F.col("count")).otherwise(F.col("count") - 1)
            frames.append(per_value.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("actual"))
                          .select(F.lit(name).alias("table_name"), F.lit(c).alias("subject"), "actual"))
    return _result(union_all(frames), "unique_key")


def quality_suite(star_tables: dict[str, DataFrame], expected: dict[str, DataFrame | int]) -> DataFrame:
    """The 18 post-load checks: 4 row counts, 10 not-null, 2 foreign-key and 2 range checks.

    Each table is counted in one pass, so a fact that isn't written yet is built once.
    """
    def counts(one: DataFrame, table: str, checks: dict[tuple[str, str], Column], value: str = "actual") -> DataFrame:
        """Turn a one-row aggregate into a row per (check, subject)."""
        return one.select(F.inline(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), F.lit(subject).alias("subject"),
                     (n if value == "actual" else F.lit(None)).cast("bigint").alias("actual"),
                     (n if value == "expected" else F.lit(0)).cast("bigint").alias("expected"))
            for (check, subject), n in checks.items()])))

    frames = []
    for name, table in star_tables.items():
        required = DEFAULT_NOT_NULL.get(name, [])
        conditions = {f"no_{c}": f"{c} IS NULL" for c in required}
        checks = {("row_count", "*"): F.col("rows")} | {("not_null", c): F.col(f"no_{c}") for c in required}
        if name == "fact_sales":
            conditions |= {f"bad_{c}": condition for c, condition in OUT_OF_RANGE.items()}
            checks |= {("range", c): F.col(f"bad_{c}") for c in OUT_OF_RANGE}
            dims = _fact_dims(star_tables)
            checks |= {("foreign_key", k): F.col(f"null_{k}") + F.col(f"orphaned_{k}") for k in dims}
            one = _fact_counts(table, dims, conditions)
        else:
            one = table.agg(F.count(F.lit(1)).alias("rows"),
                            *[F.count_if(F.expr(condition)).alias(c) for c, condition in conditions.items()])
        frames.append(counts(one, name, checks))
        # the expected count as a row of its own, so that tables need no join
        wanted = expected[name]
        wanted = (table.sparkSession.range(1).select(F.lit(wanted).alias("rows")) if isinstance(wanted, int)
                  else wanted.agg(F.count(F.lit(1)).alias("rows")))
        frames.append(counts(wanted, name, {("row_count", "*"): F.col("rows")}, "expected"))
    rows = union_all(frames).groupBy("check_name", "table_name", "subject").agg(
        F.sum("actual").alias("actual"), F.sum("expected").alias("expected"))
    return rows.withColumn("status", F.when(F.col("actual") == F.col("expected"), PASS).otherwise(FAIL)).select(
        "check_name", "table_name", "subject", "expected", "actual", "status")


def quality_score(results: DataFrame) -> DataFrame:
    """One row: passed, total, score (percent passed) and the gate (FAIL if any check failed)."""
    return results.agg(
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count(F.lit(1)).alias("total"),
    ).select("passed", "total",
             F.coalesce(F.try_divide(F.col("passed") * F.lit(100.0), F.col("total")), F.lit(0.0))
             .cast("double").alias("score"),
             F.when(F.col("passed") < F.col("total"), FAIL).otherwise(PASS).alias("gate"))


def enforce_gate(score: DataFrame) -> dict:
    """Return the score row as a dict; raise ``QualityError`` when the gate is FAIL."""
    row = score.first().asDict()
    if row["gate"] == FAIL:
        raise DataQualityError(f"quality gate failed: {row['passed']} of {row['total']} checks passed")
    return row


def issue_counts(fact: DataFrame) -> DataFrame:
    """Counts of four fact issues in one scan."""
    names = ["Null customer keys", "Null product keys", "Negative quantities", "Zero or negative prices"]
    one = fact.agg(F.count_if(F.col("customer_key").isNull()).alias("a"),
                   F.count_if(F.col("product_key").isNull()).alias("b"),
                   F.count_if(F.col("quantity") < 0).alias("c"),
                   F.count_if(F.col("unit_price") <= 0).alias("d"))
    pairs = F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(k).alias("issue_count"))
                      for n, k in zip(names, "abcd")])
    return one.select(F.inline(pairs))


def warehouse_audit(star_tables: dict[str, DataFrame]) -> DataFrame:
    """One row: table counts, NULL and orphaned keys, invalid quantities and prices, critical flag."""
    one = _fact_counts(star_tables["fact_sales"], _fact_dims(star_tables),
                       {"invalid_quantities": "quantity <= 0", "invalid_prices": "unit_price <= 0"})
    found = {"fact_sales_count": "rows", "null_customer_keys": "null_customer_key", "null_product_keys": "null_product_key",
             "orphaned_customer_refs": "orphaned_customer_key", "orphaned_product_refs": "orphaned_product_key",
             "invalid_quantities": "invalid_quantities", "invalid_prices": "invalid_prices"}
    metrics = [_unpivot(one.select(*[F.col(c).alias(n) for n, c in found.items()]), list(found), "m", "v")]
    dims = ["dim_customers", "dim_products", "dim_dates"]
    for name in dims:
        metrics.append(star_tables[name].agg(F.count(F.lit(1)).alias("v")).select(F.lit(f"{name}_count").alias("m"), "v"))
    names = [f"{name}_count" for name in dims] + list(found)
    one = union_all(metrics).agg(*[F.max(F.when(F.col("m") == n, F.col("v"))).cast("bigint").alias(n)
                                   for n in names])
    issues = names[4:]
    return one.withColumn("critical", reduce(lambda a, b: a | b, [F.col(n) > 0 for n in issues]))


def check_business_rules(fact: DataFrame) -> DataFrame:
    """Fact rows breaking each business rule; a NULL value breaks no rule.

    Date keys are day numbers of one calendar, so comparing keys compares dates.
    """
    c = F.col
    rules = {
        "quantity_positive": c("quantity") <= 0,
        "unit_price_positive": c("unit_price") <= 0,
        "payment_amount_positive": c("payment_amount") <= 0,
        "shipping_cost_non_negative": c("shipping_cost") < 0,
        "tax_amount_non_negative": c("tax_amount") < 0,
        "transaction_fee_non_negative": c("transaction_fee") < 0,
        "total_price_matches": c("total_price") != c("quantity") * c("unit_price"),
        "ship_after_order": c("ship_date_key") < c("order_date_key"),
        "order_status_allowed": ~c("order_status").isin(*ORDER_STATUSES),
        "payment_method_allowed": ~c("payment_method").isin(*PAYMENT_METHODS),
        "payment_status_allowed": ~c("payment_status").isin(*PAYMENT_STATUSES),
    }
    names = list(rules)
    one = fact.agg(*[F.count_if(cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    pairs = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(f"_r{i}").alias("breaches"))
                      for i, n in enumerate(names)])
    return one.select(F.inline(pairs))


EMAIL_FORMAT = r"^[^@\s]+@[^@\s.]+(\.[^@\s.]+)+$"


def check_formats(customers: DataFrame) -> DataFrame:
    """Customers with an invalid email, phone or state code; NULLs are not counted."""
    email, phone, state = F.col("email"), F.col("phone"), F.col("state")
    digits = F.regexp_replace(phone, "-", "")
    phone_ok = (phone.rlike(r"^[0-9-]*$")
                & ((F.length(digits) == 10) | ((F.length(digits) == 11) & digits.startswith("1"))))
    return customers.agg(
        F.count(F.lit(1)).alias("checked_rows"),
        F.count_if(email.isNotNull() & ~email.rlike("(?U)" + EMAIL_FORMAT)).alias("invalid_emails"),
        F.count_if(phone.isNotNull() & ~phone_ok).alias("invalid_phones"),
        F.count_if(state.isNotNull() & ~state.isin(*US_STATES)).alias("invalid_states"),
    )


def source_freshness(feed_files: DataFrame, as_of: dt.datetime,
                     required: tuple = ("customers", "products", "orders", "payments"),
                     max_age: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Per required source: files, bytes, newest modification time and MISSING/STALE/FRESH."""
    spark: SparkSession = feed_files.sparkSession
    wanted = spark.createDataFrame([(s,) for s in required], "source string")
    per_source = (feed_files.filter(F.col("source").isin(*required)).groupBy("source")
                  .agg(F.count(F.lit(1)).alias("file_count"),
                       F.sum("size_bytes").alias("total_bytes"),
                       F.max("modified_at").alias("newest_modified_at")))
    limit = ntz(as_of - max_age)
    j = wanted.join(per_source, "source", "left")
    files = F.coalesce("file_count", F.lit(0)).cast("bigint")
    return j.select(
        "source", files.alias("file_count"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
        F.col("newest_modified_at").cast("timestamp_ntz").alias("newest_modified_at"),
        F.when(files == 0, "MISSING").when(F.col("newest_modified_at") < limit, "STALE")
        .otherwise("FRESH").alias("status"),
    )


def enforce_freshness(freshness: DataFrame) -> list[str]:
    """Raise when a required source is MISSING; return the STALE sources as warnings."""
    rows = freshness.filter(F.col("status") != "FRESH").select("source", "status").collect()
    missing = [r.source for r in rows if r.status == "MISSING"]
    if missing:
        raise QualityError(f"required sources missing: {missing}")
    return [r.source for r in rows if r.status == "STALE"]
