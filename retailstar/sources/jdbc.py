"""Moving star tables to and from a relational database over JDBC.

Reads are split into parallel range queries on a numeric key: the key's
bounds are asked of the database first (one small query), then
``numPartitions`` executors each read one stride. Writes go out from every
partition in parallel, batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict | None = None) -> tuple[int, int] | None:
    """Minimum and maximum of ``column`` in ``table``, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, q, properties=properties or {}).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None,
               fetch_size: int = 10_000) -> DataFrame:
    """Read ``table``; with ``partition_column`` the read is split into key ranges."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    bounds = key_bounds(spark, url, table, partition_column, properties)
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                properties: dict | None = None, batch_size: int = 10_000,
                num_partitions: int | None = None) -> None:
    """Write ``df`` to ``table`` (append, overwrite or errorifexists) in parallel batches.

    ``num_partitions`` caps concurrent connections to the database.
    """
    if num_partitions:
        df = df.coalesce(num_partitions)
    props = {"batchsize": str(batch_size), **(properties or {})}
    df.write.jdbc(url, table, mode=mode, properties=props)
