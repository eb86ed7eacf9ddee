"""Running totals per key that stay balanced when one key holds much of the data.

A window partitioned by the key puts a hot key's whole history in one task.
Here the rows are range-partitioned in (key, order) order into slices of
similar size, so a hot key spans several slices:

1. the slices are checkpointed, which fixes each row's slice even if a task
   is lost and re-run;
2. a window inside each (slice, key) gives the running total within the slice;
3. each (slice, key)'s total is summed over the key's earlier slices (a
   window over at most one row per slice) and added back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import ensure_checkpoint_dir


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str, name: str,
                  slices: int | None = None) -> DataFrame:
    """Add ``name``: the sum of non-NULL ``value`` over the same ``keys`` up to and including this row.

    ``order`` must order the rows of a key completely (ties would make the
    running total depend on which tied row comes first). Rows before the first
    non-NULL value get 0.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys, *order)
              .withColumn("_rt_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    v = F.coalesce(F.col(value).cast("bigint"), F.lit(0))
    within = Window.partitionBy("_rt_slice", *keys).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_rt_in_slice", F.sum(v).over(within))
    totals = ranged.groupBy("_rt_slice", *keys).agg(F.sum(v).alias("_rt_total"))
    earlier = Window.partitionBy(*keys).orderBy("_rt_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select("_rt_slice", *keys,
                            F.coalesce(F.sum("_rt_total").over(earlier), F.lit(0)).alias("_rt_carried"))
    # NULL keys form groups of their own, as they do in the windows
    carried = carried.withColumnsRenamed({c: f"_rt_{c}" for c in ["_rt_slice", *keys]})
    same = F.lit(True)
    for c in ["_rt_slice", *keys]:
        same = same & local[c].eqNullSafe(carried[f"_rt_{c}"])
    return (local.join(carried, same).drop(*(f"_rt_{c}" for c in ["_rt_slice", *keys]))
            .withColumn(name, (F.col("_rt_carried") + F.col("_rt_in_slice")).cast("bigint"))
            .drop("_rt_slice", "_rt_in_slice", "_rt_carried"))
