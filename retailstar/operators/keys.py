"""Dense surrogate keys 1..N without a global single-task window.

A global ``row_number()`` runs in one task and ``monotonically_increasing_id``
leaves gaps that depend on partitioning. Here rows are numbered inside each
partition and shifted by the row counts of all earlier partitions:

1. With ``order_by`` the rows are range-partitioned and sorted on those
   columns, so partition *i* holds only keys below those of partition *i+1*.
   Without it each partition is sorted on all columns, which makes the
   numbering repeatable for the same input.
2. The rows are checkpointed to the shared checkpoint folder. This fixes each
   partition's contents and order, so a task lost and re-run later numbers
   exactly the same rows again, and it cuts the lineage.
3. Per-partition counts (one row per partition, so bounded by the partition
   count) are turned into offsets and broadcast back.

Identical rows are never split apart by a key, so a group of repeated rows
(even a third of the table) never lands in one task because of numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import ensure_checkpoint_dir, new_work_dir


def dense_keys(df: DataFrame, name: str, order_by: list[str] | None = None,
               num_partitions: int | None = None) -> DataFrame:
    """Add column ``name`` holding distinct values 1..N.

    With ``order_by`` the values follow that (ascending) order, so on distinct
    business ids the key is the id's rank. Rows equal in ``order_by`` get
    distinct consecutive values in an unspecified order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if order_by:
        n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
        staged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        staged = staged.sortWithinPartitions(*order_by)
    else:
        staged = df.sortWithinPartitions(*df.columns)
    fixed = staged.checkpoint(eager=True)

    pid = F.spark_partition_id()
    numbered = fixed.select(
        "*",
        pid.alias("_rs_part"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)).alias("_rs_pos"),
    )
    counts = fixed.select(pid.alias("_rs_part")).groupBy("_rs_part").count()
    before = Window.orderBy("_rs_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_rs_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_rs_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_rs_part")
        .withColumn(name, (F.col("_rs_offset") + F.col("_rs_pos") + 1).cast("bigint"))
        .drop("_rs_part", "_rs_pos", "_rs_offset")
    )


def keys_by_group(df: DataFrame, name: str, group: str, clusters: list[str], order_by: list[str]) -> DataFrame:
    """Add column ``name`` holding distinct values 1..N, and drop ``group``.

    Keys follow ``group``, then ``order_by``. They depend on the rows alone,
    never on how many partitions hold them, as long as rows equal in
    ``order_by`` are the same in all columns. ``df`` comes partitioned by
    ``clusters``, columns whose values a group shares, so numbering a group
    shuffles nothing. Each row is written once with its place in its group;
    a group's first key comes from the groups' sizes, which one column of the
    written files gives. There must be few enough groups to broadcast those.
    """
    spark = df.sparkSession
    place = F.row_number().over(Window.partitionBy(*clusters, group).orderBy(*order_by))
    path = new_work_dir(spark, name)
    df.withColumn("_place", place).write.parquet(path)
    written = spark.read.parquet(path)
    before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = written.groupBy(group).count().select(group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return (written.join(F.broadcast(offsets), group)
            .withColumn(name, (F.col("_before") + F.col("_place")).cast("bigint")).drop("_place", "_before", group))
