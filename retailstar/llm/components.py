"""Connected components of links between keys, computed by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to the shared folder and read back, which cuts their lineage for good."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (columns ``a`` and ``b``).

    Each pass links every node's neighbours to the least of them, first the
    greater neighbours, then the others, until every component is a star around
    its least node. The number of passes grows with the logarithm of the
    longest chain of links, and a node's links are only ever aggregated.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # every link now points to a smaller node
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
                 .unionByName(smallest.select("a", F.col("m").alias("b"))).distinct())
        small = stored(small, "links")
        # done when no node is both the end of one link and the start of another, and none has two ends
        ends = small.groupBy("a").count().where("count > 1").select("a")
        open_ = small.select(F.col("b").alias("a")).join(small.select("a"), "a", "left_semi").unionByName(ends)
        links = small
        if open_.isEmpty():
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
