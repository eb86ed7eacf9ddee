"""Listing landed feed files.

The landing area holds one folder per source (``<root>/<source>/...``). Its
listing (path, source, size, modification time) is what the freshness check
reads. It is taken from the file system's own metadata; no file is opened.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LISTING = "file_path string, source string, size_bytes bigint, modified_at timestamp_ntz"


def list_landed_files(spark: SparkSession, root: str, pattern: str = "*", source: str | None = None) -> DataFrame:
    """``file_path, source, size_bytes, modified_at`` for every file at any depth below ``root``.

    ``file_path`` is the path below ``root`` exactly as named, ``source`` its
    first folder ('' for a file that lies in none) and ``modified_at`` is in
    UTC. Hidden and empty files are listed too, which Spark's own file sources
    would skip. ``pattern`` is a glob on the file name; with ``source`` only that
    folder is walked. One row per file passes through the driver, as in Spark's
    own file index.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    name_pattern = jvm.org.apache.hadoop.fs.GlobPattern(pattern)
    # listFiles() would also look up each file's owner and permissions, on a local disk by starting a process
    below, rows = [("", folder)], []
    while below:
        prefix, at = below.pop()
        for status in fs.listStatus(at):
            where = status.getPath()
            name = where.getName()
            if not prefix and source not in (None, name):
                continue
            if status.isDirectory():
                below.append((f"{prefix}{name}/", where))
            elif pattern == "*" or name_pattern.matches(name):
                modified = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=status.getModificationTime())
                rows.append((prefix + name, prefix.split("/")[0], status.getLen(), modified))
    return spark.createDataFrame(rows, LISTING)


REQUIRED_SOURCES = ("customers", "products", "orders", "payments")


def landing_freshness(spark: SparkSession, root: str, as_of, required: tuple = REQUIRED_SOURCES,
                      max_age=None) -> DataFrame:
    """``source_freshness`` computed from the files under a landing folder rather than a listing table."""
    from retailstar.quality.checks import source_freshness

    return source_freshness(list_landed_files(spark, root), as_of, required,
                            max_age or dt.timedelta(hours=24))
