"""Reading landed CSV files whose headers differ.

A source's files may order their columns differently, add some or lack some.
Files are grouped by their header line, each group is read in one go with the
columns that its header names, and the groups are put together as one feed.
There are as many reads as different headers, however many files there are.
"""

from __future__ import annotations

import csv
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.schemas import feed_schema
from retailstar.sources.feeds import conform

OPTIONS = {"header": "true", "enforceSchema": "true", "quote": '"', "escape": '"', "multiLine": "true"}


def _plain_path(spark: SparkSession, root: str) -> str:
    """The folder's path without scheme and host, as file paths in metadata have it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(folder).toUri().getPath().rstrip("/")


def _file_below(plain_root: str) -> Column:
    """The path below the root of the file that a row comes from, as named rather than encoded."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.split_part(path, F.lit(f"{plain_root}/"), F.lit(2))


def _literal(root: str, path: str) -> str:
    """A file's full path, in which characters that could be a pattern stand for themselves."""
    return root.rstrip("/") + "/" + re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def files_by_header(spark: SparkSession, root: str, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """The files below ``root``, grouped by the column names of their first line; an empty file has none."""
    lines = spark.read.text([_literal(root, p) for p in paths]).where("_metadata.file_block_start = 0")
    first = (lines.select(_file_below(_plain_path(spark, root)).alias("path"), "value", F.monotonically_increasing_id().alias("at"))
             .groupBy("path").agg(F.min_by("value", "at").alias("line")).collect())  # one row per file
    found = {r["path"]: tuple(next(csv.reader([r["line"].lstrip("﻿")]), ())) for r in first}
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        groups.setdefault(found.get(path, ()), []).append(path)
    return groups


def read_csv_files(spark: SparkSession, entity: str, root: str, paths: list[str],
                   required: tuple[str, ...] = ()) -> DataFrame:
    """One typed feed from the CSV files ``paths`` below ``root``, each value placed by its own file's header.

    Columns that the feed doesn't declare are ignored; declared ones that a file
    lacks or that a short record doesn't reach are NULL, and so are null markers.
    A file whose header lacks a ``required`` column raises ``ValueError`` with
    its name; text where a number or date belongs stops the read. ``source_file``
    is the file's path below ``root``, ``ingested_at`` its modification time.
    """
    if not paths:
        raise FileNotFoundError(f"no files of {entity} below {root}")
    schema = feed_schema(entity)
    groups = files_by_header(spark, root, paths)
    for names, files in groups.items():
        lacking = [c for c in required if c not in names]
        if lacking:
            raise ValueError(f"{files[0]} lacks {', '.join(lacking)} in its header")
    plain, parts = _plain_path(spark, root), []
    for names, files in groups.items():
        # of two columns with one name the first counts
        columns = [n if n in schema.fieldNames() and n not in names[:i] else f"_ignored_{i}" for i, n in enumerate(names)]
        text = ", ".join(f"`{c}` string" for c in columns) or "_ignored string"
        rows = (spark.read.schema(text).options(**OPTIONS).csv([_literal(root, f) for f in files])
                .withColumn("source_file", _file_below(plain)))
        if "ingested_at" in schema.fieldNames():
            rows = rows.withColumn("ingested_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        parts.append(conform(rows, schema, tuple(schema.fieldNames())))
    return reduce(DataFrame.unionByName, parts)


def import_csv_feed(spark: SparkSession, entity: str, root: str, source: str,
                    required: tuple[str, ...] = ()) -> DataFrame:
    """All files of one source below a landing folder as one typed feed."""
    from retailstar.sources.landing import list_landed_files

    files = list_landed_files(spark, root, source=source).where(F.col("source") == source).orderBy("file_path")
    return read_csv_files(spark, entity, root, [r["file_path"] for r in files.select("file_path").collect()], required)
