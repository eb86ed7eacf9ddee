"""Reading landed source feeds.

A feed is read with its declared schema. Text cells holding a null marker
become NULL; every other value is kept byte for byte, so cleaning sees exactly
what landed. Reads are lazy: filters and projections of later steps reach the
Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from retailstar.functions.text import null_markers_to_null, null_markers_to_null_by_name
from retailstar.schemas import feed_schema


def conform(df: DataFrame, schema: StructType, may_lack: tuple[str, ...] = ()) -> DataFrame:
    """Project to the declared columns and types; text null markers become NULL.

    A declared column that the source lacks raises ``ValueError``, unless
    ``may_lack`` names it; then it is NULL.

    Numbers, dates and times held as text must parse: a bad one stops the read
    with an error naming the column, whatever the session's ANSI setting.
    """
    source = {f.name: f.dataType for f in df.schema.fields}
    lacking = [n for n in schema.fieldNames() if n not in source and n not in may_lack]
    if lacking:
        raise ValueError(f"the feed lacks declared columns: {', '.join(lacking)}")
    cols = []
    for field in schema.fields:
        c = F.col(field.name) if field.name in source else F.lit(None)
        if isinstance(field.dataType, StringType):
            c = (null_markers_to_null_by_name(field.name) if field.name in source
                 else F.lit(None).cast("string"))
        elif isinstance(source.get(field.name), StringType):
            text = null_markers_to_null(c)
            parsed = text.try_cast(field.dataType)
            c = F.when(text.isNotNull() & parsed.isNull(),
                       F.raise_error(F.concat(F.lit(f"unreadable {field.name}: "), text))
                       .cast(field.dataType)).otherwise(parsed)
        else:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


# Fields may hold commas, doubled quotes and line breaks. Columns go by the files'
# header; files whose headers disagree raise.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "enforceSchema": "false"}


def csv_columns(spark: SparkSession, path: str) -> StructType:
    """The columns of landed CSV files in the order of their header, all as text."""
    names = spark.read.options(**CSV_OPTIONS).csv(path).columns
    return StructType([StructField(n, StringType(), True) for n in names])


def with_file_metadata(raw: DataFrame, schema: StructType) -> DataFrame:
    """Add ``source_file`` (the file's path) and, where the feed has it, ``ingested_at``
    (the file's modification time) from the file source's metadata."""
    names = schema.fieldNames()
    out = raw.withColumn("source_file", F.col("_metadata.file_path"))
    if "ingested_at" in names:
        out = out.withColumn("ingested_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return out


def read_feed(spark: SparkSession, entity: str, path: str, fmt: str = "parquet",
              may_lack: tuple[str, ...] = ()) -> DataFrame:
    """Read one landed feed (``customers``, ``order_lines``, ...) from ``path``.

    ``fmt`` is ``parquet`` or ``csv``. CSV files are read as text, each value
    placed by its header, and then cast to the declared types; a date that does
    not parse raises. A declared column that the feed lacks raises as well,
    unless ``may_lack`` names it.
    A missing feed raises ``FileNotFoundError`` rather than giving no rows.
    """
    schema = feed_schema(entity)
    try:
        if fmt == "parquet":
            raw = spark.read.parquet(path)
        elif fmt == "csv":
            raw = with_file_metadata(spark.read.options(**CSV_OPTIONS).csv(path), schema)
        else:
            raise ValueError(f"unsupported feed format {fmt!r}")
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            raise FileNotFoundError(f"feed {entity!r} is missing at {path}") from e
        raise
    return conform(raw, schema, may_lack)


@dataclass(frozen=True)
class FeedStore:
    """Landed feeds stored as ``<root>/<entity>.<fmt>``."""

    spark: SparkSession
    root: str
    fmt: str = "parquet"

    def path(self, entity: str) -> str:
        return f"{self.root.rstrip('/')}/{entity}.{self.fmt}"

    def read(self, entity: str) -> DataFrame:
        return read_feed(self.spark, entity, self.path(entity), self.fmt)

    def table(self, name: str) -> DataFrame:
        """A table stored beside the feeds, read as it is."""
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
