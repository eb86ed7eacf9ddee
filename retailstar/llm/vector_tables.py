"""Vector tables as numbered rows with packed vectors, for searches that compare them in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches
from retailstar.session import new_work_dir


def matrix(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """A list column as one row per list; shorter lists are filled up with zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(sizes), width), kind)
    values[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return values


def unpacked(column: pa.Array, width: int, kind: str) -> np.ndarray:
    """Packed vectors as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(-1, width)


def numbered_vectors(rows: DataFrame, kind: str) -> tuple[DataFrame, int]:
    """Rows (``id``, ``v``, ``asks``) with a ``row`` number of their own and ``v`` packed as ``kind``; also their width.

    They are written to the shared folder, so a row keeps its number when a
    task is repeated, and rows that share an id are told apart.
    """
    width = rows.agg(F.max(F.size("v"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                packed = matrix(batch.column("v"), width, kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), batch.column("id"), batch.column("asks"),
                     pa.array([v.tobytes() for v in packed], pa.binary())], names=["row", "id", "asks", "v"])

    path = new_work_dir(rows.sparkSession, "vectors")
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "id", "asks", "v")
    map_batches(numbered, run, "row bigint, id bigint, asks boolean, v binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path), width


def finite(vector: Column) -> Column:
    """Whether a vector is neither null nor has a null or non-finite component."""
    return F.coalesce(~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))), F.lit(False))
