"""Small helpers shared by operators that process Arrow batches inside tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# Texts are handed to Python code in slices of about this many bytes, so that a
# task's memory does not depend on how many rows Spark puts into a batch.
SLICE_BYTES = 8_000_000
# Spark hands rows to Python code in batches of 10,000, whatever their length. It builds a batch in the
# executor's memory and Python holds a copy, so batches of long texts are cut at about this many bytes.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4_000_000


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into consecutive slices holding about ``size`` bytes of column ``text``.

    A single longer text forms a slice of its own; it is never cut.
    """
    for batch in batches:
        rows = batch.num_rows
        if not rows:
            continue
        step = max(1, min(rows, size * rows // max(1, batch.column(text).nbytes)))
        for start in range(0, rows, step):
            yield batch.slice(start, step)


def texts_of(column: pa.Array) -> list[str]:
    """The column's texts, with null read as empty."""
    return [t or "" for t in column.to_pylist()]


def _import_in_tasks(df: DataFrame) -> None:
    """Make this library importable in the tasks of ``df``.

    Where it runs from a source folder, the tasks' Python gets that folder in
    its path; where it is installed on the executors, nothing changes.
    """
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = df.sparkSession.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _limit_batches(df: DataFrame) -> None:
    """Limit the bytes of the session's batches, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_SETTING, None) is None:
        conf.set(BATCH_SETTING, str(BATCH_BYTES))


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` with this library importable in the tasks and batches of limited size.

    Python workers live on after a task; each returns its unused buffers first.
    """

    def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    _import_in_tasks(df)
    _limit_batches(df)
    return df.mapInArrow(freed, schema)


def map_groups(df: DataFrame, keys: list[str], run: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``df.groupBy(keys).applyInArrow(run, schema)`` with this library importable in the tasks."""
    _import_in_tasks(df)
    return df.groupBy(*keys).applyInArrow(run, schema)
