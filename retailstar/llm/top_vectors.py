"""Exact search for the vectors with the greatest inner product, by MaxScore.

Each dimension is a term whose postings are its column of values, and has an
upper bound of what it can add to a score. For a block of queries, the terms of
small bounds are non-essential. The essential ones are traversed for all
vectors of a shard, as one matrix product; the others are probed only for
vectors that could still beat a query's k-th best score. Shards' best lists are
then merged.

Vectors are visited in the order of their ids, so an equal score never
displaces an earlier one, and many equal vectors cost no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches
from retailstar.llm.vector_tables import finite, numbered_vectors, unpacked

BLOCK = 4096  # vectors per shard and queries per block
QUERIES = 512  # queries whose scores are held at once
PROBED_SHARE = 0.2  # share of the bounds' sum that non-essential terms may hold
EXACT = float(1 << 52)  # scores below this are exact in double precision


def whole_numbers(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) per component; null if the vector or a component is null or not finite."""
    return F.when(finite(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint")))


def _blocks(vectors: DataFrame, prefix: str) -> DataFrame:
    """Pack rows of (``row``, ``id``, ``v``) into blocks of up to ``BLOCK`` vectors."""
    schema = pa.schema([(f"{prefix}rows", pa.binary()), (f"{prefix}ids", pa.binary()), (f"{prefix}data", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                packed = [part.column(c).to_numpy().tobytes() for c in ("row", "id")] + [b"".join(part.column("v").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], schema=schema)

    return map_batches(vectors.select("row", "id", "v"), run, ", ".join(f"{name} binary" for name in schema.names))


def best_of_shard(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k best vectors of a shard but the one in row ``own``: (query, vector, score), whole numbers all."""
    by_id = np.lexsort((rows, ids))
    whole_queries, whole = queries, vectors[by_id]
    queries, vectors, rows = queries.astype(float), whole.astype(float), rows[by_id]
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    bounds = np.maximum(queries * low, queries * high)
    spread = (bounds - np.minimum(queries * low, queries * high)).sum(axis=0)
    terms = np.argsort(-spread)
    split = int(np.searchsorted(np.cumsum(spread[terms]), (1 - PROBED_SHARE) * spread.sum(), "right")) + 1
    essential, others = terms[:split], terms[split:]
    first, probed = np.ascontiguousarray(vectors[:, essential]).T, np.ascontiguousarray(vectors[:, others])
    asked = np.ascontiguousarray(queries[:, others])
    # what the other terms can add at most: their bounds, or the product of the lengths
    rest, lengths = bounds[:, others].sum(axis=1), (np.linalg.norm(asked, axis=1), np.linalg.norm(probed, axis=1))
    most = np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    error = np.where(most < EXACT, 1e-6, most * 1e-12)

    least = np.full(len(queries), np.iinfo(np.int64).min)
    query, vector, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    at, step = 0, 8 * k
    while at < len(vectors):
        to = min(len(vectors), at + step)
        partial = queries[:, essential] @ first[:, at:to]
        needed = (least.astype(float) - error)[:, None]
        may = (partial + np.outer(lengths[0], lengths[1][at:to]) >= needed) & (partial >= needed - rest[:, None])
        q, v = np.nonzero(may)
        if most.max(initial=0) < EXACT:
            found = (partial[q, v] + np.einsum("ij,ij->i", asked[q], probed[at + v])).astype(np.int64)
        else:
            found = (whole_queries[q] * whole[at + v]).sum(axis=1)
        better = (found > least[q]) & (own[q] != rows[at + v])
        query = np.concatenate([query, q[better]])
        vector, score = np.concatenate([vector, at + v[better]]), np.concatenate([score, found[better]])
        order = np.lexsort((vector, -score, query))
        order = order[np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k]
        query, vector, score = query[order], vector[order], score[order]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        least[full] = score[np.searchsorted(query, full, "right") - 1]
        at, step = to, min(2 * step, 2048)
    return query, by_id[vector], score


def top_vectors(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id",
                vector: str = "embedding") -> DataFrame:
    """For each row that ``queries`` selects, the k other rows of greatest inner product of their whole numbers.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller id. Rows whose key or vector is null or whose vector has a
    null or non-finite component take no part; shorter vectors are filled up
    with zeros. Rows that share a key are rows of their own: each is found, and
    each asks, so its ranks appear once per row. An empty table gives no rows.
    Scores must fit 64 bits.

    Blocks of queries meet blocks of vectors in tasks; each meeting yields at
    most k rows per query.
    """
    usable = (vectors.select(F.col(key).cast("bigint").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"),
                             whole_numbers(F.col(vector)).alias("v")).where("id is not null and v is not null"))
    numbered, width = numbered_vectors(usable, "<i8")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for meeting in batch.to_pylist():
                rows, ids, own, query_ids = (np.frombuffer(meeting[c], np.int64) for c in ("rows", "ids", "q_rows", "q_ids"))
                data, asked = (np.frombuffer(meeting[c], "<i8").reshape(-1, width) for c in ("data", "q_data"))
                for at in range(0, len(own), QUERIES):
                    some = slice(at, at + QUERIES)
                    query, found, score = best_of_shard(asked[some], own[some], data, rows, ids, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in (own[some][query], query_ids[some][query], rows[found], ids[found], score)],
                        names=["query", "query_id", "row", "vec_id", "score"])

    if not width:  # only empty vectors, if any
        numbered = numbered.limit(0)
    meetings = _blocks(numbered, "").crossJoin(_blocks(numbered.where("asks"), "q_"))
    best = map_batches(meetings, search, "query bigint, query_id bigint, row bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
