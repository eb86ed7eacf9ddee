"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times)
turns a vector, and its hash is the signed axis that it then lies nearest to.
Every vector is filed under its hash in several tables. A query looks into the
buckets of its nearest axes first, and all vectors found there are compared
with it exactly.

How many buckets a query has to probe depends on how the vectors lie. It is
measured: for a sample of queries the true neighbours are found by comparing
all vectors, and the least number of probes is taken that finds the wanted
share of them. One or two hashes per table, whichever costs less, keep the
buckets small as the number of vectors grows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, map_groups
from retailstar.llm.vector_tables import finite, numbered_vectors, unpacked
from retailstar.session import new_work_dir

TABLES = 8
RECALL = 0.96  # share of the sampled queries' neighbours that the probes must find
SAMPLE = 100  # queries that the number of probes is measured on; also bounds what reaches the driver
BLOCK = 4096  # vectors of one bucket that a task compares at once; larger buckets are split
PROBE_COST = 400  # looking into a bucket costs about as much as so many comparisons
SMALL = 100_000  # most rows of a table that is broadcast


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of every row, without scaling; a row's length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x


class Rotations:
    """``TABLES`` times two pseudo-rotations, the same in every task and run."""

    def __init__(self, width: int, tables: int, seed: int = 0):
        self.width, self.tables = width, tables
        self.size = 1 << max(0, width - 1).bit_length()
        self._signs = np.random.default_rng(seed).choice(np.array([-1.0, 1.0]), (tables, 2, 3, self.size))

    def nearness(self, x: np.ndarray, table: int, hash_: int) -> np.ndarray:
        """How far each unit vector reaches along each signed axis: first the positive axes, then the negative ones."""
        turned = np.zeros((len(x), self.size))
        turned[:, :self.width] = x / np.linalg.norm(x, axis=1, keepdims=True)
        for signs in self._signs[table, hash_]:
            turned = hadamard(turned * signs) / np.sqrt(self.size)
        return np.concatenate([turned, -turned], axis=1)

    def buckets(self, x: np.ndarray, table: int, hashes: int) -> np.ndarray:
        """The bucket of each vector."""
        found = np.zeros(len(x), np.int64)
        for h in range(hashes):
            found = found * 2 * self.size + self.nearness(x, table, h).argmax(axis=1)
        return found

    def distances(self, x: np.ndarray, table: int, hashes: int) -> np.ndarray:
        """How far each bucket lies from each vector's own: the order in which to probe them."""
        total = np.zeros((len(x), 1))
        for h in range(hashes):
            reach = self.nearness(x, table, h)
            short = (reach.max(axis=1, keepdims=True) - reach) ** 2
            total = (total[:, :, None] + short[:, None, :]).reshape(len(x), -1)
        return total


def exact_best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k best vectors but the one in row ``own``: (query, vector, inner product).

    A matrix product picks the candidates; their products are then summed in one
    fixed order, so equal vectors have equal scores. Ties go to the smaller id.
    """
    rough = queries @ vectors.T
    rough[own[:, None] == rows] = -np.inf
    if len(rows) > k:
        least = np.partition(rough, len(rows) - k, axis=1)[:, len(rows) - k]
        error = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
        some = rough >= (least - error)[:, None]
    else:
        some = rough > -np.inf
    query, vector = np.nonzero(some & (rough > -np.inf))
    score = (queries[query] * vectors[vector]).sum(axis=1)
    order = np.lexsort((rows[vector], ids[vector], -score, query))
    query, vector, score = query[order], vector[order], score[order]
    kept = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[kept], vector[kept], score[kept]


def fit_probes(vectors: DataFrame, rotations: Rotations, kind: str, k: int, recall: float = RECALL) -> tuple[int, int]:
    """The number of hashes per table (1 or 2) and of buckets to probe in each table.

    The true neighbours of up to ``SAMPLE`` queries are found by comparing them with all vectors.
    """
    sample = vectors.where("asks").orderBy(F.xxhash64("id", "row")).limit(SAMPLE).toArrow()
    asked, own = unpacked(sample["v"], rotations.width, kind).astype(float), sample["row"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                query, vector, score = exact_best(asked, own, unpacked(part.column("v"), rotations.width, kind).astype(float),
                                                  *(part.column(c).to_numpy() for c in ("row", "id")), k)
                yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), part.column("v").take(pa.array(vector))],
                                                 names=["query", "score", "v"])

    found = map_batches(vectors.select("row", "id", "v"), search, "query bigint, score double, v binary")
    nth = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "v"))
    best = found.withColumn("nth", nth).where(F.col("nth") <= k).select("query", "v").toArrow()
    if not len(best):
        return 1, 1
    query, near = best["query"].to_numpy(), unpacked(best["v"], rotations.width, kind).astype(float)
    total, plans = vectors.count(), []
    for hashes in (1, 2):
        buckets = (2 * rotations.size) ** hashes
        needed = np.full(len(query), buckets)
        for table in range(rotations.tables):
            bucket = rotations.buckets(near, table, hashes)
            for q in np.unique(query):  # one query at a time, since two hashes make many buckets
                far, some = rotations.distances(asked[q:q + 1], table, hashes)[0], query == q
                needed[some] = np.minimum(needed[some], np.searchsorted(np.sort(far), far[bucket[some]], "right"))
        probes = int(np.quantile(needed, recall, method="higher"))
        plans.append((probes * (PROBE_COST + total / buckets), hashes, probes))
    return min(plans)[1:]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
                    tables: int = TABLES, recall: float = RECALL) -> DataFrame:
    """For each row that ``queries`` selects, the k nearest other rows that are found: those of greatest inner product.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to
    the smaller id. Rows take no part whose key or vector is null, whose vector
    has a null or non-finite component, or is zero. Shorter vectors are filled up
    with zeros. Rows that share a key are rows of their own: each is found, and
    each asks, so its ranks appear once per row. Without queries there are no rows.

    Of many equal vectors only the k + 1 of smallest id are filed, since no
    answer can hold more of them.
    """
    kind = "<f4" if "float" in vectors.schema[vector].dataType.simpleString() else "<f8"
    some = F.exists(vector, lambda x: x != 0) & finite(F.col(vector))
    usable = (vectors.select(F.col(key).cast("bigint").alias("id"), F.coalesce(queries, F.lit(False)).alias("asks"),
                             F.when(some, F.transform(vector, lambda x: x + 0)).alias("v"))
              .where("id is not null and v is not null"))
    numbered, width = numbered_vectors(usable, kind)
    rotations = Rotations(width, tables)
    hashes, probes = fit_probes(numbered, rotations, kind, k, recall) if width else (1, 1)

    def file(batches: Iterator[pa.RecordBatch], asks: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256 if asks else BLOCK):
                part = batch.slice(at, 256 if asks else BLOCK)
                x = unpacked(part.column("v"), width, kind).astype(float)
                for table in range(tables):
                    if asks:
                        far = rotations.distances(x, table, hashes)
                        bucket = (np.argpartition(far, probes - 1, axis=1)[:, :probes] if probes < far.shape[1]
                                  else np.tile(np.arange(far.shape[1]), (len(x), 1))).ravel()
                    else:
                        bucket = rotations.buckets(x, table, hashes)
                    places = pa.array(np.repeat(np.arange(len(x)), len(bucket) // len(x)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket * tables + table), *(part.column(c).take(places) for c in ("row", "id", "v"))],
                        names=["bucket", "row", "id", "v"])

    schema = "bucket bigint, row bigint, id bigint, v binary"
    nth = F.row_number().over(Window.partitionBy("v").orderBy("id", "row"))
    different = numbered.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    filed = map_batches(different.select("row", "id", "v"), lambda batches: file(batches, False), schema)
    asked = map_batches(numbered.where("asks").select("row", "id", "v"), lambda batches: file(batches, True), schema)

    # a bucket of many vectors is split, and its queries go to every part
    path = new_work_dir(vectors.sparkSession, "large-buckets")
    (filed.groupBy("bucket").count().where(F.col("count") > BLOCK)
     .select("bucket", F.ceil(F.col("count") / BLOCK).alias("parts")).write.parquet(path))
    large = vectors.sparkSession.read.parquet(path)
    large = F.broadcast(large) if large.count() <= SMALL else large
    parts = F.coalesce("parts", F.lit(1).cast("bigint"))
    filed = filed.join(large, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("row"), parts)).withColumn("asks", F.lit(False))
    asked = (asked.join(large, "bucket", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
             .withColumn("asks", F.lit(True)))

    def compare(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        where = [pa.array(np.flatnonzero(asks == side)) for side in (True, False)]
        (rows, query_ids, queries_), (other_rows, ids, others) = (
            (table["row"].take(i).to_numpy(), table["id"].take(i).to_numpy(),
             unpacked(table["v"].take(i), width, kind).astype(float)) for i in where)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in range(0, len(rows) if len(ids) else 0, 1024):
            query, vector_, score = exact_best(queries_[at:at + 1024], rows[at:at + 1024], others, other_rows, ids, k)
            found.append((query + at, vector_, score))
        query, vector_, score = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"query": rows[query], "query_id": query_ids[query], "row": other_rows[vector_],
                         "vec_id": ids[vector_], "score": score})

    columns = ["bucket", "part", "asks", "row", "id", "v"]
    found = map_groups(filed.select(columns).unionByName(asked.select(columns)), ["bucket", "part"], compare,
                       "query bigint, query_id bigint, row bigint, vec_id bigint, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (found.groupBy("query", "query_id", "row", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
