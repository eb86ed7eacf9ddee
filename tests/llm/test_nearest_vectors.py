"""Exact and approximate neighbours against a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm.nearest_vectors import Rotations, hadamard, nearest_vectors
from retailstar.llm.top_vectors import best_of_shard, top_vectors


def recall(spark, ids, vectors, **options):
    rows = [(int(i), v.tolist()) for i, v in zip(ids, vectors, strict=True)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 20 == 0, **options).collect():
        found.setdefault(r.query_id, {})[r.vec_id] = r.score
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        best = np.lexsort((ids, -score))[:20]
        mine = found[int(ids[i])]
        assert len(mine) == 20 and all(abs(s - vectors[np.flatnonzero(ids == v)[0]] @ vectors[i]) < 1e-9 for v, s in mine.items())
        hits += len(mine.keys() & set(ids[best].tolist()))
        total += 20
    return hits / total


def test_neighbours_are_found_among_scattered_and_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    ids = rng.permutation(4000)
    scattered = rng.normal(size=(4000, 24))
    clustered = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.2 * rng.normal(size=(4000, 24))
    for vectors in (scattered / np.linalg.norm(scattered, axis=1, keepdims=True), scattered, clustered):
        assert recall(spark, ids, vectors) >= 0.9


def test_copies_in_a_third_of_all_rows_are_ranked_by_id(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    assert recall(spark, np.arange(3000), vectors) >= 0.9
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, F.col("vec_id") == 60, k=5).orderBy("rank").collect()
    better = int((vectors @ vectors[0] > vectors[0] @ vectors[0] + 1e-9).sum())
    assert better or [r.vec_id for r in found] == [0, 3, 6, 9, 12]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0]), (2, [0.0, 0.0]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [None, 1.0]), (None, [1.0, 1.0]), (7, [-0.0, -2.0]), (8, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr("*", "1 AS id", "2 AS v", "3 AS bucket")
    found = sorted(map(tuple, nearest_vectors(table, F.col("vec_id") == 0).collect()))
    # the two rows with id 0 each ask and find each other
    assert found == sorted(2 * [(0, 1, 0, 1.0), (0, 2, 1, 1.0), (0, 3, 7, 0.0)])
    assert nearest_vectors(table, F.col("vec_id") == 99).count() == 0
    assert nearest_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_pseudo_rotations_keep_lengths_and_angles():
    x = np.random.default_rng(5).normal(size=(50, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    turned = Rotations(12, 1).nearness(x, 0, 0)[:, :16]
    assert np.allclose(turned @ turned.T, x @ x.T)
    assert np.allclose(hadamard(hadamard(turned)), 16 * turned)


@pytest.mark.parametrize("hashes", [1, 2])
def test_a_vector_lies_in_the_bucket_that_it_probes_first(hashes):
    x = np.random.default_rng(6).normal(size=(50, 8))
    rotations = Rotations(8, 3)
    for table in range(3):
        assert (rotations.distances(x, table, hashes).argmin(axis=1) == rotations.buckets(x, table, hashes)).all()


@pytest.mark.parametrize("scale", [2, 64, 1 << 29])
def test_best_of_a_shard_with_ties_copies_and_large_components(scale):
    rng = np.random.default_rng(7)
    vectors = np.floor(rng.normal(size=(1500, 16)) * scale).astype(np.int64)
    vectors[::3] = vectors[0]
    ids, rows = rng.permutation(1500) // 2, np.arange(1500) * 7
    query, found, score = best_of_shard(vectors[:60], rows[:60], vectors, rows, ids, 20)
    for q in range(60):
        whole = (vectors * vectors[q]).sum(axis=1)
        best = np.lexsort((rows, ids, -whole))
        best = best[best != q][:20]
        assert found[query == q].tolist() == best.tolist() and score[query == q].tolist() == whole[best].tolist()


def test_exact_search_of_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (0, [0.5, 3.0]), (1, [1.0]), (2, None), (3, [float("nan"), 1.0]), (None, [1.0]), (4, [])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").selectExpr("*", "1 AS id", "2 AS v")
    found = sorted(map(tuple, top_vectors(table, F.col("vec_id") == 0, k=2).collect()))
    # three rows with id 0 each ask and find each other
    assert found == sorted([(0, 1, 0, 4096), (0, 2, 1, 4096)] * 2 + [(0, 1, 0, 2048), (0, 2, 0, 2048)])
    assert top_vectors(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert top_vectors(table.where("vec_id = 4"), F.col("vec_id") == 4).count() == 0
