"""Near-duplicate documents by consistent weighted sampling over weighted shingles.

A text's features are its runs of five words, weighted by how often they occur
and by how rare their words are among all documents. Improved consistent
weighted sampling draws features so that two texts draw the same one with a
probability equal to their weighted Jaccard similarity. Bands of draws bring
similar texts into common buckets; texts that meet there are compared exactly.

Within a bucket every text is first compared with the bucket's first one, which
settles large groups of copies in as many comparisons as they have texts. Only
texts that still belong to different groups are then held against each other,
first by short profiles: the weight that a text's features have in each of 128
parts of the feature space. The lesser weights of each part add up to at least
what two texts share, so profiles rule out most pairs, and never a similar one.

In large buckets of texts that are alike, but not all like the first one, most
pairs would pass. There each text is first compared with only the likeliest of
some others, which joins nearly all such texts into one group. No link is lost
and no group is expanded into all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of
from retailstar.llm.components import connected_components, stored
from retailstar.llm.word_codes import Codes, grouped, mix, ngram_owner, ngrams, words_of
from retailstar.session import new_work_dir

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 14, 5  # texts of similarity 0.8 meet in a bucket with probability 0.996
# Words' document frequencies are counted in a table of fixed width. Rare words share
# entries, which bounds how rare a word can count as, equally for corpora of any size.
FREQUENCY_BUCKETS = 1 << 20
PROFILE = 128  # parts of the feature space, a power of two
BLOCK = 500  # texts on either side of one comparison of profiles, which bounds its memory
MANY = 20  # texts outside a bucket's largest group from which on they are first joined by their likeliest pairs
DRAWS = 2  # times that this is done at most, each time among other texts
SLICE = 2_000_000  # bytes of text handled at once
CHUNK = 60_000  # features sampled at once, so that the arrays stay in the processor's cache

_codes = Codes()


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return _codes.of([words_of(t) for t in texts])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency by word bucket, over all of ``docs``; an array of fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for part in slices(batches, "text", SLICE):
            codes, counts = _words(texts_of(part.column("text")))
            buckets = (codes & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)
            distinct = np.unique(np.repeat(np.arange(len(counts)), counts) * FREQUENCY_BUCKETS + buckets)
            total += np.bincount(distinct % FREQUENCY_BUCKETS, minlength=FREQUENCY_BUCKETS)
            rows += part.num_rows
        _codes.clear()
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(total[seen], rows))],
                                         names=["bucket", "n"])

    table = (map_batches(docs.select("text"), run, "bucket bigint, n bigint").groupBy("bucket")
             .agg(F.sum("n").alias("n")).toArrow())
    buckets, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    documents = n[buckets < 0].sum()
    counts = np.zeros(FREQUENCY_BUCKETS)
    counts[buckets[buckets >= 0]] = n[buckets >= 0]
    return (1 + np.log((documents + 1) / (np.minimum(counts, documents) + 1))).astype(np.float32)


def shingles(texts: list[str], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of all texts: (text, feature, weight), ordered by text, then feature.

    A text of one to four words has one feature, all its words together.
    """
    codes, counts = _words(texts)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    inside, owner = ngram_owner(counts, SHINGLE)
    features = ngrams(codes, SHINGLE)[inside]
    rare = np.cumsum(np.concatenate([[0], rarity[(codes & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)]]),
                     dtype=np.float64)
    weights = (rare[SHINGLE:] - rare[:-SHINGLE])[inside] / SHINGLE if len(codes) >= SHINGLE else np.zeros(0)
    if len(short):
        ends = np.cumsum(counts)
        features = np.append(features, np.array(
            [ngrams(codes[ends[i] - counts[i]:ends[i]], int(counts[i]))[0] for i in short], np.uint64))
        weights = np.append(weights, (rare[ends[short]] - rare[ends[short] - counts[short]]) / counts[short])
        owner = np.append(owner, short)
    # 20 bits for the text, 44 for the feature
    keys = owner.astype(np.uint64) << np.uint64(44) | features >> np.uint64(20)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    total = np.add.reduceat(weights[order], first) if len(first) else weights
    return owner[order][first], keys[first] & np.uint64((1 << 44) - 1), total


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Quantiles of the Gamma(2, 1) distribution at 2**12 and, as logarithms, 2**16 even steps; odd factors to draw by."""
    x = np.concatenate([np.geomspace(1e-6, 1, 20_000), np.linspace(1.0001, 40, 200_000)])
    share = 1 - (1 + x) * np.exp(-x)
    steps = lambda n: np.interp((np.arange(n) + 0.5) / n, share, x).astype(np.float32)
    factors = np.random.default_rng(7).integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return steps(1 << 12), np.log(steps(1 << 16)), factors


def band_keys(owner: np.ndarray, features: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The n texts' bucket keys, one row per text and one column per band; rows of texts without features are 0."""
    gamma, log_gamma, factors = _draws()
    inverse, least = 1 / gamma, np.full((len(factors), n), np.iinfo(np.uint64).max)
    spread, log_weight = mix(features), np.log(weights).astype(np.float32)
    # cut at text borders, so that each text's least value is found in one piece
    ends = np.searchsorted(owner, np.arange(n + 1))
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + CHUNK, "right")) - 1)
        part = slice(ends[at], ends[to])
        some = np.flatnonzero(ends[at + 1:to + 1] > ends[at:to]) + at
        if len(some):
            starts, hashes, logs = ends[some] - ends[at], spread[part], log_weight[part]
            for k, factor in enumerate(factors):
                bits = hashes * factor
                r = (bits >> np.uint64(36) & np.uint64(4095)).astype(np.int64)
                shift = (bits >> np.uint64(20) & np.uint64(65535)).astype(np.float32) / np.float32(65536)
                step = np.floor(logs * inverse[r] + shift)
                value = log_gamma[(bits >> np.uint64(48)).astype(np.int64)] - gamma[r] * (step - shift + 1)
                # positive floats order like their bits; the drawn feature and step fill the rest
                drawn = (bits >> np.uint64(16)).astype(np.uint32) ^ (step.astype(np.int32).view(np.uint32) << 20)
                high = np.maximum(value + np.float32(1024), 0).view(np.uint32).astype(np.uint64)
                least[k, some] = np.minimum.reduceat(high << np.uint64(32) | drawn, starts)
        at = to
    low = (least & np.uint64(0xFFFFFFFF)).reshape(BANDS, ROWS, n)
    keys = np.zeros((BANDS, n), np.uint64)
    for row in range(ROWS):
        keys = mix(keys * np.uint64(31) + low[:, row] + np.uint64(1))
    keys[:, ends[1:] == ends[:-1]] = 0
    return keys.T.copy().view(np.int64)


def profiles(owner: np.ndarray, features: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """The n texts' weights in each part of the feature space, rounded up to half precision (or to infinity)."""
    part = (mix(features) >> np.uint64(40) & np.uint64(PROFILE - 1)).astype(np.int64)
    exact = np.bincount(owner * PROFILE + part, weights, n * PROFILE).reshape(n, PROFILE)
    with np.errstate(over="ignore"):
        rounded = exact.astype(np.float16)
    return np.where(rounded < exact, np.nextafter(rounded, np.float16(np.inf)), rounded)


def _signed(docs: DataFrame, rarity) -> DataFrame:
    """``key``, a fingerprint of the whole text, its bucket keys (none for a text without words), weight and profile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            owner, features, weights = shingles(texts_of(part.column("text")), rarity.value)
            keys = band_keys(owner, features, weights, part.num_rows)
            some = np.bincount(owner, minlength=part.num_rows) > 0
            offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("print"),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[some].ravel())),
                 pa.array(np.bincount(owner, weights, part.num_rows)),
                 pa.array([row.tobytes() for row in profiles(owner, features, weights, part.num_rows)], pa.binary())],
                names=["key", "print", "bands", "weight", "profile"])
        _codes.clear()

    text = F.coalesce("text", F.lit(""))
    return map_batches(docs.select("key", F.md5(text).alias("print"), "text"), run,
                       "key bigint, print string, bands array<bigint>, weight double, profile binary")


def _may_be_similar(placed: DataFrame, signed: DataFrame, least: float, draw: int | None = None) -> DataFrame:
    """Pairs (``a``, ``b``) of one bucket and different groups whose profiles allow a similarity of ``least``.

    ``placed`` has each bucket's texts, ``b``, with their ``component`` and the
    bucket's first text, ``a``. Texts outside the bucket's largest group are held
    against all others. A bucket's comparisons are dealt out in square blocks.

    With ``draw``, only buckets with many such texts take part. Each of these
    texts is held against one block of others, which ``draw`` selects, and gives
    its likeliest pair at most, so pairs and work grow with the texts alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(pa.compute.list_value_length(batch.column("texts")).to_numpy())
            rows = pa.RecordBatch.from_struct_array(batch.column("texts").flatten())
            key, component, weight = (rows.column(c).to_numpy() for c in ("key", "component", "weight"))
            asks, stray = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("asks", "stray"))
            profile = rows.column("profile").to_pylist()
            for start, end in zip(np.append(0, ends[:-1]), ends, strict=True):
                shares = np.frombuffer(b"".join(profile[start:end]), np.float16).reshape(-1, PROFILE).astype(np.float32)
                others = start + np.flatnonzero(~asks[start:end])
                theirs = shares[others - start]
                left, right = [], []
                for s in start + np.flatnonzero(asks[start:end]):
                    most, both = np.minimum(theirs, shares[s - start]).sum(1), weight[others] + weight[s]
                    # single precision errs by far less than a thousandth
                    alike = (most * (1 + least) * 1.001 >= least * both) & (component[others] != component[s])
                    if draw is None:
                        kept = np.flatnonzero(alike & (~stray[others] | (key[others] < key[s])))
                    else:
                        kept = [np.argmax(np.where(alike, most / both, -1))] if alike.any() else []
                    left.append(np.minimum(key[others[kept]], key[s]))
                    right.append(np.maximum(key[others[kept]], key[s]))
                if left:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))],
                                                     names=["a", "b"])

    bucket = ["band", "bucket"]
    blocks = (placed.groupBy(*bucket, "component").agg(F.count("*").alias("size"))
              .groupBy(bucket).agg(F.sum("size").alias("n"), F.max(F.struct("size", "component")).alias("largest"))
              .select(*bucket, F.col("largest.component").alias("main"), F.expr("n - largest.size").alias("strays"),
                      F.ceil(F.col("n") / BLOCK).alias("across"))
              .where(F.col("strays") > (0 if draw is None else MANY))
              .withColumn("down", F.ceil(F.col("strays") / BLOCK)))
    if draw is None:
        places = """inline(concat(
            transform(sequence(0L, down - 1), i -> struct(x AS x, i AS y, false AS asks)),
            transform(filter(sequence(0L, across - 1), i -> stray), i -> struct(i AS x, y AS y, true AS asks))))"""
    else:
        places = "inline(transform(filter(array(false, true), i -> stray OR NOT i), i -> struct(x AS x, 0L AS y, i AS asks)))"
    dealt = (placed.where("a != b").join(blocks, bucket).withColumn("stray", F.expr("component != main"))
             .join(signed.select(F.col("key").alias("b"), "weight", "profile"), "b")
             .withColumn("x", F.expr(f"pmod(xxhash64(b, {draw or 0}), across)"))
             .withColumn("y", F.expr("pmod(xxhash64(b), down)"))
             .select(*bucket, F.struct(F.col("b").alias("key"), "component", "stray", "weight", "profile").alias("text"),
                     F.expr(places)))
    texts = dealt.groupBy(*bucket, "x", "y").agg(F.collect_list(F.struct("text.*", "asks")).alias("texts"))
    return map_batches(texts.select("texts"), run, "a bigint, b bigint").distinct()


def _similar(pairs: DataFrame, texts: DataFrame, rarity, least: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose texts have a weighted Jaccard similarity of at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(slices(batches, "left", SLICE), "right", SLICE):
            n = part.num_rows
            sides = [shingles(texts_of(part.column(c)), rarity.value) for c in ("left", "right")]
            parts = [list(grouped(owner, n)) for owner, _, _ in sides]
            kept = []
            for x, y in zip(*parts, strict=True):
                (_, f, v), (_, g, w) = sides
                _, i, j = np.intersect1d(f[x], g[y], assume_unique=True, return_indices=True)
                shared = np.minimum(v[x][i], w[y][j]).sum()
                kept.append(bool(shared >= least * (v[x].sum() + w[y].sum() - shared) - 1e-9))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(pa.array(kept))
        _codes.clear()

    # only texts of a pair are moved; the others are left where they are as long as the pairs are few
    texts = texts.join(pairs.select(F.explode(F.array("a", "b")).alias("key")), "key", "left_semi")
    joined = (pairs.join(texts.select(F.col("key").alias("b"), F.col("text").alias("right")), "b")
              .join(texts.select(F.col("key").alias("a"), F.col("text").alias("left")), "a")
              .select("a", "b", "left", "right"))
    return map_batches(joined, run, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``copy_of``.

    Documents linked by similarities of at least ``similarity``, directly or
    through others, share a ``class_id``, the least ``doc_id`` among them.
    ``copy_of`` is the least ``doc_id`` with the very same text. Texts without
    words (null, empty, only marks) match only texts that are exactly the same;
    null counts as empty. Repeated ids must have equal texts.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("key"), "text")
    rarity = spark.sparkContext.broadcast(word_rarity(texts))
    path = new_work_dir(spark, "signatures")
    _signed(texts, rarity).write.parquet(path)
    signed = spark.read.parquet(path)

    copies = signed.groupBy("print").agg(F.min("key").alias("first"))
    path = new_work_dir(spark, "buckets")
    # one row per different text and band; the first text of each bucket leads it
    (signed.groupBy("print").agg(F.min(F.struct("key", "bands")).alias("least")).select("least.*")
     .select("key", F.posexplode("bands").alias("band", "bucket")).write.parquet(path))
    buckets = spark.read.parquet(path)
    shared = buckets.groupBy("band", "bucket").agg(F.min("key").alias("a"), F.count("*").alias("n")).where("n > 1")
    members = stored(buckets.withColumnRenamed("key", "b").join(shared.select("band", "bucket", "a"), ["band", "bucket"]),
                     "members")

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(_similar(stored(pairs, "pairs"), texts, rarity, similarity), "links")

    links = linked(members.where("a != b").select("a", "b").distinct())
    groups = connected_components(links)
    # texts that met in a bucket but are in different groups so far: likely pairs of large buckets, then all that are left
    for draw in (*range(DRAWS), None):
        placed = members.join(groups.withColumnRenamed("node", "b"), "b", "left").withColumn(
            "component", F.coalesce("component", "b"))
        more = linked(_may_be_similar(placed, signed, similarity, draw))
        if not more.isEmpty():
            links = links.unionByName(more)
            groups = connected_components(links)
    firsts = signed.join(copies, "print").select(F.col("key").alias("doc_id"), F.col("first").alias("copy_of"))
    return (firsts.join(groups.withColumnRenamed("node", "copy_of"), "copy_of", "left")
            .select("doc_id", F.coalesce("component", "copy_of").alias("class_id"), "copy_of"))
