"""Choose documents that resemble a target text, by importance resampling.

Two generative models over hashed n-grams, one of the target documents and one
of all documents, give each document a weight: how much more likely the target
model is to produce it. The sample is the k documents of greatest log weight
plus Gumbel noise, which is a draw without replacement in proportion to the
weights. The noise is computed from the document's key, so a repeated task
draws the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retailstar.llm.batches import map_batches, slices, texts_of
from retailstar.llm.word_codes import Codes, mix, ngrams
from retailstar.session import new_work_dir

BUCKETS = 1 << 18  # entries of each model; also bounds what is broadcast
SMOOTHING = 5.0
TARGET_TEXTS = 20_000  # most texts that the target model is counted over; their ids are broadcast
SLICE = 2_000_000  # bytes of text handled at once

_LETTERS = re.compile(r"[^\W\d_]+")


def _token_code(token: str) -> int:
    """The word's hash in the high 48 bits and that of its shape in the low 16.

    The shape writes lower-case words as a, capitalised ones as Aa, upper-case
    ones as A and keeps the other characters: ``Word,`` has the shape ``Aa,``.
    """
    body = token[:-1]
    if body.isalpha() and body.islower():  # most words, with or without a mark at the end
        shape = f"a{'' if token[-1].islower() else token[-1]}"
    else:
        shape = _LETTERS.sub(_letter_shape, token)
    return (xxhash.xxh3_64_intdigest(token.lower()) >> 16 << 16) | (xxhash.xxh3_64_intdigest(shape) & 0xFFFF)


def _letter_shape(letters: re.Match) -> str:
    word = letters[0]
    return "a" if word.islower() else "A" if word.isupper() and len(word) > 1 else "Aa"


_codes = Codes(_token_code)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts' n-grams, and the text that each belongs to.

    The n-grams are single words, pairs of words and pairs of shapes. A text's
    last word is paired with a mark for the end.
    """
    tokens, counts = _codes.of([t.split() for t in texts])
    owner = np.repeat(np.arange(len(texts)), counts)
    words, shapes = tokens >> np.uint64(16), tokens & np.uint64(0xFFFF)
    following = np.append(owner[1:] != owner[:-1], True) if len(owner) else np.zeros(0, bool)
    found = [mix(words)]
    for kind, codes in enumerate((words, shapes), 1):
        pairs = ngrams(np.append(codes, np.uint64(0)), 2)
        pairs[following] = mix(codes[following])
        found.append(pairs ^ np.uint64(kind << 20))
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.tile(owner, len(found))


def _log_ratio(texts: DataFrame) -> np.ndarray:
    """Per bucket, the log of its share among the texts with ``target`` over its share among all texts.

    Both shares are smoothed by the same count at the target's scale, so that
    n-grams too rare to tell anything count as equally likely in both models.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for part in slices(batches, "text", SLICE):
            buckets, owner = _features(texts_of(part.column("text")))
            chosen = part.column("target").to_numpy(zero_copy_only=False)[owner]
            total += [np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[chosen], minlength=BUCKETS)]
        seen = np.flatnonzero(total[0])
        _codes.clear()
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])],
                                         names=["bucket", "n", "n_target"])

    table = (map_batches(texts.select("text", "target"), run, "bucket bigint, n bigint, n_target bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("n_target").alias("n_target")).toArrow())
    n = np.zeros((2, BUCKETS))
    n[:, table["bucket"].to_numpy()] = table["n"].to_numpy(), table["n_target"].to_numpy()
    total, target = n
    expected = total * (target.sum() / max(total.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def log_weights(docs: DataFrame, target: DataFrame, most: int = TARGET_TEXTS, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every document's columns ``kept`` and ``log_weight``: null without any word, else the log of its importance weight.

    The raw model counts all of ``docs``; the target model those whose id is in
    ``target``, or an even draw of ``most`` ids if there are more.
    """
    ids = target.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(1))).limit(most)
    texts = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("target", F.lit(True))), "doc_id", "left")
    ratio = _log_ratio(texts.withColumn("target", F.coalesce("target", F.lit(False))))
    model = docs.sparkSession.sparkContext.broadcast(ratio.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            buckets, owner = _features(texts_of(part.column("text")))
            n = np.bincount(owner, minlength=part.num_rows)
            total = np.bincount(owner, model.value[buckets], part.num_rows)
            weight = pa.array(total, mask=n == 0)
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), weight], names=[*kept, "log_weight"])
        _codes.clear()

    schema = StructType([*(docs.schema[c] for c in kept), StructField("log_weight", DoubleType())])
    return map_batches(docs.select(*kept, *({"text"} - {*kept})), run, schema)


def best_cut(weights: DataFrame) -> float:
    """The log weight that best separates labelled rows (``good`` true or false): fewest errors, both kinds weighing alike.

    Weights are counted in steps of 1 / 200 of their inverse hyperbolic sine, which grow with the weight: a few
    thousand steps hold weights of any size, and only their counts reach the driver.
    """
    step = F.floor(F.asinh("log_weight") * 200)
    rows = (weights.where("log_weight is not null and good is not null").groupBy(step.alias("step"))
            .agg(F.sum(F.col("good").cast("int")).alias("good"), F.count("*").alias("n")).orderBy("step").toPandas())
    if rows.empty:
        return 0.0
    good, bad = rows["good"].to_numpy(float), (rows["n"] - rows["good"]).to_numpy(float)
    lost = np.concatenate([[0], np.cumsum(good)]) / max(good.sum(), 1)
    kept = 1 - np.concatenate([[0], np.cumsum(bad)]) / max(bad.sum(), 1)
    errors = lost + kept
    steps = rows["step"].to_numpy(float)
    below, above = np.append(steps[0], steps + 1), np.append(steps, steps[-1] + 1)
    # among equally good cuts the one nearest 0, where both models are equally likely
    good_cuts = np.clip(0, below, above)[errors <= errors.min() + 1e-12]
    return float(np.sinh(good_cuts[np.abs(good_cuts).argmin()] / 200))


def gumbel_top_k(weights: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Add ``sampled``: true for the k rows of greatest log weight plus Gumbel noise; rows without a weight never are.

    The k-th greatest value is found by counting rows per bin, finer from step
    to step, so no task sorts or holds the sample. Rows equal to it are all taken.
    """
    u = (F.abs(F.xxhash64("doc_id", F.lit(seed)) % (1 << 52)) + 0.5) / float(1 << 52)
    # whole numbers, so that bins have exact bounds
    noisy = weights.withColumn("draw", F.round((F.col("log_weight") - F.log(-F.log(u))) * 1e6).cast("bigint"))
    low, high = noisy.agg(F.min("draw"), F.max("draw")).first()
    if low is None or k <= 0:
        return noisy.withColumn("sampled", F.lit(False)).drop("draw")
    left = k
    while high > low:
        width = (high - low) // 1024 + 1
        counts = (noisy.where(F.col("draw").between(low, high)).groupBy(F.floor((F.col("draw") - low) / width).alias("bin"))
                  .count().orderBy(F.desc("bin")).collect())  # at most 1024 rows
        for bin_, n in counts:
            if n >= left:
                low, high = low + bin_ * width, min(high, low + (bin_ + 1) * width - 1)
                break
            left -= n
        else:  # fewer than k rows have a weight
            high = low
    return noisy.withColumn("sampled", F.coalesce(F.col("draw") >= low, F.lit(False))).drop("draw")


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0, kept: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Sample the documents that resemble those labelled as of good quality.

    Returns every document's columns ``kept`` (``doc_id`` among them),
    ``log_weight`` and ``sampled``. One
    half of the labelled documents forms the target; the other half shows which
    log weight best separates good from bad, and the sample gets as many
    documents as have at least that weight. A document with contradictory
    labels counts as unlabelled; documents without a word are never sampled.
    Without any document labelled as good there is no target, and every document
    with a word is sampled.
    """
    good = (labels.where("quality is not null").groupBy("doc_id")
            .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest")).where("quality = highest")
            .select("doc_id", (F.col("quality") == 1).alias("good"), (F.xxhash64("doc_id") % 2 == 0).alias("target")))
    weights = _written(log_weights(docs, good.where("good and target"), kept=kept))
    if good.where("good").isEmpty():
        return weights.withColumn("sampled", F.col("log_weight").isNotNull())
    cut = best_cut(weights.join(good.where("not target"), "doc_id"))
    return gumbel_top_k(weights, weights.where(F.col("log_weight") >= cut).count(), seed)


def _written(weights: DataFrame) -> DataFrame:
    """The weights as a table in the shared folder, since several passes read them."""
    path = new_work_dir(weights.sparkSession, "weights")
    weights.write.parquet(path)
    return weights.sparkSession.read.parquet(path)
