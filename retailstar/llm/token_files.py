"""Write documents as token ids for training, and read them back.

A token table is a folder of Parquet files whose rows are blocks. A block holds
the ids of consecutive documents put together, in 2 bytes each when the
vocabulary allows, and the documents' ends as Elias-Fano coded offsets. Spark
writes and reads the blocks, so the folder may be in any store Spark reaches,
and a lost task's blocks are written again.

Documents follow each other in ascending order of their key over the whole
table; ``start`` counts the ids of all documents before one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm import elias_fano
from retailstar.llm.batches import map_batches, slices, texts_of
from retailstar.llm.word_pieces import PieceEncoder, WordRules, read_tokenizer_file
from retailstar.session import new_work_dir

BLOCK_IDS = 1_000_000  # a block is closed once it holds so many ids
# Bounds what a reading task holds at once; a single longer document still forms one block.
ROW_GROUP_BYTES = 16_000_000


@lru_cache(maxsize=2)
def _loaded(data: bytes, end_id: int) -> tuple[PieceEncoder, np.dtype]:
    rules = WordRules(data)
    most = max(rules.library.get_vocab_size(with_added_tokens=True) - 1, end_id)
    kind = np.dtype("<u2" if most < 1 << 16 else "<u4")
    tokenize = rules.library.model.tokenize

    def encode_words(words: list[str]) -> list[bytes]:
        return [np.array([t.id for t in tokenize(w)], kind).tobytes() for w in words]

    return PieceEncoder(rules, encode_words, lambda i: np.array([i], kind).tobytes()), kind


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the table of blocks to the new folder ``path``.

    A null or empty text is written as ``end_id`` alone. Documents with equal
    keys follow each other in an order that depends only on their texts.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(tokenizer_file))
    source = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    ranged = (source.repartitionByRange(F.col("key").asc_nulls_first(), F.xxhash64("text"))
              .sortWithinPartitions(F.col("key").asc_nulls_first(), F.xxhash64("text")))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, kind = _loaded(data.value, end_id)
        end, shard, number = np.array([end_id], kind).tobytes(), TaskContext.get().partitionId(), 0
        keys, ids, held = [], [], 0

        def block() -> pa.RecordBatch:
            ends = np.cumsum([len(x) // kind.itemsize for x in ids])
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": number, "n_ids": int(ends[-1]), "width": kind.itemsize, "keys": keys,
                "ids": b"".join(ids), "ends": elias_fano.encode(ends)}], schema=BLOCK_ARROW)

        for part in slices(batches, "text"):
            for k, encoded in zip(part.column("key").to_pylist(), encoder.encode(texts_of(part.column("text"))),
                                  strict=True):
                keys.append(k)
                ids.append(encoded + end)
                held += len(ids[-1]) // kind.itemsize
                if held >= BLOCK_IDS:
                    yield block()
                    keys, ids, held, number = [], [], 0, number + 1
        if keys:
            yield block()

    (map_batches(ranged, blocks, BLOCK_SCHEMA).write.option("parquet.block.size", ROW_GROUP_BYTES)
     .option("compression", "zstd").parquet(path))


BLOCK_SCHEMA = ("shard int, block int, n_ids bigint, width int, keys array<bigint>, ids binary, ends binary")
BLOCK_ARROW = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("width", pa.int32()),
                         ("keys", pa.list_(pa.int64())), ("ids", pa.binary()), ("ends", pa.binary())])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: ``doc_id``, ``start`` and ``ids`` (little-endian unsigned 32-bit integers)."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.select("shard", "block", "n_ids")
    # one row per written partition, then one per block of a partition
    shards = sizes.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("shard_start"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(shards, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("inside")).alias("block_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in ("keys", "width", "ids", "ends", "block_start")}
                ends = elias_fano.Offsets(row["ends"].as_py()).all()
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['width'].as_py()}").astype("<u4")
                starts = np.concatenate([[0], ends[:-1]])
                bounds = pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int64))
                column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, bounds, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [row["keys"].values, pa.array(starts + row["block_start"].as_py()), column.cast(pa.binary())],
                    names=["doc_id", "start", "ids"])

    placed = blocks.join(starts, ["shard", "block"]).select("keys", "width", "ids", "ends", "block_start")
    return map_batches(placed, documents, "doc_id bigint, start bigint, ids binary")


def token_file_digests(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write ``docs`` as a token table in the shared folder and return each document's place and checksum in it."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "tokens")
    write_token_files(docs, path, tokenizer_file, end_id)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
