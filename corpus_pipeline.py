"""Prepare a document corpus for training.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder) and works
on all documents that its predecessor kept; all but the last return documents
with unchanged columns. ``run`` applies them to the ``documents`` table of a
folder, and writes every step's result to the shared folder before the next.

Steps that judge each document by itself return it in the same pass, so no text
is shuffled to be joined to its verdict.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import bpe, importance, language, near_duplicates, templates
from retailstar.llm.queries import tokenizer_path
from retailstar.session import new_work_dir

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
USED = ("doc_id", "text", "lang")


def _filter(stage: Stage) -> Stage:
    """A stage that keeps documents as they are; columns that it doesn't use can't clash with its own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        plain = docs.toDF(*(c if c in USED else f"other_{i}" for i, c in enumerate(docs.columns)))
        return stage(spark, plain, folder).select(plain.columns).toDF(*docs.columns)

    return run


@_filter
def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labelled ones teach."""
    return language.drop_untaught(docs, language.train(docs.where(~language.held_out()), untaught=True))


@_filter
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the sample of documents that resemble those labelled as good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    return importance.resample(docs, labels, kept=tuple(docs.columns)).where("sampled")


@_filter
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of least id of each class of near-duplicates; null ids come last, repeated rows count once."""
    path = new_work_dir(spark, "numbered")
    # rows are told apart by their number, since ids may be null or repeated
    docs.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    numbered = spark.read.parquet(path)
    classes = near_duplicates.near_duplicate_classes(numbered.select(F.col("row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    kept = (classes.select(F.col("doc_id").alias("row"), "class_id").join(numbered.select("row", "doc_id"), "row")
            .groupBy("class_id").agg(first.alias("first")).select("first.row"))
    return numbered.join(kept, "row", "left_semi")


@_filter
def drop_benchmark_questions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark question."""
    return templates.drop_questions(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encode_and_decode(docs, tokenizer_path())


STAGES = [
    ("language identification", keep_known_languages),
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_class),
    ("benchmark decontamination", drop_benchmark_questions),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
