"""Ready-to-run jobs ``job(spark, tables_folder)`` of this package, with production settings.

The tokenizer file is looked up in the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (bpe, filter_audit, importance, language, licenses, near_duplicates, nearest_vectors, page_text,
                            source_divergence, templates, token_files, top_vectors)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table and read back each one's place and checksum."""
    return token_files.token_file_digests(_table(spark, folder, "documents"), tokenizer_path(), end_id=2)


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled for their likeness to those labelled as good, with their log importance weights."""
    chosen = importance.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return chosen.where("sampled").select("doc_id", "log_weight")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices, tags and labels of every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def bpe_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results."""
    return bpe.encoding_digests(_table(spark, folder, "documents"), tokenizer_path())


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark question, also one with other names and numbers."""
    return templates.find_questions(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_table(spark, folder, "pages"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others of greatest inner product."""
    return top_vectors.top_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    return language.identify_documents(_table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove per language, in each of the 120 orders that they can run in."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def source_divergence_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their terms, and the terms typical of each."""
    return source_divergence.compare_sources(_table(spark, folder, "documents"))


def nearest_by_hashing(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 nearest others that cross-polytope hashing finds."""
    return nearest_vectors.nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
