"""Stages of the corpus preparation. Texts written here are made up for the tests."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_untaught_languages_go_and_clean_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("n_chars > 200")
    some = docs.withColumn("lang", F.expr("nullif(lang, 'es')"))  # one language without labels
    kept = {r["lang"]: r["count"] for r in corpus_pipeline.keep_known_languages(spark, some, "").groupBy("lang").count().collect()}
    given = {r["lang"]: r["count"] for r in some.groupBy("lang").count().collect()}
    assert kept.pop(None, 0) < 0.05 * given.pop(None)
    assert kept == given


def test_documents_with_null_or_repeated_ids_are_told_apart(spark, scratch):
    question = "how many loaves did the baker sell on the first day of the week"
    rows = [(None, "one text about bread"), (None, "another text about the sea"), (None, "one text about bread"),
            (1, "first of two texts under this id"), (1, "the second one is different"), (2, "a repeated row"),
            (2, "a repeated row"), (3, "a repeated row"), (1, question),
            (None, f"a longer story in which somebody asks {question} and nobody knows what to answer")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, scratch)
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, {*rows} - {(3, "a repeated row")}))
    spark.createDataFrame([(1, question)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = corpus_pipeline.drop_benchmark_questions(spark, docs, scratch)
    assert sorted(r.text for r in left.collect()) == sorted(t for _, t in rows[:8])
