"""Text operators against plain versions of what they compute. All texts are made up for the tests."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retailstar.llm import elias_fano
from retailstar.llm.bpe import encode_and_decode
from retailstar.llm.importance import SMOOTHING, _features, gumbel_top_k, log_weights, resample
from retailstar.llm.language import identify, identify_documents, train
from retailstar.llm.licenses import choices, combine, parse, scan, scan_licenses
from retailstar.llm.templates import find_questions
from retailstar.llm.token_files import token_file_digests

LONG = "lorem ipsum dolor " * 5000 + "x" * 3000
ODD = [None, "", " \n\t", "Hello, it's the 2nd\x1c<|endoftext|>day ΑΣ é́ ſ 한국 😀", "ab" * 200, LONG,
       "same text", "same text", "<|ENDOFTEXT|> <|startoftext|>"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated and long texts, with extra columns named like the operators' own."""
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice("aé'sT m1²ß,.Σ\n한") for _ in range(40)) for _ in range(60)]
    rows = [(i * 3, t, "k", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, ids int")


def test_encoding_equals_the_library(odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = encode_and_decode(odd_docs, tokenizer_file).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == library.decode(r.ids, skip_special_tokens=False)


def test_token_files_hold_all_documents_in_order(odd_docs, tokenizer_file):
    library = Tokenizer.from_file(tokenizer_file)
    start = 0
    found = {r.doc_id: r for r in token_file_digests(odd_docs, tokenizer_file, end_id=2).collect()}
    for r in sorted(odd_docs.collect(), key=lambda r: r.doc_id):
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4")
        got = found.pop(r.doc_id)
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert not found
    assert token_file_digests(odd_docs.where("false"), tokenizer_file, 2).count() == 0


@pytest.mark.parametrize("values", [[0], [5], [1, 1, 1], list(range(300)), [0] * 200 + [10**9]])
def test_offsets_read_back(values):
    coded = elias_fano.Offsets(elias_fano.encode(np.array(values)))
    assert coded.all().tolist() == values
    assert [coded[i] for i in range(len(coded))] == values


def test_offsets_are_small():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(elias_fano.encode(ends)) * 8 / 10_000 < 2 + np.log2(1000) + 1.5


def test_licence_expressions():
    tree = choices(parse("(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0 */"))
    gpl = "gpl-2.0-only with classpath-exception-2.0"
    assert tree == {frozenset({"mit", gpl}), frozenset({"apache-2.0", gpl})}
    assert choices(parse("MIT OR ISC AND BSD-3-Clause")) == {frozenset({"mit"}), frozenset({"isc", "bsd-3-clause"})}
    assert parse("AND") is None and parse("") is None and parse("(MIT") is None


def test_licence_expressions_keep_their_alternatives():
    # made-up expressions: nine pairs of alternatives allow 512 sets of licences
    pairs = " AND ".join(f"(A-{i} OR B-{i})" for i in range(9))
    assert len(choices(parse(pairs))) == 512
    text, licences = combine(parse(pairs))
    assert text == " AND ".join(f"(a-{i} OR b-{i})" for i in range(9)) and len(licences) == 18
    many = " or ".join(f"l-{i}" for i in range(50_000))
    assert len(combine(parse(many))[1]) == 50_000
    for expression in ("MIT OR (ISC OR MIT)", "(MIT OR ISC) WITH x AND BSD-3-Clause", "a and (b or c and d) or a", "((MIT))"):
        text, licences = combine(parse(expression))
        # the normal form means the same, and stays as it is
        assert licences == set().union(*choices(parse(expression)))
        assert choices(parse(text)) == choices(parse(expression)) and combine(parse(text))[0] == text
    assert scan("SPDX-License-Identifier: " + pairs).expressions == [combine(parse(pairs))[0]]


def test_no_documents_to_scan(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id bigint, text string, score string")).count() == 0


def test_licence_places_equal_a_plain_search(spark):
    texts = ["MIT license. The Apache-License! apache license", "gnu general public license cc by", None, "",
             "summit license", "SPDX-License-Identifier: BSD-3-Clause", "é" * 9 + " mit license mit license"]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(
        list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [k for p in ("gnu general public license", "apache license", "cc by", "mit license")
                  for k in range(len(words)) if words[k:k + len(p.split())] == p.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(places, default=None), max(places, default=None))
    assert (found[5].base_labels, found[5].labels, found[5].score) == ("", "bsd", 1.0)
    assert scan("mit license").labels == ["mit"]


def test_questions_are_found_with_other_names_and_numbers(spark):
    question = ("On Monday the baker Tom sold 12 loaves to Anna and kept 5 kg of flour. How many loaves did Tom "
                "bake before Anna came into the shop?")
    docs = ["Intro. " + question + " The end.", question.replace("Tom", "Bob").replace("12", "40").replace("Anna", "Eve"),
            question.replace("Tom", "Bob", 1), "Something else entirely, on Monday the baker slept.", None, "",
            question.upper()]
    benchmark = spark.createDataFrame([(1, question), (2, None), (3, "Too short")], "item_id bigint, text string")
    found = {r.doc_id: r for r in find_questions(spark.createDataFrame(
        list(enumerate(docs)), "doc_id bigint, text string"), benchmark).collect()}
    assert {0, 1, 6} <= set(found) <= {0, 1, 2, 6}
    assert found[6].cover == 1 and found[6].changed == 0
    assert found[0].changed == 0 and found[1].changed >= 4 and found[0].cover > 0.9


def test_questions_made_mostly_of_names_and_numbers_are_found(spark):
    questions = ["Add 12 7 19 30 4 34 51 and 8", "Seat Anna Bell, Carl Dorn, Eva Falk, Gerd Hahn and Ida Jung"]
    docs = [f"Some text before it. {q} And some after it." for q in questions] + ["Add 13 9 22 31 5 36 52 and 9"]
    found = find_questions(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                           spark.createDataFrame(list(enumerate(questions)), "item_id bigint, text string")).collect()
    assert {(r.doc_id, r.item_id, r.cover, r.changed) for r in found} == {(0, 0, 1.0, 0), (1, 1, 1.0, 0)}


@pytest.mark.parametrize("before", ["", "A heading\n", "- ", "1) ", "Question: ", "as he asked "])
def test_short_questions_are_found_behind_any_text(spark, before):
    docs = [before + "How many loaves did Tom sell?", before + "How many loaves did Eve sell?", before + "How many did Tom sell?"]
    found = find_questions(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                           spark.createDataFrame([(1, "How many loaves did Tom sell?")], "item_id bigint, text string"))
    assert {(r.doc_id, r.cover, r.changed) for r in found.collect()} == {(0, 1.0, 0), (1, 1.0, 1)}


def test_questions_of_few_words_are_found_by_exact_words(spark):
    docs = ["He said: who are you? Nobody knew.", "Who were you?", "you", "", None, "Who are they, you ask"]
    found = find_questions(spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string"),
                           spark.createDataFrame([(1, "Who are you?"), (2, ""), (3, None)], "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.cover, r.changed) for r in found.collect()} == {(0, 1, 1.0, 0)}


def plain_weights(docs, target):
    """Log ratios by looping over every n-gram."""
    counts = [Counter(), Counter()]
    grams = {i: _features([t or ""])[0].tolist() for i, t in docs}
    for i, found in grams.items():
        counts[0].update(found)
        if i in target:
            counts[1].update(found)
    scale = sum(counts[1].values()) / sum(counts[0].values())
    ratio = {g: math.log((counts[1][g] + SMOOTHING) / (n * scale + SMOOTHING)) for g, n in counts[0].items()}
    return {i: sum(ratio[g] for g in found) if found else None for i, found in grams.items()}


def test_importance_weights_equal_a_plain_count(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choice(["Red", "green,", "blue.", "RED", "42"]) for _ in range(rng.randrange(40)))) for i in range(30)]
    docs += [(30, None), (31, ""), (32, "word " * 50_000)]
    target = {*range(0, 30, 3)}
    table = spark.createDataFrame(docs, "doc_id bigint, text string").selectExpr("*", "1 AS target", "2 AS log_weight")
    found = log_weights(table, spark.createDataFrame([(i,) for i in target], "doc_id bigint"))
    want = plain_weights(docs, target)
    for r in found.collect():
        assert r.log_weight == want[r.doc_id] or abs(r.log_weight - want[r.doc_id]) < 1e-3 * (1 + abs(want[r.doc_id]))
    assert log_weights(table.limit(0), table.select("doc_id")).count() == 0


def test_resampling_without_good_labels_keeps_every_document_with_words(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None), (3, "d e")], "doc_id bigint, text string")
    for quality in (0, None):
        labels = spark.createDataFrame([(1, quality)], "doc_id bigint, quality int")
        assert {r.doc_id for r in resample(docs, labels).where("sampled").collect()} == {1, 3}


def test_gumbel_draw_takes_exactly_k_and_prefers_heavy_rows(spark):
    weights = spark.range(2000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 10 == 0, 5.0).when(
        F.col("id") % 10 == 1, None).otherwise(0.0).alias("log_weight"))
    drawn = gumbel_top_k(weights, 200).where("sampled").toPandas()
    assert len(drawn) == 200 and drawn["log_weight"].notna().all()
    assert (drawn["log_weight"] == 5.0).mean() > 0.7
    assert gumbel_top_k(weights, 5000).where("sampled").count() == 1800
    assert gumbel_top_k(weights, 0).where("sampled").count() == 0


def test_resampling_and_languages_on_held_out_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    shown, hidden = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rows = resample(docs, shown).join(hidden, "doc_id").toPandas()
    assert rows["sampled"][rows["quality"] == 1].mean() > 0.95
    assert rows["sampled"][rows["quality"] == 0].mean() < 0.1
    rows = identify_documents(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows["lang"] == rows["lang_pred"]).mean() > 0.95


def test_rare_languages_are_learned_from_large_tables(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.expr(
        "if(id % 10000 = 7, 'fi', if(id % 2 = 0, 'en', 'de')) AS lang")).withColumn("text", F.expr(
            "concat(CASE lang WHEN 'fi' THEN 'kaikki ihmiset syntyvat vapaina ' WHEN 'en' THEN 'all people are born free ' "
            "ELSE 'alle menschen sind frei geboren ' END, doc_id)"))
    network = train(docs)
    assert network.languages == ["de", "en", "fi"]
    found = identify(docs.where("doc_id % 1000 < 10"), network).join(docs, "doc_id")
    assert found.where("lang != lang_pred").count() == 0


def test_every_text_with_a_letter_gets_a_learned_language(spark):
    taught = [(i, f"all people are born free {i}", "en") for i in range(30)] + [(i, f"alle menschen sind frei {i}", "de") for i in range(30, 60)]
    asked = [(100, "все люди рождаются свободными", None), (101, "½ ² ① 12", None), (None, "wszyscy ludzie", None), (102, "é", None)]
    docs = spark.createDataFrame(taught + asked, "doc_id bigint, text string, lang string").withColumn("score", F.lit("clash"))
    found = {r.doc_id: (r.lang_pred, r.held_out) for r in identify_documents(docs).collect()}
    assert found[101][0] == "und" and all(found[i][0] in ("en", "de") for i in (100, 102, None)) and found[None][1] is False


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 !?", "en"), (4, "the end", None)],
                                 "doc_id bigint, text string, lang string")
    untrained = train(docs.where("lang is null"))
    assert {r.lang_pred for r in identify(docs, untrained).collect()} == {"und"}
    assert identify(docs.where("false"), untrained).count() == 0
