"""Near-duplicates, vectors, pages and tool calls against plain versions. All input is made up for the tests."""

import itertools
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm import near_duplicates
from retailstar.llm.batches import map_batches
from retailstar.llm.components import connected_components
from retailstar.llm.near_duplicates import near_duplicate_classes
from retailstar.llm.page_text import blocks, extract_text, labelled_pages, train
from retailstar.llm.tool_calls import link_tool_calls
from retailstar.llm.top_vectors import top_vectors


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101 + i) for i in range(9)] + [(201, 202), (202, 203), (203, 201)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(10)}, **{200 + i: 201 for i in (1, 2, 3)}}


def test_near_duplicate_classes(spark):
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(3000)]
    texts = {i: [rng.choice(words) for _ in range(300)] for i in range(30)}
    for i in range(10):  # copies with one or two words changed, and copies of copies
        copy = list(texts[i])
        copy[50] = "changed"
        texts[100 + i] = copy
        texts[200 + i] = [*copy[:200], "again", *copy[201:]]
    rows = [(i, " ".join(t)) for i, t in texts.items()]
    rows += [(300, rows[15][1]), (400, None), (401, ""), (402, "two words"), (403, "two words!"), (404, "???")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("key", F.lit("x"))
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    same = {i: i % 100 for i in texts} | {300: 15, 400: 400, 401: 400, 402: 402, 403: 402, 404: 404}
    assert found == same
    assert near_duplicate_classes(docs.where("false")).count() == 0


def test_pairs_compared_in_a_large_group_grow_with_its_texts(spark, monkeypatch):
    rng = random.Random(5)
    first = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(150)]
    texts = []
    for i in range(600):  # variants of one text, many of them less than 0.8 like each other
        text = list(first)
        for _ in range(2 + i % 2):
            text[rng.randrange(150)] = rng.choice(first)
        texts.append((i, " ".join(text)))
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    compared, similar = [], near_duplicates._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    found = sorted(near_duplicate_classes(docs).collect())
    assert sum(compared) < 15 * len(texts), compared
    monkeypatch.setattr(near_duplicates, "DRAWS", 0)  # then all pairs that may be similar are compared
    assert sorted(near_duplicate_classes(docs).collect()) == found


def test_best_products_equal_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (400, 12)).tolist()
    vectors[7] = vectors[3]  # a tie
    rows = [(i, v) for i, v in enumerate(vectors)] + [(500, None), (501, [1.0, None]), (502, [float("nan")] * 12)]
    found = top_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").repartition(3),
                        F.col("vec_id") % 20 == 0, k=5).collect()
    whole = [np.floor(np.array(v, np.float32).astype(float) * 64).astype(int) for v in vectors]
    want = set()
    for q in range(0, 400, 20):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(400) if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found} == want


def test_page_text(spark):
    html = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><ul><li><a href=/>Menu</a></ul></nav>"
            "<div class=ad>Buy now and save a lot of money on shoes.</div><article><h1>A &amp; B</h1><p><b>First\n part.<br>"
            "<p>Second.</p></article><footer>&copy; somebody</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", ""), (4, "w", "<nav><a>x</a></nav>")],
                                  "page_id bigint, url string, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert found == {1: ("A & B\nFirst part.\nSecond.", 25), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


@pytest.mark.parametrize("body", ["<body class=a>", "<div>", ""])
def test_a_head_ends_without_its_closing_tag(body):
    head = ("<!doctype html><html><head><meta charset=utf-8><title>T</title>\n<style>p{}</style>"
            "<noscript><img src=a><p>hidden</p></noscript>")
    rest = "First.<p>Second.</p><footer>Third</footer>"
    assert [b.text for b in blocks(head + body + rest)] == ["First.", "Second.", "Third"]
    if body:
        assert blocks(head + body + rest) == blocks(head + "</head>" + body + rest)


@pytest.mark.parametrize("odd", ["<![x[", "<![ 1 ]>", "<![CDATA[ a ]]>", "<![if IE]><p>", "<!x", "<!-- open", "</", "<div " * 3, "&#xD800;&#1114112;"])
def test_no_markup_stops_a_page(odd):
    assert blocks(f"<p>First.</p>{odd}")[0].text == "First."
    assert blocks(f"{odd}><p>Last.</p>") is not None


def test_unclosed_tags_take_time_in_proportion():
    page = "<div class=a>text " * 50_000 + "</section>" * 50_000
    started = time.process_time()
    assert len(blocks(page)) == 50_000
    assert time.process_time() - started < 20  # a look through all ancestors would take minutes


def test_field_labels_pages_that_it_was_not_trained_on():
    pages = labelled_pages()
    right = total = 0
    for left_out in range(len(pages)):
        field = train(pages[:left_out] + pages[left_out + 1:], steps=200)
        page = blocks(pages[left_out])
        right += sum(b.main == m for b, m in zip(page, field.decode(page), strict=True))
        total += len(page)
    assert right / total > 0.85


def test_viterbi_finds_the_best_of_all_labellings():
    field = train(labelled_pages()[:4], steps=50)
    page = blocks(labelled_pages()[5])[:9]
    evidence = [sum(field.weights.get(f, 0.0) for f in b.features) for b in page]
    score = lambda y: sum(e for e, m in zip(evidence, y, strict=True) if m) + sum(
        field.moves[a][b] for a, b in itertools.pairwise(y))
    assert [int(m) for m in field.decode(page)] == list(max(itertools.product((0, 1), repeat=len(page)), key=score))


def test_tool_calls(spark):
    calls = spark.createDataFrame([
        (1, 5, "b", "add", '{"y": 2, "x": "1"}', "a"), (1, 1, "a", "add", '{"y":1.0,"x":1}', None),
        (1, 7, "c", "add", "[1]", "b"), (2, 1, "p", "add", '{"x":1,"y":1}', "q"), (2, 3, "q", "no", "{bad", "p"),
        (1, 9, "a", "add", "{}", None), (None, 1, "z", "add", "{}", None),
    ], "conv_id bigint, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "2"), (1, 6, "b", None), (3, 1, "lost", "?")],
                                    "conv_id bigint, turn int, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "number", True)],
                                       "tool string, parameter string, type string, required boolean")
    linked = link_tool_calls(calls, results, parameters)
    rows = linked.collect()
    found = {(r.conv_id, r.call_id): r for r in rows if (r.conv_id, r.call_id, r.turn) not in ((1, "a", 9), (None, "z", 1))}
    assert len(rows) == 8 and len(found) == 6
    assert (found[1, "a"].level, found[1, "b"].level, found[1, "c"].level, found[2, "p"].level) == (0, 1, 2, None)
    assert found[1, "a"].message == '{"arguments":{"x":1,"y":1},"id":"a","name":"add","result":"2"}'
    assert found[1, "a"].errors == ["repeated call"] and found[1, "b"].errors == ["wrong type: x"]
    assert "arguments are no JSON object" in found[1, "c"].errors
    assert "waits for itself" in found[2, "q"].errors and "unknown tool" in found[2, "q"].errors
    assert found[3, "lost"].errors == ["result without call"]
    assert link_tool_calls(calls.where("false"), results.where("false"), parameters).count() == 0


def test_tool_calls_that_cannot_be_linked_are_returned(spark):
    call = (1, 1, "a", "add", "{}", None)
    calls = spark.createDataFrame([call, call, (1, 3, "a", "add", '{"x":2}', None), (1, 3, "a", "add", '{"x":2}', None),
                                   (1, None, None, "add", "{}", None)],
                                  "conv_id bigint, turn int, call_id string, name string, arguments string, after string")
    results = spark.createDataFrame([(1, 2, "a", "one"), (1, 4, "a", "two"), (1, 5, None, None), (None, 2, "a", "three")],
                                    "conv_id bigint, turn int, call_id string, content string")
    parameters = spark.createDataFrame([("add", "x", "integer", False)],
                                       "tool string, parameter string, type string, required boolean")
    rows = link_tool_calls(calls, results, parameters).collect()
    assert sorted((tuple(r.errors), r.message) for r in rows) == [
        (("no identifier",), '{"arguments":{},"name":"add"}'), (("no identifier",), '{"id":"a","result":"three"}'),
        (("no identifier",), "{}"), (("repeated call",), '{"arguments":{"x":2},"id":"a","name":"add"}'),
        (("repeated call", "repeated result"), '{"arguments":{},"id":"a","name":"add","result":"one"}'),
        (("repeated result",), '{"id":"a","result":"two"}')]


def test_profiles_never_understate_what_texts_share():
    import numpy as np

    from retailstar.llm import near_duplicates as near

    rng = np.random.default_rng(1)
    rarity = rng.uniform(1, 12, near.FREQUENCY_BUCKETS).astype(np.float32)
    words = [f"w{i}" for i in rng.integers(0, 300, 400)]
    texts = [" ".join(words), " ".join(words[:150] + ["new"] + words[151:]), "", "one two", " ".join(words[50:])]
    owner, features, weights = near.shingles(texts, rarity)
    for weights in (weights, weights * 1e4):  # the second ones exceed half precision
        shares = near.profiles(owner, features, weights, len(texts)).astype(np.float64)
        for i in range(len(texts)):
            for j in range(i):
                x, y = owner == i, owner == j
                _, a, b = np.intersect1d(features[x], features[y], return_indices=True)
                shared = np.minimum(weights[x][a], weights[y][b]).sum()
                assert np.minimum(shares[i], shares[j]).sum() >= shared - 1e-6
        assert not shares[2].any()
    assert np.isinf(shares).any()


def test_long_texts_come_in_batches_of_limited_size(spark):
    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["n", "bytes"])

    texts = spark.range(0, 300, 1, 1).select(F.expr("repeat('word ', 20000)").alias("text"))
    found = map_batches(texts, sizes, "n bigint, bytes bigint").collect()
    assert sum(r.n for r in found) == 300
    assert max(r.bytes for r in found) < 5_000_000
