"""The filter audit and the source comparison against plain versions. Texts written here are made up for the tests."""

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from retailstar.llm.filter_audit import audit_filters
from retailstar.llm.source_divergence import compare_sources
from retailstar.llm.term_runs import count_terms


def plain_audit(docs, labels):
    known, first, parts = defaultdict(lambda: [False, False]), {}, defaultdict(list)
    for row in labels:
        if row.doc_id is not None:
            known[row.doc_id][0] |= row.quality == 1
            known[row.doc_id][1] |= row.toxic == 1
    for row in docs:
        if row.doc_id is not None:
            first[row.text or ""] = min(first.get(row.text or "", row.doc_id), row.doc_id)
    for row in docs:
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": row.doc_id is not None and first[text] < row.doc_id}
        parts[row.lang or ""].append(({f for f in fails if fails[f]}, *known[row.doc_id]))
    out = []
    for part, rows in parts.items():
        by_filter, found = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                by_filter[name] += len(removed)
                found.append((part, "".join(order), step, len(left), len(removed),
                              sum(name in r[0] for r in rows) - len(removed), sum(r[0] == {name} for r in rows),
                              sum(r[1] for r in removed), sum(r[2] for r in removed)))
        out += [(*r, by_filter[r[1][r[2] - 1]]) for r in found]
    return sorted(out)


@pytest.fixture(scope="module")
def odd(spark, data_dir):
    return {t: spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("documents", "labels")}


def test_filter_audit_equals_a_plain_replay(odd):
    found = audit_filters(odd["documents"], odd["labels"])
    assert sorted(map(tuple, found.collect())) == plain_audit(odd["documents"].collect(), odd["labels"].collect())


def test_filter_audit_of_odd_rows(spark):
    long = " ".join(f"word{i}" for i in range(150))
    rows = [(1, long, "en"), (2, long, "de"), (3, None, None), (4, "", ""), (None, long, "en"), (5, long + " $", "en"),
            (5, long + " $", "en"), (6, "ABC " * 40_000, "en"), (7, "\t\n ", "en"), (8, "É" * 9 + "A", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 AS part", "2 AS n", "3 AS mask")
    labels = spark.createDataFrame([(1, 1, None), (2, 1, 0), (2, 0, 1), (None, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert sorted(map(tuple, audit_filters(docs, labels).collect())) == plain_audit(docs.collect(), labels.collect())
    assert audit_filters(docs.limit(0), labels).count() == 0


def plain_comparison(rows, least, top):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), []
    for lang, source, text in ((r.lang or "", r.source or "", r.text or "") for r in rows):
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    for lang in {group[0] for group in counts}:
        kept = [t for t, n in documents[lang].items() if n >= least]
        groups = {source: n for (of, source), n in counts.items() if of == lang}

        def shares(n, kept=kept):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own, whole = {s: shares(n) for s, n in groups.items()}, shares(sum(groups.values(), Counter()))
        for s, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in own.items() if o != s]
            typical = [(whole[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_comparison_equals_a_plain_version(odd):
    docs = odd["documents"]
    assert sorted(map(tuple, compare_sources(docs).collect())) == plain_comparison(docs.collect(), 30, 50)


def test_source_comparison_of_odd_rows(spark):
    text = "abcdefgh abcdefghi ABCDEFGHIJKLMNOP abcdefghijklmnopq é€\U0001F600 a1b " + "y" * 40 + " " + "Z" * 100
    rows = [("en", "a", text), ("en", "b", f"{text} {text}"), ("en", "a", None), (None, None, ""), ("en", None, "only"),
            ("fr", "a", "q" * 50_000), ("fr", "b", "1 2 3"), ("en", "b", "end"), ("en", "a", "start")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS term", "2 AS n", "3 AS p")
    assert sorted(map(tuple, compare_sources(docs, least=1).collect())) == plain_comparison(rows_of(rows), 1, 50)
    assert {r.value for r in compare_sources(docs, least=99).collect()} == {0}
    assert compare_sources(docs.limit(0)).count() == 0


def rows_of(rows):
    from pyspark.sql import Row
    return [Row(lang=a, source=b, text=c) for a, b, c in rows]


def test_term_runs_count_each_length_once_per_group():
    rng = np.random.default_rng(1)
    texts = [" ".join("ab"[i % 2] * int(n) for i, n in enumerate(rng.integers(1, 70, 50))) for _ in range(40)]
    group = np.sort(rng.integers(0, 3, 40))
    want, found = defaultdict(lambda: [0, 0]), {}
    for g, text in zip(group.tolist(), texts, strict=True):
        for term, n in Counter(text.split()).items():
            want[term, g][0] += n
            want[term, g][1] += 1
    # a slice, so that the buffers hold more than its texts
    for lot in count_terms(pa.array(["before", *texts, "after"]).slice(1, 40), group):
        for term, g, n, documents in zip(lot[0], *(x.tolist() for x in lot[1:]), strict=True):
            assert (term.decode(), g) not in found
            found[term.decode(), g] = [n, documents]
    assert found == dict(want)
