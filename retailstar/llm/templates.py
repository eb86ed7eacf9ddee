"""Find benchmark questions in documents, also with their names and numbers changed.

Numbers, names and units are replaced by typed placeholders. The rest of a
question is its template, and windows of eight template words are looked up in
the documents by hash. A match counts only if the placeholders are filled
consistently: wherever the question repeats a name or number, the document
must repeat one too. Templates made mostly of placeholders say too little and
are not looked up.

Windows are also looked up by their plain words in any letter case. That finds
copies whose capitals differ and questions made mostly of names and numbers.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of
from retailstar.llm.word_codes import Codes, grouped, mix, ngram_owner, ngrams

WINDOW = 8
SHORTEST = 4  # words of the shortest question that is looked for as a template; shorter ones only by their exact words
LEAST_COVER = 0.5  # share of a question's words that matching windows must cover
BLOCK_CHARS = 32_000_000  # questions are broadcast in blocks of about this many characters
SLICE = 4_000_000  # bytes of text searched at once

UNITS = frozenset("""
    mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces pound
    pounds ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days
    week weeks month months year years percent dollar dollars euro euros cent cents degree degrees
    meter meters metre metres kilometer kilometers kilometre kilometres
""".split())

# A token's code: the hash of its word in the high bits, what it may be in the low ones.
CAPITAL, ENDS_SENTENCE, NUMBER, UNIT = (np.uint64(1 << i) for i in range(4))
FLAGS = np.uint64(15)
PLACEHOLDERS = {NUMBER: np.uint64(16), UNIT: np.uint64(32), CAPITAL: np.uint64(48)}

_WORD = re.compile(r"[^\W_]+(?:[.,:/'’-][^\W_]+)*")


def _token_code(token: str) -> int:
    found = _WORD.search(token) if not token.isalpha() else None
    word = found[0] if found else token
    flags = 0
    if word[0].isupper() and (len(word) == 1 or not word.isupper()):
        flags |= int(CAPITAL)
    if token[-1] in ".!?:\"”" or (token[-1] in ")'’" and token[-2:-1] in (".", "!", "?")):
        flags |= int(ENDS_SENTENCE)
    if not word.isalpha() and any(c.isdigit() for c in word):
        flags |= int(NUMBER)
    elif word.lower() in UNITS:
        flags |= int(UNIT)
    return (xxhash.xxh3_64_intdigest(word.casefold()) & ~15) | flags


_codes = Codes(_token_code)


@dataclass
class Canonical:
    """Texts' tokens, one after another: ``template`` with placeholders, ``value`` without, and which are slots."""

    template: np.ndarray
    value: np.ndarray
    slot: np.ndarray
    counts: np.ndarray


def canonical(texts: list[str]) -> Canonical:
    """Replace numbers, units after numbers, and capitalised words inside sentences by placeholders."""
    codes, counts = _codes.of([t.split() for t in texts])
    value, flags = codes & ~FLAGS, codes & FLAGS
    is_number = (flags & NUMBER) != 0
    after_number, inside = (np.zeros(len(codes), bool) for _ in range(2))
    after_number[1:] = is_number[:-1]
    inside[1:] = (flags[:-1] & ENDS_SENTENCE) == 0
    firsts = (np.cumsum(counts) - counts)[counts > 0]
    after_number[firsts] = inside[firsts] = False
    is_unit = ((flags & UNIT) != 0) & after_number
    is_name = ((flags & CAPITAL) != 0) & inside & ~is_number & ~is_unit
    template = value.copy()
    for which, mark in ((is_number, NUMBER), (is_unit, UNIT), (is_name, CAPITAL)):
        template[which] = PLACEHOLDERS[mark]
    return Canonical(template, value, is_number | is_unit | is_name, counts)


def _windows(text: Canonical, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of n tokens that lie in one text and are at least half words, and their positions.

    A question may start at any token. If only what stands before a window, such
    as a heading or a list mark, makes its first word a name or unit, the window
    is returned a second time with that word itself.
    """
    inside, _ = ngram_owner(text.counts, n)
    size = len(inside)
    slots = np.cumsum(np.concatenate([[0], text.slot]))
    filled = slots[n:] - slots[:-n] if size else slots[:0]
    first, rest = text.template[:size], ngrams(text.template, n - 1)[1:]
    useful = np.flatnonzero(inside & (2 * filled <= n))
    opening = np.flatnonzero(inside & text.slot[:size] & (first != PLACEHOLDERS[NUMBER]) & (2 * (filled - 1) <= n))
    return (mix(np.concatenate([first[useful] ^ rest[useful], text.value[opening] ^ rest[opening]])),
            np.concatenate([useful, opening]))


def _plain_windows(text: Canonical, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of n tokens that lie in one text, without placeholders, and their positions."""
    inside, _ = ngram_owner(text.counts, n)
    return ngrams(text.value, n)[inside], np.flatnonzero(inside)


_NO_WINDOWS = np.zeros(0, np.uint64), np.zeros(0, np.int64)


@dataclass
class Index:
    """Hashes of the questions' windows in ascending order, and the place of each window's first token."""

    hashes: np.ndarray
    places: np.ndarray
    present: np.ndarray  # which leading bits occur among the hashes

    @classmethod
    def of(cls, hashes: np.ndarray, places: np.ndarray) -> Index:
        order = np.argsort(hashes, kind="stable")
        present = np.zeros(1 << 22, bool)
        present[hashes >> np.uint64(42)] = True
        return cls(hashes[order], places[order], present)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of ``hashes`` are known, and the range of entries that each of those has."""
        maybe = np.flatnonzero(self.present[hashes >> np.uint64(42)])
        first, last = (np.searchsorted(self.hashes, hashes[maybe], side) for side in ("left", "right"))
        hit = last > first
        return maybe[hit], first[hit], last[hit]


class Questions:
    """A block of benchmark questions, indexed by the hashes of their windows, as templates and as plain words."""

    def __init__(self, ids: list, texts: list[str]):
        self.ids, self.text = ids, canonical(texts)
        counts = self.text.counts
        self.starts = np.cumsum(counts) - counts
        self.owner = np.repeat(np.arange(len(counts)), counts)
        self.index = {}
        for n in sorted({*np.minimum(counts[counts > 0], WINDOW).tolist()}):
            both = []
            for hashes, places in (_windows(self.text, n) if n >= SHORTEST else _NO_WINDOWS, _plain_windows(self.text, n)):
                right = np.minimum(counts, WINDOW)[self.owner[places]] == n
                both.append(Index.of(hashes[right], places[right]))
            self.index[n] = both

    def matches(self, text: Canonical) -> Iterator[tuple[int, int, float, int]]:
        """(text, question, covered share, changed slots) of all consistent matches."""
        ends = np.cumsum(text.counts)
        covered, same, changed = defaultdict(set), defaultdict(set), defaultdict(set)
        found = []
        for n, (templates, plain) in self.index.items():
            hashes, at = _windows(text, n) if n >= SHORTEST else _NO_WINDOWS
            for i, lo, hi in zip(*(x.tolist() for x in templates.find(hashes)), strict=True):
                found += [(int(at[i]), p, n) for p in templates.places[lo:hi].tolist()]
            hashes, at = _plain_windows(text, n)
            which, first, last = plain.find(hashes)
            # a window that a document repeats covers no more than once
            for d, lo, hi in {*zip(np.searchsorted(ends, at[which], "right").tolist(), first.tolist(), last.tolist(),
                                   strict=True)}:
                for p in plain.places[lo:hi].tolist():
                    same[d, int(self.owner[p])].update(range(p, p + n))
        if found:
            place, question_place, size = np.array(found).T
            document = np.searchsorted(ends, place, "right")
            question = self.owner[question_place]
            # windows of one match keep their distance between document and question
            order = np.lexsort((question_place, place - question_place, question, document))
            pair = document[order] * len(self.ids) + question[order]
            pairs, owner = np.unique(pair, return_inverse=True)
            for part, which in zip(grouped(owner, len(pairs)), pairs.tolist(), strict=True):
                key = divmod(which, len(self.ids))
                tokens, slots = self._cover(text, place[order][part], question_place[order][part], size[order][part])
                covered[key] |= tokens
                changed[key] |= slots
        for d, q in sorted(covered.keys() | same.keys()):
            share = len(covered[d, q] | same[d, q]) / int(self.text.counts[q])
            if share >= LEAST_COVER:
                yield d, q, share, len(changed[d, q] - same[d, q])

    def _cover(self, text: Canonical, place: np.ndarray, question: np.ndarray, size: np.ndarray) -> tuple[set, set]:
        """The question's tokens that consistent runs of template windows cover, and the slots that differ there."""
        covered, changed = set(), set()
        shifts, owner = np.unique(place - question, return_inverse=True)
        for shift, part in zip(shifts.tolist(), grouped(np.sort(owner), len(shifts)), strict=True):
            tokens = np.unique(np.concatenate([np.arange(q, q + n) for q, n in
                                               zip(question[part].tolist(), size[part].tolist(), strict=True)]))
            slots = tokens[self.text.slot[tokens]]
            ours, theirs = self.text.value[slots].tolist(), text.value[slots + shift].tolist()
            if len({*zip(ours, theirs, strict=True)}) == len({*ours}):  # each value stands for one value
                covered.update(tokens.tolist())
                changed.update(s for s, a, b in zip(slots.tolist(), ours, theirs, strict=True) if a != b)
        return covered, changed


def find_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every pair of a document and a benchmark question that it contains.

    Returns ``doc_id``, ``item_id``, ``cover`` (share of the question's words
    found) and ``changed`` (names, numbers and units that differ; 0 for the
    question as published). Questions of fewer than four words are found only
    by their exact words. Nulls count as empty texts; repeated questions give
    repeated pairs. The documents are read once per block of questions.
    """
    texts = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text")
    schema = "doc_id {}, item_id {}, cover double, changed int".format(
        *(t.schema[c].dataType.simpleString() for t, c in ((texts, "doc_id"), (items, "item_id"))))
    found = None
    for block in _question_blocks(items):
        pairs = map_batches(texts, _finder(block), schema)
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _question_blocks(benchmark: DataFrame) -> Iterator[Broadcast]:
    """The questions' ids and texts in broadcast blocks of bounded size."""
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS) or 1
    for i in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).orderBy("item_id", "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(([r.item_id for r in part], [r.text for r in part]))


def drop_questions(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark question, with all their columns; ``find_questions`` tells what counts."""

    def keep(block: Broadcast) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            questions = Questions(*block.value)
            for part in slices(batches, "text", SLICE):
                clean = np.ones(part.num_rows, bool)
                clean[[d for d, *_ in questions.matches(canonical(texts_of(part.column("text"))))]] = False
                yield part.filter(pa.array(clean))
            _codes.clear()
        return run

    for block in _question_blocks(benchmark):
        docs = map_batches(docs, keep(block), docs.schema)
    return docs


def _finder(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        questions = Questions(*block.value)
        for part in slices(batches, "text", SLICE):
            found = list(questions.matches(canonical(texts_of(part.column("text")))))
            if found:
                documents, items, cover, changed = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(documents)), pa.array([questions.ids[q] for q in items]),
                     pa.array(cover, pa.float64()), pa.array(changed, pa.int32())],
                    names=["doc_id", "item_id", "cover", "changed"])
        _codes.clear()
    return run
