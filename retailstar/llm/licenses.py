"""Find licence notices and identifier tags in texts, and evaluate licence expressions.

An Aho-Corasick automaton looks for all notice phrases and for the identifier
tag in one pass over each text. What follows a tag is a licence expression,
such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``;
a shunting-yard parser turns it into postfix order and evaluates which licences
it names and how they combine.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of

NOTICE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
IDENTIFIER_TAG = "spdx license identifier"
# Licence families by the start of an identifier, in lower case.
FAMILIES = {"gpl-": "gpl", "lgpl-": "lgpl", "agpl-": "agpl", "apache-": "apache", "cc-by-": "cc-by", "mit": "mit",
            "bsd-": "bsd", "mpl-": "mpl", "cc0-": "cc0", "isc": "isc"}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Words are runs of letters and digits; every byte beyond ASCII counts as a letter.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))
_TAG = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.I)
_SYMBOL = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")


def parse(expression: str) -> list[str] | None:
    """The expression in postfix order, or None where it is malformed.

    Reading stops before the first symbol that cannot continue a complete
    expression, since a tag's line often ends in a comment mark or a sentence.
    """
    output, operators, expects_licence, depth = [], [], True, 0
    complete = None  # how much of the output, and which operators, make up the last complete expression
    for symbol in _SYMBOL.findall(expression.lower()):
        if symbol == "(" and expects_licence:
            operators.append(symbol)
            depth += 1
        elif symbol in PRECEDENCE and not expects_licence:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[symbol]:
                output.append(operators.pop())
            operators.append(symbol)
            expects_licence = True
        elif symbol == ")" and not expects_licence and depth:
            while (top := operators.pop()) != "(":
                output.append(top)
            depth -= 1
        elif symbol not in PRECEDENCE and symbol not in "()" and expects_licence:
            output.append(symbol.rstrip(".:-"))
            expects_licence = False
        else:
            break
        if not expects_licence and not depth:
            complete = len(output), operators[::-1]
    return complete and output[:complete[0]] + complete[1]


def choices(postfix: list[str]) -> set[frozenset[str]]:
    """The sets of licences of which any one satisfies the expression.

    Their number can double with every "or", so a scan evaluates expressions by ``combine``.
    """
    stack: list[set[frozenset[str]]] = []
    for symbol in postfix:
        if symbol not in PRECEDENCE:
            stack.append({frozenset([symbol])})
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "or":
            joined = left | right
        elif symbol == "with":
            joined = {frozenset(f"{a} with {b}" for a in x for b in y) for x in left for y in right}
        else:
            joined = {x | y for x in left for y in right}
        stack.append(joined)
    return stack[0]


def combine(postfix: list[str]) -> tuple[str, set[str]]:
    """The expression in a normal form, and the licences that it names, with their exceptions.

    In the normal form, alternatives and joint licences are distinct and
    sorted, and only an inner group has brackets.
    """
    stack: list[tuple[str, set[str], set[str]]] = []  # operator, what it joins, licences

    def written(operator: str, parts: set[str]) -> str:
        return f" {operator.upper()} ".join(sorted(parts))

    def joined_by(operator: str, side: tuple[str, set[str], set[str]]) -> set[str]:
        own, parts, _ = side
        return parts if own == operator or len(parts) == 1 else {f"({written(own, parts)})"}

    for symbol in postfix:
        if symbol not in PRECEDENCE:
            stack.append(("", {symbol}, {symbol}))
            continue
        right, left = stack.pop(), stack.pop()
        if symbol == "with":
            (exception,) = joined_by(symbol, right)
            (licence,) = joined_by(symbol, left)
            stack.append(("", {f"{licence} with {exception}"}, {f"{name} with {exception}" for name in left[2]}))
            continue
        # the smaller side joins the greater one, so that long lists take time in proportion to their length
        both = [sorted(pair, key=len) for pair in (
            (joined_by(symbol, left), joined_by(symbol, right)), (left[2], right[2]))]
        for less, more in both:
            more |= less
        stack.append((symbol, both[0][1], both[1][1]))
    operator, parts, licences = stack[0]
    return written(operator, parts), licences


def family(licence: str) -> str:
    """The label of a licence identifier: its family, or the identifier itself; exceptions don't change it."""
    name = licence.split(" with ")[0]
    return next((label for start, label in FAMILIES.items() if name.startswith(start)), name)


@dataclass
class Scan:
    """What a text says about its licence; places are word numbers from 0."""

    n_words: int
    places: list[int]
    base_labels: list[str]
    labels: list[str]
    expressions: list[str]
    score: float


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICE_PHRASES, IDENTIFIER_TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> Scan:
    """Scan one whole text.

    The score is 1 for a tag with a well-formed expression, 0.9 for a notice
    phrase, 0.5 for a tag without a readable expression, else 0.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    places, base, tagged = [], set(), False
    counted = at = 0
    for end, phrase in _automaton().iter(joined):
        if phrase == IDENTIFIER_TAG:
            tagged = True
            continue
        start = end - len(phrase) - 1
        if start < at:  # phrases of different length may end in another order than they start
            counted = at = 0
        counted, at = counted + joined.count(" ", at, start), start
        places.append(counted)
        base.add(NOTICE_PHRASES[phrase])
    expressions, labels = [], set(base)
    for found in _TAG.findall(text) if tagged else ():
        postfix = parse(found)
        if postfix:
            expression, licences = combine(postfix)
            expressions.append(expression)
            labels |= {family(licence) for licence in licences}
    score = 1.0 if expressions else 0.9 if places else 0.5 if tagged else 0.0
    return Scan(len(words), places, sorted(base), sorted(labels), expressions, score)


SCHEMA = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
          "score double, expressions array<string>")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scan every whole text; one row per input row, other columns are ignored.

    ``n_base`` counts all places of notice phrases, ``first_word`` and
    ``last_word`` are the smallest and largest (null without any). Labels are
    distinct, sorted and joined by commas; ``labels`` adds those of licence
    expressions after identifier tags. A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [scan(t) for t in texts_of(part.column("text"))]
            yield pa.RecordBatch.from_arrays([
                part.column("key"),
                pa.array([s.n_words for s in found], pa.int64()),
                pa.array([len(s.places) for s in found], pa.int64()),
                pa.array([min(s.places, default=None) for s in found], pa.int64()),
                pa.array([max(s.places, default=None) for s in found], pa.int64()),
                pa.array([",".join(s.base_labels) for s in found], pa.string()),
                pa.array([",".join(s.labels) for s in found], pa.string()),
                pa.array([s.score for s in found], pa.float64()),
                pa.array([s.expressions for s in found], pa.list_(pa.string())),
            ], names=["key", *(c.split()[0] for c in SCHEMA.split(", "))])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, run, f"key {kind}, {SCHEMA}").withColumnRenamed("key", key)
