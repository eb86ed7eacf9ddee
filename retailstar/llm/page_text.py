"""Extract the main text of web pages with a linear-chain conditional random field.

A page is read as the sequence of its leaf blocks: runs of text that no block
element interrupts. Each block has features of its ancestors (tags, and words
of their class, id and role) and of its text; the field also weighs how likely
main text follows boilerplate and the reverse. It is trained on labelled pages
and decoded by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of

# Elements that stay within a block of text.
INLINE = frozenset("""
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small
    span strike strong sub sup time tt u var wbr
""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no text of the page.
HIDDEN = frozenset("script style noscript template head title svg math iframe object select textarea button".split())
# Elements that may stand in a head; any other one ends it, as text does, since its closing tag is optional.
IN_HEAD = frozenset("html head title base link meta style script noscript template".split())
# An opening tag of the first kind ends an open element of the second.
ENDS_OPEN = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
LABEL = "data-main-text"  # marks main text in labelled pages; never a feature

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Block:
    """A leaf block: its text, its features, and whether labelled as main text."""

    text: str
    features: list[str]
    main: bool


@dataclass
class _Open:
    tag: str
    names: tuple[str, ...] = ()
    main: bool = False


@lru_cache(maxsize=10_000)
def _names(value: str) -> tuple[str, ...]:
    """The words of a class, id or role, without plural endings: ``site-navLinks`` has site, nav and link."""
    return tuple(w.lower().rstrip("s") for w in _NAME.findall(value))


class _Reader(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._stack: list[_Open] = []
        self._text: list[str] = []
        self._linked = self._hidden = self._links = self._main = 0
        # how often each tag and each name is open, so that a block needn't look through all its ancestors
        self._tags: Counter[str] = Counter()
        self._names: Counter[str] = Counter()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Anything that starts like ``<![`` is a comment up to the next ``>``, as in a browser."""
        return self.parse_bogus_comment(i)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            tags = [t for t in self._tags if t not in INLINE]
            at = next((o.tag for o in reversed(self._stack) if o.tag not in INLINE), "")
            share = self._linked / len(text)
            self.blocks.append(Block(text, [
                *(f"in:{t}" for t in tags), *(f"name:{n}" for n in self._names), f"at:{at}",
                "links:" + ("none" if share == 0 else "some" if share < 0.5 else "most"),
                "length:" + ("short" if len(text) < 40 else "middle" if len(text) < 120 else "long"),
                f"sentence:{text[-1] in '.!?…:;”\"'}"], self._main > 0))
        self._text, self._linked = [], 0

    def _end_head(self) -> None:
        if self._stack and self._stack[-1].tag == "head":
            self._close(len(self._stack) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_block()
            # a paragraph ends where another block begins, and takes its open inline elements with it
            ends = ENDS_OPEN.get(tag, {"p"})
            for i in range(len(self._stack) - 1, -1, -1):
                if self._stack[i].tag in ends:
                    self._close(i)
                    break
                if self._stack[i].tag not in INLINE and self._stack[i].tag != "p":
                    break
        if tag in VOID:
            return
        names = tuple(n for k, v in attrs if k in ("class", "id", "role") and v for n in _names(v))
        self._stack.append(_Open(tag, names, any(k == LABEL for k, _ in attrs)))
        self._main += self._stack[-1].main
        self._tags[tag] += 1
        self._names.update(names)
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def _close(self, i: int) -> None:
        for o in self._stack[i:]:
            self._hidden -= o.tag in HIDDEN
            self._links -= o.tag == "a"
            self._main -= o.main
            for counts, closed in ((self._tags, (o.tag,)), (self._names, o.names)):
                for name in closed:
                    counts[name] -= 1
                    if not counts[name]:
                        del counts[name]
        del self._stack[i:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        if tag not in self._tags:
            return
        for i in range(len(self._stack) - 1, -1, -1):
            if self._stack[i].tag == tag:
                self._close(i)
                break
            if tag in INLINE and self._stack[i].tag not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data) * (self._links > 0)

    def close(self) -> None:
        super().close()
        self._end_block()


def blocks(html: str) -> list[Block]:
    """The page's leaf blocks in order."""
    reader = _Reader()
    reader.feed(html)
    reader.close()
    return reader.blocks


@dataclass
class ChainField:
    """Weights of a two-state conditional random field: state 1 is main text."""

    weights: dict[str, float] = field(default_factory=dict)
    moves: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, page: list[Block]) -> list[bool]:
        """The most likely labels, by the Viterbi algorithm; a block's features speak for state 1."""
        if not page:
            return []
        (stay, enter), (leave, remain) = self.moves
        other = main = 0.0
        back = []
        for i, block in enumerate(page):
            evidence = sum(self.weights.get(f, 0.0) for f in block.features)
            if i:
                from_main = (main + leave > other + stay, main + remain > other + enter)
                other, main = (main + leave if from_main[0] else other + stay,
                               main + remain if from_main[1] else other + enter)
                back.append(from_main)
            main += evidence
        state = main > other
        labels = [state]
        for from_main in reversed(back):
            state = from_main[state]
            labels.append(state)
        return labels[::-1]


def train(pages: list[str], steps: int = 400, rate: float = 0.1, penalty: float = 0.05) -> ChainField:
    """Maximise the labelled pages' penalised likelihood; forward and backward sums give the gradient."""
    read = [p for p in map(blocks, pages) if p]
    names = sorted({f for page in read for b in page for f in b.features})
    number = {f: i for i, f in enumerate(names)}
    data = [(np.array([[number[f] in {number[g] for g in b.features} for f in names] for b in page], float),
             np.array([b.main for b in page], int)) for page in read]
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    for _ in range(steps):
        w_slope, move_slope = -penalty * w, -penalty * moves
        for x, y in data:
            score = np.stack([np.zeros(len(x)), x @ w], axis=1)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for i in range(1, len(x)):
                ahead[i] = np.logaddexp.reduce(ahead[i - 1][:, None] + moves, axis=0) + score[i]
                behind[-1 - i] = np.logaddexp.reduce(moves + score[-i] + behind[-i], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            w_slope += x.T @ (y - np.exp(ahead + behind - total)[:, 1])
            for i in range(1, len(x)):
                move_slope[y[i - 1], y[i]] += 1
                move_slope -= np.exp(ahead[i - 1][:, None] + moves + score[i] + behind[i] - total)
        w += rate * w_slope / len(data) ** 0.5
        moves += rate * move_slope / len(data)
    return ChainField(dict(zip(names, w.tolist(), strict=True)), tuple(map(tuple, moves.tolist())))


def labelled_pages() -> list[str]:
    """The labelled pages that come with this package, one after each line of ``<!-- page -->``."""
    text = files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    return [p for p in text.split("<!-- page -->")[1:] if p.strip()]


def extract_text(pages: DataFrame, model: ChainField | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    ``text`` holds the main text's blocks in page order, one per line; it is
    empty for a null or empty page and where no block is main text. Without a
    ``model``, one is trained on the package's labelled pages.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or train(labelled_pages()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "html"):
            texts = []
            for html in texts_of(part.column("html")):
                page = blocks(html)
                texts.append("\n".join(b.text for b, main in zip(page, shared.value.decode(page), strict=True) if main))
            yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    source = pages.select("page_id", F.col("url").cast("string").alias("url"), "html")
    kind = source.schema["page_id"].dataType.simpleString()
    return map_batches(source, run, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("bigint"))
