"""Language identification with a convolutional network over bytes.

A text is read in windows of fixed length. Filters of several widths slide over
a window's bytes, each filter keeps its greatest value, and a softmax layer
turns those into a probability per language. A text's probabilities are the mean over all its windows.

Bytes are one-hot, so a filter is a table of weights by byte, and applying it
is a sum of table rows. Training updates the rows behind the greatest values.

A softmax always favours some language. Where texts in untaught languages have
to go, ``drop_untaught`` tells them by their letter triples: far more are new.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of

WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
WINDOW = 192
UNDETERMINED = "und"
TRAINING_TEXTS = 1000  # of each language, about so many labelled texts are drawn for training, or all if it has fewer
CHUNK = 256  # windows handled at once, so that the arrays stay in the processor's cache

CELLS = 1 << 16  # entries of the table of letter triples
RARE = 20_000  # a triple seen less than once in so many counts as new, which forgives stray foreign words in training

SLICE = 2_000_000  # bytes of text handled at once


def windows(text: str) -> np.ndarray:
    """The whole lower-cased text in UTF-8, as rows of ``WINDOW`` bytes; the last is filled up with blanks."""
    data = text.lower().encode("utf-8", "surrogatepass")
    return np.frombuffer(data.ljust(-(-len(data) // WINDOW) * WINDOW), np.uint8).reshape(-1, WINDOW)


# Bytes of letters as they are, all others as blanks.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


def triples(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the windows' byte triples, and which of them lie in one word or at its border."""
    data = _LETTERS[x]
    left, middle, right = data[:, :-2], data[:, 1:-1], data[:, 2:]
    return (left << 16 | middle << 8 | right) * np.uint32(2654435761) >> 16, middle != 32


@dataclass
class Familiar:
    """Which triples each language has, and the greatest share of new ones that its texts are expected to have."""

    known: np.ndarray
    most_new: np.ndarray

    @classmethod
    def of(cls, parts: list[np.ndarray], classes: np.ndarray, n: int) -> Familiar:
        """Set the limits from labelled texts, each held out from what its language is known by.

        A language's limit lies a third of the way from the share of new triples
        in its own texts to that of the nearest other language, as if that were
        left out of training. Its own texts read backwards are one more such language.
        """
        total, backwards = np.zeros((n, CELLS)), np.zeros((n, CELLS))
        cells = []
        for part, k in zip(parts, classes, strict=True):
            found, inside = triples(part)
            cells.append(np.unique(found[inside], return_counts=True))
            total[k, cells[-1][0]] += cells[-1][1]
            found, inside = triples(part[:, ::-1])
            backwards[k] += np.bincount(found[inside], minlength=CELLS)
        sizes = np.maximum(total.sum(axis=1), 1)
        known = total > sizes[:, None] / RARE
        shares = [[] for _ in range(n)]
        for (found, counts), k in zip(cells, classes, strict=True):
            if len(found):
                new = total[k, found] - counts <= sizes[k] / RARE
                shares[k].append(counts[new].sum() / counts.sum())
        own = np.array([np.quantile(s, 0.99) if s else 1.0 for s in shares])
        others = total @ ~known.T / sizes[:, None]  # the new share of each row's language in each column's
        np.fill_diagonal(others, (backwards * ~known).sum(axis=1) / sizes)
        return cls(known, own + np.maximum(others.min(axis=0) - own, 0) / 3)

    def fits(self, x: np.ndarray, counts: np.ndarray, language: np.ndarray) -> np.ndarray:
        """Whether each text, of ``counts`` windows, may be in its language; short texts get the benefit of the doubt."""
        new, total = np.zeros(len(x)), np.zeros(len(x))
        of_window = np.repeat(language, counts)
        for at in range(0, len(x), CHUNK):
            cells, inside = triples(x[at:at + CHUNK])
            total[at:at + CHUNK] = inside.sum(axis=1)
            new[at:at + CHUNK] = (inside & ~self.known[of_window[at:at + CHUNK, None], cells]).sum(axis=1)
        starts = np.cumsum(counts) - counts
        new, total = np.add.reduceat(new, starts), np.add.reduceat(total, starts)
        most = self.most_new[language]
        # neighbouring triples share letters, so a new word brings about three at once
        return new <= total * most + 3 * np.sqrt(3 * total * most * (1 - most)) + 3


@dataclass
class Network:
    """The weights: ``filters[w]`` has the shape (width, 256, FILTERS)."""

    languages: list[str]
    filters: list[np.ndarray]
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    familiar: Familiar | None = None

    @classmethod
    def new(cls, languages: list[str], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        n = len(WIDTHS) * FILTERS
        return cls(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                   np.zeros(n, np.float32), rng.normal(0, 0.3, (n, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = np.maximum(pooled + self.bias, 0) @ self.dense + self.dense_bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 1200, batch: int = 64, rate: float = 0.01,
            seed: int = 0) -> None:
        """Adam on the cross-entropy of random batches, in which all languages are equally likely."""
        rng = np.random.default_rng(seed)
        order, sizes = np.argsort(y, kind="stable"), np.bincount(y)
        starts = np.cumsum(sizes) - sizes
        weights = [*self.filters, self.bias, self.dense, self.dense_bias]
        first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            some = rng.integers(0, len(sizes), batch)
            rows = order[starts[some] + rng.integers(0, sizes[some])]
            data, tops, places = x[rows], [], []
            for width, table in zip(WIDTHS, self.filters, strict=True):
                size = WINDOW - width + 1
                value = sum(table[o][data[:, o:o + size]] for o in range(width))
                places.append(value.argmax(axis=1))
                tops.append(value.max(axis=1))
            pooled = np.concatenate(tops, axis=1)
            hidden = np.maximum(pooled + self.bias, 0)
            error = self._softmax(pooled)
            error[np.arange(batch), y[rows]] -= 1
            error /= batch
            back = (error @ self.dense.T) * (hidden > 0)
            slopes = []
            for i, (width, table) in enumerate(zip(WIDTHS, self.filters, strict=True)):
                slope, part = np.zeros_like(table), back[:, i * FILTERS:(i + 1) * FILTERS]
                for o in range(width):
                    at = data[np.arange(batch)[:, None], places[i] + o]
                    np.add.at(slope[o], (at, np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error + 1e-4 * self.dense, error.sum(axis=0)]
            for w, g, m, v in zip(weights, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pair_tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The filters' sums for every pair of bytes, so that a window needs fewer look-ups than byte by byte."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(65536, FILTERS)
        starts = np.concatenate([pair(f[0], f[1]) for f in self.filters], axis=1)
        return starts, three[2].copy(), pair(four[2], four[3])

    def probabilities(self, x: np.ndarray, tables: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
        """Each window's probability of each language."""
        starts, third, ends = tables
        out = []
        for at in range(0, len(x), CHUNK):
            data = x[at:at + CHUNK]
            pairs = data[:, :-1].astype(np.uint16) << 8 | data[:, 1:]
            value = starts.take(pairs, axis=0)
            value[:, :-1, FILTERS:2 * FILTERS] += third.take(data[:, 2:], axis=0)
            value[:, :-2, 2 * FILTERS:] += ends.take(pairs[:, 2:], axis=0)
            # the last places hold only parts of the wider filters
            top = value[:, :-2].max(axis=1)
            np.maximum(top[:, :FILTERS], value[:, -2:, :FILTERS].max(axis=1), out=top[:, :FILTERS])
            np.maximum(top[:, FILTERS:2 * FILTERS], value[:, -2, FILTERS:2 * FILTERS],
                       out=top[:, FILTERS:2 * FILTERS])
            out.append(self._softmax(top))
        return np.concatenate(out)


def train(labelled: DataFrame, text: str = "text", label: str = "lang", most: int = TRAINING_TEXTS,
          seed: int = 0, untaught: bool = False) -> Network:
    """Train on about ``most`` texts of each label, an even draw by the hash of their ids and texts.

    A label with fewer texts gives all of them, so every language is learned,
    however rare. The drawn texts reach the driver whole. ``untaught`` also
    learns the letter triples that ``drop_untaught`` needs.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE):
            data = [windows(t).tobytes() for t in texts_of(part.column("text"))]
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(data, pa.binary())], names=["label", "data"])

    rows = (labelled.where(F.col(label).isNotNull() & (F.col(text) != ""))
            .select("doc_id", F.col(label).cast("string").alias("label"), F.col(text).alias("text")))
    sizes = rows.groupBy("label").count().collect()  # one row per language
    if not sizes:
        return Network.new([], seed)
    shares = F.create_map(*(F.lit(v) for r in sizes for v in (r["label"], int(min(1.0, most / r["count"]) * (1 << 30)))))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 30))
    drawn = rows.where(draw < shares[F.col("label")]).select("label", "text")
    table = map_batches(drawn, cut, "label string, data binary").toPandas()
    table = table[table["data"].str.len() > 0].sort_values(["data", "label"])
    languages = sorted(table["label"].unique())
    network = Network.new(languages, seed)
    if languages:
        parts = [np.frombuffer(d, np.uint8).reshape(-1, WINDOW) for d in table["data"]]
        classes = np.repeat([languages.index(name) for name in table["label"]], [len(p) for p in parts])
        network.fit(np.concatenate(parts), classes, seed=seed)
        if untaught:
            network.familiar = Familiar.of(parts, [languages.index(name) for name in table["label"]], len(languages))
    return network


def _predicted(net: Network, tables: tuple, text: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Each text's language (-1 without a letter), that language's probability, and the text's windows."""
    letters = pc.match_substring_regex(text.fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
    data = [windows(t if letter and net.languages else "") for t, letter in zip(texts_of(text), letters, strict=True)]
    counts = np.array([len(d) for d in data], np.int64)
    best, score = np.full(len(data), -1), np.zeros(len(data))
    some = np.flatnonzero(counts)
    if len(some):
        found = net.probabilities(np.concatenate(data), tables)
        mean = np.add.reduceat(found, (np.cumsum(counts) - counts)[some], axis=0) / counts[some, None]
        best[some], score[some] = mean.argmax(axis=1), np.clip(mean.max(axis=1), 0, 1)
    return best, score, data


def identify(docs: DataFrame, network: Network, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``lang_pred`` and ``score`` (the language's probability) for every whole text.

    A text without a letter, or null, gets ``und`` with score 0; so does every
    text if the network has learned no language.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        tables, names = net.pair_tables(), np.array([*net.languages, UNDETERMINED], object)
        for part in slices(batches, "text", SLICE):
            best, score, _ = _predicted(net, tables, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["key", "lang_pred", "score"])

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)


def drop_untaught(docs: DataFrame, network: Network) -> DataFrame:
    """The documents whose ``text`` may be in a language that the network was taught, with all their columns.

    Texts without a letter go, and so do those that are strange to every
    taught language. The network must be trained with ``untaught``.
    """
    model = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = model.value
        tables = net.pair_tables()
        for part in slices(batches, "text", SLICE):
            best, _, data = _predicted(net, tables, part.column("text"))
            strange = np.flatnonzero(best >= 0)
            likeliest = [best, *(np.full(len(best), k) for k in range(len(net.languages)))]
            for language in likeliest:  # most texts fit the first
                if len(strange):
                    windows_ = np.concatenate([data[i] for i in strange])
                    counts = np.array([len(data[i]) for i in strange])
                    strange = strange[~net.familiar.fits(windows_, counts, language[strange])]
            best[strange] = -1
            yield part.filter(pa.array(best >= 0))

    return map_batches(docs, run, docs.schema)


def held_out() -> Column:
    """True for the third of all documents, by the checksum of their id, that training never sees; false for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def identify_documents(docs: DataFrame) -> DataFrame:
    """Train on two thirds of the documents, predict all of them, and mark those held out."""
    network = train(docs.where(~held_out()))
    return identify(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
