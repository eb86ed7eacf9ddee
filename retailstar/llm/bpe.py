"""Byte-pair encoding with a segment tree, and decoding, over whole text columns.

A word starts as single characters. The tree's leaves hold the merge rank of
each adjacent pair, and every inner node the smaller of its children, so the
root names the leftmost pair of the lowest rank. A merge changes three leaves;
each change climbs one path of the tree. A word of n characters thus takes
O(n log n) steps, also when it is very long and has no blanks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.batches import map_batches, slices, texts_of
from retailstar.llm.word_pieces import PieceEncoder, WordRules, read_tokenizer_file

NO_MERGE = 1 << 62
# Words up to this length are merged side by side, a batch at a time; longer ones alone.
SHORT = 64


class MergeTable:
    """The vocabulary and ranked merges of a tokenizer file."""

    def __init__(self, spec: dict):
        model = spec["model"]
        self.ids, self.end = model["vocab"], model["end_of_word_suffix"]
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        size = max([*self.ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.tokens = [""] * size
        for token, i in [*self.ids.items(), *((t["content"], t["id"]) for t in spec["added_tokens"])]:
            self.tokens[i] = token
        by_pair = sorted((left << 32 | right, rank) for (left, right), (rank, _) in self.merges.items())
        self._pairs, self._ranks = np.array([*by_pair, (NO_MERGE, NO_MERGE)]).T.copy()
        self._merged = np.array([new for _, new in self.merges.values()])
        alphabet = [chr(c) for c in range(512)]
        self._inner = np.array([self.ids.get(c, -1) for c in alphabet])
        self._last = np.array([self.ids.get(c + self.end, -1) for c in alphabet])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Each word's ids as little-endian 32-bit integers."""
        out = [b""] * len(words)
        sizes = np.array([len(w) - 1 for w in words], np.int64)
        low = 0
        for high in (2, 4, 8, 16, 32, SHORT):
            rows = np.flatnonzero((sizes >= low) & (sizes < high))
            low = high
            for start in range(0, len(rows), 20_000):
                part = rows[start:start + 20_000].tolist()
                for i, ids in zip(part, self._merge_batch([words[i] for i in part], high), strict=True):
                    out[i] = ids
        for i in np.flatnonzero(sizes >= SHORT).tolist():
            out[i] = np.array(self.encode_word(words[i]), "<u4").tobytes()
        return out

    def _leaf(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, size: int) -> np.ndarray:
        """The leaves' values for pairs of symbols: rank * size + position, or NO_MERGE."""
        pairs = left << 32 | right
        at = np.searchsorted(self._pairs, pairs)
        known = (self._pairs[at] == pairs) & (left >= 0) & (right >= 0)
        return np.where(known, self._ranks[at] * size + position, NO_MERGE)

    def _merge_batch(self, words: list[str], size: int) -> list[bytes]:
        """``encode_word`` for words of at most ``size`` characters, one merge of every word per step."""
        n, width = len(words), size + 1
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-16-le"), np.uint16)
        rows, ends = np.repeat(np.arange(n), lengths), np.cumsum(lengths)
        columns = np.arange(len(letters)) - np.repeat(ends - lengths, lengths)
        symbols = np.full((n, width), -1, np.int64)  # the last column stays empty: nothing follows the end
        symbols[rows, columns] = self._inner[letters]
        symbols[np.arange(n), lengths - 1] = self._last[letters[ends - 1]]
        tree = np.full((n, 2 * size), NO_MERGE)
        tree[:, size:] = self._leaf(symbols[:, :-1], symbols[:, 1:], np.arange(size), size)
        level = size // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        after = np.tile(np.minimum(np.arange(1, width + 1), size), (n, 1)).ravel()
        before = np.tile(np.arange(-1, size), (n, 1)).ravel()
        flat, nodes, row = symbols.ravel(), tree.ravel(), np.arange(n)
        while len(row := row[tree[row, 1] != NO_MERGE]):
            base, top = row * width, row * 2 * size
            rank, i = np.divmod(nodes[top + 1], size)
            j = after[base + i]
            k = after[base + j]
            new = self._merged[rank]
            flat[base + i], flat[base + j] = new, -1
            after[base + i], before[base + k] = k, i
            h = before[base + i]
            first = h < 0
            h = np.where(first, j, h)  # without a pair before, leaf j is cleared twice
            nodes[top + size + i] = self._leaf(new, flat[base + k], i, size)
            nodes[top + size + h] = self._leaf(np.where(first, -1, flat[base + h]), new, h, size)
            nodes[top + size + j] = NO_MERGE
            for leaf in (i, h, j):
                node = (size + leaf) >> 1
                while node[0]:
                    nodes[top + node] = np.minimum(nodes[top + 2 * node], nodes[top + 2 * node + 1])
                    node = node >> 1
        kept = symbols >= 0
        ids, ends = symbols[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]

    def encode_word(self, word: str) -> list[int]:
        """Merge the word's characters until no adjacent pair is in the table."""
        whole = self.ids.get(word + self.end) if len(word) == 1 else None
        if whole is not None:
            return [whole]
        symbols = [self.ids[c] for c in word[:-1]] + [self.ids[word[-1] + self.end]]
        n, merges = len(symbols), self.merges
        size = 1 << (n - 1).bit_length()
        tree = [NO_MERGE] * (2 * size)
        # a leaf holds rank * size + position: the least value is the leftmost lowest rank
        for i in range(n - 1):
            found = merges.get((symbols[i], symbols[i + 1]))
            if found:
                tree[size + i] = found[0] * size + i
        for k in range(size - 1, 0, -1):
            a, b = tree[2 * k], tree[2 * k + 1]
            tree[k] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != NO_MERGE:
            i = tree[1] % size
            j = after[i]
            symbols[i] = merges[symbols[i], symbols[j]][1]
            symbols[j] = -1
            k = after[i] = after[j]
            changed = [(j, NO_MERGE)]
            found = merges.get((symbols[i], symbols[k])) if k < n else None
            changed.append((i, found[0] * size + i if found else NO_MERGE))
            if k < n:
                before[k] = i
            h = before[i]
            if h >= 0:
                found = merges.get((symbols[h], symbols[i]))
                changed.append((h, found[0] * size + h if found else NO_MERGE))
            for leaf, value in changed:
                node = size + leaf
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    node >>= 1
                    value = value if value < other else other
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [s for s in symbols if s >= 0]

    def decode(self, ids: list[int]) -> str:
        """The ids' tokens joined by blanks, as a tokenizer without a decoder step writes them."""
        return " ".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _loaded(data: bytes) -> tuple[MergeTable, PieceEncoder]:
    table = MergeTable(json.loads(data))
    return table, PieceEncoder(WordRules(data), table.encode_words, lambda i: np.array([i], "<u4").tobytes())


def encode_and_decode(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``key``, ``ids`` (array of int) and ``decoded`` (string), one row per
    input row. A null or empty text has no ids and decodes to an empty string.
    Repeated rows stay repeated; other columns of ``docs`` are ignored.
    """
    data = docs.sparkSession.sparkContext.broadcast(read_tokenizer_file(tokenizer_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, encoder = _loaded(data.value)
        for part in slices(batches, "text", 2_000_000):
            encoded = encoder.encode(texts_of(part.column("text")))
            ends = np.cumsum([0] + [len(e) // 4 for e in encoded], dtype=np.int32)
            ids = pa.array(np.frombuffer(b"".join(encoded), np.int32))
            decoded = [table.decode(np.frombuffer(e, np.int32).tolist()) for e in encoded]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.ListArray.from_arrays(pa.array(ends), ids), pa.array(decoded, pa.string())],
                names=["key", "ids", "decoded"])
        encoder.forget()

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return map_batches(source, run, f"key {kind}, ids array<int>, decoded string").withColumnRenamed("key", key)


def encoding_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document, to compare encoders without moving texts."""
    coded = encode_and_decode(docs, tokenizer_file)
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
