"""Stable 64-bit codes of words, for hashed n-grams over whole texts.

Texts are cut into words in Python; everything after that is arithmetic on one
array of codes for a whole slice of texts. A code depends on the word alone, so
it is the same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import xxhash

# Letters, digits and everything beyond ASCII belong to words; the rest separates them.
_WORD_BYTES = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[bytes]:
    """The text's lower-cased words as UTF-8, without ASCII punctuation."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


class Codes(dict):
    """A word's code by word; computed when first asked for.

    Beyond ``limit`` words, those that the next texts don't use are forgotten.
    """

    def __init__(self, code: Callable[[bytes | str], int] = xxhash.xxh3_64_intdigest, limit: int = 400_000):
        super().__init__()
        self._code, self._limit = code, limit

    def __missing__(self, word: bytes | str) -> int:
        value = self[word] = self._code(word)
        return value

    def of(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' words as one array of codes, and the number of words of each text."""
        if len(self) > self._limit:
            used = {w: self[w] for w in set(chain.from_iterable(texts)).intersection(self)}
            self.clear()
            self.update(used)
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64, int(counts.sum()))
        return codes, counts


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread codes over all 64 bits, so that their high bits can serve as a hash."""
    codes = (codes ^ (codes >> np.uint64(31))) * _MULTIPLIER
    return codes ^ (codes >> np.uint64(29))


def ngrams(codes: np.ndarray, n: int) -> np.ndarray:
    """Codes of all runs of n consecutive words, also those that cross from one text into the next."""
    size = max(0, len(codes) - n + 1)
    out = codes[:size].copy()
    for i in range(1, n):
        out = out * _MULTIPLIER + codes[i:size + i]
    return mix(out)


def ngram_owner(counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``ngrams``' runs lie within one text, and the text of each of those."""
    owner = np.repeat(np.arange(len(counts)), counts)
    size = max(0, len(owner) - n + 1)
    inside = owner[:size] == owner[n - 1:]
    return inside, owner[:size][inside]


def grouped(owner: np.ndarray, n: int) -> Iterator[slice]:
    """For each of n texts, the slice of an array ordered by text that belongs to it."""
    ends = np.searchsorted(owner, np.arange(n + 1))
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield slice(a, b)
