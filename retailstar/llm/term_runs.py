"""Counts of terms per group of texts, by packing, sorting and counting runs in numpy.

A term is a run of ASCII letters and characters beyond ASCII. Terms of up to
eight bytes fit one 64-bit word, those of up to sixteen fit two; words are
sorted by radix, 16 bits at a time. Longer terms are kept in buckets of similar
length and sorted as bytes. In sorted order equal terms form runs, whose
lengths are the counts. No Python object is made for a term that occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Lower-cases A to Z; bytes that belong to no term become 0.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)
_KEEP = np.array([0, *(((1 << 8 * n) - 1) << (64 - 8 * n) for n in range(1, 9))], np.uint64)  # the first n bytes of a word


def _radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by ``words``, the last of which decides first; numpy sorts 16-bit digits by radix."""
    order = np.arange(len(words[0]))
    for word in words:
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _runs(keys: list[np.ndarray], document: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First row, length and number of documents of each run of equal keys and group; a run's documents are in order."""
    n = len(document)
    new = np.ones(n, bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in (*keys, group)])
    first = np.flatnonzero(new)
    other_document = new.copy()
    other_document[1:] |= document[1:] != document[:-1]
    return first, np.diff(np.append(first, n)), np.add.reduceat(other_document.astype(np.int64), first) if n else first


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Terms with their group, occurrences and documents, in several lots; a term and group may not recur in another.

    ``texts`` has no nulls, and ``group`` (a whole number per text) ascends.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32 if pa.types.is_string(texts.type) else np.int64)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    size = int(offsets[-1] - offsets[0]) if len(texts) else 0
    if not size:
        return
    data = np.zeros(size + 16, np.uint8)  # room for the words that start at the last bytes
    data[:size] = _TERM_BYTES[np.frombuffer(texts.buffers()[2], np.uint8, size, int(offsets[0]))]
    borders = offsets - offsets[0]
    inside = data[:size] != 0
    # a term starts after a separator or where another text starts, and ends likewise
    edge = np.zeros(size + 1, bool)
    edge[borders] = True
    before, after = np.append(False, inside), np.append(inside, False)
    starts = np.flatnonzero(after & (~before | edge))
    lengths = np.flatnonzero(before & (~after | edge)) - starts
    if not len(starts):
        return
    document = np.searchsorted(borders, starts, "right") - 1
    of_term = group[document]
    words = np.ndarray(size + 9, ">u8", data, strides=(1,))  # the eight bytes from every place on

    for least, most in ((1, 8), (9, 16)):
        some = np.flatnonzero((lengths >= least) & (lengths <= most))
        if len(some):
            at, n = starts[some], lengths[some]
            packed = [words[at].astype(np.uint64) & _KEEP[np.minimum(n, 8)]]
            if least > 8:
                packed.insert(0, words[at + 8].astype(np.uint64) & _KEEP[n - 8])
            order = _radix_order(packed)
            keys = [p[order] for p in packed]
            where = some[order]
            first, count, documents = _runs(keys, document[where], of_term[where])
            raw = np.stack([k[first] for k in reversed(keys)], axis=1).astype(">u8")
            yield raw.view(f"S{8 * len(keys)}").ravel().tolist(), of_term[where[first]], count, documents

    # each further bucket holds terms of up to twice the length, so filling them up costs at most as much again
    width = 32
    while (lengths > width // 2).any():
        some = np.flatnonzero((lengths > max(16, width // 2)) & (lengths <= width))
        if len(some):
            body = data.tobytes()
            terms = np.array([body[a:a + n] for a, n in zip(starts[some].tolist(), lengths[some].tolist(), strict=True)], f"S{width}")
            order = np.argsort(terms, kind="stable")
            where = some[order]
            first, count, documents = _runs([terms[order]], document[where], of_term[where])
            yield terms[order][first].tolist(), of_term[where[first]], count, documents
        width *= 2
