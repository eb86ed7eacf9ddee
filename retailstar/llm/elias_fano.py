"""Elias-Fano coding of non-decreasing offsets, with constant-time access by select.

n offsets below a bound u take about 2 + log2(u / n) bits each: the low bits
stand in a packed array, the high bits as gaps in a bit vector with one set bit
per offset. Offset i is read from the position of the i-th set bit, found from
a coarse sample of set-bit positions, so no table of whole offsets is needed.
"""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 64  # one stored position for so many set bits
HEADER = struct.Struct("<IIB")  # offsets, bytes of the high part, low bits


def encode(offsets: np.ndarray) -> bytes:
    """The non-decreasing offsets (all below 2**32) as bytes."""
    n = len(offsets)
    values = offsets.astype(np.int64)
    low_bits = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
    places = (values >> low_bits) + np.arange(n)
    high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
    high[places] = 1
    low = ((values[:, None] >> np.arange(low_bits)) & 1).astype(np.uint8)
    high, low = np.packbits(high, bitorder="little"), np.packbits(low, bitorder="little")
    samples = places[::SAMPLE].astype("<u4")
    return HEADER.pack(n, len(high), low_bits) + samples.tobytes() + high.tobytes() + low.tobytes()


class Offsets:
    """Read offsets from their encoded bytes."""

    def __init__(self, data: bytes):
        self._n, n_high, self._low_bits = HEADER.unpack_from(data)
        at = HEADER.size
        count = -(-self._n // SAMPLE)
        self._samples = np.frombuffer(data, "<u4", count, at)
        at += 4 * count
        self._high = np.frombuffer(data, np.uint8, n_high, at)
        self._low = np.frombuffer(data, np.uint8, offset=at + n_high)

    def __len__(self) -> int:
        return self._n

    def __getitem__(self, i: int) -> int:
        """The i-th offset: one sampled position, then a short scan of the bit vector."""
        if not 0 <= i < self._n:
            raise IndexError(i)
        place, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte, skip = place // 8, place % 8
        while True:
            bits = np.unpackbits(self._high[byte:byte + 32], bitorder="little")[skip:]
            ones = np.flatnonzero(bits)
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 32, 0
        first = i * self._low_bits
        packed = np.unpackbits(self._low[first // 8:(first + self._low_bits + 7) // 8 + 1], bitorder="little")
        low = packed[first % 8:first % 8 + self._low_bits].astype(np.int64)
        return (place - i) << self._low_bits | int(low @ (1 << np.arange(self._low_bits)))

    def all(self) -> np.ndarray:
        """Every offset in order, for a sequential read."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self._n]
        bits = np.unpackbits(self._low, count=self._n * self._low_bits, bitorder="little")
        low = bits.reshape(self._n, self._low_bits).astype(np.int64) @ (1 << np.arange(self._low_bits))
        return (places - np.arange(self._n)) << self._low_bits | low
