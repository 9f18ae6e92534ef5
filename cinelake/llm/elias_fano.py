"""Elias-Fano lists: non-decreasing numbers in near-minimal space, with direct access to each."""

from __future__ import annotations

import struct

import numpy as np

SAMPLE = 256
HEADER = struct.Struct("<IBIQ")


def encode(values: np.ndarray) -> bytes:
    """Non-negative, non-decreasing int64 ``values``: low bits as they are, high parts in unary, and the place of
    every 256th unary mark as a 32-bit number."""
    n = len(values)
    if n == 0:
        return HEADER.pack(0, 0, 0, 0)
    top = int(values[-1])
    width = max(0, ((top + 1) // n).bit_length() - 1)
    low = ((values[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    marks = (values >> width) + np.arange(n)
    high = np.zeros(int(marks[-1]) + 1, np.uint8)
    high[marks] = 1
    parts = np.packbits(low.ravel(), bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes()
    return HEADER.pack(n, width, len(parts[0]), len(parts[1])) + parts[0] + parts[1] + marks[::SAMPLE].astype("<u4").tobytes()


class EliasFano:
    """Reads what ``encode`` wrote."""

    def __init__(self, data: bytes):
        self.n, self.width, low, high = HEADER.unpack_from(data)
        at = HEADER.size
        self._low = np.frombuffer(data, np.uint8, low, at)
        self._high = np.frombuffer(data, np.uint8, high, at + low)
        self._samples = np.frombuffer(data, "<u4", -(-self.n // SAMPLE), at + low + high)

    def __len__(self) -> int:
        return self.n

    def select(self, i: int) -> int:
        """The ``i``-th number, read from the marks after the nearest sample and its own low bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        mark, left = int(self._samples[i // SAMPLE]), i % SAMPLE
        byte = mark // 8
        word = int(self._high[byte]) >> (mark % 8) << (mark % 8)
        while left >= word.bit_count():
            left -= word.bit_count()
            byte += 1
            word = int(self._high[byte])
        for _ in range(left):
            word &= word - 1
        mark = 8 * byte + (word & -word).bit_length() - 1
        first = i * self.width
        bits = int.from_bytes(self._low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little") >> (first % 8)
        return (mark - i) << self.width | bits & ((1 << self.width) - 1)

    def values(self) -> np.ndarray:
        """All numbers at once."""
        if not self.n:
            return np.zeros(0, np.int64)
        marks = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.n]
        low = np.unpackbits(self._low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width)
        out = (marks - np.arange(self.n)) << self.width
        for bit in range(self.width):
            out |= low[:, bit].astype(np.int64) << bit
        return out
