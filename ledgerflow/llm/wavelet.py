"""A wavelet matrix: a sequence of small numbers as bit planes that answer rank and select.

Plane by plane, from the highest bit, the numbers are dealt into those with a 0
and those with a 1, each in their order. A count of ones before every block of
512 bits makes the rank of any bit one look-up and a few population counts, and
with it access, counting and finding occurrences take one step per plane,
whatever the length.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK = 8  # words of 64 bits
HEAD = struct.Struct("<4sIQ")
MAGIC = b"WVM1"


class WaveletMatrix:
    def __init__(self, n: int, planes: list[tuple[int, np.ndarray, np.ndarray]]):
        self.n, self.planes = n, planes

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        left, planes = values, []
        for level in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (left >> left.dtype.type(level) & left.dtype.type(1)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.zeros((len(left) // 64 // BLOCK + 1) * BLOCK, np.uint64)
            words.view(np.uint8)[:len(packed)] = packed
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words).reshape(-1, BLOCK).sum(1, dtype=np.int64))))
            left = left.take(np.concatenate((np.flatnonzero(~ones), np.flatnonzero(ones))))
            planes.append((len(left) - int(before[-1]), words, before))
        return cls(len(values), planes)

    def _ones(self, level: int, i: int) -> int:
        """Ones in the first i bits of a plane."""
        _, words, before = self.planes[level]
        block, word = i // 64 // BLOCK, i // 64
        total = int(before[block]) + int(np.bitwise_count(words[block * BLOCK:word]).sum())
        return total + (int(words[word]) & ((1 << i % 64) - 1)).bit_count() if i % 64 else total

    def __getitem__(self, i: int) -> int:
        value = 0
        for level, (zeros, words, _) in enumerate(self.planes):
            one = int(words[i // 64]) >> i % 64 & 1
            ones = self._ones(level, i)
            i = zeros + ones if one else i - ones
            value = value << 1 | one
        return value

    def _range(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of `value` among the first `end` numbers lie after the last plane."""
        if value >> len(self.planes):
            return 0, 0
        start = 0
        for level, (zeros, _, _) in enumerate(self.planes):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = (zeros + a, zeros + b) if value >> len(self.planes) - 1 - level & 1 else (start - a, end - b)
        return start, end

    def rank(self, value: int, end: int) -> int:
        """How often `value` occurs among the first `end` numbers."""
        a, b = self._range(value, end)
        return b - a

    def select(self, value: int, k: int) -> int:
        """The position of occurrence k of `value`, counted from 0."""
        a, b = self._range(value, self.n)
        if not 0 <= k < b - a:
            raise IndexError(f"{value} occurs {b - a} times")
        i = a + k
        for level in range(len(self.planes) - 1, -1, -1):
            zeros = self.planes[level][0]
            one, nth = (True, i - zeros) if i >= zeros else (False, i)
            low, high = 0, self.n - 1
            while low < high:
                middle = (low + high) // 2
                ones = self._ones(level, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > nth else (middle + 1, high)
            i = low
        return i

    def values(self) -> np.ndarray:
        """All numbers in their order."""
        out = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k, (zeros, words, _) in enumerate(reversed(self.planes)):
            ones = np.unpackbits(words.view(np.uint8), count=self.n, bitorder="little").astype(bool)
            back = np.empty_like(out)
            back[np.flatnonzero(~ones)] = out[:zeros]
            back[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << k)
            out = back
        return out

    def write(self, file) -> None:
        file.write(HEAD.pack(MAGIC, len(self.planes), self.n))
        for zeros, words, before in self.planes:
            file.write(struct.pack("<Q", zeros))
            file.write(words.astype("<u8").tobytes())
            file.write(before.astype("<i8").tobytes())

    @classmethod
    def read(cls, file) -> WaveletMatrix:
        magic, levels, n = HEAD.unpack(file.read(HEAD.size))
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        blocks = n // 64 // BLOCK + 1
        planes = []
        for _ in range(levels):
            zeros, = struct.unpack("<Q", file.read(8))
            words = np.frombuffer(file.read(blocks * BLOCK * 8), "<u8")
            planes.append((zeros, words, np.frombuffer(file.read((blocks + 1) * 8), "<i8")))
        return cls(n, planes)
