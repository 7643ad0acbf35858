"""A wavelet matrix: a sequence of integers as one bit-plane per binary digit.

On each plane the sequence is dealt anew, zeros before ones, so that all
occurrences of a value end up side by side. Counting ones up to a position is
enough to look up, count and find values without unpacking the sequence.
"""

from __future__ import annotations

import numpy as np

#: Bytes of a plane between two entries of its directory of ones.
STEP = 64


class Plane:
    def __init__(self, bits: np.ndarray, ones: np.ndarray, zeros: int):
        self.bits, self.ones, self.zeros = bits, ones, zeros

    @classmethod
    def of(cls, bit: np.ndarray) -> Plane:
        bits = np.packbits(bit)
        count = np.bitwise_count(np.append(bits, np.zeros(-len(bits) % STEP, np.uint8)))
        ones = np.concatenate(([0], np.cumsum(count.reshape(-1, STEP).sum(1, dtype=np.int64)))).astype("<u4")
        return cls(bits, ones, len(bit) - int(ones[-1]))

    def bit(self, i: int) -> int:
        return int(self.bits[i >> 3]) >> (7 - (i & 7)) & 1

    def rank(self, i: int) -> int:
        """Ones before position i."""
        block, byte = (i >> 3) // STEP, i >> 3
        total = int(self.ones[block]) + int(np.bitwise_count(self.bits[block * STEP : byte]).sum(dtype=np.int64))
        return total + (int(self.bits[byte]) >> (8 - (i & 7))).bit_count() if i & 7 else total


class WaveletMatrix:
    def __init__(self, size: int, planes: list[Plane]):
        self.size, self.planes = size, planes

    @classmethod
    def of(cls, values: np.ndarray, width: int) -> WaveletMatrix:
        """``values`` are unsigned and below 2 to ``width``."""
        planes, now = [], values.astype(np.min_scalar_type((1 << width) - 1))
        for level in reversed(range(width)):
            one = (now & now.dtype.type(1 << level)) != 0
            planes.append(Plane.of(one))
            now = np.concatenate((now.take(np.flatnonzero(~one)), now.take(np.flatnonzero(one))))
        return cls(len(values), planes)

    def values(self) -> np.ndarray:
        """The whole sequence, put together from the last plane upwards."""
        now = np.zeros(self.size, np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            one = np.unpackbits(plane.bits, count=self.size).astype(bool)
            before = np.empty_like(now)
            before[~one] = now[: plane.zeros]
            before[one] = now[plane.zeros :] | np.uint32(1 << level)
            now = before
        return now

    def access(self, i: int) -> int:
        value = 0
        for plane in self.planes:
            bit, ones = plane.bit(i), plane.rank(i)
            i = plane.zeros + ones if bit else i - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the value's occurrences in [start, end) lie below the last plane."""
        for level, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            a, b = plane.rank(start), plane.rank(end)
            start, end = (plane.zeros + a, plane.zeros + b) if value >> level & 1 else (start - a, end - b)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """Occurrences before position ``end`` (rank)."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, 0, self.size if end is None else end)
        return b - a

    def find(self, value: int) -> np.ndarray:
        """All positions of the value (select), in order."""
        if value >> len(self.planes):
            return np.zeros(0, np.int64)
        at = np.arange(*self._range(value, 0, self.size))
        for level, plane in enumerate(reversed(self.planes)):
            if not len(at):
                break
            one = np.unpackbits(plane.bits, count=self.size).astype(bool)
            at = np.flatnonzero(one)[at - plane.zeros] if value >> level & 1 else np.flatnonzero(~one)[at]
        return at
