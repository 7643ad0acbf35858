"""Texts of an Arrow batch as flat byte arrays, so that words of thousands of
documents are found, hashed and counted by a few numpy calls.

Words are maximal runs of bytes other than space, tab, LF, VT, FF and CR. A
null text counts as an empty one. Memory is bounded by ``block_bytes``: larger
batches are cut between documents, and one document is never cut.
"""

from __future__ import annotations

import ctypes
import hashlib
import sys
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BLOCK_BYTES = 8 << 20
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

#: Byte masks that keep the first n of eight little-endian bytes.
_FIRST = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_ODD = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
#: Longer ranges are hashed one by one instead of eight bytes at a time.
_LONG = 2048


#: Gives freed memory back to the system, where the C library can (glibc).
_trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None


class Texts(NamedTuple):
    """``data`` holds the texts one after another and eight spare bytes;
    text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges in ``Texts.data``; those of text i are ``first[i]`` to
    ``first[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def map_blocks(
    df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Apply ``function`` to record batches whose ``text`` column holds about
    ``block_bytes`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, text, block_bytes):
                yield function(block)

    return df.mapInArrow(run, schema)


def blocks(batch: pa.RecordBatch, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``block_bytes`` of text. Afterwards Arrow and the
    C library give back the memory they no longer use: Python workers outlive
    their tasks, and would keep it while other stages run."""
    total = np.cumsum(pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, before + block_bytes, "right")))
        yield batch.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()
    if _trim:
        _trim(0)


def texts(column: pa.Array, lower: bool = False) -> Texts:
    """The UTF-8 bytes of a string column; ``lower`` turns A-Z into a-z."""
    binary = column.fill_null("").cast(pa.large_string())
    _, offsets, values = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1] if len(binary) else np.zeros(1, np.int64)
    size = int(offsets[-1] - offsets[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]]
    return Texts(LOWER[data] if lower else data, offsets - offsets[0])


def words(block: Texts) -> Spans:
    data, offsets = block
    size = int(offsets[-1])
    inside = ~SPACE[data[:size]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[1:] > offsets[:-1]
    at, to = offsets[:-1][full], offsets[1:][full] - 1
    begins[at], ends[to] = inside[at], inside[to]
    start = np.flatnonzero(begins)
    return Spans(start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def chunks(block: Texts) -> Spans:
    """Each word with the white space before it; white space at the end of a
    text is a chunk of its own. Together they cover every byte."""
    size = int(block.offsets[-1])
    marks = np.zeros(size + 1, bool)
    marks[words(block).end] = True
    marks[block.offsets[1:]] = True
    marks[0] = False
    end = np.flatnonzero(marks)
    start = np.concatenate(([0], end[:-1])) if len(end) else end
    return Spans(start, end, np.searchsorted(start, block.offsets) if len(end) else np.zeros(len(block.offsets), np.int64))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _ODD[1]
    x = (x ^ (x >> np.uint64(27))) * _ODD[2]
    return x ^ (x >> np.uint64(31))


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range."""
    eight = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = end - start
    out = mix(left.astype(np.uint64) + _ODD[0])
    live = np.flatnonzero((left > 0) & (left <= _LONG))
    at, left = start[live], left[live]
    while len(live):
        out[live] = mix((out[live] ^ (eight[at] & _FIRST[np.minimum(left, 8)])) + _ODD[0])
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    for i in np.flatnonzero(end - start > _LONG):
        out[i] = int.from_bytes(hashlib.blake2b(data[start[i] : end[i]].tobytes(), digest_size=8).digest(), "little")
    return out


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value the number of its kind, and where each kind comes first."""
    codes, kinds = pd.factorize(values)
    first = np.empty(len(kinds), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, first


def strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[str]:
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(start.tolist(), end.tolist(), strict=True)]


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values[first[i]:first[i + 1]]`` for each i."""
    total = np.concatenate((np.zeros(1, values.dtype), np.cumsum(values)))
    return total[first[1:]] - total[first[:-1]]


def expand(first: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out the picked rows of a ragged array one after another: the
    positions to take, and the offsets of the rows among them."""
    size = (first[1:] - first[:-1])[picked]
    offsets = np.concatenate(([0], np.cumsum(size)))
    return np.arange(offsets[-1]) + np.repeat(first[:-1][picked] - offsets[:-1], size), offsets
