"""Prediction by partial matching over the bytes of texts.

A text is predicted byte by byte, up to its end. The context of a byte is the
``order`` bytes before it, over spaces and into earlier words; before a text
stand marks of an end. A trie holds how often each byte followed each context. A
byte that the longest context has not seen is announced by an escape, whose
weight is the number of different bytes seen there, and looked for in the next
shorter context, where the bytes already ruled out are excluded from the counts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tessera.llm import ragged

#: A byte that UTF-8 never uses ends a text.
END = 0xFF


class Level(NamedTuple):
    """Contexts of one length: ``gram`` is context and next byte as a number,
    ``count`` its count; ``context`` has ``total`` counts of ``kinds`` next
    bytes, whose counts one level below add up to ``covered``."""

    gram: np.ndarray
    count: np.ndarray
    context: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    covered: np.ndarray


def _sum_by(key: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    begin = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    return key[begin], np.add.reduceat(count, begin) if len(key) else count


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted key, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def frames(data: np.ndarray, start: np.ndarray, end: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the words and the space after each: the number made of
    up to ``order`` bytes before it and itself, how many come before, and where
    each word begins."""
    size = end - start + 2
    first = np.concatenate(([0], np.cumsum(size)))
    flat = np.full(first[-1], 0x20, np.int64)
    at, _ = ragged.expand(np.concatenate(([0], np.cumsum(end - start))), np.arange(len(start)))
    inside = np.ones(len(flat), bool)
    inside[first[:-1]] = inside[first[1:] - 1] = False
    flat[inside] = data[at + np.repeat(start - np.concatenate(([0], np.cumsum(end - start)[:-1])), end - start)] if len(start) else 0
    before = np.minimum(np.arange(len(flat)) - np.repeat(first[:-1], size), order)
    gram = flat.copy()
    for i in range(1, order + 1):
        gram[i:] |= np.where(before[i:] >= i, flat[:-i] << (8 * i), 0)
    seen = np.ones(len(flat), bool)
    seen[first[:-1]] = False
    return gram[seen], before[seen], first[:-1] - np.arange(len(start))


def text_grams(block: ragged.Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the texts and the end of each: the number made of the
    ``order`` bytes before it (at most six) and itself; and the offsets of the
    texts among them."""
    size = np.diff(block.offsets)
    text = np.arange(len(size))
    flat = np.full(int(size.sum()) + len(size) * (order + 1) + 8, END, np.uint8)
    flat[np.arange(size.sum()) + np.repeat(text * (order + 1) + order, size)] = block.data[: int(size.sum())]
    eight = np.ndarray((len(flat) - 7,), ">u8", flat, strides=(1,))
    at = np.arange(int(size.sum()) + len(size)) + np.repeat(text * order, size + 1)
    return (eight[at].astype(np.uint64) >> np.uint64(8 * (7 - order))).view(np.int64), block.offsets + np.arange(len(block.offsets))


class ByteModel:
    def __init__(self, before: np.ndarray, gram: np.ndarray, count: np.ndarray, order: int | None = None, low: ByteModel | None = None):
        """From counts of grams with as much context as they have (``before``),
        at most ``order``. ``low`` has the levels of short contexts, if those
        were counted apart."""
        self.levels: list[Level] = []
        left = np.zeros(0, np.int64), np.zeros(0, np.int64)
        longest = int(before.max(initial=0)) if order is None else order
        for order in range(longest, len(low.levels) - 1 if low else -1, -1):
            own = before == order
            longer = left[0] & ((1 << 8 * (order + 1)) - 1), left[1]
            left = _sum_by(np.concatenate((gram[own], longer[0])), np.concatenate((count[own], longer[1])))
            context, at = np.unique(left[0] >> 8, return_inverse=True)
            total = np.bincount(at, left[1], len(context))
            self.levels.append(Level(*left, context, total, np.bincount(at, minlength=len(context)).astype(float), total))
        own = len(self.levels)
        self.levels += low.levels if low else []
        for i, (level, below) in enumerate(zip(self.levels[:own], self.levels[1:])):
            order = len(self.levels) - 1 - i
            counts = below.count[_find(below.gram, level.gram & ((1 << 8 * order) - 1))]
            at = np.searchsorted(level.context, level.gram >> 8)
            self.levels[i] = level._replace(covered=np.bincount(at, counts, len(level.context)))

    def score(self, gram: np.ndarray) -> np.ndarray:
        """The log10 probability of the last byte of each gram of full length."""
        return self._bytes(gram, np.full(len(gram), len(self.levels) - 1))

    def _bytes(self, gram: np.ndarray, before: np.ndarray) -> np.ndarray:
        out = np.zeros(len(gram))
        open_, ruled_out, excluded = np.arange(len(gram)), np.zeros(len(gram)), np.zeros(len(gram))
        for i, level in enumerate(self.levels):
            order = len(self.levels) - 1 - i
            now = open_[before[open_] >= order]
            key = gram[now] & ((1 << 8 * (order + 1)) - 1)
            context = _find(level.context, key >> 8)
            now, key, context = now[context >= 0], key[context >= 0], context[context >= 0]
            seen, kinds = level.total[context] - ruled_out[now], level.kinds[context] - excluded[now]
            hit = _find(level.gram, key)
            found = hit >= 0
            part = np.where(found, level.count[hit], kinds)
            # Where every byte is ruled out, the escape is certain.
            some = part > 0
            out[now[some]] += np.log10(part[some] / (seen + kinds)[some])
            ruled_out[now], excluded[now] = level.covered[context], level.kinds[context]
            done = np.zeros(len(gram), bool)
            done[now[found]] = True
            open_ = open_[~done[open_]]
        out[open_] -= np.log10(np.maximum(257 - excluded[open_], 1))
        return out
