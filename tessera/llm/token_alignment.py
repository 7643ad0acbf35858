"""Align the tokens of two tokenizers, to carry over what belongs to tokens.

Both token sequences of a text cover the same bytes. Where tokens of both end
at the same byte, the text can be cut. The cuts are found by divide and conquer:
a common end near the middle splits the work in two, and an interval without a
common end is a group of tokens that belong together. Tokens whose bytes overlap
are linked; how many documents link two token ids tells how well they translate
each other.

No token of either tokenizer holds a space after another character, so each
distinct word of a block is aligned once, with the spaces before it.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.vocabulary import Encoder, read_vocabulary
from tessera.operators.lookup import bounded_broadcast
from tessera.session import scratch_path
from tessera.sources.tables import read_table

_SQL = "id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<bigint>"


def read_pieces(name: str, folder: str | None = None) -> bytes:
    """The content of a piece model; ``folder`` defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def shared_cuts(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Where tokens of both sequences end together: the number of tokens of
    each up to there, in order. ``a`` and ``b`` are their ascending end
    positions, and the last ones are equal."""
    cuts = [(len(a), len(b))]
    # Tokens of an interval, and the part of ``a`` in it that is known to have no cut.
    work = [(0, len(a), 0, len(b), (len(a) - 1) // 2, (len(a) - 1) // 2)]
    while work:
        i, i_end, j, j_end, free, free_end = work.pop()
        while i < free or free_end < i_end - 1:
            # The next end to try is the one nearest to the middle.
            left = free > i and (free_end >= i_end - 1 or i + i_end - 2 * free <= 2 * free_end - i - i_end)
            at = free - 1 if left else free_end
            free, free_end = min(free, at), max(free_end, at + 1)
            k = bisect_left(b, a[at], j, j_end)
            if b[k] == a[at]:
                cuts.append((at + 1, k + 1))
                # What was tried lies on one side of the cut.
                middle, rest = (i + at) // 2, (at + i_end) // 2
                work.append((i, at + 1, j, k + 1, *((middle, middle) if left else (free, at))))
                work.append((at + 1, i_end, k + 1, j_end, *((at + 1, free_end) if left else (rest, rest))))
                break
    return sorted(cuts)


def _spans(block: ragged.Texts) -> ragged.Spans:
    """Words with the spaces before them. Other white space before a space is
    left uncut, as it may form a token with it."""
    found, data = ragged.chunks(block), block.data
    last, second, third = (data[np.maximum(found.start - n, 0)] for n in (1, 2, 3))
    wide = ((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | np.isin(third, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x9A, 0x80, 0x81))
    cut = (data[found.start] == 0x20) & (last > 0x20) & ~wide
    cut[found.first[:-1][np.diff(found.first) > 0]] = True
    start = found.start[cut]
    return ragged.Spans(start, np.append(start[1:], found.end[-1:]), np.searchsorted(start, block.offsets))


class Aligner:
    """Tokens, groups and links of words for a byte-level BPE file (A) and a
    piece model (B)."""

    def __init__(self, vocabulary: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor

        # Without added tokens their strings inside texts are plain text.
        self.first = Encoder(json.dumps(json.loads(vocabulary) | {"added_tokens": []}))
        of_letter = {x: bytes([i]) for i, x in self.first.alphabet.items()}
        ids = self.first.spec["model"]["vocab"]
        self.size_a = np.zeros(max(ids.values()) + 1, np.int64)
        for token, i in ids.items():
            self.size_a[i] = sum(x in of_letter for x in token)
        self.second = SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.size_b = np.array([*map(len, self.bytes_b)])
        self.space = self.second.piece_to_id("▁")

    def align(self, words: list[str], together: int = 50_000) -> tuple:
        """What ``_align`` says of all words; only so many are held as Python
        objects at once."""
        parts = [self._align(words[i : i + together]) for i in range(0, max(len(words), 1), together)]
        kept, n_a, n_b, count, texts, link, first = zip(*parts, strict=True)
        n_links = np.concatenate([np.diff(x) for x in first])
        return *map(np.concatenate, (kept, n_a, n_b, count)), [t for x in texts for t in x], np.concatenate(link), np.concatenate(([0], np.cumsum(n_links)))

    def _align(self, words: list[str]) -> tuple:
        """For words that begin with a space: whether both tokenizers keep their
        bytes, the numbers of tokens, the groups as text, and the links."""
        a, first_a = self.first.encode(pa.array(words, pa.string()))
        own = self.second.encode([w[1:] for w in words])
        own = [x or [self.space] for x in own]
        first_b = np.concatenate(([0], np.cumsum([*map(len, own)]))).astype(np.int64)
        b = np.fromiter((i for x in own for i in x), np.int64, first_b[-1])
        of = self.bytes_b
        kept = np.array([b"".join([of[i] for i in x]) == w.encode() for x, w in zip(own, words, strict=True)], bool)
        size = np.array([len(w.encode()) for w in words])
        kept &= ragged.sums(self.size_a[a], first_a) == size

        texts, count = [], np.ones(len(words), np.int64)
        ends_a, ends_b = np.cumsum(self.size_a[a]).tolist(), np.cumsum(self.size_b[b]).tolist()
        name_a, name_b, at_a, at_b = [*map(str, a.tolist())], [*map(str, b.tolist())], first_a.tolist(), first_b.tolist()
        for w, good in enumerate(kept.tolist()):
            i, i_end, j, j_end = at_a[w], at_a[w + 1], at_b[w], at_b[w + 1]
            if not good or i_end - i == 1 or j_end - j == 1:
                texts.append(",".join(name_a[i:i_end]) + "|" + ",".join(name_b[j:j_end]))
                continue
            shift = (ends_a[i - 1] if i else 0) - (ends_b[j - 1] if j else 0)
            cuts = shared_cuts(ends_a[i:i_end], [e + shift for e in ends_b[j:j_end]])
            groups, x, y = [], i, j
            for to_a, to_b in cuts:
                groups.append(",".join(name_a[x : i + to_a]) + "|" + ",".join(name_b[y : j + to_b]))
                x, y = i + to_a, j + to_b
            count[w] = len(cuts)
            texts.append(";".join(groups))
        return kept, np.diff(first_a), np.diff(first_b), count, texts, *self._links(a, first_a, b, first_b, kept)

    def _links(self, a, first_a, b, first_b, kept):
        """Between two ends of either sequence lies one token of each: a link."""
        word_a, word_b = np.repeat(kept, np.diff(first_a)), np.repeat(kept, np.diff(first_b))
        a, b = a[word_a].astype(np.int64), b[word_b]
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        ends = np.union1d(ends_a, ends_b)
        link = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]
        last = np.cumsum(ragged.sums(np.concatenate((self.size_a[a], [0])), np.concatenate(([0], np.cumsum(np.diff(first_a) * kept)))))
        return link, np.concatenate(([0], np.searchsorted(ends, last, "right")))


def align_tokens(docs: DataFrame, vocabulary: str, pieces: bytes, text: str = "text", id: str = "doc_id") -> DataFrame:
    """For every row ``id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``groups`` such as ``5,6|7;8|9,10`` (ids of A and B), and the distinct linked
    ``pairs`` (A's id in the upper, B's in the lower 32 bits) with their ``times``.

    Texts are encoded with a space before them and without special tokens. A
    text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens. Rows that repeat are aligned each; other columns are ignored."""
    state: dict = {}

    def align(batch: pa.RecordBatch) -> pa.RecordBatch:
        aligner = state.get("aligner") or state.setdefault("aligner", Aligner(vocabulary, pieces))
        column = batch.column(1).fill_null("")
        block = ragged.texts(pc.if_else(pc.equal(pc.binary_length(column), 0), "", pc.binary_join_element_wise(" ", column, "")))
        found = _spans(block)
        kind, first = ragged.distinct(ragged.hashes(block.data, found.start, found.end))
        kept, n_a, n_b, n_groups, groups, link, first_link = aligner.align(ragged.strings(block.data, found.start[first], found.end[first]))
        good = ragged.sums((~kept[kind]).astype(np.int64), found.first) == 0
        numbers = [pa.array(ragged.sums(x[kind], found.first) * good) for x in (n_a, n_b, n_groups)]
        of_text, bounds = kind.tolist(), found.first.tolist()
        written = [";".join([groups[k] for k in of_text[x:y]]) if g else "" for x, y, g in zip(bounds, bounds[1:], good.tolist(), strict=False)]

        code, pair = pd.factorize(link)
        at, offsets = ragged.expand(first_link, kind)
        of = np.repeat(np.arange(len(good)), np.diff(offsets[found.first]))
        key = (of * max(len(pair), 1) + code[at])[good[of]]
        key, times = np.unique(key, return_counts=True)
        of, code = np.divmod(key, max(len(pair), 1))
        bounds = pa.array(np.searchsorted(of, np.arange(len(good) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int64))) for x in (pair[code], times)]
        return pa.RecordBatch.from_arrays([batch.column(0), *numbers, pa.array(written, pa.string()), *lists], ["id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", align, _SQL).withColumnRenamed("id", id)


def link_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` (how many hold it linked) and ``best`` (whether no
    other partner of its A id has more) of every linked pair."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents")).checkpoint()
    most = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    return counts.join(most, F.shiftright("pair", 32) == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, which must be written already and have a unique ``row``, with
    ``n_links``, ``n_best`` (links to an A id's best partner) and ``count_sum``
    (the documents of each link, summed up)."""
    counts = bounded_broadcast(link_counts(aligned).checkpoint(), 4_000_000)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("row", F.col("x.pairs").alias("pair"), F.col("x.times").alias("times"))
    rated = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("documents")).alias("count_sum")
    )
    return aligned.join(rated, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in all
    documents."""
    aligned = align_tokens(read_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"), read_pieces("piece_bpe_32k.model"))
    path = scratch_path(spark, "aligned-tokens")
    described = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups_sha256", described).drop("groups").withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return rate_links(spark.read.parquet(path)).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
