"""Count byte-pair tokens of documents without making the tokens.

Distinct pieces of a block are held as one ragged array of symbols. In every
round each piece merges its adjacent pair of lowest rank, wherever the piece
has it, and all pieces do so at once; a piece without a known pair is finished
and its remaining symbols are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.vocabulary import Splitter, byte_alphabet, read_vocabulary
from tessera.sources.tables import read_table

_NONE = np.iinfo(np.int64).max
#: Pieces whose counts are remembered between the blocks of a task.
REMEMBERED = 400_000


class MergeTable:
    """Pairs of symbols that merge, with rank and result."""

    def __init__(self, spec: dict):
        ids, pairs = spec["vocab"], [p if isinstance(p, list) else p.split(" ") for p in spec["merges"]]
        self.width = max(ids.values()) + 1
        self.of_byte = np.array([ids[c] for c in byte_alphabet()], np.int64)
        key = np.array([ids[a] * self.width + ids[b] for a, b in pairs], np.int64)
        self.rank = np.argsort(key, kind="stable")
        self.key = key[self.rank]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
        return np.where(self.key[at] == key, self.rank[at], _NONE)

    def count(self, pieces: list[str], together: int = 8192) -> np.ndarray:
        """Symbols left in each piece after all merges; ``together`` pieces at
        a time, so that their arrays stay in the processor's cache."""
        parts = [self._count(pieces[i : i + together]) for i in range(0, len(pieces), together)]
        return np.concatenate(parts) if parts else np.zeros(0, np.int64)

    def _count(self, pieces: list[str]) -> np.ndarray:
        raw = [p.encode() for p in pieces]
        left = np.array([len(x) for x in raw], np.int64)
        symbol = self.of_byte[np.frombuffer(b"".join(raw), np.uint8)]
        piece = np.repeat(np.arange(len(left)), left)
        # rank[i] is that of symbols i and i + 1, if they are of one piece.
        rank = np.append(np.where(piece[1:] == piece[:-1], self._ranks(symbol[:-1], symbol[1:]), _NONE), _NONE)[: len(symbol)]
        while len(symbol):
            begin = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, begin), np.diff(np.append(begin, len(piece))))
            merge = np.flatnonzero((rank == lowest) & (rank != _NONE))
            if not len(merge):
                break
            # In a run such as "aaa" matches overlap: every second one counts.
            new = np.append(True, np.diff(merge) > 1)
            since = merge - merge[new][np.cumsum(new) - 1]
            merge = merge[since % 2 == 0]
            symbol[merge] = self.merged[rank[merge]]
            left -= np.bincount(piece[merge], minlength=len(left))
            keep = lowest != _NONE
            keep[merge + 1] = False
            place = np.cumsum(keep) - 1
            symbol, piece, rank = symbol[keep], piece[keep], rank[keep]
            at = place[merge]
            changed = np.concatenate((at, at[at > 0] - 1))
            changed = changed[changed + 1 < len(piece)]
            rank[at] = _NONE
            same = changed[piece[changed] == piece[changed + 1]]
            rank[same] = self._ranks(symbol[same], symbol[same + 1])
        return left


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", id: str = "doc_id", limit: int = 1024) -> DataFrame:
    """``id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit``
    tokens) of every row. ``vocabulary`` is the content of a byte-level BPE
    file. Null and empty texts have 0 tokens; an added token such as an
    end-of-text mark inside a text is one token. Other columns are ignored and
    repeated rows are counted each."""
    state: dict = {}

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        if not state:
            state["split"] = Splitter(vocabulary)
            state["merge"] = MergeTable(state["split"].spec["model"])
            state["known"] = dict.fromkeys(state["split"].added, 1)
        split, block = state["split"], ragged.texts(batch.column(1))
        found, kind, _, kinds = split.spans(block)
        pieces = [split.pieces(x) for x in kinds]
        flat, known = [p for x in pieces for p in x], state["known"]
        if len(known) > REMEMBERED:
            known.clear()
            known.update(dict.fromkeys(split.added, 1))
        new = [*dict.fromkeys(p for p in flat if p not in known)]
        known.update(zip(new, state["merge"].count(new).tolist(), strict=True))
        each = np.fromiter(map(known.__getitem__, flat), np.int64, len(flat))
        per_kind = ragged.sums(each, np.cumsum([0, *map(len, pieces)]))
        total = ragged.sums(per_kind[kind], found.first)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(block.offsets)), pa.array(total), pa.array(total > limit)], ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", count, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean").withColumnRenamed("id", id)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 1024."""
    return count_tokens(read_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"))
