"""Pack documents into as few training sequences as possible.

A document is its token ids and an end id. Only documents longer than a
sequence are cut: full pieces fill sequences of their own, and the rest is
packed with other documents by a grouping genetic algorithm. Its individuals
are whole packings. A child takes well-filled sequences of one parent, drops
those of the other parent that share a document with them, and places the
displaced documents where they fit best.

The search starts from one best fit over all documents, which needs only the
number of documents of each length. Its sequences are dealt into blocks of
bounded size. Several islands evolve a population for each block, and after
every epoch the best packing of an island moves on to the next one. No block
gives up its part of the best fit for more sequences, so the whole never needs
more than that.
"""

from __future__ import annotations

import math
import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.manifest import numbered
from tessera.llm.vocabulary import Encoder, read_vocabulary
from tessera.sources.tables import read_table

Bins = list[list[int]]
#: Bytes of text to encode together. Words of earlier blocks are remembered, so
#: larger ones take more memory but hardly less time.
BLOCK_BYTES = 4 << 20


def document_pieces(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the ids as
    little-endian 32-bit integers) of every piece. A null text is empty and
    gives one piece with the end id."""
    state: dict = {}

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoder = state.get("encoder") or state.setdefault("encoder", Encoder(vocabulary))
        ids, first = encoder.encode(batch.column(1))
        ids = np.insert(ids, first[1:], end_id).astype("<u4")
        first = first + np.arange(len(first))
        size = np.diff(first)
        pieces = -(-size // capacity)
        row = np.repeat(np.arange(len(size)), pieces)
        piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        # The first piece takes what does not fill a sequence.
        head = size - (pieces - 1) * capacity
        start = np.where(piece == 0, 0, head[row] + (piece - 1) * capacity)
        length = np.where(piece == 0, head[row], capacity)
        raw, at = memoryview(ids.tobytes()), 4 * (first[row] + start)
        crc = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist(), strict=True)]
        columns = [batch.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", cut, f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint", BLOCK_BYTES).withColumnRenamed("id", id)


def place_best(items: list[int], lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Add the items, longest first, each to the bin with the least room that
    holds it, or to a new bin."""
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some bin has room r
    for b, own in enumerate(bins):
        room = capacity - sum(lengths[i] for i in own)
        rooms[room].append(b)
        open_rooms |= 1 << room
    for i in sorted(items, key=lengths.__getitem__, reverse=True):
        size = lengths[i]
        fitting = open_rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        rooms[room - size].append(b)
        open_rooms |= 1 << (room - size)
    return bins


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[tuple[int, int], ...]]]:
    """The best fit of all items, longest first, from the number of items of each
    length: how many sequences hold which lengths how often. Sequences that are
    filled alike are one entry, so the plan does not grow with the items."""
    rooms: dict[int, list[tuple[int, tuple[tuple[int, int], ...]]]] = {}
    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = min((r for r in rooms if r >= size), default=capacity)
            if rooms.get(room):
                n, held = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
            else:
                n, held = left, ()
            # The one just added to has the least room, so each is filled up in turn.
            times = room // size
            full = min(n, left // times)
            for some, each in ((full, times), (int(full < n and 0 < left - full * times < times), left - full * times)):
                if some:
                    rooms.setdefault(room - each * size, []).append((some, (*held, (size, each))))
                    left, n = left - some * each, n - some
            if n and held:
                rooms.setdefault(room, []).append((n, held))
    return [entry for entries in rooms.values() for entry in entries]


def best_fit_all(items: DataFrame, capacity: int) -> DataFrame:
    """``item``, ``length`` and ``sequence`` (numbered from 0) of one best fit over
    all items. At most ``capacity`` counts reach the driver. Items of one length
    are numbered, and the plan says which numbers go to which sequences."""
    counts = {r["length"]: r["n"] for r in items.groupBy("length").agg(F.count("*").alias("n")).collect()}
    rows, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for n, held in best_fit_plan(counts, capacity):
        for size, times in held:
            rows.append((size, taken[size], taken[size] + n * times, times, sequence))
            taken[size] += n * times
        sequence += n
    plan = items.sparkSession.createDataFrame(rows, "size long, since long, until long, times long, sequence long")
    ranked = numbered(items.select(F.col("length").alias("tree"), "item"), ["item"]).drop("size")
    own = (F.col("tree") == F.col("size")) & (F.col("place") >= F.col("since")) & (F.col("place") < F.col("until"))
    placed = ranked.join(F.broadcast(plan), own)
    return placed.select("item", F.col("tree").alias("length"), (F.col("sequence") + F.floor((F.col("place") - F.col("since")) / F.col("times"))).alias("sequence"))


def cross(one: Bins, other: Bins, lengths: list[int], capacity: int, rng: random.Random) -> Bins:
    """A child with about half of the well-filled bins of ``other``. A few
    bins that could stay are dissolved too, so that the search goes on."""
    filled = [b for b in other if sum(lengths[i] for i in b) >= 0.99 * capacity] or other
    child = [[*b] for b in filled if rng.random() < 0.5]
    taken = {i for b in child for i in b}
    displaced = []
    for b in one:
        left = [i for i in b if i not in taken]
        if len(left) == len(b) and rng.random() < 0.9:
            child.append([*b])
        else:
            displaced += left
    return place_best(displaced, lengths, child, capacity)


def fitness(bins: Bins, lengths: list[int]) -> tuple[int, int]:
    """Fewer bins are better, then fuller and emptier ones instead of even ones."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def evolve(lengths: list[int], capacity: int, seeds: list[Bins], rng: random.Random, population: int = 4, generations: int = 12) -> Bins:
    """The best packing found. The search ends when no packing can be smaller, or
    after ``generations`` in a row without a gain."""
    least = -(-sum(lengths) // capacity)
    people = [*seeds] or [place_best([*range(len(lengths))], lengths, [], capacity)]
    while len(people) < population and len(people[0]) > least:
        some = [i for i in range(len(lengths)) if rng.random() < 0.3]
        chosen = {*some}
        people.append(place_best([i for i in range(len(lengths)) if i not in chosen], lengths, place_best(some, lengths, [], capacity), capacity))
    idle, fewest = 0, len(people[0])
    while idle < generations:
        people.sort(key=lambda b: fitness(b, lengths), reverse=True)
        if len(people[0]) <= least:
            break
        idle, fewest = (0, len(people[0])) if len(people[0]) < fewest else (idle + 1, fewest)
        one, other = rng.sample(people, 2)
        people[-1] = cross(one, other, lengths, capacity, rng)
    return max(people, key=lambda b: fitness(b, lengths))


def _numbered(bins: Bins, n: int) -> list[int]:
    of = [0] * n
    for b, own in enumerate(bins):
        for i in own:
            of[i] = b
    return of


def _grouped(of: list[int]) -> Bins:
    bins: dict[int, list[int]] = {}
    for i, b in enumerate(of):
        bins.setdefault(b, []).append(i)
    return [*bins.values()]


def _search(capacity: int, epoch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = {name: batch.column(name)[row].as_py() for name in ("block", "island", "lengths", "best", "guest")}
                rng = random.Random(f"{own['block']}.{own['island']}.{epoch}")
                seeds = [_grouped(x) for x in (own["best"], own["guest"]) if x]
                bins = evolve(own["lengths"], capacity, seeds, rng)
                score = fitness(bins, own["lengths"])
                out = {"best": _numbered(bins, len(own["lengths"])), "bins": score[0], "squares": score[1]}
                yield pa.RecordBatch.from_pylist([out | {k: own[k] for k in ("block", "island", "lengths")} | {"items": batch.column("items")[row].as_py()}], _STATE)

    return run


_STATE = pa.schema(
    [("block", pa.int64()), ("island", pa.int32()), ("items", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("best", pa.list_(pa.int32())), ("bins", pa.int64()), ("squares", pa.int64())]
)
_STATE_SQL = "block bigint, island int, items array<bigint>, lengths array<bigint>, best array<int>, bins bigint, squares bigint"


def pack_items(items: DataFrame, capacity: int = 1024, block_items: int = 4096, islands: int = 2, epochs: int = 2) -> DataFrame:
    """``item``, ``sequence_id`` and ``offset`` for rows of ``item`` (unique)
    and ``length`` (1 to ``capacity``). A sequence's number is its least item.
    ``items`` is read several times and must give the same rows each time."""
    blocks = max(1, math.ceil(items.count() / block_items))
    fitted = best_fit_all(items, capacity)
    own = F.struct("length", "item", F.floor(F.col("sequence") / blocks).cast("int").alias("best"))
    dealt = fitted.groupBy((F.col("sequence") % blocks).alias("block")).agg(F.sort_array(F.collect_list(own), asc=False).alias("own"))
    state = dealt.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"), F.col("own.item").alias("items"), F.col("own.length").alias("lengths"), F.col("own.best").alias("best")
    ).withColumn("guest", F.lit(None).cast("array<int>"))
    for epoch in range(epochs):
        spread = state.repartition(max(1, min(blocks * islands, 4096)), "block", "island")
        state = spread.mapInArrow(_search(capacity, epoch), _STATE_SQL).checkpoint()
        if epoch + 1 < epochs:
            guests = state.select("block", F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), F.col("best").alias("guest"))
            state = state.join(guests, ["block", "island"])
    best = state.groupBy("block").agg(F.max_by(F.struct("items", "lengths", "best"), F.struct("bins", "squares", "island")).alias("b"))
    flat = best.select("block", F.explode(F.arrays_zip("b.items", "b.lengths", "b.best")).alias("x"))
    placed = flat.select("block", F.col("x.best").alias("bin"), F.col("x.items").alias("item"), F.col("x.lengths").alias("length"))
    # At most ``capacity`` documents share a sequence.
    whole = placed.groupBy("block", "bin").agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("own"))
    return _in_sequence(whole)


def _in_sequence(whole: DataFrame) -> DataFrame:
    before = F.transform(
        "own", lambda x, i: F.struct(x["item"].alias("item"), F.aggregate(F.slice("own", 1, i), F.lit(0).cast("long"), lambda a, y: a + y["length"]).alias("offset"))
    )
    return whole.select(F.col("own")[0]["item"].alias("sequence_id"), F.inline(before)).select("item", "sequence_id", "offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Every piece of every document with its place: the columns of
    ``document_pieces``, ``sequence_id`` and ``offset``. Rows that repeat are
    packed each; an empty table gives no sequence."""
    pieces = document_pieces(docs, vocabulary, capacity, end_id, text, id).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    full = pieces.where(F.col("length") == capacity).withColumn("sequence_id", F.col("item")).withColumn("offset", F.lit(0).cast("long"))
    short = pieces.where(F.col("length") < capacity)
    placed = short.join(pack_items(short.select("item", "length"), capacity), "item")
    return full.unionByName(placed).drop("item")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary("byte_bpe_50k.json"))
