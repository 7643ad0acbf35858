"""Find groups of near copies: documents whose five-word shingles agree.

Each text is reduced to minima of many universal hash functions. Documents
with equal sets are one class from the start. Classes that agree on a band of
minima meet in a bucket, where each is compared with the bucket's most central
class, first by signature and then by whole sets of shingles. Buckets whose
classes are not yet connected by that are searched in full, in blocks of
bounded size, by samples that hold the whole set of all but long texts. Connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.components import connected_components
from tessera.session import hold
from tessera.sources.tables import read_table

BANDS, ROWS = 32, 4
#: Bytes of text to hash together: hashing takes several times as much memory.
BLOCK_BYTES = 2 << 20
_DRAW = np.random.default_rng(5)
#: Universal hash functions x -> a x + b modulo 2**64.
FACTORS = _DRAW.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
TERMS = _DRAW.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def shingles(column: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, and their offsets. A text
    with fewer words has its whole sequence as its only shingle."""
    block = ragged.texts(column, lower=True)
    word = ragged.words(block)
    hashed, count = ragged.hashes(block.data, word.start, word.end), np.diff(word.first)
    text = np.repeat(np.arange(len(count)), count)
    full = max(len(hashed) - size + 1, 0)
    key = np.zeros(full, np.uint64)
    for i in range(size):
        key = ragged.mix(key + hashed[i : i + full])
    inside = text[:full] == text[size - 1 :] if full else np.zeros(0, bool)
    key, text = key[inside], text[:full][inside]
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        more = count[short] > i
        whole[more] = ragged.mix(whole[more] + hashed[word.first[:-1][short[more]] + i])
    if len(short):
        text = np.concatenate((text, short))
        order = np.argsort(text, kind="stable")
        text, key = text[order], np.concatenate((key, ragged.mix(whole + np.uint64(1))))[order]
    new = ~pd.Series(ragged.mix(key + ragged.mix(text.astype(np.uint64)))).duplicated().to_numpy()
    text, key = text[new], key[new]
    return key, np.searchsorted(text, np.arange(len(count) + 1))


def minima(key: np.ndarray, first: np.ndarray, together: int = 1 << 15) -> np.ndarray:
    """The least value of every hash function over each text's shingles, one
    row per text; all ones for a text without any."""
    out = np.full((len(first) - 1, len(FACTORS)), np.iinfo(np.uint64).max, np.uint64)
    full = np.flatnonzero(np.diff(first))
    start, end = first[:-1][full], first[1:][full]
    at = 0
    while at < len(full):
        to = max(at + 1, int(np.searchsorted(end, start[at] + together, "right")))
        part, begin = key[start[at] : end[to - 1]], start[at:to] - start[at]
        held = np.empty_like(part)
        for k, (a, b) in enumerate(zip(FACTORS, TERMS, strict=True)):
            np.multiply(part, a, out=held)
            np.add(held, b, out=held)
            out[full[at:to], k] = np.minimum.reduceat(held, begin)
        at = to
    return out


def sketches(docs: DataFrame, text: str, id: str) -> DataFrame:
    """``id``, ``n_shingles``, two sums that identify the set, the hash of each
    band, and one byte of each minimum."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, first = shingles(batch.column(1))
        least = minima(key, first)
        band = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(least), 0)
        for i in range(ROWS):
            band = ragged.mix(band + least[:, i::ROWS])
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(least) + 1, dtype=np.int32) * BANDS), pa.array(band.ravel().view(np.int64)))
        bytes_ = (least >> np.uint64(40)).astype(np.uint8)
        same = [pa.array(ragged.sums(ragged.mix(key + np.uint64(s)), first).view(np.int64)) for s in (1, 2)]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(first)), *same, bands, pa.array([x.tobytes() for x in bytes_], pa.binary())], ["id", "n_shingles", "set_a", "set_b", "bands", "bytes"]
        )

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", sketch, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bytes binary", BLOCK_BYTES)


def _likely(pairs: DataFrame, bytes_of: DataFrame, cut: float) -> DataFrame:
    """Pairs ``a``, ``b`` whose signatures agree on a share ``cut`` at least."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS) for i in (2, 3))
            keep = (one == other).mean(1) >= cut
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep)) for i in (0, 1)], ["a", "b"])

    one = bytes_of.select(F.col("id").alias("a"), F.col("bytes").alias("bytes_a"))
    other = bytes_of.select(F.col("id").alias("b"), F.col("bytes").alias("bytes_b"))
    return pairs.join(one, "a").join(other, "b").select("a", "b", "bytes_a", "bytes_b").mapInArrow(run, "a bigint, b bigint")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int, together: int = 1000) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets of shingles agree: 100 times the
    intersection is at least ``percent`` times the union. ``texts`` has ``id``
    and ``text``. The text of ``b`` is sent once for every ``together`` of its
    partners, so a text with very many of them is spread over tasks."""
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / together).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"))
    wanted = dealt.select(F.lit(None).cast("long").alias("a"), "b", "part", F.col("b").alias("id")).distinct().unionByName(dealt.withColumn("id", F.col("a")))
    rows = wanted.join(texts, "id").select("b", "part", "a", "text").repartition("b", "part").sortWithinPartitions("b", "part", F.asc_nulls_first("a"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            for block in ragged.blocks(batch, "text", BLOCK_BYTES):
                key, first = shingles(block.column(3))
                centres = np.stack([block.column(i).to_numpy() for i in (0, 1)], 1)
                begins = np.flatnonzero(np.append(True, (centres[1:] != centres[:-1]).any(1)))
                found = []
                for at, to in zip(begins, np.append(begins[1:], len(centres)), strict=True):
                    if block.column(2)[at].as_py() is None:
                        centre, own = tuple(centres[at]), np.sort(key[first[at] : first[at + 1]])
                        at += 1
                    if at < to and len(own) and centre == tuple(centres[to - 1]):
                        mine = key[first[at] : first[to]]
                        both = ragged.sums((own[np.minimum(np.searchsorted(own, mine), len(own) - 1)] == mine).astype(np.int64), first[at : to + 1] - first[at])
                        union = np.diff(first[at : to + 1]) + len(own) - both
                        found.append(at + np.flatnonzero(100 * both >= percent * union))
                take = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
                yield pa.RecordBatch.from_arrays([block.column(2).take(take), block.column(0).take(take)], ["a", "b"])

    return rows.mapInArrow(run, "a bigint, b bigint")


def samples(texts: DataFrame, most: int = 1024) -> DataFrame:
    """``id`` and ``sample`` of ``texts`` (``id``, ``text``): the shingles in
    order, cut to four bytes each; of a text with more than ``most`` only the
    least ones."""

    def sample(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, first = shingles(batch.column(1))
        least = [np.sort(key[a:b] >> np.uint64(32))[:most].astype(np.uint32).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(least, pa.binary())], ["id", "sample"])

    return ragged.map_blocks(texts.select("id", "text"), "text", sample, "id bigint, sample binary", BLOCK_BYTES)


def may_link(own: np.ndarray, others: list[np.ndarray], percent: int, most: int = 1024) -> np.ndarray:
    """Whether each of the other samples can be of a text that agrees on
    ``percent`` with the text of ``own``. Whole sets decide it; where a sample is
    cut, the share may fall short by five standard errors."""
    size = np.array([len(x) for x in others])
    first = np.concatenate(([0], np.cumsum(size)))
    theirs, of = np.concatenate(others), np.repeat(np.arange(len(others)), size)
    # Both samples are complete up to the lower of their ends.
    last = np.iinfo(np.uint32).max
    until = np.array([x[-1] if len(x) == most else last for x in others])
    until = np.minimum(until, own[-1] if len(own) == most else last)
    inside = theirs <= until[of]
    both = ragged.sums((inside & (own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs)).astype(np.int64), first)
    union = np.searchsorted(own, until, "right") + ragged.sums(inside.astype(np.int64), first) - both
    slack = np.where((size == most) | (len(own) == most), 5 * np.sqrt(percent * (100 - percent) * union), 0)
    return 100 * both + slack >= percent * union


def _cross_pairs(buckets: DataFrame, cut: float, percent: int, block: int = 2048) -> DataFrame:
    """Pairs of different components that may be linked, from buckets
    (``band``, ``n``, ``id``, ``component``, ``bytes``, ``sample``) of any size:
    a large one is dealt into parts, and every two parts meet in one group.
    Pairs are judged there, so those of texts that are merely alike go nowhere."""
    parts = F.ceil(F.col("n") / block).cast("int")
    own = buckets.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int"))
    meet = own.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    rows = meet.select("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component", "bytes", "sample")
    rows = rows.repartition("band", "i", "j").sortWithinPartitions("band", "i", "j", "id")

    def group(ids: np.ndarray, component: np.ndarray, bytes_: np.ndarray, sample: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        a, b = [], []
        for i in range(len(ids) - 1):
            rest = i + 1 + np.flatnonzero(component[i + 1 :] != component[i])
            near = rest[(bytes_[rest] == bytes_[i]).mean(1) >= cut] if len(rest) else rest
            if len(near):
                near = near[may_link(sample[i], [sample[k] for k in near], percent)]
            a.append(ids[near])
            b.append(np.full(len(near), ids[i]))
        return np.concatenate(a or [ids[:0]]), np.concatenate(b or [ids[:0]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            if batch is not None:
                now = pa.Table.from_batches([batch])
                held = pa.concat_tables([held, now]) if held is not None else now
            if held is None or not len(held):
                continue
            key = np.stack([held.column(i).to_numpy() for i in range(3)], 1)
            begins = np.flatnonzero(np.append(True, (key[1:] != key[:-1]).any(1)))
            # The last group may go on in the next batch.
            ends = np.append(begins[1:], len(key)) if batch is None else begins[1:]
            ids, component = held.column(3).to_numpy(), held.column(4).to_numpy()
            bytes_ = np.frombuffer(b"".join(held.column(5).to_pylist()), np.uint8).reshape(-1, BANDS * ROWS)
            sample = [np.frombuffer(x, np.uint32) for x in held.column(6).to_pylist()]
            for at, to in zip(begins, ends, strict=False):
                a, b = group(ids[at:to], component[at:to], bytes_[at:to], sample[at:to])
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            held = held.slice(begins[-1]) if batch is not None else None

    return rows.mapInArrow(run, "a bigint, b bigint").distinct()


def _with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_copy_groups(docs: DataFrame, percent: int = 75, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (least id that links lead to,
    its own included) and ``kept`` (whether it is that one) of every row.

    Words are compared with A-Z in lower case. Texts without words are linked
    with nothing, and so are rows with a null id, whose component is null.
    Rows that repeat an id are one document with the shingles of either. The
    bands and the signature together miss a pair at 75 percent about once in
    180,000 times."""
    cut = percent / 100 - 0.2  # over five standard errors of a signature
    sketch = sketches(docs, text, id).checkpoint()
    own = ["n_shingles", "set_a", "set_b"]
    classes = sketch.where("n_shingles > 0 and id is not null").groupBy(*own).agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("bytes").alias("bytes")).checkpoint()
    bytes_of = classes.select("id", "bytes")

    entries = classes.select("id", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = hold(entries.join(shared, "band"))
    # Texts that share no bucket are compared with nothing; the others are looked up once.
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).join(buckets.select("id").distinct(), "id", "left_semi").checkpoint()
    # A text that others were made from shares the most buckets with the most texts.
    central = buckets.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = buckets.join(central, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("b"))
    tried = hold(buckets.join(leaders, "band").where("id <> b").select(F.col("id").alias("a"), "b").distinct())
    groups = connected_components(confirm(hold(_likely(tried, bytes_of, cut)), texts, percent))

    labelled = buckets.where("n > 2").join(groups, F.col("id") == F.col("node"), "left").select("band", "n", "id", F.coalesce("component", "id").alias("component"))
    split = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("band")
    still = hold(labelled.join(split, "band").join(bytes_of, "id"))
    sample = samples(texts.join(still.select("id").distinct(), "id", "left_semi")).where("length(sample) > 0")
    rest = _cross_pairs(still.join(sample, "id"), cut, percent)
    known = tried.select("a", "b").unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    more = hold(confirm(hold(rest.join(known, ["a", "b"], "left_anti")), texts, percent))
    if not more.isEmpty():
        # A group stands for its links, so they are not followed once more.
        found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(found.unionByName(more))

    of_class = classes.join(groups, F.col("id") == F.col("node"), "left").select(*[F.col(c).alias(f"_{c}") for c in own], F.coalesce("component", "id").alias("component_id"))
    same = (F.col("id").isNotNull()) & (F.col("n_shingles") == F.col("_n_shingles")) & (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b"))
    out = sketch.select("id", *own).join(of_class, same, "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 75, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``near_copy_groups`` keeps, with all columns,
    whatever their names."""
    dropped = near_copy_groups(docs, percent, text, id).where("not kept").select(F.col(id).alias("dropped"))
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row")[id] == F.col("dropped"), "left_anti").select("row.*")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copy_groups(read_table(spark, data_dir, "documents"))
