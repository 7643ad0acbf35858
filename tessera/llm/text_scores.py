"""Score texts by a language model that is learned from the corpus.

A text is a mixture: it is of one language, which is not known, and each
language has a byte model of its own. Every distinct gram of the corpus, a byte
with the bytes before it, is counted and scored once by each of them, in a table
that grows with the corpus. Documents meet the scores of their grams and the
counts of their words by a join on a hash; the commonest, a fixed number, are
broadcast instead, which resolves most of them where they are read and leaves no
hot key to the join. A long text is taken in passages, so memory does not grow
with its length.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.byte_model import ByteModel, text_grams
from tessera.sources.tables import read_table

#: Every byte of a block has a gram, which takes some ten numbers of eight bytes.
BLOCK_BYTES = 2 << 20


def held_out(id: str, parts: int, part: int) -> Column:
    """True where the CRC-32 of the id as text leaves ``part`` over ``parts``."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % parts == part, F.lit(False))


#: Keys of texts and their offsets, one pair for each passage.
Keys = Iterator[tuple[np.ndarray, np.ndarray]]


def word_keys(block: ragged.Texts, most: int = BLOCK_BYTES) -> Keys:
    """Hashes of the words. A single text longer than ``most`` bytes is cut at
    white space."""
    size, at = int(block.offsets[-1]), 0
    while True:
        to = at + most if len(block.offsets) == 2 else size
        while to < size and not (space := ragged.SPACE[block.data[to : to + most]]).any():
            to += most
        to = to + int(space.argmax()) if to < size else size
        part = ragged.Texts(np.append(block.data[at:to], np.zeros(8, np.uint8)), np.minimum(block.offsets, to - at)) if to - at < size else block
        word = ragged.words(part)
        yield ragged.hashes(part.data, word.start, word.end).view(np.int64), word.first
        if to == size:
            return
        at = to


def gram_keys(block: ragged.Texts, order: int, most: int = BLOCK_BYTES) -> Keys:
    """The grams of ``text_grams``. A single text longer than ``most`` bytes is
    cut anywhere, and each passage still sees the bytes before it."""
    size = int(block.offsets[-1])
    if len(block.offsets) != 2 or size <= most:
        yield text_grams(block, order)
        return
    for at in range(0, size, most):
        before, to = min(at, order), min(at + most, size)
        part = np.append(block.data[at - before : to], np.zeros(8, np.uint8))
        gram, _ = text_grams(ragged.Texts(part, np.array([0, to - at + before])), order)
        gram = gram[before : None if to == size else -1]
        yield gram, np.array([0, len(gram)])


def count_keys(docs: DataFrame, cut: Callable[[ragged.Texts], Keys], block_bytes: int = BLOCK_BYTES, most: int = 1 << 21) -> DataFrame:
    """``class``, ``key`` and ``n``: how often each key occurs in the rows
    (``text``, ``class``) of each class, a null one being -1. ``cut`` gives the
    keys of lower-cased texts. A task adds up to ``most`` counts before it hands
    them on."""

    def merged(held: dict[int, list]) -> dict[int, list]:
        out = {}
        for k, parts in held.items():
            key, at = np.unique(np.concatenate([x for x, _ in parts]), return_inverse=True)
            out[k] = [(key, np.bincount(at, np.concatenate([n for _, n in parts]), len(key)).astype(np.int64))]
        return out

    def rows(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for k, [(key, n)] in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(key), k)), pa.array(key), pa.array(n)], ["class", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for block in ragged.blocks(batch, "text", block_bytes):
                of = block.column(1).fill_null(-1).to_numpy()
                for key, first in cut(ragged.texts(block.column(0), lower=True)):
                    own = np.repeat(of, np.diff(first))
                    for k in np.unique(of).tolist():
                        held.setdefault(k, []).append(np.unique(key[own == k], return_counts=True))
                    if sum(len(x) for parts in held.values() for x, _ in parts) > most:
                        held = merged(held)
                        if sum(len(x) for [(x, _)] in held.values()) > most // 2:
                            yield from rows(held)
                            held = {}
        yield from rows(merged(held))

    counted = docs.select("text", "class").mapInArrow(run, "class bigint, key bigint, n bigint")
    return counted.groupBy("class", "key").agg(F.sum("n").alias("n"))


def score_grams(grams: DataFrame, classes: int, order: int) -> DataFrame:
    """``hash``, ``times`` and ``log0``, ``log1``, ... of each gram: its count in
    all rows and its log10 probability in each class. ``grams`` is a table of
    ``count_keys``. Grams whose contexts end alike meet in one task, where the
    trie of the long contexts is whole. Contexts of up to two bytes, whose number
    is bounded by the alphabet, are counted apart and sent to every task."""
    short = min(order, 2)
    last = F.expr(f"key & {(1 << 8 * (short + 1)) - 1}L")
    table = grams.where("class >= 0").groupBy("class", last.alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    of, gram, n = (table[c].to_numpy() for c in ("class", "gram", "n"))
    low = grams.sparkSession.sparkContext.broadcast([ByteModel(np.full((of == k).sum(), short), gram[of == k], n[of == k], short) for k in range(classes)])
    logs = [f"log{k}" for k in range(classes)]

    def score(part: pa.Table) -> pa.RecordBatch:
        of, gram, n = (part[c].to_numpy() for c in ("class", "key", "n"))
        each, at = np.unique(gram, return_inverse=True)
        own = [of == k for k in range(classes)]
        models = [ByteModel(np.full(x.sum(), order), gram[x], n[x], order, m) for x, m in zip(own, low.value, strict=True)]
        times = np.bincount(at, n, len(each)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(gram_hashes(each)), pa.array(times), *[pa.array(m.score(each).astype(np.float32)) for m in models]], ["hash", "times", *logs])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) < 1 << 20:
                continue
            part = pa.Table.from_batches(held)
            ending = part["ending"].to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(ending, ending[-1]))
            if whole:
                yield score(part.slice(0, whole))
                held = part.slice(whole).to_batches()
        if held:
            yield score(pa.Table.from_batches(held))

    ending = F.expr(f"shiftright(key, 8) & {(1 << 8 * min(order, 3)) - 1}L")
    met = grams.withColumn("ending", ending).repartition("ending").sortWithinPartitions("ending")
    return met.mapInArrow(run, f"hash bigint, times bigint, {', '.join(f'{x} float' for x in logs)}")


def gram_hashes(gram: np.ndarray) -> np.ndarray:
    """Hashes of grams, for one table with those of words."""
    return ragged.mix(gram.view(np.uint64)).view(np.int64)


def commonest(scored: DataFrame, most: int) -> pa.Table:
    """The rows with the largest ``times``, up to ``most``. Rows are chosen by
    steps of an eighth of a power of two, so that no task has to sort them all."""
    step = F.floor(F.log2(F.col("times") + 1) * 8)
    left, least = most, None
    for x in sorted(scored.groupBy(step.alias("step")).count().collect(), reverse=True):
        left -= x["count"]
        if left < 0:
            break
        least = x.step
    return scored.where(step >= least if least is not None else F.lit(False)).toArrow().sort_by("hash")


def score_texts(
    docs: DataFrame,
    parts: int = 7,
    part: int = 2,
    order: int = 5,
    common: int = 1 << 23,
    passage: int = BLOCK_BYTES,
    text: str = "text",
    id: str = "doc_id",
    lang: str = "lang",
) -> DataFrame:
    """``id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score`` and ``score`` of every row.

    Texts are lower-cased (A-Z), and the end of a text counts as a token. The
    model learns from all rows but those for which ``held_out(id, parts, part)``
    holds. ``base_score`` takes each token by itself with one added to its
    count; ``score`` is the log10 probability of the mixture for all bytes of the
    text and its end, each after the ``order`` bytes before it. Every language of the
    rows learned from has a model of its own, and so has a null one. ``common``
    bounds the scores that are broadcast, over all languages, and ``passage`` the
    bytes of text that are taken at once; neither changes a result. A null text
    is empty and has only its end; repeated rows are scored each."""
    spark = docs.sparkSession
    learn = ~held_out(id, parts, part)
    sizes = docs.where(learn).groupBy(F.col(lang).alias("name")).count().orderBy(F.desc("count"), "name").collect()
    texts = [x["count"] for x in sizes] or [0]
    of_lang = F.when(F.lit(False), 0)
    for k, x in enumerate(sizes):
        of_lang = of_lang.when(F.col(lang).eqNullSafe(F.lit(x.name)), k)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), learn.alias("learn"), F.when(learn, of_lang).cast("long").alias("class"))

    words = count_keys(rows, lambda block: word_keys(block, passage), passage).groupBy(F.col("key").alias("hash")).agg(F.sum(F.when(F.col("class") >= 0, F.col("n")).otherwise(0)).alias("n"), F.sum("n").alias("times")).checkpoint()
    known = words.where("n > 0").agg(F.sum("n"), F.count("*")).first()
    total, kinds = (known[0] or 0) + sum(texts), known[1] + (sum(texts) > 0)
    base = float(np.log10(total + kinds + 1))
    grams = count_keys(rows, lambda block: gram_keys(block, order, passage), passage).checkpoint()
    share = np.log10(np.maximum(texts, 1) / max(sum(texts), 1))
    logs = [f"log{k}" for k in range(len(texts))]
    # Words add nothing to the byte models, and grams nothing to the counts of words.
    of_words = words.select("hash", "n", "times", *[F.lit(0).cast("float").alias(x) for x in logs])
    of_grams = score_grams(grams, len(texts), order).select("hash", F.lit(0).cast("long").alias("n"), "times", *logs)
    scored = of_words.unionByName(of_grams).checkpoint()
    top = commonest(scored, common // max(len(logs), 8))
    # The last row stands for whatever is not among the commonest.
    shared = spark.sparkContext.broadcast((top["hash"].to_numpy(), *(np.append(top[x].to_numpy(), 0) for x in ("n", *logs))))
    end_base = float(np.log10(sum(texts) + 1))

    def look_up(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, seen, *known_logs = shared.value
        block = ragged.texts(batch.column(2), lower=True)
        n, known, base = (np.zeros(batch.num_rows, t) for t in (np.int64, np.int64, float))
        of, left = np.zeros((len(logs), batch.num_rows)), []
        words = ((True, x, first) for x, first in word_keys(block, passage))
        grams = ((False, gram_hashes(x), first) for x, first in gram_keys(block, order, passage))
        for is_word, keys, first in itertools.chain(words, grams):
            kind, at = ragged.distinct(keys)
            wanted = keys[at]
            place = np.searchsorted(hashes, wanted)
            hit = place < len(hashes)
            hit[hit] = hashes[place[hit]] == wanted[hit]
            place[~hit] = len(hashes)
            if is_word:
                n += np.diff(first)
                known += ragged.sums((seen[place] > 0).astype(np.int64)[kind], first)
                base += ragged.sums(np.log10(seen[place] + 1.0)[kind], first)
            else:
                for total, x in zip(of, known_logs, strict=True):
                    total += ragged.sums(x[place].astype(float)[kind], first)
            # Others wait for the join, each once with its number in the passage.
            rest = np.flatnonzero(~hit[kind])
            key = np.repeat(np.arange(len(n)), np.diff(first))[rest] * max(len(at), 1) + kind[rest]
            pair, own = ragged.distinct(key)
            text, own = np.divmod(key[own], max(len(at), 1))
            left.append((text, wanted[own], np.bincount(pair, minlength=len(own))))
        text, *later = (np.concatenate(x) for x in zip(*left, strict=True))
        by_text = np.argsort(text, kind="stable")
        offsets = pa.array(np.searchsorted(text[by_text], np.arange(len(n) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[by_text].astype(np.int64))) for x in later]
        return pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(n + 1), pa.array(known + (sum(texts) > 0)), pa.array(base + end_base), *map(pa.array, of), *lists],
            ["id", "learn", "n_tokens", "n_known", "base", *logs, "hashes", "times"],
        )

    kind = docs.schema[id].dataType.simpleString()
    schema = f"id {kind}, learn boolean, n_tokens bigint, n_known bigint, base double, {', '.join(f'{x} double' for x in logs)}, hashes array<bigint>, times array<bigint>"
    found = ragged.map_blocks(rows.select("id", "learn", "text"), "text", look_up, schema, passage).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    own = ["id", "learn", "n_tokens", "n_known", "base", *logs]
    # One entry per text carries its own columns, the others only a hash.
    head = F.array(F.struct(F.lit(None).cast("long").alias("hash"), F.lit(None).cast("long").alias("times"), F.struct(*own).alias("own")))
    tail = F.transform(F.arrays_zip("hashes", "times"), lambda x: F.struct(x["hashes"].alias("hash"), x["times"].alias("times"), F.lit(None).cast(found.select(F.struct(*own).alias("o")).schema["o"].dataType).alias("own")))
    entries = found.select("row", F.inline(F.concat(head, tail)))
    later = scored.select(F.col("hash").alias("_hash"), F.col("n").alias("_n"), *[F.col(x).alias(f"_{x}") for x in logs])
    rest = entries.where("hash is not null").select("row", "hash", "times").join(later, F.col("hash") == F.col("_hash"))
    sums = rest.groupBy("row").agg(
        F.sum(F.when(F.col("_n") > 0, F.col("times")).otherwise(0)).alias("k"), F.sum(F.col("times") * F.log10(F.col("_n") + 1)).alias("b"), *[F.sum(F.col("times") * F.col(f"_{x}")).alias(f"_{x}") for x in logs]
    )
    heads = entries.where("hash is null").select("row", "own.*")

    def add(one: str, other: str) -> Column:
        return F.col(one) + F.coalesce(other, F.lit(0))

    each = F.array(*[add(x, f"_{x}") + float(p) for x, p in zip(logs, share, strict=True)])
    most = F.array_max(each)
    mixture = most + F.log10(F.aggregate(each, F.lit(0.0), lambda a, x: a + F.pow(F.lit(10.0), x - most)))
    return heads.join(sums, "row", "left").select(
        F.col("id").alias(id),
        (~F.col("learn")).alias("held_out"),
        "n_tokens",
        add("n_known", "k").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (add("base", "b") - F.col("n_tokens") * base).alias("base_score"),
        mixture.alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, one in seven of them held out."""
    return score_texts(read_table(spark, data_dir, "documents"))
