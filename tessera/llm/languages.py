"""Label the words of texts, which may switch languages, with a linear-chain
conditional random field.

A word's features are its byte n-grams, those that touch its start or end as
affixes, and its entry in a lexicon of words seen in training. Weights for
these and for moving from one language to the next are learned together from
spans that switch between documents. Forward-backward gives each word the
probability of every language; a document's language is the one that its words
with letters hold most of.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.byte_model import frames
from tessera.llm.text_scores import held_out
from tessera.operators.lookup import bounded_broadcast
from tessera.sources.tables import read_table

#: Longest n-gram in bytes, and binary digits of the number of weights.
GRAM, WEIGHTS = 4, 18
#: Longest run of words that is decoded word by word.
PASSAGE = 1024
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True


class Field(NamedTuple):
    """``weights[k]`` holds language k's weight of each feature, ``moves[j, k]``
    the score of language k after language j."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def word_features(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers, the word of each, and one over each word's number of them."""
    gram, before, first = frames(data, start, end, GRAM - 1)
    word = np.repeat(np.arange(len(start)), end - start + 1)
    keys, of = [ragged.hashes(data, start, end)], [np.arange(len(start))]
    for n in range(1, GRAM + 1):
        there = before >= n - 1
        keys.append((gram[there] & ((1 << 8 * n) - 1)).astype(np.uint64) * np.uint64(8) + np.uint64(n))
        of.append(word[there])
    of = np.concatenate(of)
    number = (ragged.mix(np.concatenate(keys)) >> np.uint64(64 - WEIGHTS)).astype(np.int64)
    return number, of, 1 / np.sqrt(np.maximum(np.bincount(of, minlength=len(start)), 1))


def word_scores(field: Field, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    number, of, scale = word_features(data, start, end)
    return np.stack([np.bincount(of, w[number], len(start)) * scale for w in field.weights], 1) if len(start) else np.zeros((0, len(field.weights)))


def _ends(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of up to ``length`` words: their offsets, and whether each is the
    first and the last of its chain."""
    size = np.diff(first)
    count = -(-size // length)
    chain = np.repeat(np.arange(len(size)), count)
    number = np.arange(len(chain)) - np.repeat(np.cumsum(count) - count, count)
    return np.append(first[chain] + number * length, first[-1]), number == 0, number == count[chain] - 1


def _links(local: np.ndarray, first: np.ndarray, step: np.ndarray, opens: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each passage say about its first and last
    label. Long passages are summed up as one matrix each, all of them together,
    so only the passages are gone through one after another."""
    before, after = np.ones((len(opens), len(step))), np.ones((len(opens), len(step)))
    long = np.flatnonzero(~(opens & closes))
    if not len(long):
        return before, after
    size, through = np.diff(first)[long], np.repeat(np.eye(len(step))[None], len(long), 0)
    for t in range(int(size.max())):
        on = np.flatnonzero(size > t)
        now = (through[on] if t == 0 else through[on] @ step) * local[first[long[on]] + t][:, None]
        through[on] = now / now.sum((1, 2), keepdims=True)
    whole = dict(zip(long.tolist(), through, strict=True))
    for i in long[~opens[long]]:
        now = before[i - 1] @ whole[i - 1] @ step
        before[i] = now / now.sum()
    for i in long[~closes[long]][::-1]:
        now = step @ whole[i + 1] @ after[i + 1]
        after[i] = now / now.sum()
    return before, after


def forward_backward(scores: np.ndarray, first: np.ndarray, moves: np.ndarray, length: int = PASSAGE) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every label for every word, and a row for each word
    from which ``expected_moves`` gets those of two neighbours. ``scores`` has a
    row per word and the words of chain i are ``first[i]`` to ``first[i + 1]``.

    Passages of ``length`` words advance together, the longest ones first in
    order, so those still running are always the leading ones. The result is that
    of whole chains, whatever the length."""
    local, step = np.exp(scores - scores.max(1, keepdims=True)), np.exp(moves - moves.max())
    first, opens, closes = _ends(first, length)
    before, after = _links(local, first, step, opens, closes)
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    begin, size = first[:-1][order], size[order]
    steps = int(size.max(initial=0))
    running = np.searchsorted(-size, -np.arange(steps), "left")  # passages longer than t
    ahead, behind = np.empty_like(local), np.empty_like(local)
    for t in range(steps):
        at = begin[: running[t]] + t
        now = (before[order[: len(at)]] if t == 0 else ahead[at - 1] @ step) * local[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in reversed(range(steps)):
        at = begin[: running[t]] + t
        on = at[: running[t + 1]] if t + 1 < steps else at[:0]
        behind[at[len(on) :]] = after[order[len(on) : len(at)]]
        if len(on):
            now = (behind[on + 1] * local[on + 1]) @ step.T
            behind[on] = now / now.sum(1, keepdims=True)
    both = ahead * behind
    return both / both.sum(1, keepdims=True), np.stack((ahead, behind * local), 1)


def expected_moves(passed: np.ndarray, at: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each other one, over the words
    ``at`` and their successors. ``passed`` comes from ``forward_backward``."""
    pair = passed[at, 0][:, :, None] * np.exp(moves - moves.max()) * passed[at + 1, 1][:, None, :]
    return (pair / pair.sum((1, 2), keepdims=True)).sum(0)


def training_spans(docs: DataFrame, per_language: int, spans: int, words: int, text: str, id: str, lang: str) -> DataFrame:
    """``lang`` and ``span`` (``words`` words) from ``per_language`` documents of
    each language, taken evenly from all over their texts. The sample is the
    same in every run. Of a frequent language, only documents with a low draw are
    ranked: some more than wanted, by a margin of six standard errors."""
    draw = F.shiftrightunsigned(F.xxhash64(F.col(id), F.octet_length(text)), 11) * F.lit(2.0**-53)
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(id).alias("id"), F.col(lang).alias("lang"), F.col(text).alias("text"), draw.alias("draw"))
    enough = per_language + 6 * per_language**0.5 + 20
    limits = bounded_broadcast(rows.groupBy("lang").agg((enough / F.count("*")).alias("limit")).checkpoint())
    drawn = Window.partitionBy("lang").orderBy("draw", "id")
    few = rows.join(limits, "lang").where("draw < limit").withColumn("n", F.row_number().over(drawn)).where(F.col("n") <= per_language)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = ragged.texts(batch.column(1), lower=True)
        word, raw, out = ragged.words(block), block.data.tobytes(), ([], [])
        for i, lang in enumerate(batch.column(0).to_pylist()):
            a, b = int(word.first[i]), int(word.first[i + 1])
            for at in sorted({int(x) for x in np.linspace(a, max(a, b - words), spans)}):
                if at < b:
                    out[0].append(lang)
                    out[1].append(raw[word.start[at] : word.end[min(at + words, b) - 1]].decode())
        return pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string())], ["lang", "span"])

    return ragged.map_blocks(few.select("lang", "text"), "text", cut, "lang string, span string")


def learn_field(spans: list[tuple[str, str]], rounds: int = 40, rate: float = 0.5, seed: int = 3) -> Field:
    """Fit the field to labelled spans by gradient ascent on the likelihood of
    their labels. Spans are joined in random pairs, so that labels switch."""
    languages = sorted({lang for lang, _ in spans})
    n = len(languages)
    field = Field(languages, np.zeros((n, 1 << WEIGHTS)), np.zeros((n, n)))
    if n < 2:
        return field
    order = np.random.default_rng(seed).permutation(len(spans))
    block = ragged.texts(pa.array([spans[i][1] for i in order], pa.string()))
    word = ragged.words(block)
    label = np.repeat(np.array([languages.index(spans[i][0]) for i in order]), np.diff(word.first))
    chain = np.unique(np.append(word.first[::2], word.first[-1]))
    kind, at = ragged.distinct(ragged.hashes(block.data, word.start, word.end))
    number, of, scale = word_features(block.data, word.start[at], word.end[at])
    gold = np.zeros((len(label), n))
    gold[np.arange(len(label)), label] = 1
    inner = np.setdiff1d(np.arange(len(label) - 1), chain[1:-1] - 1)
    sums = [np.full_like(field.weights, 1e-3), np.full_like(field.moves, 1e-3)]
    for _ in range(rounds):
        scores = np.stack([np.bincount(of, w[number], len(at)) * scale for w in field.weights], 1)[kind]
        found, passed = forward_backward(scores, chain, field.moves)
        missing = gold - found
        per_kind = np.stack([np.bincount(kind, missing[:, k], len(at)) * scale for k in range(n)], 1)
        up = np.stack([np.bincount(number, per_kind[of, k], 1 << WEIGHTS) for k in range(n)])
        move = gold[inner].T @ gold[inner + 1] - expected_moves(passed, inner, field.moves)
        for weights, gradient, total in zip((field.weights, field.moves), (up, move), sums, strict=True):
            total += gradient**2
            weights += rate * gradient / np.sqrt(total)
    return field


def predict_languages(docs: DataFrame, field: Field, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` (mean probability of that language over
    words with letters) and ``n_switches`` (neighbouring words labelled
    differently) of every row. Null texts, texts without letters, and all texts
    if no language was learned, are ``und`` with a score of 0. Repeated rows are
    labelled each."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    names = [*field.languages, "und"]

    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        block = ragged.texts(batch.column(1))
        word, lower = ragged.words(block), ragged.LOWER[block.data]
        n, count = len(shared.value.languages), np.diff(word.first)
        kind, at = ragged.distinct(ragged.hashes(lower, word.start, word.end))
        letters = np.add.reduceat(np.append(_LETTERS[block.data], False).astype(np.int32), np.stack([word.start[at], word.end[at]], 1).ravel())[::2] > 0 if len(at) else np.zeros(0, bool)
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, block.data[word.start[at[i]] : word.end[at[i]]].tobytes().decode()))
        if not n or not len(kind):
            best, score, switches = np.full(len(count), n), np.zeros(len(count)), np.zeros(len(count), np.int64)
        else:
            inside = np.arange(len(kind)) - np.repeat(word.first[:-1], count)
            scores = word_scores(shared.value, lower, word.start[at], word.end[at])[kind]
            found, _ = forward_backward(scores, np.unique(word.first), shared.value.moves)
            held = np.stack([ragged.sums(found[:, k] * letters[kind], word.first) for k in range(n)], 1)
            lettered = ragged.sums(letters[kind].astype(np.int64), word.first)
            best = np.where(lettered > 0, held.argmax(1), n)
            score = np.where(lettered > 0, np.clip(held.max(1) / np.maximum(lettered, 1), 0, 1), 0.0)
            own = found.argmax(1)
            switches = ragged.sums((np.append(False, own[1:] != own[:-1]) & (inside > 0)).astype(np.int64), word.first)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([names[i] for i in best], pa.string()), pa.array(score), pa.array(switches)], ["id", "lang_pred", "score", "n_switches"])

    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", label, f"id {kind}, lang_pred string, score double, n_switches bigint").withColumnRenamed("id", id)


def identify_languages(
    docs: DataFrame, parts: int = 3, part: int = 1, per_language: int = 500, spans: int = 4, words: int = 16, text: str = "text", id: str = "doc_id", lang: str = "lang"
) -> DataFrame:
    """The columns of ``predict_languages`` after ``held_out``. The field is
    fitted to a bounded sample: ``spans`` spans of ``words`` words from
    ``per_language`` documents of each value of ``lang`` among the rows that are
    not held out (``held_out(id, parts, part)``)."""
    out = held_out(id, parts, part)
    sample = training_spans(docs.where(~out), per_language, spans, words, text, id, lang)
    field = learn_field([tuple(x) for x in sample.orderBy("lang", "span").collect()])
    return predict_languages(docs, field, text, id).select(id, out.alias("held_out"), "lang_pred", "score", "n_switches")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_table(spark, data_dir, "documents"))
