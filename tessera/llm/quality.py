"""Reject documents whose statistics are outliers among their peers.

Every text is reduced to a few shares, such as that of symbols or of repeated
words. For each language and source the minimum covariance determinant gives
the centre and spread of the most regular documents, however odd the others
are: each step keeps the share ``core`` of documents that lie closest and takes
mean and covariance of those. Of several starts the one that ends with the least
determinant counts. To the covariance comes the chance error that the shares of
a text of its length have, so a short text may differ more than a long one. A
document further from the centre than ``limit`` is rejected.

A step is one aggregation: documents are summed up by group and by distance
class, and the closest classes that hold the core are combined. So a source
with a third of all documents costs no task more than the others.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessera.llm import ragged
from tessera.operators.lookup import bounded_broadcast
from tessera.session import hold
from tessera.sources.tables import read_table

#: Bytes of text to count together: counting takes many times as much memory.
BLOCK_BYTES = 2 << 20
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["letters_per_word", "symbols", "capitals", "digits", "marks", "repeats"]
#: How many characters (for repeats: words) of a kind usually come together: a
#: number has many digits, a repeated line many words. A share is as uncertain as
#: that of a text so many times shorter whose characters come one by one.
RUNS = [1, 2, 2, 16, 2, 32]
#: Variance of the logarithm of a word's length.
WORD_LENGTH = 0.35
#: Variance that the closest three quarters of a normal sample keep in six dimensions.
CONSISTENCY = 0.68


def text_counts(block: ragged.Texts) -> dict[str, np.ndarray]:
    """The counts of every text: words, their characters, symbols, lines equal
    to an earlier line, and words in three-word windows that occur again."""
    data, offsets = block
    size = int(offsets[-1])
    raw = data[:size]
    word = ragged.words(block)
    n_words = np.diff(word.first)

    def total(mask: np.ndarray) -> np.ndarray:
        return ragged.sums(mask.astype(np.int32), offsets).astype(np.int64)

    chars = total((raw & 0xC0) != 0x80)
    out = {
        "n_words": n_words,
        "word_chars": chars - total(ragged.SPACE[raw]),
        "n_symbols": total(SYMBOLS[raw]),
        "capitals": total((raw >= 65) & (raw <= 90)),
        "digits": total((raw >= 48) & (raw <= 57)),
        "marks": total((raw >= 33) & (raw <= 47) | (raw >= 58) & (raw <= 64) | (raw >= 91) & (raw <= 96) | (raw >= 123) & (raw <= 126)),
    }

    # Lines with a word; every text ends a line.
    marks = np.zeros(size + 1, bool)
    marks[np.flatnonzero(raw == 10)] = True
    marks[offsets[1:]] = True
    end = np.flatnonzero(marks)
    start = np.concatenate(([0], end[:-1] + (end[:-1] < size) * (raw[np.minimum(end[:-1], size - 1)] == 10))) if size else end
    if size:
        # A text that starts where another one ends has no line feed to skip.
        start = np.maximum(start, offsets[np.searchsorted(offsets, end - (end > 0), "right") - 1])
    full = np.searchsorted(word.start, end) > np.searchsorted(word.start, start)
    start, end = start[full], end[full]
    text = np.searchsorted(offsets, start, "right") - 1
    key = ragged.mix(ragged.hashes(data, start, end) + text.astype(np.uint64))
    again = pd.Series(key).duplicated().to_numpy()
    out["n_dup_lines"] = np.bincount(text[again], minlength=len(n_words))

    text = np.repeat(np.arange(len(n_words)), n_words)
    hashed = ragged.hashes(data, word.start, word.end)
    covered = np.zeros(len(hashed), bool)
    if len(hashed) > 2:
        key = ragged.mix(ragged.mix(ragged.mix(hashed[:-2]) + hashed[1:-1]) + hashed[2:]) + text[2:].astype(np.uint64)
        inside = np.flatnonzero(text[:-2] == text[2:])
        twice = inside[pd.Series(ragged.mix(key[inside])).duplicated(keep=False).to_numpy()]
        for i in range(3):
            covered[twice + i] = True
    out["n_repeat_words"] = ragged.sums(covered.astype(np.int64), word.first)
    return out


def measured(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The counts of the texts, their transformed shares, and the variance of the
    shares' chance error."""
    c = text_counts(ragged.texts(column))
    chars, n = np.maximum(c["word_chars"], 1), np.maximum(c["n_words"], 1)
    share = [np.log(chars / n)] + [np.arcsin(np.sqrt(np.minimum(c[k] / chars, 1))) for k in ("n_symbols", "capitals", "digits", "marks")]
    share.append(np.arcsin(np.sqrt(c["n_repeat_words"] / n)))
    # The arcsine of a share's root varies by 1 / (4 n), whatever the share is.
    return c, np.stack(share, 1), np.stack([WORD_LENGTH / n, *[0.25 / chars] * 4, 0.25 / n], 1) * RUNS


def document_statistics(docs: DataFrame, text: str = "text", keys: tuple[str, ...] = ("doc_id", "lang", "source")) -> DataFrame:
    """The counts of every whole text, ``shares``, its transformed statistics, and
    ``noise``, the variance of their chance error. Null, empty and blank texts have counts of 0. The columns
    ``keys`` come with an underscore before their names."""
    at = keys.index(text) if text in keys else len(keys)

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        c, *found = measured(batch.column(at))
        each = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(SHARES))
        shares, noise = (pa.ListArray.from_arrays(each, pa.array(x.ravel())) for x in found)
        return pa.RecordBatch.from_arrays([*batch.columns[: len(keys)], *[pa.array(c[k].astype(np.int64)) for k in COUNTS], shares, noise], [*[f"_{k}" for k in keys], *COUNTS, "shares", "noise"])

    kinds = ", ".join(f"`_{k}` {docs.schema[k].dataType.simpleString()}" for k in keys)
    rows = docs.select(*[docs[k].alias(f"_{k}") for k in dict.fromkeys((*keys, text))])
    return ragged.map_blocks(rows, f"_{text}", count, f"{kinds}, {', '.join(f'{c} bigint' for c in COUNTS)}, shares array<double>, noise array<double>", BLOCK_BYTES)


def mahalanobis(shares: np.ndarray, noise: np.ndarray, centre: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """The distance of each row from its centre; covariances are row by row."""
    off = shares - centre
    spread = covariance.reshape(-1, len(SHARES), len(SHARES)) + noise[:, :, None] * np.eye(len(SHARES))
    return np.sqrt((off * np.linalg.solve(spread, off[..., None])[..., 0]).sum(1))


@F.pandas_udf(DoubleType())
def _distance(shares: pd.Series, noise: pd.Series, centre: pd.Series, covariance: pd.Series) -> pd.Series:
    return pd.Series(mahalanobis(*map(np.stack, (shares, noise, centre, covariance))) if len(shares) else [], dtype=float)


def robust_centres(stats: DataFrame, groups: tuple[str, ...], core: float = 0.75, steps: int = 4) -> DataFrame:
    """``centre`` and ``covariance`` (row by row) of each group. ``stats`` has
    the group columns, ``shares`` and ``noise``. A group of any size has a
    result: a single document is its own centre, without a spread."""
    p = len(SHARES)
    schema = ", ".join(f"`{g}` {stats.schema[g].dataType.simpleString()}" for g in groups) + ", start int, centre array<double>, covariance array<double>, size double"
    pairs = [(i, j) for i in range(p) for j in range(i, p)]

    def moments(rows: DataFrame, core: float) -> DataFrame:
        """Mean and covariance of the closest rows of each group and start."""

        def combine(classes: pd.DataFrame) -> pd.DataFrame:
            classes = classes.sort_values("near")
            n = classes["n"].to_numpy(float).cumsum()
            last = min(int(np.searchsorted(n, core * n[-1])), len(n) - 1)
            sums = classes.iloc[: last + 1].filter(regex="^[sqe][0-9]").sum() / n[last]
            mean, square = sums[[f"s{i}" for i in range(p)]].to_numpy(), np.zeros((p, p))
            for i, j in pairs:
                square[i, j] = square[j, i] = sums[f"q{i}_{j}"] - mean[i] * mean[j]
            # The core of a normal sample spreads less than the sample.
            square = square / (CONSISTENCY if core < 1 else 1)
            row = classes.iloc[[0]][[*groups, "start"]].copy()
            size = np.linalg.slogdet(square + np.diag(sums[[f"e{i}" for i in range(p)]]))[1]
            row["centre"], row["covariance"], row["size"] = [mean.tolist()], [square.ravel().tolist()], size
            return row

        x, e = F.col("shares"), F.col("noise")
        sums = [F.sum(x[i]).alias(f"s{i}") for i in range(p)] + [F.sum(x[i] * x[j]).alias(f"q{i}_{j}") for i, j in pairs] + [F.sum(e[i]).alias(f"e{i}") for i in range(p)]
        return hold(rows.groupBy(*groups, "start", "near").agg(F.count("*").alias("n"), *sums).groupBy(*groups, "start").applyInPandas(combine, schema))

    # One search starts from the medians, the other from mean and covariance of all.
    middle = stats.groupBy(*groups).agg(F.lit(0).alias("start"), F.array(*[F.percentile_approx(F.col("shares")[i], 0.5) for i in range(p)]).alias("centre"))
    middle = middle.withColumn("covariance", F.array_repeat(F.lit(0.0), p * p)).withColumn("size", F.lit(0.0))
    centres = hold(middle.unionByName(moments(stats.withColumn("start", F.lit(1)).withColumn("near", F.lit(0)), 1.0)))
    for _ in range(steps):
        far = _distance("shares", "noise", "centre", "covariance")
        centres = moments(_with_centres(stats, centres, groups).withColumn("near", F.floor(F.log2(far * far + 1e-3) * 8)), core)
    least = F.min_by(F.struct("centre", "covariance"), F.struct("size", "start")).alias("best")
    return centres.groupBy(*groups).agg(least).select(*groups, "best.*").checkpoint()


def _with_centres(stats: DataFrame, centres: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Every row with its group's centre, or with each start's; null where the
    group has none."""
    own = bounded_broadcast(centres.select(*[F.col(g).alias(f"_of_{g}") for g in groups], *[c for c in centres.columns if c not in (*groups, "size")]))
    same = F.lit(True)
    for g in groups:
        same &= stats[g].eqNullSafe(own[f"_of_{g}"])
    return stats.join(own, same, "left").drop(*[f"_of_{g}" for g in groups])


def _far() -> Column:
    """The distance from the centre; 0 for rows of a group without one."""
    none = F.array_repeat(F.lit(0.0), len(SHARES) ** 2)
    return _distance("shares", "noise", F.coalesce("centre", "shares"), F.coalesce("covariance", none))


def judge_quality(docs: DataFrame, text: str = "text", id: str = "doc_id", lang: str = "lang", source: str = "source", limit: float = 5.8) -> DataFrame:
    """``id``, the counts, ``base_failed``, ``kept`` and ``distance`` of every row.

    ``base_failed`` is true for fewer than 50 words, so for null and empty
    texts, and where over half of the words lie in repeated three-word
    windows. Other rows are kept if they lie within ``limit`` of the centre of
    their language and source. A null language or source is one like any
    other. Repeated rows are judged alike."""
    keys = (id, lang, source)
    stats = document_statistics(docs, text, keys).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).checkpoint()
    groups = (f"_{lang}", f"_{source}")
    centres = robust_centres(stats.where("not base_failed"), groups)
    far = F.col("distance")
    return _with_centres(stats, centres, groups).withColumn("distance", _far()).select(
        F.col(f"_{id}").alias(id), *COUNTS, "base_failed", (~F.col("base_failed") & (far <= limit)).alias("kept"), far, *[F.col("shares")[i].alias(s) for i, s in enumerate(SHARES)]
    )


def keep_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", limit: float = 5.8) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with all their
    columns. Statistics are taken once to find the centres and once more to
    judge each row where it is read, so no text is shuffled."""
    groups = (f"_{lang}", f"_{source}")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    stats = document_statistics(docs, text, (lang, source)).where(~failed).select(*groups, "shares", "noise").checkpoint()
    centres = robust_centres(stats, groups)
    rows = _with_centres(docs.select(*[docs[c].alias(f"_{c}") for c in docs.columns]), centres, groups)
    at, width = docs.columns.index(text), len(docs.columns)

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        c, shares, noise = measured(batch.column(at))
        # Where every row fails the base rule, the group has no centre.
        good = np.flatnonzero((c["n_words"] >= 50) & (100 * c["n_repeat_words"] <= 50 * c["n_words"]))
        centre, covariance = (batch.column(width + i).take(pa.array(good)).flatten().to_numpy().reshape(len(good), -1) for i in (0, 1))
        if len(good):
            good = good[mahalanobis(shares[good], noise[good], centre, covariance) <= limit]
        return pa.RecordBatch.from_arrays(batch.columns[:width], batch.schema.names[:width]).take(pa.array(good, pa.int64()))

    schema = ", ".join(f"`_{c}` {docs.schema[c].dataType.simpleString()}" for c in docs.columns)
    return ragged.map_blocks(rows, f"_{text}", judge, schema, BLOCK_BYTES).select(*[F.col(f"_{c}").alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether it is kept."""
    return judge_quality(read_table(spark, data_dir, "documents"))
