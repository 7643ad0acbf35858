"""Link documents whose four-word shingles agree, by a join on prefixes.

Shingles are ordered by their hash. If two sets agree enough, at most k
shingles of either are missing from the other, so their first k + m shingles
share at least m. A document starts with m = 1. Where its prefix meets shingles
that very many documents have, looking them all up would cost too much: the
prefix is made longer, and with it the number of shared shingles that a
partner must show, until the rarer ones alone must lead to every partner.
Only pairs that show enough are compared in full.

Documents with equal sets are one class from the start, and pairs within a
group that is already connected are never compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import ragged
from tessera.llm.components import connected_components
from tessera.llm.near_copies import shingles
from tessera.operators.lookup import bounded_broadcast
from tessera.sources.tables import read_table

#: Shingles of a sample that rules out pairs before whole sets are compared.
SAMPLE = 64
#: Shingles by which documents made of common text are looked up.
LOOKED_UP = 8
#: How often a prefix is made longer, by k shingles each time.
LONGEST = 1


def _missing(n: Column, percent: int) -> Column:
    """The most shingles of a set of ``n`` that a partner can lack."""
    return F.floor(n * (100 - percent) / 100).cast("int")


def _agree(n: Column, m: Column, shared: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def prefixes(docs: DataFrame, percent: int, size: int, text: str, id: str) -> DataFrame:
    """``id``, ``n_shingles``, two sums that identify the set, and the ``least``
    shingles, as many as the longest prefix and the sample need."""

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, first = shingles(batch.column(1), size)
        n = np.diff(first)
        take = np.minimum(n, np.maximum(SAMPLE, (LONGEST + 1) * (n * (100 - percent) // 100) + 1))
        # 48 bits tell the shingles of any corpus apart well enough to find candidates.
        short = (key >> np.uint64(16)).astype(np.int64)
        least = [np.sort(short[a:b])[:t] for a, b, t in zip(first[:-1], first[1:], take, strict=True)]
        offsets = np.concatenate(([0], np.cumsum(take))).astype(np.int32)
        same = [pa.array(ragged.sums(ragged.mix(key + np.uint64(s)), first).view(np.int64)) for s in (1, 2)]
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(least) if len(least) else short))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), *same, lists], ["id", "n_shingles", "set_a", "set_b", "least"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(rows, "text", sketch, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, least array<bigint>")


def _of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of the given ids, which are written already."""
    return rows.join(bounded_broadcast(ids), "id", "left_semi")


def whole_sets(docs: DataFrame, ids: DataFrame, size: int, text: str, id: str) -> DataFrame:
    """``id`` and ``shingles`` of the documents that ``ids`` names."""

    def hash_all(batch: pa.RecordBatch) -> pa.RecordBatch:
        key, first = shingles(batch.column(1), size)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(key.view(np.int64)))], ["id", "shingles"])

    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    return ragged.map_blocks(_of(rows, ids), "text", hash_all, "id bigint, shingles array<bigint>")


def _meeting(entries: DataFrame) -> DataFrame:
    """The entries (``token``, ``id``) whose token several have, with their number ``n``."""
    return entries.join(entries.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), "token")


def _sides(pairs: DataFrame, rows: DataFrame, *columns: str) -> DataFrame:
    """Add the columns of ``a`` and of ``b`` to pairs, as ``<column>_a`` and ``<column>_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(rows.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def likely(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose samples allow that they agree. Sets that fit a sample are
    compared in full; otherwise the samples may share five standard errors
    less than they should, which rules out one true pair in millions."""
    both = _sides(pairs.select("a", "b"), sets.select("id", "n_shingles", F.slice("least", 1, SAMPLE).alias("sample")), "n_shingles", "sample")
    shared = F.size(F.array_intersect("sample_a", "sample_b"))
    share = 2 * percent / (100 + percent)  # of either set, if they are equally large
    least = int(SAMPLE * share - 5 * (SAMPLE * share * (1 - share)) ** 0.5)
    n, m = F.col("n_shingles_a"), F.col("n_shingles_b")
    whole = F.greatest(n, m) <= SAMPLE
    return both.where(F.when(whole, _agree(n, m, shared, percent)).otherwise((100 * F.least(n, m) >= percent * F.greatest(n, m)) & (shared >= least))).select("a", "b")


def _candidates(met: DataFrame, state: DataFrame, percent: int, common: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups, one of them settled, that share
    as many prefix shingles as they must. Only rare shingles are looked up, so
    a document meets at most ``common`` others by each; of the common ones
    two documents can share no more than either has."""
    rare = met.where(F.col("n") <= common).join(state, "id").select("token", F.struct("id", "n_shingles", "must", "common", "settled", "component").alias("x"))
    x, y = F.col("x"), F.col("y")
    smaller, larger = F.least(x["n_shingles"], y["n_shingles"]), F.greatest(x["n_shingles"], y["n_shingles"])
    pairs = rare.join(rare.withColumnRenamed("x", "y"), "token").where((x["id"] < y["id"]) & (x["component"] != y["component"]) & (x["settled"] | y["settled"]) & (100 * smaller >= percent * larger))
    need = F.least(x["must"], y["must"]) - F.least(x["common"], y["common"])
    shared = pairs.select(x["id"].alias("a"), y["id"].alias("b"), need.alias("need")).groupBy("a", "b").agg(F.count("*").alias("shared"), F.max("need").alias("need"))
    return shared.where(F.col("shared") >= F.col("need")).select("a", "b")


def _component_of(ids: DataFrame, links: DataFrame) -> DataFrame:
    """``ids`` with the ``component`` that the links put each in."""
    return ids.join(connected_components(links), F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id")).drop("node")


def join_similar(docs: DataFrame, percent: int = 85, size: int = 4, common: int = 32, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` (least id that links lead to,
    its own included) of every row.

    Two documents are linked if 100 times the shingles they share is at least
    ``percent`` times those of either. Words are compared with A-Z in lower
    case; a text with fewer than ``size`` words has its whole sequence as its
    only shingle, and one without words is linked with nothing. A row with a
    null id is linked with nothing and has a null component. Rows that repeat an
    id are one document with the shingles of either. Other columns are ignored.

    A shingle is common if more than ``common`` of the documents that are still
    searched have it; that changes the cost, not the result."""

    def confirm(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct().checkpoint()
        both = _sides(pairs, whole_sets(docs, ids, size, text, id), "shingles")
        n, m = F.size("shingles_a"), F.size("shingles_b")
        return both.where(_agree(n, m, F.size(F.array_intersect("shingles_a", "shingles_b")), percent)).select("a", "b").distinct().checkpoint()

    sketch = prefixes(docs, percent, size, text, id).checkpoint()
    own = ["n_shingles", "set_a", "set_b"]
    classes = sketch.where("n_shingles > 0 and id is not null").groupBy(*own).agg(F.min("id").alias("id")).checkpoint()
    sets = _of(sketch.select("id", "n_shingles", "least"), classes.select("id"))

    k = _missing(F.col("n_shingles"), percent)
    met = _meeting(sets.select("id", F.explode(F.slice("least", F.lit(1), k + 1)).alias("token"))).checkpoint()

    # Most of a group is connected by its most central document, which shares the most shingles with the most others.
    weight = met.groupBy("id").agg(F.sum("n").alias("weight"))
    centre = met.join(weight, "id").groupBy("token").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("b"))
    tried = met.join(centre, "token").where("id <> b").groupBy(F.col("id").alias("a"), "b").agg(F.count("*").alias("shared"))
    tried = tried.join(classes.select(F.col("id").alias("a"), "n_shingles"), "a").where(F.col("shared") > k / 2)
    links = confirm(likely(tried, sets, percent).checkpoint())

    searched = _component_of(classes.select("id", "n_shingles"), links).checkpoint()
    found = None
    for longer in range(LONGEST + 1):
        if longer:
            more = _of(sets, searched.select("id"))
            met = _meeting(more.select("id", F.explode(F.slice("least", F.lit(1), (longer + 1) * k + 1)).alias("token"))).checkpoint()
        # The least partner has the shortest prefix, and must share the fewest.
        smallest = F.ceil(F.col("n_shingles") * percent / 100)
        costly = met.where(F.col("n") > common).groupBy("id").agg(F.count("*").alias("common"))
        state = searched.join(costly, "id", "left").fillna(0, ["common"]).withColumn("must", 1 + longer * k)
        state = state.withColumn("settled", F.col("common") < 1 + longer * _missing(smallest, percent)).checkpoint()
        pairs = likely(_candidates(met, state, percent, common), sets, percent).checkpoint()
        found = pairs if found is None else found.unionByName(pairs)
        searched = state.where("not settled").select("id", "n_shingles", "component").checkpoint()
    links = links.unionByName(confirm(found)).unionByName(_among_common(docs, sets, searched, percent, size, text, id))

    grouped = _component_of(classes, links).select(*[F.col(c).alias(f"_{c}") for c in own], F.col("component").alias("component_id"))
    same = F.col("id").isNotNull() & (F.col("n_shingles") == F.col("_n_shingles")) & (F.col("set_a") == F.col("_set_a")) & (F.col("set_b") == F.col("_set_b"))
    return sketch.select("id", *own).join(grouped, same, "left").select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _among_common(docs: DataFrame, sets: DataFrame, searched: DataFrame, percent: int, size: int, text: str, id: str) -> DataFrame:
    """Links that join different groups of documents made of common shingles.
    Each is looked up by its very first shingles, of which two that agree share
    at least one but for one pair in many millions. Whole sets are compared
    where they meet, so that pairs that are merely alike go nowhere."""
    first = _of(sets, searched.select("id")).select("id", F.explode(F.slice("least", 1, LOOKED_UP)).alias("token")).join(searched, "id")
    met = first.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("n")).where("x <> y")
    first = first.join(met.select("token", "n"), "token").select("token", "n", "id", "component").checkpoint()
    whole = whole_sets(docs, first.select("id").distinct().checkpoint(), size, text, id)
    return compare_groups(first.join(whole, "id"), percent).distinct().checkpoint()


def compare_groups(rows: DataFrame, percent: int, block: int = 1024) -> DataFrame:
    """Links ``a``, ``b`` that join the components of each ``token``'s rows
    (``n`` of them, with ``id``, ``component`` and ``shingles``) as far as its
    sets agree. Many rows are dealt into parts, and every two parts are compared
    in a group of their own."""
    parts = F.ceil(F.col("n") / block).cast("int")
    own = rows.withColumn("own", F.pmod(F.xxhash64("id"), parts).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    dealt = own.select("token", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component", "shingles")

    def compare(group: pa.Table) -> pa.Table:
        ids, label = group["id"].to_numpy(), pd.factorize(group["component"].to_numpy())[0]
        sets = group["shingles"].combine_chunks()
        size = sets.value_lengths().to_numpy()
        agree = 100 * (shared := _shared(sets.flatten().to_numpy(), size)) >= percent * (size[:, None] + size - shared)
        links = []
        for i in range(len(ids)):
            near = np.flatnonzero(agree[i] & (label != label[i]))
            for k in near[np.unique(label[near], return_index=True)[1]]:
                links.append((ids[i], ids[k]))
                label[label == label[k]] = label[i]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return dealt.groupBy("token", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def _shared(shingles: np.ndarray, size: np.ndarray, together: int = 4096) -> np.ndarray:
    """How many shingles every two sets share, by products of matrices that say
    which set has which shingle."""
    code, kinds = pd.factorize(shingles)
    often = np.bincount(code, minlength=len(kinds)) > 1
    of, column = np.repeat(np.arange(len(size)), size)[often[code]], (np.cumsum(often) - 1)[code[often[code]]]
    order = np.argsort(column, kind="stable")
    of, column = of[order], column[order]
    shared = np.zeros((len(size), len(size)), np.float32)
    for start in range(0, int(often.sum()), together):
        at, to = np.searchsorted(column, (start, start + together))
        has = np.zeros((len(size), together), np.float32)
        has[of[at:to], column[at:to] - start] = 1
        shared += has @ has.T
    return shared


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return join_similar(read_table(spark, data_dir, "documents"))
