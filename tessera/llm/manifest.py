"""A Merkle manifest: one digest for a dataset, and a short proof for each row.

Rows are hashed to leaves, which form a tree for each group (such as a source);
the groups' roots form one more tree. On each level the children of a parent
are spread into one column for each slot. All columns together give the parent's
digest, and the columns without a child's own slot are its siblings. A row with
its siblings on every level leads to the root, so a change to any value shows
without reading the other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

FANOUT = 16
#: The documents' columns that a manifest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
_SIBLINGS = "array<struct<before: string, after: string>>"


def digest(value: Column) -> Column:
    return F.sha2(value.cast("binary"), 256)


def leaf_digest(values: Sequence[Column]) -> Column:
    """The digest of a row: each value as its length in UTF-8, a colon and the
    value, so that no two rows are written alike; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its ``tree`` in ``order``,
    and ``size``, the tree's number of rows. A tree of any size is spread over
    tasks: only the number of its rows in each of them is brought together."""
    fixed = (
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    )
    runs = fixed.groupBy("tree", "_part").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    starts = runs.select("tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("size"))
    return fixed.join(starts, ["tree", "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _slots(prefix: str = "s") -> list[str]:
    return [f"{prefix}{k}" for k in range(FANOUT)]


def parents(nodes: DataFrame, *kept: str) -> DataFrame:
    """One row for each parent of ``nodes`` (``tree``, ``place``, ``size``,
    ``digest``): its own ``place``, ``size`` and ``digest``, and its children in
    the columns ``s0``, ``s1``, ... with the columns ``kept``."""
    child = F.struct("digest", *kept)
    slot = F.col("place") % FANOUT
    spread = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place"), F.ceil(F.col("size") / FANOUT).alias("size")).agg(
        *[F.max(F.when(slot == k, child)).alias(s) for k, s in enumerate(_slots())]
    )
    return spread.withColumn("digest", digest(F.concat_ws("", *[f"{s}.digest" for s in _slots()])))


def _children(level: DataFrame, path: DataFrame, *kept: str) -> DataFrame:
    """Every child of ``level`` with its ``siblings`` up to the root: the slots
    before and after its own, and then the siblings of its parent."""
    names = [f"{s}.digest" for s in _slots()]
    each = [
        F.struct(
            (F.col("place") * FANOUT + k).alias("place"), F.col(f"{s}.digest").alias("digest"), *[F.col(f"{s}.{c}").alias(c) for c in kept],
            F.struct(F.concat_ws("", *names[:k]).alias("before"), F.concat_ws("", *names[k + 1 :]).alias("after")).alias("own"),
        )
        for k, s in enumerate(_slots())
    ]
    found = level.drop("digest", "size").join(path, ["tree", "place"])
    child = found.select("tree", "subroot", "siblings", F.explode(F.filter(F.array(*each), lambda c: c["digest"].isNotNull())).alias("child"))
    return child.select("tree", "subroot", "child.place", "child.digest", *[f"child.{c}" for c in kept], F.concat(F.array("child.own"), "siblings").alias("siblings"))


def _levels(nodes: DataFrame, *kept: str) -> list[DataFrame]:
    """The parents on every level, up to where each tree has one node. Those of
    the leaves hold the columns ``kept`` of their children."""
    levels: list[DataFrame] = []
    while not (more := nodes.where("size > 1")).isEmpty():
        nodes = parents(more, *(() if levels else kept)).checkpoint()
        levels.append(nodes)
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> list[DataFrame]:
    """The roots of the trees that end on each level, ``tree`` and ``digest``."""
    return [nodes.where("size = 1").select("tree", "digest") for nodes in (leaves, *levels)]


def _descend(leaves: DataFrame, levels: list[DataFrame], roots: DataFrame, *kept: str) -> DataFrame:
    """The leaves with ``subroot`` and ``siblings``. ``roots`` has the
    ``siblings`` of every tree's root; each level takes those of the trees that
    end there and of the children of the level above."""
    below = None
    for depth in range(len(levels), -1, -1):
        nodes = levels[depth - 1] if depth else leaves
        ended = nodes.where("size = 1").join(roots, "tree")
        names = ["tree", "subroot", "place", "digest", *([] if depth else kept), "siblings"]
        here = ended.withColumn("subroot", F.col("digest")).select(*names)
        here = here if below is None else here.unionByName(below.select(*names))
        if depth:
            below = _children(levels[depth - 1], here.select("tree", "place", "subroot", "siblings"), *(kept if depth == 1 else ()))
    return here


def build_manifest(rows: DataFrame, columns: Sequence[str] = COVERED, group: str = "source", id: str = "doc_id", keep: Sequence[str] = ()) -> DataFrame:
    """``id``, the columns ``keep``, ``leaf``, ``subroot`` (of the row's group),
    ``root`` (of the dataset) and ``siblings`` of every row: from the leaf
    to the root, the joined digests ``before`` and ``after`` the own one.

    Leaves ascend by ``id`` (null first, rows that repeat it by digest) and
    groups by their UTF-8 bytes (null first, a group like any other). Each 16
    neighbours have one parent, until one node remains; a group of one row has
    its leaf as root. Rows that repeat are leaves each. An empty table gives no
    row. ``keep`` may not name ``tree``, ``place``, ``size`` or ``digest``."""
    # A mark before each name keeps the null group apart and first.
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    kept = ("leaf_id", *keep)
    hashed = rows.select(tree.alias("tree"), F.col(id).alias("leaf_id"), leaf_digest([F.col(c) for c in columns]).alias("digest"), *keep)
    leaves = numbered(hashed.checkpoint(), ["leaf_id", "digest"]).checkpoint()
    levels = _levels(leaves, *kept)

    tops = None
    for ended in _tops(leaves, levels):
        tops = ended if tops is None else tops.unionByName(ended)
    groups = numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"]).checkpoint()
    above = _levels(groups, "group")
    whole = groups.select("tree", F.array().cast(_SIBLINGS).alias("siblings")).limit(1)
    roots = _descend(groups, above, whole, "group").select(F.col("group").alias("tree"), F.col("subroot").alias("root"), "siblings").checkpoint()

    placed = _descend(leaves, levels, roots.select("tree", "siblings"), *kept)
    root = roots.select("root").first()
    return placed.select(F.col("leaf_id").alias(id), *keep, F.col("digest").alias("leaf"), "subroot", F.lit(root and root[0]).cast("string").alias("root"), "siblings")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf leads to with its siblings."""
    return F.aggregate(siblings, leaf, lambda below, s: digest(F.concat(s["before"], below, s["after"])))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and a trial of it: the texts of about a
    fifth of them are put into lower case, which their proofs must show."""
    docs = read_table(spark, data_dir, "documents")
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = leaf_digest([lower if c == "text" else F.col(c) for c in COVERED])
    tried = docs.withColumn("tried", F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, altered))
    found = build_manifest(tried, keep=["tried"])
    proof = digest(F.array_join(F.transform("siblings", lambda s: F.concat(s["before"], s["after"])), ""))
    out = found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), fold(F.coalesce("tried", "leaf"), F.col("siblings")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
