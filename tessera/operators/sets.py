"""Set algebra over item columns, with the semantics of distributed bags.

* ``union_all`` keeps every row; ``union_distinct`` and ``intersect`` return
  each item once; null equals null throughout.
* ``subtract`` drops every copy of an item the other side holds and keeps the
  duplicates of the rest (a null-safe left anti join, not EXCEPT or EXCEPT ALL).
* ``recommend_missing`` finds, per cohort, the items every other member holds
  and one member lacks, using aggregates only: when an item has n-1 of n
  holders, the one who lacks it is (sum of member ids) - (sum of holder ids),
  so no user-by-item pairs are ever built.
* ``pair_overlap`` counts shared items for every ordered pair of members. Items
  are first grouped by their exact set of holders, so pair rows are made per
  distinct holder set, not per item.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import top_k_per_group


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Every row of both inputs, duplicates kept (columns matched by name)."""
    return a.unionByName(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of either input, each once; null is one value."""
    return a.unionByName(b).distinct()


def intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs; nulls compare equal."""
    return a.intersect(b)


def subtract(a: DataFrame, b: DataFrame, on: str) -> DataFrame:
    """Rows of ``a`` whose ``on`` value is absent from ``b`` (null matches
    null); all copies of a matched value go, unmatched duplicates stay."""
    right = b.select(F.col(on).alias("_other")).distinct()
    return a.join(right, a[on].eqNullSafe(right["_other"]), "left_anti")


def exclusive_items(a: DataFrame, b: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """Rows only ``a`` holds and rows only ``b`` holds, as two frames."""
    return subtract(a, b, on), subtract(b, a, on)


def _holdings(df: DataFrame, group: str, member: str, item: str) -> DataFrame:
    return df.where(F.col(item).isNotNull()).select(group, member, item).distinct()


def recommend_missing(df: DataFrame, group: str, member: str, item: str) -> DataFrame:
    """One row (group, member, item) for each item that all other members of
    the group hold and ``member`` lacks; groups need at least two members.
    Members are all ids with a row in the group, even with only null items."""
    members = (
        df.select(group, member)
        .distinct()
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("_members"),
            F.sum(F.col(member).cast("decimal(38,0)")).alias("_member_sum"),
        )
        .where(F.col("_members") >= 2)
    )
    held = (
        _holdings(df, group, member, item)
        .groupBy(group, item)
        .agg(
            F.count(F.lit(1)).alias("_holders"),
            F.sum(F.col(member).cast("decimal(38,0)")).alias("_holder_sum"),
        )
    )
    return (
        held.join(members, group)
        .where(F.col("_holders") == F.col("_members") - 1)
        .select(
            group,
            (F.col("_member_sum") - F.col("_holder_sum")).cast("bigint").alias(member),
            item,
        )
    )


def pair_overlap(
    df: DataFrame, group: str, member: str, item: str, left: str = "user_a", right: str = "user_b"
) -> DataFrame:
    """For every ordered pair of different members of a group: ``shared``
    items both hold and ``only_a`` items the first holds and the second lacks.
    Null items are ignored; items are distinct per member."""
    holdings = _holdings(df, group, member, item)
    holder_sets = (
        holdings.groupBy(group, item)
        .agg(F.array_sort(F.collect_list(member)).alias("_holders"))
        .groupBy(group, "_holders")
        .agg(F.count(F.lit(1)).alias("_items"))
    )
    shared = (
        holder_sets.where(F.size("_holders") >= 2)
        .select(group, "_items", F.explode("_holders").alias(left), "_holders")
        .select(group, "_items", left, F.explode("_holders").alias(right))
        .where(F.col(left) != F.col(right))
        .groupBy(group, left, right)
        .agg(F.sum("_items").alias("shared"))
    )
    item_counts = holdings.groupBy(group, member).agg(F.count(F.lit(1)).alias("_own"))
    members = df.select(group, member).distinct()
    pairs = (
        members.withColumnRenamed(member, left)
        .join(members.withColumnRenamed(member, right), group)
        .where(F.col(left) != F.col(right))
    )
    return (
        pairs.join(shared, [group, left, right], "left")
        .join(item_counts.withColumnRenamed(member, left), [group, left], "left")
        .select(
            group,
            left,
            right,
            F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared"),
            (F.coalesce("_own", F.lit(0)) - F.coalesce("shared", F.lit(0))).cast("bigint").alias("only_a"),
        )
    )


def shared_members(df: DataFrame, item: str, member: str, together: int = 256) -> DataFrame:
    """``item``, ``other`` and ``shared`` (members of both) for every two items
    with a common member, in both directions. ``df`` has no nulls or repeats.

    Members with the same items are counted as one with a weight. The items of a
    member with more than ``together`` are dealt into parts, so that its pairs
    are made and summed up by many tasks."""
    own = df.groupBy(F.col(member).alias("m")).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.xxhash64(F.lit(seed), item).cast("decimal(38,0)")).alias(f"_set{seed}") for seed in (1, 2)]
    )
    alike = own.groupBy("n", "_set1", "_set2").agg(F.min("m").alias("m"), F.count(F.lit(1)).alias("weight")).where("n > 1")
    held = df.join(alike.select("m", "n", "weight"), F.col(member) == F.col("m")).select("m", "weight", F.ceil(F.col("n") / together).cast("int").alias("parts"), F.col(item).alias("item"))
    dealt = held.withColumn("part", F.pmod(F.xxhash64("item"), "parts").cast("int"))
    every = held.select("m", F.col("item").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    pairs = dealt.join(every, ["m", "part"]).where(F.col("item") != F.col("other"))
    return pairs.groupBy("item", "other").agg(F.sum("weight").alias("shared"))


def most_similar(df: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """Per item the ``k`` others with the greatest ``similarity``: members of
    both over members of either. Ties go to the lesser name. Null items are
    ignored and repeated rows count once."""
    held = df.where(F.col(item).isNotNull()).select(item, member).distinct()
    sizes = held.groupBy(F.col(item).alias("item")).agg(F.count(F.lit(1)).alias("n"))
    pairs = shared_members(held, item, member).join(sizes, "item").join(sizes.select(F.col("item").alias("other"), F.col("n").alias("m")), "other")
    rated = pairs.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("m") - F.col("shared")))
    return top_k_per_group(rated, ["item"], [F.desc("similarity"), F.asc("other")], k).select("item", "rank", "other", "shared", "similarity")


def frequent_sets(df: DataFrame, item: str, member: str, percent: int, least: int = 2) -> DataFrame:
    """``items`` (ascending), ``members`` and ``share`` of every set of items that
    ``percent`` of all members, and at least ``least``, hold in full.

    Members are all ids with a row, even with only null items. Items that too few
    hold are left out before members are reduced to lists. Each of the others is
    held by ``percent`` of the members, so there are at most 100 / ``percent``
    times as many of them as a member holds on average, however large the table."""
    people = df.select(member).distinct().count()
    needed = max(least, -(-people * percent // 100))
    held = df.where(F.col(item).isNotNull()).select(member, item).distinct()
    common = held.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= needed).select(item)
    lists = held.join(common, item).groupBy(member).agg(F.collect_list(item).alias("items")).select("items").checkpoint()
    listed = lists.count()
    if listed < needed:
        return df.sparkSession.createDataFrame([], f"items array<{df.schema[item].dataType.simpleString()}>, members bigint, share double")
    # Half a member less than needed, so that rounding cannot ask for one more.
    found = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / listed).fit(lists).freqItemsets
    return found.select(F.array_sort("items").alias("items"), F.col("freq").alias("members"), (F.col("freq") / people).alias("share"))
