"""Orderings, top-k and positions.

* ``top_k`` sorts and limits in one ``TakeOrderedAndProject``: each task keeps
  its own k best rows and only those reach the final merge.
* ``top_k_per_group`` ranks within groups; the rank filter becomes a partial
  per-group limit in every map task, so only k rows per group and task are
  shuffled, however large one group is.
* ``with_position`` numbers a total order without moving the data to one
  task: a range-partitioned sort is written to the checkpoint directory, each
  partition is counted, and every row adds the count of the partitions before
  it (one small row per partition, broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of ``order``; ``order`` must break every tie that
    matters. With ``rank_col``, rows are numbered 1..k (on at most k rows)."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` best rows of every group, numbered 1..k in ``rank_col``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle: every map task sends at most k rows per group, so a
    group holding a third of the input is reduced where it is read and the
    final ranking sees at most ``k`` rows per group per task."""
    final = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    position_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based place of every row in ``order``, which must be a total
    order (a unique key as the last tie-breaker) so positions are stable.
    Range bounds come from Spark's sampling (at most a million sampled keys
    reach the driver), so a value shared by a third of the rows is still
    split by the remaining sort columns."""
    spark = df.sparkSession
    checkpoint_root(spark)
    # At least as many range partitions as input splits, so partitions stay
    # near the scan's split size however large the input is (adaptive
    # execution does not split range partitions).
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    n = partitions or max(int(configured) if configured.isdigit() else 200, df.rdd.getNumPartitions())
    ordered = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    # Materialise once so the range bounds, partition ids and row ids are
    # fixed; recomputing them could sample different bounds.
    fixed = ordered.checkpoint(eager=True)
    counts = fixed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row")
    )
    before = counts.withColumn(
        "_before",
        F.sum("_n").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("_part", "_first_row", F.coalesce("_before", F.lit(0)).alias("_before"))
    # One row per partition: a size bound known before the join.
    return (
        fixed.join(F.broadcast(before), "_part")
        .withColumn(position_col, F.col("_before") + F.col("_row") - F.col("_first_row") + 1)
        .drop("_part", "_row", "_first_row", "_before")
    )
