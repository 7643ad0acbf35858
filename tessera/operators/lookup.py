"""Dimension lookups.

``latest_per_key`` reduces a dimension to one value per key without bringing
it to the driver. ``strict_lookup`` enriches a fact table from such a
dimension with a left join and fails the job on a missing or null key, instead
of silently dropping (inner join) or multiplying (duplicate keys) rows.

``value_as_of`` looks up the value that a key had at a given time.

The dimension is broadcast only after its row count is checked against
``broadcast_limit``; a larger one goes through an ordinary shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 1_000_000


def latest_per_key(
    df: DataFrame, key: str, value: str, order: Sequence[str]
) -> DataFrame:
    """One row per ``key`` with the ``value`` of its greatest ``order``; among
    rows tied on ``order`` the greatest value wins.

    With a single order column the latest order per key is a hash aggregate,
    joined back to keep only the latest rows, whose ties are then resolved;
    the whole dimension is never sorted. Several order columns are compared
    as one struct."""
    if len(order) == 1:
        (o,) = order
        latest = df.groupBy(key).agg(F.max(o).alias("_latest")).withColumnRenamed(key, "_key")
        rows = df.select(key, o, value)
        # Null-safe: a null key is one group, and an all-null order keeps its rows.
        match = rows[key].eqNullSafe(latest["_key"]) & rows[o].eqNullSafe(latest["_latest"])
        return rows.join(latest, match, "left_semi").groupBy(key).agg(F.max(value).alias(value))
    best = F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v")))
    return df.groupBy(key).agg(best["_v"].alias(value))


def fits_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when the frame has at most ``limit`` rows (reads at most limit+1)."""
    return dim.limit(limit + 1).count() <= limit


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Hint a broadcast when the frame has at most ``limit`` rows; otherwise
    return it unchanged so the planner shuffles both sides."""
    return F.broadcast(dim) if fits_broadcast(dim, limit) else dim


def strict_lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    value: str,
    missing_message: str = "lookup failed: unknown or null key",
    broadcast_limit: int = BROADCAST_ROW_LIMIT,
    dim_is_small: bool | None = None,
) -> DataFrame:
    """Left-join ``dim[value]`` onto ``facts`` by ``key`` and raise a job
    error for any row whose key is null or absent from ``dim``. ``dim`` must
    hold one row per key (see ``latest_per_key``). ``dim_is_small`` skips the
    size check when the caller has already made it."""
    marked = dim.select(F.col(key).alias("_dim_key"), F.col(value).alias("_dim_value"), F.lit(True).alias("_found"))
    if dim_is_small is None:
        side = bounded_broadcast(marked, broadcast_limit)
    else:
        side = F.broadcast(marked) if dim_is_small else marked
    joined = facts.join(side, facts[key] == F.col("_dim_key"), "left")
    checked: Column = F.when(
        F.col("_found").isNull(),
        F.raise_error(F.concat(F.lit(missing_message + ": "), F.coalesce(facts[key], F.lit("null")))),
    ).otherwise(F.col("_dim_value"))
    return joined.withColumn(value, checked).drop("_dim_key", "_dim_value", "_found")


def value_as_of(facts: DataFrame, dim: DataFrame, key: str, time: str, value: str, since: str) -> DataFrame:
    """Add the ``value`` that the ``key`` of each row had at its ``time``: the one
    of the key's latest ``dim`` row whose ``since`` is not later. It is null where
    the key is null or unknown, or its first value is later. Rows of ``dim`` that
    agree in key and ``since`` are copies.

    Each value gets the time at which the next one replaces it, so that a row of
    ``facts`` meets one value at most and is neither sorted nor repeated."""
    changes = dim.select(F.col(key).alias("_key"), F.col(since).alias("_since"), F.col(value).alias("_value")).dropDuplicates(["_key", "_since"])
    spans = bounded_broadcast(changes.withColumn("_until", F.lead("_since").over(Window.partitionBy("_key").orderBy("_since"))))
    held = (F.col(time) >= F.col("_since")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return facts.join(spans, (F.col(key) == F.col("_key")) & held, "left").withColumn(value, F.col("_value")).drop("_key", "_since", "_until", "_value")
