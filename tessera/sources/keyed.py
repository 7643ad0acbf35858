"""Keyed tables on Parquet with upsert semantics (merge on read).

Parquet has no MERGE, so an upsert appends a *change set*: rows carrying the
key, the values and an ordering value. Reading the table keeps, per key, the
row with the greatest ordering value. Consequences:

* a change set written twice (a rerun, or a micro-batch replayed after a
  crash) changes nothing, because equal rows resolve to the same winner;
* a failed write leaves no committed change set, so the table is unchanged;
* when a change was written does not matter, only its ordering value does;
* an existing table can serve as the initial state in place (``initial``). It
  is joined to the changes, not sorted or shuffled, while these are few.

Change sets stay until the table is rewritten: while no load runs, write
``resolved()`` to a Parquet table and give that as ``initial`` of a table at a
new path. The old folder is then no longer needed.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators.lookup import BROADCAST_ROW_LIMIT

ORDER = "_order"


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet folder, or None where nothing has been written yet. Any other
    failure to read it is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


class KeyedTable:
    """A keyed table at ``path``. ``initial`` is an existing table (one row per
    key, with the values and an ``_order`` column that loses to every change)
    read in place as the starting state, so loading into it never copies it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        values: Sequence[str],
        initial: DataFrame | None = None,
        schema: StructType | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.initial = initial
        # Key and value types, used to return an empty table before any write.
        self.schema = schema
        self.query = None

    def _changes(self) -> DataFrame | None:
        return read_if_written(self.spark, f"{self.path}/changes")

    def exists(self) -> bool:
        """True once a change set has been written."""
        return self._changes() is not None

    def upsert(self, rows: DataFrame, order: Column, label: str) -> str:
        """Append ``rows`` (keys and values) as one change set ordered by
        ``order``; rows of one key are reduced to their latest first. Returns
        the folder written. An order of another type than the stored one could
        not be compared with it and is an error."""
        latest = _latest(rows.select(*self.keys, *self.values, order.alias(ORDER)), self.keys, self.values)
        own = latest.schema[ORDER].dataType.simpleString()
        for stored in (self._changes(), self.initial):
            if stored is not None and stored.schema[ORDER].dataType.simpleString() != own:
                raise ValueError(
                    f"keyed table {self.path} is ordered by {stored.schema[ORDER].dataType.simpleString()}, not by {own}; "
                    "to load in another order, start a new table with this one's rows as its initial state"
                )
        target = f"{self.path}/changes/label={label}-{uuid.uuid4().hex[:8]}"
        latest.write.mode("errorifexists").parquet(target)
        return target

    def resolved(self) -> DataFrame:
        """The current table with the ``_order`` of each row."""
        columns = [*self.keys, *self.values, ORDER]
        changes = self._changes()
        if changes is None:
            if self.initial is None:
                raise ValueError(f"keyed table {self.path} has no rows yet")
            return self.initial.select(*columns)
        latest = _latest(changes.select(*columns), self.keys, self.values)
        if self.initial is None:
            return latest
        # Counting Parquet rows reads no data, and keys are no more than rows.
        if changes.count() > BROADCAST_ROW_LIMIT:
            return _latest(self.initial.select(*columns).unionByName(latest), self.keys, self.values)
        return self._overlay(self.initial.select(*columns), latest)

    def _overlay(self, initial: DataFrame, latest: DataFrame) -> DataFrame:
        new = latest.select(*[F.col(k).alias(f"_key_{k}") for k in self.keys], F.struct(ORDER, *self.values).alias("_new"))

        def same(left: DataFrame, right: DataFrame) -> Column:
            match = F.lit(True)
            for k in self.keys:
                match &= left[k].eqNullSafe(right[f"_key_{k}"])
            return match

        joined = initial.join(F.broadcast(new), same(initial, new), "left")
        old = F.struct(ORDER, *self.values)
        best = F.when(F.col("_new").isNotNull() & (F.col("_new") > old), F.col("_new")).otherwise(old)
        kept = joined.select(*self.keys, best.alias("_best")).select(*self.keys, *[F.col("_best")[c].alias(c) for c in (*self.values, ORDER)])
        present = initial.join(F.broadcast(new), same(initial, new), "left_semi").select(*[F.col(k).alias(f"_key_{k}") for k in self.keys])
        return kept.unionByName(latest.join(present, same(latest, present), "left_anti").select(*kept.columns))

    def as_before(self, limits: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """The rows of the keys in ``limits`` as they were before any change whose
        order is ``limit`` or greater. Changes of a load that is repeated after
        a crash are left out that way. ``limits`` may hold only the keys ``on``,
        once each, and then means all rows that have them."""
        on = self.keys if on is None else on
        wanted = limits.select(*[F.col(k).alias(f"_key_{k}") for k in on], "limit")
        earlier = None
        for stored in (self.initial, self._changes()):
            if stored is not None:
                match = F.col(ORDER) < F.col("limit")
                for k in on:
                    match &= stored[k].eqNullSafe(wanted[f"_key_{k}"])
                rows = stored.join(wanted, match).select(*self.keys, *self.values, ORDER)
                earlier = rows if earlier is None else earlier.unionByName(rows)
        if earlier is None:
            return self.spark.createDataFrame([], self.schema).select(*self.keys, *self.values)
        return _latest(earlier, self.keys, self.values).select(*self.keys, *self.values)

    def read(self) -> DataFrame:
        """The current table: one row per key (empty, with ``schema``, before
        anything has been written)."""
        if self.schema is not None and self.initial is None and not self.exists():
            return self.spark.createDataFrame([], self.schema).select(*self.keys, *self.values)
        return self.resolved().select(*self.keys, *self.values)


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    best = F.max(F.struct(F.col(ORDER), *[F.col(v) for v in values])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col("_best")[v].alias(v) for v in values], F.col("_best")[ORDER].alias(ORDER)
    )
