"""Compare each row with the one before it, also for keys with very many rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str], span: int = 100_000, name: str = "previous") -> DataFrame:
    """Add a struct of the ``values`` of the row before, in ascending ``order``
    within ``key`` (null is a key like others); null for a key's first row.

    ``order`` must not tie, and its first column is a never-null integer. Each
    key is cut into runs of ``span`` of its values, so a key that holds a large
    part of all rows is spread over tasks. Only the last row of each run is
    looked at again, to give the next run's first row its predecessor."""
    run = F.floor(F.col(order[0]) / span)
    within = Window.partitionBy(key, "_run").orderBy(*order)
    row = F.struct(*values)
    # The struct within a struct tells a previous row of nulls from no row.
    rows = df.withColumn("_run", run).withColumn("_before", F.lag(F.struct(row.alias("row"))).over(within))
    ends = df.groupBy(key, run.alias("_run")).agg(F.max(F.struct(*order, row.alias("_last")))["_last"].alias("_last"))
    runs = Window.partitionBy(key).orderBy("_run")
    ends = ends.select(F.col(key).alias("_key"), F.col("_run").alias("_of"), F.lag("_last").over(runs).alias("_earlier")).where("_earlier is not null")
    joined = rows.join(ends, rows[key].eqNullSafe(ends["_key"]) & (rows["_run"] == ends["_of"]), "left")
    previous = F.when(F.col("_before").isNotNull(), F.col("_before.row")).otherwise(F.col("_earlier"))
    return joined.withColumn(name, previous).drop("_run", "_before", "_key", "_of", "_earlier")
