"""Work sessions of contributors, kept by a stream.

Every micro-batch is reduced to sessions of its own, which are then joined with
the stored sessions that they touch. A late event therefore changes or connects
sessions that were reported long before, and no event is kept. A batch that is
repeated after a crash is joined with the table as it was before the batch, so it
writes the same sessions again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import scratch_path
from tessera.sources.keyed import KeyedTable
from tessera.streaming.jobs import start, table_stream

SCHEMA = "actor_id bigint, session_start timestamp, session_end timestamp, events bigint"


def connect(spans: DataFrame, keys: Sequence[str | Column], idle: str) -> DataFrame:
    """Join the spans (columns of ``SCHEMA``) of each key that lie no more than
    ``idle`` apart. Spans may overlap."""
    order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(F.col("session_start") <= reached + F.expr(f"interval {idle}"), 0).otherwise(1)
    numbered = spans.withColumn("_first", first).withColumn("_n", F.sum("_first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy(*keys, "_n").agg(
        F.first("actor_id").alias("_actor"), F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")
    )
    return joined.select(F.col("_actor").alias("actor_id"), "session_start", "session_end", "events")


def sessions(events: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Sessions of ``events`` (``actor_id``, ``time``). Events of the same time
    are counted where they are read, and each day is put together by itself, so a
    contributor with a large part of all events is spread over tasks."""
    moments = events.groupBy("actor_id", "time").agg(F.count(F.lit(1)).alias("events"))
    spans = moments.select("actor_id", F.col("time").alias("session_start"), F.col("time").alias("session_end"), "events")
    return connect(connect(spans, ["actor_id", F.to_date("session_start").alias("_day")], idle), ["actor_id"], idle)


def run_sessions(events: DataFrame, path: str, idle: str = "30 minutes", trigger_seconds: float | None = None) -> KeyedTable:
    """Consume a stream of activity events into a table of sessions under
    ``path``; run again with the same path to resume. Each event id counts once.
    Events without an actor id or a valid time are ignored. Read the table with
    ``current_sessions``."""
    spark = events.sparkSession
    table = KeyedTable(spark, f"{path}/sessions", ["actor_id", "session_start"], ["session_end", "events"], schema=spark.createDataFrame([], SCHEMA).schema)
    times = events.select("id", F.col("actor.id").alias("actor_id"), F.expr("try_cast(created_at AS timestamp)").alias("time"))
    times = times.where("actor_id is not null and time is not null").dropDuplicates(["id"])

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        new = sessions(batch, idle).persist()
        try:
            actors = new.select("actor_id", F.lit(batch_id).cast("bigint").alias("limit")).distinct()
            stored = table.as_before(actors, ["actor_id"]).where("events > 0")
            near = new.select(F.col("actor_id").alias("_actor"), F.col("session_start").alias("_start"), F.col("session_end").alias("_end"))
            reach = F.expr(f"interval {idle}")
            touches = (F.col("session_start") <= F.col("_end") + reach) & (F.col("_start") <= F.col("session_end") + reach)
            old = stored.join(near, (F.col("actor_id") == F.col("_actor")) & touches, "left_semi")
            # A session that now begins earlier leaves its old start without events.
            ended = old.select("actor_id", "session_start", "session_end", F.lit(0).cast("bigint").alias("events"))
            joined = connect(old.unionByName(new), ["actor_id"], idle)
            rows = joined.unionByName(ended).groupBy("actor_id", "session_start").agg(F.max_by("session_end", "events").alias("session_end"), F.max("events").alias("events"))
            table.upsert(rows, F.lit(batch_id).cast("bigint"), f"batch-{batch_id}")
        finally:
            new.unpersist()

    table.query = start(times.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(join_batch), trigger_seconds)
    return table


def current_sessions(table: KeyedTable) -> DataFrame:
    """One row per session as known by now."""
    return table.read().where("events > 0")


def contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every contributor, which end after 30 idle minutes, once all
    activity events are read as a stream."""
    return current_sessions(run_sessions(table_stream(spark, data_dir, "activity_events"), scratch_path(spark, "contributor-sessions")))
