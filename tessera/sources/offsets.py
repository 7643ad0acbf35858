"""Offset store: saved stream positions per consumer group and topic.

Each save is one row (group_name, topic_name, ranges, saved_at, seq) whose
``ranges`` is the sorted set of (partition, from_offset, until_offset) the
group has reached; a save replaces the whole set before it. Partitions that
received nothing in a batch keep their earlier range, so they never vanish
from the store. Saves are appended, one folder each, and the current one is
the newest by save time (then by ``seq``, the micro-batch id), so a replayed
batch writes an equal save and changes nothing.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.keyed import read_if_written

RANGE_FIELDS = ["partition", "from_offset", "until_offset"]


class OffsetStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # The folder of the last save this process wrote, per (group, topic):
        # later saves in the same run read only that folder.
        self._last_save: dict[tuple[str, str], str] = {}

    def log(self) -> DataFrame | None:
        """Every save, in the offset-log layout; None before the first save. A
        store that cannot be read is an error, not an empty one."""
        return read_if_written(self.spark, f"{self.path}/saves")

    def current(self, group: str, topic: str) -> DataFrame | None:
        """The current ranges of (group, topic) as rows of RANGE_FIELDS."""
        log = self.log()
        if log is None:
            return None
        mine = log.where((F.col("group_name") == group) & (F.col("topic_name") == topic))
        # Newest by save time, then batch id: a stream restarted with a new
        # checkpoint numbers its batches from 0 again.
        latest = mine.agg(F.max(F.struct("saved_at", "seq")).alias("m")).select("m.saved_at", "m.seq")
        return mine.join(latest, ["saved_at", "seq"], "left_semi").select(F.inline("ranges")).distinct()

    def save(self, group: str, topic: str, ranges: DataFrame, seq: int) -> str:
        """Save the ranges of one batch (rows of RANGE_FIELDS), carrying over
        the earlier range of every partition the batch did not touch."""
        batch = ranges.select(*RANGE_FIELDS)
        last = self._last_save.get((group, topic))
        if last is not None:
            previous = self.spark.read.parquet(last).select(F.inline("ranges"))
        else:
            previous = self.current(group, topic)
        if previous is not None:
            batch = batch.unionByName(previous.join(batch.select("partition"), "partition", "left_anti"))
        row = batch.agg(F.array_sort(F.collect_list(F.struct(*RANGE_FIELDS))).alias("ranges")).select(
            F.lit(group).alias("group_name"),
            F.lit(topic).alias("topic_name"),
            "ranges",
            F.current_timestamp().alias("saved_at"),
            F.lit(seq).cast("bigint").alias("seq"),
        )
        target = f"{self.path}/saves/save={seq}-{uuid.uuid4().hex[:8]}"
        row.write.mode("errorifexists").parquet(target)
        self._last_save[(group, topic)] = target
        return target

    def starting_offsets(self, group: str, topic: str, partitions: int = 0) -> str | None:
        """Kafka ``startingOffsets`` JSON that replays the last saved batch
        (its from-offsets), or None when the group has no save, meaning
        "start from the earliest offset". One number per partition reaches
        the driver. Kafka wants every partition of the topic listed: of
        ``partitions``, those without a save start at their earliest offset."""
        current = self.current(group, topic)
        if current is None:
            return None
        rows = current.groupBy("partition").agg(F.min("from_offset").alias("o")).collect()
        if not rows:
            return None
        earliest = {str(p): -2 for p in range(partitions)}
        return json.dumps({topic: earliest | {str(r["partition"]): int(r["o"]) for r in rows}})


def batch_ranges(msgs: DataFrame) -> DataFrame:
    """Ranges held by one batch of messages: per partition, the first offset
    and one past the last."""
    return msgs.groupBy("partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    )
