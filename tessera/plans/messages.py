"""Stream positions and delivery checks over a partitioned message log
(topic, partition, offset, msg_key, value, produced_at) and over the offset
store (group_name, topic_name, ranges, saved_at).

A save holds ranges [from_offset, until_offset) per partition. The current
save of a (group, topic) is its rows with the greatest saved_at; each save
replaces the whole set before it. Offsets rise with gaps, and a message may
be delivered more than once, so message counts are distinct offsets, never
``until - from``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.lookup import bounded_broadcast
from tessera.sources.tables import read_table

POSITION = ["topic", "partition", "offset"]


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vote_messages table."""
    return read_table(spark, data_dir, "vote_messages")


def offset_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The offset_log table."""
    return read_table(spark, data_dir, "offset_log")


def current_saves(log: DataFrame) -> DataFrame:
    """The rows of each (group, topic) at its latest saved_at."""
    keys = ["group_name", "topic_name"]
    latest = log.groupBy(*keys).agg(F.max("saved_at").alias("saved_at"))
    return log.join(latest, [*keys, "saved_at"], "left_semi")


def current_ranges(log: DataFrame) -> DataFrame:
    """(group_name, topic_name, partition, from_offset, until_offset) listed
    in the current saves; null or empty ranges list nothing."""
    return current_saves(log).select(
        "group_name", "topic_name", F.inline("ranges")
    )


def resume_points_of(log: DataFrame) -> DataFrame:
    """Per (group, topic, partition) in the current save, the lowest
    from_offset: where a restarted stream reads again (the last saved batch
    is replayed, so processing must be idempotent)."""
    return current_ranges(log).groupBy("group_name", "topic_name", "partition").agg(
        F.min("from_offset").alias("resume_offset")
    )


def resume_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume offset per (group, topic, partition) of the stored offsets."""
    return resume_points_of(offset_log(spark, data_dir))


def offsets_for_group(spark: SparkSession, data_dir: str, group: str = "carga-votos") -> DataFrame:
    """The stored ranges of one group, per topic; the group filter is pushed
    into the scan so other groups are never read."""
    log = offset_log(spark, data_dir).where(F.col("group_name") == group)
    return current_ranges(log).select("topic_name", "partition", "from_offset", "until_offset").distinct()


def replay_from_resume(spark: SparkSession, data_dir: str, group: str = "carga-votos") -> DataFrame:
    """Messages the group must read again: for every topic it has saved,
    each distinct message at or after its partition's resume point; a
    partition without one is read from the start."""
    log = offset_log(spark, data_dir).where(F.col("group_name") == group)
    topics = bounded_broadcast(log.select(F.col("topic_name").alias("topic")).distinct())
    resume = resume_points_of(log).select(
        F.col("topic_name").alias("topic"), "partition", "resume_offset"
    )
    resume = bounded_broadcast(resume)
    wanted = (
        messages(spark, data_dir)
        .join(topics, "topic", "left_semi")
        .join(resume, ["topic", "partition"], "left")
        .where(F.col("resume_offset").isNull() | (F.col("offset") >= F.col("resume_offset")))
        .drop("resume_offset")
    )
    # Repeated deliveries are copies in every column: distinct is exact.
    return wanted.select(*POSITION, "msg_key", "value", "produced_at").distinct()


def distinct_positions(msgs: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once; repeated deliveries collapse."""
    return msgs.select(*POSITION).distinct()


def offset_ranges_in_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition): first offset, last offset + 1 and the number
    of distinct offsets."""
    return distinct_positions(messages(spark, data_dir)).groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition): first and last offset, distinct offsets and
    how many offsets in between were never used."""
    ranges = distinct_positions(messages(spark, data_dir)).groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("distinct_offsets"),
    )
    return ranges.withColumn(
        "missing_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("distinct_offsets")
    )


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions delivered more than once, with their delivery count."""
    return (
        messages(spark, data_dir)
        .groupBy(*POSITION)
        .agg(F.count(F.lit(1)).alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (group, topic, partition) of the current saves: the committed
    offset (largest until_offset) and how many distinct messages lie at or
    after it."""
    committed = (
        current_ranges(offset_log(spark, data_dir))
        .groupBy("group_name", "topic_name", "partition")
        .agg(F.max("until_offset").alias("committed_offset"))
    )
    # Most of the log lies before every committed offset and is dropped first.
    lowest = committed.groupBy(F.col("topic_name").alias("topic"), "partition").agg(F.min("committed_offset").alias("_lowest"))
    tail = messages(spark, data_dir).select(*POSITION).join(bounded_broadcast(lowest), ["topic", "partition"]).where(F.col("offset") >= F.col("_lowest"))
    positions = distinct_positions(tail)
    pending = positions.join(committed.withColumnRenamed("topic_name", "topic"), ["topic", "partition"]).where(F.col("offset") >= F.col("committed_offset"))
    lag = pending.groupBy("group_name", F.col("topic").alias("topic_name"), "partition").agg(F.count(F.lit(1)).alias("lag"))
    return committed.join(lag, ["group_name", "topic_name", "partition"], "left").select(
        "group_name", "topic_name", "partition", "committed_offset", F.coalesce("lag", F.lit(0)).cast("bigint").alias("lag")
    )


# Reference SQL (DuckDB dialect) stating each query's result; the tests
# compare the Spark jobs with it.

CURRENT_RANGES_SQL = """
WITH latest AS (SELECT group_name, topic_name, max(saved_at) AS saved_at FROM offset_log GROUP BY 1, 2),
cur AS (SELECT o.* FROM offset_log o JOIN latest l USING (group_name, topic_name, saved_at))
SELECT group_name, topic_name, r.partition AS "partition", r.from_offset AS from_offset, r.until_offset AS until_offset
FROM (SELECT group_name, topic_name, unnest(ranges) AS r FROM cur)
"""

RESUME_POINTS_SQL = f"""
SELECT group_name, topic_name, "partition", min(from_offset) AS resume_offset
FROM ({CURRENT_RANGES_SQL}) GROUP BY 1, 2, 3
"""

OFFSETS_FOR_GROUP_SQL = f"""
SELECT DISTINCT topic_name, "partition", from_offset, until_offset
FROM ({CURRENT_RANGES_SQL}) WHERE group_name = 'carga-votos'
"""

REPLAY_FROM_RESUME_SQL = f"""
WITH resume AS (SELECT topic_name AS topic, "partition", resume_offset FROM ({RESUME_POINTS_SQL}) WHERE group_name = 'carga-votos'),
topics AS (SELECT DISTINCT topic_name AS topic FROM offset_log WHERE group_name = 'carga-votos')
SELECT DISTINCT m.topic, m.partition, m.offset, m.msg_key, m.value, m.produced_at
FROM vote_messages m JOIN topics t USING (topic)
LEFT JOIN resume r ON r.topic = m.topic AND r.partition = m.partition
WHERE r.resume_offset IS NULL OR m.offset >= r.resume_offset
"""

OFFSET_RANGES_IN_TOPIC_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(DISTINCT "offset") AS messages
FROM vote_messages GROUP BY topic, "partition"
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(DISTINCT "offset") AS distinct_offsets,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets
FROM vote_messages GROUP BY topic, "partition"
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS deliveries FROM vote_messages
GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

CONSUMER_LAG_SQL = f"""
WITH committed AS (SELECT group_name, topic_name, "partition", max(until_offset) AS committed_offset
                   FROM ({CURRENT_RANGES_SQL}) GROUP BY 1, 2, 3),
positions AS (SELECT DISTINCT topic, "partition", "offset" FROM vote_messages)
SELECT c.group_name, c.topic_name, c.partition, c.committed_offset,
       (SELECT count(*) FROM positions p WHERE p.topic = c.topic_name AND p.partition = c.partition
          AND p.offset >= c.committed_offset) AS lag
FROM committed c
"""
