"""A change log of the voters table, kept by the vote stream.

Every micro-batch appends the votes that added or altered a voter, and only
then upserts the voters and saves its offsets. A batch that is repeated after a
crash is compared with the table as it was before the batch, so it writes the
same changes again, which reading the log counts once. Messages that were
delivered before an earlier batch's end are known by their offsets and ignored.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.lookup import fits_broadcast
from tessera.plans import votes
from tessera.session import scratch_path
from tessera.sources.keyed import KeyedTable, read_if_written
from tessera.sources.offsets import OffsetStore, batch_ranges
from tessera.sources.tables import read_table, table_stream_glob
from tessera.streaming.jobs import pinned_parties, start, stream_order
from tessera.streaming.sources import message_stream

CHANGE_SCHEMA = "partition int, offset bigint, position int, cpf string, change string, genero string, idade int, partido string, batch_id bigint"


@dataclass
class VoterFeed:
    table: KeyedTable
    path: str
    query: StreamingQuery | None = None

    def changes(self) -> DataFrame:
        """Every change once, with the micro-batch that first read its message."""
        spark = self.table.spark
        log = read_if_written(spark, f"{self.path}/changes-log")
        if log is None:
            return spark.createDataFrame([], CHANGE_SCHEMA)
        return log.select(*spark.createDataFrame([], CHANGE_SCHEMA).columns).dropDuplicates(["partition", "offset", "position"])


def unread(msgs: DataFrame, offsets: OffsetStore, group: str, topic: str) -> DataFrame:
    """The messages at or after the saved end of their partition."""
    saved = offsets.current(group, topic)
    if saved is None:
        return msgs
    ends = saved.groupBy("partition").agg(F.max("until_offset").alias("_end"))  # one row for each partition of the topic
    return msgs.join(F.broadcast(ends), "partition", "left").where(F.col("_end").isNull() | (F.col("offset") >= F.col("_end"))).select(*msgs.columns)


def run_voter_feed(
    spark: SparkSession, msgs: DataFrame, parties: DataFrame, voters: DataFrame | None, path: str,
    group: str = "carga-votos", topic: str = "votos", trigger_seconds: float | None = None,
) -> VoterFeed:
    """Consume ``msgs`` into a voters table under ``path`` that starts from
    ``voters``, and log every change. Each partition's offsets must rise from one
    micro-batch to the next, as a topic's do. Run again with the same arguments to
    resume. An invalid message stops the stream with an error."""
    initial = votes.initial_voters(voters, votes.VOTE_ORDER) if voters is not None else None
    table = votes.voters_table(spark, f"{path}/voters", initial)
    feed, offsets = VoterFeed(table, path), OffsetStore(spark, f"{path}/offsets")
    names = pinned_parties(spark, parties, path)
    names_are_small = fits_broadcast(names)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = votes.distinct_bodies(unread(batch, offsets, group, topic))
            cast = votes.enrich_votes(votes.message_votes(new), names, names_are_small)
            changes = votes.vote_changes(cast, table, stream_order()).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            changes.write.mode("errorifexists").parquet(f"{path}/changes-log/batch={batch_id}-{uuid.uuid4().hex[:8]}")
            table.upsert(cast, stream_order(), f"batch-{batch_id}")
            offsets.save(group, topic, batch_ranges(batch), batch_id)
        finally:
            batch.unpersist()

    writer = msgs.writeStream.option("checkpointLocation", f"{path}/checkpoint").foreachBatch(process)
    feed.query = start(writer, trigger_seconds)
    return feed


def voter_changes_stream(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Every vote of a topic that added a voter or altered one, as logged by the
    stream that loads it."""
    schema = read_table(spark, data_dir, "vote_messages").schema
    msgs = message_stream(spark, topic, table_stream_glob(data_dir, "vote_messages"), format="parquet", schema=schema)
    parties, voters = read_table(spark, data_dir, "parties"), read_table(spark, data_dir, "voters")
    return run_voter_feed(spark, msgs, parties, voters, scratch_path(spark, "voter-feed"), topic=topic).changes()
