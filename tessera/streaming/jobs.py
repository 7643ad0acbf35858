"""Streaming queries over the tables read as streams.

Aggregating jobs run in update mode: each micro-batch emits the keys whose
running totals changed, and ``foreachBatch`` appends them to a keyed table
ordered by batch id, so the latest total per key wins on read and a replayed
batch (same id, same rows) changes nothing. State and source progress live in
the checkpoint, so a stopped job resumes where it left off without counting a
row twice. Late rows are never dropped: these jobs set no watermark and keep
their state until the input ends (a RocksDB state store keeps large state off
the heap).

The vote stream processes each micro-batch like the batch load: strict
parsing, party lookup against a snapshot taken at start, upsert by cpf ordered
by (offset, position in message), then the batch's offset ranges are saved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tessera.operators.lookup import fits_broadcast
from tessera.plans import pageviews as pv
from tessera.plans import text_search, votes
from tessera.session import scratch_path
from tessera.sources.keyed import ORDER, KeyedTable, read_if_written
from tessera.sources.offsets import OffsetStore, batch_ranges
from tessera.sources.tables import read_table, table_stream_glob
from tessera.streaming.sources import file_stream, message_stream


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A named table of ``data_dir`` read as a file stream (its schema taken
    from the files); new files added to the table are new input."""
    schema = read_table(spark, data_dir, name).schema
    return file_stream(spark, table_stream_glob(data_dir, name), schema, max_files_per_trigger)


def start(writer: DataStreamWriter, trigger_seconds: float | None) -> StreamingQuery:
    """Start a stream. Without ``trigger_seconds`` it consumes everything
    available now and returns once done; with it, it runs a micro-batch every
    ``trigger_seconds`` and returns the running query."""
    if trigger_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()


def run_keyed_aggregation(
    spark: SparkSession,
    updates: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    table_path: str | None = None,
    checkpoint: str | None = None,
    name: str = "stream",
    trigger_seconds: float | None = None,
) -> KeyedTable:
    """Run a streaming aggregation and keep its results in a keyed table;
    pass the same paths again to resume. The running query, if any, is the
    table's ``query`` attribute."""
    schema = StructType([updates.schema[c] for c in [*keys, *values]])
    table = KeyedTable(spark, table_path or scratch_path(spark, f"{name}-table"), keys, values, schema=schema)
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")

    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, F.lit(batch_id).cast("bigint"), f"batch-{batch_id}")

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    table.query = start(writer, trigger_seconds)
    return table


def login_counts_stream(events: DataFrame) -> DataFrame:
    """Running distinct-event counts per login; a redelivered id is dropped."""
    return events.dropDuplicates(["id"]).groupBy(F.col("actor.login").alias("login")).agg(
        F.count(F.lit(1)).alias("events")
    )


def activity_stream_login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final distinct-event counts per login of activity events read as a
    stream, redelivered ids counted once across micro-batches."""
    stream = table_stream(spark, data_dir, "activity_events")
    table = run_keyed_aggregation(spark, login_counts_stream(stream), ["login"], ["events"], name="login-counts")
    return table.read()


def pageview_stream_domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final lines, views and bytes per domain of page-view lines read as a stream."""
    stream = pv.parse_pageviews(table_stream(spark, data_dir, "pageview_lines"))
    table = run_keyed_aggregation(
        spark, pv.domain_totals(stream), ["domain"], ["lines", "views", "total_size"], name="domain-totals"
    )
    return table.read()


def streaming_line_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-file line and match counts of text lines read as a stream."""
    stream = table_stream(spark, data_dir, "text_lines")
    table = run_keyed_aggregation(
        spark, text_search.file_matches(stream), ["file_name"], ["lines", "matching"], name="line-search"
    )
    return table.read().select("file_name", "lines", "matching")


def hourly_votes(msgs: DataFrame) -> DataFrame:
    """Messages and votes per hour of producer time, each position once."""
    counted = votes.with_vote_count(msgs, "_votes").select("partition", "offset", "produced_at", "_votes")
    distinct = counted.dropDuplicates(["partition", "offset"])
    return distinct.groupBy(F.window("produced_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.sum("_votes").cast("bigint").alias("votes")
    )


def votes_per_hour(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Final messages and votes per hour of producer time on a topic read as
    a stream; late messages count in their own hour however late they come."""
    schema = read_table(spark, data_dir, "vote_messages").schema
    msgs = message_stream(spark, topic, table_stream_glob(data_dir, "vote_messages"), format="parquet", schema=schema)
    table = run_keyed_aggregation(
        spark, hourly_votes(msgs), ["window_start"], ["messages", "votes"], name="votes-per-hour"
    )
    return table.read()


def party_hour_votes(msgs: DataFrame, names: DataFrame, names_are_small: bool | None = None) -> DataFrame:
    """Running votes per (hour of producer time, party name); each message
    position counts once and party names come from a static snapshot joined
    to the stream (broadcast when small)."""
    parsed = votes.message_votes(msgs, strict=True, keep=("produced_at",)).select("partition", "offset", "position", "produced_at", "sigla", "idade")
    named = votes.enrich_votes(parsed.dropDuplicates(["partition", "offset", "position"]), names, names_are_small)
    return named.groupBy(F.window("produced_at", "1 hour").start.alias("window_start"), "partido").agg(
        F.count(F.lit(1)).alias("votes")
    )


def votes_by_party_and_hour(spark: SparkSession, data_dir: str, topic: str = "votos") -> DataFrame:
    """Votes per party and hour on a topic, read as a stream; party names are
    pinned as a snapshot written when the job starts."""
    snapshot_path = scratch_path(spark, "parties-snapshot")
    votes.party_names(read_table(spark, data_dir, "parties")).write.parquet(snapshot_path)
    names = spark.read.parquet(snapshot_path)
    schema = read_table(spark, data_dir, "vote_messages").schema
    msgs = message_stream(spark, topic, table_stream_glob(data_dir, "vote_messages"), format="parquet", schema=schema)
    table = run_keyed_aggregation(
        spark,
        party_hour_votes(msgs, names, fits_broadcast(names)),
        ["window_start", "partido"],
        ["votes"],
        name="party-hour-votes",
    )
    return table.read()


# ---------------------------------------------------------------------------
# The vote stream


@dataclass
class VoteStream:
    table: KeyedTable
    offsets: OffsetStore
    checkpoint: str
    group: str
    topic: str
    query: StreamingQuery | None = None

    def quarantined(self) -> DataFrame:
        """Messages held back by validation, once each: a batch replayed
        after a crash appends its folder again, so copies are dropped here."""
        path = self.checkpoint.rsplit("/", 1)[0] + "/quarantine"
        return self.table.spark.read.parquet(path).dropDuplicates(["topic", "partition", "offset"])


def stream_order() -> F.Column:
    """The order of a message's vote (see ``votes.VOTE_ORDER``)."""
    known = {"rank": F.lit(2), "offset": F.col("offset"), "position": F.col("position")}
    return F.struct(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in votes.VOTE_ORDER])


def pinned_parties(spark: SparkSession, parties: DataFrame, path: str) -> DataFrame:
    """One name per party as of the first start. The names are written to a new
    folder, and only then is that folder noted under ``path``; a start that
    failed before leaves nothing that a later one would read."""
    notes = f"{path}/parties-snapshot"
    noted = read_if_written(spark, notes)
    if noted is None:
        folder = f"{path}/parties-{uuid.uuid4().hex[:12]}"
        votes.party_names(parties).write.parquet(folder)
        spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(notes)
        noted = spark.read.parquet(notes)
    return spark.read.parquet(noted.agg(F.min("folder")).first()[0])


def run_votes_stream(
    spark: SparkSession,
    msgs: DataFrame,
    parties: DataFrame,
    voters: DataFrame | None,
    path: str,
    group: str = "carga-votos",
    topic: str = "votos",
    trigger_seconds: float | None = None,
    quarantine: bool = False,
    table_path: str | None = None,
    also_append: tuple[str, dict[str, str]] | None = None,
) -> VoteStream:
    """Consume ``msgs`` (a message stream) to the end of the available input.

    ``path`` holds the voters table, the offset store and the checkpoint; run
    again with the same path (and the same ``voters``) to resume. ``voters``
    is the existing voters table, read in place as the starting state; it may
    be the result of another load, and every vote of the stream replaces it. An
    ``_order`` column that it has from an earlier stream is kept, so votes older
    than its rows lose to them. ``table_path`` is the voters table to load into,
    such as one that vote files were loaded into before.
    ``also_append`` is a Spark format with its options: each micro-batch's
    voters are appended there too, for a store that replaces rows by key.

    ``trigger_seconds`` runs the stream continuously (see
    ``start``). With ``quarantine``, messages that fail validation (empty,
    malformed, bad_type, unknown_party) are written to ``<path>/quarantine``
    with their status and the rest are loaded, instead of the first bad
    message stopping the stream; read them with ``VoteStream.quarantined``."""
    initial = None
    if voters is not None:
        initial = voters.select(*votes.VOTER_COLUMNS, ORDER) if ORDER in voters.columns else votes.initial_voters(voters, votes.VOTE_ORDER)
    voters_table = votes.voters_table(spark, table_path or f"{path}/voters", initial)
    job = VoteStream(voters_table, OffsetStore(spark, f"{path}/offsets"), f"{path}/checkpoint", group, topic)
    snapshot = pinned_parties(spark, parties, path)
    snapshot_is_small = fits_broadcast(snapshot)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        checked = None
        try:
            # Repeated deliveries carry the same order, so the upsert ignores them.
            loadable = batch
            if quarantine:
                checked = votes.message_statuses(batch, snapshot).persist()
                loadable, held = votes.split_messages(batch, checked)
                held.write.mode("errorifexists").parquet(f"{path}/quarantine/batch={batch_id}-{uuid.uuid4().hex[:8]}")
            enriched = votes.enrich_votes(votes.message_votes(loadable, strict=True), snapshot, snapshot_is_small)
            voters_table.upsert(enriched, stream_order(), f"batch-{batch_id}")
            if also_append:
                last = F.max(F.struct("offset", "position", *votes.VOTER_VALUES)).alias("v")
                rows = enriched.groupBy("cpf").agg(last).select("cpf", *[f"v.{c}" for c in votes.VOTER_VALUES])
                rows.write.format(also_append[0]).options(**also_append[1]).mode("append").save()
            # First and last offsets need no de-duplication.
            job.offsets.save(group, topic, batch_ranges(batch), batch_id)
        finally:
            if checked is not None:
                checked.unpersist()
            batch.unpersist()

    writer = msgs.writeStream.option("checkpointLocation", job.checkpoint).foreachBatch(process)
    job.query = start(writer, trigger_seconds)
    return job


def _votes_stream_job(
    spark: SparkSession, data_dir: str, topic: str = "votos", quarantine: bool = False, select: Callable[[DataFrame], DataFrame] | None = None, **target
) -> VoteStream:
    schema = read_table(spark, data_dir, "vote_messages").schema
    msgs = message_stream(spark, topic, table_stream_glob(data_dir, "vote_messages"), format="parquet", schema=schema)
    return run_votes_stream(
        spark,
        select(msgs) if select else msgs,
        read_table(spark, data_dir, "parties"),
        read_table(spark, data_dir, "voters"),
        scratch_path(spark, "votes-stream"),
        topic=topic,
        quarantine=quarantine,
        **target,
    )


def votes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The voters table after the stream has consumed topic votos."""
    return _votes_stream_job(spark, data_dir).table.read()


def votes_batch_then_stream(spark: SparkSession, data_dir: str, store: tuple[str, dict[str, str]] | None = None) -> DataFrame:
    """The voters table after loading the vote files and then topic votos into
    it: a vote of the stream replaces any vote of a file. Both loads also append
    their voters to ``store``, a Spark format with its options (Parquet files
    under the checkpoint directory unless given)."""
    store = store or ("parquet", {"path": scratch_path(spark, "voters-store")})
    table = votes.votes_batch_table(spark, data_dir)
    votes.append_voters(read_table(spark, data_dir, "vote_documents"), read_table(spark, data_dir, "parties"), *store)
    return _votes_stream_job(spark, data_dir, table_path=table.path, also_append=store).table.read()


def votes_stream_restart(spark: SparkSession, data_dir: str, group: str = "carga-votos", topic: str = "votos") -> DataFrame:
    """The voters table after restarting the stream of ``group`` from its
    stored offsets. Each partition begins at the lowest offset of the current
    save, and at its first message where the save does not list it."""
    log = read_table(spark, data_dir, "offset_log").where((F.col("group_name") == group) & (F.col("topic_name") == topic))
    newest = log.agg(F.max("saved_at").alias("saved_at"))
    ranges = log.join(F.broadcast(newest), "saved_at").select(F.inline("ranges"))
    # One row for each partition of the topic.
    starts = ranges.groupBy("partition").agg(F.min("from_offset").alias("_start"))

    def missed(msgs: DataFrame) -> DataFrame:
        joined = msgs.join(F.broadcast(starts), "partition", "left")
        return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).select(*msgs.columns)

    return _votes_stream_job(spark, data_dir, topic, select=missed).table.read()


def votes_stream_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved position per partition once topic votos is consumed."""
    job = _votes_stream_job(spark, data_dir)
    current = job.offsets.current(job.group, job.topic)
    if current is None:
        return spark.createDataFrame([], "partition int, from_offset long, until_offset long")
    return current.select("partition", "from_offset", "until_offset")


def votes_stream_quarantined(spark: SparkSession, data_dir: str, topic: str = "votos-legado") -> DataFrame:
    """The voters table after consuming a topic with dirty producers: valid
    messages are loaded as in ``votes_stream`` and the rest are held in a
    quarantine folder with their status, so one bad message does not stop the
    load."""
    return _votes_stream_job(spark, data_dir, topic, quarantine=True).table.read()


def stream_voter_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters the stream load of topic votos inserted or altered, against the
    voters table before the load, with their values after it."""
    after = _votes_stream_job(spark, data_dir).table.read()
    return votes.changes_between(read_table(spark, data_dir, "voters"), after)
