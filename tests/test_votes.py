"""Batch load and vote stream: upserts, reruns, strict failures and recovery."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import votes
from tessera.sources.offsets import OffsetStore
from tessera.streaming.jobs import run_votes_stream
from tessera.streaming.sources import message_stream

MESSAGE_SCHEMA = "topic string, partition int, offset long, msg_key string, value string"


def fail_after_batch(patch, batch_id):
    """Make the stream fail once the votes of a micro-batch are written."""
    from tessera.sources.offsets import OffsetStore

    save = OffsetStore.save

    def failing(self, group, topic, batch, seq):
        if seq == batch_id:
            raise RuntimeError("stopped after the write")
        return save(self, group, topic, batch, seq)

    patch.setattr(OffsetStore, "save", failing)


def parties(spark):
    return spark.createDataFrame(
        [("P1", "Old One", 1), ("P1", "One", 2), ("P2", "Two", 1)], "sigla string, partido string, updated_at int"
    )


def existing_voters(spark):
    return spark.createDataFrame([("00000000001", "F", 40, "One"), ("00000000009", "M", 0, "Two")], "cpf string, genero string, idade int, partido string")


def documents(spark, rows):
    return spark.createDataFrame(rows, "file_name string, modified_at timestamp, content string").withColumn(
        "modified_at", F.col("modified_at")
    )


def table_rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_batch_load_upserts_and_rerun_changes_nothing(spark, scratch):
    import datetime as dt

    t0, t1 = dt.datetime(2026, 10, 1), dt.datetime(2026, 10, 2)
    # Made-up vote files.
    docs = documents(
        spark,
        [
            ("b.json", t1, '[{"cpf": "00000000001", "genero": "F", "idade": 41, "sigla": "P2"}]'),
            ("a.json", t0, '[{"cpf": "00000000001", "genero": "F", "idade": 40, "sigla": "P1"},\r\n {"cpf": "00000000002", "sigla": "P1"}]'),
            ("c.json", t1, '{"cpf": "00000000003", "genero": "m", "idade": null, "sigla": "P1", "urna": {"zona": 1}}'),
        ],
    )
    table = votes.voters_table(spark, f"{scratch}/voters")
    votes.seed_voters(table, existing_voters(spark), votes.VOTE_ORDER)
    votes.load_vote_documents(table, docs, parties(spark))
    first = table_rows(table)
    assert first == [
        ("00000000001", "F", 41, "Two"),
        ("00000000002", None, 0, "One"),
        ("00000000003", "m", 0, "One"),
        ("00000000009", "M", 0, "Two"),
    ]
    votes.load_vote_documents(table, docs, parties(spark))
    assert table_rows(table) == first


@pytest.mark.parametrize(
    "content",
    ['[{"cpf": "1", "sigla": "XYZ"}]', '[{"cpf": "1", "sigla": null}]', '[{"cpf": "1", "idade": "3", "sigla": "P1"}]', '[{"cpf": "1"'],
)
def test_batch_load_failure_leaves_table_unchanged(spark, scratch, content):
    import datetime as dt

    table = votes.voters_table(spark, f"{scratch}/voters")
    votes.seed_voters(table, existing_voters(spark), votes.VOTE_ORDER)
    before = table_rows(table)
    docs = documents(spark, [("bad.json", dt.datetime(2026, 10, 1), content)])
    with pytest.raises(Exception):
        votes.load_vote_documents(table, docs, parties(spark))
    assert table_rows(table) == before


def write_batch(spark, folder, name, rows):
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def stream_of(spark, folder):
    from pyspark.sql import types as T

    schema = T._parse_datatype_string(MESSAGE_SCHEMA)
    return message_stream(spark, "votos", f"{folder}/*", format="parquet", schema=schema, max_per_trigger=1)


def test_stream_resumes_recovers_and_keeps_idle_partitions(spark, scratch, monkeypatch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    # Made-up messages: partition 0 and 1, one redelivery, another topic ignored.
    write_batch(spark, src, "b1", [
        ("votos", 0, 10, None, '{"cpf": "00000000001", "idade": 50, "sigla": "P1"}'),
        ("votos", 1, 5, None, '[{"cpf": "00000000005", "sigla": "P2"}, {"cpf": "00000000005", "idade": 7, "sigla": "P1"}]'),
        ("outro", 0, 1, None, "garbage"),
    ])
    write_batch(spark, src, "b2", [
        ("votos", 0, 12, None, '{"cpf": "00000000001", "idade": 51, "sigla": "P2"}'),
        ("votos", 0, 12, None, '{"cpf": "00000000001", "idade": 51, "sigla": "P2"}'),
        ("votos", 0, 13, None, "  "),
    ])
    with monkeypatch.context() as patch, pytest.raises(Exception):
        fail_after_batch(patch, 1)
        run_votes_stream(spark, stream_of(spark, src), parties(spark), existing_voters(spark), state)
    job = run_votes_stream(spark, stream_of(spark, src), parties(spark), existing_voters(spark), state)
    expected = [
        ("00000000001", None, 51, "Two"),
        ("00000000005", None, 7, "One"),
        ("00000000009", "M", 0, "Two"),
    ]
    assert table_rows(job.table) == expected
    ranges = sorted(tuple(r) for r in job.offsets.current("carga-votos", "votos").collect())
    assert ranges == [(0, 12, 14), (1, 5, 6)]
    # New input after a stop: only the new file is read.
    write_batch(spark, src, "b3", [("votos", 1, 9, None, '{"cpf": "00000000005", "idade": 8, "sigla": "P2"}')])
    job = run_votes_stream(spark, stream_of(spark, src), parties(spark), existing_voters(spark), state)
    assert ("00000000005", None, 8, "Two") in table_rows(job.table)
    ranges = sorted(tuple(r) for r in job.offsets.current("carga-votos", "votos").collect())
    assert ranges == [(0, 12, 14), (1, 9, 10)]
    start = OffsetStore(spark, f"{state}/offsets").starting_offsets("carga-votos", "votos")
    assert json.loads(start) == {"votos": {"0": 12, "1": 9}}
    assert OffsetStore(spark, f"{state}/offsets").starting_offsets("other-group", "votos") is None


def test_stream_fails_on_unknown_party(spark, scratch):
    src = f"{scratch}/in"
    write_batch(spark, src, "b1", [("votos", 0, 1, None, '{"cpf": "1", "sigla": "NOPE"}')])
    with pytest.raises(Exception):
        run_votes_stream(spark, stream_of(spark, src), parties(spark), None, f"{scratch}/state")


def test_stream_with_quarantine_loads_good_and_holds_bad(spark, scratch):
    src, state = f"{scratch}/in", f"{scratch}/state"
    # Made-up messages: one good, one unknown party, one truncated, one text age.
    write_batch(spark, src, "b1", [
        ("votos", 0, 1, None, '{"cpf": "00000000001", "idade": 50, "sigla": "P1"}'),
        ("votos", 0, 2, None, '{"cpf": "00000000002", "sigla": "XYZ"}'),
        ("votos", 0, 3, None, '{"cpf": "00000000003", "sigla": "P1"'),
        ("votos", 1, 4, None, '{"cpf": "00000000004", "idade": "40", "sigla": "P1"}'),
    ])
    job = run_votes_stream(spark, stream_of(spark, src), parties(spark), None, state, quarantine=True)
    assert table_rows(job.table) == [("00000000001", None, 50, "One")]
    held = sorted((r.offset, r.status) for r in job.quarantined().collect())
    assert held == [(2, "unknown_party"), (3, "malformed"), (4, "bad_type")]
    assert sorted(tuple(r) for r in job.offsets.current("carga-votos", "votos").collect()) == [(0, 1, 4), (1, 4, 5)]


def test_offset_store_prefers_the_newest_save(spark, scratch):
    store = OffsetStore(spark, f"{scratch}/offsets")
    ranges = "partition int, from_offset long, until_offset long"
    store.save("g", "t", spark.createDataFrame([(0, 10, 20), (1, 5, 9)], ranges), 7)
    # A restart with a new checkpoint numbers batches from 0 again.
    fresh = OffsetStore(spark, f"{scratch}/offsets")
    fresh.save("g", "t", spark.createDataFrame([(0, 20, 25)], ranges), 0)
    assert sorted(tuple(r) for r in OffsetStore(spark, f"{scratch}/offsets").current("g", "t").collect()) == [(0, 20, 25), (1, 5, 9)]
    assert OffsetStore(spark, f"{scratch}/offsets").current("other", "t").count() == 0


def test_stream_with_crash_equals_batch_load(spark, sf001, scratch, monkeypatch):
    from pyspark.sql import Window

    docs = spark.read.parquet(os.path.join(sf001, "vote_documents.parquet"))
    parties_t = spark.read.parquet(os.path.join(sf001, "parties.parquet"))
    voters_t = spark.read.parquet(os.path.join(sf001, "voters.parquet"))
    batch = votes.voters_table(spark, f"{scratch}/batch", votes.initial_voters(voters_t, votes.VOTE_ORDER))
    votes.load_vote_documents(batch, docs, parties_t)
    # The same documents as messages of one partition, offsets in load order.
    ordered = docs.withColumn("offset", F.row_number().over(Window.orderBy("modified_at", "file_name")).cast("long"))
    msgs = ordered.select(
        F.lit("votos").alias("topic"), F.lit(0).alias("partition"), "offset",
        F.lit(None).cast("string").alias("msg_key"), F.col("content").alias("value"),
    )
    for i in range(3):
        msgs.where(F.col("offset") % 3 == i).coalesce(1).write.parquet(f"{scratch}/in/{i}")
    src, state = f"{scratch}/in", f"{scratch}/state"
    with monkeypatch.context() as patch, pytest.raises(Exception):
        fail_after_batch(patch, 1)
        run_votes_stream(spark, stream_of(spark, src), parties_t, voters_t, state)
    job = run_votes_stream(spark, stream_of(spark, src), parties_t, voters_t, state)
    assert table_rows(job.table) == table_rows(batch)


def test_a_failed_first_start_does_not_block_the_next(spark, scratch):
    import os

    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batch(spark, src, "b1", [("votos", 0, 1, None, '{"cpf": "00000000001", "idade": 50, "sigla": "P1"}')])
    os.makedirs(f"{state}/parties-snapshot/_temporary")
    job = run_votes_stream(spark, stream_of(spark, src), parties(spark), existing_voters(spark), state)
    assert ("00000000001", None, 50, "One") in table_rows(job.table)


def test_a_stream_continues_a_batch_load_and_another_store_gets_its_voters(spark, scratch):
    batch = votes.voters_table(spark, f"{scratch}/batch", votes.initial_voters(existing_voters(spark), votes.VOTE_ORDER))
    docs = spark.createDataFrame([("f", None, '{"cpf": "00000000001", "idade": 3, "sigla": "P2"}')], "file_name string, modified_at timestamp, content string")
    votes.load_vote_documents(batch, docs, parties(spark))
    assert ("00000000001", None, 3, "Two") in table_rows(batch)
    src, state = f"{scratch}/in", f"{scratch}/state"
    write_batch(spark, src, "b1", [("votos", 0, 1, None, '{"cpf": "00000000001", "idade": 9, "sigla": "P1"}')])
    job = run_votes_stream(spark, stream_of(spark, src), parties(spark), batch.read(), state, also_append=("json", {"path": f"{scratch}/store"}))
    assert ("00000000001", None, 9, "One") in table_rows(job.table)
    assert [(r.cpf, r.idade, r.partido) for r in spark.read.json(f"{scratch}/store").collect()] == [("00000000001", 9, "One")]
    votes.append_voters(docs, parties(spark), "orc", {"path": f"{scratch}/orc"})
    assert [(r.cpf, r.idade, r.partido) for r in spark.read.orc(f"{scratch}/orc").collect()] == [("00000000001", 3, "Two")]


def test_partitions_without_a_save_start_at_the_earliest_offset(spark, scratch):
    import json

    from tessera.sources.offsets import OffsetStore

    store = OffsetStore(spark, f"{scratch}/offsets")
    store.save("g", "t", spark.createDataFrame([(1, 5, 9)], "partition int, from_offset long, until_offset long"), 0)
    assert json.loads(store.starting_offsets("g", "t", partitions=3)) == {"t": {"0": -2, "1": 5, "2": -2}}


def test_only_rejected_messages_are_quarantined(spark, sf001, scratch):
    checked = votes.vote_message_validation(spark, sf001, f"{scratch}/rejected")
    held = spark.read.parquet(f"{scratch}/rejected")
    assert held.where("status = 'ok'").isEmpty()
    assert held.count() == checked.where("status <> 'ok'").count() > 0
    msgs = spark.read.parquet(f"{sf001}/vote_messages.parquet").select("topic", "partition", "offset", "value").distinct()
    assert held.select(*msgs.columns).exceptAll(msgs).isEmpty()


def test_validation_shuffles_no_bodies(spark, sf001):
    msgs, parties = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("vote_messages", "parties"))
    statuses = votes.message_statuses(msgs, parties)
    plan = statuses._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(topic") == 1 and "SortAggregate" not in plan and "SortMergeJoin" not in plan
    good, _ = votes.split_messages(msgs, statuses.checkpoint())
    assert "Exchange hashpartitioning" not in good._jdf.queryExecution().executedPlan().toString()
