"""Comparing rows with those before them, the change log of the vote stream, and
loads that keep rejected rows, on small invented tables."""

import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.sequence import with_previous
from tessera.operators.sets import most_similar, shared_members
from tessera.plans import pageviews
from tessera.sources.keyed import KeyedTable
from tessera.sources.offsets import OffsetStore
from tessera.streaming.changes import run_voter_feed
from tessera.streaming.sources import message_stream
from tests.compare import normalized

MESSAGES = "topic string, partition int, offset long, msg_key string, value string, produced_at timestamp"


@pytest.mark.parametrize("span", [1, 7, 1000])
def test_previous_rows_across_runs(spark, span):
    rng = random.Random(span)
    rows = [(rng.choice(["a", "b", None, "a", "a"]), i, rng.choice([None, "x", "y"])) for i in rng.sample(range(300), 120)]
    want, last = set(), {}
    for key, at, value in sorted(rows, key=lambda r: r[1]):
        want.add((key, at, value, key in last, last.get(key)))
        last[key] = value
    got = with_previous(spark.createDataFrame(rows, "k string, at int, v string"), "k", ["at"], ["v"], span)
    assert {(r.k, r.at, r.v, r.previous is not None, r.previous and r.previous.v) for r in got.collect()} == want


@pytest.mark.parametrize("together", [2, 256])
def test_shared_members_equal_brute_force(spark, together):
    rng = random.Random(9)
    held = {m: set(rng.sample("abcdefghij", rng.randint(1, 9))) for m in range(40)} | {100: set("ab"), 101: set("ab"), 102: {"z"}}
    rows = spark.createDataFrame([(i, m) for m, items in held.items() for i in items], "item string, member long")
    of = {i: {m for m in held if i in held[m]} for i in "abcdefghijz"}
    want = {(a, b, len(of[a] & of[b])) for a, b in itertools.permutations(of, 2) if of[a] & of[b]}
    assert {tuple(r) for r in shared_members(rows, "item", "member", together).collect()} == want
    best = {}
    for a, b, n in want:
        best.setdefault(a, []).append((-n / len(of[a] | of[b]), b))
    assert {(r.item, r.rank, r.other) for r in most_similar(rows, "item", "member", 3).collect()} == {
        (a, k + 1, b) for a, others in best.items() for k, (_, b) in enumerate(sorted(others)[:3])
    }


def test_every_line_is_loaded_or_rejected(spark, scratch):
    lines = ["en A 3 9", "en A 3", "# note", "", " en A 3 9", "en B 2.5 7 more", "en C x 7", "en A 3 9"]
    table = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    pageviews.load_pageviews(table, f"{scratch}/log")
    loaded, rejected = pageviews.loaded_pageviews(spark, f"{scratch}/log"), pageviews.rejected_pageviews(spark, f"{scratch}/log")
    assert loaded.columns == ["file_name", "line_no", *pageviews.PARSED_COLUMNS] and rejected.columns == table.columns
    assert sorted(tuple(r)[1:] for r in loaded.collect()) == [(0, "en", "A", 3, 9), (5, "en", "B", 3, 7), (7, "en", "A", 3, 9)]
    assert sorted(tuple(r)[1:] for r in rejected.collect()) == [(i, lines[i]) for i in (1, 2, 3, 4, 6)]


@pytest.fixture(scope="module")
def votes_in_batches():
    """Made-up votes in five batches; later ones repeat earlier deliveries."""
    rng = random.Random(11)
    batches, offset = [], {0: 0, 1: 0}
    for _ in range(5):
        batch = []
        for _ in range(30):
            p = rng.randrange(2)
            offset[p] += rng.randint(1, 3)
            votes = [f'{{"cpf": "{p}{rng.choice("00123")}", "genero": "{rng.choice("FM")}", "idade": {rng.choice((30, 31))}, "sigla": "{rng.choice(("A", "B"))}"}}' for _ in range(rng.randint(1, 2))]
            batch.append(("votos", p, offset[p], None, f"[{', '.join(votes)}]", None))
        batches.append(batch + rng.sample([m for b in [*batches, batch] for m in b], 6))
    return batches


def consume(spark, batches, path, states):
    for i, batch in enumerate(batches):
        spark.createDataFrame(batch, MESSAGES).coalesce(1).write.mode("ignore").parquet(f"{path}/in/{i}")
    parties = spark.createDataFrame([("A", "Alpha", 1), ("B", "Beta", 1)], "sigla string, partido string, updated_at int")
    voters = spark.createDataFrame([("00", "F", 30, "Alpha"), ("09", None, 0, "Gone")], "cpf string, genero string, idade int, partido string")
    for state in states:
        msgs = message_stream(spark, "votos", f"{path}/in/*", format="parquet", schema=MESSAGES, max_per_trigger=1)
        with state:
            feed = run_voter_feed(spark, msgs, parties, voters, f"{path}/state")
    return feed


def by_hand(batches):
    """The log that the votes give when applied one by one."""
    state, seen, log = {"00": ("F", 30, "Alpha")}, set(), []
    for number, batch in enumerate(batches):
        for _, p, offset, _, body, _ in sorted(batch, key=lambda m: m[1:3]):
            if (p, offset) in seen:
                continue
            seen.add((p, offset))
            for position, v in enumerate(json.loads(body)):
                new = (v["genero"], v["idade"], {"A": "Alpha", "B": "Beta"}[v["sigla"]])
                if state.get(v["cpf"]) != new:
                    log.append((p, offset, position, v["cpf"], "update" if v["cpf"] in state else "insert", *new, number))
                    state[v["cpf"]] = new
    return log, state


class Stopped:
    """Runs a stream that is stopped just after ``method`` wrote the third batch."""

    def __init__(self, monkeypatch, owner, method):
        self.patch, self.owner, self.method, self.calls = monkeypatch, owner, method, 0

    def __enter__(self):
        real = getattr(self.owner, self.method)

        def write_then_fail(*args, **named):
            real(*args, **named)
            self.calls += 1
            if self.calls == 3:
                raise RuntimeError("stopped after the write")

        self.patch.setattr(self.owner, self.method, write_then_fail)

    def __exit__(self, kind, *_):
        self.patch.undo()
        return kind is not None


@pytest.mark.parametrize("owner,method", [(KeyedTable, "upsert"), (OffsetStore, "save")], ids=["after-upsert", "after-offsets"])
def test_change_log_survives_a_stop(spark, scratch, monkeypatch, votes_in_batches, owner, method):
    from contextlib import nullcontext

    feed = consume(spark, votes_in_batches, scratch, [Stopped(monkeypatch, owner, method), nullcontext()])
    log, state = by_hand(votes_in_batches)
    assert {r["batch_id"] for r in feed.changes().select("batch_id").collect()} == {0, 1, 2, 3, 4}
    assert normalized(feed.changes().collect()) == normalized(log)
    assert {r.cpf: tuple(r)[1:] for r in feed.table.read().collect()} == state | {"09": (None, 0, "Gone")}
