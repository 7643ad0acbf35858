"""Stored summaries, frequent sets, sessions and as-of lookups on small tables."""

import collections
import datetime as dt
import itertools
import os
import random

import pytest

from tessera.operators.lookup import value_as_of
from tessera.operators.sets import frequent_sets
from tessera.plans import activity, attendance, text_search
from tessera.sources.keyed import KeyedTable
from tessera.streaming.sessions import current_sessions, run_sessions
from tessera.streaming.sources import file_stream
from tests.compare import duckdb_rows

NOON = dt.datetime(2026, 3, 1, 12)


def at(minutes):
    return NOON + dt.timedelta(minutes=minutes)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_login_estimates_of_every_range(spark, data_root, scratch, folder):
    path = os.path.join(data_root, folder)
    exact = {(a, b): n for a, b, n in duckdb_rows(path, activity.LOGINS_BY_RANGE_SQL)[1]}
    got = {(r.from_day, r.to_day): r.estimate for r in activity.logins_by_range(spark, path, f"{scratch}/days").collect()}
    assert got.keys() == exact.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())
    first, last = max(exact, key=lambda k: exact[k])
    stored = spark.read.parquet(f"{scratch}/days")
    assert activity.logins_between(stored.unionByName(stored), first, last).first().estimate == got[first, last]
    assert activity.logins_between(stored, "1999-01-01", "1999-02-01").first().estimate == 0


def test_a_day_without_logins_counts_none(spark, scratch):
    rows = [("2026-01-01T00:00:00Z", (None,)), ("2026-01-02T00:00:00Z", ("a",))]
    spark.createDataFrame(rows, "created_at string, actor struct<login:string>").write.parquet(f"{scratch}/activity_events.parquet")
    got = {(r.from_day[-1], r.to_day[-1]): r.estimate for r in activity.logins_by_range(spark, scratch).collect()}
    assert got == {("1", "1"): 0, ("1", "2"): 1, ("2", "2"): 1}


def brute_force_sets(rows, needed):
    own = collections.defaultdict(set)
    for user, item in rows:
        if item is not None:
            own[user].add(item)
    found, size = {}, 1
    level = [(i,) for i in sorted(set().union(*own.values()))]
    while level:
        count = {s: sum(set(s) <= items for items in own.values()) for s in level}
        new = {s: n for s, n in count.items() if n >= needed}
        found |= new
        size += 1
        single = sorted({i for s in new for i in s})
        level = [s + (i,) for s in new for i in single if i > s[-1]]
    return found


def test_frequent_sets_equal_brute_force(spark):
    rng = random.Random(2)
    # 21 users, so that five percent is more than one of them.
    rows = [(u, rng.choice(["a", "B", "b", "é", "c", "d", None])) for u in range(20) for _ in range(9)] + [(99, None)]
    for percent in (5, 30):
        want = brute_force_sets(rows, 2 if percent == 5 else 7)
        got = frequent_sets(spark.createDataFrame(rows, "user_id long, item string"), "item", "user_id", percent).collect()
        assert len(got) == len(want) > 6 and {tuple(r["items"]): r.members for r in got} == want
        assert all(r.share == r.members / 21 for r in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bundles_of_the_attendance_table(spark, data_root, folder):
    rows = duckdb_rows(os.path.join(data_root, folder), "SELECT DISTINCT user_id, item FROM attendance")[1]
    users = len({u for u, _ in rows})
    want = {s: n for s, n in brute_force_sets(rows, max(2, -(-users // 20))).items() if len(s) > 2}
    got = attendance.item_bundles(spark, os.path.join(data_root, folder)).collect()
    assert len(got) == len(want) > 0 and {tuple(r["items"]): r.users for r in got} == want


def test_no_bundles_without_users(spark):
    for rows in ([], [(1, "a"), (1, "b")], [(1, None), (2, None)]):
        assert frequent_sets(spark.createDataFrame(rows, "user_id long, item string"), "item", "user_id", 5).count() == 0


def test_the_stored_index_finds_lines(spark, sf001, scratch):
    text_search.text_search_index(spark, sf001, f"{scratch}/index")
    found = text_search.indexed_lines(spark.read.parquet(f"{scratch}/index"), "diamond").count()
    assert found == text_search.diamond_line_count(spark, sf001).first().lines > 0


def test_values_as_of_a_time_equal_brute_force(spark):
    rng = random.Random(5)
    names = {(k, at(m)): f"{k}{m}" for k in "xyz" for m in rng.sample(range(100), 9)}
    facts = [(i, rng.choice(["x", "y", "z", "X", None]), at(rng.randrange(-5, 110))) for i in range(200)]
    dim = [(k, since, name) for (k, since), name in names.items()] * 2
    got = value_as_of(spark.createDataFrame(facts, "id int, key string, time timestamp"), spark.createDataFrame(dim, "key string, since timestamp, name string"), "key", "time", "name", "since")
    want = {i: max(((since, n) for (k, since), n in names.items() if k == key and since <= time), default=(None, None))[1] for i, key, time in facts}
    assert got.count() == 200 and {r.id: r.name for r in got.collect()} == want


def brute_force_sessions(events):
    out = []
    for actor in {a for _, a, _ in events}:
        times = sorted(t for t, in {(i, t): (t,) for i, a, t in events if a == actor}.values())
        begins = [0] + [i for i in range(1, len(times)) if times[i] - times[i - 1] > 30] + [len(times)]
        out += [(actor, at(times[a]), at(times[b - 1]), b - a) for a, b in itertools.pairwise(begins)]
    return sorted(out)


def test_late_events_join_sessions_and_a_stop_loses_nothing(spark, scratch, monkeypatch):
    rng = random.Random(7)
    events = [(i, rng.choice((1, 1, 2)), rng.randrange(0, 3000)) for i in range(150)] + [(200, 3, 0), (201, 3, 60), (202, 3, 30), (203, 3, 91)]
    for i, part in enumerate((events[:50], events[30:110], events[110:152], events[152:])):  # some arrive twice
        rows = [(n, (a,), at(m).strftime("%Y-%m-%dT%H:%M:%SZ")) for n, a, m in part] + [(900 + i, (None,), "2026-03-01T12:00:00Z"), (950 + i, (1,), "no time")]
        spark.createDataFrame(rows, "id long, actor struct<id:long>, created_at string").write.parquet(f"{scratch}/in/{i}")

    def run():
        return run_sessions(file_stream(spark, f"{scratch}/in/*", spark.read.parquet(f"{scratch}/in/0").schema, 1), f"{scratch}/job")

    upsert = KeyedTable.upsert

    def write_then_fail(self, rows, order, label):
        upsert(self, rows, order, label)
        if label == "batch-2":
            raise RuntimeError("stopped after the write")

    monkeypatch.setattr(KeyedTable, "upsert", write_then_fail)
    with pytest.raises(Exception, match="stopped after the write"):
        run()
    monkeypatch.undo()
    got = sorted(tuple(r) for r in current_sessions(run()).collect())
    assert got == brute_force_sessions(events)
