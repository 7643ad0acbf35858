"""Keyed tables: latest row per key, idempotent change sets, initial state."""

import time

import pytest
from pyspark.sql import functions as F

from tessera.sources.keyed import KeyedTable


def rows(table):
    return sorted((tuple(r) for r in table.read().collect()), key=str)


def test_upserts_resolve_by_order(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], ["v"])
    first = spark.createDataFrame([("a", 1, 1), ("a", 2, 2), ("b", 1, 1)], "k string, v int, o int")
    for label in ("one", "one-again"):
        table.upsert(first, F.col("o"), label)
        assert rows(table) == [("a", 2), ("b", 1)]
    table.upsert(spark.createDataFrame([("a", 9, 0), ("b", 5, 3), ("c", 7, 1)], "k string, v int, o int"), F.col("o"), "two")
    assert rows(table) == [("a", 2), ("b", 5), ("c", 7)]


def test_a_clock_set_back_between_writes_loses_nothing(spark, scratch, monkeypatch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], ["v"])
    table.upsert(spark.createDataFrame([("a", 1)], "k string, v int"), F.lit(1), "one")
    now = time.time_ns()
    monkeypatch.setattr(time, "time_ns", lambda: now - 3600 * 10**9)
    table.upsert(spark.createDataFrame([("a", 2)], "k string, v int"), F.lit(2), "two")
    assert rows(table) == [("a", 2)]


def test_initial_table_is_read_in_place_and_compared_by_order(spark, scratch):
    initial = spark.createDataFrame([("a", 1, 0), ("z", 26, 5), (None, 7, 0)], "k string, v int, _order int")
    table = KeyedTable(spark, f"{scratch}/t", ["k"], ["v"], initial=initial)
    assert rows(table) == [("a", 1), ("z", 26), (None, 7)]
    assert not table.exists()
    table.upsert(spark.createDataFrame([("a", 2, 1), ("z", 0, 4), (None, 8, 1), ("n", 3, 0)], "k string, v int, o int"), F.col("o"), "one")
    assert rows(table) == [("a", 2), ("n", 3), ("z", 26), (None, 8)]
    # The resolved rows start a new table, and older orders still lose to them.
    table.resolved().write.parquet(f"{scratch}/resolved")
    new = KeyedTable(spark, f"{scratch}/new", ["k"], ["v"], initial=spark.read.parquet(f"{scratch}/resolved"))
    new.upsert(spark.createDataFrame([("a", 0, 0), ("n", 4, 1)], "k string, v int, o int"), F.col("o"), "two")
    assert rows(new) == [("a", 2), ("n", 4), ("z", 26), (None, 8)]


def test_reading_few_changes_neither_sorts_nor_shuffles_the_existing_table(spark, scratch):
    spark.range(1000).selectExpr("cast(id as string) k", "1 v", "0 _order").write.parquet(f"{scratch}/initial")
    table = KeyedTable(spark, f"{scratch}/t", ["k"], ["v"], initial=spark.read.parquet(f"{scratch}/initial"))
    table.upsert(spark.createDataFrame([("5", 2)], "k string, v int"), F.lit(1), "one")
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin [k" not in plan.split("Union")[1].split("BroadcastExchange")[0]
    assert table.read().count() == 1000


def test_an_order_of_another_type_is_refused_before_writing(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], ["v"])
    one = spark.createDataFrame([("a", 1)], "k string, v int")
    table.upsert(one, F.lit(1), "one")
    with pytest.raises(ValueError, match="ordered by int"):
        table.upsert(one, F.lit("2"), "two")
    assert rows(table) == [("a", 1)]
