"""Queries whose exact rows are open (approximations, any-n rows, batching
dependent positions), checked against brute-force versions."""

import os

from pyspark.sql import functions as F

from tessera.plans import activity, pageviews
from tessera.streaming import votes_stream_offsets


def test_approx_distinct_logins_within_five_percent(spark, sf001):
    exact = spark.read.parquet(os.path.join(sf001, "activity_events.parquet")).select("actor.login").where("login is not null").distinct().count()
    estimate = activity.approx_distinct_logins(spark, sf001).collect()[0].estimate
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_quantiles_rank_error(spark, sf001):
    parsed = pageviews.pageviews(spark, sf001).where(F.col("domain").isNotNull() & F.col("viewCount").isNotNull())
    values = {}
    for r in parsed.select("domain", "viewCount").collect():
        values.setdefault(r.domain, []).append(r.viewCount)
    for r in pageviews.approx_view_quantiles(spark, sf001).collect():
        vs = sorted(values[r.domain])
        n = len(vs)
        for q, got in ((0.5, r.p50), (0.95, r.p95)):
            assert got in vs
            ranks = [i for i, v in enumerate(vs) if v == got]
            assert any(abs(i - q * n) <= 0.01 * n + 1 for i in ranks)


def test_first_five_are_parsed_rows(spark, sf001):
    parsed = {tuple(r) for r in pageviews.pageviews(spark, sf001).select(*pageviews.PARSED_COLUMNS).collect()}
    five = [tuple(r) for r in pageviews.first_five_pageviews(spark, sf001).collect()]
    assert len(five) == 5 and all(r in parsed for r in five)


def test_stream_offsets_cover_each_partition(spark, sf001):
    msgs = spark.read.parquet(os.path.join(sf001, "vote_messages.parquet")).where(F.col("topic") == "votos")
    bounds = {r.partition: (r.lo, r.hi) for r in msgs.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect()}
    saved = {r.partition: (r.from_offset, r.until_offset) for r in votes_stream_offsets(spark, sf001).collect()}
    assert set(saved) == set(bounds)
    for p, (lo, hi) in bounds.items():
        frm, until = saved[p]
        assert until == hi + 1 and lo <= frm < until


def test_sorted_positions_are_a_permutation(spark, sf001):
    rows = pageviews.pageviews_sorted(spark, sf001).select("position").collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
