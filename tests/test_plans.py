"""Physical plan shapes that matter on large inputs."""

import pytest
from pyspark.sql import functions as F

from tessera.operators.lookup import strict_lookup
from tessera.plans import activity, catalog, pageviews, people, text_search, votes


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_strict_lookup_broadcasts_small_dimension(spark):
    facts = spark.range(1000).select(F.concat(F.lit("P"), (F.col("id") % 3).cast("string")).alias("sigla"))
    dim = spark.createDataFrame([("P0", "a"), ("P1", "b"), ("P2", "c")], "sigla string, partido string")
    p = plan(strict_lookup(facts, dim, "sigla", "partido"))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_strict_lookup_shuffles_when_dimension_exceeds_limit(spark):
    facts = spark.range(10).select(F.col("id").cast("string").alias("k"))
    dim = spark.range(10).select(F.col("id").cast("string").alias("k"), F.lit("v").alias("v"))
    p = strict_lookup(facts, dim, "k", "v", broadcast_limit=5)._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in p.lower()


@pytest.mark.parametrize("query", [activity.activity_top_contributors, pageviews.pageview_top_pages, pageviews.pageview_top_articles])
def test_top_k_is_take_ordered(spark, sf001, query):
    assert "TakeOrderedAndProject" in plan(query(spark, sf001))


def test_filters_and_columns_reach_the_scan(spark, sf001):
    p = plan(activity.create_event_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,CreateEvent)]" in p
    assert "ReadSchema: struct<type:string>" in p
    p = plan(catalog.catalog_pop_filter(spark, sf001))
    assert "EqualTo(category,Pop)" in p


def test_prefix_filter_is_below_the_sort(spark, sf001):
    rows = pageviews.pageviews(spark, sf001).where(F.col("domain").startswith("en")).orderBy("viewCount")
    p = rows._jdf.queryExecution().optimizedPlan().toString()
    assert p.index("Sort") < p.index("Filter")


def test_group_top_k_limits_before_the_shuffle(spark, sf001):
    p = plan(pageviews.top_pages_per_domain(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


@pytest.mark.parametrize(
    "query",
    [pageviews.pageviews_parse, people.people_declared_read, votes.vote_documents_parse, text_search.word_counts, catalog.catalog_pop_filter],
)
def test_no_python_evaluation(spark, sf001, query):
    p = plan(query(spark, sf001))
    assert "Python" not in p and "ArrowEval" not in p


def test_ties_at_the_cut_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "8", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([tuple(r) for r in activity.activity_top_contributors(spark, sf001).collect()])
            results.append([tuple(r) for r in pageviews.top_pages_per_domain(spark, sf001).orderBy("domain", "rank").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[2] == results[4]
    assert results[1] == results[3] == results[5]
