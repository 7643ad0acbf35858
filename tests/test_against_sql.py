"""Every query with a reference SQL statement must return the same rows as
DuckDB running that statement over the same tables (at sf0.01 and on the
small table copy holding nulls, repeats and repeated keys)."""

import os

import pytest

from tessera import streaming
from tessera.plans import activity, attendance, catalog, messages, pageviews, people, text_search, votes
from tests.compare import assert_same

CASES = [
    (streaming.contributor_sessions, activity.CONTRIBUTOR_SESSIONS_SQL),
    (text_search.text_search_index, text_search.TEXT_SEARCH_INDEX_SQL),
    (votes.overwritten_votes, votes.OVERWRITTEN_VOTES_SQL),
    (votes.party_standings, votes.PARTY_STANDINGS_SQL),
    (votes.votes_party_as_of, votes.VOTES_PARTY_AS_OF_SQL),
    (activity.contributor_retention, activity.CONTRIBUTOR_RETENTION_SQL),
    (attendance.similar_items, attendance.SIMILAR_ITEMS_SQL),
    (pageviews.pageview_table_load, pageviews.PAGEVIEW_TABLE_LOAD_SQL),
    (pageviews.trending_pages, pageviews.TRENDING_PAGES_SQL),
    (votes.party_switches, votes.PARTY_SWITCHES_SQL),
    (streaming.voter_changes_stream, votes.VOTER_CHANGES_STREAM_SQL),
    (streaming.votes_batch_then_stream, votes.VOTES_BATCH_THEN_STREAM_SQL),
    (streaming.votes_stream_restart, votes.VOTES_STREAM_RESTART_SQL),
    (activity.actor_logins, activity.ACTOR_LOGINS_SQL),
    (activity.actor_structs, activity.ACTOR_STRUCTS_SQL),
    (activity.login_event_counts, activity.LOGIN_EVENT_COUNTS_SQL),
    (activity.activity_top_contributors, activity.ACTIVITY_TOP_CONTRIBUTORS_SQL),
    (activity.top_contributors_sql, activity.TOP_CONTRIBUTORS_ENTRY_COUNT_SQL),
    (activity.distinct_logins, activity.DISTINCT_LOGINS_SQL),
    (activity.create_event_count, activity.CREATE_EVENT_COUNT_SQL),
    (activity.one_event_per_type, activity.ONE_EVENT_PER_TYPE_SQL),
    (activity.event_type_counts, activity.EVENT_TYPE_COUNTS_SQL),
    (activity.daily_type_counts, activity.DAILY_TYPE_COUNTS_SQL),
    (activity.top_repos, activity.TOP_REPOS_SQL),
    (activity.org_event_counts, activity.ORG_EVENT_COUNTS_SQL),
    (activity.org_top_contributors, activity.ORG_TOP_CONTRIBUTORS_SQL),
    (streaming.activity_stream_login_counts, activity.ACTIVITY_STREAM_LOGIN_COUNTS_SQL),
    (catalog.catalog_min_price_by_category, catalog.CATALOG_MIN_PRICE_BY_CATEGORY_SQL),
    (catalog.catalog_min_price_typed, catalog.CATALOG_MIN_PRICE_TYPED_SQL),
    (catalog.catalog_discount_prices, catalog.CATALOG_DISCOUNT_PRICES_SQL),
    (catalog.catalog_price_times_text, catalog.CATALOG_PRICE_TIMES_TEXT_SQL),
    (catalog.catalog_typed, catalog.CATALOG_TYPED_SQL),
    (catalog.catalog_pop_filter, catalog.CATALOG_POP_FILTER_SQL),
    (catalog.catalog_price_stats, catalog.CATALOG_PRICE_STATS_SQL),
    (pageviews.pageviews_parse, pageviews.PAGEVIEWS_PARSE_SQL),
    (pageviews.pageviews_sorted, pageviews.PAGEVIEWS_SORTED_SQL),
    (pageviews.en_prefix_pages_sorted, pageviews.EN_PREFIX_PAGES_SORTED_SQL),
    (pageviews.en_pages_over_500_views, pageviews.EN_PAGES_OVER_500_VIEWS_SQL),
    (pageviews.pageview_top_pages, pageviews.PAGEVIEW_TOP_PAGES_SQL),
    (pageviews.pageview_top_articles, pageviews.PAGEVIEW_TOP_ARTICLES_SQL),
    (pageviews.even_views_square_sum, pageviews.EVEN_VIEWS_SQUARE_SUM_SQL),
    (pageviews.views_by_domain, pageviews.VIEWS_BY_DOMAIN_SQL),
    (pageviews.top_pages_per_domain, pageviews.TOP_PAGES_PER_DOMAIN_SQL),
    (pageviews.namespace_counts, pageviews.NAMESPACE_COUNTS_SQL),
    (pageviews.pageview_hourly_views, pageviews.PAGEVIEW_HOURLY_VIEWS_SQL),
    (streaming.pageview_stream_domain_totals, pageviews.PAGEVIEW_STREAM_DOMAIN_TOTALS_SQL),
    (people.people_declared_read, people.PEOPLE_DECLARED_READ_SQL),
    (people.people_address_read, people.PEOPLE_ADDRESS_READ_SQL),
    (people.people_over_25, people.PEOPLE_OVER_25_SQL),
    (people.people_aged_26_to_49, people.PEOPLE_AGED_26_TO_49_SQL),
    (people.people_female, people.PEOPLE_FEMALE_SQL),
    (people.people_count_by_gender, people.PEOPLE_COUNT_BY_GENDER_SQL),
    (people.people_count_by_state, people.PEOPLE_COUNT_BY_STATE_SQL),
    (people.people_oldest_female, people.PEOPLE_OLDEST_FEMALE_SQL),
    (people.people_rejected_lines, people.PEOPLE_REJECTED_LINES_SQL),
    (attendance.attendance_union_all, attendance.ATTENDANCE_UNION_ALL_SQL),
    (attendance.attendance_union_distinct, attendance.ATTENDANCE_UNION_DISTINCT_SQL),
    (attendance.attendance_intersect, attendance.ATTENDANCE_INTERSECT_SQL),
    (attendance.attendance_subtract, attendance.ATTENDANCE_SUBTRACT_SQL),
    (attendance.attendance_exclusive, attendance.ATTENDANCE_EXCLUSIVE_SQL),
    (attendance.attendance_recommendations, attendance.ATTENDANCE_RECOMMENDATIONS_SQL),
    (attendance.cohort_pair_overlap, attendance.COHORT_PAIR_OVERLAP_SQL),
    (text_search.text_line_total, text_search.TEXT_LINE_TOTAL_SQL),
    (text_search.diamond_line_count, text_search.DIAMOND_LINE_COUNT_SQL),
    (text_search.lines_without_diamond, text_search.LINES_WITHOUT_DIAMOND_SQL),
    (text_search.glob_data_diamond_count, text_search.GLOB_DATA_DIAMOND_COUNT_SQL),
    (text_search.line_counts_per_file, text_search.LINE_COUNTS_PER_FILE_SQL),
    (text_search.word_counts, text_search.WORD_COUNTS_SQL),
    (text_search.diamond_lines_per_file, text_search.DIAMOND_LINES_PER_FILE_SQL),
    (streaming.streaming_line_search, text_search.STREAMING_LINE_SEARCH_SQL),
    (messages.resume_points, messages.RESUME_POINTS_SQL),
    (messages.offsets_for_group, messages.OFFSETS_FOR_GROUP_SQL),
    (messages.replay_from_resume, messages.REPLAY_FROM_RESUME_SQL),
    (messages.offset_ranges_in_topic, messages.OFFSET_RANGES_IN_TOPIC_SQL),
    (messages.offset_gaps, messages.OFFSET_GAPS_SQL),
    (messages.redelivered_messages, messages.REDELIVERED_MESSAGES_SQL),
    (messages.consumer_lag, messages.CONSUMER_LAG_SQL),
    (votes.party_lookup, votes.PARTY_LOOKUP_SQL),
    (votes.vote_documents_parse, votes.VOTE_DOCUMENTS_PARSE_SQL),
    (votes.votes_batch, votes.VOTES_BATCH_SQL),
    (votes.party_tally, votes.PARTY_TALLY_SQL),
    (votes.voter_changes, votes.VOTER_CHANGES_SQL),
    (streaming.stream_voter_changes, votes.STREAM_VOTER_CHANGES_SQL),
    (votes.hot_voters, votes.HOT_VOTERS_SQL),
    (votes.vote_message_validation, votes.VOTE_MESSAGE_VALIDATION_SQL),
    (streaming.votes_stream, votes.VOTES_STREAM_SQL),
    (streaming.votes_stream_quarantined, votes.VOTES_STREAM_QUARANTINED_SQL),
    (streaming.votes_per_hour, votes.VOTES_PER_HOUR_SQL),
    (streaming.votes_by_party_and_hour, votes.VOTES_BY_PARTY_AND_HOUR_SQL),
]


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    df = query(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert_same(df, sf001, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql):
    odd = os.path.join(data_root, "odd")
    assert_same(query(spark, odd), odd, sql)


@pytest.fixture(scope="module")
def empty_dir(spark, sf001, tmp_path_factory):
    """Zero-row copies of every table, with the same schemas."""
    folder = str(tmp_path_factory.mktemp("empty-tables"))
    for name in os.listdir(sf001):
        if name.endswith(".parquet"):
            spark.read.parquet(os.path.join(sf001, name)).limit(0).coalesce(1).write.parquet(os.path.join(folder, name))
    return folder


EMPTY_CASES = [c for c in CASES if c[0] is not text_search.line_counts_per_file]


@pytest.mark.parametrize("query,sql", EMPTY_CASES, ids=[q.__name__ for q, _ in EMPTY_CASES])
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query, sql):
    assert_same(query(spark, empty_dir), empty_dir, sql)


def test_line_counts_fail_without_paths(spark, empty_dir):
    with pytest.raises(ValueError):
        text_search.line_counts_per_file(spark, empty_dir)
