"""Queries without reference SQL, on small tables the tests write, with
nulls, case variants, repeats and ragged lines."""

import os

from tessera.plans import activity, pageviews
from tessera.streaming import votes_stream_offsets


def write_table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_approx_distinct_on_small_rows(spark, scratch):
    rows = [(("Bob",),), (("bob",),), (("Bob",),), ((None,),), (("ana",),), ((None,),)]
    write_table(spark, scratch, "activity_events", rows, "actor struct<login:string>")
    assert activity.approx_distinct_logins(spark, scratch).collect()[0].estimate == 3


def test_quantiles_and_first_five_on_ragged_lines(spark, scratch):
    # Made-up log lines, some ragged or junk on purpose.
    lines = ["en A 1 1", "en B 2 1", "en C 3 1", "en D x 1", "en", "", " en E 9 9", "de A 5 1", "de B 3.7 1", "# comment line"]
    write_table(spark, scratch, "pageview_lines", [("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r.domain: (r.p50, r.p95) for r in pageviews.approx_view_quantiles(spark, scratch).collect()}
    # en has views 1, 2, 3 (x and the bare domain are null); de has 5 and 4.
    assert got["en"][0] == 2 and got["en"][1] == 3
    assert got["de"][0] in (4, 5) and got["de"][1] == 5
    assert set(got) == {"en", "de"}
    parsed = {tuple(r) for r in pageviews.pageviews(spark, scratch).select(*pageviews.PARSED_COLUMNS).collect()}
    five = [tuple(r) for r in pageviews.first_five_pageviews(spark, scratch).collect()]
    assert len(five) == 5 and all(r in parsed for r in five)


def test_first_five_returns_all_of_fewer_rows(spark, scratch):
    write_table(spark, scratch, "pageview_lines", [("f", 1, "en A 1 1"), ("f", 2, "")], "file_name string, line_no long, value string")
    got = sorted((tuple(r) for r in pageviews.first_five_pageviews(spark, scratch).collect()), key=repr)
    assert got == sorted([("en", "A", 1, 1), ("", None, None, None)], key=repr)


def test_stream_offsets_on_small_messages(spark, scratch):
    schema = "topic string, partition int, offset long, msg_key string, value string, produced_at timestamp"
    # Made-up messages: a gap, a redelivery, a blank body and another topic.
    rows = [
        ("votos", 0, 3, None, '{"cpf": "1", "sigla": "P1"}', None),
        ("votos", 0, 9, None, '{"cpf": "2", "sigla": "P1"}', None),
        ("votos", 0, 9, None, '{"cpf": "2", "sigla": "P1"}', None),
        ("votos", 2, 0, None, "  ", None),
        ("votos-legado", 1, 7, None, "not json", None),
    ]
    write_table(spark, scratch, "vote_messages", rows, schema)
    write_table(spark, scratch, "parties", [("P1", "Um", None)], "sigla string, partido string, updated_at timestamp")
    write_table(spark, scratch, "voters", [], "cpf string, genero string, idade int, partido string")
    got = sorted(tuple(r) for r in votes_stream_offsets(spark, scratch).collect())
    assert got == [(0, 3, 10), (2, 0, 1)]
