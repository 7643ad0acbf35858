"""Parsing, casting, lookup and binding decisions on rows the tests build."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.text import lenient_integral, lenient_multiply, split_whitespace
from tessera.operators.lookup import latest_per_key, strict_lookup
from tessera.operators.records import RecordBindingError, bind_record, row_filter, row_map
from tessera.plans.catalog import CATALOG_RECORD
from tessera.plans.pageviews import parse_pageviews
from tessera.plans.people import classify_people_lines, parse_people
from tessera.plans.votes import message_statuses, message_votes


def lines(spark, values, name="value"):
    return spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], f"file_name string, line_no long, {name} string")


def test_pageview_fields_missing_extra_tabs_and_leading_space(spark):
    # Made-up log lines, ragged on purpose.
    df = parse_pageviews(lines(spark, ["qq Front_Room 4 6", "en\tA  7 9 extra", " en B 1 2", "en", "", "en C 5 \t"]))
    got = [tuple(r)[2:] for r in df.orderBy("line_no").collect()]
    assert got == [
        ("qq", "Front_Room", 4, 6),
        ("en", "A", 7, 9),
        ("", "en", None, 1),
        ("en", None, None, None),
        ("", None, None, None),
        ("en", "C", 5, None),
    ]


def test_lenient_numbers_round_half_away_and_reject_text(spark):
    df = spark.createDataFrame([(v,) for v in ["3.7", "-2.5", "x", "", "3000000000", "1e3", "+4", ".5"]], "v string")
    got = [r[0] for r in df.select(lenient_integral("v", "int")).collect()]
    assert got == [4, -3, None, None, None, None, 4, 1]
    big = spark.createDataFrame([("3000000000",), ("99999999999999999999",)], "v string")
    assert [r[0] for r in big.select(lenient_integral("v", "bigint")).collect()] == [3000000000, None]


def test_split_whitespace_empty_line(spark):
    df = spark.createDataFrame([("",)], "v string").select(split_whitespace("v").alias("a"))
    assert df.collect()[0].a == [""]


def test_multiply_by_text_is_null_and_discount_is_unrounded(spark):
    df = spark.createDataFrame([(10.97,), (None,)], "price double")
    assert [r[0] for r in df.select(lenient_multiply("price", "A")).collect()] == [None, None]
    assert df.select(F.col("price") * F.lit(0.9)).collect()[0][0] == 9.873000000000001


def test_people_lines_tolerate_bad_rows(spark):
    # Made-up people records, some deliberately broken.
    raw = [
        '{"name": "Ivo", "gender": "M", "age": 35}',
        '{"name": "Mara", "gender": "F", "age": "40"}',
        '{"name": "Tilda", "gender": " F", "age": 52.5, "nickname": "S"}',
        '[{"name": "A", "age": 1}, {"name": "B"}]',
        '{"name": "Trunc',
        "   ",
        "[]",
    ]
    people = parse_people(lines(spark, raw)).orderBy("line_no").collect()
    assert [(p.name, p.gender, p.age) for p in people] == [
        ("Ivo", "M", 35),
        ("Mara", "F", None),
        ("Tilda", " F", None),
        ("A", None, 1),
        ("B", None, None),
        (None, None, None),
    ]
    rejected = {r.line_no: r.reason for r in classify_people_lines(lines(spark, raw)).collect()}
    assert rejected == {1: "bad_age", 2: "bad_age", 4: "malformed"}


def test_latest_per_key_and_strict_lookup(spark):
    parties = spark.createDataFrame(
        [("P1", "Old", 1), ("P1", "New", 2), ("P2", "B", 1), ("P2", "A", 1)], "sigla string, partido string, updated_at int"
    )
    names = latest_per_key(parties, "sigla", "partido", ["updated_at"])
    assert sorted(tuple(r) for r in names.collect()) == [("P1", "New"), ("P2", "B")]
    facts = spark.createDataFrame([("1", "P1"), ("2", "P2")], "cpf string, sigla string")
    assert strict_lookup(facts, names, "sigla", "partido").count() == 2
    for bad in ["XYZ", None]:
        facts = spark.createDataFrame([("1", "P1"), ("2", bad)], "cpf string, sigla string")
        with pytest.raises(Exception, match="unknown or null key"):
            strict_lookup(facts, names, "sigla", "partido").collect()


def test_bind_record_checks_before_running(spark):
    ok = spark.createDataFrame([("a", "Pop", 1.5, "t")], "artist string, CATEGORY string, price double, title string")
    assert bind_record(ok, CATALOG_RECORD).columns == ["title", "artist", "category", "price"]
    missing = ok.drop("artist")
    with pytest.raises(RecordBindingError, match="missing column artist"):
        bind_record(missing, CATALOG_RECORD)
    text_price = spark.createDataFrame([("a", "Pop", "1.5", "t")], "artist string, category string, price string, title string")
    with pytest.raises(RecordBindingError, match="price"):
        bind_record(text_price, CATALOG_RECORD)


def test_row_filter_and_row_map_python_paths(spark):
    df = spark.createDataFrame([("Pop", 1.0), ("pop", 2.0), (None, 3.0)], "category string, price double")
    assert row_filter(df, F.col("category") == "Pop").count() == 1
    assert row_filter(df, lambda pdf: pdf["category"] == "Pop").count() == 1
    schema = T.StructType([T.StructField("price", T.DoubleType())])
    mapped = row_map(df, lambda pdf: pdf[["price"]] * 2, schema)
    assert sorted(r.price for r in mapped.collect()) == [2.0, 4.0, 6.0]


def _messages(spark, bodies):
    rows = [("votos", 0, i, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, msg_key string, value string")


def test_message_shapes(spark):
    # Made-up vote messages.
    bodies = ['{"cpf": "1", "sigla": "P1"}', '[{"cpf": "2", "sigla": "P1"}, {"cpf": "3", "sigla": "P1"}]', None, "  ", ""]
    votes = message_votes(_messages(spark, bodies)).collect()
    assert sorted((v.offset, v.position, v.cpf) for v in votes) == [(0, 0, "1"), (1, 0, "2"), (1, 1, "3")]


def test_message_classification(spark):
    # Made-up vote messages, most of them broken on purpose.
    bodies = [
        '{"cpf": "1", "idade": 30, "sigla": "P1"}',
        " ",
        '{"cpf": "1", "sigla": "P1"',
        '[{"cpf": "1", "idade": "30", "sigla": "P1"}]',
        '[{"cpf": "1", "sigla": "P1"}, {"cpf": "2", "sigla": "XYZ"}]',
        '{"cpf": "1", "sigla": null}',
        "not json",
        "[1, 2]",
        "[]",
        '[{"idade": 1.5, "sigla": "XYZ"}]',
    ]
    parties = spark.createDataFrame([("P1", "Um", 1)], "sigla string, partido string, updated_at int")
    got = {r.offset: (r.status, r.votes) for r in message_statuses(_messages(spark, bodies), parties).collect()}
    assert got == {
        0: ("ok", 1),
        1: ("empty", 0),
        2: ("malformed", 0),
        3: ("bad_type", 1),
        4: ("unknown_party", 2),
        5: ("unknown_party", 1),
        6: ("malformed", 0),
        7: ("malformed", 0),
        8: ("ok", 0),
        9: ("bad_type", 1),
    }


def test_truncated_nested_line_is_all_null(spark):
    from tessera.functions.json import PERSON_WITH_ADDRESS_SCHEMA

    # A made-up person line cut off inside the nested address.
    raw = ['{"name": "Ulo", "gender": "F", "age": 34, "address": {"city": ', '{"name": "Ana", "address": {"zip": "01234"}}']
    rows = parse_people(lines(spark, raw), PERSON_WITH_ADDRESS_SCHEMA).orderBy("line_no").collect()
    assert (rows[0].name, rows[0].age, rows[0].address) == (None, None, None)
    assert (rows[1].name, rows[1].address.zip) == ("Ana", "01234")


def test_text_after_a_json_value_is_not_valid(spark):
    # Made-up lines: a record followed by junk, two records, and a clean one.
    raw = ['{"name": "A", "age": 1} xx', '{"name": "B"}{"name": "C"}', '{"name": "D"}, {"name": "E"}', '{"name": "F", "age": 2}\n']
    people = [(p.name, p.age) for p in parse_people(lines(spark, raw)).orderBy("line_no").collect()]
    assert people == [(None, None), (None, None), (None, None), ("F", 2)]
    rejected = {r.line_no: r.reason for r in classify_people_lines(lines(spark, raw)).collect()}
    assert rejected == {0: "malformed", 1: "malformed", 2: "malformed"}


def test_latest_per_key_keeps_null_keys_and_null_orders(spark):
    df = spark.createDataFrame(
        [(None, "a", 1), (None, "b", 2), ("K", "x", None), ("K", "y", None), ("J", "p", 1)],
        "sigla string, partido string, updated_at int",
    )
    got = sorted((r.sigla or "", r.partido) for r in latest_per_key(df, "sigla", "partido", ["updated_at"]).collect())
    assert got == [("", "b"), ("J", "p"), ("K", "y")]


def test_file_hour_is_wall_clock_in_any_session_time_zone(spark):
    import datetime as dt

    from tessera.plans.pageviews import file_hour

    names = spark.createDataFrame([("pageviews-20261003-140000-00017.txt",), ("pageviews-20261399-000000-1.txt",), ("other.txt",)], "file_name string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert [r[0] for r in names.select(file_hour()).collect()] == [dt.datetime(2026, 10, 3, 14, 0), None, None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_repo_and_org_rankings_keep_null_ids(spark, scratch):
    import os

    from tessera.plans import activity

    schema = "id long, repo struct<id:long,name:string>, org struct<id:long,login:string>, actor struct<id:long,login:string>"
    rows = [
        (1, (None, "ghost/old"), (None, "nobody"), (1, "a")),
        (2, (None, "ghost/new"), (None, "nobody2"), (2, "b")),
        (2, (None, "ghost/new"), (None, "nobody2"), (2, "b")),
        (3, (7, "r/seven"), (5, "five"), (1, "a")),
    ]
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "activity_events.parquet"))
    repos = [tuple(r) for r in activity.top_repos(spark, scratch).orderBy("rank").collect()]
    assert repos == [(1, None, "ghost/new", 2), (2, 7, "r/seven", 1)]
    orgs = sorted((r.org_id or 0, r.login, r.events, r.actors) for r in activity.org_event_counts(spark, scratch).collect())
    assert orgs == [(0, "nobody2", 2, 2), (5, "five", 1, 1)]


# Texts that are not one JSON value, broken on purpose for the test.
BROKEN = ['{"cpf": "1", "sigla": "P"}]', '{"cpf": "1"}] x', '{"cpf": "1"}}', '{"cpf": "1"}],[{"cpf": "2"}]', '{"cpf": "1"},"w":{"cpf": "2"}']


def test_text_after_a_json_value_is_never_ignored(spark):
    import pytest

    from tessera.plans.people import parse_people
    from tessera.plans.votes import parse_vote_documents

    assert [r.reason for r in classify_people_lines(lines(spark, BROKEN)).collect()] == ["malformed"] * len(BROKEN)
    assert [tuple(r)[2:] for r in parse_people(lines(spark, BROKEN)).collect()] == [(None, None, None)] * len(BROKEN)
    for text in BROKEN:
        docs = spark.createDataFrame([("f", None, text)], "file_name string, modified_at timestamp, content string")
        with pytest.raises(Exception, match="malformed JSON"):
            parse_vote_documents(docs).collect()


def test_people_arrays_keep_their_objects(spark):
    # Made-up people records beside other values.
    raw = ['[{"name": "d", "age": 4}, 5]', '[{"name": "e"}, null]', '[7]', '{"name": "f", "age": 1, "age": 2}']
    got = sorted(tuple(r)[1:] for r in parse_people(lines(spark, raw)).collect())
    assert [g[:2] for g in got] == [(0, "d"), (1, "e"), (3, "f")] and got[0][3] == 4
    assert [r.line_no for r in classify_people_lines(lines(spark, raw)).orderBy("line_no").collect()] == [0, 1, 2]


def test_only_the_six_whitespace_characters_end_a_field(spark):
    df = spark.createDataFrame([(f"en A 5 {c}",) for c in "\x85\u2028\u2029"], "v string")
    assert [r.n for r in df.select(lenient_integral(split_whitespace("v")[2], "int").alias("n")).collect()] == [5, 5, 5]
