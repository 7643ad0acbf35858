"""Streaming aggregations resume after a stop without counting twice."""

import os

from tessera.plans import pageviews as pv
from tessera.plans import text_search
from tessera.streaming.jobs import login_counts_stream, run_keyed_aggregation
from tessera.streaming.sources import file_stream


def test_line_search_resumes_without_double_counting(spark, scratch):
    src = f"{scratch}/in"
    schema = "file_name string, line_no long, value string"
    spark.createDataFrame([("a", 1, "diamond"), ("a", 2, "Diamond"), ("b", 1, "x")], schema).write.parquet(f"{src}/1")

    def stream():
        return file_stream(spark, f"{src}/*", spark.read.parquet(f"{src}/1").schema, 1)

    paths = dict(table_path=f"{scratch}/table", checkpoint=f"{scratch}/ck")
    run_keyed_aggregation(spark, text_search.file_matches(stream()), ["file_name"], ["lines", "matching"], **paths)
    spark.createDataFrame([("a", 3, "diamonds"), ("c", 1, "dia mond")], schema).write.parquet(f"{src}/2")
    table = run_keyed_aggregation(spark, text_search.file_matches(stream()), ["file_name"], ["lines", "matching"], **paths)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", 3, 2), ("b", 1, 0), ("c", 1, 0)]


def test_login_counts_drop_redelivered_events_across_batches(spark, scratch):
    src = f"{scratch}/in"
    schema = "id long, actor struct<login:string>"
    spark.createDataFrame([(1, ("x",)), (2, ("x",)), (3, (None,))], schema).write.parquet(f"{src}/1")
    spark.createDataFrame([(2, ("x",)), (4, ("y",))], schema).write.parquet(f"{src}/2")
    stream = file_stream(spark, f"{src}/*", spark.read.parquet(f"{src}/1").schema, 1)
    table = run_keyed_aggregation(
        spark, login_counts_stream(stream), ["login"], ["events"], table_path=f"{scratch}/t", checkpoint=f"{scratch}/ck"
    )
    got = sorted((r.login or "", r.events) for r in table.read().collect())
    assert got == [("", 1), ("x", 2), ("y", 1)]


def test_domain_totals_stream_equals_batch(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "pageview_lines.parquet"))
    batch = sorted(tuple(r) for r in pv.domain_totals(pv.parse_pageviews(lines)).collect())
    from tessera.streaming.jobs import pageview_stream_domain_totals

    streamed = sorted(tuple(r) for r in pageview_stream_domain_totals(spark, sf001).collect())
    assert streamed == batch


def test_stream_over_empty_input_gives_an_empty_table(spark, scratch):
    src = f"{scratch}/in"
    schema = "file_name string, line_no long, value string"
    spark.createDataFrame([], schema).write.parquet(f"{src}/1")
    stream = file_stream(spark, f"{src}/*", spark.read.parquet(f"{src}/1").schema, 1)
    table = run_keyed_aggregation(spark, text_search.file_matches(stream), ["file_name"], ["lines", "matching"], table_path=f"{scratch}/t", checkpoint=f"{scratch}/ck")
    got = table.read()
    assert got.count() == 0 and got.columns == ["file_name", "lines", "matching"]


def test_aggregation_recovers_from_a_crash_after_writing(spark, scratch, monkeypatch):
    import pytest

    from tessera.sources.keyed import KeyedTable

    src = f"{scratch}/in"
    schema = "file_name string, line_no long, value string"
    for i in range(3):
        rows = [("a", 10 * i + j, "diamond" if j % 2 else "x") for j in range(4)] + [(f"f{i}", 1, "diamonds")]
        spark.createDataFrame(rows, schema).write.parquet(f"{src}/{i}")

    def stream():
        return file_stream(spark, f"{src}/*", spark.read.parquet(f"{src}/0").schema, 1)

    paths = dict(table_path=f"{scratch}/t", checkpoint=f"{scratch}/ck")
    upsert = KeyedTable.upsert

    def write_then_fail(self, rows, order, label):
        upsert(self, rows, order, label)
        if label == "batch-1":
            raise RuntimeError("stopped after the write")

    monkeypatch.setattr(KeyedTable, "upsert", write_then_fail)
    with pytest.raises(Exception):
        run_keyed_aggregation(spark, text_search.file_matches(stream()), ["file_name"], ["lines", "matching"], **paths)
    monkeypatch.undo()
    table = run_keyed_aggregation(spark, text_search.file_matches(stream()), ["file_name"], ["lines", "matching"], **paths)
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", 12, 6), ("f0", 1, 1), ("f1", 1, 1), ("f2", 1, 1)]


def test_table_stream_reads_a_folder_table(spark, scratch):
    from tessera.streaming.jobs import table_stream

    spark.createDataFrame([("a", 1, "diamond"), ("b", 2, "x")], "file_name string, line_no long, value string").repartition(2).write.parquet(
        f"{scratch}/data/text_lines.parquet"
    )
    stream = table_stream(spark, f"{scratch}/data", "text_lines")
    table = run_keyed_aggregation(spark, text_search.file_matches(stream), ["file_name"], ["lines", "matching"], table_path=f"{scratch}/t", checkpoint=f"{scratch}/ck")
    assert sorted(tuple(r) for r in table.read().collect()) == [("a", 1, 1), ("b", 1, 0)]
