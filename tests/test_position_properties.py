"""Global positions agree with a plain Python sort on random rows with nulls
and many ties, spread over several range partitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.operators.ranking import with_position

ROW = st.tuples(
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.sampled_from(["en", "de", "En", "é", "日"])),
)


def python_key(row):
    view, domain, line = row
    return (view is not None, view if view is not None else 0, domain is not None, domain or "", line)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=0, max_size=60))
def test_positions_match_python_sort(spark, rows):
    data = [(v, d, i) for i, (v, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "viewCount int, domain string, line_no long")
    order = [F.asc_nulls_first("viewCount"), F.asc_nulls_first("domain"), F.asc("line_no")]
    got = {r.line_no: r.position for r in with_position(df, order, partitions=4).collect()}
    expected = {row[2]: i + 1 for i, row in enumerate(sorted(data, key=python_key))}
    assert got == expected
