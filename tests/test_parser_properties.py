"""The page-view parser agrees with a plain Python reading of the same rules
on random lines mixing separators, signs, fractions and junk."""

import decimal
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.plans.pageviews import parse_pageviews

WS = " \t\r\n\x0b\x0c"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")


def expected_number(field, lo, hi):
    if field is None or not NUMBER.fullmatch(field):
        return None
    value = decimal.Decimal(field).to_integral_value(rounding=decimal.ROUND_HALF_UP)
    return int(value) if lo <= value <= hi else None


def expected(line):
    fields = re.split(f"[{WS}]+", line.rstrip(WS))

    def get(i):
        return fields[i] if i < len(fields) else None

    return (
        get(0),
        get(1),
        expected_number(get(2), -(2**31), 2**31 - 1),
        expected_number(get(3), -(2**63), 2**63 - 1),
    )


token = st.one_of(
    st.sampled_from(["en", "en.m", "Main_Page", "Special:Search", "-", "3.7", "-2.5", "x", "1e3", "+4", ".5", "7.", "3000000000", "99999999999999999999", "0"]),
    st.text(alphabet="abc:%é日0123456789.-+", min_size=1, max_size=6),
)
sep = st.text(alphabet=WS, min_size=1, max_size=3)


@st.composite
def raw_line(draw):
    tokens = draw(st.lists(token, min_size=0, max_size=6))
    seps = [draw(sep) for _ in range(len(tokens) + 1)]
    lead = seps[0] if draw(st.booleans()) else ""
    trail = seps[-1] if draw(st.booleans()) else ""
    return lead + "".join(t + (seps[i + 1] if i < len(tokens) - 1 else "") for i, t in enumerate(tokens)) + trail


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_line(), min_size=1, max_size=40))
def test_parser_matches_python_rules(spark, lines):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(lines)], "file_name string, line_no long, value string")
    got = {r.line_no: (r.domain, r.pageName, r.viewCount, r.size) for r in parse_pageviews(df).collect()}
    for i, line in enumerate(lines):
        assert got[i] == expected(line), (line, got[i], expected(line))
