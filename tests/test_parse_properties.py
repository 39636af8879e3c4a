"""Property checks of the strict parsers against Python's own parsing, on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retail_refinery.functions import parse_amount, parse_timestamp
from retail_refinery.functions.parse import DECIMAL_TEXT_PATTERN, TIMESTAMP_TEXT_PATTERN

decimal_text = st.from_regex(r"\A[+-]?([0-9]{1,6}(\.[0-9]{0,4})?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?\Z")
junk_text = st.text(alphabet="0123456789.,+-eEdfx :T/", max_size=12)
time_text = st.builds(
    lambda y, mo, d, h, mi, s, frac, sep, with_time: f"{y:04d}-{mo:02d}-{d:02d}"
    + (f"{sep}{h:02d}:{mi:02d}:{s:02d}{frac}" if with_time else ""),
    st.integers(1900, 2100),
    st.integers(0, 13),
    st.integers(0, 32),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 60),
    st.sampled_from(["", ".5", ".123456"]),
    st.sampled_from([" ", "T"]),
    st.booleans(),
)


def python_amount(text):
    return float(text) if re.fullmatch(DECIMAL_TEXT_PATTERN.removesuffix(r"\z"), text) else None


def python_time(text):
    if not re.fullmatch(TIMESTAMP_TEXT_PATTERN.removesuffix(r"\z"), text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " ")) if len(text) > 10 else dt.datetime.fromisoformat(text + " 00:00:00")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(decimal_text, junk_text), min_size=50, max_size=200))
def test_amounts_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_amount("v")).collect()]
    assert got == [python_amount(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(time_text, junk_text), min_size=50, max_size=200))
def test_times_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got == [python_time(t) for t in texts]
