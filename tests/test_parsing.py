"""Strict parsing of the log's text fields."""

import datetime as dt

import pytest

from portpulse.functions.parsing import clock_text, clock_to_ts, strict_bigint

NUMBERS = [
    ("42", 42),
    ("-1", -1),
    (" 4096 ", 4096),
    ("\t7\r\n", 7),
    ("007", 7),
    ("9223372036854775807", 9223372036854775807),
    ("9223372036854775808", None),
    ("-9223372036854775808", -9223372036854775808),
    ("12.5", None),
    ("12.0", None),
    ("1e3", None),
    ("0x1f40", None),
    ("NaN", None),
    ("oops", None),
    ("", None),
    ("+5", None),
    ("١٢٣", None),
    ("1 2", None),
    (None, None),
]

CLOCKS = [
    ("17:45:58", dt.datetime(1970, 1, 1, 17, 45, 58)),
    ("7:5:3", dt.datetime(1970, 1, 1, 7, 5, 3)),
    ("00:00:00", dt.datetime(1970, 1, 1, 0, 0, 0)),
    ("23:59:59", dt.datetime(1970, 1, 1, 23, 59, 59)),
    ("24:00:00", None),
    ("25:61:99", None),
    ("12:60:00", None),
    ("??:??:??", None),
    ("17-30-00", None),
    ("", None),
    ("12:00:00\n", None),
    (" 12:00:00", None),
    ("123:00:00", None),
    (None, None),
]


@pytest.mark.parametrize("text,expected", NUMBERS)
def test_strict_bigint(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(strict_bigint("t").alias("v")).first()["v"] == expected


@pytest.mark.parametrize("text,expected", CLOCKS)
def test_clock_to_ts(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clock_to_ts("t").alias("v")).first()["v"] == expected


def test_clock_text_drops_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(2027, 3, 1, 9, 5, 7, 999999),)], "ts timestamp_ntz")
    assert df.select(clock_text("ts").alias("c")).first()["c"] == "09:05:07"


def _reference_int(text):
    """The integer rule in plain Python: optional minus and ASCII digits,
    surrounding ASCII white space allowed, signed 64-bit range."""
    if text is None:
        return None
    body = text.strip(" \t\n\x0b\x0c\r")
    digits = body[1:] if body.startswith("-") else body
    if not digits or any(c not in "0123456789" for c in digits):
        return None
    value = int(body)
    return value if -(2**63) <= value < 2**63 else None


def test_strict_bigint_matches_plain_rule(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789-+ .eEx\t\r\n") + ["١", "NaN", "9" * 19, "oops"])
    texts = st.lists(st.lists(alphabet, max_size=8).map("".join), min_size=50, max_size=200)

    @settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = [r["v"] for r in df.select(strict_bigint("t").alias("v")).collect()]
        assert got == [_reference_int(t) for t in batch]

    check()
