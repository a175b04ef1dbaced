"""Dates of a clock-only log, on rows made up here."""

import datetime as dt

import pytest

from portpulse.operators import dating
from portpulse.operators.cleaning import clean_samples
from tests.fixtures import log_frame

# Each row's clock, and the day that it belongs to.
CLOCKS = [
    ("23:59:50", 0), ("00:00:05", 1), ("23:59:55", 0), ("00:00:10", 1),  # one row logged late
    ("11:00:00", 1), ("23:00:00", 1),  # 12 hours apart: the same date
    ("10:59:59", 2), ("22:59:59", 2), ("10:59:59", 2), ("21:00:00", 2), ("03:00:00", 3), ("14:00:00", 3),
    ("01:00:00", 4), ("01:00:00", 4), ("18:00:00", 3), ("02:00:00", 4),
]


@pytest.mark.parametrize("bits", [0, 1, 2, 17])
def test_dates_go_on_at_midnight(spark, monkeypatch, bits):
    monkeypatch.setattr(dating, "BLOCK_BITS", bits)
    log = log_frame(spark, "\n".join(f"{clock},1,{k % 3},{k},{k}" for k, (clock, _) in enumerate(CLOCKS)))
    got = dating.dated_samples(clean_samples(log), "2027-02-27").orderBy("seq").collect()
    start = dt.datetime(2027, 2, 27)
    want = [start + dt.timedelta(days=day, hours=int(c[:2]), minutes=int(c[3:5]), seconds=int(c[6:])) for c, day in CLOCKS]
    assert [r["ts"] for r in got] == want
    assert [r["rx_bytes"] for r in got] == list(range(len(CLOCKS)))
