"""Throughput slots and polling of sessions, on rows made up here."""

import datetime as dt

import pytest
from portpulse.operators.throughput import p95_throughput, slot_throughput

START = dt.datetime(2027, 3, 1, 10)


def at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def samples(spark, rows):
    """Rows of ``second, port, rx, tx``."""
    data = [(k, at(s), 7, port, rx, tx) for k, (s, port, rx, tx) in enumerate(rows)]
    return spark.createDataFrame(data, "seq long, ts timestamp_ntz, datapath long, port long, rx_bytes long, tx_bytes long")


def test_bytes_are_spread_over_the_slots_they_meet(spark):
    rows = [(200, 1, 0, 0), (400, 1, 2000, 400), (400, 1, 2000, 400), (500, 1, 5000, 0), (600, 1, 6000, 100), (0, 2, 5, 5)]
    got = {(r.port, r.slot_start): (r.seconds, r.rx_bps, r.tx_bps) for r in slot_throughput(samples(spark, rows)).collect()}
    # Port 1: 10 bytes a second until 400; sent bytes fall at 500; 10 a second from 500 to 600.
    assert got == {(1, at(0)): (100, 80, 16), (1, at(300)): (200, pytest.approx(80), pytest.approx(8 * 300 / 200))}


@pytest.mark.parametrize("slots", [1, 19, 20, 45])
def test_the_highest_twentieth_of_the_slots_is_left_out(spark, slots):
    total, rows = 0, [(0, 1, 0, 0)]
    for k in range(slots):
        total += 300 * (k * 7 % slots + 1)
        rows.append((300 * (k + 1), 1, total, 300 * (k + 1)))
    once = p95_throughput(slot_throughput(samples(spark, rows))).collect()
    assert [(r.port, r.slots, r.tx_bps_p95) for r in once] == [(1, slots, 8)]
    # With 45 slots the step of 7 visits every rate once, as it does with 1, 19 and 20.
    assert once[0].rx_bps_p95 == pytest.approx(8 * (slots - slots // 20))
    # Samples delivered again, in any order, change nothing.
    assert p95_throughput(slot_throughput(samples(spark, rows[::-1] + rows[::2]))).first().rx_bps_p95 == pytest.approx(once[0].rx_bps_p95)
