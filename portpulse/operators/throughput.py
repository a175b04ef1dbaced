"""Throughput of switch ports in slots of equal length, and its 95th percentile.

Two neighbouring samples of a port bound an interval. Its bytes are spread evenly
over its time, so a slot gets its share of every interval that it meets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.constants import SERIES
from portpulse.functions.parsing import epoch_micros
from portpulse.operators.series import clock_bucket, previous_in_series

SLOT_MINUTES = 5


def slot_throughput(samples: DataFrame, minutes: int = SLOT_MINUTES) -> DataFrame:
    """``datapath, port, slot_start, seconds, rx_bps, tx_bps`` for each slot with
    covered time.

    Slots start on the clock's multiples of ``minutes``. ``seconds`` is the time
    that intervals cover, and the rates are bits per covered second. Intervals
    without length, and those in which a counter fell, cover nothing. Takes
    samples with full times and without NULLs."""
    rows = samples.select(*SERIES, "ts", "seq", "rx_bytes", "tx_bytes", clock_bucket("ts").alias("__bucket"))
    after = previous_in_series(rows, SERIES, "__bucket", ["ts", "seq"], ["ts", "rx_bytes", "tx_bytes"])
    length = minutes * 60_000_000
    intervals = after.select(
        *SERIES, epoch_micros("prev_ts").alias("start"), epoch_micros("ts").alias("end"),
        F.try_subtract("rx_bytes", "prev_rx_bytes").alias("rx"), F.try_subtract("tx_bytes", "prev_tx_bytes").alias("tx"),
    ).where("rx >= 0 and tx >= 0 and end > start")
    met = intervals.select("*", F.explode(F.expr(f"sequence(start div {length}, (end - 1) div {length})")).alias("slot"))
    covered = F.least("end", (F.col("slot") + 1) * length) - F.greatest("start", F.col("slot") * length)
    parts = met.withColumn("covered", covered).withColumn("share", F.col("covered") / (F.col("end") - F.col("start")))

    def rate(name: str) -> Column:
        return (8_000_000 * F.sum(F.col(name) * F.col("share")) / F.sum("covered")).alias(f"{name}_bps")

    start = F.timestamp_add("MINUTE", (F.col("slot") * minutes).cast("int"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    slots = parts.groupBy(*SERIES, "slot").agg((F.sum("covered") / 1_000_000).alias("seconds"), rate("rx"), rate("tx"))
    return slots.select(*SERIES, start.alias("slot_start"), "seconds", "rx_bps", "tx_bps")


def p95_throughput(slots: DataFrame) -> DataFrame:
    """``datapath, port, slots, rx_bps_p95, tx_bps_p95``: each port's highest rates
    once the highest twentieth of its slots, rounded down, is left out. Received
    and sent rates are ranked on their own."""

    def p95(name: str) -> Column:
        # A port has 288 five-minute slots a day, so its rates fit in an array.
        ranked = F.sort_array(F.collect_list(name), asc=False)
        return F.get(ranked, F.floor(F.count(F.lit(1)) / 20).cast("int")).alias(f"{name}_p95")

    return slots.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("slots"), p95("rx_bps"), p95("tx_bps"))
