"""Data-quality audits of the counter log: resets, reboots, gaps, late and
repeated rows, and per-series coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.constants import LOG_COLUMNS, POLL_SECONDS, SERIES
from portpulse.operators.rates import SeriesOrder, _order
from portpulse.operators.series import previous_in_series

_BUCKET = "__bucket"


def counter_reset_events(deltas: DataFrame) -> DataFrame:
    """Intervals where a counter went backwards, with which one: rx, tx or both."""
    rx, tx = F.col("rx_rate") < 0, F.col("tx_rate") < 0
    which = F.when(rx & tx, F.lit("both")).when(rx, F.lit("rx")).otherwise(F.lit("tx"))
    return deltas.where(rx | tx).select("seq", *SERIES, "ts", "rx_rate", "tx_rate", which.alias("which"))


def switch_reboots(deltas: DataFrame) -> DataFrame:
    """Polls (switch, clock) where at least two ports were reported and every
    row reset both counters: the switch itself restarted."""
    both = (F.col("rx_rate") < 0) & (F.col("tx_rate") < 0)
    return (
        deltas.groupBy("datapath", "ts")
        .agg(F.count_distinct("port").alias("ports"), F.bool_and(both).alias("__all"))
        .where(F.col("__all") & (F.col("ports") >= 2))
        .select("datapath", "ts", "ports")
    )


def _seconds_between(earlier: str, later: str):
    return F.timestamp_diff("SECOND", F.col(earlier), F.col(later))


def poll_gaps(samples: DataFrame, max_periods: int = 2, order: str | SeriesOrder = "clock") -> DataFrame:
    """Samples that follow a gap of more than ``max_periods`` polling periods
    in their series (first samples and negative gaps are not listed)."""
    o = _order(order)
    s = samples.select("seq", "ts", *SERIES).withColumn(_BUCKET, o.bucket)
    prev = previous_in_series(s, SERIES, _BUCKET, o.columns, ["ts"], prefix="prev_")
    gap = _seconds_between("prev_ts", "ts")
    return (
        prev.select("seq", *SERIES, "ts", gap.alias("gap_seconds"))
        .where(F.col("gap_seconds") > max_periods * POLL_SECONDS)
    )


def late_samples(samples: DataFrame, new_day_seconds: int = 43200) -> DataFrame:
    """Samples logged after a sample of the same port with a later clock.

    In arrival order, ``behind`` is how far the clock went back; a jump of
    ``new_day_seconds`` or more is taken as the clock passing midnight."""
    o = SeriesOrder.arrival()
    s = samples.select("seq", "ts", *SERIES).withColumn(_BUCKET, o.bucket)
    prev = previous_in_series(s, SERIES, _BUCKET, o.columns, ["ts"], prefix="prev_")
    behind = _seconds_between("ts", "prev_ts")
    return (
        prev.select("seq", *SERIES, "ts", behind.alias("behind_seconds"))
        .where((F.col("behind_seconds") >= 1) & (F.col("behind_seconds") < new_day_seconds))
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows with identical text in all five fields (NULL equal
    to NULL): smallest seq, the values and the number of copies."""
    return (
        raw.groupBy(*LOG_COLUMNS)
        .agg(F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("first_seq", *LOG_COLUMNS, "copies")
    )


def series_coverage(samples: DataFrame, features: DataFrame) -> DataFrame:
    """Per series: samples, first and last seq and clock, and feature rows."""
    cover = samples.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    made = features.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("feature_rows"))
    return cover.join(made, list(SERIES), "left").select(
        *SERIES, "samples", "first_seq", "last_seq", "first_ts", "last_ts",
        F.coalesce("feature_rows", F.lit(0)).cast("bigint").alias("feature_rows"),
    )
