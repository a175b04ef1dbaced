"""The latest clean sample of each series, maintained batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.constants import SERIES

STATE_COLUMNS = [*SERIES, "last_seq", "last_ts", "rx_bytes", "tx_bytes", "samples"]


def summarise(samples: DataFrame) -> DataFrame:
    """Per series: the sample with the largest seq, and the sample count."""
    return samples.groupBy(*SERIES).agg(
        F.max_by(F.struct(F.col("seq").alias("last_seq"), F.col("ts").alias("last_ts"), "rx_bytes", "tx_bytes"), "seq").alias("__l"),
        F.count(F.lit(1)).alias("samples"),
    ).select(*SERIES, "__l.*", "samples")


def combine(previous: DataFrame | None, batch_samples: DataFrame) -> DataFrame:
    """Merge a batch of samples into the state: the later sample (by seq)
    wins, counts add up."""
    new = summarise(batch_samples)
    if previous is None:
        return new.select(*STATE_COLUMNS)
    both = previous.select(*STATE_COLUMNS).unionByName(new.select(*STATE_COLUMNS))
    return both.groupBy(*SERIES).agg(
        F.max_by(F.struct("last_seq", "last_ts", "rx_bytes", "tx_bytes"), "last_seq").alias("__l"),
        F.sum("samples").alias("samples"),
    ).select(*SERIES, "__l.*", "samples")
