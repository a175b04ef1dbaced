"""Validation and cleaning of raw counter-log rows.

The raw log holds five untyped text fields per row plus its arrival position
``seq``. Cleaning types them strictly, drops the management port and splits
the rest into canonical samples and quarantined rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portpulse.constants import MGMT_PORT
from portpulse.functions.parsing import clock_to_ts, strict_bigint

NUMERIC = ["datapath", "port", "rx_bytes", "tx_bytes"]


def where_parsed(parsed: DataFrame, condition: Column) -> DataFrame:
    """Filter on columns that a projection just parsed, parsing each field once.

    The optimizer moves filters below projections by substituting each
    column with its expression, so a filter on parsed fields would parse them
    once to filter and again to output. A partition-id column (its value is
    not fixed by the row, so filters are never moved below it) referenced by
    the condition keeps the filter above the parsing projection.
    """
    fenced = parsed.withColumn("__parsed_in", F.spark_partition_id())
    return fenced.where(condition & (F.col("__parsed_in") >= 0)).drop("__parsed_in")


def is_mgmt_port(port_text: Column | str = "port", mgmt_port: int = MGMT_PORT) -> Column:
    """True when the port text is a valid integer equal to the management port."""
    return F.coalesce(strict_bigint(port_text) == F.lit(mgmt_port), F.lit(False))


def drop_mgmt_port(raw: DataFrame, mgmt_port: int = MGMT_PORT) -> DataFrame:
    """Raw rows except those of the management port. Rows whose port is NULL
    or not a number are kept: only a valid integer equal to the port is
    dropped."""
    return raw.where(~is_mgmt_port("port", mgmt_port))


def coerce_numbers(raw: DataFrame) -> DataFrame:
    """Type datapath, port and both counters as BIGINT; junk becomes NULL."""
    return raw.select(
        "seq",
        "timestamp",
        *[strict_bigint(c).alias(c) for c in NUMERIC],
    )


def typed_samples(raw: DataFrame) -> DataFrame:
    """Every raw row typed: ``seq, ts, datapath, port, rx_bytes, tx_bytes``,
    NULL where a field is invalid."""
    return raw.select(
        "seq",
        clock_to_ts("timestamp").alias("ts"),
        *[strict_bigint(c).alias(c) for c in NUMERIC],
    )


def drop_incomplete(typed: DataFrame) -> DataFrame:
    """Typed rows whose clock and four numbers are all present.

    Written as explicit ``isNotNull`` tests so the optimizer knows these
    columns are never NULL downstream (it then adds no extra filters to one
    side of later self-joins, and their shuffles can be shared)."""
    return where_parsed(typed, _complete())


def _complete() -> Column:
    cond = F.col("ts").isNotNull()
    for c in NUMERIC:
        cond = cond & F.col(c).isNotNull()
    return cond


def clean_samples(raw: DataFrame, mgmt_port: int = MGMT_PORT) -> DataFrame:
    """Canonical samples of a raw log: valid rows off the management port,
    typed. Repeated rows stay separate samples under their own ``seq``."""
    return where_parsed(typed_samples(raw), _complete() & (F.col("port") != F.lit(mgmt_port)))


def ingest_counter_log(raw: DataFrame, mgmt_port: int = MGMT_PORT) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into ``(samples, quarantine)``.

    Management-port rows go to neither output. ``quarantine`` carries the
    raw row and ``reason``: the first field, in log order, that failed.
    """
    typed = where_parsed(
        raw.select(
            "*",
            clock_to_ts("timestamp").alias("__ts"),
            *[strict_bigint(c).alias(f"__{c}") for c in NUMERIC],
        ),
        ~F.coalesce(F.col("__port") == F.lit(mgmt_port), F.lit(False)),
    )
    reason = (
        F.when(F.col("__ts").isNull(), F.lit("timestamp"))
        .when(F.col("__datapath").isNull(), F.lit("datapath"))
        .when(F.col("__port").isNull(), F.lit("port"))
        .when(F.col("__rx_bytes").isNull(), F.lit("rx_bytes"))
        .when(F.col("__tx_bytes").isNull(), F.lit("tx_bytes"))
    )
    flagged = typed.withColumn("reason", reason)
    samples = flagged.where(F.col("reason").isNull()).select(
        "seq",
        F.col("__ts").alias("ts"),
        *[F.col(f"__{c}").alias(c) for c in NUMERIC],
    )
    quarantine = flagged.where(F.col("reason").isNotNull()).select(
        "seq", "timestamp", *NUMERIC, "reason"
    )
    return samples, quarantine
