"""Ordered operations over time series without one task per series.

A window partitioned by series alone sends every row of a series to one task;
a single busy switch port could then hold a large share of the table. Every
helper here partitions by ``(series..., bucket)`` instead, where ``bucket`` is a
column that never decreases along the series order (a clock minute, a block of
sequence numbers). Values are carried across bucket boundaries through small
per-bucket summaries (one row per series and bucket), so the row-level work
needs a single shuffle on ``(series..., bucket)`` and the rest is summaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def _carry_join(rows: DataFrame, carry: DataFrame, part: Sequence[str]) -> DataFrame:
    """Left join of rows to their bucket's carried values, on the keys the
    rows are already partitioned by."""
    return rows.join(carry, list(part), "left")


def previous_in_series(
    df: DataFrame,
    series: Sequence[str],
    bucket: str,
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` holding ``v`` of the previous row of the same series.

    The series order is ``order`` (its last column must be non-NULL and
    unique, such as ``seq``); ``bucket`` must be non-decreasing in that order.
    The first row of a series gets NULLs.
    """
    part = [*series, bucket]
    marker = order[-1]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    local = df.select(
        "*",
        *[F.lag(v).over(w).alias(f"__lag_{v}") for v in values],
        F.lag(marker).over(w).isNull().alias("__first"),
        F.lead(marker).over(w).isNull().alias("__last"),
    )
    # The last row of each bucket, flagged in the same window pass (so the
    # shuffle above is shared), then the last row of the previous non-empty
    # bucket of the series: what the first row of a bucket follows.
    tails = local.where("__last").select(*part, F.struct(*_cols(values)).alias("__tail"))
    wb = Window.partitionBy(*series).orderBy(bucket)
    carry = tails.select(*part, F.lag("__tail").over(wb).alias("__carry"))
    out = _carry_join(local, carry, part)
    return out.select(
        *df.columns,
        *[
            F.when(F.col("__first"), F.col(f"__carry.{v}"))
            .otherwise(F.col(f"__lag_{v}"))
            .alias(prefix + v)
            for v in values
        ],
    )


def fill_forward_in_series(
    df: DataFrame,
    series: Sequence[str],
    bucket: str,
    order: Sequence[str],
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row of its
    series, in ``order``."""
    part = [*series, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    local = df.select(
        "*",
        F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__ff"),
        F.lead(order[-1]).over(w).isNull().alias("__last"),
    )
    tails = local.where("__last").select(*part, F.col("__ff").alias("__tail"))
    wb = Window.partitionBy(*series).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*part, F.last("__tail", ignorenulls=True).over(wb).alias("__carry"))
    out = _carry_join(local, carry, part)
    return out.select(*df.columns, F.coalesce("__ff", "__carry").alias(name))


def global_position(
    df: DataFrame,
    series: Sequence[str],
    bucket: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add ``name``: the zero-based position of each row when all rows are
    sorted by ``series``, then ``order``.

    Rows are numbered inside ``(series, bucket)`` groups; each group's offset
    is a prefix sum over group sizes. Only one row per value of the first
    series key (per switch) goes through an unpartitioned window.
    """
    part = [*series, bucket]
    w = Window.partitionBy(*part).orderBy(*_cols(order))
    local = df.withColumn("__rn", F.row_number().over(w) - 1)
    sizes = local.groupBy(*part).agg(F.count(F.lit(1)).alias("__n"))
    within = Window.partitionBy(*series).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bucket_off = sizes.withColumn("__boff", F.coalesce(F.sum("__n").over(within), F.lit(0)))
    offsets = bucket_off.join(_series_offsets(sizes, list(series)), list(series)).select(
        *part, (F.col("__soff") + F.col("__boff")).alias("__off")
    )
    out = local.join(offsets, part)
    return out.select(*df.columns, (F.col("__off") + F.col("__rn")).cast("bigint").alias(name))


def _series_offsets(sizes: DataFrame, series: list[str]) -> DataFrame:
    """Rows before each series in ``series`` order, as ``__soff``.

    A prefix sum over the series, taken level by level: the first key's
    groups (for example switches) get offsets from an ordered window over one
    row per group, and the series within a group from a window partitioned by
    that group, so no single task sees every series."""
    totals = sizes.groupBy(*series).agg(F.sum("__n").alias("__sn"))
    head, rest = series[0], series[1:]
    if not rest:
        across = Window.orderBy(head).rowsBetween(Window.unboundedPreceding, -1)
        return totals.select(head, F.coalesce(F.sum("__sn").over(across), F.lit(0)).alias("__soff"))
    groups = totals.groupBy(head).agg(F.sum("__sn").alias("__gn"))
    across = Window.orderBy(head).rowsBetween(Window.unboundedPreceding, -1)
    group_off = groups.select(head, F.coalesce(F.sum("__gn").over(across), F.lit(0)).alias("__goff"))
    inside = Window.partitionBy(head).orderBy(*rest).rowsBetween(Window.unboundedPreceding, -1)
    within = totals.select(*series, F.coalesce(F.sum("__sn").over(inside), F.lit(0)).alias("__woff"))
    return within.join(group_off, head).select(*series, (F.col("__goff") + F.col("__woff")).alias("__soff"))


def clock_bucket(ts: str = "ts", unit: str = "hour") -> Column:
    """Bucket of a clock-ordered series: the timestamp truncated to ``unit``."""
    return F.date_trunc(unit, F.col(ts))


def seq_bucket(seq: str = "seq", bits: int = 20) -> Column:
    """Bucket of an arrival-ordered series: blocks of 2**bits sequence numbers."""
    return F.shiftright(F.col(seq), bits)
