"""From cumulative counters to per-interval rates and lag features.

The steps follow the training job's cleaning exactly:

1. deltas to the previous clean sample of the series (``counter_deltas``);
2. the first sample of each series has no delta and is dropped;
3. an interval where either counter went backwards is dropped, but its row
   still served as the previous sample for the next delta;
4. lags are the rates of the previous *surviving* interval, so they skip
   the dropped ones (``lag_features``);
5. the first surviving interval of a series has no lag and is dropped.

Rates are plain differences, never divided by elapsed time. A series is
ordered by its clock then ``seq`` (``order="clock"``), or by ``seq`` alone
(``order="arrival"``), which keeps samples after midnight and late-logged
samples where they arrived.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.constants import SERIES
from portpulse.operators.series import (
    clock_bucket,
    global_position,
    previous_in_series,
    seq_bucket,
)

SAMPLE_COLUMNS = ["seq", "ts", "datapath", "port", "rx_bytes", "tx_bytes"]
DELTA_COLUMNS = [*SAMPLE_COLUMNS, "rx_rate", "tx_rate"]
RATES = ["rx_rate", "tx_rate"]
FEATURE_COLUMNS = [*DELTA_COLUMNS, "rx_rate_lag1", "tx_rate_lag1"]

_BUCKET = "__bucket"


@dataclass(frozen=True)
class SeriesOrder:
    """How rows of a series are ordered and split into buckets.

    ``columns`` is the sort order (last column unique and non-NULL);
    ``bucket`` a non-decreasing function of it that splits long series.
    """

    columns: tuple[str, ...]
    bucket: Column

    @staticmethod
    def clock(unit: str = "minute") -> SeriesOrder:
        """Clock then ``seq``; buckets are clock minutes (or ``unit``). With
        5-second polls a port adds 12 rows to a bucket per day."""
        return SeriesOrder(("ts", "seq"), clock_bucket("ts", unit))

    @staticmethod
    def arrival(bits: int = 20) -> SeriesOrder:
        """``seq`` alone; buckets are blocks of 2**bits sequence numbers."""
        return SeriesOrder(("seq",), seq_bucket("seq", bits))


def _order(order: str | SeriesOrder) -> SeriesOrder:
    if isinstance(order, SeriesOrder):
        return order
    if order == "clock":
        return SeriesOrder.clock()
    if order == "arrival":
        return SeriesOrder.arrival()
    raise ValueError(f"unknown series order {order!r}")


def counter_deltas(samples: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Each clean sample with ``rx_rate`` and ``tx_rate``: its counters minus
    those of the previous sample of its series. NULL for a series' first
    sample; negative values are kept."""
    o = _order(order)
    b = samples.select(*SAMPLE_COLUMNS).withColumn(_BUCKET, o.bucket)
    prev = previous_in_series(b, SERIES, _BUCKET, o.columns, ["rx_bytes", "tx_bytes"], prefix="__p_")
    return prev.select(
        *SAMPLE_COLUMNS,
        _BUCKET,
        F.try_subtract("rx_bytes", "__p_rx_bytes").alias("rx_rate"),
        F.try_subtract("tx_bytes", "__p_tx_bytes").alias("tx_rate"),
    )


def drop_first_sample(deltas: DataFrame) -> DataFrame:
    """Rows with both deltas present: every sample but each series' first."""
    return deltas.where(F.col("rx_rate").isNotNull() & F.col("tx_rate").isNotNull())


def drop_counter_resets(deltas: DataFrame) -> DataFrame:
    """Intervals where neither counter went backwards; zero is kept."""
    return deltas.where((F.col("rx_rate") >= 0) & (F.col("tx_rate") >= 0))


def lag_features(surviving: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Add ``rx_rate_lag1`` and ``tx_rate_lag1``: the rates of the previous
    row of the series in this input, so dropped intervals are skipped."""
    o = _order(order)
    b = surviving if _BUCKET in surviving.columns else surviving.withColumn(_BUCKET, o.bucket)
    lagged = previous_in_series(b, SERIES, _BUCKET, o.columns, ["rx_rate", "tx_rate"], prefix="__p_")
    return lagged.select(
        *DELTA_COLUMNS,
        _BUCKET,
        F.col("__p_rx_rate").alias("rx_rate_lag1"),
        F.col("__p_tx_rate").alias("tx_rate_lag1"),
    )


def drop_lag_warmup(lagged: DataFrame) -> DataFrame:
    """Rows with both lags present: each series' first surviving interval goes."""
    return lagged.where(F.col("rx_rate_lag1").isNotNull() & F.col("tx_rate_lag1").isNotNull())


def public(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop helper columns and keep ``columns`` in order."""
    return df.select(*columns)


def _runs(samples: DataFrame, o: SeriesOrder, kept: Sequence[str] = ()) -> DataFrame:
    """One row per series and bucket, with its samples sorted in ``run``. The
    columns ``kept`` stay with their samples.

    A run is short: a port is polled every few seconds and a bucket is a clock
    minute, or a fixed number of log rows."""
    first = [*o.columns, *[c for c in ("ts", "seq") if c not in o.columns]]
    sample = F.struct(*first, "rx_bytes", "tx_bytes", *kept)
    rows = samples.select(*SAMPLE_COLUMNS, *kept).withColumn(_BUCKET, o.bucket)
    return rows.groupBy(*SERIES, _BUCKET).agg(F.sort_array(F.collect_list(sample)).alias("run"))


def _difference(now: Column, before: Column) -> Column:
    return F.struct(
        F.try_subtract(now["rx_bytes"], before["rx_bytes"]).alias("rx_rate"),
        F.try_subtract(now["tx_bytes"], before["tx_bytes"]).alias("tx_rate"),
    )


def _survives(rates: Column) -> Column:
    return (rates["rx_rate"] >= 0) & (rates["tx_rate"] >= 0)


def _summaries(runs: DataFrame, tails: DataFrame | None) -> DataFrame:
    """What each run needs of the runs before it, and what it adds to them.

    ``before`` is the sample before the run, ``rates_before`` the rates of the
    last surviving interval before it; ``last`` and ``rates`` are the same as of
    the run's end (``rates`` is NULL if no interval of the run survived). The
    tails of earlier samples stand as one more run, whose NULL bucket sorts first."""
    run = F.col("run")
    inner = F.transform(F.slice(run, 2, F.size(run)), lambda sample, i: _difference(sample, run[i]))
    parts = runs.select(
        *SERIES, _BUCKET, run[0].alias("first"), F.element_at(run, -1).alias("last"),
        F.try_element_at(F.filter(inner, _survives), F.lit(-1)).alias("inner"),
    )
    if tails is not None:
        sample, nothing = T.StructType([T.StructField(f.name, f.dataType) for f in parts.schema["last"].dataType]), F.lit(None)
        fields = [F.col(c) if c in SAMPLE_COLUMNS else nothing.alias(c) for c in sample.names]
        parts = parts.unionByName(tails.select(
            *SERIES, nothing.cast(parts.schema[_BUCKET].dataType).alias(_BUCKET), nothing.cast(sample).alias("first"),
            F.struct(*fields).cast(sample).alias("last"),
            F.when(F.col("rx_rate").isNotNull(), F.struct("rx_rate", "tx_rate")).alias("inner"),
        ))
    series = Window.partitionBy(*SERIES).orderBy(_BUCKET)
    entered = parts.withColumn("before", F.lag("last").over(series))
    first = _difference(F.col("first"), F.col("before"))
    ended = entered.withColumn("rates", F.coalesce("inner", F.when(_survives(first), first)))
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    return ended.select(*SERIES, _BUCKET, "before", "last", "rates", F.last("rates", ignorenulls=True).over(earlier).alias("rates_before"))


def _intervals(samples: DataFrame, o: SeriesOrder, tails: DataFrame | None = None, kept: Sequence[str] = ()) -> DataFrame:
    """Every sample with the rates of the interval that it ends (NULL for a series'
    first sample) and ``late`` (its clock is earlier than that of the sample before it).

    The rates of the last surviving interval before a run (``__before_``) and at its
    end (``__end_``) stand on each of its rows; ``__ends`` marks its last row."""
    runs = _runs(samples, o, kept)
    # Every run has a summary; a left join adds no filter that would keep the two
    # sides from sharing their shuffle.
    known = runs.join(_summaries(runs, tails).drop("last"), [*SERIES, _BUCKET], "left")
    run = F.col("run")
    before = F.concat(F.array("before"), F.slice(run, F.lit(1), F.size(run) - 1))
    pairs = known.select(
        *SERIES, _BUCKET, "rates_before", "rates", F.element_at(run, -1)["seq"].alias("__last"),
        F.inline(F.arrays_zip(run, before)).alias("sample", "before"),
    )
    rates = _difference(F.col("sample"), F.col("before"))
    return pairs.select(
        *[c if c in SERIES else f"sample.{c}" for c in SAMPLE_COLUMNS], _BUCKET, *[rates[r].alias(r) for r in RATES],
        F.coalesce(F.col("sample.ts") < F.col("before.ts"), F.lit(False)).alias("late"),
        (F.col("sample.seq") == F.col("__last")).alias("__ends"), *[f"sample.{c}" for c in kept],
        *[F.col(f"{c}.{r}").alias(f"__{name}_{r}") for c, name in (("rates_before", "before"), ("rates", "end")) for r in RATES],
    )


def _lagged(intervals: DataFrame, o: SeriesOrder, kept: Sequence[str] = ()) -> DataFrame:
    """``FEATURE_COLUMNS``, ``late`` and ``kept`` of the surviving rows of ``_intervals``. The
    summaries of the runs resolve what goes over from run to run."""
    surviving = intervals.where((F.col("rx_rate") >= 0) & (F.col("tx_rate") >= 0))
    within = Window.partitionBy(*SERIES, _BUCKET).orderBy(*o.columns)
    lagged = surviving.select(
        *DELTA_COLUMNS, *[F.coalesce(F.lag(r).over(within), f"__before_{r}").alias(f"{r}_lag1") for r in RATES], "late", *kept
    )
    return lagged.where("rx_rate_lag1 is not null")


def rate_features(samples: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Model-ready rows from clean samples: deltas, reset filter, lags,
    warm-up dropped. One row per surviving sample with ``FEATURE_COLUMNS``."""
    o = _order(order)
    return public(_lagged(_intervals(samples, o), o), FEATURE_COLUMNS)


def cleaning_counts(typed: DataFrame, mgmt_port: int, order: str | SeriesOrder = "clock") -> DataFrame:
    """How many typed rows each cleaning rule removes, and the feature rows left.

    One row, from one pass over the log. Rows that fail a check are counted before
    the shuffle; the others become runs. A series loses its first sample and its
    first surviving interval, so its counts follow from how many of its intervals
    survive, and only the runs' ends have to meet.
    """
    o = _order(order)
    mgmt = F.coalesce(F.col("port") == mgmt_port, F.lit(False))
    complete = F.lit(True)
    for c in SAMPLE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    flagged = typed.withColumns({"__mgmt": mgmt, "__good": ~mgmt & complete})
    good = F.col("__good")
    keys = [F.when(good, F.col(c)).alias(c) for c in SERIES]
    runs = flagged.groupBy(*keys, F.when(good, o.bucket).alias(_BUCKET)).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("__mgmt").alias("mgmt"),
        F.sort_array(F.collect_list(F.when(good, F.struct(*o.columns, "rx_bytes", "tx_bytes")))).alias("run"),
    )
    run = F.col("run")
    inner = F.transform(F.slice(run, 2, F.size(run)), lambda sample, i: _difference(sample, run[i]))
    ends = runs.select(
        *SERIES, _BUCKET, "rows", "mgmt", F.size("run").alias("samples"), F.size(F.filter(inner, _survives)).alias("inner"),
        F.get(run, F.lit(0)).alias("first"), F.try_element_at(run, F.lit(-1)).alias("last"),
    )
    entry = _difference(F.col("first"), F.lag("last").over(Window.partitionBy(*SERIES).orderBy(_BUCKET)))
    surviving = F.col("inner") + F.when(_survives(entry), 1).otherwise(0)
    series = ends.withColumn("surviving", surviving).groupBy(*SERIES).agg(
        *[F.sum(c).alias(c) for c in ("rows", "mgmt", "samples", "surviving")]
    )
    firsts, warmups = F.count_if(F.col("samples") > 0), F.count_if(F.col("surviving") > 0)

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0))

    return series.agg(
        total("rows").alias("raw_rows"), total("mgmt").alias("mgmt_rows"),
        (total("rows") - total("mgmt") - total("samples")).alias("incomplete_rows"),
        firsts.alias("first_sample_rows"), (total("samples") - firsts - total("surviving")).alias("negative_rows"),
        warmups.alias("warmup_rows"), (total("surviving") - warmups).alias("feature_rows"),
    )


def features_after(tails: DataFrame | None, samples: DataFrame, order: str | SeriesOrder = "arrival") -> DataFrame:
    """Rate features and ``late`` of samples that all come after those that
    ``tails`` sums up, in the order of their series. Equal to the rows that the
    whole history gives; ``late`` marks a clock earlier than that of the sample before."""
    o = _order(order)
    return _lagged(_intervals(samples, o, tails), o)


def series_tails(tails: DataFrame | None, samples: DataFrame, order: str | SeriesOrder = "arrival") -> DataFrame:
    """What later samples need of each series: its last sample, with the rates
    of its last surviving interval (NULL if it has none yet)."""
    o = _order(order)
    # A sample's first fields are the order, so the greatest is the last one.
    last = _summaries(_runs(samples, o), tails).groupBy(*SERIES).agg(
        F.max("last").alias("last"), F.max_by("rates", F.when(F.col("rates").isNotNull(), F.col("last"))).alias("rates")
    )
    return last.select("last.*", *SERIES, "rates.*").select(*DELTA_COLUMNS)


@contextmanager
def continued(
    tails: DataFrame | None, samples: DataFrame, order: str | SeriesOrder = "arrival", kept: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """``features_after`` and ``series_tails`` of the same samples, which are sorted
    into their series once for both. The features also have the samples' columns
    ``kept``. Use the two only inside the ``with`` block."""
    o = _order(order)
    intervals = _intervals(samples, o, tails, kept).persist()
    try:
        ends = intervals.where("__ends").select(*SAMPLE_COLUMNS, *[F.col(f"__end_{r}").alias(r) for r in RATES])
        if tails is not None:
            ends = ends.unionByName(tails)
        last = F.struct(*o.columns, *[c for c in SAMPLE_COLUMNS if c not in (*o.columns, *SERIES)])
        rates = F.when(F.col("rx_rate").isNotNull(), F.struct(*RATES))
        newest = ends.groupBy(*SERIES).agg(F.max(last).alias("last"), F.max_by(rates, F.when(rates.isNotNull(), last)).alias("rates"))
        yield _lagged(intervals, o, kept), newest.select("last.*", *SERIES, "rates.*").select(*DELTA_COLUMNS)
    finally:
        intervals.unpersist()


def rows_since(features: DataFrame, cursor: int) -> DataFrame:
    """Feature rows at or past a raw-row cursor. Apply it to features computed
    over all history, so new rows keep their older predecessors."""
    return features.where(F.col("seq") >= F.lit(cursor))


def time_index(surviving: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """``seq`` and ``time_index``: position of each surviving interval when
    all are sorted by datapath, port, then the series order."""
    o = _order(order)
    b = surviving if _BUCKET in surviving.columns else surviving.withColumn(_BUCKET, o.bucket)
    return global_position(b, SERIES, _BUCKET, o.columns, "time_index").select("seq", "time_index")


def series_sort(samples: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Clean samples with ``pos``, their place when sorted by datapath, port,
    clock and ``seq``; sorted by it for export."""
    o = _order(order)
    b = samples.select(*SAMPLE_COLUMNS).withColumn(_BUCKET, o.bucket)
    return global_position(b, SERIES, _BUCKET, o.columns, "pos").select("pos", *SAMPLE_COLUMNS)
