"""Summaries of per-interval traffic: totals, congestion, outliers.

Every grouped summary here is a plain ``groupBy`` whose partial aggregation
runs before the shuffle, so a busy port costs one partial row per task rather
than one task for the whole port. Ordered questions (episodes, transitions)
use the bucketed series helpers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portpulse.constants import CONGESTED_FROM, SERIES
from portpulse.functions.traffic import congestion_status, to_log
from portpulse.models.evaluate import r2_expr
from portpulse.operators.rates import SeriesOrder, _order
from portpulse.operators.series import previous_in_series

_BUCKET = "__bucket"


def with_status(features: DataFrame) -> DataFrame:
    """Feature rows with their congestion status."""
    return features.withColumn("status", congestion_status("rx_rate"))


def status_counts_by_switch(features: DataFrame) -> DataFrame:
    """Intervals per switch and status."""
    return (
        with_status(features)
        .groupBy("datapath", "status")
        .agg(F.count(F.lit(1)).alias("intervals"))
    )


def port_traffic_totals(features: DataFrame) -> DataFrame:
    """Per switch port: intervals, total rx and tx bytes, peak rx interval."""
    return features.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("rx_rate").alias("rx_total"),
        F.sum("tx_rate").alias("tx_total"),
        F.max("rx_rate").alias("rx_max"),
    )


def switch_traffic_totals(features: DataFrame) -> DataFrame:
    """Per switch: ports with traffic rows, intervals, total rx and tx bytes.

    Aggregated per port first, so the distinct count is over ports only."""
    per_port = port_traffic_totals(features)
    return per_port.groupBy("datapath").agg(
        F.count(F.lit(1)).alias("ports"),
        F.sum("intervals").alias("intervals"),
        F.sum("rx_total").alias("rx_total"),
        F.sum("tx_total").alias("tx_total"),
    )


def heavy_hitter_ports(features: DataFrame, share: float = 0.01) -> DataFrame:
    """Ports carrying more than ``share`` of all received bytes."""
    per_port = features.groupBy(*SERIES).agg(F.sum("rx_rate").alias("rx_total"))
    # The grand total is one number: computed by its own aggregate, then used
    # as a literal, so no task ever sees every port at once.
    total = int(per_port.agg(F.sum(F.col("rx_total").cast("decimal(38,0)"))).first()[0] or 0)
    if total <= 0:
        return per_port.where(F.lit(False)).select(*SERIES, "rx_total", F.lit(0.0).alias("share"))
    return per_port.where(F.col("rx_total") > F.lit(share * total)).select(
        *SERIES, "rx_total", (F.col("rx_total") / F.lit(float(total))).alias("share")
    )


def rate_quantiles(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 of ``rx_rate`` per switch (mergeable
    sketches, so each task keeps one small summary per switch)."""
    q = F.percentile_approx("rx_rate", [0.5, 0.95, 0.99], accuracy)
    return features.groupBy("datapath").agg(q.alias("__q")).select(
        "datapath",
        F.col("__q")[0].alias("p50"),
        F.col("__q")[1].alias("p95"),
        F.col("__q")[2].alias("p99"),
    )


def distinct_series(samples: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of the number of distinct switch ports."""
    return samples.agg(
        F.approx_count_distinct(F.xxhash64(*SERIES), rsd).cast("double").alias("series")
    )


def rate_anomalies(features: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Intervals whose ln(1+rx_rate) lies more than ``threshold`` sample
    standard deviations from their port's mean."""
    v = features.select("seq", *SERIES, "rx_rate", to_log("rx_rate").alias("v"))
    stats = v.groupBy(*SERIES).agg(
        F.avg("v").alias("__mean"),
        F.stddev_samp("v").alias("__std"),
        F.count(F.lit(1)).alias("__n"),
    ).where((F.col("__n") >= 2) & (F.col("__std") > 0))
    z = (F.col("v") - F.col("__mean")) / F.col("__std")
    return (
        v.join(stats, list(SERIES))
        .select("seq", *SERIES, "rx_rate", z.alias("z"))
        .where(F.abs("z") > threshold)
    )


def top_congested_ports(features: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ports with the most Congested intervals, ranked."""
    per_port = (
        features.where(F.col("rx_rate") >= CONGESTED_FROM)
        .groupBy(*SERIES)
        .agg(F.count(F.lit(1)).alias("congested"))
    )
    top = per_port.orderBy(F.desc("congested"), "datapath", "port").limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("congested"), "datapath", "port"))
    return top.select(rank.cast("int").alias("rank"), *SERIES, "congested")


def status_transitions(features: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Counts of (from_status, to_status) over consecutive intervals of a port."""
    o = _order(order)
    s = with_status(features).select("seq", "ts", *SERIES, "status").withColumn(_BUCKET, o.bucket)
    prev = previous_in_series(s, SERIES, _BUCKET, o.columns, ["status"], prefix="from_")
    return (
        prev.where(F.col("from_status").isNotNull())
        .groupBy(F.col("from_status"), F.col("status").alias("to_status"))
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def congestion_episodes(features: DataFrame, order: str | SeriesOrder = "clock") -> DataFrame:
    """Maximal runs of consecutive Congested intervals of each port."""
    o = _order(order)
    part = [*SERIES, _BUCKET]
    rows = features.select(
        "seq", "ts", *SERIES, "rx_rate", (F.col("rx_rate") < CONGESTED_FROM).cast("long").alias("__calm")
    ).withColumn(_BUCKET, o.bucket)
    # Congested intervals belong together if equally many others came before them
    # in their series: counted inside a bucket, plus all of the buckets before it.
    inside = F.sum("__calm").over(Window.partitionBy(*part).orderBy(*o.columns))
    earlier = Window.partitionBy(*SERIES).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    calm = rows.groupBy(*part).agg(F.sum("__calm").alias("__n"))
    before = calm.select(*part, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    runs = rows.withColumn("__inside", inside).where("__calm = 0").join(before, part, "left")
    order_key = F.struct(*[F.col(c) for c in o.columns])
    return (
        runs.groupBy(*SERIES, (F.col("__inside") + F.col("__before")).alias("__episode"))
        .agg(
            F.min_by("seq", order_key).alias("start_seq"),
            F.max_by("seq", order_key).alias("end_seq"),
            F.count(F.lit(1)).alias("intervals"),
            F.sum("rx_rate").alias("rx_total"),
        )
        .select(*SERIES, "start_seq", "end_seq", "intervals", "rx_total")
    )


def fit_log_line(features: DataFrame) -> tuple[float, float]:
    """Least-squares line ln(1+rx_rate) = a + b ln(1+tx_rate) over all rows
    (b = 0, a = mean when x is constant). Returns ``(a, b)``."""
    xy = features.select(to_log("tx_rate").alias("x"), to_log("rx_rate").alias("y"))
    row = xy.agg(
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).first()
    if row["my"] is None:
        return 0.0, 0.0
    b = row["cxy"] / row["vx"] if row["vx"] else 0.0
    return row["my"] - b * row["mx"], b


def line_errors(features: DataFrame, a: float, b: float) -> DataFrame:
    """One row: rows, byte MAE and log-scale R2 of the line ``y = a + b x``."""
    xy = features.select(to_log("tx_rate").alias("x"), to_log("rx_rate").alias("y"))
    pred = F.lit(a) + F.lit(b) * F.col("x")
    stats = xy.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.expm1("y") - F.expm1(pred))).alias("mae"),
        F.sum((F.col("y") - pred) ** 2).alias("sse"),
        F.var_pop("y").alias("vy"),
        F.avg("y").alias("my"),
    )
    r2 = r2_expr(F.col("rows"), F.col("sse"), F.col("vy"), F.col("my"))
    return stats.select("rows", "mae", r2.alias("r2"))


def model_drift(scored: DataFrame) -> DataFrame:
    """Error of the frozen live model per switch and clock hour: scored rows,
    mean absolute error in bytes, and the share of rows whose predicted
    status (from the prediction) differs from the actual status. A rising
    error shows the snapshot model needs retraining."""
    hour = F.date_trunc("hour", "ts").alias("hour")
    wrong = congestion_status("predicted") != F.col("status")
    return scored.groupBy("datapath", hour).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mae"),
        F.avg(wrong.cast("double")).alias("status_miss"),
    )
