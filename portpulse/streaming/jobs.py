"""Streaming jobs: each starts a checkpointed query and returns it.

Sinks are exactly-once: Parquet file sinks commit each micro-batch with the
checkpoint, and ``foreachBatch`` sinks write each batch to a folder named by
its batch id with overwrite, so a retried batch replaces its own output
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from portpulse.constants import CONGESTED_FROM, SERIES
from portpulse.functions.traffic import congestion_status
from portpulse.operators.cleaning import clean_samples
from portpulse.operators.rates import FEATURE_COLUMNS, continued
from portpulse.operators.switches import valid_events
from portpulse.sinks.upsert import latest_by_key
from portpulse.sources.tables import PORT_STATS
from portpulse.streaming.features import TAIL_SCHEMA, LogOrder, on_features
from portpulse.streaming.sources import trigger_options


def _parquet_sink(df: DataFrame, out: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_options(trigger))
        .start()
    )


def copy_counters(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land every raw counter row once in a Parquet table, as stored."""
    return _parquet_sink(raw, out, checkpoint, trigger)


def ingest_counters(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append clean samples to the canonical ``port_stats`` table under
    ``out/port_stats`` and failing rows (with a reason) under
    ``out/quarantine``; each batch is written once, whatever the restarts."""
    from portpulse.operators.cleaning import ingest_counter_log

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = ingest_counter_log(batch)
        good.write.mode("overwrite").parquet(f"{out}/port_stats/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def ingest_replies(replies: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Flatten streamed port-statistics replies into canonical samples under
    ``out/port_stats`` (management port skipped) and quarantine replies
    without a time or switch under ``out/quarantine``; each reply once,
    across restarts."""
    from portpulse.sources.replies import ingest_replies as split_replies

    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_replies(batch)
        good.write.mode("overwrite").parquet(f"{out}/port_stats/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")

    return (
        replies.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def _model_inputs(features: DataFrame) -> DataFrame:
    """Feature rows on the model's scale, with the keys kept aside."""
    rows = features.select(
        "seq",
        "ts",
        F.col("datapath").alias("__datapath"),
        F.col("port").alias("__port"),
        F.col("rx_rate").alias("actual"),
        F.log1p(F.col("rx_rate_lag1").cast("double")).alias("f_rx_lag"),
        F.log1p(F.col("tx_rate_lag1").cast("double")).alias("f_tx_lag"),
        F.log1p(F.col("tx_rate").cast("double")).alias("f_tx"),
        F.col("port").cast("double").alias("port"),
        F.col("datapath").cast("double").alias("datapath"),
    )
    return rows


def scored_rows(features: DataFrame, model: PipelineModel) -> DataFrame:
    """Score feature rows with the frozen live pipeline."""
    pred = model.transform(_model_inputs(features))
    return pred.select(
        "seq",
        "ts",
        F.col("__datapath").alias("datapath"),
        F.col("__port").alias("port"),
        F.expm1("prediction").alias("predicted"),
        "actual",
        congestion_status("actual").alias("status"),
    )


def _batch_folder(out: str) -> Callable[[DataFrame, int], None]:
    """A writer that gives every batch a folder of its own under ``out``."""
    return lambda rows, batch: rows.write.mode("overwrite").parquet(f"{out}/batch={batch}")


def live_scoring(
    raw: DataFrame, model: PipelineModel, out: str, checkpoint: str,
    trigger: str | None = None, cursor: int = 0, skip_late: bool = False,
) -> StreamingQuery:
    """Score the feature rows from ``cursor`` on as their counters stream in, each
    once, into the table ``out``; ``skip_late`` leaves out rows whose clock is
    earlier than that of the row before them."""
    write = _batch_folder(out)

    def emit(features: DataFrame, batch: int) -> None:
        write(scored_rows(features, model), batch)

    return on_features(raw, checkpoint, emit, trigger, cursor, wanted=~F.col("late") if skip_late else None)


def congestion_alerts(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """One alert row per Congested interval, in the table ``out``."""
    write = _batch_folder(out)

    def emit(features: DataFrame, batch: int) -> None:
        write(features.select("seq", "ts", *SERIES, "rx_rate"), batch)

    return on_features(raw, checkpoint, emit, trigger, wanted=F.col("rx_rate") >= CONGESTED_FROM)


def feature_sink(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None, cursor: int = 0) -> StreamingQuery:
    """Write the feature rows (with ``late``) of a counter stream to the table ``out``."""
    return on_features(raw, checkpoint, _batch_folder(out), trigger, cursor)


def status_counts(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Running interval counts per switch and status: each batch's partial
    counts go to ``out/batch=<id>``; ``read_status_counts`` adds them up."""
    write = _batch_folder(out)

    def emit(features: DataFrame, batch: int) -> None:
        write(features.groupBy("datapath", congestion_status("rx_rate").alias("status")).agg(F.count(F.lit(1)).alias("intervals")), batch)

    return on_features(raw, checkpoint, emit, trigger)


def read_status_counts(spark: SparkSession, out: str) -> DataFrame:
    """Running status counts: the per-batch counts added up."""
    return (
        spark.read.parquet(out)
        .groupBy("datapath", "status")
        .agg(F.sum("intervals").alias("intervals"))
    )


def batch_counts(raw: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Raw rows taken in by each micro-batch (rows later cleaned away included),
    and how many of them were clean samples."""

    def write(batch: DataFrame, batch_id: int) -> None:
        counts = batch.agg(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        counts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def live_switches(events: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Connected switches, kept current: the latest event per switch is held
    as state (one row per switch), and the complete result is rewritten each
    trigger, to ``out/batch=<id>``; ``read_live_switches`` reads the newest."""
    latest = valid_events(events).groupBy("datapath").agg(F.max_by(F.struct("state", "ts"), "seq").alias("__last"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Disconnected switches are written too, so no snapshot is ever empty.
        live = batch.select("datapath", F.col("__last.ts").alias("connected_at"), (F.col("__last.state") == "MAIN").alias("live"))
        live.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return (
        latest.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_live_switches(spark: SparkSession, out: str) -> DataFrame:
    """The newest snapshot of connected switches."""
    snapshots = spark.read.parquet(out)
    newest = snapshots.agg(F.max("batch")).first()[0]
    return snapshots.where((F.col("batch") == newest) & F.col("live")).drop("batch", "live")


def network_status(
    counters: DataFrame, events: DataFrame, out: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Keep one table of the newest state of every port and every switch, from the
    counter stream and the stream of connect and disconnect events.

    Both streams feed one checkpointed query. Each batch merges its rows into the
    table by key: a port's row is its newest feature row, a switch's row (no port)
    its newest event. The larger ``seq`` wins, so the table does not depend on how
    the streams interleave. ``read_network_status`` shows the connected ports."""
    order = LogOrder(counters.sparkSession, f"{checkpoint.rstrip('/')}/log-order")
    both = counters.select(F.struct("*").alias("counter")).unionByName(
        events.select(F.struct("*").alias("event")), allowMissingColumns=True
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        newest_events = valid_events(batch.where("event is not null").select("event.*")).select(
            "datapath", F.lit(None).cast("bigint").alias("port"), "seq", "state", "ts"
        )

        def merge(features: DataFrame, _: int) -> None:
            ports = features.select(*SERIES, "seq", "rx_rate", "tx_rate")
            rows = ports.unionByName(newest_events, allowMissingColumns=True)
            if batch_id:
                rows = rows.unionByName(batch.sparkSession.read.schema(rows.schema).parquet(f"{out}/batch={batch_id - 1}"))
            latest_by_key(rows, SERIES, "seq").write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

        order.release(batch.where("counter is not null").select("counter.*"), batch_id, merge)

    return (
        both.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def read_network_status(spark: SparkSession, out: str) -> DataFrame:
    """The newest traffic and status of each port whose switch is connected now."""
    table = spark.read.parquet(out)
    newest = table.agg(F.max("batch")).first()[0]
    now = table.where(F.col("batch") == newest)
    live = now.where("port is null and state = 'MAIN'").select("datapath", F.col("ts").alias("connected_at"))
    ports = now.where("port is not null").join(live, "datapath")
    return ports.select(*SERIES, "seq", "rx_rate", "tx_rate", congestion_status("rx_rate").alias("status"), "connected_at")


def late_replay(raw: DataFrame, history: str, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Score late rows where their clock places them, as the batch job would.

    Samples that are newer by clock than all before them continue from one stored
    row per series. Only series with a late sample in the batch are rebuilt from
    their clean samples, kept under ``history/batch=<id>``. Either way just the
    batch's own rows are written (to ``out/batch=<id>``) with their status: rows
    already emitted keep the values they had."""
    kept = f"{checkpoint.rstrip('/')}/clock-order"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clean_samples(batch).write.mode("overwrite").parquet(f"{history}/batch={batch_id}")
        samples = spark.read.schema(PORT_STATS).parquet(f"{history}/batch={batch_id}")
        tails = spark.read.schema(TAIL_SCHEMA).parquet(f"{kept}/batch={batch_id - 1}") if batch_id else None

        def so_far() -> DataFrame:
            parts = spark.read.schema(T.StructType([*PORT_STATS, T.StructField("batch", T.LongType())])).option("basePath", history)
            return parts.parquet(*[f"{history}/batch={b}" for b in range(batch_id + 1)]).withColumn("__new", F.col("batch") == batch_id)

        with ExitStack() as cached:
            features, new_tails = _continued_by_clock(samples, tails, so_far, cached)
            scored = features.withColumns({"status": congestion_status("rx_rate"), "batch_id": F.lit(batch_id).cast("bigint")})
            scored.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")
            new_tails.write.mode("overwrite").parquet(f"{kept}/batch={batch_id}")

    return (
        raw.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )


def _continued_by_clock(
    samples: DataFrame, tails: DataFrame | None, history: Callable[[], DataFrame], cached: ExitStack | None = None
) -> tuple[DataFrame, DataFrame]:
    """Features of a batch's samples in clock order, and the tails after it. What
    both share stays in memory until ``cached`` closes.

    ``history``, all samples up to this batch's, is read only if a sample comes before
    the last one of its series. If it has no column ``__new`` that marks the batch's
    own samples, they are found by ``seq``."""
    cached = cached or ExitStack()
    rows = samples.withColumn("__new", F.lit(True))
    if tails is not None:
        ends = tails.select(*SERIES, F.struct("ts", "seq").alias("end"))
        starts = samples.groupBy(*SERIES).agg(F.min(F.struct("ts", "seq")).alias("start"))
        late = starts.join(ends, SERIES).where("start < end").select(*SERIES).persist()
        cached.callback(late.unpersist)
        if not late.isEmpty():
            past = history()
            if "__new" not in past.columns:
                own = samples.select("seq", F.lit(True).alias("__new"))
                past = past.join(own, "seq", "left").fillna(False, ["__new"])
            tails = tails.join(late, SERIES, "left_anti")
            again = past.join(late, SERIES, "left_semi").select(*rows.columns)
            rows = rows.join(late, SERIES, "left_anti").select(*rows.columns).unionByName(again)
    features, new_tails = cached.enter_context(continued(tails, rows, "clock", kept=["__new"]))
    return features.where("__new").select(*FEATURE_COLUMNS), new_tails
