"""Port-statistics replies: one row per switch reply with a list of
per-port records, flattened into canonical counter samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portpulse.constants import MGMT_PORT
from portpulse.functions.parsing import clock_text

# Each reply gets a block of this many sequence numbers, one per body record.
SEQ_BLOCK = 65536


def flatten_replies(replies: DataFrame, mgmt_port: int = MGMT_PORT) -> DataFrame:
    """One row per body record: ``reply_seq, pos, ts, datapath, port_no,
    rx_bytes, tx_bytes``. The management port is skipped; a NULL port_no is
    kept; NULL or empty bodies give no rows."""
    exploded = replies.select(
        "reply_seq", "ts", "datapath", F.posexplode("body").alias("pos", "rec")
    )
    return exploded.where(~F.coalesce(F.col("rec.port_no") == F.lit(mgmt_port), F.lit(False))).select(
        "reply_seq",
        F.col("pos").cast("int").alias("pos"),
        "ts",
        "datapath",
        F.col("rec.port_no").alias("port_no"),
        F.col("rec.rx_bytes").alias("rx_bytes"),
        F.col("rec.tx_bytes").alias("tx_bytes"),
    )


def ingest_replies(replies: DataFrame, mgmt_port: int = MGMT_PORT) -> tuple[DataFrame, DataFrame]:
    """Split replies into canonical samples and quarantined replies.

    Replies without ``ts`` or ``datapath`` are quarantined with a reason.
    Every other record off the management port becomes one sample with
    ``seq = reply_seq * 65536 + pos``; NULL counters are kept as NULL."""
    ok = F.col("ts").isNotNull() & F.col("datapath").isNotNull()
    flat = flatten_replies(replies.where(ok), mgmt_port)
    samples = flat.select(
        (F.col("reply_seq") * F.lit(SEQ_BLOCK) + F.col("pos")).alias("seq"),
        "ts",
        "datapath",
        F.col("port_no").alias("port"),
        "rx_bytes",
        "tx_bytes",
    )
    reason = F.when(F.col("ts").isNull(), F.lit("ts")).otherwise(F.lit("datapath"))
    quarantine = replies.where(~ok).select("reply_seq", "ts", "datapath", "body", reason.alias("reason"))
    return samples, quarantine


def complete_samples(samples: DataFrame) -> DataFrame:
    """Reply samples with port and both counters present."""
    return samples.na.drop(subset=["port", "rx_bytes", "tx_bytes"])


def clock_stamps(replies: DataFrame) -> DataFrame:
    """Each reply's receipt time as ``HH:mm:ss`` text, as the log writes it."""
    return replies.select("reply_seq", clock_text("ts").alias("clock"))


def body_audit(replies: DataFrame, mgmt_port: int = MGMT_PORT) -> DataFrame:
    """Replies that are empty, lack a time, carry records with NULL fields or
    carry no data port."""
    body = F.coalesce(F.col("body"), F.array())
    incomplete = F.size(
        F.filter(body, lambda r: r.port_no.isNull() | r.rx_bytes.isNull() | r.tx_bytes.isNull())
    )
    data_ports = F.size(F.filter(body, lambda r: ~F.coalesce(r.port_no == F.lit(mgmt_port), F.lit(False))))
    audited = replies.select(
        "reply_seq",
        "datapath",
        (F.size(body) == 0).alias("empty_body"),
        F.col("ts").isNull().alias("missing_ts"),
        incomplete.cast("bigint").alias("null_fields"),
        data_ports.cast("bigint").alias("data_ports"),
    )
    return audited.where(
        F.col("empty_body") | F.col("missing_ts") | (F.col("null_fields") > 0) | (F.col("data_ports") == 0)
    )
