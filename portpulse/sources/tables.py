"""Declared schemas of the stored tables and their readers.

Schemas are declared, never inferred, so a malformed file fails loudly
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COUNTER_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("datapath", T.StringType()),
        T.StructField("port", T.StringType()),
        T.StructField("rx_bytes", T.StringType()),
        T.StructField("tx_bytes", T.StringType()),
    ]
)

PORT_RECORD = T.StructType(
    [
        T.StructField("port_no", T.LongType()),
        T.StructField("rx_bytes", T.LongType()),
        T.StructField("tx_bytes", T.LongType()),
    ]
)

PORT_REPLIES = T.StructType(
    [
        T.StructField("reply_seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("datapath", T.LongType()),
        T.StructField("body", T.ArrayType(PORT_RECORD)),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SWITCH_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("datapath", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
)

COMPARISON_RUNS = T.StructType(
    [
        T.StructField("result_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model_order", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("train_time", T.DoubleType()),
        T.StructField("ran_at", T.TimestampNTZType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
    ]
)

# Canonical typed counter samples, the table every feature job reads.
PORT_STATS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("datapath", T.LongType()),
        T.StructField("port", T.LongType()),
        T.StructField("rx_bytes", T.LongType()),
        T.StructField("tx_bytes", T.LongType()),
    ]
)

SCHEMAS = {
    "counter_log": COUNTER_LOG,
    "port_replies": PORT_REPLIES,
    "log_lines": LOG_LINES,
    "switch_events": SWITCH_EVENTS,
    "comparison_runs": COMPARISON_RUNS,
    "port_stats": PORT_STATS,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``tables_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
