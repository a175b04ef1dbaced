"""Export counter samples as the five-column CSV log.

Every write adds its own files, each starting with the header
``timestamp,datapath,port,rx_bytes,tx_bytes``; earlier files are never
touched. A write goes to a folder named by its batch id and replaces only
that folder, so a restarted export that repeats a batch adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.constants import LOG_COLUMNS
from portpulse.functions.parsing import clock_text

TYPED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType()),
        T.StructField("datapath", T.LongType()),
        T.StructField("port", T.LongType()),
        T.StructField("rx_bytes", T.LongType()),
        T.StructField("tx_bytes", T.LongType()),
    ]
)


def as_log_rows(samples: DataFrame) -> DataFrame:
    """Samples in the log's layout: the clock as ``HH:mm:ss``, then numbers."""
    return samples.select(
        clock_text("ts").alias("timestamp"),
        *[F.col(c).cast("string").alias(c) for c in LOG_COLUMNS[1:]],
    )


def append_counter_csv(samples: DataFrame, log_dir: str, batch_id: int) -> None:
    """Append ``samples`` to the CSV log under ``log_dir`` as batch ``batch_id``."""
    (
        as_log_rows(samples)
        .write.mode("overwrite")
        .option("header", True)
        .csv(f"{log_dir}/part-{batch_id:09d}")
    )


def read_counter_csv_typed(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every CSV file under ``log_dir`` read back with typed numbers."""
    return (
        spark.read.schema(TYPED_LOG_SCHEMA)
        .option("header", True)
        .option("recursiveFileLookup", True)
        .csv(log_dir)
    )
