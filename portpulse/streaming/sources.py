"""Streaming readers over landing folders.

Producers add new Parquet files to a landing folder; Spark's file source
picks up each new file once and records what it has read in the query's
checkpoint, so a restarted query resumes exactly where it stopped and files
that landed meanwhile are read after the restart. Rows appended to a file
that was already read are not seen, so producers must add files, and every
row carries its own ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.sources.tables import COUNTER_LOG, PORT_REPLIES, SCHEMAS, SWITCH_EVENTS

# Default trigger of the live jobs: the collector polls every 5 seconds.
POLL_TRIGGER = "5 seconds"


#: Files that one micro-batch takes in at most, so that a first batch over a long
#: history stays of bounded size.
MAX_FILES = 1000


def _stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


def counter_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Raw counter-log rows (``seq`` and five text fields) as they land."""
    return _stream(spark, COUNTER_LOG, landing, max_files_per_trigger)


def reply_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Port-statistics replies as they land."""
    return _stream(spark, PORT_REPLIES, landing, max_files_per_trigger)


def switch_event_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = MAX_FILES) -> DataFrame:
    """Switch connect and disconnect events as they land."""
    return _stream(spark, SWITCH_EVENTS, landing, max_files_per_trigger)


def table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table read as a stream, for incremental ingest: each run
    (``available-now``) reads only the files its checkpoint has not seen, so a
    rerun after a stop adds nothing twice. The file source wants a folder or
    a pattern; ``[c]ounter_log.parquet`` is a pattern that matches exactly one
    name."""
    pattern = f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
    return spark.readStream.schema(SCHEMAS[name]).option("basePath", tables_dir).parquet(pattern)


def trigger_options(trigger: str | None) -> dict:
    """``writeStream.trigger`` arguments: a processing-time interval such as
    ``"5 seconds"``, or ``"available-now"`` to drain what has landed and stop."""
    if trigger is None:
        trigger = POLL_TRIGGER
    if trigger == "available-now":
        return {"availableNow": True}
    return {"processingTime": trigger}
