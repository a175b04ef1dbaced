"""Batch jobs that write tables: the CSV log export and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.operators import cleaning, rates
from portpulse.plans import duck
from portpulse.plans.counters import counter_log, default_cursor
from portpulse.session import new_run_dir
from portpulse.sinks.csv_log import append_counter_csv, read_counter_csv_typed
from portpulse.sinks.features import FeatureTable


def counter_log_append(spark: SparkSession, tables_dir: str, log_dir: str | None = None, cutoff: int | None = None) -> DataFrame:
    """Export the canonical samples as a CSV log in two appends (rows before
    ``cutoff``, then the rest) and read the log back."""
    raw = counter_log(spark, tables_dir)
    out = log_dir or new_run_dir(spark, "counter-csv")
    if cutoff is None:
        cutoff = default_cursor(raw)
    samples, _ = cleaning.ingest_counter_log(raw)
    append_counter_csv(samples.where(F.col("seq") < cutoff), out, 0)
    append_counter_csv(samples.where(F.col("seq") >= cutoff), out, 1)
    return read_counter_csv_typed(spark, out)


COUNTER_LOG_APPEND_SQL = f"""WITH {duck.TYPED},
{duck.CLEAN}
SELECT strftime(ts, '%H:%M:%S') AS "timestamp", datapath, port, rx_bytes, tx_bytes FROM clean
"""


def feature_table_refresh(spark: SparkSession, tables_dir: str, table_dir: str | None = None, cursor: int | None = None) -> DataFrame:
    """Bring a features table up to date from ``cursor`` on, with all earlier
    rows as history, and return its rows from there."""
    raw = counter_log(spark, tables_dir)
    table = FeatureTable(spark, table_dir or new_run_dir(spark, "features"))
    if cursor is None:
        cursor = default_cursor(raw)
    table.replace_from(cursor, rates.rate_features(cleaning.clean_samples(raw)))
    return rates.rows_since(table.read(), cursor)


FEATURE_TABLE_REFRESH_SQL = (
    f"WITH {duck.pipeline()}\nSELECT * FROM features "
    "WHERE seq >= (SELECT (max(seq) + 1) // 2 FROM counter_log)"
)
