"""The five-column CSV counter log: reading files and parsing raw lines.

Three entry points:

* ``read_counter_csv`` reads CSV files written by a collector (or by
  ``portpulse.sinks.csv_log``) with a declared five-string schema.
* ``scan_lines`` and ``parse_lines`` work on a table of raw physical lines
  (file, line number, text), as kept by sites that archive logs line by line.
  They split fields with column expressions, so parsing stays on the JVM and
  scales with the number of lines.
* ``read_log_lines`` turns log files into that table of lines, so real files
  take the same way as archived ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.constants import LOG_COLUMNS, LOG_HEADER, MGMT_PORT
from portpulse.functions.parsing import clock_to_ts, strict_bigint
from portpulse.operators.cleaning import where_parsed
from portpulse.operators.series import global_position

LOG_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOG_COLUMNS])

_WS_EDGES = "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$"


def read_counter_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV log files with the header on line one, as five untyped text
    columns (typing is left to the cleaning operators)."""
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the log files under ``path`` as ``line_id, file, line_no,
    line``. Large files are read in several splits: lines are counted within
    each split, and the splits' sizes tell where each starts."""
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("__split"),
        F.monotonically_increasing_id().alias("__place"),
        F.col("value").alias("line"),
    )
    placed = global_position(lines, ["file"], "__split", ["__place"], "line_id")
    first = placed.groupBy("file").agg(F.min("line_id").alias("__first"))
    return placed.join(first, "file").select(
        "line_id", "file", (F.col("line_id") - F.col("__first") + 1).alias("line_no"), "line"
    )


def _without_final_cr(line: Column) -> Column:
    return F.regexp_replace(line, "\r\\z", "")


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, '^"(.*)"\\z', "$1")


def _fields(text: Column) -> Column:
    return F.split(text, ",", -1)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Rows of a CSV log kept as raw lines: line 1 of each file is the header,
    empty lines (a lone carriage return included) are skipped, every other line
    is one row of five text fields. Fields lose enclosing double quotes and a
    trailing carriage return; empty and missing fields are NULL, extra ones are
    dropped; white space is kept."""
    text = _without_final_cr(F.col("line"))
    body = lines.where((F.col("line_no") > 1) & (text != "")).select(
        "file", "line_no", _fields(text).alias("__f")
    )
    cols = []
    for i, name in enumerate(LOG_COLUMNS):
        v = _unquote(F.get(F.col("__f"), i))
        cols.append(F.when(v != "", v).alias(name))
    return body.select("file", "line_no", *cols)


def arrival_index(lines: DataFrame, bits: int = 16) -> DataFrame:
    """``line_id`` and ``seq``: rows of ``scan_lines`` numbered from 0 with
    files in name order and lines in line order."""
    text = _without_final_cr(F.col("line"))
    rows = lines.where((F.col("line_no") > 1) & (text != "")).select(
        "line_id", "file", "line_no", F.shiftright("line_no", bits).alias("__bucket")
    )
    return global_position(rows, ["file"], "__bucket", ["line_no"], "seq").select("line_id", "seq")


def _trimmed(field: Column) -> Column:
    return F.regexp_replace(field, _WS_EDGES, "")


def _text() -> Column:
    return F.regexp_replace(_without_final_cr(F.col("line")), "^\ufeff", "")


def _holds_row(text: Column) -> Column:
    return (text != "") & (text != LOG_HEADER)


def number_lines(lines: DataFrame, bits: int = 16) -> DataFrame:
    """The lines that are neither empty nor a header, with ``seq``: their place
    from 0, files in name order and lines in line order. Malformed lines count
    too, so a line keeps its number when the parsing rules change, and files
    that sort last change no earlier number."""
    rows = lines.where(_holds_row(_text())).withColumn("__bucket", F.shiftright("line_no", bits))
    return global_position(rows, ["file"], "__bucket", ["line_no", "line_id"], "seq").drop("__bucket")


def parse_lines(lines: DataFrame, mgmt_port: int = MGMT_PORT) -> tuple[DataFrame, DataFrame]:
    """Typed counter rows from raw log lines, and the quarantined lines.

    A trailing carriage return and a leading byte-order mark are removed;
    empty lines and header lines (wherever they stand) are skipped. A line is
    valid when it has exactly five comma-separated fields, each optionally in
    double quotes, that pass the strict clock and integer checks after
    trimming white space. Comment lines (``#``) are invalid. Valid lines of
    the management port are dropped. Quarantined lines carry ``reason``:
    ``fields``, ``clock`` or ``number``.
    """
    staged = lines.select("line_id", "file", "line_no", _text().alias("__t")).where(_holds_row(F.col("__t")))
    f = _fields(F.col("__t"))
    field = [_trimmed(_unquote(F.get(f, i))) for i in range(5)]
    typed = staged.select(
        "line_id",
        "file",
        "line_no",
        ((F.size(f) == 5) & ~F.col("__t").startswith("#")).alias("__shape"),
        clock_to_ts(field[0]).alias("ts"),
        *[strict_bigint(field[i]).alias(LOG_COLUMNS[i]) for i in range(1, 5)],
    )
    reason = (
        F.when(~F.col("__shape"), F.lit("fields"))
        .when(F.col("ts").isNull(), F.lit("clock"))
        .when(
            F.col("datapath").isNull() | F.col("port").isNull()
            | F.col("rx_bytes").isNull() | F.col("tx_bytes").isNull(),
            F.lit("number"),
        )
    )
    flagged = typed.withColumn("reason", reason)
    good = where_parsed(flagged, F.col("reason").isNull() & (F.col("port") != F.lit(mgmt_port))).select(
        "line_id", "file", "line_no", "ts", "datapath", "port", "rx_bytes", "tx_bytes"
    )
    bad = where_parsed(flagged, F.col("reason").isNotNull()).select("line_id", "file", "line_no", "reason")
    return good, bad


def quarantine_report(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines counted per file and reason."""
    return quarantined.groupBy("file", "reason").agg(F.count(F.lit(1)).alias("lines"))
