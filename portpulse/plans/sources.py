"""Batch jobs over raw log lines, port-statistics replies, switch events and
past comparison runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.constants import MGMT_PORT
from portpulse.operators import rates, runs, switches, throughput
from portpulse.plans import duck
from portpulse.session import new_run_dir
from portpulse.sinks import results as results_sink
from portpulse.sources import csv_log, replies
from portpulse.sources.tables import read_table

# ---------------------------------------------------------------- raw log lines


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_lines")


def counter_csv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the archived CSV logs as five text fields."""
    return csv_log.scan_lines(_lines(spark, tables_dir))


def _unq(i: int) -> str:
    v = f"regexp_replace(list_extract(f, {i}), '^\"(.*)\"$', '\\1')"
    return f"nullif({v}, '')"


COUNTER_CSV_SCAN_SQL = f"""
WITH l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS t FROM log_lines),
s AS (SELECT file, line_no, string_split(t, ',') AS f FROM l WHERE line_no > 1 AND t <> '')
SELECT file, line_no, {_unq(1)} AS "timestamp", {_unq(2)} AS datapath, {_unq(3)} AS port,
       {_unq(4)} AS rx_bytes, {_unq(5)} AS tx_bytes
FROM s
"""


def arrival_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw log rows numbered from 0 in file then line order."""
    return csv_log.arrival_index(_lines(spark, tables_dir))


ARRIVAL_INDEX_SQL = """
SELECT line_id, row_number() OVER (ORDER BY file, line_no) - 1 AS seq
FROM log_lines WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> ''
"""


def log_file_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw log lines into a table of typed counter rows (under
    ``out_dir/rows``) and a quarantine of malformed lines with file, line
    number and reason (``out_dir/quarantine``); return the typed rows."""
    out = out_dir or new_run_dir(spark, "log-parse")
    good, bad = csv_log.parse_lines(_lines(spark, tables_dir))
    good.write.mode("overwrite").parquet(f"{out}/rows")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/rows")


def _field(i: int) -> str:
    v = f"regexp_replace(list_extract(f, {i}), '^\"(.*)\"$', '\\1')"
    return f"regexp_replace({v}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


_PARSED = f"""
l AS (SELECT line_id, file, line_no,
             regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS t FROM log_lines),
s AS (SELECT line_id, file, line_no, t, string_split(t, ',') AS f FROM l
      WHERE t <> '' AND t <> 'timestamp,datapath,port,rx_bytes,tx_bytes'),
p AS (SELECT line_id, file, line_no, len(f) = 5 AND NOT starts_with(t, '#') AS shape,
             {duck.clock_sql(_field(1))} AS ts,
             {duck.int_sql(_field(2))} AS datapath, {duck.int_sql(_field(3))} AS port,
             {duck.int_sql(_field(4))} AS rx_bytes, {duck.int_sql(_field(5))} AS tx_bytes
      FROM s),
r AS (SELECT *, CASE WHEN NOT shape THEN 'fields' WHEN ts IS NULL THEN 'clock'
                     WHEN datapath IS NULL OR port IS NULL OR rx_bytes IS NULL OR tx_bytes IS NULL
                     THEN 'number' END AS reason FROM p)"""

LOG_FILE_PARSE_SQL = f"""WITH {_PARSED}
SELECT line_id, file, line_no, ts, datapath, port, rx_bytes, tx_bytes FROM r
WHERE reason IS NULL AND port <> {MGMT_PORT}
"""


def features_of_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Rate features of raw log lines, with the file and line of each. Writes the
    numbered samples to ``out/port_stats`` and malformed lines with file, line
    number and reason to ``out/quarantine``."""
    numbered = csv_log.number_lines(lines).withColumn("line_id", F.col("seq")).persist()
    good, bad = csv_log.parse_lines(numbered)
    good.withColumnRenamed("line_id", "seq").write.mode("overwrite").parquet(f"{out}/port_stats")
    bad.withColumnRenamed("line_id", "seq").write.mode("overwrite").parquet(f"{out}/quarantine")
    numbered.unpersist()
    stats = spark.read.parquet(f"{out}/port_stats")
    features = rates.rate_features(stats)
    return stats.select("seq", "file", "line_no").join(features, "seq").select("file", "line_no", *features.columns)


def log_file_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate features straight from the collector's archived log files."""
    return features_of_lines(spark, _lines(spark, tables_dir), out_dir or new_run_dir(spark, "log-features"))


LOG_FILE_FEATURES_SQL = f"""WITH {_PARSED},
n AS (SELECT *, row_number() OVER (ORDER BY file, line_no, line_id) - 1 AS seq FROM r),
clean AS (SELECT * FROM n WHERE reason IS NULL AND port <> {MGMT_PORT}),
{duck.deltas()},
{duck.SURVIVING},
{duck.lagged()},
{duck.FEATURES}
SELECT n.file, n.line_no, features.* FROM features JOIN n USING (seq)
"""


def log_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined raw log lines per file and reason."""
    _, bad = csv_log.parse_lines(_lines(spark, tables_dir))
    return csv_log.quarantine_report(bad)


LOG_QUARANTINE_REPORT_SQL = f"""WITH {_PARSED}
SELECT file, reason, count(*) AS lines FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""


# ---------------------------------------------------------------- replies


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "port_replies")


def stats_reply_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per port record of every reply, management port skipped."""
    return replies.flatten_replies(_replies(spark, tables_dir))


_FLAT = f"""flat AS (
  SELECT reply_seq, CAST(generate_subscripts(body, 1) - 1 AS INTEGER) AS pos, ts, datapath,
         unnest(body) AS rec FROM port_replies
),
kept AS (
  SELECT reply_seq, pos, ts, datapath, rec.port_no AS port_no, rec.rx_bytes AS rx_bytes, rec.tx_bytes AS tx_bytes
  FROM flat WHERE rec.port_no IS DISTINCT FROM {MGMT_PORT}
)"""

STATS_REPLY_FLATTEN_SQL = f"WITH {_FLAT}\nSELECT * FROM kept"


def reply_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the replies' counter samples to the canonical ``port_stats`` table
    under ``out_dir``, replies without time or switch to its quarantine, and
    return the table. Run again with the same folder it adds only files it has
    not seen."""
    from portpulse.streaming.jobs import ingest_replies
    from portpulse.streaming.sources import table_stream

    out = out_dir or new_run_dir(spark, "reply-ingest")
    ingest_replies(table_stream(spark, tables_dir, "port_replies"), out, f"{out}/_checkpoint", "available-now").awaitTermination()
    return spark.read.parquet(f"{out}/port_stats").drop("batch")


_INGESTED = f"""{_FLAT},
ingested AS (
  SELECT reply_seq * 65536 + pos AS seq, ts, datapath, port_no AS port, rx_bytes, tx_bytes
  FROM kept WHERE ts IS NOT NULL AND datapath IS NOT NULL
)"""

REPLY_INGEST_SQL = f"WITH {_INGESTED}\nSELECT * FROM ingested"


def clock_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply's receipt time as clock text."""
    return replies.clock_stamps(_replies(spark, tables_dir))


CLOCK_STAMP_SQL = "SELECT reply_seq, strftime(ts, '%H:%M:%S') AS clock FROM port_replies"


def reply_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate features of reply samples, ordered by their full time."""
    good, _ = replies.ingest_replies(_replies(spark, tables_dir))
    order = rates.SeriesOrder(("ts", "seq"), F.date_trunc("hour", F.col("ts")))
    return rates.rate_features(replies.complete_samples(good), order)


def reply_rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and lag features of reply samples, ordered by their full time."""
    return reply_features(spark, tables_dir)


_REPLY_FEATURES = ",\n".join(
    [
        _INGESTED,
        "clean AS (SELECT * FROM ingested WHERE port IS NOT NULL AND rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL)",
        duck.deltas(),
        duck.SURVIVING,
        duck.lagged(),
        duck.FEATURES,
    ]
)

REPLY_RATE_FEATURES_SQL = f"WITH {_REPLY_FEATURES}\nSELECT * FROM features"


def reply_hourly_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly received and sent bytes per switch port, from reply features."""
    f = reply_features(spark, tables_dir)
    return f.groupBy("datapath", "port", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.sum("rx_rate").alias("rx_total"),
        F.sum("tx_rate").alias("tx_total"),
    )


REPLY_HOURLY_TRAFFIC_SQL = f"""WITH {_REPLY_FEATURES}
SELECT datapath, port, date_trunc('hour', ts) AS hour, count(*) AS intervals,
       CAST(sum(rx_rate) AS BIGINT) AS rx_total, CAST(sum(tx_rate) AS BIGINT) AS tx_total
FROM features GROUP BY ALL
"""


def port_p95_throughput(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each port's 95th percentile throughput, the usual measure for sizing and
    billing links, from a table of five-minute rates written to ``out_dir``."""
    out = out_dir or new_run_dir(spark, "throughput")
    good, _ = replies.ingest_replies(_replies(spark, tables_dir))
    slots = throughput.slot_throughput(replies.complete_samples(good))
    slots.write.mode("append").parquet(out)
    return throughput.p95_throughput(spark.read.schema(slots.schema).parquet(out))


PORT_P95_THROUGHPUT_SQL = f"""WITH {_INGESTED},
i AS (SELECT datapath, port, epoch_us(lag(ts) OVER w) AS a, epoch_us(ts) AS b,
             CAST(rx_bytes AS HUGEINT) - lag(rx_bytes) OVER w AS rx, CAST(tx_bytes AS HUGEINT) - lag(tx_bytes) OVER w AS tx
      FROM ingested WHERE port IS NOT NULL AND rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL
      WINDOW w AS (PARTITION BY datapath, port ORDER BY ts, seq)),
u AS (SELECT *, unnest(range(a // 300000000, (b - 1) // 300000000 + 1)) AS slot FROM i WHERE rx >= 0 AND tx >= 0 AND b > a),
c AS (SELECT *, least(b, (slot + 1) * 300000000) - greatest(a, slot * 300000000) AS covered FROM u),
s AS (SELECT datapath, port, slot, 8e6 * sum(CAST(rx AS DOUBLE) * covered / (b - a)) / sum(covered) AS rx,
             8e6 * sum(CAST(tx AS DOUBLE) * covered / (b - a)) / sum(covered) AS tx FROM c GROUP BY ALL)
SELECT datapath, port, count(*) AS slots, list_reverse_sort(list(rx))[1 + count(*) // 20] AS rx_bps_p95,
       list_reverse_sort(list(tx))[1 + count(*) // 20] AS tx_bps_p95
FROM s GROUP BY datapath, port
"""


def reply_body_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies that are empty, lack a time or carry incomplete records."""
    return replies.body_audit(_replies(spark, tables_dir))


REPLY_BODY_AUDIT_SQL = f"""
WITH a AS (
  SELECT reply_seq, datapath, coalesce(len(body), 0) = 0 AS empty_body, ts IS NULL AS missing_ts,
         CAST(coalesce(len(list_filter(body, lambda r: r.port_no IS NULL OR r.rx_bytes IS NULL OR r.tx_bytes IS NULL)), 0) AS BIGINT) AS null_fields,
         CAST(coalesce(len(list_filter(body, lambda r: r.port_no IS DISTINCT FROM {MGMT_PORT})), 0) AS BIGINT) AS data_ports
  FROM port_replies
)
SELECT * FROM a WHERE empty_body OR missing_ts OR null_fields > 0 OR data_ports = 0
"""


# ---------------------------------------------------------------- switch events


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "switch_events")


def live_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Switches whose latest event is a connect."""
    return switches.live_switches(_events(spark, tables_dir))


LIVE_SWITCHES_SQL = """
WITH e AS (SELECT * FROM switch_events WHERE state IN ('MAIN', 'DEAD') AND datapath IS NOT NULL),
l AS (SELECT datapath, arg_max(state, seq) AS state, arg_max(ts, seq) AS ts FROM e GROUP BY datapath)
SELECT datapath, ts AS connected_at FROM l WHERE state = 'MAIN'
"""


def switch_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected sessions of every switch."""
    return switches.switch_sessions(_events(spark, tables_dir))


_SESSIONS = """
e AS (SELECT * FROM switch_events WHERE state IN ('MAIN', 'DEAD') AND datapath IS NOT NULL),
c AS (SELECT *, coalesce(lag(state) OVER (PARTITION BY datapath ORDER BY seq), 'DEAD') AS before FROM e),
ch AS (SELECT seq, ts, datapath, state FROM c WHERE state <> before),
p AS (SELECT *, lead(seq) OVER w AS end_seq, lead(ts) OVER w AS end_ts FROM ch
      WINDOW w AS (PARTITION BY datapath ORDER BY seq)),
sessions AS (SELECT datapath, seq AS start_seq, ts AS start_ts, end_seq, end_ts FROM p WHERE state = 'MAIN')"""

SWITCH_SESSIONS_SQL = f"WITH {_SESSIONS}\nSELECT * FROM sessions"


def switch_flap_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, closed sessions and current state per switch."""
    return switches.flap_counts(switches.switch_sessions(_events(spark, tables_dir)))


SWITCH_FLAP_COUNTS_SQL = f"""WITH {_SESSIONS}
SELECT datapath, count(*) AS sessions, count(end_seq) AS closed, bool_or(end_seq IS NULL) AS connected_now
FROM sessions GROUP BY datapath
"""


def collection_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls due and answered, and the longest silence, in each switch session."""
    return switches.collection_completeness(_replies(spark, tables_dir), _events(spark, tables_dir))


COLLECTION_COMPLETENESS_SQL = f"""WITH {_SESSIONS},
latest AS (SELECT greatest((SELECT max(ts) FROM switch_events), (SELECT max(ts) FROM port_replies)) AS t),
s AS (SELECT datapath, start_seq, start_ts, end_ts, coalesce(end_ts, t) AS until FROM sessions, latest),
r AS (SELECT DISTINCT datapath, ts FROM port_replies WHERE ts IS NOT NULL),
m AS (SELECT s.datapath, start_seq, r.ts, 1 AS poll FROM s JOIN r ON r.datapath = s.datapath AND r.ts BETWEEN start_ts AND until
      UNION ALL SELECT datapath, start_seq, unnest([start_ts, until]), 0 FROM s WHERE until >= start_ts),
g AS (SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY datapath, start_seq ORDER BY ts) AS gap FROM m),
l AS (SELECT datapath, start_seq, CAST(sum(poll) AS BIGINT) AS answered, max(gap) // 1000000 AS silence FROM g GROUP BY ALL)
SELECT datapath, start_seq, start_ts, end_ts, greatest(epoch_us(until) - epoch_us(start_ts), 0) // 5000000 AS due,
       coalesce(answered, 0) AS answered, coalesce(silence, 0) AS longest_silence
FROM s LEFT JOIN l USING (datapath, start_seq)
"""


def poll_outside_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies received while their switch was not connected."""
    return switches.polls_outside_sessions(_replies(spark, tables_dir), _events(spark, tables_dir))


POLL_OUTSIDE_SESSION_SQL = """
WITH e AS (SELECT datapath, ts, 0 AS kind, seq AS id, state, seq AS event_seq FROM switch_events
           WHERE state IN ('MAIN', 'DEAD') AND datapath IS NOT NULL),
r AS (SELECT datapath, ts, 1 AS kind, reply_seq AS id, CAST(NULL AS VARCHAR) AS state, CAST(NULL AS BIGINT) AS event_seq
      FROM port_replies WHERE ts IS NOT NULL AND datapath IS NOT NULL),
b AS (SELECT * FROM e UNION ALL SELECT * FROM r),
f AS (SELECT *, last_value(state IGNORE NULLS) OVER w AS last_state,
             last_value(event_seq IGNORE NULLS) OVER w AS last_event_seq
      FROM b WINDOW w AS (PARTITION BY datapath ORDER BY ts, kind, id ROWS UNBOUNDED PRECEDING))
SELECT id AS reply_seq, datapath, ts, last_event_seq, last_state FROM f
WHERE kind = 1 AND last_state IS DISTINCT FROM 'MAIN'
"""


# ---------------------------------------------------------------- comparison runs


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "comparison_runs")


def best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning model of every comparison run."""
    return runs.best_models(_runs(spark, tables_dir))


_LATEST = """latest AS (
  SELECT run_id, model_order, arg_max(model, result_id) AS model, arg_max(mae, result_id) AS mae,
         arg_max(r2, result_id) AS r2, arg_max(train_time, result_id) AS train_time
  FROM comparison_runs GROUP BY run_id, model_order
)"""

BEST_MODEL_SQL = f"""WITH {_LATEST},
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mae, model_order) AS rn
           FROM latest WHERE mae IS NOT NULL)
SELECT run_id, model, mae, r2 FROM ranked WHERE rn = 1
"""


def model_win_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs each model won."""
    return runs.win_counts(runs.best_models(_runs(spark, tables_dir)))


MODEL_WIN_COUNTS_SQL = f"""WITH {_LATEST},
ranked AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mae, model_order) AS rn
           FROM latest WHERE mae IS NOT NULL)
SELECT model, count(*) AS wins FROM ranked WHERE rn = 1 GROUP BY model
"""


def results_csv_sink(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every run's latest results as its own CSV and read them back."""
    out = out_dir or new_run_dir(spark, "results")
    latest = runs.latest_results(_runs(spark, tables_dir))
    results_sink.write_run_results(results_sink.from_runs(latest), out)
    return results_sink.read_run_results(spark, out)


RESULTS_CSV_SINK_SQL = f"""WITH {_LATEST}
SELECT run_id, model AS "Model", mae AS "MAE", r2 AS "R2", train_time AS "TrainTime" FROM latest
"""
