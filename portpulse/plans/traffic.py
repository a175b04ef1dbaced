"""Batch jobs summarising traffic and auditing the counter log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portpulse.operators import audits, rates, traffic
from portpulse.plans import duck
from portpulse.plans.counters import counter_log, rate_features, samples, series_order

_DELTAS = f"WITH {duck.TYPED},\n{duck.CLEAN},\n{duck.deltas()}"
_FEATURES = f"WITH {duck.pipeline()}"


def status_counts_by_switch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals per switch and congestion status."""
    return traffic.status_counts_by_switch(rate_features(spark, tables_dir))


STATUS_COUNTS_BY_SWITCH_SQL = f"""{_FEATURES}
SELECT datapath, {duck.STATUS} AS status, count(*) AS intervals FROM features GROUP BY ALL
"""


def port_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals, byte totals and peak per switch port."""
    return traffic.port_traffic_totals(rate_features(spark, tables_dir))


PORT_TRAFFIC_TOTALS_SQL = f"""{_FEATURES}
SELECT datapath, port, count(*) AS intervals, CAST(sum(rx_rate) AS BIGINT) AS rx_total,
       CAST(sum(tx_rate) AS BIGINT) AS tx_total, max(rx_rate) AS rx_max
FROM features GROUP BY datapath, port
"""


def switch_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports, intervals and byte totals per switch."""
    return traffic.switch_traffic_totals(rate_features(spark, tables_dir))


SWITCH_TRAFFIC_TOTALS_SQL = f"""{_FEATURES}
SELECT datapath, count(DISTINCT port) AS ports, count(*) AS intervals,
       CAST(sum(rx_rate) AS BIGINT) AS rx_total, CAST(sum(tx_rate) AS BIGINT) AS tx_total
FROM features GROUP BY datapath
"""


def heavy_hitter_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports with more than 1% of all received bytes."""
    return traffic.heavy_hitter_ports(rate_features(spark, tables_dir))


HEAVY_HITTER_PORTS_SQL = f"""{_FEATURES},
per_port AS (SELECT datapath, port, CAST(sum(rx_rate) AS BIGINT) AS rx_total FROM features GROUP BY ALL),
total AS (SELECT sum(rx_total) AS t FROM per_port)
SELECT datapath, port, rx_total, rx_total / t AS share FROM per_port, total
WHERE t > 0 AND rx_total > 0.01 * t
"""


def rate_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 of received bytes per switch."""
    return traffic.rate_quantiles(rate_features(spark, tables_dir))


def distinct_series_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct switch ports."""
    return traffic.distinct_series(samples(spark, tables_dir))


def rate_anomaly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals more than three standard deviations from their port's mean."""
    return traffic.rate_anomalies(rate_features(spark, tables_dir))


RATE_ANOMALY_ZSCORE_SQL = f"""{_FEATURES},
v AS (SELECT seq, datapath, port, rx_rate, ln(1 + CAST(rx_rate AS DOUBLE)) AS v FROM features),
s AS (SELECT datapath, port, avg(v) AS m, stddev_samp(v) AS sd, count(*) AS n FROM v GROUP BY ALL),
z AS (SELECT seq, v.datapath, v.port, rx_rate, (v - m) / sd AS z FROM v JOIN s USING (datapath, port)
      WHERE n >= 2 AND sd > 0)
SELECT * FROM z WHERE abs(z) > 3
"""


def top_congested_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten ports with the most Congested intervals."""
    return traffic.top_congested_ports(rate_features(spark, tables_dir))


TOP_CONGESTED_PORTS_SQL = f"""{_FEATURES},
c AS (SELECT datapath, port, count(*) AS congested FROM features WHERE rx_rate >= 50000000 GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY congested DESC, datapath, port) AS INTEGER) AS rank,
       datapath, port, congested
FROM c ORDER BY congested DESC, datapath, port LIMIT 10
"""


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of status changes between consecutive intervals."""
    return traffic.status_transitions(rate_features(spark, tables_dir), series_order(spark, tables_dir))


STATUS_TRANSITIONS_SQL = f"""{_FEATURES},
s AS (SELECT seq, ts, datapath, port, {duck.STATUS} AS status FROM features),
p AS (SELECT lag(status) OVER (PARTITION BY datapath, port ORDER BY ts, seq) AS from_status,
             status AS to_status FROM s)
SELECT from_status, to_status, count(*) AS transitions FROM p WHERE from_status IS NOT NULL GROUP BY ALL
"""


def congestion_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maximal runs of Congested intervals per port."""
    return traffic.congestion_episodes(rate_features(spark, tables_dir), series_order(spark, tables_dir))


CONGESTION_EPISODES_SQL = f"""{_FEATURES},
s AS (SELECT seq, ts, datapath, port, rx_rate, rx_rate >= 50000000 AS hot,
             row_number() OVER (PARTITION BY datapath, port ORDER BY ts, seq) AS rn FROM features),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY datapath, port ORDER BY ts, seq) AS grp
      FROM s WHERE hot)
SELECT datapath, port, arg_min(seq, rn) AS start_seq, arg_max(seq, rn) AS end_seq,
       count(*) AS intervals, CAST(sum(rx_rate) AS BIGINT) AS rx_total
FROM g GROUP BY datapath, port, grp
"""


def mae_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte MAE of the least-squares line ln(1+rx) on ln(1+tx)."""
    f = rate_features(spark, tables_dir)
    a, b = traffic.fit_log_line(f)
    return traffic.line_errors(f, a, b).select("rows", "mae")


_LINE = f"""{_FEATURES},
xy AS (SELECT ln(1 + CAST(tx_rate AS DOUBLE)) AS x, ln(1 + CAST(rx_rate AS DOUBLE)) AS y FROM features),
fit AS (SELECT coalesce(covar_pop(x, y) / nullif(var_pop(x), 0), 0) AS b, avg(x) AS mx, avg(y) AS my FROM xy),
line AS (SELECT my - b * mx AS a, b FROM fit)"""

MAE_BYTES_SQL = f"""{_LINE}
SELECT count(*) AS rows, avg(abs((exp(y) - 1) - (exp(a + b * x) - 1))) AS mae FROM xy, line
"""


def r2_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale R2 of the least-squares line ln(1+rx) on ln(1+tx)."""
    f = rate_features(spark, tables_dir)
    a, b = traffic.fit_log_line(f)
    return traffic.line_errors(f, a, b).select("rows", "r2")


R2_LOG_SQL = f"""{_LINE},
e AS (SELECT count(*) AS n, sum(power(y - a - b * x, 2)) AS sse, var_pop(y) AS vy, avg(y) AS my FROM xy, line)
SELECT n AS rows, CASE WHEN n < 2 THEN NULL WHEN vy <= 1e-24 * my * my THEN CASE WHEN sse <= 1e-24 * n * my * my THEN 1.0 ELSE 0.0 END
                       ELSE 1 - sse / (vy * n) END AS r2
FROM e
"""


# ---------------------------------------------------------------- audits


def _deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = rates.counter_deltas(samples(spark, tables_dir), series_order(spark, tables_dir))
    return rates.public(rates.drop_first_sample(d), rates.DELTA_COLUMNS)


def counter_reset_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals where a counter went backwards."""
    return audits.counter_reset_events(_deltas(spark, tables_dir))


COUNTER_RESET_EVENTS_SQL = f"""{_DELTAS}
SELECT seq, datapath, port, ts, rx_rate, tx_rate,
       CASE WHEN rx_rate < 0 AND tx_rate < 0 THEN 'both' WHEN rx_rate < 0 THEN 'rx' ELSE 'tx' END AS which
FROM deltas WHERE rx_rate < 0 OR tx_rate < 0
"""


def switch_reboots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polls where every port of a switch reset at once."""
    return audits.switch_reboots(_deltas(spark, tables_dir))


SWITCH_REBOOTS_SQL = f"""{_DELTAS}
SELECT datapath, ts, count(DISTINCT port) AS ports FROM deltas
WHERE rx_rate IS NOT NULL AND tx_rate IS NOT NULL
GROUP BY datapath, ts
HAVING count(DISTINCT port) >= 2 AND bool_and(rx_rate < 0 AND tx_rate < 0)
"""


def poll_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples after a gap of more than two polling periods."""
    return audits.poll_gaps(samples(spark, tables_dir), order=series_order(spark, tables_dir))


POLL_GAP_REPORT_SQL = f"""WITH {duck.TYPED},
{duck.CLEAN},
g AS (SELECT seq, datapath, port, ts,
             CAST(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY datapath, port ORDER BY ts, seq)) AS BIGINT) AS gap_seconds
      FROM clean)
SELECT * FROM g WHERE gap_seconds > 10
"""


def late_sample_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples logged after a later clock of the same port."""
    return audits.late_samples(samples(spark, tables_dir))


LATE_SAMPLE_AUDIT_SQL = f"""WITH {duck.TYPED},
{duck.CLEAN},
g AS (SELECT seq, datapath, port, ts,
             CAST(epoch(lag(ts) OVER (PARTITION BY datapath, port ORDER BY seq)) - epoch(ts) AS BIGINT) AS behind_seconds
      FROM clean)
SELECT * FROM g WHERE behind_seconds BETWEEN 1 AND 43199
"""


def duplicate_sample_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows logged more than once with identical text."""
    return audits.duplicate_rows(counter_log(spark, tables_dir))


DUPLICATE_SAMPLE_AUDIT_SQL = """
SELECT min(seq) AS first_seq, "timestamp", datapath, port, rx_bytes, tx_bytes, count(*) AS copies
FROM counter_log GROUP BY "timestamp", datapath, port, rx_bytes, tx_bytes HAVING count(*) >= 2
"""


def series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples, arrival and clock range and feature rows per series."""
    return audits.series_coverage(samples(spark, tables_dir), rate_features(spark, tables_dir))


SERIES_COVERAGE_SQL = f"""{_FEATURES},
c AS (SELECT datapath, port, count(*) AS samples, min(seq) AS first_seq, max(seq) AS last_seq,
             min(ts) AS first_ts, max(ts) AS last_ts FROM clean GROUP BY ALL),
f AS (SELECT datapath, port, count(*) AS n FROM features GROUP BY ALL)
SELECT c.*, coalesce(f.n, 0) AS feature_rows FROM c LEFT JOIN f USING (datapath, port)
"""
