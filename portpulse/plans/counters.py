"""Batch jobs over the counter log: cleaning, rates, features and summaries.

Each job takes the Spark session and the folder holding the tables and returns
a lazy DataFrame. Where a job's result can be stated in SQL, the statement sits
beside it as a ``*_SQL`` constant in DuckDB's dialect over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portpulse.constants import MGMT_PORT
from portpulse.functions.parsing import clock_to_ts
from portpulse.functions.traffic import congestion_status, from_log, to_log
from portpulse.operators import cleaning, rates
from portpulse.operators.dating import dated_samples
from portpulse.plans import duck
from portpulse.session import new_run_dir
from portpulse.sources.tables import PORT_STATS, read_table


def counter_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw counter log."""
    return read_table(spark, tables_dir, "counter_log")


def samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean typed samples of the counter log."""
    return cleaning.clean_samples(counter_log(spark, tables_dir))


def series_order(spark: SparkSession, tables_dir: str, order: str = "clock") -> rates.SeriesOrder | str:
    """The order of a series' samples; the same buckets for a table of any size."""
    return rates.SeriesOrder.clock() if order == "clock" else order


def features(spark: SparkSession, tables_dir: str, order: str = "clock") -> DataFrame:
    """Rate features of the counter log in the given series order."""
    return rates.rate_features(samples(spark, tables_dir), series_order(spark, tables_dir, order))


# ---------------------------------------------------------------- cleaning


def numeric_coerce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datapath, port and counters typed as BIGINT, junk as NULL."""
    return cleaning.coerce_numbers(counter_log(spark, tables_dir))


NUMERIC_COERCE_SQL = f"""
SELECT seq, "timestamp", {duck.int_sql('datapath')} AS datapath, {duck.int_sql('port')} AS port,
       {duck.int_sql('rx_bytes')} AS rx_bytes, {duck.int_sql('tx_bytes')} AS tx_bytes
FROM counter_log
"""


def clock_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clock text of every row as a timestamp on 1970-01-01."""
    return counter_log(spark, tables_dir).select("seq", clock_to_ts("timestamp").alias("ts"))


CLOCK_PARSE_SQL = f"""SELECT seq, {duck.clock_sql('"timestamp"')} AS ts FROM counter_log"""


def mgmt_port_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows without the management port's."""
    return cleaning.drop_mgmt_port(counter_log(spark, tables_dir))


MGMT_PORT_FILTER_SQL = f"""
SELECT * FROM counter_log
WHERE {duck.int_sql('port')} IS DISTINCT FROM {MGMT_PORT}
"""


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows with clock and all four numbers present."""
    return cleaning.drop_incomplete(cleaning.typed_samples(counter_log(spark, tables_dir)))


DROP_INCOMPLETE_SQL = f"""
WITH {duck.TYPED}
SELECT * FROM typed
WHERE ts IS NOT NULL AND datapath IS NOT NULL AND port IS NOT NULL
  AND rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL
"""


def counter_log_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the raw log into the canonical ``port_stats`` table (and the
    quarantine) under ``out_dir`` incrementally, and return the table.

    The ingest is a checkpointed stream run until the table's files are
    drained; run again with the same ``out_dir`` it adds only files it has
    not seen, so no ``seq`` is added twice."""
    from portpulse.streaming.jobs import ingest_counters
    from portpulse.streaming.sources import table_stream

    out = out_dir or new_run_dir(spark, "counter-ingest")
    query = ingest_counters(table_stream(spark, tables_dir, "counter_log"), out, f"{out}/_checkpoint", "available-now")
    query.awaitTermination()
    return read_port_stats(spark, out)


def read_port_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The canonical samples an ingest wrote under ``out_dir``."""
    return spark.read.parquet(f"{out_dir}/port_stats").select(*PORT_STATS.fieldNames())


COUNTER_LOG_INGEST_SQL = f"WITH {duck.TYPED},\n{duck.CLEAN}\nSELECT * FROM clean"


def counter_log_dating(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, first_date: str = "1970-01-01"
) -> DataFrame:
    """Write the log's clean samples, with full timestamps, as a canonical
    ``port_stats`` table under ``out_dir``, and return it. Its rows sort in true
    time order over any number of days."""
    out = out_dir or new_run_dir(spark, "dated-log")
    dated_samples(samples(spark, tables_dir), first_date).write.parquet(f"{out}/port_stats")
    return read_port_stats(spark, out)


COUNTER_LOG_DATING_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN},
apart AS (SELECT *, epoch(ts) - lag(epoch(ts)) OVER (ORDER BY seq) AS s FROM clean),
steps AS (SELECT *, CASE WHEN s < -43200 THEN 1 WHEN s > 43200 THEN -1 ELSE 0 END AS step FROM apart)
SELECT seq, ts + to_days(CAST(sum(step) OVER (ORDER BY seq) AS INTEGER)) AS ts, datapath, port, rx_bytes, tx_bytes
FROM steps
"""


# ---------------------------------------------------------------- rates


def counter_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean sample with its counter deltas (NULL for a series' first)."""
    d = rates.counter_deltas(samples(spark, tables_dir), series_order(spark, tables_dir))
    return rates.public(d, rates.DELTA_COLUMNS)


COUNTER_DELTA_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN},
{duck.deltas()}
SELECT seq, ts, datapath, port, rx_bytes, tx_bytes, rx_rate, tx_rate FROM deltas
"""


def drop_first_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deltas without each series' first sample."""
    d = rates.drop_first_sample(rates.counter_deltas(samples(spark, tables_dir), series_order(spark, tables_dir)))
    return rates.public(d, rates.DELTA_COLUMNS)


DROP_FIRST_SAMPLE_SQL = COUNTER_DELTA_SQL + " WHERE rx_rate IS NOT NULL AND tx_rate IS NOT NULL"


def _surviving(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = rates.counter_deltas(samples(spark, tables_dir), series_order(spark, tables_dir))
    return rates.drop_counter_resets(rates.drop_first_sample(d))


def counter_reset_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intervals where neither counter went backwards."""
    return rates.public(_surviving(spark, tables_dir), rates.DELTA_COLUMNS)


COUNTER_RESET_FILTER_SQL = COUNTER_DELTA_SQL + " WHERE rx_rate >= 0 AND tx_rate >= 0"


def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving intervals with the previous surviving interval's rates."""
    lagged = rates.lag_features(_surviving(spark, tables_dir), series_order(spark, tables_dir))
    return rates.public(lagged, rates.FEATURE_COLUMNS)


LAG_FEATURES_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN},
{duck.deltas()},
{duck.SURVIVING},
{duck.lagged()}
SELECT seq, ts, datapath, port, rx_bytes, tx_bytes, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1
FROM lagged
"""


def drop_lag_warmup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lagged intervals without each series' first: the feature rows."""
    lagged = rates.drop_lag_warmup(rates.lag_features(_surviving(spark, tables_dir), series_order(spark, tables_dir)))
    return rates.public(lagged, rates.FEATURE_COLUMNS)


RATE_FEATURES_SQL = f"WITH {duck.pipeline()}\nSELECT * FROM features"
DROP_LAG_WARMUP_SQL = RATE_FEATURES_SQL


def rate_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and lag features in clock order, as the training job builds them."""
    return features(spark, tables_dir, "clock")


def rate_features_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate and lag features with each series ordered by arrival (``seq``)."""
    return features(spark, tables_dir, "arrival")


RATE_FEATURES_BY_ARRIVAL_SQL = f"WITH {duck.pipeline('seq')}\nSELECT * FROM features"


def default_cursor(raw: DataFrame) -> int:
    """The default cursor of the incremental jobs: half-way through the log."""
    top = raw.agg(F.max("seq")).first()[0]
    return 0 if top is None else (top + 1) // 2


def new_rows_since(spark: SparkSession, tables_dir: str, cursor: int | None = None) -> DataFrame:
    """Feature rows at or past ``cursor``, computed over the whole history."""
    if cursor is None:
        cursor = default_cursor(counter_log(spark, tables_dir))
    return rates.rows_since(rate_features(spark, tables_dir), cursor)


NEW_ROWS_SINCE_SQL = (
    f"WITH {duck.pipeline()}\nSELECT * FROM features "
    "WHERE seq >= (SELECT (max(seq) + 1) // 2 FROM counter_log)"
)


def time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving intervals numbered in datapath, port and clock order."""
    return rates.time_index(_surviving(spark, tables_dir), series_order(spark, tables_dir))


TIME_INDEX_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN},
{duck.deltas()},
{duck.SURVIVING}
SELECT seq, row_number() OVER (ORDER BY datapath, port, ts, seq) - 1 AS time_index FROM surviving
"""


def series_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean samples with their position in datapath, port and clock order."""
    return rates.series_sort(samples(spark, tables_dir), series_order(spark, tables_dir))


SERIES_SORT_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN}
SELECT row_number() OVER (ORDER BY datapath, port, ts, seq) - 1 AS pos,
       seq, ts, datapath, port, rx_bytes, tx_bytes
FROM clean
"""


# ---------------------------------------------------------------- features for models


def feature_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five model features, in order, and the target, as DOUBLE."""
    f = rate_features(spark, tables_dir)
    cols = ["rx_rate_lag1", "tx_rate_lag1", "tx_rate", "port", "datapath"]
    return f.select("seq", *[F.col(c).cast("double").alias(c) for c in cols], F.col("rx_rate").cast("double").alias("target"))


FEATURE_PROJECTION_SQL = f"""
WITH {duck.pipeline()}
SELECT seq, CAST(rx_rate_lag1 AS DOUBLE) AS rx_rate_lag1, CAST(tx_rate_lag1 AS DOUBLE) AS tx_rate_lag1,
       CAST(tx_rate AS DOUBLE) AS tx_rate, CAST(port AS DOUBLE) AS port,
       CAST(datapath AS DOUBLE) AS datapath, CAST(rx_rate AS DOUBLE) AS target
FROM features
"""


def log_features(feature_rows: DataFrame, *also: Column) -> DataFrame:
    """ln(1+x) of the three rate features and of the target; port and
    datapath unchanged as DOUBLE; then the columns ``also``."""
    return feature_rows.select(
        "seq",
        to_log("rx_rate_lag1").alias("f_rx_lag"),
        to_log("tx_rate_lag1").alias("f_tx_lag"),
        to_log("tx_rate").alias("f_tx"),
        F.col("port").cast("double").alias("port"),
        F.col("datapath").cast("double").alias("datapath"),
        to_log("rx_rate").alias("label"),
        *also,
    )


def log1p_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows on the models' log scale."""
    return log_features(rate_features(spark, tables_dir))


LOG1P_TRANSFORM_SQL = f"""
WITH {duck.pipeline()}
SELECT seq, ln(1 + CAST(rx_rate_lag1 AS DOUBLE)) AS f_rx_lag, ln(1 + CAST(tx_rate_lag1 AS DOUBLE)) AS f_tx_lag,
       ln(1 + CAST(tx_rate AS DOUBLE)) AS f_tx, CAST(port AS DOUBLE) AS port,
       CAST(datapath AS DOUBLE) AS datapath, ln(1 + CAST(rx_rate AS DOUBLE)) AS label
FROM features
"""


def expm1_inverse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log label mapped back to bytes."""
    return log1p_transform(spark, tables_dir).select("seq", from_log("label").alias("bytes"))


EXPM1_INVERSE_SQL = f"""
WITH {duck.pipeline()}
SELECT seq, exp(ln(1 + CAST(rx_rate AS DOUBLE))) - 1 AS bytes FROM features
"""


def congestion_status_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each interval's status from its actual received bytes."""
    return rate_features(spark, tables_dir).select("seq", "rx_rate", congestion_status("rx_rate").alias("status"))


CONGESTION_STATUS_SQL = f"WITH {duck.pipeline()}\nSELECT seq, rx_rate, {duck.STATUS} AS status FROM features"


# ---------------------------------------------------------------- profile and stats


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count and column names of the counter log."""
    raw = counter_log(spark, tables_dir)
    names = raw.columns
    return raw.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(names)).cast("int").alias("column_count"),
        F.array(*[F.lit(n) for n in names]).alias("column_names"),
    )


TABLE_PROFILE_SQL = """
SELECT count(*) AS row_count, 6 AS column_count,
       ['seq', 'timestamp', 'datapath', 'port', 'rx_bytes', 'tx_bytes'] AS column_names
FROM counter_log
"""


def preview_head(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` raw rows by arrival, untouched."""
    return counter_log(spark, tables_dir).orderBy("seq").limit(n)


PREVIEW_HEAD_SQL = "SELECT * FROM counter_log ORDER BY seq LIMIT 5"


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw rows each cleaning rule removed, and the feature rows left."""
    typed = cleaning.typed_samples(counter_log(spark, tables_dir))
    return rates.cleaning_counts(typed, MGMT_PORT, series_order(spark, tables_dir))


CLEANING_AUDIT_SQL = f"""
WITH {duck.TYPED},
{duck.CLEAN},
{duck.deltas()},
{duck.SURVIVING},
{duck.lagged()}
SELECT
  (SELECT count(*) FROM counter_log) AS raw_rows,
  (SELECT count(*) FROM typed WHERE port = {MGMT_PORT}) AS mgmt_rows,
  (SELECT count(*) FROM typed WHERE port IS DISTINCT FROM {MGMT_PORT}) - (SELECT count(*) FROM clean) AS incomplete_rows,
  (SELECT count(*) FROM deltas WHERE rx_rate IS NULL OR tx_rate IS NULL) AS first_sample_rows,
  (SELECT count(*) FROM deltas WHERE rx_rate < 0 OR tx_rate < 0) AS negative_rows,
  (SELECT count(*) FROM lagged WHERE rx_rate_lag1 IS NULL OR tx_rate_lag1 IS NULL) AS warmup_rows,
  (SELECT count(*) FROM lagged WHERE rx_rate_lag1 IS NOT NULL AND tx_rate_lag1 IS NOT NULL) AS feature_rows
"""


def target_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and sample standard deviation of ``rx_rate``."""
    f = rate_features(spark, tables_dir)
    return f.agg(
        F.avg(F.col("rx_rate").cast("double")).alias("mean"),
        F.max("rx_rate").alias("max"),
        F.stddev_samp(F.col("rx_rate").cast("double")).alias("std"),
    )


TARGET_STATS_SQL = f"""
WITH {duck.pipeline()}
SELECT avg(CAST(rx_rate AS DOUBLE)) AS mean, max(rx_rate) AS max, stddev_samp(CAST(rx_rate AS DOUBLE)) AS std
FROM features
"""


def target_stats_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, max and sample standard deviation of ln(1+rx_rate)."""
    f = rate_features(spark, tables_dir).select(to_log("rx_rate").alias("v"))
    return f.agg(F.avg("v").alias("mean"), F.max("v").alias("max"), F.stddev_samp("v").alias("std"))


TARGET_STATS_LOG_SQL = f"""
WITH {duck.pipeline()}, v AS (SELECT ln(1 + CAST(rx_rate AS DOUBLE)) AS v FROM features)
SELECT avg(v) AS mean, max(v) AS max, stddev_samp(v) AS std FROM v
"""
