"""Reference SQL building blocks, in DuckDB's dialect.

The batch jobs in this package state their results a second way, as plain SQL
over the stored tables, so tests can run both and compare. These fragments are
the shared parts of that SQL: strict number and clock parsing and the cleaning
pipeline up to feature rows.
"""

# ASCII white space around a number, as an RE2 character class.
_WS = "[ \\t\\n\\x0B\\f\\r]*"


def int_sql(col: str) -> str:
    """Strict BIGINT of a text column; NULL for anything but -?digits."""
    return f"TRY_CAST(regexp_extract({col}, '^{_WS}(-?[0-9]+){_WS}$', 1) AS BIGINT)"


def clock_sql(col: str) -> str:
    """A H:M:S clock text as a timestamp on 1970-01-01; NULL if invalid."""

    def part(i: int) -> str:
        return f"TRY_CAST(split_part({col}, ':', {i}) AS BIGINT)"

    return (
        f"CASE WHEN regexp_full_match({col}, '([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})') "
        f"AND {part(1)} <= 23 AND {part(2)} <= 59 AND {part(3)} <= 59 "
        f"THEN TIMESTAMP '1970-01-01 00:00:00' + to_seconds({part(1)} * 3600 + {part(2)} * 60 + {part(3)}) END"
    )


TYPED = f"""typed AS (
  SELECT seq, {clock_sql('"timestamp"')} AS ts,
         {int_sql('datapath')} AS datapath, {int_sql('port')} AS port,
         {int_sql('rx_bytes')} AS rx_bytes, {int_sql('tx_bytes')} AS tx_bytes
  FROM counter_log
)"""

CLEAN = """clean AS (
  SELECT * FROM typed
  WHERE ts IS NOT NULL AND datapath IS NOT NULL AND port IS NOT NULL
    AND rx_bytes IS NOT NULL AND tx_bytes IS NOT NULL AND port <> 4294967294
)"""


def deltas(order: str = "ts, seq", source: str = "clean") -> str:
    """WITH-list entry: counter deltas over ``source`` in ``order``."""
    return f"""deltas AS (
  SELECT *,
    TRY_CAST(CAST(rx_bytes AS HUGEINT) - lag(rx_bytes) OVER w AS BIGINT) AS rx_rate,
    TRY_CAST(CAST(tx_bytes AS HUGEINT) - lag(tx_bytes) OVER w AS BIGINT) AS tx_rate
  FROM {source} WINDOW w AS (PARTITION BY datapath, port ORDER BY {order})
)"""


SURVIVING = """surviving AS (
  SELECT * FROM deltas WHERE rx_rate >= 0 AND tx_rate >= 0
)"""


def lagged(order: str = "ts, seq") -> str:
    """WITH-list entry: lags over the surviving intervals in ``order``."""
    return f"""lagged AS (
  SELECT *, lag(rx_rate) OVER w AS rx_rate_lag1, lag(tx_rate) OVER w AS tx_rate_lag1
  FROM surviving WINDOW w AS (PARTITION BY datapath, port ORDER BY {order})
)"""


FEATURES = """features AS (
  SELECT seq, ts, datapath, port, rx_bytes, tx_bytes, rx_rate, tx_rate, rx_rate_lag1, tx_rate_lag1
  FROM lagged WHERE rx_rate_lag1 IS NOT NULL AND tx_rate_lag1 IS NOT NULL
)"""


def pipeline(order: str = "ts, seq") -> str:
    """WITH-list ending in ``features``: the rate-feature rows of counter_log."""
    return ",\n".join([TYPED, CLEAN, deltas(order), SURVIVING, lagged(order), FEATURES])


STATUS = """CASE WHEN rx_rate < 500000 THEN 'Normal' WHEN rx_rate < 50000000 THEN 'High'
     ELSE 'Congested' END"""
