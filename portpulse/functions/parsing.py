"""Strict parsing of the counter log's text fields.

The collector writes integers and an ``HH:MM:SS`` clock, but logs arrive with
junk in any field. These expressions accept exactly the well-formed values and
map everything else to NULL, without raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space allowed around a number: space, tab, LF, VT, FF, CR.
_WS = "[ \\t\\n\\x0B\\f\\r]*"
# \z, not $: Java's $ also matches before a final line break.
_INTEGER = f"^{_WS}-?[0-9]+{_WS}\\z"
# One or two digits per part, hour 0-23, minute and second 0-59.
_CLOCK = "^([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_bigint(c: Column | str) -> Column:
    """Text to BIGINT when it is an optional minus and ASCII digits in signed
    64-bit range, ignoring surrounding ASCII white space; NULL otherwise.

    Decimals (``12.5``, ``12.0``), exponents, hex, ``NaN``, non-ASCII digits,
    empty text and values from 2**63 up all give NULL. The pattern admits only
    well-formed text; the cast (which trims the white space) then rejects
    values out of range.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def valid_clock(c: Column | str) -> Column:
    """True when the text is H:M:S with one or two ASCII digits per part,
    hour 0-23 and minute and second 0-59; NULL input gives NULL."""
    return _col(c).rlike(_CLOCK)


def clock_to_ts(c: Column | str) -> Column:
    """The log's date-less clock as a TIMESTAMP_NTZ on 1970-01-01; NULL when
    the text is not a valid clock."""
    c = _col(c)
    # The pattern has already checked every part and range; the cast only
    # converts the text.
    return F.when(valid_clock(c), F.concat(F.lit("1970-01-01 "), c).try_cast("timestamp_ntz"))


def epoch_micros(ts: Column | str) -> Column:
    """A time without zone as microseconds since 1970."""
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", start, F.col(ts) if isinstance(ts, str) else ts)


def clock_text(ts: Column | str) -> Column:
    """A timestamp's time of day as two-digit 24-hour ``HH:mm:ss`` text,
    fractions of a second dropped."""
    return F.date_format(_col(ts), "HH:mm:ss")
