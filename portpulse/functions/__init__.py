"""Column expressions: parsing, formatting and labelling. All JVM-side."""

from portpulse.functions.parsing import (
    clock_text,
    clock_to_ts,
    strict_bigint,
    valid_clock,
)
from portpulse.functions.traffic import congestion_status, from_log, to_log

__all__ = [
    "clock_text",
    "clock_to_ts",
    "congestion_status",
    "from_log",
    "strict_bigint",
    "to_log",
    "valid_clock",
]
