"""Traffic expressions: the congestion label and the log scale of the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from portpulse.constants import (
    CONGESTED_FROM,
    NORMAL_BELOW,
    STATUS_CONGESTED,
    STATUS_HIGH,
    STATUS_NORMAL,
)


def congestion_status(
    rx_rate: Column | str,
    normal_below: int = NORMAL_BELOW,
    congested_from: int = CONGESTED_FROM,
) -> Column:
    """Normal below ``normal_below`` bytes, High below ``congested_from``,
    Congested otherwise (the bound itself is Congested). Always computed from
    the actual received bytes, never from a prediction."""
    r = F.col(rx_rate) if isinstance(rx_rate, str) else rx_rate
    return (
        F.when(r < normal_below, F.lit(STATUS_NORMAL))
        .when(r < congested_from, F.lit(STATUS_HIGH))
        .when(r.isNotNull(), F.lit(STATUS_CONGESTED))
    )


def to_log(c: Column | str) -> Column:
    """ln(1 + x) as DOUBLE: the scale the models are trained on."""
    c = F.col(c) if isinstance(c, str) else c
    return F.log1p(c.cast("double"))


def from_log(c: Column | str) -> Column:
    """exp(x) - 1: back from the log scale to bytes, never clamped."""
    c = F.col(c) if isinstance(c, str) else c
    return F.expm1(c)
