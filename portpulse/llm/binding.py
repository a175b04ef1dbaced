"""Naming an intermediate value inside a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row.

    A column made by ``withColumn`` may be merged into the expression that uses
    it; inside a higher-order function it would then be computed anew for every
    element. As a function argument it is computed once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
