"""Joins on keys of which a few are very common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are looked up by broadcast at most.
BROADCAST_KEYS = 1 << 17


def join_counted(rows: DataFrame, table: DataFrame, keys: list[str], count: str, total: int, most: int = BROADCAST_KEYS) -> DataFrame:
    """Inner join of many rows with a table that has one row per key.

    ``count`` is the table's column saying how many rows have the key, ``total``
    the sum of it. Fewer than ``most`` keys can each have over ``total / most``
    rows: those are broadcast, so their rows stay where they are. The other keys
    are joined by a shuffle, in which no key has more rows than that.
    """
    often = F.col(count) > total / most
    common = F.broadcast(table.where(often))
    rest = rows.join(F.broadcast(table.where(often).select(*keys)), keys, "left_anti")
    return rows.join(common, keys).unionByName(rest.join(table.where(~often), keys))
