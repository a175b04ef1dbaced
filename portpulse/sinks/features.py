"""Feature tables that follow a growing counter log.

``FeatureTable`` recomputes: each refresh replaces everything from its cursor
on, as clock order needs, where a late row can change the rates of newer ones.
``ArrivalFeatureTable`` continues: in arrival order old rows never change, so a
refresh reads only the new rows and one stored row per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portpulse.operators.cleaning import clean_samples
from portpulse.operators.rates import FEATURE_COLUMNS, features_after, series_tails


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def _last_finished(spark: SparkSession, log: str) -> tuple[int, int | None]:
    """Number and cursor of the newest refresh in ``log``; (-1, None) if none."""
    if not _exists(spark, log):
        return -1, None
    return tuple(spark.read.parquet(log).orderBy(F.desc("refresh")).select("refresh", "cursor").first())


def _finish(spark: SparkSession, log: str, refresh: int, cursor: int) -> None:
    entry = spark.range(1).select(F.lit(refresh).alias("refresh"), F.lit(cursor).cast("long").alias("cursor"))
    entry.write.mode("append").parquet(log)


class FeatureTable:
    """Rows of a refresh hold until a later refresh starts at or before them.
    A refresh counts once its entry in ``log`` is written, so one that stopped
    half-way is invisible and its folder is written again by the next."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.rows, self.log = spark, f"{path.rstrip('/')}/rows", f"{path.rstrip('/')}/log"

    def replace_from(self, cursor: int, features: DataFrame) -> None:
        """Replace all rows with ``seq >= cursor`` by those of ``features``."""
        refresh = _last_finished(self.spark, self.log)[0] + 1
        features.where(F.col("seq") >= cursor).write.mode("overwrite").parquet(f"{self.rows}/refresh={refresh}")
        _finish(self.spark, self.log, refresh, cursor)

    def read(self) -> DataFrame:
        """The table as the finished refreshes left it."""
        later = Window.orderBy(F.desc("refresh")).rowsBetween(Window.unboundedPreceding, -1)
        # One row per refresh: where the first later one took over.
        held = self.spark.read.parquet(self.log).select("refresh", F.min("cursor").over(later).alias("__until"))
        rows = self.spark.read.parquet(self.rows).join(held, "refresh")
        return rows.where(F.col("__until").isNull() | (F.col("seq") < F.col("__until"))).select(*FEATURE_COLUMNS)


class ArrivalFeatureTable:
    """Features in arrival order. Refresh ``n`` writes its rows, then the tails
    of all series, then its entry in the log with the next cursor. One that
    stopped before that entry is repeated under the same number."""

    def __init__(self, spark: SparkSession, path: str):
        path = path.rstrip("/")
        self.spark, self.rows, self.tails, self.log = spark, f"{path}/rows", f"{path}/tails", f"{path}/log"

    def refresh(self, raw: DataFrame) -> None:
        """Add the features of the raw log rows that no refresh has handled."""
        last, cursor = _last_finished(self.spark, self.log)
        new = raw if cursor is None else raw.where(F.col("seq") >= cursor)
        top = new.agg(F.max("seq")).first()[0]
        if top is None:
            return
        samples = clean_samples(new.where(F.col("seq") <= top))
        old = self.spark.read.parquet(f"{self.tails}/n={last}") if last >= 0 else None
        features_after(old, samples).select(*FEATURE_COLUMNS).write.mode("overwrite").parquet(f"{self.rows}/refresh={last + 1}")
        series_tails(old, samples).write.mode("overwrite").parquet(f"{self.tails}/n={last + 1}")
        _finish(self.spark, self.log, last + 1, top + 1)

    def read(self) -> DataFrame:
        """Feature rows of all finished refreshes."""
        last, _ = _last_finished(self.spark, self.log)
        return self.spark.read.parquet(self.rows).where(F.col("refresh") <= last).select(*FEATURE_COLUMNS)
