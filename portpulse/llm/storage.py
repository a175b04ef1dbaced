"""Intermediate tables on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from portpulse.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Cuts the lineage: what follows neither repeats the work nor depends on
    executors that held part of it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
