"""Model-comparison results as CSV: ``Model,MAE,R2,TrainTime``, no index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_COLUMNS = ["Model", "MAE", "R2", "TrainTime"]

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("Model", T.StringType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("R2", T.DoubleType()),
        T.StructField("TrainTime", T.DoubleType()),
    ]
)


def write_run_results(results: DataFrame, out_dir: str) -> None:
    """Write one CSV per run under ``out_dir/run_id=<id>/``.

    ``results`` has ``run_id, model_order`` and the four result columns.
    Each run's rows go to one file, in model order; rewriting a run replaces
    only that run's file (dynamic partition overwrite)."""
    (
        results.select("run_id", "model_order", *RESULT_COLUMNS)
        .repartition("run_id")
        .sortWithinPartitions("run_id", "model_order")
        .drop("model_order")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy("run_id")
        .csv(out_dir)
    )


def read_run_results(spark: SparkSession, out_dir: str) -> DataFrame:
    """The per-run CSV files read back, with ``run_id`` from the folder."""
    schema = T.StructType([*RESULT_SCHEMA.fields, T.StructField("run_id", T.LongType())])
    df = spark.read.schema(schema).option("header", True).csv(out_dir)
    return df.select("run_id", *RESULT_COLUMNS)


def write_results(results: DataFrame, path: str) -> None:
    """Write a single comparison's results as one CSV file, overwriting it."""
    (
        results.select(*RESULT_COLUMNS)
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """A results CSV read back."""
    return spark.read.schema(RESULT_SCHEMA).option("header", True).csv(path)


def from_runs(runs: DataFrame) -> DataFrame:
    """Comparison-run rows in the results layout."""
    return runs.select(
        "run_id",
        "model_order",
        F.col("model").alias("Model"),
        F.col("mae").alias("MAE"),
        F.col("r2").alias("R2"),
        F.col("train_time").alias("TrainTime"),
    )
