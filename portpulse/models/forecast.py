"""Forecasting a port's received bytes one interval ahead.

A least-squares model on the log scale, learned from the earlier part of every
series and tested on the later part, beside the forecast of no change.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from portpulse.constants import SERIES
from portpulse.functions.traffic import congestion_status
from portpulse.models.linear import LeastSquares
from portpulse.operators.series import seq_bucket

#: Known when an interval ends: its rates and those of the interval before it.
INPUTS = ["rx_rate", "rx_rate_lag1", "tx_rate", "tx_rate_lag1"]
_BUCKET = "__bucket"


def forecast_rows(features: DataFrame) -> DataFrame:
    """Feature rows in arrival order with ``next_rx_rate`` (NULL for a series' last
    row), the inputs and the label on the log scale, and ``part``.

    Of a series of n rows the last ``ceil(3n / 10)`` are ``test`` rows. The row
    before them is in neither part, as its target is held out; the others ``train``.
    """
    # One row per series and bucket holds its samples in order; what a run needs of
    # the others is one small row, so the samples are shuffled once.
    sample = F.struct("seq", *INPUTS)
    runs = features.groupBy(*SERIES, seq_bucket("seq", 20).alias(_BUCKET)).agg(F.sort_array(F.collect_list(sample)).alias("run"))
    ends = runs.select(*SERIES, _BUCKET, F.size("run").alias("rows"), F.col("run")[0].alias("first"))
    series = Window.partitionBy(*SERIES).orderBy(_BUCKET)
    every = Window.partitionBy(*SERIES).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    around = ends.select(
        *SERIES, _BUCKET, F.lead("first").over(series).alias("after"), F.sum("rows").over(every).alias("n"),
        (F.sum("rows").over(series) - F.col("rows")).alias("before"),
    )
    following = F.concat(F.slice("run", 2, F.size("run")), F.array("after"))
    paired = runs.join(around, [*SERIES, _BUCKET], "left").withColumn("following", following)
    placed = paired.select(*SERIES, "n", "before", F.posexplode(F.arrays_zip("run", "following")).alias("at", "pair")).select(
        "pair.run.*", *SERIES, F.col("pair.following.rx_rate").alias("next_rx_rate"), "n", (F.col("before") + F.col("at")).alias("at")
    )
    trained = F.col("n") - F.ceil(3 * F.col("n") / 10)
    part = F.when(F.col("at") >= trained, "test").when(F.col("at") + 1 < trained, "train")
    logs = [F.log1p(F.col(c).cast("double")).alias(f"log_{c}") for c in [*INPUTS, "next_rx_rate"]]
    return placed.select("seq", *SERIES, "rx_rate", "next_rx_rate", *logs, part.alias("part"))


def fit_forecast(rows: DataFrame) -> PipelineModel:
    """Fit on the ``train`` rows of ``forecast_rows``."""
    model = LeastSquares(inputCols=[f"log_{c}" for c in INPUTS], labelCol="log_next_rx_rate")
    return Pipeline(stages=[model]).fit(rows.where("part = 'train'"))


def forecast(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``predicted`` bytes of the next interval, never below 0, and their status,
    beside the ``actual`` ones; NULL where the next interval has not come yet."""
    predicted = model.transform(rows).withColumn("predicted", F.expm1(F.greatest("prediction", F.lit(0.0))))
    return predicted.select(
        "seq", *SERIES, "predicted", congestion_status("predicted").alias("forecast_status"),
        F.col("next_rx_rate").alias("actual"), "rx_rate",
    )


def forecast_error(forecasts: DataFrame) -> DataFrame:
    """One row: forecasts that came due, the mean squared error of their logs, and
    that of forecasting no change."""

    def error(guess: str) -> Column:
        return F.avg(F.pow(F.log1p(guess) - F.log1p("actual"), F.lit(2)))

    due = forecasts.where("actual is not null")
    return due.agg(F.count(F.lit(1)).alias("rows"), error("predicted").alias("error"), error("rx_rate").alias("no_change_error"))


def run_forecast(spark: SparkSession, features: DataFrame, out_dir: str) -> DataFrame:
    """Fit, forecast every test row and save under ``out_dir``: ``model``,
    ``forecasts`` and ``error``. Returns the forecasts."""
    out = out_dir.rstrip("/")
    forecast_rows(features).write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    model = fit_forecast(rows)
    model.write().save(f"{out}/model")
    forecast(rows.where("part = 'test'"), model).write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    forecast_error(forecasts).write.parquet(f"{out}/error")
    return forecasts.drop("rx_rate")
