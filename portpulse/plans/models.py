"""Model jobs: split, scaling, the four regressors, their comparison and the
snapshot model that live scoring uses."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.constants import LOG_FEATURES, SCALED_FEATURES
from portpulse.models import compare
from portpulse.models.evaluate import status_quality
from portpulse.models.forecast import run_forecast
from portpulse.models.linear import LeastSquares
from portpulse.models.preprocess import Standardizer, split_flag
from portpulse.models.refit import refit
from portpulse.models.snapshot import train_snapshot
from portpulse.plans import duck
from portpulse.plans.counters import (
    counter_log,
    log1p_transform,
    log_features,
    rate_features,
    rate_features_by_arrival,
)
from portpulse.session import new_run_dir
from portpulse.sinks import results as results_sink


def _log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return log1p_transform(spark, tables_dir)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature row's reproducible test-set flag."""
    return split_flag(rate_features(spark, tables_dir)).select("seq", "is_test")


TRAIN_TEST_SPLIT_SQL = f"""WITH {duck.pipeline()}
SELECT seq, CAST(('0x' || substr(md5('42:' || CAST(seq AS VARCHAR)), 1, 8)) AS BIGINT) < {int(0.3 * 2**32)} AS is_test
FROM features
"""


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population standard deviation of each log feature."""
    model = Standardizer(LOG_FEATURES, SCALED_FEATURES).fit(_log_rows(spark, tables_dir))
    schema = T.StructType(
        [T.StructField("feature", T.StringType()), T.StructField("mean", T.DoubleType()), T.StructField("scale", T.DoubleType())]
    )
    return spark.createDataFrame(model.statistics(), schema)


_LOG = f"""WITH {duck.pipeline()},
logs AS (SELECT seq, ln(1 + CAST(rx_rate_lag1 AS DOUBLE)) AS f_rx_lag, ln(1 + CAST(tx_rate_lag1 AS DOUBLE)) AS f_tx_lag,
                ln(1 + CAST(tx_rate AS DOUBLE)) AS f_tx, CAST(port AS DOUBLE) AS port,
                CAST(datapath AS DOUBLE) AS datapath, ln(1 + CAST(rx_rate AS DOUBLE)) AS label FROM features)"""


def _mean_sql(name: str) -> str:
    # Port and switch id are whole numbers: their mean is taken exactly.
    if name in ("port", "datapath"):
        return f"CAST(avg(CAST({name} AS DECIMAL(38, 0))) AS DOUBLE)"
    return f"avg({name})"


def _stat(name: str) -> str:
    return (
        f"SELECT '{name}' AS feature, {_mean_sql(name)} AS mean, "
        f"CASE WHEN stddev_pop({name}) = 0 THEN 1.0 ELSE stddev_pop({name}) END AS scale FROM logs"
    )


SCALER_FIT_SQL = _LOG + "\n" + "\nUNION ALL\n".join(_stat(f) for f in LOG_FEATURES)


def scaled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log feature rows standardised with statistics of all rows."""
    rows = _log_rows(spark, tables_dir)
    return Standardizer(LOG_FEATURES, SCALED_FEATURES).fit(rows).transform(rows)


def scaler_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log features standardised with the frozen statistics."""
    return scaled_rows(spark, tables_dir).select("seq", *SCALED_FEATURES)


SCALER_APPLY_SQL = (
    _LOG
    + ",\nst AS ("
    + ", ".join(
        f"{_mean_sql(f)} AS m_{i}, CASE WHEN stddev_pop({f}) = 0 THEN 1.0 ELSE stddev_pop({f}) END AS s_{i}"
        for i, f in enumerate(LOG_FEATURES)
    ).join(["SELECT ", " FROM logs)"])
    + "\nSELECT seq, "
    + ", ".join(f"({f} - m_{i}) / s_{i} AS {z}" for i, (f, z) in enumerate(zip(LOG_FEATURES, SCALED_FEATURES)))
    + " FROM logs, st"
)


def linear_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of the log label on the unscaled log features."""
    model = LeastSquares(inputCols=LOG_FEATURES, labelCol="label").fit(_log_rows(spark, tables_dir))
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(model.terms(), schema)


def batch_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-scale predictions of the fitted linear model for every row."""
    rows = _log_rows(spark, tables_dir)
    model = LeastSquares(inputCols=LOG_FEATURES, labelCol="label").fit(rows)
    return model.transform(rows).select("seq", "prediction")


def _fit_and_predict(spark: SparkSession, tables_dir: str, estimator) -> DataFrame:
    # The scaler, the fit and the predictions read one stored table, so the
    # feature pipeline runs once.
    path = new_run_dir(spark, "model-rows")
    _log_rows(spark, tables_dir).write.parquet(path)
    logs = spark.read.parquet(path)
    rows = split_flag(Standardizer(LOG_FEATURES, SCALED_FEATURES).fit(logs).transform(logs))
    train = rows.where(~F.col("is_test")).persist()
    try:
        model = estimator.fit(train)
    finally:
        train.unpersist()
    return model.transform(rows).select("seq", "is_test", "prediction")


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-6 regression tree fitted on training rows, predicting every row."""
    return _fit_and_predict(spark, tables_dir, compare.decision_tree())


def random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """50 bootstrapped depth-6 trees, all features per split, predicting every row."""
    return _fit_and_predict(spark, tables_dir, compare.random_forest())


def svr_rbf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RBF epsilon-SVR fitted on training rows, predicting every row."""
    return _fit_and_predict(spark, tables_dir, compare.kernel_svr())


def model_comparison(spark: SparkSession, tables_dir: str, results_path: str | None = None) -> DataFrame:
    """Fit the four regressors on one split, write ``Model,MAE,R2,TrainTime``
    as CSV, and return the results read back."""
    return _compared(spark, _log_rows(spark, tables_dir), results_path)


def model_comparison_by_arrival(spark: SparkSession, tables_dir: str, results_path: str | None = None) -> DataFrame:
    """The model comparison on features in arrival order: the log's clock has no
    date, so in clock order the samples after midnight come first and the
    interval across midnight is wrong."""
    return _compared(spark, log_features(rate_features_by_arrival(spark, tables_dir)), results_path)


def _compared(spark: SparkSession, log_rows: DataFrame, results_path: str | None) -> DataFrame:
    results = compare.compare_models(spark, log_rows)
    path = results_path or new_run_dir(spark, "model-comparison")
    results_sink.write_results(results, path)
    # The best model by MAE (first listed wins a tie), reported beside it.
    results_sink.write_results(compare.best_of(results), f"{path.rstrip('/')}-best")
    return results_sink.read_results(spark, path)


def per_switch_model_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows and byte MAE of each model on each switch."""
    # The feature is a DOUBLE, which cannot hold every id: the id itself goes along.
    rows = log_features(rate_features(spark, tables_dir), F.col("datapath").alias("switch"))

    def by_switch(predictions: DataFrame) -> DataFrame:
        return predictions.groupBy("model", F.col("switch").alias("datapath")).agg(
            F.count(F.lit(1)).alias("test_rows"),
            F.avg(F.abs(F.expm1("label") - F.expm1("prediction"))).alias("mae"),
        )

    return _summed_up(spark, rows, lambda _, predictions: by_switch(predictions), "switch-errors")


def status_prediction_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each model tells Normal, High and Congested test rows apart."""
    return _summed_up(
        spark, _log_rows(spark, tables_dir), lambda name, predictions: status_quality(predictions, [name]), "status-quality"
    )


def _summed_up(spark: SparkSession, log_rows: DataFrame, summary: Callable[[str, DataFrame], DataFrame], name: str) -> DataFrame:
    """What ``summary`` makes of each compared model's predictions, stored and read back."""
    out = new_run_dir(spark, name)
    compare.compare_models(
        spark, log_rows, on_scored=lambda model, predictions: summary(model, predictions).write.mode("append").parquet(out)
    )
    return spark.read.parquet(out)


def snapshot_train(spark: SparkSession, tables_dir: str, model_dir: str | None = None, cursor: int | None = None) -> DataFrame:
    """Fit the live scaler and SVR on all history before ``cursor`` and save
    them with the cursor; report in-sample errors."""
    out = model_dir or new_run_dir(spark, "snapshot-model")
    summary = train_snapshot(spark, counter_log(spark, tables_dir), out, cursor)
    return summary


def live_model_refit(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Refit the live model on newer history, keep the one that predicts the
    newest rows better, and save it for live scoring under ``model_dir``."""
    return refit(spark, rate_features_by_arrival(spark, tables_dir), model_dir or new_run_dir(spark, "refit-model"))


def congestion_forecast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Forecast each port's next interval for the later part of its series, with a
    model of the earlier part. The model and its error, beside that of
    forecasting no change, are saved under ``out_dir``."""
    return run_forecast(spark, rate_features_by_arrival(spark, tables_dir), out_dir or new_run_dir(spark, "forecast"))


def load_snapshot(path: str) -> PipelineModel:
    """The live pipeline saved by ``snapshot_train``."""
    return PipelineModel.load(f"{path}/model")
