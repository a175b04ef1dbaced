"""Past model-comparison runs: latest rows, winners and win counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_results(runs: DataFrame) -> DataFrame:
    """One row per (run, model), the last written (largest result_id)."""
    return (
        runs.groupBy("run_id", "model_order")
        .agg(F.max_by(F.struct(*[c for c in runs.columns if c not in ("run_id", "model_order")]), "result_id").alias("__r"))
        .select("run_id", "model_order", "__r.*")
    )


def best_models(runs: DataFrame) -> DataFrame:
    """Per run, the model with the lowest MAE; the first listed wins a tie.
    Runs where every MAE is NULL give no row."""
    latest = latest_results(runs).where(F.col("mae").isNotNull())
    return (
        latest.groupBy("run_id")
        .agg(F.min_by(F.struct("model", "mae", "r2"), F.struct("mae", "model_order")).alias("__w"))
        .select("run_id", "__w.model", "__w.mae", "__w.r2")
    )


def win_counts(best: DataFrame) -> DataFrame:
    """How many runs each model won."""
    return best.groupBy("model").agg(F.count(F.lit(1)).alias("wins"))
