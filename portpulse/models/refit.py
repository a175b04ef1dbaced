"""Refitting the live model: is a model of newer history better?

Two models with the live settings are fitted, one on the first half of the
feature rows, one on the first three quarters; the newest quarter judges both.
The better one is saved in the form that live scoring loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from portpulse.models.evaluate import errors
from portpulse.models.snapshot import live_pipeline, log_rows, save_snapshot

#: Ranges of ``seq`` that one counting job tells apart.
RANGES = 4096

REFIT_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("chosen", T.BooleanType()),
    ]
)


def seq_after(rows: DataFrame, k: int) -> int:
    """The least ``seq`` bound below which exactly the first ``k`` rows lie.

    Rows are counted in ranges of ``seq``, and the range where the count reaches
    ``k`` is divided again, so no task sorts the table."""
    low, high = rows.agg(F.min("seq"), F.max("seq")).first()
    if not k or low is None:
        return low or 0
    high += 1
    while high - low > 1:
        width = -(-(high - low) // RANGES)
        part = F.floor((F.col("seq") - low) / width)
        counts = rows.where((F.col("seq") >= low) & (F.col("seq") < high)).groupBy(part.alias("part")).count()
        for number, n in sorted(map(tuple, counts.collect())):
            if n >= k:
                low, high = low + number * width, min(low + (number + 1) * width, high)
                break
            k -= n
    return low + 1


def refit(spark: SparkSession, features: DataFrame, out_dir: str, landmarks: int = 512) -> DataFrame:
    """Fit and test ``current`` and ``candidate`` on feature rows in arrival order.

    The model with the lower byte error is saved under ``out_dir`` as a snapshot,
    its cursor the first row that it was not trained on; ``current`` wins a tie."""
    rows = log_rows(features).persist()
    try:
        n = rows.count()
        cuts = {"current": (n // 2, seq_after(rows, n // 2)), "candidate": (3 * n // 4, seq_after(rows, 3 * n // 4))}
        test = rows.where(F.col("seq") >= cuts["candidate"][1])
        fitted, results = {}, []
        for name, (train_rows, cursor) in cuts.items():
            fitted[name] = live_pipeline(landmarks).fit(rows.where(F.col("seq") < cursor))
            e = errors(fitted[name].transform(test)).first()
            results.append((name, train_rows, e["rows"], e["mae"], e["r2"]))
        # Without test rows there is no error, and the current model stays.
        better = results[1][3] is not None and results[1][3] < results[0][3]
        chosen = results[int(better)]
        save_snapshot(spark, fitted[chosen[0]], out_dir, cuts[chosen[0]][1], chosen[1], chosen[3], chosen[4])
    finally:
        rows.unpersist()
    return spark.createDataFrame([(*r, r is chosen) for r in results], REFIT_SCHEMA)
