"""Split and scale model inputs.

* ``split_flag`` marks a reproducible ~30% test set from a hash of the seed
  and ``seq``: independent of partitioning, reruns and cluster size.
* ``Standardizer`` centres each feature and divides by its population
  standard deviation (scale 1 for a constant feature), fitted with one
  aggregate; its model is a plain column expression.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.constants import SPLIT_SEED, TEST_FRACTION

_HASH_RANGE = 2**32


def split_hash(seq: Column | str = "seq", seed: int = SPLIT_SEED) -> Column:
    """A 32-bit pseudo-random number from the seed and ``seq``: the first
    eight hex digits of md5('<seed>:<seq>')."""
    s = F.col(seq) if isinstance(seq, str) else seq
    digest = F.md5(F.concat(F.lit(f"{seed}:"), s.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_flag(
    df: DataFrame,
    seed: int = SPLIT_SEED,
    test_fraction: float = TEST_FRACTION,
    exact: bool = False,
) -> DataFrame:
    """Add ``is_test``. About ``test_fraction`` of rows are test rows; with
    ``exact`` exactly ``ceil(test_fraction * n)`` rows, those with the lowest
    hash (ties by ``seq``)."""
    h = df.withColumn("__h", split_hash("seq", seed))
    if not exact:
        return h.withColumn("is_test", F.col("__h") < F.lit(int(test_fraction * _HASH_RANGE))).drop("__h")
    return _exact_split(h, test_fraction).drop("__h")


def _exact_split(h: DataFrame, test_fraction: float, bits: int = 20) -> DataFrame:
    # Count rows per hash bucket (4096 buckets), find the bucket where the
    # running count reaches k, and rank rows only inside that bucket.
    h = h.withColumn("__b", F.shiftright("__h", bits))
    counts = sorted(h.groupBy("__b").count().collect())
    n = sum(c["count"] for c in counts)
    k = math.ceil(test_fraction * n)
    before, edge, need = 0, None, 0
    for row in counts:
        if before + row["count"] >= k:
            edge, need = row["__b"], k - before
            break
        before += row["count"]
    if edge is None or k == 0:
        return h.withColumn("is_test", F.lit(k > 0 and n > 0)).drop("__b")
    rank = F.row_number().over(Window.partitionBy("__b").orderBy("__h", "seq"))
    edge_rows = h.where(F.col("__b") == edge).withColumn("is_test", rank <= need)
    rest = h.where(F.col("__b") != edge).withColumn("is_test", F.col("__b") < edge)
    return edge_rows.unionByName(rest).drop("__b")


class _ScalerParams(HasInputCols, HasOutputCols):
    pass


class Standardizer(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Centre and scale features with their mean and population standard
    deviation; a constant feature gets scale 1."""

    def __init__(self, inputCols: Sequence[str] | None = None, outputCols: Sequence[str] | None = None):
        super().__init__()
        if inputCols is not None:
            self._set(inputCols=list(inputCols))
        if outputCols is not None:
            self._set(outputCols=list(outputCols))

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        cols = self.getInputCols()
        row = dataset.agg(
            *[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        rough = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        # Large values with small spread (switch ids near 3e12) lose digits in
        # a plain sum; a second pass averages the deviations from the first
        # mean, which are small, and corrects it.
        fix = dataset.agg(*[F.avg(F.col(c) - F.lit(m)).alias(f"d{i}") for i, (c, m) in enumerate(zip(cols, rough))]).first()
        means = [m + float(fix[f"d{i}"] or 0.0) for i, m in enumerate(rough)]
        scales = [float(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(len(cols))]
        model = StandardizerModel(means=means, scales=scales)
        model._set(inputCols=cols, outputCols=self.getOutputCols())
        return model


class StandardizerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "feature means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "feature scales", TypeConverters.toListFloat)

    def __init__(self, means: Sequence[float] | None = None, scales: Sequence[float] | None = None):
        super().__init__()
        if means is not None:
            self._set(means=list(means))
        if scales is not None:
            self._set(scales=list(scales))

    def statistics(self) -> list[tuple[str, float, float]]:
        return list(zip(self.getInputCols(), self.getOrDefault(self.means), self.getOrDefault(self.scales)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = dataset
        for (col, mean, scale), name in zip(self.statistics(), self.getOutputCols()):
            out = out.withColumn(name, (F.col(col) - F.lit(mean)) / F.lit(scale))
        return out
