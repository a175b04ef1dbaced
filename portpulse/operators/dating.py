"""Full timestamps for a log that has only a clock.

The log is written within seconds of each sample, so of all times with a row's
clock the right one is the one closest to the row logged before it. That makes
the date go on by one day where the clock falls by more than half a day, and
back by one where it rises by more than that: a sample from before midnight that
was logged after it. A row's date is the sum of these day steps up to it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portpulse.operators.rates import SAMPLE_COLUMNS
from portpulse.operators.series import seq_bucket

#: Rows of the log are summed in blocks of 2 to this power.
BLOCK_BITS = 17
HALF_DAY = 12 * 3600


def _day_step(clock: Column, before: Column) -> Column:
    """1 if midnight lies between two rows, -1 if it does backwards, else 0; the
    same date if both are equally close. The first row of a log has no step."""
    apart = F.timestamp_diff("SECOND", before, clock)
    return F.when(apart < -HALF_DAY, 1).when(apart > HALF_DAY, -1).otherwise(0)


def dated_samples(samples: DataFrame, first_date: dt.date | str = "1970-01-01") -> DataFrame:
    """Clean samples with the date put into ``ts``, the first row's being ``first_date``.

    The steps are summed inside blocks of the log; one row per block carries the
    sum on, so no task sees the whole log. Silences of more than half a day leave
    no trace in a clock and are not guessed.
    """
    in_block = Window.partitionBy("__block").orderBy("seq")
    rows = samples.select(*SAMPLE_COLUMNS, seq_bucket("seq", BLOCK_BITS).alias("__block"))
    steps = rows.withColumn("__step", _day_step(F.col("ts"), F.lag("ts").over(in_block)))
    blocks = steps.groupBy("__block").agg(
        F.min_by("ts", "seq").alias("first"), F.max_by("ts", "seq").alias("last"), F.sum("__step").alias("inner")
    )
    order = Window.orderBy("__block")
    entered = blocks.withColumn("enter", _day_step(F.col("first"), F.lag("last").over(order)))
    before = F.sum(F.col("enter") + F.col("inner")).over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("inner")
    days = F.sum("__step").over(in_block) + F.col("__before")
    start = F.datediff(F.lit(str(first_date)).cast("date"), F.lit("1970-01-01").cast("date"))
    dated = steps.join(entered.select("__block", before.alias("__before")), "__block", "left").withColumn("__days", (days + start).cast("int"))
    moved = F.col("ts") + F.make_dt_interval(days=F.col("__days"))
    return dated.withColumn("ts", moved.cast("timestamp_ntz")).select(*SAMPLE_COLUMNS)
