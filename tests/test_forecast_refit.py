"""Forecasts and the refitted live model, on small tables and rows made up here."""

import math
from collections import defaultdict

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from portpulse.models.forecast import forecast_rows, run_forecast
from portpulse.models.refit import seq_after
from portpulse.plans import counters


def test_forecasts_use_the_earlier_part_of_each_series(spark, sf001, scratch):
    features = counters.rate_features_by_arrival(spark, sf001).cache()
    series = defaultdict(list)
    for r in features.orderBy("seq").collect():
        series[r.datapath, r.port].append((r.seq, r.rx_rate))
    want = {}
    for rows in series.values():
        held = math.ceil(3 * len(rows) / 10)
        for k, (seq, _) in enumerate(rows):
            part = "test" if k >= len(rows) - held else "train" if k + 1 < len(rows) - held else None
            want[seq] = (rows[k + 1][1] if k + 1 < len(rows) else None, part)
    rows = forecast_rows(features)
    assert {r.seq: (r.next_rx_rate, r.part) for r in rows.collect()} == want
    assert rows.count() == len(want)

    got = run_forecast(spark, features, f"{scratch}/forecast")
    assert {r.seq: r.actual for r in got.collect()} == {k: nxt for k, (nxt, part) in want.items() if part == "test"}
    assert got.where("predicted < 0 or predicted is null").isEmpty()
    error = spark.read.parquet(f"{scratch}/forecast/error").first()
    assert error.rows == got.where("actual is not null").count() and error.error < error.no_change_error
    saved = PipelineModel.load(f"{scratch}/forecast/model").transform(rows.where("part = 'test'"))
    again = saved.select("seq", F.expm1(F.greatest("prediction", F.lit(0.0))).alias("again")).join(got, "seq")
    assert again.where("abs(again - predicted) > 1e-6 * predicted").isEmpty()


def test_bound_below_which_the_first_rows_lie(spark):
    seqs = [3, 4, 9, 10_000, 10_001, 5_000_000_000, 5_000_000_001]
    rows = spark.createDataFrame([(s,) for s in seqs], "seq long")
    for k in range(1, len(seqs) + 1):
        assert sum(s < seq_after(rows, k) for s in seqs) == k
    assert seq_after(rows, 0) == 3 and seq_after(rows.limit(0), 0) == 0


def test_forecast_rows_shuffle_the_features_once(spark):
    # Rows made up for the test: two series over three blocks of the log.
    rows = [(seq, 1, port, seq % 97, 5, 7, 9) for port in (1, 2) for seq in range(port, 3 * 2**20, 2**18)]
    features = spark.createDataFrame(rows, "seq long, datapath long, port long, rx_rate long, rx_rate_lag1 long, tx_rate long, tx_rate_lag1 long")
    made = forecast_rows(features.repartition(3))
    got = {r.seq: (r.next_rx_rate, r.part) for r in made.collect()}
    for port in (1, 2):
        seqs = [r[0] for r in rows if r[2] == port]
        assert [got[s] for s in seqs] == [
            ((seqs[k + 1] % 97 if k < 11 else None), "test" if k >= 8 else "train" if k < 7 else None) for k in range(12)
        ]
    # Samples travel packed into runs, or as single rows if they are sorted or joined one by one.
    plan = made._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and plan.count("Join") == 1
