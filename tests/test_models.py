"""Scaler, split, metrics and the four regressors."""

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from portpulse.models.preprocess import Standardizer, split_flag
from portpulse.plans import counters, models


def test_standardizer_population_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = Standardizer(["a", "b"], ["za", "zb"]).fit(df)
    (_, ma, sa), (_, mb, sb) = m.statistics()
    assert ma == pytest.approx(2.0) and sa == pytest.approx(0.816497, abs=1e-6)
    assert mb == 5.0 and sb == 1.0
    out = m.transform(df).orderBy("a").select("za").collect()
    assert [r[0] for r in out] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    seven = spark.createDataFrame([(0.0, 7.0)], "a double, b double")
    assert m.transform(seven).first()["zb"] == 2.0


def test_split_is_stable_and_near_thirty_percent(spark):
    df = spark.range(20000).withColumnRenamed("id", "seq")
    a = split_flag(df)
    share = a.where("is_test").count() / 20000
    assert abs(share - 0.3) < 0.01
    b = split_flag(df.repartition(7))
    assert a.where("is_test").select("seq").exceptAll(b.where("is_test").select("seq")).count() == 0


def test_exact_split_size(spark):
    df = spark.range(671).withColumnRenamed("id", "seq")
    assert split_flag(df, exact=True).where("is_test").count() == math.ceil(0.3 * 671)


def _sine(spark, n=400, seed=3):
    # Made-up regression data: a noisy sine curve.
    rng = np.random.default_rng(seed)
    x = rng.uniform(-3, 3, size=n)
    y = np.sin(2 * x) + rng.normal(scale=0.05, size=n)
    return spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], "seq long, x double, label double")


def _exact_svr(kernel: np.ndarray, y: np.ndarray, c: float, epsilon: float) -> tuple[np.ndarray, float]:
    """Coefficients and offset of the epsilon-insensitive regression, solved by
    moving two dual variables at a time until the optimality conditions hold."""
    n = len(y)
    sign, at = np.repeat([1.0, -1.0], n), np.tile(np.arange(n), 2)
    dual, slope = np.zeros(2 * n), np.r_[epsilon - y, epsilon + y]
    for _ in range(200_000):
        score = -sign * slope
        up, down = np.where(sign > 0, dual < c, dual > 0), np.where(sign > 0, dual > 0, dual < c)
        i = np.argmax(np.where(up, score, -np.inf))
        apart = np.where(down, score[i] - score, 0)
        if apart.max() < 1e-2:
            break
        # Of the partners, the one with which the objective falls most.
        j = np.argmax(np.where(apart > 0, apart, 0) ** 2 / np.maximum(2 - 2 * kernel[at[i], at], 1e-12))
        a, b = at[i], at[j]
        step = (score[i] - score[j]) / max(kernel[a, a] + kernel[b, b] - 2 * kernel[a, b], 1e-12)
        step = min(step, c - dual[i] if sign[i] > 0 else dual[i], dual[j] if sign[j] > 0 else c - dual[j])
        dual[i] += sign[i] * step
        dual[j] -= sign[j] * step
        slope += step * sign * (kernel[a] - kernel[b])[at]
    else:
        raise AssertionError("the exact solver has not converged")
    return dual[:n] - dual[n:], score[i] - apart.max() / 2


def test_model_comparison_laws(spark, sf001, scratch):
    res = models.model_comparison(spark, sf001, results_path=scratch).collect()
    assert [r["Model"] for r in res] == ["LinearRegression", "DecisionTree", "RandomForest", "SVR"]
    for r in res:
        assert r["MAE"] >= 0 and r["R2"] <= 1 and r["TrainTime"] > 0
    with open(next(p for p in __import__("glob").glob(scratch.replace("file:", "") + "/*.csv"))) as fh:
        assert fh.readline().strip() == "Model,MAE,R2,TrainTime"


def test_linear_regression_and_batch_predict_match_numpy(spark, sf001):
    rows = counters.log1p_transform(spark, sf001).orderBy("seq").toPandas()
    x = rows[["f_rx_lag", "f_tx_lag", "f_tx", "port", "datapath"]].to_numpy()
    y = rows["label"].to_numpy()
    xc = x - x.mean(0)
    scale = xc.std(0)
    live = scale > 0
    beta = np.zeros(x.shape[1])
    sol, *_ = np.linalg.lstsq(xc[:, live] / scale[live], y - y.mean(), rcond=None)
    beta[live] = sol / scale[live]
    intercept = y.mean() - x.mean(0) @ beta
    terms = dict((r["term"], r["coefficient"]) for r in models.linear_regression(spark, sf001).collect())
    assert terms["intercept"] == pytest.approx(intercept, rel=1e-6, abs=1e-6)
    for name, b in zip(["f_rx_lag", "f_tx_lag", "f_tx", "port", "datapath"], beta):
        assert terms[name] == pytest.approx(b, rel=1e-6, abs=1e-12)
    pred = models.batch_predict(spark, sf001).orderBy("seq").toPandas()
    assert pred["prediction"].to_numpy() == pytest.approx(intercept + x @ beta, rel=1e-9, abs=1e-6)


def test_model_drift_brute_force(spark):
    import datetime as dt

    from portpulse.operators.traffic import model_drift

    # Made-up scored rows: two switches, one hour each, one status miss.
    rows = [
        (1, dt.datetime(1970, 1, 1, 10, 0, 5), 7, 1, 100.0, 120, "Normal"),
        (2, dt.datetime(1970, 1, 1, 10, 30, 0), 7, 1, 600000.0, 400000, "Normal"),
        (3, dt.datetime(1970, 1, 1, 11, 0, 0), 8, 2, 10.0, 10, "Normal"),
    ]
    scored = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, datapath long, port long, predicted double, actual long, status string")
    got = {(r["datapath"], r["hour"].hour): r for r in model_drift(scored).collect()}
    assert got[(7, 10)]["rows"] == 2 and got[(7, 10)]["mae"] == pytest.approx((20 + 200000) / 2)
    assert got[(7, 10)]["status_miss"] == 0.5 and got[(8, 11)]["status_miss"] == 0.0


def test_constant_label_is_fitted_perfectly_despite_rounding(spark):
    from portpulse.operators.traffic import line_errors

    rows = spark.createDataFrame([(10, k) for k in range(7)], "rx_rate long, tx_rate long")
    assert line_errors(rows, float(np.log1p(10)), 0.0).first()["r2"] == 1.0
    assert line_errors(rows, 1.0, 0.0).first()["r2"] == 0.0
