"""Batch jobs against their reference SQL, run by DuckDB on the same tables."""

import math
import os

import pytest

from portpulse.plans import counters, models, sinks, sources, traffic
from tests.conftest import data_root
from tests.oracle import assert_same

PAIRS = [
    (module, name[: -len("_SQL")].lower())
    for module in (counters, traffic, sources, sinks, models)
    for name in dir(module)
    if name.endswith("_SQL") and not name.startswith("_")
]


def _job(module, name):
    return getattr(module, name + "_rows", None) or getattr(module, name)


def _folders():
    out = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("module,name", PAIRS, ids=[n for _, n in PAIRS])
def test_job_matches_sql(spark, module, name, folder):
    tables = os.path.join(data_root(), folder)
    sql = getattr(module, name.upper() + "_SQL")
    assert_same(_job(module, name)(spark, tables), tables, sql, rel=1e-7, abs_=1e-9)


def test_approximate_quantiles_are_close(spark, sf001):
    got = {r["datapath"]: r for r in traffic.rate_quantiles_approx(spark, sf001).collect()}
    rows = counters.rate_features(spark, sf001).select("datapath", "rx_rate").collect()
    by_dp = {}
    for r in rows:
        by_dp.setdefault(r["datapath"], []).append(r["rx_rate"])
    for dp, values in by_dp.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            v = got[dp][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (dp, col)
        assert got[dp]["p50"] <= got[dp]["p95"] <= got[dp]["p99"]


def test_distinct_series_estimate(spark, sf001):
    est = traffic.distinct_series_approx(spark, sf001).first()["series"]
    exact = counters.samples(spark, sf001).select("datapath", "port").distinct().count()
    assert abs(est - exact) <= 0.02 * exact
