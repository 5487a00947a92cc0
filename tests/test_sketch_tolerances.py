"""Sketch-based jobs stay within their stated error of the exact answers."""

import bisect
import math

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import matching as M
from chargeflow.operators import profiles as P
from chargeflow.plans import jobs
from chargeflow.schemas import MEASURES
from chargeflow.sources import read_sessions, read_status, table_path
from tests import support


def rank_ok(values, q, got, tolerance):
    """``got`` is a value of ``values`` whose rank is within ``tolerance`` of
    the exact nearest rank of quantile ``q``."""
    ordered = sorted(values)
    n = len(ordered)
    exact = max(1, math.ceil(q * n))
    lo, hi = bisect.bisect_left(ordered, got) + 1, bisect.bisect_right(ordered, got)
    return lo <= hi and lo - tolerance * n <= exact <= hi + tolerance * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_measure_quantiles(spark, folder):
    d = support.data_dir(folder)
    readings = M.phase_readings(read_sessions(spark, table_path(d, "charge_sessions")), read_status(spark, table_path(d, "charger_status")))
    groups = {}
    for r in readings.select("phase_id", *MEASURES).collect():
        for m in MEASURES:
            if r[m] is not None:
                groups.setdefault((r.phase_id, m), []).append(r[m])
    rows = jobs.approx_measure_quantiles(spark, d).collect()
    assert {(r.phase_id, r.measure) for r in rows} == set(groups)
    for r in rows:
        values = groups[(r.phase_id, r.measure)]
        assert r.n == len(values)
        for q, got in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            assert rank_ok(values, q, got, 0.005), (r, q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_session_time_quantiles(spark, folder):
    d = support.data_dir(folder)
    profiles = P.session_profiles(read_sessions(spark, table_path(d, "charge_sessions")), read_status(spark, table_path(d, "charger_status")))
    groups = {}
    for r in profiles.where(F.col("session_time").isNotNull()).select("charger_id", "session_time").collect():
        groups.setdefault(r.charger_id, []).append(r.session_time)
    rows = jobs.approx_session_time_quantiles(spark, d).collect()
    assert {r.charger_id for r in rows} == set(groups)
    for r in rows:
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank_ok(groups[r.charger_id], q, got, 0.01), (r, q)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distinct_users(spark, folder):
    d = support.data_dir(folder)
    sessions = read_sessions(spark, table_path(d, "charge_sessions"))
    exact = {r.charger_id: r.n for r in sessions.groupBy("charger_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    rows = jobs.approx_distinct_users_per_charger(spark, d).collect()
    assert {r.charger_id for r in rows} == set(exact)
    for r in rows:
        assert abs(r.users_estimate - exact[r.charger_id]) <= 0.05 * exact[r.charger_id]
