"""Load forecasts against plain ones, over made-up load curves and the given reports."""

import math
import random

import pytest
from pyspark.sql import functions as F

from chargeflow.operators.forecast import forecast_load, load_forecast
from chargeflow.operators.power import network_load_curve
from chargeflow.sources import read_status, table_path
from tests import support
from tests.fixtures import status_df

WEEK = 672  # quarter hours


def error(forecast, truth):
    return math.sqrt(sum((a - b) ** 2 for a, b in zip(forecast, truth, strict=True)) / len(truth))


def least_plain_error(past, truth):
    """The error of the best of: last week again, the mean, the mean at the same time of the week."""
    same_time = [past[len(past) - WEEK + k :: -WEEK] for k in range(WEEK)]
    plain = past[-WEEK:], [sum(past) / len(past)] * WEEK, [sum(v) / len(v) for v in same_time]
    return min(error(p, truth) for p in plain)


def shapes():
    rng = random.Random(5)
    noise = [rng.gauss(0, 1) for _ in range(6 * WEEK)]
    week = [rng.gauss(0, 1) for _ in range(WEEK)]
    yield "noise", [1000 + 100 * e for e in noise]
    yield "time of day", [1000 + 300 * math.sin(k * math.tau / 96) + 50 * e for k, e in enumerate(noise)]
    yield "time of week", [1000 + 200 * week[k % WEEK] + 50 * e for k, e in enumerate(noise)]
    yield "growth", [1000 + 400 * (k // WEEK) + 100 * week[k % WEEK] + 20 * e for k, e in enumerate(noise)]


@pytest.mark.parametrize("name, loads", list(shapes()), ids=lambda v: v if isinstance(v, str) else "")
def test_forecast_is_as_good_as_the_best_plain_one(spark, name, loads):
    past, truth = loads[100:-WEEK], loads[-WEEK:]
    curve = spark.createDataFrame([(900 * k, p) for k, p in enumerate(past)], "window_start bigint, avg_power double")
    rows = forecast_load(curve, 0, 900 * (len(past) - 1)).orderBy("window_start").collect()
    assert [r.window_start for r in rows] == [900 * (len(past) + k) for k in range(WEEK)]
    assert error([r.predicted_power for r in rows], truth) <= 1.05 * least_plain_error(past, truth)


def test_forecast_of_the_given_reports(spark):
    status = read_status(spark, table_path(support.data_dir("sf0.01"), "charger_status"))
    last = status.agg(F.max("charger_timestamp")).first()[0]
    earlier = status.where(F.col("charger_timestamp") <= last - 604800)
    got = {r.window_start: r.predicted_power for r in load_forecast(earlier.unionByName(earlier)).collect()}
    past = {r.window_start: r.avg_power for r in network_load_curve(earlier).collect()}
    truth = {r.window_start: r.avg_power for r in network_load_curve(status).collect()}
    assert len(got) == WEEK and min(got.values()) >= 0
    before = [past.get(t, 0.0) for t in range(min(past), min(got), 900)]
    after = [truth.get(t, 0.0) for t in sorted(got)]
    assert error([got[t] for t in sorted(got)], after) <= 1.1 * least_plain_error(before, after)


def test_few_reports(spark):
    assert load_forecast(status_df(spark, [])).isEmpty()
    # A quarter hour of 2,300 W.
    status = status_df(spark, [(k, 10, [(1, 30, 10, 230)], 900 * k) for k in range(2)])
    rows = load_forecast(status).collect()
    assert len(rows) == WEEK and {r.predicted_power for r in rows} == {1150.0}
    silent = load_forecast(status_df(spark, [(1, 10, None, 1000)])).collect()
    assert {r.predicted_power for r in silent} == {0.0} and min(r.window_start for r in silent) == 1800
