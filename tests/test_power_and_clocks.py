"""Energy, load, clock and temperature jobs on made-up reports, with rows worked out by hand."""

import datetime as dt

import pytest

from chargeflow.operators import matching as M
from chargeflow.operators import power as W
from chargeflow.operators import telemetry as T
from chargeflow.operators import unrecorded as U
from chargeflow.schemas import STATUS_SCHEMA
from tests import support
from tests.fixtures import sessions_df, status_df


def test_constant_power_gives_power_times_time(spark):
    sessions = sessions_df(spark, [(1, 10, 4600, 0, 7200), (1, 10, 4600, 0, 7200), (2, 20, 5, 0, 10)])
    status = status_df(
        spark, [(i, 10, [(1, 30, 10, 230)], t) for i, t in enumerate((60, 3500, 3700, 7000))] + [(9, 20, [(1, 30, None, 230)], 5)]
    )
    rows = support.spark_rows(W.session_energy_per_phase(M.phase_readings(sessions, status)))
    assert rows == [(1, 10, 4600, 0, 7200, 1, 4600.0, 4600.0, 1.0), (2, 20, 5, 0, 10, 1, None, None, None)]


def test_power_runs_in_a_line_between_readings(spark):
    sessions = sessions_df(spark, [(1, 10, 1, 0, 100)])
    # Two readings at second 50 count as one of 200 W.
    status = status_df(spark, [(1, 10, [(1, 0, 1, 100)], 0), (2, 10, [(1, 0, 1, 100), (1, 0, 1, 300)], 50)])
    energy = W.session_energy_per_phase(M.phase_readings(sessions, status)).first().phase_energy
    assert energy == pytest.approx((150 * 50 + 200 * 50) / 3600)


def test_load_curve(spark):
    status = status_df(
        spark,
        [
            (1, 10, [(1, 0, 10, 90), (2, 0, 10, 90), (2, 0, 10, 110)], 0),
            (1, 10, [(1, 0, 10, 90), (2, 0, 10, 90), (2, 0, 10, 110)], 0),
            (2, 10, [(1, 0, 0, 230)], 1800),
            (3, 10, [(1, 0, 10, 230)], 1800 + 3601),
            (4, 20, [(1, 0, 0, 230)], 0),
            (5, 20, [(1, 0, 0, 230)], 900),
            (6, 20, [(1, 0, None, 230)], 950),
            (7, 20, None, 960),
        ],
    )
    # Charger 10 falls from 1,900 W to nothing over half an hour, then is silent for too long.
    assert support.spark_rows(W.network_load_curve(status)) == [(0, 1425.0, 1), (900, 475.0, 1)]


def test_unrecorded_charging(spark):
    day = 86400
    charging, idle = [(1, 30, 0, 230), (2, 30, 16, 230)], [(1, 30, 0, 230)]
    times = [
        (day - 100, charging), (day - 100, charging), (day + 3500, charging), (day + 3600, idle),
        (day + 7101, charging), (day + 7200, charging), (day + 7300, charging), (day + 7400, charging),
    ]
    status = status_df(spark, [(i, 10, phases, t) for i, (t, phases) in enumerate(times)] + [(0, 10, charging, day - 100)])
    sessions = sessions_df(spark, [(1, 10, 1, day + 7250, day + 7350), (2, 10, 1, 0, None), (3, 10, 1, day + 7300, day + 7300)])
    assert support.spark_rows(U.unrecorded_charging(sessions, status)) == [
        (10, day - 100, day + 3500, 3, 16),
        (10, day + 7101, day + 7200, 2, 16),
        (10, day + 7400, day + 7400, 1, 16),
    ]


def reports_with_delays(spark, charger, delays, shift=0):
    start = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    base = int(start.timestamp())
    rows = [
        (i, charger, None, base + 60 * i - delay + shift, start + dt.timedelta(seconds=60 * i, microseconds=999999))
        for i, delay in enumerate(delays)
    ]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def test_clock_offset_is_the_lower_median(spark):
    got = T.correct_charger_clocks(reports_with_delays(spark, 10, [3600, 3602, 3601, 90000])).collect()
    assert {r.clock_offset for r in got} == {3601}
    assert {r.corrected_timestamp - r.charger_timestamp for r in got} == {3601}
    late = T.correct_charger_clocks(reports_with_delays(spark, 10, [1, 2, 90000])).collect()
    assert all(r.clock_offset == 2 and r.corrected_timestamp == r.charger_timestamp for r in late)


def test_moving_a_wrong_clock_changes_no_corrected_time(spark):
    corrected = [
        {(r.id, r.corrected_timestamp) for r in T.correct_charger_clocks(reports_with_delays(spark, 10, [5, 3, 4], shift)).collect()}
        for shift in (-3600, 7200)
    ]
    assert corrected[0] == corrected[1]


def test_temperature_against_load(spark):
    status = status_df(
        spark,
        [
            (1, 10, [(1, 30, 16, 230), (2, 90, None, 230)], 0),
            (1, 10, [(1, 30, 16, 230), (2, 90, None, 230)], 0),
            (2, 20, [(1, 60, 16, 230), (1, 20, 0, 230)], 0),
            (3, 30, None, 0),
        ],
    )
    assert support.spark_rows(T.temperature_against_load(status)) == [(10, 1, 1, 30.0, 45.0), (20, 1, 2, 40.0, 32.5)]


def test_no_reports_give_no_rows(spark):
    sessions, status = sessions_df(spark, [(1, 10, 1, 0, 9)]), status_df(spark, [])
    for result in (
        W.session_energy_per_phase(M.phase_readings(sessions, status)),
        W.network_load_curve(status),
        U.unrecorded_charging(sessions, status),
        T.correct_charger_clocks(status),
        T.temperature_against_load(status),
    ):
        assert result.isEmpty()
