"""Idle time, open sessions, lost chargers and temperature shifts on made-up reports, worked out by hand."""

import pytest

from chargeflow.operators import session_ends as E
from chargeflow.operators import telemetry as T
from chargeflow.operators import unrecorded as U
from tests import support
from tests.fixtures import sessions_df, status_df

CHARGING, STILL = [(1, 30, 0, 230), (2, 30, 16, 230)], [(1, 30, 0, 230)]


def reports(spark, charger, readings):
    return status_df(spark, [(1000 * charger + i, charger, phases, t) for i, (t, phases) in enumerate(readings)])


def test_idle_time_starts_after_the_last_charging(spark):
    sessions = sessions_df(
        spark,
        [
            (1, 10, 5, 0, 100),  # pauses at 20, stops at 50
            (1, 10, 5, 0, 100),
            (2, 10, 5, 0, 40),  # still charging at its last reading
            (3, 10, 5, 50, 90),  # never charges
            (4, 10, 5, 91, 95),  # only a report without a current
            (5, 10, 5, 200, 100),
        ],
    )
    unknown = [(1, 30, None, 230)]
    status = reports(
        spark, 10, [(10, CHARGING), (20, STILL), (40, CHARGING), (40, STILL), (45, unknown), (50, STILL), (60, STILL), (93, unknown), (94, None)]
    )
    assert support.spark_rows(E.idle_after_charging(sessions, status)) == [
        (1, 10, 5, 0, 100, 40, 50, 50),
        (2, 10, 5, 0, 40, 40, None, 0),
        (3, 10, 5, 50, 90, None, 50, 40),
    ]


def test_next_start_skips_the_same_session(spark):
    sessions = sessions_df(
        spark,
        [
            (1, 10, 5, 0, None), (1, 10, 5, 10, None), (1, 10, 6, 20, None), (2, 10, 5, 20, 25),
            (1, 10, 5, 30, None), (1, 10, 5, 40, None), (None, 10, 5, 50, 60),
            (3, 10, 5, 45, None), (3, 10, 5, 45, 46), (4, None, 5, 0, None), (5, 20, 5, 7, None),
        ],
    )
    assert support.spark_rows(E.open_sessions(sessions)) == [
        (1, 10, 0, 20), (1, 10, 10, 20), (1, 10, 20, 45), (1, 10, 30, 45), (1, 10, 40, 45), (5, 20, 7, None),
    ]


def test_open_sessions_end_with_the_last_current(spark):
    sessions = sessions_df(spark, [(1, 10, 5, 0, None), (1, 10, 7, 0, None), (2, 10, 5, 7200, None), (3, 20, 5, 0, None)])
    charging = [(1, 30, 10, 230)]
    status = reports(spark, 10, [(0, charging), (3600, charging), (4000, STILL), (7200, charging)])
    assert support.spark_rows(E.close_open_sessions(sessions, status)) == [
        (1, 10, 0, 7200, 3600, 2300.0, False),
        (2, 10, 7200, None, 7200, 0.0, True),
        (3, 20, 0, None, None, None, None),
    ]


def test_lost_charger_is_the_one_that_charged_alike(spark):
    day = 86400
    status = reports(spark, 10, [(100, CHARGING), (3000, CHARGING), (day, CHARGING)]).unionByName(
        reports(spark, 20, [(150, CHARGING), (3050, CHARGING)])
    )
    sessions = sessions_df(
        spark,
        [
            (1, None, 5, 125, 3025),  # 50 seconds from both
            (2, None, 5, 200, 3100),
            (2, None, 5, 200, 3100),
            (3, None, 5, 5000, 6000),  # between the stretches
            (4, None, 5, 3000, 90 * day),  # far longer than what it shares a second with
            (5, None, 5, 125, 3025),
            (5, 30, 5, 125, 3025),
            (6, None, 5, 125, None),
        ],
    )
    assert support.spark_rows(U.recover_session_chargers(sessions, status)) == [
        (1, 125, 3025, 10, 100, 3000, 50),
        (2, 200, 3100, 20, 150, 3050, 100),
        (3, 5000, 6000, None, None, None, None),
        (4, 3000, 90 * day, 10, day, day, 89 * day + day - 3000),
    ]


def test_shift_in_temperature(spark):
    week = 7 * 86400
    # Charger 10 runs 8 degrees hotter from its fifth reading on, over two weeks; charger 20 never changes.
    hot = reports(spark, 10, [(k * week // 4, [(None, 30 + 8 * (k >= 4), 16, 230)]) for k in range(8)])
    even = reports(spark, 20, [(k, [(1, 34, 16, 230)]) for k in range(8)])
    rows = {r.charger_id: r for r in T.overheating_onset(hot.unionByName(even).unionByName(hot), 2).collect()}
    assert rows[10][1:] == (None, week, pytest.approx(-4), pytest.approx(4), 4, 4, pytest.approx(1))
    assert rows[20][1:] == (1, 2, pytest.approx(0), pytest.approx(0), 2, 6, None)
    assert T.overheating_onset(even, 5).isEmpty()


def test_no_rows_without_reports_or_sessions(spark):
    sessions, status = sessions_df(spark, []), status_df(spark, [])
    for result in (
        E.idle_after_charging(sessions, status),
        E.close_open_sessions(sessions, status),
        U.recover_session_chargers(sessions, status),
        T.overheating_onset(status),
    ):
        assert result.isEmpty()
