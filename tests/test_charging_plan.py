"""Charging plans: energies and limits hold, and the load is as even as it can be."""

import random
from collections import defaultdict

import pytest

from chargeflow.operators.charging_plan import smart_charging_plan
from chargeflow.plans import jobs
from tests import support
from tests.fixtures import sessions_df


def check(rows, sessions, max_power=22000):
    """Compare a plan with the rules, and its loads with a lower bound of the least sum of squares.

    The sum of squares is convex, so no plan lies below its tangent at this one, and the
    tangent is least where every session takes the quarter hours with the least load.
    """
    plan, loads = defaultdict(dict), defaultdict(float)
    for *key, window, energy in rows:
        assert window not in plan[tuple(key)]
        plan[tuple(key)][window] = energy
        loads[window] += energy
    usable = {s for s in sessions if s[2] and None not in s[3:] and s[2] > 0 and s[4] > s[3]}
    assert set(plan) == usable
    above = 0.0
    for (_, _, energy, start, end), got in plan.items():
        assert sorted(got) == list(range(start // 900 * 900, end, 900))
        assert sum(got.values()) == pytest.approx(energy, rel=1e-6)
        power = max(max_power, energy * 3600 / (end - start))
        most = {w: power * (min(end, w + 900) - max(start, w)) / 3600 for w in got}
        assert all(-1e-6 * energy <= got[w] <= most[w] + 1e-6 * energy for w in got)
        left = energy
        for w in sorted(got, key=loads.get):
            taken = min(left, most[w])
            left -= taken
            above -= 2 * loads[w] * taken
        above += sum(2 * loads[w] * e for w, e in got.items())
    squares = sum(v * v for v in loads.values())
    assert above <= 0.01 * (squares - above)


def test_two_cars_take_turns(spark):
    # The first car can only charge in the first quarter hour, so the second one waits.
    sessions = [(1, 10, 1000, 0, 900), (2, 20, 1000, 0, 1800), (2, 20, 1000, 0, 1800), (3, 20, 0, 0, 900), (4, 20, 5, 9, 9), (5, 20, 5, 9, None)]
    rows = {(r.id, r.window_start): r.planned_energy for r in smart_charging_plan(sessions_df(spark, sessions)).collect()}
    assert rows == {(1, 0): pytest.approx(1000), (2, 0): pytest.approx(0, abs=1e-3), (2, 900): pytest.approx(1000)}


def test_limits_and_evenness_over_several_groups(spark):
    rng = random.Random(3)
    sessions = []
    for k in range(150):
        start = rng.randrange(12 * 86400)
        sessions.append((k if k % 9 else None, k % 5 or None, rng.choice([1, 800, 20000, 90000]), start, start + rng.choice([1, 700, 9000, 60000])))
    rows = smart_charging_plan(sessions_df(spark, [*sessions, *sessions[:20]]), group_sessions=40).collect()
    check(rows, sessions)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_given_sessions(spark, folder):
    sessions = support.duckdb_rows("SELECT id, charger_id, energy, start_time, end_time FROM charge_sessions", support.data_dir(folder))
    check(jobs.smart_charging_plan(spark, support.data_dir(folder)).collect(), sessions)


def test_no_sessions(spark):
    assert smart_charging_plan(sessions_df(spark, [])).isEmpty()
