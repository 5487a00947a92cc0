"""Sessions left open until a far end time match what a plain range join gives."""

from pyspark.sql import functions as F

from chargeflow.operators import matching as M
from chargeflow.operators import overlap as O
from chargeflow.operators import profiles as P
from tests.fixtures import SESSIONS, STATUS, sessions_df, status_df

FAR = 253402300799  # the last second of the year 9999
OPEN = [*SESSIONS, (20, 10, 5, 120, FAR), (21, None, 5, 0, FAR), (22, 10, 5, 250, FAR), (23, 99, 5, 0, FAR)]
REPORTS = [*STATUS, (30, 10, [(1, 5, 5, 5)], 90_000_000), (31, 10, [(1, 5, 5, 5)], FAR)]  # one clock is broken


def covered(session, report):
    _, charger, _, start, end = session
    return charger == report[1] and start is not None and end is not None and start <= report[3] <= end


def test_matched_reports(spark):
    pairs = M.matched_pairs(sessions_df(spark, OPEN), status_df(spark, REPORTS)).select("id", "charger_timestamp")
    want = sorted((s[0], r[3]) for s in OPEN for r in REPORTS if covered(s, r))
    assert sorted(map(tuple, pairs.collect())) == want
    profiled = P.session_profiles(sessions_df(spark, OPEN), status_df(spark, REPORTS)).select("id").collect()
    assert {20, 21, 22} <= {r.id for r in profiled}


def test_unmatched_reports(spark):
    found = M.unmatched_readings(sessions_df(spark, OPEN), status_df(spark, REPORTS))
    assert sorted(r.id for r in found.collect()) == sorted(r[0] for r in REPORTS if not any(covered(s, r) for s in OPEN))


def test_overlaps(spark):
    sessions = sessions_df(spark, OPEN)
    proper = [s for s in OPEN if None not in s and s[3] <= s[4]]
    want = sorted(
        (a[0], b[0]) for a in proper for b in proper if a[0] < b[0] and a[1] == b[1] and max(a[3], b[3]) <= min(a[4], b[4])
    )
    found = O.overlapping_sessions(sessions).select("id_a", "id_b", F.col("overlap_start"))
    assert sorted((r.id_a, r.id_b) for r in found.collect()) == want
