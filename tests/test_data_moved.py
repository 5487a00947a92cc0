"""Large rows are shuffled once at most, over as many partitions as the session asks for."""

import os
import tempfile

from chargeflow.operators import changes as C
from chargeflow.operators import matching as M
from chargeflow.operators import power as W
from chargeflow.operators import profiles as P
from chargeflow.operators import quality as Q
from chargeflow.operators import telemetry as T
from chargeflow.plans.storage import materialize
from tests import support
from tests.fixtures import STATUS, sessions_df, status_df


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tasks(df) -> int:
    df.collect()
    return df.rdd.getNumPartitions()


def partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_profiles_are_built_over_all_partitions(spark):
    profiles = P.session_profiles(sessions_df(spark), status_df(spark, STATUS))
    assert tasks(profiles) == partitions(spark)


def test_many_reports_are_profiled_in_more_tasks(spark, monkeypatch):
    sessions, status = sessions_df(spark), status_df(spark, STATUS)
    expected = support.spark_rows(P.flatten_profiles(P.session_profiles(sessions, status)))
    monkeypatch.setattr(M, "REPORTS_PER_TASK", 1)
    profiles = P.session_profiles(sessions, status)
    assert tasks(profiles) == len(STATUS) > partitions(spark)
    dealt_out = [line for line in plan(profiles).splitlines() if "hashpartitioning(_known" in line]
    assert dealt_out and all(f", {len(STATUS)})" in line for line in dealt_out)
    assert support.spark_rows(P.flatten_profiles(profiles)) == expected


def test_readings_stay_where_their_session_is_matched(spark):
    day = 86400
    sessions = sessions_df(spark, [(1, 10, 5, 100, 900), (2, 10, 5, day - 100, day + 100), (3, None, 5, 100, 3 * day)])
    reports = [(i, c, [(1, i, 16, 230), (2, i, None, 230)], t) for i, (c, t) in enumerate(
        [(10, 100), (10, 900), (10, 901), (10, day - 1), (10, day), (10, day + 101), (None, 50), (None, 200), (None, 2 * day)]
    )]
    status = status_df(spark, reports)
    profiles = P.session_profiles(sessions, status)
    rows = support.spark_rows(P.flatten_profiles(profiles))
    assert "hashpartitioning(id" not in plan(profiles) and "_home" not in profiles.columns
    assert rows == support.spark_rows(P.flatten_profiles(P.profiles_from_readings(M.phase_readings(sessions, status))))
    assert [len(row[6]) for row in rows] == [2] * 6


def test_few_sessions_leave_other_reports_where_they_are(spark):
    status = status_df(spark, STATUS + [(90, 10, [(1, 1, 1, 1)], 86400), (91, None, [(1, 1, 1, 1)], 86400)])
    near = M.reports_near(sessions_df(spark, [(1, 10, 5, 100, 200), (4, None, 5, 100, 160), (5, 20, 5, 100, None)]), status)
    assert "hashpartitioning" not in plan(near)
    assert sorted(r["id"] for r in near.collect()) == [r[0] for r in STATUS if r[1] in (10, None)]


def test_copies_of_reports_are_found_over_all_partitions(spark):
    reports = Q.dedup_status_reports(status_df(spark, STATUS + STATUS))
    assert tasks(reports) == partitions(spark)
    assert reports.count() == len({row[0] for row in STATUS})


def test_profiles_of_one_session_each_give_changes_in_place(spark):
    readings = materialize(M.phase_readings(sessions_df(spark).dropDuplicates(["id"]), status_df(spark, STATUS)))
    profiles = materialize(P.profiles_from_readings(readings))
    changes = C.big_changes_report(profiles, stored=True)
    assert "Exchange" not in plan(changes) and "Window" not in plan(changes)
    assert support.spark_rows(changes) == support.spark_rows(C.changes_from_readings(readings))


def test_profiles_unfold_to_readings_that_give_them_again(spark):
    profiles = materialize(P.session_profiles(sessions_df(spark), status_df(spark, STATUS)))
    again = P.profiles_from_readings(P.profile_readings(profiles))
    assert support.spark_rows(P.flatten_profiles(again)) == support.spark_rows(P.flatten_profiles(profiles))


def test_outliers_and_energy_shuffle_readings_once_at_most(spark):
    status = status_df(spark, STATUS)
    assert "hashpartitioning" not in plan(T.reading_zscore_outliers(materialize(status), z=1.0))
    energy = W.session_energy_per_phase(M.phase_readings(sessions_df(spark), status))
    assert plan(energy).count("hashpartitioning(id") == 1
