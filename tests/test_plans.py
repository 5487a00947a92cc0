"""Plan shape: no Python evaluation, no all-pairs joins, pruned scans."""

import pytest

from chargeflow.plans import jobs
from tests import support


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "session_status_join",
        "session_profiles",
        "big_changes_report",
        "changes_from_readings",
        "overlapping_sessions",
        "overlap_groups",
        "charger_occupancy_by_day",
        "unmatched_readings",
        "reading_gaps",
        "reading_changes",
        "charger_health",
    ],
)
def test_no_python_and_no_nested_loops(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, support.data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


@pytest.mark.parametrize(
    "name",
    [
        "measure_series",
        "previous_value",
        "relative_change_anomalies",
        "union_measures",
        "change_rate_by_charger_phase",
        "readings_per_session",
        "phase_imbalance",
        "top_sessions_by_max_temperature",
        "avg_session_time",
        "approx_session_time_quantiles",
    ],
)
def test_flat_jobs_build_no_series(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, support.data_dir("sf0.001")))
    assert "collect_list" not in plan and plan.count("Scan parquet") > 0


def test_merging_phases_reads_status_once(spark):
    plan = jobs.merge_phases(spark, support.data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("collect_list(array(charger_timestamp") == 3


def test_scan_reads_only_needed_columns(spark):
    df = jobs.session_status_join(spark, support.data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "user_id" not in plan and "total_cost" not in plan and "server_timestamp" not in plan


def test_profiles_shuffle_readings_once(spark):
    df = jobs.session_profiles(spark, support.data_dir("sf0.001"))
    from chargeflow.operators import profiles as P
    from chargeflow.sources import read_sessions, read_status, table_path

    d = support.data_dir("sf0.001")
    plan = P.session_profiles(
        read_sessions(spark, table_path(d, "charge_sessions")), read_status(spark, table_path(d, "charger_status"))
    )._jdf.queryExecution().sparkPlan().toString()
    # One exchange after the join, shared by the per-phase and per-session aggregations.
    assert plan.count("Exchange hashpartitioning(id") <= 1
    assert df.count() > 0
