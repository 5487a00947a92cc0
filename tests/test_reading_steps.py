"""Steps between consecutive readings move each report once, whatever its phases."""

import re

from chargeflow.operators import telemetry as T
from chargeflow.schemas import STATUS_SCHEMA

DAY = 86400


def test_steps_within_and_between_days(spark):
    # Report 3 repeats phase 1: its currents count as 10, then 20.  Report 4 came twice.
    rows = [
        (1, 7, [(1, 30, 10, 230), (2, 30, 10, None)], 100, None),
        (3, 7, [(1, 30, 20, 230), (1, 30, 10, 230)], 200, None),
        (4, 7, [(1, 30, 20, 230), (2, 60, None, 230)], 5 * DAY, None),
        (4, 7, [(1, 30, 20, 230), (2, 60, None, 230)], 5 * DAY, None),
        (5, 7, [(1, 30, 40, 230), (None, 1, 1, 1)], 5 * DAY + 1, None),
        (6, 7, [(None, 1, 2, 1)], 9 * DAY, None),
        (7, 7, None, 9 * DAY, None),
    ]
    changes = T.reading_changes(spark.createDataFrame(rows, STATUS_SCHEMA))
    assert sorted((r.id, r.value, r.previous_value, r.measure) for r in changes.collect()) == [
        (3, 20, 10, "ac_current_rms"),
        (4, 60, 30, "temperature"),
        (5, 40, 20, "ac_current_rms"),
        (6, 2, 1, "ac_current_rms"),
    ]


def test_reports_are_dealt_out_once_and_whole(spark):
    from chargeflow.operators.reading_steps import day_marks

    plan = day_marks(spark.createDataFrame([], STATUS_SCHEMA), 0.1)._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert len(exchanges) == 1 and "phase" not in exchanges[0] and "measure" not in exchanges[0]


def test_charger_health_shuffles_counts_not_values(spark):
    plan = T.charger_health(spark.createDataFrame([], STATUS_SCHEMA))._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning" in line and "measure" in line:
            below = next(x for x in plan[i + 1 :] if not re.search(r"(Project|Filter|Sort) ", x))
            assert "HashAggregate" in below
