"""A single busy charger or one very long series is spread over many tasks."""

import re

import pytest
from pyspark.sql import functions as F

from chargeflow.operators import changes as C
from chargeflow.operators import matching as M
from chargeflow.schemas import SESSION_SCHEMA, STATUS_SCHEMA

HOURS = 48


@pytest.fixture()
def no_coalescing(spark):
    keys = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    old = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def one_charger(spark):
    # Every session and every report belongs to one charger.
    sessions = [(i, 7, None, 1, None, i * 3600, i * 3600 + 5400) for i in range(HOURS)]
    reports = [(j, 7, [(1, 30 + j % 5, j % 3, 230)], j * 60, None) for j in range(HOURS * 60)]
    return spark.createDataFrame(sessions, SESSION_SCHEMA), spark.createDataFrame(reports, STATUS_SCHEMA)


def test_interval_join_spreads_one_charger(spark, no_coalescing):
    sessions, status = one_charger(spark)
    pairs = M.matched_pairs(sessions, status)
    used = pairs.select(F.spark_partition_id().alias("p")).distinct().count()
    assert used > 1
    # Sessions overlap by half an hour, so readings in the overlap go to both.
    assert pairs.count() == HOURS * 60 + (HOURS - 1) * 31


def test_long_series_is_paired_in_slices(spark, no_coalescing, monkeypatch):
    points = spark.range(HOURS * 60).select(
        F.lit(1).cast("long").alias("id"),
        F.lit(7).cast("long").alias("charger_id"),
        F.lit(1).cast("long").alias("phase_id"),
        (F.col("id") * 60).alias("sensor_time"),
        (F.col("id") % 7).alias("var_value"),
        F.lit("temperature").alias("measure"),
    )
    plain = C.previous_in_series(points, C.SERIES_KEYS, C.POINT_ORDER, "var_value", "sensor_time")
    monkeypatch.setattr(C, "LONG_SERIES", 1000)
    sliced = C.previous_in_series(points, C.SERIES_KEYS, C.POINT_ORDER, "var_value", "sensor_time")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    dealt_by = re.search(r"Window \[lag\(.*?hashpartitioning\((.*?)\)", plan, re.S)[1]
    assert "_slice" in dealt_by
    assert len(sliced.groupBy(F.spark_partition_id()).agg(F.max("previous_value")).collect()) > 1
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, plain.collect()))


def test_changes_of_one_session_are_found_in_many_tasks(spark, no_coalescing, monkeypatch):
    monkeypatch.setattr(C, "LONG_SERIES", 1000)
    _, status = one_charger(spark)
    session = spark.createDataFrame([(1, 7, None, 1, None, 0, HOURS * 3600)], SESSION_SCHEMA)
    changes = C.changes_from_readings(M.phase_readings(session, status))
    tasks = changes.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 0.7 * sum(r["count"] for r in tasks)
