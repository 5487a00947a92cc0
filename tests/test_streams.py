"""Streams over made-up status files equal the batch jobs, across a restart."""

import datetime as dt
import os
import tempfile

import pytest
from chargeflow.operators import telemetry as T
from chargeflow.schemas import STATUS_SCHEMA
from chargeflow.streaming import bounded_changes as BC
from tests.fixtures import STATUS, status_df

# The fixture's reports plus a late report that lands between earlier points,
# and a re-sent copy.
LATE = [(15, 10, [(1, 120, 16, 231)], 120), (15, 10, [(1, 120, 16, 231)], 120)]


def land_and_run(spark, start, chunks):
    root = tempfile.mkdtemp(prefix="chargeflow-stream-")
    paths = {k: os.path.join(root, k) for k in ("landing", "sink", "log", "points", "checkpoint")}
    for i, rows in enumerate(chunks):
        status_df(spark, rows).coalesce(1).write.parquet(os.path.join(paths["landing"], f"chunk={i}"))
        query = start(paths)
        query.awaitTermination()
        assert query.exception() is None
    return paths


@pytest.fixture(scope="module")
def chunks():
    return [STATUS[:6], STATUS[6:] + LATE]


def test_bounded_changes_do_not_depend_on_batches(spark):
    # (id, reading time, delay, current); reports arrive at reading time plus delay.
    reports = [(1, 0, 1, 10), (2, 60, 90, 20), (3, 100, 1, 20), (4, 110, 101, 99), (5, 300, 1, 30), (5, 300, 1, 30), (6, 500, 1, 10)]
    rows = [(i, 10, [(1, 5, current, 230)], t, dt.datetime.fromtimestamp(t + delay, dt.timezone.utc)) for i, t, delay, current in reports]
    rows.sort(key=lambda r: r[4])
    results = []
    for cuts in ([0, 7], [0, 2, 3, 5, 7]):
        root = tempfile.mkdtemp(prefix="chargeflow-stream-")
        for a, b in zip(cuts, cuts[1:]):
            spark.createDataFrame(rows[a:b], STATUS_SCHEMA).write.parquet(f"{root}/landing/chunk={a}")
            query = BC.run_bounded_changes(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint", lateness=100)
            query.awaitTermination()
            assert query.exception() is None
        results.append([(r.id, r.value, r.previous_value) for r in BC.read_bounded_changes(spark, f"{root}/out").orderBy("id").collect()])
        assert spark.read.parquet(f"{root}/out/open").where(f"batch = {len(cuts) - 2}").count() == 1
    # Report 4 is late: neither a jump nor a previous value.
    assert results == [[(2, 20, 10), (5, 30, 20), (6, 10, 30)]] * 2


def test_bounded_changes_keep_only_the_ends_of_days(spark):
    rows = [(i, 10, [(1, 20, 10, 230)], i * 60, dt.datetime.fromtimestamp(i * 60, dt.timezone.utc)) for i in range(50)]
    root = tempfile.mkdtemp(prefix="chargeflow-stream-")
    spark.createDataFrame(rows, STATUS_SCHEMA).write.parquet(f"{root}/landing/chunk=0")
    BC.run_bounded_changes(spark, f"{root}/landing/*", f"{root}/out", f"{root}/checkpoint", lateness=100).awaitTermination()
    assert spark.read.parquet(f"{root}/out/steps").count() == 2
    assert not os.path.exists(f"{root}/out/reports")
