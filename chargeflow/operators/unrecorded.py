"""Charging that no closed session covers: lost, never closed or never billed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.matching import covered_reports
from chargeflow.plans.storage import write_once
from chargeflow.session import fresh_work_path

# Seconds between two reports of one stretch at most.
MAX_PAUSE_SECONDS = 3600

# Width of the time slices in which stretches are searched first.
SLICE_SECONDS = 86400

# Seconds around a session's bounds in which its charging is searched first, and by
# how much this grows for sessions that found nothing.
FIRST_REACH_SECONDS = 900
REACH_GROWTH = 4


def _numbered(rows: DataFrame, within: list[str], first: str, last: str, pause: int) -> DataFrame:
    """Number (``run``) the runs of rows that belong together, in time order."""
    order = Window.partitionBy(*within).orderBy(first, last)
    before: Column = F.lag(F.struct("covered", last)).over(order)
    joins = (before["covered"] == F.col("covered")) & (F.col("covered") | (F.col(first) - before[last] <= pause))
    opened = rows.withColumn("opens", F.when(joins, 0).otherwise(1))
    return opened.withColumn("run", F.sum("opens").over(order)).drop("opens")


def unrecorded_charging(sessions: DataFrame, status: DataFrame, pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """Stretches in which a charger delivered current outside every closed session.

    A stretch goes on while each report with current comes at most ``pause_seconds``
    after the one before and no report that a session covers lies between; reports
    without current outside sessions neither end nor extend it.  Each report id counts
    once.  Reports are first merged within slices of a day, then the few merged pieces
    of a charger across slices, so no task sorts all reports of a busy charger.
    """
    current = F.array_max(F.transform("charger_phases", lambda p: p["ac_current_rms"]))
    narrow = status.select("id", "charger_id", "charger_timestamp", current.alias("current"))
    reports = covered_reports(sessions, narrow, "covered").where(F.col("covered") | (F.col("current") > 0))
    seconds = reports.groupBy("charger_id", "charger_timestamp", "covered").agg(
        F.count(F.lit(1)).alias("n"), F.max("current").alias("current")
    )
    sliced = seconds.withColumn("slice", time_bucket(F.col("charger_timestamp"), SLICE_SECONDS))
    keys = ["charger_id", "slice"]
    merged = [F.sum("n").alias("n"), F.max("current").alias("current")]
    pieces = (
        _numbered(sliced, keys, "charger_timestamp", "charger_timestamp", pause_seconds)
        .groupBy(*keys, "run", "covered")
        .agg(F.min("charger_timestamp").alias("begin"), F.max("charger_timestamp").alias("end"), *merged)
        .drop("run")
    )
    stretches = _numbered(pieces, ["charger_id"], "begin", "end", pause_seconds).where(~F.col("covered"))
    return stretches.groupBy("charger_id", "run").agg(
        F.min("begin").alias("stretch_start"),
        F.max("end").alias("stretch_end"),
        F.sum("n").alias("n_reports"),
        F.max("current").alias("max_current"),
    ).drop("run")


def _near(sessions: DataFrame, stretches: DataFrame, reach: int) -> DataFrame:
    """Pairs that share a second and whose starts and ends are each at most ``reach`` apart, at least."""
    around = F.array(*(F.lit(step) for step in (-1, 0, 1)))
    cells = sessions.withColumn("from_cell", F.explode(F.transform(around, lambda k: time_bucket(F.col("start_time"), reach) + k)))
    cells = cells.withColumn("to_cell", F.explode(F.transform(around, lambda k: time_bucket(F.col("end_time"), reach) + k)))
    placed = stretches.withColumn("from_cell", time_bucket(F.col("stretch_start"), reach)).withColumn(
        "to_cell", time_bucket(F.col("stretch_end"), reach)
    )
    shared = (F.col("stretch_start") <= F.col("end_time")) & (F.col("stretch_end") >= F.col("start_time"))
    return cells.join(placed, ["from_cell", "to_cell"]).where(shared).drop("from_cell", "to_cell")


def recover_session_chargers(sessions: DataFrame, status: DataFrame, pause_seconds: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """The charger on which each session without a charger ran, told by unrecorded charging.

    Of the stretches of ``unrecorded_charging`` that share a second with the session,
    the one whose start and end lie closest to the session's wins (``mismatch``, the sum
    of both distances in seconds); ties go to the smaller charger, then to the earlier
    stretch.  A session without such a stretch keeps NULL.  Each is judged alone.

    At any time many chargers are busy, so a session isn't compared with all of them:
    stretches are looked up by their start and end, first close to the session's and
    then within a growing reach, until a closer one can't exist.  Where many chargers are
    busy, that ends early; it goes on only where few are.
    """
    spark = sessions.sparkSession
    named = sessions.where("charger_id IS NOT NULL").select("id").distinct()
    lost = sessions.where("charger_id IS NULL AND id IS NOT NULL AND end_time > start_time").select("id", "start_time", "end_time")
    lost = write_once(lost.distinct().join(named, "id", "left_anti"), fresh_work_path(spark, "sessions-without-charger"))
    found = ["charger_id", "stretch_start", "stretch_end"]
    stretches = unrecorded_charging(sessions, status, pause_seconds).select(*found)
    stretches = write_once(stretches, fresh_work_path(spark, "unrecorded-stretches"))

    furthest = stretches.agg(F.max(F.col("stretch_end") - F.col("stretch_start"))).first()[0]
    mismatch = F.abs(F.col("stretch_start") - F.col("start_time")) + F.abs(F.col("stretch_end") - F.col("end_time"))
    keys, reach, left, settled = ["id", "start_time", "end_time"], FIRST_REACH_SECONDS, lost, []
    while furthest is not None and not left.isEmpty():
        # What shares a second is at most both lengths apart.
        searched = F.col("end_time") - F.col("start_time") + furthest <= reach
        best = _near(left, stretches, reach).groupBy(*keys).agg(F.min(F.struct(mismatch.alias("mismatch"), *found)).alias("best"))
        # Stretches beyond the reach may be missing, but none of them has a smaller mismatch.
        best = best.where(searched | (F.col("best.mismatch") <= reach))
        settled.append(write_once(best, fresh_work_path(spark, "recovered-chargers")))
        left = left.where(~searched).join(settled[-1], keys, "left_anti")
        reach *= REACH_GROWTH
    rows = lost.withColumn("best", F.lit(None).cast(f"struct<mismatch:bigint,{','.join(f'{c}:bigint' for c in found)}>"))
    if settled:
        rows = lost.join(reduce(DataFrame.unionByName, settled), keys, "left")
    return rows.select(*keys, *(F.col(f"best.{c}").alias(c) for c in [*found, "mismatch"]))
