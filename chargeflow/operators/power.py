"""Electrical power and energy estimated from the phases' current and voltage.

A phase's power is current times voltage, in watts.  Between two readings power
runs in a straight line, so the energy between them is their mean power times
the seconds between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.changes import DEFAULT_SERIES_BUCKET_SECONDS, long_series, previous_in_series
from chargeflow.operators.profiles import dealt_by_session
from chargeflow.plans.storage import write_once
from chargeflow.schemas import SESSION_KEYS
from chargeflow.session import fresh_work_path

# Seconds without a report after which a charger's power is unknown and counts as 0.
MAX_SILENCE_SECONDS = 3600

# Width of the load curve's windows.
LOAD_WINDOW_SECONDS = 900


def phase_power(phase: Column | None = None) -> Column:
    """Watts of a phase reading: of the struct ``phase``, or of the row's columns."""
    current, voltage = (F.col(c) if phase is None else phase[c] for c in ("ac_current_rms", "ac_voltage_rms"))
    return current.cast("double") * voltage.cast("double")


def report_power(phases: Column) -> Column:
    """Watts of a whole report: the sum over its phases.

    Elements that repeat a phase id count with their mean.  NULL if no element has
    both a current and a voltage.
    """
    usable = F.filter(phases, lambda p: phase_power(p).isNotNull())

    def mean_power(phase_id: Column) -> Column:
        same = F.filter(usable, lambda p: p["id"].eqNullSafe(phase_id))
        return F.aggregate(same, F.lit(0.0), lambda total, p: total + phase_power(p)) / F.size(same)

    ids = F.array_distinct(F.transform(usable, lambda p: p["id"]))
    return F.when(F.size(usable) > 0, F.aggregate(ids, F.lit(0.0), lambda total, i: total + mean_power(i)))


def session_energy_per_phase(readings: DataFrame) -> DataFrame:
    """Energy delivered on each phase of a session, and how the reported energy compares.

    ``readings`` holds ``explode_by_phase`` rows.  Readings of a phase at the same
    second count as one with their mean power; before the first reading and after
    the last one, power stays at that reading's.  ``phase_energy`` (Wh) is NULL for
    a phase without usable readings, ``session_energy`` is the sum over the phases
    and ``reported_ratio`` is ``energy / session_energy``.  Long series are paired
    in time slices.
    """
    phase = [*SESSION_KEYS, "phase_id"]
    readings = readings.select(*phase, "charger_timestamp", phase_power().alias("power"))
    readings = write_once(readings, fresh_work_path(readings.sparkSession, "power"))
    slices = DEFAULT_SERIES_BUCKET_SECONDS
    if long_series(readings, phase).isEmpty():
        readings, slices = dealt_by_session(readings), None  # the one shuffle that all further steps use
    points = readings.groupBy(*phase, "charger_timestamp").agg(F.avg("power").alias("power"))
    # Seconds without power form a series of their own, which delivers NULL.
    points = points.withColumn("usable", F.col("power").isNotNull()).withColumn("point", F.struct("charger_timestamp", "power"))
    paired = previous_in_series(
        points, [*phase, "usable"], ["charger_timestamp"], "point", "charger_timestamp", slices, out_col="before"
    )
    seconds = F.col("charger_timestamp") - F.col("before.charger_timestamp")
    between = seconds * (F.col("power") + F.col("before.power")) / 2
    from_start = (F.col("charger_timestamp") - F.col("start_time")) * F.col("power")
    last = F.max(F.when(F.col("usable"), F.col("point")))
    watt_seconds = F.sum(F.when(F.col("before").isNull(), from_start).otherwise(between))
    to_end = (F.col("end_time") - last["charger_timestamp"]) * last["power"]
    per_phase = paired.groupBy(*phase).agg(((watt_seconds + to_end) / 3600).alias("phase_energy"))
    total = F.sum("phase_energy").over(Window.partitionBy(*SESSION_KEYS))
    return per_phase.withColumn("session_energy", total).withColumn(
        "reported_ratio", F.try_divide(F.col("energy").cast("double"), F.col("session_energy"))
    )


def network_load_curve(
    status: DataFrame, window_seconds: int = LOAD_WINDOW_SECONDS, max_silence_seconds: int = MAX_SILENCE_SECONDS
) -> DataFrame:
    """Mean power of all chargers together in every window of ``window_seconds``.

    Each report id counts once, and a charger's reports at the same second count as
    one with their mean power.  A charger draws nothing while it is silent for longer
    than ``max_silence_seconds``.  ``n_chargers`` counts the chargers that drew power
    in the window.  Reports shrink to one number before they are shuffled.
    """
    reports = status.select("id", "charger_id", "charger_timestamp", report_power(F.col("charger_phases")).alias("power"))
    reports = reports.where(F.col("power").isNotNull()).dropDuplicates(["id"])
    points = reports.groupBy("charger_id", "charger_timestamp").agg(F.avg("power").alias("power"))
    points = points.withColumn("point", F.struct("charger_timestamp", "power"))
    paired = previous_in_series(
        points, ["charger_id"], ["charger_timestamp"], "point", "charger_timestamp", out_col="before"
    )
    begin, end = F.col("before.charger_timestamp"), F.col("charger_timestamp")
    spans = paired.where(end - begin <= max_silence_seconds).select(
        "charger_id",
        begin.alias("begin"),
        end.alias("end"),
        F.col("before.power").alias("power"),
        ((F.col("power") - F.col("before.power")) / (end - begin)).alias("slope"),
    )
    windows = F.sequence(time_bucket(F.col("begin"), window_seconds), time_bucket(F.col("end") - 1, window_seconds))
    shares = spans.withColumn("window", F.explode(windows)).withColumn("window_start", F.col("window") * window_seconds)
    left = F.greatest("begin", "window_start")
    right = F.least(F.col("end"), F.col("window_start") + window_seconds)
    # The power halfway through the share is its mean power.
    middle = F.col("power") + F.col("slope") * ((left + right) / 2 - F.col("begin"))
    per_charger = shares.groupBy("window_start", "charger_id").agg(F.sum((right - left) * middle).alias("energy"))
    return per_charger.groupBy("window_start").agg(
        (F.sum("energy") / window_seconds).alias("avg_power"), F.count_if(F.col("energy") > 0).alias("n_chargers")
    )
