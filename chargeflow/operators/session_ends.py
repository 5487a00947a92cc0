"""When charging really ended: idle time of closed sessions, ends of open ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.changes import previous_in_series
from chargeflow.operators.matching import explode_by_phase, matched_pairs, prune_columns
from chargeflow.operators.power import session_energy_per_phase
from chargeflow.plans.storage import write_once
from chargeflow.schemas import SESSION_KEYS
from chargeflow.session import fresh_work_path

OPEN_SESSION_KEYS = ("id", "charger_id", "start_time")

# Later than any report; stands for the end of a session that may go on for ever.
_FAR_END = 2**60


def _highest_current(phases: Column) -> Column:
    """The greatest current of a report's phases, NULL without any."""
    return F.array_max(F.transform(phases, lambda p: p["ac_current_rms"]))


def idle_after_charging(sessions: DataFrame, status: DataFrame) -> DataFrame:
    """How long each session kept its charger after the car had stopped charging.

    One row per distinct session with a reading of the current.  ``last_charging`` is
    the last time at which a phase had current, ``idle_start`` the first reading after
    it; a session that never charged is idle from its start, and one whose last
    reading has current is not idle.  Pauses that charging follows don't count.

    The idle time starts where a reading without current follows one with current for
    the last time, so only neighbouring readings are compared, and long sessions are
    paired in time slices.
    """
    currents = status.select("charger_id", "charger_timestamp", _highest_current(F.col("charger_phases")).alias("current"))
    pairs = matched_pairs(
        sessions.select(*SESSION_KEYS).distinct(), currents.where(F.col("current").isNotNull()),
        status_cols=("current", "charger_timestamp"),
    )
    seconds = pairs.groupBy(*SESSION_KEYS, "charger_timestamp").agg((F.max("current") > 0).alias("charging"))
    paired = previous_in_series(seconds, SESSION_KEYS, ["charger_timestamp"], "charging", "charger_timestamp", out_col="before")
    stops = ~F.col("charging") & F.col("before")
    ends = paired.groupBy(*SESSION_KEYS).agg(
        F.max(F.when(F.col("charging"), F.col("charger_timestamp"))).alias("last_charging"),
        F.max(F.when(stops, F.col("charger_timestamp"))).alias("stop"),
    )
    idle_start = F.when(F.col("last_charging").isNull(), F.col("start_time")).when(
        F.col("stop") > F.col("last_charging"), F.col("stop")
    )
    return ends.withColumn("idle_start", idle_start).drop("stop").withColumn(
        "idle_seconds", F.coalesce(F.col("end_time") - F.col("idle_start"), F.lit(0).cast("long"))
    )


def open_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions that were never closed (``OPEN_SESSION_KEYS``), with ``next_start``.

    That is the next start of another session, or of one without an id, on the same
    charger.  A charger has at most one row for each second of its history here.
    """
    sessions = sessions.select("id", "charger_id", "start_time", "end_time")
    closed = sessions.where(F.col("end_time").isNotNull()).select("id").distinct()
    still_open = sessions.where("end_time IS NULL").select(*OPEN_SESSION_KEYS).dropna().distinct().join(closed, "id", "left_anti")

    starts = sessions.where("charger_id IS NOT NULL AND start_time IS NOT NULL").groupBy("charger_id", "start_time").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count_if(F.col("id").isNull()).alias("unnamed")
    )
    # The id of the only session that starts at this second, NULL if there are others.
    only = F.when((F.col("low") == F.col("high")) & (F.col("unnamed") == 0), F.col("low"))
    starts = starts.select("charger_id", "start_time", only.alias("only_id"))
    backwards = Window.partitionBy("charger_id").orderBy(F.desc("start_time"))
    other = F.col("only_id").isNull() | ~F.col("only_id").eqNullSafe(F.lead("only_id").over(backwards))
    starts = starts.withColumn("turn", F.when(other, F.col("start_time")))
    next_turn = F.min("turn").over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    starts = starts.withColumn("next_turn", next_turn)
    # The start after this one, and the first one after that which has another id.
    following = F.lag(F.struct("start_time", "only_id", "next_turn")).over(backwards)
    starts = starts.select("charger_id", "start_time", following.alias("next"))
    own = F.col("next.only_id").eqNullSafe(F.col("id"))
    next_start = F.when(own, F.col("next.next_turn")).otherwise(F.col("next.start_time"))
    return still_open.join(starts, ["charger_id", "start_time"]).select(*OPEN_SESSION_KEYS, next_start.alias("next_start"))


def close_open_sessions(sessions: DataFrame, status: DataFrame) -> DataFrame:
    """When sessions that were never closed stopped charging, and the energy they took.

    ``estimated_end`` is the last report with current before the charger's next
    session, ``estimated_energy`` (Wh) what the phases' power gives until then, and
    ``may_still_run`` tells that the charger has sent nothing since.  All three are
    NULL for a session without any report with current.

    Reports are matched once; those of open sessions are stored, as the energy can only
    be summed when the end is known.
    """
    found = write_once(open_sessions(sessions), fresh_work_path(sessions.sparkSession, "open-sessions"))
    until = F.coalesce(F.col("next_start") - 1, F.lit(_FAR_END))
    spans = found.select("id", "charger_id", F.lit(None).cast("long").alias("energy"), "start_time", until.alias("end_time"))
    pairs = matched_pairs(*prune_columns(spans, status))
    pairs = write_once(pairs.drop("energy", "end_time"), fresh_work_path(sessions.sparkSession, "open-session-reports"))
    ends = pairs.where(_highest_current(F.col("charger_phases")) > 0).groupBy(*OPEN_SESSION_KEYS).agg(
        F.max("charger_timestamp").alias("end_time")
    )
    until_end = pairs.join(ends, list(OPEN_SESSION_KEYS)).where(F.col("charger_timestamp") <= F.col("end_time"))
    energies = session_energy_per_phase(explode_by_phase(until_end.withColumn("energy", F.lit(None).cast("long"))))
    energies = energies.groupBy(*OPEN_SESSION_KEYS).agg(F.max("session_energy").alias("estimated_energy"))
    latest = status.groupBy("charger_id").agg(F.max("charger_timestamp").alias("latest"))
    joined = found.join(ends, list(OPEN_SESSION_KEYS), "left").join(energies, list(OPEN_SESSION_KEYS), "left")
    return joined.join(latest, "charger_id", "left").select(
        *OPEN_SESSION_KEYS,
        "next_start",
        F.col("end_time").alias("estimated_end"),
        "estimated_energy",
        (F.col("latest") <= F.col("end_time")).alias("may_still_run"),
    )
