"""Jobs over a folder of tables (``<data_dir>/<table>.parquet``).

Each function takes a ``SparkSession`` and the folder, reads the inputs with
their declared schemas and returns the job's result as a DataFrame.  Jobs that
publish tables keep them below the session's shared folder
(``spark.checkpoint.dir``); running a job again replaces its tables' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.operators import changes as C
from chargeflow.operators import chargers as G
from chargeflow.operators import charging_plan as S
from chargeflow.operators import forecast as L
from chargeflow.operators import matching as M
from chargeflow.operators import models as ML
from chargeflow.operators import overlap as O
from chargeflow.operators import power as W
from chargeflow.operators import profiles as P
from chargeflow.operators import quality as Q
from chargeflow.operators import session_ends as E
from chargeflow.operators import telemetry as T
from chargeflow.operators import unrecorded as U
from chargeflow.plans.storage import publish, write_once
from chargeflow.schemas import CHANGE_COLUMNS, DEFAULT_MARGIN, SESSION_KEYS
from chargeflow.session import fresh_work_path, input_tag, work_path
from chargeflow.sources import read_sessions, read_status, table_path


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        read_sessions(spark, table_path(data_dir, "charge_sessions")),
        read_status(spark, table_path(data_dir, "charger_status")),
    )


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sessions(spark, table_path(data_dir, "charge_sessions"))


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_status(spark, table_path(data_dir, "charger_status"))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.session_profiles(*_inputs(spark, data_dir))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.phase_readings(*_inputs(spark, data_dir))


def _stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched phase readings, written once for jobs that read them several times."""
    return write_once(_readings(spark, data_dir), fresh_work_path(spark, "readings"))


def _stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One status row per report id, written once for jobs that read them several times."""
    return write_once(Q.dedup_status_reports(_status(spark, data_dir)), fresh_work_path(spark, "reports"))


# --- matching and profiles ---------------------------------------------------


def prune_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both pruned inputs stacked, labelled by ``side``."""
    sessions, status = M.prune_columns(*_inputs(spark, data_dir))
    phases_type = status.schema["charger_phases"].dataType
    left = sessions.select(
        F.lit("session").alias("side"),
        *SESSION_KEYS,
        F.lit(None).cast(phases_type).alias("charger_phases"),
        F.lit(None).cast("long").alias("charger_timestamp"),
    )
    right = status.select(
        F.lit("status").alias("side"),
        F.lit(None).cast("long").alias("id"),
        "charger_id",
        *[F.lit(None).cast("long").alias(c) for c in ("energy", "start_time", "end_time")],
        "charger_phases",
        "charger_timestamp",
    )
    return left.unionByName(right)


def session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session row with its duration ``end_time - start_time``."""
    return P.add_session_time(_sessions(spark, data_dir))


def session_status_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions left-joined to the reports taken during them (unmatched sessions kept)."""
    return M.session_status_join(*_inputs(spark, data_dir))


def explode_by_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per matched session, report and phase reading."""
    return _readings(spark, data_dir)


def phase_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and phase, the sorted ``[timestamp, value]`` series of each measure."""
    partitions = M.report_partitions(_status(spark, data_dir))
    return P.phase_series(M.phase_readings(*_inputs(spark, data_dir), partitions=partitions), partitions)


def phase_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session and phase, average, maximum and minimum of each measure."""
    return P.phase_stats(_readings(spark, data_dir))


def merge_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series and statistics folded into one map per session, shown as its entries."""
    readings = M.readings_by_session(*_inputs(spark, data_dir))
    merged = P.merge_phases(P.phase_profiles(readings, M.HOME_KEYS), M.HOME_KEYS)
    exploded = merged.select(*SESSION_KEYS, F.explode("charge_profile").alias("phase_id", "v"))
    return exploded.select(*SESSION_KEYS, "phase_id", *[F.col(f"v.{f}").alias(f) for f in P.PHASE_PROFILE_FIELDS])


def session_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles written as a table (one row per session), shown one row per phase."""
    table = publish(_profiles(spark, data_dir), work_path(spark, "tables", input_tag(data_dir), "session_profiles"))
    return P.flatten_profiles(table)


def profile_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile map entries as rows: ``id, charger_id, key`` and the entry's fields."""
    return P.profile_phases(_profiles(spark, data_dir))


def profile_lookup(spark: SparkSession, data_dir: str, session_id=None, phase_id: int = 2,
                   statistic: str = "min_temperature") -> DataFrame:
    """The documented lookup; by default for the smallest profiled id having phase 2."""
    sessions, status = _inputs(spark, data_dir)
    if session_id is None:
        having = M.phase_readings(sessions, status).where(F.col("phase_id") == phase_id)
        session_id = having.select(F.min("id")).first()[0]
    # Only the sessions asked for are matched and profiled.
    wanted = sessions.where(F.col("id") == F.lit(session_id).cast("long"))
    return P.profile_lookup(P.session_profiles(wanted, status), session_id, phase_id, statistic)


def readings_per_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series length and non-NULL counts per profile and phase, to size profile rows."""
    return P.readings_per_session(_readings(spark, data_dir))


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of average current across a profile's phases, flagging unbalanced charging."""
    return P.phase_imbalance(phase_stats(spark, data_dir))


def top_sessions_by_max_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten profiled sessions with the highest peak temperature on any phase."""
    return P.top_sessions_by_max_temperature(phase_stats(spark, data_dir), 10)


def unmatched_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session rows that got no profile, with how many reports matched them."""
    return M.unmatched_sessions(*_inputs(spark, data_dir))


def unmatched_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows that fall in no session, such as idle heartbeats."""
    return M.unmatched_readings(*_inputs(spark, data_dir))


# --- changes -----------------------------------------------------------------


def measure_series(spark: SparkSession, data_dir: str, measure: str = "ac_current_rms") -> DataFrame:
    """Flat time and value points of one measure over all profiled sessions."""
    return _points(_readings(spark, data_dir), measure)


def _points(readings: DataFrame, measure: str) -> DataFrame:
    return C.readings_to_points(readings, [measure]).drop("measure")


def previous_value(spark: SparkSession, data_dir: str, measure: str = "ac_current_rms") -> DataFrame:
    """Points of one measure paired with the preceding value of their series."""
    return C.previous_value(_points(_stored_readings(spark, data_dir), measure), stored=True)


def relative_change_anomalies(spark: SparkSession, data_dir: str, margin: float = 0.25,
                              measure: str = "ac_current_rms") -> DataFrame:
    """Points of one measure whose step from the previous value exceeds ``margin``."""
    return C.relative_change_anomalies(previous_value(spark, data_dir, measure), margin)


def union_measures(spark: SparkSession, data_dir: str, margin: float = 0.2) -> DataFrame:
    """Each measure's anomalies at ``margin``, labelled and stacked."""
    paired = C.previous_value(C.readings_to_points(_stored_readings(spark, data_dir)), C.SERIES_KEYS, stored=True)
    return C.relative_change_anomalies(paired, margin).select(*CHANGE_COLUMNS)


def big_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change log: readings more than 10 percent (of the current value) away from the previous one."""
    return C.changes_from_readings(_readings(spark, data_dir))


def changes_from_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same change log; computed from flat readings, like ``big_changes_report``."""
    return C.changes_from_readings(_readings(spark, data_dir))


def change_counts_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of big changes per measure."""
    return G.change_counts_by_measure(big_changes_report(spark, data_dir))


def change_rate_by_charger_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of compared readings that were big changes, per charger, phase and measure."""
    points = C.readings_to_points(_stored_readings(spark, data_dir))
    paired = C.previous_value(points, C.SERIES_KEYS, stored=True)
    return G.change_rate_by_charger_phase(paired, DEFAULT_MARGIN)


# --- briefing and charger summaries ------------------------------------------


def avg_session_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean session time per charger over profiled sessions."""
    return G.avg_session_time(P.profiled_sessions(_readings(spark, data_dir)))


def _stored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_once(_profiles(spark, data_dir), fresh_work_path(spark, "profiles"))


def charger_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger: profiles, their average session time and their big changes."""
    profiles = _stored_profiles(spark, data_dir)
    return G.charger_briefing(profiles, C.big_changes_report(profiles, stored=True))


def phase_stats_by_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger and phase, statistics of every reading matched to a session."""
    return G.phase_stats_by_charger(_readings(spark, data_dir))


def charger_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger, straight from the session table: sessions, open sessions, energy, mean duration."""
    return G.charger_session_summary(Q.dedup_sessions(_sessions(spark, data_dir)))


def daily_energy_by_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy and sessions per charger and UTC day of session start."""
    return G.daily_energy_by_charger(Q.dedup_sessions(_sessions(spark, data_dir)))


def report_delay_by_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late reports reach the server, per charger."""
    return G.report_delay_by_charger(Q.dedup_status_reports(_status(spark, data_dir)))


def approx_distinct_users_per_charger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based number of distinct drivers per charger."""
    return G.approx_distinct_users_per_charger(_sessions(spark, data_dir))


def approx_session_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile of session time per charger."""
    return G.approx_session_time_quantiles(P.profiled_sessions(_readings(spark, data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 1st, 50th and 99th percentile of each measure per phase."""
    return G.approx_measure_quantiles(_readings(spark, data_dir))


# --- data quality --------------------------------------------------------------


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session table without exact repeats."""
    return Q.dedup_sessions(_sessions(spark, data_dir))


def dedup_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status table with one row per report id."""
    return Q.dedup_status_reports(_status(spark, data_dir))


def conflicting_session_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids whose rows differ, since each variant becomes its own profile."""
    return Q.conflicting_session_ids(_sessions(spark, data_dir))


def session_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session records with faults that change profile results, and which faults."""
    return Q.session_validation(_sessions(spark, data_dir))


def status_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status reports with faults, and which faults."""
    return Q.status_validation(_status(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of sessions on one charger whose intervals overlap."""
    return O.overlapping_sessions(_sessions(spark, data_dir))


def overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitive chains of overlapping sessions per charger (occupancy periods)."""
    return O.overlap_groups(_sessions(spark, data_dir))


def charger_occupancy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each UTC day a charger is occupied by at least one session."""
    return O.charger_occupancy_by_day(_sessions(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Telemetry outages: stretches longer than ``threshold_seconds`` without a report."""
    return T.reading_gaps(_stored_reports(spark, data_dir), threshold_seconds)


def reading_zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings more than three standard deviations from their charger phase's mean."""
    return T.reading_zscore_outliers(_stored_reports(spark, data_dir))


# --- models --------------------------------------------------------------------


def session_energy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of energy against session time."""
    return ML.session_energy_model(Q.dedup_sessions(_sessions(spark, data_dir)))


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means clusters of profiled sessions by their per-phase statistics."""
    return ML.profile_clusters(_stored_profiles(spark, data_dir))


def reading_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big jumps between consecutive readings of each charger phase, over all reports."""
    return T.reading_changes(_status(spark, data_dir))


def charger_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per charger: reports, outages, late uploads, clock-ahead reports, outliers and jump rate."""
    return T.charger_health(_stored_reports(spark, data_dir))


def correct_charger_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status rows with reading times corrected where the charger's clock runs wrong."""
    return T.correct_charger_clocks(_status(spark, data_dir))


def temperature_against_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charger phases' temperature beside what is usual at their currents, to find hot connectors."""
    return T.temperature_against_load(_status(spark, data_dir))


# --- power and energy ------------------------------------------------------------


def session_energy_per_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy per session and phase from current and voltage, to check the reported energy."""
    return W.session_energy_per_phase(_readings(spark, data_dir))


def network_load_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power drawn by all chargers together in every quarter hour."""
    return W.network_load_curve(_status(spark, data_dir))


def load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power expected of all chargers together in every quarter hour of the next seven days."""
    return L.load_forecast(_status(spark, data_dir))


def smart_charging_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy each session should get in each quarter hour, for an even load of the network."""
    return S.smart_charging_plan(_sessions(spark, data_dir))


def unrecorded_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of charging outside every closed session."""
    return U.unrecorded_charging(*_inputs(spark, data_dir))


def recover_session_chargers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charger of each session recorded without one, told by unrecorded charging."""
    return U.recover_session_chargers(*_inputs(spark, data_dir))


# --- ends of charging ------------------------------------------------------------


def idle_after_charging(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each car kept its charger occupied after charging had stopped."""
    return E.idle_after_charging(*_inputs(spark, data_dir))


def close_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated end and energy of each session that was never closed."""
    return E.close_open_sessions(*_inputs(spark, data_dir))


def overheating_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moment from which each charger phase runs hotter, or cooler, for its load."""
    return T.overheating_onset(_status(spark, data_dir))
