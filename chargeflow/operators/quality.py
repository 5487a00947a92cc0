"""Data-quality operators for the landed session and status tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeflow.schemas import MEASURES, SESSION_SCHEMA

SESSION_COLUMNS = tuple(f.name for f in SESSION_SCHEMA.fields)


def dedup_sessions(sessions: DataFrame) -> DataFrame:
    """One row per distinct session row (all columns equal, NULLs equal)."""
    return sessions.select(*SESSION_COLUMNS).distinct()


def dedup_status_reports(status: DataFrame) -> DataFrame:
    """One row per report id; repeated ids are identical copies, so any serves.

    Spark sorts reports by id to find the copies.  They are dealt out first, over as many
    partitions as the session's setting, so that no task sorts a whole part of the input
    file or several merged partitions.
    """
    partitions = int(status.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return status.repartition(partitions, "id").dropDuplicates(["id"])


def _issue(condition: Column, label: str) -> Column:
    return F.when(condition, F.lit(label))


def _issue_list(*issues: Column) -> Column:
    return F.array_sort(F.filter(F.array(*issues), lambda x: x.isNotNull()))


def session_copies(sessions: DataFrame) -> DataFrame:
    """Distinct session rows with ``copies`` (how often each occurs)."""
    return sessions.groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def conflicting_session_ids(sessions: DataFrame) -> DataFrame:
    """Non-NULL ids whose rows are not all equal across the seven columns."""
    distinct_rows = session_copies(sessions).where(F.col("id").isNotNull())
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_variants"),
        F.count_distinct(
            F.struct("charger_id", "energy", "start_time", "end_time")
        ).alias("n_profile_keys"),
    )
    return per_id.where(F.col("n_variants") > 1).select(
        "id", F.col("n_rows").cast("long"), F.col("n_variants").cast("long"), F.col("n_profile_keys").cast("long")
    )


def session_validation(sessions: DataFrame) -> DataFrame:
    """Distinct session rows with at least one fault, with ``copies`` and ``issues``.

    ``issues`` is the ascending list of the faults that apply: ``null_id``,
    ``null_charger``, ``null_start``, ``open``, ``reversed``, ``zero_length``,
    ``repeated`` and ``conflicting_id``.
    """
    rows = session_copies(sessions)
    variants = (
        rows.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("_variants"))
    )
    rows = rows.join(variants, "id", "left")
    issues = _issue_list(
        _issue(F.col("id").isNull(), "null_id"),
        _issue(F.col("charger_id").isNull(), "null_charger"),
        _issue(F.col("start_time").isNull(), "null_start"),
        _issue(F.col("end_time").isNull(), "open"),
        _issue(F.col("end_time") < F.col("start_time"), "reversed"),
        _issue(F.col("end_time") == F.col("start_time"), "zero_length"),
        _issue(F.col("copies") > 1, "repeated"),
        _issue(F.coalesce(F.col("_variants"), F.lit(0)) > 1, "conflicting_id"),
    )
    out = rows.select(*SESSION_COLUMNS, F.col("copies").cast("long"), issues.alias("issues"))
    return out.where(F.size("issues") > 0)


def status_validation(status: DataFrame) -> DataFrame:
    """Report ids with at least one fault, with ``copies`` and ``issues``.

    ``issues`` is the ascending list of: ``null_phases``, ``empty_phases``,
    ``repeated_phase`` (a phase id twice in one report), ``null_measure``,
    ``repeated_report`` (more than one row with the id) and ``clock_ahead``
    (charger time after server time, in whole epoch seconds).
    """
    phases = F.col("charger_phases")
    phase_ids = F.transform(phases, lambda p: p["id"])
    any_null_measure = F.exists(
        phases, lambda p: p[MEASURES[0]].isNull() | p[MEASURES[1]].isNull() | p[MEASURES[2]].isNull()
    )
    # Faults that a single row shows are found before the shuffle, which then carries no phases.
    row_issues = F.filter(
        F.array(
            _issue(phases.isNull(), "null_phases"),
            _issue(F.size(phases) == 0, "empty_phases"),
            _issue(F.size(F.array_distinct(phase_ids)) < F.size(phase_ids), "repeated_phase"),
            _issue(F.coalesce(any_null_measure, F.lit(False)), "null_measure"),
            _issue(F.col("charger_timestamp") > F.unix_seconds(F.col("server_timestamp")), "clock_ahead"),
        ),
        lambda x: x.isNotNull(),
    )
    per_id = (
        status.select("id", "charger_id", "charger_timestamp", row_issues.alias("row_issues"))
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in ("charger_id", "charger_timestamp", "row_issues")],
        )
    )
    repeated = F.when(F.col("copies") > 1, F.array(F.lit("repeated_report"))).otherwise(F.array().cast("array<string>"))
    issues = F.array_sort(F.concat("row_issues", repeated))
    out = per_id.select(
        "id", "charger_id", "charger_timestamp", F.col("copies").cast("long"), issues.alias("issues")
    )
    return out.where(F.size("issues") > 0)
