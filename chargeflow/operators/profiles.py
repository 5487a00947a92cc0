"""Session profiles: per session and phase, every reading plus statistics.

A profile is one row per distinct ``(id, charger_id, energy, start_time,
end_time)`` with ``charge_profile``: a map from phase id (ascending) to a
struct of three series (``[timestamp, value]`` pairs sorted by timestamp then
value, NULL first) and the average, maximum and minimum of each measure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import series_pair
from chargeflow.operators.matching import HOME_KEYS, SESSION_BUCKET_SECONDS, readings_by_session
from chargeflow.schemas import MEASURES, PHASE_PROFILE_FIELDS, SESSION_KEYS, STATISTICS

PHASE_KEYS = (*SESSION_KEYS, "phase_id")


def add_session_time(df: DataFrame) -> DataFrame:
    """Append ``session_time = end_time - start_time`` (NULL if a bound is NULL)."""
    return df.withColumn("session_time", F.col("end_time") - F.col("start_time"))


def _series_aggs() -> list[Column]:
    return [
        F.sort_array(F.collect_list(series_pair("charger_timestamp", m))).alias(m)
        for m in MEASURES
    ]


def _stat_aggs() -> list[Column]:
    aggs = []
    for name in STATISTICS:
        fn, measure = name.split("_", 1)
        agg = {"avg": F.avg, "max": F.max, "min": F.min}[fn](measure)
        aggs.append(agg.alias(name))
    return aggs


def dealt_by_session(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Readings shuffled once, as they are, by session id.

    Partial ``collect_list`` buffers would not shrink the data and cost more to shuffle.
    Compressed readings are a small part of what they take once they are grouped, so
    their partitions are not merged by shuffled size: tasks would have to spill.  Readings
    of many reports need more ``partitions`` than the session's setting, for the same
    reason (see ``matching.report_partitions``).
    """
    if partitions is None:
        partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return readings.repartition(partitions, "id")


def phase_series(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per session and phase, the ``[timestamp, value]`` list of each measure."""
    return dealt_by_session(readings, partitions).groupBy(*PHASE_KEYS).agg(*_series_aggs())


def phase_stats(readings: DataFrame) -> DataFrame:
    """Per session and phase, average, maximum and minimum of each measure."""
    return readings.groupBy(*PHASE_KEYS).agg(*_stat_aggs())


def phase_profiles(readings: DataFrame, home=()) -> DataFrame:
    """Series and statistics per session and phase in one aggregation.

    Columns: the phase keys, then the twelve profile fields in profile order.  ``home``
    names columns that the readings are partitioned by and that the session keys
    determine, which come first.
    """
    return readings.groupBy(*home, *PHASE_KEYS).agg(*_series_aggs(), *_stat_aggs()).select(
        *home, *PHASE_KEYS, *PHASE_PROFILE_FIELDS
    )


def merge_phases(phase_rows: DataFrame, home=()) -> DataFrame:
    """Fold per-phase rows into one ``charge_profile`` map per session.

    ``phase_rows`` carries the phase keys and the twelve profile fields.  The
    map's entries are ordered by phase id; a NULL phase id fails the job, since
    a map key cannot be NULL.  ``home`` is as in ``phase_profiles``.
    """
    entry = F.struct(
        F.col("phase_id").alias("key"),
        F.struct(*[F.col(f) for f in PHASE_PROFILE_FIELDS]).alias("value"),
    )
    return phase_rows.groupBy(*home, *SESSION_KEYS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(entry), _by_key)).alias("charge_profile")
    ).drop(*home)


def _by_key(left: Column, right: Column) -> Column:
    lk, rk = left["key"], right["key"]
    return F.when(lk < rk, -1).when(lk > rk, 1).otherwise(0)


def profiles_from_readings(readings: DataFrame, partitions: int | None = None) -> DataFrame:
    """Nested profiles (with ``session_time``) from flat phase readings.

    Readings are hash-partitioned once by session id, so the per-phase and the
    per-session aggregation both run inside that one shuffle instead of two.
    """
    return add_session_time(merge_phases(phase_profiles(dealt_by_session(readings, partitions))))


def session_profiles(
    sessions: DataFrame, status: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS
) -> DataFrame:
    """Profiles of every session that has at least one phase reading.

    Columns: ``id, charger_id, energy, start_time, end_time, charge_profile,
    session_time``.
    """
    readings = readings_by_session(sessions, status, bucket_seconds)
    return add_session_time(merge_phases(phase_profiles(readings, HOME_KEYS), HOME_KEYS))


def profile_phases(profiles: DataFrame) -> DataFrame:
    """One row per map entry: ``id, charger_id, key`` and the entry's fields."""
    exploded = profiles.select("id", "charger_id", F.explode("charge_profile").alias("key", "value"))
    return exploded.select("id", "charger_id", "key", *[F.col(f"value.{f}").alias(f) for f in PHASE_PROFILE_FIELDS])


def flatten_profiles(profiles: DataFrame) -> DataFrame:
    """One row per session and phase with the profile keys, the fields and ``session_time``."""
    exploded = profiles.select(
        *SESSION_KEYS, F.explode("charge_profile").alias("phase_id", "value"), "session_time"
    )
    return exploded.select(
        *SESSION_KEYS,
        "phase_id",
        *[F.col(f"value.{f}").alias(f) for f in PHASE_PROFILE_FIELDS],
        "session_time",
    )


def profile_readings(profiles: DataFrame) -> DataFrame:
    """Flat phase readings that give these profiles again.

    The three series of a phase are sorted by time, so their points at one place share
    the timestamp.  Where a timestamp repeats, values may have changed places between
    its readings, which no profile shows.
    """
    phases = profiles.select(*SESSION_KEYS, F.explode("charge_profile").alias("phase_id", "_v"))
    points = phases.select(*SESSION_KEYS, "phase_id", F.explode(F.arrays_zip(*[F.col(f"_v.{m}").alias(m) for m in MEASURES])).alias("_p"))
    return points.select(
        *SESSION_KEYS,
        F.col(f"_p.{MEASURES[0]}")[0].alias("charger_timestamp"),
        "phase_id",
        *[F.col(f"_p.{m}")[1].alias(m) for m in MEASURES],
    )


def profile_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Session phases whose profile was added, changed or removed between two profile tables.

    Phases are matched by the profile keys and ``phase_id`` (NULLs equal), so a session
    with corrected energy or bounds is removed under its old key and added under its new
    one.  A phase has changed when any of its series differs.  ``points_before`` and
    ``points_after`` are series lengths, 0 where the phase is absent.
    """
    series = F.struct(*MEASURES)
    absent = F.lit(None)
    both = (
        flatten_profiles(before)
        .select(*PHASE_KEYS, series.alias("old"), absent.alias("new"))
        .unionByName(flatten_profiles(after).select(*PHASE_KEYS, absent.alias("old"), series.alias("new")))
    )
    paired = both.groupBy(*PHASE_KEYS).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])

    def points(side: str) -> Column:
        return F.when(F.col(side).isNull(), 0).otherwise(F.size(f"{side}.{MEASURES[0]}"))

    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return paired.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        *PHASE_KEYS, change.alias("change"), points("old").alias("points_before"), points("new").alias("points_after")
    )


def profile_lookup(profiles: DataFrame, session_id: int, phase_id: int, statistic: str) -> DataFrame:
    """One statistic of one phase for one session id, as a double.

    One row per profile with that id (none if the id has no profile); NULL when
    the phase is absent from the profile.
    """
    return profile_lookup_column(profiles, F.lit(session_id).cast("long"), phase_id, statistic)


def profile_lookup_column(profiles: DataFrame, session_id: Column, phase_id: int, statistic: str) -> DataFrame:
    """``profile_lookup`` with the session id given as a column expression
    (for example a scalar subquery)."""
    if statistic not in STATISTICS:
        raise ValueError(f"unknown statistic {statistic!r}; expected one of {STATISTICS}")
    entry = F.try_element_at(F.col("charge_profile"), F.lit(phase_id).cast("long"))
    return profiles.where(F.col("id") == session_id).select(
        "id", "charger_id", "energy", entry.getField(statistic).cast("double").alias("value")
    )


def profiled_sessions(readings: DataFrame) -> DataFrame:
    """The keys and ``session_time`` of every session that has a profile."""
    return add_session_time(readings.select(*SESSION_KEYS).distinct())


def readings_per_session(readings: DataFrame) -> DataFrame:
    """Series length and non-NULL counts per profile and phase."""
    counts = {"n_points": F.lit(1), "n_temperature": "temperature", "n_current": "ac_current_rms", "n_voltage": "ac_voltage_rms"}
    return readings.groupBy(*PHASE_KEYS).agg(*[F.count(c).cast("int").alias(name) for name, c in counts.items()])


def phase_imbalance(stats: DataFrame) -> DataFrame:
    """Spread of average current across a profile's phases (two or more phases).

    ``stats`` holds ``phase_stats`` rows; phases without a current do not count.
    """
    current = "avg_ac_current_rms"
    per_session = stats.groupBy(*SESSION_KEYS).agg(
        F.count(current).cast("int").alias("n_phases"), (F.max(current) - F.min(current)).alias("current_imbalance")
    )
    return per_session.where(F.col("n_phases") >= 2)


def top_sessions_by_max_temperature(stats: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` profiles with the highest peak temperature on any phase.

    ``stats`` holds ``phase_stats`` rows.  Ranked by peak descending, then the
    profile keys ascending (NULL first); ``phase_id`` is the smallest phase
    reaching the peak.  This is a top-k report: the limit is the feature.
    """
    hottest = F.min(F.struct((-F.col("max_temperature")).alias("cold"), "phase_id"))
    scored = stats.where(F.col("max_temperature").isNotNull()).groupBy(*SESSION_KEYS).agg(hottest.alias("_h"))
    scored = scored.select(*SESSION_KEYS, (-F.col("_h.cold")).alias("peak"), F.col("_h.phase_id").alias("phase_id"))
    order = [F.col("peak").desc()] + [F.col(k).asc_nulls_first() for k in SESSION_KEYS]
    top = scored.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
