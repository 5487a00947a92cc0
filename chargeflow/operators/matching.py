"""Matching status reports to the sessions they fall in.

A report matches a session when the charger ids are equal (NULL matching NULL)
and ``start_time <= charger_timestamp <= end_time``; a report goes to every
session that covers it, and repeated rows on either side count again.

A plain join on the charger id alone would compare every report of a charger
with every session of that charger, and a busy charger would land in one task.
Instead each session is spread over the fixed-width time buckets it covers,
each report falls in exactly one bucket, and the join runs on
``(charger_id, bucket)`` with the exact bound test as a residual condition.
Each matched pair is produced once (a report has a single bucket), the join
is an equi-join Spark can shuffle or, when AQE measures a small side at run
time, broadcast, and a busy charger is spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.plans.storage import BROADCAST_ROWS, stored_keys
from chargeflow.schemas import SESSION_KEYS

# Bucket width of the interval join, in seconds.  Sessions run from minutes to
# days, so an hour keeps both the session fan-out and the bucket size small.
DEFAULT_BUCKET_SECONDS = 3600

# Buckets up to which an interval is spread over all that it covers.
LONG_BUCKETS = 24 * 14

STATUS_MATCH_COLUMNS = ("charger_id", "charger_phases", "charger_timestamp")

# Reports whose matches a task can sort and group in memory.
REPORTS_PER_TASK = 200_000

# Bucket width where readings are kept by session: most sessions end within one bucket.
SESSION_BUCKET_SECONDS = 86400

# Columns by which such readings are partitioned.  The session keys determine them.
HOME_KEYS = ("_known", "_charger", "_home")


def report_partitions(reports: DataFrame) -> int:
    """Partitions over which to match stored ``reports`` and group their readings.

    The session's setting, or more where tasks would get more rows than they can hold:
    those write rows out and read them again, the more often the larger the table.
    """
    least = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-reports.count() // REPORTS_PER_TASK))


def prune_columns(sessions: DataFrame, status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Keep only what a profile needs, which also leaves ``id`` unambiguous.

    Sessions keep the profile key columns; status keeps the charger, the phase
    readings and the reading time (report id and server time are dropped).
    """
    return sessions.select(*SESSION_KEYS), status.select(*STATUS_MATCH_COLUMNS)


def spread_over_buckets(intervals: DataFrame, points: DataFrame | None, width: int) -> DataFrame:
    """Intervals (``charger_id``, ``start_time``, ``end_time``, ...), one row per
    time bucket (``_bucket``) that they cover.

    An interval over more than ``LONG_BUCKETS`` buckets, such as an open session
    with a far end time, gets only those in which its charger has any of
    ``points`` (``charger_id``, ``_bucket``); no other bucket can hold a match.
    """
    first, last = time_bucket(F.col("start_time"), width), time_bucket(F.col("end_time"), width)
    short = last - first < LONG_BUCKETS
    if points is None:
        return intervals.withColumn("_bucket", F.explode(F.sequence(first, last)))
    # The bound also stands inside, as Spark may expand rows before it filters them.
    spread = intervals.where(short).withColumn("_bucket", F.explode(F.sequence(first, F.when(short, last).otherwise(first))))
    present = points.select(F.col("charger_id").alias("_charger"), F.col("_bucket")).distinct()
    inside = F.col("charger_id").eqNullSafe(F.col("_charger")) & F.col("_bucket").between(first, last)
    return spread.unionByName(intervals.where(~short).join(present, inside).drop("_charger"))


def _bucketed_sessions(sessions: DataFrame, status: DataFrame, width: int) -> DataFrame:
    """Sessions with proper bounds, one row per time bucket they cover."""
    valid = (
        F.col("start_time").isNotNull()
        & F.col("end_time").isNotNull()
        & (F.col("start_time") <= F.col("end_time"))
    )
    points = None if status.isStreaming else status.select("charger_id", time_bucket(F.col("charger_timestamp"), width).alias("_bucket"))
    return spread_over_buckets(sessions.where(valid), points, width)


def _within_session_span(status: DataFrame, sessions: DataFrame) -> DataFrame:
    """Reports inside the overall span of the sessions' proper intervals.

    The bounds come from one scalar subquery over the sessions and filter the
    status scan before its shuffle; when the sessions cover a short period (an
    incremental run) most status rows are dropped at the scan.
    """
    proper = sessions.where(
        F.col("start_time").isNotNull() & F.col("end_time").isNotNull() & (F.col("start_time") <= F.col("end_time"))
    )
    span = proper.select(F.struct(F.min("start_time").alias("lo"), F.max("end_time").alias("hi"))).scalar()
    return status.where(F.col("charger_timestamp").between(span["lo"], span["hi"]))


def matched_pairs(
    sessions: DataFrame,
    status: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    session_cols=SESSION_KEYS,
    status_cols=("charger_phases", "charger_timestamp"),
    partitions: int | None = None,
) -> DataFrame:
    """Inner interval join: one row per matched (session row, status row) pair.

    Output columns are ``session_cols`` from the session followed by
    ``status_cols`` from the report.  ``partitions`` (see ``report_partitions``) deals
    both sides over more partitions than the session's setting.
    """
    s = _bucketed_sessions(sessions.select(*session_cols), status, bucket_seconds)
    s = s.withColumns({"_known": F.col("charger_id").isNotNull(), "_charger": F.coalesce("charger_id", F.lit(0))})
    if not status.isStreaming:
        status = _within_session_span(status, sessions)
    r = status.select(
        F.col("charger_id").alias("_r_charger_id"),
        *[F.col(c).alias(f"_r_{c}") for c in status_cols if c != "charger_id"],
        F.col("charger_timestamp").alias("_r_ts"),
        time_bucket(F.col("charger_timestamp"), bucket_seconds).alias("_r_bucket"),
        F.col("charger_id").isNotNull().alias("_r_known"),
        F.coalesce("charger_id", F.lit(0)).alias("_r_charger"),
    )
    if partitions is not None and partitions > int(s.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        s = s.repartition(partitions, "_known", "_charger", "_bucket")
        r = r.repartition(partitions, "_r_known", "_r_charger", "_r_bucket")
    s = s.alias("s")
    condition = (
        (F.col("s._known") == F.col("_r_known"))
        & (F.col("s._charger") == F.col("_r_charger"))
        & (F.col("s._bucket") == F.col("_r_bucket"))
        & F.col("_r_ts").between(F.col("s.start_time"), F.col("s.end_time"))
    )
    joined = s.join(r, condition, "inner")
    out = [F.col(f"s.{c}").alias(c) for c in session_cols]
    for c in status_cols:
        source = "_r_charger_id" if c == "charger_id" else f"_r_{c}"
        out.append(F.col(source).alias(f"status_{c}" if c in session_cols else c))
    return joined.select(*out)


def session_status_join(
    sessions: DataFrame, status: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Left interval join of sessions with the reports taken during them.

    One row per matched pair with the session's key columns and the report's
    ``charger_phases`` and ``charger_timestamp``, plus one row per session row
    that matches nothing (status columns NULL).  Whether a session matches
    depends only on its charger and bounds, so unmatched rows are the sessions
    whose ``(charger_id, start_time, end_time)`` never matched.
    """
    sessions, status = prune_columns(sessions, status)
    pairs = matched_pairs(sessions, status, bucket_seconds)
    unmatched = unmatched_session_rows(sessions, pairs)
    return pairs.unionByName(
        unmatched.select(
            *SESSION_KEYS,
            F.lit(None).cast(status.schema["charger_phases"].dataType).alias("charger_phases"),
            F.lit(None).cast("long").alias("charger_timestamp"),
        )
    )


def unmatched_session_rows(sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Session rows (repeats kept) with no pair in ``pairs``."""
    hit = pairs.select("charger_id", "start_time", "end_time").distinct()
    cond = (
        sessions["charger_id"].eqNullSafe(hit["charger_id"])
        & (sessions["start_time"] == hit["start_time"])
        & (sessions["end_time"] == hit["end_time"])
    )
    return sessions.join(hit, cond, "left_anti")


def explode_by_phase(pairs: DataFrame, keep=()) -> DataFrame:
    """One flat row per session, report and phase reading.

    NULL or empty phase arrays give no rows; an element repeated in a report
    gives two.  Columns: those to ``keep``, the session keys, ``charger_timestamp``,
    ``phase_id`` and the three measures.
    """
    exploded = pairs.select(*keep, *SESSION_KEYS, "charger_timestamp", F.explode("charger_phases").alias("_p"))
    return exploded.select(
        *keep,
        *SESSION_KEYS,
        "charger_timestamp",
        F.col("_p.id").alias("phase_id"),
        F.col("_p.temperature").alias("temperature"),
        F.col("_p.ac_current_rms").alias("ac_current_rms"),
        F.col("_p.ac_voltage_rms").alias("ac_voltage_rms"),
    )


def phase_readings(
    sessions: DataFrame,
    status: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    partitions: int | None = None,
) -> DataFrame:
    """Phase readings of every matched pair (``explode_by_phase`` of the matches)."""
    sessions, status = prune_columns(sessions, status)
    return explode_by_phase(matched_pairs(sessions, status, bucket_seconds, partitions=partitions))


def readings_by_session(
    sessions: DataFrame, status: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS
) -> DataFrame:
    """``phase_readings`` with all readings of a session in one partition, told by ``HOME_KEYS``.

    Reports are dealt out once, by charger and time bucket, and matched there.  Most
    readings lie in the bucket in which their session starts and stay in that partition;
    only those of later buckets are sent to it.  Grouping by ``HOME_KEYS`` and session
    keys needs no further shuffle.
    """
    sessions, status = prune_columns(sessions, status)
    partitions = report_partitions(status)
    s = _bucketed_sessions(sessions, status, bucket_seconds).withColumns(
        {
            "_known": F.col("charger_id").isNotNull(),
            "_charger": F.coalesce("charger_id", F.lit(0)),
            "_home": time_bucket(F.col("start_time"), bucket_seconds),
        }
    )
    r = _within_session_span(status, sessions).where(F.size("charger_phases") > 0).select(
        "charger_phases",
        "charger_timestamp",
        F.col("charger_id").isNotNull().alias("_r_known"),
        F.coalesce("charger_id", F.lit(0)).alias("_r_charger"),
        time_bucket(F.col("charger_timestamp"), bucket_seconds).alias("_r_bucket"),
    )
    r = r.repartition(partitions, "_r_known", "_r_charger", "_r_bucket")
    condition = (
        (F.col("_known") == F.col("_r_known"))
        & (F.col("_charger") == F.col("_r_charger"))
        & (F.col("_bucket") == F.col("_r_bucket"))
        & F.col("charger_timestamp").between(F.col("start_time"), F.col("end_time"))
    )

    def matches(part: DataFrame, home: str) -> DataFrame:
        joined = part.repartition(partitions, "_known", "_charger", "_bucket").join(r, condition)
        return joined.select(
            "_known", "_charger", F.col(home).alias("_home"), *SESSION_KEYS, "charger_timestamp", "charger_phases"
        )

    first = matches(s.where(F.col("_bucket") == F.col("_home")), "_bucket")
    later = matches(s.where(F.col("_bucket") > F.col("_home")), "_home").repartition(partitions, *HOME_KEYS)
    return explode_by_phase(first.unionByName(later), HOME_KEYS)


def reports_near(sessions: DataFrame, status: DataFrame, bucket_seconds: int = SESSION_BUCKET_SECONDS) -> DataFrame:
    """Reports of the chargers and time buckets that ``sessions`` cover, which hold all their matches.

    Found where the reports lie, so that matching some of the sessions does not shuffle
    all reports.  Where the sessions cover too many buckets to be sent there, all stay.
    """
    covered = _bucketed_sessions(sessions.select("charger_id", "start_time", "end_time"), status, bucket_seconds)
    covered, n = stored_keys(covered.select(F.col("charger_id").alias("_charger"), "_bucket").distinct())
    if n > BROADCAST_ROWS:
        return status
    same = F.col("charger_id").eqNullSafe(F.col("_charger")) & (time_bucket(F.col("charger_timestamp"), bucket_seconds) == F.col("_bucket"))
    return status.join(covered, same, "left_semi")


def unmatched_sessions(
    sessions: DataFrame, status: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Session rows that get no profile, with how many reports matched them.

    A session gets no profile when no report matches it or every matched
    report has a NULL or empty phase list.  Repeats of a session row are kept.
    """
    keys = ("charger_id", "start_time", "end_time")
    distinct_intervals = sessions.select(*keys).distinct()
    pairs = matched_pairs(
        distinct_intervals,
        status.select(*STATUS_MATCH_COLUMNS),
        bucket_seconds,
        session_cols=keys,
        status_cols=("charger_phases", "charger_timestamp"),
    )
    per_interval = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("matched_reports"),
        F.max(F.coalesce(F.size("charger_phases"), F.lit(-1))).alias("_max_phases"),
    )
    cond = (
        sessions["charger_id"].eqNullSafe(per_interval["charger_id"])
        & (sessions["start_time"] == per_interval["start_time"])
        & (sessions["end_time"] == per_interval["end_time"])
    )
    joined = sessions.join(per_interval, cond, "left")
    return joined.where(F.coalesce(per_interval["_max_phases"], F.lit(0)) <= 0).select(
        *[sessions[c] for c in sessions.columns],
        F.coalesce(per_interval["matched_reports"], F.lit(0)).cast("long").alias("matched_reports"),
    )


def unmatched_readings(
    sessions: DataFrame, status: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Status rows (repeats kept) that fall in no session, e.g. idle heartbeats."""
    keys = ("charger_id", "start_time", "end_time")
    intervals = sessions.select(*keys).distinct()
    s = _bucketed_sessions(intervals, status, bucket_seconds)
    r = status.withColumn("_bucket", time_bucket(F.col("charger_timestamp"), bucket_seconds))
    cond = (
        r["charger_id"].eqNullSafe(s["charger_id"])
        & (r["_bucket"] == s["_bucket"])
        & r["charger_timestamp"].between(s["start_time"], s["end_time"])
    )
    return r.join(s, cond, "left_anti").select(
        "id",
        "charger_id",
        "charger_timestamp",
        "server_timestamp",
        F.size("charger_phases").alias("n_phases"),
    ).withColumn("n_phases", F.when(F.col("n_phases") >= 0, F.col("n_phases")).cast("int"))


def covered_reports(
    sessions: DataFrame, reports: DataFrame, flag: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Each report id once, with a boolean column ``flag``: whether a session covers it."""
    intervals = sessions.select("charger_id", "start_time", "end_time").distinct()
    s = _bucketed_sessions(intervals, reports, bucket_seconds)
    r = reports.withColumn("_bucket", time_bucket(F.col("charger_timestamp"), bucket_seconds))
    cond = (
        r["charger_id"].eqNullSafe(s["charger_id"])
        & (r["_bucket"] == s["_bucket"])
        & r["charger_timestamp"].between(s["start_time"], s["end_time"])
    )
    marked = r.join(s, cond, "left").select(*[r[c] for c in reports.columns], s["start_time"].isNotNull().alias(flag))
    # Copies of a report and further sessions that cover it give equal rows.
    return marked.dropDuplicates(["id"])
