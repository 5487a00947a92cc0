"""Overlapping sessions on one charger: pairs and transitive occupancy groups.

Candidates are distinct ``(id, charger_id, start_time, end_time)`` with all
four set and ``start_time <= end_time``; bounds are inclusive, so two
intervals overlap when they share at least one second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.matching import spread_over_buckets

CANDIDATE_COLUMNS = ("id", "charger_id", "start_time", "end_time")

# Bucket width for the pair search and chunk width for the occupancy scan.
DEFAULT_OVERLAP_BUCKET_SECONDS = 3600
DEFAULT_SCAN_CHUNK_SECONDS = 86400


def overlap_candidates(sessions: DataFrame) -> DataFrame:
    """Distinct proper intervals per session id and charger."""
    cols = [F.col(c) for c in CANDIDATE_COLUMNS]
    proper = F.col("start_time") <= F.col("end_time")
    for c in cols:
        proper = proper & c.isNotNull()
    return sessions.select(*cols).where(proper).distinct()


def overlapping_sessions(
    sessions: DataFrame, bucket_seconds: int = DEFAULT_OVERLAP_BUCKET_SECONDS
) -> DataFrame:
    """Pairs of different sessions on one charger whose intervals overlap.

    Each interval is spread over the time buckets it covers and pairs are
    searched per ``(charger_id, bucket)``; a pair is kept only in the bucket
    where its overlap starts, so every pair is produced exactly once and no
    all-pairs comparison per charger takes place.  The result itself has a row for
    each pair of sessions that run at once, however many these are.
    """
    cands = overlap_candidates(sessions)
    # An overlap begins where one of its sessions starts.
    starts = cands.select("charger_id", time_bucket(F.col("start_time"), bucket_seconds).alias("_bucket"))
    spread = spread_over_buckets(cands, starts, bucket_seconds)
    a, b = spread.alias("a"), spread.alias("b")
    overlap_start = F.greatest(F.col("a.start_time"), F.col("b.start_time"))
    overlap_end = F.least(F.col("a.end_time"), F.col("b.end_time"))
    cond = (
        (F.col("a.charger_id") == F.col("b.charger_id"))
        & (F.col("a._bucket") == F.col("b._bucket"))
        & (F.col("a.id") < F.col("b.id"))
        & (overlap_start <= overlap_end)
        & (time_bucket(overlap_start, bucket_seconds) == F.col("a._bucket"))
    )
    return a.join(b, cond, "inner").select(
        F.col("a.charger_id").alias("charger_id"),
        F.col("a.id").alias("id_a"),
        F.col("b.id").alias("id_b"),
        overlap_start.alias("overlap_start"),
        overlap_end.alias("overlap_end"),
    )


def _number_runs(intervals: DataFrame, within: list[str], begin: str, end: str, out: str) -> DataFrame:
    """Number the runs of overlapping intervals: one opens where all earlier ones have ended."""
    order = Window.partitionBy(*within).orderBy(begin, end)
    ended = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = intervals.withColumn("_opens", F.when(ended >= F.col(begin), 0).otherwise(1))
    return opened.withColumn(out, F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("_opens")


def _runs_in_chunks(sessions: DataFrame, chunk_seconds: int) -> DataFrame:
    """Candidates with the chunk they start in (``_chunk``) and their run there (``_run``)."""
    cands = overlap_candidates(sessions).withColumn("_chunk", time_bucket(F.col("start_time"), chunk_seconds))
    return _number_runs(cands, ["charger_id", "_chunk"], "start_time", "end_time", "_run")


def _merged_runs(members: DataFrame) -> DataFrame:
    """Every run of every chunk with the group (id, start, end) that it belongs to."""
    runs = members.groupBy("charger_id", "_chunk", "_run").agg(
        F.min("start_time").alias("_begin"), F.max("end_time").alias("_end"), F.min("id").alias("_least")
    )
    group = Window.partitionBy("charger_id", "_group")
    return _number_runs(runs, ["charger_id"], "_begin", "_end", "_group").select(
        "charger_id",
        "_chunk",
        "_run",
        F.min("_least").over(group).alias("group_id"),
        F.min("_begin").over(group).alias("group_start"),
        F.max("_end").over(group).alias("group_end"),
    )


def overlap_groups(sessions: DataFrame, chunk_seconds: int = DEFAULT_SCAN_CHUNK_SECONDS) -> DataFrame:
    """Connected groups of overlapping intervals per charger.

    Intervals are merged into runs within day-sized chunks first, then the few runs
    of a charger across chunks, so a busy charger is spread over many tasks.  Each
    interval gets its group's smallest id, earliest start, latest end and number of
    distinct ids.
    """
    members = _runs_in_chunks(sessions, chunk_seconds)
    grouped = members.join(_merged_runs(members), ["charger_id", "_chunk", "_run"])
    # Groups of a charger don't overlap: each has a start of its own.
    sizes = grouped.groupBy("charger_id", "group_start").agg(F.count_distinct("id").alias("group_size"))
    return grouped.join(sizes, ["charger_id", "group_start"]).select(
        *CANDIDATE_COLUMNS, "group_id", "group_start", "group_end", "group_size"
    )


def charger_occupancy_by_day(sessions: DataFrame, chunk_seconds: int = DEFAULT_SCAN_CHUNK_SECONDS) -> DataFrame:
    """Seconds per charger and UTC day covered by at least one session.

    Occupancy groups are disjoint per charger, so each group's span is split
    over the days it touches and the day shares are summed; overlapping
    sessions are counted once.  ``occupancy`` is the share of the day.
    """
    runs = _merged_runs(_runs_in_chunks(sessions, chunk_seconds))
    groups = runs.select("charger_id", "group_id", "group_start", "group_end").distinct()
    first_day = time_bucket(F.col("group_start"), 86400)
    last_day = time_bucket(F.col("group_end"), 86400)
    spread = groups.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    day_start = F.col("_day") * F.lit(86400)
    covered = F.least(F.col("group_end"), day_start + F.lit(86400)) - F.greatest(F.col("group_start"), day_start)
    per_day = spread.withColumn("_covered", F.greatest(covered, F.lit(0))).groupBy("charger_id", "_day").agg(
        F.sum("_covered").alias("occupied_seconds"), F.count(F.lit(1)).alias("n_groups")
    )
    return per_day.select(
        "charger_id",
        F.date_from_unix_date(F.col("_day").cast("int")).alias("day"),
        F.col("occupied_seconds").cast("long"),
        F.col("n_groups").cast("long"),
        (F.col("occupied_seconds") / F.lit(86400.0)).alias("occupancy"),
    )
