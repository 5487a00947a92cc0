"""Charger telemetry checks that work on status reports alone.

Most read the reports several times: pass reports that are read from storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.changes import DEFAULT_SERIES_BUCKET_SECONDS, is_big_change, previous_in_series
from chargeflow.operators.quality import dedup_status_reports
from chargeflow.operators.reading_steps import day_marks, jumps_from_marks, step_counts
from chargeflow.plans.storage import stored_keys, write_once
from chargeflow.schemas import MEASURES
from chargeflow.session import fresh_work_path

# Standard deviations from a charger phase's mean that make a reading an outlier.
DEFAULT_Z = 3.0

# Median delay, in seconds either way, beyond which a charger's clock is wrong.
CLOCK_TOLERANCE_SECONDS = 600

# Readings on each side of a shift in a charger phase's temperature, at least.
LEAST_READINGS_AROUND_SHIFT = 50

# Width of the time slices over which its readings are summed.
SHIFT_SLICE_SECONDS = 7 * 86400

# Shares of the squared differences, and temperatures, that count as equal.
EQUAL_SHARE = 1e-9
EQUAL_DEGREES = 1e-9


def reading_gaps(
    reports: DataFrame, threshold_seconds: int, bucket_seconds: int = DEFAULT_SERIES_BUCKET_SECONDS
) -> DataFrame:
    """Stretches longer than ``threshold_seconds`` without a report, per charger.

    ``reports`` holds one row per report id.  Reports of a charger are ordered
    by ``charger_timestamp`` then id and each is paired with its predecessor;
    a busy charger's sequence is split into time slices.
    """
    points = reports.select(
        "charger_id", "charger_timestamp", "id", F.struct("charger_timestamp", "id").alias("_this")
    )
    paired = previous_in_series(
        points, ["charger_id"], ["charger_timestamp", "id"], "_this", "charger_timestamp", bucket_seconds, "_prev", stored=True
    )
    gap = F.col("charger_timestamp") - F.col("_prev.charger_timestamp")
    return paired.where(F.col("_prev").isNotNull() & (gap > F.lit(threshold_seconds))).select(
        "charger_id",
        F.col("_prev.charger_timestamp").alias("gap_start"),
        F.col("charger_timestamp").alias("gap_end"),
        gap.alias("gap_seconds"),
        F.col("_prev.id").alias("first_id"),
        F.col("id").alias("next_id"),
    )


def report_values(reports: DataFrame) -> DataFrame:
    """One row per phase element and measure of each report."""
    labelled = F.array(
        *[F.struct(F.lit(m).alias("measure"), F.col(f"_p.{m}").alias("value")) for m in MEASURES]
    )
    elements = reports.select("id", "charger_id", "charger_timestamp", F.explode("charger_phases").alias("_p"))
    return elements.select(
        "id", "charger_id", F.col("_p.id").alias("phase_id"), "charger_timestamp", F.inline(labelled)
    )


def reading_zscore_outliers(reports: DataFrame, z: float = DEFAULT_Z) -> DataFrame:
    """Readings more than ``z`` population standard deviations from the mean
    of their charger, phase and measure.

    The per-group mean and deviation come from a partial aggregation and go to the
    readings, which are not shuffled.
    """
    values = report_values(reports.where(F.col("charger_id").isNotNull()))
    usual, _ = stored_keys(_usual_values(values))
    return _outliers(values, usual, z).select(
        "id", "charger_id", "phase_id", "measure", "charger_timestamp", "value", "mean", "deviation"
    )


def _usual_values(values: DataFrame) -> DataFrame:
    keys = ["charger_id", "phase_id", "measure"]
    return (
        values.groupBy(*keys)
        .agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
        .where(F.col("deviation") > 0)
        .select(*[F.col(k).alias(f"_s_{k}") for k in keys], "mean", "deviation")
    )


def _outliers(values: DataFrame, usual: DataFrame, z: float) -> DataFrame:
    cond = [F.col(k).eqNullSafe(F.col(f"_s_{k}")) for k in ("charger_id", "phase_id", "measure")]
    joined = values.where(F.col("value").isNotNull()).join(usual, cond, "inner")
    return joined.where(F.abs(F.col("value") - F.col("mean")) > F.lit(z) * F.col("deviation"))


def _outlier_counts(reports: DataFrame, z: float) -> DataFrame:
    """Number of ``reading_zscore_outliers`` per charger.  Equal values are counted before
    they are joined, so readings are not shuffled one by one."""
    values = report_values(reports.where(F.col("charger_id").isNotNull()))
    equal = values.groupBy("charger_id", "phase_id", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    return _outliers(equal, _usual_values(values), z).groupBy("charger_id").agg(F.sum("n").alias("n_outliers"))


def reading_changes(reports: DataFrame, margin: float = 0.1) -> DataFrame:
    """Big jumps between consecutive readings of each charger phase and measure.

    Each report id counts once.  Within a charger, phase and measure, readings are
    ordered by time, report id, then value (NULL first); a reading is output when its
    predecessor is non-NULL and the relative step exceeds ``margin``.
    """
    marks = write_once(day_marks(reports, margin), fresh_work_path(reports.sparkSession, "reading-steps"))
    return jumps_from_marks(marks, margin)


def charger_health(
    reports: DataFrame,
    gap_seconds: int = 3600,
    late_seconds: int = 600,
    z: float = DEFAULT_Z,
    margin: float = 0.1,
) -> DataFrame:
    """One row per charger summarising its telemetry faults.

    ``reports`` holds one row per report id.  Columns: ``n_reports``;
    ``n_gaps`` and ``longest_gap`` (outages longer than ``gap_seconds``);
    ``n_late`` (server received the report more than ``late_seconds`` after
    its reading time); ``n_clock_ahead`` (reading time after server time, in
    whole seconds); ``n_outliers`` (readings beyond ``z`` deviations of their
    phase and measure); ``n_jumps`` and ``jump_rate`` (consecutive readings
    differing by more than ``margin``, over compared readings).  Each part is
    a per-charger aggregate; the parts are joined on the charger.
    """
    delay = F.unix_micros("server_timestamp") / F.lit(1_000_000.0) - F.col("charger_timestamp")
    base = reports.groupBy("charger_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.sum((delay > F.lit(late_seconds)).cast("long")).alias("n_late"),
        F.sum((F.col("charger_timestamp") > F.unix_seconds("server_timestamp")).cast("long")).alias("n_clock_ahead"),
    )
    gaps = reading_gaps(reports, gap_seconds).groupBy("charger_id").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.max("gap_seconds").alias("longest_gap")
    )
    outliers = _outlier_counts(reports, z)
    jumps = step_counts(reports, margin)
    out = base
    for i, part in enumerate((gaps, outliers, jumps)):
        key = f"_charger_{i}"
        part = part.withColumnRenamed("charger_id", key)
        out = out.join(part, F.col("charger_id").eqNullSafe(F.col(key)), "left").drop(key)
    return out.select(
        "charger_id",
        F.col("n_reports").cast("long"),
        F.coalesce("n_gaps", F.lit(0)).cast("long").alias("n_gaps"),
        "longest_gap",
        F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late"),
        F.coalesce("n_clock_ahead", F.lit(0)).cast("long").alias("n_clock_ahead"),
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"),
        F.coalesce("n_jumps", F.lit(0)).cast("long").alias("n_jumps"),
        (F.col("n_jumps") / F.col("n_compared")).alias("jump_rate"),
    )


def correct_charger_clocks(status: DataFrame, tolerance_seconds: int = CLOCK_TOLERANCE_SECONDS) -> DataFrame:
    """Every status row with its charger's ``clock_offset`` and its ``corrected_timestamp``.

    The offset is the exact (lower) median of the whole seconds from reading to
    arrival, each report id counted once: a few late uploads do not move it, a wrong
    clock does.  Reading times are shifted by the offset only where it exceeds
    ``tolerance_seconds`` either way.  The median comes from counts per delay, so a
    busy charger's reports are never gathered.
    """
    delay = F.unix_seconds("server_timestamp") - F.col("charger_timestamp")
    delays = status.select("id", "charger_id", delay.alias("delay")).where(F.col("delay").isNotNull()).dropDuplicates(["id"])
    counts = delays.groupBy("charger_id", "delay").agg(F.count(F.lit(1)).alias("n"))
    charger = Window.partitionBy("charger_id")
    up_to = F.sum("n").over(charger.orderBy("delay"))
    middle = counts.withColumn("reached", up_to * 2 >= F.sum("n").over(charger)).where("reached")
    offsets = middle.groupBy(F.col("charger_id").alias("_charger")).agg(F.min("delay").alias("clock_offset"))
    wrong = F.abs("clock_offset") > tolerance_seconds
    shift = F.when(wrong, F.col("clock_offset")).otherwise(0)
    joined = status.join(offsets, F.col("charger_id").eqNullSafe(F.col("_charger")), "left").drop("_charger")
    return joined.withColumn("corrected_timestamp", F.col("charger_timestamp") + shift)


def _loaded_temperatures(status: DataFrame) -> DataFrame:
    """Phase readings with both a temperature and a current; each report id counts once."""
    measured = F.filter("charger_phases", lambda p: p["temperature"].isNotNull() & p["ac_current_rms"].isNotNull())
    reports = status.select("id", "charger_id", "charger_timestamp", measured.alias("phases"))
    reports = dedup_status_reports(reports.where(F.size("phases") > 0))
    return reports.select("charger_id", "charger_timestamp", F.inline("phases").alias("phase_id", *MEASURES))


def temperature_against_load(status: DataFrame) -> DataFrame:
    """Each charger phase's mean temperature beside the usual one at the same currents.

    The usual temperature at a current is the mean over all chargers' readings at
    exactly that current; ``expected_temperature`` is its mean over the phase's own
    readings.  Each report id counts once.  Readings are summed per charger, phase and
    current before anything is joined.
    """
    readings = _loaded_temperatures(status)
    loads = readings.groupBy("charger_id", "phase_id", "ac_current_rms").agg(
        F.count(F.lit(1)).alias("n"), F.sum("temperature").alias("total")
    )
    usual = loads.groupBy("ac_current_rms").agg((F.sum("total") / F.sum("n")).alias("usual"))
    return loads.join(usual, "ac_current_rms").groupBy("charger_id", "phase_id").agg(
        F.sum("n").alias("n_readings"),
        (F.sum("total") / F.sum("n")).alias("avg_temperature"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("expected_temperature"),
    )


def overheating_onset(status: DataFrame, least_readings: int = LEAST_READINGS_AROUND_SHIFT) -> DataFrame:
    """The moment from which each charger phase runs hotter, or cooler, for its load than before.

    A reading's excess is its temperature less the usual one at its current, as in
    ``temperature_against_load``.  The moment splits a phase's readings, at least
    ``least_readings`` on each side, so that the excesses differ least from their side's
    mean; ``explained`` is the share of their squared differences that the split
    removes, NULL if all are equal.  The earliest of equally good moments counts.

    Sums up to each moment are taken within slices of a week and then over the weeks'
    totals, so the readings of a busy charger are spread over several tasks.
    """
    readings = _loaded_temperatures(status)
    readings = write_once(readings, fresh_work_path(status.sparkSession, "loaded-temperatures"))
    # Few currents have most of the readings, which therefore must not be shuffled by current.
    usual, _ = stored_keys(readings.groupBy("ac_current_rms").agg(F.avg("temperature").alias("usual")))
    excess = readings.join(usual, "ac_current_rms").withColumn("excess", F.col("temperature") - F.col("usual"))
    # A phase without id is a group too; the flag lets it be joined by plain equality.
    group = ["charger_id", "phase", "unnamed"]
    excess = excess.withColumn("phase", F.coalesce("phase_id", F.lit(0))).withColumn("unnamed", F.col("phase_id").isNull())
    sums = [F.count("excess").alias("n"), F.sum("excess").alias("total")]
    week = [*group, "week"]
    excess = excess.withColumn("week", time_bucket(F.col("charger_timestamp"), SHIFT_SLICE_SECONDS))
    # Partitions are not merged, as each of their tasks holds or sorts what it gets.
    partitions = int(status.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    seconds = excess.repartition(partitions, *week).groupBy(*week, "charger_timestamp").agg(
        *sums, F.sum(F.col("excess") ** 2).alias("squares"), F.min("excess").alias("low"), F.max("excess").alias("high")
    )
    seconds = write_once(seconds, fresh_work_path(status.sparkSession, "excess-temperatures"))

    def before(column: str, within: list[str], order: str) -> Column:
        rows = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    weeks = seconds.groupBy(*group, "week").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    weeks, _ = stored_keys(
        weeks.select(*week, before("n", group, "week").alias("n_0"), before("total", group, "week").alias("total_0"))
    )
    whole, _ = stored_keys(
        seconds.groupBy(*group).agg(
            F.sum("n").alias("n_all"),
            F.sum("total").alias("total_all"),
            F.sum("squares").alias("squares_all"),
            (F.max("high") - F.min("low") > EQUAL_DEGREES).alias("varies"),
        )
    )
    dealt = seconds.select(*week, "charger_timestamp", "n", "total").repartition(partitions, *week)
    n_before = F.col("n_0") + before("n", week, "charger_timestamp")
    total_before = F.col("total_0") + before("total", week, "charger_timestamp")
    splits = (
        dealt.join(weeks, week)
        .select(*group, "charger_timestamp", n_before.alias("n_before"), total_before.alias("total_before"))
        .join(whole, group)
        .withColumn("n_after", F.col("n_all") - F.col("n_before"))
        .where((F.col("n_before") >= least_readings) & (F.col("n_after") >= least_readings))
        .withColumn("excess_before", F.col("total_before") / F.col("n_before"))
        .withColumn("excess_after", (F.col("total_all") - F.col("total_before")) / F.col("n_after"))
        .withColumn("unsplit", F.col("squares_all") - F.col("total_all") ** 2 / F.col("n_all"))
    )
    apart = (F.col("excess_before") - F.col("excess_after")) ** 2
    removed = F.when(F.col("varies"), F.col("n_before") * F.col("n_after") / F.col("n_all") * apart / F.col("unsplit"))
    splits = splits.withColumn("explained", removed)
    best = splits.groupBy(*group).agg(F.max("explained").alias("best"))
    good = F.col("explained").isNull() | (F.col("explained") >= F.col("best") - EQUAL_SHARE)
    columns = ["excess_before", "excess_after", "n_before", "n_after", "explained"]
    first = F.min(F.struct(F.col("charger_timestamp").alias("shift_time"), *columns)).alias("first")
    best, _ = stored_keys(best)
    chosen = splits.join(best, group).where(good).groupBy(*group).agg(first)
    phase_id = F.when(~F.col("unnamed"), F.col("phase")).alias("phase_id")
    return chosen.select("charger_id", phase_id, "first.*")
