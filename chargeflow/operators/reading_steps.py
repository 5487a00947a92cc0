"""Steps from one reading of a charger phase to the next, over any number of reports.

Reports are dealt out once, as they are, by charger and day; only then are their
phases unfolded and neighbours paired.  What is left of a day are the readings that
jump and the ends of each phase's readings, which are few.  The first reading of a
day then follows the last one of the phase's latest day before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.changes import is_big_change
from chargeflow.schemas import MEASURES

DAY_SECONDS = 86400

# Order of a phase's readings; ``place`` is that in the report.
STEP_ORDER = ("charger_timestamp", "id", "place")

STEP_SCHEMA = (
    "charger_id long, day long, phase_id long, charger_timestamp long, id long, place int, "
    + ", ".join(f"{name} struct<{', '.join(f'{m}: bigint' for m in MEASURES)}>" for name in ("now", "before"))
    + ", is_last boolean"
)


def reading_day() -> Column:
    return time_bucket(F.col("charger_timestamp"), DAY_SECONDS)


def _in_value_order(phases: str) -> Column:
    """The phase elements of a report, such that a phase's repeated elements rise in every
    measure (NULL first).  Each measure is a series of its own, so values may change places."""
    ids = F.array_distinct(F.transform(phases, lambda p: p["id"]))

    def elements(phase: Column) -> Column:
        own = F.filter(phases, lambda p: p["id"].eqNullSafe(phase))
        values = [F.sort_array(F.transform(own, lambda p: p[m])).alias(m) for m in MEASURES]
        return F.transform(
            F.arrays_zip(*values), lambda v: F.struct(phase.alias("id"), *[v[m].alias(m) for m in MEASURES])
        )

    return F.when(F.size(ids) == F.size(phases), F.col(phases)).otherwise(F.flatten(F.transform(ids, elements)))


def steps_within_days(reports: DataFrame) -> DataFrame:
    """Every phase reading (``now``) with the one ``before`` it on the same day, NULL for
    the first, and whether it ``is_last``.  Copies of a report count once."""
    dealt = reports.select("id", "charger_id", "charger_timestamp", "charger_phases", reading_day().alias("day"))
    dealt = dealt.repartition("charger_id", "day").dropDuplicates(["charger_id", "day", "id"])
    phases = dealt.select(
        "charger_id", "day", "charger_timestamp", "id", F.posexplode(_in_value_order("charger_phases")).alias("place", "_p")
    )
    now = F.struct(*[F.col(f"_p.{m}").alias(m) for m in MEASURES])
    readings = phases.select("charger_id", "day", F.col("_p.id").alias("phase_id"), *STEP_ORDER, now.alias("now"))
    phase_day = Window.partitionBy("charger_id", "day", "phase_id").orderBy(*[F.col(c).asc_nulls_first() for c in STEP_ORDER])
    return readings.select(
        "*", F.lag("now").over(phase_day).alias("before"), F.lead(F.lit(True)).over(phase_day).isNull().alias("is_last")
    )


def _jumps(measure: str, margin: float) -> Column:
    return is_big_change(F.col(f"before.{measure}"), F.col(f"now.{measure}"), margin)


def day_marks(reports: DataFrame, margin: float) -> DataFrame:
    """The readings that jump from the one before on the same day, and each day's ends."""
    jumps = _jumps(MEASURES[0], margin)
    for m in MEASURES[1:]:
        jumps = jumps | _jumps(m, margin)
    return steps_within_days(reports).where(F.col("before").isNull() | F.col("is_last") | jumps)


def steps_between_days(marks: DataFrame) -> DataFrame:
    """The first reading of each phase's days, with the last one ``before`` that day."""
    ends = marks.where(F.col("before").isNull() | F.col("is_last"))
    phase = Window.partitionBy("charger_id", "phase_id").orderBy(*[F.col(c).asc_nulls_first() for c in STEP_ORDER])
    follows = ends.withColumn("_before", F.lag("now").over(phase)).where(F.col("before").isNull())
    return follows.withColumn("before", F.col("_before")).drop("_before")


def jumps_from_marks(marks: DataFrame, margin: float) -> DataFrame:
    """All jumps, one row per reading and measure, from stored ``day_marks``."""
    steps = marks.where(F.col("before").isNotNull()).unionByName(steps_between_days(marks))
    values = F.array(
        *[
            F.struct(F.col(f"now.{m}").alias("value"), F.col(f"before.{m}").alias("previous_value"), F.lit(m).alias("measure"))
            for m in MEASURES
        ]
    )
    rows = steps.select("id", "charger_id", "phase_id", "charger_timestamp", F.inline(values))
    return rows.where(F.col("previous_value").isNotNull() & is_big_change(F.col("previous_value"), F.col("value"), margin))


def step_counts(reports: DataFrame, margin: float) -> DataFrame:
    """Per charger, how many values could be compared with the one before (``n_compared``)
    and how many of them jump (``n_jumps``); chargers without any are left out."""
    compared = sum((F.col(f"before.{m}").isNotNull().cast("long") for m in MEASURES), F.lit(0))
    jumps = sum((_jumps(m, margin).cast("long") for m in MEASURES), F.lit(0))
    order = F.struct(*STEP_ORDER)
    days = steps_within_days(reports).groupBy("charger_id", "phase_id", "day").agg(
        F.sum(compared).alias("_compared"), F.sum(jumps).alias("_jumps"),
        F.min_by("now", order).alias("now"), F.max_by("now", order).alias("last"),
    )
    phase = Window.partitionBy("charger_id", "phase_id").orderBy(F.col("day").asc_nulls_first())
    days = days.withColumn("before", F.lag("last").over(phase))
    counts = days.groupBy("charger_id").agg(
        F.sum(F.col("_compared") + compared).alias("n_compared"), F.sum(F.col("_jumps") + jumps).alias("n_jumps")
    )
    return counts.where(F.col("n_compared") > 0)
