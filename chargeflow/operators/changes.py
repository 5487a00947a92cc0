"""Big changes: readings that differ from the previous reading of their series.

A series is the points of one ``(id, phase_id, measure)``; points are ordered
by time, then value (NULL first), then charger id (NULL first).  A point is a
big change when its previous value is non-NULL and
``abs(1 - previous / current) > margin`` in double arithmetic, where division
by zero is NULL: a fall to zero is never a change, a rise from zero always is.
The divisor is the *current* value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.functions import relative_change, time_bucket
from chargeflow.operators.profiles import profile_phases
from chargeflow.plans.storage import stored_keys, write_once
from chargeflow.schemas import CHANGE_COLUMNS, DEFAULT_MARGIN, MEASURES
from chargeflow.session import fresh_work_path

# Series of more points than this are split into time slices when pairing neighbours.
LONG_SERIES = 1_000_000
DEFAULT_SERIES_BUCKET_SECONDS = 3600

POINT_ORDER = ("sensor_time", "var_value", "charger_id")
SERIES_KEYS = ("id", "phase_id", "measure")

_FIRST_BUCKET = -(2**63)


def previous_in_series(
    points: DataFrame,
    series_cols,
    order_cols,
    value_col: str,
    time_col: str,
    bucket_seconds: int | None = DEFAULT_SERIES_BUCKET_SECONDS,
    out_col: str = "previous_value",
    stored: bool = False,
) -> DataFrame:
    """Append the value of the preceding point of each series.

    Points are ordered by ``order_cols`` (all ascending, NULL first; the first
    must be ``time_col``).  Ties on all order columns have equal values, so the
    result does not depend on how they are broken.

    A series of more than ``LONG_SERIES`` points is not sent to a single task.  Its
    points are windowed per time slice of ``bucket_seconds``, and each slice starts
    after the greatest point of the last slice before it that has any.  The result
    equals a plain ``lag`` over the whole series, which ``bucket_seconds=None`` asks for.

    To find long series, the points are read more than once, so they are written to the
    shared folder first; a caller whose points are read from storage anyway passes
    ``stored=True``.
    """
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    if bucket_seconds is not None and not stored:
        points = write_once(points, fresh_work_path(points.sparkSession, "series"))
    if bucket_seconds is None or (sizes := long_series(points, series_cols)).isEmpty():
        return points.withColumn(out_col, F.lag(value_col).over(Window.partitionBy(*series_cols).orderBy(*order)))

    keys, key_cols = _null_safe_keys(points, series_cols)
    # At most one row per LONG_SERIES points.  Broadcast, as a shuffle by series would
    # leave each long one in a single task.
    long = F.broadcast(sizes.select(*key_cols, F.lit(True).alias("_long")))
    time_slice = F.coalesce(time_bucket(F.col(time_col), bucket_seconds), F.lit(_FIRST_BUCKET))
    slices = points.select("*", *key_cols).join(long, keys, "left")
    slices = slices.withColumn("_slice", F.when(F.col("_long"), time_slice).otherwise(_FIRST_BUCKET))
    w = Window.partitionBy(*keys, "_slice").orderBy(*order)
    slices = slices.withColumn("_prev", F.lag(F.struct(F.col(value_col).alias("value"))).over(w))

    last = F.max(F.struct(*(F.col(c).alias(f"_{k}") for k, c in enumerate(order_cols)), F.col(value_col).alias("value")))
    split = points.select("*", *key_cols).join(long, keys, "left_semi")
    ends = split.groupBy(*keys, time_slice.alias("_slice")).agg(last.alias("_end"))  # one row per slice
    before = F.lag("_end.value").over(Window.partitionBy(*keys).orderBy("_slice"))
    joined = slices.join(ends.select(*keys, "_slice", before.alias("_before")), [*keys, "_slice"], "left")
    previous = F.when(F.col("_prev").isNull(), F.col("_before")).otherwise(F.col("_prev.value"))
    return joined.select(*points.columns, previous.alias(out_col))


def long_series(points: DataFrame, series_cols) -> DataFrame:
    """Series with more than ``LONG_SERIES`` points."""
    sizes = points.groupBy(*series_cols).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.where(F.col("_size") > LONG_SERIES).drop("_size")


def _null_safe_keys(df: DataFrame, cols) -> tuple[list[str], list[Column]]:
    """Each key column as a NULL flag plus a NULL-free value, for equi-joins that
    treat NULL as equal to NULL while keeping plain primitive partitioning."""
    names, exprs = [], []
    for i, c in enumerate(cols):
        dtype = df.schema[c].dataType.simpleString()
        fill = F.lit("") if dtype == "string" else F.lit(0).cast(dtype)
        names += [f"_kn{i}", f"_kv{i}"]
        exprs += [F.col(c).isNull().alias(f"_kn{i}"), F.coalesce(F.col(c), fill).alias(f"_kv{i}")]
    return names, exprs


def measure_series(phases: DataFrame, measures=MEASURES) -> DataFrame:
    """The ``series`` of every measure of every profile phase, labelled with ``measure``."""
    labelled = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("series")) for m in measures])
    return phases.select("id", "charger_id", F.col("key").alias("phase_id"), F.inline(labelled))


def all_measure_points(phases: DataFrame, measures=MEASURES) -> DataFrame:
    """Points of every measure at once, labelled with ``measure``.

    Unpivoting before exploding lets all measures share one window shuffle.
    """
    per_measure = measure_series(phases, measures)
    exploded = per_measure.select("id", "charger_id", "phase_id", "measure", F.explode("series").alias("_p"))
    return exploded.select(
        "id",
        "charger_id",
        "phase_id",
        F.col("_p")[0].alias("sensor_time"),
        F.col("_p")[1].alias("var_value"),
        "measure",
    )


def readings_to_points(readings: DataFrame, measures=MEASURES) -> DataFrame:
    """Flat phase readings (``explode_by_phase`` rows) as labelled points."""
    labelled = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("var_value")) for m in measures])
    return readings.select(
        "id",
        "charger_id",
        "phase_id",
        F.col("charger_timestamp").alias("sensor_time"),
        F.inline(labelled),
    ).select("id", "charger_id", "phase_id", "sensor_time", "var_value", "measure")


def previous_value(
    points: DataFrame,
    series_cols=("id", "phase_id"),
    bucket_seconds: int | None = DEFAULT_SERIES_BUCKET_SECONDS,
    stored: bool = False,
) -> DataFrame:
    """Points paired with the preceding value of their series; first points and
    points after a NULL value are dropped.

    See ``previous_in_series`` for ``bucket_seconds`` and ``stored``.
    """
    paired = previous_in_series(points, series_cols, POINT_ORDER, "var_value", "sensor_time", bucket_seconds, stored=stored)
    return paired.where(F.col("previous_value").isNotNull())


def is_big_change(previous: Column, current: Column, margin: float) -> Column:
    """Whether a step from ``previous`` to ``current`` exceeds ``margin`` (NULL-safe)."""
    return F.coalesce(relative_change(previous, current) > F.lit(float(margin)), F.lit(False))


def relative_change_anomalies(paired: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """Paired points whose relative step exceeds ``margin``."""
    return paired.where(
        F.col("previous_value").isNotNull() & is_big_change(F.col("previous_value"), F.col("var_value"), margin)
    )


def changes_from_points(
    points: DataFrame,
    margin: float = DEFAULT_MARGIN,
    bucket_seconds: int | None = DEFAULT_SERIES_BUCKET_SECONDS,
    stored: bool = False,
) -> DataFrame:
    """Big changes of labelled points; all measures share one set of shuffles."""
    paired = previous_value(points, SERIES_KEYS, bucket_seconds, stored)
    return relative_change_anomalies(paired, margin).select(*CHANGE_COLUMNS)


def big_changes_report(
    profiles: DataFrame,
    margin: float = DEFAULT_MARGIN,
    bucket_seconds: int | None = DEFAULT_SERIES_BUCKET_SECONDS,
    stored: bool = False,
) -> DataFrame:
    """The change log of every measure series in the profiles.

    A profile holds its series in order, so neighbours are paired where they lie.  Only
    the points of ids with several profiles, which share their series, are shuffled.

    ``stored`` says that the profiles are read from storage, not computed.
    """
    if not stored:
        profiles = write_once(profiles, fresh_work_path(profiles.sparkSession, "profiles"))
    several = profiles.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    several, n = stored_keys(several.select(F.col("id").alias("_id")))
    if n == 0:
        return changes_within_profiles(profiles, margin)
    same_id = F.col("id").eqNullSafe(F.col("_id"))
    shared = all_measure_points(profile_phases(profiles.join(several, same_id, "left_semi")))
    return changes_within_profiles(profiles.join(several, same_id, "left_anti"), margin).unionByName(
        changes_from_points(shared, margin, bucket_seconds, stored=True)
    )


def changes_within_profiles(profiles: DataFrame, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """The change log of profiles that are the only ones of their ids."""
    steps = F.arrays_zip(F.slice("series", 2, F.size("series")).alias("now"), F.col("series").alias("before"))
    paired = measure_series(profile_phases(profiles)).select(
        "id", "charger_id", "phase_id", "measure", F.explode(steps).alias("_s")
    )
    points = paired.select(
        "id",
        "charger_id",
        "phase_id",
        F.col("_s.now")[0].alias("sensor_time"),
        F.col("_s.now")[1].alias("var_value"),
        F.col("_s.before")[1].alias("previous_value"),
        "measure",
    )
    return relative_change_anomalies(points, margin).select(*CHANGE_COLUMNS)


def changes_from_readings(
    readings: DataFrame,
    margin: float = DEFAULT_MARGIN,
    bucket_seconds: int | None = DEFAULT_SERIES_BUCKET_SECONDS,
    stored: bool = False,
) -> DataFrame:
    """The same change log computed from flat phase readings, with no nested rows.

    No profile row has to hold a whole series.  The readings are stored rather than
    their points, of which there are three times as many.
    """
    if not stored:
        readings = write_once(readings, fresh_work_path(readings.sparkSession, "readings"))
    if bucket_seconds is not None and long_series(readings, ("id", "phase_id")).isEmpty():
        bucket_seconds = None  # so no measure's series is long either
    return changes_from_points(readings_to_points(readings), margin, bucket_seconds, stored=True)
