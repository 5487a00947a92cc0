"""Forecast of the network's load for the week ahead."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeflow.operators.power import LOAD_WINDOW_SECONDS, network_load_curve
from chargeflow.plans.storage import write_once
from chargeflow.session import fresh_work_path

WEEK_SECONDS = 7 * 86400
DAY_SECONDS = 86400

# What the load may follow besides its mean, each as a difference from the one before:
# the usual load at this time of day, the usual load at this time of the week, the level
# of the week before, and the shape of the week before.
PATTERNS = ("day", "week", "level", "shape")


def _patterns(curve: DataFrame, first: int, last: int) -> DataFrame:
    """Each quarter hour from ``first`` to a week after ``last``, with what earlier weeks tell of it.

    Weeks are counted back from ``last``; the week ahead has no ``load``.
    """
    quarters = curve.sparkSession.range(first, last + WEEK_SECONDS + 1, LOAD_WINDOW_SECONDS).toDF("window_start")
    load = F.when(F.col("window_start") <= last, F.coalesce("avg_power", F.lit(0.0)))
    since = F.col("window_start") - (last + LOAD_WINDOW_SECONDS)
    grid = quarters.join(curve, "window_start", "left").select(
        "window_start",
        load.alias("load"),
        F.floor(since / WEEK_SECONDS).alias("week_no"),
        F.pmod(since, F.lit(WEEK_SECONDS)).alias("time_of_week"),
        F.pmod(since, F.lit(DAY_SECONDS)).alias("time_of_day"),
    )

    def earlier(*same: str, weeks: int = Window.unboundedPreceding) -> Column:
        return F.avg("load").over(Window.partitionBy(*same).orderBy("week_no").rangeBetween(weeks, -1))

    # The curve has some 35,000 rows a year, however many chargers there are, so its
    # overall means may be taken in one task.
    grid = grid.withColumn("mean", earlier()).withColumn("last_mean", earlier(weeks=-1))
    grid = grid.withColumn("day_mean", earlier("time_of_day"))
    grid = grid.withColumn("week_mean", earlier("time_of_week")).withColumn("last", earlier("time_of_week", weeks=-1))
    return grid.select(
        "window_start",
        "load",
        "mean",
        (F.col("week_no") - F.min("week_no").over(Window.partitionBy("time_of_week"))).cast("double").alias("weeks_before"),
        (F.col("day_mean") - F.col("mean")).alias("day"),
        (F.col("week_mean") - F.col("day_mean")).alias("week"),
        (F.col("last_mean") - F.col("mean")).alias("level"),
        (F.col("last") - F.col("last_mean") - F.col("week_mean") + F.col("mean")).alias("shape"),
    )


def forecast_load(curve: DataFrame, first: int, last: int) -> DataFrame:
    """Expected load (``predicted_power``) of each quarter hour of the week after ``last``.

    ``curve`` holds ``network_load_curve`` rows; ``first`` and ``last`` are the starts of
    the first and last quarter hour on record, and one without a row has no load.

    The forecast is the mean load plus a share of each of ``PATTERNS``.  The shares are
    those that would have forecast the past weeks best, each from the weeks before it: a
    load that repeats from week to week is forecast by its pattern, one that only
    fluctuates by its mean.  With less than two weeks on record it is the mean.
    """
    rows = write_once(_patterns(curve, first, last), fresh_work_path(curve.sparkSession, "load-patterns"))
    known = VectorAssembler(inputCols=list(PATTERNS), outputCol="patterns").transform(
        rows.dropna(subset=["load", "mean", *PATTERNS])
    )
    shares = [0.0] * len(PATTERNS)
    if not known.isEmpty():
        model = LinearRegression(
            featuresCol="patterns", labelCol="above_mean", weightCol="weeks_before", fitIntercept=False, solver="normal", regParam=1e-6
        )
        shares = model.fit(known.withColumn("above_mean", F.col("load") - F.col("mean"))).coefficients
    expected = F.coalesce("mean", F.lit(0.0))
    for share, pattern in zip(shares, PATTERNS):
        expected = expected + F.coalesce(F.col(pattern), F.lit(0.0)) * float(share)
    ahead = rows.where(F.col("window_start") > last)
    return ahead.select("window_start", F.greatest(expected, F.lit(0.0)).alias("predicted_power"))


def load_forecast(status: DataFrame) -> DataFrame:
    """The network's mean power expected in each quarter hour of the seven days after the last report.

    No reports give no rows.
    """
    first, last = status.agg(F.min("charger_timestamp"), F.max("charger_timestamp")).first()
    if last is None:
        return status.sparkSession.createDataFrame([], "window_start bigint, predicted_power double")
    first, last = (t - t % LOAD_WINDOW_SECONDS for t in (first, last))
    return forecast_load(network_load_curve(status), first, last)
