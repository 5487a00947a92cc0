"""When each plugged-in car should charge, so that the network's load is even."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.functions import time_bucket
from chargeflow.operators.power import LOAD_WINDOW_SECONDS
from chargeflow.plans.storage import write_once
from chargeflow.schemas import SESSION_KEYS
from chargeflow.session import fresh_work_path

# Watts that a car may draw, unless its session needs more throughout.
MAX_POWER = 22000.0

# Share by which the sum of squared loads may exceed the least possible one.
TOLERANCE = 0.005

# Sessions that start within one such span are planned together, in groups of this size.
# A group should look like the whole network; much smaller ones need many more rounds.
SPAN_SECONDS = 7 * 86400
GROUP_SESSIONS = 4000

# Times that a group goes over its sessions before all groups exchange their loads.
SWEEPS = 10

_STATE = "group bigint, session bigint, window_start bigint, most double, energy double, planned double, saving double"


def _fill(price: np.ndarray, weight: np.ndarray, most: np.ndarray, energy: float) -> np.ndarray:
    """Spread ``energy`` so that ``price + weight * amount`` is level wherever ``most`` allows."""
    if len(price) == 1:
        return np.array([energy])
    levels = np.concatenate([price, price + weight * most])
    order = np.argsort(levels)
    levels = levels[order]
    slopes = np.cumsum(np.concatenate([1 / weight, -1 / weight])[order])
    filled = np.concatenate([[0.0], np.cumsum(slopes[:-1] * np.diff(levels))])
    amounts = np.clip((np.interp(energy, filled, levels) - price) / weight, 0, most)
    return amounts * (energy / amounts.sum())


def _cheapest(load: np.ndarray, most: np.ndarray, energy: float) -> float:
    """The least sum of load times amount for which ``energy`` can be had."""
    order = np.argsort(load)
    before = np.cumsum(most[order]) - most[order]
    return float(load[order] @ np.clip(energy - before, 0, most[order]))


def _replan(rows: pd.DataFrame) -> pd.DataFrame:
    """Plan a group's sessions anew, one after another, given the loads of all groups.

    All groups do so at once.  Each counts its own changes once for every group in the
    quarter hour, so together they never raise the sum of squared loads.  ``saving``
    bounds how much of that sum the plan before this one was above the least possible.
    """
    rows = rows.sort_values(["session", "window_start"], ignore_index=True)
    _, at, where = np.unique(rows["window_start"], return_index=True, return_inverse=True)
    load, groups = rows["load"].to_numpy()[at], rows["groups"].to_numpy(float)[at]
    most, planned = rows["most"].to_numpy(), rows["planned"].to_numpy().copy()
    begins = np.flatnonzero(np.diff(rows["session"].to_numpy(), prepend=-1))
    spans = [slice(a, b) for a, b in zip(begins, [*begins[1:], len(rows)])]
    energies = rows["energy"].to_numpy()[begins]

    saving = np.zeros(len(rows))
    for span, energy in zip(spans, energies):
        own = load[where[span]]
        saving[span.start] = 2 * (own @ planned[span] - _cheapest(own, most[span], energy))
    price = load.copy()
    for _ in range(SWEEPS):
        for span, energy in zip(spans, energies):
            own = where[span]
            weight = groups[own]
            others = price[own] - weight * planned[span]
            planned[span] = _fill(others, weight, most[span], energy)
            price[own] = others + weight * planned[span]
    return rows.assign(planned=planned, saving=saving).drop(columns=["load", "groups"])


def smart_charging_plan(
    sessions: DataFrame, max_power: float = MAX_POWER, tolerance: float = TOLERANCE, group_sessions: int = GROUP_SESSIONS
) -> DataFrame:
    """Energy (``planned_energy``, Wh) that each session should get in each quarter hour it touches.

    Each distinct session with energy and a positive length gets its energy within its
    own time, at no more than ``max_power`` watts or, if that is larger, its mean power.
    The sum of the squared loads of all quarter hours, which is least when the load is
    as even as it can be, is at most ``tolerance`` above its least possible value.

    Sessions are dealt into groups of about ``group_sessions``, each planned in one task.  Between
    rounds the groups' loads are added up per quarter hour, until the bound holds.
    """
    spark = sessions.sparkSession
    usable = sessions.select(*SESSION_KEYS).where("energy > 0 AND end_time > start_time").distinct()
    usable = write_once(usable.withColumn("session", F.monotonically_increasing_id()), fresh_work_path(spark, "sessions-to-plan"))
    span = time_bucket(F.col("start_time"), SPAN_SECONDS).alias("span")
    parts = usable.groupBy(span).agg(F.ceil(F.count(F.lit(1)) / group_sessions).alias("parts"))
    dealt = usable.select("*", span).join(parts, "span")
    group = F.xxhash64("span", F.pmod(F.xxhash64("session"), F.col("parts")))

    width = LOAD_WINDOW_SECONDS
    first, last = (time_bucket(second, width) * width for second in (F.col("start_time"), F.col("end_time") - 1))
    rows = dealt.withColumn("group", group).withColumn("window_start", F.explode(F.sequence(first, last, F.lit(width).cast("long"))))
    seconds = F.least("end_time", F.col("window_start") + width) - F.greatest("start_time", "window_start")
    mean_power = F.col("energy") * 3600 / (F.col("end_time") - F.col("start_time"))
    rows = rows.select(
        "group",
        "session",
        "window_start",
        (F.greatest(F.lit(float(max_power)), mean_power) * seconds / 3600).alias("most"),
        F.col("energy").cast("double").alias("energy"),
        (mean_power * seconds / 3600).alias("planned"),
        F.lit(0.0).alias("saving"),
    )
    rows = write_once(rows, fresh_work_path(spark, "charging-plan"))
    while True:
        by_group = rows.groupBy("group", "window_start").agg(F.sum("planned").alias("load"))
        loads = by_group.groupBy("window_start").agg(F.sum("load").alias("load"), F.count(F.lit(1)).alias("groups"))
        loads = write_once(loads, fresh_work_path(spark, "planned-loads"))
        replanned = rows.join(loads, "window_start").groupBy("group").applyInPandas(_replan, _STATE)
        rows = write_once(replanned, fresh_work_path(spark, "charging-plan"))
        squares = loads.agg(F.sum(F.col("load") ** 2)).first()[0]
        saving = rows.agg(F.sum("saving")).first()[0]
        # The bound is that of the plan before, which the new one is no worse than.
        if squares is None or saving <= tolerance * (squares - saving):
            break
    plan = rows.select("session", "window_start", F.col("planned").alias("planned_energy"))
    return plan.join(usable, "session").select(*SESSION_KEYS, "window_start", "planned_energy")
