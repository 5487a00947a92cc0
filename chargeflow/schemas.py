"""Declared schemas and names shared by every module.

Inputs are always read with these schemas; nothing is inferred from the data.
"""

from pyspark.sql import types as T

# The three measures carried by every phase reading, in profile order.
MEASURES = ("temperature", "ac_current_rms", "ac_voltage_rms")

# Columns that identify a profile: one profile per distinct combination.
SESSION_KEYS = ("id", "charger_id", "energy", "start_time", "end_time")

SESSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("charger_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("energy", T.LongType()),
        T.StructField("total_cost", T.DecimalType(38, 18)),
        T.StructField("start_time", T.LongType()),
        T.StructField("end_time", T.LongType()),
    ]
)

PHASE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("temperature", T.LongType()),
        T.StructField("ac_current_rms", T.LongType()),
        T.StructField("ac_voltage_rms", T.LongType()),
    ]
)

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("charger_id", T.LongType()),
        T.StructField("charger_phases", T.ArrayType(PHASE_SCHEMA)),
        T.StructField("charger_timestamp", T.LongType()),
        T.StructField("server_timestamp", T.TimestampType()),
    ]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SERIES_TYPE = T.ArrayType(T.ArrayType(T.LongType()))

# Value of one entry of a profile's charge_profile map, in field order.
PHASE_PROFILE_TYPE = T.StructType(
    [T.StructField(m, SERIES_TYPE) for m in MEASURES]
    + [T.StructField(f"avg_{m}", T.DoubleType()) for m in MEASURES]
    + [T.StructField(f"max_{m}", T.LongType()) for m in MEASURES]
    + [T.StructField(f"min_{m}", T.LongType()) for m in MEASURES]
)

PHASE_PROFILE_FIELDS = tuple(f.name for f in PHASE_PROFILE_TYPE.fields)

STATISTICS = tuple(
    f"{agg}_{m}" for agg in ("avg", "max", "min") for m in MEASURES
)

CHANGE_COLUMNS = (
    "id",
    "charger_id",
    "phase_id",
    "sensor_time",
    "var_value",
    "previous_value",
    "measure",
)

# Default relative step that counts as a big change (10 percent of the current value).
DEFAULT_MARGIN = 0.1
