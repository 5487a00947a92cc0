"""Charging-session analytics on Spark.

Matches charger status reports to the charging sessions they fall in, builds
per-session, per-phase profiles (time series plus average, maximum and minimum of
temperature, current and voltage), logs abrupt changes between consecutive
readings, and summarises chargers.  Every operator is a lazy DataFrame ->
DataFrame transformation made of Spark built-ins, so Catalyst plans and
distributes the work.
"""

__version__ = "0.1.0"
