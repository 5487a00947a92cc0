"""Big jumps between consecutive readings on the live stream, with bounded state.

A report is late, and dropped, when it reaches the server more than ``lateness``
seconds after its reading time.  Once the server has received a report at time T, no
reading taken before T - ``lateness`` can arrive on time any more: those readings are
settled, and their jumps are final.  The state holds only the reports that are not
settled yet and the last settled value of each series.

Below ``root``, every micro-batch writes its own folder of each table: ``steps`` (settled
readings that jump, and the ends of each day), ``jumps`` (final ones), ``open`` (reports not
settled), ``last`` (readings) and, as its last step, ``clock``.  A batch that is run again
starts from the state of the one before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chargeflow.operators.reading_steps import STEP_ORDER, STEP_SCHEMA, day_marks, jumps_from_marks
from chargeflow.plans.storage import write_once
from chargeflow.schemas import DEFAULT_MARGIN, STATUS_SCHEMA
from chargeflow.session import fresh_work_path
from chargeflow.streaming import sinks
from chargeflow.streaming.status_streams import run_batches, status_stream

LATENESS_SECONDS = 7200

CHANGE_COLUMNS = ("id", "charger_id", "phase_id", "charger_timestamp", "value", "previous_value", "measure")


def _arrival() -> Column:
    return F.unix_micros("server_timestamp")


def on_time(reports: DataFrame, lateness: int = LATENESS_SECONDS) -> DataFrame:
    """Reports that arrived within ``lateness`` seconds, fractions counted; those
    without either time are dropped."""
    return reports.where(_arrival() - F.col("charger_timestamp") * 1_000_000 <= lateness * 1_000_000)


def _state(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, DataFrame, DataFrame]:
    """Latest arrival (microseconds), open reports and last readings after the newest
    batch, or after the newest one earlier than ``before``."""
    clock = sinks.read_log(spark, f"{root}/clock")
    if clock is not None and before is not None:
        clock = clock.where(F.col("batch") < before)
    newest = None if clock is None else clock.orderBy(F.col("batch").desc()).first()
    if newest is None:
        return -(2**62), spark.createDataFrame([], STATUS_SCHEMA), spark.createDataFrame([], STEP_SCHEMA)
    folder = f"batch={newest['batch']}"
    return (
        newest["arrival"],
        spark.read.schema(STATUS_SCHEMA).parquet(f"{root}/open/{folder}"),
        spark.read.schema(STEP_SCHEMA).parquet(f"{root}/last/{folder}"),
    )


def _jumps(marks: DataFrame, last: DataFrame, margin: float) -> DataFrame:
    """Jumps among the readings that ``marks`` were made of, which follow the ``last`` ones."""
    return jumps_from_marks(marks.unionByName(last), margin).select(*CHANGE_COLUMNS)


def _settle_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str, lateness: int, margin: float) -> None:
    arrival, waiting, last = _state(spark, root, before=batch_id)
    latest = batch.agg(F.max(_arrival())).first()[0]
    seen = arrival if latest is None else max(arrival, latest)
    reading_time = F.col("charger_timestamp") * 1_000_000
    # Settled times take no more readings, should arrivals be out of order.
    fresh = on_time(batch, lateness).where(reading_time >= arrival - lateness * 1_000_000)
    reports = waiting.unionByName(fresh)
    is_settled = reading_time < seen - lateness * 1_000_000
    marks = sinks.write_batch(day_marks(reports.where(is_settled), margin), f"{root}/steps", batch_id)
    sinks.write_batch(_jumps(marks, last, margin), f"{root}/jumps", batch_id)
    reading = F.struct(*STEP_ORDER, "day", "now")
    newest = marks.where("is_last").unionByName(last).groupBy("charger_id", "phase_id").agg(F.max(reading).alias("last"))
    # As the last reading of its day; a made-up one before it keeps it from being a first one.
    newest = newest.select("charger_id", "phase_id", "last.*", F.col("last.now").alias("before"), F.lit(True).alias("is_last"))
    sinks.write_batch(newest, f"{root}/last", batch_id)
    sinks.write_batch(reports.where(~is_settled), f"{root}/open", batch_id)
    sinks.write_batch(spark.range(1).select(F.lit(seen).alias("arrival")), f"{root}/clock", batch_id)


def run_bounded_changes(
    spark: SparkSession,
    source_dir: str,
    root: str,
    checkpoint: str,
    lateness: int = LATENESS_SECONDS,
    margin: float = DEFAULT_MARGIN,
    available_now: bool = True,
) -> StreamingQuery:
    """Detect jumps in reports that land in ``source_dir`` in order of arrival.

    Each report id counts once; copies arrive with the same server time.
    """
    writer = status_stream(spark, source_dir).writeStream.foreachBatch(
        lambda batch, batch_id: _settle_batch(batch.sparkSession, batch, batch_id, root, lateness, margin)
    )
    return run_batches(writer, checkpoint, available_now)


def read_bounded_changes(spark: SparkSession, root: str, margin: float = DEFAULT_MARGIN) -> DataFrame:
    """All jumps so far: the final ones, and those among reports that are still open."""
    _, waiting, last = _state(spark, root)
    marks = write_once(day_marks(waiting, margin), fresh_work_path(spark, "open-steps"))
    current = _jumps(marks, last, margin)
    final = sinks.read_log(spark, f"{root}/jumps", current.schema)
    return final.select(*CHANGE_COLUMNS).unionByName(current)
