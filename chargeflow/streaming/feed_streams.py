"""Streams that apply the raw feeds to session and status tables.

No batch rewrites what another one wrote.  The session table is a log: its first
batch holds the landed rows, and each micro-batch adds the last record of every id
that it brings, in a folder of its own.  Readers take the latest feed record of each id,
else its landed rows.  Status reports are appended by the day of
``charger_timestamp``, with the line they came from, and readers take the latest line
of each id.  So neither a write that fails midway, nor a replayed file, nor an id sent
again changes the table that readers see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from chargeflow.operators import feeds as FD
from chargeflow.plans.storage import materialize
from chargeflow.schemas import FEED_SCHEMA, SESSION_SCHEMA, STATUS_SCHEMA
from chargeflow.sources import json_lines
from chargeflow.streaming import sinks
from chargeflow.streaming.status_streams import FILES_PER_TRIGGER

SESSION_COLUMNS = tuple(f.name for f in SESSION_SCHEMA.fields)
STATUS_COLUMNS = tuple(f.name for f in STATUS_SCHEMA.fields)

def report_day():
    return F.floor(F.col("charger_timestamp") / F.lit(86400)).cast("long")


# The feed line that a streamed row came from; NULL for landed rows.
FEED_LINE = (T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()))
LANDED_BATCH = -1
STORED_SESSION_SCHEMA = T.StructType([*SESSION_SCHEMA.fields, *FEED_LINE])
STORED_STATUS_SCHEMA = T.StructType([*STATUS_SCHEMA.fields, *FEED_LINE, T.StructField("report_day", T.LongType())])


def _landed(rows: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return rows.select(*columns, *(F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_LINE))


def write_session_table(sessions: DataFrame, path: str) -> None:
    """Begin a session table with landed rows, for streamed upserts."""
    sinks.write_batch(_landed(sessions, SESSION_COLUMNS), path, LANDED_BATCH)


def read_session_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows, replaced by the latest feed record of their id."""
    stored = spark.read.schema(STORED_SESSION_SCHEMA).parquet(path)
    landed, fed = (stored.where(F.col("source_file").isNull() == is_landed) for is_landed in (True, False))
    return FD.upsert_sessions(landed.select(*SESSION_COLUMNS), fed)


def write_status_table(status: DataFrame, path: str) -> None:
    """Lay a status table out by report day, for streamed merges."""
    _landed(status, STATUS_COLUMNS).withColumn("report_day", report_day()).write.mode("overwrite").partitionBy(
        "report_day"
    ).parquet(path)


def read_status_table(spark: SparkSession, path: str) -> DataFrame:
    """Landed rows as they are, and one row per id that the feed added."""
    stored = spark.read.schema(STORED_STATUS_SCHEMA).parquet(path)
    landed = stored.where(F.col("source_file").isNull()).select(*STATUS_COLUMNS)
    fed = FD.latest_per_id(stored.where(F.col("source_file").isNotNull()), STATUS_COLUMNS)
    return landed.unionByName(fed.select(*STATUS_COLUMNS))


def feed_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Feed lines landing as parquet files (``source_file``, ``line_no``, ``line``)."""
    return spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source_dir)


def _session_feed_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    parsed = json_lines.parse_session_feed(batch)
    sinks.write_batch(json_lines.quarantine(parsed), quarantine, batch_id)
    columns = (*SESSION_COLUMNS, *(f.name for f in FEED_LINE))
    sinks.write_batch(FD.latest_per_id(json_lines.loadable(parsed), columns), table, batch_id)


def run_session_feed_upsert(
    spark: SparkSession,
    source_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Apply session feed files to the session table as they arrive.

    The record that counts for an id is the one with the greatest
    ``(source_file, line_no)``, so replays and out-of-order files cannot roll a
    session back.  From time to time, begin a new table with what
    ``read_session_table`` returns, since every micro-batch adds files.
    """
    writer = (
        feed_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _session_feed_batch(df, batch_id, table, quarantine))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _status_feed_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table: str, quarantine: str) -> None:
    parsed = json_lines.parse_status_feed(batch)
    sinks.write_batch(json_lines.quarantine(parsed), quarantine, batch_id)
    reports = json_lines.loadable(parsed).select(*STATUS_COLUMNS, *(f.name for f in FEED_LINE))
    landed = spark.read.schema(STORED_STATUS_SCHEMA).parquet(table).where(F.col("source_file").isNull())
    added = reports.join(landed.select("id"), "id", "left_anti").withColumn("report_day", report_day())
    # Checkpointed, so that the append does not read the folder it writes to.
    materialize(added).write.mode("append").partitionBy("report_day").parquet(table)


def run_status_feed_ingest(
    spark: SparkSession,
    source_dir: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Ingest status feed files into the status table, once per report id.

    A report whose id has landed already is skipped.  Of an id that the feed sends
    several times, readers see the last line (see ``read_status_table``).
    """
    writer = (
        feed_stream(spark, source_dir)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: _status_feed_batch(spark, df, batch_id, table, quarantine))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    return sinks.read_log(spark, quarantine, QUARANTINE_SCHEMA).drop("batch")
