"""Writing and reading the tables that jobs publish.

A published table is a catalog table over one version of its rows.  A new version is
written whole to a folder of its own, and only then does the table's location change
to it: readers see the old rows or the new ones, a write that fails changes nothing,
and results that still read an earlier version keep working.

Versions lie in ``<table folder>/_versions``, which Spark leaves out when it reads the
table's folder.  The last ``KEPT_VERSIONS`` that a run of the library writes to a table
stay; those of earlier runs stay until the folder's owner removes them.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.session import folder_tag, shared_dir

KEPT_VERSIONS = 5

# Rows of a few columns up to which one side of a join is sent to every task.
BROADCAST_ROWS = 1_000_000

# Versions that this process has written and not removed, by table folder, oldest first.
_written: dict[str, list[str]] = defaultdict(list)


def new_version() -> int:
    """Number of a version written now, greater than those written before."""
    return time.time_ns()


def write_once(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back.

    Reading the written rows back cuts the lineage: later steps scan them
    instead of recomputing the plan that produced them.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def table_name(path: str) -> str:
    """Catalog name of the table published to ``path``: a database for each parent folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"charging_{folder_tag(parent)}.{re.sub(r'\W', '_', name, flags=re.ASCII)}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Make ``df`` the rows of the table at ``path``, replacing those it had.

    Returns the written version.  ``spark.table(table_name(path))`` reads the table,
    as long as the session's catalog lasts; ``published`` needs no catalog.
    """
    spark, path = df.sparkSession, path.rstrip("/")
    folder = f"{path}/_versions/{new_version()}"
    rows = write_once(df, folder)
    _point_to(spark, table_name(path), path.rpartition("/")[0], folder)
    _written[path].append(folder)
    while len(_written[path]) > KEPT_VERSIONS:
        old = spark._jvm.org.apache.hadoop.fs.Path(_written[path].pop(0))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    return rows


def _point_to(spark: SparkSession, table: str, parent: str, folder: str) -> None:
    """Let a catalog table read ``folder``; only new columns need a new table."""
    database = table.partition(".")[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{_quoted(parent)}'")
    if spark.catalog.tableExists(table):
        if spark.table(table).dtypes == spark.read.parquet(folder).dtypes:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{_quoted(folder)}'")
            return
        spark.sql(f"DROP TABLE {table}")  # its files stay
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{_quoted(folder)}'")


def _quoted(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def published(spark: SparkSession, path: str) -> DataFrame:
    """The latest finished version of the table at ``path``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_versions/*/_SUCCESS")
    finished = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or ()
    versions = [mark.getPath().getParent().toString() for mark in finished]
    if not versions:
        raise FileNotFoundError(f"nothing has been published to {path} yet")
    return spark.read.parquet(max(versions))


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage with a reliable checkpoint in the shared folder.

    Used where a result feeds several steps, or is added to a table that it was
    computed from.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_keys(keys: DataFrame) -> tuple[DataFrame, int]:
    """``keys`` to join with a table of large rows, stored, and how many there are.

    Up to ``BROADCAST_ROWS`` of them go to the table's rows, which then stay where they
    are; only more of them make the join shuffle both sides.
    """
    keys = materialize(keys)
    n = keys.count()
    return (F.broadcast(keys) if n <= BROADCAST_ROWS else keys), n
