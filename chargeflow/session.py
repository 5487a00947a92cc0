"""Session helpers: recommended Spark settings and the shared working folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and aggregates from
# runtime sizes, coalesces small shuffle partitions and splits skewed join
# partitions (a depot charger can send a large share of all reports).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """Create or reuse a session with the recommended settings (UI off)."""
    builder = SparkSession.builder.master(master).appName("chargeflow")
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update({k: str(v) for k, v in extra.items()})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def shared_dir(spark: SparkSession) -> str:
    """Folder that every executor can reach, taken from ``spark.checkpoint.dir``.

    Lineage is cut and intermediate tables are written below it.  On a cluster
    the setting must name shared storage; a missing setting is an error there.
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then also registered as its checkpoint folder.
    """
    current = _configured_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an object store or HDFS folder) before running jobs"
        )
    folder = tempfile.mkdtemp(prefix="chargeflow-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path below the shared folder, for tables a job publishes."""
    return "/".join([shared_dir(spark), "chargeflow", *parts])


def input_tag(data_dir: str) -> str:
    """Stable folder name for the tables published from one input folder.

    The same input always maps to the same folder (so a rerun replaces its
    tables) and different inputs never share one.
    """
    return folder_tag(data_dir if "://" in data_dir else os.path.abspath(data_dir))


def folder_tag(folder: str) -> str:
    """A name for a folder, readable and of its own: letters, digits and underscores."""
    readable = re.sub(r"\W", "_", folder.rstrip("/").rsplit("/", 1)[-1], flags=re.ASCII) or "root"
    return f"{readable}_{hashlib.sha1(folder.encode()).hexdigest()[:10]}".lower()


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder (one per run)."""
    return work_path(spark, "runs", f"{name}-{uuid.uuid4().hex[:12]}")
