"""Published tables: one version for readers, whatever runs or fails."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chargeflow.plans import storage


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="chargeflow-publish-"), "it's a table")


def test_a_new_version_replaces_the_rows(spark, path):
    first = storage.publish(spark.range(3), path)
    second = storage.publish(spark.range(5), path)
    table = spark.table(storage.table_name(path))
    assert (first.count(), second.count(), table.count(), storage.published(spark, path).count()) == (3, 5, 5, 5)
    storage.publish(spark.range(0), path)
    assert spark.table(storage.table_name(path)).count() == storage.published(spark, path).count() == 0


def test_a_failed_write_changes_nothing(spark, path):
    storage.publish(spark.range(5), path)
    broken = F.when(F.col("id") < 6, F.col("id")).otherwise(F.raise_error(F.lit("broken")))
    with pytest.raises(Exception, match="broken"):
        storage.publish(spark.range(7).select(broken.alias("id")), path)
    assert spark.table(storage.table_name(path)).count() == storage.published(spark, path).count() == 5


def test_new_columns(spark, path):
    storage.publish(spark.range(2), path)
    storage.publish(spark.range(3).withColumn("name", F.lit("x")), path)
    assert spark.table(storage.table_name(path)).columns == ["id", "name"]


def test_old_versions_go(spark, path):
    results = [storage.publish(spark.range(k), path) for k in range(storage.KEPT_VERSIONS + 2)]
    assert len(os.listdir(os.path.join(path, "_versions"))) == storage.KEPT_VERSIONS
    assert [r.count() for r in results[2:]] == list(range(2, storage.KEPT_VERSIONS + 2))
