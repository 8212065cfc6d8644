"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from rankscope.config import SHUFFLE_CLEANUP, materialize


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_shuffle_files_go_once_the_table_is_written(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(100_000).groupBy((F.col("id") % 30_000).alias("k")).count()
    table = materialize(counts.join(counts.withColumnRenamed("count", "n"), "k"), "counts")
    until = time.monotonic() + 20
    while _shuffle_files(spark) - before and time.monotonic() < until:  # Spark deletes them in the background
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert table.count() == 30_000 and spark.conf.get(SHUFFLE_CLEANUP) == setting
