"""Sinks for ranking records and job tables.

Folder sinks overwrite only the partitions a run writes (dynamic partition
overwrite), so re-running a window replaces its own output and nothing else.
The topic sink sends with leader acknowledgement, three retries and a 5 ms
linger; Spark fails the write when the producer reports an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import exists, materialize

# Producer settings of the ranking topic: leader acknowledgement, three
# retries, 5 ms linger.
PRODUCER_OPTIONS = {"kafka.acks": "1", "kafka.retries": "3", "kafka.linger.ms": "5"}


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet", compact: bool = False
) -> None:
    """Write ``df`` to ``path``, replacing only the partitions present in ``df``.

    ``compact=True`` first gathers each output partition into one task, so it
    is written as one file; meant for per-window results, whose size is
    bounded by the top-k list, not for tables that grow with the log.
    """
    if compact:
        df = df.repartition(*partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )


def replace_windows(df: DataFrame, path: str, windows: DataFrame, fmt: str = "parquet") -> None:
    """Write per-window rows so that ``path`` holds nothing older for any of ``windows``.

    ``df`` and ``windows`` have a ``window_end``.  A stored window that now has
    no rows is overwritten with an empty file.  Windows outside ``windows`` stay
    as they are.
    """
    spark = df.sparkSession
    df = df.withColumn("window_end_ms", F.unix_millis("window_end"))
    if exists(spark, path):
        stored = spark.read.format(fmt).schema(df.schema).load(path).select("window_end_ms").distinct()
        stale = stored.join(windows.select(F.unix_millis("window_end").alias("window_end_ms")).distinct(), "window_end_ms", "left_semi")
        stale = stale.join(df.select("window_end_ms").distinct(), "window_end_ms", "left_anti")
        nothing = spark.createDataFrame([], df.drop("window_end_ms").schema).coalesce(1)
        for window in stale.collect():  # one number for each emptied window
            nothing.write.mode("overwrite").format(fmt).save(f"{path}/window_end_ms={window.window_end_ms}")
    overwrite_partitions(df, path, ["window_end_ms"], fmt, compact=True)


def read_windows(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """Rows written by :func:`replace_windows`; none when nothing was written."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.format(fmt).schema(schema).load(path)
    return rows.select(*spark.createDataFrame([], schema).columns)


def kafka_options(servers: str, topic: str | None, options: dict | None = None) -> dict:
    """Sink options for the ranking topic; caller options override the defaults."""
    named = {"topic": topic} if topic else {}
    return {**PRODUCER_OPTIONS, **(options or {}), "kafka.bootstrap.servers": servers, **named}


def kafka_writer(records: DataFrame, servers: str, topic: str | None, options: dict | None = None):
    """The configured topic writer for ``key, value, partition`` records; without ``topic``, each names its own."""
    opts = kafka_options(servers, topic, options)
    return records.select("key", "value", "partition", *([] if topic else ["topic"])).write.format("kafka").options(**opts)


def write_rankings(
    records: DataFrame,
    target: str,
    *,
    fmt: str = "parquet",
    topic: str | None = None,
    options: dict | None = None,
    windows: DataFrame | None = None,
) -> None:
    """Send keyed ranking records to a topic or write them to a folder.

    ``fmt="kafka"``: ``target`` lists the bootstrap servers and ``topic``
    names the output topic.  Any file format: ``target`` is a folder, written
    partitioned by window end (``window_end_ms``); rewriting a window replaces
    its partition, so every key is stored once.  ``windows`` names windows that
    the run has computed, so that those without a report lose an older one.
    """
    if fmt == "kafka":
        if not topic:
            raise ValueError("a topic is required for the kafka sink")
        kafka_writer(records, target, topic, options).save()
        return
    records = records.select("key", "value", "partition", "window_end")
    replace_windows(records, target, records if windows is None else windows, fmt)


RECORDS_SCHEMA = "key string, value string, partition int, window_end timestamp"


def read_rankings(spark, target: str, fmt: str = "parquet") -> DataFrame:
    """Records written by :func:`write_rankings` to a folder."""
    return read_windows(spark, target, RECORDS_SCHEMA, fmt)


def correct_rankings(corrections: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Replace, add and remove single records of the folder ``target``.

    ``corrections`` has the columns of the records; a null ``value`` removes
    its key.  Only the windows of the corrections are read and rewritten.
    """
    windows = corrections.select("window_end", F.unix_millis("window_end").alias("window_end_ms")).distinct()
    stored = corrections.sparkSession.read.format(fmt).schema(f"{RECORDS_SCHEMA}, window_end_ms long").load(target)
    kept = stored.join(F.broadcast(windows.select("window_end_ms")), "window_end_ms", "left_semi").join(corrections.select("key"), "key", "left_anti")
    columns = ["key", "value", "partition", "window_end"]
    records = kept.select(*columns).unionByName(corrections.where(F.col("value").isNotNull()).select(*columns))
    write_rankings(materialize(records, "corrected"), target, fmt=fmt, windows=windows)
