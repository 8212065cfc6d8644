"""Declared-schema readers for the message topic, its exports and the replies."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.schemas import MESSAGES, SEARCH_REPLIES

# Columns of Spark's Kafka source and the names the library uses for them.
_KAFKA_COLUMNS = [
    ("topic", "topic"),
    ("partition", "topic_partition"),
    ("offset", "record_offset"),
    ("timestamp", "record_ts"),
    ("timestampType", "ts_type"),
    ("key", "msg_key"),
    ("value", "msg_value"),
]


def _file_reader(spark: SparkSession, path: str, schema, streaming: bool, fmt: str):
    """Reader for one table stored as a file or a folder.

    A stream reads folders only, so a single file is read as its folder with a
    glob filter on the file name.
    """
    if not streaming:
        return spark.read.format(fmt).schema(schema), path
    reader = spark.readStream.format(fmt).schema(schema)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path) or "."
    return reader, path


def read_log_stream(
    spark: SparkSession,
    source: str,
    *,
    fmt: str = "parquet",
    topics: Sequence[str] | None = None,
    streaming: bool = False,
    options: dict | None = None,
) -> DataFrame:
    """Read raw search-log records with the message schema declared.

    ``fmt="kafka"`` subscribes to ``topics`` on the servers named in
    ``options`` (``kafka.bootstrap.servers`` and friends); any file format
    reads an export of the topic at ``source``.  Several topics are read
    together; for exports ``topics`` selects among them.  Timestamps are UTC
    instants.  One row per stored record, repeats included.
    """
    options = dict(options or {})
    if fmt == "kafka":
        if not topics:
            raise ValueError("a topic list is required for the kafka source")
        reader = spark.readStream if streaming else spark.read
        raw = reader.format("kafka").option("subscribe", ",".join(topics)).options(**options).load()
        return raw.select(
            *[F.col(src).cast(MESSAGES[dst].dataType).alias(dst) for src, dst in _KAFKA_COLUMNS]
        )
    reader, path = _file_reader(spark, source, MESSAGES, streaming, fmt)
    df = reader.options(**options).load(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def read_search_replies(spark: SparkSession, source: str, *, fmt: str = "parquet") -> DataFrame:
    """Recorded replies of the search service with their declared schema."""
    return spark.read.format(fmt).schema(SEARCH_REPLIES).load(source)


class Tables:
    """The three input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def request_log(self, streaming: bool = False) -> DataFrame:
        return read_log_stream(self.spark, self.path("request_log"), streaming=streaming)

    def search_replies(self) -> DataFrame:
        return read_search_replies(self.spark, self.path("search_replies"))

    def published_reports(self) -> DataFrame:
        return read_log_stream(self.spark, self.path("published_reports"))
