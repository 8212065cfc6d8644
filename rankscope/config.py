"""Job parameters and session-level settings."""

from __future__ import annotations

import dataclasses
import os
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from rankscope.functions.replies import LAYOUT, ReplyLayout

# Folders that materialize has written for the call of materialize_only in progress.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Search-parameter tokens a first-page query search must carry.
SEARCH_TOKENS = ("a=query", "combine=fieldcheck", "start=1")
# The same markers as plain substrings, as the earlier publisher tested them.
SEARCH_SUBSTRINGS = ("combine=fieldcheck", "&start=1", "a=query")


@dataclass(frozen=True)
class RankingConfig:
    """Parameters of the ranking job; the defaults are the production values.

    ``match``           "token" (whole parameter tokens) or "substring" (literal).
    ``marker``          where the query text starts inside a log line.
    ``trim``            length of the fixed trailer dropped after decoding.
    ``window``/``slide`` sliding event-time windows, aligned to the UTC epoch.
    ``watermark``       how late a record may arrive in the streaming job.
    ``k``               queries kept per window.
    ``max_results``     result limit written into the replayed request.
    ``keep_old_limit``  keep the stranded old limit, as the earlier publisher did.
    ``fill_hits``       a hit without a name or collection takes the one before it.
    ``matrix_mode``     "count" (real counts) or "presence" (every cell is 1).
    ``partitions``      partition count of the output topic.
    ``on_error``        "skip" failed service calls, or "fail" the whole window.
    ``reply_layout``    element names and success value of the service's replies.
    """

    match: str = "token"
    marker: str = "a=query"
    trim: int = 14
    window: str = "12 hours"
    slide: str = "6 hours"
    watermark: str = "10 minutes"
    k: int = 10
    max_results: int = 5
    keep_old_limit: bool = False
    fill_hits: bool = False
    matrix_mode: str = "count"
    partitions: int = 3
    on_error: str = "skip"
    tokens: tuple = field(default=SEARCH_TOKENS)
    substrings: tuple = field(default=SEARCH_SUBSTRINGS)
    reply_layout: ReplyLayout = field(default=LAYOUT)

    def literal(self) -> "RankingConfig":
        """The earlier publisher's literal choices, to compare with its reports."""
        return dataclasses.replace(
            self, match="substring", keep_old_limit=True, fill_hits=True, matrix_mode="presence"
        )

    def strict(self) -> "RankingConfig":
        """Abort a window whose replay contains a failed service call."""
        return dataclasses.replace(self, on_error="fail")


DEFAULT = RankingConfig()


def duration_micros(duration: str) -> int:
    """Microseconds of an interval string such as ``"6 hours"``."""
    n, unit = duration.split()
    unit = unit.rstrip("s").lower()
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}[unit]
    return int(float(n) * seconds * 1_000_000)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below this folder, so it must be
    visible to every executor.  Raises when the session names none.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; jobs that keep state need a shared folder"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark can read."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def materialize(df, purpose: str):
    """Write ``df`` below the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but in a single pass: an eager
    checkpoint of an unpersisted plan computes it once to count and again to
    save.  Used for small intermediate results that feed several outputs.
    The shuffle files behind the table are deleted as soon as it is written;
    otherwise they stay until the driver happens to collect garbage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    if _written.get() is not None:
        _written.get().append(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_only(build: Callable[[], DataFrame], purpose: str) -> DataFrame:
    """``materialize`` of what ``build`` returns; the tables that it materialized on the way are deleted.

    For jobs of many steps, whose intermediate tables together are larger than
    their result.  Nothing is deleted when a step fails.
    """
    outer, made = _written.get(), []
    _written.set(made)
    try:
        result = materialize(build(), purpose)
    finally:
        _written.set(outer)
    spark, kept = result.sparkSession, made.pop()
    for path in made:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if outer is not None:
        outer.append(kept)
    return result
