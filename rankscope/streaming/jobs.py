"""Structured Streaming forms of the ingest, popularity and ranking jobs.

The stream runs the same column expressions as the batch jobs.  Sliding
window counts are a watermarked streaming aggregate in append mode, so a
window is emitted once, when the watermark passes its end.  Steps that rank
or replay a closed window run in ``foreachBatch`` as ordinary batch code on
the windows of that micro-batch (one micro-batch may close several windows).
Every sink is idempotent per micro-batch - a file sink with its commit log,
or a dynamic-partition overwrite keyed by window - so a micro-batch retried
after a failure or a restart writes the same rows again instead of new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankscope.config import DEFAULT, RankingConfig, new_work_dir
from rankscope.operators import logs
from rankscope.operators import popularity as pop
from rankscope.operators.replay import Service
from rankscope.plans import jobs
from rankscope.plans.popularity import TOP_QUERIES_SQL, WINDOWED_QUERY_COUNTS_SQL
from rankscope.plans.search_log import EXTRACT_QUERIES_SQL
from rankscope.schemas import RECORD_KEY
from rankscope.sources import sinks
from rankscope.sources.tables import Tables

# --- DuckDB statements of the final results over the whole table -------------

# Windows close once the greatest accepted search time minus the 10-minute
# watermark reaches their end.
_CLOSED = f"""
(SELECT max(ts) - INTERVAL 10 MINUTE FROM ({EXTRACT_QUERIES_SQL}))
"""

WINDOWED_QUERY_COUNTS_STREAM_SQL = f"""
WITH c AS ({WINDOWED_QUERY_COUNTS_SQL})
SELECT * FROM c WHERE window_end <= {_CLOSED}
"""

TOP_QUERIES_STREAM_SQL = f"""
WITH t AS ({TOP_QUERIES_SQL})
SELECT * FROM t WHERE window_end <= {_CLOSED}
"""


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def accepted_search_stream(messages: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Accepted searches of a message stream with the event-time watermark.

    Re-delivered records are dropped while their key is held in state.  The
    de-duplication treats any record whose time is already behind the
    watermark as late and drops it, even when a window holding it is still
    open, so the watermark delay is the lateness a record may have.
    """
    accepted = logs.extract_queries(logs.search_messages(messages, config), config)
    return accepted.withWatermark("ts", config.watermark).dropDuplicatesWithinWatermark(RECORD_KEY)


def windowed_count_stream(
    messages: DataFrame, config: RankingConfig = DEFAULT, dedupe: str = "window"
) -> DataFrame:
    """Sliding-window query counts of a message stream (append mode ready).

    ``dedupe="window"`` (default) counts each record once per window with two
    chained window aggregations: the first keeps one state entry per window,
    query and record until the window closes, the second counts those
    entries.  A record later than the watermark still counts in every window
    that is open, exactly as in the batch counts.  ``dedupe="watermark"``
    keeps record keys only for the watermark delay - far less state - but
    drops any record already behind the watermark (see
    :func:`accepted_search_stream`).  ``dedupe="offsets"`` is for a topic: its
    source reads every offset once, and a restart resumes from the offsets in
    the checkpoint, so no record needs to be remembered and the state holds
    one entry per window and query.  An export of a topic may repeat records
    and needs one of the other modes.
    """
    if dedupe == "offsets":
        accepted = logs.extract_queries(logs.search_messages(messages, config), config)
        return pop.windowed_query_counts(accepted.withWatermark("ts", config.watermark), config)
    if dedupe == "watermark":
        return pop.windowed_query_counts(accepted_search_stream(messages, config), config)
    if dedupe != "window":
        raise ValueError(f"unknown dedupe mode {dedupe!r}")
    accepted = logs.extract_queries(logs.search_messages(messages, config), config).withWatermark(
        "ts", config.watermark
    )
    per_record = accepted.groupBy(
        F.window("ts", config.window, config.slide).alias("window"), "query", *RECORD_KEY
    ).agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_record.groupBy("window", "query")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "query",
            "hits",
        )
    )


def start_windowed_query_counts(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    config: RankingConfig = DEFAULT,
    available_now: bool = True,
    interval: str = "10 seconds",
    dedupe: str = "window",
) -> StreamingQuery:
    """Append each closed window's counts to the parquet table at ``table``."""
    writer = (
        windowed_count_stream(messages, config, dedupe)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_top_queries(
    messages: DataFrame,
    table: str,
    checkpoint: str,
    config: RankingConfig = DEFAULT,
    available_now: bool = True,
    interval: str = "10 seconds",
    dedupe: str = "window",
) -> StreamingQuery:
    """Rank each closed window and write its top list, one partition per window."""

    def rank(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        top = pop.top_queries(batch, config).withColumn("window_end_ms", F.unix_millis("window_end"))
        sinks.overwrite_partitions(top, table, ["window_end_ms"], compact=True)

    writer = (
        windowed_count_stream(messages, config, dedupe)
        .writeStream.outputMode("append")
        .foreachBatch(rank)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def start_search_log_ingest(
    messages: DataFrame,
    table: str,
    quarantine: str,
    checkpoint: str,
    config: RankingConfig = DEFAULT,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Append accepted searches to ``table`` and rejected lines to ``quarantine``.

    Each micro-batch is upserted on the topic coordinates, so a batch that is
    run again after a restart adds nothing.
    """
    checked = logs.with_query(logs.search_messages(messages, config), config)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        accepted = batch.where(F.col("reason").isNull()).select(*RECORD_KEY, "ts", "query")
        rejected = batch.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "ts", "line", "reason")
        jobs.upsert_records(spark, accepted, table, "ts")
        jobs.upsert_records(spark, rejected, quarantine, "ts")

    writer = checked.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_provider_rankings(
    messages: DataFrame,
    replies: DataFrame | Service,
    out: str,
    checkpoint: str,
    config: RankingConfig = DEFAULT,
    available_now: bool = True,
    interval: str = "10 seconds",
    sink_format: str = "parquet",
    topic: str | None = None,
    sink_options: dict | None = None,
    dedupe: str = "window",
    reports_dir: str | None = None,
) -> StreamingQuery:
    """Publish each closed window's reports.

    With a file ``sink_format`` the records go to the folder ``out/records``,
    one partition per window, so a retried micro-batch rewrites the same keys
    and values.  With ``sink_format="kafka"``, ``out`` lists the bootstrap
    servers and ``topic`` names the output topic; stable keys make delivery
    at-least-once.  ``replies`` is a static table of recorded replies, read
    as of each window's end, or a search service that is asked when windows
    close (``replay.live_service``), each distinct request once per
    micro-batch.  Its answers are kept next to the checkpoint, so a
    micro-batch that is run again publishes the same.  A sink error fails the
    micro-batch.  The folders ``issues`` and ``aborted`` tell what became of
    replies that gave no result; they lie in ``reports_dir``, by default
    ``out`` for a file sink and next to the checkpoint for a topic.
    """
    reports_dir = reports_dir or (f"{checkpoint}-reports" if sink_format == "kafka" else out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Of all queries of the closed windows only the top ones are read again below.
        top = pop.top_queries(batch, config).persist()
        try:
            if top.isEmpty():
                return
            result = jobs.replay_counts(top, replies, config, cut_lineage=False, answers=f"{checkpoint}-answers/{batch_id}")
            records = jobs.ranking_records(result.matrix, config)
            if sink_format == "kafka":
                sinks.write_rankings(records, out, fmt="kafka", topic=topic, options=sink_options)
            else:
                sinks.write_rankings(records, f"{out}/records", fmt=sink_format, windows=top)
            sinks.replace_windows(result.issues, f"{reports_dir}/issues", top)
            sinks.replace_windows(result.aborted, f"{reports_dir}/aborted", top)
        finally:
            top.unpersist()

    writer = (
        windowed_count_stream(messages, config, dedupe)
        .writeStream.outputMode("append")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


# --- registered queries --------------------------------------------------------


def windowed_query_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows' query counts from the log read as a stream."""
    out = new_work_dir(spark, "counts-stream")
    messages = Tables(spark, data_dir).request_log(streaming=True)
    start_windowed_query_counts(messages, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return spark.read.schema(
        "window_start timestamp, window_end timestamp, query string, hits long"
    ).parquet(f"{out}/table")


def top_queries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed windows' top ten queries from the log read as a stream."""
    out = new_work_dir(spark, "top-stream")
    messages = Tables(spark, data_dir).request_log(streaming=True)
    start_top_queries(messages, f"{out}/table", f"{out}/checkpoint").awaitTermination()
    return jobs.read_table(spark, f"{out}/table", jobs.TOP_SCHEMA).select(*jobs.TOP_COLUMNS)


def search_log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted searches appended from the log stream, one row per record."""
    out = new_work_dir(spark, "ingest-stream")
    messages = Tables(spark, data_dir).request_log(streaming=True)
    start_search_log_ingest(
        messages, f"{out}/searches", f"{out}/rejected", f"{out}/checkpoint"
    ).awaitTermination()
    return jobs.read_table(spark, f"{out}/searches", jobs.INGEST_SCHEMA)


def provider_rankings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of every closed window published from the log read as a stream."""
    out = new_work_dir(spark, "rankings-stream")
    t = Tables(spark, data_dir)
    start_provider_rankings(
        t.request_log(streaming=True), t.search_replies(), out, f"{out}/checkpoint"
    ).awaitTermination()
    return sinks.read_rankings(spark, f"{out}/records")


def provider_rankings_stream_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top requests of every closed window without a usable reply, as the streaming ranking job reports them.

    ``window_aborted`` marks windows with a failed call, which publish nothing in strict mode.
    """
    out = new_work_dir(spark, "rankings-stream")
    t = Tables(spark, data_dir)
    start_provider_rankings(
        t.request_log(streaming=True), t.search_replies(), out, f"{out}/checkpoint"
    ).awaitTermination()
    issues = sinks.read_windows(spark, f"{out}/issues", jobs.ISSUE_SCHEMA)
    failed = F.max(F.col("error_kind").isNotNull()).over(Window.partitionBy("window_start"))
    return issues.select(
        "window_start", "window_end", "query_rank", "query", "request",
        F.coalesce("error_kind", "issue").alias("issue"), failed.alias("window_aborted"),
    )
