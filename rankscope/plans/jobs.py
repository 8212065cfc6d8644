"""End-to-end jobs: ingest, top searches, window matrix, publishing, backfill.

Every job reads its inputs with declared schemas, takes its output folders
and parameters as arguments, and writes with dynamic partition overwrite, so
a rerun replaces exactly the partitions it recomputes.  The per-window replay
result is small (at most ``k`` rows per window) and feeds several outputs,
so it is written to the shared checkpoint folder once and reused; this
also cuts the lineage back to the log scan, so a lost executor recomputes
from the checkpoint rather than from the raw log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.functions.dates import utc_date
from rankscope.config import DEFAULT, RankingConfig, exists, materialize, new_work_dir
from rankscope.functions import replies as xml
from rankscope.operators import logs, published, rankings, replay, reports
from rankscope.operators import popularity as pop
from rankscope.schemas import RECORD_KEY
from rankscope.sources import sinks
from rankscope.sources.tables import Tables

TOP_COLUMNS = ["window_start", "window_end", "query_rank", "query", "hits"]
TOP_SCHEMA = "window_start timestamp, window_end timestamp, query_rank int, query string, hits long"
MATRIX_SCHEMA = "window_start timestamp, window_end timestamp, type string, name string, hit_rank int, n long"
ISSUE_SCHEMA = "window_start timestamp, window_end timestamp, query_rank int, query string, request string, issue string, error_kind string"
INGEST_SCHEMA = "topic string, topic_partition int, record_offset long, ts timestamp, query string"
MATRIX_COLUMNS = ["window_start", "window_end", "type", "name", "hit_rank", "n"]
INGEST_COLUMNS = [*RECORD_KEY, "ts", "query"]
RECORD_COLUMNS = ["key", "value", "partition", "window_end"]


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A job's table with its declared schema; empty when the job has written no row."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if exists(spark, path) else empty


# --- ingest -------------------------------------------------------------------


def upsert_records(spark: SparkSession, new: DataFrame, path: str, day_col: str) -> None:
    """Add rows whose topic coordinates the table at ``path`` lacks.

    Records are immutable, so an upsert on the coordinates only ever inserts.
    Of an existing table only the days of the new rows are read.  Partitioned by
    UTC ``day``, with the files of a day sized by its rows.
    """
    new = new.withColumn("day", utc_date(day_col)).dropDuplicates(RECORD_KEY)
    if exists(spark, path):
        new = materialize(new, "upsert-rows")
        days = [r.day for r in new.select("day").distinct().collect()]
        existing = spark.read.schema(new.schema).parquet(path).where(F.col("day").isin(days))
        new = new.join(existing.select("day", *RECORD_KEY), ["day", *RECORD_KEY], "left_anti")
        new = materialize(new, "upsert-rows")
    new.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)


def run_search_log_ingest(
    spark: SparkSession, messages: DataFrame, table: str, quarantine: str, config: RankingConfig = DEFAULT
) -> None:
    """Accepted searches into ``table``; undecodable search lines into ``quarantine``."""
    accepted = logs.accepted_searches(messages, config)
    rejected = logs.rejected_log_lines(logs.search_messages(messages, config), config)
    upsert_records(spark, accepted, table, "ts")
    upsert_records(spark, rejected, quarantine, "ts")


def search_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean table of accepted first-page searches, one row per record."""
    out = new_work_dir(spark, "ingest")
    run_search_log_ingest(spark, Tables(spark, data_dir).request_log(), f"{out}/searches", f"{out}/rejected")
    return read_table(spark, f"{out}/searches", INGEST_SCHEMA)


# --- top searches -------------------------------------------------------------


def run_top_searches_report(
    spark: SparkSession, messages: DataFrame, table: str, quarantine: str, config: RankingConfig = DEFAULT
) -> None:
    """Top-k searches of every window into ``table`` (by UTC day of window end)."""
    counts = pop.windowed_query_counts(logs.accepted_searches(messages, config), config)
    top = pop.top_queries(counts, config).select(
        *TOP_COLUMNS, utc_date("window_end").alias("day"), F.unix_millis("window_end").alias("window_end_ms")
    )
    # Partitioned by day, then by window, so a rerun replaces exactly the
    # windows it recomputes and leaves the other windows of a day alone.
    sinks.overwrite_partitions(top, table, ["day", "window_end_ms"], compact=True)
    rejected = logs.rejected_log_lines(logs.search_messages(messages, config), config)
    upsert_records(spark, rejected, quarantine, "ts")


def top_searches_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular first-page searches of every sliding window."""
    out = new_work_dir(spark, "top-searches")
    run_top_searches_report(spark, Tables(spark, data_dir).request_log(), f"{out}/top", f"{out}/rejected")
    return read_table(spark, f"{out}/top", TOP_SCHEMA).select(*TOP_COLUMNS)


# --- window matrix ------------------------------------------------------------


@dataclass
class WindowReplay:
    """Replay results of every window and what became of them."""

    replayed: DataFrame
    matrix: DataFrame
    issues: DataFrame
    aborted: DataFrame


def replay_windows(messages: DataFrame, replies: DataFrame | replay.Service, config: RankingConfig = DEFAULT) -> WindowReplay:
    """From raw records and recorded or live replies to the provider-by-rank matrix."""
    counts = pop.windowed_query_counts(logs.accepted_searches(messages, config), config)
    return replay_counts(counts, replies, config)


def replay_counts(
    counts: DataFrame,
    replies: DataFrame | replay.Service,
    config: RankingConfig = DEFAULT,
    cut_lineage: bool = True,
    answers: str | None = None,
) -> WindowReplay:
    """From windowed query counts and replies to the matrix.

    ``replies`` is a table of recorded replies, read as of each window's end,
    or a search service to ask now (``replay.live_service``), whose answers
    are kept in the folder ``answers`` (see :func:`replay.replay_live`).

    ``issues`` lists unanswered, failed and unusable replies per window.
    With ``config.on_error == "fail"`` a window whose replay contains a
    failed call yields no matrix rows and is listed in ``aborted``.
    """
    top = pop.top_queries(counts, config)
    if callable(replies):
        replayed = replay.replay_live(replay.rewrite_requests(top, config), replies, answers)
    elif config.keep_old_limit:
        replayed = replay.replay_literal_requests(top, replies, config, write_requests=cut_lineage)
    else:
        replayed = replay.replay_requests(replay.rewrite_requests(top, config), replies, config, write_requests=cut_lineage)
    if cut_lineage:
        replayed = materialize(replayed, "replayed")

    failed = replayed.where(F.col("answered") & F.col("error_kind").isNotNull())
    aborted = failed.select("window_start", "window_end", "query_rank", "request", "error_kind")
    if config.on_error == "fail":
        usable = replayed.join(failed.select("window_start").distinct(), "window_start", "left_anti")
    elif config.on_error == "skip":
        usable = replayed
        aborted = aborted.limit(0)
    else:
        raise ValueError(f"unknown on_error {config.on_error!r}")

    successful = replay.filter_successful_responses(usable, keep_parsed=True, layout=config.reply_layout)
    hits = replay.explode_ranked_hits(successful)
    classified = rankings.classify_providers(replay.fill_hit_fields(hits) if config.fill_hits else hits)
    matrix = rankings.rank_matrix(classified, config.matrix_mode).select(*MATRIX_COLUMNS)

    p = F.col("parsed")
    issue = (
        F.when(~F.col("answered"), F.lit("unanswered"))
        .when(F.col("error_kind").isNotNull(), F.lit("failed"))
        .when(xml.is_malformed(p), F.lit("malformed"))
        .when(~xml.is_success(p), F.lit("not_success"))
    )
    issues = (
        replay.with_parsed_reply(replayed, config.reply_layout)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("window_start", "window_end", "query_rank", "query", "request", "issue", "error_kind")
    )
    return WindowReplay(replayed, matrix, issues, aborted)


def run_window_rank_matrix(
    spark: SparkSession, messages: DataFrame, replies: DataFrame | replay.Service, out: str, config: RankingConfig = DEFAULT
) -> WindowReplay:
    """Write the matrix, the issues and (in strict mode) the aborted windows by window end."""
    result = replay_windows(messages, replies, config)
    for name, df in (("matrix", result.matrix), ("issues", result.issues), ("aborted", result.aborted)):
        sinks.replace_windows(df, f"{out}/{name}", result.replayed)
    return result


def window_rank_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider-by-rank matrix of every window's top queries."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "window-matrix")
    run_window_rank_matrix(spark, t.request_log(), t.search_replies(), out)
    return sinks.read_windows(spark, f"{out}/matrix", MATRIX_SCHEMA)


# --- publishing -----------------------------------------------------------------


def ranking_records(matrix: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Keyed, routed JSON reports of a matrix: one per window and provider type."""
    rep = reports.ranking_reports(reports.position_counts_by_type(matrix))
    return reports.route_partitions(reports.key_records(rep), config.partitions).select(*RECORD_COLUMNS)


def publish_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of each window's matrix, written to a folder sink and read back."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "publish")
    run_window_rank_matrix(spark, t.request_log(), t.search_replies(), f"{out}/window")
    matrix = sinks.read_windows(spark, f"{out}/window/matrix", MATRIX_SCHEMA)
    sinks.write_rankings(ranking_records(matrix), f"{out}/records")
    return sinks.read_rankings(spark, f"{out}/records")


def write_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking records written twice to a folder sink and read back once."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "write-rankings")
    records = ranking_records(replay_windows(t.request_log(), t.search_replies()).matrix)
    records = materialize(records, "records")
    sinks.write_rankings(records, out)
    sinks.write_rankings(records, out)
    return sinks.read_rankings(spark, out).select("key", "value", "partition")


def run_provider_rankings(
    spark: SparkSession,
    messages: DataFrame,
    replies: DataFrame | replay.Service,
    out: str,
    config: RankingConfig = DEFAULT,
    servers: str | None = None,
    topic: str | None = None,
    sink_options: dict | None = None,
) -> None:
    """The ranking job in batch: records, quarantine and per-window issues.

    ``replies`` is a table of recorded replies or a live search service.

    ``out/records`` holds the keyed reports by window end, ``out/rejected``
    the undecodable search lines, ``out/issues`` the unanswered, failed and
    unusable replies, and ``out/aborted`` the windows stopped by a failure.
    With ``servers`` and ``topic`` the reports also go to that topic, where a
    window's report that this run does not produce gets a null value.
    """
    result = run_window_rank_matrix(spark, messages, replies, out, config)
    sinks.write_rankings(ranking_records(result.matrix, config), f"{out}/records", windows=result.replayed)
    if topic:
        ends = result.replayed.select("window_end").distinct()
        written = sinks.read_rankings(spark, f"{out}/records").join(ends, "window_end", "left_semi")
        records = reports.with_withdrawals(written.select(*RECORD_COLUMNS), ends, config.partitions)
        sinks.write_rankings(records, servers, fmt="kafka", topic=topic, options=sink_options)
    rejected = logs.rejected_log_lines(logs.search_messages(messages, config), config)
    upsert_records(spark, rejected, f"{out}/rejected", "ts")


def _rankings(spark: SparkSession, data_dir: str, config: RankingConfig, purpose: str) -> DataFrame:
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, purpose)
    run_provider_rankings(spark, t.request_log(), t.search_replies(), out, config)
    return sinks.read_rankings(spark, f"{out}/records")


def provider_rankings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ranking report per provider type and window, keyed and routed."""
    return _rankings(spark, data_dir, DEFAULT, "backfill")


def provider_rankings_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job with the earlier publisher's literal choices."""
    return _rankings(spark, data_dir, DEFAULT.literal(), "literal")


def provider_rankings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking job where a failed service call stops its whole window."""
    return _rankings(spark, data_dir, DEFAULT.strict(), "strict")


# --- report table ---------------------------------------------------------------

UPSERT_COLUMNS = ["type", "report_id", "value", "source"]


REPORTS_SCHEMA = "type string, report_id long, value string, source string"


def read_reports(spark: SparkSession, target: str) -> DataFrame | None:
    """The last complete version of the report table at ``target``; None without one."""
    if not exists(spark, target):
        return None
    versions = spark.read.schema("value string").text(f"{target}/versions") if exists(spark, f"{target}/versions") else None
    last = versions.agg(F.max(F.col("value").cast("long"))).first()[0] if versions is not None else None
    return None if last is None else spark.read.schema(REPORTS_SCHEMA).parquet(f"{target}/version={last}")


def merge_reports(spark: SparkSession, target: str, history: DataFrame, new_records: DataFrame) -> DataFrame:
    """Merge new reports over the report table at ``target``, keyed by type and id.

    The table starts from ``history`` when it does not exist yet.  A new
    report replaces the stored one with the same key; nothing is deleted.
    Each merge writes a new version and then lists it in ``versions``, so a
    merge that stops midway leaves the table as it was.
    """
    current = read_reports(spark, target)
    if current is None:
        current = history.select(
            "type", "report_id", F.col("msg_value").alias("value"), F.lit("history").alias("source")
        )
    new = new_records.select(
        F.left("key", F.lit(3)).alias("type"),
        F.unix_millis("window_end").alias("report_id"),
        "value",
        F.lit("backfill").alias("source"),
    )
    merged = current.select(*UPSERT_COLUMNS).join(new, ["type", "report_id"], "left_anti").unionByName(new)
    version = time.time_ns()
    merged.write.parquet(f"{target}/version={version}")
    spark.createDataFrame([(str(version),)], "value string").coalesce(1).write.mode("append").text(f"{target}/versions")
    return read_reports(spark, target)


def rankings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current report per type and window: backfilled reports over the topic history."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "upsert")
    invalid = published.invalid_published_reports(t.published_reports())
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    history = published.latest_published_reports(published.valid_reports(t.published_reports()))
    run_provider_rankings(spark, t.request_log(), t.search_replies(), f"{out}/job")
    records = sinks.read_rankings(spark, f"{out}/job/records")
    return merge_reports(spark, f"{out}/reports", history, records)
