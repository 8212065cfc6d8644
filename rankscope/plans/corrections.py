"""The repair job that follows the stream: republish only the reports that late searches change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.config import DEFAULT, RankingConfig, materialize, new_work_dir
from rankscope.operators import corrections, logs
from rankscope.plans.jobs import ranking_records, read_table, replay_counts
from rankscope.sources import sinks
from rankscope.sources.tables import Tables

CORRECTIONS_SCHEMA = "key string, change string, value string, partition int, window_end timestamp"


def ranking_corrections(messages: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Records that turn the reports of searches in time into those of all searches.

    ``replies`` are recorded replies, read as of each window's end.  At most
    ``2 * k`` queries of each changed window are replayed.
    """
    counts = corrections.counts_in_time(logs.accepted_searches(messages, config), config)
    # Both top lists read the counts, and both runs read the lists.
    tops = materialize(corrections.changed_top_queries(materialize(counts, "counts-in-time"), config), "changed-tops")
    first, full = (
        ranking_records(replay_counts(tops.where(tops.run == run).drop("run"), replies, config).matrix, config)
        for run in ("first", "full")
    )
    return corrections.record_changes(first, full)


def run_ranking_corrections(
    spark: SparkSession,
    messages: DataFrame,
    replies: DataFrame,
    out: str,
    config: RankingConfig = DEFAULT,
    records: str | None = None,
    servers: str | None = None,
    topic: str | None = None,
    sink_options: dict | None = None,
) -> None:
    """Write the corrections to the new folder ``out``, and apply them where the reports were published.

    ``records`` is the folder of published records; ``servers`` and ``topic``
    name the topic they went to, where a withdrawn report gets a null value.
    """
    found = ranking_corrections(messages, replies, config)
    found.write.parquet(out)
    found = read_table(spark, out, CORRECTIONS_SCHEMA)
    if records:
        sinks.correct_rankings(found, records)
    if topic:
        sinks.write_rankings(found, servers, fmt="kafka", topic=topic, options=sink_options)


def provider_rankings_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that change once searches which came after their window had closed are counted."""
    t = Tables(spark, data_dir)
    out = new_work_dir(spark, "corrections")
    run_ranking_corrections(spark, t.request_log(), t.search_replies(), out)
    return read_table(spark, out, CORRECTIONS_SCHEMA)
