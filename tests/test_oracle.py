"""Every query with a DuckDB statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from rankscope.plans import audit, popularity, published, replay, search_log
from rankscope.streaming import jobs as stream_jobs
from tests.oracle import assert_same

CASES = [
    (search_log.read_log_stream, search_log.READ_LOG_STREAM_SQL),
    (search_log.filter_searches, search_log.FILTER_SEARCHES_SQL),
    (search_log.filter_searches_substring, search_log.FILTER_SEARCHES_SUBSTRING_SQL),
    (search_log.extract_queries, search_log.EXTRACT_QUERIES_SQL),
    (search_log.rejected_log_lines, search_log.REJECTED_LOG_LINES_SQL),
    (search_log.dedupe_queries, search_log.DEDUPE_QUERIES_SQL),
    (search_log.filter_outcomes_by_day, search_log.FILTER_OUTCOMES_BY_DAY_SQL),
    (popularity.windowed_query_counts, popularity.WINDOWED_QUERY_COUNTS_SQL),
    (popularity.sort_by_popularity, popularity.SORT_BY_POPULARITY_SQL),
    (popularity.top_queries, popularity.TOP_QUERIES_SQL),
    (popularity.top_queries_daily, popularity.TOP_QUERIES_DAILY_SQL),
    (popularity.top_queries_overall, popularity.TOP_QUERIES_OVERALL_SQL),
    (popularity.search_volume_by_window, popularity.SEARCH_VOLUME_BY_WINDOW_SQL),
    (popularity.top_share_by_window, popularity.TOP_SHARE_BY_WINDOW_SQL),
    (popularity.shareable_search_counts, popularity.SHAREABLE_SEARCH_COUNTS_SQL),
    (replay.rewrite_requests, replay.REWRITE_REQUESTS_SQL),
    (replay.rewrite_requests_keep_old_limit, replay.REWRITE_REQUESTS_KEEP_OLD_LIMIT_SQL),
    (replay.distinct_replay_requests, replay.DISTINCT_REPLAY_REQUESTS_SQL),
    (replay.replay_requests, replay.REPLAY_REQUESTS_SQL),
    (replay.replay_failures, replay.REPLAY_FAILURES_SQL),
    (replay.reply_staleness, replay.REPLY_STALENESS_SQL),
    (replay.unanswered_top_requests, replay.UNANSWERED_TOP_REQUESTS_SQL),
    (published.parse_published_reports, published.PARSE_PUBLISHED_REPORTS_SQL),
    (published.invalid_published_reports, published.INVALID_PUBLISHED_REPORTS_SQL),
    (published.latest_published_reports, published.LATEST_PUBLISHED_REPORTS_SQL),
    (published.provider_report_history, published.PROVIDER_REPORT_HISTORY_SQL),
    (published.report_key_mismatch, published.REPORT_KEY_MISMATCH_SQL),
    (published.missing_published_reports, published.MISSING_PUBLISHED_REPORTS_SQL),
    (audit.duplicate_records, audit.DUPLICATE_RECORDS_SQL),
    (audit.resent_lines, audit.RESENT_LINES_SQL),
    (audit.late_records, audit.LATE_RECORDS_SQL),
    (audit.late_searches_by_window, audit.LATE_SEARCHES_BY_WINDOW_SQL),
    (audit.case_variant_queries, audit.CASE_VARIANT_QUERIES_SQL),
    (audit.encoding_variant_merges, audit.ENCODING_VARIANT_MERGES_SQL),
    (audit.rising_queries, audit.RISING_QUERIES_SQL),
    (audit.top_query_churn, audit.TOP_QUERY_CHURN_SQL),
    (audit.query_rank_history, audit.QUERY_RANK_HISTORY_SQL),
    (stream_jobs.windowed_query_counts_stream, stream_jobs.WINDOWED_QUERY_COUNTS_STREAM_SQL),
    (stream_jobs.top_queries_stream, stream_jobs.TOP_QUERIES_STREAM_SQL),
    (stream_jobs.search_log_ingest_stream, search_log.EXTRACT_QUERIES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_duckdb(spark, sf_dir, duck, query, sql):
    assert_same(query(spark, sf_dir), duck, sql)


@pytest.mark.parametrize(
    "query,sql",
    [
        (search_log.extract_queries, search_log.EXTRACT_QUERIES_SQL),
        (popularity.top_queries, popularity.TOP_QUERIES_SQL),
        (replay.replay_requests, replay.REPLAY_REQUESTS_SQL),
        (published.parse_published_reports, published.PARSE_PUBLISHED_REPORTS_SQL),
        (audit.late_records, audit.LATE_RECORDS_SQL),
        (audit.late_searches_by_window, audit.LATE_SEARCHES_BY_WINDOW_SQL),
        (popularity.shareable_search_counts, popularity.SHAREABLE_SEARCH_COUNTS_SQL),
        (published.missing_published_reports, published.MISSING_PUBLISHED_REPORTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_matches_duckdb_on_odd_rows(spark, odd_dir, query, sql):
    """The folder with nulls, repeated rows and repeated keys gives the same rows."""
    from tests.oracle import duck_connection

    assert_same(query(spark, odd_dir), duck_connection(odd_dir), sql)
