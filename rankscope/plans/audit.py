"""Named data-quality and trend queries over the log, top lists and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.operators import approx, audit, logs
from rankscope.operators import popularity as pop
from rankscope.plans.popularity import TOP_QUERIES_SQL, WINDOWED_QUERY_COUNTS_SQL, top_queries
from rankscope.plans.popularity import windowed_query_counts
from rankscope.plans.search_log import (
    CHECKED_LINES_SQL,
    DEDUPE_QUERIES_SQL,
    EXTRACT_QUERIES_SQL,
    LOG_LINES_SQL,
    extract_queries,
)
from rankscope.sources.tables import Tables

# --- DuckDB statements of the same results --------------------------------

DUPLICATE_RECORDS_SQL = """
SELECT topic, topic_partition, record_offset, count(*) AS copies
FROM request_log GROUP BY ALL HAVING count(*) > 1
"""

# Lines that are not UTF-8 are binary garbage, never sent twice.
RESENT_LINES_SQL = f"""
WITH l AS ({LOG_LINES_SQL})
SELECT line, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM l WHERE msg_value IS NOT NULL AND line <> '' GROUP BY line HAVING count(*) >= 2
"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, topic_partition, record_offset, timezone('UTC', record_ts) AS record_ts
           FROM request_log),
m AS (SELECT *, max(record_ts) OVER (PARTITION BY topic, topic_partition ORDER BY record_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r)
SELECT topic, topic_partition, record_offset, record_ts,
       (epoch_us(before) - epoch_us(record_ts)) // 1000000 AS lag_seconds
FROM m WHERE epoch_us(before) - epoch_us(record_ts) > 600000000
"""

CASE_VARIANT_QUERIES_SQL = f"""
WITH d AS ({DEDUPE_QUERIES_SQL})
SELECT lower(query) AS folded, count(*) AS variants, sum(hits)::BIGINT AS hits
FROM d GROUP BY lower(query) HAVING count(*) >= 2
"""

ENCODING_VARIANT_MERGES_SQL = CHECKED_LINES_SQL + """,
acc AS (SELECT left(d, length(d) - 14) AS query, left(part, length(part) - 14) AS raw
        FROM checked WHERE NOT bad AND length(d) >= 14)
SELECT query, count(DISTINCT raw) AS raw_forms, count(*) AS hits
FROM acc GROUP BY query HAVING count(DISTINCT raw) >= 2
"""

RISING_QUERIES_SQL = f"""
WITH c AS ({WINDOWED_QUERY_COUNTS_SQL})
SELECT c.window_start, c.window_end, c.query, c.hits, coalesce(p.hits, 0) AS prev_hits
FROM c LEFT JOIN c AS p ON p.query = c.query AND p.window_start = c.window_start - INTERVAL 12 HOUR
WHERE c.hits >= 20 AND c.hits >= 3 * coalesce(p.hits, 0)
"""

TOP_QUERY_CHURN_SQL = f"""
WITH t AS ({TOP_QUERIES_SQL}),
w AS (SELECT DISTINCT window_start, window_end FROM t)
SELECT w.window_start, w.window_end,
  (SELECT count(*) FROM t c WHERE c.window_start = w.window_start AND c.query NOT IN
     (SELECT p.query FROM t p WHERE p.window_start = w.window_start - INTERVAL 6 HOUR)) AS entered,
  (SELECT count(*) FROM t p WHERE p.window_start = w.window_start - INTERVAL 6 HOUR AND p.query NOT IN
     (SELECT c.query FROM t c WHERE c.window_start = w.window_start)) AS "left"
FROM w
"""

QUERY_RANK_HISTORY_SQL = f"""
WITH t AS ({TOP_QUERIES_SQL})
SELECT query, count(DISTINCT window_start) AS windows, min(query_rank) AS best_rank,
       min(window_end) AS first_window_end, max(window_end) AS last_window_end
FROM t GROUP BY query
"""

# --- Spark queries ---------------------------------------------------------


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stored more than once under the same topic coordinates."""
    return audit.duplicate_records(Tables(spark, data_dir).request_log())


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the shipper sent as two or more separate records."""
    return audit.resent_lines(logs.decode_lines(Tables(spark, data_dir).request_log()))


def late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records trailing earlier offsets of their partition by over 10 minutes."""
    return audit.late_records(Tables(spark, data_dir).request_log())


def case_variant_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches that differ only in letter case."""
    return audit.case_variant_queries(pop.dedupe_queries(extract_queries(spark, data_dir)))


def encoding_variant_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries that arrive in several raw encodings."""
    return audit.encoding_variant_merges(logs.search_lines(Tables(spark, data_dir).request_log()))


def rising_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window counts that jump against the window 12 hours before."""
    return audit.rising_queries(windowed_query_counts(spark, data_dir))


def top_query_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries entering and leaving the top list between consecutive windows."""
    return audit.top_query_churn(top_queries(spark, data_dir))


def query_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query ever in a top list: how often, how high and when."""
    return audit.query_rank_history(top_queries(spark, data_dir))


def collection_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result collections across all successful replies, with their provider type."""
    return audit.collection_inventory(audit.successful_replies(Tables(spark, data_dir).search_replies()))


def reply_hit_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of hits per successful recorded reply."""
    return audit.reply_hit_depth(audit.successful_replies(Tables(spark, data_dir).search_replies()))


def approx_distinct_queries_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct queries per sliding window."""
    return approx.approx_distinct_queries(pop.with_windows(extract_queries(spark, data_dir)))


def approx_top_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """About ten heaviest queries per window with estimated counts."""
    return approx.approx_top_queries(pop.with_windows(extract_queries(spark, data_dir)))


def approx_hit_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-query counts in each window."""
    return approx.approx_hit_count_quantiles(windowed_query_counts(spark, data_dir))


LATE_SEARCHES_BY_WINDOW_SQL = f"""
WITH q AS ({EXTRACT_QUERIES_SQL}),
l AS ({LATE_RECORDS_SQL}),
f AS (SELECT q.ts, l.record_offset IS NOT NULL AS is_late FROM q LEFT JOIN l
        ON q.topic = l.topic AND q.topic_partition = l.topic_partition AND q.record_offset = l.record_offset),
w AS (SELECT make_timestamp((epoch_us(ts) // 21600000000 - i) * 21600000000) AS window_start, is_late
      FROM f CROSS JOIN (VALUES (0), (1)) v(i))
SELECT window_start, window_start + INTERVAL 12 HOUR AS window_end, count(*) AS searches,
       count(*) FILTER (WHERE is_late) AS late_searches,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM w GROUP BY window_start
"""


def late_searches_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: accepted searches and the share that arrived late."""
    late = audit.late_records(Tables(spark, data_dir).request_log())
    return audit.late_searches_by_window(extract_queries(spark, data_dir), late)
