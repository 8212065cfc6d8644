"""Named queries on search popularity: windows, rankings and top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.config import DEFAULT, RankingConfig
from rankscope.operators import logs
from rankscope.operators import popularity as pop
from rankscope.plans.search_log import CHECKED_LINES_SQL, EXTRACT_QUERIES_SQL, extract_queries
from rankscope.sources.tables import Tables

# --- DuckDB statements of the same results --------------------------------

# 12-hour windows sliding by 6 hours, aligned to the epoch: each search falls
# in the window starting at its 6-hour slot and in the one before.
WINDOWED_QUERY_COUNTS_SQL = f"""
WITH q AS ({EXTRACT_QUERIES_SQL}),
w AS (
  SELECT make_timestamp((epoch_us(ts) // 21600000000 - i) * 21600000000) AS window_start, query
  FROM q CROSS JOIN (VALUES (0), (1)) v(i))
SELECT window_start, window_start + INTERVAL 12 HOUR AS window_end, query, count(*) AS hits
FROM w GROUP BY window_start, query
"""

SORT_BY_POPULARITY_SQL = f"""
WITH c AS ({WINDOWED_QUERY_COUNTS_SQL})
SELECT window_start, window_end, query, hits,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, query) AS INTEGER)
         AS popularity_rank
FROM c
"""

TOP_QUERIES_SQL = f"""
WITH s AS ({SORT_BY_POPULARITY_SQL})
SELECT window_start, window_end, popularity_rank AS query_rank, query, hits
FROM s WHERE popularity_rank <= 10
"""

TOP_SEARCHES_REPORT_SQL = TOP_QUERIES_SQL

TOP_QUERIES_DAILY_SQL = f"""
WITH q AS ({EXTRACT_QUERIES_SQL}),
c AS (SELECT CAST(ts AS DATE) AS day, query, count(*) AS hits FROM q GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, query) AS INTEGER)
        AS query_rank FROM c)
SELECT day, query_rank, query, hits FROM r WHERE query_rank <= 10
"""

TOP_QUERIES_OVERALL_SQL = f"""
WITH q AS ({EXTRACT_QUERIES_SQL}),
c AS (SELECT query, count(*) AS hits FROM q GROUP BY query),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY hits DESC, query) AS INTEGER) AS query_rank FROM c)
SELECT query_rank, query, hits FROM r WHERE query_rank <= 10
"""

SEARCH_VOLUME_BY_WINDOW_SQL = f"""
WITH c AS ({WINDOWED_QUERY_COUNTS_SQL})
SELECT window_start, window_end, sum(hits)::BIGINT AS searches, count(*) AS distinct_queries
FROM c GROUP BY window_start, window_end
"""

SHAREABLE_SEARCH_COUNTS_SQL = CHECKED_LINES_SQL + """,
found AS (SELECT CAST(ts AS DATE) AS day, left(d, length(d) - 14) AS query, nullif(split_part(line, ' ', 4), '') AS client
          FROM checked WHERE NOT bad AND length(d) >= 14),
sizes AS (SELECT day, query, count(*) AS n, count(DISTINCT client) AS clients FROM found GROUP BY day, query)
SELECT day, CASE WHEN clients >= 5 THEN query END AS query, CAST(sum(n) AS BIGINT) AS searches FROM sizes GROUP BY 1, 2
"""


# --- Spark queries ---------------------------------------------------------


def windowed_query_counts(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """Searches per query in 12-hour windows sliding by 6 hours."""
    return pop.windowed_query_counts(extract_queries(spark, data_dir, config), config)


def sort_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every query of each window ranked by popularity."""
    return pop.sort_by_popularity(windowed_query_counts(spark, data_dir))


def top_queries(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """The ten most searched queries of each window."""
    return pop.top_queries(windowed_query_counts(spark, data_dir, config), config)


def top_queries_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched queries of each UTC day."""
    return pop.top_queries_daily(extract_queries(spark, data_dir))


def top_queries_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most searched queries over the whole log."""
    return pop.top_queries_overall(extract_queries(spark, data_dir))


def search_volume_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted searches and distinct queries per sliding window."""
    return pop.search_volume_by_window(windowed_query_counts(spark, data_dir))


TOP_SHARE_BY_WINDOW_SQL = f"""
WITH c AS ({WINDOWED_QUERY_COUNTS_SQL}),
t AS ({TOP_QUERIES_SQL})
SELECT c.window_start, c.window_end, sum(c.hits)::BIGINT AS searches,
       (SELECT sum(t.hits) FROM t WHERE t.window_start = c.window_start)::BIGINT AS top_searches,
       (SELECT sum(t.hits) FROM t WHERE t.window_start = c.window_start) / sum(c.hits) AS top_share
FROM c GROUP BY c.window_start, c.window_end
"""


def top_share_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each window's searches that went to its ten most searched queries."""
    return pop.top_share_by_window(windowed_query_counts(spark, data_dir))


def shareable_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, searches that at least five clients made, and all others in one row."""
    return pop.shareable_search_counts(logs.client_searches(Tables(spark, data_dir).request_log()))
