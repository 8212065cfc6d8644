"""Named queries on the replay of top queries against recorded replies."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from rankscope.config import DEFAULT, RankingConfig
from rankscope.operators import replay as rp
from rankscope.plans.popularity import TOP_QUERIES_SQL, top_queries
from rankscope.sources.tables import Tables

# --- DuckDB statements of the same results --------------------------------

_REWRITE = """
replace(replace({limit}, '&printfields=LOCATIONID,MONGODOCID', '&printfields=NAME'),
        '&responseformat=json', '&responseformat=xml')
"""
_STRIP = "replace(query, '/a=query', 'query')"

REWRITE_REQUESTS_SQL = f"""
WITH t AS ({TOP_QUERIES_SQL})
SELECT window_start, window_end, query_rank, query, hits,
  {_REWRITE.format(limit=f"regexp_replace({_STRIP}, '&maxresults=[0-9]*', '&maxresults=5', 'g')")} AS request
FROM t
"""

REWRITE_REQUESTS_KEEP_OLD_LIMIT_SQL = f"""
WITH t AS ({TOP_QUERIES_SQL})
SELECT window_start, window_end, query_rank, query, hits,
  {_REWRITE.format(limit=f"replace({_STRIP}, '&maxresults=', '&maxresults=5&')")} AS request
FROM t
"""

# The latest distinct reply at or before the window's end; ties on the
# answer time go to the greatest body, then the greatest error kind.
REPLAY_REQUESTS_SQL = f"""
WITH r AS ({REWRITE_REQUESTS_SQL}),
rep AS (SELECT DISTINCT request, timezone('UTC', answered_at) AS answered_at, body, error_kind
        FROM search_replies),
cand AS (
  SELECT r.window_start, r.window_end, r.query_rank, r.query, r.request,
         rep.answered_at, rep.body, rep.error_kind,
         row_number() OVER (PARTITION BY r.window_start, r.query_rank
                            ORDER BY rep.answered_at DESC NULLS LAST, rep.body DESC NULLS LAST,
                                     rep.error_kind DESC NULLS LAST) AS pick
  FROM r LEFT JOIN rep ON rep.request = r.request AND rep.answered_at <= r.window_end)
SELECT window_start, window_end, query_rank, query, request, answered_at IS NOT NULL AS answered,
       answered_at, body, error_kind
FROM cand WHERE pick = 1
"""

REPLAY_FAILURES_SQL = f"""
WITH r AS ({REPLAY_REQUESTS_SQL})
SELECT window_start, window_end, query_rank, query, request, answered_at, error_kind
FROM r WHERE answered AND error_kind IS NOT NULL
"""

REPLY_STALENESS_SQL = f"""
WITH r AS ({REPLAY_REQUESTS_SQL})
SELECT window_start, window_end, query_rank, request, answered_at,
       (epoch_us(window_end) - epoch_us(answered_at)) // 1000000 AS age_seconds
FROM r WHERE answered
"""

UNANSWERED_TOP_REQUESTS_SQL = f"""
WITH r AS ({REPLAY_REQUESTS_SQL})
SELECT window_start, window_end, query_rank, query, request FROM r WHERE NOT answered
"""

DISTINCT_REPLAY_REQUESTS_SQL = f"""
WITH r AS ({REWRITE_REQUESTS_SQL})
SELECT request, count(*) AS top_rows, count(DISTINCT window_start) AS windows,
       min(window_end) AS first_window_end, max(window_end) AS last_window_end
FROM r GROUP BY request
"""

# --- Spark queries ---------------------------------------------------------

REPLAY_COLUMNS = [
    "window_start", "window_end", "query_rank", "query", "request",
    "answered", "answered_at", "body", "error_kind",
]


def rewrite_requests(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """Top queries of each window with the request sent to the search service."""
    return rp.rewrite_requests(top_queries(spark, data_dir, config), config)


def rewrite_requests_keep_old_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The literal rewrite that strands the old result limit."""
    return rewrite_requests(spark, data_dir, dataclasses.replace(DEFAULT, keep_old_limit=True))


def distinct_replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct request once, however many windows need it."""
    return rp.distinct_replay_requests(rewrite_requests(spark, data_dir))


def replayed(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """Top rows with their chosen reply (all columns kept)."""
    replies = Tables(spark, data_dir).search_replies()
    return rp.replay_requests(rewrite_requests(spark, data_dir, config), replies, config)


def replay_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each top row with the reply recorded last before its window's end."""
    return replayed(spark, data_dir).select(*REPLAY_COLUMNS)


def replay_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen replies that are failed service calls, by failure kind."""
    return rp.replay_failures(replayed(spark, data_dir))


def filter_successful_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen replies that parse as XML and report success."""
    return rp.filter_successful_responses(replayed(spark, data_dir))


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen replies that are not failures but cannot be used."""
    return rp.rejected_responses(replayed(spark, data_dir))


def ranked_hits(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    successful = rp.filter_successful_responses(
        replayed(spark, data_dir, config), keep_parsed=True, layout=config.reply_layout
    )
    return rp.explode_ranked_hits(successful)


def explode_ranked_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked result rows of every successful chosen reply."""
    return ranked_hits(spark, data_dir)


def fill_hit_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked hits with missing names and collections carried forward."""
    return rp.fill_hit_fields(ranked_hits(spark, data_dir))


def empty_result_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top searches whose successful reply holds no hit."""
    successful = rp.filter_successful_responses(replayed(spark, data_dir), keep_parsed=True)
    return rp.empty_result_queries(successful)


def reply_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each chosen reply at its window's end."""
    return rp.reply_staleness(replayed(spark, data_dir))


def unanswered_top_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top requests without a reply recorded by the window's end."""
    return rp.unanswered_top_requests(replayed(spark, data_dir))


def reply_coverage_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window: top requests that got a usable, unusable, failed or no reply."""
    return rp.reply_coverage(replayed(spark, data_dir))
