"""Named queries over the raw search log: reading, filtering and decoding.

Each query takes ``(spark, data_dir)``, where ``data_dir`` holds the tables
``request_log``, ``search_replies`` and ``published_reports`` as parquet, and
returns a DataFrame.  The ``*_SQL`` constants state the same results in
DuckDB SQL over views of those tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig
from rankscope.functions.dates import utc_date
from rankscope.operators import logs, popularity
from rankscope.sources.tables import Tables

# --- DuckDB statements of the same results --------------------------------

# Distinct records with their UTF-8 line (null when the bytes are not UTF-8,
# which only happens for binary garbage that no filter admits).
LOG_LINES_SQL = """
SELECT topic, topic_partition, record_offset, timezone('UTC', record_ts) AS ts,
       try(decode(msg_value)) AS line, msg_value
FROM (SELECT DISTINCT topic, topic_partition, record_offset, record_ts, msg_value FROM request_log)
"""

TOKEN_FILTER_SQL = r"""
regexp_matches(line, '(^|[/?&\s])a=query($|[&\s])')
AND regexp_matches(line, '(^|[/?&\s])combine=fieldcheck($|[&\s])')
AND regexp_matches(line, '(^|[/?&\s])start=1($|[&\s])')
"""

SUBSTRING_FILTER_SQL = """
contains(line, 'combine=fieldcheck') AND contains(line, '&start=1') AND contains(line, 'a=query')
"""

# Kept search lines with their decoded text d and rejection reason.  Bytes
# that can never start a UTF-8 sequence (C0, C1, F5..FF) become U+FFFD before
# decoding, as the Java decoder does for them.
def _checked_lines_sql(keep: str) -> str:
    return rf"""
WITH lines AS ({LOG_LINES_SQL}),
searches AS (SELECT * FROM lines WHERE {keep}),
parts AS (SELECT *, substr(line, instr(line, 'a=query')) AS part FROM searches),
flagged AS (
  SELECT *, regexp_matches(part, '(?s)%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)') AS bad
  FROM parts),
checked AS (
  SELECT *,
    CASE WHEN NOT bad THEN '/' || url_decode(regexp_replace(replace(part, '+', ' '),
         '%([Cc][01]|[Ff][5-9A-Fa-f])', chr(65533), 'g')) END AS d
  FROM flagged)
"""


CHECKED_LINES_SQL = _checked_lines_sql(f"msg_value IS NOT NULL AND coalesce({TOKEN_FILTER_SQL}, false)")

EXTRACT_QUERIES_SQL = CHECKED_LINES_SQL + """
SELECT topic, topic_partition, record_offset, ts, left(d, length(d) - 14) AS query
FROM checked WHERE NOT bad AND length(d) >= 14
"""

REJECTED_LOG_LINES_SQL = CHECKED_LINES_SQL + """
SELECT topic, topic_partition, record_offset, ts, line,
       CASE WHEN bad THEN 'bad_escape' ELSE 'too_short' END AS reason
FROM checked WHERE bad OR length(d) < 14
"""

FILTER_SEARCHES_SQL = f"""
WITH lines AS ({LOG_LINES_SQL})
SELECT topic, topic_partition, record_offset, ts, line FROM lines
WHERE msg_value IS NOT NULL AND coalesce({TOKEN_FILTER_SQL}, false)
"""

FILTER_SEARCHES_SUBSTRING_SQL = f"""
WITH lines AS ({LOG_LINES_SQL})
SELECT topic, topic_partition, record_offset, ts, line FROM lines
WHERE msg_value IS NOT NULL AND coalesce({SUBSTRING_FILTER_SQL}, false)
"""

READ_LOG_STREAM_SQL = """
SELECT topic, topic_partition, record_offset, timezone('UTC', record_ts) AS record_ts, ts_type,
       msg_key, msg_value
FROM request_log
"""

DEDUPE_QUERIES_SQL = f"""
WITH q AS ({EXTRACT_QUERIES_SQL})
SELECT query, count(*) AS hits FROM q GROUP BY query
"""

FILTER_OUTCOMES_BY_DAY_SQL = _checked_lines_sql("true") + f"""
, outcomes AS (
  SELECT CAST(ts AS DATE) AS day,
    CASE WHEN msg_value IS NULL THEN 'null_value'
         WHEN NOT coalesce({TOKEN_FILTER_SQL}, false) THEN 'not_search'
         WHEN bad THEN 'bad_escape'
         WHEN length(d) < 14 THEN 'too_short'
         ELSE 'accepted' END AS outcome
  FROM checked)
SELECT day, outcome, count(*) AS records FROM outcomes GROUP BY day, outcome
"""


# --- Spark queries ---------------------------------------------------------


def read_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records read in batch with the declared message schema."""
    return Tables(spark, data_dir).request_log()


def extract_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records as UTF-8 log lines with their record time."""
    return logs.extract_log_lines(Tables(spark, data_dir).request_log())


def filter_searches(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """Log lines that are first-page query searches, by whole tokens.

    Filtered before the de-duplication, so only search lines are shuffled.
    """
    messages = Tables(spark, data_dir).request_log()
    return logs.dedupe_records(logs.search_messages(messages, config))


def filter_searches_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines that contain the three search markers anywhere."""
    return filter_searches(spark, data_dir, DEFAULT.literal())


def extract_queries(spark: SparkSession, data_dir: str, config: RankingConfig = DEFAULT) -> DataFrame:
    """One accepted search per distinct record: coordinates, ``ts``, ``query``."""
    return logs.accepted_searches(Tables(spark, data_dir).request_log(), config)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search lines that cannot be decoded into a query, with the reason."""
    messages = Tables(spark, data_dir).request_log()
    return logs.dedupe_records(logs.rejected_log_lines(logs.search_messages(messages)))


def dedupe_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct query strings with their number of accepted searches."""
    return popularity.dedupe_queries(extract_queries(spark, data_dir))


def filter_outcomes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and outcome, how many distinct records end that way."""
    outcomes = logs.record_outcomes(Tables(spark, data_dir).request_log())
    return outcomes.groupBy(utc_date("record_ts").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("records")
    )
