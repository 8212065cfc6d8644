"""Named queries on the ranking reports read back from the output topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankscope.config import DEFAULT, RankingConfig, new_work_dir
from rankscope.operators import published as pub
from rankscope.operators import upkeep
from rankscope.sources import sinks
from rankscope.sources.tables import Tables

# --- DuckDB statements of the same results --------------------------------

_CELL_OK = r"""coalesce(json_type(p) = 'VARCHAR'
   AND regexp_full_match(p->>'$', '([0-9]+)\$([0-9]+)')
   AND try_cast(split_part(p->>'$', '$', 1) AS INTEGER) > 0
   AND try_cast(split_part(p->>'$', '$', 2) AS BIGINT) > 0, false)"""

_ENTRY_OK = f"""coalesce(json_type(e, '$.name') = 'VARCHAR'
   AND json_type(e, '$.positionCounts') = 'ARRAY'
   AND coalesce(list_bool_and(list_transform(json_extract(e, '$.positionCounts[*]'), lambda p: {_CELL_OK})), true),
   false)"""

# Distinct records with their text, parsed value and validity.
CHECKED_REPORTS_SQL = f"""
WITH recs AS (SELECT DISTINCT topic, topic_partition, record_offset, record_ts, msg_key, msg_value
              FROM published_reports),
t AS (SELECT *, try(decode(msg_value)) AS s FROM recs),
j AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN s::JSON END AS v FROM t),
checked AS (
  SELECT *,
    CASE WHEN v IS NULL THEN 'not_json'
         WHEN NOT coalesce(
              json_type(v) = 'OBJECT'
              AND json_type(v, '$._id') = 'VARCHAR'
              AND regexp_full_match(v->>'$._id', '[0-9]+')
              AND try_cast(v->>'$._id' AS BIGINT) IS NOT NULL
              AND json_type(v, '$.type') = 'VARCHAR'
              AND v->>'$.type' IN ('PHY', 'DEN', 'PHA', 'HOS', 'FAC')
              AND json_type(v, '$.rankings') = 'ARRAY'
              AND coalesce(list_bool_and(list_transform(json_extract(v, '$.rankings[*]'), lambda e: {_ENTRY_OK})), true),
              false) THEN 'bad_shape' END AS reason
  FROM j),
valid AS (
  SELECT topic, topic_partition, record_offset, timezone('UTC', record_ts) AS record_ts,
         try(decode(msg_key)) AS msg_key, v->>'$.type' AS type, v->>'$._id' AS _id,
         CAST(v->>'$._id' AS BIGINT) AS report_id, s AS msg_value, v
  FROM checked WHERE reason IS NULL)
"""

PARSE_PUBLISHED_REPORTS_SQL = CHECKED_REPORTS_SQL + """,
entries AS (SELECT topic, topic_partition, record_offset, type, report_id,
                   unnest(json_extract(v, '$.rankings[*]')) AS e FROM valid),
cells AS (SELECT topic, topic_partition, record_offset, type, report_id, e->>'$.name' AS name,
                 unnest(json_extract_string(e, '$.positionCounts[*]')) AS p FROM entries)
SELECT topic, topic_partition, record_offset, type, report_id, name,
       CAST(split_part(p, '$', 1) AS INTEGER) AS hit_rank, CAST(split_part(p, '$', 2) AS BIGINT) AS n
FROM cells
"""

INVALID_PUBLISHED_REPORTS_SQL = CHECKED_REPORTS_SQL + """
SELECT topic, topic_partition, record_offset, try(decode(msg_key)) AS msg_key, s AS msg_value, reason
FROM checked WHERE reason IS NOT NULL
"""

LATEST_PUBLISHED_REPORTS_SQL = CHECKED_REPORTS_SQL + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY type, report_id
                     ORDER BY record_ts DESC, topic_partition DESC, record_offset DESC) AS pick,
                  count(*) OVER (PARTITION BY type, report_id) AS copies
           FROM valid)
SELECT type, report_id, topic, topic_partition, record_offset, msg_value, copies
FROM ranked WHERE pick = 1
"""

PROVIDER_REPORT_HISTORY_SQL = f"""
WITH cells AS ({PARSE_PUBLISHED_REPORTS_SQL}),
latest AS ({LATEST_PUBLISHED_REPORTS_SQL})
SELECT c.type, c.name, count(DISTINCT c.report_id) AS reports, sum(c.n)::BIGINT AS appearances,
       min(c.hit_rank) AS best_rank, min(c.report_id) AS first_report_id,
       max(c.report_id) AS last_report_id
FROM cells c SEMI JOIN latest l
  ON c.topic = l.topic AND c.topic_partition = l.topic_partition AND c.record_offset = l.record_offset
GROUP BY c.type, c.name
"""

REPORT_KEY_MISMATCH_SQL = CHECKED_REPORTS_SQL + """
SELECT topic, topic_partition, record_offset, msg_key, type, report_id,
  CASE WHEN starts_with(msg_key, type) AND regexp_full_match(substr(msg_key, 4), '[0-9]+')
       THEN try_cast(substr(msg_key, 4) AS BIGINT) - report_id END AS skew_ms
FROM valid WHERE msg_key IS DISTINCT FROM type || _id
"""

# A slot is one of the six-hour steps at which windows end.
MISSING_PUBLISHED_REPORTS_SQL = CHECKED_REPORTS_SQL + """,
span AS (SELECT epoch_ms(min(record_ts)) // 21600000 AS a, epoch_ms(max(record_ts)) // 21600000 AS b FROM published_reports),
due AS (SELECT unnest(range(a, b + 1)) AS slot, type FROM span, unnest(['PHY', 'DEN', 'PHA', 'HOS', 'FAC']) t(type)),
named AS (SELECT substr(k, 1, 3) AS type, try_cast(substr(k, 4) AS BIGINT) // 21600000 AS slot
          FROM (SELECT try(decode(msg_key)) AS k FROM checked WHERE reason IS NOT NULL)
          WHERE regexp_full_match(k, '(PHY|DEN|PHA|HOS|FAC)[0-9]+'))
SELECT timezone('UTC', to_timestamp(slot * 21600)) AS window_end, type,
       (SELECT count(*) FROM named n WHERE n.type = due.type AND n.slot = due.slot) AS unreadable
FROM due WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.type = due.type AND v.report_id // 21600000 = due.slot)
"""

# --- Spark queries ---------------------------------------------------------


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return pub.valid_reports(Tables(spark, data_dir).published_reports())


def parse_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid published reports flattened to one row per provider position."""
    return pub.parse_published_reports(_valid(spark, data_dir))


def invalid_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records that are not JSON or not shaped like a report."""
    return pub.invalid_published_reports(Tables(spark, data_dir).published_reports())


def latest_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid record per type and report id: the latest delivery."""
    return pub.latest_published_reports(_valid(spark, data_dir))


def provider_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provider: its ranking history across the kept published reports."""
    valid = _valid(spark, data_dir)
    return pub.provider_report_history(
        pub.parse_published_reports(valid), pub.latest_published_reports(valid)
    )


def report_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records whose key is not the type followed by the report id."""
    return pub.report_key_mismatch(_valid(spark, data_dir))


def missing_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window ends and provider types for which the topic holds no readable report."""
    return upkeep.missing_published_reports(Tables(spark, data_dir).published_reports())


CHANGES_SCHEMA = "topic string, partition int, key binary, change string, value string"


def run_report_migration(published: DataFrame, out: str, config: RankingConfig = DEFAULT, servers: str | None = None) -> None:
    """Bring the reports of the output topics into today's form.

    ``changes`` below the new folder ``out`` gets the records to send, and
    ``invalid`` the records that cannot be read, with the reason.  With
    ``servers`` the changes are sent as well, each to its own topic and
    partition; they are read from the folder, so a retry sends the same.
    """
    spark = published.sparkSession
    pub.invalid_published_reports(published.where("msg_value is not null")).write.parquet(f"{out}/invalid")
    upkeep.report_migration(upkeep.standing_reports(published), config).write.parquet(f"{out}/changes")
    if servers:
        sinks.kafka_writer(spark.read.schema(CHANGES_SCHEMA).parquet(f"{out}/changes"), servers, None).save()


def migrate_published_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that bring the earlier publisher's reports into today's form, and withdraw the ones they replace."""
    out = new_work_dir(spark, "migration")
    run_report_migration(Tables(spark, data_dir).published_reports(), out)
    return spark.read.schema(CHANGES_SCHEMA).parquet(f"{out}/changes")
