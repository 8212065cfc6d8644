"""Ranking reports read back from the output topic: validation and history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.functions import report_json as rj
from rankscope.operators.logs import dedupe_records
from rankscope.schemas import RECORD_KEY


def checked_reports(published: DataFrame) -> DataFrame:
    """Distinct records with ``v`` (VARIANT), ``valid`` and ``reason``."""
    v = rj.parse(F.col("msg_value"))
    checked = dedupe_records(published).withColumn("v", v)
    reason = (
        F.when(F.col("v").isNull(), F.lit("not_json"))
        .when(~rj.is_report(F.col("v")), F.lit("bad_shape"))
    )
    return checked.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def valid_reports(published: DataFrame) -> DataFrame:
    """Valid records: coordinates, time, key text, ``type``, ``report_id``, value."""
    return (
        checked_reports(published)
        .where(F.col("valid"))
        .select(
            *RECORD_KEY,
            "record_ts",
            rj.key_text(F.col("msg_key")).alias("msg_key"),
            rj.report_type(F.col("v")).alias("type"),
            rj.report_id(F.col("v")).alias("report_id"),
            rj.report_id_text(F.col("v")).alias("_id"),
            rj.value_text(F.col("msg_value")).alias("msg_value"),
            rj.rankings(F.col("v")).alias("rankings"),
        )
    )


def parse_published_reports(valid: DataFrame) -> DataFrame:
    """One row per (valid record, ranking entry, position count)."""
    entries = valid.select(*RECORD_KEY, "type", "report_id", F.explode("rankings").alias("e"))
    cells = entries.select(
        *RECORD_KEY, "type", "report_id",
        F.col("e.name").alias("name"),
        F.explode("e.positionCounts").alias("cell"),
    )
    return cells.select(
        *RECORD_KEY, "type", "report_id", "name",
        F.split_part("cell", F.lit("$"), F.lit(1)).cast("int").alias("hit_rank"),
        F.split_part("cell", F.lit("$"), F.lit(2)).cast("long").alias("n"),
    )


def invalid_published_reports(published: DataFrame) -> DataFrame:
    """Records whose value is not JSON or not shaped like a report."""
    return (
        checked_reports(published)
        .where(~F.col("valid"))
        .select(
            *RECORD_KEY,
            rj.key_text(F.col("msg_key")).alias("msg_key"),
            rj.key_text(F.col("msg_value")).alias("msg_value"),
            "reason",
        )
    )


def latest_published_reports(valid: DataFrame) -> DataFrame:
    """One record per (type, report_id): the latest delivery, with ``copies``."""
    pick = F.max(F.struct("record_ts", "topic_partition", "record_offset", "topic", "msg_value"))
    return (
        valid.groupBy("type", "report_id")
        .agg(pick.alias("p"), F.count(F.lit(1)).alias("copies"))
        .select(
            "type", "report_id",
            F.col("p.topic").alias("topic"),
            F.col("p.topic_partition").alias("topic_partition"),
            F.col("p.record_offset").alias("record_offset"),
            F.col("p.msg_value").alias("msg_value"),
            "copies",
        )
    )


def provider_report_history(cells: DataFrame, latest: DataFrame) -> DataFrame:
    """Per provider: reports listing it, appearances, best rank and id span."""
    kept = cells.join(latest.select(*RECORD_KEY), RECORD_KEY, "left_semi")
    return kept.groupBy("type", "name").agg(
        F.count_distinct("report_id").alias("reports"),
        F.sum("n").alias("appearances"),
        F.min("hit_rank").alias("best_rank"),
        F.min("report_id").alias("first_report_id"),
        F.max("report_id").alias("last_report_id"),
    )


def report_key_mismatch(valid: DataFrame) -> DataFrame:
    """Records whose key is not the type followed by the report id."""
    rest = F.substr(F.col("msg_key"), F.lit(4))
    skew = F.when(
        F.col("msg_key").startswith(F.col("type")) & rest.rlike(r"^[0-9]+\z"),
        rest.try_cast("long") - F.col("report_id"),
    )
    expected = F.concat(F.col("type"), F.col("_id"))
    return valid.where(~F.col("msg_key").eqNullSafe(expected)).select(
        *RECORD_KEY, "msg_key", "type", "report_id", skew.alias("skew_ms")
    )
