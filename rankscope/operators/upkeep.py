"""Upkeep of the output topic: reports that are missing, and old ones in need of today's form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, duration_micros
from rankscope.functions import report_json as rj
from rankscope.functions.providers import TYPE_CODES
from rankscope.operators.published import checked_reports
from rankscope.operators.reports import output_partition

PLACE = ["topic", "topic_partition", "msg_key"]


def covered_end(millis: Column, config: RankingConfig = DEFAULT) -> Column:
    """The last window end at or before an instant; both in epoch milliseconds.

    The earlier publisher wrote the time of sending where reports now have their window's end.
    """
    slide = duration_micros(config.slide) // 1000
    return millis - F.pmod(millis - duration_micros(config.window) // 1000 % slide, F.lit(slide))


def missing_published_reports(published: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Reports that the topic should hold but no readable record gives: ``window_end``, ``type``, ``unreadable``.

    Due is one report for each provider type and window end between the first
    and the last record.  ``unreadable`` counts the invalid records whose key
    names the report.  Without records, nothing is missing.
    """
    ends = [covered_end(F.unix_millis(f("record_ts")), config) for f in (F.min, F.max)]
    due = published.agg(F.sequence(*ends, F.lit(duration_micros(config.slide) // 1000)).alias("ends"))
    due = due.select(F.explode("ends").alias("end")).select("end", F.explode(F.array(*[F.lit(c) for c in TYPE_CODES])).alias("type"))

    key = rj.key_text(F.col("msg_key"))
    named = key.rlike(rf"^({'|'.join(TYPE_CODES)})[0-9]+\z")
    found = checked_reports(published).select(
        "valid",
        F.when(F.col("valid"), rj.report_type(F.col("v"))).when(named, F.left(key, F.lit(3))).alias("type"),
        covered_end(F.when(F.col("valid"), rj.report_id(F.col("v"))).when(named, F.substr(key, F.lit(4)).try_cast("long")), config).alias("end"),
    )
    found = found.groupBy("end", "type").agg(F.max("valid").alias("valid"), F.count("*").alias("unreadable"))
    missing = due.join(found, ["end", "type"], "left").where("valid is null or not valid")
    return missing.select(F.timestamp_millis("end").alias("window_end"), "type", F.coalesce("unreadable", F.lit(0)).alias("unreadable"))


def standing_reports(published: DataFrame) -> DataFrame:
    """The last record of each key and partition, checked; earlier ones are replaced and count no more.

    Null values, which withdraw a key's report, are left out.
    """
    columns = [c for c in published.columns if c not in PLACE]
    last = published.groupBy(*PLACE).agg(F.max_by(F.struct(*columns), "record_offset").alias("last"))
    return checked_reports(last.select(*PLACE, "last.*").where(F.col("msg_value").isNotNull()))


def _sorted(items: Column, by, value) -> Column:
    """``value`` of each item in order of ``by``; equal ones keep their order."""
    return F.transform(F.sort_array(F.transform(items, lambda x, i: F.struct(by(x).alias("by"), i.alias("i"), value(x).alias("value")))), lambda x: x["value"])


def clean_rankings(rankings: Column) -> Column:
    """Entries by name, and their position counts by rank."""

    def entry(e: Column) -> Column:
        counts = _sorted(e["positionCounts"], lambda c: F.split_part(c, F.lit("$"), F.lit(1)).cast("int"), lambda c: c)
        return F.struct(e["name"].alias("name"), counts.alias("positionCounts"))

    return _sorted(rankings, lambda e: e["name"], entry)


def report_migration(standing: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Records to send so that each topic holds one report, in today's form, for every window and type that had any.

    ``change`` is ``write`` for a report whose place lacks it, and ``withdraw``,
    with a null ``value``, for any other place with a valid report.  Of several
    reports for one window and type the latest record counts.  Invalid records
    stay where no report replaces them.  Once these records are sent, nothing is
    left to send.
    """
    valid = standing.where("valid").select(
        *PLACE, "record_ts", "record_offset", rj.report_type(F.col("v")).alias("type"),
        covered_end(rj.report_id(F.col("v")), config).cast("string").alias("_id"),
        rj.rankings(F.col("v")).alias("rankings"), F.to_json("v").alias("now"),
    )
    latest = valid.groupBy("topic", "type", "_id").agg(F.max_by("rankings", F.struct("record_ts", "topic_partition", "record_offset")).alias("rankings"))
    key = F.concat("type", "_id")
    clean = latest.select(
        "topic", output_partition(key, config.partitions).alias("partition"), key.cast("binary").alias("key"),
        F.to_json(F.struct("_id", "type", clean_rankings(F.col("rankings")).alias("rankings"))).alias("value"),
    )
    places = valid.select("topic", F.col("topic_partition").alias("partition"), F.col("msg_key").alias("key"), "now")
    both = clean.unionByName(places, allowMissingColumns=True).groupBy("topic", "partition", "key").agg(F.max("value").alias("value"), F.max("now").alias("now"))
    same = F.to_json(F.parse_json("value")).eqNullSafe(F.col("now"))  # both as parsed, so spacing and field order do not matter
    change = F.when(F.col("value").isNull(), "withdraw").otherwise("write")
    return both.where(~same).select("topic", "partition", "key", change.alias("change"), "value")
