"""Ranking reports: position counts, JSON documents, keys and routing.

A report holds the providers of one type in one window, so its size is
bounded by ``k`` times the hits per reply; collecting it into one row is the
report itself, not a data-sized group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankscope.functions.providers import TYPE_CODES

WINDOW = ["window_start", "window_end"]


def position_counts_by_type(matrix: DataFrame) -> DataFrame:
    """Per window, type and provider: ``positionCounts`` as ``rank$count`` strings.

    Sorted by numeric rank, so ``4$2`` precedes ``30$1``.  Cells without a
    provider type are dropped.
    """
    cells = (
        matrix.where(F.col("type").isNotNull())
        .groupBy(*WINDOW, "type", "name")
        .agg(F.sort_array(F.collect_list(F.struct("hit_rank", "n"))).alias("cells"))
    )
    encoded = F.transform(
        "cells", lambda c: F.concat(c["hit_rank"].cast("string"), F.lit("$"), c["n"].cast("string"))
    )
    return cells.select(*WINDOW, "type", "name", encoded.alias("positionCounts"))


def report_rankings(position_counts: DataFrame) -> DataFrame:
    """Per window and type: ``_id`` (window end in epoch ms) and sorted ``rankings``."""
    return position_counts.groupBy(*WINDOW, "type").agg(
        F.sort_array(F.collect_list(F.struct("name", "positionCounts"))).alias("rankings"),
    ).withColumn("_id", F.unix_millis("window_end").cast("string"))


def ranking_reports(position_counts: DataFrame) -> DataFrame:
    """One compact JSON document per window and provider type.

    ``{"_id": ..., "type": ..., "rankings": [{"name": ..., "positionCounts":
    [...]}]}`` with providers in code-point order of their names.  ``_id`` is
    the window end, so a rerun of a window yields the same document.
    """
    reports = report_rankings(position_counts)
    value = F.to_json(F.struct("_id", "type", "rankings"))
    return reports.select(*WINDOW, "type", "_id", value.alias("value"))


def key_records(reports: DataFrame) -> DataFrame:
    """Keyed records: ``key`` = type followed by the report id."""
    return reports.select(F.concat("type", "_id").alias("key"), "value", "window_end")


def output_partition(key: Column, partitions: int = 3) -> Column:
    """The output partition for a record's key, from its first three characters.

    A numeric prefix is taken modulo ``partitions``; a type code by its
    zero-based rule order (PHY 0, DEN 1, PHA 2, HOS 3, FAC 4) modulo
    ``partitions``.  Null for keys fitting neither rule.
    """
    prefix = F.left(key, F.lit(3))
    numeric = F.when(prefix.rlike(r"^[+-]?[0-9]+$"), prefix.try_cast("int"))
    position = F.array_position(F.array(*[F.lit(c) for c in TYPE_CODES]), prefix)
    by_type = F.when(position > 0, (position - 1).cast("int"))
    return F.pmod(F.coalesce(numeric, by_type), F.lit(partitions)).cast("int")


def route_partitions(records: DataFrame, partitions: int = 3) -> DataFrame:
    """Add the output ``partition`` chosen from the key; records whose key fits no rule are dropped."""
    routed = records.withColumn("partition", output_partition(F.col("key"), partitions))
    return routed.where(F.col("partition").isNotNull()).select("key", "value", "partition", "window_end")


def with_withdrawals(records: DataFrame, windows: DataFrame, partitions: int = 3) -> DataFrame:
    """The records, and one with a null ``value`` for every report that ``windows`` could have but lack.

    A topic cannot be overwritten: after a rerun, the null value tells readers
    and log compaction that an older report under the key no longer holds.
    """
    keys = windows.select("window_end").distinct().select(
        F.explode(F.array(*[F.lit(c) for c in TYPE_CODES])).alias("type"), F.unix_millis("window_end").cast("string").alias("_id"),
        F.lit(None).cast("string").alias("value"), "window_end",
    )
    missing = route_partitions(key_records(keys), partitions).join(records.select("key"), "key", "left_anti")
    return records.unionByName(missing.select(*records.columns))


def report_size_by_type(rankings: DataFrame) -> DataFrame:
    """Per type: number of reports and the fewest, most and mean providers listed."""
    size = F.size("rankings")
    return rankings.groupBy("type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min(size).cast("long").alias("min_providers"),
        F.max(size).cast("long").alias("max_providers"),
        F.avg(size).alias("avg_providers"),
    )
