"""Provider classification and the provider-by-rank matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.functions.providers import PROVIDER_RULES, provider_type, type_label

WINDOW = ["window_start", "window_end"]
CELL = [*WINDOW, "type", "name", "hit_rank"]


def classify_providers(hits: DataFrame, rules=PROVIDER_RULES) -> DataFrame:
    """Give each hit a provider ``type`` and a ``label`` of ``<type> @ <name>``.

    Hits without a name or a collection are dropped.  Unclassified
    collections give a null type and label.
    """
    return (
        hits.where(F.col("name").isNotNull() & F.col("collection").isNotNull())
        .withColumn("type", provider_type(F.col("collection"), rules))
        .withColumn("label", type_label(F.col("type"), F.col("name")))
    )


def rank_matrix(classified: DataFrame, mode: str = "count") -> DataFrame:
    """How many of a window's top queries list each provider at each rank.

    ``mode="count"`` counts hits; ``mode="presence"`` marks every existing
    cell with 1, as the earlier publisher did.  Unclassified providers stay
    with a null type.  Not weighted by query popularity.
    """
    if mode not in ("count", "presence"):
        raise ValueError(f"unknown matrix mode {mode!r}")
    counts = classified.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n"))
    if mode == "presence":
        counts = counts.withColumn("n", F.lit(1).cast("long"))
    return counts


def provider_type_mix_by_window(classified: DataFrame) -> DataFrame:
    """Per window and type (null kept): hits, distinct providers, contributing queries."""
    return classified.groupBy(*WINDOW, "type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("name").alias("providers"),
        F.count_distinct("query_rank").alias("queries"),
    )


def provider_exposure_totals(matrix: DataFrame) -> DataFrame:
    """Per provider over all windows: windows, appearances, best rank, rank-1 count."""
    typed = matrix.where(F.col("type").isNotNull())
    return typed.groupBy("type", "name").agg(
        F.count_distinct("window_start").alias("windows"),
        F.sum("n").alias("appearances"),
        F.min("hit_rank").alias("best_rank"),
        F.coalesce(F.sum(F.when(F.col("hit_rank") == 1, F.col("n"))), F.lit(0)).cast("long").alias("rank1"),
    )


def rank1_leaders_by_type(matrix: DataFrame) -> DataFrame:
    """Per window and type, the providers most often ranked first (ties kept)."""
    firsts = matrix.where(F.col("type").isNotNull() & (F.col("hit_rank") == 1))
    w = Window.partitionBy(*WINDOW, "type")
    return (
        firsts.withColumn("top_n", F.max("n").over(w))
        .where(F.col("n") == F.col("top_n"))
        .select(*WINDOW, "type", "name", "n")
    )


def provider_churn_by_type(matrix: DataFrame, slide: str = "6 hours") -> DataFrame:
    """Per window and provider type: providers entering and leaving its report.

    A provider is in a window's report when the window's matrix lists it with
    that type.  Each listing stands once for its own window and once, as the
    previous report, for the window starting ``slide`` later, and one
    aggregation per (window, type, provider) tells entries from exits.
    """
    listed = matrix.where(F.col("type").isNotNull()).select("window_start", "type", "name").distinct()
    later = F.col("window_start") + F.expr(f"INTERVAL {slide}")
    roles = F.array(
        F.struct(F.col("window_start").alias("w"), F.lit(True).alias("cur"), F.lit(False).alias("prev")),
        F.struct(later.alias("w"), F.lit(False).alias("cur"), F.lit(True).alias("prev")),
    )
    per_provider = (
        listed.select("type", "name", F.inline(roles))
        .groupBy("w", "type", "name")
        .agg(F.max("cur").alias("cur"), F.max("prev").alias("prev"))
    )
    per_type = per_provider.groupBy("w", "type").agg(
        F.count(F.when(F.col("cur"), 1)).alias("providers"),
        F.count(F.when(F.col("cur") & ~F.col("prev"), 1)).alias("entered"),
        F.count(F.when(F.col("prev") & ~F.col("cur"), 1)).alias("left"),
    )
    return per_type.where(F.col("providers") > 0).select(
        F.col("w").alias("window_start"), "type", "providers", "entered", "left"
    )


def provider_rank_volatility(matrix: DataFrame, slide: str = "6 hours") -> DataFrame:
    """Per provider and type: how far its best rank moves between consecutive windows.

    Windows are consecutive when one starts ``slide`` after the other; a gap is
    not bridged.  A provider has at most one row per window here, however many
    searches list it.
    """
    best = matrix.where(F.col("type").isNotNull()).groupBy("type", "name", "window_start").agg(F.min("hit_rank").alias("best"))
    over_time = Window.partitionBy("type", "name").orderBy("window_start")
    follows = F.lag("window_start").over(over_time) + F.expr(f"INTERVAL {slide}") == F.col("window_start")
    moves = best.select("type", "name", F.when(follows, F.abs(F.col("best") - F.lag("best").over(over_time))).alias("move"))
    return moves.groupBy("type", "name").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count("move").alias("pairs"),
        F.avg("move").alias("mean_move"),
        F.max("move").alias("max_move"),
    )
