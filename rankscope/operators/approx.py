"""Bounded-error sketches per sliding window.

All three are mergeable aggregates: each task builds a sketch per window and
the sketches are merged after the shuffle, so memory per window is fixed by
the sketch parameters and not by the number of searches or queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = ["window_start", "window_end"]


def approx_distinct_queries(windowed_searches: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct queries per window."""
    return windowed_searches.groupBy(*WINDOW).agg(
        F.approx_count_distinct("query", rsd).cast("double").alias("est_distinct_queries")
    )


def approx_top_queries(windowed_searches: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Frequent-items sketch per window: about ``k`` heavy hitters with estimates.

    The sketch tracks ``tracked`` items; its count error is a small fraction
    of the window's searches (well under one percent at the default size).
    """
    top = windowed_searches.groupBy(*WINDOW).agg(
        F.expr(f"approx_top_k(query, {int(k)}, {int(tracked)})").alias("items")
    )
    return top.select(*WINDOW, F.explode("items").alias("item")).select(
        *WINDOW,
        F.col("item.item").alias("query"),
        F.col("item.count").cast("long").alias("est_hits"),
    )


def approx_hit_count_quantiles(counts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-query search counts in each window."""
    q = F.percentile_approx("hits", [0.5, 0.9, 0.99], accuracy)
    return counts.groupBy(*WINDOW).agg(q.alias("q")).select(
        *WINDOW,
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
        F.col("q")[2].cast("long").alias("p99"),
    )
