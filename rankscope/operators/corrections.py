"""Corrections of published rankings: what late searches change.

A stream publishes a window when its watermark passes the window's end, so
searches that arrive later are missing from the report.  Counting them again
changes few windows; only those are replayed and published anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig
from rankscope.operators.audit import with_latest_before
from rankscope.operators.popularity import WINDOW, top_per_group, with_windows


def counts_in_time(searches: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Searches of each query in each window: all ``hits``, and ``in_time`` those before the window closed.

    A window is closed for a search when a lower offset of its topic partition
    holds a search at or after the window's end plus the watermark.  A search
    can be late for one of its windows and in time for the other.
    """
    closed = F.col("latest_before") >= F.col("window_end") + F.expr(f"INTERVAL {config.watermark}")
    return (
        with_windows(with_latest_before(searches, "ts"), config)
        .groupBy(*WINDOW, "query")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_if(~F.coalesce(closed, F.lit(False))).alias("in_time"))
    )


def changed_top_queries(counts: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """The top queries of windows where late searches put other queries into the list.

    ``run`` is ``full`` for the list over all searches and ``first`` for the
    one over searches in time.  A report depends only on which queries are in
    the list, so windows with the same queries in both need no second look.
    """
    hits = F.create_map(F.lit("full"), "hits", F.lit("first"), "in_time")
    both = counts.select(*WINDOW, "query", F.explode(hits).alias("run", "hits")).where("hits > 0")
    tops = top_per_group(both, [*WINDOW, "run"], config.k).select(*WINDOW, "query_rank", "query", "hits", "run")
    in_one = tops.groupBy(*WINDOW, "query").agg(F.count(F.lit(1)).alias("runs")).where("runs = 1")
    return tops.join(in_one.select(*WINDOW).distinct(), WINDOW, "left_semi")


def record_changes(first: DataFrame, full: DataFrame) -> DataFrame:
    """Records of ``full`` that ``first`` lacks or has with another value, and those only ``first`` has.

    ``change`` is ``new``, ``changed`` or ``withdrawn``; a withdrawn record has
    a null ``value``, which also removes its key from a compacted topic.
    Reports are written in one canonical form, so equal documents are equal text.
    """
    old = first.select("key", *[F.col(c).alias(f"old_{c}") for c in ("value", "partition", "window_end")])
    change = F.when(F.col("old_value").isNull(), "new").when(F.col("value").isNull(), "withdrawn").otherwise("changed")
    return (
        full.join(old, "key", "full_outer")
        .where(~F.col("value").eqNullSafe(F.col("old_value")))
        .select(
            "key", change.alias("change"), "value",
            *[F.coalesce(c, f"old_{c}").alias(c) for c in ("partition", "window_end")],
        )
    )
