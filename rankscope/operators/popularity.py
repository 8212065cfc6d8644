"""Search popularity: counts, sliding windows and top-k.

Counting is a hash aggregate with a map-side partial count, so a search that
makes up a large share of all rows collapses to one row per task before the
shuffle.  Per-window top-k uses ``row_number() <= k``, which Catalyst plans
as a partial ``WindowGroupLimit`` before the exchange: each map task sends at
most ``k`` rows per window, however many queries a window holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, materialize
from rankscope.functions.dates import utc_date

WINDOW = ["window_start", "window_end"]


def dedupe_queries(searches: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per distinct query string (within ``by``) with its ``hits``.

    Identical searches are counted, never dropped: repeated searches are
    what popularity measures.
    """
    return searches.groupBy(*by, "query").agg(F.count(F.lit(1)).alias("hits"))


def with_windows(searches: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Each search once per sliding window that holds it (epoch-aligned, UTC)."""
    w = F.window("ts", config.window, config.slide)
    return searches.withColumn("window", w).select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in searches.columns],
    )


def windowed_query_counts(searches: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Searches of each query in each sliding window: ``W, query, hits``.

    Windows are ``config.window`` long and start every ``config.slide``;
    start inclusive, end exclusive, so with the defaults every search counts
    in two windows.  Works unchanged on a watermarked stream.
    """
    return (
        searches.groupBy(F.window("ts", config.window, config.slide).alias("window"), "query")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "query",
            "hits",
        )
    )


def _popularity_order():
    return [F.col("hits").desc(), F.col("query").asc()]


def top_per_group(counts: DataFrame, by: list[str], k: int, rank_col: str = "query_rank") -> DataFrame:
    """The ``k`` rows of each ``by`` group with the most hits, ranked from 1.

    Ties are broken by query text in code-point (UTF-8 byte) order, so ties
    never extend the list.
    """
    w = Window.partitionBy(*by).orderBy(*_popularity_order())
    return counts.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_queries(counts: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """The ``k`` most searched queries of each window: ``W, query_rank, query, hits``."""
    return top_per_group(counts, WINDOW, config.k).select(*WINDOW, "query_rank", "query", "hits")


def rank_within_groups(df: DataFrame, by: list[str], order: list, rank_col: str) -> DataFrame:
    """Dense 1-based position of every row within its ``by`` group, by ``order``.

    A window function would sort each whole group in one task, and a group
    here can hold every distinct query of a window.  Instead the rows are
    range-partitioned and sorted across all tasks, each row is tagged with its
    task and position, and a small table of per-task group spans supplies the
    offset of every task within every group.  That table has at most one row
    per task plus one per group, so broadcasting it is bounded.  The tagged
    rows are written to the shared checkpoint folder first, so the tags stay
    fixed between the two reads.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    tagged = materialize(
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id()),
        "ranked",
    )
    spans = tagged.groupBy("_part", *by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    ranked = tagged.join(F.broadcast(spans.select("_part", *by, "_first", "_before")), ["_part", *by])
    rank = (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast("int")
    return ranked.withColumn(rank_col, rank).drop("_part", "_pos", "_first", "_before")


def sort_by_popularity(counts: DataFrame) -> DataFrame:
    """Every query of each window with its 1-based ``popularity_rank``.

    Ordered by window end, then rank.  The ranking is spread over all tasks
    (:func:`rank_within_groups`), so a window with a very long tail of
    queries is not sorted by a single task.
    """
    ranked = rank_within_groups(counts, WINDOW, _popularity_order(), "popularity_rank")
    return ranked.orderBy("window_end", "popularity_rank").select(
        *WINDOW, "query", "hits", "popularity_rank"
    )


def top_queries_overall(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched queries over all searches, without windows."""
    top = dedupe_queries(searches).orderBy(*_popularity_order()).limit(k)
    # At most k rows remain, so a window without partitioning is cheap here.
    w = Window.orderBy(*_popularity_order())
    return top.select(F.row_number().over(w).alias("query_rank"), "query", "hits")


def top_queries_daily(searches: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most searched queries of each UTC calendar day."""
    daily = searches.groupBy(utc_date("ts").alias("day"), "query").agg(
        F.count(F.lit(1)).alias("hits")
    )
    return top_per_group(daily, ["day"], k).select("day", "query_rank", "query", "hits")


def search_volume_by_window(counts: DataFrame) -> DataFrame:
    """Per window: accepted ``searches`` and ``distinct_queries``."""
    return counts.groupBy(*WINDOW).agg(
        F.sum("hits").alias("searches"), F.count(F.lit(1)).alias("distinct_queries")
    )


def top_share_by_window(counts: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per window: all searches, the searches of its top-k queries, and their share.

    A high share means a few searches dominate the window, so the ranking
    report reflects most of its traffic.  The counts feed two aggregations,
    so they are written once to the shared checkpoint folder rather than
    recomputed from the log for each.
    """
    counts = materialize(counts, "window-counts")
    totals = counts.groupBy(*WINDOW).agg(F.sum("hits").alias("searches"))
    top = top_queries(counts, config).groupBy(*WINDOW).agg(F.sum("hits").alias("top_searches"))
    return totals.join(top, WINDOW).select(
        *WINDOW, "searches", "top_searches", (F.col("top_searches") / F.col("searches")).alias("top_share")
    )


def shareable_search_counts(searches: DataFrame, clients: int = 5) -> DataFrame:
    """Searches of each UTC day and query, for readers who must not learn what single people look for.

    A query is named only on days when at least ``clients`` different clients
    made it; the day's other searches are one row with a null query.  So a
    day's rows sum to all its searches.
    """
    by_client = searches.groupBy(utc_date("ts").alias("day"), "query", "client").agg(F.count("*").alias("n"))
    by_query = by_client.groupBy("day", "query").agg(F.sum("n").alias("n"), F.count("client").alias("clients"))
    named = F.when(F.col("clients") >= clients, F.col("query")).alias("query")
    return by_query.groupBy("day", named).agg(F.sum("n").alias("searches"))
