"""Data-quality audits of the raw log, the popularity lists and the replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, duration_micros
from rankscope.functions import replies as xml
from rankscope.functions import text
from rankscope.functions.providers import provider_type
from rankscope.operators.logs import dedupe_records
from rankscope.operators.popularity import with_windows
from rankscope.schemas import RECORD_KEY

PARTITION = ["topic", "topic_partition"]


def duplicate_records(messages: DataFrame) -> DataFrame:
    """Topic coordinates stored in more than one row, with the number of copies."""
    return (
        messages.groupBy(*RECORD_KEY)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def resent_lines(log: DataFrame) -> DataFrame:
    """Non-empty line texts carried by two or more distinct records.

    ``log`` holds decoded lines, repeats of a record included.  Lines are
    first grouped by a 64-bit hash with their record coordinates, which
    shuffles fixed-width rows instead of the text; only lines whose hash is
    carried by two or more records are then grouped exactly by their text, so
    a hash collision can add a candidate but never changes the result.
    """
    lines = log.where(F.col("line") != "").withColumn("_h", F.xxhash64("line"))
    repeated = (
        lines.select("_h", *RECORD_KEY)
        .distinct()
        .groupBy("_h")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select("_h")
    )
    candidates = dedupe_records(
        lines.join(repeated, "_h", "left_semi").select(*RECORD_KEY, "ts", "line")
    )
    return (
        candidates.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("records") >= 2)
    )


def with_latest_before(records: DataFrame, time: str, block_size: int = 1_000_000) -> DataFrame:
    """Add ``latest_before``, the greatest ``time`` of any lower offset of the record's topic partition.

    A running maximum along offsets is a prefix scan over a whole topic
    partition, which can be far too large for one task.  The offsets are cut
    into blocks of ``block_size``: the maximum of every earlier block comes
    from a small per-block table, and only the scan inside one block runs as
    a window function.  No task sees more than one block of one partition.
    Copies of a record share its offset and time, so they do not raise the
    maximum of *lower* offsets (a range frame excludes equal offsets).
    """
    recs = records.withColumn("block", F.floor(F.col("record_offset") / F.lit(block_size)))
    blocks = recs.groupBy(*PARTITION, "block").agg(F.max(time).alias("block_max"))
    earlier = Window.partitionBy(*PARTITION).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(
        *PARTITION, "block", F.max("block_max").over(earlier).alias("prior_max")
    )
    inside = Window.partitionBy(*PARTITION, "block").orderBy("record_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    scanned = recs.withColumn("local_max", F.max(time).over(inside)).join(
        prior, [*PARTITION, "block"], "left"
    )
    return scanned.select(*records.columns, F.greatest("local_max", "prior_max").alias("latest_before"))


def late_records(
    messages: DataFrame, max_lag: str = "10 minutes", block_size: int = 1_000_000
) -> DataFrame:
    """Records whose time trails the greatest time of any lower offset of their partition.

    Only the late rows are de-duplicated; copies do not change the verdict.
    """
    scanned = with_latest_before(messages.select(*RECORD_KEY, "record_ts"), "record_ts", block_size)
    lag_us = F.unix_micros("latest_before") - F.unix_micros("record_ts")
    late = scanned.where(lag_us > F.lit(duration_micros(max_lag))).select(
        *RECORD_KEY, "record_ts", F.floor(lag_us / F.lit(1_000_000)).cast("long").alias("lag_seconds")
    )
    return dedupe_records(late)


def case_variant_queries(query_counts: DataFrame) -> DataFrame:
    """Folded (lower-cased) forms shared by two or more distinct queries."""
    return (
        query_counts.groupBy(F.lower("query").alias("folded"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("hits").alias("hits"))
        .where(F.col("variants") >= 2)
    )


def encoding_variant_merges(search_lines: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Queries produced by two or more distinct raw (undecoded) forms.

    ``search_lines`` are the filtered records with ``query`` and ``reason``
    from :func:`rankscope.operators.logs.with_query`.
    """
    part = text.query_part(F.col("line"), config.marker)
    accepted = search_lines.where(F.col("reason").isNull()).withColumn(
        "raw", text.drop_last(part, config.trim)
    )
    return (
        accepted.groupBy("query")
        .agg(F.count_distinct("raw").alias("raw_forms"), F.count(F.lit(1)).alias("hits"))
        .where(F.col("raw_forms") >= 2)
    )


def rising_queries(counts: DataFrame, window: str = "12 hours", min_hits: int = 20, factor: int = 3) -> DataFrame:
    """Window counts that jump against the non-overlapping window before them.

    Each count row is emitted twice - as the current count of its own window
    and as the previous count of the window starting ``window`` later - and
    the two meet in one aggregation, so the counts are read once and no join
    pairs rows.
    """
    later = F.col("window_start") + F.expr(f"INTERVAL {window}")
    roles = F.array(
        F.struct(F.col("window_start").alias("w"), F.col("hits").alias("cur"), F.lit(None).cast("long").alias("prev")),
        F.struct(later.alias("w"), F.lit(None).cast("long").alias("cur"), F.col("hits").alias("prev")),
    )
    paired = (
        counts.select("query", F.inline(roles))
        .groupBy("w", "query")
        .agg(F.max("cur").alias("hits"), F.coalesce(F.max("prev"), F.lit(0)).cast("long").alias("prev_hits"))
    )
    return paired.where(
        F.col("hits").isNotNull() & (F.col("hits") >= min_hits) & (F.col("hits") >= F.lit(factor) * F.col("prev_hits"))
    ).select(
        F.col("w").alias("window_start"),
        (F.col("w") + F.expr(f"INTERVAL {window}")).alias("window_end"),
        "query", "hits", "prev_hits",
    )


def top_query_churn(top: DataFrame, slide: str = "6 hours", window: str = "12 hours") -> DataFrame:
    """Queries entering and leaving the top list against the previous window.

    Each top row stands once for its own window and once, as the previous
    list, for the window starting ``slide`` later; one aggregation per
    (window, query) then tells entries from exits.
    """
    later = F.col("window_start") + F.expr(f"INTERVAL {slide}")
    roles = F.array(
        F.struct(F.col("window_start").alias("w"), F.lit(True).alias("is_cur"), F.lit(False).alias("is_prev")),
        F.struct(later.alias("w"), F.lit(False).alias("is_cur"), F.lit(True).alias("is_prev")),
    )
    per_query = (
        top.select("query", F.inline(roles))
        .groupBy("w", "query")
        .agg(F.max("is_cur").alias("cur"), F.max("is_prev").alias("prev"))
    )
    per_window = per_query.groupBy("w").agg(
        F.count(F.when(F.col("cur") & ~F.col("prev"), 1)).alias("entered"),
        F.count(F.when(F.col("prev") & ~F.col("cur"), 1)).alias("left"),
        F.count(F.when(F.col("cur"), 1)).alias("current"),
    )
    return per_window.where(F.col("current") > 0).select(
        F.col("w").alias("window_start"),
        (F.col("w") + F.expr(f"INTERVAL {window}")).alias("window_end"),
        "entered",
        "left",
    )


def query_rank_history(top: DataFrame) -> DataFrame:
    """Per query ever in a top list: windows, best rank, first and last window end."""
    return top.groupBy("query").agg(
        F.count_distinct("window_start").alias("windows"),
        F.min("query_rank").alias("best_rank"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
    )


def successful_replies(replies: DataFrame, layout: xml.ReplyLayout = xml.LAYOUT) -> DataFrame:
    """Distinct recorded replies that are not failures and report success.

    Adds ``reply_id`` (unique per distinct reply) and the parsed ``parsed``.
    """
    distinct = replies.where(F.col("error_kind").isNull()).dropDuplicates(
        ["request", "answered_at", "body", "error_kind"]
    )
    parsed = xml.with_parsed(distinct, layout=layout)
    return parsed.where(~xml.is_malformed(F.col("parsed")) & xml.is_success(F.col("parsed"))).withColumn(
        "reply_id", F.monotonically_increasing_id()
    )


def collection_inventory(successful: DataFrame) -> DataFrame:
    """Per collection across all successful replies: type, hits and replies."""
    hits = successful.select("reply_id", F.explode(xml.hits(F.col("parsed"))).alias("hit")).select(
        "reply_id", xml.hit_collection(F.col("hit")).alias("collection")
    )
    return (
        hits.where(F.col("collection").isNotNull())
        .groupBy("collection")
        .agg(F.count(F.lit(1)).alias("hits"), F.count_distinct("reply_id").alias("replies"))
        .select("collection", provider_type(F.col("collection")).alias("type"), "hits", "replies")
    )


def reply_hit_depth(successful: DataFrame) -> DataFrame:
    """How many successful replies have each number of hits."""
    return successful.groupBy(xml.hit_count(F.col("parsed")).cast("int").alias("hit_count")).agg(
        F.count(F.lit(1)).alias("replies")
    )


def late_searches_by_window(searches: DataFrame, late: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per window: accepted searches, how many of them arrived late, and the share.

    ``late`` lists late records (:func:`late_records`).  A window with a high
    share loses searches in a stream whose watermark is shorter than the lag.
    """
    flagged = searches.join(
        late.select(*RECORD_KEY).withColumn("_late", F.lit(True)), RECORD_KEY, "left"
    )
    return (
        with_windows(flagged, config)
        .groupBy("window_start", "window_end")
        .agg(F.count(F.lit(1)).alias("searches"), F.count("_late").alias("late_searches"))
        .withColumn("late_share", F.col("late_searches") / F.col("searches"))
    )
