"""How the places of providers change, from reply to reply and from window to window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, materialize
from rankscope.functions import replies as xml
from rankscope.operators.rankings import classify_providers
from rankscope.operators.replay import explode_ranked_hits, filter_successful_responses


def provider_position_history(replies: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Which provider each request showed at which place, and from when until when.

    One row for each run of usable replies that give a provider the same best
    rank.  ``valid_to`` is when the next usable reply came, null for the last
    one.  Failed and unusable replies change nothing.  Of several usable replies
    at one instant the greatest body counts.
    """
    recorded = replies.where(F.col("error_kind").isNull() & F.col("answered_at").isNotNull())
    parsed = xml.with_parsed(recorded.select("request", "answered_at", "body"), layout=config.reply_layout)
    usable = parsed.where(~xml.is_malformed(F.col("parsed")) & xml.is_success(F.col("parsed")))
    usable = usable.groupBy("request", "answered_at").agg(F.max_by(xml.hits(F.col("parsed")), "body").alias("hits"))

    over_time = Window.partitionBy("request").orderBy("answered_at")
    usable = usable.withColumns({"number": F.row_number().over(over_time), "next_at": F.lead("answered_at").over(over_time)})
    reply = ["request", "answered_at", "number", "next_at"]
    hits = usable.select(*reply, F.posexplode("hits").alias("pos", "hit"))
    hits = hits.select(*reply, (F.col("pos") + 1).alias("rank"), xml.hit_name(F.col("hit")).alias("name"), xml.hit_collection(F.col("hit")).alias("collection"))
    places = classify_providers(hits).where(F.col("type").isNotNull()).groupBy(*reply, "type", "name").agg(F.min("rank").cast("int").alias("place"))

    # Within a run, the reply's number and the number of replies with this place grow alike.
    same = Window.partitionBy("request", "type", "name", "place").orderBy("number")
    runs = places.withColumn("run", F.col("number") - F.row_number().over(same)).groupBy("request", "type", "name", "place", "run")
    return runs.agg(F.min("answered_at").alias("valid_from"), F.max_by("next_at", "number").alias("valid_to")).drop("run")


def ranking_change_causes(replayed: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per window, provider type and name: appearances before and after, and what the difference comes from.

    ``replayed`` holds the top queries of all windows with their replies.  Each
    window is compared with the one a slide earlier, where both have top queries.
    ``by_searches`` counts queries that only one of the two lists has,
    ``by_missing_replies`` those in both lists with a usable reply in one window
    only, ``by_results`` those answered in both.  The three sum to the difference.
    """
    successful = filter_successful_responses(replayed, keep_parsed=True, layout=config.reply_layout)
    successful = materialize(successful.drop("body"), "successful")
    hits = classify_providers(explode_ranked_hits(successful)).where(F.col("type").isNotNull())
    shown = hits.groupBy("window_start", "query", "type", "name").agg(F.count("*").alias("n"))
    answered = successful.select("window_start", "query", F.lit(True).alias("answered"))
    tops = replayed.select("window_start", "query").join(answered, ["window_start", "query"], "left")
    tops = tops.select(F.col("window_start").alias("other"), "query", F.coalesce("answered", F.lit(False)).alias("answered"))

    slide = F.expr(f"INTERVAL {config.slide}")
    windows = replayed.select("window_start", "window_end").distinct()
    compared = windows.join(windows.select((F.col("window_start") + slide).alias("window_start")), "window_start")

    # Appearances count for their own window, and against the next one.
    roles = F.array(
        F.struct(F.col("window_start").alias("start"), (F.col("window_start") - slide).alias("other"), F.lit(1).alias("sign")),
        F.struct((F.col("window_start") + slide).alias("start"), (F.col("window_start") + slide).alias("other"), F.lit(-1).alias("sign")),
    )
    shown = shown.select("query", "type", "name", "n", F.inline(roles)).withColumnRenamed("start", "window_start")
    shown = shown.join(compared, "window_start").join(tops, ["other", "query"], "left")

    def total(condition, value=F.col("n") * F.col("sign")):
        return F.sum(F.when(condition, value).otherwise(0))

    return shown.groupBy("window_start", "window_end", "type", "name").agg(
        total(F.col("sign") < 0, F.col("n")).alias("before"),
        total(F.col("sign") > 0, F.col("n")).alias("after"),
        total(F.col("answered").isNull()).alias("by_searches"),
        total(~F.col("answered")).alias("by_missing_replies"),
        total(F.col("answered")).alias("by_results"),
    )
