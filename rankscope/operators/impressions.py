"""Which replies searches saw, over all searches and not only each window's top ten."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, duration_micros, materialize
from rankscope.functions import replies as xml
from rankscope.functions import text
from rankscope.functions.dates import utc_date
from rankscope.operators.rankings import classify_providers
from rankscope.operators.replay import rewrite_requests

REPLY = ["request", "answered_at"]
SLOT = "10 minutes"


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One reply for each request and instant: the greatest body, then the greatest error kind."""
    kept = replies.where(F.col("answered_at").isNotNull()).groupBy(*REPLY).agg(F.max(F.struct("body", "error_kind")).alias("reply"))
    return kept.select(*REPLY, "reply.*")


def seen_replies(asked: DataFrame, replies: DataFrame, slot: str = SLOT) -> DataFrame:
    """Add ``answered_at``: when the last reply to the row's ``request`` at or before its ``ts`` was given; null without one.

    Searches and replies are never paired.  Time is cut into short slots.  Within
    a slot, both are put in order and the last reply is carried forward; what a
    slot begins with is carried from slot to slot, of which there are few.  So
    rows grow with searches plus replies, and a popular request is spread over
    its slots.
    """
    place = F.floor(F.unix_micros("ts") / duration_micros(slot)).alias("slot")
    given = replies.select("request", F.col("answered_at").alias("ts"), "answered_at")
    events = asked.withColumn("is_search", F.lit(True)).unionByName(given.withColumn("is_search", F.lit(False)), allowMissingColumns=True)
    events = events.select("*", place)

    slots = events.groupBy("request", "slot").agg(F.max("answered_at").alias("last"))
    earlier = Window.partitionBy("request").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select("request", "slot", F.last("last", ignorenulls=True).over(earlier).alias("before"))

    so_far = Window.partitionBy("request", "slot").orderBy("ts", "is_search").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = events.withColumn("answered_at", F.last("answered_at", ignorenulls=True).over(so_far)).where("is_search")
    found = within.join(slots, ["request", "slot"]).withColumn("answered_at", F.coalesce("answered_at", "before"))
    return found.select(*asked.columns, "answered_at")


def _searches_by_reply(searches: DataFrame, replies: DataFrame, config: RankingConfig, *groups: Column) -> DataFrame:
    """(request, answered_at, groups, n): how many searches of each group saw each reply."""
    asked = materialize(rewrite_requests(searches, config).select("request", "ts", *groups), "asked")
    seen = seen_replies(asked, replies.select(*REPLY))
    return seen.groupBy(*[c for c in seen.columns if c != "ts"]).agg(F.count("*").alias("n"))


def _usable(replies: DataFrame, config: RankingConfig) -> DataFrame:
    parsed = xml.with_parsed(replies.where(F.col("error_kind").isNull()), layout=config.reply_layout)
    return parsed.where(~xml.is_malformed(F.col("parsed")) & xml.is_success(F.col("parsed")))


def _typed_hits(usable: DataFrame) -> DataFrame:
    """(request, answered_at, rank, name, type) of hits that count for a provider type."""
    hits = usable.select(*REPLY, F.posexplode(xml.hits(F.col("parsed"))).alias("pos", "hit"))
    hits = hits.select(*REPLY, (F.col("pos") + 1).alias("rank"), xml.hit_name(F.col("hit")).alias("name"), xml.hit_collection(F.col("hit")).alias("collection"))
    return classify_providers(hits).where(F.col("type").isNotNull())


def daily_provider_impressions(searches: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per UTC day, provider type and name: searches that listed it, those that listed it first, and its mean rank.

    A search (``ts``, ``query``) saw the reply recorded last before it; a failed
    or unusable reply shows nobody.  A provider that a reply lists several times
    counts once, at its best rank.  Searches are counted per reply and day
    before the providers join, so a popular search adds few rows there.
    """
    kept = materialize(distinct_replies(replies), "replies")
    seen = _searches_by_reply(searches, kept, config, utc_date("ts").alias("day"))
    listed = _typed_hits(_usable(kept, config)).groupBy(*REPLY, "type", "name").agg(F.min("rank").alias("rank"))
    return seen.join(listed, REPLY).groupBy("day", "type", "name").agg(
        F.sum("n").alias("searches"),
        F.sum(F.when(F.col("rank") == 1, F.col("n")).otherwise(0)).alias("first_place"),
        (F.sum(F.col("n") * F.col("rank")) / F.sum("n")).alias("mean_rank"),
    )


def search_term(line: Column) -> Column:
    """What a search line asks for: its first ``text`` parameter, decoded, in lower case and evenly spaced; null when empty."""
    decoded = text.percent_decode(F.regexp_extract(line, r"&text=([^&\s]*)", 1))
    return F.nullif(F.trim(F.regexp_replace(F.lower(decoded), r"[ \t\r\n]+", " ")), F.lit(""))


def unmet_search_demand(searches: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per search term: its searches, those with a usable reply, and those whose reply shows no provider of a known type.

    ``searches`` holds ``ts``, ``query`` and the raw ``line`` from its marker on.
    Case, encoding and spacing do not split a term; searches without a term
    share the null one.
    """
    kept = materialize(distinct_replies(replies), "replies")
    seen = _searches_by_reply(searches, kept, config, search_term(F.col("line")).alias("term"))
    usable = _usable(kept, config)
    shown = usable.select(*REPLY).join(_typed_hits(usable).select(*REPLY, F.lit(True).alias("shows")).distinct(), REPLY, "left")
    shown = shown.select(*REPLY, F.coalesce("shows", F.lit(False)).alias("shows"))  # null only where no usable reply joins
    counted = seen.join(shown, REPLY, "left")
    return counted.groupBy("term").agg(
        F.sum("n").alias("searches"),
        F.sum(F.when(F.col("shows").isNotNull(), F.col("n")).otherwise(0)).alias("answered"),
        F.sum(F.when(~F.col("shows"), F.col("n")).otherwise(0)).alias("without_provider"),
    )


def competing_providers(searches: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Per provider and rival of its type: searches that saw both, their share of the provider's, and those with it ahead.

    Every pair has a row for each direction.  Replies that list the same
    providers in the same order are one list with a count, and pairs are made
    within a list only, which is as short as a reply.
    """
    kept = materialize(distinct_replies(replies), "replies")
    seen = _searches_by_reply(searches, kept, config)
    places = _typed_hits(_usable(kept, config)).groupBy(*REPLY, "type", "name").agg(F.min("rank").alias("place"))
    lists = places.groupBy(*REPLY, "type").agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("listed"))
    lists = seen.join(lists, REPLY).groupBy("type", "listed").agg(F.sum("n").alias("n"))
    pairs = lists.select("type", "listed", "n", F.explode("listed").alias("x")).select("type", "n", "x", F.explode("listed").alias("y"))
    pairs = pairs.groupBy("type", F.col("x.name").alias("name"), F.col("y.name").alias("rival")).agg(
        F.sum("n").alias("together"),
        F.sum(F.when(F.col("x.place") < F.col("y.place"), F.col("n")).otherwise(0)).alias("ahead"),
    )
    itself = F.when(F.col("name") == F.col("rival"), F.col("together"))  # paired with itself, a provider counts all its searches
    share = F.col("together") / F.max(itself).over(Window.partitionBy("type", "name"))
    return pairs.withColumn("share", share).where("name != rival").select("type", "name", "rival", "together", "share", "ahead")


def provider_scorecards(searches: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT, terms: int = 3) -> DataFrame:
    """Per week (from Monday, UTC), provider type and name: searches that showed it, and how it stands.

    ``share`` is its part of the searches that showed anybody of its type;
    ``place`` its place by searches, shared by equals; ``change`` the searches
    more than in the week before, null when nobody searched then; ``top_terms``
    the search terms that showed it most.  ``searches`` holds ``ts``, ``query``
    and the raw ``line`` from its marker on.
    """
    kept = materialize(distinct_replies(replies), "replies")
    week, term = F.trunc(utc_date("ts"), "week").alias("week"), search_term(F.col("line")).alias("term")
    seen = materialize(_searches_by_reply(searches, kept, config, week, term), "seen")
    listed = materialize(_typed_hits(_usable(kept, config)).select(*REPLY, "type", "name").distinct(), "listed")
    by_term = materialize(seen.join(listed, REPLY).groupBy("week", "type", "name", "term").agg(F.sum("n").alias("n")), "terms")

    cards = by_term.groupBy("week", "type", "name").agg(F.sum("n").alias("searches"))
    totals = seen.join(listed.select(*REPLY, "type").distinct(), REPLY).groupBy("week", "type").agg(F.sum("n").alias("total"))

    # Few different numbers of searches occur, however many providers there are.
    more = Window.partitionBy("week", "type").orderBy(F.desc("searches")).rowsBetween(Window.unboundedPreceding, -1)
    places = cards.groupBy("week", "type", "searches").agg(F.count("*").alias("equals"))
    places = places.select("week", "type", "searches", (F.coalesce(F.sum("equals").over(more), F.lit(0)) + 1).cast("int").alias("place"))

    over_time, before = Window.partitionBy("type", "name").orderBy("week"), F.date_sub("week", 7)
    last = F.when(F.lag("week").over(over_time) == before, F.lag("searches").over(over_time)).otherwise(0)
    searched = seen.select(F.date_add("week", 7).alias("week"), F.lit(True).alias("searched_before")).distinct()

    best = Window.partitionBy("week", "type", "name").orderBy(F.desc("n"), "term")
    top = by_term.where(F.col("term").isNotNull()).withColumn("r", F.row_number().over(best)).where(F.col("r") <= terms)
    top = top.groupBy("week", "type", "name").agg(F.sort_array(F.collect_list(F.struct("r", "term")))["term"].alias("top_terms"))

    cards = cards.withColumn("last", last).join(totals, ["week", "type"]).join(places, ["week", "type", "searches"])
    return cards.join(searched, "week", "left").join(top, ["week", "type", "name"], "left").select(
        "week", "type", "name", "searches",
        (F.col("searches") / F.col("total")).alias("share"),
        "place",
        F.when(F.col("searched_before"), F.col("searches") - F.col("last")).alias("change"),
        F.coalesce("top_terms", F.array().cast("array<string>")).alias("top_terms"),
    )
