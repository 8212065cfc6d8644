"""Replay of each window's top queries against the search service's replies.

Calling the service serially for every top query does not scale with the
number of windows.  Here the lookup is a distributed as-of join: each top-query row gets
the latest recorded reply answered at or before its window's end.

The as-of join never pairs every reply of a request with every window of it.
Replies are first reduced to the best one per request and *slot*, where slots
are the intervals between consecutive window ends (``slide`` long).  Top rows
and slot rows are then merged per request in time order and the last reply
seen is carried forward with a window function.  A request's group therefore
holds at most one row per window it is a top query of plus one per slot with a
reply - bounded by the number of slides in the covered period, whatever the
volume of the log or the replies.
"""

from __future__ import annotations

import concurrent.futures
import dataclasses
import datetime as dt
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankscope.config import DEFAULT, RankingConfig, duration_micros, exists, materialize, new_work_dir
from rankscope.functions import replies as xml

TOP_COLUMNS = ["window_start", "window_end", "query_rank", "query"]
REPLY_FIELDS = ["answered_at", "body", "error_kind"]


def rewrite_requests(top: DataFrame, config: RankingConfig = DEFAULT) -> DataFrame:
    """Add ``request``: the query rewritten for the search service.

    Four ordered replace-alls: ``/a=query`` becomes ``query``; the result
    limit becomes ``config.max_results`` (``keep_old_limit`` strands the old
    value after it, as the earlier publisher did); the printed fields become
    ``NAME``; the response format becomes XML.  Absent parameters are not added.
    """
    n = config.max_results
    r = F.replace(F.col("query"), F.lit("/a=query"), F.lit("query"))
    if config.keep_old_limit:
        r = F.replace(r, F.lit("&maxresults="), F.lit(f"&maxresults={n}&"))
    else:
        r = F.regexp_replace(r, "&maxresults=[0-9]*", f"&maxresults={n}")
    r = F.replace(r, F.lit("&printfields=LOCATIONID,MONGODOCID"), F.lit("&printfields=NAME"))
    r = F.replace(r, F.lit("&responseformat=json"), F.lit("&responseformat=xml"))
    return top.withColumn("request", r)


def distinct_replay_requests(requests: DataFrame) -> DataFrame:
    """Each distinct request once, with how many top rows and windows need it."""
    return requests.groupBy("request").agg(
        F.count(F.lit(1)).alias("top_rows"),
        F.count_distinct("window_start").alias("windows"),
        F.min("window_end").alias("first_window_end"),
        F.max("window_end").alias("last_window_end"),
    )


def replay_literal_requests(top: DataFrame, replies: DataFrame, config: RankingConfig, write_requests: bool = True) -> DataFrame:
    """Top rows with their literal requests, which keep the old limit, and the replies to the plain ones.

    Replies are recorded under the plain request only.
    """
    literal = rewrite_requests(top, config).withColumnRenamed("request", "literal")
    plain = rewrite_requests(literal, dataclasses.replace(config, keep_old_limit=False))
    return replay_requests(plain, replies, config, write_requests).drop("request").withColumnRenamed("literal", "request")


def replay_requests(
    requests: DataFrame, replies: DataFrame, config: RankingConfig = DEFAULT, write_requests: bool = True
) -> DataFrame:
    """Each top-query row with the reply chosen as of its window's end.

    The chosen reply has the greatest ``answered_at`` not after
    ``window_end``; among distinct replies at the same instant the greatest
    body (null lowest), then the greatest error_kind wins.  Exact repeats count
    once.  Unanswered rows keep ``answered = false`` and null reply fields.
    ``window_end`` must come from the windows of ``config``.  Pass
    ``write_requests=False`` when ``requests`` is already cheap to read twice
    (persisted, or read from files).
    """
    slide = duration_micros(config.slide)
    offset = duration_micros(config.window) % slide
    # The top requests are read twice - to pick the replies worth shuffling
    # and to merge with them - so they are written once (k rows per window)
    # instead of recomputing the log aggregation behind them.
    if write_requests:
        requests = materialize(requests, "top-requests")
    needed = requests.select("request").distinct()
    # Only replies to requests some window needs; AQE broadcasts the needed
    # set when its runtime size is small and shuffles both sides otherwise.
    relevant = replies.join(needed, "request", "left_semi")
    slot_end = (
        F.ceil((F.unix_micros("answered_at") - F.lit(offset)) / F.lit(slide)) * F.lit(slide) + F.lit(offset)
    )
    best = (
        relevant.where(F.col("answered_at").isNotNull())
        .groupBy("request", slot_end.cast("long").alias("t"))
        .agg(F.max(F.struct(*REPLY_FIELDS)).alias("reply"))
        .withColumn("kind", F.lit(0))
    )
    extra = [c for c in requests.columns if c not in ("request",)]
    tops = requests.withColumn("t", F.unix_micros("window_end")).withColumn("kind", F.lit(1))
    merged = tops.unionByName(best, allowMissingColumns=True)
    carry = Window.partitionBy("request").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    chosen = merged.withColumn("chosen", F.last("reply", ignorenulls=True).over(carry))
    return chosen.where(F.col("kind") == 1).select(
        *extra,
        "request",
        F.col("chosen").isNotNull().alias("answered"),
        *[F.col("chosen")[f].alias(f) for f in REPLY_FIELDS],
    )


def with_parsed_reply(replayed: DataFrame, layout: xml.ReplyLayout = xml.LAYOUT) -> DataFrame:
    """Add ``parsed``: the chosen reply body parsed as XML."""
    return xml.with_parsed(replayed, layout=layout)


def replay_failures(replayed: DataFrame) -> DataFrame:
    """Answered rows whose chosen reply is a failed call, with its kind."""
    return replayed.where(F.col("answered") & F.col("error_kind").isNotNull()).select(
        *TOP_COLUMNS, "request", "answered_at", "error_kind"
    )


def _usable(replayed: DataFrame, layout: xml.ReplyLayout) -> DataFrame:
    return with_parsed_reply(replayed.where(F.col("answered") & F.col("error_kind").isNull()), layout)


def filter_successful_responses(
    replayed: DataFrame, keep_parsed: bool = False, layout: xml.ReplyLayout = xml.LAYOUT
) -> DataFrame:
    """Answered, not failed, well-formed replies whose status is SUCCESS."""
    p = F.col("parsed")
    ok = _usable(replayed, layout).where(~xml.is_malformed(p) & xml.is_success(p))
    cols = [*TOP_COLUMNS, "request", "answered_at", "body"]
    return ok.select(*cols, "parsed") if keep_parsed else ok.select(*cols)


def rejected_responses(replayed: DataFrame, layout: xml.ReplyLayout = xml.LAYOUT) -> DataFrame:
    """Answered, not failed replies that cannot be used, with the reason."""
    p = F.col("parsed")
    reason = F.when(xml.is_malformed(p), F.lit("malformed")).otherwise(F.lit("not_success"))
    return (
        _usable(replayed, layout)
        .where(xml.is_malformed(p) | ~xml.is_success(p))
        .select(*TOP_COLUMNS, "request", "answered_at", reason.alias("reason"))
    )


def explode_ranked_hits(successful: DataFrame) -> DataFrame:
    """One row per hit of each successful reply, ranked from 1 in document order.

    ``successful`` must carry ``parsed`` (``filter_successful_responses(...,
    keep_parsed=True)``), so a reply is parsed once.
    """
    exploded = successful.select(
        *TOP_COLUMNS, "request", F.posexplode(xml.hits(F.col("parsed"))).alias("pos", "hit")
    )
    return exploded.select(
        *TOP_COLUMNS,
        "request",
        (F.col("pos") + 1).cast("int").alias("hit_rank"),
        xml.hit_name(F.col("hit")).alias("name"),
        xml.hit_collection(F.col("hit")).alias("collection"),
    )


def fill_hit_fields(hits: DataFrame) -> DataFrame:
    """A hit without name or collection inherits the previous hit's value.

    Within each reply (window and query rank) in rank order.  The group is one
    reply's hits, so it stays small.
    """
    w = Window.partitionBy("window_start", "query_rank").orderBy("hit_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return hits.withColumn("name", F.last("name", ignorenulls=True).over(w)).withColumn(
        "collection", F.last("collection", ignorenulls=True).over(w)
    )


def empty_result_queries(successful: DataFrame) -> DataFrame:
    """Successful replies without any hit."""
    return successful.where(xml.hit_count(F.col("parsed")) == 0).select(*TOP_COLUMNS, "request")


def reply_staleness(replayed: DataFrame) -> DataFrame:
    """Age of the chosen reply at the window's end, in whole seconds."""
    age = F.floor(
        (F.unix_micros("window_end") - F.unix_micros("answered_at")) / F.lit(1_000_000)
    ).cast("long")
    return replayed.where(F.col("answered")).select(
        "window_start", "window_end", "query_rank", "request", "answered_at", age.alias("age_seconds")
    )


def unanswered_top_requests(replayed: DataFrame) -> DataFrame:
    """Top rows without any reply recorded by their window's end."""
    return replayed.where(~F.col("answered")).select(*TOP_COLUMNS, "request")


# --- live service backend ----------------------------------------------------


class ServiceFailure(Exception):
    """A failed call to the search service; ``kind`` names the failure."""

    kind = "service_error"


class BadParameter(ServiceFailure):
    kind = "bad_parameter"


class ForbiddenAction(ServiceFailure):
    kind = "forbidden_action"


class MissingParameter(ServiceFailure):
    kind = "missing_parameter"


class ServerUnavailable(ServiceFailure):
    kind = "server_unavailable"


def failure_kind(exc: Exception) -> str:
    """Failure kind of an exception raised while calling the service."""
    if isinstance(exc, ServiceFailure):
        return exc.kind
    if isinstance(exc, (TimeoutError, concurrent.futures.TimeoutError, ConnectionError)):
        return "server_unavailable"
    return "unexpected_error"


REPLY_ROWS = "request string, answered_at timestamp, body string, error_kind string"


def call_service(
    requests: DataFrame,
    fetch: Callable[[str], str],
    *,
    timeout_s: float = 150.0,
    concurrency: int = 8,
) -> DataFrame:
    """Call ``fetch(request) -> body`` once per distinct request.

    Returns rows shaped like recorded replies: ``request, answered_at, body,
    error_kind``.  A call that raises or exceeds ``timeout_s`` becomes a row
    with its failure kind and a null body; there are no retries.  Calls are
    spread over ``concurrency`` tasks, which bounds the load on the service.
    """

    def run(batches):
        pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
        try:
            for pdf in batches:
                out = []
                for req in pdf["request"]:
                    started = dt.datetime.now(dt.timezone.utc)
                    body, kind = None, None
                    future = pool.submit(fetch, req)
                    try:
                        body = future.result(timeout=timeout_s)
                    except Exception as exc:
                        kind = failure_kind(exc)
                        if not future.done():
                            # A hung call keeps its worker; give later calls a fresh one.
                            pool.shutdown(wait=False, cancel_futures=True)
                            pool = concurrent.futures.ThreadPoolExecutor(max_workers=1)
                    out.append((req, started, body, kind))
                yield pd.DataFrame(out, columns=["request", "answered_at", "body", "error_kind"])
        finally:
            pool.shutdown(wait=False, cancel_futures=True)

    distinct = requests.select("request").distinct().repartition(concurrency, "request")
    return distinct.mapInPandas(run, REPLY_ROWS)


Service = Callable[[DataFrame], DataFrame]


def live_service(fetch: Callable[[str], str], *, timeout_s: float = 150.0, concurrency: int = 8) -> Service:
    """The search service behind ``fetch(request) -> body``, for jobs that ask it (see :func:`call_service`)."""
    return lambda requests: call_service(requests, fetch, timeout_s=timeout_s, concurrency=concurrency)


def replay_live(requests: DataFrame, service: Service, answers: str | None = None) -> DataFrame:
    """Each top-query row with the reply that ``service`` gives now.

    ``service`` takes the distinct requests and returns rows of ``request,
    answered_at, body, error_kind``.  The replies join back to all rows that
    need them, so the rest of the ranking job reads them like recorded ones.
    Failures are rows with their kind and never stop the other requests.

    The answers are written once, to the folder ``answers`` when it is given.
    A complete folder is read instead of asking again, so a job that is run
    again after a failure publishes what its first run was told.
    """
    spark = requests.sparkSession
    requests = materialize(requests, "service-requests")
    answers = answers or new_work_dir(spark, "service-answers")
    if not exists(spark, f"{answers}/_SUCCESS"):
        service(requests.select("request").distinct()).write.mode("overwrite").parquet(answers)
    replies = spark.read.schema(REPLY_ROWS).parquet(answers)
    return requests.join(replies, "request", "left").withColumn("answered", F.col("answered_at").isNotNull())


def replay_via_service(
    requests: DataFrame,
    fetch: Callable[[str], str],
    *,
    timeout_s: float = 150.0,
    concurrency: int = 8,
) -> DataFrame:
    """Each top-query row with a live reply from ``fetch``, every distinct request sent once."""
    return replay_live(requests, live_service(fetch, timeout_s=timeout_s, concurrency=concurrency))


def reply_coverage(replayed: DataFrame, layout: xml.ReplyLayout = xml.LAYOUT) -> DataFrame:
    """Per window, how its top requests fared against the replies.

    ``top_rows`` splits into ``successful``, ``unusable`` (malformed or not
    successful), ``failed`` (a failed service call) and ``unanswered``.
    """
    p = F.col("parsed")
    usable = ~xml.is_malformed(p) & xml.is_success(p)
    outcome = (
        F.when(~F.col("answered"), F.lit("unanswered"))
        .when(F.col("error_kind").isNotNull(), F.lit("failed"))
        .when(usable, F.lit("successful"))
        .otherwise(F.lit("unusable"))
    )
    rows = with_parsed_reply(replayed, layout).select("window_start", "window_end", outcome.alias("outcome"))
    return rows.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("top_rows"),
        *[
            F.count(F.when(F.col("outcome") == kind, 1)).alias(kind)
            for kind in ("successful", "unusable", "failed", "unanswered")
        ],
    )
