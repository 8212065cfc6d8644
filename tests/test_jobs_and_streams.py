"""Jobs rerun without duplicates, streams equal batch on closed windows, restarts resume."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from rankscope.config import DEFAULT
from rankscope.operators import replay as rp
from rankscope.plans import jobs, popularity, replay, reports
from rankscope.plans.search_log import extract_queries
from rankscope.sources import sinks
from rankscope.sources.tables import Tables
from rankscope.streaming import jobs as sj

UTC = dt.timezone.utc


def _closed_end(spark, folder):
    return extract_queries(spark, folder).agg(F.max("ts")).first()[0] - dt.timedelta(minutes=10)


def test_ingest_twice_keeps_one_row_per_record(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    for _ in range(2):
        jobs.run_search_log_ingest(spark, t.request_log(), f"{scratch}/s", f"{scratch}/q")
    table = spark.read.parquet(f"{scratch}/s")
    assert table.count() == table.select("topic", "topic_partition", "record_offset").distinct().count()
    assert table.count() == extract_queries(spark, small_dir).count()
    quarantine = spark.read.parquet(f"{scratch}/q")
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {"bad_escape", "too_short"}


def test_backfill_rerun_replaces_windows(spark, small_dir, scratch):
    t = Tables(spark, small_dir)
    for _ in range(2):
        jobs.run_provider_rankings(spark, t.request_log(), t.search_replies(), scratch)
    got = sinks.read_rankings(spark, f"{scratch}/records")
    assert got.count() == got.select("key").distinct().count() == reports.records(spark, small_dir).count()
    for name in ("matrix", "issues", "rejected"):
        assert os.path.isdir(f"{scratch}/{name}")


def test_strict_mode_drops_windows_with_failed_calls(spark, sf_dir, scratch):
    t = Tables(spark, sf_dir)
    jobs.run_provider_rankings(spark, t.request_log(), t.search_replies(), scratch, DEFAULT.strict())
    strict = {r.key: r.value for r in sinks.read_rankings(spark, f"{scratch}/records").collect()}
    default = {r.key: r.value for r in reports.records(spark, sf_dir).collect()}
    aborted = spark.read.parquet(f"{scratch}/aborted")
    dead = {int(r.window_end.replace(tzinfo=UTC).timestamp() * 1000) for r in aborted.collect()}
    assert dead, "the data holds failed calls"
    assert strict == {k: v for k, v in default.items() if int(k[3:]) not in dead}


def test_upsert_twice_is_stable(spark, small_dir, scratch):
    # Made up for the test: two history reports and two new ones.
    history = spark.createDataFrame(
        [("PHY", 1, "{}"), ("DEN", 2, "{}")], "type string, report_id long, msg_value string"
    )
    new = spark.createDataFrame(
        [("PHY1", '{"a":1}', dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=1)),
         ("FAC5", '{"b":1}', dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=5))],
        "key string, value string, window_end timestamp",
    )
    first = sorted(tuple(r) for r in jobs.merge_reports(spark, f"{scratch}/t", history, new).collect())
    second = sorted(tuple(r) for r in jobs.merge_reports(spark, f"{scratch}/t", history, new).collect())
    assert first == second == [("DEN", 2, "{}", "history"), ("FAC", 5, '{"b":1}', "backfill"),
                               ("PHY", 1, '{"a":1}', "backfill")]


def test_rankings_upsert_keeps_history_and_backfill(spark, small_dir):
    table = jobs.rankings_upsert(spark, small_dir)
    assert table.count() == table.select("type", "report_id").distinct().count()
    assert {r.source for r in table.select("source").distinct().collect()} == {"history", "backfill"}


def test_write_rankings_twice_leaves_one_copy(spark, small_dir):
    got = jobs.write_rankings(spark, small_dir)
    assert got.count() == got.select("key").distinct().count() > 0


def test_provider_rankings_stream_equals_backfill_on_closed_windows(spark, sf_dir):
    closed = _closed_end(spark, sf_dir)
    stream = {r.key: json.loads(r.value) for r in sj.provider_rankings_stream(spark, sf_dir).collect()}
    batch = {
        r.key: json.loads(r.value)
        for r in reports.records(spark, sf_dir).collect()
        if r.window_end <= closed
    }
    assert stream == batch


def test_provider_rankings_stream_issues(spark, small_dir):
    closed = _closed_end(spark, small_dir)
    top = [r for r in replay.replay_requests(spark, small_dir).collect() if r.window_end <= closed]
    rejected = {(r.window_start, r.query_rank): r.reason for r in replay.rejected_responses(spark, small_dir).collect()}
    aborted = {r.window_start for r in top if r.error_kind}
    want = []
    for r in top:
        issue = r.error_kind or rejected.get((r.window_start, r.query_rank)) if r.answered else "unanswered"
        if issue:
            want.append((r.window_start, r.window_end, r.query_rank, r.query, r.request, issue, r.window_start in aborted))
    got = [tuple(r) for r in sj.provider_rankings_stream_issues(spark, small_dir).collect()]
    assert sorted(got) == sorted(want) and want


def test_top_queries_stream_ranks_several_closed_windows(spark, small_dir):
    closed = _closed_end(spark, small_dir)
    stream = sorted(tuple(r) for r in sj.top_queries_stream(spark, small_dir).collect())
    batch = sorted(tuple(r) for r in popularity.top_queries(spark, small_dir).collect() if r.window_end <= closed)
    assert stream == batch


def _write_rows(spark, folder, name, rows):
    df = spark.createDataFrame(rows, "ts timestamp, query string")
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def test_windowed_counts_stream_restarts_from_checkpoint(spark, scratch):
    """Three runs on one checkpoint: state survives restarts and no window is emitted twice."""
    # Made up for the test: searches arriving over three runs.
    day = dt.datetime(2024, 1, 1, tzinfo=UTC)
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    os.makedirs(src)
    runs = [
        [(day + dt.timedelta(hours=1), "a"), (day + dt.timedelta(hours=6), "a"), (day + dt.timedelta(hours=7), "b")],
        [(day + dt.timedelta(hours=2), "a"), (day + dt.timedelta(hours=13), "b")],
        [(day + dt.timedelta(hours=3), "a"), (day + dt.timedelta(days=2), "z")],
    ]
    emitted = []
    for i, rows in enumerate(runs):
        _write_rows(spark, src, f"batch{i}", rows)
        stream = (
            spark.readStream.schema("ts timestamp, query string").option("recursiveFileLookup", "true").parquet(src)
        )
        counts = rp_counts(stream)
        q = (
            counts.writeStream.outputMode("append").format("parquet")
            .option("path", out).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
        )
        q.awaitTermination()
        emitted.append(sorted((r.window_end.hour, r.window_end.day, r.query, r.hits)
                              for r in spark.read.parquet(out).collect()))
    assert emitted[0] == [(6, 1, "a", 1)]
    assert emitted[1] == sorted([(6, 1, "a", 1), (12, 1, "a", 3), (12, 1, "b", 1)])
    assert emitted[2] == sorted([(6, 1, "a", 1), (12, 1, "a", 3), (12, 1, "b", 1),
                                 (18, 1, "a", 1), (18, 1, "b", 2), (0, 2, "b", 1)])


def rp_counts(stream):
    from rankscope.operators import popularity as pop

    return pop.windowed_query_counts(stream.withWatermark("ts", "10 minutes"))


def test_service_backend_failure_kinds_and_timeout(spark):
    # Made up for the test: a service that fails each request in its own way.
    failures = {
        "bad": rp.BadParameter, "forbidden": rp.ForbiddenAction, "missing": rp.MissingParameter,
        "down": rp.ServerUnavailable, "error": rp.ServiceFailure, "odd": KeyError,
    }

    def fetch(request):
        if request == "slow":
            time.sleep(5)
            return "<late/>"
        if request in failures:
            raise failures[request](request)
        return f"<result><response>SUCCESS</response><q>{request}</q></result>"

    names = [*failures, "slow", "fine", "fine"]
    requests = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "request string, query_rank int")
    got = {r.request: (r.answered, r.error_kind, r.body is not None)
           for r in rp.replay_via_service(requests, fetch, timeout_s=1.0, concurrency=2).collect()}
    assert got["bad"] == (True, "bad_parameter", False)
    assert got["forbidden"][1] == "forbidden_action"
    assert got["missing"][1] == "missing_parameter"
    assert got["down"][1] == "server_unavailable"
    assert got["error"][1] == "service_error"
    assert got["odd"][1] == "unexpected_error"
    assert got["slow"] == (True, "server_unavailable", False)
    assert got["fine"] == (True, None, True)


@pytest.mark.parametrize("topics", [None, ["search-requests"]])
def test_read_log_stream_declared_schema_and_topics(spark, small_dir, topics):
    from rankscope.sources.tables import read_log_stream

    batch = read_log_stream(spark, f"{small_dir}/request_log.parquet", topics=topics)
    assert [f.name for f in batch.schema] == [
        "topic", "topic_partition", "record_offset", "record_ts", "ts_type", "msg_key", "msg_value"
    ]
    if topics:
        assert {r.topic for r in batch.select("topic").distinct().collect()} == set(topics)


def test_kafka_sink_options():
    opts = sinks.kafka_options("broker1:9092,broker2:9092", "provider-rankings", {"kafka.retries": "3"})
    assert opts == {
        "kafka.acks": "1", "kafka.retries": "3", "kafka.linger.ms": "5",
        "kafka.bootstrap.servers": "broker1:9092,broker2:9092", "topic": "provider-rankings",
    }


def test_command_line_backfill(spark, small_dir, scratch):
    from rankscope.__main__ import main

    main(["backfill", "--log", f"{small_dir}/request_log.parquet",
          "--replies", f"{small_dir}/search_replies.parquet", "--out", scratch])
    got = sorted((r.key, r.value) for r in sinks.read_rankings(spark, f"{scratch}/records").collect())
    assert got == sorted((r.key, r.value) for r in reports.records(spark, small_dir).collect())


def test_ingest_stream_restart_repeats_nothing(spark, small_dir, scratch):
    src = f"{scratch}/src"
    os.makedirs(src)
    log = spark.read.parquet(f"{small_dir}/request_log.parquet")
    first, second = log.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(f"{src}/part1")
    for step in (1, 2):
        if step == 2:
            second.write.parquet(f"{src}/part2")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(src)
        sj.start_search_log_ingest(stream, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck").awaitTermination()
    table = spark.read.parquet(f"{scratch}/t")
    assert table.count() == table.select("topic", "topic_partition", "record_offset").distinct().count()
    assert table.count() == extract_queries(spark, small_dir).count()


@pytest.mark.parametrize("dedupe", ["window", "watermark"])
def test_stream_dedupe_modes_with_late_and_repeated_records(spark, scratch, dedupe):
    from rankscope.schemas import MESSAGES

    day = dt.datetime(2024, 1, 1, tzinfo=UTC)

    def line(text):
        # Made up for the test: a search line with a 14-character trailer.
        return f"GET /a=query&text={text}&combine=fieldcheck&start=1 (192.0.2.100)".encode()

    runs = [
        [("t", 0, 1, day + dt.timedelta(hours=12), 0, None, line("a")),
         ("t", 0, 1, day + dt.timedelta(hours=12), 0, None, line("a"))],
        [("t", 0, 2, day + dt.timedelta(hours=11), 0, None, line("b")),
         ("t", 0, 1, day + dt.timedelta(hours=12), 0, None, line("a"))],
        [("t", 0, 3, day + dt.timedelta(hours=30), 0, None, line("c"))],
    ]
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    for i, rows in enumerate(runs):
        spark.createDataFrame(rows, MESSAGES).coalesce(1).write.parquet(f"{src}/b{i}")
        stream = spark.readStream.schema(MESSAGES).option("recursiveFileLookup", "true").parquet(src)
        q = (
            sj.windowed_count_stream(stream, dedupe=dedupe).writeStream.outputMode("append")
            .format("parquet").option("path", out).option("checkpointLocation", ckpt)
            .trigger(availableNow=True).start()
        )
        q.awaitTermination()
    got = sorted((r.window_start.hour, r.query.split("text=")[1][0], r.hits) for r in spark.read.parquet(out).collect())
    if dedupe == "window":
        assert got == [(0, "b", 1), (6, "a", 1), (6, "b", 1), (12, "a", 1)]
    else:
        assert got == [(6, "a", 1), (12, "a", 1)]
