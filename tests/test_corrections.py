"""Late searches correct published reports, and topic sinks withdraw and report like folder sinks."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from rankscope.config import DEFAULT
from rankscope.operators import reports
from rankscope.plans import corrections, jobs
from rankscope.plans.search_log import extract_queries
from rankscope.sources import sinks
from rankscope.sources.tables import Tables
from rankscope.streaming import jobs as streams

HOUR = dt.timedelta(hours=1)


def _first_counts(searches):
    """Counts of the searches in time, in plain Python."""
    counts, latest = Counter(), {}
    for r in sorted(searches, key=lambda r: (r.topic, r.topic_partition, r.record_offset)):
        seen = latest.get((r.topic, r.topic_partition))
        slot = r.ts.replace(hour=r.ts.hour // 6 * 6, minute=0, second=0, microsecond=0)
        for start in (slot, slot - 6 * HOUR):
            if seen is None or seen < start + 12 * HOUR + dt.timedelta(minutes=10):
                counts[start, start + 12 * HOUR, r.query] += 1
        latest[r.topic, r.topic_partition] = max(r.ts, seen or r.ts)
    return [(*key, n) for key, n in counts.items()]


def _records(df):
    return {r.key: (r.value, r.partition, r.window_end) for r in df.collect()}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_corrections_turn_the_first_reports_into_the_full_ones(spark, small_dir, scratch, folder, request):
    data_dir = small_dir if folder == "small" else request.getfixturevalue("odd_dir")
    replies = Tables(spark, data_dir).search_replies()
    rows = _first_counts(extract_queries(spark, data_dir).collect())
    counts = spark.createDataFrame(rows, "window_start timestamp, window_end timestamp, query string, hits long")
    sinks.write_rankings(jobs.ranking_records(jobs.replay_counts(counts, replies).matrix), f"{scratch}/records")
    first = _records(sinks.read_rankings(spark, f"{scratch}/records"))
    full = _records(jobs.provider_rankings_backfill(spark, data_dir))

    found = corrections.provider_rankings_corrections(spark, data_dir)
    change = {k: "new" if k not in first else "changed" if k in full else "withdrawn" for k in first | full if first.get(k) != full.get(k)}
    assert {r.key: r.change for r in found.collect()} == change
    assert change or folder == "odd"
    sinks.correct_rankings(found, f"{scratch}/records")
    assert _records(sinks.read_rankings(spark, f"{scratch}/records")) == full


def test_changes_of_each_kind_are_applied(spark, scratch):
    end = dt.datetime(2024, 1, 1, 12)
    schema = "key string, value string, partition int, window_end timestamp"
    old = [("DEN1", "a", 1, end), ("FAC1", "b", 1, end), ("PHY1", "c", 0, end), ("PHY2", "d", 0, end + 6 * HOUR)]
    new = [("DEN1", "a", 1, end), ("HOS1", "n", 0, end), ("PHY1", "x", 0, end), ("PHY2", "d", 0, end + 6 * HOUR)]
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = corrections.corrections.record_changes(old, new)
    assert sorted((r.key, r.change, r.value) for r in found.collect()) == [("FAC1", "withdrawn", None), ("HOS1", "new", "n"), ("PHY1", "changed", "x")]
    sinks.write_rankings(old, scratch)
    sinks.correct_rankings(found, scratch)
    assert _records(sinks.read_rankings(spark, scratch)) == _records(new)


@pytest.mark.parametrize("broadcast", ["-1", "10m"])
def test_only_windows_with_other_top_queries_are_replayed(spark, scratch, broadcast):
    start = dt.datetime(2024, 1, 1)
    windows = [(start + 6 * i * HOUR, start + (6 * i + 12) * HOUR) for i in range(30)]
    rows = [(*w, f"q{j}", j + 1, 0 if i in (3, 20) and j == 5 else j + 1) for i, w in enumerate(windows) for j in range(8)]
    schema = "window_start timestamp, window_end timestamp, query string, hits long, in_time long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/counts")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = corrections.corrections.changed_top_queries(spark.read.parquet(f"{scratch}/counts")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ranks = {"full": [(8 - j, f"q{j}", j + 1) for j in range(8)], "first": [(8 - j - (j < 5), f"q{j}", j + 1) for j in range(8) if j != 5]}
    expected = [(*windows[i], *row, run) for i in (3, 20) for run, top in ranks.items() for row in top]
    assert sorted(map(tuple, found)) == sorted(expected)


@pytest.fixture
def topic(monkeypatch):
    """Messages that a topic would get; later ones replace earlier ones of the same key."""
    sent = {}

    class Writer:
        def __init__(self, records, *_):
            self.records = records

        def save(self):
            sent.update({r.key: r.value for r in self.records.collect()})

    monkeypatch.setattr(sinks, "kafka_writer", Writer)
    return sent


def test_a_rerun_withdraws_reports_from_a_topic(spark, small_dir, scratch, topic):
    tables = Tables(spark, small_dir)
    for replies in (tables.search_replies(), tables.search_replies().limit(0)):
        jobs.run_provider_rankings(spark, tables.request_log(), replies, scratch, servers="host:9092", topic="rankings")
        stored = {r.key: r.value for r in sinks.read_rankings(spark, f"{scratch}/records").collect()}
        assert {k: v for k, v in topic.items() if v is not None} == stored
    assert topic and not stored


def test_withdrawals_are_routed_like_reports(spark):
    windows = spark.createDataFrame([(dt.datetime(2024, 1, 1),)] * 2, "window_end timestamp")
    none = spark.createDataFrame([], "key string, value string, partition int, window_end timestamp")
    got = {r.key[:3]: (r.value, r.partition) for r in reports.with_withdrawals(none, windows).collect()}
    assert got == {"PHY": (None, 0), "DEN": (None, 1), "PHA": (None, 2), "HOS": (None, 0), "FAC": (None, 1)}


def test_a_topic_stream_reports_issues_and_keeps_no_records_in_state(spark, small_dir, scratch, topic):
    tables = Tables(spark, small_dir)
    log = tables.request_log().dropDuplicates(["topic", "topic_partition", "record_offset"])
    log.write.parquet(f"{scratch}/log")  # a topic holds every offset once
    state = {}
    for dedupe, sink in (("offsets", "kafka"), ("window", "parquet")):
        messages = spark.readStream.schema(log.schema).parquet(f"{scratch}/log")
        query = streams.start_provider_rankings(
            messages, tables.search_replies(), f"{scratch}/out", f"{scratch}/{dedupe}", DEFAULT, sink_format=sink, topic="rankings", dedupe=dedupe
        )
        query.awaitTermination()
        state[dedupe] = max(sum(s["numRowsTotal"] for s in p["stateOperators"]) for p in query.recentProgress)
    assert topic == {r.key: r.value for r in sinks.read_rankings(spark, f"{scratch}/out/records").collect()}
    assert state["offsets"] < state["window"]
    issues = [sorted(map(str, sinks.read_windows(spark, f"{d}/issues", jobs.ISSUE_SCHEMA).collect())) for d in (f"{scratch}/offsets-reports", f"{scratch}/out")]
    assert issues[0] == issues[1] != []
