"""Old reports on a topic are brought into today's form once, and private searches stay unnamed."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rankscope.operators import popularity, upkeep
from rankscope.plans import published
from rankscope.schemas import MESSAGES
from rankscope.sources import sinks
from rankscope.sources.tables import Tables
from tests import brute

SLIDE = 6 * 3600 * 1000
DAY = dt.datetime(2025, 3, 3)
END = 1740960000000  # DAY in epoch milliseconds


def _report(rid, kind="PHY", rankings=(("Ann", ["1$2"]),), **more):
    return json.dumps({"_id": str(rid), "type": kind, "rankings": [{"name": n, "positionCounts": c} for n, c in rankings], **more})


def _messages(spark, rows):
    """(partition, offset, key, value) as records of one topic, a minute apart."""
    rows = [("t", p, o, DAY + dt.timedelta(minutes=i), 0, k and k.encode(), v and v.encode()) for i, (p, o, k, v) in enumerate(rows)]
    return spark.createDataFrame(rows, MESSAGES)


def _migration(messages):
    return upkeep.report_migration(upkeep.standing_reports(messages))


def _sent(messages, changes):
    """The topics after the changes were sent: each is a new record behind the others."""
    new = changes.select("topic", F.col("partition").alias("topic_partition"), (F.lit(10**6) + F.monotonically_increasing_id()).alias("record_offset"),
                         F.lit(DAY + dt.timedelta(days=90)).alias("record_ts"), F.lit(0).alias("ts_type"), F.col("key").alias("msg_key"), F.col("value").cast("binary").alias("msg_value"))
    return messages.unionByName(new)


@pytest.mark.parametrize("name", ["sf_dir", "odd_dir"])
def test_migration_leaves_one_clean_report_for_each_window_and_type(spark, name, request):
    tables = Tables(spark, request.getfixturevalue(name))
    messages = tables.published_reports()
    places, latest = {}, {}
    for r in sorted(set(messages.collect()), key=lambda r: r.record_offset):
        places[r.topic, r.topic_partition, bytes(r.msg_key)] = r
    valid = {(r.topic, r.topic_partition, r.record_offset): r for r in published.pub.valid_reports(messages).collect()}
    standing = {k: valid[k[0], k[1], r.record_offset] for k, r in places.items() if (k[0], k[1], r.record_offset) in valid}
    for (topic, partition, _), r in standing.items():
        end, order = r.report_id // SLIDE * SLIDE, (r.record_ts, partition, r.record_offset)
        if latest.get((topic, r.type, end), (order,))[0] <= order:
            latest[topic, r.type, end] = order, r.rankings
    want = {}
    for (topic, kind, end), (_, rankings) in latest.items():
        entries = [{"name": e.name, "positionCounts": sorted(e.positionCounts, key=lambda c: int(c.split("$")[0]))} for e in rankings]
        doc = {"_id": str(end), "type": kind, "rankings": sorted(entries, key=lambda e: e["name"].encode())}
        want[topic, brute.CODES.index(kind) % 3, f"{kind}{end}".encode()] = "write", doc
    want |= {k: ("withdraw", None) for k in standing if k not in want}
    want = {k: v for k, v in want.items() if v[1] is None or k not in standing or json.loads(standing[k].msg_value) != v[1]}

    changes = published.migrate_published_reports(spark, tables.data_dir)
    got = {(r.topic, r.partition, bytes(r.key)): (r.change, r.value and json.loads(r.value)) for r in changes.collect()}
    assert got == want and {c for c, _ in got.values()} == {"write", "withdraw"}
    assert _migration(_sent(messages, changes)).count() == 0


def test_migration_of_single_records(spark):
    # Made up for the test.
    clean, key = _report(END), f"PHY{END}"
    loose = json.dumps(json.loads(clean), indent=2, sort_keys=True)
    cases = {
        "already clean, spaced otherwise": ([(0, 1, key, loose)], []),
        "an extra field goes": ([(0, 1, key, _report(END, note="x"))], [(0, key, "write", clean)]),
        "sent late under another key": ([(2, 1, f"PHY{END + 5}", _report(END + 5))], [(0, key, "write", clean), (2, f"PHY{END + 5}", "withdraw", None)]),
        "replaced by an unreadable record": ([(0, 1, key, clean), (0, 2, key, "{")], []),
        "withdrawn before": ([(1, 1, "old", _report(END)), (1, 2, "old", None)], []),
        "an unreadable record gives way": ([(0, 1, key, "{"), (1, 1, None, clean)], [(0, key, "write", clean), (1, None, "withdraw", None)]),
        "the later of two counts, in order": (
            [(0, 1, "a", _report(END)), (0, 2, "b", _report(END + 1, rankings=[("Bo", ["10$1", "9$1", "9$3"]), ("Al", []), ("Bo", ["1$1"])]))],
            [(0, key, "write", _report(END, rankings=[("Al", []), ("Bo", ["9$1", "9$3", "10$1"]), ("Bo", ["1$1"])])), (0, "a", "withdraw", None), (0, "b", "withdraw", None)],
        ),
        "nothing": ([], []),
    }
    for case, (rows, want) in cases.items():
        got = [(r.partition, r.key and bytes(r.key).decode(), r.change, r.value and json.loads(r.value)) for r in _migration(_messages(spark, rows)).collect()]
        want = [(*w[:3], w[3] and json.loads(w[3])) for w in want]
        assert sorted(got, key=str) == sorted(want, key=str), case


def test_the_job_lists_unreadable_records_and_sends_to_each_topic(spark, scratch, monkeypatch):
    sent = []

    class Writer:
        def __init__(self, records, servers, topic, options=None):
            self.rows = records.select("topic", "partition", "key", "value").collect()

        def save(self):
            sent.extend(self.rows)

    monkeypatch.setattr(sinks, "kafka_writer", Writer)
    messages = _messages(spark, [(0, 1, "a", _report(END)), (0, 2, "b", "{"), (0, 3, "c", "[]"), (0, 4, "d", None)])
    published.run_report_migration(messages, f"{scratch}/out", servers="host:9092")
    assert sorted((r.msg_key, r.reason) for r in spark.read.parquet(f"{scratch}/out/invalid").collect()) == [("b", "not_json"), ("c", "bad_shape")]
    assert sorted((r.topic, r.partition, bytes(r.key).decode(), r.value is None) for r in sent) == [("t", 0, f"PHY{END}", False), ("t", 0, "a", True)]


def test_missing_reports_of_single_records(spark):
    # Made up for the test: all types but PHY are missing, one of them unreadable.
    messages = _messages(spark, [(0, 1, "x", _report(END + 7)), (0, 2, f"DEN{END + 9}", "{"), (0, 2, f"DEN{END + 9}", "{"), (0, 3, "DEN99999999999999999999", "{")])
    got = {(r.window_end, r.type): r.unreadable for r in upkeep.missing_published_reports(messages.withColumn("record_ts", F.lit(DAY))).collect()}
    assert got == {(DAY, kind): int(kind == "DEN") for kind in ("DEN", "PHA", "HOS", "FAC")}
    assert upkeep.missing_published_reports(messages.limit(0)).count() == 0


def test_rare_searches_are_counted_without_their_words(spark):
    # Made up for the test: clients are letters; a resent line is no further client.
    rows = [(DAY, "common", c) for c in "abcdee"] + [(DAY, "common", None), (DAY, "rare", "a"), (DAY, "", "a"), (DAY + dt.timedelta(days=1), "common", "a")]
    searches = spark.createDataFrame(rows, "ts timestamp, query string, client string")
    assert {tuple(r) for r in popularity.shareable_search_counts(searches).collect()} == {(DAY.date(), "common", 7), (DAY.date(), None, 2), (DAY.date() + dt.timedelta(days=1), None, 1)}
    assert {tuple(r) for r in popularity.shareable_search_counts(searches, clients=6).collect()} == {(DAY.date(), None, 9), (DAY.date() + dt.timedelta(days=1), None, 1)}
