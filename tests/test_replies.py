"""Replies of the search service: strict parsing, elements at any depth, literal and live replay."""

from __future__ import annotations

import dataclasses
import json
from collections import Counter

import pytest

from rankscope.config import DEFAULT
from rankscope.functions.replies import MALFORMED, read_reply
from rankscope.operators import replay
from rankscope.plans import jobs
from rankscope.plans import replay as replay_plans
from rankscope.sources import sinks
from rankscope.sources.tables import Tables
from rankscope.streaming import jobs as streams
from tests import brute

HIT = "<autn:hit><x><autn:database>A</autn:database></x><y><z><NAME>One <b>&amp; all</b></NAME></z><NAME>Two</NAME></y></autn:hit>"


def _reply(hits=HIT, status="<response>SUCCESS</response>", after=""):
    """A made-up reply."""
    return f'<r xmlns:autn="urn:x">{status}<responsedata>{hits}</responsedata></r>{after}'


def test_names_and_collections_are_found_at_any_depth():
    assert read_reply(_reply()) == {"malformed": False, "success": True, "hits": [{"name": "One & all", "collection": "A"}]}
    assert read_reply(_reply("<autn:hit><NAME/><NAME>late</NAME></autn:hit><NAME>outside</NAME>"))["hits"] == [{"name": None}]


def test_only_one_whole_document_is_well_formed():
    assert not read_reply(_reply(after=" \n<!-- end -->"))["malformed"]
    assert all(read_reply(x) == MALFORMED for x in (None, "", _reply(after="text"), _reply(after="<r/>"), _reply()[:-3], "\x01" + _reply()))


def test_any_status_element_may_tell_success():
    for status, good in (("<response>ERROR</response><response> SUCCESS </response>", True), ("<response>success</response>", False), ("<a><response>SUCCESS</response></a>", False)):
        assert read_reply(_reply(status=status))["success"] is good


def _records(df):
    return {r.key: (brute.as_json(json.loads(r.value)), r.partition, r.window_end) for r in df.collect()}


def test_literal_job_uses_replies_to_the_plain_requests(spark, small_dir):
    cells, seen = Counter(), 0
    for row in replay_plans.replayed(spark, small_dir, dataclasses.replace(DEFAULT, match="substring")).collect():
        status, hits = brute.parse_reply(row.body) if row.answered and row.error_kind is None else ("failed", [])
        name = collection = None
        for rank, (new_name, new_collection) in enumerate(hits, 1):
            name, collection = new_name or name, new_collection or collection
            seen += new_name is None or new_collection is None
            if name and collection:
                cells[row.window_start, row.window_end, brute.provider_type(collection), name, rank] = 1
    expected = {k: (brute.as_json(v), p, w) for k, (v, p, w) in brute.reports(cells).items()}
    assert _records(jobs.provider_rankings_literal(spark, small_dir)) == expected and expected and seen


class MadeUpService:
    """Answers every third request with an error and notes each call in a file of its own."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request):
        import os
        import tempfile
        import zlib

        os.close(tempfile.mkstemp(dir=self.folder)[0])
        if zlib.crc32(request.encode()) % 3 == 0:
            raise replay.ServerUnavailable(request)
        return _reply(f"<autn:hit><autn:database>HCP_PRVDR_P</autn:database><NAME>{zlib.crc32(request.encode()) % 9}</NAME></autn:hit>")


@pytest.mark.parametrize("strict", [False, True])
def test_live_stream_asks_once_and_publishes_the_same_again(spark, small_dir, scratch, tmp_path, strict):
    config = DEFAULT.strict() if strict else DEFAULT
    service, tables = replay.live_service(MadeUpService(str(tmp_path)), concurrency=2), Tables(spark, small_dir)
    streams.start_provider_rankings(tables.request_log(streaming=True), service, scratch, f"{scratch}/state", config).awaitTermination()
    calls, records = len(list(tmp_path.iterdir())), _records(sinks.read_rankings(spark, f"{scratch}/records"))
    issues = spark.read.parquet(f"{scratch}/issues")
    assert issues.where("error_kind = 'server_unavailable'").count() == issues.count() > 0
    counts = spark.read.schema("window_start timestamp, window_end timestamp, query string, hits long").parquet(_closed(spark, small_dir, scratch))
    asked = replay.rewrite_requests(jobs.pop.top_queries(counts), config).select("request").distinct().count()
    assert calls >= asked and (records or strict)
    # A second start from the same checkpoint neither asks nor publishes anew.
    streams.start_provider_rankings(tables.request_log(streaming=True), service, scratch, f"{scratch}/state", config).awaitTermination()
    assert len(list(tmp_path.iterdir())) == calls and _records(sinks.read_rankings(spark, f"{scratch}/records")) == records


def _closed(spark, small_dir, scratch):
    streams.start_windowed_query_counts(Tables(spark, small_dir).request_log(streaming=True), f"{scratch}/counts", f"{scratch}/counts-state").awaitTermination()
    return f"{scratch}/counts"


def test_kept_answers_are_read_instead_of_asking_again(spark, scratch, tmp_path):
    top = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "query_rank int, request string")
    service = replay.live_service(MadeUpService(str(tmp_path)))
    first = sorted(map(str, replay.replay_live(top, service, f"{scratch}/answers").collect()))
    assert len(list(tmp_path.iterdir())) == 2 and len(first) == 3
    assert sorted(map(str, replay.replay_live(top, service, f"{scratch}/answers").collect())) == first
    assert len(list(tmp_path.iterdir())) == 2
