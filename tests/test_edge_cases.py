"""Hand-built rows for the odd corners of each step, in both modes where one exists."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from rankscope.config import DEFAULT
from rankscope.operators import audit, logs, published, rankings, replay, reports
from rankscope.operators import popularity as pop
from rankscope.schemas import MESSAGES, SEARCH_REPLIES

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
C = "&combine=fieldcheck"
TRAILER = " (192.0.2.100)"


def messages(spark, lines, start=0):
    rows = [
        ("t", 0, start + i, T0 + dt.timedelta(minutes=i), 0, None, None if v is None else v.encode("utf-8"))
        for i, v in enumerate(lines)
    ]
    return spark.createDataFrame(rows, MESSAGES)


# Made up for the test: access-log lines of a search front end.
LINE_CASES = [
    # (line, kept by substring, kept by token, extracted query or rejection reason)
    (f"GET /a=query&text=heart+doctor{C}&start=1{TRAILER}", True, True, f"/a=query&text=heart doctor{C}&start=1"),
    (f"GET /a=query&text=heart%20doctor{C}&start=1 (192.0.2.177)", True, True,
     f"/a=query&text=heart doctor{C}&start=1"),
    (f"GET /a=query&text=x{C}&start=11{TRAILER}", True, False, f"/a=query&text=x{C}&start=11"),
    (f"GET /a=query&text=x{C}&start=21{TRAILER}", False, False, None),
    (f"GET /a=query&text=x&combine=FieldCheck&start=1{TRAILER}", False, False, None),
    (f"GET /data=query{C}&start=1{TRAILER}", True, False, f"/a=query{C}&start=1"),
    (f"GET /a=query&text=a%26b{C}&start=1{TRAILER}", True, True, f"/a=query&text=a&b{C}&start=1"),
    (f"GET /a=query&text=x{C}&start=1 (192.0.2.1)", True, True, f"/a=query&text=x{C}&start"),
    (f"GET /a=query&text=100%zz{C}&start=1{TRAILER}", True, True, "bad_escape"),
    ("GET /combine=fieldcheck&start=1&a=query", True, True, "too_short"),
]


@pytest.mark.parametrize("match", ["substring", "token"])
def test_filter_and_extract_line_cases(spark, match):
    import dataclasses

    config = dataclasses.replace(DEFAULT, match=match)
    df = messages(spark, [c[0] for c in LINE_CASES])
    kept = logs.with_query(logs.filter_searches(logs.extract_log_lines(df), config), config)
    got = {r.record_offset: (r.query, r.reason) for r in kept.collect()}
    for i, (line, by_substring, by_token, outcome) in enumerate(LINE_CASES):
        expected_kept = by_substring if match == "substring" else by_token
        assert (i in got) == expected_kept, line
        if expected_kept:
            query, reason = got[i]
            if outcome in ("bad_escape", "too_short"):
                assert (query, reason) == (None, outcome), line
            else:
                assert (query, reason) == (outcome, None), line


def test_raw_byte_filter_equals_filter_on_repaired_lines(spark):
    lines = [c[0] for c in LINE_CASES]
    df = messages(spark, lines)
    # Made up for the test: a search line with invalid UTF-8 bytes in its text.
    broken = spark.createDataFrame(
        [("t", 0, 99, T0, 0, None, b"GET /a=query&text=\xff\xfe" + f"{C}&start=1{TRAILER}".encode())], MESSAGES
    )
    df = df.unionByName(broken)
    fast = logs.search_messages(df).select("record_offset", "line")
    slow = logs.filter_searches(logs.decode_lines(df)).select("record_offset", "line")
    assert sorted(fast.collect()) == sorted(slow.collect())


def test_two_space_encodings_count_together_and_repeats_once(spark):
    lines = [LINE_CASES[0][0], LINE_CASES[1][0]]
    df = messages(spark, lines)
    df = df.unionByName(df.where(F.col("record_offset") == 0))  # a re-delivered record
    counts = pop.dedupe_queries(logs.accepted_searches(df)).collect()
    assert [(r.query, r.hits) for r in counts] == [(LINE_CASES[0][3], 2)]


def test_every_search_counts_in_two_windows(spark):
    df = messages(spark, [LINE_CASES[0][0]] * 5)
    counts = pop.windowed_query_counts(logs.accepted_searches(df))
    assert counts.groupBy().sum("hits").first()[0] == 10
    starts = sorted({r.window_start for r in counts.collect()})
    assert [s.hour for s in starts] == [18, 0]


def test_top_queries_tie_break_and_plan(spark):
    rows = [(T0, f"/q{c}") for c in "dcba" for _ in range(2)] + [(T0, "/z")] * 3
    searches = spark.createDataFrame(rows, "ts timestamp, query string")
    import dataclasses

    top = pop.top_queries(pop.windowed_query_counts(searches), dataclasses.replace(DEFAULT, k=3))
    per_window = {}
    for r in top.collect():
        per_window.setdefault(r.window_start, []).append((r.query_rank, r.query, r.hits))
    for ranked in per_window.values():
        assert sorted(ranked) == [(1, "/z", 3), (2, "/qa", 2), (3, "/qb", 2)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


REWRITE_CASES = [
    ("/a=query&maxresults=10&start=1", "query&maxresults=5&start=1", "query&maxresults=5&10&start=1"),
    ("/a=query&printfields=LOCATIONID,MONGODOCID&responseformat=json",
     "query&printfields=NAME&responseformat=xml", "query&printfields=NAME&responseformat=xml"),
    ("/a=query&text=x", "query&text=x", "query&text=x"),
]


@pytest.mark.parametrize("keep_old_limit", [False, True])
def test_rewrite_cases(spark, keep_old_limit):
    import dataclasses

    config = dataclasses.replace(DEFAULT, keep_old_limit=keep_old_limit)
    df = spark.createDataFrame([(q,) for q, _, _ in REWRITE_CASES], "query string")
    got = [r.request for r in replay.rewrite_requests(df, config).collect()]
    assert got == [lit if keep_old_limit else default for _, default, lit in REWRITE_CASES]


# Made up for the test: search-service replies with invented providers.
def _hit(db, names):
    return (
        f"<autn:hit><autn:database>{db}</autn:database><autn:content><DOCUMENT>{names}</DOCUMENT>"
        "</autn:content></autn:hit>"
    )


def _body(hits, status="SUCCESS"):
    return (
        '<result xmlns:autn="urn:example"><response>' + status + "</response><responsedata>"
        + "".join(hits) + "</responsedata></result>"
    )


W_END = dt.datetime(2024, 1, 1, 12, tzinfo=UTC)


def _replayed(spark, bodies):
    rows = [
        (W_END - dt.timedelta(hours=12), W_END, i + 1, f"/q{i}", f"r{i}", True, W_END, b, None)
        for i, b in enumerate(bodies)
    ]
    schema = (
        "window_start timestamp, window_end timestamp, query_rank int, query string, request string, "
        "answered boolean, answered_at timestamp, body string, error_kind string"
    )
    return spark.createDataFrame(rows, schema)


def test_reply_cases(spark):
    bodies = [
        _body([_hit("HCP_PRVDR_P", "<NAME>Ann</NAME>")], status="ERROR"),
        _body([_hit("HCP_PRVDR_P", "<NAME>Ann</NAME>")])[:-30],
        _body([]),
        _body([_hit("HCP_PRVDR_D", "<NAME> A &amp; B </NAME><NAME>second</NAME>"),
               "<autn:facet><autn:field>Z</autn:field></autn:facet>",
               _hit("X_COLL", "<NAME>PHARMACY ONE</NAME>"),
               _hit("hcp_prvdr_r", "<NAME></NAME>")]),
    ]
    replayed = _replayed(spark, bodies)
    rejected = {r.query_rank: r.reason for r in replay.rejected_responses(replayed).collect()}
    assert rejected == {1: "not_success", 2: "malformed"}
    ok = replay.filter_successful_responses(replayed, keep_parsed=True)
    assert [r.query_rank for r in replay.empty_result_queries(ok).collect()] == [3]
    hits = [(r.hit_rank, r.name, r.collection) for r in replay.explode_ranked_hits(ok).orderBy("hit_rank").collect()]
    assert hits == [(1, " A & B ", "HCP_PRVDR_D"), (2, "PHARMACY ONE", "X_COLL"), (3, None, "hcp_prvdr_r")]
    classified = rankings.classify_providers(replay.explode_ranked_hits(ok))
    types = {r.hit_rank: (r.type, r.label) for r in classified.collect()}
    assert types == {1: ("DEN", "DEN @  A & B "), 2: (None, None)}


def test_fill_hit_fields_carries_forward_without_doubled_prefix(spark):
    rows = [(1, "Ann", "HCP_PRVDR_P"), (2, "Bob", None), (3, None, "HCP_PRVDR_D")]
    hits = spark.createDataFrame(
        [(W_END - dt.timedelta(hours=12), W_END, 1, "/q", "r", *r) for r in rows],
        "window_start timestamp, window_end timestamp, query_rank int, query string, request string, "
        "hit_rank int, name string, collection string",
    )
    plain = {r.hit_rank: r.label for r in rankings.classify_providers(hits).collect()}
    assert plain == {1: "PHY @ Ann"}
    filled = {r.hit_rank: r.label for r in rankings.classify_providers(replay.fill_hit_fields(hits)).collect()}
    assert filled == {1: "PHY @ Ann", 2: "PHY @ Bob", 3: "DEN @ Bob"}


def test_as_of_choice_with_ties_repeats_and_late_replies(spark):
    requests = spark.createDataFrame(
        [(W_END - dt.timedelta(hours=12), W_END, 1, "/q", "r"),
         (W_END - dt.timedelta(hours=6), W_END + dt.timedelta(hours=6), 1, "/q", "r"),
         (W_END - dt.timedelta(hours=12), W_END, 2, "/q2", "r2")],
        "window_start timestamp, window_end timestamp, query_rank int, query string, request string",
    )
    at = W_END - dt.timedelta(hours=1)
    replies = spark.createDataFrame(
        [("r", at, "<a/>", None), ("r", at, "<b/>", None), ("r", at, "<b/>", None),
         ("r", at - dt.timedelta(hours=9), "<old/>", None),
         ("r", W_END, None, "service_error"),
         ("r", W_END + dt.timedelta(hours=3), "<later/>", None),
         ("r2", W_END + dt.timedelta(seconds=1), "<late/>", None)],
        SEARCH_REPLIES,
    )
    got = {(r.window_end.replace(tzinfo=UTC), r.query_rank): (r.answered, r.body, r.error_kind)
           for r in replay.replay_requests(requests, replies).collect()}
    assert got[(W_END, 1)] == (True, None, "service_error")
    assert got[(W_END + dt.timedelta(hours=6), 1)] == (True, "<later/>", None)
    assert got[(W_END, 2)] == (False, None, None)


def test_as_of_choice_off_the_six_hour_grid(spark):
    import dataclasses

    config = dataclasses.replace(DEFAULT, window="10 minutes", slide="3 minutes")
    end = dt.datetime(2024, 1, 1, 0, 10, tzinfo=UTC)  # a window end of that grid
    requests = spark.createDataFrame(
        [(end - dt.timedelta(minutes=10), end, 1, "/q", "r")],
        "window_start timestamp, window_end timestamp, query_rank int, query string, request string",
    )
    replies = spark.createDataFrame(
        [("r", end - dt.timedelta(minutes=2), "<early/>", None),
         ("r", end - dt.timedelta(seconds=1), "<best/>", None),
         ("r", end + dt.timedelta(seconds=1), "<after/>", None)],
        SEARCH_REPLIES,
    )
    assert replay.replay_requests(requests, replies, config).first().body == "<best/>"


def test_report_value_orders_ranks_as_numbers(spark):
    # Made up for the test: two dentists, one of them listed at two-digit ranks.
    cells = [("Elm Street Dental", 12, 3), ("Elm Street Dental", 2, 7), ("Harbor Smiles", 5, 1)]
    matrix = spark.createDataFrame(
        [(W_END - dt.timedelta(hours=12), W_END, "DEN", name, rank, n) for name, rank, n in cells],
        "window_start timestamp, window_end timestamp, type string, name string, hit_rank int, n long",
    )
    recs = reports.route_partitions(reports.key_records(reports.ranking_reports(reports.position_counts_by_type(matrix))))
    (rec,) = recs.collect()
    assert rec.key == "DEN1704110400000"
    assert json.loads(rec.value) == {
        "_id": "1704110400000",
        "type": "DEN",
        "rankings": [
            {"name": "Elm Street Dental", "positionCounts": ["2$7", "12$3"]},
            {"name": "Harbor Smiles", "positionCounts": ["5$1"]},
        ],
    }


def test_quotes_in_names_and_empty_matrix(spark):
    matrix = spark.createDataFrame(
        [(W_END - dt.timedelta(hours=12), W_END, "DEN", 'Dr "Tru" Smile', 2, 1)],
        "window_start timestamp, window_end timestamp, type string, name string, hit_rank int, n long",
    )
    (rep,) = reports.ranking_reports(reports.position_counts_by_type(matrix)).collect()
    assert json.loads(rep.value)["rankings"][0]["name"] == 'Dr "Tru" Smile'
    empty = matrix.limit(0)
    assert reports.ranking_reports(reports.position_counts_by_type(empty)).count() == 0


def test_route_partitions_rules(spark):
    keys = ["PHY1", "DEN1", "PHA1", "HOS1", "FAC1", "124x", "XYZ1", "-12a"]
    df = spark.createDataFrame([(k, "{}", W_END) for k in keys], "key string, value string, window_end timestamp")
    got = {r.key: r.partition for r in reports.route_partitions(df, 3).collect()}
    assert got == {"PHY1": 0, "DEN1": 1, "PHA1": 2, "HOS1": 0, "FAC1": 1, "124x": 1, "-12a": 0}


def test_published_report_shapes(spark):
    # Made up for the test: report records, several deliberately malformed.
    values = [
        '{"_id":"17","type":"PHY","rankings":[{"name":"A","positionCounts":["1$2"]}],"extra":1}',
        '{"_id":17,"type":"PHY","rankings":[]}',
        '{"_id":"17","type":"XXX","rankings":[]}',
        '{"_id":"17","type":"PHY","rankings":[{"name":"A","positionCounts":["0$2"]}]}',
        '{"_id":"17","type":"PHY","rankings":[{"name":"A","positionCounts":["+1$2"]}]}',
        '{"_id":"17","type":"PHY","rankings":[{"name":"A","positionCounts":["1$2"]},{"name":5,"positionCounts":[]}]}',
        '{"_id":"17","type":"PHY","rankings":[{"name":"A "B","positionCounts":["1$1"]}]}',
        "[1, 2]",
    ]
    rows = [("r", 0, i, T0, 0, b"PHY17", v.encode("utf-8")) for i, v in enumerate(values)]
    rows.append(("r", 0, 99, T0, 0, b"PHY17", b"\xff\xfe{}"))
    df = spark.createDataFrame(rows, MESSAGES)
    reasons = {r.record_offset: r.reason for r in published.invalid_published_reports(df).collect()}
    assert reasons == {1: "bad_shape", 2: "bad_shape", 3: "bad_shape", 4: "bad_shape", 5: "bad_shape",
                       6: "not_json", 7: "bad_shape", 99: "not_json"}
    cells = published.parse_published_reports(published.valid_reports(df)).collect()
    assert [(c.record_offset, c.name, c.hit_rank, c.n) for c in cells] == [(0, "A", 1, 2)]


def test_late_records_blocks_equal_one_scan(spark):
    rows = []
    for p in range(2):
        t = T0
        for off in range(60):
            t = t + dt.timedelta(minutes=1)
            late = off % 13 == 7
            rows.append(("t", p, off, t - dt.timedelta(hours=2) if late else t, 0, None, b"x"))
    df = spark.createDataFrame(rows, MESSAGES)
    whole = sorted(audit.late_records(df).collect())
    blocked = sorted(audit.late_records(df, block_size=7).collect())
    assert whole == blocked and len(whole) == 2 * 5
    assert {r.lag_seconds for r in whole} == {2 * 3600 - 60}


def test_custom_reply_layout(spark):
    from rankscope.functions.replies import ReplyLayout

    layout = ReplyLayout(status="status", success="OK", data="data", hit="hit", collection="coll", name="n")
    # Made up for the test: a reply in another layout.
    body = ("<r><status> OK </status><data><hit><coll>HCP_PRVDR_R</coll><content><doc><n>Corner Drugs</n>"
            "</doc></content></hit><x/><hit><coll>C2</coll></hit></data></r>")
    replayed = _replayed(spark, [body, _body([])])
    ok = replay.filter_successful_responses(replayed, keep_parsed=True, layout=layout)
    hits = [(r.query_rank, r.hit_rank, r.name, r.collection) for r in replay.explode_ranked_hits(ok).collect()]
    assert sorted(hits) == [(1, 1, "Corner Drugs", "HCP_PRVDR_R"), (1, 2, None, "C2")]
    rejected = {r.query_rank: r.reason for r in replay.rejected_responses(replayed, layout=layout).collect()}
    assert rejected == {2: "not_success"}
