"""Queries without SQL against plain-Python statements on the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import re
from collections import Counter
from urllib.parse import unquote_plus

import pytest

from rankscope.operators import impressions, logs
from rankscope.operators import replay as replay_operators
from rankscope.plans import audit, jobs, rankings, replay, reports, search_log
from rankscope.sources.tables import Tables
from tests import brute


def _same(got, want):
    g, w = Counter(got), Counter(want)
    assert g == w, f"missing {list((w - g).elements())[:3]}; unexpected {list((g - w).elements())[:3]}"


@pytest.fixture(scope="module", params=["sf", "odd"])
def folder(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


@pytest.fixture(scope="module")
def chain(spark, folder):
    rows = replay.replay_requests(spark, folder).collect()
    rejected, hits, empty = brute.replay_outcomes(rows)
    return {"rows": rows, "rejected": rejected, "hits": hits, "empty": empty}


def test_successful_and_rejected_partition_answered_rows(spark, folder, chain):
    ok = replay.filter_successful_responses(spark, folder).count()
    bad = [tuple(r) for r in replay.rejected_responses(spark, folder).collect()]
    _same(bad, chain["rejected"])
    usable = [r for r in chain["rows"] if r["answered"] and r["error_kind"] is None]
    assert ok + len(bad) == len(usable)


def test_explode_ranked_hits(spark, folder, chain):
    _same([tuple(r) for r in replay.explode_ranked_hits(spark, folder).collect()], chain["hits"])


def test_empty_result_queries(spark, folder, chain):
    _same([tuple(r) for r in replay.empty_result_queries(spark, folder).collect()], chain["empty"])


@pytest.mark.parametrize("presence", [False, True])
def test_rank_matrix(spark, folder, chain, presence):
    query = rankings.rank_matrix_presence if presence else rankings.rank_matrix
    want = brute.matrix(chain["hits"], presence=presence)
    _same([tuple(r) for r in query(spark, folder).collect()], [(*k, v) for k, v in want.items()])


def _records(df):
    return [(r.key, brute.as_json(json.loads(r.value)), r.partition, r.window_end) for r in df.collect()]


def test_routed_records_and_backfill(spark, folder, chain):
    want = brute.reports(brute.matrix(chain["hits"]))
    want = [(k, brute.as_json(v), p, we) for k, (v, p, we) in want.items()]
    _same(_records(reports.route_partitions(spark, folder)), want)
    _same(_records(jobs.provider_rankings_backfill(spark, folder)), want)


def test_reports_are_sorted_and_valid_json(spark, folder):
    for r in reports.ranking_reports(spark, folder).collect():
        doc = json.loads(r.value)
        assert list(doc) == ["_id", "type", "rankings"]
        names = [e["name"] for e in doc["rankings"]]
        assert names == sorted(names, key=lambda s: s.encode("utf-8"))
        for e in doc["rankings"]:
            ranks = [int(c.split("$")[0]) for c in e["positionCounts"]]
            assert ranks == sorted(ranks)


def test_matrix_sums_to_classified_hits(spark, folder):
    classified = rankings.classify_providers(spark, folder)
    matrix = rankings.rank_matrix(spark, folder)
    total = matrix.groupBy().sum("n").first()[0] or 0
    assert total == classified.count()


def test_collection_inventory_and_hit_depth(spark, folder):
    from pyspark.sql import functions as F

    rows = (
        spark.read.parquet(f"{folder}/search_replies.parquet")
        .where(F.col("error_kind").isNull())
        .distinct()
        .collect()
    )
    depth, colls, replies_with = Counter(), Counter(), {}
    for i, r in enumerate(rows):
        status, hs = brute.parse_reply(r["body"])
        if status != "success":
            continue
        depth[len(hs)] += 1
        for _, coll in hs:
            if coll is not None:
                colls[coll] += 1
                replies_with.setdefault(coll, set()).add(i)
    _same([tuple(r) for r in audit.reply_hit_depth(spark, folder).collect()], list(depth.items()))
    want = [(c, brute.provider_type(c), n, len(replies_with[c])) for c, n in colls.items()]
    _same([tuple(r) for r in audit.collection_inventory(spark, folder).collect()], want)


def test_reply_coverage_by_window(spark, folder, chain):
    want = {}
    for r in chain["rows"]:
        if not r["answered"]:
            kind = "unanswered"
        elif r["error_kind"] is not None:
            kind = "failed"
        else:
            kind = "successful" if brute.parse_reply(r["body"])[0] == "success" else "unusable"
        counts = want.setdefault((r["window_start"], r["window_end"]), Counter())
        counts[kind] += 1
        counts["top_rows"] += 1
    got = replay.reply_coverage_by_window(spark, folder).collect()
    assert len(got) == len(want)
    for g in got:
        c = want[(g.window_start, g.window_end)]
        assert (g.top_rows, g.successful, g.unusable, g.failed, g.unanswered) == (
            c["top_rows"], c["successful"], c["unusable"], c["failed"], c["unanswered"]
        )


def test_provider_churn_by_type(spark, folder, chain):
    listed = {}
    for (ws, we, typ, name, rank), n in brute.matrix(chain["hits"]).items():
        if typ is not None:
            listed.setdefault((ws, typ), set()).add(name)
    got = {(r.window_start, r.type): (r.providers, r.entered, r.left)
           for r in rankings.provider_churn_by_type(spark, folder).collect()}
    want = {}
    for (ws, typ), names in listed.items():
        before = listed.get((ws - dt.timedelta(hours=6), typ), set())
        want[(ws, typ)] = (len(names), len(names - before), len(before - names))
    assert got == want


def test_provider_rank_volatility(spark, folder, chain):
    best = {}
    for (ws, we, typ, name, rank), n in brute.matrix(chain["hits"]).items():
        if typ is not None:
            ranks = best.setdefault((typ, name), {})
            ranks[ws] = min(rank, ranks.get(ws, rank))
    want = {}
    for key, ranks in best.items():
        moves = [abs(r - ranks[ws - dt.timedelta(hours=6)]) for ws, r in ranks.items() if ws - dt.timedelta(hours=6) in ranks]
        want[key] = (len(ranks), len(moves), pytest.approx(sum(moves) / len(moves)) if moves else None, max(moves, default=None))
    got = {(r.type, r.name): tuple(r)[2:] for r in rankings.provider_rank_volatility(spark, folder).collect()}
    assert got == want


def _seen_replies(spark, folder, searches):
    """Each search with the status and hits of the reply recorded last before it, or None."""
    replies, parsed = {}, {}
    for r in spark.read.parquet(f"{folder}/search_replies.parquet").collect():
        if r.answered_at is not None:
            order = (r.answered_at, r.body is not None, r.body or "", r.error_kind is not None, r.error_kind or "")
            replies.setdefault(r.request, []).append((order, r.body, r.error_kind))
    for s in replay_operators.rewrite_requests(searches).collect():
        before = [r for r in replies.get(s.request, []) if r[0][0] <= s.ts]
        _, body, error = max(before, key=lambda r: r[0]) if before else (None, None, "none")
        if (body, error) not in parsed:
            status, hits = brute.parse_reply(body) if error is None else ("failed", [])
            typed = [(i, brute.provider_type(c), n) for i, (n, c) in enumerate(hits, 1) if n is not None and c is not None and brute.provider_type(c)]
            parsed[body, error] = status, typed
        yield s, *parsed[body, error]


def test_daily_provider_impressions(spark, folder):
    shown = {}
    for s, _, hits in _seen_replies(spark, folder, search_log.extract_queries(spark, folder)):
        best = {}
        for rank, kind, name in hits:
            best.setdefault((kind, name), rank)
        for key, rank in best.items():
            shown.setdefault((s.ts.date(), *key), []).append(rank)
    want = {k: (len(v), v.count(1), pytest.approx(sum(v) / len(v))) for k, v in shown.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rankings.daily_provider_impressions(spark, folder).collect()}
    assert want and got == want


def test_unmet_search_demand(spark, folder):
    searches, want = logs.search_lines(Tables(spark, folder).request_log()).where("reason is null"), {}
    for s, status, hits in _seen_replies(spark, folder, searches):
        found = re.search(r"&text=([^&\s]*)", s.line)
        term = re.sub("[ \t\r\n]+", " ", unquote_plus(found[1] if found else "").lower()).strip(" ") or None
        counts = want.setdefault(term, [0, 0, 0])
        counts[0] += 1
        counts[1] += status == "success"
        counts[2] += status == "success" and not hits
    got = {r.term: [r.searches, r.answered, r.without_provider] for r in rankings.unmet_search_demand(spark, folder).collect()}
    assert got == want and sum(x[2] for x in want.values())


def _best_places(hits):
    """(type, name) -> smallest rank of one reply."""
    places = {}
    for rank, kind, name in hits:
        places[kind, name] = min(rank, places.get((kind, name), rank))
    return places


def test_competing_providers(spark, folder):
    pairs, shown = {}, Counter()
    for _, _, hits in _seen_replies(spark, folder, search_log.extract_queries(spark, folder)):
        places = _best_places(hits)
        shown.update(places.keys())
        for x, y in itertools.permutations(places, 2):
            if x[0] == y[0]:
                counts = pairs.setdefault((*x, y[1]), [0, 0])
                counts[0] += 1
                counts[1] += places[x] < places[y]
    want = {k: (n, pytest.approx(n / shown[k[:2]]), ahead) for k, (n, ahead) in pairs.items()}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rankings.competing_providers(spark, folder).collect()}
    assert want and got == want


def test_provider_scorecards(spark, folder):
    searches = logs.search_lines(Tables(spark, folder).request_log()).where("reason is null")
    terms, totals, weeks = {}, Counter(), set()
    for s, _, hits in _seen_replies(spark, folder, searches):
        week = s.ts.date() - dt.timedelta(days=s.ts.weekday())
        weeks.add(week)
        found = re.search(r"&text=([^&\s]*)", s.line)
        term = re.sub("[ \t\r\n]+", " ", unquote_plus(found[1] if found else "").lower()).strip(" ") or None
        totals.update({(week, kind) for _, kind, _ in hits})
        for key in _best_places(hits):
            terms.setdefault((week, *key), Counter())[term] += 1
    count = {k: sum(v.values()) for k, v in terms.items()}
    want = {}
    for (week, kind, name), n in count.items():
        place = 1 + sum(m > n for k, m in count.items() if k[:2] == (week, kind))
        before = week - dt.timedelta(days=7)
        change = n - count.get((before, kind, name), 0) if before in weeks else None
        top = sorted((-m, t) for t, m in terms[week, kind, name].items() if t is not None)[:3]
        want[week, kind, name] = (n, pytest.approx(n / totals[week, kind]), place, change, [t for _, t in top])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in rankings.provider_scorecards(spark, folder).collect()}
    assert want and got == want


def test_provider_position_history(spark, folder):
    usable = {}
    for r in spark.read.parquet(f"{folder}/search_replies.parquet").where("error_kind is null and body is not null").collect():
        if brute.parse_reply(r.body)[0] == "success":
            times = usable.setdefault(r.request, {})
            times[r.answered_at] = max(r.body, times.get(r.answered_at, ""))
    want = []
    for request, times in usable.items():
        running = {}
        for at in sorted(times):
            hits = [(i, brute.provider_type(c), n) for i, (n, c) in enumerate(brute.parse_reply(times[at])[1], 1) if n and c and brute.provider_type(c)]
            places = _best_places(hits)
            for key, (place, since) in list(running.items()):
                if places.get(key) != place:
                    want.append((request, *key, place, since, at))
                    del running[key]
            for key, place in places.items():
                running.setdefault(key, (place, at))
        want += [(request, *key, place, since, None) for key, (place, since) in running.items()]
    _same([tuple(r) for r in rankings.provider_position_history(spark, folder).collect()], want)


def test_ranking_change_causes(spark, folder, chain):
    lists, shown = {}, {}
    for r in chain["rows"]:
        usable = r["answered"] and r["error_kind"] is None and brute.parse_reply(r["body"])[0] == "success"
        lists.setdefault(r["window_start"], {})[r["query"]] = usable
    for ws, _, _, query, _, _, name, coll in chain["hits"]:
        if name is not None and coll is not None and brute.provider_type(coll):
            shown.setdefault(ws, Counter())[query, brute.provider_type(coll), name] += 1
    want = {}
    for ws in lists:
        last = ws - dt.timedelta(hours=6)
        if last not in lists:
            continue
        for start, sign in ((last, -1), (ws, 1)):
            for (query, kind, name), n in shown.get(start, {}).items():
                row = want.setdefault((ws, kind, name), [0] * 5)
                row[sign > 0] += n
                cause = 2 if not (query in lists[ws] and query in lists[last]) else 4 if lists[ws][query] and lists[last][query] else 3
                row[cause] += sign * n
    got = {(r.window_start, r.type, r.name): list(r)[4:] for r in rankings.ranking_change_causes(spark, folder).collect()}
    assert got == want
    assert all(r[1] - r[0] == sum(r[2:]) for r in got.values())


def test_a_popular_request_finds_its_replies_in_any_slot(spark):
    # Made up for the test: one request, searched every minute, answered at odd times.
    start = dt.datetime(2025, 3, 3)
    asked = [("r", start + dt.timedelta(minutes=i), i) for i in range(500)] + [("never", start, 0)]
    replies = [("r", start + dt.timedelta(minutes=m, seconds=s)) for m, s in ((3, 0), (3, 30), (9, 59), (10, 0), (200, 1), (900, 0))]
    seen = impressions.seen_replies(spark.createDataFrame(asked, "request string, ts timestamp, n int"), spark.createDataFrame(replies, "request string, answered_at timestamp"))
    want = [(*a, max((t for r, t in replies if r == a[0] and t <= a[1]), default=None)) for a in asked]
    _same([tuple(r) for r in seen.collect()], want)
