"""Sketch queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import defaultdict

from rankscope.plans import audit, popularity


def _exact(spark, folder):
    per_window = defaultdict(dict)
    for r in popularity.windowed_query_counts(spark, folder).collect():
        per_window[r.window_start][r.query] = r.hits
    return per_window


def test_distinct_estimates_within_five_percent(spark, sf_dir):
    exact = _exact(spark, sf_dir)
    got = {r.window_start: r.est_distinct_queries for r in audit.approx_distinct_queries_by_window(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for w, est in got.items():
        assert abs(est - len(exact[w])) <= 0.05 * len(exact[w])


def test_heavy_hitters_within_bounds(spark, sf_dir):
    exact = _exact(spark, sf_dir)
    got = defaultdict(dict)
    for r in audit.approx_top_queries(spark, sf_dir).collect():
        got[r.window_start][r.query] = r.est_hits
    assert set(got) == set(exact)
    for w, counts in exact.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        h10 = ranked[9] if len(ranked) >= 10 else 0
        assert len(got[w]) <= 10
        for q, est in got[w].items():
            assert abs(est - counts[q]) <= n / 100
            assert counts[q] >= h10 - n / 50
        for q, c in counts.items():
            if c > h10 + n / 50:
                assert q in got[w]


def test_quantiles_within_one_percent_of_rank(spark, sf_dir):
    exact = _exact(spark, sf_dir)
    for r in audit.approx_hit_count_quantiles(spark, sf_dir).collect():
        values = sorted(exact[r.window_start].values())
        n = len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9
