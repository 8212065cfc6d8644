"""Invariants of the ranking chain and properties of its plans."""

from __future__ import annotations

import json

import pytest

from rankscope.plans import jobs, popularity, rankings, reports, search_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_counts_sum_to_twice_the_searches(spark, sf_dir):
    searches = search_log.extract_queries(spark, sf_dir).count()
    total = popularity.windowed_query_counts(spark, sf_dir).groupBy().sum("hits").first()[0]
    assert total == 2 * searches


def test_no_window_has_more_than_k_top_rows(spark, sf_dir):
    top = popularity.top_queries(spark, sf_dir)
    sizes = [r["count"] for r in top.groupBy("window_start").count().collect()]
    assert sizes and max(sizes) <= 10
    ranks = top.groupBy("window_start").agg({"query_rank": "max"}).collect()
    counts = {r.window_start: r["count"] for r in top.groupBy("window_start").count().collect()}
    assert all(r["max(query_rank)"] == counts[r.window_start] for r in ranks)


def test_every_report_parses_and_keys_are_unique(spark, sf_dir):
    recs = reports.records(spark, sf_dir).collect()
    assert len({r.key for r in recs}) == len(recs)
    for r in recs:
        doc = json.loads(r.value)
        assert r.key == doc["type"] + doc["_id"]


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    base = sorted((r.key, r.value) for r in reports.records(spark, small_dir).collect())
    ranked = sorted(tuple(r) for r in popularity.sort_by_popularity(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted((r.key, r.value) for r in reports.records(spark, small_dir).collect()) == base
        assert sorted(tuple(r) for r in popularity.sort_by_popularity(spark, small_dir).collect()) == ranked
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_only_reading_reply_xml_leaves_the_jvm(spark, small_dir):
    for df, parses in (
        (search_log.extract_queries(spark, small_dir), 0),
        (popularity.top_queries(spark, small_dir), 0),
        (rankings.rank_matrix(spark, small_dir), 1),
        (reports.records(spark, small_dir), 1),
    ):
        plan = _plan(df)
        assert plan.count("ArrowEvalPython [parse(") == plan.count("ArrowEvalPython") == parses
        for python_node in ("BatchEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(search_log.extract_queries(spark, small_dir))
    assert "PushedFilters: [IsNotNull(msg_value)" in plan
    assert "msg_key" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(popularity.top_queries(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_strict_and_literal_configs_differ_only_where_stated(spark, small_dir):
    from rankscope.config import DEFAULT

    literal = DEFAULT.literal()
    assert (literal.match, literal.keep_old_limit, literal.matrix_mode) == ("substring", True, "presence")
    assert DEFAULT.strict().on_error == "fail"
    assert jobs.RECORD_COLUMNS == ["key", "value", "partition", "window_end"]
