"""The corpus pipeline on odd rows: repeated rows, repeated and null ids, clashing columns, an empty table."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, key string, had_text int, score double"


def _docs(spark, rows):
    return spark.createDataFrame([(i, x, len(x or ""), "k", 1, 0.5) for i, x in rows], SCHEMA)


def test_one_of_each_group_stays(spark, small_dir):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text), (5, text), (5, "another text with words of its own"), (7, "twice the same row"), (7, "twice the same row"), (None, text + " more"), (8, None), (8, None), (9, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _docs(spark, rows), small_dir)
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(0, text + " more"), (5, rows[2][1]), (7, rows[3][1]), (8, ""), (8, ""), (9, "")])


def test_all_stages_on_odd_and_empty_tables(spark, small_dir):
    line = " ".join(f"word{i}" for i in range(40))
    rows = [(1, f"{line}\nfirst"), (2, f"{line}\nsecond text"), (2, None), (None, "no id"), (3, ""), (3, "")]
    for docs in (_docs(spark, rows), _docs(spark, rows).limit(0)):
        empty, columns = docs.isEmpty(), docs.columns
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, small_dir)
            assert name == "packing" or result.columns == columns
            docs = corpus_pipeline.materialize(result, name)
            assert not empty or docs.isEmpty()
