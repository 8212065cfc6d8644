"""Alignments against a plain Smith-Waterman, and licences against texts like them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from rankscope.llm import licenses
from rankscope.llm.license_texts import TEMPLATES
from rankscope.llm.passages import BAND, GAP, MATCH, OTHER, align


def best_score(a, b):
    """Smith-Waterman over the whole table."""
    above, best = [0] * (len(b) + 1), 0
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(max(0, above[j] + (MATCH if x == y else OTHER), above[j + 1] + GAP, row[j] + GAP))
        above, best = row, max(best, *row)
    return best


@pytest.mark.parametrize("seed", range(30))
def test_alignment_scores_equal_the_whole_table(seed):
    rng = random.Random(seed)
    passage = [rng.randrange(1, 9) for _ in range(rng.randint(3, BAND))]
    copy = [x for x in passage if rng.random() > 0.15]
    for _ in range(rng.randint(0, 4)):
        copy.insert(rng.randint(0, len(copy)), rng.randrange(1, 9))
    copy = copy[:BAND]  # within the band every path of the whole table is allowed
    found = align(np.array(passage, np.uint64), np.array(copy, np.uint64), 0)
    assert found.score == best_score(passage, copy)
    assert found.matched <= found.end - found.begin <= len(copy)


def test_the_closest_licence_wins_with_its_whole_span(spark):
    # Each text in turn, with a changed word, a line of its own before it and more text behind it.
    long = {k: " ".join(x.split()) for k, x in TEMPLATES.items() if k[1] in ("text", "header")}
    texts = [f"Copyright 2020 é Someone\n{x.replace('WARRANTY', 'GUARANTEE')}\n\nimport os" for x in long.values()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r)[:3] + (r.start, r.end) for r in licenses.license_notices(docs).collect())
    assert [x[:3] for x in found] == [(i, *k) for i, k in enumerate(long)]
    for (i, *_, start, end), text in zip(found, long.values()):
        assert start == 25 and end >= texts[i].index("\n\nimport") - 2
