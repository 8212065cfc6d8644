"""Importance resampling against a plain restatement that takes every checksum anew."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rankscope.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def runs(text: str | None, longest: int) -> list[int]:
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest):
    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(runs(text, longest))
    for text in target:
        wanted.update(runs(text, longest))
    s_all, t_all, found = corpus.total(), wanted.total(), []
    for i, text in rows:
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in runs(text, longest)]
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains) // len(gains) if gains else 0
        found.append([i, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    large = sorted((x for x, (_, text) in zip(found, rows) if len(runs(text, 1)) >= 20), key=lambda x: (-x[3], x[0]))
    for rank, x in enumerate(large[: 10 * len(large) // 100], 1):
        x[4] = rank
    return sorted(map(tuple, found))


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_restatement(spark, longest):
    rng = random.Random(longest)
    words = ["One", "two2", "ÉCOLE", "été", "x" * 300, "a-b", "_", "İx", "中文", "\x7f", "ten,", "\x00"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(300)] + [None, "", " .", "word " * 30_000] + ["same words " * 15] * 40
    rows, target = list(enumerate(texts)), ["two2 ten", "école " * 9, None, ""]
    docs = spark.createDataFrame([(i, x, 3) for i, x in rows], "doc_id long, text string, rank int").repartition(4)
    benchmark = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.draw(resampling.importance_weights(docs, benchmark, longest=longest), percent=10, seed=2024)
    assert sorted(map(tuple, got.select("doc_id", "n_features", "weight", "score", "rank").collect())) == plain(rows, target, longest)


def test_resample_keeps_rows_and_columns(spark):
    docs = spark.createDataFrame([(i, "good words here " * 10, "x") for i in range(50)], "doc_id long, text string, score string")
    target = spark.createDataFrame([("good",)], "text string")
    drawn = resampling.resample(docs, target)
    assert drawn.columns == docs.columns and drawn.count() == 5
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == 5
