"""Token alignment against a plain restatement that encodes whole texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import sentencepiece
from tokenizers import Tokenizer

from rankscope.llm import alignment
from rankscope.llm.byte_tokens import token_bytes

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts: dict) -> list[tuple]:
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    a_bytes = {i: x for x, i in token_bytes(a.get_vocab(with_added_tokens=False)).items()}
    links, groups, sizes = {}, {}, {}
    for i, text in texts.items():
        x, y = a.encode(f" {text or ''}", add_special_tokens=False).ids, b.encode(text or "")
        y_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in ((k, b.id_to_piece(k)) for k in y)]
        links[i], groups[i], sizes[i] = Counter(), [], (0, 0)
        if not text or b"".join(y_bytes) != f" {text}".encode():
            continue
        x_ends, y_ends = list(accumulate(len(a_bytes[k]) for k in x)), list(accumulate(map(len, y_bytes)))
        cuts = [0, *sorted({*x_ends} & {*y_ends})]
        sizes[i] = len(x), len(y)
        for low, high in zip(cuts, cuts[1:]):
            left, right = ([k for k, e in zip(ids, ends) if low < e <= high] for ids, ends in ((x, x_ends), (y, y_ends)))
            groups[i].append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
            links[i].update((p, q) for p in left for q in right)
    counts = Counter(pair for found in links.values() for pair in found)
    most = {}
    for (p, _), n in counts.items():
        most[p] = max(most.get(p, 0), n)
    return [
        (i, *sizes[i], len(groups[i]), f.total(), sum(n for pair, n in f.items() if counts[pair] == most[pair[0]]), sum(n * counts[pair] for pair, n in f.items()),
         hashlib.sha256(";".join(groups[i]).encode()).hexdigest() if groups[i] else "")
        for i, f in links.items()
    ]


def test_equals_plain_restatement(spark, monkeypatch):
    rng = random.Random(4)
    parts = ["internationalisation", "the", "The", " ", "  ", "\n", "\n\n", "\t", "é", "中文", "\xa0", "\x1c", "12", "345", "...", "<|endoftext|>", "</s>", "<0x41>", "don't", "🙂", "\0", "ab" * 40, "ba", "İ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(400)]
    texts += [" ".join(rng.choices(["water", "wateriness", "unhelpfully", "a", "misalignment"], k=40)) for _ in range(100)]
    texts += [None, "", " ", "\n", "a ", " a", "with ▁ inside", "ab" * 3_000, "long text " * 2_000]
    docs = spark.createDataFrame([(i, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, row int").repartition(4)
    expected = sorted(plain(dict(enumerate(texts))))
    for common in (1 << 18, 50):  # with and without pairs that are shuffled
        monkeypatch.setattr(alignment, "COMMON", common)
        aligned = alignment.materialize(alignment.align_tokens(docs, *FILES), "aligned")
        got = alignment.with_link_counts(aligned).select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
        assert sorted((*r[:7], hashlib.sha256(r[7].encode()).hexdigest() if r[7] else "") for r in got) == expected


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "same text")] * 30 + [(None, "same")] * 2, "doc_id int, text string").repartition(3)
    aligned = alignment.materialize(alignment.align_tokens(docs, *FILES), "aligned")
    got = alignment.with_link_counts(aligned).groupBy("id", "n_links", "n_best", "count_sum").count().collect()
    assert sorted(map(tuple, got), key=str) == [(7, 2, 2, 62, 30), (None, 1, 1, 32, 2)]
    aligned = alignment.materialize(alignment.align_tokens(docs.limit(0), *FILES), "aligned")
    assert alignment.with_link_counts(aligned).count() == 0
