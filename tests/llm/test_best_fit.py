"""Packing whole documents: every token once, nothing cut needlessly, few sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from rankscope.llm import best_fit
from rankscope.llm.byte_tokens import byte_encoding

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_tokenizers_on_odd_texts():
    rng, tokenizer = random.Random(5), Tokenizer.from_file(FILE)
    with open(FILE, encoding="utf-8") as file:
        encoding = byte_encoding(file.read())
    parts = ["a", "the", " ", "  ", "\n", "\n\n", "\t", "'s", "é", "中", "\xa0", "\x1c", "　", "1", "23", ".", "<|endoftext|>", "<|ENDOFTEXT|>", "▁", "\r\n", "don't", "\x85", "​", "İ", "\0"]
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoding.encode_to_numpy(text, allowed_special="all").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def check_places(pieces, documents: dict, size: int) -> int:
    """Every id once and in order, sequences without gaps; returns the number of sequences."""
    found, ends = {}, {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= size
    for p in sorted(pieces, key=lambda p: (p.id is None, p.id, p.piece)):
        before = found.setdefault(p.id, [b"", 0])
        assert (p.start, p.piece) == (len(before[0]) // 4, before[1]) and len(p.ids) == 4 * p.length
        assert p.length == size or p.piece == 0
        found[p.id] = [before[0] + p.ids, before[1] + 1]
    assert {k: zlib.crc32(v[0]) for k, v in found.items()} == documents
    return len(ends)


def test_pieces_hold_every_token_once(spark):
    rng, tokenizer = random.Random(2), Tokenizer.from_file(FILE)
    texts = [" ".join(rng.choices(["one", "two", "three", "four\n", "five"], k=rng.choice([1, 5, 30, 63, 64, 65, 200]))) for _ in range(150)]
    texts += [None, "", "", "x " * 20_000, " a", "a "]
    rows = [(i, x, 1, 2) for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, number int, length int").repartition(5)
    expected = {i: zlib.crc32(np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, x, *_ in rows}
    pieces = best_fit.pack_whole_documents(docs, FILE, end_id=0, size=64).collect()
    tokens = sum(p.length for p in pieces)
    assert check_places(pieces, expected, 64) <= tokens / 64 + 3


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same words")] * 500 + [(None, "no id")] * 3, "doc_id int, text string").repartition(4)
    pieces = best_fit.pack_whole_documents(docs, FILE, end_id=0, size=32).collect()
    assert len(pieces) == 503 and len({(p.sequence_id, p.offset) for p in pieces}) == 503
    assert len({p.sequence_id for p in pieces}) == 51  # ten documents of three tokens each
    assert best_fit.pack_whole_documents(docs.limit(0), FILE, end_id=0).count() == 0


def test_plan_needs_hardly_more_than_the_fewest_sequences():
    rng = np.random.default_rng(1)
    for documents in (0, 1, 50, 3_000, 3_000_000):
        counts = np.bincount(rng.choice(np.arange(1, 256), documents, p=np.arange(255, 0, -1) / 32640), minlength=257)
        made = best_fit.whole_sequences(counts)
        assert np.array_equal(sum((times * make_up for make_up, times in made), np.zeros(257, int)), counts)
        assert all(make_up @ np.arange(257) <= 256 for make_up, _ in made)
        assert sum(times for _, times in made) <= counts @ np.arange(257) / 256 * 1.001 + 2
        assert len(made) < 5_000
