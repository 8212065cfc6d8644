"""Corpus operators against brute force, exact round trips and planted cases, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rankscope.llm import decontamination, fingerprints, licenses, line_dedup, packing, personal_data, prefixes, toxicity, url_filter
from rankscope.llm.labelled import training_rows
from rankscope.llm.words import shingles, split_words

SCHEMA = "doc_id long, text string, node string, score string"  # the last two clash with names used inside


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, copies, near copies, and odd rows."""
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(40)]
    for i in range(15):
        near = texts[i].split()
        near[rng.randrange(len(near))] = "changed"
        texts += [texts[i], " ".join(near)]
    texts += [None, "", " \n\t", "One", "one", "long " * 30_000, None, "a <|endoftext|> b", "a <|ENDOFTEXT|> B."]
    return [(i, x, "n", "s") for i, x in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_words_are_runs_between_ascii_white_space():
    found = split_words(pa.array(["Ab  cé\n", None, "", "x\x1cy", "A" * 200_000 + " b"]))
    assert found.bounds.tolist() == [0, 2, 2, 2, 3, 5]
    assert found.codes[0] == split_words(pa.array(["aB"])).codes[0]
    assert len(shingles(found.codes, 3)) == 3 and len(shingles(found.codes[:2], 3)) == 1


def variants(changes: int) -> list[str]:
    """Made-up texts that differ from one another in about twice so many words of 200."""
    rng, texts = random.Random(5), []
    for i in range(60):
        words = [f"word{j}" for j in range(200)]
        for j in rng.sample(range(200), changes):
            words[j] = f"new{i}x{j}"
        texts.append(" ".join(words))
    return texts


def test_packing_remembers_the_words_used_last(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED", 10)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    text = " ".join(f"word{i}, other{i % 7}." for i in range(100))
    assert np.frombuffer(words.text(text.encode()), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    assert b"word99," in {**words, **words.before} and len(words) + len(words.before) <= 22


def test_packing_gives_every_token_once(docs, rows):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pieces = Tokenizer.from_file(file), {}
    got = packing.pack_documents(docs, file, end_id=2, size=64).collect()
    for p in sorted(got, key=lambda p: p.start):
        pieces[p.id] = pieces.get(p.id, b"") + p.ids
    expected = {i: np.array([*tokenizer.encode(x or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for i, x, *_ in rows}
    assert {k: zlib.crc32(v) for k, v in pieces.items()} == {k: zlib.crc32(v) for k, v in expected.items()}
    lengths = {}
    for p in sorted(got, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == lengths.get(p.sequence_id, 0)
        lengths[p.sequence_id] = p.offset + p.length
    assert all(n <= 64 and n & (n - 1) == 0 for n in lengths.values())


def test_packing_keeps_all_limits():
    examples = [(i, np.arange(n, dtype="<u4").tobytes(), n // 2) for i, n in enumerate([5, 90, 1, 1, 1, 1, 30, 7, 64] * 20)]
    sequences = list(packing.place(examples, size=64, max_segments=3, max_loss=40))
    for pieces in sequences:
        loss = sum(max(0, start + len(ids) // 4 - max(start, whole // 2)) for _, start, ids, whole in pieces)
        assert len(pieces) <= 3 and loss <= 40 and sum(len(p[2]) // 4 for p in pieces) <= 64
    assert sum(len(p[2]) for s in sequences for p in s) == sum(len(x[1]) for x in examples)


def test_benchmark_copies_are_found_when_edited(spark):
    item = "the quick brown fox jumps over the lazy dog while seven old wizards watch from a distant hill"
    edited = item.replace("lazy", "sleepy").replace("old ", "")
    texts = ["start of text " + item.upper() + " and more", "x " + edited + " y", "a clean text about a quick fox and a dog", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(docs, benchmark).collect()}
    assert set(found) == {0, 1} and found[0].score == 1 and 0.7 < found[1].score < 1
    assert texts[0][found[0].start : found[0].end] == item.upper()
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {2, 3, 4}


def test_short_benchmark_items_are_found_word_for_word(spark):
    texts = ["é. Who wrote Hamlet? And who wrote, Hamlet", "who wrote", "Hamlet was written by whom", "who really wrote Hamlet", "Why?", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "who wrote Hamlet"), (3, "why"), (4, "?!")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, texts[r.doc_id][r.start : r.end], r.score, r.coverage) for r in decontamination.benchmark_passages(docs, benchmark).collect())
    assert found == [(0, i, x, 1, 1) for i in (1, 2) for x in ("Who wrote Hamlet", "who wrote, Hamlet")] + [(4, 3, "Why", 1, 1)]
    assert {r.doc_id for r in decontamination.without_benchmark_passages(docs, benchmark).collect()} == {1, 2, 3, 5}


def test_license_notices(spark):
    texts = ["café text. Released under the MIT License. More.", "Licensed under CC BY-NC 4.0.", "no rights here", None, ""]
    found = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert {k: v.license for k, v in found.items()} == {0: "MIT", 1: "CC-BY-NC-4.0"}
    assert texts[0][found[0].start : found[0].end] == "Released under the MIT License"


def test_license_notices_close_to_each_other(spark):
    notice = "Released under the MIT License"
    texts = [f"{notice}. {notice}. One more file. {notice}", " ".join(f"{notice} part {i}" for i in range(40))]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for i, text in enumerate(texts):
        assert sorted(r.start for r in found if r.doc_id == i) == [k for k in range(len(text)) if text.startswith(notice, k)]


def test_repeated_lines_go_from_later_documents(spark):
    line = " ".join(f"word{i}" for i in range(60))
    texts = [line + "\nunique words of the first document", "short line\n" + line.upper(), line.replace("word59", "other") + "\nshort line", None, ""]
    docs = spark.createDataFrame([(i, x, 1, "d") for i, x in enumerate(texts)], "doc_id long, text string, code int, drop string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "short line", 2: "", 3: None, 4: ""}


def test_short_lines_go_when_all_words_are_equal(spark):
    texts = ["All rights reserved.\n \nHome\none two three four", "all  rights reserved.\r\n \nHome page\none two three five", "Home\n\t\nAll rights\n\nHome"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: " \nHome page\none two three five", 2: "\t\nAll rights\n"}


def test_front_tokens_are_counted_where_they_meet(spark):
    sets = spark.createDataFrame([(1, 2, [5, 9]), (2, 2, [5, 7]), (3, 1, [8])], "node long, n long, first array<long>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        found = prefixes.first_prefixes(sets, 50)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted((r.node, r.pos, r.token) for r in found.collect()) == [(1, 1, 5), (2, 1, 5)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning(token") == 1


def test_any_white_space_parts_the_words_of_a_line(spark):
    texts = ["one two three four five six", "one\ttwo  three\x0bfour\x0cfive \t six\r", "\t one two three four fivesix", "one\u00a0two three four five six"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "", 2: texts[2], 3: texts[3]}


def test_texts_of_very_many_lines_take_no_longer_per_line(spark):
    lines = [f"line {i}" for i in range(60000)]
    docs = spark.createDataFrame([(0, "line 7"), (1, "\n".join(lines))], "doc_id long, text string")
    began = time.monotonic()
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: "line 7", 1: "\n".join(lines[:7] + lines[8:])}
    assert time.monotonic() - began < 60  # splitting the text again for each line takes minutes


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.com/en/1?x", "https://www.example.com/en/2", "http://x.net/fr/", "http://bad.org/1", "http://good.org#a", "no url", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("bad.org", 1)] * 60 + [("good.org", 0)] * 60 + [("good.org", None)], "host string, bad int")
    got = [(r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, outcomes).orderBy("page_id").collect()]
    assert got == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("x.net", "/fr/", "net/fr/", "block"),
        ("bad.org", "/1", None, "block"),
        ("good.org", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
    ]


def test_new_hosts_have_the_reputation_of_their_domain(spark):
    hosts = {"new.bad.org": "block", "new.bad.org:8080": "block", "new.good.org": "allow", "other.org": "allow", "new.once.org": "allow", "10.1.7.7": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/1") for i, h in enumerate(hosts)], "page_id long, url string")
    seen = [("a.bad.org", 1), ("b.bad.org", 1), ("a.good.org", 0), ("b.good.org", 0), ("c.fine.org", 0), ("10.2.7.7", 1)]
    outcomes = spark.createDataFrame([x for x in seen for _ in range(60)] + [("a.once.org", 1)], "host string, bad int")
    got = {r.host: r for r in url_filter.judge_urls(pages, outcomes).collect()}
    assert {h: r.verdict for h, r in got.items()} == hosts
    assert got["new.good.org"].bad_share < got["other.org"].bad_share < got["new.bad.org"].bad_share
    unknown = url_filter.judge_urls(pages, outcomes.limit(0)).collect()
    assert {(r.verdict, r.bad_share) for r in unknown} == {("allow", None)}


def test_personal_data_positions(spark):
    # Invented addresses and numbers; the second card number fails its check digit.
    texts = ["é mail a.b@mail.example.org or +1 (555) 010-9999", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "ip 10.0.0.256, 10.0.0.25", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(x.kind, texts[r.doc_id][x.start : x.end]) for x in r.found if x.sure] for r in personal_data.personal_data(docs).collect()}
    assert got == {0: [("email", "a.b@mail.example.org"), ("phone", "+1 (555) 010-9999")], 1: [("card", "4111 1111 1111 1111")], 2: [("ip", "10.0.0.25")], 3: [], 4: []}


def test_rare_secrets_are_found_among_many_numbers(spark):
    # Invented tokens, the last of them after a word that announces nothing; the numbers fail the checks of card numbers.
    secrets = [f"{i * 'x y '}{'token' if i < 150 else 'value'}: {zlib.crc32(b'%d' % i):08x}Ab9{zlib.crc32(b'x%d' % i):08x} is new" for i in range(151)]
    few = spark.createDataFrame([(i, x) for i, x in enumerate(secrets)], "doc_id long, text string")
    numbers = spark.range(1000, 1400, 1, 4).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1000), F.lit(1999)), lambda x: x * F.col("id")), " , ").alias("text"))
    for docs in (few, few.union(numbers)):
        got = {r.doc_id: [(x.kind, secrets[r.doc_id][x.start : x.end]) for x in r.found if x.kind == "secret"] for r in personal_data.personal_data(docs).where("doc_id < 1000").collect()}
        assert got == {i: [("secret", x.split()[-3])] for i, x in enumerate(secrets)}


def test_look_alikes_that_nothing_announces_stay(spark):
    # Invented tokens among far more file names of another form.
    rows = [f"my password: {zlib.crc32(b'%d' % i):08x}{zlib.crc32(b'x%d' % i):08x}" for i in range(200)]
    rows += [f"see chapter-{i}-of-the-{x}-manual for more" for i in range(100) for x in ("old", "new", "short", "long")]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id for r in personal_data.personal_data(docs).collect() if r.found}
    assert found == set(range(200))


def test_edited_likeness_matches_plain_shingle_sets(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma", "délta"], k=rng.randint(0, 900))) + str(i) for i in range(40)] + [None, "", "x"]
    docs = spark.createDataFrame([(3 * i, x) for i, x in enumerate(texts)], "doc_id long, text string").repartition(5)
    texts = [x or "" for x in texts]
    for r in fingerprints.edited_likeness(docs, 4).collect():
        own, after = texts[r.doc_id // 3], texts[(r.doc_id // 3 + 1) % len(texts)]
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        assert (r.n_chars, r.edited_sha256) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        sets = [{x[j : j + 8] for j in range(len(x) - 7)} for x in (own.encode(), edited.encode(), after.encode())]
        if min(map(len, sets)) > 400:
            assert abs(r.near_edited - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.3
            assert abs(r.near_next - len(sets[0] & sets[2]) / len(sets[0] | sets[2])) < 0.3


def test_fingerprints_estimate_and_merge():
    rng = random.Random(3)
    a, b = (" ".join(str(rng.random()) for _ in range(800)).encode() for _ in range(2))
    x, y = fingerprints.fingerprint(a), fingerprints.fingerprint(b)
    assert fingerprints.containment(x, fingerprints.fingerprint(a + b" " + b)) > 0.95
    assert abs(fingerprints.likeness(x, fingerprints.merge(x, y)) - 0.5) < 0.1
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(x)), x)
    assert fingerprints.likeness(fingerprints.fingerprint(b""), fingerprints.fingerprint(b"")) == 1


@pytest.mark.parametrize(("query", "label", "least"), [(toxicity.document_toxicity, "toxic", 0.93)])
def test_classifiers_on_held_out_labels(spark, sf_dir, query, label, least):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    hits = query(spark, sf_dir).where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]
    assert hits >= least


def test_toxicity_is_learned_from_all_labelled_documents(spark):
    # Made-up words: toxic documents say "blarg", only those with the highest id hashes say "zorkan".
    insult = F.when(F.xxhash64("doc_id") > 6 * 10**18, "zorkan").otherwise("blarg")
    word = F.when(F.col("doc_id") % 2 == 1, insult).otherwise("friend")
    docs = spark.range(12_000).select(F.col("id").alias("doc_id")).withColumn("text", F.concat(F.lit("hello "), word, F.lit(" number "), F.floor(F.col("doc_id") / 2) % 50))
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    blarg, zorkan, friend = model.score(pa.array([f"hello {x} number 7" for x in ("blarg", "zorkan", "friend")]))
    assert min(blarg, zorkan) >= toxicity.THRESHOLD > friend


def test_labels_are_not_copied_to_every_task(spark):
    docs = spark.range(10).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    rows = training_rows(docs, spark.range(10).select(F.col("id").alias("doc_id"), F.lit(1).alias("toxic")), "toxic")
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
    assert 0 < rows.count() < 10
