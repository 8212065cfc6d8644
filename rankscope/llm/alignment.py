"""Align the tokens of two tokenizers over a corpus and count which ids correspond.

Both tokenizers cut a text at some common places; what lies between two of them
is a group, and every token of the one side in it is linked with every token of
the other.  Most groups hold one token of the same bytes on either side.  A
fixed table gives the partner of each such id, so these links are counted in one
vector as long as the vocabulary.  Only links of other ids are shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankscope.config import materialize
from rankscope.llm.byte_tokens import WordMemory, byte_encoding
from rankscope.llm.words import small_batches

BLANK = "▁"  # stands for a blank in the pieces of the second tokenizer
FEW = 64
COMMON = 1 << 18  # at most so many pairs are frequent enough to be handed to all tasks
Word = tuple[int, int, int, int, str, bytes, bytes]  # tokens of A and of B, groups, links, groups as text, pairs, how often each


class AlignedWords(WordMemory):
    """Groups and links of each part of a text; None where the second tokenizer does not give it back.

    A pair is the id of A, shifted by 32 bits, and the id of B.
    """

    def __init__(self, byte_json: str, piece_model: bytes):
        self.a = byte_encoding(byte_json)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("\n" in x or BLANK in x.lstrip(BLANK) for x in pieces):
            raise ValueError("a piece reaches across words, so texts can't be aligned word by word")
        self.pieces = [bytes([int(x[3:-1], 16)]) if self.b.is_byte(i) else x.replace(BLANK, " ").encode() for i, x in enumerate(pieces)]
        tokens = [self.a.decode_single_token_bytes(i) for i in range(self.a.n_vocab)]
        self.a_sizes, self.b_sizes = [len(x) for x in tokens], [len(x) for x in self.pieces]
        # The byte 0x41 has two ids: a piece of its own and a stand-in for unknown letters, which gives way.
        equal = {x: i for i, x in sorted(enumerate(self.pieces), key=lambda x: not self.b.is_byte(x[0])) if not self.b.is_control(i)}
        self.equal_ids = [equal.get(x, -1) for x in tokens]
        self.equal_pairs, self.equal_groups = zip(*((x << 32 | y, f"{x}|{y}") for x, y in enumerate(self.equal_ids)))
        self.partner = np.array(self.equal_ids)

    def make(self, part: str) -> Word | None:
        a, b = self.a.encode_ordinary(part), self.b.encode("\n" + part)[2:]  # put after a line break, the part gets no blank of its own
        if [self.equal_ids[x] for x in a] == b:  # nothing but equal tokens
            pairs = array("q", [self.equal_pairs[x] for x in a])
            return len(a), len(a), len(a), len(a), ";".join([self.equal_groups[x] for x in a]), pairs.tobytes(), (array("q", [1]) * len(a)).tobytes()
        if b"".join([self.pieces[y] for y in b]) != part.encode():
            return None
        a_sizes, b_sizes, groups, pairs, times, links, i, j = self.a_sizes, self.b_sizes, [], array("q"), array("q"), 0, 0, 0
        while i < len(a):
            from_a, from_b, to_a, to_b = i, j, a_sizes[a[i]], b_sizes[b[j]]
            i, j = i + 1, j + 1
            if to_a == to_b:
                x, y = a[from_a], b[from_b]
                groups.append(f"{x}|{y}")
                pairs.append(x << 32 | y)
                times.append(1)
                links += 1
                continue
            while to_a != to_b:
                if to_a < to_b:
                    to_a, i = to_a + a_sizes[a[i]], i + 1
                else:
                    to_b, j = to_b + b_sizes[b[j]], j + 1
            left, right = a[from_a:i], b[from_b:j]
            groups.append(f"{str(left)[1:-1]}|{str(right)[1:-1]}".replace(" ", ""))
            links += len(left) * len(right)
            if len(left) * len(right) <= FEW:
                found = [x << 32 | y for x in left for y in right]
                pairs.extend(found)
                times.extend([1] * len(found))
            else:  # a long group repeats few ids very often
                right = Counter(right)
                for x, n in Counter(left).items():
                    pairs.extend([x << 32 | y for y in right])
                    times.extend([n * m for m in right.values()])
        return len(a), len(b), len(groups), links, ";".join(groups), pairs.tobytes(), times.tobytes()

    def align(self, text: str) -> tuple:
        """Numbers of tokens, groups and links, the groups, then ids with their equal and other pairs, each with how often they are linked."""
        parts = self.parts(" " + text) if text else []
        if not parts or None in parts:
            return 0, 0, 0, 0, "", *NOTHING
        *sizes, groups, pairs, times = zip(*parts)
        pairs, place = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_inverse=True)
        times = np.bincount(place, np.frombuffer(b"".join(times), np.int64)).astype(np.int64)
        equal = self.partner[pairs >> 32] == pairs & 0xFFFFFFFF
        return *map(sum, sizes), ";".join(groups), (pairs[equal] >> 32).astype(np.int32), times[equal], pairs[~equal], times[~equal]


NOTHING = tuple(np.zeros(0, x) for x in (np.int32, np.int64, np.int64, np.int64))
_words: dict[int, AlignedWords] = {}  # a Python worker serves many tasks


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document with its token groups and links.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``.  ``equal`` lists ids of the first
    tokenizer linked with the id of the same bytes, ``other`` all other linked
    pairs, each once, with ``equal_times`` and ``other_times``.  ``row`` numbers
    the documents.  Both tokenizers see a blank before the text.  A null or
    empty text, or one that the second tokenizer does not give back byte by
    byte, has no tokens.  Strings that name special tokens are plain text.
    """
    with open(byte_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = first.read(), second.read()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = to_arrow_type(texts.schema["id"].dataType)

    def lists(rows: tuple[np.ndarray, ...]) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(np.concatenate(rows)))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(files)
        if key not in _words:
            _words.clear()
            _words[key] = AlignedWords(*files)
        words, row = _words[key], TaskContext.get().partitionId() << 33
        for batch in small_batches(batches, "text"):
            *sizes, groups, equal, equal_times, other, other_times = zip(*(words.align(x or "") for x in batch.column(1).to_pylist()))
            numbers = [pa.array(x, pa.int64()) for x in (range(row, row + batch.num_rows), *sizes)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(kind), *numbers, pa.array(groups, pa.string()), *map(lists, (equal, equal_times, other, other_times))], names)
            row += batch.num_rows

    schema = f"id {texts.schema['id'].dataType.simpleString()}, row long, n_a long, n_b long, n_groups long, n_links long, groups string, equal array<int>, equal_times array<long>, other array<long>, other_times array<long>"
    names = [x.split()[0] for x in schema.split(", ")]
    return texts.mapInArrow(align, schema)


def equal_counts(aligned: DataFrame) -> DataFrame:
    """(a, n): how many documents link each id of the first tokenizer with its equal; one vector for each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            new = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(total))
            new[: len(total)] += total
            total = new
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"a": found, "n": total[found]})

    return aligned.select("equal").mapInArrow(count, "a long, n long").groupBy("a").agg(F.sum("n").alias("n"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``count_sum`` and ``n_best`` to stored rows of ``align_tokens``.

    A pair of ids counts as many documents as link it.  ``count_sum`` adds the
    counts of all links of a document; ``n_best`` is how many of its links have
    the highest count of their first id, ties included.

    Pairs that make up a 2**18th of all or more, at most 2**18 of them, are
    looked up where the documents are; no other pair is frequent enough to
    burden the task that it is shuffled to.
    """
    equal = materialize(equal_counts(aligned), "equal")
    pairs = materialize(aligned.select(F.explode("other").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pairs")
    first = F.shiftright("pair", 32).alias("a")
    most = F.broadcast(equal.union(pairs.select(first, "n")).groupBy("a").agg(F.max("n").alias("most")))  # one row for each id of the vocabulary
    equal = equal.join(most, "a").select("a", "n", (F.col("n") == F.col("most")).alias("best"))
    pairs = pairs.withColumn("a", first).join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    total = pairs.agg(F.sum("n")).first()[0] or 0
    common, rare = pairs.where(F.col("n") * COMMON >= total), pairs.where(F.col("n") * COMMON < total)

    links = aligned.select("row", F.inline(F.arrays_zip("equal", "equal_times"))).toDF("row", "a", "times")
    others = aligned.select("row", F.inline(F.arrays_zip("other", "other_times"))).toDF("row", "pair", "times")
    found = [
        links.join(F.broadcast(equal), "a"),
        others.join(F.broadcast(common), "pair"),
        others.join(F.broadcast(common.select("pair")), "pair", "left_anti").join(rare, "pair"),
    ]
    found = [x.select("row", (F.col("times") * F.col("n")).alias("counts"), F.when(F.col("best"), F.col("times")).otherwise(0).alias("best")) for x in found]
    sums = found[0].union(found[1]).union(found[2]).groupBy("row").agg(F.sum("counts").alias("count_sum"), F.sum("best").alias("n_best"))
    return aligned.join(sums, "row", "left").fillna(0, ["count_sum", "n_best"])


def token_correspondence(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in every document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = materialize(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    return with_link_counts(aligned).select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
