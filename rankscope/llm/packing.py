"""Pack tokenized examples into training sequences of a fixed length.

Vector bin packing: an example takes tokens, one segment and loss-bearing
tokens, and a sequence limits all three.  Of the waiting examples that fit, the
one whose needs point most nearly where the sequence has room (the largest dot
product of needs and room) goes in next.  When none fits whole, one is cut.

Each task packs the documents it reads, with a bounded number waiting, so
nothing is shuffled and a lost task is simply run again.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from rankscope.llm.words import small_batches

WAITING = 1024  # examples waiting to be placed in a task
REMEMBERED = 200_000  # words used last whose ids a task keeps, and as many from before them
FLUSH = 1 << 20
PIECES = "start long, length long, ids binary, example_tokens long, sequence_id long, offset long"


class _ByteLetters(dict):
    """Translation of characters to the tokenizer's own letters for their bytes."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code)))
        return self[code]


class WordIds(dict):
    """Token ids (32 bits, little-endian) of a text between two blanks.

    Usable where the tokenizer drops white space and never joins text across
    it.  Plain Latin words go straight to the vocabulary model; everything
    else passes the whole tokenizer.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model, self.letters = self.tokenizer.model, _ByteLetters(self.tokenizer)
        self.ends = {x: self._whole(x) for x in (".", ",")}
        self.before: dict[bytes, bytes] = {}

    def _whole(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, key: bytes) -> bytes:
        ids = self.before.get(key)
        if ids is None:
            ids = self._ids(key)
        if len(self) >= REMEMBERED:  # words that nobody asks for again are forgotten
            self.before = self.copy()
            self.clear()
        self[key] = ids
        return ids

    def _ids(self, key: bytes) -> bytes:
        word = key.decode()
        if word[-1:] in self.ends and word[-2:-1].isalpha():
            return self[key[:-1]] + self.ends[word[-1]]
        if word.isalpha() and max(word) < "İ":
            return np.array([x.id for x in self.model.tokenize(word.lower().translate(self.letters))], "<u4").tobytes()
        return self._whole(word)

    def text(self, text: bytes) -> bytes:
        if b"<|" in text:  # special tokens are written in lower case only
            words = text.replace(b"\n", b" ").split(b" ")
            return b"".join(self[x if b"<|" in x else x.lower()] for x in words)
        return b"".join(map(self.__getitem__, text.lower().replace(b"\n", b" ").split(b" ")))


_tokenizers: dict[int, WordIds] = {}  # a Python worker serves many tasks


def place(examples: Iterable[tuple[object, bytes, int]], size: int, max_segments: int, max_loss: int) -> Iterator[list[tuple[object, int, bytes, int]]]:
    """Sequences as lists of (id, start, ids, example's tokens).

    ``examples`` are (id, ids, first loss-bearing token).  Sequences are full
    where the limits allow; a shorter one has a power of two as its length.
    """
    limits = np.array([size, max_segments, max_loss], float)
    waiting: list[tuple[object, bytes, int, int]] = []  # id, ids, start of what is left, first token with loss
    needs = np.zeros((WAITING, 3))

    def need(begin: int, end: int, loss: int) -> tuple[int, int, int]:
        return end - begin, 1, max(0, end - max(begin, loss))

    def one_sequence() -> Iterator[list[tuple[object, int, bytes, int]]]:
        room, out = limits.copy(), []
        while waiting and room.min() >= 1:
            left = needs[: len(waiting)]
            score = (left / limits) @ (room / limits)
            score[(left > room).any(axis=1)] = -1
            k = int(score.argmax())
            whole = score[k] >= 0
            if not whole:  # none fits: cut the longest, which leaves the fewest pieces
                k = int(left[:, 0].argmax())
            name, ids, start, loss = waiting[k]
            end = len(ids) // 4
            if not whole:
                end = int(min(end, start + room[0], max(start, loss) + room[2]))
            out.append((name, start, ids[4 * start : 4 * end], len(ids) // 4))
            room -= need(start, end, loss)
            if end < len(ids) // 4:
                waiting[k] = (name, ids, end, loss)
                needs[k] = need(end, len(ids) // 4, loss)
            else:
                last = waiting.pop()
                if k < len(waiting):
                    waiting[k], needs[k] = last, needs[len(waiting)]
        yield from _powers_of_two(out, size)

    for name, ids, loss in examples:
        if not ids:
            continue
        needs[len(waiting)] = need(0, len(ids) // 4, loss)
        waiting.append((name, ids, 0, loss))
        while len(waiting) == WAITING:
            yield from one_sequence()
    while waiting:
        yield from one_sequence()


def _powers_of_two(pieces: list[tuple[object, int, bytes, int]], size: int) -> Iterator[list[tuple[object, int, bytes, int]]]:
    """The pieces as one full sequence, or cut into sequences whose lengths are powers of two."""
    total = sum(len(x[2]) // 4 for x in pieces)
    while total:
        room = size if total == size else 1 << (total.bit_length() - 1)
        total, out = total - room, []
        while room:
            name, start, ids, whole = pieces.pop(0)
            if len(ids) // 4 > room:
                pieces.insert(0, (name, start + room, ids[4 * room :], whole))
                ids = ids[: 4 * room]
            room -= len(ids) // 4
            out.append((name, start, ids, whole))
        yield out


def _rows(sequences: Iterator[list[tuple[object, int, bytes, int]]], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    names = ["id", "start", "length", "ids", "example_tokens", "sequence_id", "offset"]
    number, rows, held = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33, [], 0

    def batch() -> pa.RecordBatch:
        kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    for sequence in sequences:
        offset = 0
        for name, start, ids, whole in sequence:
            rows.append((name, start, len(ids) // 4, ids, whole, number, offset))
            offset += len(ids) // 4
        number, held = number + 1, held + 4 * offset
        if held > FLUSH:
            yield batch()
            rows, held = [], 0
    if rows:
        yield batch()


def pack_examples(examples: DataFrame, size: int = 4096, max_segments: int = 1024, max_loss: int | None = None) -> DataFrame:
    """Pack instruction data: rows of (id, ids, loss_from).

    ``ids`` holds 32-bit little-endian token ids and ``loss_from`` the number
    of leading tokens that bear no loss (null: none).  Returns one row per
    piece: id, start, length, ids, example_tokens, sequence_id, offset.  An
    example without tokens gives no piece.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((i, x or b"", n or 0) for b in batches for i, x, n in zip(*(c.to_pylist() for c in b.columns)))
        yield from _rows(place(rows, size, max_segments, max_loss or size), kind)

    kind = to_arrow_type(examples.schema["id"].dataType)
    return examples.select("id", "ids", "loss_from").mapInArrow(pack, f"id {examples.schema['id'].dataType.simpleString()}, {PIECES}")


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", size: int = 4096, max_segments: int = 1024) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and pack them.

    Every token bears loss.  A null or empty text is packed as its end token.
    Returns the rows of ``pack_examples``.  The tokenizer file is read where
    this function is called and sent to the tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = to_arrow_type(texts.schema["id"].dataType)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary)
        if key not in _tokenizers:
            _tokenizers.clear()
            _tokenizers[key] = WordIds(vocabulary)
        words = _tokenizers[key]
        texts = (row for b in small_batches(batches, "text", 1 << 20) for row in zip(b.column(0).to_pylist(), b.column(1).cast(pa.binary()).to_pylist()))
        yield from _rows(place(((i, words.text(x or b"") + end, 0) for i, x in texts), size, max_segments, size), kind)

    return texts.mapInArrow(pack, f"id {texts.schema['id'].dataType.simpleString()}, {PIECES}")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 4096 tokens, each piece with a checksum of its ids."""
    return sequence_digest(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_dir)


def sequence_digest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies, with a checksum in place of its ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, file, end_id=2).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset"
    )
