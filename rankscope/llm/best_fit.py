"""Pack whole documents into as few sequences as possible.

How many sequences of which make-up are needed is a linear program over the
number of documents of each length, which stays small at any corpus size.
Multiplicative weights solve it: in each step a knapsack finds the make-up worth
most at the current prices, and lengths that have been served become cheaper.
Rounding gives whole sequences.  Every document then finds its own place from
its length and its number among the documents of that length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankscope.config import materialize
from rankscope.llm.byte_tokens import byte_encoding
from rankscope.llm.words import small_batches

STEP = 0.5  # share of a length's documents that one step of the linear program may serve
LEARNING = 1.0

_encodings: dict[int, tiktoken.Encoding] = {}  # a Python worker serves many tasks


def best_fill(prices: np.ndarray) -> np.ndarray:
    """For each room, a length in the contents worth most there (0: leave a token free); knapsack by dynamic programming."""
    worth, last = np.zeros(len(prices)), np.zeros(len(prices), int)
    for room in range(1, len(prices)):
        offers = worth[:room][::-1] + prices[1 : room + 1]
        best = offers.argmax()
        if offers[best] > worth[room - 1]:
            worth[room], last[room] = offers[best], best + 1
        else:
            worth[room] = worth[room - 1]
    return last


def fractional_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], float]]:
    """Make-ups (length: how often) and how many sequences have each; together they serve all of ``counts[length]``.

    One knapsack prices all make-ups of a step: each length still waiting,
    longest first, with the contents worth most beside it.
    """
    size, lengths, left, found = len(counts) - 1, np.arange(len(counts)), counts.astype(float), []
    while left.any():
        served = 1 - left / np.maximum(counts, 1)
        fill = best_fill(np.where(left > 0, lengths * np.exp(-LEARNING * served), 0))
        for length in np.flatnonzero(left)[::-1].tolist():
            make_up, room = {length: 1}, size - length
            while room:
                if fill[room]:
                    make_up[int(fill[room])] = make_up.get(int(fill[room]), 0) + 1
                room -= max(int(fill[room]), 1)
            amount = min(min(left[x], STEP * counts[x]) / n for x, n in make_up.items())
            if amount > 0:
                found.append((make_up, amount))
                for x, n in make_up.items():
                    left[x] = left[x] - amount * n if left[x] - amount * n > 1e-9 * counts[x] else 0
    return found


def whole_sequences(counts: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Make-ups and whole numbers of sequences that take every document exactly once."""
    left, found, total = counts.astype(np.int64), [], 0.0

    def place(wanted: np.ndarray, times: int) -> None:
        """Make that many sequences as alike to the wanted one as what is left allows; the largest that fit fill them up."""
        while times and left.any():
            make_up = np.minimum(wanted, left)
            room = len(counts) - 1 - int(make_up @ np.arange(len(counts)))
            while len(fitting := np.flatnonzero((left > make_up)[: room + 1])):
                length = fitting[-1]
                more = min(room // length, left[length] - make_up[length])
                make_up[length] += more
                room -= more * length
            used = make_up > 0
            same = min(times, int((left[used] // make_up[used]).min()))
            found.append((make_up, same))
            left[used] -= same * make_up[used]
            times -= same

    for contents, amount in sorted(fractional_sequences(counts), key=lambda x: -x[1]):
        make_up = np.zeros_like(left)
        make_up[list(contents)] = list(contents.values())
        place(make_up, int(total + amount) - int(total))
        total += amount
    place(np.zeros_like(left), 1 << 62)
    return found


def slots(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the documents of each length go, as runs of places.

    Documents are numbered by length, then within it.  From number ``begins``
    on, ``each`` of them at a time share a sequence, beginning with sequence
    ``sequence``, one after the other from ``offset`` on.
    """
    before = np.cumsum(counts) - counts
    runs, sequence = [], 0
    for make_up, times in whole_sequences(counts):
        offset = 0
        for length in np.flatnonzero(make_up):
            runs.append((before[length], make_up[length], sequence, offset))
            before[length] += times * make_up[length]
            offset += length * make_up[length]
        sequence += times
    return dict(zip(("begins", "each", "sequence", "offset"), np.array(sorted(runs), np.int64).reshape(-1, 4).T))


def document_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, size: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids, part, number): token ids of whole texts, with ``end_id`` behind each.

    Texts of more than ``size`` tokens are cut; only the first piece may be
    shorter than ``size``.  ``number`` counts the pieces of one length within a
    task, ``part``.  A null text is empty.  A special token written out in a
    text counts as that token.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()
    end = np.array([end_id], "<u4").tobytes()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary, part long, number long"
    kinds = [to_arrow_type(texts.schema["id"].dataType), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    names = [x.split()[0] for x in schema.split(", ")]

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(vocabulary)
        if key not in _encodings:
            _encodings.clear()
            _encodings[key] = byte_encoding(vocabulary)
        encoding, part, numbers = _encodings[key], TaskContext.get().partitionId(), [0] * (size + 1)
        for batch in small_batches(batches, "text"):
            rows = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoding.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes() + end
                total = len(ids) // 4
                borders = [0, *range((total - 1) % size + 1, total + 1, size)]
                for i, (a, b) in enumerate(zip(borders, borders[1:])):
                    rows.append((name, i, a, b - a, ids[4 * a : 4 * b], part, numbers[b - a]))
                    numbers[b - a] += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return texts.mapInArrow(tokens, schema)


def pack_whole_documents(docs: DataFrame, tokenizer_file: str, end_id: int, size: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, piece, start, length, ids, sequence_id, offset) of every piece of every document.

    Sequences hold at most ``size`` tokens.  Only documents of more tokens are
    cut.  Every row is a document of its own, also with a null or repeated id;
    a null or empty text is packed as its end token; an empty table gives no
    rows.  Only the number of documents of each length passes the driver.  The
    time to plan grows with the square of ``size`` and not with the corpus.
    """
    pieces = materialize(document_pieces(docs, tokenizer_file, end_id, size, id_col, text_col), "pieces")
    columns = ["id", "piece", "start", "length", "ids"]
    full = pieces.where(F.col("length") == size)
    full = full.select(*columns, (F.shiftleft(F.col("part") + 1, 40) + F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    shorter = pieces.where(F.col("length") < size)
    tasks = materialize(shorter.groupBy("length", "part").count(), "lengths")
    counts = np.zeros(size + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    before, plan = np.cumsum(counts) - counts, slots(counts)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        number = before[length] + number.to_numpy()
        run = np.searchsorted(plan["begins"], number, side="right") - 1
        sequence, at = np.divmod(number - plan["begins"][run], plan["each"][run])
        return pd.DataFrame({"sequence_id": plan["sequence"][run] + sequence, "offset": plan["offset"][run] + at * length.to_numpy()})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("earlier"))
    shorter = shorter.join(tasks, ["length", "part"]).withColumn("place", place("length", F.col("earlier") + F.col("number")))
    return full.unionByName(shorter.select(*columns, "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as can be, each piece with a checksum of its ids."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = pack_whole_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), file, end_id=0)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
