"""Draw documents that resemble a target corpus, by importance resampling.

Documents and target are bags of hashed runs of words.  A document's weight is
the mean log ratio of how common its buckets are in the target and in the whole
corpus; Gumbel noise on top of the weights turns "take the highest scores" into
sampling without replacement.

Each text is scanned once: the checksum of everything up to each word is kept,
and the checksum of any run of words follows from the two at its ends, because
appending bytes to a CRC is linear in its bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from rankscope.config import materialize
from rankscope.llm.words import small_batches

# Words are runs of digits, letters without regard to the case of A-Z, and bytes beyond ASCII.
WORD_BYTES = bytes(b if chr(b).isdigit() or chr(b).islower() or b > 127 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def _shift_tables() -> np.ndarray:
    """For 2**k zero bytes, k < 32: what appending them makes of each byte of a checksum register."""
    single = np.array([crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)  # a register of zero meets the byte b
    registers = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [(registers >> np.uint32(8)) ^ single[registers & np.uint32(255)]]
    for _ in range(31):
        tables.append(_look_up(tables[-1], tables[-1]))
    return np.array(tables)


def _look_up(table: np.ndarray, registers: np.ndarray) -> np.ndarray:
    return table[0][registers & 255] ^ table[1][(registers >> 8) & 255] ^ table[2][(registers >> 16) & 255] ^ table[3][registers >> 24]


SHIFTS = _shift_tables()


def append_zeros(registers: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Registers after ``count`` zero bytes each."""
    registers = registers.copy()
    for k in range(int(count.max(initial=0)).bit_length()):
        has = np.flatnonzero(count >> k & 1)
        registers[has] = _look_up(SHIFTS[k], registers[has])
    return registers


def run_checksums(texts: list[bytes], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2 ... ``longest`` words: the text of each run, and the CRC-32 of its words joined by one blank."""
    split = [text.translate(WORD_BYTES).split() for text in texts]
    owner = np.repeat(np.arange(len(texts)), [len(x) for x in split])
    words = list(chain.from_iterable(split))
    length = np.fromiter(map(len, words), np.int64, len(words))
    running = np.fromiter(accumulate(words, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(words) + 1)
    ends = running[1:]
    begins = append_zeros(running[:-1], np.ones_like(length)) ^ np.uint32(crc32(b" "))  # with the blank before the word
    stops = np.cumsum(length + 1)
    for n in range(1, longest + 1):
        first, last = np.arange(max(len(words) - n + 1, 0)), np.arange(n - 1, max(len(words), n - 1))
        inside = owner[first] == owner[last]
        first, last = first[inside], last[inside]
        size = stops[last] - stops[first] + length[first]
        yield owner[first], ends[last] ^ append_zeros(begins[first], size)


def bucket_counts(docs: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in small_batches(batches, "text"):
            texts = [x or b"" for x in batch.column(0).cast(pa.binary()).to_pylist()]
            for _, codes in run_checksums(texts, longest):
                total += np.bincount(codes % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": found, "n": total[found]})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in rows.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share of the target and of the corpus."""
    all_corpus, all_target = (float(x.sum() + len(x)) for x in (corpus, target))
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text", longest: int = 1, buckets: int = 10_000) -> DataFrame:
    """(id, n_words, n_features, weight) of every document.

    Features are runs of 1 to ``longest`` words; ``weight`` is the floored mean
    of their gains in thousandths, 0 for a null, empty or wordless text.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_col, longest, buckets))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = to_arrow_type(texts.schema["id"].dataType)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts = [x or b"" for x in batch.column(1).cast(pa.binary()).to_pylist()]
            counts, total = [], np.zeros(len(texts), np.int64)
            for owner, codes in run_checksums(texts, longest):
                counts.append(np.bincount(owner, minlength=len(texts)))
                np.add.at(total, owner, gains[codes % buckets])
            features = sum(counts)
            columns = [batch.column(0), *map(pa.array, (counts[0], features, total // np.maximum(features, 1)))]
            yield pa.RecordBatch.from_arrays([columns[0].cast(kind), *columns[1:]], ["id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(weigh, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long").withColumnRenamed("id", id_col)


def draw(weights: DataFrame, percent: int, seed: int, id_col: str = "doc_id", least_words: int = 20) -> DataFrame:
    """Add ``score`` (weight plus Gumbel noise) and ``rank`` among the drawn; null for the rest.

    Of the documents with at least ``least_words`` words, ``percent`` percent
    (rounded down) with the highest scores are drawn; ties go to the smaller id.
    The noise depends on seed and id alone, so rows with one id share it.  A
    null id counts as an empty one.  The sort spreads over all tasks; only each
    task's number of rows passes the driver.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = materialize(weights.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scores")
    may = F.col("n_words") >= least_words
    wanted = scored.where(may).count() * percent // 100
    ordered = scored.orderBy(may.desc(), F.desc("score"), id_col, "n_features", "weight").withColumn("at", F.monotonically_increasing_id())
    ordered = materialize(ordered, "order")
    task, number = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    sizes = sorted(map(tuple, ordered.groupBy(task.alias("task")).count().collect()))
    before = list(zip((t for t, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    before = F.broadcast(weights.sparkSession.createDataFrame(before, "task long, before long"))
    rank = F.col("before") + number + 1
    return ordered.join(before, task == F.col("task")).withColumn("rank", F.when(rank <= wanted, rank)).drop("at", "task", "before")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, id_col: str = "doc_id") -> DataFrame:
    """The drawn documents with all their columns."""
    drawn = draw(importance_weights(docs, target, id_col), percent, seed, id_col).where("rank is not null")
    return docs.join(drawn.select(id_col), id_col, "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn to resemble the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw(importance_weights(docs, target), percent=10, seed=2024).select("doc_id", "n_features", "weight", "score", "rank")
