"""Find test items of a benchmark in training documents, edited copies included.

Rare n-grams of an item are its seeds: of every few consecutive n-grams, the
one that the whole corpus uses least.  A document that holds a seed is aligned
with the item around it (Smith-Waterman), so changed, added or missing words
lower the score and do not hide the copy.  Items of a few words must be
repeated word for word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.passages import GRAM, PUNCTUATION, ExactIndex, PassageIndex, character_span, windows_best
from rankscope.llm.words import shingles, small_batches, split_words

MIN_WORDS = 8  # an edited copy of a shorter item says too little to prove one
LEAST_SCORE = 0.5  # of the score of an untouched copy
SEED_WINDOW = 3  # five untouched words in a row always hold a seed
BLOCK_ITEMS = 20_000  # items searched for in one pass over the documents


def _item_blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word codes of the items, a bounded number at a time; equal texts once, with their smallest id."""
    items = benchmark.where("text is not null").groupBy("text").agg(F.min("item_id").alias("item_id")).select("item_id", "text")
    ids, passages = [], []
    for row in items.orderBy("item_id", "text").toLocalIterator():
        codes = split_words(pa.array([row.text]), PUNCTUATION).codes
        if len(codes):
            ids.append(row.item_id)
            passages.append(codes)
        if len(ids) == BLOCK_ITEMS:
            yield ids, passages
            ids, passages = [], []
    if ids:
        yield ids, passages


def _rare_seeds(texts: DataFrame, passages: list[np.ndarray]) -> list[np.ndarray]:
    """Places of each passage's seeds, after counting its n-grams in all documents."""
    grams = [shingles(p, GRAM) for p in passages]
    wanted = np.unique(np.concatenate(grams))
    known = np.zeros(1 << 20, bool)
    known[(wanted >> np.uint64(44)).astype(np.int64)] = True

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in small_batches(batches, "text"):
            found = shingles(split_words(batch.column(0), PUNCTUATION).codes, GRAM)
            found = found[known[(found >> np.uint64(44)).astype(np.int64)]]
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            total += np.bincount(place[wanted[place] == found], minlength=len(wanted))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"gram": seen, "n": total[seen]})

    total = np.zeros(len(wanted), np.int64)
    for row in texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        total[row.gram] = row.n
    return [windows_best(total[np.searchsorted(wanted, g)], SEED_WINDOW) for g in grams]


def _indexes(docs: DataFrame, benchmark: DataFrame, text_col: str) -> Iterator[tuple[list, PassageIndex | ExactIndex]]:
    texts = docs.select(F.col(text_col).alias("text"))
    for ids, passages in _item_blocks(benchmark):
        long, short = ([i for i, p in enumerate(passages) if (len(p) < MIN_WORDS) == few] for few in (False, True))
        if long:
            chosen = [passages[i] for i in long]
            yield [ids[i] for i in long], PassageIndex(chosen, _rare_seeds(texts, chosen), LEAST_SCORE)
        if short:
            yield [ids[i] for i in short], ExactIndex([passages[i] for i in short])


def _finder(ids: list, index: PassageIndex | ExactIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, rows = split_words(batch.column("text"), PUNCTUATION), []
            for text, item, match, first in index.find(words):
                span = character_span(words, text, first + match.begin, first + match.end)
                size = len(index.passages[item])
                rows.append((text, ids[item], match.score / (2 * size), match.matched / size, *span))
            if rows:
                text, *rest = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(text), *rest], ["id", "item_id", "score", "coverage", "start", "end"])

    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each place where a document repeats a benchmark item.

    ``score`` and ``coverage`` (words found again) are shares of the item, and
    ``start`` and ``end`` are code points of the document.  Case and punctuation
    do not count.  Items of fewer than 8 words are found only where all their
    words are repeated in order.  Null and empty texts match nothing.  Items with
    the same text are reported by their smallest id.  A repeated row is reported
    each time.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind, item = texts.schema["id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    schema = f"id {kind}, item_id {item}, score double, coverage double, start long, end long"
    found = texts.sparkSession.createDataFrame([], schema)
    for ids, index in _indexes(texts, benchmark, "text"):
        found = found.union(texts.mapInArrow(_finder(ids, index), schema))
    return found.withColumnRenamed("id", id_col)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns."""

    def keep(index: PassageIndex | ExactIndex) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, text_col):
                clean = np.ones(batch.num_rows, bool)
                clean[[x[0] for x in index.find(split_words(batch.column(text_col), PUNCTUATION))]] = False
                yield batch.filter(pa.array(clean))

        return rows

    for _, index in _indexes(docs, benchmark, text_col):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
