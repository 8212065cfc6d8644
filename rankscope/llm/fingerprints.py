"""Mergeable fingerprints that estimate how much of one text is in another.

A shingle is eight bytes.  A fingerprint keeps every shingle hash below a fixed
share of the hash range, so it grows with its text and shows what part of a
long document a short one makes up.  A text of a few words may keep nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.words import mix, small_batches

SHINGLE = 8
SHARE = 8  # one of so many hashes is kept
LIMIT = (1 << 32) // SHARE
CHUNK = 1 << 18


def fingerprint(text: bytes) -> np.ndarray:
    """Sorted 32-bit hashes; none for an empty text."""
    if not text:
        return np.zeros(0, np.uint32)
    text = text.ljust(SHINGLE, b"\0")
    kept = []
    for begin in range(0, len(text) - SHINGLE + 1, CHUNK):
        count = min(CHUNK, len(text) - SHINGLE + 1 - begin)
        codes = np.ndarray((count,), "<u8", text, begin, (1,))
        hashes = (mix(codes, 1) >> np.uint64(32)).astype(np.uint32)
        kept.append(hashes[hashes < LIMIT])
    return np.unique(np.concatenate(kept))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of both texts' shingles together."""
    return np.union1d(a, b)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated Jaccard similarity of two texts' shingles; 1 for two empty fingerprints."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 for an empty first fingerprint."""
    return len(np.intersect1d(a, b, assume_unique=True)) / len(a) if len(a) else 1.0


def to_text(hashes: np.ndarray) -> str:
    """Eight hexadecimal digits for each hash, in ascending order."""
    return hashes.astype(">u4").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u4").astype(np.uint32)


def document_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, fingerprint) of every document; the fingerprint of a null or empty text is an empty string."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([to_text(fingerprint(x.as_py() or b"")) for x in texts], pa.string())], ["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(rows, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint string").withColumnRenamed("id", id_col)


def with_next(docs: DataFrame, blocks: int) -> DataFrame:
    """Deal (id, text) into blocks of ascending ids; each block ends with a copy of the row that follows it.

    Adds ``block`` and ``follows`` (true for that copy; the first row follows
    the last).  Only the block borders pass through the driver.
    """
    cuts = sorted(set(docs.select(F.col("id").cast("double").alias("id")).approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    buckets = Bucketizer(splits=[-float("inf"), *(cuts or [0.0]), float("inf")], inputCol="at", outputCol="block", handleInvalid="keep")

    def dealt(rows: DataFrame) -> DataFrame:
        return buckets.transform(rows.withColumn("at", F.coalesce(F.col("id").cast("double"), F.lit(-float("inf"))))).withColumn("block", F.col("block").cast("int")).drop("at")

    heads = sorted((r.block, r.id) for r in dealt(docs.select("id")).groupBy("block").agg(F.min(F.coalesce("id", F.lit(-(1 << 63)))).alias("id")).collect())
    before = [(i, heads[k - 1][0]) for k, (_, i) in enumerate(heads)]
    before = docs.sparkSession.createDataFrame(before, "head long, before int")
    rows = dealt(docs).join(F.broadcast(before), F.coalesce("id", F.lit(-(1 << 63))) == F.col("head"), "left")
    places = F.array(F.struct("block", F.lit(False).alias("follows")), F.struct(F.col("before").alias("block"), F.lit(True).alias("follows")))
    return rows.select("id", "text", F.inline(F.filter(places, lambda x: x.block.isNotNull())))


def edited_likeness(docs: DataFrame, blocks: int) -> DataFrame:
    """Compare each document with an edited copy and with the next document, by ascending doc_id.

    The edited copy ends with the beginning of the next document in place of
    its own second half.  A null text is empty; a single document is its own
    next one; rows with equal ids are ordered by a hash of their texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # id, text and fingerprint of the last row, and its block
        for batch in small_batches(batches, "text"):
            out = []
            for name, text, block, follows in zip(*(c.to_pylist() for c in batch.columns)):
                text = text or ""
                own = fingerprint(text.encode())
                if held and held[3] == block:
                    out.append(row(*held[:3], text, own))
                held = None if follows else (name, text, own, block)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)

    def row(name: int, text: str, own: np.ndarray, after: str, following: np.ndarray) -> dict:
        half = len(text) // 2
        edited = (text[: len(text) - half] + after[:half]).encode()
        changed = fingerprint(edited)
        values = (name, len(text), hashlib.sha256(edited).hexdigest(), to_text(own), to_text(changed), likeness(own, changed), likeness(own, following))
        return dict(zip(schema.names, values))

    kinds = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(), "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
    schema = pa.schema(list(kinds.items()))
    rows = with_next(docs.select(F.col("doc_id").cast("long").alias("id"), "text"), blocks)
    rows = rows.repartition(blocks, "block").sortWithinPartitions("block", "follows", "id", F.xxhash64("text")).select("id", "text", "block", "follows")
    return rows.mapInArrow(compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def fingerprint_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell an edited copy from another document, over all documents."""
    blocks = max(2, 2 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    return edited_likeness(spark.read.parquet(f"{data_dir}/documents.parquet"), blocks)
