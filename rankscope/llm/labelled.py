"""Labelled documents to fit a classifier on: all of them, or a bounded sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str = "doc_id") -> Column:
    """True for the third of the documents whose labels no classifier may learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """(text, label) of every document labelled 0 or 1 that is not held out.

    The labels are dealt out with the documents, however few they are; no task holds a copy of them all.
    """
    rows = labels.where(F.col(label).isin(0, 1) & ~held_out()).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    return docs.where(~held_out()).select("doc_id", F.col("text").alias("text")).join(rows.hint("merge"), "doc_id").select("text", "label")


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most ``most`` documents, for each label value its share of them.

    The documents with the lowest id hashes are taken, so the sample is the
    same on every run.  Held-out documents, null ids and null labels are left
    out, and the smaller class takes up to half the sample.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out()).select("doc_id", F.col(label).alias("label")).dropDuplicates(["doc_id"])
    rows = rows.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    picked = [rows.where(F.col("label") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for x in (0, 1)]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most ``most`` ids
    return docs.select("doc_id", F.col("text").alias("text")).join(sample, "doc_id").select("text", "label")
