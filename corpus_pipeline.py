"""Prepare a document corpus for training, from raw documents to packed sequences.

Each stage reads what the stage before it wrote.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import materialize, new_work_dir
from rankscope.llm.decontamination import without_benchmark_passages
from rankscope.llm.jaccard_join import similar_documents
from rankscope.llm.line_dedup import without_repeated_lines
from rankscope.llm.packing import sequence_digest
from rankscope.llm.quality import train, with_quality


def new_name(docs: DataFrame, name: str) -> str:
    """The name, or a longer one when the documents have such a column."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model, score = train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")), new_name(docs, "score")
    return with_quality(docs, model, name=score).where(F.col(score) >= 0.5).drop(score)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines out that an earlier document has, and documents of which nothing is left."""
    had_text = new_name(docs, "had_text")
    left = without_repeated_lines(docs.withColumn(had_text, F.coalesce(F.trim("text") != "", F.lit(False))))
    length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
    return left.where(~F.col(had_text) | (F.trim("text") != "")).withColumn("n_chars", length).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are alike, keep the one with the smallest id (nulls first); documents without words all stay.

    Rows are told apart by id and text, so a document stays when another one
    with its id goes.  Of rows with equal id and text one stays.
    """
    key = new_name(docs, "key")
    docs_by_key = docs.withColumn(key, F.struct("doc_id", F.xxhash64("text").alias("code")))
    groups = similar_documents(docs_by_key, id_col=key)
    groups = materialize(groups.select(F.col(key), "component_id", "n_shingles").groupBy(key, "component_id", "n_shingles").count(), "groups")
    copies = groups.where(F.col(key) != F.col("component_id")).select(key)
    repeated = groups.where((F.col(key) == F.col("component_id")) & (F.col("n_shingles") > 0) & (F.col("count") > 1)).select(key)
    kept = docs_by_key.join(copies, key, "left_anti")
    one_each = kept.join(repeated, key, "left_semi").dropDuplicates([key])
    return kept.join(repeated, key, "left_anti").unionByName(one_each).select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a test item."""
    return without_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return sequence_digest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is kept as Parquet below the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
