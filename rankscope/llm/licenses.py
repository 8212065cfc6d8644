"""Find licence notices in documents, with the span and share of the notice that matches."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.llm.license_texts import TEMPLATES
from rankscope.llm.passages import GRAM, PUNCTUATION, PassageIndex, character_span, windows_best
from rankscope.llm.words import shingles, small_batches, split_words

WINDOW = 4  # of so many consecutive n-grams of a template, one is a fingerprint
LEAST_SCORE = 0.7  # of the score of an untouched notice


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[tuple[str, str], str] = TEMPLATES) -> DataFrame:
    """One row for each notice: id, license, form, coverage, score, start and end.

    Winnowed word n-grams of the templates pick candidates and a banded
    alignment scores them.  ``coverage`` is the share of the template's words
    found in order; ``start`` and ``end`` are code points.  Case and punctuation
    do not count.  Null and empty texts have no notice.  Where several templates
    match the same words, the one with the most matching words is reported, so a
    whole licence wins over its opening sentence and the closest over a similar
    one.  A template needs three words.  Repeated rows each have their notices.
    """
    names = list(templates)
    passages = [split_words(pa.array([templates[x]]), PUNCTUATION).codes for x in names]
    if short := [x for x, p in zip(names, passages) if len(p) < GRAM]:
        raise ValueError(f"templates of fewer than {GRAM} words: {short}")
    index = PassageIndex(passages, [windows_best(shingles(p, GRAM), WINDOW) for p in passages], LEAST_SCORE)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, best = split_words(batch.column("text"), PUNCTUATION), []
            for found in sorted(index.find(words), key=lambda x: (x[0], x[2].begin, -x[2].end, x[1])):
                if best and best[-1][0] == found[0] and found[2].begin < best[-1][2].end:  # the same words again
                    best[-1] = max(best[-1], found, key=lambda x: (x[2].score, -x[1]))
                else:
                    best.append(found)
            rows = []
            for text, i, match, first in best:
                span = character_span(words, text, first + match.begin, first + match.end)
                rows.append((text, *names[i], match.matched / len(passages[i]), match.score / (2 * len(passages[i])), *span))
            if rows:
                text, *rest = (pa.array(x) for x in zip(*rows))
                yield pa.RecordBatch.from_arrays([batch.column("id").take(text), *rest], ["id", "license", "form", "coverage", "score", "start", "end"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, license string, form string, coverage double, score double, start long, end long"
    return texts.mapInArrow(find, schema).withColumnRenamed("id", id_col)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))
