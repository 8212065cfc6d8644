"""Find personal data and secrets in whole texts with DataFrame operations only.

Patterns with strict checks find the sure cases.  Looser generators propose
more spans, which may overlap.  Boosted trees score them by their form and by
the signs before them.  What labels the examples is hidden from the trees: the
checks of the strict patterns, and for looser proposals whether a key word
announces them or they begin like a known key.  So the trees also find spans
of the same form that nothing announces.  For each kind, the threshold is the
lowest at which examples that the trees have not learned from are selected
precisely.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankscope.config import materialize

KINDS = ("email", "ip", "card", "phone", "secret")
# Strict patterns.  A match starts where its first run of characters does, or
# where the last match ended, which keeps long runs cheap.
SURE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Further proposals: kind and pattern.
LOOSE = {
    "spelled_email": ("email", r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+){1,4}"),
    "local_phone": ("phone", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])"),
    "secret": ("secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,64}+[0-9])(?=[0-9+/_-]{0,64}+[A-Za-z])[A-Za-z0-9+/_-]{16,}+"),
}
ANNOUNCED = r"(?i)(e-?mail|contact|phone|tel|call|mobile|fax|card|visa|passw(or)?d|pwd|token|secret|api.?key|credential)\W*$"
KEY_PREFIX = r"^(AKIA|ASIA|ghp_|sk-|xox[abp]-)"
CONTEXT = 24  # characters before a span that count as its context
SAMPLE = 20_000  # examples of each kind and label that the trees learn from
HELD_BACK = 4  # one example in so many sets the thresholds and is not learned from
PRECISION = 0.98
FEATURES = ["size", "digits", "letters", "capitals", "signs", "variety", "edge", "assigned", "digits_before", "letters_before", *(f"is_{k}" for k in KINDS)]


def _proposals(text: Column, pattern: str, name: str) -> Column:
    """Matches from left to right with the length and the end of the text before each."""
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(F.char_length(g).alias("gap"), F.right(g, F.lit(CONTEXT)).alias("before")))
    found = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gaps"))
    return F.transform(F.filter(found, lambda x: x["value"].isNotNull()), lambda x, i: F.struct(F.lit(name).alias("source"), i.alias("place"), x["value"].alias("value"), x["gaps"]["gap"].alias("gap"), x["gaps"]["before"].alias("before")))


def _valid(source: Column, value: Column) -> Column:
    """Whether a strict match passes its check."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.forall(F.split(value, r"\."), lambda x: x.cast("double") <= 255)
    card = F.char_length(digits).between(16, 19) & F.expr("luhn_check(regexp_replace(value, '[^0-9]', ''))")
    return F.when(source == "email", True).when(source == "ip", parts).when(source == "card", card).when(source == "phone", F.char_length(digits).between(8, 15)).otherwise(False)


def _spans(texts: DataFrame) -> DataFrame:
    """One row per proposal: row, source, kind, start, end, sure, hinted and the features; ``source`` is null for a text without any.

    Looser proposals that overlap a sure span are left out.
    """
    text = F.coalesce("text", F.lit(""))
    digit, at = text.rlike("[0-9]"), text.contains("@")
    needs = {"email": at, "spelled_email": text.rlike(r"[(\[]at[)\]]"), "phone": digit & text.contains("+")}
    none = F.array().cast("array<struct<source:string,place:int,value:string,gap:int,before:string>>")
    patterns = SURE | {name: pattern for name, (_, pattern) in LOOSE.items()}
    found = F.concat(*(F.when(needs.get(name, digit), _proposals(text, pattern, name)).otherwise(none) for name, pattern in patterns.items()))
    rows = texts.select("row", "id", F.explode_outer(found).alias("x")).select("row", "id", "x.*").repartition("row")
    sofar = Window.partitionBy("row", "source").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    value, size = F.col("value"), F.char_length("value")
    kind = F.col("source")
    for name, (other, _) in LOOSE.items():
        kind = F.when(F.col("source") == name, other).otherwise(kind)
    count = {"digits": "[^0-9]", "letters": "[^A-Za-z]", "capitals": "[^A-Z]", "signs": "[A-Za-z0-9]"}
    rows = rows.withColumns({"end": F.sum(F.col("gap") + size).over(sofar), "kind": kind, "size": size, "sure": F.coalesce(_valid(F.col("source"), value), F.lit(False))})
    rows = rows.withColumn("start", F.col("end") - F.col("size"))
    by_start = Window.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(F.col("sure"), F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(F.col("sure"), F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    rows = rows.withColumn("free", (F.coalesce(before, F.lit(0)) <= F.col("start")) & F.coalesce(after >= F.col("end"), F.lit(True)))
    rows = rows.where(F.col("free") | ~F.coalesce(F.col("source").isin(*LOOSE), F.lit(False))).drop("free")
    rows = rows.withColumns({n: F.char_length(F.regexp_replace(value, p, "")) / F.greatest("size", F.lit(1)) for n, p in count.items()})
    return rows.withColumns(
        {
            "variety": F.size(F.array_distinct(F.split(F.left(value, F.lit(64)), ""))).cast("double"),
            "hinted": F.col("before").rlike(ANNOUNCED) | value.rlike(KEY_PREFIX),
            "assigned": F.col("before").rlike("[=:] ?[\"']?$").cast("double"),
            "digits_before": F.char_length(F.regexp_replace("before", "[^0-9]", "")) / CONTEXT,
            "letters_before": F.char_length(F.regexp_replace("before", "[^A-Za-z]", "")) / CONTEXT,
            "edge": F.col("before").rlike(r"(^|[\s\"'=:(<])$").cast("double"),
            **{f"is_{k}": (F.col("kind") == k).cast("double") for k in KINDS},
        }
    ).drop("value", "before", "gap", "place")


def _fit(spans: DataFrame) -> tuple[GBTClassificationModel | None, dict[str, float]]:
    """Trees, and a threshold for each kind of which held-back examples are selected precisely; no trees without examples.

    The trees learn from about SAMPLE examples of each kind and label, so that
    common look-alikes do not crowd out rare kinds.  All held-back examples of
    looser proposals, which are what the trees decide on, set the thresholds.
    """
    loose = F.col("source").isin(*LOOSE)
    examples = spans.where("source is not null").withColumns(
        {"label": F.when(loose, F.col("hinted")).otherwise(F.col("sure")).cast("double"), "draw": F.pmod(F.xxhash64("row", "source", "start"), F.lit(1 << 30))}
    )
    held_back = F.col("draw") % HELD_BACK == 0
    counts = examples.where(~held_back).groupBy("kind", "label").count().collect()
    if not counts:
        return None, {}
    share = F.lit(0.0)
    for r in counts:
        share = F.when((F.col("kind") == r.kind) & (F.col("label") == r.label), min(SAMPLE / r["count"], 1.0)).otherwise(share)
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    drawn = examples.where(~held_back & (F.col("draw") < share * (1 << 30)))
    model = GBTClassifier(maxIter=8, maxDepth=4, seed=3).fit(materialize(drawn.select("kind", "label", "features"), "examples"))
    chance = F.floor(vector_to_array("probability")[1] * 100)
    table = model.transform(examples.where(held_back & loose)).groupBy("kind", chance.alias("chance")).agg(F.sum("label").alias("right"), F.count("*").alias("n")).collect()
    thresholds = {}
    for kind in {r.kind for r in table}:
        right = n = 0
        for row in sorted((r for r in table if r.kind == kind), key=lambda r: -r.chance):
            right, n = right + row.right, n + row.n
            if right < PRECISION * n:
                break
            thresholds[kind] = max(row.chance, 50) / 100
    return model, thresholds


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, found) with ``found`` an array of (kind, start, end, sure) for every row of the documents.

    Spans are code points, the end exclusive, ordered by kind as in KINDS and
    then by start.  ``sure`` marks strict matches; other spans never overlap
    them.  A null or empty text has none.  Repeated rows each give a row.
    Kinds of which no example was held back have strict matches only.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    spans = materialize(_spans(texts), "spans")
    model, thresholds = _fit(spans)
    chosen = F.lit(False)
    if model:
        spans = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(spans.na.fill(0.0, FEATURES)))
        limit = F.lit(2.0)
        for kind, value in thresholds.items():
            limit = F.when(F.col("kind") == kind, value).otherwise(limit)
        chosen = F.col("source").isin(*LOOSE) & (vector_to_array("probability")[1] >= limit)
    spans = spans.select("row", "id", "kind", "start", "end", "sure", F.coalesce(chosen, F.lit(False)).alias("chosen"))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("sure") | F.col("chosen"), F.struct(order.alias("order"), F.col("start"), F.col("end"), F.col("kind"), F.col("sure")))
    found = F.transform(F.array_sort(F.collect_list(span)), lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["sure"].alias("sure")))
    return spans.groupBy("row").agg(F.first("id").alias(id_col), found.alias("found")).drop("row")


def personal_data_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a checksum of the personal data in every document."""
    rows = personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    sure = F.filter("found", lambda x: x["sure"])
    kinds = F.transform(sure, lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in SURE]
    return rows.select("doc_id", *counts, F.sha2(joined(sure).cast("binary"), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
