"""Remove lines that repeat, exactly or nearly, an earlier line of the corpus.

An exact set-similarity join in DataFrame operations.  The tokens of a line are
its runs of five words; a line too short for one only matches equal lines.  Each
line puts its rare tokens first; two lines that reach the wanted Jaccard
similarity must share one of the first few.  Lengths, the places of the shared
token and sketches of the token sets rule out most of the pairs found this way,
and the full sets decide on the rest.

Equal lines are one line of the join.  Of the lines that share a token each is
first compared with the earliest only, so a long run of variants costs one
comparison each; only lines that this does not settle meet the others.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankscope.config import materialize, materialize_only
from rankscope.llm.prefixes import counted_below, first_prefixes, sketches_agree

WORDS = 5
PERCENT = 80
COUNTED = 2 * counted_below(PERCENT) - (1 << 63)  # the same share of signed hashes of 64 bits
SKETCH = 4  # numbers of 64 bits in the sketch of a line's tokens
SPACES = " \t\n\x0b\f\r"  # what \s matches


def _words(line: str) -> Column:
    """Words of a line without regard to case and spacing.

    Splitting at a plain space is much faster than at a pattern, so only lines
    with other white space are searched for it.
    """
    others = reduce(or_, (F.contains(F.col(line), F.lit(space)) for space in SPACES[1:]))
    spaced = F.when(others, F.regexp_replace(line, f"[{SPACES[1:]}]", " ")).otherwise(F.col(line))
    return F.array_remove(F.split(F.lower(spaced), " "), "")


def _with_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by ``tokens``, the distinct codes of its runs of WORDS words, and ``key``, a code of all its words.

    A shorter line has no tokens.  Each word is hashed once, and each run from the hashes of its words.
    """
    rest = [c for c in lines.columns if c != "line"]
    codes = lines.select(*rest, F.transform(_words("line"), lambda w: F.xxhash64(w)).alias("words"))
    runs = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, WORDS))))
    runs = F.slice(runs, 1, F.greatest(F.size("words") - (WORDS - 1), F.lit(0)))  # the last ones are too short
    return codes.select(*rest, F.array_distinct(runs).alias("tokens"), F.xxhash64("words").alias("key"))


def _lines(docs: DataFrame) -> DataFrame:
    """(at, line) of lines with words; ``at`` is the line's place in the corpus: id, document code and line number."""
    lines = docs.select("id", "code", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return lines.select(F.struct("id", "code", "number").alias("at"), "line").where(F.ltrim("line", F.lit(SPACES)) != "")


def _may_match(x: str, y: str) -> Column:
    """Length and positional filter for a token at place ``pos`` of two ordered sets."""
    return F.expr(
        f"least({x}.n, {y}.n) * 100 >= {PERCENT} * greatest({x}.n, {y}.n)"
        f" and least({x}.n - {x}.pos, {y}.n - {y}.pos) * {100 + PERCENT} >= {PERCENT} * ({x}.n + {y}.n)"
    )


def _sketches(sets: DataFrame) -> DataFrame:
    """(line, sketch): a bit for each of 64 * SKETCH groups of tokens, whether the line has an odd number of them."""
    bit = F.expr("shiftleft(1L, cast(token & 63 as int))")
    parts = [F.bit_xor(F.when(F.pmod(F.shiftright("token", 6), F.lit(SKETCH)) == i, bit).otherwise(0)) for i in range(SKETCH)]
    return sets.select("line", F.explode("tokens").alias("token")).groupBy("line").agg(F.array(*parts).alias("sketch"))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """(line, at, copies, n, first): each different line once, and with null ``copies`` the places of all lines.

    ``first`` holds the tokens that may lie in the line's prefix, in ascending order.
    """
    found = _with_tokens(_lines(docs)).select(F.col("key").alias("line"), "at", F.size("tokens").alias("n"), F.sort_array("tokens").alias("first"))
    counted = F.array_position(F.sort_array(F.concat("first", F.array(F.lit(COUNTED)))), F.lit(COUNTED)).cast("int") - 1
    first = F.slice("first", 1, F.greatest(counted, F.col("n") - F.ceil(F.col("n") * PERCENT / 100).cast("int") + 1))
    found = materialize(found.select("line", "at", "n", first.alias("first")), "found")
    distinct = found.groupBy("line").agg(F.min("at").alias("at"), F.count("*").alias("copies"), F.first("n").alias("n"), F.first("first").alias("first"))
    return distinct.unionByName(found.select("line", "at"), allowMissingColumns=True)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """(code, drop): numbers of the lines to remove from the document with this code."""
    lines = materialize_only(lambda: _distinct_lines(docs), "lines")
    distinct, places = lines.where("copies is not null"), lines.where("copies is null").select("line", "at")

    entries = first_prefixes(distinct.where("n > 0").select(F.col("line").alias("node"), "n", "first"), PERCENT, COUNTED).withColumnRenamed("node", "line")
    entries = materialize(entries.join(distinct.select("line", "at"), "line"), "entries")

    # Token sets of the lines that may match.
    wanted = entries.select("line", "at").distinct().groupBy(F.col("at.code").alias("code")).agg(F.collect_set(F.struct("at.number", "line")).alias("wanted"))
    texts = docs.select("code", F.split("text", "\n").alias("lines")).join(wanted, "code")
    sets = texts.select("lines", F.explode("wanted").alias("w")).select(F.col("w.line").alias("id"), F.get("lines", F.col("w.number")).alias("line"))
    sets = materialize(_with_tokens(sets.dropDuplicates(["id"])).select(F.col("id").alias("line"), "tokens"), "sets")
    entries = materialize(entries.join(_sketches(sets), "line"), "entries")

    def later(pairs: DataFrame) -> DataFrame:
        """Lines that really match their earlier partner."""
        pairs = materialize(pairs.select(F.col("x.line").alias("later"), F.col("y.line").alias("earlier")).distinct(), "pairs")
        x, y = sets.select(F.col("line").alias("later"), F.col("tokens").alias("x")), sets.select(F.col("line").alias("earlier"), F.col("tokens").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        matches = common * (100 + PERCENT) >= PERCENT * (F.size("x") + F.size("y"))
        return pairs.join(x, "later").join(y, "earlier").where(matches).select(F.col("later").alias("line")).distinct()

    same_token, alike = F.col("x.token") == F.col("y.token"), _may_match("x", "y") & sketches_agree("x", "y", PERCENT, SKETCH)
    first = entries.groupBy("token").agg(F.min(F.struct("at", "line", "n", "pos", "sketch")).alias("y")).select("token", "y.*")
    pairs = entries.alias("x").join(first.alias("y"), same_token & (F.col("x.line") != F.col("y.line")) & alike)
    gone = materialize(later(pairs), "gone")

    left = entries.join(gone, "line", "left_anti")
    offers = entries.groupBy("token", "n").agg(F.min("pos").alias("pos"), F.min("at").alias("at"))
    left = left.alias("x").join(offers.alias("y"), same_token & (F.col("y.at") < F.col("x.at")) & _may_match("x", "y"), "left_semi")
    pairs = left.alias("x").join(entries.alias("y"), same_token & (F.col("y.at") < F.col("x.at")) & alike)
    gone = gone.union(later(pairs))

    # All copies of a line that goes, and the later copies of one that stays.
    verdicts = distinct.select("line", "copies", F.col("at").alias("keep")).join(gone.withColumn("goes", F.lit(True)), "line", "left").where("goes or copies > 1")
    copies = places.join(verdicts, "line").where("goes or at != keep")
    return copies.groupBy(F.col("at.code").alias("code")).agg(F.collect_set("at.number").alias("drop"))


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents and columns, with later repeats of a line taken out of the text.

    Lines match when at least 80 percent of their distinct five-word runs are
    common to both; lines of fewer than five words match when all words are
    equal.  Case and spacing do not count.  "Later" is by id (nulls first), then
    by line.  A line stays when no earlier line matches it, and so do lines
    without words.  Null and empty texts stay as they are.  Rows that repeat
    exactly count as one document and stay alike.
    """
    code = F.xxhash64(F.col(id_col), F.col(text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), code.alias("code"))
    drop = materialize_only(lambda: repeated_lines(texts), "repeated-lines")
    row = F.struct(*(F.col(f"`{c}`").alias(c) for c in docs.columns)).alias("row")  # whatever the columns are called
    joined = docs.select(row, code.alias("code")).join(drop, "code", "left")
    joined = joined.select("row", "drop", F.when(F.col("drop").isNotNull(), F.split(F.col("row")[text_col], "\n")).alias("lines"))  # split once, not for each line
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drop"))
    text = F.when(F.col("drop").isNull(), F.col("row")[text_col]).otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    return joined.select(*((text if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that an earlier document, or the same one, already has."""
    return without_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
