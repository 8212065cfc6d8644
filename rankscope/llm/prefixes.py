"""The front tokens of many sets, rare ones first, without counting all tokens.

Two sets that are alike enough share one of their first few tokens, whichever
order all sets follow.  Here tokens with low hashes come first, a fixed share of
all, and rare ones among them before common ones.  Only these need counting.

Many sets that are somewhat alike, but not enough, share front tokens too.  A
sketch of the whole set, a few numbers, rules out most of their pairs in the
join itself.  Every token flips one bit of it, so two sketches never differ in
more bits than their sets differ in tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def counted_below(percent: int) -> int:
    """Tokens with a 63-bit hash below this are counted: half as many again as the prefixes need on average."""
    return min((1 << 63) // 200 * 3 * (100 - percent), (1 << 63) - 1)


def first_prefixes(sets: DataFrame, percent: int, below: int | None = None) -> DataFrame:
    """(node, n, pos, token): the tokens of each set's prefix that another set has too.

    ``sets`` holds node, n (the size of the set) and first: the hashes below
    ``below`` (``counted_below``) in ascending order, and more of the next ones when these
    are fewer than the prefix is long.  Tokens of no other set take the first
    places and need no row.  ``pos`` is the token's place, or less.
    """
    below = below or counted_below(percent)
    counted = F.col("token") < below
    tokens = sets.select("node", F.explode("first").alias("token"))
    shared = tokens.withColumn("count", F.count("*").over(Window.partitionBy("token"))).where("count > 1")
    sizes = sets.select("node", "n", F.size(F.filter("first", lambda x: x < below)).alias("n_counted"))
    node = Window.partitionBy("node")
    place = F.row_number().over(node.orderBy(counted.desc(), "count", "token")) - 1 + F.col("n_counted") - F.count_if(counted).over(node)
    placed = shared.join(sizes, "node").withColumn("pos", F.when(counted, place).otherwise(F.col("n_counted")))
    return placed.where(~counted | F.expr(f"pos < n - ceil({percent} * n / 100) + 1")).select("node", "n", F.col("pos").cast("int").alias("pos"), "token")


def sketches_agree(x: str, y: str, percent: int, size: int) -> Column:
    """False for sets that differ in too many tokens; each side has ``n`` and ``sketch``, an array of ``size`` longs."""
    bits = " + ".join(f"bit_count({x}.sketch[{i}] ^ {y}.sketch[{i}])" for i in range(size))
    return F.expr(f"({bits}) * {100 + percent} <= {100 - percent} * ({x}.n + {y}.n)")
