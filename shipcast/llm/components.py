"""Connected components of a graph given as links, at any size and with any hub."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipcast.llm.common import stored


def _with_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Add to each link the least neighbour of its node.

    Joining on the inverted key gives both sides a shuffle of their own, so that
    adaptive execution can split the links of a hub over many tasks.
    """
    return (links.withColumn("key", F.bitwise_not("node"))
            .join(least.select(F.bitwise_not("node").alias("key"), "least"), "key").drop("key"))


def components(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every node in ``links(a, b)``: the root is the component's smallest node.

    Alternates the large-star and small-star steps until the links form one star
    per component; the number of rounds grows with the logarithm of its size.
    Null ends and self-links are ignored.
    """
    pairs = (links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
             .distinct())
    seen = None
    pairs = stored(pairs, "component-links")
    while True:
        mark = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if mark == seen or not mark[0]:
            return pairs.select("node", F.col("other").alias("root"))
        seen = mark
        both = pairs.union(pairs.select("other", "node"))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        large = (_with_least(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")), least)
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        least = large.groupBy("node").agg(F.min("other").alias("least"))
        small = _with_least(large, least)
        pairs = stored(small.select("node", F.col("least").alias("other"))
                       .union(small.filter("other <> least").select("other", "least")).distinct(), "component-links")
