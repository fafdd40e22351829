"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenalytics.session import checkpoint_dir


def _summary(links: DataFrame) -> tuple:
    """Enough to tell whether a round changed any link."""
    row = links.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")), F.bit_xor(F.xxhash64("b", "a"))
    ).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats, self-links and NULLs do not matter. Returns ``node`` and
    ``component`` for every node with a link to another one; an empty table
    gives an empty result.

    Every round turns each node's neighbourhood into a star around its smallest
    member, first over its larger neighbours and then over its smaller ones, so
    long chains shrink quickly. Rounds go on until no link changes; the number
    of links never grows. A node's neighbours are joined to its minimum, never
    collected, so a hub is spread over many tasks. The joins ask for a shuffle, as
    estimates of a checkpointed table may be far too low for a broadcast.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct().checkpoint()
    before = None
    while (now := _summary(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = both.join(smallest.hint("merge"), "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")
        ).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest.hint("merge"), "a").where(F.col("b") != F.col("low")).select(
            F.greatest("b", "low").alias("a"), F.least("b", "low").alias("b")
        )
        links = small.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct().checkpoint()
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.unionByName(centres)
