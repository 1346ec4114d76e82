"""Connected components of a link table, by alternating star contraction.

Each pass re-links every node to the smallest node next to it: first its larger
neighbours, then the smaller ones (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Every component ends as a star around its
smallest node after a number of passes that grows with the logarithm of its
size. All steps are aggregates and joins; nothing is gathered per node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from referlens.session import shared_dir


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame) -> DataFrame:
    """Links, smaller node first, after one large-star and one small-star step."""
    around = _both_ways(links)
    least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    large = (
        around.where("b > a").join(least, "a")
        .select(F.col("m").alias("a"), "b").where("a < b").distinct()
    )
    below = large.groupBy("b").agg(F.min("a").alias("m"))
    linked = large.join(below, "b")
    small = linked.select(F.col("m").alias("a"), F.col("a").alias("b")).union(linked.select(F.col("m").alias("a"), "b"))
    return small.where("a < b").distinct()


def _state(links: DataFrame) -> tuple:
    """Equal for equal link sets (but for hash collisions)."""
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("bit_xor(xxhash64(b, a, 7))")).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns ``a``, ``b``).

    ``component`` is the smallest node that can be reached. Self-links and
    links with a null end are ignored. Every pass ends in a checkpoint, so a
    lost executor repeats one pass at most.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    links = links.where("a < b").distinct().checkpoint()
    before = _state(links)
    while before[0]:
        links = _star(links).checkpoint()
        now = _state(links)
        if now == before:
            break
        before = now
    # Ends as stars: each larger node hangs on the smallest node of its group.
    leaves = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return leaves.union(links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
