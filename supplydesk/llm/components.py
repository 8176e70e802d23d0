"""Connected components of a table of links, at any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supplydesk.llm.tables import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # Each row stands for one neighbour b of a node a.
    used = both if larger else both.where("b < a")
    smallest = used.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = used.join(smallest, "a").where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.unionByName(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component`` (its smallest node).

    ``links`` has the columns ``a`` and ``b``, in any direction; repeated links
    and links of a node with itself don't matter.  Every round links nodes to
    the smallest one in their neighbourhood, until all links of a component
    lead to its smallest node.  A node's links are never gathered in one place.
    """
    now = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        sums = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if sums == state:
            break
        state = sums
        now = stored(_to_smallest(_to_smallest(now, larger=True), larger=False), "links")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
