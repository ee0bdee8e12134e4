"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from horizonkit.llm.tables import kept


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge to another node.

    ``edges`` has columns ``a, b`` of one orderable type; direction, repeats and
    self-loops do not matter.  The root is the component's smallest node; roots
    themselves are not listed.  Every round links neighbours to the smallest
    node they see, so the number of rounds grows with the logarithm of the
    largest component.  Each round is written to shared storage.
    """
    up, down = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    stars = kept(edges.where("a <> b").select(up, down).distinct(), "component-edges")
    seen = _digest(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = both.where("root > node").join(lowest, "node").select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
        large = large.unionByName(lowest.where("low < node").select("node", F.col("low").alias("root"))).distinct()
        smallest = large.groupBy("node").agg(F.min("root").alias("low"))
        moved = large.join(smallest, "node").where("root <> low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        stars = kept(moved.unionByName(smallest.select("node", F.col("low").alias("root"))).distinct(), "component-edges")
        now = _digest(stars)
        if now == seen:
            return stars
        seen = now


def _digest(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())
