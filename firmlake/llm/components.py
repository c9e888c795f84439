"""Connected components of a graph given as links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlake.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; the root is a component's smallest node.

    `links` has long columns a and b.  Each turn points a node's neighbours at the smallest one among
    them; the turns needed grow with the logarithm of the longest chain.  A node with very many links
    is reduced by partial sums and split joins.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.unionByName(least.where("a > m").select("a", F.col("m").alias("b"))).where("a != b").distinct()
        below = larger.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(
            larger.join(below, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(below.select("a", F.col("m").alias("b"))).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
