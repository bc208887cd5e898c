"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns node, root: for every node of ``edges`` (a, b) the smallest node it can reach.

    Alternating large-star and small-star steps link all neighbours of a node
    to the smallest of them until only stars are left. Each step keeps at most
    the number of edges, takes the minimum before the shuffle, and joins on
    nodes, so a hub with many neighbours is split like any skewed join.
    Nodes without an edge to another node do not appear.
    """
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct()
    links = stored(links, "component_links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")),
        )).alias("l")).select("l.*").where("node != root").distinct()
        links = stored(small, "component_links")
        seen = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return links
        state = seen
