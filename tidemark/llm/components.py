"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Table (node, component) of all nodes with an edge, given distinct links (a, b); component is the smallest node.

    Each pass links a node's larger neighbours, then its smaller ones, to the smallest node around it.
    Both keep components whole and turn each into a star in few passes. Passes are checkpointed, so
    lineage stays short and lost executors cost one pass at most.
    """
    work_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).filter("node > to").distinct()
    links, seen = links.checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.join(least, "node").filter("to > node")
                 .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).filter("node > to")
                 .unionByName(least.select("node", F.col("least").alias("to"))).distinct())
        links = small.checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == seen:
            nodes = links.select("node", F.col("to").alias("component"))
            return nodes.unionByName(links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        seen = now
