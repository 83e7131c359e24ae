"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.storage.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's smallest node, given edges from `node` to a smaller `root`.

    The smallest node itself has no output row. Each iteration reconnects a node's other neighbours
    to its smallest one and applies two pointer-jumping steps, so long chains shrink quickly. Every
    iteration is staged. High-degree nodes only go through partial aggregations and joins, where
    adaptive query execution splits skewed partitions.
    """
    edges = stage(edges, "links")
    while True:
        min_edges = edges.groupBy("node").agg(
            F.min("root").alias("root"), (F.min("root") != F.max("root")).alias("forks")
        )
        min_edges = stage(min_edges, "lowest-links")
        root_parents = min_edges.select(
            F.col("node").alias("root"), F.col("root").alias("below")
        )
        two_hop_edges = stage(
            min_edges.join(root_parents, "root", "left"), "jumped-links"
        )
        if two_hop_edges.filter("forks OR below IS NOT NULL").isEmpty():
            return min_edges.select("node", "root")

        compressed_edges = two_hop_edges.select(
            "node", F.coalesce("below", "root").alias("root")
        )
        multi_root_nodes = min_edges.filter("forks").select(
            "node", F.col("root").alias("lowest")
        )
        non_min_edges = edges.join(multi_root_nodes, "node").filter("root != lowest")
        rewired_edges = non_min_edges.selectExpr("root AS node", "lowest AS root")
        next_edges = compressed_edges.union(rewired_edges).join(
            root_parents, "root", "left"
        )
        edges = stage(
            next_edges.select("node", F.coalesce("below", "root").alias("root")),
            "links",
        )
