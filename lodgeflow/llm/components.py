"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.stored import Workspace


def connected_components(edges: DataFrame, work: Workspace) -> DataFrame:
    """Rows (node, component) for all nodes of the edges (a, b); a component is named after its smallest node.

    In each round every node joins its smallest neighbour, if that is smaller than itself, and edges are drawn anew
    between what remains.  Nodes should be hashes: in random order a share of them goes in every round, even from a chain.
    """
    links = work.keep(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = work.keep(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("child"), F.least("a", "b").alias("parent")))
        labels = work.keep(labels.join(parents, F.col("component") == F.col("child"), "left").select(
            "node", F.coalesce("parent", "component").alias("component")))
        ends = links.join(parents, F.col("a") == F.col("child")).select(F.col("parent").alias("a"), "b")
        ends = ends.join(parents, F.col("b") == F.col("child")).select("a", F.col("parent").alias("b")).where("a != b")
        links = work.keep(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return labels
