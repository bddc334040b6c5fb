"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.texts import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``; the component is its smallest node.

    Each round points every node at its smallest neighbour and merges the two,
    until no edge is left. Rounds are written to the shared folder.
    """
    edges = written(edges.where("a != b").distinct(), "edges")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = written(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("parent")), "parents")
        labels = written(
            labels.join(parents, labels["component"] == parents["a"], "left").select("node", F.coalesce("parent", "component").alias("component")),
            "labels",
        )
        to = parents.select(F.col("a").alias("b"), F.col("parent").alias("to"))
        edges = written(
            edges.join(parents, "a").join(to, "b").where("parent != to").select(F.col("parent").alias("a"), F.col("to").alias("b")).distinct(),
            "edges",
        )
    return labels
