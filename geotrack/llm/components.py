"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrack.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of (a, b) edges with its component: columns node, component.

    Each round joins every node to its smallest neighbour and keeps the edges
    that still run between different labels, so the graph shrinks at least by
    half and only a few rounds are needed. Rounds are checkpointed. Nodes
    without an edge to another node do not appear; repeated edges are harmless.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select("a", "b").distinct().checkpoint()
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        step = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("to")).checkpoint()
        if labels is None:
            labels = step.withColumnRenamed("to", "component")
        else:
            labels = (labels.join(step, labels["component"] == step["node"], "left")
                      .select(labels["node"], F.coalesce("to", "component").alias("component")))
        labels = labels.checkpoint()
        edges = (edges.join(step.toDF("a", "a2"), "a").join(step.toDF("b", "b2"), "b")
                 .where("a2 <> b2").select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
                 .distinct().checkpoint())
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
