"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeflow.llm.tables import stored


def connected_components(edges: DataFrame, name: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b).

    A component is named by one of its nodes.  Each round merges every node into
    the least of its neighbours and goes on with the edges between merged nodes,
    so both the graph and the number of rounds stay small.  Rounds are stored in
    the shared folder, and all steps are joins and sums that split busy nodes.
    """
    edges = stored(edges.where("a != b").distinct(), f"{name}-edges")
    merged = []
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        step = stored(least.withColumnRenamed("a", "node"), f"{name}-step")
        merged.append(step)
        left = step.select(F.col("node").alias("a"), F.col("to").alias("new_a"))
        right = step.select(F.col("node").alias("b"), F.col("to").alias("new_b"))
        moved = edges.join(left, "a").join(right, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        edges = stored(moved.where("a != b").distinct(), f"{name}-edges")
    if not merged:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = merged[0].select("node", F.col("to").alias("component"))
    for step in merged[1:]:
        later = step.select(F.col("node").alias("component"), "to")
        found = found.join(later, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
    return found
