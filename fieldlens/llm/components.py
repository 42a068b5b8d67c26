"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond", 2014. Each step needs only the minimum
neighbour of every node. This takes one aggregation and one join, so adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, stack, when

from fieldlens.llm.scratch import Materializer


def connected_components(
    input_edges: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return ``(node, component)`` for the graph ``input_edges``, which has two columns of node IDs.

    ``component`` is the minimum node ID in the component, and that node itself is omitted from the result. Self-loops
    and edges with a null endpoint are ignored, and duplicate edges count once.
    """
    valid_edges = input_edges.toDF("a", "b").filter(col("a") != col("b"))
    edges = materializer(
        valid_edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
    )
    while True:
        nodes = materializer(_min_neighbours(edges))
        if nodes.filter(~col("is_leaf")).isEmpty():
            return nodes.select("node", col("smallest").alias("component"))
        edges = materializer(_large_star(edges, nodes))
        edges = materializer(_small_star(edges, materializer(_min_neighbours(edges))))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """For each node with a smaller neighbour, return its ``smallest`` neighbour and whether that is its only one."""
    directed_edges = edges.select(
        stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
    )
    min_neighbour = F.min("neighbour")
    max_neighbour = F.max("neighbour")
    nodes = directed_edges.groupBy("node").agg(
        min_neighbour.alias("smallest"),
        (min_neighbour == max_neighbour).alias("is_leaf"),
    )
    return nodes.filter(col("smallest") < col("node"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, which may be the node itself."""
    joined_df = edges.join(nodes, col("low") == col("node"), "left")
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(nodes, col("high") == col("node"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()
