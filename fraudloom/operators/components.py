"""Distributed connected components for graphs too large for a single machine.

Uses the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and even a long chain needs only a polylogarithmic
number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudloom.scratch import Scratch, keep

# Salting spreads the edges of one node over at most this many tasks.
_SALT_BUCKETS = 4096


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to the smallest node in its component, which itself gets no row."""
    with Scratch(pairs.sparkSession) as scratch:
        edges = scratch.keep(_orient_edges(pairs))
        while not _is_forest_of_stars(edges):
            edges = scratch.keep(_small_star(_large_star(edges)))
        return keep(edges.toDF("node", "component"))


def with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add the node's minimum neighbour to each edge as ``least``. The join is salted, as hubs grow with every step."""
    salted = edges.withColumn("salt", F.pmod(F.hash("neighbour"), F.lit(_SALT_BUCKETS)))
    nodes = salted.groupBy("node").agg(
        F.min("neighbour").alias("least"), F.collect_set("salt").alias("salts")
    )
    return salted.join(
        nodes.select("node", F.explode("salts").alias("salt"), "least"),
        ["node", "salt"],
    )


def _orient_edges(pairs: DataFrame) -> DataFrame:
    """Direct edges from the larger ``node`` to the smaller ``neighbour``, dropping self-loops and duplicates."""
    edges = pairs.toDF("one", "other").filter(F.col("one") != F.col("other"))
    return edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = with_min_neighbour(edges.union(edges.select("neighbour", "node")))
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("node"))
    return _orient_edges(
        larger_neighbours.select("neighbour", F.least("node", "least"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = F.when(F.col("neighbour") == F.col("least"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return _orient_edges(with_min_neighbour(edges).select(source_node, "least"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree 1."""
    endpoints = edges.select("node", F.lit(True).alias("points")).union(
        edges.select("neighbour", F.lit(False))
    )
    is_unconverged = F.bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
