"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long chain converges
in a roughly logarithmic number of iterations, and no step collects a node's neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobatlas.operators import skew
from jobatlas.sources.scratch import IterationTable


def with_component(nodes: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest ``key`` reachable through ``edges`` (two columns of keys)."""
    table = IterationTable(edges.sparkSession)
    current_edges = table.replace(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = table.replace(_large_star(current_edges))
        current_edges = table.replace(_small_star(current_edges))
    return nodes.join(current_edges.toDF(key, "component"), key, "left").withColumn(
        "component", F.coalesce("component", key)
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from ``node`` to a smaller ``other``, and deduplicate."""
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "other")
    joined = skew.salted_join(edges, min_neighbours, ["other"], ["node"], "left")
    return joined.select("node", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = skew.salted_join(edges, _min_neighbours(edges), ["node"], ["other"])
    source_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(joined.select(source_node, "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.filter("side = 0 and degree > 1").isEmpty()
