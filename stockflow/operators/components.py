"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.keys import join_lookup
from stockflow.scratch import materialize


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in `edge_list` (node, target) to the smallest node in its connected component.

    Returns (node, target). The smallest node of each component has no row of its own.
    """
    oriented_edges = edge_list.select(
        F.greatest("node", "target").alias("node"),
        F.least("node", "target").alias("target"),
    )
    edges = materialize(_drop_self_loops(oriented_edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if that is smaller than the target."""
    min_neighbours = edges.groupBy(F.col("node").alias("target")).agg(
        F.min("target").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, ["target"]).select(
        "node", F.coalesce("lowest", "target").alias("target")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its targets to the smallest of those targets."""
    min_neighbours = edges.groupBy("node").agg(F.min("target").alias("lowest"))
    star_edges = join_lookup(edges, min_neighbours, ["node"], "inner").select(
        F.explode(F.array("node", "target")).alias("node"),
        F.col("lowest").alias("target"),
    )
    return _drop_self_loops(star_edges).distinct()


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("target"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "target")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).isEmpty()
