"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from eventweir.plans.lookups import attach
from eventweir.plans.staging import Scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable through ``edges`` (two columns).

    Returns ``node`` and ``component`` for every node that is not the smallest of its own
    component. Uses the alternating star operations of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014): the edge count never grows, and even a long path needs only a
    logarithmic number of iterations. No step collects adjacency lists; a minimum is aggregated
    and joined back, so adaptive execution can split the skewed join for high-degree nodes. The
    first iteration scans ``edges`` several times, so it should be materialized.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    with Scratch() as scratch:
        oriented_edges = scratch.store(
            _small_star(_large_star(oriented_edges)), "links"
        )
        while not _is_star_forest(oriented_edges):
            previous_edges, oriented_edges = oriented_edges, scratch.store(
                _small_star(_large_star(oriented_edges)), "links"
            )
            scratch.release(previous_edges)
        return materialize(oriented_edges.toDF("node", "component"), "components")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    node_stats = endpoints.groupBy("node").agg(
        bool_or(col("side") == "high").alias("has_smaller"), count("*").alias("degree")
    )
    return node_stats.filter("has_smaller AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "target")
    joined = attach(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("target", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("target"))
    is_min_edge = col("low") == col("target")
    updated_edges = attach(edges, min_neighbours, ["high"]).select(
        when(is_min_edge, col("high")).otherwise(col("low")).alias("high"),
        col("target").alias("low"),
    )
    return updated_edges.distinct()
