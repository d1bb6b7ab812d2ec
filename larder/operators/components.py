"""Connected components by alternating large-star and small-star steps.

Each step is one aggregation and one join over the edges and never increases the edge count. The
number of steps grows with the logarithm of a component's size, not with its diameter (Kiveris et
al., "Connected Components in MapReduce and Beyond", 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from larder.operators.joins import lookup_join
from larder.operators.tally import sum_by_key
from larder.sources.scratch import IterationCheckpointer


def find_component_roots(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component."""
    checkpointer = IterationCheckpointer("links")
    current_edges = checkpointer.advance(
        edges.select(
            greatest(src_column, dst_column).alias("node"),
            least(src_column, dst_column).alias("lower"),
        ).filter("lower < node")
    )
    while not _has_converged(current_edges):
        current_edges = checkpointer.advance(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("lower", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("lower").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "lower")
    return lookup_join(edges, min_neighbours, ["lower"]).selectExpr(
        "node", "coalesce(lowest, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return (
        lookup_join(edges, _min_neighbours(edges), ["node"], "inner")
        .selectExpr("if(lower = lowest, node, lower) AS node", "lowest AS lower")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node is either a root or has exactly one edge, pointing to its root."""
    outgoing = edges.selectExpr("node", "1 AS down")
    incoming = edges.selectExpr("lower AS node", "1 AS up")
    return (
        sum_by_key(["node"], outgoing, incoming)
        .filter("down > 1 OR (down = 1 AND up > 0)")
        .isEmpty()
    )
