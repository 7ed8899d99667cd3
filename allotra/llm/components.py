"""Connected components using the large-star/small-star algorithm (Kiveris et al., SoCC 2014).

The edge count never grows, the number of iterations is polylogarithmic even for a long chain, and
the edges of high-degree nodes are spread across many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from allotra.operators.skew import join_salted
from allotra.staging import stage, stage_with_metric


def find_component_roots(raw_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node. A root is its component's minimum node.

    ``raw_edges`` has two node columns. Direction, self-loops and duplicate edges are ignored.
    """
    edges = _canonicalize_edges(raw_edges)
    while True:
        symmetric_edges = edges.union(edges.select("other", "node"))
        node_stats, num_unconverged = stage_with_metric(
            _aggregate_neighbours(symmetric_edges),
            "nodes",
            F.expr("count_if(degree > 1 AND least < node)"),
        )
        if not num_unconverged:
            return edges.toDF("node", "root")
        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        reversed_edges = edges.toDF("other", "node")
        edges = _canonicalize_edges(
            _with_min_neighbour(reversed_edges, node_stats).select("other", "least")
        )
        # Small star: connect each node and its smaller neighbours to the minimum among them.
        node_stats = stage(_aggregate_neighbours(edges), "nodes")
        rewired_edges = _with_min_neighbour(edges, node_stats).select("other", "least")
        edges = _canonicalize_edges(
            rewired_edges.union(node_stats.select("node", "least"))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges so that ``node > other``, dropping self-loops and duplicates."""
    endpoint_columns = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("other"),
    )
    return stage(oriented_edges.filter("node != other").distinct(), "links")


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        F.count("*").alias("degree"), F.least("node", F.min("other")).alias("least")
    )


def _with_min_neighbour(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    min_neighbours = node_stats.select("node", "least")
    degrees = node_stats.select("node", "degree")
    return join_salted(edges, min_neighbours, degrees, spread_by="other")
