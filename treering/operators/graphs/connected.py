"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges always point from the larger node to the smaller one. No step increases the edge count or collects a node's
neighbours, and the number of iterations is logarithmic in the component size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.joins import join_aggregated
from treering.workspace import materialize, release


def connected_components(edges: DataFrame, graph_cols: Sequence[str] = ()) -> DataFrame:
    """Label each component with its smallest node, treating edges between ``source`` and ``target`` as undirected.

    Returns ``graph_cols``, ``node`` and ``component`` for every node except the smallest in each component, so a node
    without a row is its own component label. Nodes may be of any orderable type.
    """
    oriented_edges = edges.selectExpr(
        *graph_cols,
        "greatest(source, target) AS source",
        "least(source, target) AS target",
    )
    edges = materialize(oriented_edges.filter("source != target").distinct())
    while not _is_star_forest(edges, graph_cols):
        edges, previous = (
            materialize(_small_star(_large_star(edges, graph_cols), graph_cols)),
            edges,
        )
        release(previous)
    return edges.selectExpr(*graph_cols, "source AS node", "target AS component")


def _is_star_forest(edges: DataFrame, graph_cols: Sequence[str]) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        *graph_cols, "stack(2, source, true, target, false) AS (node, points)"
    )
    node_status = endpoints.groupBy(*graph_cols, "node").agg(
        F.expr("count(*) > 1 AND bool_or(points) AS unsettled")
    )
    return node_status.filter("unsettled").count() == 0


def _with_min_neighbor(
    edges: DataFrame, graph_cols: Sequence[str], endpoint: str
) -> DataFrame:
    """Add ``smallest``: the smallest node that the given endpoint of each edge points to, or null if there is none."""
    min_neighbors = edges.groupBy(*graph_cols, F.col("source").alias(endpoint)).agg(
        F.min("target").alias("smallest")
    )
    return join_aggregated(edges, min_neighbors, [*graph_cols, endpoint], "left")


def _large_star(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    return _with_min_neighbor(edges, graph_cols, "target").selectExpr(
        *graph_cols, "source", "coalesce(smallest, target) AS target"
    )


def _small_star(edges: DataFrame, graph_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = _with_min_neighbor(edges, graph_cols, "source")
    return edges_with_min.selectExpr(
        *graph_cols,
        "if(target = smallest, source, target) AS source",
        "smallest AS target",
    ).distinct()
