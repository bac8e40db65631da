"""Strongly connected components, computed in the same two phases for any graph.

First, the edges are split into bounded :mod:`.blocks`, and each task resolves the components local to its block. Edges
that could belong to a cross-block cycle are then partitioned by forward and backward label propagation.

A node whose minimum ancestor is also its minimum descendant belongs to that node's component. Nodes within any other
component also share both labels, so edges whose endpoints have different labels are dropped and the search repeats on
the remainder. The minimum is taken by hash, so the node numbering cannot force either loop to run for many iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.graphs.block_cycles import find_local_components
from treering.operators.joins import join_aggregated, union_all
from treering.workspace import materialize_and_count, release, scratch_scope

# Number of hops that labels propagate between materializations. These hops reuse one shuffle of the edges.
PROPAGATION_HOPS = 3

_LABEL_KEYS = ["forward", "node"]


def cycle_edges(edges: DataFrame) -> DataFrame:
    """Return the edges that lie on a cycle, each with a representative node as its ``component``.

    ``edges`` must be a materialized table of distinct integer pairs, each with its ``graph``. Giving related nodes
    nearby IDs reduces the work.
    """
    local_components, num_unresolved = materialize_and_count(
        find_local_components(edges), "component IS NULL"
    )
    results = [local_components.filter("component IS NOT NULL")]
    if num_unresolved:
        edges, num_unresolved = materialize_and_count(
            _trim_sources_and_sinks(
                local_components.filter("component IS NULL").drop("component")
            )
        )
    while num_unresolved:
        with scratch_scope() as retained:
            labels = _min_reachable_labels(edges)
            same_label_edges = edges.join(
                labels.withColumnRenamed("node", "source"), "source"
            ).join(
                labels.withColumnRenamed("node", "target"),
                ["target", "ancestor", "descendant"],
            )
            same_label_edges, num_unresolved = materialize_and_count(
                _trim_sources_and_sinks(same_label_edges), "ancestor != descendant"
            )
            retained.append(same_label_edges)
        results.append(
            same_label_edges.filter("ancestor = descendant").selectExpr(
                "source", "target", "ancestor AS component"
            )
        )
        edges = same_label_edges.filter("ancestor != descendant").select(
            "source", "target"
        )
    return union_all(results)


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop the edges of nodes with zero in-degree or out-degree, since they cannot lie on a cycle."""
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) AS (node, leads)"
    )
    internal_nodes = (
        endpoints.groupBy("node")
        .agg(F.expr("min(leads) < max(leads) AS passed"))
        .filter("passed")
        .select("node")
    )
    return edges.join(internal_nodes.toDF("source"), "source", "left_semi").join(
        internal_nodes.toDF("target"), "target", "left_semi"
    )


def _min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Return each endpoint's minimum ``ancestor`` and ``descendant`` by hash, counting the node itself as both."""
    bidirectional_edges = edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (forward, node, next)"
    )
    nodes = bidirectional_edges.selectExpr(
        "forward", "explode(array(node, next)) AS node"
    ).distinct()
    labels = nodes.withColumn("label", F.col("node"))
    materialized = nodes
    changed = True
    while changed:
        for _ in range(PROPAGATION_HOPS):
            labels = _propagate_labels(labels, bidirectional_edges)
        (materialized, changed), previous = (
            materialize_and_count(labels, "label != previous"),
            materialized,
        )
        release(previous)
        # Pointer jumping: each node adopts its label's label, which speeds up convergence on long paths.
        pointers = materialized.selectExpr(
            "forward", "node AS follower", "label AS node"
        )
        labels = pointers.join(materialized, _LABEL_KEYS).selectExpr(
            "forward", "follower AS node", "label"
        )
    return materialized.groupBy("node").agg(
        F.expr("min(label) FILTER (WHERE forward) AS ancestor"),
        F.expr("min(label) FILTER (WHERE NOT forward) AS descendant"),
    )


def _propagate_labels(labels: DataFrame, bidirectional_edges: DataFrame) -> DataFrame:
    """Set each node's ``label`` to the minimum by hash of its ``previous`` label and its neighbours' labels."""
    messages = join_aggregated(
        labels, bidirectional_edges, _LABEL_KEYS, "left"
    ).selectExpr(
        "forward", "label", "stack(2, node, label, next, null) AS (node, previous)"
    )
    by_node = messages.filter("node IS NOT NULL").groupBy(*_LABEL_KEYS)
    return by_node.agg(
        F.expr("min_by(label, xxhash64(label)) AS label"),
        F.min("previous").alias("previous"),
    )
