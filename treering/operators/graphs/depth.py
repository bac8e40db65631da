"""Compute the length of each node's longest ancestor chain.

Histories are far too deep to traverse one level per join. They are split into blocks of bounded size in approximately
topological order, and each task resolves the nodes in its block that have no unresolved ancestor in another block.
A graph then takes about one pass per block. The sort order affects only the number of passes, never the result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.joins import union_all
from treering.operators.ordering import with_row_number
from treering.shipping import ship_package
from treering.workspace import materialize, materialize_and_count

BLOCK_NODES = 500_000


def compute_depths(
    nodes: DataFrame,
    graph_cols: Sequence[str],
    order_by: Sequence[str],
    block_size: int = BLOCK_NODES,
) -> DataFrame:
    """Return the ``depth`` of each ``node``: 1 if it has no ``parents``, otherwise 1 more than its deepest parent.

    Every parent must also appear as a node. Nodes on a cycle or descending from one are omitted.
    """
    ship_package(nodes.sparkSession)
    pending = with_row_number(nodes, graph_cols, [*order_by, "node"]).selectExpr(
        *graph_cols,
        f"(position - 1) DIV {block_size} AS block",
        "node",
        "explode_outer(parents) AS parent",
        "0 AS above",
    )
    schema = pending.selectExpr(*graph_cols, "node", "0 AS depth").schema

    def resolve_block(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
        return _compute_block_depths(edges).assign(**dict(zip(graph_cols, key)))

    results, active = [], pending
    while True:
        resolved, num_resolved = materialize_and_count(
            active.groupBy(*graph_cols, "block").applyInPandas(resolve_block, schema)
        )
        results.append(resolved)
        pending = pending.join(resolved, [*graph_cols, "node"], "left_anti")
        if not num_resolved or pending.isEmpty():
            return union_all(results)
        updated = pending.join(
            resolved.withColumnRenamed("node", "parent"),
            [*graph_cols, "parent"],
            "left",
        ).withColumns(
            {
                "parent": F.expr("if(depth IS NULL, parent, null)"),
                "above": F.greatest("above", "depth"),
            }
        )
        updated = materialize(updated)
        # Only blocks with a newly resolved parent can make progress.
        pending = updated.drop("depth")
        active_blocks = (
            updated.where("depth IS NOT NULL").select(*graph_cols, "block").distinct()
        )
        active = pending.join(active_blocks, active_blocks.columns, "left_semi")


def _compute_block_depths(edges: pd.DataFrame) -> pd.DataFrame:
    """Compute depths in topological order. Each edge has an unresolved ``parent`` or its known depth in ``above``."""
    depth = defaultdict(int)
    in_degree = Counter()
    children = defaultdict(list)
    for node, parent, parent_depth in zip(
        edges["node"], edges["parent"], edges["above"]
    ):
        depth[node] = max(depth[node], parent_depth + 1)
        if pd.notna(parent):
            in_degree[node] += 1
            children[parent].append(node)
    queue = [node for node in depth if not in_degree[node]]
    for node in queue:
        for child in children[node]:
            depth[child] = max(depth[child], depth[node] + 1)
            in_degree[child] -= 1
            if not in_degree[child]:
                queue.append(child)
    return pd.DataFrame(
        [(node, depth[node]) for node in queue], columns=["node", "depth"]
    )
