"""Split edges into blocks of bounded size, so each task can solve much of a graph problem locally before any join.

An edge table holds many graphs, identified by the integer ``graph`` column. Graphs never share a node. Blocks align
with graph boundaries, so a graph is split only if it is larger than a block.

A virtual node represents everything outside a block. It has an edge to each node with an incoming edge in another
block, and an edge from each node with an outgoing edge in another block. Every path in the full graph is therefore
represented in the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.functions.per_row import pages
from treering.operators.joins import join_aggregated, union_all
from treering.session import get_parallelism
from treering.shipping import ship_package

BLOCK_EDGES = 2**17

_ENDPOINT_COLUMNS = ("source", "target")


class Block:
    """Edges stored as indices into ``nodes``. ``borders`` holds the edges to and from the virtual ``outside`` node."""

    def __init__(self, edges: pa.Table) -> None:
        endpoints, in_degrees, out_degrees = (
            np.append(edges[f"{prefix}source"], edges[f"{prefix}target"])
            for prefix in ("", "into_", "out_of_")
        )
        self.nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        (self.sources, self.targets), self.outside = np.split(node_indices, 2), len(
            self.nodes
        )
        entry_nodes = np.flatnonzero(
            np.bincount(self.targets, minlength=self.outside)
            < in_degrees[first_indices]
        ).tolist()
        exit_nodes = np.flatnonzero(
            np.bincount(self.sources, minlength=self.outside)
            < out_degrees[first_indices]
        ).tolist()
        self.borders = [(self.outside, node) for node in entry_nodes] + [
            (node, self.outside) for node in exit_nodes
        ]

    def neighbours(self) -> tuple[list[list[int]], list[list[int]]]:
        """Return the successor and predecessor adjacency lists, including the virtual ``outside`` node."""
        successors, predecessors = (
            [[] for _ in range(self.outside + 1)] for _ in range(2)
        )
        for source, target in [
            *zip(self.sources.tolist(), self.targets.tolist()),
            *self.borders,
        ]:
            successors[source].append(target)
            predecessors[target].append(source)
        return successors, predecessors


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of each ``node`` that has an edge."""
    by_node = edges.selectExpr(
        "stack(2, target, true, source, false) AS (node, incoming)"
    ).groupBy("node")
    return by_node.agg(
        F.expr("count_if(incoming) AS in_degree"),
        F.expr("count_if(NOT incoming) AS out_degree"),
    )


def map_blocks(
    edges: DataFrame, func: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each block and return the resulting rows. A block has fewer than ``2 * BLOCK_EDGES`` edges."""
    ship_package(edges.sparkSession)
    block_edges = BLOCK_EDGES
    large_graphs = (
        edges.groupBy("graph")
        .count()
        .filter(F.col("count") > block_edges)
        .selectExpr("graph", "true AS is_cut")
    )
    # Only split graphs have boundary edges, which are detected by comparing a node's global and block-local degrees.
    split_edges = join_aggregated(edges, large_graphs, ["graph"])
    degrees = compute_degrees(split_edges)
    for endpoint in _ENDPOINT_COLUMNS:
        split_edges = join_aggregated(
            split_edges,
            degrees.toDF(endpoint, f"into_{endpoint}", f"out_of_{endpoint}"),
            [endpoint],
        )
    annotated_edges = union_all(
        [split_edges, join_aggregated(edges, large_graphs, ["graph"], "left_anti")]
    ).fillna(0)
    order_by = [
        "graph",
        *(F.when(F.col("is_cut"), F.col(endpoint)) for endpoint in _ENDPOINT_COLUMNS),
    ]
    sorted_edges = annotated_edges.repartitionByRange(
        get_parallelism(edges.sparkSession), *order_by
    ).sortWithinPartitions(*order_by)
    return sorted_edges.mapInArrow(
        lambda batches: map(func, map(Block, paginate_by_graph(batches, block_edges))),
        schema,
    )


def paginate_by_graph(
    batches: Iterable[pa.RecordBatch], page_rows: int
) -> Iterator[pa.Table]:
    """Paginate edges sorted by ``graph``. A page's last graph carries over to the next unless ``is_cut`` is set."""
    carryover: list[pa.Table] = []
    for page in pages(batches, page_rows):
        table = pa.concat_tables([*carryover, page])
        graph_ids = table["graph"].to_numpy()
        end = (
            len(table)
            if table["is_cut"][-1].as_py()
            else int(np.searchsorted(graph_ids, graph_ids[-1]))
        )
        if end:
            yield table.slice(0, end)
        carryover = [table.slice(end)]
    yield from filter(len, carryover)


def depth_first_postorder(
    successors: list[list[int]], roots: Iterable[int]
) -> Iterator[list[int]]:
    """For each unvisited root, yield the newly reached nodes in DFS postorder."""
    visited = [False] * len(successors)
    for root in roots:
        if visited[root]:
            continue
        visited[root], postorder, stack = True, [], [(root, iter(successors[root]))]
        while stack:
            child = next((node for node in stack[-1][1] if not visited[node]), None)
            if child is None:
                postorder.append(stack.pop()[0])
            else:
                visited[child] = True
                stack.append((child, iter(successors[child])))
        yield postorder
