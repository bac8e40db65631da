"""Block-local reachability. A subgraph is complete if no edge connects it to the virtual ``outside`` node."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from treering.operators.graphs.blocks import Block, depth_first_postorder, map_blocks

# Number of origins per BFS, tracked as the bits of one integer. This bounds the memory used per node.
ORIGIN_BATCH_SIZE = 1024


def compute_local_reachability(edges: DataFrame) -> DataFrame:
    """Return ``origins`` and ``max_distance`` for each locally resolved ``node``, and ``targets`` for the rest."""
    return map_blocks(
        edges,
        _compute_block_reachability,
        "node long, origins long, max_distance int, targets array<long>",
    )


def _compute_block_reachability(block: Block) -> pa.RecordBatch:
    successors, predecessors = block.neighbours()
    [cross_block_nodes] = depth_first_postorder(
        [succ + pred for succ, pred in zip(successors, predecessors)], [block.outside]
    )
    is_unresolved = np.isin(np.arange(block.outside), cross_block_nodes)
    local_nodes = np.flatnonzero(~is_unresolved).tolist()

    origin_counts = [0] * block.outside
    max_distances = [0] * block.outside
    for start in range(0, len(local_nodes), ORIGIN_BATCH_SIZE):
        for node, num_origins, distance in _multi_source_bfs(
            successors, local_nodes[start : start + ORIGIN_BATCH_SIZE]
        ):
            origin_counts[node] += num_origins
            max_distances[node] = max(max_distances[node], distance)
    targets = defaultdict(list)
    is_unresolved_edge = is_unresolved[block.sources]
    for source, target in zip(
        block.sources[is_unresolved_edge].tolist(),
        block.nodes[block.targets[is_unresolved_edge]].tolist(),
    ):
        targets[source].append(target)
    return pa.record_batch(
        {
            "node": block.nodes,
            "origins": pa.array(origin_counts, pa.int64(), mask=is_unresolved),
            "max_distance": pa.array(max_distances, pa.int32(), mask=is_unresolved),
            "targets": pa.array(
                list(map(targets.get, range(block.outside))), pa.list_(pa.int64())
            ),
        }
    )


def _multi_source_bfs(
    successors: list[list[int]], origins: Sequence[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(node, count, distance)``, where ``count`` origins first reach the node at that distance."""
    frontier = {node: 1 << bit for bit, node in enumerate(origins)}
    visited, distance = defaultdict(int, frontier), 0
    while frontier:
        incoming, distance = defaultdict(int), distance + 1
        for node, bits in frontier.items():
            for target in successors[node]:
                incoming[target] |= bits
        frontier = {
            node: new_bits
            for node, bits in incoming.items()
            if (new_bits := bits & ~visited[node])
        }
        for node, new_bits in frontier.items():
            visited[node] |= new_bits
            yield node, new_bits.bit_count(), distance
