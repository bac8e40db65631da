"""Block-local cycle detection. A component is complete if it does not contain the virtual ``outside`` node."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from treering.operators.graphs.blocks import Block, depth_first_postorder, map_blocks


def find_local_components(edges: DataFrame) -> DataFrame:
    """Return the edges that may lie on a cycle, with the smallest node of their ``component``, or null if unresolved."""
    return map_blocks(
        edges, _label_block_components, "source long, target long, component long"
    )


def _label_block_components(block: Block) -> pa.RecordBatch:
    nodes = block.nodes
    labels = _strongly_connected_components(*block.neighbours())
    source_labels = labels[block.sources]
    component = pa.array(
        nodes[source_labels], mask=source_labels == labels[block.outside]
    )
    labelled_edges = pa.record_batch(
        {
            "source": nodes[block.sources],
            "target": nodes[block.targets],
            "component": component,
        }
    )
    return labelled_edges.filter(source_labels == labels[block.targets])


def _strongly_connected_components(
    successors: list[list[int]], predecessors: list[list[int]]
) -> np.ndarray:
    """Label each node with the smallest node in its component, using Kosaraju's algorithm."""
    postorder = [
        node
        for tree in depth_first_postorder(successors, range(len(successors)))
        for node in tree
    ]
    labels = np.empty(len(successors), dtype=int)
    for component in depth_first_postorder(predecessors, reversed(postorder)):
        labels[component] = min(component)
    return labels
