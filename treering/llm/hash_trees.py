"""Scalable Merkle trees built with time-forward processing (Chiang et al., 1995).

Nodes are keyed by ``(level, index)``, which sorts every child before its parent. Nodes communicate only by messages:
each pops the messages for its own key from a priority queue and sends its digest to its parent's key. The top-down
pass visits the keys in reverse and sends each child its proof *suffix*, the part of the proof above that child.

The priority queue is external. Trees are split into *storeys* (bands of a few levels) and each storey into *tiles*
(subtrees of that height). Messages between storeys are DataFrame rows, partitioned by tile and sorted by key. Only
messages within a tile are held in a heap, so even a skewed tree with most of the leaves is spread across all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from treering.operators.joins import join_null_safe, union_all
from treering.schemas import INT, LONG, STRING, build_schema, records
from treering.session import repartition_by_keys
from treering.shipping import ship_package
from treering.workspace import materialize_and_count

DIGEST_CHARS = 64
# One entry per level above a node, holding the concatenated digests of the left and of the right siblings.
PROOF_SCHEMA = records(("left right", STRING))

_OUTPUT_BATCH_ROWS = 256
_NODE_SCHEMA = build_schema(
    ("tree", STRING), ("level", INT), ("index width", LONG), ("children digest", STRING)
)
_SIBLING_GROUP_SCHEMA = build_schema(
    ("tree", STRING),
    ("level", INT),
    ("index", LONG),
    ("children root", STRING),
    ("proof", PROOF_SCHEMA),
)


@dataclass(frozen=True)
class TreeShape:
    """Tree layout with ``fanout`` children per node. ``storey_levels`` sets the tile size and never affects results."""

    fanout: int = 16
    storey_levels: int = 2

    def sweep_up(self, messages: Iterable[tuple]) -> Iterator[tuple]:
        """Yield a tile's nodes from sorted ``(level, index, sender, width, digest)`` messages to its lowest level."""
        queue = list(messages)
        while queue:
            level, index, _, child_width, children = heappop(queue)
            while queue and queue[0][:2] == (level, index):
                children += heappop(queue)[-1]
            width = -(-child_width // self.fanout)
            digest = sha256(children.encode()).hexdigest()
            yield level, index, width, children, digest
            if width > 1 and level % self.storey_levels:
                heappush(queue, (level + 1, index // self.fanout, index, width, digest))

    def sweep_down(self, rows: Iterable[tuple]) -> Iterator[tuple]:
        """Yield a tile's lowest nodes with their proof suffixes, given its top node's message followed by its nodes."""
        queue: list[tuple] = []
        for level, index, children, root, suffix in rows:
            if children is None:
                heappush(
                    queue,
                    (-level, -index, root, [tuple(step.values()) for step in suffix]),
                )
                continue
            *_, root, suffix = heappop(queue)
            if (level - 1) % self.storey_levels == 0:
                yield level, index, children, root, suffix
                continue
            for child_index, start in enumerate(
                range(0, len(children), DIGEST_CHARS), index * self.fanout
            ):
                siblings = children[:start], children[start + DIGEST_CHARS :]
                heappush(queue, (1 - level, -child_index, root, [siblings, *suffix]))


@dataclass(frozen=True)
class MerkleForest:
    """The materialized ``leaves`` and internal ``nodes`` of a set of Merkle trees.

    Each row has a nullable ``tree`` name, its ``index`` among the ``width`` nodes of its level, and its ``digest``.
    Any row with a width of one is a root, even if it is a leaf.
    """

    leaves: DataFrame
    nodes: DataFrame
    storeys: int
    shape: TreeShape

    @classmethod
    def grow(cls, leaves: DataFrame, shape: TreeShape) -> MerkleForest:
        """Build the trees bottom-up, running one Spark job per storey."""
        storey_dfs = []
        senders = leaves.withColumn("level", F.lit(0))
        for storey in count():
            messages = senders.where("width > 1").selectExpr(
                "tree",
                "level + 1 AS level",
                f"index DIV {shape.fanout} AS index",
                "index AS sender",
                "width",
                "digest",
            )
            computed_nodes = _sort_and_sweep_tiles(
                messages,
                ["level", "index", "sender"],
                shape,
                shape.sweep_up,
                _NODE_SCHEMA,
            )
            needs_parent = f"level = {(storey + 1) * shape.storey_levels} AND width > 1"
            nodes, pending_count = materialize_and_count(computed_nodes, needs_parent)
            storey_dfs.append(nodes)
            if not pending_count:
                return cls(leaves, union_all(storey_dfs), len(storey_dfs), shape)
            senders = nodes.where(needs_parent)

    def roots(self) -> DataFrame:
        """Return the ``root`` digest and root ``level`` of each ``tree``."""
        all_nodes = union_all(
            [
                self.leaves.selectExpr("tree", "0 AS level", "width", "digest"),
                self.nodes,
            ]
        )
        return all_nodes.where("width = 1").selectExpr(
            "tree", "level", "digest AS root"
        )

    def prove(self, leaves: DataFrame, roots: DataFrame) -> DataFrame:
        """Add ``root`` and ``proof`` to leaves in a top-down pass, given the :meth:`roots` with a ``proof`` column.

        Siblings share a proof suffix, so it is shuffled once per group. Full proofs are assembled only in the output.
        """
        shape = self.shape
        messages = root_messages = roots.selectExpr(
            "tree", "level", "0L AS index", "root", "proof"
        )
        for storey in reversed(range(self.storeys)):
            in_storey = F.col("level").between(
                storey * shape.storey_levels + 1, (storey + 1) * shape.storey_levels
            )
            queue = union_all(
                [self.nodes.select("tree", "level", "index", "children"), messages]
            ).where(in_storey)
            sibling_groups = _sort_and_sweep_tiles(
                queue,
                [F.desc("level"), F.desc("index"), F.isnull("root")],
                shape,
                shape.sweep_down,
                _SIBLING_GROUP_SCHEMA,
            )
            slots = sibling_groups.selectExpr(
                "*",
                f"explode(sequence(0L, length(children) DIV {DIGEST_CHARS} - 1)) AS slot",
            )
            child_messages = slots.select(
                "tree",
                F.expr("level - 1"),
                F.expr(f"index * {shape.fanout} + slot"),
                "root",
                _child_proof(),
            )
            messages = root_messages.union(child_messages)
        suffixes = (
            union_all([sibling_groups, root_messages.where("level = 0")])
            .drop("level")
            .withColumnRenamed("index", "parent")
        )
        with_parent = leaves.selectExpr(
            "*",
            f"index DIV {shape.fanout} AS parent",
            f"index % {shape.fanout} AS slot",
        )
        with_suffix = join_null_safe(
            with_parent, suffixes.hint("merge"), ["tree", "parent"]
        )
        return with_suffix.select(*leaves.columns, "root", _child_proof())


def _child_proof() -> Column:
    """Build the proof for the child at ``slot`` by prepending its sibling digests to the parent's ``proof``."""
    left = f"left(children, int(slot) * {DIGEST_CHARS})"
    right = f"substr(children, int(slot + 1) * {DIGEST_CHARS} + 1)"
    step = f"named_struct('left', {left}, 'right', {right})"
    return F.expr(f"if(children IS NULL, proof, concat(array({step}), proof)) AS proof")


def _sort_and_sweep_tiles(
    df: DataFrame,
    order_by: list[Column | str],
    shape: TreeShape,
    sweep_fn: Callable,
    output_schema: StructType,
) -> DataFrame:
    """Sort one storey's rows and apply ``sweep_fn`` per tile. ``tree`` must be the first column and is not passed on."""
    ship_package(df.sparkSession)
    row_type = to_arrow_type(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        tiles = groupby(rows, itemgetter(0, 1))
        output_rows = (
            (tree, *node)
            for (_, tree), tile in tiles
            for node in sweep_fn(row[2:] for row in tile)
        )
        return (
            pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))
            for chunk in batched(output_rows, _OUTPUT_BATCH_ROWS)
        )

    level_widths = ", ".join(
        str(shape.fanout**height) for height in reversed(range(shape.storey_levels))
    )
    tiled_df = df.selectExpr(
        f"index DIV array({level_widths})[pmod(level - 1, {shape.storey_levels})] AS tile",
        "*",
    )
    return (
        repartition_by_keys(tiled_df, "tile", "tree")
        .sortWithinPartitions("tile", "tree", *order_by)
        .mapInArrow(process_partition, output_schema)
    )
