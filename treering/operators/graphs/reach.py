"""Count the nodes that can reach each node, and find their maximum distance.

Each task first resolves the subgraphs contained in one of its :mod:`.blocks`, regardless of path length. Subgraphs that
span blocks use a join-based breadth-first search that starts from all nodes at once. Origins are encoded as bitsets,
with 64 consecutive nodes per *word*, which avoids one row per node pair. Each iteration writes only its frontier: the
origins that reach a node for the first time.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.operators.bloom import BloomFilter
from treering.operators.graphs.block_reach import compute_local_reachability
from treering.operators.joins import union_all
from treering.workspace import materialize, materialize_and_count, release

# Merge earlier frontiers once this many accumulate, to keep query plans small.
MAX_UNMERGED_LEVELS = 8

_BITSET_KEYS = ["node", "word"]


def compute_reachability(edges: DataFrame) -> DataFrame:
    """Return, per node, how many other nodes can reach it (``origins``) and their maximum shortest-path distance.

    ``edges`` must be a materialized table of distinct integer pairs, each with its ``graph``. Isolated nodes are
    omitted.
    """
    local_results, num_unresolved = materialize_and_count(
        compute_local_reachability(edges), "origins IS NULL"
    )
    resolved = local_results.filter("origins IS NOT NULL").drop("targets")
    if not num_unresolved:
        return resolved
    unresolved_edges = materialize(
        local_results.selectExpr("node AS source", "explode(targets) AS target")
    )
    return resolved.unionByName(_compute_cross_block_reachability(unresolved_edges))


def _compute_cross_block_reachability(edges: DataFrame) -> DataFrame:
    nodes = edges.selectExpr("explode(array(source, target)) AS node").distinct()
    initial_bits = nodes.selectExpr(
        "node", "shiftright(node, 6) AS word", "shiftleft(1L, int(node & 63)) AS bits"
    )
    frontier, frontier_size = materialize_and_count(
        initial_bits.withColumn("distance", F.lit(0))
    )
    levels = [frontier]
    for distance in count(1):
        messages = frontier.join(edges.withColumnRenamed("source", "node"), "node")
        visited = BloomFilter(frontier, ["word"], frontier_size).candidates(
            union_all(levels)
        )
        combined = union_all(
            [messages.selectExpr("target AS node", "word", "bits AS arriving"), visited]
        )
        new_bits = combined.groupBy(*_BITSET_KEYS).agg(
            F.expr("bit_or(arriving) & ~zeroifnull(bit_or(bits)) AS bits")
        )
        frontier, frontier_size = materialize_and_count(
            new_bits.filter("bits != 0").withColumn("distance", F.lit(distance))
        )
        if not frontier_size:
            break
        levels = [
            *(levels if len(levels) < MAX_UNMERGED_LEVELS else [_merge_levels(levels)]),
            frontier,
        ]
    by_node = union_all(levels).groupBy("node")
    return by_node.agg(
        F.expr("sum(bit_count(bits)) - 1 AS origins"),
        F.max("distance").alias("max_distance"),
    )


def _merge_levels(levels: Sequence[DataFrame]) -> DataFrame:
    merged = materialize(
        union_all(levels)
        .groupBy(*_BITSET_KEYS)
        .agg(F.bit_or("bits").alias("bits"), F.max("distance").alias("distance"))
    )
    release(*levels)
    return merged
