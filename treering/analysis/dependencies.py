"""Per-snapshot class dependency graphs and derived metrics: cycles, change impact and centrality."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.calls import get_resolved_calls
from treering.analysis.variants import VARIANT_KEY, ClassTable, deduplicate_per_page
from treering.concurrency import run_concurrently
from treering.operators.graphs.blocks import compute_degrees
from treering.operators.graphs.components import cycle_edges
from treering.operators.graphs.pagerank import page_rank
from treering.operators.graphs.reach import compute_reachability
from treering.operators.joins import join_aggregated, union_all
from treering.operators.ordering import assign_ordered_ids
from treering.schemas import SNAPSHOT_KEYS
from treering.workspace import materialize

_EDGE_COLUMNS = ["source_class", "target_class"]
_CLASS_KEY = [*SNAPSHOT_KEYS, "class_name"]


class ClassGraph(NamedTuple):
    """The classes of all snapshots, each with a numeric ``node`` ID, and the ``edges`` between those IDs.

    An edge's ``graph`` is a hash of its snapshot key. On a hash collision, snapshots share blocks but never nodes.
    """

    nodes: DataFrame
    edges: DataFrame


def _get_class_names(class_table: ClassTable) -> DataFrame:
    return class_table.unpaged(
        deduplicate_per_page(class_table.in_pages(class_table.classes), "class_name")
    )


def _get_class_references(class_table: ClassTable) -> DataFrame:
    """Return paged references from methods to other classes. ``target_method`` is null for non-call references."""
    calls = get_resolved_calls(class_table).withColumnRenamed(
        "caller_class", "source_class"
    )
    class_refs = class_table.methods("method_name", "class_refs").selectExpr(
        *VARIANT_KEY,
        "class_name AS source_class",
        "method_name AS caller_method",
        "explode(class_refs) AS target_class",
    )
    return union_all([calls, class_table.in_pages(class_refs)]).filter(
        "source_class != target_class"
    )


def build_coupling_edges(class_table: ClassTable) -> DataFrame:
    """Build the edges behind the coupling metric, with counts of method pairs and referencing methods per edge."""
    references = class_table.unpaged(
        deduplicate_per_page(
            _get_class_references(class_table),
            *_EDGE_COLUMNS,
            "caller_method",
            "target_method",
        )
    )
    edges = references.groupBy(*SNAPSHOT_KEYS, *_EDGE_COLUMNS).agg(
        F.count("target_method").alias("method_pairs"),
        F.expr("count_if(target_method IS NULL) AS referencing_methods"),
    )
    known_classes = _get_class_names(class_table).selectExpr(
        *SNAPSHOT_KEYS, "class_name AS target_class", "true AS target_known"
    )
    flagged_edges = join_aggregated(
        edges, known_classes, [*SNAPSHOT_KEYS, "target_class"], "left"
    ).fillna(False, ["target_known"])
    return flagged_edges.select(*edges.columns, "target_known")


def build_class_graph(class_table: ClassTable) -> ClassGraph:
    """Build the class dependency graph of each snapshot."""
    nodes, edges = run_concurrently(
        class_table.classes.sparkSession,
        lambda: assign_ordered_ids(_get_class_names(class_table), _CLASS_KEY, "node"),
        lambda: class_table.unpaged(
            materialize(
                deduplicate_per_page(_get_class_references(class_table), *_EDGE_COLUMNS)
            )
        ),
    )
    for class_column, id_column in zip(_EDGE_COLUMNS, ["source", "target"]):
        edges = edges.join(
            nodes.toDF(*SNAPSHOT_KEYS, class_column, id_column),
            [*SNAPSHOT_KEYS, class_column],
        )
    return ClassGraph(
        nodes,
        materialize(
            edges.select(F.xxhash64(*SNAPSHOT_KEYS).alias("graph"), "source", "target")
        ),
    )


def _with_degrees(graph: ClassGraph) -> DataFrame:
    return graph.nodes.join(compute_degrees(graph.edges), "node", "left").fillna(0)


def find_dependency_cycles(graph: ClassGraph) -> DataFrame:
    """Return classes in dependency cycles, with the ID, size and edge count of their strongly connected component."""
    out_degrees = (
        cycle_edges(graph.edges)
        .groupBy("component", F.col("source").alias("node"))
        .count()
    )
    members = out_degrees.join(graph.nodes, "node")
    cycles = members.groupBy("component").agg(
        F.min("class_name").alias("cycle_id"),
        F.count("*").alias("cycle_size"),
        F.sum("count").alias("cycle_edges"),
    )
    return join_aggregated(members, cycles, ["component"]).select(
        *_CLASS_KEY, "cycle_id", "cycle_size", "cycle_edges"
    )


def compute_change_impact(graph: ClassGraph) -> DataFrame:
    """Compute each class's direct and transitive dependent counts and the maximum distance to a dependent."""
    reachability = (
        _with_degrees(graph)
        .join(compute_reachability(graph.edges), "node", "left")
        .fillna(0)
    )
    return reachability.selectExpr(
        *_CLASS_KEY,
        "in_degree AS direct_dependents",
        "origins AS all_dependents",
        "max_distance",
    )


def compute_centrality(graph: ClassGraph) -> DataFrame:
    """Compute each class's in-degree, out-degree and PageRank. Scores sum to 1 within a snapshot."""
    ranked = _with_degrees(graph).join(
        page_rank(graph.nodes, graph.edges.drop("graph"), SNAPSHOT_KEYS), "node"
    )
    return ranked.select(*_CLASS_KEY, "in_degree", "out_degree", "score")
