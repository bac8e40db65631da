"""PageRank with a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treering.operators.joins import join_aggregated
from treering.session import repartition_by_keys
from treering.workspace import materialize, release

ITERATIONS = 20
DAMPING_FACTOR = 0.85


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    graph_cols: Sequence[str],
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Return the ``score`` of each ``node``. A dangling node's score is distributed evenly across its graph.

    Both inputs should be materialized, and no two graphs may share a node. The edges are shuffled once and cached on
    the executors, so each iteration shuffles only the scores.
    """
    by_source = repartition_by_keys(edges.withColumnRenamed("source", "node"), "node")
    weighted_edges = by_source.withColumn(
        "share", 1 / F.count("*").over(Window.partitionBy("node"))
    ).persist()
    source_nodes = weighted_edges.select("node", F.lit(True).alias("sends")).distinct()
    graph_stats = nodes.groupBy(*graph_cols).agg(
        F.min("node").alias("first_node"), F.count("*").alias("size")
    )
    annotated_nodes = join_aggregated(nodes, graph_stats, graph_cols).join(
        source_nodes, "node", "left"
    )
    scores = materialize(
        annotated_nodes.selectExpr(
            "node", "first_node", "size", "sends", "1 / size AS score"
        )
    )

    next_score = (1 - DAMPING_FACTOR + DAMPING_FACTOR * F.col("unsent")) / F.col(
        "size"
    ) + DAMPING_FACTOR * F.zeroifnull("received")
    for _ in range(iterations):
        contributions = weighted_edges.join(scores, "node").selectExpr(
            "target AS node", "score * share AS amount"
        )
        incoming_totals = contributions.groupBy("node").agg(
            F.sum("amount").alias("received")
        )
        dangling_mass = scores.groupBy("first_node").agg(
            F.expr("sum(if(sends, 0, score)) AS unsent")
        )
        updated = join_aggregated(scores, dangling_mass, ["first_node"]).join(
            incoming_totals, "node", "left"
        )
        scores, previous = (
            materialize(
                updated.withColumn("score", next_score).select(*scores.columns)
            ),
            scores,
        )
        release(previous)
    weighted_edges.unpersist()
    return scores.select("node", "score")
