"""Pair each text with the next one in id order, using a single shuffle of the texts.

The ids are range-partitioned into slices of similar size, and the last row of each slice is replicated to the next
one. The cost is therefore the same whether ids are dense or sparse, and whether or not the table is sorted.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treering.llm.corpus import text_or_empty
from treering.operators.joins import union_all
from treering.session import get_parallelism


def with_next_text(docs: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``text``, the ``next_text`` by descending id, and its ``metadata`` columns.

    The last document wraps around to the first, so a single document is paired with itself. Null texts are treated as
    empty, null ids sort last, and ties on id are broken by text. An id without metadata gets nulls, and one with
    several rows gets the minimum of each column. The narrow ``metadata`` table is included in the same shuffle, which
    avoids a join on the result. Other columns are ignored.
    """
    num_partitions = get_parallelism(docs.sparkSession)
    doc_id = F.col("doc_id")
    meta_names = metadata.drop("doc_id").columns
    partitions = (
        docs.select("doc_id")
        .repartitionByRange(num_partitions, "doc_id")
        .groupBy(F.spark_partition_id())
    )
    max_ids = sorted(
        {max_id for _, max_id in partitions.agg(F.max("doc_id")).collect()} - {None}
    ) or [None]
    bounds = F.from_json(F.lit(json.dumps(max_ids)), "array<long>")

    combined = union_all(
        [docs.select("doc_id", text_or_empty().alias("text")), metadata]
    )
    bucketed = combined.withColumn("slice", _count_below(bounds, len(max_ids), doc_id))
    is_boundary = doc_id.eqNullSafe(F.get(bounds, "slice")) & F.isnotnull("text")
    replicated = bucketed.withColumn(
        "lent", F.explode(F.sequence(F.lit(0), is_boundary.cast("int")))
    )
    partitioned = replicated.withColumn(
        "slice", F.expr(f"(slice + lent) % {len(max_ids)}")
    ).repartitionById(len(max_ids), "slice")

    window = Window.partitionBy("slice").orderBy(F.desc("lent"), "doc_id", "text")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    # Metadata rows have a null text, so they sort just before the documents with the same id.
    meta_struct = F.min(
        F.when(
            F.isnull("text"),
            F.struct(F.isnull(doc_id), F.bitwise_not(doc_id), doc_id, *meta_names),
        )
    )
    annotated = partitioned.withColumn("note", meta_struct.over(preceding_rows)).filter(
        "text IS NOT NULL"
    )
    paired = annotated.withColumn("next_text", F.lag("text").over(window)).filter(
        "lent = 0"
    )
    meta_columns = [
        F.when(F.col("note.doc_id").eqNullSafe(doc_id), F.col("note")[name]).alias(name)
        for name in meta_names
    ]
    return paired.select("doc_id", "text", "next_text", *meta_columns)


def _count_below(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of an ascending array that are less than ``value``, using binary search."""

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(
        F.lit([2**power for power in reversed(range(length.bit_length()))]),
        F.lit(0),
        advance,
    )
