"""Demand-driven method resolution across the class hierarchy.

The search starts from the (class, method) pairs that files request and stops at the first class that defines the
method. The transitive closure of the hierarchy is never materialized.

Within each repository and era, classes are hash-partitioned into blocks of bounded size, and requests are bucketed
and co-located with them. Each pass searches within a block for all timeline steps at once. A lookup is forwarded to
the next pass when a base class is in another block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from treering.analysis.timeline import ERA_KEY, VERSION_KEY
from treering.functions.per_row import as_objects
from treering.operators.intervals import ERA_STEPS
from treering.operators.joins import join_aggregated, union_all
from treering.schemas import INT, LONG, STRING, build_schema, records
from treering.session import repartition_by_keys
from treering.shipping import ship_package
from treering.workspace import materialize, materialize_and_count

CLASSES_PER_BLOCK = 100_000
REQUESTS_PER_BUCKET = 20_000

# A lookup targets one `method` of a class, or all methods if null. `at` is the class the search has reached.
LOOKUPS_SCHEMA = records(
    ("class_name method at", STRING), ("depth", INT), ("first last", LONG)
)
_LOOKUP_RESULTS_SCHEMA = records(
    ("class_name method", STRING),
    ("depth", INT),
    ("owner_class returns", STRING),
    ("first last", LONG),
)
_PARTITION_KEY = [*ERA_KEY, "block", "queue"]


def resolve_inherited_methods(classes: DataFrame, requests: DataFrame) -> DataFrame:
    """Resolve method lookups and return rows of ``VERSION_KEY`` and ``answers``.

    If several answers are valid at a step, the one with the lowest ``depth`` applies, with ties broken by owner name.

    ``classes`` has an interval, ``method_names``, ``bases`` and ``returns``. Each request has a version, ``lookups``
    and ``sequels``: method pairs in which the second is looked up on the owner and return classes of the first.
    """
    ship_package(classes.sparkSession)
    partition_counts = materialize(
        union_all(
            [
                classes.selectExpr(*ERA_KEY, "1 AS class"),
                requests.selectExpr(*ERA_KEY, "1 AS request"),
            ]
        )
        .groupBy(*ERA_KEY)
        .agg(
            F.expr(f"count(class) DIV {CLASSES_PER_BLOCK} + 1 AS blocks"),
            F.expr(f"count(request) DIV {REQUESTS_PER_BUCKET} + 1 AS queues"),
        )
    )
    class_blocks = join_aggregated(classes, partition_counts, ERA_KEY).selectExpr(
        *ERA_KEY,
        "pmod(xxhash64(class_name), blocks) AS block",
        "explode(sequence(0L, queues - 1)) AS queue",
        "struct(class_name, first, last, method_names, bases, returns) AS class",
    )
    version = F.struct(*VERSION_KEY).alias("version")
    output_schema = StructType(
        [
            *requests.select(version, "sequels").schema,
            *build_schema(
                ("answers", _LOOKUP_RESULTS_SCHEMA), ("onward", LOOKUPS_SCHEMA)
            ),
        ]
    )
    pass_results: list[DataFrame] = []
    while True:
        bucketed_requests = (
            join_aggregated(requests, partition_counts, ERA_KEY)
            .selectExpr(
                "*",
                "explode(array_distinct(transform(lookups.at, at -> pmod(xxhash64(at), blocks)))) AS block",
            )
            .withColumn(
                "lookups",
                F.expr(
                    "filter(lookups, lookup -> pmod(xxhash64(lookup.at), blocks) = block)"
                ),
            )
            .select(
                *ERA_KEY,
                "block",
                F.expr("pmod(xxhash64(file_path), queues) AS queue"),
                version,
                "sequels",
                "lookups",
            )
        )
        partitioned = repartition_by_keys(
            union_all([class_blocks, bucketed_requests]), *_PARTITION_KEY
        ).sortWithinPartitions(*_PARTITION_KEY, F.isnull("class"))
        result, pending_count = materialize_and_count(
            partitioned.mapInArrow(
                lambda batches: _search_partitions(batches, output_schema),
                output_schema,
            ),
            "size(onward) > 0",
        )
        pass_results.append(result)
        if not pending_count:
            return union_all(pass_results).select("version.*", "answers")
        requests = _filter_unvisited_requests(result, pass_results[:-1])


def _filter_unvisited_requests(
    current_result: DataFrame, previous_results: list[DataFrame]
) -> DataFrame:
    """Build the next pass's requests from the forwarded lookups.

    Lookups covered by an earlier one at the same or lower depth are dropped, so the search terminates on cycles.
    """
    lookups = current_result.select("version", "sequels", F.inline("onward"))
    if previous_results:
        join_keys = ["version", "class_name", "method", "at"]
        seen = union_all(previous_results).select("version", F.inline("onward"))
        seen = seen.toDF(*[f"seen_{name}" for name in seen.columns])
        conditions = [
            *(f"{name} <=> seen_{name}" for name in join_keys),
            "seen_depth <= depth",
            "seen_first <= first",
        ]
        lookups = lookups.join(
            seen, F.expr(" AND ".join([*conditions, "seen_last >= last"])), "left_anti"
        )
    distinct_lookups = F.collect_set(F.struct(*LOOKUPS_SCHEMA.elementType.names)).alias(
        "lookups"
    )
    return (
        lookups.groupBy("version", "sequels")
        .agg(distinct_lookups)
        .select("version.*", "sequels", "lookups")
    )


def _search_partitions(
    batches: Iterable[pa.RecordBatch], output_schema: StructType
) -> Iterator[pa.RecordBatch]:
    """For each partition key, load its classes into memory and stream its requests. Class rows must come first."""

    def process_requests() -> Iterator[dict]:
        input_rows = (
            row for batch in batches for row in as_objects(batch.to_struct_array())
        )
        for _, rows in groupby(input_rows, itemgetter(*_PARTITION_KEY)):
            block = _ClassBlock()
            for row in rows:
                if row["class"]:
                    block.add(**row["class"])
                else:
                    yield row | block.serve(row["era"], row["lookups"], row["sequels"])

    arrow_schema = to_arrow_schema(output_schema)
    return (
        pa.RecordBatch.from_pylist(list(chunk), arrow_schema)
        for chunk in batched(process_requests(), 256)
    )


class _ClassBlock:
    """In-memory index of one block of an era's classes. Sets of steps are bitmasks with one bit per step of the era."""

    def __init__(self) -> None:
        self._classes: dict[str, dict[tuple, int]] = {}

    def add(
        self,
        class_name: str,
        first: int,
        last: int,
        method_names: list,
        bases: list,
        returns: list,
    ) -> None:
        """Index one version of a class. Versions that differ only in their bodies are merged."""
        signature = frozenset(method_names), tuple(bases), tuple(returns)
        self._classes.setdefault(class_name, defaultdict(int))[
            signature
        ] |= _interval_to_bitmask(first, last)

    def serve(self, era: int, lookups: list[dict], chained_calls: list[dict]) -> dict:
        """Resolve lookups and their chained calls. Return the ``answers`` and, in ``onward``, lookups to forward."""
        next_methods = defaultdict(list)
        requested = defaultdict(int)
        answers = defaultdict(int)
        forwarded = defaultdict(int)
        for call in chained_calls:
            next_methods[call["origin"]].append(call["method"])
        pending = [
            (*fields, _interval_to_bitmask(first, last))
            for *fields, first, last in map(dict.values, lookups)
        ]
        for class_name, method, start_class, start_depth, step_mask in pending:
            for depth, owner, name, return_class, match_mask in self._climb(
                start_class, method, step_mask, start_depth
            ):
                if name is None:
                    forwarded[class_name, method, owner, depth] |= match_mask
                    continue
                answers[class_name, name, depth, owner, return_class] |= match_mask
                for lookup_key in (
                    (receiver, next_method)
                    for receiver in {owner, return_class} - {None}
                    for next_method in next_methods[name]
                ):
                    if new_mask := match_mask & ~requested[lookup_key]:
                        requested[lookup_key] |= new_mask
                        pending.append((*lookup_key, lookup_key[0], 0, new_mask))
        return {
            "answers": _expand_to_intervals(answers, era),
            "onward": _expand_to_intervals(forwarded, era),
        }

    def _climb(
        self, start_class: str, method: str | None, step_mask: int, depth: int
    ) -> Iterator[tuple]:
        """Search the hierarchy breadth-first for the nearest definitions of ``method``, or of all methods if None.

        Yield (depth, owner, method name, return class, step mask). The name is None if the owner is outside this block.
        """
        frontier = {start_class: step_mask}
        visited = defaultdict(int)
        resolved = defaultdict(int)
        while frontier:
            next_frontier = defaultdict(int)
            for owner, search_mask in sorted(frontier.items()):
                search_mask &= ~(visited[owner] | resolved[method])
                visited[owner] |= search_mask
                if search_mask and owner not in self._classes:
                    yield depth, owner, None, None, search_mask
                for (method_names, bases, returns), valid_mask in self._classes.get(
                    owner, {}
                ).items():
                    for name in (
                        method_names if method is None else method_names & {method}
                    ):
                        if match_mask := search_mask & valid_mask & ~resolved[name]:
                            resolved[name] |= match_mask
                            yield depth, owner, name, dict(returns).get(
                                name
                            ), match_mask
                    for base in (
                        bases if search_mask & valid_mask & ~resolved[method] else ()
                    ):
                        next_frontier[base] |= search_mask & valid_mask
            frontier, depth = next_frontier, depth + 1


def _interval_to_bitmask(first: int, last: int) -> int:
    return (2 << last - first) - 1 << first % ERA_STEPS


def _expand_to_intervals(masks_by_key: dict[tuple, int], era: int) -> list[tuple]:
    rows = []
    for key, step_mask in masks_by_key.items():
        while step_mask:
            start_bit = step_mask & -step_mask
            stop_bit = (step_mask + start_bit) & ~step_mask
            rows.append(
                (
                    *key,
                    era * ERA_STEPS + start_bit.bit_length() - 1,
                    era * ERA_STEPS + stop_bit.bit_length() - 2,
                )
            )
            step_mask &= -stop_bit
    return rows
