"""Join brace-language facts to their snapshots and resolve call targets using unambiguous class names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.facts import blob_facts, get_brace_sources, declared_names
from treering.analysis.braces.rules import BRACE_LANGUAGES
from treering.analysis.files import get_tracked_files
from treering.analysis.timeline import (
    ERA_KEY,
    LANE_KEY,
    SourceHistory,
    attach_interval_items,
)
from treering.analysis.variants import (
    VARIANT_CLASS_KEY,
    ClassTable,
    deduplicate_by_variant,
    with_variant,
)
from treering.functions.paths import qualified_name
from treering.operators.bloom import BloomFilter
from treering.operators.intervals import (
    INTERVAL_COLUMNS,
    join_overlapping,
    find_exclusive_intervals,
)
from treering.operators.joins import join_aggregated
from treering.schemas import FILE_KEYS, METHOD_MEASURES, SNAPSHOT_KEYS, SOURCE_KEYS
from treering.workspace import materialize, materialize_bucketed

_SNAPSHOT_NAME_KEY = [*SNAPSHOT_KEYS, "simple_name"]
_ERA_NAME_KEY = [*ERA_KEY, "simple_name"]
_METHOD_FIELDS = ["method_simple_name", *METHOD_MEASURES, "instance_vars"]


def _join_declarations(files: DataFrame, declarations: DataFrame) -> DataFrame:
    return files.join(declarations, SOURCE_KEYS).select(
        *FILE_KEYS,
        "simple_name",
        qualified_name("file_path", "simple_name").alias("class_name"),
        "language",
    )


def get_known_class_names(entries: DataFrame, blobs: DataFrame) -> DataFrame:
    """Return each snapshot's class and struct names, with the number of files that declare each simple name."""
    sources = get_brace_sources(entries, blobs, BRACE_LANGUAGES)
    source_names = materialize(
        sources.select(*SOURCE_KEYS, F.explode(declared_names()).alias("simple_name"))
    )
    declarations = _join_declarations(
        get_tracked_files(entries, BRACE_LANGUAGES), source_names
    )
    counts = declarations.groupBy(*_SNAPSHOT_NAME_KEY).agg(
        F.count("*").cast("int").alias("candidates")
    )
    return join_aggregated(declarations, counts, _SNAPSHOT_NAME_KEY).selectExpr(
        *declarations.columns, "candidates", "candidates = 1 AS is_unique"
    )


def get_blob_classes(
    facts: DataFrame,
    method_fields: Sequence[str],
    source_keys: Sequence[str] = SOURCE_KEYS,
) -> DataFrame:
    """Return one row per class per blob, with the given fields of its ``methods`` in source order."""
    method_struct = F.when(
        F.col("method_pos").isNotNull(), F.struct("method_pos", *method_fields)
    )
    return (
        facts.filter("class_pos IS NOT NULL")
        .groupBy(*source_keys, "class_pos", "class_simple_name")
        .agg(F.sort_array(F.collect_list(method_struct)).alias("methods"))
    )


def _with_known_classes(history: SourceHistory, versions: DataFrame) -> DataFrame:
    """Add a ``known`` column mapping the names each file version references to unambiguous classes.

    A version's interval is split only where the resolution of one of those names changes.
    """
    declarations = history.in_versions("explode(declared_names) AS simple_name")
    candidate_classes = declarations.withColumn(
        "class_name", qualified_name("file_path", "simple_name")
    )
    unambiguous_classes = find_exclusive_intervals(
        candidate_classes, _ERA_NAME_KEY, "class_name"
    )
    # Most identifiers never name a class in their repository, so drop them with a Bloom filter before the shuffle.
    referenced_names = history.facts.selectExpr(
        *LANE_KEY,
        "explode(array_union(type_names, flatten(call_sites.owners))) AS simple_name",
    )
    candidate_names = (
        BloomFilter(declarations, ["repo", "simple_name"])
        .candidates(referenced_names)
        .distinct()
    )
    resolved_names = join_overlapping(
        versions.join(candidate_names, LANE_KEY), unambiguous_classes, _ERA_NAME_KEY
    )
    enriched_versions = attach_interval_items(
        versions,
        resolved_names.withColumn(
            "known", F.struct("simple_name", "class_name", *INTERVAL_COLUMNS)
        ),
        "known",
    )
    return enriched_versions.withColumn("known", F.map_from_entries("known"))


def _resolve_call_targets(files: DataFrame, facts: DataFrame) -> DataFrame:
    classes = files.join(
        get_blob_classes(
            facts, [*_METHOD_FIELDS, "call_sites", "type_names"], LANE_KEY
        ),
        LANE_KEY,
    )
    target_class_sql = """coalesce(
        get(array_compact(transform(site.owners, name -> known[name])), 0), if(site.own, class_name, null))"""
    methods_sql = f"""transform(methods, method -> struct(
        concat_ws('.', class_name, method.method_simple_name) AS method_name,
        {", ".join(f"method.{field} AS {field}" for field in _METHOD_FIELDS)},
        sort_array(array_distinct(transform(method.call_sites, site -> concat_ws('.', {target_class_sql}, site.name))))
            AS direct_calls,
        sort_array(array_compact(transform(method.type_names, name -> known[name]))) AS class_refs))"""
    qualified_classes = classes.withColumn(
        "class_name", qualified_name("file_path", "class_simple_name")
    )
    return qualified_classes.selectExpr(
        *VARIANT_CLASS_KEY, "class_name", "language", f"{methods_sql} AS methods"
    )


def build_source_classes(
    entries: DataFrame,
    blobs: DataFrame,
    commits: DataFrame | None = None,
    languages: Sequence[str] = BRACE_LANGUAGES,
    set_aside: DataFrame | None = None,
) -> ClassTable:
    """Build the class table for the given languages from source, with the same schema as one read from parser output.

    Names are resolved across all brace languages, regardless of ``languages``. Sources in ``set_aside`` are excluded
    from the output, but their declarations still take part in name resolution.
    """
    sources = get_brace_sources(entries, blobs, BRACE_LANGUAGES)
    extract_facts = partial(
        blob_facts, sources, languages, with_call_sites=True, set_aside=set_aside
    )
    history = SourceHistory.of(entries, commits, BRACE_LANGUAGES, extract_facts)
    versions = history.versions.filter(F.col("language").isin(*languages))
    if set_aside is not None:
        versions = versions.join(set_aside, SOURCE_KEYS, "left_anti")
    variants = materialize_bucketed(
        with_variant(_with_known_classes(history, versions), "blob_id", "known"),
        LANE_KEY,
    )
    return ClassTable.build(
        history.timeline,
        variants,
        _resolve_call_targets(deduplicate_by_variant(variants), history.facts),
    )


def call_targets(
    entries: DataFrame,
    blobs: DataFrame,
    languages: Sequence[str],
    commits: DataFrame | None = None,
) -> DataFrame:
    """Return the direct calls and known class references of each method in the given languages."""
    table = build_source_classes(entries, blobs, commits, languages)
    columns = ["method_name", "direct_calls", "class_refs"]
    return table.in_snapshots(table.methods(*columns)).select(
        *SNAPSHOT_KEYS, "class_name", *columns
    )
