"""Extract facts that depend only on a brace-language blob's content: classes, method metrics and call sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.analysis.braces.call_sites import (
    IMPORT_COLUMNS,
    add_call_sites,
    build_import_lists_sql,
    extract_local_declarations,
)
from treering.analysis.braces.outline import outline
from treering.analysis.braces.roles import count_branches_and_calls
from treering.analysis.braces.rulebook import RuleSqlBuilder
from treering.analysis.braces.rules import BRACE_LANGUAGES
from treering.analysis.braces.rules.common import SELF
from treering.analysis.braces.tokens import FRAGMENT_KEY, with_piece
from treering.analysis.files import (
    expand_methods_to_snapshots,
    get_sources_by_language,
    get_tracked_files,
)
from treering.functions import text
from treering.functions.per_row import with_row_udf_column
from treering.schemas import BLOB_KEYS, SOURCE_KEYS, STRING, build_schema, records
from treering.session import repartition_by_size
from treering.workspace import materialize

# Each task sorts its methods' tokens several times, and tokens use dozens of times more memory than the source code.
CODE_BYTES_PER_TASK = 8 * 2**20

_METHODS_SCHEMA = records(
    ("name receiver parameters head body tail head_code code", STRING)
)
_OUTLINE_SCHEMA = build_schema(
    ("imports", STRING),
    ("classes", records(("name", STRING), ("methods", _METHODS_SCHEMA))),
)


def get_brace_sources(
    entries: DataFrame, blobs: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return the decoded ``text`` of each blob in the given languages, with line endings normalized to LF."""
    decoded = text.normalize_newlines(text.decode_lenient(F.col("content")))
    sources = get_sources_by_language(entries, blobs, languages).select(
        *SOURCE_KEYS, decoded.alias("text")
    )
    # Sort by language because Spark recompiles a regex whenever it differs from the previous row's.
    return sources.sortWithinPartitions("language") if len(languages) > 1 else sources


def declared_names() -> Column:
    """Extract declared class and struct names from the raw ``text``, including matches in comments and strings."""
    return F.expr(
        f"array_distinct({RuleSqlBuilder(BRACE_LANGUAGES).find('text', 'declaration', 'name')})"
    )


def blob_facts(
    sources: DataFrame,
    languages: Sequence[str],
    with_call_sites: bool = False,
    set_aside: DataFrame | None = None,
) -> DataFrame:
    """Return one row per method for sources in the given languages.

    A class without methods yields one row with a null ``method_pos``, and a source without parsed classes yields one
    with a null ``class_pos``. ``with_call_sites`` also adds ``type_names`` and, on each source's first row,
    ``declared_names``. Sources in ``set_aside`` are not parsed into classes.

    Most edits leave most of a file's methods unchanged, so methods are deduplicated before metrics are computed.
    """
    rules = RuleSqlBuilder(languages)
    methods = materialize(
        _extract_method_outlines(sources, languages, with_call_sites, set_aside)
    )
    non_null_methods = methods.filter("method IS NOT NULL").select(
        *FRAGMENT_KEY, "method"
    )
    # Comments and indentation produce no tokens, but still add to the data each task sorts.
    code_bytes = methods.select(F.sum(F.octet_length("method.body"))).first()[0] or 0
    # Sort-based deduplication also groups rows by language, which matters as Spark recompiles a regex on every change.
    distinct_methods = repartition_by_size(
        non_null_methods, code_bytes, CODE_BYTES_PER_TASK, *FRAGMENT_KEY
    ).dropDuplicates(FRAGMENT_KEY)
    fragments = distinct_methods.selectExpr(
        *FRAGMENT_KEY,
        "method.*",
        f"coalesce(method.receiver, {rules['own_object']}) AS own_object",
    )
    columns = [F.col("name").alias("method_simple_name"), *_build_metric_columns(rules)]
    if with_call_sites:
        columns += [
            _extract_type_names(rules),
            "own_object",
            extract_local_declarations(rules),
        ]
    counts_df = count_branches_and_calls(
        fragments.select(*FRAGMENT_KEY, "code", *columns), rules
    )
    metrics_df = counts_df.withColumn(
        "cc", F.expr("1 + branches + operators")
    ).withColumnRenamed("calls", "fanout")
    materialized_df = materialize(
        metrics_df.drop(
            "branches", "operators", *([] if with_call_sites else ["named_calls"])
        )
    )
    facts = (
        methods.drop("method")
        .join(materialized_df, FRAGMENT_KEY, "left")
        .drop("high", "low")
    )
    return add_call_sites(facts, rules) if with_call_sites else facts


def _extract_method_outlines(
    sources: DataFrame,
    languages: Sequence[str],
    with_names: bool,
    set_aside: DataFrame | None,
) -> DataFrame:
    """Extract each ``method`` struct with its position. Methods with identical text share a ``FRAGMENT_KEY``."""
    should_parse = F.col("language").isin(*languages)
    if set_aside is not None:
        # The sources are already partitioned by blob, so joining on the blob keys avoids shuffling them.
        excluded_df = set_aside.groupBy(*BLOB_KEYS).agg(
            F.collect_set("language").alias("unwanted")
        )
        sources = sources.join(excluded_df, BLOB_KEYS, "left").sortWithinPartitions(
            "language"
        )
        should_parse &= F.expr("array_contains(unwanted, language) IS NOT TRUE")
    text_to_parse = F.when(should_parse, F.col("text")).otherwise("")
    prepared_df = sources.withColumns(
        {"declared_names": declared_names(), "text": text_to_parse}
    )
    name_columns = [
        *IMPORT_COLUMNS,
        "if(class_index > 0 OR method_index > 0, null, declared_names) AS declared_names",
    ]
    return (
        with_row_udf_column(
            prepared_df, "outline", outline, _OUTLINE_SCHEMA, "text", "language"
        )
        .selectExpr(
            *SOURCE_KEYS,
            "declared_names",
            "outline.classes",
            *build_import_lists_sql(RuleSqlBuilder(languages), "outline.imports"),
        )
        .selectExpr("*", "posexplode_outer(classes) AS (class_index, class)")
        .selectExpr(
            "*",
            "class.name AS class_simple_name",
            "posexplode_outer(class.methods) AS (method_index, method)",
        )
        .selectExpr(
            *SOURCE_KEYS,
            "class_index + 1 AS class_pos",
            "class_simple_name",
            "method_index + 1 AS method_pos",
            "method",
            *(name_columns if with_names else ()),
        )
        .transform(
            with_piece,
            F.coalesce("method.head", "blob_id"),
            "method.body",
            "method.tail",
        )
    )


def _build_metric_columns(rules: RuleSqlBuilder) -> list[Column]:
    lloc_text = F.expr(f"if({rules['counts_signature']}, head || body, body)")
    fields_sql = (
        f"regexp_extract_all(code, replace({rules['fields']}, '{SELF}', own_object), 1)"
    )
    return [
        F.expr(
            f"regexp_count(code, {rules['code_branches']}) + regexp_count(body, {rules['raw_branches']}) AS operators"
        ),
        (text.count_matches(F.concat("head", "body", "tail"), "\n") + 1).alias("loc"),
        text.non_blank_line_count(lloc_text).alias("lloc"),
        text.listed_item_count(
            F.expr(f"regexp_replace(parameters, {rules['not_parameters']}, '')")
        ).alias("parameters"),
        F.expr(f"sort_array(array_except({fields_sql}, array(''))) AS instance_vars"),
    ]


def _extract_type_names(rules: RuleSqlBuilder) -> Column:
    code_sql = f"if({rules['counts_signature']}, head_code || code, code)"
    names_sql = rules.find(
        f"array_join({rules.find(code_sql, 'type_regions', 'types')}, ' ')", "type_name"
    )
    return F.expr(
        f"array_except({names_sql}, split({rules['reserved']}, ' ')) AS type_names"
    )


def method_facts(
    entries: DataFrame, blobs: DataFrame, languages: Sequence[str]
) -> DataFrame:
    """Return complexity, size, parameter count, call count and accessed fields for each method in each snapshot."""
    methods = blob_facts(
        get_brace_sources(entries, blobs, languages), languages
    ).filter("method_pos IS NOT NULL")
    return expand_methods_to_snapshots(get_tracked_files(entries, languages), methods)
