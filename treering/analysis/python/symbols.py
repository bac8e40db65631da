"""Symbol tables for Python snapshots: classes, imports, names in scope, annotations and inheritance.

Symbols have validity intervals on the :mod:`~treering.analysis.timeline`, so a name is re-resolved only when its file
or its binding changes. Only the public tables are expanded to per-snapshot rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.analysis.python.inheritance import resolve_inherited_methods
from treering.analysis.python.modules import (
    PYTHON,
    get_measured_classes,
    parse_blobs,
    join_parsed_modules,
)
from treering.analysis.timeline import (
    ERA_KEY,
    LANE_KEY,
    VERSION_KEY,
    SourceHistory,
    attach_interval_items,
)
from treering.functions.paths import qualified_name, resolve_relative_module
from treering.functions.per_row import evaluated_once
from treering.operators.intervals import (
    INTERVAL_COLUMNS,
    join_overlapping,
    merge_adjacent_intervals,
    find_exclusive_intervals,
)
from treering.operators.joins import join_aggregated, union_all
from treering.schemas import SNAPSHOT_KEYS
from treering.workspace import materialize_bucketed

_ERA_NAME_KEY = [*ERA_KEY, "simple_name"]
_VERSION_INTERVAL_COLUMNS = [*VERSION_KEY, *INTERVAL_COLUMNS]


class PythonSymbols:
    """Symbol tables computed for all snapshots at once. Shared intermediate tables are materialized once."""

    def __init__(
        self,
        entries: DataFrame,
        blobs: DataFrame,
        commits: DataFrame | None = None,
        with_bodies: bool = True,
    ) -> None:
        self._history = SourceHistory.of(
            entries, commits, PYTHON, lambda: parse_blobs(entries, blobs, with_bodies)
        )
        self.timeline, self.parsed = self._history.timeline, self._history.facts

    def _class_keys(self) -> DataFrame:
        return self._history.in_versions("inline(index)").withColumn(
            "class_name", qualified_name("file_path", "simple_name")
        )

    def class_index(self) -> DataFrame:
        """Return each class key per snapshot, with its methods and whether its simple name is unique."""
        columns = [
            "class_name",
            "file_path",
            "simple_name",
            "definitions",
            "methods",
            "base_count",
        ]
        class_details = self._class_keys().withColumns(
            {"methods": F.col("method_names"), "base_count": F.size("bases")}
        )
        classes = self.timeline.in_snapshots(class_details, *columns)
        join_keys = [*SNAPSHOT_KEYS, "simple_name"]
        return join_aggregated(
            classes,
            classes.groupBy(*join_keys).agg(
                F.expr("sum(definitions) = 1 AS is_unique")
            ),
            join_keys,
        )

    def _import_hits(self) -> DataFrame:
        """Join each import's candidate resolutions to module files. A match is ``valid`` if the file has the target.

        ``from M import x`` can refer to class x in M or module M.x, with M relative to the root or the file's directory.
        """
        blob_classes = self.parsed.selectExpr(
            *LANE_KEY, "status", "index.simple_name AS class_names"
        )
        modules = join_parsed_modules(
            self._history.versions, blob_classes, LANE_KEY
        ).filter("status = 'ok' AND module != ''")
        importable = merge_adjacent_intervals(
            modules.withColumnRenamed("file_path", "found"),
            [*ERA_KEY, "module", "found", "class_names"],
        )
        imports = self._history.in_versions(
            "expressions", "posexplode(imports) AS (position, item)"
        )
        relative_module = resolve_relative_module(
            F.col("file_path"), F.expr("greatest(level, 1)"), F.col("module")
        )
        candidates = (
            imports.select("*", "item.*")
            .withColumn("rooted", F.expr("if(level = 0, module, null)"))
            .withColumn(
                "nearby",
                F.when(F.col("name").isNotNull(), F.nullif(relative_module, F.lit(""))),
            )
        ).selectExpr(
            *_VERSION_INTERVAL_COLUMNS,
            "position",
            "alias",
            "name",
            "transform(filter(expressions, e -> startswith(e, alias || '.')), e -> split_part(e, '.', 2)) AS wanted",
            """stack(4,
                1, 'class', rooted,
                2, 'module', if(name IS NULL, module, rooted || '.' || name),
                3, 'class', nearby,
                4, 'module', nearby || '.' || name) AS (rank, kind, module)""",
        )
        return join_overlapping(
            candidates.filter("module IS NOT NULL"), importable, [*ERA_KEY, "module"]
        ).withColumns(
            {
                "valid": F.expr(
                    "kind = 'module' OR array_contains(class_names, name) IS TRUE"
                ),
                "target": F.expr(
                    "concat_ws('.', found, if(kind = 'class', name, null))"
                ),
                "offered": F.array_intersect("wanted", "class_names"),
            }
        )

    def _bindings(self, matches: DataFrame) -> DataFrame:
        """Split version intervals wherever their ``bindings`` change. Bindings are ordered latest first.

        If several files share a module name, the first by path is used. Each import takes its first valid candidate.
        """
        fields = [
            "rank",
            "found",
            "valid",
            "position",
            "alias",
            "kind",
            "target",
            "offered",
            *INTERVAL_COLUMNS,
        ]
        match_struct = F.struct(F.expr("-position AS age"), *fields)
        return (
            attach_interval_items(
                self._history.versions, matches.withColumn("hits", match_struct), "hits"
            )
            .withColumn(
                "readings",
                F.expr(
                    f"filter({_deduplicate_imports_sql('hits', 'position', 'rank')}, hit -> hit.valid)"
                ),
            )
            .withColumn(
                "bindings", F.expr(_deduplicate_imports_sql("readings", "position"))
            )
            .select(*_VERSION_INTERVAL_COLUMNS, "bindings")
            .transform(evaluated_once, "bindings")
        )

    def import_bindings(self) -> DataFrame:
        """Return the final binding of each import alias to a class or module in the same snapshot."""
        bindings = self._bindings(self._import_hits()).select(
            *_VERSION_INTERVAL_COLUMNS, F.inline("bindings")
        )
        latest_bindings = bindings.groupBy(
            *_VERSION_INTERVAL_COLUMNS, "alias", "kind"
        ).agg(F.max_by("target", "position").alias("target"))
        return self.timeline.in_snapshots(
            latest_bindings, "file_path", "alias", "kind", "target"
        )

    @cached_property
    def scopes(self) -> DataFrame:
        """Per-version maps from ``names`` to resolved classes and from top-level ``functions`` to return classes.

        A name resolves to an import first, then a class in the same file, then a uniquely named class in the snapshot.
        The last two are modelled as implicit bindings that precede all imports.
        """
        local_classes = self._class_keys().selectExpr(
            *_VERSION_INTERVAL_COLUMNS, "-1 AS position", "simple_name", "class_name"
        )
        external_names = self._history.in_versions(
            "-2 AS position",
            "explode(array_except(expressions, index.simple_name)) AS simple_name",
        )
        unique_matches = join_overlapping(
            external_names,
            find_exclusive_intervals(
                self._class_keys(), _ERA_NAME_KEY, "class_name", "definitions"
            ),
            _ERA_NAME_KEY,
        )
        implicit_bindings = local_classes.unionByName(unique_matches).selectExpr(
            *_VERSION_INTERVAL_COLUMNS,
            "position",
            "simple_name AS alias",
            "'class' AS kind",
            "class_name AS target",
            "true AS valid",
        )
        files = self._bindings(
            union_all([self._import_hits(), implicit_bindings])
        ).join(self.parsed, LANE_KEY)
        names_sql = f"transform(expressions, text -> struct(text AS name, {_resolve_class_sql('text', 'size(imports)')} AS class))"
        functions_sql = f"transform(functions, f -> struct(f.name, {_resolve_class_sql('f.returns', 'f.imports_above')} AS class))"
        scopes = files.selectExpr(
            *_VERSION_INTERVAL_COLUMNS,
            f"map_filter(map_from_entries({names_sql}), (name, class) -> class IS NOT NULL) AS names",
            f"{_last_resolved_map_sql(functions_sql)} AS functions",
        )
        return materialize_bucketed(scopes, LANE_KEY)

    def classes(self) -> DataFrame:
        """Return each class key's ``method_names``, resolved ``bases`` and ``returns`` map (method to return class)."""
        returns_sql = "transform(returns, method -> struct(method.name, names[method.expression] AS class))"
        return self.scopes.join(
            self.parsed.select(*LANE_KEY, F.inline("index")), LANE_KEY
        ).selectExpr(
            *_VERSION_INTERVAL_COLUMNS,
            "file_path || '.' || simple_name AS class_name",
            "method_names",
            "array_distinct(array_compact(transform(bases, base -> names[base]))) AS bases",
            f"{_last_resolved_map_sql(returns_sql)} AS returns",
        )

    def base_classes(self) -> DataFrame:
        """Return the inheritance edges that resolve within their snapshot."""
        edges = self.classes().withColumn("base_class", F.explode("bases"))
        return self.timeline.in_snapshots(edges, "class_name", "base_class")

    def inherited_methods(self) -> DataFrame:
        """Return the nearest defining class of each declared or inherited method, breaking ties by class name."""
        requests = self.classes().selectExpr(
            *VERSION_KEY,
            "array(struct(class_name, string(null) AS method, class_name AS at, 0 AS depth, first, last)) AS lookups",
            "cast(array() AS array<struct<origin: string, method: string>>) AS sequels",
        )
        lookup_results = resolve_inherited_methods(self.classes(), requests).select(
            "repo", F.inline("answers")
        )
        return (
            self.timeline.in_snapshots(
                lookup_results, "class_name", "method", "owner_class", "depth"
            )
            .groupBy(
                "commit_hash",
                "repo",
                "class_name",
                F.col("method").alias("method_simple_name"),
            )
            .agg(F.min(F.struct("depth", "owner_class")).alias("nearest"))
            .select(
                *SNAPSHOT_KEYS,
                "class_name",
                "method_simple_name",
                "nearest.owner_class",
                "nearest.depth",
            )
        )

    def annotation_types(self) -> DataFrame:
        """Return the parameter and return annotations that resolve to a class in the same snapshot."""
        parameter_annotations = (
            get_measured_classes(self.parsed, LANE_KEY)
            .selectExpr(*LANE_KEY, "class_simple_name", "explode(methods) AS method")
            .selectExpr(
                *LANE_KEY,
                "class_simple_name || '.' || method.name AS owner",
                "inline(method.annotations)",
            )
        )
        validity_columns = ["repo", *INTERVAL_COLUMNS]
        parameters = self.scopes.join(parameter_annotations, LANE_KEY).selectExpr(
            *validity_columns,
            "'parameter'",
            "file_path || '.' || owner",
            "name",
            "names[expression]",
        )
        methods = self.classes().select("*", F.explode("returns"))
        functions = self.scopes.select("*", F.explode("functions"))
        annotation_dfs = [
            parameters,
            methods.selectExpr(
                *validity_columns,
                "'method_return'",
                "class_name || '.' || key",
                "''",
                "value",
            ),
            functions.selectExpr(
                *validity_columns,
                "'function_return'",
                "file_path || '.' || key",
                "''",
                "value",
            ),
        ]
        columns = ["kind", "owner", "parameter_name", "annotated_class"]
        resolved = union_all(
            df.toDF(*validity_columns, *columns) for df in annotation_dfs
        ).filter("annotated_class IS NOT NULL")
        return self.timeline.in_snapshots(resolved, *columns).distinct()


def _deduplicate_imports_sql(matches_sql: str, *key_fields: str) -> str:
    """Build SQL that drops consecutive duplicates by ``key_fields`` from sorted matches, keeping implicit bindings."""
    is_duplicate_sql = " AND ".join(
        f"item.{field} <=> get({matches_sql}, index - 1).{field}"
        for field in key_fields
    )
    return f"filter({matches_sql}, (item, index) -> item.rank IS NULL OR NOT ({is_duplicate_sql}))"


def _resolve_class_sql(expression: str, position_limit: str) -> str:
    """Build SQL that resolves ``X`` or ``module.X`` to a class using the ``bindings`` before ``position_limit``."""
    alias = f"split_part({expression}, '.', 1)"
    member = f"split_part({expression}, '.', 2)"
    predicate = f"b.alias = {alias} AND b.position < {position_limit} AND b.kind = if({member} = '', 'class', 'module')"
    target = f"""CASE WHEN b.kind = 'class' THEN b.target
        WHEN array_contains(b.offered, {member}) THEN b.target || '.' || {member} END"""
    return f"get(transform(filter(bindings, b -> startswith({expression}, b.alias) AND {predicate}), b -> {target}), 0)"


def _last_resolved_map_sql(definitions_sql: str) -> str:
    """Build SQL that maps each ``name`` in the definitions to its last non-null ``class``."""
    deduplicated_sql = "filter(found, (item, index) -> array_position(found.name, item.name) = index + 1)"
    resolved_sql = f"reverse(filter({definitions_sql}, item -> item.class IS NOT NULL))"
    return f"transform(array({resolved_sql}), found -> map_from_entries({deduplicated_sql}))[0]"
