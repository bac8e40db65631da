"""Tests that parsing skips unnecessary work and still matches a naive search. All sources are synthetic."""

from __future__ import annotations

import ast
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, rows, build_tree_records, write_lake
from treering.analysis.braces import outline
from treering.analysis.braces.layouts import LAYOUTS
from treering.analysis.files import get_sources_by_language
from treering.analysis.python import syntax
from treering.functions import paths, per_row
from treering.sources.tables import read_trees

FILLER_TOKENS = "class interface struct record impl unsafe extends return new where A b subclass = => , : . @ ; {} () []"


@pytest.mark.parametrize(
    ("inner", "names", "searches"),
    [("if a { b(); }", ["m"], 1), ("fn nested() { }", ["m", "nested"], 3)],
)
def test_searches_inner_blocks_only_when_methods_are_missing(
    monkeypatch, inner, names, searches
):
    spans = []
    original_methods = outline._MaskedSource.methods
    monkeypatch.setattr(
        outline._MaskedSource,
        "methods",
        lambda source, *span: spans.append(span) or original_methods(source, *span),
    )
    [parsed_class] = outline.outline(f"impl A {{ fn m(&self) {{ {inner} }} }}", "rust")[
        "classes"
    ]
    assert [method["name"] for method in parsed_class["methods"]] == names and len(
        spans
    ) == searches


@pytest.mark.parametrize("language", ["java", "csharp", "typescript", "rust"])
def test_prefiltered_search_matches_full_regex_scan(language):
    rng, layout = random.Random(1), LAYOUTS[language]
    searches = [
        (layout.classes, layout.class_cue),
        (layout.inner_blocks, layout.inner_cue),
    ]
    for _ in range(500):
        text = "".join(
            token + rng.choice(["", " ", " ", "\n" * 12])
            for token in rng.choices(FILLER_TOKENS.split(), k=30)
        )
        source = outline._MaskedSource(text, language)
        for pattern, prefilter in searches[: 1 + bool(layout.inner_blocks)]:
            actual_spans = [
                match.span()
                for match in source.matches(pattern, prefilter, 0, len(text))
            ]
            assert actual_spans == [
                match.span() for match in re.finditer(pattern, source.code)
            ]


def test_collects_only_relevant_ast_nodes_from_python_method():
    [method] = ast.parse(
        "def m(self):\n if a.b < 1: return [-c + 2, f(g(), k=self.x.y)]"
    ).body
    assert [type(node) for node in syntax._collect_nodes_preorder(method)] == [
        ast.If,
        ast.Call,
        ast.Call,
        ast.Attribute,
    ]


def test_as_objects_matches_to_pylist():
    list_type = pa.list_(pa.list_(pa.string()))
    map_type = pa.map_(pa.string(), pa.string())
    struct_type = pa.struct(
        {
            "number": pa.int64(),
            "names": list_type,
            "known": map_type,
            "flag": pa.bool_(),
        }
    )
    column = pa.array(
        [
            (2**62 + 1, [["é", None], None, []], [("a", None)], True),
            None,
            (None,) * 4,
            (0, [["b"]], [], False),
        ],
        struct_type,
    )
    for start in range(5):
        for end in range(start, 5):
            assert (
                per_row.as_objects(column[start:end]) == column[start:end].to_pylist()
            )


@pytest.mark.parametrize(
    "languages", [["python"], ["javascript", "c"], ["other", "go"], []]
)
def test_has_language_filters_by_file_extension(spark, languages):
    names = [
        "a.py",
        ".py",
        "py",
        "a.PY",
        "a.py/b",
        "a.pyc",
        "a.b.jsx",
        "a.cc",
        "a.c",
        "a.go",
        "",
        None,
    ]
    files = spark.createDataFrame([(name,) for name in names], "path string")
    path = F.col("path")
    expected = [
        (name,)
        for name, language in rows(files.select(path, paths.language_of(path)))
        if language in languages
    ]
    assert_rows(files.filter(paths.has_language(path, languages)), expected)


def test_fetching_sources_does_not_rescan_tree_entries(spark, tmp_path):
    lake = write_lake(
        tmp_path,
        **build_tree_records({"c": {"a.py": "pass", "b.py": "pass", "c.md": "text"}}),
    )
    sources = get_sources_by_language(*read_trees(spark, lake), ["python"])
    assert_rows(sources.select("language", "content"), [("python", b"pass")])
    assert not [file for file in sources.inputFiles() if "tree_entries" in file]
