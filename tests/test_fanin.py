"""Tests that fan-in and coupling track changes across history, with per-snapshot expansion deferred to the last step."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from tests.support import assert_rows, trees
from treering.analysis import calls
from treering.analysis.braces.targets import build_source_classes
from treering.analysis.variants import ClassTable
from treering.workspace import materialize

STEPS = range(70)


@pytest.fixture(scope="module")
def resolved(spark) -> tuple[ClassTable, DataFrame]:
    """Return classes and resolved calls for more than one bitmap page of snapshots.

    B is absent from every second snapshot, C from every third, and their call target A from every fifth.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    class_specs = {
        "A": (5, "void hit() { }"),
        "B": (2, "void b() { x.hit(); }"),
        "C": (3, "void c() { x.hit(); }"),
    }
    snapshots = {
        f"{step:02}": {"D.java": "class D { }"}
        | {
            f"{name}.java": f"class {name} {{ {body} }}"
            for name, (period, body) in class_specs.items()
            if step % period
        }
        for step in STEPS
    }
    classes = build_source_classes(*trees(session, snapshots))
    return classes, materialize(calls.get_resolved_calls(classes))


def _expected_fanin_of_a() -> list[tuple[str, int]]:
    return [
        (f"{step:02}", bool(step % 2) + bool(step % 3)) for step in STEPS if step % 5
    ]


def _is_shuffled_by_snapshot(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(
        re.search(r"Exchange hashpartitioning\(.*commit_hash", capsys.readouterr().out)
    )


def test_method_fanin_is_computed_before_snapshot_expansion(resolved, capsys):
    methods_df = calls.method_metrics(*resolved)
    assert_rows(
        methods_df.filter("file_path = 'A.java'").select("commit_hash", "fanin"),
        _expected_fanin_of_a(),
    )
    assert not _is_shuffled_by_snapshot(methods_df, capsys)


def test_class_fanin_and_coupling_are_computed_before_snapshot_expansion(
    resolved, capsys
):
    classes_df = calls.class_metrics(*resolved)
    assert_rows(
        classes_df.filter("file_path = 'A.java'").select("commit_hash", "fanin"),
        _expected_fanin_of_a(),
    )
    expected_coupling = [
        (f"{step:02}", int(step % 5 > 0)) for step in STEPS if step % 2
    ]
    assert_rows(
        classes_df.filter("file_path = 'B.java'").select("commit_hash", "cbo"),
        expected_coupling,
    )
    assert not _is_shuffled_by_snapshot(classes_df, capsys)
