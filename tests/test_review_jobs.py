"""Example-based tests for draft metrics, package stability and version history. The malformed sources are synthetic."""

from __future__ import annotations

import pytest

from tests.support import assert_rows, table, build_tree_records, write_lake
from treering.generations import GenerationStore
from treering.history.queries import file_version_history
from treering.history.versions import VersionHistory
from treering.plans.drafts import DRAFTS_LABEL, measure_drafts


def test_unparseable_files_report_size_but_no_classes(spark, tmp_path):
    files = {
        "a.java": (
            b"class A { void m() { if (a) f (1); } void m(int a) { } }\nclass B { }",
            "parsed",
            2,
            2,
            2,
            3,
            1,
        ),
        "b.java": (
            b"class C {\nvoid m() { foo()\nbar(); } }",
            "invalid",
            3,
            0,
            0,
            0,
            0,
        ),
        "a.py": (b"class P:\n def m(self): f()", "parsed", 2, 1, 1, 1, 1),
        "b.py": (b"class Q:\n def m(self) pass", "invalid", 2, 0, 0, 0, 0),
        "c.py": (b"class R: '\xff'", "invalid", 1, 0, 0, 0, 0),
        "none.go": (None, "parsed", 0, 0, 0, 0, 0),
        "notes.txt": (b"class {", "file_only", 1, 0, 0, 0, 0),
    }
    drafts = [
        {"file_path": path, "content": file[0]} for path, file in files.items()
    ] + [{"file_path": ".git/a.py"}]
    records = [{"repo": "r", "commit_hash": "c", **draft} for draft in drafts * 2]
    review_df = measure_drafts(table(spark, "draft_files", records), str(tmp_path))
    metrics_df = review_df.drop("repo", "commit_hash", "language", "complexity_signal")
    assert_rows(metrics_df, [(path, *file[1:]) for path, file in files.items()])

    def read_output(name: str, *columns: str):
        folder = GenerationStore(spark, str(tmp_path), DRAFTS_LABEL).current()
        return spark.read.parquet(f"{folder}/{name}").select(*columns)

    assert_rows(read_output("file_metrics", "file_path"), [(path,) for path in files])
    assert_rows(
        read_output("class_metrics", "class_name"),
        [("a.java.A",), ("a.java.B",), ("a.py.P",)],
    )
    assert_rows(
        read_output(
            "quarantine/files", "commit_hash", "file_path", "problem", "problem_line"
        ),
        [
            ("c", "b.java", "missing_separator", 3),
            ("c", "b.py", "syntax_error", None),
            ("c", "c.py", "bad_encoding", None),
        ],
    )


def test_version_history_supports_point_in_time_lookup(spark, tmp_path):
    snapshots = {f"c{n}": {"kept.txt": "k"} for n in range(1, 1101)}
    for commit, text in {
        "c1": "a",
        "c2": "b\nb",
        "c3": "a",
        "c5": "a",
        "c6": "a",
    }.items():
        snapshots[commit] |= {"f.txt": text}
    commit_log = [
        {"repo": "repo", "branch": "main", "commit_hash": c, "log_position": 2 * n}
        for n, c in enumerate(snapshots)
    ]
    folder = write_lake(
        tmp_path / "lake", git_commits=commit_log * 2, **build_tree_records(snapshots)
    )
    root = str(tmp_path / "out")
    expected_versions = [
        (1, 1, "modified"),
        (2, 2, "modified"),
        (3, 3, "removed"),
        (5, 6, "removed"),
    ]
    assert_rows(
        file_version_history(spark, folder, root).select(
            "file_path", "from_index", "to_index", "end_reason"
        ),
        [
            ("kept.txt", 1, 1100, "current"),
            *(("f.txt", *version) for version in expected_versions),
        ],
    )
    history = VersionHistory(spark, root)
    assert_rows(
        history.files_as_of("repo", "main", "c2").select("file_path", "loc"),
        [("f.txt", 2), ("kept.txt", 1)],
    )
    assert_rows(
        history.files_as_of("repo", "main", "c4").select("file_path"), [("kept.txt",)]
    )
    with pytest.raises(LookupError):
        history.files_as_of("repo", "other", "c2")
