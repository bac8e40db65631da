"""Tests for branch divergence from the trunk branch."""

from __future__ import annotations

from tests.support import assert_rows, build_tree_records, write_lake
from treering.history.queries import branch_divergence

SIMPLE_SOURCE = "class A:\n    def m(self):\n        return 1\n"
BRANCHING_SOURCE = (
    "class A:\n    def m(self):\n        return 1 if a else 2\n    def n(self): pass\n"
)
JAVA_SOURCE = "class B { void m() { if (a && b) { } } }"


def test_divergence_is_measured_from_merge_base(spark, tmp_path):
    base_files = {
        "a.py": SIMPLE_SOURCE,
        "B.java": JAVA_SOURCE,
        "both.md": "0",
        "alike.md": "0",
        "gone.md": "1\n2",
    }
    snapshots = {
        "base": base_files,
        "trunk": base_files
        | {"both.md": "theirs", "alike.md": "1", "gone.md": "edited", "new.md": "x"},
        "side": {
            "a.py": BRANCHING_SOURCE,
            "C.java": JAVA_SOURCE,
            "D.java": JAVA_SOURCE,
            "both.md": "ours",
            "alike.md": "1",
            ".git/x": "x",
        },
    }
    branch_logs = {
        ("repo", "master"): ["root", "base", "trunk"],
        ("repo", "side"): ["root", "base", "step", "side"],
        ("repo", "trunk"): ["root", "base"],
        ("repo", "emptied"): ["base", "nothing"],
        ("repo", "orphan"): ["alone"],
        ("no trunk", "a"): ["root"],
        ("no trunk", "Main"): ["root"],
    }
    commits = [
        {
            "repo": repo,
            "branch": branch,
            "commit_hash": commit_hash,
            "log_position": position,
        }
        for (repo, branch), commit_hashes in branch_logs.items()
        for position, commit_hash in enumerate(commit_hashes)
    ]
    tables = {
        name: records * 2
        for name, records in {
            "git_commits": commits,
            **build_tree_records(snapshots),
        }.items()
    }
    divergence_df = branch_divergence(spark, write_lake(tmp_path, **tables))
    metric_columns = [
        "ahead",
        "behind",
        "files_changed",
        "files_conflicting",
        "loc_change",
        "cc_change",
    ]
    assert divergence_df.dtypes[2:] == [
        ("base_commit", "string"),
        *((name, "bigint") for name in metric_columns),
    ]
    assert_rows(
        divergence_df,
        [
            ("repo", "side", "base", 2, 1, 7, 2, 0, 5),
            ("repo", "trunk", "base", 0, 1, 0, 0, 0, 0),
            ("repo", "emptied", "base", 1, 2, 5, 3, -8, -4),
        ],
    )
