"""Tests for writing, overwriting and reading back tables, documents and working trees."""

from __future__ import annotations

import gzip
import json
import shutil
from pathlib import Path

import pytest

from tests.odd_lake import make_stored_row
from tests.support import assert_rows, rows, table, trees
from treering.concurrency import run_concurrently
from treering.functions.paths import partition_path_column
from treering.generations import GenerationStore
from treering.sinks.branch_table import BranchTable
from treering.sinks.class_history import ClassHistory
from treering.sources import working_trees
from treering.workspace import Workspace, materialize, scratch_scope


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


@pytest.mark.parametrize("path", ["..", "../kept", "a/../../kept", "", "."])
def test_remove_rejects_paths_not_inside_workspace(spark, tmp_path, path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(ValueError, match="not inside"):
        Workspace(spark, "lake", str(tmp_path)).remove(path)
    assert len(list(tmp_path.iterdir())) == 2


def test_scratch_scope_deletes_its_tables_unless_retained(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(1))
    with scratch_scope() as retained:
        temp_df, result_df = run_concurrently(
            spark, lambda: materialize(outer_df), lambda: materialize(outer_df)
        )
        retained.append(result_df)
    assert [exists_on_disk(df) for df in (outer_df, temp_df, result_df)] == [
        True,
        False,
        True,
    ]


def test_only_complete_generations_become_current_and_all_are_retained(spark, tmp_path):
    assert GenerationStore(spark, str(tmp_path), "out").current() is None
    for _ in range(11):
        with GenerationStore(spark, str(tmp_path), "out").writing() as generation:
            pass
        assert GenerationStore(spark, str(tmp_path), "out").current() == generation.path
    with pytest.raises(ZeroDivisionError), GenerationStore(
        spark, str(tmp_path), "out"
    ).writing():
        raise ZeroDivisionError
    assert GenerationStore(spark, str(tmp_path), "out").current() == generation.path
    assert len(list(tmp_path.glob("out_*"))) == 12


def test_partition_paths_match_spark_output(spark, tmp_path):
    values = [
        None,
        "",
        *("".join(map(chr, range(start, start + 32))) for start in (1, 33, 65, 96)),
    ]
    df = spark.createDataFrame(
        [(value, 1) for value in values], "key string, value int"
    )
    df.write.parquet(f"{tmp_path}/table", partitionBy="key")
    partition_dirs = [(folder.name,) for folder in tmp_path.glob("table/key=*")]
    assert_rows(df.select(partition_path_column(["key"])).distinct(), partition_dirs)


@pytest.mark.parametrize(("same_writer", "stale_folders"), [(True, 0), (False, 1)])
def test_overwriting_branch_leaves_other_branch_files_unchanged(
    spark, tmp_path, same_writer, stale_folders
):
    old_records = [
        make_stored_row("file_metrics", "old", "c1"),
        make_stored_row("file_metrics", "old", "c1", branch="other"),
    ]
    first_writer = BranchTable(spark, str(tmp_path), "file_metrics")
    first_writer.publish(table(spark, "stored_file_metrics", old_records))
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("**/branch=other/*")
    }

    writer = (
        first_writer
        if same_writer
        else BranchTable(spark, str(tmp_path), "file_metrics")
    )
    for _ in range(2):
        writer.publish(
            table(
                spark,
                "stored_file_metrics",
                [make_stored_row("file_metrics", "new", "c2")],
            )
        )
    assert rows(first_writer.read().select("branch", "execution_id")) == [
        ("feature/1.10", "new"),
        ("other", "old"),
    ]
    assert len(list(tmp_path.glob("**/branch=feature*"))) == 1 + stale_folders
    assert original_mtimes and original_mtimes == {
        file: file.stat().st_mtime_ns for file in tmp_path.glob("**/branch=other/*")
    }


@pytest.mark.parametrize("arrivals", [[None, "a", "b"], ["b", None, "a", None]])
def test_class_history_is_independent_of_arrival_order(spark, tmp_path, arrivals):
    runs = {
        None: [("c1", "Gone"), ("c2", "Old")],
        "a": [("c1", "Gone")],
        "b": [("c1", "New"), ("c1", "New")],
    }
    history = ClassHistory(spark, str(tmp_path / "history"))
    for run in arrivals:
        records = [
            make_stored_row("class_metrics", run, commit, class_name=name)
            for commit, name in runs[run]
        ]
        history.merge(table(spark, "stored_class_metrics", records))
    expected = [("b", "c1", "New", 3), ("b", "c1", "New", 3), (None, "c2", "Old", 1)]
    assert_rows(
        history.read().select("execution_id", "commit_hash", "class_name", "runs_seen"),
        expected,
    )


def test_working_trees_round_trip_across_listings_and_stay_within_root(spark, tmp_path):
    valid_files = {
        "a/b/c/.d": b"",
        "a/_e f=ü%41.gz": b"\xff",
        "mirror.git/x": b"x",
        "[g]*": b"g",
    }
    invalid_files = {
        "../../../escaped": b"x",
        "/absolute": b"x",
        "a/.git/HEAD": b"x",
        "n" * 300: b"x",
    }
    root = Workspace(spark, "checkouts", str(tmp_path))
    rejected_df = working_trees.check_out(
        *trees(spark, {"..": valid_files | invalid_files, "a/b": valid_files}), root
    )
    assert_rows(
        rejected_df.select("file_path"),
        [(path,) for path in invalid_files if ".git" not in path],
    )
    entries, blobs = working_trees.to_lake_tables(
        working_trees.scan(spark, root.path, listing_budget=1)
    )
    actual_df = entries.join(blobs, ["repo", "blob_id"]).select(
        "commit_hash", "file_path", "content"
    )
    assert_rows(
        actual_df,
        [(commit, *file) for commit in ("..", "a/b") for file in valid_files.items()],
    )
    assert list(tmp_path.iterdir()) == [tmp_path / root.name]


def test_repo_filter_prunes_other_repos_without_affecting_later_scans(
    spark, tmp_path, monkeypatch
):
    for repo in ("a+b", "other"):
        (tmp_path / f"repo={repo}/commit=c").mkdir(parents=True)
        (tmp_path / f"repo={repo}/commit=c/_empty").touch()
    files = working_trees.scan(spark, str(tmp_path))
    assert rows(files.filter("repo = 'a b'")) == [("a b", "c", "_empty", b"")]
    assert rows(files.select("repo")) == [("a b",), ("other",)]
    assert working_trees.scan(spark, str(tmp_path), repos=["a b", "c"]).count() == 1

    reader = working_trees.TreeReader(f"file:{tmp_path}", 1000, 1, [["a b"], None])
    listed_folders = []
    original_entries = reader._entries
    monkeypatch.setattr(
        reader,
        "_entries",
        lambda folder: listed_folders.append(folder) or original_entries(folder),
    )
    assert [
        batch.num_rows for split in reader.partitions() for batch in reader.read(split)
    ] == [1]
    assert listed_folders == ["", "repo=a+b", "repo=a+b/commit=c"]


def test_working_trees_are_partitioned_by_size(tmp_path):
    (checkout := tmp_path / "repo=r/commit=c").mkdir(parents=True)
    for index in range(130):
        (checkout / str(index)).write_bytes(bytes(2**20 if index < 2 else 0))
    splits = [
        split.value
        for split in working_trees.TreeReader(f"file:{tmp_path}", 1000, 4).partitions()
    ]
    assert sum(map(len, splits)) == 130 and [
        len(split) for split in splits if any(size for _, size in split)
    ] == [1, 1]
