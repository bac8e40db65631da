"""Tests for the published layout that external readers see and for which folders can be expired."""

from __future__ import annotations

import json
from pathlib import Path

from tests.odd_lake import make_stored_row
from tests.support import assert_rows, rows, table
from treering.cli import main
from treering.plans.promotion import PromotedRuns
from treering.schemas import RESULT_SCHEMAS, SUMMARY_MEASURES
from treering.sinks.branch_table import BranchTable


def test_only_newer_valid_run_updates_current_pointer(spark, tmp_path, capsys):
    def publish(*runs: tuple[str | None, bool]) -> Path:
        """Publish single-commit runs with a new instance, then resolve the CURRENT pointer without the library."""
        records = {name: [] for name in RESULT_SCHEMAS}
        for run, is_complete in runs:
            keys = {"repo": "../r", "branch": "feature/x", "execution_started_at": run}
            records["commits"].append(make_stored_row("commits", run, "c1") | keys)
            records["commit_summary"] += [
                records["commits"][-1] | dict.fromkeys(SUMMARY_MEASURES, 0)
            ] * is_complete
        PromotedRuns(spark, str(tmp_path)).publish(
            {
                name: table(spark, f"stored_{name}", table_records)
                for name, table_records in records.items()
            }
        )
        return (
            tmp_path
            / (tmp_path / "current/%..%2Fr/feature%2Fx/CURRENT").read_text().strip()
        )

    first_run_dir = publish(("b", True), ("c", False))
    assert (
        json.loads((first_run_dir / "raw/%..%2Fr/c1/raw_metrics.json").read_text())[
            "execution_id"
        ]
        == "b"
    )
    assert {folder.name for folder in (first_run_dir / "processed").iterdir()} == {
        "commits",
        "commit_summary",
    }
    assert publish(("", True), (None, True), ("b", False)) == first_run_dir

    inventory = PromotedRuns(spark, str(tmp_path)).inventory().drop("repo", "branch")
    assert_rows(
        inventory,
        [
            (None, "expirable", 1, 2),
            ("", "expirable", 1, 2),
            ("b", "current", 1, 2),
            ("c", "held", 1, 1),
        ],
    )

    repaired_run_dir = publish(("c", True))
    main(
        ["current", "--root", str(tmp_path), "--repo", "../r", "--branch", "feature/x"],
        spark,
    )
    assert capsys.readouterr().out.split() == [f"file:{repaired_run_dir}"]
    main(["expirable", "--root", str(tmp_path)], spark)
    assert set(capsys.readouterr().out.split()) == {
        f"file:{run}" for run in tmp_path.glob("runs/*/*") if run != repaired_run_dir
    }
    assert first_run_dir.exists()


def test_compaction_bounds_scans_and_skips_expirable_folders(spark, tmp_path):
    branch_table = BranchTable(spark, str(tmp_path), "file_metrics", most_live=3)
    for index in range(8):
        branch_table.publish(
            table(
                spark,
                "stored_file_metrics",
                [make_stored_row("file_metrics", "e", "c1", branch=f"b{index}")],
            )
        )
    assert rows(branch_table.read().select("branch")) == [
        (f"b{index}",) for index in range(8)
    ]
    scanned = {
        Path(file).parts[-5]
        for file in branch_table.read().inputFiles()
        if "/rows/" in file
    }
    expirable = {Path(folder).name for folder in branch_table.expirable_folders()}
    assert (
        len(scanned) <= 3
        and len(expirable) == 8 - len(scanned)
        and not scanned & expirable
    )
