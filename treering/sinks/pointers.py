"""Plain-text pointer files that identify each branch's current run from a stable path.

``current/<repo>/<branch>/CURRENT`` contains one line: the run's folder, relative to the root. Names are encoded by
:func:`treering.functions.paths.folder_name`.

Every run that passes its audit also writes a file to ``claims``, next to the pointer, and the pointer is only ever set
to the latest claim. Writers re-read the claims after updating the pointer, so concurrent writers eventually converge
on the latest run.
"""

from __future__ import annotations

import json
import posixpath
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treering.functions.paths import folder_name
from treering.functions.per_row import with_row_udf_column
from treering.schemas import BRANCH_KEYS, STRING
from treering.session import repartition_by_keys
from treering.task_files import (
    files_below,
    open_root,
    read_bytes,
    run_tasks,
    write_bytes,
)

POINTER_FILE = "CURRENT"


def promote_runs(runs: DataFrame, root: str) -> None:
    """Register a claim for each branch's highest-ranked run and update the branch's pointer.

    ``rank`` is an array of nullable strings whose last element is the run's folder.
    """
    top_runs = repartition_by_keys(
        runs.groupBy(*BRANCH_KEYS).agg(F.max("rank").alias("rank")), *BRANCH_KEYS
    )
    run_tasks(
        with_row_udf_column(
            top_runs,
            "current",
            partial(_register_claim, root),
            STRING,
            _pointer_folder(),
            "rank",
        )
    )


def with_current_folder(branches: DataFrame, root: str) -> DataFrame:
    """Add a ``current`` column with the folder each branch points to, or null if the branch has no pointer."""
    return with_row_udf_column(
        repartition_by_keys(branches, *BRANCH_KEYS),
        "current",
        partial(_read_pointer, root),
        STRING,
        _pointer_folder(),
    )


def _pointer_folder() -> Column:
    return F.concat_ws("/", F.lit("current"), *map(folder_name, BRANCH_KEYS))


def _read_pointer(root: str, home: str) -> str | None:
    try:
        return read_bytes(root, f"{home}/{POINTER_FILE}").decode().strip()
    except FileNotFoundError:
        return None


def _register_claim(root: str, home: str, rank: list[str | None]) -> str:
    _replace(root, home, f"claims/{rank[-1].replace('/', '-')}.json", json.dumps(rank))
    while True:
        claims = [
            json.loads(read_bytes(root, path))
            for path in files_below(root, f"{home}/claims")
        ]
        *_, latest_folder = max(
            claims, key=lambda claim: [(part is not None, part) for part in claim]
        )
        if _read_pointer(root, home) == latest_folder:
            return latest_folder
        _replace(root, home, POINTER_FILE, f"{latest_folder}\n")


def _replace(root: str, home: str, name: str, text: str) -> None:
    """Replace a file atomically, so readers never see a partial write."""
    (filesystem, base), temp_path = open_root(root), f"{home}/.draft_{uuid4().hex}"
    write_bytes(root, temp_path, text.encode())
    filesystem.create_dir(posixpath.dirname(f"{base}/{home}/{name}"))
    filesystem.move(f"{base}/{temp_path}", f"{base}/{home}/{name}")
