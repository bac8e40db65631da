"""Versioned output directories with atomic commits.

A job writes to a new directory under its root, called a *generation*, then commits it by adding a marker file. Readers
use the latest marker. This lets any process rerun against the same root: a failed run leaves the current output
unchanged, and readers never see partial results. Superseded generations stay on disk until an operator expires them.
Each root supports only one writer at a time.

Markers are stored as ``_<label>/0000000001`` and so on. Each contains a JSON array with the name of its generation.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from treering.workspace import (
    Workspace,
    qualify_path,
    exists,
    list_names,
    move,
    read_file,
    write_file,
)

MARKER_NAME_FORMAT = "{:010}"


class MarkerLog:
    """Append-only log of marker files numbered from 1, each containing a list of names.

    The latest marker is found by binary search to avoid a directory listing.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder

    def count(self) -> int:
        """Return the number of markers."""
        upper_bound = 1
        while exists(self._spark, self._path(upper_bound)):
            upper_bound *= 2
        candidates = range(upper_bound // 2 + 1, upper_bound)
        return upper_bound // 2 + bisect_left(
            candidates, True, key=lambda n: not exists(self._spark, self._path(n))
        )

    def last(self) -> list:
        """Return the names in the latest marker, or an empty list if there are no markers."""
        return (
            json.loads(read_file(self._spark, self._path(count)))
            if (count := self.count())
            else []
        )

    def add(self, names: Sequence) -> None:
        """Append a marker atomically."""
        temp_path = f"{self._folder}/draft_{uuid4().hex}"
        write_file(self._spark, temp_path, json.dumps(names).encode())
        move(self._spark, temp_path, self._path(self.count() + 1))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{MARKER_NAME_FORMAT.format(number)}"


def parse_generation_names(label: str, names: Iterable[str]) -> list[tuple[int, str]]:
    """Return ``(number, name)`` for each generation name that matches ``label``, oldest first."""
    matches = filter(
        None, (re.fullmatch(rf"{label}_(\d+)_[0-9a-f]{{32}}", name) for name in names)
    )
    return sorted((int(match[1]), match[0]) for match in matches)


class GenerationStore:
    """Stores the generations of one output under a root as ``<label>_<number>_<id>``, with markers in ``_<label>``."""

    def __init__(self, spark: SparkSession, root: str, label: str) -> None:
        self.root = qualify_path(spark, root)
        self._spark = spark
        self._label = label
        self._markers = MarkerLog(spark, f"{root}/_{label}")

    def count(self) -> int:
        """Return the number of committed generations."""
        return self._markers.count()

    def current(self) -> str | None:
        """Return the path of the latest committed generation, or None if there is none."""
        return next((f"{self.root}/{name}" for name in self._markers.last()), None)

    def superseded(self) -> list[str]:
        """Return the paths of generations older than the current one, including uncommitted ones."""
        current = self.count()
        names = list_names(self._spark, f"{self.root}/{self._label}_*")
        return [
            f"{self.root}/{name}"
            for number, name in parse_generation_names(self._label, names)
            if number < current
        ]

    @contextmanager
    def writing(self) -> Iterator[Workspace]:
        """Yield a new generation and commit it if the block exits without an exception."""
        generation = Workspace(
            self._spark, f"{self._label}_{self._markers.count() + 1:06}", self.root
        )
        yield generation
        self._markers.add([generation.name])
