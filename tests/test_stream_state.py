"""Tests for the interval join and timers: when they emit, what they retract, and which reads they skip."""

from __future__ import annotations

import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from tests.support import build_arrow_table, assert_rows, rows
from treering.sources import landing
from treering.sources.tables import stream_table
from treering.streaming.change_log import ChangeLog
from treering.streaming.metrics import ingest_waves

SECONDS_PER_HOUR = 3600


@pytest.fixture
def follow(spark, tmp_path, monkeypatch):
    """Provide a function that writes a wave and restarts a monitor to process it.

    The function returns the change log, its new changes, and whether history was read.
    """
    session = spark.newSession()
    repair_calls = []
    seen = set()
    original_repair = ChangeLog._repaired
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        ChangeLog,
        "_repaired",
        lambda *args: repair_calls.append(1) or original_repair(*args),
    )
    (tmp_path / "progress_log.parquet").mkdir()

    def process_wave(monitor, *lines: dict) -> tuple[ChangeLog, list[tuple], bool]:
        pq.write_table(
            build_arrow_table("progress_log", lines),
            tmp_path / f"progress_log.parquet/{lines[0]['line_id']}.parquet",
        )
        repair_calls.clear()
        change_log = monitor(
            stream_table(session, str(tmp_path), "progress_log"),
            str(tmp_path / "state"),
        ).catch_up()
        new_changes = [row for row in rows(change_log.changes()) if row[-1] not in seen]
        seen.update(row[-1] for row in new_changes)
        return (
            change_log,
            sorted((row[0], row[-2]) for row in new_changes),
            bool(repair_calls),
        )

    return process_wave


def test_trigger_lists_only_new_waves_and_skips_uncommitted_waves(spark, tmp_path):
    root = str(tmp_path / "landing")
    reader = landing.WaveReader(f"file:{tmp_path}/landing")

    def write_wave(wmc: int, commit: bool = True) -> None:
        with landing.create_wave(spark, root) as wave:
            (tmp_path / "landing" / wave.name / "a.json").write_text(
                f'{{"class_metrics": [{{"wmc": {wmc}}}]}}\n\n' * 2
            )
            assert commit

    for index in range(20):
        write_wave(index)
        assert [
            len(split.value)
            for split in reader.partitions({"waves": index}, reader.latestOffset())
        ] == [1]
        if index == 4:
            assert ingest_waves(spark, root, str(tmp_path)).count() == 10
            with pytest.raises(AssertionError):
                write_wave(-1, commit=False)
    for _ in range(2):
        assert_rows(
            ingest_waves(spark, root, str(tmp_path)).select("wmc"),
            [(index,) for index in range(20)] * 2,
        )


def test_wave_data_source_unpickles_without_package_installed(spark, tmp_path):
    landing.stream_lines(spark, str(tmp_path))
    script = "import pickle, sys; sys.modules['treering'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(landing.WaveDataSource),
        check=True,
        timeout=120,
    )
