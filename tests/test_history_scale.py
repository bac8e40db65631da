"""Tests for shuffle and storage volume with long histories, deep inheritance or highly selective queries."""

from __future__ import annotations

import re
from hashlib import sha1

import pytest
from pyspark.sql import SparkSession

from tests.support import footprint, rows, build_tree_records, trees, write_lake
from treering.analysis.braces.queries import go_method_facts
from treering.analysis.braces.targets import build_source_classes
from treering.analysis.files import file_metrics, filter_trees_by_snapshots
from treering.analysis.python import inheritance
from treering.analysis.timeline import SourceHistory
from treering.sources.tables import read_trees


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_filtered_out_content_is_not_shuffled(cluster, tmp_path):
    def generate_blob(seed: int) -> bytes:
        return b"".join(sha1(b"%d %d" % (seed, chunk)).digest() for chunk in range(200))

    snapshots = {
        str(commit): {f"{n}.bin": generate_blob(10 * commit + n) for n in range(10)}
        for commit in range(100)
    }
    snapshots["7"]["a.go"] = "func (a A) M() { f() }"
    lake_dir = write_lake(tmp_path, **build_tree_records(snapshots))
    total_bytes = 1000 * len(generate_blob(0))
    filtered_trees = filter_trees_by_snapshots(
        *read_trees(cluster, lake_dir),
        cluster.sql("SELECT 'repo' repo, '7' commit_hash"),
    )
    with footprint(cluster) as usage:
        assert len(rows(file_metrics(*filtered_trees))) == 11
    assert 0 < usage.shuffled_bytes < total_bytes * 0.005
    with footprint(cluster) as usage:
        assert len(rows(go_method_facts(cluster, lake_dir))) == 1
    assert usage.shuffled_bytes < len(generate_blob(0))


def test_skewed_blob_is_distributed_across_buckets(spark):
    entries_df = spark.range(450_000).selectExpr(
        "'r' repo",
        "string(id % 90) commit_hash",
        "id DIV 90 || '.py' file_path",
        "'b' blob_id",
    )
    history = SourceHistory.of(
        entries_df,
        None,
        ["python"],
        lambda: spark.sql("SELECT 'r' repo, 'b' blob_id, 'python' language"),
    )
    bucket_sizes = [
        size for _, size in history.in_versions().groupBy("lane").count().collect()
    ]
    assert sum(bucket_sizes) == 5000 and max(bucket_sizes) < 1200
