"""Tests for physical plan properties that determine whether a job scales."""

from __future__ import annotations

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import trees
from treering.analysis.braces import facts
from treering.analysis.braces.facts import method_facts
from treering.analysis.braces.targets import call_targets
from treering.analysis.files import file_metrics
from treering.operators.joins import join_aggregated
from treering.reports.runs import filter_latest_execution
from treering.sources.tables import read_table


@pytest.fixture
def plan_of(capsys) -> Callable[[DataFrame], str]:
    def get_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture(scope="module")
def cluster(spark) -> SparkSession:
    """Return a session configured to plan small tables as if they were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    return session


def _make_skewed_entries(session: SparkSession) -> DataFrame:
    return session.range(60_000, numPartitions=8).selectExpr(
        "'r' AS repo",
        "md5(string(id)) AS commit_hash",
        "'a.py' AS file_path",
        "string(sign(id % 3) * id) AS blob_id",
    )


def test_file_metrics_uses_skew_join_for_hot_blob(cluster, plan_of):
    blobs = cluster.range(100).selectExpr(
        "'r' AS repo", "string(double(id)) AS blob_id", "binary(hex(id)) AS content"
    )
    metrics = file_metrics(_make_skewed_entries(cluster), blobs)
    metrics.toArrow()
    assert "skew=true" in plan_of(metrics)


def test_join_aggregated_uses_skew_join_for_hot_key(cluster, plan_of):
    entries = _make_skewed_entries(cluster)
    joined_df = join_aggregated(
        entries, entries.groupBy("blob_id").count(), ["blob_id"]
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("per_method", [method_facts, call_targets])
def test_large_class_in_many_snapshots_is_distributed_across_partitions(
    spark, per_method
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    entries = session.range(8000).selectExpr(
        "'r' repo", "string(id) commit_hash", "'A.java' file_path", "'b' blob_id"
    )
    source = (
        "class A {" + "".join(f"void m{index}() {{ }}" for index in range(20)) + "}"
    )
    blobs = session.sql(f"SELECT 'r' repo, 'b' blob_id, binary('{source}') content")
    partition_counts = (
        per_method(entries, blobs, ["java"])
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == 8000 * 20 and max(sizes) < sum(sizes) / 2
