"""Tests for key range filters and how they limit the history a keyed table scans."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

from treering.operators.ranges import build_range_filter
from treering.streaming.keyed_table import KeyedTable

WAVE_ROWS, KEY_ROWS = 50_000, 10
PARQUET_PAGE_ROWS = 20_000


@pytest.mark.parametrize(
    "key",
    [
        "id - 500",
        # Deliberately invalid UTF-8.
        "string(unhex(hex(id * 977)))",
        # One-minute intervals around the end of daylight saving time.
        "timestamp_micros(1730600000000001 + id * 60000000)",
    ],
)
def test_range_filter_covers_all_lookup_keys(spark, key):
    df = spark.range(1000).selectExpr("id", f"if(id = 0, null, {key}) AS key")
    keys_df = df.filter("id % 7 = 0")
    matched_ids = {
        row.id
        for row in df.filter(build_range_filter(keys_df.union(keys_df), "key", 8))
        .select("id")
        .collect()
    }
    assert set(range(7, 1000, 7)) <= matched_ids < set(range(1, 1000))


def test_range_filter_matches_nothing_for_empty_keys(spark):
    assert spark.range(9).filter(build_range_filter(spark.range(0), "id")).isEmpty()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the output row count of the first Parquet scan. The DataFrame must already have been collected."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while not node.nodeName().startswith("Scan parquet"):
        node = (
            node.plan()
            if node.nodeName().endswith("QueryStage")
            else node.children().head()
        )
    return node.metrics().apply("numOutputRows").value()


def test_history_lookup_scans_bounded_number_of_pages(spark, tmp_path):
    for wave in range(4):
        wave_df = spark.range(wave, 4 * WAVE_ROWS, 4, numPartitions=1)
        wave_df.selectExpr(
            "id", f"md5(string(id DIV {KEY_ROWS})) AS run"
        ).write.parquet(f"{tmp_path}/in", "append")
    stream = (
        spark.readStream.schema("id long, run string")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    keyed_table = KeyedTable(
        stream,
        ["run"],
        lambda df: df.distinct().groupBy("run").count(),
        f"{tmp_path}/state",
    )

    history = keyed_table.catch_up().history(spark.sql("SELECT md5('0') AS run"))
    assert sorted(row.id for row in history.collect()) == list(range(KEY_ROWS))
    assert count_scanned_rows(history) <= 2 * PARQUET_PAGE_ROWS
    assert (
        keyed_table.results().filter(f"count = {KEY_ROWS}").count()
        == 4 * WAVE_ROWS // KEY_ROWS
    )
