"""Tests that compare interval operators and the Bloom filter with set-based reference results."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.support import assert_rows, rows
from treering.operators import intervals
from treering.operators.bloom import MAX_BYTES_CONFIG_KEY, BloomFilter, semi_join
from treering.operators.intervals import ERA_STEPS


def split_into_intervals(
    steps: set[int], bin_size: int = 10**9
) -> list[tuple[int, int]]:
    """Return maximal intervals of consecutive steps, split at every multiple of ``bin_size``."""
    starts = [
        step for step in sorted(steps) if step - 1 not in steps or step % bin_size == 0
    ]
    ends = [
        step
        for step in sorted(steps)
        if step + 1 not in steps or (step + 1) % bin_size == 0
    ]
    return list(zip(starts, ends))


def test_converts_points_to_maximal_intervals_and_bitmap_pages(spark):
    rng = random.Random(1)
    steps_by_key = {
        density: {step for step in range(2100) if rng.random() < density}
        for density in (0.02, 0.5, 0.98, 1.0)
    }
    points_df = spark.createDataFrame(
        [(key, step) for key, steps in steps_by_key.items() for step in steps] * 2,
        "key double, step long",
    )
    intervals_df = intervals.points_to_intervals(points_df, ["key"])
    assert_rows(
        intervals_df,
        [
            (key, interval[0] // ERA_STEPS, *interval)
            for key, steps in steps_by_key.items()
            for interval in split_into_intervals(steps, ERA_STEPS)
        ],
    )
    page_rows = rows(intervals.in_pages(intervals_df).select("key", "page", "bits"))
    decoded_points = [
        (key, page * 64 + bit)
        for key, page, bits in page_rows
        for bit in range(64)
        if bits >> bit & 1
    ]
    assert sorted(decoded_points) == sorted(
        (key, step) for key, steps in steps_by_key.items() for step in steps
    )


def test_exclusive_intervals_require_exactly_one_active_candidate(spark):
    rng, owners = random.Random(2), defaultdict(list)
    starts = [
        (rng.choice("abc"), rng.choice("xyz"), rng.randrange(300)) for _ in range(120)
    ]
    candidates = [
        (*start, start[2] + rng.randrange(12), rng.choice([1, 1, 2]))
        for start in starts
    ]
    for name, owner, first, last, weight in candidates:
        for step in range(first, last + 1):
            owners[name, step] += [owner] * weight
    exclusive_steps = {
        (name, owner): {step for step in range(320) if owners[name, step] == [owner]}
        for name in "abc"
        for owner in "xyz"
    }
    candidates_df = spark.createDataFrame(
        candidates, "name string, holder string, first long, last long, weight int"
    )
    exclusive_df = intervals.find_exclusive_intervals(
        candidates_df, ["name"], "holder", "weight"
    )
    assert_rows(
        exclusive_df,
        [
            (*key, *interval)
            for key, steps in exclusive_steps.items()
            for interval in split_into_intervals(steps)
        ],
    )

    joined_df = intervals.join_overlapping(
        spark.sql("SELECT 'a' name, 100L first, 199L last"), exclusive_df, ["name"]
    )
    assert_rows(
        joined_df,
        [
            ("a", *interval, owner)
            for owner in "xyz"
            for interval in split_into_intervals(
                exclusive_steps["a", owner] & set(range(100, 200))
            )
        ],
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 6_000_000, 4)
    candidates_df = BloomFilter(keys_df, ["id"], 1_500_000).candidates(
        spark.range(6_000_000)
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 4 = 0)", "count_if(id % 4 > 0)"
    ).first()
    assert true_positives == 1_500_000 and false_positives < 4_500_000 / 500


def test_semi_join_is_exact_with_undersized_bloom_filter_nulls_and_mixed_key_types(
    spark,
):
    session = spark.newSession()
    session.conf.set(MAX_BYTES_CONFIG_KEY, "256")
    input_df = session.range(2000).select(
        F.nullif("id", F.lit(0)).alias("id"), F.lit("mine").alias("key_hash")
    )
    keys_df = session.range(300).selectExpr("nullif(int(id), 0) AS id")
    bloom = BloomFilter(keys_df, ["id"])
    candidate_rows = rows(bloom.candidates(input_df))
    assert {(key or None, "mine") for key in range(300)} < set(candidate_rows)
    assert_rows(
        semi_join(input_df, keys_df, ["id"]), [(key, "mine") for key in range(1, 300)]
    )
