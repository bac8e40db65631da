"""Joins on nullable or skewed keys, and unions of tables with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is salted if it has more than ROWS_PER_SALT rows and is among the MAX_SKEWED_KEYS most frequent keys.
ROWS_PER_SALT = 500
MAX_SKEWED_KEYS = 10_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping only the left side's join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_aggregated(
    df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table aggregated by the same keys, while allowing skewed keys to be split across tasks.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, whereas a plain
    equi-join would run in the same stage as the aggregation. Null-safe keys hash differently, which forces a separate
    shuffle of the aggregated side.
    """
    return join_null_safe(df, aggregated, keys, how)


def find_skewed_keys(
    occurrences: DataFrame, keys: Sequence[str], rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the most frequent keys and their salt counts (``lanes``). Other keys are too rare to cause stragglers."""
    counts = occurrences.groupBy(*keys).count().filter(F.col("count") > rows_per_salt)
    top_keys = counts.orderBy(F.desc("count"), *keys).limit(MAX_SKEWED_KEYS)
    return top_keys.select(*keys, F.ceil(F.col("count") / rows_per_salt).alias("lanes"))


def salted_join(
    details: DataFrame,
    occurrences: DataFrame,
    keys: Sequence[str],
    skewed_keys: DataFrame,
) -> DataFrame:
    """Join each key's details to all of its occurrences, salting the skewed keys.

    Adaptive query execution detects skew from input sizes, so it misses keys with a huge join output. Occurrences of
    the keys from :func:`find_skewed_keys` are therefore hashed into salt buckets, and their details are replicated to
    every bucket.
    """
    num_salts = F.coalesce("lanes", F.lit(1))
    keys = list(keys)
    salted = occurrences.join(F.broadcast(skewed_keys), keys, "left")
    salted = salted.select(
        *occurrences.columns,
        F.pmod(F.xxhash64(*occurrences.columns), num_salts).alias("lane"),
    )
    replicated = details.join(F.broadcast(skewed_keys), keys, "left")
    replicated = replicated.select(
        *details.columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("lane")
    )
    return replicated.join(salted, [*keys, "lane"]).drop("lane")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
