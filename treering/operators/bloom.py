"""A DataFrame-backed Bloom filter that prunes wide rows at scan time, before a join shuffles them.

The filter is split into blocks of eight 64-bit words, and a key sets one bit in each word of one block (Putze, Sanders
and Singler, 2007). Each block is a row, so one aggregation builds the filter and one broadcast join probes it.

The filter size is capped, and the query plan is the same for any number of keys. More keys only raise the false
positive rate: 1 in 1,000 at two bytes per key, 1 in 30 at one byte. The default cap therefore supports about 30 million
keys. Clusters with more memory can raise it with the session config ``spark.treering.bloomFilter.maxBytes``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treering.functions.per_row import unique_column_name

MAX_BYTES_CONFIG_KEY = "spark.treering.bloomFilter.maxBytes"
DEFAULT_MAX_BYTES = 32 * 2**20
BYTES_PER_KEY = 2

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


class BloomFilter:
    """A Bloom filter over the key columns of ``build_df``. Duplicate keys are allowed, and null is a regular value."""

    def __init__(
        self, build_df: DataFrame, keys: Sequence[str], count: int | None = None
    ) -> None:
        """Size the filter for ``count`` keys, up to the configured maximum. Without ``count``, use the maximum."""
        max_bytes = int(
            build_df.sparkSession.conf.get(MAX_BYTES_CONFIG_KEY, str(DEFAULT_MAX_BYTES))
        )
        size_bytes = (
            max_bytes if count is None else min(count * BYTES_PER_KEY, max_bytes)
        )
        self._wanted = build_df
        self._keys = list(keys)
        self._blocks = max(size_bytes // _BLOCK_BYTES, 1)

    def candidates(self, probe_df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, possibly including false positives."""
        hash_col = unique_column_name(probe_df, "key_hash")
        keys = [f"`{key}`" for key in self._keys]
        cast_keys = [
            f"cast(`{key}` AS {probe_df.schema[key].dataType.simpleString()})"
            for key in self._keys
        ]
        block_expr = f"pmod(xxhash64({hash_col}), {self._blocks})"
        bit_masks = {
            f"word{word}": f"shiftleft(1L, int(shiftright({hash_col}, {6 * word}) & 63))"
            for word in range(_WORDS_PER_BLOCK)
        }
        word_aggs = ", ".join(
            f"bit_or({mask}) AS {word}" for word, mask in bit_masks.items()
        )
        blocks = (
            self._wanted.selectExpr(f"xxhash64({', '.join(cast_keys)}) AS {hash_col}")
            .groupBy(F.expr(f"{block_expr} AS block"))
            .agg(F.expr(f"struct({word_aggs}) AS words"))
        )
        # Wrap the hash in a generator so that the optimizer does not recompute it and its keys for every word.
        hashed_df = probe_df.selectExpr(
            "*", f"explode_outer(array(xxhash64({', '.join(keys)}))) AS {hash_col}"
        )
        conditions = [
            f"bloom.block = {block_expr}",
            *(f"bloom.words.{word} & {mask} != 0" for word, mask in bit_masks.items()),
        ]
        return hashed_df.join(
            F.broadcast(blocks).alias("bloom"),
            F.expr(" AND ".join(conditions)),
            "left_semi",
        ).drop(hash_col)


def semi_join(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join ``probe_df`` to ``build_df``, using a Bloom filter to avoid shuffling most non-matching rows."""
    return (
        BloomFilter(build_df, keys)
        .candidates(probe_df)
        .join(build_df.select(*keys).distinct(), list(keys), "left_semi")
    )
