"""Look up keys in sorted Parquet files without a full scan.

A join cannot push its keys down to a scan, but a few range predicates covering those keys can be pushed down. The
reader then skips every row group and page whose statistics fall outside the ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 32

# Per-type (encode, decode) pairs that round-trip a bound through the driver unchanged, regardless of its bytes or the
# driver's time zone.
_BOUND_CODECS = {
    "string": (lambda key: key.cast("binary"), lambda bound: bound.cast("string")),
    "timestamp": (F.unix_micros, F.timestamp_micros),
}
_IDENTITY_CODEC = (lambda key: key, lambda bound: bound)


def build_range_filter(
    lookup_df: DataFrame, key: str, max_ranges: int = MAX_RANGES
) -> Column:
    """Build a predicate that matches every non-null ``key`` value in ``lookup_df``, and some values between them.

    Each range covers roughly the same number of distinct values. Data skipping does not work for timestamps written as
    INT96, which has no statistics; see ``spark.sql.parquet.outputTimestampType``.
    """
    encode, decode = _BOUND_CODECS.get(
        lookup_df.schema[key].dataType.simpleString(), _IDENTITY_CODEC
    )
    values = lookup_df.select(key).filter(F.col(key).isNotNull()).distinct()
    by_partition = values.repartitionByRange(max_ranges, key).groupBy(
        F.spark_partition_id()
    )
    bounds = by_partition.agg(encode(F.min(key)), encode(F.max(key))).collect()
    return _any_of(
        [
            F.col(key).between(decode(F.lit(low)), decode(F.lit(high)))
            for _, low, high in bounds
        ]
    )


def _any_of(conditions: Sequence[Column]) -> Column:
    if len(conditions) <= 1:
        return conditions[0] if conditions else F.lit(False)
    return _any_of(conditions[::2]) | _any_of(conditions[1::2])
