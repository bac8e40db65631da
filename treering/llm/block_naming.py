"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups equal blocks into runs, and each block gets an ID (its ``name``)
from the position of the first row in its run. Adjacent IDs are then paired and assigned new IDs in the same way, level
by level, until each text is reduced to a single ID. Two texts have the same final level and ID if and only if they are
byte-identical: hashes are used only for partitioning, never to test equality.

The text is shuffled only once, as blocks. Each subsequent level has half as many rows, all of them narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treering.llm.corpus import row_key, select_rows_by_key, text_or_empty
from treering.operators.joins import join_aggregated, union_all
from treering.workspace import materialize, materialize_and_count

BLOCK_BYTES = 2048
# Values with more rows than this are salted so that their rows are sorted across multiple tasks.
ROWS_PER_SALT = 128
MAX_SALT_BUCKETS = 4096
# Salt only the top N values. Any other value accounts for less than 1/N of the rows and does not need salting.
MAX_SALTED_VALUES = 16384


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Group documents with identical text and mark the row with the largest ID in each group as kept.

    Returns ``doc_id``, the row ``key``, the ``carry`` columns, ``keep_id``, ``group_size`` and ``kept``. Other columns
    are ignored, and these output columns override ``carry`` columns of the same name. Empty input produces no rows.

    Texts are compared in full regardless of length. Null and empty texts form one group, and null IDs sort lowest.
    Exactly one row per group is kept, even if several rows share the largest ID or are fully duplicated.
    """
    keyed_docs = docs.select(
        "doc_id", row_key().alias("key"), F.struct("doc_id", *carry).alias("carried")
    )
    with_text_ids = keyed_docs.join(
        assign_text_ids(docs, block_bytes), "key"
    ).withColumn("number", F.monotonically_increasing_id())
    members = materialize(with_text_ids)
    groups = members.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "number")).alias("keeper"),
        F.count("*").alias("group_size"),
    )
    reserved_cols = ("doc_id", "key", "keep_id", "group_size", "kept")
    passthrough_cols = [
        F.col("carried")[name].alias(name)
        for name in carry
        if name not in reserved_cols
    ]
    dedup_cols = [
        F.expr("keeper.doc_id AS keep_id"),
        "group_size",
        F.expr("number = keeper.number AS kept"),
    ]
    return join_aggregated(members, groups, ["level", "name"]).select(
        "doc_id", "key", *passthrough_cols, *dedup_cols
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as kept, with all their original columns."""
    return select_rows_by_key(
        docs, find_exact_duplicates(docs, block_bytes).filter("kept").select("key")
    )


def assign_text_ids(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Assign a text ID (``level``, ``name``) to each distinct row ``key``. IDs are not comparable across calls."""
    ids_by_level = []
    sequences = _blocks(docs, block_bytes)
    while True:
        value_ids, num_remaining = _assign_value_ids(sequences)
        ids_by_level.append(
            value_ids.filter("width = 1").select(
                "key", F.lit(len(ids_by_level)).alias("level"), "name"
            )
        )
        if not num_remaining:
            return union_all(ids_by_level).distinct()
        sequences = _pair_adjacent_ids(value_ids.filter("width > 1"))


def _blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into a sequence of ``width`` blocks, one per row. An empty text produces one empty block."""
    texts = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("content")
    )
    return texts.selectExpr(
        "key",
        "content",
        f"explode(sequence(0, int(greatest(length(content) - 1, 0) div {block_bytes}))) AS position",
    ).selectExpr(
        "key",
        "position",
        f"int(greatest(length(content) - 1, 0) div {block_bytes}) + 1 AS width",
        f"substring(content, position * {block_bytes} + 1, {block_bytes}) AS value",
    )


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent IDs to halve each sequence. The last ID of an odd-length sequence is paired with null."""
    return value_ids.groupBy(
        "key",
        F.expr("position div 2 AS position"),
        F.expr("(width + 1) div 2 AS width"),
    ).agg(
        F.struct(
            F.expr("max(name) FILTER (WHERE position % 2 = 0) AS left"),
            F.expr("max(name) FILTER (WHERE position % 2 = 1) AS right"),
        ).alias("value")
    )


def _salt_hot_values(sequences: DataFrame) -> DataFrame:
    """Add a salt column, ``lane``, to reduce skew from hot values. The salt is null for all other values."""
    hashed = sequences.withColumn("hash", F.xxhash64("value"))
    hot_hashes = hashed.groupBy("hash").count().filter(F.col("count") > ROWS_PER_SALT)
    hashes_to_salt = materialize(
        hot_hashes.orderBy(F.desc("count"), "hash").limit(MAX_SALTED_VALUES)
    )
    salt_expr = f"pmod(xxhash64(key, position), least(ceil(count / {ROWS_PER_SALT}), {MAX_SALT_BUCKETS}))"
    return hashed.join(F.broadcast(hashes_to_salt), "hash", "left").select(
        *sequences.columns,
        F.when(F.isnotnull("count"), F.expr(salt_expr)).alias("lane"),
    )


def _assign_value_ids(sequences: DataFrame) -> tuple[DataFrame, int]:
    """Replace each ``value`` with its ID (``name``), and count the rows in sequences that still have ``width > 1``."""
    sorted_values = (
        _salt_hot_values(sequences)
        .repartition("value", "lane")
        .sortWithinPartitions("value", "lane")
    )
    runs, num_remaining = materialize_and_count(
        sorted_values.withColumn("place", F.monotonically_increasing_id())
        .withColumn("run", F.min("place").over(Window.partitionBy("value", "lane")))
        .selectExpr(
            "key",
            "position",
            "width",
            "run",
            "if(place = run AND lane IS NOT NULL, value, NULL) AS value",
        ),
        "width > 1",
    )
    # A salted value has one run per salt bucket. Use the first row of each run to map them all to the smallest run ID.
    canonical_ids = runs.filter("value IS NOT NULL").select(
        "run", F.min("run").over(Window.partitionBy("value")).alias("name")
    )
    value_ids = runs.drop("value").join(canonical_ids, "run", "left")
    return (
        value_ids.selectExpr("key", "position", "width", "coalesce(name, run) AS name"),
        num_remaining,
    )
