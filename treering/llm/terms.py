"""Sum per-term values for each document, evaluating each distinct term once.

A term is any unit produced by a split function. Joining every document's term frequencies to a vocabulary would shuffle
more data than the corpus itself, on heavily skewed keys. Instead, a bounded set of the most frequent terms is broadcast
and joined map-side. Only the frequencies of the remaining rare terms go through a shuffle join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from treering.functions.per_row import slices
from treering.llm.corpus import sanitize_utf8
from treering.operators.joins import join_aggregated
from treering.schemas import DOUBLE, INT, LONG, STRING, build_schema, records
from treering.shipping import ship_package
from treering.workspace import materialize

# Splits each text in an array into a list of terms. Empty terms are ignored.
SplitFunction = Callable[[pa.Array], pa.Array]

# Limits on the number of broadcast terms and on the size of each one in bytes.
MAX_COMMON_TERMS = 2**18
MAX_COMMON_TERM_BYTES = 64
# Bytes of text a task processes per chunk when emitting partial counts and when looking up terms, respectively.
COUNT_CHUNK_BYTES = 16 * 2**20
LOOKUP_CHUNK_BYTES = 4 * 2**20

_COUNTS_SCHEMA = build_schema(("term", STRING), ("count", LONG))


def count_terms(
    docs: DataFrame, split: SplitFunction, least_in_stretch: int = 1
) -> DataFrame:
    """Return a materialized table of each ``term`` and its ``count`` across all texts.

    Counts are exact by default. If they are only needed to identify common terms, raising ``least_in_stretch`` avoids
    most of the shuffle by dropping per-chunk counts below that threshold.
    """
    ship_package(docs.sparkSession)
    count_fn = partial(_count_terms_per_chunk, split=split, least=least_in_stretch)
    partial_counts = docs.select(sanitize_utf8().alias("text")).mapInArrow(
        count_fn, _COUNTS_SCHEMA
    )
    return materialize(
        partial_counts.groupBy("term").agg(F.sum("count").alias("count"))
    )


def sum_over_terms(
    df: DataFrame,
    split: SplitFunction,
    term_counts: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    max_common_terms: int = MAX_COMMON_TERMS,
) -> DataFrame:
    """Replace each row's ``text`` with the sums of its terms' values, or zeros if it has no terms.

    ``evaluate`` adds numeric columns to a DataFrame of distinct ``term`` values. ``term_counts`` determines which terms
    are broadcast, so it affects performance but not the result.
    """
    spark = df.sparkSession
    ship_package(spark)
    common = (
        evaluate(_select_top_terms(term_counts, max_common_terms))
        .toArrow()
        .combine_chunks()
    )
    value_cols = [name for name in common.column_names if name != "term"]
    passthrough_schema = df.drop("text").schema
    sum_fn = partial(
        _sum_common_terms, split=split, common=spark.sparkContext.broadcast(common)
    )
    added_schema = build_schema(
        (" ".join(value_cols), DOUBLE),
        ("rare", records(("term", STRING), ("frequency", INT))),
    )
    common_sums = df.withColumn("text", sanitize_utf8()).mapInArrow(
        sum_fn, StructType([*passthrough_schema, *added_schema])
    )
    keyed_sums = materialize(
        common_sums.withColumn("_row", F.monotonically_increasing_id())
    )

    rare_frequencies = keyed_sums.select("_row", F.inline("rare"))
    rare_vocabulary = evaluate(rare_frequencies.select("term").distinct())
    rare_sums = (
        join_aggregated(rare_frequencies, rare_vocabulary, ["term"])
        .groupBy("_row")
        .agg(
            *[
                F.sum(F.col("frequency") * F.col(name)).alias(f"rare_{name}")
                for name in value_cols
            ]
        )
    )
    total_cols = [
        (F.col(name) + F.zeroifnull(f"rare_{name}")).alias(name) for name in value_cols
    ]
    return keyed_sums.join(rare_sums, "_row", "left").select(
        *passthrough_schema.names, *total_cols
    )


def _select_top_terms(term_counts: DataFrame, max_terms: int) -> DataFrame:
    """Select up to ``max_terms`` of the most frequent terms that fit within ``MAX_COMMON_TERM_BYTES``.

    The cutoff comes from a log-scale histogram of the counts, which has at most a few hundred bins at any scale.
    """
    binned = term_counts.filter(
        F.octet_length("term") <= MAX_COMMON_TERM_BYTES
    ).withColumn("bin", F.floor(8 * F.log2("count")))
    histogram = sorted(binned.groupBy("bin").agg(F.count("*")).collect(), reverse=True)
    running_totals = accumulate(num_terms for _, num_terms in histogram)
    cutoff_bin = max(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > max_terms
        ),
        default=-1,
    )
    return binned.filter(F.col("bin") > cutoff_bin).select("term")


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables of approximately ``target_bytes`` each."""
    buffer = []
    for batch in chain.from_iterable(map(slices, batches)):
        buffer.append(batch)
        if sum(batch.nbytes for batch in buffer) >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _count_terms_per_chunk(
    batches: Iterable[pa.RecordBatch], split: SplitFunction, least: int
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, COUNT_CHUNK_BYTES):
        occurrences = pa.chunked_array(
            split(texts).flatten() for texts in chunk["text"].chunks
        )
        terms, counts = pc.value_counts(occurrences).flatten()
        keep_mask = (counts.to_numpy() >= least) & (
            pc.binary_length(terms).to_numpy() > 0
        )
        yield pa.record_batch(
            {"term": terms.cast(pa.string()), "count": counts}
        ).filter(keep_mask)


def _compute_term_frequencies(
    term_lists: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, plus the row index, term index and frequency of each (row, term) pair."""
    dict_encoded = term_lists.flatten().dictionary_encode()
    pairs = (
        pc.list_parent_indices(term_lists).to_numpy() << 32
        | dict_encoded.indices.to_numpy()
    )
    pairs, frequency = np.unique(pairs, return_counts=True)
    row_idx = pairs >> 32
    term_idx = pairs & 0xFFFFFFFF
    non_empty = pc.binary_length(dict_encoded.dictionary).to_numpy()[term_idx] > 0
    return (
        dict_encoded.dictionary.cast(pa.string()),
        row_idx[non_empty],
        term_idx[non_empty],
        frequency[non_empty].astype(np.int32),
    )


def _sum_common_terms(
    batches: Iterable[pa.RecordBatch], split: SplitFunction, common: Broadcast[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """For each text, yield the sums of its common terms' values and the frequencies of its rare terms."""
    vocabulary = common.value["term"]
    values = common.value.drop_columns("term")
    for chunk in _chunk_batches(batches, LOOKUP_CHUNK_BYTES):
        batch = pa.concat_batches(chunk.to_batches())
        terms, row_idx, term_idx, frequency = _compute_term_frequencies(
            split(batch["text"])
        )
        vocab_idx = (
            pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()[term_idx]
        )
        is_common, is_rare = vocab_idx >= 0, vocab_idx < 0

        result = batch.drop_columns("text")
        for name, column in zip(values.column_names, values.columns):
            weighted_values = frequency[is_common] * column.to_numpy()[
                vocab_idx[is_common]
            ].astype(float)
            sums = np.bincount(row_idx[is_common], weighted_values, batch.num_rows)
            result = result.append_column(name, pa.array(sums, pa.float64()))
        rare_terms = pa.StructArray.from_arrays(
            [terms.take(term_idx[is_rare]), pa.array(frequency[is_rare])],
            ["term", "frequency"],
        )
        offsets = np.searchsorted(
            row_idx[is_rare], np.arange(batch.num_rows + 1)
        ).astype(np.int32)
        yield result.append_column(
            "rare", pa.ListArray.from_arrays(offsets, rare_terms)
        )
