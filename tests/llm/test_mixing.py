"""Tests for source mixing by Sainte-Laguë apportionment."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    words,
    write_corpus,
)
from tests.support import assert_rows, rows
from treering.llm.mixing import MIN_BLOCKS, MixSettings, plan_mix
from treering.llm.queries import source_mix

WEIGHTS = {"big": 1.0, "even": 2.5, "twin": 2.5, "scarce": 6.0, None: 1.0, "muted": 0.0}
COUNTS = {
    "big": 60,
    "even": 20,
    "twin": 20,
    "scarce": 2,
    None: 10,
    "muted": 5,
    "unlisted": 5,
}
SOURCES = [source for source, count in COUNTS.items() for _ in range(count)]
RECORDS = [
    (doc_id, generate_text(doc_id, 5 + doc_id % 40), source)
    for doc_id, source in enumerate(SOURCES)
]
SETTINGS = MixSettings(block_tokens=16, shard_blocks=25)


def reference_mix_targets(token_counts: dict, weights: dict) -> dict:
    """Compute token targets, iteratively capping sources at three times their size and redistributing the excess."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weights.get(source, 0)
            for source in token_counts
            if source not in capped
        }
        rate = (sum(token_counts.values()) - sum(capped.values())) / (
            sum(uncapped_weights.values()) or 1
        )
        newly_capped = {
            source: 3 * token_counts[source]
            for source, weight in uncapped_weights.items()
            if rate * weight > 3 * token_counts[source]
        }
        if not newly_capped:
            return capped | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        capped |= newly_capped


def count_tokens_by_source(records: list[tuple]) -> Counter:
    token_counts = Counter()
    for _, text, source in records:
        token_counts[source] += len(words(text))
    return token_counts


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(list(WEIGHTS.items()), "source string, weight double")


@pytest.fixture(scope="module")
def mix(spark, weights):
    return plan_mix(documents(spark, RECORDS), weights, SETTINGS)


@pytest.mark.parametrize("corpus", ["sample", "odd", "blank", "empty"])
def test_source_mix_meets_redistributed_targets(spark, lake, tmp_path, corpus):
    records = {
        "sample": read_rows(lake),
        "odd": EDGE_CASE_ROWS,
        "blank": EDGE_CASE_ROWS[:3],
        "empty": [],
    }[corpus]
    token_counts = count_tokens_by_source(records)
    sorted_sources = sorted(token_counts, key=lambda source: (source is None, source))
    targets = reference_mix_targets(
        token_counts,
        {source: index % 3 + 1 for index, source in enumerate(sorted_sources)},
    )
    usage = source_mix(spark, write_corpus(tmp_path, records)).toArrow()
    assert_rows(
        usage.select(["doc_id", "size", "source_size", "target"]),
        [
            (doc_id, len(words(text)), token_counts[source], float(targets[source]))
            for doc_id, text, source in records
        ],
    )
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in usage.to_pylist())
    block_size = max(token_counts.total() // MIN_BLOCKS, 1)
    for source, sampled_tokens in rows(
        usage.group_by("source").aggregate([("taken", "sum")])
    ):
        assert abs(sampled_tokens - targets[source]) <= 2 * block_size


def test_shard_quotas_match_sequential_apportionment(mix):
    token_counts = count_tokens_by_source(RECORDS)
    targets = reference_mix_targets(token_counts, WEIGHTS)
    allocated_blocks = Counter()
    quotas = Counter()
    for block_index in range(round(token_counts.total() / 16)):
        candidates = sorted(
            (s for s in token_counts if allocated_blocks[s] * 16 < 3 * token_counts[s]),
            key=lambda source: (source is None, source),
        )
        selected_source = max(
            candidates,
            key=lambda source: targets[source] / (2 * allocated_blocks[source] + 1),
        )
        allocated_blocks[selected_source] += 1
        quotas[block_index // 25, selected_source] += 1
    assert_rows(mix.quotas(), [(*key, blocks) for key, blocks in quotas.items()])
    assert not allocated_blocks["muted"] and not allocated_blocks["unlisted"]


def test_blocks_are_full_unless_source_is_exhausted(mix):
    block_sizes = Counter()
    for block_index, source, start, end in rows(
        mix.spans().select("seat", "source", "first_word", "end_word")
    ):
        block_sizes[block_index, source] += end - start
    assert sorted(block_index for block_index, _ in block_sizes) == list(
        range(mix.seats.count())
    )
    assert [source for (_, source), tokens in block_sizes.items() if tokens != 16] in (
        [],
        ["scarce"],
    )


def test_document_counts_match_planned_copies(spark, mix):
    docs = documents(spark, RECORDS)
    mixed = mix.documents(docs)
    assert mixed.columns == docs.columns and set(rows(mixed)) <= set(rows(docs))
    assert_rows(
        mixed.groupBy("doc_id").count(),
        mix.usage().filter("copies > 0").select("doc_id", "copies"),
    )


def test_sampling_depends_on_seed_but_not_row_order(spark, weights, mix):
    def get_sampled_token_counts(records: list[tuple], seed: int) -> list[tuple]:
        settings = MixSettings(block_tokens=16, seed=seed)
        usage = plan_mix(
            documents(spark, records).repartition(3), weights, settings
        ).usage()
        return rows(usage.select("doc_id", "taken"))

    assert (
        get_sampled_token_counts(RECORDS[::-1], SETTINGS.seed)
        == rows(mix.usage().select("doc_id", "taken"))
        != get_sampled_token_counts(RECORDS, 7)
    )
