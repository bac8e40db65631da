"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import EDGE_CASE_ROWS, documents, edited, read_rows, write_corpus
from tests.support import read_records, rows
from treering.llm.corpus import DOCUMENTS_SCHEMA
from treering.workspace import materialize


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, small_lake, tmp_path):
    records = read_rows(small_lake)
    labels = [tuple(label.values()) for label in read_records(small_lake, "labels")]
    clean_ids = {doc_id for doc_id, quality, toxic in labels if quality and not toxic}
    _, original_text, _ = max(
        (row for row in records if row[0] in clean_ids), key=lambda row: len(row[1])
    )
    # Inject synthetic spam, an exact duplicate, and a near-duplicate with the smallest id, all under a new source.
    injected_records = [
        (1000, "BUY!! NOW!! " * 50, "new"),
        (1001, original_text, "new"),
        (-1, edited(original_text, 1, 1), "new"),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(tmp_path, records + injected_records, labels)
    )

    assert result.columns == [*DOCUMENTS_SCHEMA.names, "ids", "n_pieces", "round_trip"]
    output_rows = result.drop("ids").collect()
    copy_counts = Counter(row.doc_id for row in output_rows)
    assert (
        copy_counts[-1]
        and not copy_counts[1000]
        and original_text not in {row.text for row in output_rows}
    )
    assert set(copy_counts.values()) == {1, 2, 3} and len(
        {row.text for row in output_rows}
    ) == len(copy_counts)
    assert all(row.round_trip and row.n_pieces for row in output_rows)


@pytest.mark.parametrize("records", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_returns_only_input_rows(spark, small_lake, name, stage, records):
    docs = documents(spark, records)
    result = materialize(stage(spark, docs, small_lake))
    if name == "encode":
        assert rows(result.drop("ids", "n_pieces", "round_trip")) == rows(
            docs.drop("ids")
        )
    else:
        assert result.columns == docs.columns and set(rows(result)) <= set(rows(docs))
        assert result.isEmpty() == (not records)


def test_encoding_preserves_existing_decoded_column(spark, small_lake):
    docs = documents(spark, [(1, "a")]).withColumn("decoded", F.lit("mine"))
    assert rows(
        corpus_pipeline.encode_pieces(spark, docs, small_lake).select("decoded")
    ) == [("mine",)]
