"""Pipeline from raw documents to training tokens: quality filter, exact and near deduplication, source mixing, encoding.

Every stage takes a Spark session, the previous stage's output, and the data lake directory. All but the last return
unmodified input rows, so extra columns pass through regardless of their names. Null text is treated as empty, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treering.functions.per_row import unique_column_name
from treering.llm import block_naming, mixing, sentence_pieces, simhash
from treering.llm.corpus import read_documents, read_tokenizer
from treering.llm.queries import PIECE_MODEL_FILE, fit_quality_model
from treering.workspace import materialize, release, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the lake's labelled documents.

    Each row is scored independently on its full text, so duplicates get the same result. A probability of 0.5 passes.
    """
    return fit_quality_model(spark, sf_dir).select(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id per text."""
    return block_naming.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match cyclic source weights 1, 2, 3, 1, ... Documents with no words are dropped.

    Null counts as a source, ties go to the source whose name sorts first, and duplicate rows get the same copy count.
    """
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, adding ``ids``, ``n_pieces`` and ``round_trip`` and overwriting any columns with those names.

    Each row is encoded independently and in full, so duplicates get the same ids. Null or empty text yields no ids.
    """
    backup_col = unique_column_name(docs, "decoded_before")
    encoded = sentence_pieces.encode_and_verify(
        docs.withColumnRenamed("decoded", backup_col), read_tokenizer(PIECE_MODEL_FILE)
    )
    return encoded.drop("decoded").withColumnRenamed(backup_col, "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data lake.

    Each stage's output is materialized to shared storage and read back for the next stage. When a stage finishes, its
    scratch data and the previous stage's output are released.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        with scratch_scope() as retained:
            docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
            retained.append(docs)
        release(previous_docs)
    return docs
