"""Corpus schemas and readers, plus shared helpers for row keys and text processing."""

from __future__ import annotations

import os
from itertools import repeat
from pathlib import Path

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType
from xxhash import xxh64_intdigest

from treering.operators.ordering import top_n_per_group
from treering.schemas import INT, LONG, STRING, build_schema

DOCUMENTS_SCHEMA = build_schema(
    ("doc_id", LONG), ("text lang source", STRING), ("n_chars", LONG)
)
LABELS_SCHEMA = build_schema(("doc_id", LONG), ("quality toxic", INT))
EMBEDDINGS_SCHEMA = build_schema(
    ("vec_id", LONG), ("embedding", ArrayType(FloatType())), ("label", INT)
)
PAGES_SCHEMA = build_schema(("page_id", LONG), ("url html", STRING))

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_SEED = 42


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents of a corpus."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the annotator labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{folder}/labels.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled embeddings stored in single or double precision."""
    return spark.read.parquet(f"{folder}/embeddings.parquet").select(
        *EMBEDDINGS_SCHEMA.names
    )


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw crawled web pages."""
    return spark.read.schema(PAGES_SCHEMA).parquet(f"{folder}/pages.parquet")


def read_tokenizer(name: str, folder: str | None = None) -> bytes:
    """Read a vocabulary file as bytes for operators to ship to executors. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def sanitize_utf8(column: str = "text") -> Column:
    """Apply :func:`text_or_empty` and replace invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return F.make_valid_utf8(text_or_empty(column))


def split_lowercase_words(text: str) -> list[bytes]:
    """Split text into UTF-8 encoded words as defined by ``WORD_PATTERN``, lowercasing only ASCII letters."""
    return text.encode().lower().split()


def hash_shingles(text: str, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` consecutive words, joined by spaces.

    Words come from :func:`split_lowercase_words`. A shorter text produces one shingle, or none if it has no words.
    """
    words = split_lowercase_words(text)
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SHINGLE_SEED)),
        dtype=np.uint64,
    )


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training. False for null IDs."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(0)


def row_key() -> Column:
    """Build a key from ``doc_id`` and a text hash to identify rows across jobs, even with null or duplicate IDs."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("digest"))


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Deterministically select one full row of ``docs`` for each :func:`row_key` in the ``key`` column of ``keys``."""
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    with_tiebreaker = keyed_docs.withColumn(
        "tie",
        F.xxhash64(
            F.col("row").dropFields("text").cast("string"), F.isnull("row.text")
        ),
    )
    return (
        top_n_per_group(with_tiebreaker, ["key"], ["tie"], 1)
        .join(keys, "key", "left_semi")
        .select("row.*")
    )
