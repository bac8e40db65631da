"""Queries that run each operator on the documents in a data lake directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treering.llm import block_naming, mixing, sentence_pieces, simhash
from treering.llm.corpus import (
    held_out,
    read_documents,
    read_embeddings,
    read_labels,
    read_pages,
    read_tokenizer,
    text_or_empty,
)
from treering.llm.html_text import extract_main_text
from treering.llm.language_model import train_language_model
from treering.llm.manifest import build_manifest, proof_digest
from treering.llm.minhash import MinHash, cluster_near_duplicates
from treering.llm.neighbours import with_next_text
from treering.llm.quality import QualityModel, train_quality_model
from treering.llm.token_counts import count_tokens
from treering.llm.toxicity import train_toxicity_model
from treering.llm.vector_codes import compress_vectors
from treering.operators.joins import join_aggregated
from treering.workspace import new_scratch_path, short_lived_shuffles

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
# Grades derived from the quality and toxicity labels: 0 = junk, 1 = well-formed but toxic, 2 = well-formed and clean.
NUM_GRADES = 3
GRADE_EXPR = "CASE quality WHEN 0 THEN 0 WHEN 1 THEN 2 - toxic END"


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a corpus-sized mix with source weights 1, 2, 3, 1, ..."""
    docs = read_documents(spark, data_dir)
    mix = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs))
    usage = mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
    return usage.withColumn("block_tokens", F.lit(mix.block_tokens))


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, holding out one fold."""
    train_labels = (
        read_labels(spark, data_dir)
        .filter(~held_out(CLASSIFIER_FOLDS))
        .selectExpr("doc_id", f"{GRADE_EXPR} AS grade")
    )
    return train_quality_model(
        read_documents(spark, data_dir), train_labels, NUM_GRADES
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, the probability that it is not junk, and whether to keep it."""
    predictions = fit_quality_model(spark, data_dir).rate(
        read_documents(spark, data_dir)
    )
    return predictions.withColumn("held_out", held_out(CLASSIFIER_FOLDS))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model and a word model trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    model = train_language_model(
        docs.filter(~is_held_out), read_tokenizer(PIECE_MODEL_FILE)
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(text_or_empty(), 256)
    )
    groups = block_naming.find_exact_duplicates(docs, carry=("text_sha256",))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def with_comparison_context(docs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` and ``text`` with its near-duplicate ``class_id`` and the ``next_text`` in the corpus."""
    with short_lived_shuffles(docs.sparkSession):
        duplicates = cluster_near_duplicates(docs).filter("class_id != doc_id")
    return with_next_text(docs, duplicates).withColumn(
        "class_id", F.coalesce("class_id", "doc_id")
    )


def compare_fingerprints(df: DataFrame, family: MinHash = MinHash()) -> DataFrame:
    """Fingerprint the original and edited texts, and estimate the original's similarity to the edited and next texts.

    Expects the output of :func:`with_comparison_context` with an added ``edited_text`` column.
    """
    signature_sources = {
        "signature": "text",
        "edited_signature": "edited_text",
        "next_signature": "next_text",
    }
    return family.with_signatures(df, signature_sources).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited_text", 256).alias("edited_sha256"),
        F.lower(F.hex("signature")).alias("fingerprint"),
        F.lower(F.hex("edited_signature")).alias("edited_fingerprint"),
        family.likeness("signature", "edited_signature").alias("near_edited"),
        family.likeness("signature", "next_signature").alias("near_next"),
        "class_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and flagged sentences, using a model trained on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = held_out(CLASSIFIER_FOLDS)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "sentences",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text, and whether it matches the original."""
    encoded = sentence_pieces.encode_and_verify(
        read_documents(spark, data_dir), read_tokenizer(PIECE_MODEL_FILE)
    )
    return encoded.select("doc_id", "ids", "n_pieces", "decoded", "round_trip")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_documents(spark, data_dir), read_tokenizer(BYTE_TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def verify_copy_against_manifest(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Return each document's Merkle manifest entry and whether its proof verifies its row in ``copied_docs``."""
    verification = build_manifest(docs).verify(copied_docs)
    digest_cols = [
        "leaf",
        "subroot",
        "root",
        proof_digest().alias("proof_sha256"),
        "folded_root",
    ]
    return verification.select("doc_id", *digest_cols, "verified")


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte code, its quantization error, its label's total error, and the codebook digest."""
    codebooks, encoded = compress_vectors(
        read_embeddings(spark, data_dir), carry=["label"]
    )
    label_errors = encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    return join_aggregated(encoded, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks.digest()}' AS codebooks_sha256",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    return extract_main_text(read_pages(spark, data_dir)).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "template_blocks",
        "furniture_blocks",
    )
