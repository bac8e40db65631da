"""Training data preparation for language models: filtering, deduplication, scoring, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null text is
treated as empty, IDs may be null or duplicated, and extra columns are ignored regardless of their names. The output
has one row per input row, so empty input produces empty output.
"""
