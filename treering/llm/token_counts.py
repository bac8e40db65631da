"""Count byte-level BPE tokens without materializing each document's token ids.

BPE never merges across pre-tokens, and a corpus has far fewer distinct pre-tokens than occurrences. Each distinct
pre-token is therefore tokenized once, and its token count is joined to the per-document pre-token frequencies.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from treering.functions.per_row import slices
from treering.llm.corpus import text_or_empty
from treering.llm.pre_tokens import PreTokenizer
from treering.llm.terms import MAX_COMMON_TERMS, count_terms, sum_over_terms


def count_tokens(
    docs: DataFrame, tokenizer: bytes, max_common_terms: int = MAX_COMMON_TERMS
) -> DataFrame:
    """Return each ``doc_id`` with the ``n_bytes`` and ``n_tokens`` of its full text, both zero for null or empty text.

    No special tokens are added, and a special token's string within a text counts as one token. Rows are counted
    independently, even with null or duplicate ids. Other columns are ignored. Empty input produces empty output.
    """
    split = PreTokenizer.of(tokenizer)

    def with_token_counts(pre_tokens: DataFrame) -> DataFrame:
        return pre_tokens.mapInArrow(
            partial(_count_pieces, tokenizer=tokenizer), "term string, n_tokens long"
        )

    sized_docs = docs.select(
        "doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), "text"
    )
    totals = sum_over_terms(
        sized_docs,
        split,
        count_terms(docs, split, least_in_stretch=2),
        with_token_counts,
        max_common_terms,
    )
    return totals.withColumn("n_tokens", F.col("n_tokens").cast("long"))


@lru_cache(maxsize=2)
def _load_tokenizer(tokenizer: bytes) -> Tokenizer:
    loaded = Tokenizer.from_buffer(tokenizer)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def _count_pieces(
    batches: Iterable[pa.RecordBatch], tokenizer: bytes
) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(map(slices, batches)):
        encode, pre_tokens = _load_tokenizer(tokenizer).encode, batch["term"].to_numpy(
            zero_copy_only=False
        )
        token_counts = [
            len(encode(pre_token, add_special_tokens=False)) for pre_token in pre_tokens
        ]
        yield batch.append_column("n_tokens", pa.array(token_counts, pa.int64()))
