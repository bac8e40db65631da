"""Small test corpora and related helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import read_records
from treering.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA

# Column names that the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMN_NAMES = (
    "key row size count name position value score term blob ids draw steps tails place tie fingerprint lane level "
    "signature digest bytes node keeper label verdict rare _row copies weight row.text"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic synthetic text with ten words per sentence."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def edited(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


# (doc_id, text, source) rows covering nulls, blanks, duplicate rows and ids, unusual whitespace and very long texts.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r ", "b"),
    (None, generate_text(1, 30), "a"),
    (None, generate_text(2, 30), None),
    (4, generate_text(3, 40), "b"),
    (4, generate_text(3, 40), "b"),
    (5, generate_text(4, 40), "É"),
    (5, generate_text(5, 40), "a"),
    (-6, "One", "a"),
    (7, "ÉCOLE\u00a0no\u2003break 😀 \x00 İ ǅ", "b"),
    (8, generate_text(6, 30_000), "a"),
    (9, "y" * 20_000, "b"),
    (10, generate_text(1, 30), "a"),
]

# Tokenizer edge cases: unusual whitespace, contractions, multi-byte characters and special-token literals.
_FRAGMENTS = [
    *" \n\r\t\x1c\x85\u00a0\u3000▁'s.;=01é梦😀",
    "    ",
    "'ll",
    "the",
    "ing",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]
TOKENIZER_TEXT_STRATEGY = st.lists(
    st.lists(st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    )
)
TOKENIZER_EDGE_CASE_ROWS = [
    (20, "a <|endoftext|> it's  \n\n b<|endoftext|>"),
    (21, "  two▁signs <s>  "),
]


def _build_documents_table(rows: Iterable[tuple]) -> pa.Table:
    records = [
        dict(zip(["doc_id", "text", "source"], row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(DOCUMENTS_SCHEMA))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text[, source]) rows, with extra columns to expose name collisions."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return spark.createDataFrame(
        _build_documents_table(rows), DOCUMENTS_SCHEMA
    ).withColumns(extra_columns)


def write_corpus(
    lake_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    """Write documents and (doc_id, quality, toxic) labels to ``lake_dir`` as Parquet and return its path."""
    pq.write_table(_build_documents_table(rows), lake_dir / "documents.parquet")
    records = [dict(zip(LABELS_SCHEMA.names, label)) for label in labels]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(LABELS_SCHEMA)),
        lake_dir / "labels.parquet",
    )
    return str(lake_dir)


def read_rows(lake_dir: str) -> list[tuple]:
    """Read a lake's documents as (doc_id, text, source) tuples."""
    return [
        (row["doc_id"], row["text"], row["source"])
        for row in read_records(lake_dir, "documents")
    ]


def words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace, independently of the library's implementation."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles(text: str | None, size: int) -> list[str]:
    tokens = words(text)
    return [
        " ".join(tokens[start : start + size])
        for start in range(max(len(tokens) - size, 0) + 1)
        if tokens
    ]


def brute_force_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """Return the smallest id in each row's connected component, computed by comparing all pairs."""
    components = [{row} for row in range(len(ids))]
    for left, right in combinations(range(len(ids)), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
