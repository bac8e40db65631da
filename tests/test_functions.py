"""Tests that compare column expressions with their Python equivalents and with known examples."""

from __future__ import annotations

import random
import re
from collections.abc import Callable

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from treering.functions import paths, text
from treering.functions.documents import parse_json_strict
from treering.schemas import INT, records


@pytest.fixture
def apply(spark) -> Callable:
    def apply_to_values(
        function: Callable[[Column], Column], values, data_type: str = "string"
    ) -> list:
        df = spark.createDataFrame(
            [(value,) for value in values], f"value {data_type}"
        ).coalesce(1)
        return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()

    return apply_to_values


def test_lenient_decoding_drops_only_invalid_bytes(apply):
    # Synthetic byte strings, deliberately corrupted.
    fragments = [
        b"a",
        b"~",
        b"r",
        b"t",
        b"\x00",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf4\x90\x80\x80",
        b"\xe0\x80",
        b"\xff",
    ]
    for character in (
        "é",
        "\N{REPLACEMENT CHARACTER}",
        "\N{BYTE ORDER MARK}",
        "\N{GRINNING FACE}",
    ):
        fragments += [
            character.encode(),
            character.encode()[:-1],
            character.encode()[1:],
        ]
    rng = random.Random(1)
    contents = [
        b"".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3000)
    ]
    expected = [content.decode(errors="ignore") for content in contents]
    assert apply(text.decode_lenient, [None, *contents], "binary") == ["", *expected]


def test_text_metrics_match_python_reference(apply):
    fragments = [
        *"\n\r\v\f\x1c\x1d\x1e\x1f\x85\xa0\t (&|_é٣²\U00020001",
        "\r\n",
        "if",
        "switch",
        "If",
        "&&",
        "||",
    ]
    fragments += [
        "\N{LINE SEPARATOR}",
        "\N{PARAGRAPH SEPARATOR}",
        "\N{COMBINING ACUTE ACCENT}",
        "\N{ZERO WIDTH SPACE}",
    ]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(10))) for _ in range(5000)]
    metrics = [
        text.line_count,
        text.non_blank_line_count,
        text.complexity_signal,
        text.fanout_signal,
    ]

    def compute_expected(value: str) -> list[int]:
        branch_count = sum(
            word in ("if", "switch") for word in re.findall(r"\w+", value)
        )
        complexity = (
            1 + branch_count + value.count("&&") + value.count("||")
            if value.strip()
            else 0
        )
        lines = value.splitlines()
        return [
            len(lines),
            sum(bool(line.strip()) for line in lines),
            complexity,
            len(re.findall(r"\w\s*\(", value)),
        ]

    assert apply(
        lambda value: F.array(*(metric(value) for metric in metrics)), texts
    ) == list(map(compute_expected, texts))


@pytest.mark.parametrize(
    ("function", "examples"),
    [
        (
            paths.language_of,
            {
                "a/b.py": "python",
                "x.tsx": "typescript",
                ".scss": "scss",
                "a.PY": "other",
            },
        ),
        (
            paths.language_of,
            {"go": "other", "a.py/b": "other", "a.py.orig": "other", "a.py\n": "other"},
        ),
        (
            paths.is_git_internal,
            {
                ".git": True,
                "a/.git/b": True,
                ".gitignore": False,
                "mirror.git/a": False,
            },
        ),
        (
            paths.module_name,
            {
                "a/b.py": "a.b",
                "a/__init__.py": "a",
                "__init__.py": "",
                "a.py/b.py": "a.py.b",
            },
        ),
        (paths.enclosing_folders, {"a": [""], "a/b c/d": ["", "a", "a/b c"]}),
        (
            paths.repository_name,
            {
                "https://host/a/b.git.git?x=a/c#d": "b.git",
                "git@host:b.git": "b",
                None: None,
            },
        ),
        (
            paths.repository_name,
            {
                "https://host": "repository",
                "https://host/a/": "repository",
                "/srv/0280": "0280",
            },
        ),
        (text.listed_item_count, {"": 0, " ,\n, ": 0, "a b, , c,": 2}),
    ],
)
def test_column_functions_return_expected_values(apply, function, examples):
    assert dict(zip(examples, apply(function, examples))) == examples


def test_parse_json_strict_rejects_malformed_json_and_schema_mismatches(apply):
    invalid_inputs = [
        '{"a": 1}',
        '[{"a": 1}',
        '[{"a": 1}] x',
        "[], []",
        "[{'a': 1}]",
        "null",
        "",
        None,
    ]
    parsed = apply(
        lambda value: parse_json_strict(value, records(("a", INT))),
        [' [{"a": 1, "b": 2}]\n', "[]", *invalid_inputs],
    )
    assert parsed == [[{"a": 1}], [], *[None] * len(invalid_inputs)]
