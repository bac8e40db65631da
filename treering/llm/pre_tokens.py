"""Split texts into byte-level BPE pre-tokens based on the classes of adjacent characters.

A pre-token is a contraction, whitespace, or a run of letters, digits or other symbols with its leading space. Text is
not split where the boundary would depend on more than the adjacent characters, or on the Unicode version. Such a
segment contains several complete pre-tokens, which the tokenizer splits itself.
"""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from treering.llm.arrays import PackedStrings

# Character classes. BLANK is ASCII whitespace other than SPACE, and MAYBE_BLANK is any other whitespace.
# UNSETTLED is a non-whitespace character that was added to Unicode or changed category after version 3.2.
KINDS = MAYBE_BLANK, BLANK, SPACE, UNSETTLED, LETTER, NUMBER, SIGN, APOSTROPHE = range(
    8
)


@dataclass(frozen=True)
class PreTokenizer:
    """Splits texts into segments that a tokenizer encodes independently."""

    added_tokens: re.Pattern

    @classmethod
    def of(cls, tokenizer: bytes) -> PreTokenizer:
        """Build a pre-tokenizer from a ``tokenizer.json``, which must describe a plain byte-level tokenizer."""
        config = json.loads(tokenizer)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_match_options = any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
        if (
            not is_byte_level
            or pre_tokenizer["add_prefix_space"]
            or config["normalizer"]
            or has_match_options
        ):
            raise ValueError(
                "Counting needs a byte-level tokenizer that neither normalizes nor adds or strips spaces."
            )
        longest_first = sorted(
            (token["content"].encode() for token in added_tokens), key=len, reverse=True
        )
        return cls(re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)"))

    def __call__(self, texts: pa.Array) -> pa.LargeListArray:
        """Split each text into its added tokens and the pre-tokens between them, as UTF-8."""
        packed = PackedStrings.of(texts)
        content = packed.content.data
        kinds = _classify_bytes(packed.content)
        text_matches = (
            self.added_tokens.finditer(content, *span)
            for span in pairwise(packed.offsets.tolist())
        )
        added_spans = np.array(
            [match.span() for matches in text_matches for match in matches], dtype=int
        )

        # Split off the last character of a whitespace run if non-whitespace follows it in the same text segment.
        continues_non_space = np.append(kinds > SPACE, False)
        continues_non_space[np.append(packed.offsets, added_spans)] = False
        boundaries = np.append(
            ((kinds == SPACE) | (kinds == BLANK)) & continues_non_space[1:], True
        )
        boundaries[1:-1] |= _build_boundary_table().take(
            kinds[:-1] * len(KINDS) + kinds[1:]
        )
        for start, end in added_spans:
            boundaries[start:end] = False
        boundaries[added_spans] = True
        return packed.cut(boundaries[1:-1])


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    """Return the character class for each byte of valid UTF-8."""
    kinds = _build_char_kind_table().take(content)
    non_ascii = np.flatnonzero(content >= 0x80)
    code_points = np.frombuffer(
        content[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    kinds[non_ascii] = np.repeat(
        _build_char_kind_table().take(code_points, mode="clip"),
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return kinds


@cache
def _build_char_kind_table() -> np.ndarray:
    """Map code points to character classes. The last entry covers everything beyond the Basic Multilingual Plane."""

    def classify(character: str) -> int:
        old_category = unicodedata.ucd_3_2_0.category(character)
        category = unicodedata.category(character)
        if (
            character.isspace()
            or old_category[0] == "Z"
            or character == "\N{MONGOLIAN VOWEL SEPARATOR}"
        ):
            return (
                SPACE
                if character == " "
                else BLANK if character in "\t\n\v\f\r" else MAYBE_BLANK
            )
        if old_category == "Cn" or old_category[0] != category[0]:
            return UNSETTLED
        return (
            APOSTROPHE
            if character == "'"
            else {"L": LETTER, "N": NUMBER}.get(category[0], SIGN)
        )

    return np.array([*map(classify, map(chr, range(2**16))), UNSETTLED], dtype=np.uint8)


@cache
def _build_boundary_table() -> np.ndarray:
    """Build a lookup table marking which pairs of adjacent character classes guarantee a pre-token boundary."""
    boundaries = np.zeros((len(KINDS), len(KINDS)), dtype=bool)
    boundaries[UNSETTLED:, [BLANK, SPACE]] = boundaries[BLANK, UNSETTLED:] = True
    boundaries[LETTER, [NUMBER, SIGN, APOSTROPHE]] = boundaries[
        NUMBER, [LETTER, SIGN, APOSTROPHE]
    ] = True
    boundaries[SIGN, [LETTER, NUMBER]] = boundaries[APOSTROPHE, NUMBER] = True
    return boundaries
