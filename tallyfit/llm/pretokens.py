r"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

The output matches the standard pre-tokenizer regex::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A pre-token boundary depends only on a few neighboring bytes, so array comparisons can find all
boundaries at once. This is many times faster than a regex engine and avoids an object per word.
"""

import re
from collections.abc import Collection
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from tallyfit.llm.arrays import (
    binary_array,
    distinct,
    get_bytes_and_offsets,
    concat_ranges,
)
from tallyfit.llm.characters import CharacterClasses, is_continuation_byte

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_LETTER, _NUMBER, _SYMBOL, _WHITESPACE = range(4)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens.

    For text ``i``, ``places[offsets[i]:offsets[i + 1]]`` holds the indices into ``words``.
    """

    words: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def split(texts: pa.Array, special_tokens: Collection[bytes] = ()) -> PreTokens:
    """Pre-tokenize ``texts``. Each special token is one pre-token and acts as a text boundary."""
    content, offsets = get_bytes_and_offsets(texts)
    special_starts, special_ends = _find_token_spans(special_tokens, content, offsets)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[np.concatenate([offsets, special_starts, special_ends])] = True
    is_start = _find_run_starts(content, is_boundary)
    _join_contractions(is_start, content, is_boundary)
    is_start[concat_ranges(special_starts + 1, special_ends - special_starts - 1)] = (
        False
    )
    token_offsets = np.flatnonzero(is_start)
    return PreTokens(
        *distinct(binary_array(content, token_offsets)),
        np.searchsorted(token_offsets, offsets),
    )


def _find_run_starts(content: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token starts, splitting where the character class changes.

    The last whitespace character before non-whitespace is split from its run. If it is a space, it
    becomes the prefix of the next pre-token.
    """
    classes = _build_character_classes().of_bytes(content)
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    is_whitespace = classes == _WHITESPACE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace + 1] = content[last_whitespace] != ord(" ")
    while (is_continuation := is_continuation_byte(content[last_whitespace])).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True
    return is_start


def _join_contractions(
    is_start: np.ndarray, content: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero(is_start[:-1] & (content == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[content[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True


def _find_token_spans(
    tokens: Collection[bytes], content: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return start and end offsets of the leftmost-longest matches of ``tokens`` in each text."""
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(tokens, key=len, reverse=True)))
    )
    spans = []
    if tokens and pattern.search(content):
        for start, end in zip(offsets, offsets[1:]):
            spans.extend(
                match.span() for match in pattern.finditer(content, start, end)
            )
    return np.array(spans, np.int64).reshape(-1, 2).T


@cache
def _build_character_classes() -> CharacterClasses:
    """Derive character classes from ``tokenizers``, whose Unicode version differs from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)

    def classify(character: str) -> int:
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
            if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
                return char_class
        return _WHITESPACE

    return CharacterClasses(classify)
