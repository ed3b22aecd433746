"""Vectorized byte-level BPE encoding and decoding.

Throughout this package, *packed* ids are little-endian unsigned 32-bit integers in a binary value.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyfit.llm import pretokens
from tallyfit.llm.arrays import (
    binary_array,
    distinct,
    get_bytes_and_offsets,
    concat_binary_groups,
    lengths_to_offsets,
)
from tallyfit.llm.word_index import WordCache

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Uses about 65 MB per Python worker.
WORD_CACHE_SIZE = 2**20
# The vectorized merge is quadratic in word length, so longer words use a heap-based merge.
LONG_WORD_BYTES = 256

# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 0x100))
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}


class ByteBpe:
    """A BPE tokenizer built from a ``tokenizers`` file; truncation and padding are ignored.

    Each instance caches the words it has encoded. When the instance is broadcast, each Python
    worker reuses that cache across tasks.
    """

    def __init__(self, definition: dict):
        _require_byte_level(definition)
        self._definition = json.dumps(definition)
        vocab = definition["model"]["vocab"]
        merges = definition["model"]["merges"]
        self.special_tokens = {
            t["content"].encode(): t["id"] for t in definition["added_tokens"]
        }
        token_to_id = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): i
            for token, i in vocab.items()
        }
        self._byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        id_to_token = {
            i: token
            for table in (token_to_id, self.special_tokens)
            for token, i in table.items()
        }
        self.size = max(id_to_token) + 1
        self._tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(self.size + 1)], "large_binary"
        )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        left, right, self._merged = np.array(rules, np.int64).reshape(-1, 3).T
        _validate_merge_order(left, right, self._merged, self.size)
        keys = np.append(left * self.size + right, self.size**2)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._no_rule = len(rules)

    @classmethod
    def load(cls, path: str | None = None) -> "ByteBpe":
        """Load a local tokenizer file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(json.loads(file.read_bytes()))

    def split(self, texts: pa.Array) -> pretokens.PreTokens:
        """Split ``texts`` into pre-tokens, matching special tokens at any position."""
        return pretokens.split(texts, self.special_tokens)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        words, word_indices, offsets = self.split(texts)
        return concat_binary_groups(
            self.encode_words(words).take(word_indices), offsets
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode pre-tokens using the cache, calling :meth:`merge` for cache misses."""
        cached = self._cache.get(words)
        misses = words.filter(cached.is_null())
        merged = self.merge(misses)
        self._cache.put(misses, merged)
        return pc.replace_with_mask(cached, cached.is_null(), merged)

    def merge(self, words: pa.Array) -> pa.Array:
        """Apply BPE merges and return the packed token ids of each pre-token."""
        is_long = pc.greater(pc.binary_length(words), LONG_WORD_BYTES)
        long_word_ids = [
            self._merge_by_heap(word) for word in _to_bytes_list(words.filter(is_long))
        ]
        encoded = self._apply_rules(pc.if_else(is_long, b" ", words))
        encoded = pc.replace_with_mask(
            encoded, is_long, pa.array(long_word_ids, pa.large_binary())
        )
        for token, token_id in self.special_tokens.items():
            encoded = pc.if_else(
                pc.equal(words, token),
                np.array(token_id, TOKEN_ID_DTYPE).tobytes(),
                encoded,
            )
        return encoded

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids to text, skipping unknown ids. Invalid UTF-8 becomes U+FFFD."""
        content, offsets = get_bytes_and_offsets(packed_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError(f"packed ids take {TOKEN_ID_DTYPE.itemsize} bytes each")
        tokens = self._tokens.take(np.minimum(content.view(TOKEN_ID_DTYPE), self.size))
        texts = _to_bytes_list(
            concat_binary_groups(tokens, offsets // TOKEN_ID_DTYPE.itemsize)
        )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(WORD_CACHE_SIZE)

    @cached_property
    def _library(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def __getstate__(self) -> dict:
        return {
            name: vars(self)[name]
            for name in vars(self).keys() - {"_cache", "_library"}
        }

    def _merge_by_heap(self, word: bytes) -> bytes:
        tokens = self._library.model.tokenize(
            word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
        )
        return np.array([token.id for token in tokens], TOKEN_ID_DTYPE).tobytes()

    def _apply_rules(self, words: pa.Array) -> pa.Array:
        """Repeatedly apply each word's lowest-rank matching merge rule until no rule matches."""
        content, offsets = get_bytes_and_offsets(words)
        result = np.full(len(content), -1, np.int32)
        lengths = np.diff(offsets)
        ids = self._byte_ids[content]
        positions = np.arange(len(content), dtype=np.int32)
        ranks = self._rank(ids, np.roll(ids, -1))
        while len(ids):
            bounds = lengths_to_offsets(lengths)
            ranks[bounds[1:] - 1] = self._no_rule
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            is_active = np.repeat(min_ranks < self._no_rule, lengths)
            result[positions[~is_active]] = ids[~is_active]
            merge_indices = _drop_overlapping_merges(
                is_active & (ranks == np.repeat(min_ranks, lengths))
            )
            ids[merge_indices] = self._merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            is_active[merge_indices + 1] = False
            lengths = np.diff(lengths_to_offsets(is_active)[bounds])[
                min_ranks < self._no_rule
            ]
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            positions = positions[active_indices]
            ranks = ranks[active_indices]
            stale_indices = np.flatnonzero(ranks[:-1] < 0)
            ranks[stale_indices] = self._rank(
                ids[stale_indices], ids[stale_indices + 1]
            )
        return binary_array(
            result[result >= 0].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(result >= 0)[offsets],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, pair_indices = distinct(
            pa.array(left.astype(np.int64) * self.size + right)
        )
        keys = pairs.to_numpy()
        positions = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[positions] == keys, self._ranks[positions], self._no_rule
        )[pair_indices]


def _drop_overlapping_merges(is_candidate: np.ndarray) -> np.ndarray:
    """Return merge positions, keeping every other one from the left in runs such as ``aaaa``."""
    positions = np.flatnonzero(is_candidate)
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_start) & 1 == 0]


def _to_bytes_list(values: pa.Array) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _require_byte_level(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = definition["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_options))
        or any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE, without a normalizer, is supported"
        )


def _validate_merge_order(
    left: np.ndarray, right: np.ndarray, merged: np.ndarray, vocab_size: int
) -> None:
    """Check that no rule enables an earlier one; only then is merging all matches at once exact."""
    ranks = np.arange(len(merged))
    creation_rank = np.full(vocab_size, -1)
    np.maximum.at(creation_rank, merged, ranks)
    if (np.maximum(creation_rank[left], creation_rank[right]) > ranks).any():
        raise ValueError("a merge rule uses a token that a later rule makes")
