"""Array-backed hash tables for short words, with vectorized lookups and inserts."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallyfit.llm.arrays import get_bytes_and_offsets

# A key is the zero-padded word followed by its length, so each indexed word has a unique key.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view(np.uint64)
# Odd constants for multiply-shift hashing of the three parts of a key.
_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)


class WordIndex:
    """A linear-probing hash table that maps words to sequential IDs starting at 1.

    Holds up to ``capacity`` words of at most 23 bytes, using 32 to 40 bytes per entry.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.size = 0
        self._bits = (2 * max(capacity, 1) - 1).bit_length()
        self._slots = np.zeros(2**self._bits, np.int32)
        self._keys = np.zeros((capacity + 1, len(_MULTIPLIERS)), np.uint64)

    @staticmethod
    def takes(words: pa.Array) -> np.ndarray:
        """Return a boolean mask of the words that are short enough to index."""
        return np.diff(get_bytes_and_offsets(words)[1]) < _KEY_BYTES

    def add(self, words: pa.Array) -> None:
        """Assign the next IDs to ``words``, which must be new, distinct and short enough."""
        keys, slots = self._locate(words)
        ids = np.arange(self.size + 1, self.size + 1 + len(words))
        self._keys[ids] = keys
        self.size += len(words)
        while len(ids):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = ids[is_free]
            collided = self._slots[slots] != ids
            ids = ids[collided]
            slots = self._after(slots[collided])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the ID of each word, or 0 if it is not in the index."""
        keys, slots = self._locate(words)
        word_ids = np.zeros(len(words), np.int32)
        pending = np.arange(len(words))
        while len(pending):
            word_ids[pending] = candidate_ids = self._slots[slots]
            diff0, diff1, diff2 = (self._keys.take(candidate_ids, 0) ^ keys).T
            retry = np.flatnonzero((candidate_ids > 0) & (diff0 | diff1 | diff2 > 0))
            pending = pending[retry]
            keys = keys.take(retry, 0)
            slots = self._after(slots[retry])
        return word_ids

    def _locate(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, offsets = get_bytes_and_offsets(words)
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        key_bytes = sliding_window_view(np.pad(content, (0, _KEY_BYTES)), _KEY_BYTES)[
            offsets[:-1]
        ]
        keys = key_bytes.view(np.uint64)
        keys &= _KEY_MASKS.take(lengths, 0)
        key_bytes[:, -1] = lengths
        return keys, (keys @ _MULTIPLIERS >> 64 - self._bits).astype(np.int64)

    def _after(self, slots: np.ndarray) -> np.ndarray:
        return (slots + 1) & (len(self._slots) - 1)


class WordCache:
    """Caches binary values for up to ``capacity`` short words, evicting all entries on overflow."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._clear()

    def get(self, words: pa.Array) -> pa.Array:
        """Return the cached value for each word, or null on a cache miss."""
        return self._values.take(self._index.find(words))

    def put(self, words: pa.Array, values: pa.Array) -> None:
        """Cache values for new, distinct words, skipping any that are too long or over capacity."""
        cacheable_indices = np.flatnonzero(WordIndex.takes(words))[: self._capacity]
        if self._index.size + len(cacheable_indices) > self._capacity:
            self._clear()
        self._index.add(words.take(cacheable_indices))
        self._values = pa.concat_arrays([self._values, values.take(cacheable_indices)])

    def _clear(self) -> None:
        self._index = WordIndex(self._capacity)
        self._values = pa.nulls(1, pa.large_binary())
