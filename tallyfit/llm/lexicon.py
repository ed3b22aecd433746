"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat file.

Ids are emitted on the earliest arc that determines them. This often leaves states with identical
suffixes and outputs, which are deduplicated so that words share suffixes as well as prefixes
(Mihov and Maurel, "Direct Construction of Minimal Acyclic Subsequential Transducers", 2001).
"""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tallyfit.llm.byte_bpe import TOKEN_ID_DTYPE

# An arc label is either a byte value or the end-of-word marker.
_END_LABEL = 256
_NUM_LABELS = 257

Entry = tuple[tuple[int, ...], tuple[int, ...]]


def compile_lexicon(words: pa.Array, packed_ids: pa.Array) -> bytes:
    """Build and serialize an FST that maps each of the distinct ``words`` to its token ids.

    The file stores 32-bit integers in this order: start state, arc count, sorted arc keys
    (``state * 257 + label``), arc target states, arc output offsets, and outputs.
    """
    states: dict[tuple, int] = {(): 0}

    def build_state(entries: list[Entry], depth: int, n_emitted: int) -> int:
        arcs = []
        for label, group in groupby(entries, lambda entry: entry[0][depth]):
            subtree = list(group)
            output_prefix = (
                commonprefix([ids for _, ids in subtree])
                if subtree[1:]
                else subtree[0][1]
            )
            target = (
                0
                if label == _END_LABEL
                else build_state(subtree, depth + 1, len(output_prefix))
            )
            arcs.append((label, target, output_prefix[n_emitted:]))
        return states.setdefault(tuple(arcs), len(states))

    entries = sorted(
        ((*word, _END_LABEL), tuple(np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()))
        for word, ids in zip(words.to_pylist(), packed_ids.to_pylist(), strict=True)
    )
    start = build_state(entries, 0, 0)
    keys = [
        state * _NUM_LABELS + label
        for arcs, state in states.items()
        for label, _, _ in arcs
    ]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    offsets = lengths_to_offsets(np.fromiter(map(len, outputs), np.int64)).tolist()
    flat_outputs = [token_id for ids in outputs for token_id in ids]
    return np.array(
        [start, len(keys), *keys, *targets, *offsets, *flat_outputs], TOKEN_ID_DTYPE
    ).tobytes()


class Lexicon:
    """A compiled FST, memory-mapped so that all workers on an executor share one copy."""

    def __init__(self, path: str):
        data = np.asarray(np.memmap(path, TOKEN_ID_DTYPE, "r"))
        self._start, n_arcs = data[:2].tolist()
        sections = np.split(data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1])
        self._keys, self._targets, self._offsets, self._outputs = sections

    @property
    def n_states(self) -> int:
        """The number of states. The start state has the highest id."""
        return self._start + 1

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word, or null if it is not in the lexicon."""
        if not len(words) or not len(self._keys):
            return pa.nulls(len(words), pa.large_binary())
        is_accepted, word_indices, arcs = self._walk(words)
        output_sizes = (self._offsets[arcs + 1] - self._offsets[arcs]).astype(np.int64)
        emitting = np.flatnonzero(is_accepted[word_indices] & (output_sizes > 0))
        emitting = emitting[np.argsort(word_indices[emitting], kind="stable")]
        ids = self._outputs[
            concat_ranges(self._offsets[arcs[emitting]], output_sizes[emitting])
        ]
        lengths = np.bincount(
            word_indices[emitting], output_sizes[emitting], len(words)
        )
        return pc.if_else(
            is_accepted, binary_array(ids, lengths_to_offsets(lengths)), None
        )

    def _walk(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Traverse the FST for all words at once, one byte per step.

        Return a mask of accepted words, and the word index and arc index of each transition.
        """
        content, offsets = get_bytes_and_offsets(words)
        labels = np.insert(content.astype(TOKEN_ID_DTYPE), offsets[1:], _END_LABEL)
        active_words = np.arange(len(words))
        positions = offsets[:-1] + active_words
        states = np.full(len(words), self._start, TOKEN_ID_DTYPE)
        is_accepted = np.zeros(len(words), bool)
        word_indices = []
        arc_indices = []
        while len(active_words):
            keys = states * _NUM_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys[:-1], keys)
            has_arc = self._keys[arcs] == keys
            word_indices.append(active_words[has_arc])
            arc_indices.append(arcs[has_arc])
            is_end = labels[positions] == _END_LABEL
            is_accepted[active_words[has_arc & is_end]] = True
            remaining = np.flatnonzero(has_arc & ~is_end)
            active_words = active_words[remaining]
            positions = positions[remaining] + 1
            states = self._targets[arcs[remaining]]
        return is_accepted, np.concatenate(word_indices), np.concatenate(arc_indices)
