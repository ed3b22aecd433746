"""Features, training and marginal inference for a conditional random field (CRF) word tagger."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm import crf
from tallyfit.llm.arrays import (
    binary_array,
    distinct,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from tallyfit.llm.characters import CharacterClasses


class Feature(NamedTuple):
    """A feature template that slices the word at offset ``shift`` from the current token.

    ``variance`` is the prior variance of the feature's weights.
    """

    name: str
    shift: int
    start: int
    stop: int | None
    variance: float


STEM_LENGTHS = (3, 5, 7)
FEATURES = (
    Feature("word", 0, 0, None, 10.0),
    *(Feature("stem", 0, 0, length, 3.0) for length in STEM_LENGTHS),
    Feature("suffix", 0, -4, None, 0.3),
    Feature("previous word", -1, 0, None, 0.3),
    Feature("next word", 1, 0, None, 0.3),
)
# Priors for the bias and coupling. An untrained model gives each token a tag probability near 0.
PRIOR_BIAS = -8.0
BIAS_VARIANCE = 25.0
COUPLING_VARIANCE = 4.0
TRAINING_STEPS = 60


class Tokens(NamedTuple):
    """Dictionary-encoded sequences of lowercase words.

    Sequence ``i`` consists of the ``words`` at indices ``places[offsets[i]:offsets[i + 1]]``.
    """

    words: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, tokens: pa.Array, offsets: np.ndarray) -> "Tokens":
        """Encode a flat array of ``tokens`` as sequences delimited by ``offsets``."""
        words, word_indices = distinct(tokens)
        return cls(pc.utf8_lower(words.cast(pa.string())), word_indices, offsets)

    def values(self, feature: Feature) -> pa.Array:
        """Extract the feature's substring from each word."""
        start, stop = feature.start, feature.stop
        return (
            pc.utf8_slice_codeunits(self.words, start, stop)
            if start or stop
            else self.words
        )

    def neighbours(self, shift: int) -> np.ndarray:
        """Return the word index at offset ``shift`` (-1, 0 or 1) from each token.

        Positions outside the token's sequence get the sentinel ``len(words)``.
        """
        word_indices = np.roll(self.places, -shift).astype(np.int64)
        if shift and len(word_indices):
            word_indices[(self.offsets - (shift > 0)) % len(word_indices)] = len(
                self.words
            )
        return word_indices

    def follows_another(self) -> np.ndarray:
        """Return a mask of the tokens that are not first in their sequence."""
        return self.neighbours(-1) < len(self.words)


def tokenize(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Split texts into runs of letters, marks and digits.

    Return the tokens and their start and end offsets in the texts' concatenated bytes.
    """
    content, offsets = get_bytes_and_offsets(texts)
    is_word_byte = _build_word_character_classes().of_bytes(content).view(bool)
    continues_token = np.append(False, is_word_byte) & np.append(is_word_byte, False)
    continues_token[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_token[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_token[1:]) + 1
    tokens = binary_array(content[is_word_byte], lengths_to_offsets(ends - starts))
    return Tokens.of(tokens, np.searchsorted(starts, offsets)), starts, ends


@dataclass(frozen=True)
class Tagger:
    """A CRF with a vocabulary and weights for each of ``FEATURES``, plus bias and coupling."""

    values: list[pa.Array]
    weights: list[np.ndarray]
    bias: float
    coupling: float

    @classmethod
    def fit(cls, tokens: Tokens, tags: np.ndarray) -> "Tagger":
        """Fit maximum a posteriori (MAP) weights, given one boolean tag per token."""
        vocabs, feature_ids = [], []
        for feature in FEATURES:
            vocab, vocab_indices = distinct(tokens.values(feature))
            vocabs.append(vocab)
            feature_ids.append(
                np.append(vocab_indices, len(vocab))[tokens.neighbours(feature.shift)]
            )
        sizes = [*map(len, vocabs), 1, 1]
        variances = [
            *(feature.variance for feature in FEATURES),
            BIAS_VARIANCE,
            COUPLING_VARIANCE,
        ]
        prior_mean = np.append(np.zeros(sum(sizes) - 2), [PRIOR_BIAS, 0])
        has_previous = tokens.follows_another()
        n_tagged_pairs = (tags & np.roll(tags, 1) & has_previous).sum()

        def build_tagger(parameters: np.ndarray) -> Tagger:
            return cls(
                vocabs, np.split(parameters, np.cumsum(sizes))[:-3], *parameters[-2:]
            )

        def compute_gradient(parameters: np.ndarray) -> np.ndarray:
            tagger = build_tagger(parameters)
            scores = sum(
                np.append(w, 0)[ids] for w, ids in zip(tagger.weights, feature_ids)
            )
            unary, pairwise = crf.marginals(
                tagger.bias + scores, tagger.coupling * has_previous
            )
            residuals = tags - unary
            feature_grads = [
                np.bincount(ids, residuals, n)[:n] for ids, n in zip(feature_ids, sizes)
            ]
            likelihood_grad = np.hstack(
                [
                    *feature_grads,
                    residuals.sum(),
                    n_tagged_pairs - pairwise[has_previous].sum(),
                ]
            )
            return likelihood_grad - (parameters - prior_mean) / np.repeat(
                variances, sizes
            )

        return build_tagger(_maximize_with_rprop(compute_gradient, prior_mean))

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is tagged, given its whole sequence."""
        scores = np.full(len(tokens.places), self.bias)
        for feature, vocab, weights in zip(
            FEATURES, self.values, self.weights, strict=True
        ):
            vocab_indices = (
                pc.index_in(tokens.values(feature), vocab)
                .fill_null(len(vocab))
                .to_numpy()
            )
            word_weights = np.append(weights, 0)[np.append(vocab_indices, len(vocab))]
            scores += word_weights[tokens.neighbours(feature.shift)]
        return crf.marginals(scores, self.coupling * tokens.follows_another()).single

    def pruned(self, min_weight: float) -> "Tagger":
        """Return a copy without feature values whose absolute weight is below ``min_weight``."""
        keep_masks = [np.abs(weights) >= min_weight for weights in self.weights]
        vocabs = [vocab.filter(mask) for vocab, mask in zip(self.values, keep_masks)]
        weights = [weights[mask] for weights, mask in zip(self.weights, keep_masks)]
        return Tagger(vocabs, weights, self.bias, self.coupling)


def _maximize_with_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray], initial: np.ndarray
) -> np.ndarray:
    """Maximize with Rprop, whose per-weight step sizes fit rare words as fast as frequent ones."""
    parameters = initial.copy()
    step_sizes = np.full(len(initial), 0.1)
    prev_direction = np.zeros(len(initial))
    for _ in range(TRAINING_STEPS):
        direction = np.sign(gradient_fn(parameters))
        sign_product = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
            1,
        )
        prev_direction = np.where(sign_product < 0, 0, direction)
        parameters += step_sizes * prev_direction
    return parameters


@cache
def _build_word_character_classes() -> CharacterClasses:
    return CharacterClasses(
        lambda character: unicodedata.category(character)[0] in "LMN"
    )
