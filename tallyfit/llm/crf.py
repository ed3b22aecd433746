"""Forward-backward inference for a linear-chain conditional random field with two tags.

With tags ``y`` of 0 or 1, any such CRF can be written as::

    P(y) ~ exp(sum(score[t] * y[t] + coupling[t] * y[t - 1] * y[t]))

A coupling of 0 makes adjacent tags independent, so many texts can be batched into one chain.
"""

import math
from typing import NamedTuple

import numpy as np

# Clip scores to prevent overflow. Probabilities already saturate in double precision at this value.
_MAX_SCORE = 60


class Marginals(NamedTuple):
    """Per-token marginals: ``single`` is P(y[t] = 1) and ``pair`` is P(y[t - 1] = y[t] = 1)."""

    single: np.ndarray
    pair: np.ndarray


def marginals(scores: np.ndarray, couplings: np.ndarray) -> Marginals:
    """Compute the exact marginals of a chain. The first coupling is ignored."""
    if not len(scores):
        return Marginals(np.zeros(0), np.zeros(0))
    unary = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    pairwise = np.exp(couplings[1:])
    forward = _forward_odds(unary, np.append(1, pairwise))
    backward = _forward_odds(unary[::-1], np.append(1, pairwise[::-1]))[::-1]
    odds = forward * backward / unary
    probs = odds / (1 + odds)
    prev_odds = pairwise * forward[:-1]
    return Marginals(probs, np.append(0, probs[1:] * prev_odds / (1 + prev_odds)))


def _forward_odds(unary: np.ndarray, pairwise: np.ndarray) -> np.ndarray:
    """Compute the odds of tag 1 at each position, given the tokens up to that position.

    To vectorize the sequential recurrence, split the chain into about sqrt(n) blocks. The first
    pass computes each block's transfer matrix; the second runs each block from its initial odds.
    """
    n_tokens = len(unary)
    block_size = math.isqrt(len(unary)) + 1
    unary, pairwise = (
        np.append(factors, np.ones(block_size**2 - n_tokens))
        .reshape(block_size, block_size)
        .T.copy()
        for factors in (unary, pairwise)
    )
    alpha_0, alpha_1 = np.repeat(np.eye(2)[:, :, None], block_size, 2)
    for unary_t, pairwise_t in zip(unary, pairwise):
        total = alpha_0 + alpha_1
        scale = 1 / (total[0] + total[1])
        alpha_0, alpha_1 = total * scale, (alpha_0 + pairwise_t * alpha_1) * (
            unary_t * scale
        )
    initial_odds = [0.0]
    for m00, m10, m01, m11 in zip(*alpha_0.tolist(), *alpha_1.tolist()):
        initial_odds.append(
            (m01 + m11 * initial_odds[-1]) / (m00 + m10 * initial_odds[-1])
        )
    odds = np.array(initial_odds[:-1])
    for unary_t, pairwise_t in zip(unary, pairwise):
        unary_t *= (1 + pairwise_t * odds) / (1 + odds)
        odds = unary_t
    return unary.T.ravel()[:n_tokens]
