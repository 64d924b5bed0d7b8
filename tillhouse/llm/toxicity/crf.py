"""A linear-chain conditional random field with two tags, clean and toxic.

A tag sequence's score is the sum of its toxic tokens' feature weights, plus a ``coupling`` weight for each
toxic-to-toxic transition. With two tags, any transition matrix can be written in this form. Sequences are
batched by concatenating them into one chain and disabling the coupling at sequence boundaries.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Scores are clipped to this magnitude to keep the odds within float64 range.
SCORE_LIMIT = 50.0


class Weights(NamedTuple):
    features: np.ndarray
    bias: float
    coupling: float


def marginals(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get P(token is toxic) and P(token and its predecessor are both toxic)."""
    odds = np.exp(scores.clip(-SCORE_LIMIT, SCORE_LIMIT))
    transitions = np.full(len(scores) + 1, math.exp(coupling))
    transitions[offsets] = 1
    forward = _forward_filter(odds, transitions[:-1])
    backward = _forward_filter(odds[::-1], transitions[:0:-1])[::-1]
    toxic_probs = 1 / (1 + odds / (forward * backward))
    prev_toxic_odds = transitions[:-1] * np.roll(forward, 1)
    prev_toxic_odds[offsets[offsets < len(scores)]] = 0
    return toxic_probs, toxic_probs * prev_toxic_odds / (1 + prev_toxic_odds)


def fit(
    features: np.ndarray,
    n_features: int,
    tags: np.ndarray,
    offsets: np.ndarray,
    penalty: float = 0.1,
    steps: int = 50,
) -> Weights:
    """Maximise the likelihood of ``tags`` with an L2 ``penalty``, using resilient backpropagation (Rprop).

    ``features`` holds feature indices, one row per template and one column per token.
    """
    both_toxic = tags & np.roll(tags, 1)
    both_toxic[offsets[offsets < len(tags)]] = False
    # Regularise the bias towards a "clean" prior, so a model fitted to an empty sample predicts clean.
    prior = np.concatenate([np.zeros(n_features), [-5.0, 0.0]])
    params = prior.copy()
    step_sizes = np.full(len(prior), 0.2)
    prev_grad = np.zeros(len(prior))
    for _ in range(steps):
        toxic_probs, pair_probs = marginals(
            params[features].sum(axis=0) + params[-2], params[-1], offsets
        )
        errors = toxic_probs - tags
        feature_grad = sum(
            np.bincount(template, errors, n_features) for template in features
        )
        grad = np.append(
            feature_grad, [errors.sum(), pair_probs.sum() - both_toxic.sum()]
        ) + penalty * (params - prior)
        sign_changed = grad * prev_grad < 0
        step_sizes = np.where(
            sign_changed, step_sizes / 2, np.minimum(step_sizes * 1.2, 1)
        )
        prev_grad = np.where(sign_changed, 0, grad)
        params -= step_sizes * np.sign(prev_grad)
    return Weights(params[:-2], params[-2], params[-1])


def _forward_filter(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the odds that each token is toxic, given the tokens up to and including it.

    The recursion is sequential, so it is vectorised across about √n blocks of the chain. The first pass computes
    each block's transfer matrix. These give each block's initial odds, from which the second pass starts.
    """
    size = len(odds)
    block_size = math.isqrt(size) + 1

    def to_blocks(values: np.ndarray) -> np.ndarray:
        return (
            np.pad(values, (0, -size % block_size), constant_values=1)
            .reshape(-1, block_size)
            .T.copy()
        )

    odds = to_blocks(odds)
    transitions = to_blocks(transitions)
    clean = np.array([[1.0], [0.0]])
    toxic = np.array([[0.0], [1.0]])
    for step_odds, step_transitions in zip(odds, transitions):
        clean, toxic = clean + toxic, step_odds * (clean + step_transitions * toxic)
        scale = clean[0] + toxic[0]
        clean, toxic = clean / scale, toxic / scale
    initial_odds = [0.0]
    for clean_a, clean_b, toxic_a, toxic_b in zip(*clean.tolist(), *toxic.tolist()):
        initial_odds.append(
            (toxic_a + toxic_b * initial_odds[-1])
            / (clean_a + clean_b * initial_odds[-1])
        )
    prev_odds = np.array(initial_odds[:-1])
    for step_odds, step_transitions in zip(odds, transitions):
        step_odds *= (1 + step_transitions * prev_odds) / (1 + prev_odds)
        prev_odds = step_odds
    return odds.T.reshape(-1)[:size]
