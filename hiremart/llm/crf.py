"""A linear-chain conditional random field (CRF) for BIO tagging.

Follows Lafferty, McCallum and Pereira (2001). Each token is a column of feature indices, and its
score for a tag is the sum of their weights. Every sequence starts from an implicit OUTSIDE tag.
"""

from __future__ import annotations

import numpy as np

from hiremart.llm.arrays import lengths_to_offsets

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_BATCH_SEQUENCES = 64


def emission_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the emission score of each token for each tag, with tags on the last axis."""
    return sum(weights.take(feature_ids, axis=0) for feature_ids in features)


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Decode the most likely tags for concatenated sequences beginning at offsets ``starts``.

    The recursion is a matrix product in the (max, +) semiring. Evaluating it as a balanced tree
    and backtracking from the root keeps the number of array operations logarithmic in the
    sequence length (Hassan et al., 2021).
    """
    if not len(scores):
        return np.zeros(0, np.int64)
    # Scores relative to the all-OUTSIDE path stay small enough for single precision.
    scores = np.ascontiguousarray((scores - scores[:, :1]).T, np.float32)
    steps = (transitions - transitions[OUTSIDE, OUTSIDE]).astype(np.float32)[
        :, :, None
    ] + scores
    steps[:, :, starts] = steps[OUTSIDE][:, starts]

    levels = []
    while (count := steps.shape[2]) > 1:
        left = steps[:, :, 0::2].copy()
        right = np.zeros_like(steps[:, :, 0::2], order="C")
        right[:, :, : count // 2] = steps[:, :, 1::2]
        steps = left[:, OUTSIDE, None] + right[OUTSIDE]
        for tag in (BEGIN, INSIDE):
            np.maximum(steps, left[:, tag, None] + right[tag], out=steps)
        levels.append((left, right, count))

    end_tags = steps[OUTSIDE].argmax(axis=0)
    for left, right, count in reversed(levels):
        prev_tags = np.append(OUTSIDE, end_tags[:-1])
        pair_idx = np.arange(len(end_tags))
        mid_tags = (
            left[prev_tags, :, pair_idx] + right[:, end_tags, pair_idx].T
        ).argmax(axis=1)
        end_tags = np.stack([mid_tags, end_tags], axis=1).ravel()[:count]
    return end_tags


def pair_marginals(
    scores: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Compute each token's (previous tag, current tag) marginals with forward-backward.

    ``scores`` is indexed by position, sequence and tag. ``mask`` is false at padded positions.
    """
    potentials = np.exp(
        transitions + (scores - scores.max(axis=2, keepdims=True))[:, :, None]
    )
    potentials[~mask] = 1
    forward = np.zeros_like(scores)
    backward = np.ones_like(scores)
    forward[0, :, OUTSIDE] = 1
    for pos in range(1, len(scores)):
        alpha = np.einsum("si,sij->sj", forward[pos - 1], potentials[pos - 1])
        beta = np.einsum("sij,sj->si", potentials[-pos], backward[-pos])
        forward[pos] = alpha / alpha.sum(axis=1, keepdims=True)
        backward[-pos - 1] = beta / beta.sum(axis=1, keepdims=True)
    joint = forward[..., None] * potentials * backward[:, :, None]
    return joint / joint.sum(axis=(2, 3), keepdims=True)


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    epochs: int = 6,
    learning_rate: float = 0.3,
    seed: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and transitions with AdaGrad on sequences of the given ``lengths``."""
    rng = np.random.default_rng(seed)
    one_hot = np.eye(len(TAGS))
    # Store the transitions as three extra feature rows, one per previous tag.
    weights = np.zeros((n_features + len(TAGS), len(TAGS)))
    grad_sq_sum = np.ones_like(weights)
    starts = lengths_to_offsets(lengths)
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(lengths))
        for batch_start in range(0, len(order), _BATCH_SEQUENCES):
            batch = order[batch_start : batch_start + _BATCH_SEQUENCES]
            position = np.arange(lengths[batch].max())[:, None]
            mask = position < lengths[batch]
            token_idx = np.where(mask, starts[batch] + position, 0)
            prev_tags = np.where(position > 0, tags[token_idx - 1], OUTSIDE)
            observed = (
                one_hot[prev_tags][..., None] * one_hot[tags[token_idx]][:, :, None]
            )
            scores = emission_scores(weights, features[:, token_idx])
            error = (pair_marginals(scores, weights[n_features:], mask) - observed)[
                mask
            ]

            active, inverse = np.unique(
                features[:, token_idx[mask]], return_inverse=True
            )
            tag_errors = np.tile(error.sum(axis=1), (len(features), 1)).T
            gradient = np.stack(
                [np.bincount(inverse.ravel(), err) for err in tag_errors], axis=1
            )
            gradient = np.vstack([gradient, error.sum(axis=0)])
            active = np.append(active, n_features + np.array(TAGS))
            grad_sq_sum[active] += gradient**2
            weights[active] -= learning_rate * gradient / np.sqrt(grad_sq_sum[active])
    return weights[:n_features].astype(np.float32), weights[n_features:]
