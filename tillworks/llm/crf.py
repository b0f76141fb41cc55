"""A linear-chain conditional random field (Lafferty et al., 2001) over batches of sequences.

Batches use a packed, time-major layout: all first words, then all second words, and so on, with the
longest sequence first. One vectorised NumPy step then advances every active sequence, without padding.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillworks.llm import ragged

SEGMENT_WORDS = 512
_MAX_ATTEMPTS = 3


class Lattice:
    """The packed layout of sequences with the given offsets. ``order`` lists word indices in time-major order."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        step_offsets = ragged.offsets_from_counts(batch_sizes)
        self.order = offsets[
            longest_first[ragged.concat_ranges(0, batch_sizes)]
        ] + ragged.parent_indices(step_offsets)
        # For each time step after the first, the slices of the previous words and the current words.
        self.steps = [
            (slice(prev, prev + count), slice(curr, curr + count))
            for prev, curr, count in zip(
                step_offsets.tolist(),
                step_offsets[1:].tolist(),
                batch_sizes[1:].tolist(),
            )
        ]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, lattice: Lattice
) -> np.ndarray:
    """Return each word's label on the most likely path, given ``scores[word, label]`` and ``transitions[from, to]``."""
    path_scores = np.ascontiguousarray(scores[lattice.order].T)
    return _backtrack(
        _forward_pass(path_scores, transitions, lattice), transitions, lattice
    )


def decode(
    scores: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    piece: int = SEGMENT_WORDS,
) -> np.ndarray:
    """Viterbi-decode the sequences at ``offsets``, segmenting those longer than ``piece`` to limit NumPy steps."""
    lengths = np.diff(offsets)
    labels = np.empty(len(scores), np.int64)
    is_long = np.repeat(lengths > piece, lengths)
    labels[~is_long] = viterbi(
        scores[~is_long],
        transitions,
        Lattice(ragged.offsets_from_counts(lengths[lengths <= piece])),
    )
    labels[is_long] = _viterbi_segmented(
        scores[is_long],
        transitions,
        ragged.offsets_from_counts(lengths[lengths > piece]),
        piece,
    )
    return labels


def _viterbi_segmented(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray, piece: int
) -> np.ndarray:
    """Decode all segments in parallel from estimated boundary scores, iterating until those scores converge.

    The effect of a segment's initial scores fades quickly, so the second iteration usually converges.
    After ``_MAX_ATTEMPTS`` iterations without convergence, retry with longer segments.
    """
    n_splits = (np.diff(offsets) - 1) // piece
    boundaries = np.repeat(offsets[:-1], n_splits) + piece * ragged.concat_ranges(
        1, n_splits
    )
    lattice = Lattice(np.union1d(offsets, boundaries))
    packed_indices = np.empty_like(lattice.order)
    packed_indices[lattice.order] = np.arange(len(packed_indices))
    emissions = np.ascontiguousarray(scores[lattice.order].T)
    incoming = np.float32(0)
    for _ in range(_MAX_ATTEMPTS):
        path_scores = emissions.copy()
        path_scores[:, packed_indices[boundaries]] += incoming
        end_scores = _forward_pass(path_scores, transitions, lattice)[
            :, packed_indices[boundaries - 1]
        ]
        prev_incoming = incoming
        incoming = (
            (end_scores - end_scores.max(axis=0))[:, None] + transitions[:, :, None]
        ).max(axis=0)
        if np.all(prev_incoming == incoming):
            labels = _backtrack(path_scores, transitions, lattice)
            for boundary in boundaries[::-1].tolist():
                _backtrack_across_segments(
                    labels, boundary, path_scores, transitions, packed_indices, piece
                )
            return labels
    return _viterbi_segmented(scores, transitions, offsets, 8 * piece)


def _forward_pass(
    path_scores: np.ndarray, transitions: np.ndarray, lattice: Lattice
) -> np.ndarray:
    for prev, curr in lattice.steps:
        path_scores[:, prev] -= path_scores[0, prev].copy()
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    return path_scores


def _backtrack(
    path_scores: np.ndarray, transitions: np.ndarray, lattice: Lattice
) -> np.ndarray:
    path = path_scores.argmax(axis=0)
    for prev, curr in reversed(lattice.steps):
        path[prev] = (path_scores[:, prev] + transitions[:, path[curr]]).argmax(axis=0)
    labels = np.empty_like(path)
    labels[lattice.order] = path
    return labels


def _backtrack_across_segments(
    labels: np.ndarray,
    boundary: int,
    path_scores: np.ndarray,
    transitions: np.ndarray,
    packed_indices: np.ndarray,
    piece: int,
) -> None:
    """Backtrack from a segment's first word into the previous segment, updating ``labels`` until the paths merge."""
    for word_index in range(boundary - 1, boundary - 1 - piece, -1):
        label = (
            path_scores[:, packed_indices[word_index]]
            + transitions[:, labels[word_index + 1]]
        ).argmax()
        if label == labels[word_index]:
            return
        labels[word_index] = label


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lattice: Lattice
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-word label marginals and expected transition counts with the forward-backward algorithm."""
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))[lattice.order]
    exp_transitions = np.exp(transitions)
    forward = _normalise_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for prev, curr in lattice.steps:
        forward[curr] = _normalise_rows(
            forward[prev] @ exp_transitions * exp_emissions[curr]
        )
    pairwise_sums = np.zeros_like(exp_transitions)
    for prev, curr in reversed(lattice.steps):
        weighted_backward = exp_emissions[curr] * backward[curr]
        raw_backward = weighted_backward @ exp_transitions.T
        pairwise_sums += (
            forward[prev] / (forward[prev] * raw_backward).sum(axis=1, keepdims=True)
        ).T @ weighted_backward
        backward[prev] = _normalise_rows(raw_backward)
    marginals = np.empty_like(exp_emissions)
    marginals[lattice.order] = _normalise_rows(forward * backward)
    return marginals, pairwise_sums * exp_transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


class Weights(NamedTuple):
    """CRF parameters: emission weights ``features[feature, label]`` and transition weights ``transitions[from, to]``."""

    features: np.ndarray
    transitions: np.ndarray


def fit(
    features: np.ndarray,
    feature_offsets: np.ndarray,
    labels: np.ndarray,
    sequence_offsets: np.ndarray,
    *,
    l2_penalty: float = 0.1,
    steps: int = 60,
    learning_rate: float = 0.5,
) -> Weights:
    """Maximise the L2-regularised log-likelihood of ``labels`` using AdaGrad on the exact gradient.

    Word i has the features ``features[feature_offsets[i]:feature_offsets[i + 1]]`` and must have at
    least one. Feature and label ids are zero-based.
    """
    lattice = Lattice(sequence_offsets)
    n_labels = labels.max() + 1
    one_hot = np.eye(n_labels)[labels]
    observed_counts = np.zeros((n_labels, n_labels))
    for prev, curr in lattice.steps:
        np.add.at(
            observed_counts,
            (labels[lattice.order[prev]], labels[lattice.order[curr]]),
            1,
        )

    word_indices = ragged.parent_indices(feature_offsets)
    weights = Weights(
        np.zeros((features.max() + 1, n_labels)), np.zeros((n_labels, n_labels))
    )
    accumulators = [np.full_like(param, 1e-2) for param in weights]
    for _ in range(steps):
        scores = np.stack(
            [
                np.bincount(word_indices, column[features])
                for column in weights.features.T
            ],
            axis=1,
        )
        marginals, expected_counts = forward_backward(
            scores, weights.transitions, lattice
        )
        feature_gradient = np.stack(
            [
                np.bincount(features, column[word_indices])
                for column in (one_hot - marginals).T
            ],
            axis=1,
        )
        for param, accumulator, gradient in zip(
            weights, accumulators, (feature_gradient, observed_counts - expected_counts)
        ):
            gradient -= l2_penalty * param
            accumulator += gradient**2
            param += learning_rate * gradient / np.sqrt(accumulator)
    return weights
