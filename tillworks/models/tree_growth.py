"""Level-wise training of a single regression tree on weighted samples."""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so the package doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = -1


class SparseFeatures(NamedTuple):
    """Feature matrix in COO format, with ``cell`` as the sample index. Features with omitted entries must be >= 0."""

    cell: np.ndarray
    feature: np.ndarray
    value: np.ndarray


class Tree(NamedTuple):
    """Per-node arrays in level order. Samples with ``feature`` above ``threshold`` go to the right child, ``left`` + 1.

    ``moments`` holds the weight, sum of labels and sum of squared labels. ``gain`` is the variance reduction.
    """

    moments: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray


def grow(
    entries: SparseFeatures, moments: np.ndarray, max_depth: int
) -> tuple[Tree, np.ndarray]:
    """Fit a tree to per-sample ``moments`` by greedily minimising squared error; return it and each sample's leaf.

    Zero-weight samples don't affect the splits but are still assigned to a leaf.
    """
    node_ids, level_start, level_size, levels = (
        np.zeros(len(moments), np.int64),
        0,
        1,
        [],
    )
    while level_size:
        active = node_ids >= level_start
        node_moments = np.column_stack(
            [
                np.bincount(node_ids[active] - level_start, column[active], level_size)
                for column in moments.T
            ]
        )
        level = Tree(
            node_moments,
            np.full(level_size, LEAF),
            np.full(level_size, LEAF),
            np.zeros(level_size),
            np.zeros(level_size),
        )
        entries = SparseFeatures(*(column[active[entries.cell]] for column in entries))
        nodes, *split = _find_best_splits(
            entries,
            node_ids[entries.cell] - level_start,
            moments[entries.cell],
            node_moments,
        )
        if len(levels) < max_depth:
            level.feature[nodes], level.threshold[nodes], level.gain[nodes] = split
            level.left[nodes] = level_start + level_size + 2 * np.arange(len(nodes))
        levels.append(level)

        entry_nodes = node_ids[entries.cell] - level_start
        right_samples = entries.cell[
            (entries.feature == level.feature[entry_nodes])
            & (entries.value > level.threshold[entry_nodes])
        ]
        node_ids[active] = np.maximum(
            level.left[node_ids[active] - level_start], node_ids[active]
        )
        node_ids[right_samples] += 1
        level_start, level_size = level_start + level_size, 2 * np.count_nonzero(
            level.left != LEAF
        )
    return Tree(*map(np.concatenate, zip(*levels))), node_ids


def _find_best_splits(
    entries: SparseFeatures,
    nodes: np.ndarray,
    moments: np.ndarray,
    node_moments: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return nodes with positive gain and their best feature, threshold and gain. Ties go to the first feature."""
    order = np.lexsort((-entries.value, entries.feature, nodes))
    order = order[moments[order, 0] > 0]
    nodes = nodes[order]
    features = entries.feature[order]
    values = entries.value[order]
    sorted_moments = moments[order, :2]
    is_group_start = (np.diff(nodes, prepend=-1) != 0) | (
        np.diff(features, prepend=-1) != 0
    )
    cumulative = np.cumsum(sorted_moments, axis=0)
    right = (
        cumulative
        - (cumulative - sorted_moments)[is_group_start][np.cumsum(is_group_start) - 1]
    )
    left = node_moments[nodes, :2] - right
    next_lower = np.where(np.roll(is_group_start, -1), 0, np.roll(values, -1))

    candidates = np.flatnonzero((next_lower < values) & (left[:, 0] > 0))
    (left_weight, left_sum), (right_weight, right_sum) = (
        left[candidates].T,
        right[candidates].T,
    )
    mean_diff = left_sum / left_weight - right_sum / right_weight
    gains = left_weight * right_weight * (mean_diff / (left_weight + right_weight)) ** 2
    ranked = np.lexsort((-gains, nodes[candidates]))
    best = ranked[
        (np.diff(nodes[candidates][ranked], prepend=-1) != 0) & (gains[ranked] > 0)
    ]
    return (
        nodes[candidates[best]],
        features[candidates[best]],
        (values + next_lower)[candidates[best]] / 2,
        gains[best],
    )
