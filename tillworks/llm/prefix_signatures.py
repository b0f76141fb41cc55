"""Prefix-filter signatures: the token combinations used as join keys in a set similarity join.

Implements the partitioned k-wise scheme of Wang et al., "Local Similarity Search for Unstructured Text"
(SIGMOD 2016). Tokens are sorted by ascending frequency and grouped into frequency classes. A class 1
token is a signature on its own; a class k signature combines k tokens, which is selective even when each
token is common. To limit combinations, each class is hashed into buckets and tokens only combine within a bucket.

To share no signature from a bucket, another set must be missing all but k - 1 of its tokens. The prefix is
extended until these required mismatches exceed what the similarity threshold allows, so no similar pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tillworks.llm import ragged


def min_overlap(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Return the minimum number of tokens a set of this size must share to reach ``percent`` similarity."""
    return -(-size * percent // 100)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    percent: int,
    class_limits: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sorted set's signatures, each with an upper bound on the overlap if it is the first one shared.

    Tokens with frequency 0 are unique to this set: they count towards the prefix but aren't indexed.
    Class k covers the frequencies above ``class_limits[k - 2]``.
    """
    order = np.argsort(frequencies, kind="stable")
    tokens = tokens[order]
    frequencies = frequencies[order]
    size = len(tokens)
    required_overlap = min_overlap(len(tokens), percent)
    classes = 1 + np.searchsorted(class_limits, frequencies)
    n_unshared = np.count_nonzero(frequencies == 0)
    n_rare = np.count_nonzero(classes == 1)
    rare_positions = np.arange(n_unshared, min(n_rare, size - required_overlap + 1))
    parts = [(tokens[rare_positions], size - rare_positions)]
    if size - n_rare >= required_overlap:
        # Both sets must use the same buckets, so derive the count from the smaller size, floored to a power of two.
        for level in range(required_overlap.bit_length() - 1, size.bit_length()):
            n_buckets = (min_overlap(1 << level, percent) - 1) // sum(
                range(len(class_limits) + 1)
            )
            parts += _combination_signatures(
                tokens[n_rare:], classes[n_rare:], n_buckets, required_overlap
            )
    keys, overlaps = map(np.concatenate, zip(*parts))
    overlap_order = np.argsort(-overlaps)
    keys, first_indices = np.unique(keys[overlap_order], return_index=True)
    return keys.view(np.int64), overlaps[overlap_order[first_indices]]


def _combination_signatures(
    tokens: np.ndarray, classes: np.ndarray, n_buckets: int, required_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signatures for frequent tokens, falling back to single tokens if the set is too small to bucket."""
    if not n_buckets:
        classes, n_buckets = np.ones_like(classes), 1
    bucket_ids = classes * n_buckets + (tokens % np.uint64(n_buckets)).view(np.int64)
    order = np.argsort(bucket_ids, kind="stable")
    rank_in_bucket = ragged.concat_ranges(
        0, np.diff(ragged.run_starts(bucket_ids[order]), append=len(tokens))
    )
    ends_signature = np.empty(len(tokens), bool)
    ends_signature[order] = rank_in_bucket >= classes[order] - 1
    overlaps = len(tokens) - ragged.offsets_from_counts(ends_signature)[:-1]

    # Build each combination backwards from its last token, adding earlier tokens from the same bucket.
    positions = np.flatnonzero((ends_signature & (overlaps >= required_overlap))[order])
    keys = tokens[order[positions]]
    n_remaining = classes[order[positions]] - 1
    overlaps = overlaps[order[positions]]
    while len(positions):
        is_complete = n_remaining == 0
        yield keys[is_complete], overlaps[is_complete]
        n_choices = np.where(is_complete, 0, rank_in_bucket[positions])
        positions = ragged.concat_ranges(positions - n_choices, n_choices)
        keys = np.repeat(keys, n_choices) + tokens[order[positions]]
        n_remaining = np.repeat(n_remaining - 1, n_choices)
        overlaps = np.repeat(overlaps, n_choices)
