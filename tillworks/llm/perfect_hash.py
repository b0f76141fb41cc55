"""A minimal perfect hash function built from multi-level bit arrays (Limasset et al., "BBHash", 2017).

Each level hashes the remaining keys into twice as many bits. Keys without a collision set their bit,
and colliding keys fall through to the next level. A key's slot is its rank, the number of set bits before
its own, so n keys map to slots 0 to n - 1 using about 3.3 bits per key. Unknown keys map to an arbitrary
slot or to none, so the caller must verify the key stored in the slot.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tillworks.llm import ragged
from tillworks.llm.words import mix64

NO_SLOT = -1
_BITS_PER_KEY = 2
# Each level resolves about 60% of the remaining keys, so only duplicate keys reach this limit.
_MAX_LEVELS = 64


class PerfectHash(NamedTuple):
    """``bits`` holds all levels packed into 64-bit words, and ``levels`` holds each level's offset into ``bits``."""

    bits: np.ndarray
    levels: np.ndarray

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or ``NO_SLOT`` if it has none."""
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        word_ranks = ragged.offsets_from_counts(np.bitwise_count(self.bits))
        for level, (start, end) in enumerate(pairwise(self.levels.tolist())):
            positions = _places(keys[pending], level, end - start)
            word_idx = start + (positions >> 6).view(np.int64)
            bit_mask = np.uint64(1) << (positions & 63)
            found = self.bits[word_idx] & bit_mask > 0
            slots[pending[found]] = (
                word_ranks[word_idx]
                + np.bitwise_count(self.bits[word_idx] & bit_mask - 1)
            )[found]
            pending = pending[~found]
        return slots


def build(keys: np.ndarray) -> PerfectHash:
    """Build a minimal perfect hash over distinct ``keys``, each a row of unsigned 64-bit words."""
    levels = []
    while len(keys):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("The keys of a perfect hash must be distinct")
        n_words = _BITS_PER_KEY * len(keys) // 64 + 1
        positions = _places(keys, len(levels), n_words).view(np.int64)
        collision_free = np.bincount(positions, minlength=64 * n_words) == 1
        levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
        keys = keys[~collision_free[positions]]
    return PerfectHash(
        np.concatenate([np.empty(0, np.uint64), *levels]),
        ragged.offsets_from_counts(list(map(len, levels))),
    )


def _places(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(np.full(len(keys), level + 1))
    for column in keys.T:
        hashes = mix64(hashes ^ column)
    return hashes % np.uint64(64 * n_words)
