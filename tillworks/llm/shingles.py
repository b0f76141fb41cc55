"""Word shingle sets for a batch of texts. A text shorter than the shingle width yields a single shingle."""

from __future__ import annotations

import hashlib
from itertools import pairwise

import numpy as np

from tillworks.llm import ragged
from tillworks.llm.words import SpacedWords, build_ngrams

BITMAP_WORDS = 16


class ShingleSets:
    """The distinct shingles of each text, compared by exact words. Text i spans ``offsets[i]:offsets[i + 1]``.

    ``ids`` uniquely identify shingles within this batch and are sorted in ascending order within each text.
    """

    def __init__(self, words: SpacedWords, width: int):
        self.words, self.width = words, width
        self._places, self._bounds = _pad_word_indices(words, width)
        counts = np.maximum(np.diff(self._bounds) - (width - 1), 0)
        starts = ragged.concat_ranges(self._bounds[:-1], counts)
        word_ids = words.ids()[self._places]
        shingles = np.column_stack([word_ids[starts + i] for i in range(width)])
        shingles = ragged.to_binary(
            shingles.ravel(), width * np.arange(len(starts) + 1)
        )
        ids = shingles.dictionary_encode().indices.to_numpy()
        self._keys, self._chosen = np.unique(
            np.repeat(np.arange(len(counts)), counts) << 32 | ids, return_index=True
        )
        self.ids, self._starts = ids[self._chosen], starts[self._chosen]
        self.offsets = np.searchsorted(self._keys, np.arange(len(counts) + 1) << 32)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each shingle. Hashes are stable across batches."""
        return _hash_shingles(self.words, self._places, self._bounds, self.width)[0][
            self._chosen
        ]

    def digests(self, shingle_indices: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Return the SHA-256 digest of the words in each list of shingles."""
        word_indices = self._places[
            self._starts[shingle_indices, None] + np.arange(self.width)
        ]
        texts = self.words.joined(word_indices.ravel(), offsets * self.width)
        return [hashlib.sha256(text).digest() for text in texts.to_pylist()]

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the size of the shingle set intersection for each pair of texts."""
        sizes = np.diff(self.offsets)[left]
        probe_keys = (
            np.repeat(right.astype(np.int64), sizes) << 32
            | self.ids[ragged.concat_ranges(self.offsets[left], sizes)]
        )
        is_match = (
            self._keys.take(np.searchsorted(self._keys, probe_keys), mode="clip")
            == probe_keys
        )
        return ragged.sums(is_match, ragged.offsets_from_counts(sizes))


def distinct_shingle_hashes(words: SpacedWords, width: int) -> np.ndarray:
    """Return the shingle hashes of all texts, deduplicated within each text."""
    hashes, _, offsets = _hash_shingles(words, *_pad_word_indices(words, width), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]]


def bitmap(hashes: np.ndarray) -> np.ndarray:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    """
    bucket_counts = np.bincount(
        (hashes >> 32).view(np.int64) % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS
    )
    return np.packbits(bucket_counts % 2).view(np.int64)


def _pad_word_indices(words: SpacedWords, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word indices and their offsets, padding short non-empty texts with a sentinel index."""
    counts = np.diff(words.offsets)
    pad_counts = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    word_indices = np.insert(
        np.arange(len(words.starts)),
        np.repeat(words.offsets[1:], pad_counts),
        len(words.starts),
    )
    return word_indices, ragged.offsets_from_counts(counts + pad_counts)


def _hash_shingles(
    words: SpacedWords, word_indices: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    return build_ngrams(np.pad(words.hashes(), (0, 1))[word_indices], offsets, width)
