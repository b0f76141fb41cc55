"""Vectorised tokenisation and word hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillworks.llm import ragged

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_SPACE = np.uint8(ord(" "))
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which maps integers one-to-one to well-distributed 64-bit hashes."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Rehash each value with a small integer salt, such as its position or document index."""
    return mix64(hashes + salts.astype(np.uint64) * GOLDEN_RATIO_64)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span, reading the whole span in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return salt_hashes(
            uint64_view[positions] & _BYTE_MASKS[np.minimum(remaining, 8)], remaining
        )

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_chunk_counts)
    byte_offsets = 8 * ragged.concat_ranges(1, tail_chunk_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, ragged.offsets_from_counts(tail_chunk_counts)[:-1]
    )
    return hashes


class Words(NamedTuple):
    """Word boundaries in the UTF-8 ``data`` of a batch of texts; text i has words ``offsets[i]:offsets[i + 1]``."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


class SpacedWords(Words):
    """Words of ``normalise_whitespace`` output, for steps that must compare exact words rather than hashes."""

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> SpacedWords:
        """Tokenise texts whose whitespace is already normalised."""
        data, bounds = ragged.from_binary(texts)
        ends = np.flatnonzero(data == _SPACE)
        return cls(
            data,
            bounds,
            np.append(0, ends + 1)[:-1],
            ends,
            np.searchsorted(ends, bounds),
        )

    def as_array(self) -> pa.Array:
        """Return each word with its trailing space, plus a final empty sentinel that represents no word."""
        return ragged.to_binary(self.data, np.append(self.starts, [len(self.data)] * 2))

    def ids(self) -> np.ndarray:
        """Dictionary-encode ``as_array``. The IDs are collision-free, but only comparable within this batch."""
        return self.as_array().dictionary_encode().indices.to_numpy()

    def joined(self, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Build a whitespace-normalised text from each list of ``indices`` into ``as_array``."""
        data, bounds = ragged.from_binary(self.as_array().take(indices))
        return ragged.to_binary(data, bounds[offsets])


def normalise_whitespace(texts: pa.Array) -> pa.Array:
    """Strip leading whitespace and follow every word, including the last, with exactly one space."""
    data, bounds = ragged.from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    space_mask = is_space(data)
    drop_indices = np.flatnonzero(space_mask & np.roll(space_mask, 1))
    normalised = np.delete(np.where(space_mask, _SPACE, data), drop_indices)
    return ragged.to_binary(normalised, bounds - np.searchsorted(drop_indices, bounds))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | (data - np.uint8(9) < 5)


def find_words(texts: pa.Array) -> Words:
    """Tokenise texts on whitespace. A null text yields no words."""
    data, bounds = ragged.from_binary(texts)
    in_word = ~is_space(data)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=is_boundary[1:-1])
    is_boundary[bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def consecutive_duplicate_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of words that repeat the previous word in the same text."""
    is_duplicate = np.zeros(len(hashes) + 1, bool)
    is_duplicate[1:-1] = hashes[1:] == hashes[:-1]
    is_duplicate[offsets] = False
    return is_duplicate[:-1]


class NGrams(NamedTuple):
    """Word n-grams: their hashes, the indices of their first words, and the offsets of each text's n-grams."""

    hashes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def build_ngrams(word_ids: np.ndarray, offsets: np.ndarray, width: int) -> NGrams:
    """Build all n-grams of ``width`` words within each text. Equal words must have equal integer ``word_ids``."""
    counts = np.maximum(np.diff(offsets) - (width - 1), 0)
    word_hashes = mix64(word_ids)
    n_windows = max(len(word_ids) - width + 1, 0)
    rolling_hashes = word_hashes[:n_windows].copy()
    for step in range(1, width):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += word_hashes[step : step + n_windows]
    starts = ragged.concat_ranges(offsets[:-1], counts)
    return NGrams(
        mix64(rolling_hashes[starts]), starts, ragged.offsets_from_counts(counts)
    )
