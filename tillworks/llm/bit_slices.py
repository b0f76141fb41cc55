"""Find words at edit distance one, 64 at a time, using a bit-sliced positional index.

For each position and character, a bitset marks the words with that character at that position. A query
word is scanned against these slices while tracking four candidate sets: exact matches so far, and matches
with one substitution, one deletion or one insertion. A deletion or insertion misaligns the two words,
so those sets read the slices shifted by one position.

A candidate enters the one-error sets only at its first mismatch, so each pair has a unique edit position.
The recurrences process a strip of consecutive positions at once, so very long words need few iterations.
"""

from __future__ import annotations

import numpy as np

from tillworks.llm import ragged

_LOW_BIT_MASKS = np.array([2**count - 1 for count in range(65)], np.uint64)
_NO_LETTER = 0
# Memory budget, in machine words, for the slices or the candidate sets of one strip.
_STRIP_WORDS = 1 << 18


def find_one_edit_neighbours(
    code_points: np.ndarray,
    offsets: np.ndarray,
    widths: np.ndarray,
    is_longer: np.ndarray,
    block_offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's count of one-edit neighbours in its block, and the index of the first, if any.

    An entry is a window of ``widths`` code points in a word, or one fewer at the end of the word.
    ``block_offsets`` delimits groups of entries whose words match outside the window. Entries flagged by
    ``is_longer`` have one more character than the rest. Only edits that start inside the window count.
    Pairs of two shorter words are skipped, because they are compared in the block for their own length.
    """
    n_machine_words = len(widths) // 64 + 1
    alphabet, codes = np.unique(code_points, return_inverse=True)
    codes = np.append(codes + 1, _NO_LETTER)
    n_letters = len(alphabet) + 1

    # A lane compares one entry with one machine word of its block. Sort widest first, as those stay active longest.
    entries = np.argsort(-widths, kind="stable")
    block_idx = ragged.parent_indices(block_offsets)[entries]
    starts = block_offsets[block_idx]
    ends = block_offsets[block_idx + 1]
    spans = (ends - 1) // 64 - starts // 64 + 1
    query_idx, word_idx, lane_offsets = (
        np.repeat(entries, spans),
        ragged.concat_ranges(starts // 64, spans),
        ragged.offsets_from_counts(spans),
    )
    below_start, below_end = (
        _LOW_BIT_MASKS[np.clip(np.repeat(bound, spans) - 64 * word_idx, 0, 64)]
        for bound in (starts, ends)
    )

    exact = below_end & ~below_start
    substituted, deleted, inserted = np.zeros((3, len(exact)), np.uint64)
    position, negated_widths = 0, -widths[entries]
    while n_active := np.searchsorted(negated_widths, -position):
        active_entries = entries[:n_active]
        active = slice(lane_offsets[n_active])
        active_words, column = np.unique(word_idx[active], return_inverse=True)
        max_strip_len = (
            _STRIP_WORDS // max(len(column), n_letters * len(active_words)) + 1
        )
        # Start one position early to allow shifted reads, and end no later than the narrowest active window.
        strip = np.arange(
            position - 1, min(position + max_strip_len, widths[active_entries[-1]])
        )[:, None]
        char_idx = offsets[active_entries] + strip
        rows = (strip - strip[0]) * n_letters + np.where(
            char_idx < offsets[active_entries + 1], codes[char_idx], _NO_LETTER
        )
        bit_idx = (
            64 * np.searchsorted(active_words, active_entries // 64)
            + active_entries % 64
        )
        slices = _bitsets(rows, bit_idx, (len(strip) * n_letters, len(active_words)))
        lane_rows = np.repeat(rows, spans[:n_active], axis=1)

        matches = slices[lane_rows[1:], column]
        prefix_matches = np.bitwise_and.accumulate(np.vstack([exact[active], matches]))
        first_errors = prefix_matches[:-1] & ~matches
        substituted[active] = _propagate_one_error(
            substituted[active], first_errors, matches
        )
        deleted[active] = _propagate_one_error(
            deleted[active], first_errors, slices[lane_rows[1:] - n_letters, column]
        )
        inserted[active] = _propagate_one_error(
            inserted[active], first_errors, slices[lane_rows[:-1] + n_letters, column]
        )
        exact[active], position = prefix_matches[-1], position + len(matches)

    shorter, longer = _bitsets(
        is_longer.astype(np.int64), np.arange(len(widths)), (2, n_machine_words)
    )[:, word_idx]
    neighbours = np.where(
        is_longer[query_idx],
        substituted & longer | deleted & shorter,
        inserted & longer,
    )
    query_idx, word_idx, neighbours = (
        values[neighbours > 0] for values in (query_idx, word_idx, neighbours)
    )
    first_neighbours = np.full(len(widths), len(widths))
    np.minimum.at(
        first_neighbours,
        query_idx,
        64 * word_idx + np.bitwise_count(~neighbours & neighbours - 1),
    )
    return (
        np.bincount(query_idx, np.bitwise_count(neighbours), len(widths)).astype(
            np.int64
        ),
        first_neighbours,
    )


def _propagate_one_error(
    before: np.ndarray, first_errors: np.ndarray, matches: np.ndarray
) -> np.ndarray:
    """Apply ``state = state & matches | first_errors`` at each position of a strip, starting from ``before``.

    Once a candidate enters the set, it must match at every later position to remain.
    """
    suffix_matches = np.bitwise_and.accumulate(matches[::-1])[::-1]
    return (
        before & suffix_matches[0]
        | np.bitwise_or.reduce(first_errors[:-1] & suffix_matches[1:])
        | first_errors[-1]
    )


def _bitsets(
    values: np.ndarray, entries: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    """Build one bitset per value, marking the entries that have that value."""
    bitsets = np.zeros(shape, np.uint64)
    flat_idx, masks = np.broadcast_arrays(
        values * shape[1] + entries // 64, _LOW_BIT_MASKS[entries % 64] + 1
    )
    np.add.at(bitsets.ravel(), flat_idx.ravel(), masks.ravel())
    return bitsets
