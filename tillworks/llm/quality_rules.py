"""Rule-based quality filtering: remove lines that fail a rule and reject documents that lose too much text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import map_texts, rewrite_texts
from tillworks.llm.words import (
    Words,
    consecutive_duplicate_mask,
    find_words,
    build_ngrams,
    hash_spans,
    salt_hashes,
)

SYMBOLS = b"#*$%&|<>"

# The patterns below use RE2 syntax. RE2 matches in linear time on any input.
_SENTENCE_END = r"""[.!?…]["'”’»)\]]*(\s|$)|[。！？।؟۔።]"""
_MENU_SEPARATOR = r"\s[|»›·•>/]\s"
# Link and button captions. A line fails if it consists solely of one of these.
_MENU_CAPTIONS = (
    "home|menu|search|log ?(in|out)|sign (in|up|out)|register|subscribe|share|print|contact us|about us|"
    "next( page)?|previous( page)?|read more|click here|back to top|skip to (main )?content"
)
# Boilerplate notices that sites repeat on every page.
_NOTICES = (
    "all rights reserved|copyright (©|\\(c\\)|[0-9]{4})|©|(licensed|released) under|privacy policy|cookie policy|"
    "terms of (use|service)|uses? cookies|enable javascript|javascript is (disabled|required)|lorem ipsum"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality rule thresholds. Shares are relative to the line's word count unless noted otherwise."""

    # Punctuation: a line must contain a sentence terminator and not have too many symbols or exclamation marks.
    max_symbol_share: float = 0.5
    max_exclamation_share: float = 0.5
    # Navigation: remove lines that look like menus.
    max_separator_share: float = 0.2
    # Minimum number of occurrences in a line before the corresponding share threshold applies.
    min_marks: int = 2
    # Boilerplate: remove short notices and lines with too many consecutive duplicate words.
    max_echo_share: float = 0.5
    notices: str = _NOTICES
    max_notice_words: int = 25
    # Document level: the maximum fraction of word characters that cleaning may remove.
    max_loss: float = 0.3
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30


class _QualityReport(NamedTuple):
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    base_failed: np.ndarray
    kept: np.ndarray
    n_punctuation_lines: np.ndarray
    n_navigation_lines: np.ndarray
    n_boilerplate_lines: np.ndarray
    removed_chars: np.ndarray
    text: pa.Array


_REPORT_TYPES = {"base_failed": "boolean", "kept": "boolean", "text": "string"}


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return every row with its cleaned ``text``, a ``kept`` flag and quality metrics.

    Metrics on the original text: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated
    n-grams) and ``base_failed`` (too short or too repetitive). Also reports the number of lines failing
    each rule and ``removed_chars``, the portion of ``word_chars`` in those lines.

    A document is kept unless ``base_failed`` is set, its loss strictly exceeds ``max_loss``, or fewer than
    ``min_words`` remain. Null text is treated as empty: all metrics are 0 and it isn't kept. Texts are never
    truncated. Rows are processed independently, so duplicates and null ids have no effect, and empty input
    produces an empty result. Other columns are preserved unless they share a name with an output column.
    """
    schema = ", ".join(
        f"{name} {_REPORT_TYPES.get(name, 'long')}" for name in _QualityReport._fields
    )
    return map_texts(docs, partial(_build_report, rules=rules), schema)


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with failing lines removed and all columns preserved."""

    def clean_batch(texts: pa.Array) -> pa.Array:
        report = _build_report(texts, rules)
        return pc.if_else(report.kept, report.text, None)

    return rewrite_texts(docs, clean_batch).filter(F.col("text").isNotNull())


def _build_report(texts: pa.Array, rules: QualityRules) -> _QualityReport:
    doc_lines = pc.split_pattern(texts.fill_null(""), "\n")
    lines = doc_lines.flatten()
    doc_offsets = ragged.offsets_from_counts(doc_lines.value_lengths().to_numpy())
    words = find_words(lines)
    line_words = np.diff(words.offsets)
    line_chars = ragged.sums(
        words.ends - words.starts, words.offsets
    ) - _count_marked_bytes(words, words.data & 0xC0 == 0x80)
    line_symbols = _count_marked_bytes(
        words, np.isin(words.data, np.frombuffer(SYMBOLS, np.uint8), kind="sort")
    )

    def exceeds_share(counts: np.ndarray, max_share: float) -> np.ndarray:
        return (counts >= rules.min_marks) & (counts > max_share * line_words)

    fails_punctuation = (line_words > 0) & ~_match_lines(lines, _SENTENCE_END)
    fails_punctuation |= exceeds_share(line_symbols, rules.max_symbol_share)
    fails_punctuation |= exceeds_share(
        _count_marked_bytes(words, words.data == ord("!")), rules.max_exclamation_share
    )
    is_navigation = exceeds_share(
        pc.count_substring_regex(lines, _MENU_SEPARATOR).to_numpy(),
        rules.max_separator_share,
    )
    is_navigation |= _match_lines(
        lines, rf"(?i)^[\s[:punct:]]*({_MENU_CAPTIONS})[\s[:punct:]»›]*$"
    )
    is_notice = np.zeros(len(lines), bool)
    is_short = line_words <= rules.max_notice_words
    is_notice[is_short] = _match_lines(lines.filter(is_short), f"(?i){rules.notices}")
    hashes = words.hashes()
    is_boilerplate = is_notice | exceeds_share(
        ragged.sums(consecutive_duplicate_mask(hashes, words.offsets), words.offsets),
        rules.max_echo_share,
    )
    failed = fails_punctuation | is_navigation | is_boilerplate

    sum_by_doc = partial(ragged.sums, offsets=doc_offsets)
    n_words = sum_by_doc(line_words)
    word_chars = sum_by_doc(line_chars)
    removed_chars = sum_by_doc(line_chars * failed)
    n_repeat_words = _count_repeated_ngram_words(
        hashes, words.offsets[doc_offsets], rules.repeat_window
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    loss = removed_chars / np.maximum(word_chars, 1)
    n_remaining_words = sum_by_doc(line_words * ~failed)
    return _QualityReport(
        n_words=n_words,
        word_chars=word_chars,
        n_symbols=sum_by_doc(line_symbols),
        n_dup_lines=sum_by_doc(
            _duplicate_line_mask(words, doc_offsets) & (line_words > 0)
        ),
        n_repeat_words=n_repeat_words,
        base_failed=base_failed,
        kept=~base_failed
        & (loss <= rules.max_loss)
        & (n_remaining_words >= rules.min_words),
        n_punctuation_lines=sum_by_doc(fails_punctuation),
        n_navigation_lines=sum_by_doc(is_navigation),
        n_boilerplate_lines=sum_by_doc(is_boilerplate),
        removed_chars=removed_chars,
        text=pc.binary_join(
            ragged.to_lists(
                lines.filter(~failed), ragged.offsets_from_counts(~failed)[doc_offsets]
            ),
            "\n",
        ),
    )


def _match_lines(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_marked_bytes(lines: Words, byte_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask), lines.text_bounds))


def _duplicate_line_mask(lines: Words, doc_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the lines that duplicate an earlier line in the same document."""
    keys = salt_hashes(
        hash_spans(lines.data, lines.text_bounds[:-1], lines.text_bounds[1:]),
        ragged.parent_indices(doc_offsets),
    )
    is_duplicate = np.ones(len(keys), bool)
    is_duplicate[np.unique(keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_ngram_words(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Count the words in each document that are covered by n-grams repeated within that document."""
    ngrams = build_ngrams(hashes, offsets, width)
    keys = salt_hashes(ngrams.hashes, ragged.parent_indices(ngrams.offsets))
    order = np.argsort(keys)
    counts = np.diff(ragged.run_starts(keys[order]), append=len(keys))
    repeat_starts = ngrams.starts[order[np.repeat(counts > 1, counts)]]
    starts, ends = ragged.merge_spans(repeat_starts, repeat_starts + width)
    return ragged.sums(ends - starts, np.searchsorted(starts, offsets))
