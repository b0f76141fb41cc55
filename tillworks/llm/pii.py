"""PII detection and redaction using regex patterns plus a conditional random field (CRF) for what they miss.

The CRF assigns a BIO label to each word of a line based on the shapes of the surrounding words. It
detects entities that depend on context or have many formats: names, street addresses, national
phone numbers, obfuscated email addresses, account numbers and credentials.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import crf, ragged
from tillworks.llm.batches import map_texts, rewrite_texts
from tillworks.llm.pii_patterns import KINDS, Span, find_pii_spans
from tillworks.llm.word_shapes import (
    CLOSING_PUNCTUATION,
    OPENING_PUNCTUATION,
    CONTEXT_WINDOW,
    WordShapes,
    shape_features,
    compute_word_shapes,
)

MAX_EXAMPLES = 5000

_OUTSIDE_LABEL = (None, False)
_FORBIDDEN_SCORE = -1000.0
_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF tagger. Each label is a ``(kind, is_continuation)`` pair; label 0 is the outside label."""

    labels: list[tuple[str | None, bool]]
    feature_numbers: dict[str, int]
    weights: crf.Weights

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield the row index and span of each entity in a batch of texts, in order."""
        words = compute_word_shapes(texts)
        scores = np.zeros((len(words.starts), len(self.labels)), np.float32)
        for distance in CONTEXT_WINDOW:
            scores += self._scores(words.shapes, distance).take(
                words.neighbours(distance), axis=0
            )
        # A continuation label must follow a label of the same kind, so it also cannot start a line.
        forbidden = [
            [
                is_continuation and kind != prev_kind
                for kind, is_continuation in self.labels
            ]
            for prev_kind, _ in self.labels
        ]
        forbidden = _FORBIDDEN_SCORE * np.array(forbidden)
        scores[words.by_line[:-1]] += forbidden[0]
        tags = crf.decode(
            scores,
            _quantise_scores(self.weights.transitions + forbidden),
            words.by_line,
        )

        entities: list[list] = []
        for word_idx in np.flatnonzero(tags):
            kind, is_continuation = self.labels[tags[word_idx]]
            if is_continuation:
                entities[-1][2] = word_idx
            else:
                entities.append([kind, word_idx, word_idx])
        continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
        for kind, first, last in entities:
            start, end = words.starts[first], words.ends[last]
            row = np.searchsorted(words.text_bounds, start, side="right") - 1
            n_continuation_bytes = np.diff(
                np.searchsorted(continuation_bytes, [words.text_bounds[row], start])
            )[0]
            char_offset = int(start - words.text_bounds[row] - n_continuation_bytes)
            yield row, _trim_span(
                kind, str(words.data[start:end], "utf-8"), char_offset
            )

    def _scores(self, shapes: list[str], distance: int) -> np.ndarray:
        """Return each shape's contribution to a word's label scores when it occurs ``distance`` words away."""
        feature_ids = self.feature_numbers
        ids_by_shape = (
            [
                feature_ids[name]
                for name in shape_features(shape, distance)
                if name in feature_ids
            ]
            for shape in shapes
        )
        return _quantise_scores(
            np.array([self.weights.features[ids].sum(axis=0) for ids in ids_by_shape])
        )


def train(examples: DataFrame, *, max_examples: int = MAX_EXAMPLES) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (``kind, start, end`` in code points). Any kind is accepted.

    Uses at most ``max_examples`` rows, sampled by hash. Null texts are skipped and null spans are treated as empty.
    Raises ``ValueError`` if the input is empty or contains no words.
    """
    rows = examples.filter(F.col("text").rlike(r"\S")).select("text", "spans")
    rows = rows.orderBy(F.xxhash64("text"), "spans").limit(max_examples).collect()
    if not rows:
        raise ValueError("Training needs at least one example with a word")
    words = compute_word_shapes(pa.array([row.text for row in rows]))
    label_ids = {_OUTSIDE_LABEL: 0}
    tags = np.zeros(len(words.starts), np.int64)
    for row, text_start in zip(rows, words.text_bounds):
        for span in (span for span in row.spans or () if span and None not in span):
            start, end = (
                text_start + len(row.text[:char_offset].encode())
                for char_offset in (span["start"], span["end"])
            )
            first = np.searchsorted(words.ends, start, side="right")
            stop = np.searchsorted(words.starts, end)
            for word_idx in range(first, stop):
                tags[word_idx] = label_ids.setdefault(
                    (span["kind"], bool(word_idx > first)), len(label_ids)
                )
    feature_ids, features, feature_offsets = _index_features(words)
    return Tagger(
        list(label_ids),
        feature_ids,
        crf.fit(features, feature_offsets, tags, words.by_line),
    )


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each row's ``text`` with its PII ``spans``: ``kind, start, end`` in code points, and ``by_pattern``.

    Includes every match from ``find_pii_spans``, plus the tagger's spans that don't overlap a match.
    Spans are sorted by kind (email, IP, card, phone, then the rest alphabetically) and then by position.

    Null or empty texts have no spans. Rows are processed independently, so duplicates and null ids have no effect.
    Texts are never truncated, and empty input produces an empty result.
    Other columns are preserved, except an existing ``spans`` column.
    """
    return map_texts(
        docs, lambda texts: [_find_all_spans(texts, tagger)], _SPANS_SCHEMA
    )


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span detected by ``find_pii`` with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans are merged into one placeholder with the first span's kind. Null texts stay null.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            _mask_spans(*pair) if pair[1] else pair[0]
            for pair in zip(texts.to_pylist(), _find_all_spans(texts, tagger))
        ]

    return rewrite_texts(docs, redact_batch)


def _quantise_scores(scores: np.ndarray) -> np.ndarray:
    """Round to multiples of 1/1024, which sum exactly, so a line's labels don't depend on how it is chunked."""
    return (np.round(scores * 1024) / 1024).astype(np.float32)


def _index_features(words: WordShapes) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    feature_ids: dict[str, int] = {}
    ids_by_distance = []
    for distance in CONTEXT_WINDOW:
        ids_by_shape = {
            shape: [
                feature_ids.setdefault(name, len(feature_ids))
                for name in shape_features(words.shapes[shape], distance)
            ]
            for shape in np.unique(words.neighbours(distance))
        }
        ids_by_distance.append(
            [ids_by_shape[shape] for shape in words.neighbours(distance)]
        )
    ids_by_word = [list(chain(*id_lists)) for id_lists in zip(*ids_by_distance)]
    return (
        feature_ids,
        np.concatenate(ids_by_word),
        ragged.offsets_from_counts(np.array([len(ids) for ids in ids_by_word])),
    )


def _trim_span(kind: str, text: str, start: int) -> Span:
    """Return the span without surrounding punctuation, keeping a leading parenthesis that is closed inside it."""
    body = text.rstrip(CLOSING_PUNCTUATION) or text
    value = (
        body.lstrip(
            OPENING_PUNCTUATION.replace("(", "")
            if body.count("(") <= body.count(")")
            else OPENING_PUNCTUATION
        )
        or body
    )
    return Span(kind, start + len(body) - len(value), start + len(body))


def _find_all_spans(texts: pa.Array, tagger: Tagger) -> list[list[tuple]]:
    spans_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    match_bounds = {}
    for row in np.flatnonzero(
        pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
    ):
        matches = sorted(
            find_pii_spans(texts[row].as_py()), key=lambda span: span.start
        )
        spans_by_row[row] = [(*span, True) for span in matches]
        match_bounds[row] = [span.start for span in matches], list(
            accumulate((span.end for span in matches), max)
        )
    for row, span in tagger.spans(texts):
        starts, max_ends = match_bounds.get(row, ((), ()))
        n_candidates = bisect_right(starts, span.end - 1)
        if not n_candidates or max_ends[n_candidates - 1] <= span.start:
            spans_by_row[row].append((*span, False))
    return [
        sorted(spans, key=lambda span: ((*KINDS, span[0]).index(span[0]), span))
        for spans in spans_by_row
    ]


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
