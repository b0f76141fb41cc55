"""Tests for PII detection: patterns against reference regexes, and the CRF against brute force and held-out text.

All addresses, numbers, names and credentials here are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import written_by_hand
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, read_records
from tillworks.llm import crf, jobs, pii
from tillworks.llm.pii_examples import generate_seed_examples
from tillworks.llm.pii_patterns import KINDS, find_pii_spans


def _extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card(text):
    luhn_digits = "".join(
        str(digit * (1 + pos % 2))
        for pos, digit in enumerate(reversed(_extract_digits(text)))
    )
    return (
        16 <= len(_extract_digits(text)) <= 19
        and sum(_extract_digits(luhn_digits)) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}


def _reference_spans(text):
    rules = REFERENCE_PATTERNS.items()
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.train(generate_seed_examples(spark))


def test_linear_time_patterns_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"..@@+- (_aé1",
        "a.b",
        "a@b.c",
        "255.",
        "256",
        "0007.",
        "1.2.3",
        "4111 1111",
        "+49 30",
        "1111-1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(30_000)
    ]
    assert {span[0] for text in texts for span in _reference_spans(text)} == set(KINDS)
    assert all(find_pii_spans(text) == _reference_spans(text) for text in texts)
    assert find_pii_spans("9" * 10**6 + ".1.1.1 @") == []


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 11])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        path_weights = {
            path: np.exp(
                emissions[range(start, end), list(path)].sum()
                + sum(transitions[step] for step in pairwise(path))
            )
            for path in product(range(3), repeat=end - start)
        }
        best_labels += max(path_weights, key=path_weights.get)
        for path, weight in path_weights.items():
            marginals[range(start, end), list(path)] += weight / sum(
                path_weights.values()
            )
            for step in pairwise(path):
                transition_counts[step] += weight / sum(path_weights.values())
    assert (
        crf.viterbi(emissions, transitions, crf.Lattice(offsets)).tolist()
        == best_labels
    )
    assert all(
        map(
            np.allclose,
            crf.forward_backward(emissions, transitions, crf.Lattice(offsets)),
            (marginals, transition_counts),
        )
    )


def test_crf_detects_spans_in_held_out_examples(spark, tagger):
    held_out = generate_seed_examples(spark, seed=1).toArrow()
    expected = {
        (row, *span.values())
        for row, spans in enumerate(held_out["spans"].to_pylist())
        for span in spans
    }
    predicted = {(row, *span) for row, span in tagger.spans(held_out["text"])}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


@pytest.mark.parametrize("stickiness", [0, 50])
def test_chunked_decoding_matches_full_viterbi(stickiness):
    rng = np.random.default_rng(1)
    offsets = np.array([0, 3, 900, 900, 916, 2000])
    emissions = rng.integers(-9, 9, (2000, 4))
    transitions = rng.integers(-9, 9, (4, 4)) + stickiness * np.eye(4)
    emissions = emissions.astype(np.float32)
    transitions = transitions.astype(np.float32)
    expected = crf.viterbi(emissions, transitions, crf.Lattice(offsets))
    assert (
        crf.decode(emissions, transitions, offsets, piece=8).tolist()
        == expected.tolist()
    )


def test_crf_precision_and_recall_on_handwritten_examples(tagger):
    predicted = {
        (row, *span) for row, span in tagger.spans(pa.array(written_by_hand.TEXTS))
    }
    true_positives = predicted & written_by_hand.SPANS
    assert not [span for span in predicted ^ written_by_hand.SPANS if span[0] < 5]
    assert len(true_positives) >= 0.9 * len(predicted) and len(
        true_positives
    ) >= 0.8 * len(written_by_hand.SPANS)


def test_train_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="at least one example"):
        pii.train(generate_seed_examples(spark).limit(0))


def test_redact_masks_pii_and_preserves_other_content(spark, tagger):
    cases = {
        "Grüße 😀 an ana.lopez@post.example, danke.": "Grüße 😀 an [EMAIL], danke.",
        "Paid with 4111 1111 1111 1111 from 10.0.0.7.": "Paid with [CARD] from [IP].",
        "Él dijo: call (555) 010-4477 or +1 (555) 010-4478 now": "Él dijo: call [PHONE] or [PHONE] now",
        "Ask Dr. Zoë Marlow, who knows.\nBerlin Wall tours": "Ask Dr. [NAME], who knows.\nBerlin Wall tours",
        'use token = "9f2c41d07be35a68c1d4e9f0a7b3c5d8e6f10a2b" here': 'use token = "[SECRET]" here',
        "mail 1.2.3.4@host.example": "mail [EMAIL]",
    }
    non_pii_rows = [
        (50, "In 2024, version 3.11 sold 1,200 units for $19.99 in New York."),
        *EDGE_CASE_ROWS,
    ]
    docs = with_colliding_columns(
        documents(spark, [*enumerate(cases, 100), *non_pii_rows])
    )
    redacted_df = pii.redact(docs, tagger)
    assert redacted_df.columns == docs.columns
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [*enumerate(cases.values(), 100), *non_pii_rows],
    )
    spans_df = pii.find_pii(docs, tagger).filter("doc_id IN (1, 100)")
    assert_rows_equal(
        spans_df.select("doc_id", "spans"), [(1, []), (100, [("email", 11, 33, True)])]
    )
    assert pii.find_pii(documents(spark, []), tagger).collect() == []


def test_tagger_learns_custom_entity_types(spark):
    prefixes = {number: generate_text(number, 3) + " " for number in range(10, 30)}
    rows = [
        (f"{prefix}QX-{number}/7 ok", [("ticket", len(prefix), len(prefix) + 7)])
        for number, prefix in prefixes.items()
    ]
    schema = "text string, spans array<struct<kind string, start long, end long>>"
    custom_tagger = pii.train(
        spark.createDataFrame([*rows, (None, None), ("It is 12 now.", None)], schema)
    )
    assert (
        pii.redact(documents(spark, [(1, "see ZB-55/1 and 55")]), custom_tagger)
        .first()
        .text
        == "see [TICKET] and 55"
    )


def test_job_reports_only_pattern_matches_and_secrets(spark, sample_dir):
    report = {
        row.doc_id: row for row in jobs.personal_data(spark, sample_dir).collect()
    }
    for doc in read_records(sample_dir, "documents"):
        row, spans = report[doc["doc_id"]], [
            ":".join(map(str, span)) for span in _reference_spans(doc["text"])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        )
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("secret")
        ] == spans
        assert row.spans.count("secret") == doc["text"].count('token = "')
