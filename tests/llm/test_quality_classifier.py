"""Tests for the quality classifier: the SVM solver against a hand-computed solution, and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import read_records
from tillworks.llm import jobs, quality_classifier


def test_dual_coordinate_descent_finds_maximum_margin():
    # With label -1 at x = 1 and +1 at x = 3 and 5, the minimum-norm decision function with margin 1 is x - 2.
    vectors = quality_classifier._SparseVectors(
        np.zeros(3, np.int32), np.array([1.0, 3.0, 5.0]), np.arange(4)
    )
    solve = quality_classifier.dual_coordinate_descent
    weights, bias = solve(
        vectors,
        np.array([-1.0, 1.0, 1.0]),
        np.arange(3),
        cost=100,
        sweeps=500,
        tolerance=1e-6,
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-4)


def test_classifies_held_out_documents_accurately(spark, larger_dir):
    scores = jobs.quality_scores(spark, larger_dir).collect()
    assert len(scores) == len(read_records(larger_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(larger_dir, "labels")
    }
    for label in (0, 1):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_learns_word_features_and_scores_edge_cases(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 30) + (
            " Get cheap pills and free bets today." if doc_id % 3 == 0 else ""
        )

    labels = [(n, int(n % 3 > 0)) for n in range(100, 220)] + [
        (1, 1),
        (6, 1),
        (6, 1),
        (4, None),
        (None, 0),
        (999, 0),
    ]
    docs = with_colliding_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, *[(n, make_text(n)) for n in range(100, 300)]]
        )
    )
    model = quality_classifier.train(
        docs, spark.createDataFrame(labels, "doc_id long, label int")
    )
    rows = quality_classifier.score(docs, model).select("doc_id", "score").collect()
    scores = dict(rows)
    assert len(rows) == len(EDGE_CASE_ROWS) + 200 and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[1] == scores[2] == scores[3]
    assert np.mean([(scores[n] >= 0.5) == (n % 3 > 0) for n in range(220, 300)]) > 0.95


def test_model_trained_without_labels_returns_neutral_score(spark):
    model = quality_classifier.train(
        documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert (
        quality_classifier.score(documents(spark, [(1, "Any text.")]), model)
        .first()
        .score
        == 0.5
    )
    assert quality_classifier.score(documents(spark, []), model).collect() == []


def test_solver_raises_when_not_converged():
    vectors = quality_classifier._SparseVectors(
        np.zeros(3, np.int32), np.array([1.0, 3.0, 5.0]), np.arange(4)
    )
    with pytest.raises(ArithmeticError, match="tolerance"):
        quality_classifier.dual_coordinate_descent(
            vectors, np.array([-1.0, 1.0, 1.0]), np.arange(3), 100, sweeps=2
        )


def test_ratios_and_scores_match_dense_reference_model(spark):
    # The last two texts are long enough to be stored as bitmaps.
    texts = [
        generate_text(n, 25) + " Cheap pills." * (n % 2 == 0) for n in range(22)
    ] + [generate_text(n, 9000) for n in (30, 31)]
    is_positive = np.arange(len(texts)) % 2 == 1
    features = np.zeros((len(texts), 2, quality_classifier.N_FEATURES // 2))
    for row, text in zip(features, texts):
        row.ravel()[quality_classifier.ngram_sets(pa.array([text]))[0]] = 1

    counts = [
        features[class_mask].sum(axis=0) for class_mask in (is_positive, ~is_positive)
    ]
    totals = [count.sum(axis=1, keepdims=True) + 1 for count in counts]
    smoothed_freqs = [
        count / total + 1 / sum(totals) for count, total in zip(counts, totals)
    ]
    ratios = np.log(smoothed_freqs[0] / smoothed_freqs[1]) * (sum(counts) >= 3)
    scaled = features * ratios
    vectors = (scaled / np.linalg.norm(scaled, axis=2, keepdims=True)).reshape(
        len(texts), -1
    )
    signs = 2.0 * is_positive - 1
    kernel = vectors @ vectors.T + 1
    duals = np.zeros(len(texts))
    for _ in range(20_000):
        duals = np.clip(
            duals + (1 - signs * (kernel @ (signs * duals))) / np.trace(kernel), 0, 1
        )
    margins = kernel @ (signs * duals)

    docs = documents(spark, enumerate(texts))
    model = quality_classifier.train(
        docs, docs.selectExpr("doc_id", "doc_id % 2 AS label"), tolerance=1e-5
    )
    scores = np.array(
        [
            row.score
            for row in quality_classifier.score(docs, model).orderBy("doc_id").collect()
        ]
    )
    assert np.allclose(model.ratios, ratios.ravel(), atol=1e-6)
    # Scores are sigmoid-calibrated, so the log odds increase linearly with the margins.
    log_odds = np.log(scores / (1 - scores))
    coeffs = np.polyfit(margins, log_odds, 1)
    assert coeffs[0] > 0 and np.allclose(
        np.polyval(coeffs, margins), log_odds, atol=1e-3
    )
    assert np.allclose(model.weights / coeffs[0], (signs * duals) @ vectors, atol=1e-3)
