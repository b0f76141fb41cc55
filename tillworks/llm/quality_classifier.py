"""Text quality classifier using an SVM with naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed word and word-shape n-grams. Features are scaled by their
log-count ratio between high- and low-quality texts, and a linear SVM is fitted with dual coordinate
descent (Hsieh et al., 2008). Platt scaling converts the margin to a probability.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import select_id_and_text, map_texts, slice_batches
from tillworks.llm.words import consecutive_duplicate_mask, find_words, build_ngrams
from tillworks.workspace import stage

MAX_TRAINING_ROWS, MAX_SOLVER_ROWS = 200_000, 4000
# The solver converges when every row's margin is within this distance of its dual optimality condition.
TOLERANCE = 0.05

# Word n-grams are hashed into the lower half of the feature space, shape n-grams into the upper half.
_FAMILY_BITS = 17
N_FEATURES = 2 << _FAMILY_BITS
_WORD_WIDTHS, _SHAPE_WIDTHS = (1, 2), (1, 2, 3)
_FOLDS = 3

# A word's shape uses its first and last byte: punctuation is kept, other bytes map to their character class.
_BYTE_CLASS = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class Classifier:
    """A fitted model that predicts ``sigmoid(x @ weights + bias)`` for scaled n-gram features ``x``."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        return _sigmoid(
            _SparseVectors.of(*ngram_sets(texts), self.ratios).times(self.weights)
            + self.bias
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_solver_rows: int = MAX_SOLVER_ROWS,
    min_count: int = 3,
    cost: float = 1.0,
    tolerance: float = TOLERANCE,
) -> Classifier:
    """Train on at most ``max_rows`` of the ``docs`` that appear in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Documents are sampled by id hash, and their labels are broadcast to avoid shuffling texts. Executors count
    the n-grams; those in fewer than ``min_count`` texts are ignored. The SVM, with hinge-loss penalty ``cost``,
    is fitted on the first ``max_solver_rows`` and calibrated on cross-validated margins.
    Each SVM fit runs as one task, converges to ``tolerance``, and stores at most 32 KB per text of any length.

    Rows without an id or label are skipped, and conflicting labels for an id resolve to 0. With fewer than two
    classes, every text scores the smoothed proportion of label 1, which is 0.5 if there are no labels.
    """
    docs = select_id_and_text(docs)
    labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("long").alias("label"))
    )
    labels = labels.withColumn(
        "fold", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(_FOLDS))
    )
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    train_labels = stage(matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows))
    counts = _class_counts(docs.join(F.broadcast(train_labels), "doc_id"))

    solver_docs = docs.join(
        F.broadcast(train_labels.orderBy(F.xxhash64("doc_id")).limit(max_solver_rows)),
        "doc_id",
    )
    feature_sets = map_texts(
        solver_docs,
        lambda texts: [_pack_feature_sets(*ngram_sets(texts))],
        "set binary",
    )
    sample = stage(
        feature_sets.groupBy("doc_id", "label", "fold").agg(F.max("set").alias("set"))
    )
    targets, folds = (
        column.to_numpy()
        for column in sample.drop("set").toArrow().sort_by("doc_id").columns[1:]
    )
    if len(np.unique(targets)) < 2:
        odds = (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
        return Classifier(
            np.zeros(N_FEATURES, np.float32),
            np.zeros(N_FEATURES, np.float32),
            np.log(odds),
        )

    # Fit one model per held-out fold, followed by a final model on all folds.
    ratios = [
        compute_log_count_ratios(counts.sum(axis=0) - held_out, min_count)
        for held_out in (*counts, 0)
    ]
    models = _fit_folds(sample, ratios, cost, tolerance)
    margins = ragged.from_lists(models["margins"])[0].reshape(len(ratios), -1)[
        folds, np.arange(len(folds))
    ]
    slope, intercept = _calibrate(margins, targets > 0)
    weights = models["weights"][-1].values.to_numpy()
    bias = models["bias"][-1].as_py()
    return Classifier(
        ratios[-1], (slope * weights).astype(np.float32), slope * bias + intercept
    )


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """Replace each row's ``text`` with ``score``, the probability of label 1 based only on that text.

    Null or empty texts have no n-grams, so only the bias contributes. Duplicate texts get the same score.
    Texts are never truncated, and empty input produces an empty result.
    Other columns are preserved, except an existing ``score`` column.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(classifier))
    return map_texts(
        docs,
        lambda texts: [Classifier(**broadcast_model.value).probabilities(texts)],
        "score double",
        1 << 19,
    )


def ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct feature indices of each text as flat values and offsets."""
    words = find_words(texts)
    word_hashes = words._replace(
        data=ragged.from_binary(pc.ascii_lower(texts))[0]
    ).hashes()
    first, last = (
        _BYTE_CLASS[words.data[positions]].astype(np.int64)
        for positions in (words.starts, words.ends - 1)
    )
    shapes = (
        first << 9 | last << 1 | consecutive_duplicate_mask(word_hashes, words.offsets)
    )
    keys = []
    for family, (tokens, widths) in enumerate(
        [(word_hashes, _WORD_WIDTHS), (shapes, _SHAPE_WIDTHS)]
    ):
        for width in widths:
            hashes, _, offsets = build_ngrams(tokens, words.offsets, width)
            buckets = (hashes >> 64 - _FAMILY_BITS).view(np.int64)
            keys.append(
                (2 * ragged.parent_indices(offsets) + family) << _FAMILY_BITS | buckets
            )
    keys = np.sort(np.concatenate(keys))
    keys = keys[ragged.run_starts(keys)]
    return (keys % N_FEATURES).astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) * N_FEATURES
    )


def compute_log_count_ratios(counts: np.ndarray, min_count: int) -> np.ndarray:
    """Compute each feature's log-likelihood ratio of label 1 to label 0 from per-label document counts.

    Smoothing adds one pseudocount per feature, split between the labels in proportion to class size.
    Otherwise features absent from the minority class would appear to be evidence for it.
    """
    counts = counts.reshape(2, 2, -1)
    totals = counts.sum(axis=2, keepdims=True) + 1
    neg_rates, pos_rates = counts / totals + 1 / totals.sum(axis=0)
    return (
        np.where(counts.sum(axis=0) >= min_count, np.log(pos_rates / neg_rates), 0)
        .ravel()
        .astype(np.float32)
    )


class _SparseVectors(NamedTuple):
    """Sparse rows of scaled binary features, L2-normalised per family so long texts don't outweigh short ones."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(
        features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
    ) -> _SparseVectors:
        vectors = _SparseVectors(features, ratios[features], offsets)
        for row in range(len(offsets) - 1):
            _normalise(*vectors.row(row))
        return vectors

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.features[row_slice], self.values[row_slice]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return _dot_products(map(self.row, range(len(self.offsets) - 1)), weights)


class _PackedVectors(NamedTuple):
    """A packed equivalent of ``_SparseVectors`` that unpacks each row on access."""

    sets: pa.Array
    ratios: np.ndarray

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        packed = np.frombuffer(self.sets[index].as_buffer(), np.uint8)
        features = (
            np.flatnonzero(np.unpackbits(packed))
            if 8 * len(packed) == N_FEATURES
            else packed.view(np.int32)
        )
        return features, _normalise(features, self.ratios[features])


def _pack_feature_sets(features: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Serialise each feature set as an index array or a bitmap, whichever is smaller."""
    sets = np.split(features, offsets[1:-1])
    sets = (
        (
            row
            if 8 * row.nbytes < N_FEATURES
            else np.packbits(np.bincount(row, None, N_FEATURES))
        )
        for row in sets
    )
    return [row.tobytes() for row in sets]


def _normalise(features: np.ndarray, values: np.ndarray) -> np.ndarray:
    shape_start = features.searchsorted(N_FEATURES // 2)
    for family in values[:shape_start], values[shape_start:]:
        family /= np.sqrt(family @ family) or 1
    return values


def _dot_products(
    rows: Iterable[tuple[np.ndarray, np.ndarray]], weights: np.ndarray
) -> np.ndarray:
    return np.array(
        [
            (weights.take(features) * values).sum(dtype=float)
            for features, values in rows
        ],
        float,
    )


def _fit_folds(
    sample: DataFrame, ratios: list[np.ndarray], cost: float, tolerance: float
) -> pa.Table:
    """Fit a model per ``ratios[i]`` with fold i held out; return its ``weights``, ``bias`` and all rows' ``margins``."""
    broadcast_ratios = sample.sparkSession.sparkContext.broadcast(ratios)

    def fit_model(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows["doc_id"]).to_numpy().tolist()
        model_id = rows["model"][0].as_py()
        vectors = _PackedVectors(rows["set"], broadcast_ratios.value[model_id])
        signs = 2.0 * rows["label"].to_numpy() - 1
        train_indices = np.array(order)[rows["fold"].to_numpy()[order] != model_id]
        weights, bias = dual_coordinate_descent(
            vectors, signs, train_indices, cost, tolerance=tolerance
        )
        margins = _dot_products(map(vectors.row, order), weights) + bias
        return pa.table(
            {
                "model": [model_id],
                "weights": [weights],
                "bias": [bias],
                "margins": [margins],
            }
        )

    replicated = sample.withColumn(
        "model", F.explode(F.sequence(F.lit(0), F.lit(len(ratios) - 1)))
    )
    by_model = replicated.repartitionById(len(ratios), "model").groupBy("model")
    models = by_model.applyInArrow(
        fit_model,
        "model long, weights array<double>, bias double, margins array<double>",
    )
    return models.toArrow().sort_by("model")


def dual_coordinate_descent(
    vectors: _SparseVectors | _PackedVectors,
    signs: np.ndarray,
    rows: np.ndarray,
    cost: float,
    sweeps: int = 100_000,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared L2 norm plus ``cost`` times the hinge loss on ``rows``.

    Raises ``ArithmeticError`` if the solver doesn't converge to ``tolerance`` within ``sweeps`` passes.
    """
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    duals = np.zeros(len(signs))
    rng, active = np.random.default_rng(0), rows
    for _ in range(sweeps):
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active):
            features, values = vectors.row(row)
            gradient = signs[row] * (weights.take(features) @ values + bias) - 1
            if duals[row] == 0 and gradient > 0:
                continue
            curvature = values @ values + 1
            step = min(max(duals[row] - gradient / curvature, 0), cost) - duals[row]
            duals[row] += step
            weights[features] += step * signs[row] * values
            bias += step * signs[row]
            max_violation = max(max_violation, abs(step) * curvature)
            next_active.append(row)
        if max_violation < tolerance and len(active) == len(rows):
            return weights, bias
        # Shrinking: skip rows outside the margin until the active set has converged.
        active = rows if max_violation < tolerance else next_active
    raise ArithmeticError(
        f"The solver didn't reach a tolerance of {tolerance} in {sweeps} sweeps"
    )


def _class_counts(labelled_docs: DataFrame) -> np.ndarray:
    """Count the texts containing each feature by fold and label, pre-aggregating within each partition."""
    n_cells = _FOLDS * 2 * N_FEATURES

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch in slice_batches(batches, "text", 1 << 19):
            features, offsets = ngram_sets(batch["text"])
            first_cell = (
                2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
            ) * N_FEATURES
            np.add.at(counts, np.repeat(first_cell, np.diff(offsets)) + features, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch([nonzero_cells, counts[nonzero_cells]], ["cell", "texts"])

    partial_counts = labelled_docs.mapInArrow(count_partition, "cell long, texts long")
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    return np.bincount(
        totals["cell"].to_numpy(), totals["texts"].to_numpy(), n_cells
    ).reshape(_FOLDS, 2, N_FEATURES)


def _calibrate(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. The slope is always positive; a weak prior keeps it near 1 on small samples."""
    n_positive = np.count_nonzero(is_positive)
    n_negative = np.count_nonzero(~is_positive)
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(25):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 0.1 * np.eye(2)
        coefs -= np.linalg.solve(
            hessian, inputs.T @ (probs - targets) + 0.1 * (coefs - prior)
        )
    return tuple(coefs) if coefs[0] > 0 else tuple(prior)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
