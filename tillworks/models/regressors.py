"""Training, persistence and inference for the cart-size models."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, RegressionModel
from pyspark.sql import DataFrame

from tillworks.functions.draws import SEED
from tillworks.models import forest, least_squares
from tillworks.models.features import FeatureEncoding
from tillworks.models.stages import VisitEncoderModel, incomplete_prediction_mask_stage
from tillworks.models.training import TrainingSet
from tillworks.workspace import run_concurrently


def _fit_gbt(training: TrainingSet, **settings) -> GBTRegressionModel:
    return GBTRegressor(weightCol="visits", **settings).fit(training.examples())


REGRESSORS = {
    "linear": least_squares.fit,
    "forest": forest.fit,
    "boosted_shallow": partial(
        _fit_gbt, maxIter=100, stepSize=0.1, maxDepth=3, seed=SEED
    ),
    "boosted_deep": partial(_fit_gbt, maxIter=100, stepSize=0.1, maxDepth=5, seed=SEED),
}


@dataclass(frozen=True)
class CartModel:
    """A fitted regressor with the feature encoding and scaling used to train it."""

    encoding: FeatureEncoding
    regressor: RegressionModel

    @classmethod
    def fit(cls, kind: str, training: TrainingSet, **settings) -> CartModel:
        """Fit one of ``REGRESSORS``. Tree model ``settings`` use Spark ML parameter names."""
        if kind not in REGRESSORS:
            raise ValueError(
                f"Unknown model {kind!r}; choose from {', '.join(REGRESSORS)}"
            )
        return cls(training.encoding, REGRESSORS[kind](training, **settings))

    def pipeline(self) -> PipelineModel:
        """Return a persistable Spark ML pipeline that adds a ``prediction`` to raw visits."""
        return PipelineModel(
            [
                VisitEncoderModel(self.encoding),
                self.regressor,
                incomplete_prediction_mask_stage(),
            ]
        )

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> CartModel:
        """Extract the model from a fitted ``pipeline`` for inspection."""
        encoder, regressor, *_ = pipeline.stages
        return cls(encoder.encoding, regressor)

    def predict(self, visits: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the predicted cart size, or null if an input is missing. Unseen levels are encoded as all zeros."""
        return (
            self.pipeline()
            .transform(visits)
            .withColumnRenamed("prediction", output_col)
        )

    def coefficients(self) -> dict[str, float]:
        """Return a linear model's change in cart size per standard deviation of each non-constant feature."""
        names = [feature.name for feature in self.encoding.varying().features]
        return dict(zip(names, self.regressor.coefficients.toArray().tolist()))

    def importances(self, training: TrainingSet) -> dict[str, float]:
        """Return each feature's share of a tree model's error reduction on ``training``; 0 for unused features."""
        if isinstance(self.regressor, GBTRegressionModel):
            # Spark's featureImportances ignores tree weights: 1 for the first tree and the step size for the rest.
            errors = [
                training.baseline_error(),
                *self.regressor.evaluateEachIteration(training.examples(), "squared"),
            ]
            tree_importances = np.array(
                [tree.featureImportances.toArray() for tree in self.regressor.trees]
            )
            reductions = np.maximum(-np.diff(errors), 0) @ tree_importances
        else:
            reductions = self.regressor.featureImportances.toArray()
        names = [feature.name for feature in self.encoding.varying().features]
        normalised = dict(zip(names, (reductions / (reductions.sum() or 1)).tolist()))
        return {
            feature.name: normalised.get(feature.name, 0.0)
            for feature in self.encoding.features
        }


def fit_all(kinds: Iterable[str], training: TrainingSet) -> dict[str, CartModel]:
    """Fit several models concurrently on the same training set."""
    return run_concurrently(
        training.cells.sparkSession,
        {kind: partial(CartModel.fit, kind, training) for kind in kinds},
    )
