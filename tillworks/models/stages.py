"""Spark ML feature encoding stages for persistable pipelines that fit and transform raw visits."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.features import (
    INPUT_COLUMNS,
    FeatureEncoding,
    Feature,
    has_all_inputs,
)


class VisitEncoder(
    Estimator, HasWeightCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits levels and standard deviations on visits with complete inputs, weighting rows by ``weightCol`` if set."""

    def __init__(self, weight_col: str | None = None):
        super().__init__()
        if weight_col is not None:
            self._set(weightCol=weight_col)

    def _fit(self, dataset: DataFrame) -> VisitEncoderModel:
        weight = F.col(self.getWeightCol()) if self.isSet(self.weightCol) else F.lit(1)
        return VisitEncoderModel(
            FeatureEncoding.fit(dataset.filter(has_all_inputs()), weight)
        )


class VisitEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a sparse ``features`` vector to visits. Null numeric inputs and unseen levels are encoded as zeros."""

    fitted = Param(
        Params._dummy(),
        "fitted",
        "the column, level, mean and standard deviation of every feature",
    )

    def __init__(self, encoding: FeatureEncoding | None = None):
        super().__init__()
        if encoding is not None:
            self._set(fitted=[list(feature) for feature in encoding.features])

    @property
    def encoding(self) -> FeatureEncoding:
        """The fitted features in vector order, including the constant features that the vector omits."""
        return FeatureEncoding(
            tuple(Feature(*values) for values in self.getOrDefault(self.fitted))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.encoding.with_vectors(dataset)


def incomplete_prediction_mask_stage() -> SQLTransformer:
    """Build the post-regressor stage that drops ``features`` and sets ``prediction`` to null if an input is missing."""
    is_complete = " AND ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS)
    columns = f"* EXCEPT (features, prediction), if({is_complete}, prediction, NULL) AS prediction"
    return SQLTransformer(statement=f"SELECT {columns} FROM __THIS__")
