"""Holdout metrics, residual diagnostics and feature rankings for the cart-size models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.models.features import INPUT_COLUMNS, LABEL
from tillworks.models.regressors import CartModel
from tillworks.models.training import TrainingSet
from tillworks.operators.distributions import density_curves, histogram
from tillworks.operators.joins import union_all
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import DOUBLE, INT, STRING, make_schema
from tillworks.workspace import materialize

RESIDUAL_BINS = 30

_DIAGNOSTICS_SCHEMA = make_schema(
    model=STRING, section=STRING, item_no=INT, feature=STRING, x=DOUBLE, value=DOUBLE
)


def compute_residuals(model: CartModel, visits: DataFrame) -> DataFrame:
    """Return the actual cart size, prediction and residual for each visit."""
    predicted = model.predict(visits)
    return predicted.select(
        "visit_id",
        LABEL,
        "prediction",
        (F.col(LABEL) - F.col("prediction")).alias("residual"),
    )


def _aggregate_outcomes(visits: DataFrame) -> DataFrame:
    """Count visits by inputs and label. Visits in a group have the same error, so each group is scored once."""
    return visits.groupBy(*INPUT_COLUMNS, LABEL).agg(F.count("*").alias("weight"))


def _residual_frequencies(
    models: Mapping[str, CartModel], visits: DataFrame
) -> DataFrame:
    """Build a frequency table of residuals per ``model``."""
    scored = _aggregate_outcomes(visits)
    for name, model in models.items():
        scored = model.predict(scored, name)
    predictions = scored.unpivot([LABEL, "weight"], list(models), "model", "prediction")
    return materialize(
        predictions.select(
            "model", (F.col(LABEL) - F.col("prediction")).alias("value"), "weight"
        )
    )


def residual_histogram(
    model: CartModel, visits: DataFrame, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Count the visits in each of ``bins`` equal-width residual bins."""
    counts = histogram(
        _residual_frequencies({"only": model}, visits), ["model"], F.lit(bins)
    )
    return counts.select(
        "bin_no", "bin_low", "bin_high", F.col("frequency").alias("visits")
    )


def compute_diagnostics(
    models: Mapping[str, CartModel], training: TrainingSet, test_visits: DataFrame
) -> DataFrame:
    """Return three sections per model: residual ``histogram``, residual ``density`` and ranked features.

    Features are ranked by coefficient for linear models and by importance for tree models.
    """

    def format_section(
        df: DataFrame, name: str, item_no: Column, x: Column, value_col: str
    ) -> DataFrame:
        columns = [
            "model",
            F.lit(name),
            item_no.cast("int"),
            F.lit(None).cast(STRING),
            x,
            F.col(value_col).cast("double"),
        ]
        return df.select(*columns).toDF(*_DIAGNOSTICS_SCHEMA.names)

    def get_feature_scores(model: CartModel) -> dict[str, float]:
        is_linear = isinstance(model.regressor, LinearRegressionModel)
        return model.coefficients() if is_linear else model.importances(training)

    residuals = _residual_frequencies(models, test_visits)
    bins = histogram(residuals, ["model"], F.lit(RESIDUAL_BINS))
    curves = density_curves(residuals, ["model"], margin=0)
    ranked_features = [
        (name, "feature", rank, feature, None, score)
        for name, model in models.items()
        for feature, score, rank in _rank_features(get_feature_scores(model))
    ]
    return union_all(
        [
            format_section(
                bins,
                "histogram",
                F.col("bin_no"),
                (F.col("bin_low") + F.col("bin_high")) / 2,
                "frequency",
            ),
            format_section(
                curves, "density", F.col("point_no") + 1, F.col("x"), "density"
            ),
            create_parameter_table(
                test_visits.sparkSession, ranked_features, _DIAGNOSTICS_SCHEMA
            ),
        ]
    )


def compare_models(
    models: Mapping[str, CartModel], training: TrainingSet, test_visits: DataFrame
) -> DataFrame:
    """Return each model's error metrics on ``test_visits``, with the baseline RMSE of predicting the training mean."""
    scored = _aggregate_outcomes(test_visits)
    for name, model in models.items():
        scored = model.predict(scored, name)

    def mean_error(prediction: Column, power: int) -> Column:
        return F.sum(
            F.col("weight") * F.abs(F.col(LABEL) - prediction) ** power
        ) / F.sum("weight")

    metrics = [
        F.struct(
            F.lit(name).alias("model"),
            F.lit(training.visits).cast("long").alias("train_rows"),
            F.coalesce(F.sum("weight"), F.lit(0)).alias("test_rows"),
            F.sqrt(mean_error(F.lit(training.mean_label), 2)).alias("baseline_rmse"),
            mean_error(F.col(name), 1).alias("mae"),
            mean_error(F.col(name), 2).alias("mse"),
            F.sqrt(mean_error(F.col(name), 2)).alias("rmse"),
        )
        for name in models
    ]
    return scored.agg(F.array(*metrics).alias("results")).select(
        F.inline_outer("results")
    )


def _rank_features(scores: Mapping[str, float]) -> list[tuple[str, float, int]]:
    sorted_scores = sorted(scores.items(), key=lambda item: (-abs(item[1]), item[0]))
    return [
        (feature, score, rank) for rank, (feature, score) in enumerate(sorted_scores, 1)
    ]


def ranked_coefficients(
    spark: SparkSession, model: CartModel, training: TrainingSet
) -> DataFrame:
    """Return a linear model's coefficients ranked by magnitude, plus the unranked intercept for centred features."""
    rows = [
        *_rank_features(model.coefficients()),
        ("intercept", training.mean_label, None),
    ]
    return create_parameter_table(
        spark, rows, make_schema(feature=STRING, coefficient=DOUBLE, abs_rank=INT)
    )


def ranked_importances(
    spark: SparkSession, models: Mapping[str, CartModel], training: TrainingSet
) -> DataFrame:
    """Return the features of each tree model, ranked by importance."""
    rows = [
        (name, *row)
        for name, model in models.items()
        for row in _rank_features(model.importances(training))
    ]
    return create_parameter_table(
        spark,
        rows,
        make_schema(
            model=STRING, feature=STRING, importance=DOUBLE, importance_rank=INT
        ),
    )
