"""Cart size analysis jobs. Visits whose ID is divisible by five are held out from all model training."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tillworks.models import effects, evaluation, exploration, features, forest
from tillworks.models.regressors import REGRESSORS, CartModel, fit_all
from tillworks.models.training import TrainingSet
from tillworks.sources.inputs import read_table
from tillworks.sources.stored import Table
from tillworks.workspace import resolve_output_folder


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cart_visits")


def _prepare_train_test(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingSet, DataFrame]:
    training_visits, test_visits = features.train_test_split(
        _read_visits(spark, data_dir)
    )
    return TrainingSet.of(training_visits), test_visits


def cart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mean, median and spread of cart size, overall and by holiday, discount and month."""
    return exploration.cart_size_summary(_read_visits(spark, data_dir))


def cart_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of cart size by family size and by holiday versus normal day."""
    return exploration.cart_size_box_stats(_read_visits(spark, data_dir))


def cart_day_kind_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cart size densities on holidays and normal days for violin plots."""
    return exploration.cart_size_densities(_read_visits(spark, data_dir))


def cart_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric visit columns to check features before modelling."""
    return exploration.correlations(_read_visits(spark, data_dir))


def cart_additive_score(
    spark: SparkSession, data_dir: str, effects_path: str | None = None
) -> DataFrame:
    """Score each visit with an additive model that scales a baseline by the summed effects.

    ``effects_path`` points to a Parquet table of factor, level and effect. If omitted, effects are estimated.
    """
    visits = _read_visits(spark, data_dir)
    return effects.score(
        visits,
        (
            spark.read.parquet(effects_path)
            if effects_path
            else effects.estimate_effects(visits)
        ),
    )


def cart_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build raw and standardised visit features, using one-hot encoding with the first level dropped."""
    return features.feature_matrix(_read_visits(spark, data_dir))


def cart_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible random 80/20 train/test split of the visits, with exact sizes."""
    return features.random_split(_read_visits(spark, data_dir))


def cart_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear model, a random forest and two boosted models, and compare their errors on held-out visits."""
    training_set, test_visits = _prepare_train_test(spark, data_dir)
    return evaluation.compare_models(
        fit_all(REGRESSORS, training_set), training_set, test_visits
    )


def cart_model_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all four models and return each model's residual histogram, density curve and feature ranking."""
    training_set, test_visits = _prepare_train_test(spark, data_dir)
    return evaluation.compute_diagnostics(
        fit_all(REGRESSORS, training_set), training_set, test_visits
    )


def cart_linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear model on standardised features and rank its coefficients by absolute value."""
    training_set, _ = _prepare_train_test(spark, data_dir)
    return evaluation.ranked_coefficients(
        spark, CartModel.fit("linear", training_set), training_set
    )


def cart_residual_histogram(
    spark: SparkSession, data_dir: str, model: str = "linear"
) -> DataFrame:
    """Fit the given model (linear by default) and return a histogram of its residuals on held-out visits."""
    training_set, test_visits = _prepare_train_test(spark, data_dir)
    return evaluation.residual_histogram(
        CartModel.fit(model, training_set), test_visits
    )


def cart_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out cart sizes with a random forest."""
    training_set, test_visits = _prepare_train_test(spark, data_dir)
    return evaluation.compute_residuals(
        CartModel.fit("forest", training_set), test_visits
    )


def cart_forest_out_of_bag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-of-bag prediction and its spread across trees for each training visit."""
    training_set, _ = _prepare_train_test(spark, data_dir)
    return forest.predict_out_of_bag(training_set)


def cart_boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the held-out cart sizes with gradient-boosted trees."""
    training_set, test_visits = _prepare_train_test(spark, data_dir)
    return evaluation.compute_residuals(
        CartModel.fit("boosted_shallow", training_set), test_visits
    )


def cart_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in the random forest and gradient-boosted models."""
    training_set, _ = _prepare_train_test(spark, data_dir)
    forest_model, boosted_model = fit_all(
        ["forest", "boosted_shallow"], training_set
    ).values()
    return evaluation.ranked_importances(
        spark, {"forest": forest_model, "boosted": boosted_model}, training_set
    )


def cart_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every visit with a saved linear model and write the predictions.

    If ``model_dir`` is omitted, a model is trained first and saved to a new directory under ``cart_models``.
    """
    folder = resolve_output_folder(spark, out_dir)
    visits = _read_visits(spark, data_dir)
    if model_dir is None:
        model_dir = f"{folder}/cart_models/linear-{uuid.uuid4().hex}"
        training_set, _ = _prepare_train_test(spark, data_dir)
        CartModel.fit("linear", training_set).pipeline().save(model_dir)
    scored_visits = PipelineModel.load(model_dir).transform(visits)
    predictions = scored_visits.select(
        "visit_id", features.subset().alias("subset"), "prediction"
    )
    return Table(spark, f"{folder}/cart_predictions").replace(predictions).read()
