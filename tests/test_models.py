"""Tests for the cart-size models, using NumPy least squares as a reference and accuracy on held-out visits."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, table, write_tables
from tillworks.models import evaluation, forest
from tillworks.models.features import INPUT_COLUMNS, feature_matrix
from tillworks.models.regressors import CartModel
from tillworks.models.stages import VisitEncoder, incomplete_prediction_mask_stage
from tillworks.models.training import TrainingSet
from tillworks.plans.carts import jobs


def _generate_visits() -> list[dict]:
    rng = random.Random(3)
    location_effects = {"High": 2, "Low": -1, "": 0}
    holiday_effects = {"Normal Day": 0, "Thaw": 3, "～": 1, "😀": 5}
    visits = []
    for visit_id in range(-20, 3000):
        family_size = rng.randint(1, 6)
        discount = rng.randint(0, 1)
        location = rng.choice(list(location_effects))
        holiday = rng.choice(["Normal Day"] * 3 + list(holiday_effects))
        cart_size = round(
            4
            + 2 * family_size
            + discount
            + location_effects[location]
            + holiday_effects[holiday]
            + rng.gauss(0, 2)
        )
        visit = dict(
            zip(
                ("visit_id", *INPUT_COLUMNS, "cart_size"),
                (visit_id, family_size, discount, location, holiday, cart_size),
            )
        )
        if visit_id % 37 == 0:
            visit[rng.choice([*INPUT_COLUMNS, "cart_size"])] = None
        visits.append(visit)
    unseen_category_visit = dict(
        zip(
            ("visit_id", *INPUT_COLUMNS, "cart_size"),
            (5000, 2, 0, "Unseen", "Unseen", 30),
        )
    )
    return [*visits, unseen_category_visit]


VISITS = _generate_visits()
COMPLETE_VISITS = [
    visit for visit in VISITS if all(visit[name] is not None for name in INPUT_COLUMNS)
]
TRAIN_VISITS = [
    visit
    for visit in COMPLETE_VISITS
    if visit["cart_size"] is not None and visit["visit_id"] % 5
]
TEST_VISITS = [
    visit
    for visit in COMPLETE_VISITS
    if visit["cart_size"] is not None and not visit["visit_id"] % 5
]
LEVELS = [
    (name, level)
    for name in INPUT_COLUMNS[2:]
    for level in sorted({visit[name] for visit in TRAIN_VISITS})[1:]
]
FEATURES = [*INPUT_COLUMNS[:2], *[f"{name}_{level}" for name, level in LEVELS]]


def _design_matrix(visits) -> np.ndarray:
    rows = [
        [
            1,
            v["family_size"],
            v["discount_flag"],
            *[v[name] == level for name, level in LEVELS],
        ]
        for v in visits
    ]
    return np.array(rows, dtype=float)


def _labels(visits) -> np.ndarray:
    return np.array([visit["cart_size"] for visit in visits], dtype=float)


OLS_COEFFICIENTS = np.linalg.lstsq(_design_matrix(TRAIN_VISITS), _labels(TRAIN_VISITS))[
    0
]
RESIDUALS = _labels(TEST_VISITS) - _design_matrix(TEST_VISITS) @ OLS_COEFFICIENTS
LINEAR_RMSE = float(np.sqrt(np.mean(RESIDUALS**2)))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("visits"), cart_visits=VISITS)


@pytest.fixture(scope="module")
def tree_results(spark, data_dir):
    """Run the tree-training jobs concurrently, since each is a long sequence of small Spark jobs."""
    tree_jobs = (
        jobs.cart_model_comparison,
        jobs.cart_model_diagnostics,
        jobs.cart_feature_importance,
        jobs.cart_boosted_predictions,
        jobs.cart_forest_predictions,
    )
    with ThreadPoolExecutor(len(tree_jobs)) as pool:
        return dict(
            zip(
                tree_jobs,
                pool.map(lambda job: job(spark, data_dir).collect(), tree_jobs),
            )
        )


def test_linear_coefficients_match_ols(spark, data_dir):
    scaled_coefficients = dict(
        zip(
            FEATURES,
            (OLS_COEFFICIENTS * _design_matrix(TRAIN_VISITS).std(axis=0))[1:].tolist(),
        )
    )
    ranked_features = sorted(
        scaled_coefficients, key=lambda name: -abs(scaled_coefficients[name])
    )
    expected = [
        (name, scaled_coefficients[name], rank)
        for rank, name in enumerate(ranked_features, 1)
    ]
    intercept = ("intercept", float(_labels(TRAIN_VISITS).mean()), None)
    assert_rows_equal(
        jobs.cart_linear_coefficients(spark, data_dir), [*expected, intercept]
    )


def test_residual_histogram(spark, data_dir):
    counts, edges = (values.tolist() for values in np.histogram(RESIDUALS, bins=30))
    assert_rows_equal(
        jobs.cart_residual_histogram(spark, data_dir),
        zip(range(1, 31), edges, edges[1:], counts),
    )


def test_saved_model_scores_every_visit(spark, data_dir, tmp_path):
    predictions = dict(
        zip(
            (visit["visit_id"] for visit in COMPLETE_VISITS),
            (_design_matrix(COMPLETE_VISITS) @ OLS_COEFFICIENTS).tolist(),
        )
    )
    subsets = {
        "incomplete": VISITS,
        "unlabelled": COMPLETE_VISITS,
        "train": TRAIN_VISITS,
        "test": TEST_VISITS,
    }
    subset_by_visit = {
        visit["visit_id"]: name for name, visits in subsets.items() for visit in visits
    }
    expected = [
        (visit_id, name, predictions.get(visit_id))
        for visit_id, name in subset_by_visit.items()
    ]
    assert_rows_equal(
        jobs.cart_saved_model_scoring(spark, data_dir, str(tmp_path)), expected
    )

    (model_dir,) = (tmp_path / "cart_models").iterdir()
    new_data_dir = write_tables(tmp_path / "later", cart_visits=TEST_VISITS[-1:])
    assert_rows_equal(
        jobs.cart_saved_model_scoring(spark, new_data_dir, model_dir=str(model_dir)),
        expected[-1:],
    )


def test_linear_fit_handles_collinear_and_constant_features(spark):
    def fit_predict(rows):
        visits_df = table(
            spark,
            "cart_visits",
            [dict(zip(("visit_id", *INPUT_COLUMNS, "cart_size"), row)) for row in rows],
        )
        model = CartModel.fit("linear", TrainingSet.of(visits_df))
        return [
            row.prediction
            for row in evaluation.compute_residuals(model, visits_df)
            .orderBy("visit_id")
            .collect()
        ]

    collinear_rows = [
        (1, 1, 0, "A", "x", 2),
        (2, 1, 0, "A", "x", 4),
        (3, 2, 1, "B", "x", 9),
    ]
    assert fit_predict(collinear_rows) == pytest.approx([3, 3, 9], abs=1e-6)
    assert fit_predict(collinear_rows[:2]) == pytest.approx([3, 3])
    with pytest.raises(ValueError, match="no complete, labelled visits"):
        fit_predict([])


def test_model_comparison(tree_results):
    results = {row.model: row for row in tree_results[jobs.cart_model_comparison]}
    assert set(results) == {"linear", "forest", "boosted_shallow", "boosted_deep"}
    baseline_rmse = float(
        np.sqrt(np.mean((_labels(TEST_VISITS) - _labels(TRAIN_VISITS).mean()) ** 2))
    )
    expected = (
        "linear",
        len(TRAIN_VISITS),
        len(TEST_VISITS),
        baseline_rmse,
        float(np.abs(RESIDUALS).mean()),
        LINEAR_RMSE**2,
        LINEAR_RMSE,
    )
    assert_rows_equal([results["linear"]], [expected])
    assert all(row.rmse < 1.1 * LINEAR_RMSE for row in results.values())


@pytest.mark.parametrize(
    "job", [jobs.cart_forest_predictions, jobs.cart_boosted_predictions]
)
def test_tree_model_holdout_rmse_is_close_to_linear_rmse(tree_results, job):
    rows = tree_results[job]
    assert_rows_equal(
        [row[:2] for row in rows],
        [(visit["visit_id"], visit["cart_size"]) for visit in TEST_VISITS],
    )
    assert all(row.residual == row.cart_size - row.prediction for row in rows)
    assert np.sqrt(np.mean([row.residual**2 for row in rows])) < 1.1 * LINEAR_RMSE


@pytest.mark.parametrize("model", ["forest", "boosted"])
def test_family_size_is_the_most_important_feature(tree_results, model):
    rows = [
        row for row in tree_results[jobs.cart_feature_importance] if row.model == model
    ]
    assert sorted(row.feature for row in rows) == sorted(FEATURES)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert min(rows, key=lambda row: row.importance_rank).feature == "family_size"


def test_diagnostics_cover_all_models_and_match_numpy_for_linear_model(tree_results):
    def get_section(model, name):
        rows = (
            row
            for row in tree_results[jobs.cart_model_diagnostics]
            if row[:2] == (model, name)
        )
        return [row[3:] for row in sorted(rows, key=lambda row: row.item_no)]

    for model in ("linear", "forest", "boosted_shallow", "boosted_deep"):
        assert [
            len(get_section(model, name))
            for name in ("histogram", "density", "feature")
        ] == [30, 200, len(FEATURES)]
        assert sum(count for *_, count in get_section(model, "histogram")) == len(
            TEST_VISITS
        )
        assert get_section(model, "feature")[0][0] == "family_size"
    counts, edges = np.histogram(RESIDUALS, bins=30)
    assert np.allclose(
        [row[1:] for row in get_section("linear", "histogram")],
        np.c_[(edges[1:] + edges[:-1]) / 2, counts],
    )
    x = np.linspace(RESIDUALS.min(), RESIDUALS.max(), 200)
    bandwidth = RESIDUALS.std(ddof=1) * len(TEST_VISITS) ** -0.2
    density = np.exp(-(((x[:, None] - RESIDUALS) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * np.sqrt(2 * np.pi))
    assert np.allclose(
        [row[1:] for row in get_section("linear", "density")], np.c_[x, density]
    )


def test_high_cardinality_feature_keeps_plan_small_and_fit_exact(spark):
    # Each of the 5,000 holidays has its own effect and there is no noise, so OLS must reproduce every cart size.
    visits_df = spark.range(10_000).selectExpr(
        "id AS visit_id",
        "int(id % 7) AS family_size",
        "0 AS discount_flag",
        "'High' AS store_location",
        "concat('day ', id div 2) AS holiday",
        "int(2 * (id % 7) + id div 2 % 11) AS cart_size",
    )
    features_df = feature_matrix(visits_df).filter("visit_id = 3")
    assert features_df.first().encoded == [3, 0, 1] + [0] * 4998
    assert features_df._jdf.queryExecution().analyzed().toString().count("holiday") < 20

    training = TrainingSet.of(visits_df)
    residuals_df = evaluation.compute_residuals(
        CartModel.fit("linear", training), visits_df
    )
    assert residuals_df.selectExpr("max(abs(residual))").first()[0] < 1e-4
    stump = CartModel.fit("boosted_shallow", training, maxIter=1, maxDepth=1)
    assert stump.importances(training)["family_size"] == 1


def test_forest_predictions_are_independent_of_partitioning(spark, strained):
    def fit_predict(session, num_partitions):
        visits_df = table(session, "cart_visits", TRAIN_VISITS).repartition(
            num_partitions
        )
        return evaluation.compute_residuals(
            CartModel.fit("forest", TrainingSet.of(visits_df), numTrees=5), visits_df
        )

    assert_rows_equal(fit_predict(spark, 2), fit_predict(strained, 5))


def test_high_dimensional_coefficients_match_dense_ols(spark):
    rng = np.random.default_rng(5)
    family_sizes = rng.integers(1, 7, 4400)
    holiday_ids = np.arange(4400) % 1100
    cart_sizes = rng.integers(1, 30, 4400)
    holiday_names = [f"{n:04d}" for n in holiday_ids]
    rows = zip(
        range(4400),
        family_sizes.tolist(),
        [0] * 4400,
        ["High"] * 4400,
        holiday_names,
        cart_sizes.tolist(),
    )
    visits_df = table(
        spark,
        "cart_visits",
        [dict(zip(("visit_id", *INPUT_COLUMNS, "cart_size"), row)) for row in rows],
    )
    dense_matrix = np.column_stack([family_sizes, np.eye(1100)[holiday_ids, 1:]])
    dense_matrix = (dense_matrix - dense_matrix.mean(axis=0)) / dense_matrix.std(axis=0)
    expected = np.linalg.solve(
        dense_matrix.T @ dense_matrix, dense_matrix.T @ (cart_sizes - cart_sizes.mean())
    )
    actual = CartModel.fit("linear", TrainingSet.of(visits_df)).coefficients()
    assert np.abs(np.array(list(actual.values())) - expected).max() < 1e-10


@pytest.mark.parametrize(
    "kind, settings", [("linear", {}), ("forest", {"numTrees": 3})]
)
def test_saved_pipeline_scores_raw_visits(spark, tmp_path, kind, settings):
    visits_df = table(spark, "cart_visits", VISITS)
    model = CartModel.fit(
        kind, TrainingSet.of(table(spark, "cart_visits", TRAIN_VISITS)), **settings
    )
    model.pipeline().save(f"{tmp_path}/model")
    loaded_pipeline = PipelineModel.load(f"{tmp_path}/model")
    scored_df = loaded_pipeline.transform(visits_df)
    assert scored_df.columns == [*visits_df.columns, "prediction"]
    assert scored_df.filter("prediction IS NOT NULL").count() == len(COMPLETE_VISITS)
    assert_rows_equal(scored_df, model.predict(visits_df))
    assert CartModel.from_pipeline(loaded_pipeline).encoding == model.encoding


def test_visit_encoder_works_in_custom_pipeline(spark, tmp_path):
    regressor = LinearRegression(labelCol="cart_size", solver="normal")
    Pipeline(
        stages=[VisitEncoder(), regressor, incomplete_prediction_mask_stage()]
    ).save(f"{tmp_path}/unfitted")
    pipeline_model = Pipeline.load(f"{tmp_path}/unfitted").fit(
        table(spark, "cart_visits", TRAIN_VISITS)
    )
    predictions_df = pipeline_model.transform(
        table(spark, "cart_visits", TEST_VISITS)
    ).select("visit_id", "prediction")
    assert_rows_equal(
        predictions_df,
        zip(
            (visit["visit_id"] for visit in TEST_VISITS),
            (_design_matrix(TEST_VISITS) @ OLS_COEFFICIENTS).tolist(),
        ),
    )


@pytest.fixture(scope="module")
def training(spark):
    return TrainingSet.of(table(spark, "cart_visits", TRAIN_VISITS))


def _predict_per_tree(trees, vectors) -> np.ndarray:
    return np.array([[tree.predict(vector) for vector in vectors] for tree in trees])


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees(spark):
    visits_df = spark.range(50_000).toDF("visit_id")
    first_counts, second_counts = np.array(
        visits_df.select(
            forest.bootstrap_count(F.lit(0)), forest.bootstrap_count(F.lit(1))
        ).collect()
    ).T
    assert np.bincount(first_counts)[:4] / len(first_counts) == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.007
    )
    assert abs(np.corrcoef(first_counts, second_counts)[0, 1]) < 0.015


def test_tree_matches_mllib_tree_on_unaggregated_bootstrap_sample(training):
    actual_tree = forest.fit(training, numTrees=2, maxDepth=4).trees[1]
    sample_df = training.encoding.with_vectors(training.rows).withColumn(
        "times", forest.bootstrap_count(F.lit(1))
    )
    reference_tree = DecisionTreeRegressor(
        labelCol="cart_size", weightCol="times", maxDepth=4
    ).fit(sample_df.filter("times > 0"))
    predictions = _predict_per_tree(
        [actual_tree, reference_tree],
        [cell.features for cell in training.cells.collect()],
    )
    assert predictions[0] == pytest.approx(predictions[1])
    assert actual_tree.featureImportances.toArray() == pytest.approx(
        reference_tree.featureImportances.toArray()
    )


def test_tree_prediction_stddev_matches_mllib_forest_on_unaggregated_visits(training):
    reference_regressor = RandomForestRegressor(
        labelCol="cart_size",
        numTrees=40,
        maxDepth=30,
        featureSubsetStrategy="all",
        seed=1,
    )
    forests = forest.fit(training, numTrees=40), reference_regressor.fit(
        training.encoding.with_vectors(training.rows)
    )
    vectors = [cell.features for cell in training.cells.filter("visits > 25").collect()]
    actual_stddev, reference_stddev = (
        _predict_per_tree(model.trees, vectors).std(axis=0) for model in forests
    )
    assert actual_stddev.mean() == pytest.approx(reference_stddev.mean(), rel=0.06)
    # A stddev estimated from 40 trees has a relative error of about 1/9, so a cell's two estimates differ by about 1/6.
    assert np.std(np.log(actual_stddev / reference_stddev)) < 0.2


def test_out_of_bag_prediction_uses_only_trees_not_trained_on_visit(training):
    oob_predictions = {
        row.visit_id: row
        for row in forest.predict_out_of_bag(training, numTrees=12).collect()
    }
    assert set(oob_predictions) == {visit["visit_id"] for visit in TRAIN_VISITS}
    residuals = [row.residual for row in oob_predictions.values() if row.trees]
    assert np.sqrt(np.mean(np.square(residuals))) == pytest.approx(2.1, abs=0.1)

    trees = forest.fit(training, numTrees=12).trees
    bootstrap_counts = F.array(
        *[forest.bootstrap_count(F.lit(tree_index)) for tree_index in range(12)]
    )
    for visit in (
        training.encoding.with_vectors(training.rows)
        .withColumn("draws", bootstrap_counts)
        .head(25)
    ):
        tree_predictions = [
            tree.predict(visit.features)
            for tree, count in zip(trees, visit.draws)
            if not count
        ]
        mean = float(np.mean(tree_predictions)) if tree_predictions else None
        stddev = (
            float(np.std(tree_predictions, ddof=1))
            if len(tree_predictions) > 1
            else None
        )
        assert_rows_equal(
            [oob_predictions[visit.visit_id][2:5]],
            [(len(tree_predictions), mean, stddev)],
        )


def test_forest_fits_single_visit(spark):
    visits_df = table(spark, "cart_visits", TRAIN_VISITS[:1])
    model = CartModel.fit("forest", TrainingSet.of(visits_df), numTrees=10)
    assert evaluation.compute_residuals(model, visits_df).first().residual == 0
