"""Random forest with an independent, visit-level Poisson bootstrap for each tree.

Each visit is sampled Poisson(1) times per tree, based on a hash of the visit and tree IDs. One aggregation
sums the samples per tree and cell (visits with identical features), giving the sufficient statistics for
every split. Each tree is then trained in its own task, on one row per potential leaf. This produces the
same trees as training directly on the visits, but scans the visits once instead of once per tree level.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.draws import SEED, uniform
from tillworks.models.exchange import build_model_metadata, build_spark_model
from tillworks.models.features import INPUT_COLUMNS, LABEL
from tillworks.models.training import TrainingSet
from tillworks.models.tree_growth import LEAF, SparseFeatures, grow
from tillworks.operators.joins import lookup_join, spread
from tillworks.sizes import fits_one_task
from tillworks.workspace import stage

# Keys are Spark ML parameter names. All features are candidates at every split.
DEFAULT_PARAMS = {"numTrees": 100, "maxDepth": 30, "seed": SEED}

# Poisson(1) CDF, truncated where the tail probability falls below double precision.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(18)))
_NODE_SCHEMA = (
    "tree long, id long, weight double, total double, squares double,"
    "left long, feature long, threshold double, gain double, cells array<long>"
)


def bootstrap_count(tree_id: Column, seed: int = SEED) -> Column:
    """Return the number of times a visit appears in the given tree's bootstrap sample."""
    uniform_draw = uniform("bootstrap", "visit_id", tree_id, seed=seed)
    count = F.when(uniform_draw < _POISSON_CDF[0], 0)
    for k, cumulative_prob in enumerate(_POISSON_CDF[1:], 1):
        count = count.when(uniform_draw < cumulative_prob, k)
    return count.otherwise(len(_POISSON_CDF))


def fit(training: TrainingSet, **settings: int) -> RandomForestRegressionModel:
    """Fit the random forest, with ``settings`` overriding ``DEFAULT_PARAMS``."""
    settings = DEFAULT_PARAMS | settings
    spark = training.cells.sparkSession
    is_leaf = F.col("left") == LEAF
    mean = F.coalesce(F.try_divide("total", "weight"), F.lit(training.mean_label))
    node = F.struct(
        F.col("id").cast("int").alias("id"),
        mean.alias("prediction"),
        F.greatest(F.try_divide("squares", "weight") - mean**2, F.lit(0.0)).alias(
            "impurity"
        ),
        F.array("weight", "total", "squares").alias("impurityStats"),
        F.col("weight").cast("long").alias("rawCount"),
        "gain",
        F.col("left").cast("int").alias("leftChild"),
        F.when(is_leaf, LEAF)
        .otherwise(F.col("left") + 1)
        .cast("int")
        .alias("rightChild"),
        F.struct(
            F.col("feature").cast("int").alias("featureIndex"),
            F.array("threshold").alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    params = {"impurity": "variance"}
    n_features = max(len(training.encoding.varying().features), 1)
    tree_metadata = F.lit(
        build_model_metadata(
            spark, DecisionTreeRegressionModel, params, numFeatures=n_features
        )
    )
    trees = spark.range(0, settings["numTrees"], 1, 1).select(
        F.col("id").cast("int"), tree_metadata, F.lit(1.0)
    )
    tables = {
        "data": _build_tree_nodes(training, settings).select(
            F.col("tree").cast("int").alias("treeID"), node.alias("nodeData")
        ),
        "treesMetadata": trees.toDF("treeID", "metadata", "weights"),
    }
    params |= {"featureSubsetStrategy": "all", **settings}
    forest_metadata = build_model_metadata(
        spark,
        RandomForestRegressionModel,
        params,
        numFeatures=n_features,
        numTrees=settings["numTrees"],
    )
    return build_spark_model(
        spark, RandomForestRegressionModel, forest_metadata, tables
    )


def predict_out_of_bag(training: TrainingSet, **settings: int) -> DataFrame:
    """Predict each training visit using only the ``trees`` whose bootstrap samples exclude it.

    The residuals estimate generalisation error without a holdout set. The prediction is null if the visit
    has no out-of-bag trees. ``spread`` is the sample standard deviation of the per-tree predictions, and
    is null if there are fewer than two.
    """
    settings = DEFAULT_PARAMS | settings
    leaf_value = F.coalesce(F.try_divide("total", "weight"), F.lit(training.mean_label))
    leaves = _build_tree_nodes(training, settings).select(
        F.explode("cells").alias("cell"), F.struct("tree", leaf_value.alias("value"))
    )
    votes_by_cell = (
        leaves.toDF("cell", "vote")
        .groupBy("cell")
        .agg(F.sort_array(F.collect_list("vote")).alias("votes"))
    )
    votes_by_inputs = stage(
        training.cells.select("cell", *INPUT_COLUMNS)
        .join(votes_by_cell, "cell")
        .drop("cell")
    )

    oob_predictions = F.filter(
        "votes",
        lambda vote: bootstrap_count(vote["tree"].cast("int"), settings["seed"]) == 0,
    )["value"]
    mean = F.try_divide(
        F.aggregate("unseen", F.lit(0.0), lambda acc, x: acc + x), F.size("unseen")
    )
    sum_squares = F.aggregate(
        "unseen", F.lit(0.0), lambda acc, x: acc + (x - F.col("prediction")) ** 2
    )
    return (
        lookup_join(
            _partition_visits(training),
            votes_by_inputs,
            INPUT_COLUMNS,
            "inner",
            keys_from=training.rows,
        )
        .withColumn("unseen", oob_predictions)
        .withColumn("prediction", mean)
        .select(
            "visit_id",
            LABEL,
            F.size("unseen").alias("trees"),
            "prediction",
            F.when(
                F.size("unseen") > 1, F.sqrt(sum_squares / (F.size("unseen") - 1))
            ).alias("spread"),
            (F.col(LABEL) - F.col("prediction")).alias("residual"),
        )
    )


def _partition_visits(training: TrainingSet) -> DataFrame:
    visits = training.rows.select("visit_id", *INPUT_COLUMNS, LABEL)
    return spread(visits) if fits_one_task(visits) else visits


def _build_tree_nodes(training: TrainingSet, settings: Mapping[str, int]) -> DataFrame:
    """Train the trees and return one row per node. Each leaf lists the training ``cells`` assigned to it."""
    if unknown_params := settings.keys() - DEFAULT_PARAMS.keys():
        raise ValueError(
            f"The forest has the settings {', '.join(DEFAULT_PARAMS)}, not {', '.join(sorted(unknown_params))}"
        )
    max_depth = settings["maxDepth"]
    label = F.col(LABEL).cast("double")
    samples = (
        _partition_visits(training)
        .withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.lit(settings["numTrees"] - 1)))
        )
        .withColumn("times", bootstrap_count(F.col("tree"), settings["seed"]))
        .groupBy("tree", *INPUT_COLUMNS)
        .agg(
            F.array(
                *[
                    F.sum(F.col("times") * power)
                    for power in (1.0, label, label * label)
                ]
            ).alias("moments")
        )
    )
    vector = F.unwrap_udt("features")
    cells = training.cells.select(
        *INPUT_COLUMNS,
        "cell",
        vector["indices"].alias("indices"),
        vector["values"].alias("values"),
    )

    def fit_tree(sample: pa.Table) -> pa.Table:
        columns = pc.list_parent_indices(sample["indices"]), *map(
            pc.list_flatten, sample.select(["indices", "values"])
        )
        moments = pc.list_flatten(sample["moments"]).to_numpy().reshape(-1, 3)
        tree, leaf_ids = grow(
            SparseFeatures(*(column.to_numpy() for column in columns)),
            moments,
            max_depth,
        )
        node_ids = np.arange(len(tree.left))
        leaf_order = np.argsort(leaf_ids)
        offsets = np.searchsorted(
            leaf_ids[leaf_order], np.arange(len(node_ids) + 1)
        ).astype(np.int32)
        node_cells = pa.ListArray.from_arrays(
            offsets, sample["cell"].to_numpy()[leaf_order]
        )
        columns = (
            np.full(len(node_ids), sample["tree"][0].as_py()),
            node_ids,
            *tree.moments.T,
            *tree[1:],
            node_cells,
        )
        return pa.table(
            list(columns), [column.split()[0] for column in _NODE_SCHEMA.split(",")]
        )

    samples_with_features = samples.join(cells, list(INPUT_COLUMNS)).drop(
        *INPUT_COLUMNS
    )
    return (
        spread(samples_with_features, "tree")
        .groupBy("tree")
        .applyInArrow(fit_tree, _NODE_SCHEMA)
    )
