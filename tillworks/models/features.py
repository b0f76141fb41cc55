"""Filtering, train/test splitting and feature encoding of visits."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.arrays import array_literal
from tillworks.functions.draws import SEED, random_int64
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordering import with_row_number
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import INT, STRING, make_schema

LABEL = "cart_size"
NUMERIC_FEATURES = ("family_size", "discount_flag")
CATEGORICAL_FEATURES = ("store_location", "holiday")
INPUT_COLUMNS = (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES)
# Hold out one in every N visits for testing.
TEST_ONE_IN = 5


def has_all_inputs() -> Column:
    """Return a predicate that is true when all model input columns are non-null."""
    return reduce(and_, [F.col(name).isNotNull() for name in INPUT_COLUMNS])


def subset() -> Column:
    """Classify a visit as 'incomplete' or 'unlabelled' if values are missing, otherwise as 'test' or 'train' by ID."""
    return (
        F.when(~has_all_inputs(), "incomplete")
        .when(F.col(LABEL).isNull(), "unlabelled")
        .when(F.col("visit_id") % TEST_ONE_IN == 0, "test")
        .otherwise("train")
    )


def train_test_split(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split complete, labelled visits into train and test sets. Assignments are stable as visits are added."""
    valid_visits = visits.filter(has_all_inputs() & F.col(LABEL).isNotNull())
    is_test = F.col("visit_id") % TEST_ONE_IN == 0
    return valid_visits.filter(~is_test), valid_visits.filter(is_test)


def random_split(
    visits: DataFrame, test_one_in: int = TEST_ONE_IN, seed: int = SEED
) -> DataFrame:
    """Assign each visit a random ``subset``, with exactly one in ``test_one_in`` (rounded up) marked 'test'.

    Visits are randomly ordered and assigned by row number, giving an exact split without counting them first.
    """
    randomised = visits.select(
        "visit_id", random_int64("split", "visit_id", seed=seed).alias("draw")
    )
    numbered = with_row_number(randomised, "place", order_by=["draw", "visit_id"])
    assignment = F.when((F.col("place") - 1) % test_one_in == 0, "test").otherwise(
        "train"
    )
    return numbered.select("visit_id", assignment.alias("subset"))


class Feature(NamedTuple):
    """A numeric ``column`` or an indicator for one categorical ``level``, with its mean and standard deviation."""

    column: str
    level: str | None
    mean: float
    std: float

    @property
    def name(self) -> str:
        """The column name, suffixed with the level for an indicator."""
        return self.column if self.level is None else f"{self.column}_{self.level}"


@dataclass(frozen=True)
class FeatureEncoding:
    """Numeric features followed by one-hot encoded categoricals, with levels in code-point order and the first dropped.

    A visit has at most one non-zero feature per input column. Levels are resolved by a lookup join, so
    neither the query plan nor the sparse vectors grow with cardinality.
    """

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, rows: DataFrame, weight: Column) -> FeatureEncoding:
        """Fit levels, means and standard deviations in one aggregation over complete rows of ``weight`` visits each."""
        null_level = F.lit(None).cast("string")
        values = [
            F.struct(F.lit(name), null_level, F.col(name)) for name in NUMERIC_FEATURES
        ]
        values += [
            F.struct(F.lit(name), F.col(name), F.lit(1))
            for name in CATEGORICAL_FEATURES
        ]
        entries = F.array(
            *[
                value.cast("struct<column:string,level:string,x:decimal(10,0)>")
                for value in values
            ]
        )
        w, x = F.col("w"), F.col("x")
        moments = (
            rows.select(weight.alias("w"), F.inline(entries))
            .groupBy("column", "level")
            .agg(
                F.sum(w).alias("visits"),
                F.sum(w * x).alias("total"),
                F.sum(w * (x * x)).alias("squares"),
            )
            .collect()
        )
        n_visits = max((row.visits for row in moments), default=0)
        features = []
        for column in INPUT_COLUMNS:
            levels = sorted(
                (row for row in moments if row.column == column),
                key=lambda row: row.level or "",
            )
            for row in levels if column in NUMERIC_FEATURES else levels[1:]:
                total = int(row.total)
                sum_squares = int(row.squares)
                std = math.sqrt(n_visits * sum_squares - total**2) / n_visits
                features.append(Feature(column, row.level, total / n_visits, std))
        return cls(tuple(features))

    def varying(self) -> FeatureEncoding:
        """Return the encoding without its zero-variance features."""
        return FeatureEncoding(
            tuple(feature for feature in self.features if feature.std)
        )

    def with_entries(self, rows: DataFrame) -> DataFrame:
        """Add ``entries``, a sparse map from feature index to unscaled value."""
        encoded, pairs = rows, []
        for column in INPUT_COLUMNS:
            level_indices = [
                (feature.level, index)
                for index, feature in enumerate(self.features)
                if feature.column == column
            ]
            if column in NUMERIC_FEATURES:
                pairs += [
                    F.struct(F.lit(index), F.coalesce(column, F.lit(0)))
                    for _, index in level_indices
                ]
            else:
                level_lookup = create_parameter_table(
                    rows.sparkSession,
                    level_indices,
                    make_schema(**{column: STRING, f"_{column}": INT}),
                )
                encoded = lookup_join(encoded, level_lookup, column, keys_from=rows)
                pairs.append(F.struct(f"_{column}", F.lit(1)))
        pairs = F.array(
            *[pair.cast("struct<position:int,value:int>") for pair in pairs]
        )
        entries = F.map_from_entries(
            F.filter(pairs, lambda pair: pair["position"].isNotNull())
        )
        return encoded.select(*rows.columns, entries.alias("entries"))

    def with_vectors(self, rows: DataFrame) -> DataFrame:
        """Add ``features``, a sparse vector of the non-constant features scaled to unit variance.

        Features aren't centred, as that would make the vector dense and change only a linear model's intercept.
        Spark requires at least one feature, so a single 0 is used as a placeholder if there are none.
        """
        non_constant = self.varying()
        stds = array_literal(
            [feature.std for feature in non_constant.features], "double"
        )
        vector = F.struct(
            F.lit(0).alias("type"),
            F.lit(max(len(non_constant.features), 1)).alias("size"),
            F.map_keys("entries").alias("indices"),
            F.map_values(
                F.transform_values("entries", lambda index, value: value / stds[index])
            ).alias("values"),
        )
        # Parsing JSON is the only way to build a sparse vector without a UDF.
        parsed = F.from_json(
            F.to_json(F.struct(vector.alias("features"))),
            make_schema(features=VectorUDT()),
        )
        return non_constant.with_entries(rows).select(
            *rows.columns, parsed["features"].alias("features")
        )


def feature_matrix(visits: DataFrame) -> DataFrame:
    """Return the raw and standardised features of every visit with complete inputs, labelled or not."""
    complete_visits = visits.filter(has_all_inputs())
    encoding = FeatureEncoding.fit(complete_visits, F.lit(1))
    moments = [
        {"mean": feature.mean, "std": feature.std} for feature in encoding.features
    ]
    moments = array_literal(moments, "struct<mean:double,std:double>")

    def standardise(value: Column, stats: Column) -> Column:
        return F.coalesce(F.try_divide(value - stats["mean"], stats["std"]), F.lit(0.0))

    encoded = F.transform(
        moments,
        lambda _, index: F.coalesce(F.try_element_at("entries", index), F.lit(0)),
    )
    encoded_visits = encoding.with_entries(complete_visits).withColumn(
        "encoded", encoded
    )
    return encoded_visits.select(
        "visit_id",
        "encoded",
        F.zip_with("encoded", moments, standardise).alias("scaled"),
        LABEL,
    )
