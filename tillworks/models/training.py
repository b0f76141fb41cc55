"""Pre-aggregated training data.

All inputs are discrete, so billions of visits reduce to a few thousand cells (groups with identical features).
Under squared error, fitting on each cell's mean label, weighted by its visit count, gives the same
coefficients and splits as fitting on individual visits. Iterative training therefore runs over the cells.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.models.features import INPUT_COLUMNS, LABEL, FeatureEncoding
from tillworks.models.stages import VisitEncoder
from tillworks.workspace import materialize

CELLS_PER_TASK = 10_000


@dataclass(frozen=True)
class TrainingSet:
    """The training ``rows`` and their indexed, weighted ``cells``, with the feature encoding and mean label."""

    rows: DataFrame
    cells: DataFrame
    encoding: FeatureEncoding
    visits: int
    mean_label: float

    @classmethod
    def of(cls, visits: DataFrame) -> TrainingSet:
        """Aggregate ``visits`` into cells. All inputs and labels must be non-null."""
        cells = materialize(
            visits.groupBy(*INPUT_COLUMNS).agg(
                F.count("*").alias("visits"), F.sum(LABEL).alias("items")
            )
        )
        n_cells, n_visits, label_sum = cells.agg(
            F.count("*"), F.sum("visits"), F.sum("items")
        ).first()
        if not n_visits:
            raise ValueError("There are no complete, labelled visits to train on")
        encoder = VisitEncoder("visits").fit(cells)
        # Seeded fits need deterministic partitioning and row order, regardless of the session configuration.
        repartitioned = encoder.transform(cells).repartition(
            n_cells // CELLS_PER_TASK + 1, *INPUT_COLUMNS
        )
        indexed_cells = repartitioned.sortWithinPartitions(*INPUT_COLUMNS).withColumn(
            "cell", F.monotonically_increasing_id()
        )
        return cls(
            visits,
            materialize(indexed_cells),
            encoder.encoding,
            n_visits,
            label_sum / n_visits,
        )

    def examples(self) -> DataFrame:
        """Return the cells as Spark ML input: ``features``, the mean ``label`` and ``visits`` as the weight."""
        label = F.col("items") / F.col("visits")
        return self.cells.select("features", label.alias("label"), "visits")

    def baseline_error(self) -> float:
        """Return the weighted MSE on the examples of a baseline that always predicts the mean label."""
        sum_squares = F.sum(F.col("visits") * (F.col("label") - self.mean_label) ** 2)
        return self.examples().agg(sum_squares).first()[0] / self.visits
