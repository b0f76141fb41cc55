"""Exact quantiles, histograms and density curves.

All of them operate on a frequency table, with one row per series and distinct ``value`` and its count
as ``weight``. Partial aggregation runs before the shuffle, so even a heavily skewed value reduces to one row.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tillworks.functions.amounts import clamp, null_to_zero, integer_divide
from tillworks.operators.joins import lookup_join
from tillworks.operators.ordering import with_running_total
from tillworks.workspace import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
MIN_DENSITY = 1e-12


def is_finite(value: Column) -> Column:
    """Return whether a number is neither infinite nor NaN."""
    return F.abs(value.cast("double")) < math.inf


def series(df: DataFrame, expressions: Mapping[str, Column]) -> DataFrame:
    """Unpivot named expressions over ``df`` into long format, with ``series`` and ``value`` columns."""
    pairs = [
        F.struct(F.lit(name).alias("series"), value.alias("value"))
        for name, value in expressions.items()
    ]
    return df.select(F.inline(F.array(*pairs)))


def build_frequency_table(
    df: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count each non-null value of ``value_col`` per ``keys``, materializing the result so ``df`` is read once."""
    values = df.select(*keys, F.col(value_col).alias("value")).filter(
        F.col("value").isNotNull()
    )
    return materialize(values.groupBy(*keys, "value").agg(F.count("*").alias("weight")))


def _totals(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the count ``n``, ``mean``, minimum ``low`` and maximum ``high`` of each series."""
    value = F.col("value").cast("double")
    # Clamping makes the mean of a constant series exact, so its standard deviation is exactly 0.
    mean = clamp(
        F.sum(value * F.col("weight")) / F.sum("weight"), F.min(value), F.max(value)
    )
    return frequencies.groupBy(*keys).agg(
        F.sum("weight").alias("n"),
        mean.alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )


def _sample_std() -> Column:
    deviation = F.col("value").cast("double") - F.col("mean")
    return F.sqrt(
        F.try_divide(
            F.sum(F.col("weight") * deviation * deviation), F.sum("weight") - 1
        )
    )


def summary_stats(
    frequencies: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute ``n``, ``mean``, sample ``std``, ``low``, ``high`` and exact ``quantiles`` for each series.

    Quantile q is linearly interpolated at position q * (n - 1) of the sorted values. Cumulative counts are
    used because Spark's ``percentile`` holds all distinct values of a series in one task's memory.
    """
    ranked = with_running_total(
        frequencies, F.col("weight"), "rank", order_by=["value"], within=keys
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("rank") > position, F.col("value").cast("double")))

    def quantile(q: float) -> Column:
        position = (F.col("n") - 1) * q
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return (
        lookup_join(
            ranked, _totals(frequencies, keys), keys, "inner", keys_from=frequencies
        )
        .groupBy(*keys, "n", "mean", "low", "high")
        .agg(
            _sample_std().alias("std"),
            *[quantile(q).alias(name) for name, q in quantiles.items()],
        )
    )


def box_plot_stats(
    frequencies: DataFrame, keys: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts. Whiskers end within ``iqr_multiplier`` * IQR of the box."""
    quartiles = summary_stats(
        frequencies, keys, {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    margin = (F.col("q3") - F.col("q1")) * iqr_multiplier
    is_inlier = F.col("value").between(F.col("q1") - margin, F.col("q3") + margin)
    return (
        lookup_join(
            frequencies,
            quartiles.select(*keys, "n", "q1", "median", "q3"),
            keys,
            "inner",
        )
        .groupBy(*keys, "n", "q1", "median", "q3")
        .agg(
            F.min(F.when(is_inlier, F.col("value"))).alias("whisker_low"),
            F.max(F.when(is_inlier, F.col("value"))).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("weight"))).alias("outliers"),
        )
    )


def histogram(frequencies: DataFrame, keys: Sequence[str], bins: Column) -> DataFrame:
    """Count values in equal-width bins from each series' minimum to its maximum, including empty bins.

    Each bin includes its lower edge; the last also includes its upper edge. The range of a constant series
    is padded by 0.5 on each side. Integers and decimals are binned using exact arithmetic.
    """
    ranges = _totals(frequencies, keys).withColumn("bins", bins)
    scaled = (F.col("value") - F.col("low")) * F.col("bins")
    span = F.col("high") - F.col("low")
    is_double = isinstance(frequencies.schema["value"].dataType, DoubleType)
    bin_index = F.floor(scaled / span) if is_double else integer_divide(scaled, span)
    bin_no = F.when(span == 0, F.floor(F.col("bins") / 2) + 1).otherwise(
        F.least(bin_index + 1, F.col("bins"))
    )
    counts = (
        lookup_join(frequencies, ranges, keys, "inner")
        .groupBy(*keys, bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("weight").alias("frequency"))
    )

    padding = F.when(span == 0, 0.5).otherwise(0.0)
    start = F.col("low").cast("double") - padding
    end = F.col("high").cast("double") + padding

    def bin_edge(edge_index: Column) -> Column:
        return F.when(edge_index == F.col("bins"), end).otherwise(
            start + (end - start) * edge_index / F.col("bins")
        )

    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(1), "bins")))
        .join(counts, [*keys, "bin_no"], "left")
        .select(
            *keys,
            "bin_no",
            bin_edge(F.col("bin_no") - 1).alias("bin_low"),
            bin_edge(F.col("bin_no")).alias("bin_high"),
            null_to_zero("frequency"),
            F.col("mean").alias("series_mean"),
        )
    )


def density_curves(
    frequencies: DataFrame,
    keys: Sequence[str],
    smoothing: float = 1.0,
    num_points: int = 200,
    margin: float = 3,
) -> DataFrame:
    """Estimate the Gaussian kernel density of each series at evenly spaced points, using Scott's bandwidth.

    The curve extends ``margin`` bandwidths beyond the extremes. Series with fewer than two distinct values are omitted.
    """
    frequencies = frequencies.withColumn("value", F.col("value").cast("double"))
    bandwidth = smoothing * _sample_std() * F.pow("n", -0.2)
    kernel_params = (
        lookup_join(
            frequencies,
            _totals(frequencies, keys).filter(F.col("low") < F.col("high")),
            keys,
            "inner",
        )
        .groupBy(*keys, "n", "low", "high")
        .agg(bandwidth.alias("h"))
    )
    start = F.col("low") - margin * F.col("h")
    end = F.col("high") + margin * F.col("h")
    z = (F.col("x") - F.col("value")) / F.col("h")
    density = F.sum(
        F.col("weight")
        * F.exp(-z * z / 2)
        / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi))
    )
    return (
        lookup_join(frequencies, kernel_params, keys, "inner")
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1))))
        .withColumn("x", start + (end - start) * F.col("point_no") / (num_points - 1))
        .groupBy(*keys, "point_no")
        .agg(
            F.min("x").alias("x"),
            F.when(density < MIN_DENSITY, 0.0).otherwise(density).alias("density"),
        )
    )
