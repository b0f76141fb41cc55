"""Exploratory data analysis of cart sizes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.labels import explode_sections
from tillworks.models.features import LABEL
from tillworks.operators.calendar import NORMAL_DAY
from tillworks.operators.distributions import (
    box_plot_stats,
    density_curves,
    summary_stats,
    build_frequency_table,
)

NUMERIC_COLUMNS = ("income", "family_size", "discount_flag", LABEL)
_SECTION_KEY = ["section", "label"]


def on_normal_days(value: Column) -> Column:
    """Return ``value`` for non-holiday visits and null otherwise."""
    return F.when(F.col("holiday") == NORMAL_DAY, value)


def _day_kind() -> Column:
    return on_normal_days(F.lit(NORMAL_DAY)).when(
        F.col("holiday").isNotNull(), "Holiday"
    )


def _cart_size_frequencies(
    visits: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    return build_frequency_table(
        visits.select(explode_sections(dimensions), LABEL).filter(
            F.col("label").isNotNull()
        ),
        _SECTION_KEY,
        LABEL,
    )


def cart_size_summary(visits: DataFrame) -> DataFrame:
    """Compute the mean, median and standard deviation of cart size by holiday, discount and month.

    Discount and month are also reported for normal days only, to exclude holiday effects.
    """
    discount = F.col("discount_flag")
    month = F.month("visit_date")
    dimensions = {
        "all": F.lit("all"),
        "holiday": F.col("holiday"),
        "day_kind": _day_kind(),
        "discount": discount,
        "month": month,
        "normal_day_discount": on_normal_days(discount),
        "normal_day_month": on_normal_days(month),
    }
    return summary_stats(
        _cart_size_frequencies(visits, dimensions), _SECTION_KEY, {"median_size": 0.5}
    ).select(
        *_SECTION_KEY,
        F.col("n").alias("visits"),
        F.col("mean").alias("mean_size"),
        "median_size",
        F.col("std").alias("std_size"),
    )


def cart_size_box_stats(visits: DataFrame) -> DataFrame:
    """Compute box plot statistics of cart size by family size and by holiday versus normal day."""
    frequencies = _cart_size_frequencies(
        visits, {"family_size": F.col("family_size"), "day_kind": _day_kind()}
    )
    return box_plot_stats(frequencies, _SECTION_KEY).withColumnRenamed("n", "visits")


def cart_size_densities(visits: DataFrame) -> DataFrame:
    """Estimate cart-size density curves for holidays and normal days."""
    cart_sizes = visits.select(_day_kind().alias("day_kind"), LABEL).filter(
        F.col("day_kind").isNotNull()
    )
    return density_curves(
        build_frequency_table(cart_sizes, ["day_kind"], LABEL), ["day_kind"]
    )


def correlations(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Compute Pearson correlations over pairwise-complete rows; null if either column is constant."""

    def correlate_pair(a: str, b: str) -> Column:
        # Sort the pair so that (a, b) and (b, a) share aggregates, which Spark then computes once.
        x, y = sorted((a, b))
        denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
        coefficient = F.lit(1.0) if a == b else F.regr_sxy(y, x) / denominator
        return F.struct(
            F.lit(a).alias("column_a"),
            F.lit(b).alias("column_b"),
            F.regr_count(y, x).alias("pairs"),
            F.when(denominator > 0, coefficient).alias("correlation"),
        )

    matrix = F.array(*[correlate_pair(a, b) for a in columns for b in columns])
    return df.agg(matrix.alias("matrix")).select(F.inline_outer("matrix"))
