"""Heuristic cart-size model: a baseline scaled by the additive effects of seven factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import truncate_to_count
from tillworks.functions.labels import explode_sections
from tillworks.models.features import LABEL
from tillworks.operators.joins import lookup_join
from tillworks.workspace import stage

BASELINE_CART_SIZE = 8
# Inclusive lower bounds of the middle and high annual income tiers.
MIDDLE_INCOME, HIGH_INCOME = 50_000, 100_000


def _factor_columns() -> dict[str, Column]:
    income = F.col("income")
    tier = (
        F.when(income < MIDDLE_INCOME, "Low")
        .when(income < HIGH_INCOME, "Medium")
        .when(income.isNotNull(), "High")
    )
    return {
        "family_size": F.col("family_size"),
        "income": tier,
        "month": F.month("visit_date"),
        "weekday": F.weekday("visit_date"),
        "store_location": F.col("store_location"),
        "holiday": F.col("holiday"),
        "discount_flag": F.col("discount_flag"),
    }


def estimate_effects(visits: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of each ``factor`` and ``level`` as its relative lift over the overall mean cart size.

    Levels are strings. Months start at 1 and weekdays at 0 (Monday).
    """
    labelled = visits.filter(F.col(LABEL).isNotNull())
    overall_mean = labelled.agg(F.avg(LABEL)).scalar()
    effects = (
        labelled.select(explode_sections(_factor_columns()), LABEL)
        .filter(F.col("label").isNotNull())
        .groupBy(F.col("section").alias("factor"), F.col("label").alias("level"))
        .agg(F.avg(LABEL).alias("mean"))
        .select(
            "factor",
            "level",
            F.coalesce(F.try_divide("mean", overall_mean) - 1, F.lit(0.0)).alias(
                "effect"
            ),
        )
    )
    return stage(effects)


def score(
    visits: DataFrame,
    effects: DataFrame,
    baseline: float = BASELINE_CART_SIZE,
    multiplier: float = 1.0,
) -> DataFrame:
    """Score each visit using the ``effects`` lookup table. Null or unmatched levels have zero effect."""
    factors = _factor_columns()
    joined = levels = visits.select(
        "visit_id",
        *[level.cast("string").alias(name) for name, level in factors.items()],
    )
    total_multiplier = F.lit(multiplier)
    for name in factors:
        factor_effects = (
            effects.filter(F.col("factor") == name)
            .select("level", "effect")
            .toDF(name, f"{name}_effect")
        )
        joined = lookup_join(joined, factor_effects, name, keys_from=levels)
        total_multiplier += F.coalesce(f"{name}_effect", F.lit(0.0))
    scored = joined.select("visit_id", (baseline * total_multiplier).alias("raw_score"))
    return scored.withColumn("score", truncate_to_count(F.col("raw_score"), at_least=1))
