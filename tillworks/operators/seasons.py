"""What-if sales scenarios for stronger or weaker demand for in-season products."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_money
from tillworks.functions.dates import season_of_month
from tillworks.functions.labels import map_label
from tillworks.operators.demand import IN_SEASON_WEIGHT, category_seasons
from tillworks.operators.joins import lookup_join
from tillworks.workspace import stage

SEASON_WEIGHTS = tuple(map(Decimal, ("1.00", "1.50", "1.75", "2.00")))


def build_demand_scenarios(
    priced_lines: DataFrame,
    catalogue: DataFrame,
    season_weights: Sequence[Decimal] = SEASON_WEIGHTS,
) -> DataFrame:
    """Estimate units, sales and margin by season and category for each in-season weight in ``season_weights``.

    ``priced_lines`` must include ``store_id`` and ``category``. Prices and each store's daily units stay fixed;
    only the category mix changes. Lines are pre-aggregated, so extra scenarios need no additional scans.
    """
    store_day = F.struct("store_id", "order_date").alias("store_day")
    daily_sales = stage(
        priced_lines.filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .groupBy(store_day, "category")
        .agg(
            F.sum("quantity").alias("units"),
            sum_money("line_total").alias("sales"),
            sum_money(
                F.col("quantity") * (F.col("unit_price") - F.col("cost_price"))
            ).alias("margin"),
        )
    )
    season = season_of_month(F.month("store_day.order_date"))
    daily_sales = lookup_join(daily_sales, category_seasons(catalogue), "category")
    daily_sales = daily_sales.withColumns(
        {"in_season": F.col("season").eqNullSafe(season), "season": season}
    )
    seasonal_share = F.sum(F.col("units") * F.col("in_season").cast("int")) / F.sum(
        "units"
    )
    daily_shares = daily_sales.groupBy("store_day").agg(
        seasonal_share.alias("seasonal_share")
    )

    weight_ratio = F.col("season_weight").cast("double") / map_label(
        "season", IN_SEASON_WEIGHT
    )
    scale_factor = F.when(F.col("in_season"), weight_ratio).otherwise(1.0) / (
        1 + F.col("seasonal_share") * (weight_ratio - 1)
    )
    return (
        lookup_join(daily_sales, daily_shares, "store_day")
        .withColumn(
            "season_weight",
            F.explode(F.lit(list(season_weights)).cast("array<decimal(3,2)>")),
        )
        .groupBy(
            "season_weight",
            "season",
            F.coalesce("category", F.lit("Unknown")).alias("category"),
        )
        .agg(
            *[
                F.sum(F.col(name) * scale_factor).alias(name)
                for name in ("units", "sales", "margin")
            ],
            sum_money("sales").alias("base_sales"),
        )
    )
