"""Compute each product's reorder point and target stock level for a given service level."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import integer_divide
from tillworks.functions.arrays import array_literal
from tillworks.functions.labels import map_label
from tillworks.operators.demand import daily_demand, trading_days_by_type
from tillworks.operators.fifo import stock_totals
from tillworks.operators.restocking import SHELF_LIFE_GROUPS, days_between_deliveries

SERVICE_LEVEL_PERCENT = 95


def plan(
    order_lines: DataFrame,
    events: DataFrame,
    products: DataFrame,
    stock_batches: DataFrame,
    day: date,
    service_level_percent: int = SERVICE_LEVEL_PERCENT,
) -> DataFrame:
    """Compute stock levels and the refill quantity due on ``day`` for each product and trading day type.

    ``threshold`` is the reorder point, covering daily demand on ``service_level_percent`` of days of that type.
    ``target_level`` adds the mean demand for one restock period, including the shelf-life group's safety margin.
    """
    # Safe to collect: one row per day type.
    day_counts = [
        row.asDict() for row in trading_days_by_type(order_lines, events).collect()
    ]
    # The collect_list below is bounded: a product has at most one value per calendar day.
    demand = daily_demand(order_lines, events).groupBy("product_id", "day_type")
    demand = demand.agg(
        F.sum("units").alias("units"),
        F.sort_array(F.collect_list("units"), asc=False).alias("peaks"),
    )
    stock = stock_totals(
        stock_batches.filter(
            F.col("expiry_date").isNull() | (F.col("expiry_date") >= day)
        )
    )

    num_days = F.col("count")
    on_hand = F.col("stock_qty")
    reorder_point = F.coalesce(
        F.get(
            "peaks",
            integer_divide(num_days * (100 - service_level_percent), 100).cast("int"),
        ),
        F.lit(0),
    )
    safety_factor_percent = map_label(
        "period_days",
        {group.period_days: round(100 * group.factor) for group in SHELF_LIFE_GROUPS},
    )
    target_level = reorder_point + integer_divide(
        F.col("units") * F.col("period_days") * safety_factor_percent
        + 100 * num_days
        - 1,
        100 * num_days,
    )
    return (
        products.select("product_id", days_between_deliveries())
        .join(stock, "product_id", "left")
        .select(
            "*",
            F.inline(array_literal(day_counts, "struct<day_type:string,count:bigint>")),
        )
        .join(demand, ["product_id", "day_type"], "left")
        .fillna(0, ["units", "stock_qty"])
        .select(
            "product_id",
            "day_type",
            "period_days",
            reorder_point.alias("threshold"),
            target_level.alias("target_level"),
            on_hand.alias("current_stock"),
            F.when(on_hand <= reorder_point, target_level - on_hand)
            .otherwise(0)
            .alias("refill_qty"),
        )
    )
