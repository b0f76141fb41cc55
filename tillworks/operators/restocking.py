"""Build restock plans from sales and apply a daily restock to a stored inventory."""

from __future__ import annotations

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_units
from tillworks.functions.dates import (
    period_start_date,
    timestamp_ntz_literal,
    time_of_day,
)
from tillworks.functions.labels import map_label
from tillworks.operators.joins import repartition_by_keys, lookup_join, union_all

RESTOCK, EXPIRED = "Restock", "Expired"
LOG_KEY = ["product_id", "log_date", "reason"]


class ShelfLifeGroup(NamedTuple):
    """Restock policy for shelf lives of up to ``max_shelf_life`` days: deliver ``factor`` times each period's sales."""

    max_shelf_life: int | None
    period_days: int
    factor: float


SHELF_LIFE_GROUPS = (
    ShelfLifeGroup(5, 3, 1.10),
    ShelfLifeGroup(12, 6, 1.08),
    ShelfLifeGroup(30, 15, 1.10),
    ShelfLifeGroup(90, 30, 1.12),
    ShelfLifeGroup(None, 90, 1.15),
)


def days_between_deliveries() -> Column:
    """Return the restock period for a product's ``shelf_life``, or the longest period if that is null."""
    period_days = F.lit(SHELF_LIFE_GROUPS[-1].period_days)
    for group in reversed(SHELF_LIFE_GROUPS[:-1]):
        period_days = F.when(
            F.col("shelf_life") <= group.max_shelf_life, group.period_days
        ).otherwise(period_days)
    return period_days.alias("period_days")


def get_restock_periods(products: DataFrame) -> DataFrame:
    """Return the delivery interval, ``period_days``, for each product with a shelf life."""
    return products.filter(F.col("shelf_life").isNotNull()).select(
        "product_id", days_between_deliveries()
    )


def _join_restock_periods(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    lines = order_lines.select("product_id", "order_datetime", "quantity")
    return lookup_join(lines, get_restock_periods(products), "product_id", "inner")


def _period_start(anchor: Column) -> Column:
    return period_start_date(F.col("order_datetime"), anchor, F.col("period_days"))


def build_restock_plan(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's restock quantity at the start of each period, including a safety margin.

    The plan is retrospective: each quantity is based on the same period's actual sales. Periods run
    consecutively from the timestamp of the first sale in each shelf-life group.
    """
    first_sales = order_lines.groupBy("product_id").agg(
        F.min("order_datetime").alias("first_sale")
    )
    anchors = (
        first_sales.join(get_restock_periods(products), "product_id")
        .groupBy("period_days")
        .agg(F.min("first_sale").alias("anchor"))
    )
    safety_factor = map_label(
        "period_days", {group.period_days: group.factor for group in SHELF_LIFE_GROUPS}
    )
    return (
        _join_restock_periods(order_lines, products)
        # Safe to broadcast: one row per shelf-life group.
        .join(F.broadcast(anchors), "period_days")
        .groupBy(
            "product_id",
            _period_start(F.col("anchor")).alias("restock_date"),
            "period_days",
        )
        .agg(F.sum("quantity").alias("total_sold"))
        .withColumn("prod_lookup_qty", F.ceil(F.col("total_sold") * safety_factor))
    )


def period_start(anchor: datetime) -> Column:
    """Return the start timestamp of an order line's restock period, with all periods aligned to ``anchor``."""
    return _period_start(timestamp_ntz_literal(anchor)).cast(
        "timestamp_ntz"
    ) + time_of_day(timestamp_ntz_literal(anchor))


def period_sales(
    order_lines: DataFrame, products: DataFrame, anchor: datetime
) -> DataFrame:
    """Aggregate line counts and units by product and restock period, with all periods aligned to ``anchor``."""
    return (
        _join_restock_periods(order_lines, products)
        .groupBy(
            "product_id", period_start(anchor).alias("period_start"), "period_days"
        )
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("total_sold"))
    )


def _expiry_date() -> Column:
    return F.date_add("restock_date", "shelf_life").alias("expiry_date")


def get_scheduled_batches(schedule: DataFrame, products: DataFrame) -> DataFrame:
    """Return a batch per schedule row with a known product and positive quantity. Expiry is null without a shelf life."""
    positive_rows = schedule.filter(F.col("prod_lookup_qty") > 0)
    return lookup_join(
        positive_rows,
        products.select("product_id", "shelf_life"),
        "product_id",
        "inner",
    ).select(
        "product_id",
        F.col("prod_lookup_qty").alias("on_hand_qty"),
        "restock_date",
        _expiry_date(),
    )


def get_scheduled_deliveries(schedule: DataFrame, products: DataFrame) -> DataFrame:
    """Sum the scheduled ``units`` by known product and date. Non-positive quantities are kept and count as 0."""
    schedule_columns = ["product_id", "restock_date", "prod_lookup_qty"]
    # Nearly every schedule row has a unique grouping key and is much smaller in Parquet than an order line.
    return (
        repartition_by_keys(
            schedule.select(*schedule_columns).dropna(), "product_id", growth=4
        )
        .groupBy("product_id", "restock_date")
        .agg(sum_units(F.greatest("prod_lookup_qty", F.lit(0))).alias("units"))
        .join(products.select("product_id", "shelf_life"), "product_id")
        .select("product_id", "restock_date", _expiry_date(), "units")
    )


def to_log_entries(
    df: DataFrame, reason: str, log_date: Column | str, quantity: Column | str
) -> DataFrame:
    """Convert ``df`` to the inventory log schema."""
    return df.select("product_id", log_date, F.lit(reason), quantity).toDF(
        *LOG_KEY, "log_quantity"
    )


def _apply_deliveries(
    inventory: DataFrame, schedule: DataFrame, products: DataFrame, day: date
) -> DataFrame:
    """Return the non-empty batches plus ``day``'s deliveries, skipping deliveries already in the inventory."""
    scheduled_batches = get_scheduled_batches(
        schedule.filter(F.col("restock_date") == day), products
    )
    batch_key = ["product_id", "expiry_date"]
    new_batches = lookup_join(
        scheduled_batches,
        inventory.select(*batch_key).distinct(),
        batch_key,
        "left_anti",
    )
    existing_batches = inventory.select(*scheduled_batches.columns).filter(
        F.col("on_hand_qty") > 0
    )
    return existing_batches.withColumn("is_new", F.lit(False)).unionByName(
        new_batches.withColumn("is_new", F.lit(True))
    )


def apply_daily_restock(
    inventory: DataFrame, schedule: DataFrame, products: DataFrame, day: date
) -> DataFrame:
    """Add ``day``'s deliveries to the inventory and drop batches that are empty or expired before ``day``."""
    is_unexpired = F.col("expiry_date").isNull() | (F.col("expiry_date") >= day)
    return _apply_deliveries(inventory, schedule, products, day).filter(is_unexpired)


def build_daily_restock_log(
    inventory: DataFrame, schedule: DataFrame, products: DataFrame, day: date
) -> DataFrame:
    """Build the log entries for ``apply_daily_restock``: units delivered and discarded per known product."""
    delivered = get_scheduled_deliveries(
        schedule.filter(F.col("restock_date") == day), products
    )
    discarded = (
        _apply_deliveries(inventory, schedule, products, day)
        .filter(F.col("expiry_date") < day)
        .groupBy("product_id")
        .agg(F.sum("on_hand_qty").alias("units"))
        .join(products, "product_id", "left_semi")
    )
    return union_all(
        [
            to_log_entries(delivered, RESTOCK, "restock_date", "units"),
            to_log_entries(discarded, EXPIRED, F.lit(day), "units"),
        ]
    )
