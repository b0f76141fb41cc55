"""Simulate inventory by replaying the full order history against a delivery schedule.

Stock starts at zero. On each trading day in the schedule, deliveries are received first, then
stock that expired before that day is discarded for all products. Orders are then fulfilled
first in, first out (FIFO), and unmet demand is lost.

Each product has a single shelf life, so its batches expire in arrival order and the units on hand
are always the newest. Its inventory can therefore be tracked as a single number::

    on_hand = max(0, min(on_hand + received, fresh) - demand)

where ``fresh`` counts all delivered units not yet due for discarding, sold or not. Orders are
pre-aggregated by product and day, so even high-volume products have at most one step per calendar day.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import clamp, sum_units
from tillworks.functions.arrays import scan
from tillworks.functions.dates import month_start, order_date
from tillworks.operators.fifo import partial_daily_demand
from tillworks.operators.joins import repartition_by_keys
from tillworks.operators.restocking import (
    EXPIRED,
    LOG_KEY,
    RESTOCK,
    get_scheduled_deliveries,
)
from tillworks.workspace import materialize

MOVEMENT_COLUMNS = ("received", "sold", "lost", "expired")


class ReplayResult(NamedTuple):
    """Trading days and inventory ledger produced by a replay.

    ``ledger`` has one row per product and ``day`` with activity. Each row holds the four
    ``MOVEMENT_COLUMNS``, whether a delivery was ``booked``, that delivery's ``expiry_date`` and
    its units remaining at the end of the history (``left_at_end``).
    """

    trading_days: DataFrame
    ledger: DataFrame


def replay_history(
    order_lines: DataFrame, schedule: DataFrame, products: DataFrame
) -> ReplayResult:
    """Replay ``order_lines`` in date order against ``schedule``, for the products in ``products``."""
    trading_days = materialize(
        order_lines.select(order_date().alias("trading_day")).distinct()
    )
    restock_days = materialize(
        schedule.select("restock_date")
        .distinct()
        .join(trading_days, F.col("restock_date") == F.col("trading_day"), "left_semi")
    )
    demand = partial_daily_demand(order_lines).withColumnRenamed("units", "demand")
    supply = _build_supply_events(
        get_scheduled_deliveries(schedule, products), restock_days
    )
    steps = (
        repartition_by_keys(
            supply.unionByName(demand, allowMissingColumns=True), "product_id"
        )
        .join(products, "product_id", "left_semi")
        .groupBy("product_id", "day")
        .agg(
            *[sum_units(name).alias(name) for name in ("received", "due", "demand")],
            (F.count("received") > 0).alias("booked"),
            F.max("expiry_date").alias("expiry_date"),
        )
    )
    return ReplayResult(trading_days, _compute_ledger(steps))


def _build_supply_events(deliveries: DataFrame, restock_days: DataFrame) -> DataFrame:
    """Emit a ``received`` event for each delivery and a ``due`` event on the restock day it is to be discarded."""
    # The unpartitioned window and broadcasts are safe: both date tables have at most one row per calendar day.
    day_after_previous_restock = F.date_add(
        F.lag("restock_date").over(Window.orderBy("restock_date")), 1
    )
    discard_day_lookup = restock_days.withColumn(
        "since", F.coalesce(day_after_previous_restock, "restock_date")
    ).select(
        F.explode(F.sequence("since", "restock_date")).alias("spoilt_on"),
        F.col("restock_date").alias("discard_day"),
    )
    receipt_event = F.struct(
        F.col("restock_date").alias("day"),
        F.col("units").alias("received"),
        F.lit(None).alias("due"),
        "expiry_date",
    )
    discard_event = F.struct(
        F.col("discard_day").alias("day"),
        F.lit(None).alias("received"),
        F.col("units").alias("due"),
        F.lit(None).alias("expiry_date"),
    )
    first_expired_day = F.when(
        F.col("expiry_date").isNotNull(),
        F.greatest(F.date_add("expiry_date", 1), "restock_date"),
    )
    return (
        deliveries.join(F.broadcast(restock_days), "restock_date", "left_semi")
        .withColumn("spoilt_on", first_expired_day)
        .join(F.broadcast(discard_day_lookup), "spoilt_on", "left")
        .select("product_id", F.inline(F.array(receipt_event, discard_event)))
        .filter(F.col("day").isNotNull())
    )


def _make_state(on_hand: Column, unexpired: Column, delivered: Column) -> Column:
    return F.struct(
        on_hand.alias("on_hand"), unexpired.alias("fresh"), delivered.alias("delivered")
    )


def _unexpired_units(state: Column, step: Column) -> Column:
    return state["fresh"] + step["received"] - step["due"]


def _available_units(state: Column, step: Column) -> Column:
    """Return the units on hand after the day's deliveries and discards, but before its orders."""
    return F.least(state["on_hand"] + step["received"], _unexpired_units(state, step))


def _next_state(state: Column, step: Column) -> Column:
    on_hand = F.greatest(_available_units(state, step) - step["demand"], F.lit(0))
    return _make_state(
        on_hand, _unexpired_units(state, step), state["delivered"] + step["received"]
    )


def _compute_ledger(steps: DataFrame) -> DataFrame:
    timeline = F.sort_array(
        F.collect_list(
            F.struct("day", "received", "due", "demand", "booked", "expiry_date")
        )
    )
    zero = F.lit(0).cast("long")
    prev_state = F.col("before")
    step = F.col("step")
    final_state = F.col("closing")
    sold = F.least(_available_units(prev_state, step), step["demand"])
    delivered_later = (
        final_state["delivered"] - prev_state["delivered"] - step["received"]
    )
    return (
        steps.groupBy("product_id")
        .agg(timeline.alias("step"))
        .withColumn("before", scan(step, _make_state(zero, zero, zero), _next_state))
        .withColumn("closing", F.element_at(prev_state, -1))
        .select("product_id", "closing", F.inline_outer(F.arrays_zip("step", "before")))
        .filter(step.isNotNull())
        .select(
            "product_id",
            "step.day",
            "step.received",
            sold.alias("sold"),
            (step["demand"] - sold).alias("lost"),
            (
                prev_state["on_hand"]
                + step["received"]
                - _available_units(prev_state, step)
            ).alias("expired"),
            "step.booked",
            "step.expiry_date",
            clamp(
                final_state["on_hand"] - delivered_later, zero, step["received"]
            ).alias("left_at_end"),
        )
    )


def get_closing_inventory(ledger: DataFrame) -> DataFrame:
    """Return the batches with stock remaining at the end of the history."""
    return ledger.filter(F.col("left_at_end") > 0).select(
        "product_id",
        F.col("day").alias("restock_date"),
        "expiry_date",
        F.col("left_at_end").alias("on_hand_qty"),
    )


def build_audit_log(ledger: DataFrame) -> DataFrame:
    """Build a log entry for each booked delivery and each discard of at least one unit."""
    quantity_by_event = F.create_map(
        F.lit(RESTOCK),
        F.when(F.col("booked"), F.col("received")),
        F.lit(EXPIRED),
        F.nullif("expired", F.lit(0)),
    )
    log_entries = ledger.select("product_id", "day", F.explode(quantity_by_event)).toDF(
        *LOG_KEY, "log_quantity"
    )
    return log_entries.filter(F.col("log_quantity").isNotNull())


def find_stockouts(ledger: DataFrame) -> DataFrame:
    """Return one row per product and period between deliveries in which sales were lost.

    ``restocked_on`` is the date of the delivery that ended the stockout, or null if it is ongoing.
    """
    # Window partitions are bounded: a product has at most one row per calendar day.
    product_window = Window.partitionBy("product_id").orderBy("day")
    delivered_on = F.when(F.col("received") > 0, F.col("day"))
    stockout_day = F.when(F.col("lost") > 0, F.col("day"))
    return (
        ledger.filter((F.col("received") > 0) | (F.col("lost") > 0))
        .withColumn("stocked_on", F.max(delivered_on).over(product_window))
        .groupBy("product_id", "stocked_on")
        .agg(
            F.min(stockout_day).alias("first_day"),
            F.max(stockout_day).alias("last_day"),
            F.count(stockout_day).alias("days_with_loss"),
            F.sum("lost").alias("lost"),
        )
        .withColumn(
            "restocked_on",
            F.lead("stocked_on").over(
                Window.partitionBy("product_id").orderBy("stocked_on")
            ),
        )
        .filter(F.col("lost") > 0)
        .drop("stocked_on")
    )


def _movement_sums() -> list[Column]:
    return [sum_units(name).alias(name) for name in MOVEMENT_COLUMNS]


def _stock_change() -> Column:
    return F.col("received") - F.col("sold") - F.col("expired")


def summarize_monthly_movements(replay: ReplayResult, products: DataFrame) -> DataFrame:
    """Summarize stock movements and closing stock per category and trading month, including inactive months."""
    categories = products.select("product_id", "category").dropna()
    monthly_movements = (
        replay.ledger.groupBy(
            "product_id", month_start(F.col("day")).alias("month_start")
        )
        .agg(*_movement_sums())
        .join(categories, "product_id")
    )
    trading_months = replay.trading_days.agg(
        F.collect_set(month_start(F.col("trading_day")))
    ).scalar()
    category_months = (
        categories.select("category").distinct().withColumn("months", trading_months)
    )
    category_months = category_months.select(
        "category", F.explode("months").alias("month_start")
    )
    return (
        monthly_movements.unionByName(category_months, allowMissingColumns=True)
        .groupBy("category", "month_start")
        .agg(*_movement_sums())
        .withColumn(
            "closing_stock",
            F.sum(_stock_change()).over(
                Window.partitionBy("category").orderBy("month_start")
            ),
        )
    )


def evaluate_restock_plan(ledger: DataFrame, plan: DataFrame) -> DataFrame:
    """Compute the fill rate and waste rate per restock period from the ledger of a replayed restock ``plan``."""
    planned_products = plan.select("product_id", "period_days").distinct()
    return (
        planned_products.join(
            ledger.groupBy("product_id").agg(*_movement_sums()), "product_id", "left"
        )
        .groupBy("period_days")
        .agg(F.count("*").alias("products"), *_movement_sums())
        .withColumns(
            {
                "on_hand": _stock_change(),
                "fill_rate": F.try_divide("sold", F.col("sold") + F.col("lost")),
                "waste_rate": F.try_divide("expired", "received"),
            }
        )
    )
