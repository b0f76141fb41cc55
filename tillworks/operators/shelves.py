"""Incrementally update each product's stock from one batch of order lines, in arrival order.

The first line to arrive for a scheduled date triggers that date's restock event, which adds its
deliveries and discards stock that expired before that date. Orders are filled first-expired,
first-out (FEFO). A late restock event adds units older than those on hand, so unlike a replay in
date order, this requires tracking each product's lots separately.

Lines between consecutive restock events are pre-aggregated. This bounds a product's steps and lots
by the number of calendar days, regardless of its line count, so they fit in array columns on one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillworks.functions.arrays import array_literal, count_up_to, scan
from tillworks.operators.replay import MOVEMENT_COLUMNS
from tillworks.operators.restocking import EXPIRED, to_log_entries
from tillworks.sizes import share_count
from tillworks.sources.schemas import DATE, LONG, STRING, make_schema

# Cumulative totals, the lots on hand, and the units discarded while processing the latest batch.
STOCK_SCHEMA = make_schema(
    product_id=STRING,
    received=LONG,
    sold=LONG,
    lost=LONG,
    expired=LONG,
    on_hand=LONG,
    lots=ArrayType(make_schema(expiry_date=DATE, units=LONG)),
    latest_discards=ArrayType(make_schema(day=DATE, units=LONG)),
)

# Sentinel that sorts lots without an expiry date last.
_NO_EXPIRY_SQL = f"DATE '{date.max}'"

# One slot per lot on hand and an empty slot per pending delivery, sorted by expiry.
_SLOTS_SQL = f"""
sort_array(concat(
    transform(lots, lot ->
        struct(coalesce(lot.expiry_date, {_NO_EXPIRY_SQL}) AS expiry, lot.units AS units, 1 AS first_firing)),
    transform(filter(steps, step -> step.incoming > 0), step ->
        struct(step.expiry AS expiry, 0L AS units, step.firing AS first_firing))))
"""

# The product's sorted steps, including a discard-only step at the first restock event that would expire each slot.
_STEPS_SQL = """
transform(
    sort_array(concat(steps, transform(filter(slots, slot -> slot.expiry < latest_day), slot -> struct(
        int(array_position(transform(days, (day, i) -> i + 1 >= slot.first_firing AND day > slot.expiry), true))
            AS firing,
        0L AS demand, 0L AS incoming, slot.expiry AS expiry)))),
    step -> struct(
        step.demand AS demand, step.incoming AS incoming, step.expiry AS expiry, get(days, step.firing - 1) AS day,
        size(filter(slots, slot -> slot.expiry < get(days, step.firing - 1))) AS stale_slots))
"""

# Units discarded at a step: those in expired slots, plus the step's delivery if it is expired on arrival.
_EXPIRED_UNITS_SQL = "(coalesce(get(state.upto, step.stale_slots - 1), 0) + if(step.expiry < step.day, step.incoming, 0))"

# ``upto`` is the running total of units across slots. Discards and sales consume the earliest
# slots first, so they subtract the same amount from every entry, floored at 0.
_OUTCOME_SQL = f"""
aggregate(
    steps,
    struct(
        slice(opening, 2, size(slots)) AS upto,
        CAST(array() AS ARRAY<STRUCT<day: DATE, units: BIGINT>>) AS discards),
    (state, step) -> struct(
        zip_with(slots, state.upto, (slot, units) ->
            greatest(units + if(slot.expiry >= step.expiry, step.incoming, 0) - {_EXPIRED_UNITS_SQL} - step.demand, 0)) AS upto,
        if({_EXPIRED_UNITS_SQL} > 0, concat(state.discards, array(struct(step.day AS day, {_EXPIRED_UNITS_SQL} AS units))), state.discards)
            AS discards))
"""

_REMAINING_LOTS_SQL = f"""
filter(
    transform(slots, (slot, i) -> struct(
        if(slot.expiry < {_NO_EXPIRY_SQL}, slot.expiry, NULL) AS expiry_date,
        outcome.upto[i] - coalesce(get(outcome.upto, i - 1), 0) AS units)),
    lot -> lot.units > 0)
"""


class RestockEvent(NamedTuple):
    """The restock for ``day``, triggered by the order line with sequence number ``arrival``."""

    arrival: int
    day: date


def _build_product_steps(
    order_lines: DataFrame,
    deliveries: DataFrame,
    restock_events: Sequence[RestockEvent],
    restock_dates: Column,
    num_partitions: int,
) -> DataFrame:
    """Collect each product's ``steps``: its deliveries and its demand after each restock event (0 is before the first)."""
    incoming = deliveries.select(
        "product_id",
        F.array_position(restock_dates, F.col("restock_date"))
        .cast("int")
        .alias("firing"),
        F.col("units").alias("incoming"),
        F.expr(f"coalesce(expiry_date, {_NO_EXPIRY_SQL}) AS expiry"),
    )
    arrivals = array_literal([event.arrival for event in restock_events], "bigint")
    demand = (
        order_lines.filter(F.col("quantity") > 0)
        .groupBy(
            "product_id",
            count_up_to(arrivals, F.col("arrival"), len(restock_events)).alias(
                "firing"
            ),
        )
        .agg(F.sum("quantity").alias("demand"))
    )
    return (
        incoming.unionByName(demand, allowMissingColumns=True)
        .repartition(num_partitions, "product_id")
        .fillna({"incoming": 0, "demand": 0})
        .groupBy("product_id")
        .agg(
            F.collect_list(F.struct("firing", "demand", "incoming", "expiry")).alias(
                "steps"
            ),
            F.sum("incoming").alias("incoming"),
            F.sum("demand").alias("demand"),
        )
    )


def advance(
    stock: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    deliveries: DataFrame,
    restock_events: Sequence[RestockEvent],
    min_partitions: int = 1,
) -> DataFrame:
    """Update ``stock`` with ``order_lines``, which must be deduplicated and have an ``arrival`` sequence number.

    ``deliveries`` must correspond to ``restock_events``. Returns one row per product. The partition count
    is based on input file sizes; use ``min_partitions`` for cached inputs, whose file sizes are unavailable.
    """
    restock_events = sorted(restock_events)
    restock_dates = array_literal([event.day for event in restock_events], "date")
    opening_totals = scan(
        F.col("slots.units"), F.lit(0).cast("long"), lambda total, units: total + units
    )
    num_partitions = max(
        min_partitions, *map(share_count, (stock, products, order_lines, deliveries))
    )
    return (
        products.select("product_id")
        .repartition(num_partitions, "product_id")
        .join(stock, "product_id", "left")
        .join(
            _build_product_steps(
                order_lines, deliveries, restock_events, restock_dates, num_partitions
            ),
            "product_id",
            "left",
        )
        .fillna(0, [*MOVEMENT_COLUMNS, "on_hand", "incoming", "demand"])
        .withColumns({name: F.coalesce(name, F.array()) for name in ("lots", "steps")})
        .withColumns(
            {
                "slots": F.expr(_SLOTS_SQL),
                "days": restock_dates,
                "latest_day": F.array_max(restock_dates),
            }
        )
        .withColumns({"steps": F.expr(_STEPS_SQL), "opening": opening_totals})
        .withColumn("outcome", F.expr(_OUTCOME_SQL))
        .selectExpr(
            "*",
            "coalesce(try_element_at(outcome.upto, -1), 0) AS closing",
            "aggregate(outcome.discards.units, 0L, (total, units) -> total + units) AS discarded",
        )
        .withColumn("taken", F.expr("on_hand + incoming - discarded - closing"))
        .selectExpr(
            "product_id",
            "received + incoming AS received",
            "sold + taken AS sold",
            "lost + demand - taken AS lost",
            "expired + discarded AS expired",
            "closing AS on_hand",
            f"{_REMAINING_LOTS_SQL} AS lots",
            "outcome.discards AS latest_discards",
        )
    )


def get_stock_from_ledger(ledger: DataFrame) -> DataFrame:
    """Return each product's closing stock from a replay ledger. A product has at most one lot per day."""
    lot = F.when(
        F.col("left_at_end") > 0,
        F.struct("expiry_date", F.col("left_at_end").alias("units")),
    )
    return ledger.groupBy("product_id").agg(
        *[F.sum(name).alias(name) for name in MOVEMENT_COLUMNS],
        F.sum("left_at_end").alias("on_hand"),
        F.collect_list(lot).alias("lots"),
        F.array()
        .cast(STOCK_SCHEMA["latest_discards"].dataType)
        .alias("latest_discards"),
    )


def build_discard_log(stock: DataFrame) -> DataFrame:
    """Build log entries for the units discarded by the latest ``advance`` call."""
    discards = stock.select("product_id", F.inline("latest_discards"))
    daily_discards = discards.groupBy("product_id", "day").agg(
        F.sum("units").alias("units")
    )
    return to_log_entries(daily_discards, EXPIRED, "day", "units")
