"""Reorder-point replenishment: request a refill as soon as orders take a product's stock below its threshold."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import null_to_zero
from tillworks.functions.arrays import scan
from tillworks.functions.dates import order_date
from tillworks.operators.demand import daily_demand
from tillworks.operators.fifo import cumulative_demand, stock_totals
from tillworks.operators.joins import lookup_join
from tillworks.operators.vendors import get_cheapest_offers
from tillworks.sources.schemas import (
    DATE,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL,
    make_schema,
)

THRESHOLD_SHARE = Decimal("0.20")
MIN_REFILL_QTY = 24

REQUESTS_SCHEMA = make_schema(
    line_order_id=STRING,
    product_id=STRING,
    requested_at=TIMESTAMP_NTZ,
    threshold=LONG,
    stock_left=LONG,
    order_qty=LONG,
    stock_after=LONG,
    expiry_date=DATE,
    vendor_id=STRING,
    vendor_unique_id=STRING,
    total_cost=TOTAL,
)


def build_default_policy(
    products: DataFrame,
    stock_batches: DataFrame,
    threshold_share: Decimal = THRESHOLD_SHARE,
    min_refill_qty: int = MIN_REFILL_QTY,
) -> DataFrame:
    """Derive each product's ``threshold`` and ``refill_qty``, treating the snapshot as its normal stock level.

    ``refill_qty`` is the greater of that level and ``min_refill_qty``; ``threshold`` is a fraction of ``refill_qty``.
    """
    refill_qty = F.greatest("stock_qty", F.lit(min_refill_qty))
    return products.join(stock_totals(stock_batches), "product_id", "left").select(
        "product_id",
        F.ceil(refill_qty * F.lit(threshold_share)).cast("long").alias("threshold"),
        refill_qty.alias("refill_qty"),
    )


def refill_requests(
    order_lines: DataFrame,
    stock_batches: DataFrame,
    products: DataFrame,
    vendor_offers: DataFrame,
    policy: DataFrame,
) -> DataFrame:
    """Generate a refill request for each order line that leaves stock below the ``policy`` threshold.

    Each request is for the smallest multiple of ``refill_qty`` that restores stock to the threshold.
    It goes to the cheapest vendor, if any, and is assumed to arrive before the next line. Refills
    depend only on cumulative demand, so high-volume products do not need a sequential replay.
    """
    return generate_refill_requests(
        order_lines, build_refill_terms(stock_batches, products, vendor_offers, policy)
    )


def build_refill_terms(
    stock_batches: DataFrame,
    products: DataFrame,
    vendor_offers: DataFrame,
    policy: DataFrame,
) -> DataFrame:
    """Return one row per known product that ``policy`` refills, with its opening stock and cheapest offer."""
    terms = (
        policy.filter(F.col("refill_qty") > 0)
        .join(stock_totals(stock_batches), "product_id", "left")
        .withColumns(
            {
                "supplied": null_to_zero("stock_qty"),
                "demanded": F.lit(0),
                "enough": F.col("threshold"),
            }
        )
    )
    return _join_cheapest_offer(terms, products, vendor_offers)


def planned_refill_requests(
    order_lines: DataFrame,
    events: DataFrame,
    products: DataFrame,
    vendor_offers: DataFrame,
    planned_levels: DataFrame,
) -> DataFrame:
    """Generate requests like ``refill_requests``, using ``planned_levels`` that vary by day type.

    Opening stock is the ``current_stock`` in the ``stock_levels`` plan. A line that leaves stock at or below
    the threshold triggers a request. The refill quantity is the target minus the threshold, so stock returns
    to that range. Each day's opening stock depends only on earlier daily totals, so only those totals are
    processed sequentially.
    """
    refill_qty = F.greatest(F.col("target_level") - F.col("threshold"), F.lit(1)).alias(
        "refill_qty"
    )
    step = F.struct(
        "day",
        "units",
        "threshold",
        (F.col("threshold") + 1).alias("enough"),
        refill_qty,
    )

    def make_state(supplied: Column, demanded: Column) -> Column:
        return F.struct(supplied.alias("supplied"), demanded.alias("demanded"))

    def advance_state(state: Column, day: Column) -> Column:
        demanded = state["demanded"] + day["units"]
        refill_units = _round_up_to_refill_qty(
            day["enough"] + demanded - state["supplied"], day["refill_qty"]
        )
        return make_state(state["supplied"] + refill_units, demanded)

    # The collected array is bounded: a product has at most one step per calendar day.
    terms = (
        daily_demand(order_lines, events)
        .join(planned_levels, ["product_id", "day_type"])
        .groupBy("product_id")
        .agg(
            F.max("current_stock").alias("opening"),
            F.sort_array(F.collect_list(step)).alias("step"),
        )
        .withColumn(
            "before",
            scan(
                F.col("step"),
                make_state(F.col("opening"), F.lit(0).cast("long")),
                advance_state,
            ),
        )
        .select("product_id", F.inline_outer(F.arrays_zip("step", "before")))
        .select("product_id", "step.*", "before.*")
    )
    return generate_refill_requests(
        order_lines,
        _join_cheapest_offer(terms, products, vendor_offers),
        ["product_id", "day"],
    )


def _join_cheapest_offer(
    terms: DataFrame, products: DataFrame, vendor_offers: DataFrame
) -> DataFrame:
    matched_terms = terms.join(
        products.select("product_id", "shelf_life"), "product_id"
    )
    return matched_terms.join(get_cheapest_offers(vendor_offers), "product_id", "left")


def _round_up_to_refill_qty(deficit: Column, refill_qty: Column) -> Column:
    return F.when(deficit > 0, deficit + F.pmod(-deficit, refill_qty)).otherwise(0)


def cumulative_refill_units(demand: Column) -> Column:
    """Return the total units requested under a row's refill terms at the given cumulative ``demand``."""
    refill_units = _round_up_to_refill_qty(
        F.col("enough") + demand - F.col("supplied"), F.col("refill_qty")
    )
    return F.when(demand > F.col("demanded"), refill_units).otherwise(0)


def stock_after(demand: Column) -> Column:
    """Return the stock on hand under a row's refill terms after cumulative ``demand`` and the resulting refills."""
    return F.col("supplied") + cumulative_refill_units(demand) - demand


def generate_refill_requests(
    order_lines: DataFrame, terms: DataFrame, join_keys: Sequence[str] = ("product_id",)
) -> DataFrame:
    """Generate the requests that keep stock at or above the minimum level in the ``enough`` column.

    The ``supplied`` and ``demanded`` columns of ``terms`` hold the opening cumulative totals.
    """
    prior_refill_units = cumulative_refill_units(F.col("demand_to") - F.col("quantity"))
    cost = F.col("order_qty") * F.col("per_item_cost") + null_to_zero("delivery_fee")
    demand_lines, source_lines = (
        df.withColumn("day", order_date())
        for df in (cumulative_demand(order_lines), order_lines)
    )
    return (
        lookup_join(demand_lines, terms, join_keys, "inner", keys_from=source_lines)
        .withColumns(
            {
                "stock_left": F.col("supplied")
                + prior_refill_units
                - F.col("demand_to"),
                "order_qty": cumulative_refill_units(F.col("demand_to"))
                - prior_refill_units,
            }
        )
        .filter(F.col("order_qty") > 0)
        .select(
            "line_order_id",
            "product_id",
            F.col("order_datetime").alias("requested_at"),
            "threshold",
            "stock_left",
            "order_qty",
            (F.col("stock_left") + F.col("order_qty")).alias("stock_after"),
            F.date_add(order_date(), "shelf_life").alias("expiry_date"),
            "vendor_id",
            "vendor_unique_id",
            cost.cast(TOTAL).alias("total_cost"),
        )
    )
