"""Weekly purchasing: demand aggregation, quantity price breaks and lowest-cost vendor selection."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import null_to_zero, round_to_cents
from tillworks.functions.labels import map_label
from tillworks.operators.groups import first_per_key
from tillworks.operators.joins import lookup_join
from tillworks.operators.vendors import filter_valid_offers
from tillworks.sources.schemas import TOTAL

# Minimum order quantity -> multiplier on the offered price, applied to every unit in the order.
QUANTITY_FACTORS = {1: Decimal("1.10"), 10: Decimal("1.00"), 50: Decimal("0.90")}

_DEMAND_KEY = ["product_id", "week_start"]


def price_breaks(
    vendor_offers: DataFrame, factors: Mapping[int, Decimal] = QUANTITY_FACTORS
) -> DataFrame:
    """Expand each valid offer into price tiers, each with its ``min_units`` and ``unit_price``."""
    offers = (
        filter_valid_offers(vendor_offers)
        .distinct()
        .withColumn("min_units", F.explode(F.lit(list(factors))))
    )
    unit_price = round_to_cents(
        F.col("per_item_cost") * map_label("min_units", factors)
    )
    return offers.withColumn("unit_price", unit_price).drop("per_item_cost")


def aggregate_weekly_demand(restock_schedule: DataFrame) -> DataFrame:
    """Sum the scheduled ``units`` per product and week. Weeks start on Monday."""
    valid_restocks = restock_schedule.filter(F.col("prod_lookup_qty") > 0).dropna()
    week_start = F.date_sub("restock_date", F.weekday("restock_date")).alias(
        "week_start"
    )
    return valid_restocks.groupBy("product_id", week_start).agg(
        F.sum("prod_lookup_qty").alias("units")
    )


def build_purchase_orders(demand: DataFrame, price_tiers: DataFrame) -> DataFrame:
    """Match each demand row to the offer with the lowest total cost, including delivery.

    Ties go to the lowest ``vendor_unique_id``. Each offer may define its own price tiers.
    Demand that qualifies for no tier is kept with a null vendor.
    """
    next_break = F.lead("min_units").over(
        Window.partitionBy("vendor_unique_id").orderBy("min_units")
    )
    in_tier = (F.col("min_units") <= F.col("units")) & F.coalesce(
        F.col("units") < F.col("next_break"), F.lit(True)
    )
    cost = (F.col("units") * F.col("unit_price") + null_to_zero("delivery_fee")).cast(
        TOTAL
    )
    # Demand is the lookup side: a product has at most one row per week, but any number of offers.
    quotes = lookup_join(
        price_tiers.withColumn("next_break", next_break),
        demand,
        "product_id",
        "inner",
        keys_from=price_tiers,
    )
    quote_columns = (
        "vendor_unique_id",
        "vendor_id",
        "unit_price",
        cost.alias("total_cost"),
    )
    quotes = quotes.filter(in_tier).select(*_DEMAND_KEY, *quote_columns)
    return demand.join(
        first_per_key(quotes, _DEMAND_KEY, ["total_cost", "vendor_unique_id"]),
        _DEMAND_KEY,
        "left",
    )
