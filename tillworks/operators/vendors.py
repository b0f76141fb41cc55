"""Vendor price lists, offer selection and purchase order requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_money, round_to_cents
from tillworks.functions.draws import SEED, random_choice, random_int64, uniform
from tillworks.functions.text import make_id
from tillworks.operators.catalogue import assign_stock_codes
from tillworks.operators.groups import first_per_key
from tillworks.operators.joins import lookup_join, ensure_size_estimate
from tillworks.operators.ordering import with_row_number
from tillworks.sources.schemas import PRICE, TOTAL

# Possible per-delivery fees, and the range of the rebate subtracted from a product's cost price.
DELIVERY_FEES = (20, 25, 30, 35)
LOWEST_REBATE, HIGHEST_REBATE = 0.10, 0.30


def build_price_list(products: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign one vendor per subcategory and generate a numbered offer for each of its products."""
    vendors = with_row_number(
        assign_stock_codes(products), "vendor_no", order_by=["first_product"]
    ).select(
        "subcategory",
        "vendor_no",
        make_id("VE", F.col("code"), F.col("vendor_no")).alias("vendor_id"),
    )
    costs = products.select("product_id", "subcategory", "cost_price")
    offers = lookup_join(costs, ensure_size_estimate(vendors), "subcategory", "inner")
    rebate = LOWEST_REBATE + (HIGHEST_REBATE - LOWEST_REBATE) * uniform(
        "rebate", "product_id", seed=seed
    )
    return with_row_number(
        offers, "offer_no", order_by=["vendor_no", "product_id"]
    ).select(
        "product_id",
        make_id("VO", F.col("offer_no")).alias("vendor_unique_id"),
        "vendor_id",
        random_choice(DELIVERY_FEES, "delivery_fee", "subcategory", seed=seed)
        .cast(PRICE)
        .alias("delivery_fee"),
        round_to_cents(F.col("cost_price") - round_to_cents(rebate)).alias(
            "per_item_cost"
        ),
    )


def filter_valid_offers(vendor_offers: DataFrame) -> DataFrame:
    """Return offers with non-null vendor and product IDs and a non-negative cost."""
    offers_with_ids = vendor_offers.dropna(subset=["vendor_id", "product_id"])
    return offers_with_ids.filter(F.col("per_item_cost") >= 0).drop("vendor_name")


def get_cheapest_offers(vendor_offers: DataFrame) -> DataFrame:
    """Return the cheapest valid offer per product, breaking ties by lowest offer ID."""
    return first_per_key(
        filter_valid_offers(vendor_offers),
        ["product_id"],
        ["per_item_cost", "vendor_unique_id"],
    )


def assign_random_offer(
    df: DataFrame, vendor_offers: DataFrame | None, seed: int = SEED
) -> DataFrame:
    """Add the ``vendor_unique_id`` of one randomly selected offer per product, or null if there is no offer."""
    if vendor_offers is None:
        return df.withColumn("vendor_unique_id", F.lit(None).cast("string"))
    sampled_offers = first_per_key(
        vendor_offers.select("product_id", "vendor_unique_id"),
        ["product_id"],
        [random_int64("supplier", "vendor_unique_id", seed=seed), "vendor_unique_id"],
    )
    return df.join(sampled_offers, "product_id", "left")


def order_requests(restock_schedule: DataFrame, vendor_offers: DataFrame) -> DataFrame:
    """Build one priced order request per vendor and delivery date, charging its highest delivery fee once."""
    required_units = (
        restock_schedule.filter(F.col("prod_lookup_qty") > 0)
        .dropna()
        .groupBy("product_id", "restock_date")
        .agg(F.sum("prod_lookup_qty").alias("units"))
    )
    return (
        required_units.join(get_cheapest_offers(vendor_offers), "product_id")
        .groupBy("vendor_id", "restock_date")
        .agg(
            F.count("*").alias("products"),
            F.sum("units").alias("units"),
            sum_money(F.col("units") * F.col("per_item_cost")).alias("goods_cost"),
            F.coalesce(F.max("delivery_fee"), F.lit(0))
            .cast(PRICE)
            .alias("delivery_fee"),
        )
        .withColumn(
            "total_cost", (F.col("goods_cost") + F.col("delivery_fee")).cast(TOTAL)
        )
    )
