"""Billing: add membership tier discounts to the daily discount, capped at a per-product limit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_money, round_to_cents
from tillworks.functions.dates import order_date
from tillworks.functions.labels import map_label
from tillworks.operators.calendar import with_calendar
from tillworks.operators.joins import lookup_join
from tillworks.operators.pricing import day_discount_rate, selling_price
from tillworks.sources.schemas import RATE, TOTAL

# Chain-wide discount policy: the rate for each tier and the cap on the combined discount.
TIER_RATES = {"Platinum": Decimal("0.10"), "Gold": Decimal("0.05")}
DISCOUNT_LIMIT = Decimal("0.40")


def customer_tiers(shoppers: DataFrame) -> DataFrame:
    """Return each member's ``tier`` and ``member_rate``: Platinum for recurring customers, otherwise Gold."""
    tier = F.when(F.col("recurring") == "Recurring", "Platinum").otherwise("Gold")
    members = shoppers.filter(F.col("membership") == 1).select(
        "customer_id", tier.alias("tier")
    )
    return members.withColumn("member_rate", map_label("tier", TIER_RATES).cast(RATE))


def product_discount_limits(
    products: DataFrame, catalogue: DataFrame, max_discount: Decimal = DISCOUNT_LIMIT
) -> DataFrame:
    """Return each product's ``discount_limit``, which is 0 (fixed price) if the catalogue never allows a discount."""
    join_keys = ["category", "subcategory"]
    fixed_price_keys = (
        catalogue.filter(~F.col("normal_day_eligible") & ~F.col("holiday_eligible"))
        .select(*join_keys)
        .distinct()
    )
    flagged = lookup_join(
        products.select("product_id", *join_keys),
        fixed_price_keys.withColumn("fixed", F.lit(True)),
        join_keys,
    )
    return flagged.select(
        "product_id",
        F.when(F.col("fixed"), 0)
        .otherwise(max_discount)
        .cast(RATE)
        .alias("discount_limit"),
    )


def build_bill_lines(
    order_lines: DataFrame,
    products: DataFrame,
    events: DataFrame,
    tiers: DataFrame,
    discount_limits: DataFrame,
) -> DataFrame:
    """Return one row per order line with its ``applied_discount`` and ``price``, or the ``reason`` it is unbillable."""
    prices = products.select(
        "product_id", selling_price(), "normal_day_discount", "holiday_discount"
    )
    date_col = order_date().alias("order_date")
    lines = order_lines.select(
        "line_order_id", "order_id", date_col, "customer_id", "product_id", "quantity"
    )
    lines = lookup_join(
        lines, tiers, "customer_id", keys_from=order_lines, once_per="line_order_id"
    )
    for lookup_df in (prices, discount_limits):
        lines = lookup_join(lines, lookup_df, "product_id", keys_from=order_lines)
    uncapped_discount = day_discount_rate() + F.coalesce("member_rate", F.lit(0))
    max_discount = F.col("discount_limit")
    discount = round_to_cents(F.least(uncapped_discount, max_discount))
    reason = (
        F.when(F.col("order_id").isNull(), "no_order")
        .when(max_discount.isNull(), "unknown_product")
        .when(F.col("selling_price").isNull(), "no_price")
    )
    return with_calendar(lines, events, "order_date").select(
        "line_order_id",
        "order_id",
        "product_id",
        "quantity",
        "tier",
        "selling_price",
        "discount_limit",
        discount.alias("applied_discount"),
        ((max_discount > 0) & (uncapped_discount > max_discount)).alias("capped"),
        (F.col("selling_price") * (1 - discount)).cast(TOTAL).alias("price"),
        reason.alias("reason"),
    )


def build_bills(bill_lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``build_bill_lines`` into one bill per order, including orders with no priced lines."""
    is_billed = F.col("reason").isNull()
    return (
        bill_lines.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(is_billed).alias("billed_lines"),
            F.count_if(~is_billed).alias("unpriced_lines"),
            F.count_if(is_billed & (F.col("discount_limit") == 0)).alias(
                "fixed_price_lines"
            ),
            F.count_if(is_billed & F.col("capped")).alias("capped_lines"),
            sum_money(F.col("quantity") * F.col("selling_price")).alias("gross"),
            sum_money(F.col("quantity") * F.col("price")).alias("amount_due"),
        )
    )
