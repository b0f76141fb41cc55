"""Billing, purchasing and product recommendation jobs. Each run overwrites the previous run's output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import billing, purchasing, suggestions
from tillworks.sources.inputs import read_table, read_tables
from tillworks.sources.stored import Table
from tillworks.workspace import resolve_output_folder, run_concurrently, stage


def _overwrite_and_read_tables(
    spark: SparkSession, base_dir: str, **tables: DataFrame
) -> list[DataFrame]:
    """Overwrite the named tables concurrently and read each one back."""
    writes = {
        name: partial(Table(spark, f"{base_dir}/{name}").replace, df)
        for name, df in tables.items()
    }
    return [table.read() for table in run_concurrently(spark, writes).values()]


def order_billing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bill every order, stacking membership tier discounts on the daily discount, capped at each product's limit."""
    base_dir = f"{resolve_output_folder(spark, out_dir)}/billing"
    order_lines, products, events = read_tables(
        spark, data_dir, "order_lines", "products", "calendar_events"
    )
    discount_tables = _overwrite_and_read_tables(
        spark,
        base_dir,
        customer_tiers=billing.customer_tiers(read_table(spark, data_dir, "shoppers")),
        product_limits=billing.product_discount_limits(
            products, read_table(spark, data_dir, "master_catalogue")
        ),
    )
    bill_lines = stage(
        billing.build_bill_lines(order_lines, products, events, *discount_tables)
    )
    bills, *_ = _overwrite_and_read_tables(
        spark,
        base_dir,
        bills=billing.build_bills(bill_lines),
        billed_lines=bill_lines.filter(F.col("reason").isNull()).drop("reason"),
        lines_set_aside=bill_lines.dropna(subset="reason").select(
            "line_order_id", "order_id", "product_id", "reason"
        ),
    )
    return bills


def weekly_purchase_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate each product's scheduled deliveries by week and order from the cheapest vendor for that quantity."""
    base_dir = f"{resolve_output_folder(spark, out_dir)}/purchasing"
    schedule, offers = read_tables(spark, data_dir, "restock_schedule", "vendor_offers")
    price_breaks, weekly_demand = _overwrite_and_read_tables(
        spark,
        base_dir,
        price_breaks=purchasing.price_breaks(offers),
        weekly_needs=purchasing.aggregate_weekly_demand(schedule),
    )
    orders = stage(purchasing.build_purchase_orders(weekly_demand, price_breaks))
    has_vendor = F.col("vendor_id").isNotNull()
    unmatched_demand = orders.filter(~has_vendor).select(*weekly_demand.columns)
    _overwrite_and_read_tables(
        spark,
        base_dir,
        purchase_orders=orders.filter(has_vendor),
        uncovered_needs=unmatched_demand,
    )
    return orders


def likely_purchases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mine association rules from all baskets and recommend the top ten products each customer has not yet bought."""
    base_dir = f"{resolve_output_folder(spark, out_dir)}/suggestions"
    purchases = suggestions.get_purchases(
        *read_tables(spark, data_dir, "order_lines", "products")
    )
    (rules,) = _overwrite_and_read_tables(
        spark, base_dir, product_rules=suggestions.mine_association_rules(purchases)
    )
    (recommendations,) = _overwrite_and_read_tables(
        spark,
        base_dir,
        picks=suggestions.recommend_products(
            purchases, rules, read_table(spark, data_dir, "shoppers")
        ),
    )
    return recommendations
