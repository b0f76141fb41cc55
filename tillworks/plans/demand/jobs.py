"""Jobs that estimate demand and map orders to products, cashiers and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import TRADING_YEAR
from tillworks.operators import demand, orders, sampling
from tillworks.sources.inputs import read_table, read_tables


def basket_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each order's basket size and line count from its date, store and customer."""
    return demand.basket_scores(
        *read_tables(
            spark, data_dir, "order_lines", "stores", "shoppers", "calendar_events"
        )
    )


def store_traffic_forecast(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Forecast daily customer traffic per store for the given year."""
    return demand.store_traffic(
        *read_tables(spark, data_dir, "stores", "calendar_events"), year
    )


def category_weights(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Compute each store's expected daily category mix, adjusted for seasonality and holidays."""
    return demand.category_mix(
        *read_tables(
            spark, data_dir, "products", "master_catalogue", "calendar_events"
        ),
        year,
    )


def demand_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each product's daily demand on normal days, discount days and holidays."""
    return demand.by_day_type(
        *read_tables(spark, data_dir, "order_lines", "calendar_events")
    )


def hierarchy_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign reproducible, skewed probabilities to each store's subcategories, products and variants."""
    return sampling.compute_assortment_probabilities(
        read_table(spark, data_dir, "products")
    )


def weighted_product_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one product per order from the store's assortment, weighted by popularity."""
    return sampling.sample_product_per_order(
        *read_tables(spark, data_dir, "order_lines", "products")
    )


def range_product_pick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-selling product per category in each store's assortment, with its share of units sold."""
    return demand.best_sellers(*read_tables(spark, data_dir, "order_lines", "products"))


def cashier_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its cashier and validate the cashier against the store's checkout staff."""
    return orders.order_cashiers(
        *read_tables(spark, data_dir, "order_lines", "employees")
    )


def customer_pool_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to orders round-robin from a pool weighted towards loyal customers."""
    return sampling.assign_customers_round_robin(
        *read_tables(spark, data_dir, "shoppers", "order_lines")
    )
