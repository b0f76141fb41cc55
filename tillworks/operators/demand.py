"""Expected and observed demand: store traffic, basket size, category mix and daily units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import truncate_to_count
from tillworks.functions.dates import (
    TRADING_YEAR,
    days_of_year,
    order_date,
    season_of_month,
)
from tillworks.functions.labels import map_label
from tillworks.operators.calendar import is_discounted, with_calendar
from tillworks.operators.fifo import demand_lines, partial_daily_demand
from tillworks.operators.joins import repartition_by_keys, lookup_join, spread
from tillworks.operators.orders import first_line_per_order

# Basket size: the baseline, its multipliers (weekdays from Monday) and the holiday and discount uplift weights.
BASE_BASKET_SIZE = 15
BASKET_BY_WEEKDAY = (0.95, 0.90, 0.95, 1.00, 1.05, 1.15, 1.20)
BASKET_BY_POPULARITY = {"High": 1.15, "Low": 0.85}
MEMBER_BASKET, NON_MEMBER_BASKET = 1.15, 0.90
DISCOUNT_IMPACT = 1.20
HOLIDAY_WEIGHT, DISCOUNT_WEIGHT = 1.5, 1.25

# Customers per store and day: the baseline and its multipliers (months from January, weekdays from Monday).
BASE_TRAFFIC = 50
TRAFFIC_BY_POPULARITY = {"High": 1.20, "Medium": 0.85, "Low": 0.65}
TRAFFIC_BY_PARKING = {
    "Very Limited": 0.95,
    "Limited": 0.97,
    "Adequate": 1.03,
    "Spacious": 1.07,
}
TRAFFIC_BY_MONTH = (
    0.70,
    0.68,
    0.72,
    0.75,
    0.70,
    0.80,
    0.82,
    0.88,
    0.93,
    1.00,
    1.05,
    1.10,
)
TRAFFIC_BY_WEEKDAY = (1.00, 0.85, 0.90, 1.05, 1.10, 1.20, 1.15)
UNRATED_HOLIDAY_TRAFFIC = 0.80
DISCOUNT_TRAFFIC, FULL_PRICE_TRAFFIC = 1.20, 0.85

# Category mix: weights for in-season and holiday-boosted categories.
IN_SEASON_WEIGHT = {"Winter": 1.75, "Spring": 1.5, "Summer": 1.75, "Fall": 1.5}
HOLIDAY_BOOST = 1.4
NOT_IN_WINTER = "Freezer Treats"
ONLY_ON_HOLIDAYS = "Keepsakes"


def _factor_at(index: Column, factors: tuple[float, ...]) -> Column:
    return F.get(F.lit(list(factors)), index)


def expected_lines(
    basket_size: Column,
    min_lines: int = 1,
    max_lines: int = 20,
    steepness: float = 0.1,
    midpoint: int = 30,
) -> Column:
    """Estimate a basket's order line count using a logistic curve from ``min_lines`` to ``max_lines``."""
    return min_lines + (max_lines - min_lines) / (
        1 + F.exp(-steepness * (basket_size - midpoint))
    )


def _basket_score() -> Column:
    base_factor = (
        _factor_at(F.weekday("order_date"), BASKET_BY_WEEKDAY)
        * map_label("category", BASKET_BY_POPULARITY, 1.0)
        * F.when(F.col("membership") == 1, MEMBER_BASKET).otherwise(NON_MEMBER_BASKET)
    )
    holiday_impact = F.coalesce("holiday.basket_impact", F.lit(1.0))
    holiday_uplift = F.when(
        F.col("day_type") == "holiday", HOLIDAY_WEIGHT * (holiday_impact - 1)
    ).otherwise(0.0)
    discount_uplift = F.when(
        is_discounted(), DISCOUNT_WEIGHT * (DISCOUNT_IMPACT - 1)
    ).otherwise(0.0)
    return BASE_BASKET_SIZE * (base_factor + holiday_uplift + discount_uplift)


def basket_scores(
    order_lines: DataFrame, stores: DataFrame, shoppers: DataFrame, events: DataFrame
) -> DataFrame:
    """Estimate each order's basket size from the date, store and customer of its first line."""
    orders = first_line_per_order(order_lines, "store_id", "customer_id")
    orders = lookup_join(
        orders, stores.select("store_id", "category"), "store_id", keys_from=order_lines
    )
    members = shoppers.filter(F.col("membership") == 1).select(
        "customer_id", "membership"
    )
    orders = with_calendar(
        lookup_join(orders, members, "customer_id", keys_from=order_lines),
        events,
        "order_date",
    )
    return (
        orders.select("order_id", _basket_score().alias("raw_score"))
        .withColumn("basket_size", truncate_to_count(F.col("raw_score"), at_least=1))
        .withColumn("expected_lines", expected_lines(F.col("basket_size")))
    )


def _expand_to_daily(df: DataFrame, events: DataFrame, year: int) -> DataFrame:
    daily_df = spread(df, "store_id").withColumn(
        "calendar_day", F.explode(days_of_year(year))
    )
    return with_calendar(daily_df, events, "calendar_day")


def store_traffic(
    stores: DataFrame, events: DataFrame, year: int = TRADING_YEAR
) -> DataFrame:
    """Estimate the number of customers per store for each day of ``year``."""
    holiday_factor = F.coalesce(
        "holiday.traffic_factor", F.lit(UNRATED_HOLIDAY_TRAFFIC)
    )
    expected_traffic = (
        BASE_TRAFFIC
        * map_label("category", TRAFFIC_BY_POPULARITY, 1.0)
        * map_label("parking_space", TRAFFIC_BY_PARKING, 1.0)
        * _factor_at(F.month("calendar_day") - 1, TRAFFIC_BY_MONTH)
        * _factor_at(F.weekday("calendar_day"), TRAFFIC_BY_WEEKDAY)
        * F.when(F.col("day_type") == "holiday", holiday_factor).otherwise(1.0)
        * F.when(is_discounted(), DISCOUNT_TRAFFIC).otherwise(FULL_PRICE_TRAFFIC)
    )
    return (
        _expand_to_daily(stores, events, year)
        .select("store_id", "calendar_day", expected_traffic.alias("raw_count"))
        .withColumn(
            "expected_customers", truncate_to_count(F.col("raw_count"), at_least=0)
        )
    )


def category_seasons(catalogue: DataFrame) -> DataFrame:
    """Return the first non-null ``season`` of each seasonal category, in catalogue order."""
    seasonal = catalogue.filter(F.col("season").isNotNull())
    return seasonal.groupBy("category").agg(
        F.min_by("season", "entry_no").alias("season")
    )


def category_mix(
    products: DataFrame,
    catalogue: DataFrame,
    events: DataFrame,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """Compute the ``weight`` and ``probability`` of each available category, per store and day of ``year``."""
    store_categories = products.select("store_id", "category").dropna().distinct()
    store_categories = lookup_join(
        store_categories, category_seasons(catalogue), "category", keys_from=products
    )
    calendar_season = season_of_month(F.month("calendar_day"))
    is_available = (
        (F.col("season").isNull() | (F.col("season") == calendar_season))
        & ((F.col("category") != NOT_IN_WINTER) | (calendar_season != "Winter"))
        & ((F.col("category") != ONLY_ON_HOLIDAYS) | (F.col("day_type") == "holiday"))
    )
    boost = F.when(
        F.array_contains("holiday.boosted_categories", F.col("category")), HOLIDAY_BOOST
    ).otherwise(1.0)
    weight = map_label("season", IN_SEASON_WEIGHT, 1.0) * boost
    # The data is already partitioned by store, so this window needs no extra shuffle.
    store_day_window = Window.partitionBy("store_id", "calendar_day")
    return (
        _expand_to_daily(store_categories, events, year)
        .filter(is_available)
        .select("store_id", "calendar_day", "category", weight.alias("weight"))
        .withColumn(
            "probability", F.col("weight") / F.sum("weight").over(store_day_window)
        )
    )


def trading_days_by_type(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Return the ``count`` of days with at least one order line per ``day_type``, omitting types with none."""
    days = order_lines.select(order_date().alias("day")).distinct()
    return with_calendar(days, events, "day").groupBy("day_type").count()


def daily_demand(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Sum the ``units`` ordered per product and day, and add the ``day_type``. Days without sales are omitted."""
    partial_sums = repartition_by_keys(partial_daily_demand(order_lines), "product_id")
    return with_calendar(
        partial_sums.groupBy("product_id", "day").agg(F.sum("units").alias("units")),
        events,
        "day",
    )


def by_day_type(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Summarise each product's demand on normal days, discount days and holidays.

    The daily mean covers all trading days of each type, including days when the product had no sales.
    """
    trading_days = trading_days_by_type(order_lines, events)
    return (
        daily_demand(order_lines, events)
        .groupBy("product_id", "day_type")
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("selling_days"),
            F.max("units").alias("peak_units"),
        )
        # Safe to broadcast: one row per day type.
        .join(F.broadcast(trading_days), "day_type")
        .select(
            "product_id",
            "day_type",
            "units",
            "selling_days",
            "peak_units",
            (F.col("units") / F.col("count")).alias("mean_daily_units"),
        )
    )


def best_sellers(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the top product by units, and its share, per store and category with sales. Ties go to the lowest ID."""
    units_sold = (
        demand_lines(order_lines)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        units_sold.join(
            products.select("product_id", "store_id", "category").dropna(), "product_id"
        )
        .groupBy("store_id", "category")
        .agg(
            F.min_by("product_id", F.struct(-F.col("units"), "product_id")).alias(
                "product_id"
            ),
            F.max("units").alias("units"),
            (F.max("units") / F.sum("units")).alias("share"),
        )
    )
