"""Jobs that report on sales, customers, staff and the product assortment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.dates import TRADING_YEAR
from tillworks.operators import (
    calendar,
    customers,
    orders,
    pricing,
    ranges,
    sales,
    seasons,
    staffing,
)
from tillworks.plans.build.jobs import PRICING_INPUTS
from tillworks.sources.inputs import read_tables_by_name, read_table, read_tables


def store_month_margin(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Apply the pricing rules to every line and report sales, cost, margin and till errors per store and month."""
    return pricing.store_margins(
        *read_tables(spark, data_dir, *PRICING_INPUTS, "stores"), year
    )


def price_what_if(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Reprice the year's orders under alternative member discounts, with and without promotions."""
    return pricing.price_scenarios(*read_tables(spark, data_dir, *PRICING_INPUTS), year)


def seasonal_what_if(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Shift the year's demand towards or away from seasonal goods, and compare units, sales and margin."""
    inputs = read_tables(spark, data_dir, *PRICING_INPUTS)
    priced_lines = pricing.priced_lines(
        *inputs, year=year, keep=["store_id"], product_columns=["category"]
    )
    return seasons.build_demand_scenarios(
        priced_lines, read_table(spark, data_dir, "master_catalogue")
    )


def sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report line count, units and revenue by month, weekday, season and store."""
    return sales.summarize_sales(read_table(spark, data_dir, "order_lines"))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily order line count and revenue, each with its linear trend."""
    return sales.compute_daily_trend(read_table(spark, data_dir, "order_lines"))


def day_flags(
    spark: SparkSession, data_dir: str, year: int = TRADING_YEAR
) -> DataFrame:
    """Build the year's calendar with each day's holiday, discount flag, season and order line count."""
    return calendar.trading_calendar(
        *read_tables(spark, data_dir, "calendar_events", "order_lines"), year
    )


def category_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by store and category, with each category's share and rank in its store."""
    return sales.aggregate_by_category_and_store(
        *read_tables(spark, data_dir, "order_lines", "products")
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate returns against the seven-day return window and report returns and refunds per category."""
    return sales.summarize_returns_by_category(
        *read_tables(spark, data_dir, "order_lines", "products")
    )


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines to one row per order."""
    return orders.totals(read_table(spark, data_dir, "order_lines"))


def basket_holiday_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare basket size and value between holidays and non-holidays."""
    return orders.holiday_comparison(
        *read_tables(spark, data_dir, "order_lines", "calendar_events")
    )


def basket_size_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for items per order: overall, on holidays and on non-holidays."""
    return orders.basket_densities(
        *read_tables(spark, data_dir, "order_lines", "calendar_events")
    )


def frequent_subcategory_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets, of any size, of subcategories bought together."""
    return orders.frequent_subcategories(
        *read_tables(spark, data_dir, "order_lines", "products")
    )


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the top customers by units bought, by revenue and by order line count."""
    return sales.get_top_customers(read_table(spark, data_dir, "order_lines"), top_n)


def customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer counts and shares by gender, type, membership, neighbourhood and region."""
    return customers.customer_breakdown(read_table(spark, data_dir, "shoppers"))


def membership_share_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot member and non-member shares into columns for each customer type."""
    return customers.membership_shares(read_table(spark, data_dir, "shoppers"))


def customer_purchase_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's purchase frequency, spend and shopping locations."""
    return customers.purchase_patterns(
        *read_tables(spark, data_dir, "shoppers", "order_lines")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all customers by recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_segments(customer_purchase_patterns(spark, data_dir))


def age_band_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare customer and staff age distributions, per year of age, with the planned age bands."""
    return customers.age_profile(
        read_tables_by_name(spark, data_dir, ["shoppers", "employees"])
    )


def employee_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report headcount, share and mean hourly rate by store, department, role and gender."""
    return staffing.summarize_staff(read_table(spark, data_dir, "employees"))


def assortment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count products and stores per store, category and region."""
    return ranges.summarize_assortment(
        *read_tables(spark, data_dir, "products", "stores")
    )


def markup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many products are discounted on normal days and holidays, and at what rates."""
    return ranges.summarize_discount_coverage(read_table(spark, data_dir, "products"))
