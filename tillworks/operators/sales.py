"""Sales aggregations by time, store, category and customer.

``revenue`` sums the unit price of each line; ``line_total`` sums unit price times quantity.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import charged_total, sum_money
from tillworks.functions.dates import (
    MONTHS,
    NEVER_RETURNED,
    SEASONS,
    WEEKDAYS,
    month_start,
    name_at,
    order_date,
    season_of_month,
    timestamp_ntz_literal,
)
from tillworks.functions.labels import explode_sections
from tillworks.operators.groups import deduplicate_order_lines
from tillworks.operators.joins import lookup_join
from tillworks.operators.pricing import selling_price
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import STRING, TOTAL, make_schema

REPORTED_WEEKDAYS = WEEKDAYS[:6]
RETURN_PERIOD = timedelta(days=7)
UNKNOWN_CATEGORY = "Unknown"


def summarize_sales(
    order_lines: DataFrame, weekdays: Sequence[str] = REPORTED_WEEKDAYS
) -> DataFrame:
    """Aggregate sales by month, weekday, season and store. Periods without sales are included with null measures."""
    base_totals = order_lines.groupBy(
        "store_id",
        F.month(order_date()).alias("month"),
        F.weekday(order_date()).alias("weekday"),
    ).agg(
        F.count("*").alias("lines"),
        F.count("final_price").alias("priced_lines"),
        F.sum("quantity").alias("quantity"),
        F.sum("final_price").alias("revenue"),
        F.sum(charged_total()).alias("line_total"),
    )
    weekday = name_at(WEEKDAYS, F.col("weekday"))
    labels = {
        "month": name_at(MONTHS, F.col("month") - 1),
        "weekday": F.when(weekday.isin(*weekdays), weekday),
        "season": season_of_month(F.col("month")),
        "store": F.col("store_id"),
    }
    required_labels = {"month": MONTHS, "weekday": weekdays, "season": SEASONS}
    empty_periods = create_parameter_table(
        order_lines.sparkSession,
        [
            (section, label)
            for section, names in required_labels.items()
            for label in names
        ],
        make_schema(section=STRING, label=STRING),
    )
    return (
        base_totals.select("*", explode_sections(labels))
        .filter(F.col("label").isNotNull())
        .unionByName(empty_periods, allowMissingColumns=True)
        .groupBy("section", "label")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("lines", "priced_lines", "quantity")
            ],
            *[
                F.when(F.count("lines") > 0, sum_money(name)).alias(name)
                for name in ("revenue", "line_total")
            ],
        )
    )


def compute_daily_trend(order_lines: DataFrame) -> DataFrame:
    """Compute line count and revenue per trading day, and fit a least-squares trend to each over the day index."""
    daily_sales = order_lines.groupBy(order_date().alias("order_date")).agg(
        F.count("*").alias("lines"), sum_money("final_price").alias("revenue")
    )
    # Unpartitioned windows are safe here: there is only one row per calendar day.
    day_index = F.row_number().over(Window.orderBy("order_date")) - 1
    daily_sales = daily_sales.select(
        "order_date", day_index.alias("day_index"), "lines", "revenue"
    )

    def fit_trend(measure: str) -> list[Column]:
        y = F.col(measure).cast("double")
        x = F.col("day_index")
        global_window = Window.partitionBy()
        slope = F.regr_slope(y, x).over(global_window)
        intercept = F.regr_intercept(y, x).over(global_window)
        return [
            slope.alias(f"{measure}_slope"),
            (intercept + slope * x).alias(f"{measure}_trend"),
        ]

    return daily_sales.select("*", *fit_trend("lines"), *fit_trend("revenue"))


def get_top_customers(order_lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by each of units, revenue and line count, breaking ties by lowest ID."""
    customer_totals = (
        order_lines.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            sum_money("quantity").alias("quantity"),
            sum_money("final_price").alias("revenue"),
            F.count("order_id").cast(TOTAL).alias("lines"),
        )
        .unpivot("customer_id", ["quantity", "revenue", "lines"], "measure", "amount")
    )
    # Spark pushes the row_number limit below the shuffle, so each task shuffles only its local top N.
    rank = F.row_number().over(
        Window.partitionBy("measure").orderBy(F.desc("amount"), "customer_id")
    )
    return customer_totals.select(
        "measure", rank.alias("place"), "customer_id", "amount"
    ).filter(F.col("place") <= top_n)


def _join_categories(
    order_lines: DataFrame, products: DataFrame, *columns: Column | str
) -> DataFrame:
    lines = deduplicate_order_lines(order_lines, "product_id", *columns)
    categories = products.select("product_id", "category")
    return lookup_join(lines, categories, "product_id", keys_from=order_lines).fillna(
        {"category": UNKNOWN_CATEGORY}
    )


def aggregate_by_category_and_store(
    order_lines: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales by store and category, adding each category's share and rank within its store."""
    lines_with_store = order_lines.filter(F.col("store_id").isNotNull())
    sales = (
        _join_categories(
            lines_with_store, products, "store_id", "quantity", "final_price"
        )
        .groupBy("store_id", "category")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            sum_money(charged_total()).alias("line_total"),
        )
    )
    # Each window partition has one row per category, so high-volume stores cause no skew.
    store_window = Window.partitionBy("store_id")
    share = F.try_divide(
        F.col("line_total").cast("double"),
        F.sum("line_total").over(store_window).cast("double"),
    )
    rank = F.row_number().over(store_window.orderBy(F.desc("line_total"), "category"))
    return sales.select("*", share.alias("store_share"), rank.alias("store_rank"))


def aggregate_by_product_and_month(order_lines: DataFrame) -> DataFrame:
    """Aggregate sales by product and month without deduplicating ``order_lines``."""
    return (
        order_lines.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", month_start(order_date()).alias("month_start"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("quantity"),
            sum_money(charged_total()).alias("line_total"),
            F.max("order_datetime").alias("last_order"),
        )
    )


def return_status(period: timedelta = RETURN_PERIOD) -> Column:
    """Classify a return: 'accepted' within ``period`` of the sale, 'late' after, 'invalid' before; null if not returned."""
    returned_at = F.col("return_time")
    sold_at = F.col("order_datetime")
    return (
        F.when(
            returned_at.isNull()
            | (returned_at == timestamp_ntz_literal(NEVER_RETURNED)),
            None,
        )
        .when(returned_at < sold_at, "invalid")
        .when(
            returned_at
            < sold_at
            + F.lit(period.total_seconds()).cast("long").cast("interval second"),
            "accepted",
        )
        .otherwise("late")
    )


def summarize_returns_by_category(
    order_lines: DataFrame, products: DataFrame, period: timedelta = RETURN_PERIOD
) -> DataFrame:
    """Aggregate returns and refunds by product category. Only accepted returns can count as refunded."""
    is_refunded = (return_status(period) == "accepted") & F.col("money_return")
    lines = _join_categories(
        order_lines,
        products,
        return_status(period).alias("status"),
        is_refunded.alias("refunded"),
        F.when(is_refunded, charged_total()).alias("refund"),
    )
    return (
        lines.groupBy("category")
        .agg(
            F.count("*").alias("lines"),
            *[
                F.count_if(F.col("status") == status).alias(status)
                for status in ("accepted", "late", "invalid")
            ],
            F.count_if("refunded").alias("refunded"),
            sum_money("refund").alias("refund_amount"),
        )
        .withColumn("return_rate", F.col("accepted") / F.col("lines"))
    )


def compute_daily_control_totals(order_lines: DataFrame) -> DataFrame:
    """Compute control totals per order date for reconciling a copy of the order lines with its source."""
    return order_lines.groupBy(order_date().alias("order_date")).agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        sum_money("final_price").alias("revenue"),
        F.count_if(F.col("final_price").isNull()).alias("null_prices"),
        F.count_if(F.col("return_time") == timestamp_ntz_literal(NEVER_RETURNED)).alias(
            "never_returned"
        ),
        F.count_if("money_return").alias("refunds"),
        F.max("order_datetime").alias("last_order"),
    )


def compute_product_profitability(sales: DataFrame) -> DataFrame:
    """Compute revenue, cost and margin per product from priced lines, and count those sold below cost or list price.

    ``sales`` holds deduplicated order lines joined to their products. Without a cost price, cost and margin are null.
    """
    return (
        sales.filter(F.col("final_price").isNotNull())
        .groupBy("product_id", "category")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("final_price") < F.col("cost_price")).alias(
                "lines_below_cost"
            ),
            F.count_if(F.col("final_price") < selling_price()).alias(
                "lines_below_list"
            ),
            F.sum("quantity").alias("units"),
            sum_money(charged_total()).alias("revenue"),
            F.sum(F.col("quantity") * F.col("cost_price")).cast(TOTAL).alias("cost"),
        )
        .withColumn("margin", (F.col("revenue") - F.col("cost")).cast(TOTAL))
    )
