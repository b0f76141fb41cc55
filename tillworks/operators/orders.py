"""Order-level operators: totals, ID assignment, basket limits and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.amounts import charged_total, sum_money
from tillworks.functions.dates import order_date
from tillworks.functions.text import make_id
from tillworks.operators.calendar import NORMAL_DAY, day_kind, with_calendar
from tillworks.operators.distributions import (
    density_curves,
    summary_stats,
    build_frequency_table,
)
from tillworks.operators.groups import deduplicate_order_lines, first_per_key
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import repartition_by_keys, lookup_join, union_all
from tillworks.operators.ordering import with_row_number, with_running_total
from tillworks.workspace import materialize, stage

MAX_LINE_QUANTITY = 70
MAX_LINES_PER_CATEGORY = 3
BASKET_SMOOTHING = 1.5
TILL_DEPARTMENT = "Checkout"


def _filter_lines_with_order_id(order_lines: DataFrame) -> DataFrame:
    return order_lines.filter(F.col("order_id").isNotNull())


def first_line_per_order(order_lines: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_date`` and ``columns`` from the earliest line of each order."""
    lines = _filter_lines_with_order_id(order_lines).select(
        "order_id", "order_datetime", "line_order_id", *columns
    )
    first_lines = first_per_key(
        lines, ["order_id"], ["order_datetime", "line_order_id"]
    )
    return first_lines.select("order_id", order_date().alias("order_date"), *columns)


def totals(order_lines: DataFrame) -> DataFrame:
    """Aggregate to one row per order. ``revenue`` sums unit prices; ``line_total`` sums price times quantity."""
    lines = deduplicate_order_lines(
        _filter_lines_with_order_id(order_lines),
        "order_id",
        "order_datetime",
        "product_id",
        "quantity",
        "final_price",
    )
    return lines.groupBy("order_id").agg(
        F.min("order_datetime").alias("order_datetime"),
        F.count("*").alias("lines"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("quantity"),
        sum_money("final_price").alias("revenue"),
        sum_money(charged_total()).alias("line_total"),
    )


def reassign_ids(order_lines: DataFrame) -> DataFrame:
    """Assign new consecutive IDs to lines and orders chronologically, ranking each order by its first line."""
    lines = deduplicate_order_lines(order_lines, "order_id", "order_datetime")
    lines = with_row_number(
        lines, "line_no", order_by=["order_datetime", "line_order_id"]
    )
    first_lines = (
        _filter_lines_with_order_id(lines)
        .groupBy("order_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    orders = with_row_number(first_lines, "order_no", order_by=["first_line"]).drop(
        "first_line"
    )
    return lookup_join(
        lines.drop("order_datetime"), orders, "order_id", keys_from=order_lines
    ).select(
        "line_order_id",
        make_id("LN", F.col("line_no")).alias("new_line_id"),
        make_id("OR", F.col("order_no")).alias("new_order_id"),
    )


def apply_basket_limits(
    order_lines: DataFrame,
    products: DataFrame,
    max_quantity: int = MAX_LINE_QUANTITY,
    max_per_category: int = MAX_LINES_PER_CATEGORY,
) -> DataFrame:
    """Return deduplicated lines with their ``category`` and rejection ``reason`` (null if accepted).

    Lines over ``max_quantity`` are rejected as 'quantity'. The rest are numbered chronologically per order
    and category, as ``occurrence``, and those beyond ``max_per_category`` are rejected as 'category'.
    """
    categories = products.select("product_id", "category")
    lines = lookup_join(
        repartition_by_keys(order_lines, "line_order_id").distinct(),
        categories,
        "product_id",
        keys_from=order_lines,
    )
    exceeds_max_quantity = F.col("quantity") > max_quantity
    counts_toward_limit = (
        ~exceeds_max_quantity
        & F.col("order_id").isNotNull()
        & F.col("category").isNotNull()
    )
    numbered_lines = with_running_total(
        lines,
        counts_toward_limit.cast("int"),
        "counted",
        order_by=["order_datetime", "line_order_id"],
        within=["order_id", "category"],
        hot=find_hot_keys(order_lines, ["order_id"]),
    )
    occurrence = F.when(counts_toward_limit, F.col("counted").cast("int"))
    reason = F.when(exceeds_max_quantity, "quantity").when(
        occurrence > max_per_category, "category"
    )
    return numbered_lines.select(
        *order_lines.columns,
        "category",
        reason.alias("reason"),
        occurrence.alias("occurrence"),
    )


def _with_day_kind(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    lines = _filter_lines_with_order_id(order_lines).withColumn(
        "order_date", order_date()
    )
    return with_calendar(lines, events, "order_date").withColumn("day_kind", day_kind())


def holiday_comparison(order_lines: DataFrame, events: DataFrame) -> DataFrame:
    """Compare basket size and value between holidays and other days. An order that spans both counts in each."""
    baskets = (
        _with_day_kind(order_lines, events)
        .groupBy("day_kind", "order_id")
        .agg(
            F.sum("quantity").alias("value"),
            F.count("*").alias("lines"),
            F.sum("final_price").alias("revenue"),
        )
    )
    size_frequencies = materialize(
        baskets.groupBy("day_kind", "value").agg(
            F.count("*").alias("weight"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
        )
    )
    day_kind_totals = size_frequencies.groupBy("day_kind").agg(
        F.sum("lines").alias("lines"), sum_money("revenue").alias("revenue")
    )
    return (
        summary_stats(
            size_frequencies.drop("lines", "revenue"),
            ["day_kind"],
            {"median_size": 0.5},
        )
        .join(day_kind_totals, "day_kind")
        .select(
            "day_kind",
            F.col("n").alias("baskets"),
            "lines",
            F.col("mean").alias("mean_size"),
            "median_size",
            F.col("high").alias("max_size"),
            (F.col("revenue").cast("double") / F.col("n")).alias("mean_value"),
        )
    )


def basket_densities(
    order_lines: DataFrame, events: DataFrame, smoothing: float = BASKET_SMOOTHING
) -> DataFrame:
    """Compute density curves of units per order for all lines, holiday lines and non-holiday lines."""
    day_kinds = ("Holiday", NORMAL_DAY)
    quantity_aggs = [
        F.sum(F.when(F.col("day_kind") == kind, F.col("quantity"))).alias(kind)
        for kind in day_kinds
    ]
    orders = (
        _with_day_kind(order_lines, events)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("All"), *quantity_aggs)
    )
    basket_sizes = orders.unpivot([], ["All", *day_kinds], "series", "value")
    return density_curves(
        build_frequency_table(basket_sizes, ["series"]), ["series"], smoothing
    )


def frequent_subcategories(
    order_lines: DataFrame,
    products: DataFrame,
    support_denominator: int = 500,
    min_baskets: int = 5,
) -> DataFrame:
    """Find subcategory itemsets in at least 1 / ``support_denominator`` of all baskets and at least ``min_baskets``.

    Itemsets grow level by level. Each row holds a frequent itemset and the suffix (``rest``) of a basket containing it;
    identical rows are aggregated. Every step is an aggregate or a join, so the work is distributed and can spill.
    """
    purchases = (
        _filter_lines_with_order_id(order_lines)
        .filter(F.col("quantity") > 0)
        .select("order_id", "product_id")
    )
    projected_baskets = stage(
        lookup_join(
            purchases,
            products.select("product_id", "subcategory").dropna(),
            "product_id",
            "inner",
        )
        .groupBy("order_id")
        # The set size is bounded by the number of subcategories, regardless of how many lines an order has.
        .agg(F.sort_array(F.collect_set("subcategory")).alias("rest"))
        .groupBy(F.slice("rest", 1, 0).alias("subcategories"), "rest")
        .agg(F.count("*").alias("baskets"))
    )
    total_baskets = projected_baskets.agg(F.sum("baskets")).first()[0] or 1
    min_support_count = max(min_baskets, -(-total_baskets // support_denominator))
    basket_count = F.sum("baskets").alias("baskets")
    itemsets_by_level = []
    while True:
        candidates = projected_baskets.select(
            "*", F.posexplode("rest").alias("place", "item")
        ).select(
            F.array_append("subcategories", F.col("item")).alias("subcategories"),
            F.slice("rest", F.col("place") + 2, F.size("rest")).alias("rest"),
            "baskets",
        )
        itemsets_by_level.append(
            stage(
                candidates.groupBy("subcategories")
                .agg(basket_count)
                .filter(F.col("baskets") >= min_support_count)
            )
        )
        if itemsets_by_level[-1].isEmpty():
            break
        extendable = lookup_join(
            candidates.filter(F.size("rest") > 0),
            itemsets_by_level[-1],
            "subcategories",
            "left_semi",
        )
        projected_baskets = stage(
            extendable.groupBy("subcategories", "rest").agg(basket_count)
        )
    return union_all(itemsets_by_level).select(
        "subcategories",
        F.size("subcategories").alias("set_size"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def order_cashiers(
    order_lines: DataFrame, employees: DataFrame, department: str = TILL_DEPARTMENT
) -> DataFrame:
    """Return the cashier on each order's first line, with a ``status`` showing if they are that store's checkout staff."""
    staff = employees.select(
        F.col("emp_id").alias("cashier_id"),
        F.struct("store_id", "department").alias("employee"),
    )
    orders = lookup_join(
        first_line_per_order(order_lines, "store_id", "cashier_id"),
        staff,
        "cashier_id",
        keys_from=order_lines,
    )
    status = (
        F.when(F.col("cashier_id").isNull(), "no_cashier")
        .when(F.col("employee").isNull(), "unknown_cashier")
        .when(
            ~F.coalesce(F.col("employee.store_id") == F.col("store_id"), F.lit(False)),
            "other_store",
        )
        .when(F.col("employee.department") == department, "till_staff")
        .otherwise("other_department")
    )
    return orders.select("order_id", "store_id", "cashier_id", status.alias("status"))
