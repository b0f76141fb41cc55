"""Allocation of a stock snapshot to orders, earliest expiry first.

Each product has two running totals of units: one over its lots and one over its order lines.
These map every lot and line to an interval on a cumulative quantity axis, and a lot supplies a line
exactly where their intervals overlap. This avoids iterating over a product's lines sequentially.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import clamp, null_to_zero, integer_divide
from tillworks.functions.dates import order_date
from tillworks.operators.groups import deduplicate_order_lines
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.operators.joins import repartition_by_keys, lookup_join
from tillworks.operators.ordering import with_running_total

# Units per block of the cumulative quantity axis, which also bounds the number of lines in a block.
BLOCK_UNITS = 1 << 14
# Number of salt buckets used to aggregate the lines of one product and day.
DAY_SALT_BUCKETS = 16


def _filter_demand_lines(order_lines: DataFrame) -> DataFrame:
    return order_lines.filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())


def demand_lines(order_lines: DataFrame, *columns: Column | str) -> DataFrame:
    """Return deduplicated lines that have a product and a positive ``quantity``, with any extra ``columns``."""
    return deduplicate_order_lines(
        _filter_demand_lines(order_lines), "product_id", "quantity", *columns
    )


def partial_daily_demand(order_lines: DataFrame) -> DataFrame:
    """Sum ``demand_lines`` into ``units`` per product and ``day``, as up to ``DAY_SALT_BUCKETS`` partial sums.

    Duplicates of a line get the same salt, so a single shuffle covers both deduplication and aggregation.
    """
    salt = F.pmod(F.xxhash64("line_order_id"), F.lit(DAY_SALT_BUCKETS)).alias("lane")
    lines = _filter_demand_lines(order_lines).select(
        "line_order_id", "product_id", order_date().alias("day"), "quantity", salt
    )
    group_keys = ["product_id", "day", "lane"]
    return (
        repartition_by_keys(lines, *group_keys)
        .distinct()
        .groupBy(*group_keys)
        .agg(F.sum("quantity").alias("units"))
        .drop("lane")
    )


def _with_running_quantity(
    lines: DataFrame, order_lines: DataFrame, name: str
) -> DataFrame:
    hot_keys = find_hot_keys(order_lines, ["product_id"])
    sort_keys = ["order_datetime", "line_order_id"]
    return with_running_total(
        lines,
        F.col("quantity"),
        name,
        order_by=sort_keys,
        within=["product_id"],
        hot=hot_keys,
    )


def cumulative_demand(order_lines: DataFrame) -> DataFrame:
    """Return demand lines with ``demand_to``, the inclusive running total of units ordered per product."""
    return _with_running_quantity(
        demand_lines(order_lines, "order_datetime"), order_lines, "demand_to"
    )


def _fulfillable_demand(order_lines: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Return lines that can be at least partly fulfilled, with ``demand_to`` as cumulative demand minus total stock.

    To avoid a join, stock enters the running total as a negative line whose null timestamp sorts first.
    """
    stock_offsets = stock_totals(stock_batches).select(
        "product_id", (-F.col("stock_qty")).alias("quantity")
    )
    lines = demand_lines(order_lines, "order_datetime").unionByName(
        stock_offsets, allowMissingColumns=True
    )
    lines = _with_running_quantity(lines, order_lines, "demand_to")
    return lines.filter(F.col("demand_to") < F.col("quantity"))


def _filter_available_stock(stock_batches: DataFrame) -> DataFrame:
    return stock_batches.filter(
        (F.col("on_hand_qty") > 0) & F.col("product_id").isNotNull()
    )


def stock_totals(stock_batches: DataFrame) -> DataFrame:
    """Return the total units on hand, as ``stock_qty``, for each product in stock."""
    return (
        _filter_available_stock(stock_batches)
        .groupBy("product_id")
        .agg(F.sum("on_hand_qty").alias("stock_qty"))
    )


def lots(stock_batches: DataFrame) -> DataFrame:
    """Aggregate batches into lots by expiry date, numbered in allocation order, with running total ``stock_to``."""
    # After aggregation, a product has at most one lot per calendar day.
    expiry_window = Window.partitionBy("product_id").orderBy(
        F.asc_nulls_last("expiry_date")
    )
    return (
        _filter_available_stock(stock_batches)
        .groupBy("product_id", "expiry_date")
        .agg(F.sum("on_hand_qty").alias("opening_qty"))
        .withColumns(
            {
                "lot_no": F.row_number().over(expiry_window),
                "stock_to": F.sum("opening_qty").over(expiry_window),
            }
        )
    )


def _explode_intervals_by_block(
    df: DataFrame,
    struct_col: str,
    quantity_col: str,
    cumulative_col: str,
    block_units: int,
    *extra_cols: str,
) -> DataFrame:
    """Explode each quantity interval into one row per block it overlaps; ``begins`` flags the first block."""
    start = F.col(cumulative_col) - F.col(quantity_col)
    end = F.col(cumulative_col)
    first_block, last_block = (
        integer_divide(offset, block_units) for offset in (start, end - 1)
    )
    return df.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    ).select(
        "product_id",
        "block",
        start.alias("start"),
        (F.col("block") == first_block).alias("begins"),
        F.struct(end.alias("end"), *extra_cols).alias(struct_col),
    )


def allocate_stock(
    order_lines: DataFrame, stock_batches: DataFrame, block_units: int = BLOCK_UNITS
) -> DataFrame:
    """Return the quantity allocated from each lot to each order line, fulfilling lines chronologically."""
    relative_stock_to = F.col("stock_to") - F.max("stock_to").over(
        Window.partitionBy("product_id")
    )
    stock = lots(stock_batches).withColumn("stock_to", relative_stock_to)
    lines = _fulfillable_demand(order_lines, stock_batches)
    supply = _explode_intervals_by_block(
        stock, "lot", "opening_qty", "stock_to", block_units, "lot_no", "expiry_date"
    )
    demand = _explode_intervals_by_block(
        lines, "line", "quantity", "demand_to", block_units, "line_order_id"
    )
    # Every overlap starts where a lot or a line starts, so forward-fill the latest of each to pair them.
    fill_window = (
        Window.partitionBy("product_id", "block")
        .orderBy("start", F.col("lot").isNull())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    overlap = F.least("lot.end", "line.end") - F.col("start")
    return (
        supply.unionByName(demand, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(fill_window)
                for name in ("lot", "line")
            }
        )
        .filter(
            F.col("begins")
            & (F.col("lot.end") > F.col("start"))
            & (F.col("line.end") > F.col("start"))
        )
        .select(
            "line.line_order_id",
            "lot.lot_no",
            "product_id",
            "lot.expiry_date",
            overlap.alias("allocated_qty"),
        )
    )


def remaining_stock(order_lines: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Return each lot's deducted and remaining quantities after all orders are applied."""
    demand = (
        demand_lines(order_lines)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("demand"))
    )
    outstanding_demand = null_to_zero("demand") - (
        F.col("stock_to") - F.col("opening_qty")
    )
    deducted = clamp(outstanding_demand, F.lit(0), F.col("opening_qty"))
    return (
        lots(stock_batches)
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            "lot_no",
            "expiry_date",
            "opening_qty",
            deducted.alias("deducted_qty"),
        )
        .withColumn("remaining_qty", F.col("opening_qty") - F.col("deducted_qty"))
    )


def find_shortages(order_lines: DataFrame, stock_batches: DataFrame) -> DataFrame:
    """Return products whose demand exceeds stock, with the shortage and the first line that can't be filled in full."""
    lines = lookup_join(
        cumulative_demand(order_lines),
        stock_totals(stock_batches),
        "product_id",
        keys_from=order_lines,
    )
    return (
        lines.fillna({"stock_qty": 0})
        .filter(F.col("demand_to") > F.col("stock_qty"))
        .groupBy("product_id", "stock_qty")
        .agg(
            F.max("demand_to").alias("demand_qty"),
            (F.max("demand_to") - F.col("stock_qty")).alias("shortage_qty"),
            F.count("*").alias("short_lines"),
            F.min_by("line_order_id", "demand_to").alias("first_short_line"),
            F.min("order_datetime").alias("first_short_time"),
        )
    )
