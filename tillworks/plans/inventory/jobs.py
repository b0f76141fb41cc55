"""Jobs for restocking, stock expiry and allocation of stock to orders."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.operators import (
    fifo,
    reordering,
    replay,
    restocking,
    stock_levels,
    vendors,
)
from tillworks.sources.inputs import read_table, read_tables
from tillworks.sources.stored import Table
from tillworks.warehouse.stockroom import INVENTORY_LOG_SCHEMA, Stockroom, append_to_log
from tillworks.workspace import resolve_output_folder, run_concurrently, stage

SNAPSHOT_DAY = date(2024, 7, 1)
REPLAY_INPUTS = ("order_lines", "restock_schedule", "products")


def _write_replay(
    spark: SparkSession, folder: str, replay_result: replay.ReplayResult
) -> dict[str, DataFrame]:
    """Materialise a replay once, write its inventory, log and trading days, and return them with the ledger."""
    ledger = stage(replay_result.ledger)
    outputs = {
        "inventory": replay.get_closing_inventory(ledger),
        "log": replay.build_audit_log(ledger),
        "trading_days": replay_result.trading_days,
    }
    write_tasks = {
        name: partial(Table(spark, f"{folder}/{name}").replace, df)
        for name, df in outputs.items()
    }
    return {
        "ledger": ledger,
        **{
            name: table.read()
            for name, table in run_concurrently(spark, write_tasks).items()
        },
    }


def _open_stockroom(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Stockroom:
    return Stockroom(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/stockroom",
        read_table(spark, data_dir, "stock_batches"),
    )


def inventory_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all orders against the restock schedule and return the closing inventory by batch."""
    replay_result = replay.replay_history(*read_tables(spark, data_dir, *REPLAY_INPUTS))
    return _write_replay(
        spark, f"{resolve_output_folder(spark, out_dir)}/replay", replay_result
    )["inventory"]


def inventory_replay_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append the replay's deliveries and discards to the inventory log, assigning each a vendor."""
    replay_result = replay.replay_history(*read_tables(spark, data_dir, *REPLAY_INPUTS))
    log_table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/replay/inventory_log",
        INVENTORY_LOG_SCHEMA,
    )
    return append_to_log(
        log_table,
        replay.build_audit_log(replay_result.ledger),
        read_table(spark, data_dir, "vendor_offers"),
    ).read()


def inventory_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the replay's stock movements and closing stock per category and month."""
    lines, schedule, products = read_tables(spark, data_dir, *REPLAY_INPUTS)
    return replay.summarize_monthly_movements(
        replay.replay_history(lines, schedule, products), products
    )


def restock_plan_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Plan restocks from sales, replay the orders against that plan, and measure waste and lost sales."""
    folder = f"{resolve_output_folder(spark, out_dir)}/backtest"
    lines, products = read_tables(spark, data_dir, "order_lines", "products")
    plan = (
        Table(spark, f"{folder}/plan")
        .replace(restocking.build_restock_plan(lines, products))
        .read()
    )
    replay_outputs = _write_replay(
        spark, folder, replay.replay_history(lines, plan, products)
    )
    return replay.evaluate_restock_plan(replay_outputs["ledger"], plan)


def restock_and_cleanup_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Add one day's restock batches to the inventory table, then drop empty and expired batches."""
    stockroom = _open_stockroom(spark, data_dir, out_dir)
    stockroom.run_day(
        day, *read_tables(spark, data_dir, "restock_schedule", "products")
    )
    return stockroom.inventory.read()


def restock_and_cleanup_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Log one day's deliveries and discards, once per product and reason, and return that day's entries."""
    stockroom = _open_stockroom(spark, data_dir, out_dir)
    stockroom.log_day(
        day,
        *read_tables(spark, data_dir, "restock_schedule", "products", "vendor_offers"),
    )
    return (
        stockroom.log.read()
        .filter(F.col("log_date") == day)
        .select(
            "product_id",
            "reason",
            F.when(F.col("reason") == restocking.RESTOCK, F.col("log_date")).alias(
                "restocked_date"
            ),
            F.when(F.col("reason") == restocking.EXPIRED, F.col("log_date")).alias(
                "discarded_date"
            ),
            "log_quantity",
            "vendor_unique_id",
        )
    )


def fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the stock snapshot to orders, earliest expiry first, and return allocations by lot and order line."""
    return fifo.allocate_stock(
        *read_tables(spark, data_dir, "order_lines", "stock_batches")
    )


def fifo_remaining_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each lot's allocated and remaining quantities after deducting all orders from the stock snapshot."""
    remaining_stock = fifo.remaining_stock(
        *read_tables(spark, data_dir, "order_lines", "stock_batches")
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/remaining_stock")
        .replace(remaining_stock)
        .read()
    )


def fifo_shortage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report products whose demand exceeds the stock snapshot, with the shortfall and first affected order line."""
    return fifo.find_shortages(
        *read_tables(spark, data_dir, "order_lines", "stock_batches")
    )


def stock_level_plan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Derive reorder thresholds and target levels per product and day type from demand, alongside stock on hand."""
    inputs = read_tables(
        spark, data_dir, "order_lines", "calendar_events", "products", "stock_batches"
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/stock_levels")
        .replace(stock_levels.plan(*inputs, day))
        .read()
    )


def threshold_reorder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate a priced replenishment request whenever an order takes a product below its reorder threshold."""
    lines, stock = read_tables(spark, data_dir, "order_lines", "stock_batches")
    products, offers = read_tables(spark, data_dir, "products", "vendor_offers")
    requests = reordering.refill_requests(
        lines, stock, products, offers, reordering.build_default_policy(products, stock)
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/refill_requests")
        .replace(requests)
        .read()
    )


def planned_level_reorder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Generate replenishment requests like ``threshold_reorder``, using planned levels per product and day type.

    Reads the output of ``stock_level_plan`` from ``out_dir``, running that job first if the output is missing.
    """
    folder = resolve_output_folder(spark, out_dir)
    levels_table = Table(spark, f"{folder}/stock_levels")
    levels = (
        levels_table.read()
        if levels_table.exists()
        else stock_level_plan(spark, data_dir, folder)
    )
    inputs = read_tables(
        spark, data_dir, "order_lines", "calendar_events", "products", "vendor_offers"
    )
    requests = reordering.planned_refill_requests(*inputs, levels)
    return Table(spark, f"{folder}/planned_refill_requests").replace(requests).read()


def supplier_order_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate the restock schedule into one priced order request per vendor and date."""
    requests = vendors.order_requests(
        *read_tables(spark, data_dir, "restock_schedule", "vendor_offers")
    )
    return (
        Table(spark, f"{resolve_output_folder(spark, out_dir)}/order_requests")
        .replace(requests)
        .read()
    )
