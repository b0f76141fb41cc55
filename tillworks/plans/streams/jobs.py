"""Backfills that replay historical data through a streaming job in batches, restarting it after each batch.

The job's tables and checkpoint persist in its directory under ``out_dir``, so ``start()`` can resume it
as a live stream. Rerunning a backfill into the same directory processes only the remaining data.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import TRADING_YEAR
from tillworks.operators import reordering, replay
from tillworks.operators.joins import shuffle_hash_join
from tillworks.operators.records import ORDER_FILES, filter_landing_lines
from tillworks.plans.inventory.jobs import SNAPSHOT_DAY
from tillworks.sources.inputs import has_table, read_table, read_tables
from tillworks.sources.landing import read_landing
from tillworks.streaming.backfill import (
    split_by_time,
    split_by_file_name,
    feed_files,
    feed_order_lines,
    split_unordered,
    split_by_range,
)
from tillworks.streaming.closing import WATERMARK_DELAY, PeriodFinalizer
from tillworks.streaming.files import OrderFileLoader
from tillworks.streaming.live_stock import LiveStock, StockCount
from tillworks.streaming.once import OrderLineDeduplicator
from tillworks.streaming.refills import RefillTrigger
from tillworks.streaming.sales import (
    TradingDayTracker,
    LinePricer,
    PeriodSalesAggregator,
)
from tillworks.streaming.stock import (
    RestockTrigger,
    StockUpdater,
    arrival_time_order,
    date_order,
    line_number_order,
)
from tillworks.workspace import resolve_output_folder, stage


def _get_stream_folders(
    spark: SparkSession, out_dir: str | None, stream_name: str
) -> tuple[str, str]:
    """Return the landing directory and table directory of a stream."""
    root = f"{resolve_output_folder(spark, out_dir)}/streams/{stream_name}"
    return f"{root}/landing", root


def _split_by_hour(lines: DataFrame) -> list[DataFrame]:
    return split_by_range(lines, date_order() * 24 + F.hour("order_datetime"))


def _with_arrival_times(
    spark: SparkSession, data_dir: str, lines: DataFrame
) -> DataFrame:
    return stage(
        shuffle_hash_join(
            lines,
            read_table(spark, data_dir, "order_arrivals"),
            "line_order_id",
            "left",
        )
    )


def _run_live_stock(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> LiveStock:
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    job = LiveStock(
        spark, *_get_stream_folders(spark, out_dir, "live_stock"), schedule, products
    )
    feed_order_lines(job, _split_by_hour(lines))
    return job


def stream_unique_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the order line stream, regardless of how often or how late a line is delivered."""
    job = OrderLineDeduplicator(
        spark, *_get_stream_folders(spark, out_dir, "unique_lines")
    )
    feed_order_lines(job, split_unordered(read_table(spark, data_dir, "order_lines")))
    return job.read().drop("month")


def stream_day_tracker(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Record each trading day once, when its first order line arrives."""
    job = TradingDayTracker(spark, *_get_stream_folders(spark, out_dir, "day_tracker"))
    feed_order_lines(job, split_unordered(read_table(spark, data_dir, "order_lines")))
    return job.read()


def stream_line_discounts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the sum of holiday, promotion and member discounts to each order line as it arrives."""
    static_tables = read_tables(
        spark, data_dir, "products", "shoppers", "calendar_events"
    )
    job = LinePricer(
        spark, *_get_stream_folders(spark, out_dir, "line_pricer"), *static_tables
    )
    feed_order_lines(job, split_unordered(read_table(spark, data_dir, "order_lines")))
    return job.read().drop("order_date", "month")


def stream_period_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain running sales totals per product and restock period, including late-arriving lines."""
    job = PeriodSalesAggregator(
        spark,
        *_get_stream_folders(spark, out_dir, "period_sales"),
        read_table(spark, data_dir, "products"),
    )
    feed_order_lines(job, split_unordered(read_table(spark, data_dir, "order_lines")))
    return job.sales.read().drop("day")


def stream_closed_periods(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    delay: str = WATERMARK_DELAY,
    year: int = TRADING_YEAR,
) -> DataFrame:
    """Finalize each product's restock periods using a watermark, and report final sales alongside late lines.

    Lines are replayed by their arrival time in order_arrivals, falling back to the order timestamp.
    The job processes ``year`` in four-month batches.
    """
    lines, products = read_tables(spark, data_dir, "order_lines", "products")
    arrival_time = F.col("order_datetime")
    if has_table(spark, data_dir, "order_arrivals"):
        lines = _with_arrival_times(spark, data_dir, lines)
        arrival_time = F.coalesce("arrived_at", "order_datetime")
    job = PeriodFinalizer(
        spark, *_get_stream_folders(spark, out_dir, "closed_periods"), products, delay
    )
    feed_order_lines(
        job,
        split_by_time(
            lines, arrival_time, [datetime(year, month, 1) for month in (5, 9)]
        ),
    )
    return job.reconciled()


def stream_restock_trigger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Trigger each scheduled restock exactly once, when the first order line for its date arrives."""
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    job = RestockTrigger(
        spark,
        *_get_stream_folders(spark, out_dir, "restock_trigger"),
        schedule,
        products,
    )
    feed_order_lines(job, split_unordered(lines))
    return job.fired_restocks()


def stream_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each product's stock from orders streamed in date order, applying restocks and expiry."""
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    job = StockUpdater(
        spark, *_get_stream_folders(spark, out_dir, "stock_by_date"), schedule, products
    )
    feed_order_lines(job, _split_by_hour(lines))
    return job.totals()


def stream_live_inventory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each product's lots in keyed state as orders arrive in date order, and return the batches on hand."""
    return _run_live_stock(spark, data_dir, out_dir).inventory()


def stream_stockouts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the live stock stream and return each stockout period, from unmet demand to the next delivery."""
    return replay.find_stockouts(_run_live_stock(spark, data_dir, out_dir).ledger())


def stream_inventory_from_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_date: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Initialize live stock from an end-of-day snapshot, apply the order stream and return the stock on hand."""
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    stock_count = StockCount(
        read_table(spark, data_dir, "stock_batches"), snapshot_date
    )
    job = LiveStock(
        spark,
        *_get_stream_folders(spark, out_dir, "counted_stock"),
        schedule,
        products,
        count=stock_count,
    )
    feed_order_lines(job, _split_by_hour(lines) or [lines])
    return job.inventory()


def stream_threshold_reorder(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit a costed supplier request as soon as an order line takes stock below the product's reorder threshold."""
    stock, products, offers = read_tables(
        spark, data_dir, "stock_batches", "products", "vendor_offers"
    )
    refill_terms = reordering.build_refill_terms(
        stock, products, offers, reordering.build_default_policy(products, stock)
    )
    job = RefillTrigger(
        spark, *_get_stream_folders(spark, out_dir, "refill_trigger"), refill_terms
    )
    feed_order_lines(job, _split_by_hour(read_table(spark, data_dir, "order_lines")))
    return job.requests.read()


def stream_inventory_late_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stock in strict arrival order: a late line consumes current stock and may trigger a missed restock.

    Arrival order comes from the order_arrivals table, or from the line numbers if that table is missing.
    """
    lines, schedule, products = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    arrival_order = line_number_order()
    if has_table(spark, data_dir, "order_arrivals"):
        lines = _with_arrival_times(spark, data_dir, lines)
        arrival_order = arrival_time_order()
    job = StockUpdater(
        spark,
        *_get_stream_folders(spark, out_dir, "stock_by_arrival"),
        schedule,
        products,
        arrival=arrival_order,
    )
    feed_order_lines(job, split_by_range(lines, arrival_order))
    return job.totals().join(job.lateness(), "product_id", "left").fillna(0)


def stream_order_file_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest order files as they arrive, loading each line exactly once, and report load outcomes per file."""
    job = OrderFileLoader(
        spark,
        *_get_stream_folders(spark, out_dir, "order_files"),
        read_table(spark, data_dir, "products"),
    )
    feed_files(
        job,
        split_by_file_name(
            filter_landing_lines(read_landing(spark, data_dir), ORDER_FILES)
        ),
    )
    return job.target.outcome_per_file()
