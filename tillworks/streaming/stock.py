"""Streaming inventory jobs: scheduled restocks and per-product stock on hand."""

from __future__ import annotations

from datetime import date, datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_units
from tillworks.functions.dates import order_date, timestamp_ntz_literal
from tillworks.functions.text import id_number
from tillworks.operators import shelves
from tillworks.operators.groups import deduplicate_order_lines
from tillworks.operators.joins import anti_join, union_all
from tillworks.operators.replay import MOVEMENT_COLUMNS
from tillworks.operators.restocking import (
    RESTOCK,
    to_log_entries,
    get_scheduled_batches,
    get_scheduled_deliveries,
)
from tillworks.operators.vendors import assign_random_offer
from tillworks.sizes import share_count
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import (
    DATE,
    INT,
    LONG,
    ORDER_LINES_SCHEMA,
    STOCK_BATCHES_SCHEMA,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
    make_schema,
)
from tillworks.sources.stored import MAX_PARTS, Table
from tillworks.streaming.base import MicroBatchJob
from tillworks.warehouse.merges import read_affected_partitions
from tillworks.warehouse.stock_book import REVISED_STOCK_SCHEMA, StockTable
from tillworks.warehouse.stockroom import INVENTORY_LOG_SCHEMA
from tillworks.workspace import computed_once, run_concurrently

_RESTOCK_EVENTS_SCHEMA = make_schema(arrival=LONG, restock_date=DATE)
_MAX_ARRIVAL_POSITION = 2**63 - 1


def date_order() -> Column:
    """Return arrival positions that sort a micro-batch's lines by order date."""
    return F.unix_date(order_date()).cast("long")


def line_number_order() -> Column:
    """Return arrival positions from line IDs, which are numbered in arrival order. Unparseable IDs sort last."""
    return F.coalesce(id_number("line_order_id"), F.lit(_MAX_ARRIVAL_POSITION))


def arrival_time_order() -> Column:
    """Return arrival positions in seconds from ``arrived_at``, falling back to ``order_datetime``."""
    return F.timestamp_diff(
        "second",
        timestamp_ntz_literal(datetime(2000, 1, 1)),
        F.coalesce("arrived_at", "order_datetime"),
    )


class RestockScheduleJob(MicroBatchJob):
    """Base job that triggers each scheduled restock date once, on that date's first order line."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        schedule: DataFrame,
        products: DataFrame,
        vendor_offers: DataFrame | None = None,
        arrival: Column | None = None,
    ):
        super().__init__(spark, landing_dir, folder)
        self.schedule = schedule
        self.products = products
        self.vendor_offers = vendor_offers
        self.arrival = date_order() if arrival is None else arrival
        self.fired = self.table("fired_days", _RESTOCK_EVENTS_SCHEMA)
        self.log = self.table("inventory_log", INVENTORY_LOG_SCHEMA)

    @cached_property
    def _scheduled_days(self) -> set[date]:
        return {
            day for (day,) in self.schedule.select("restock_date").distinct().collect()
        }

    def _fire(self, batch_df: DataFrame, label: str) -> list[shelves.RestockEvent]:
        """Record and return restock events for the scheduled dates first seen in this micro-batch."""
        return self._fire_days(
            batch_df.groupBy(order_date()).agg(F.min(self.arrival)).collect(), label
        )

    def _fire_days(
        self, first_arrivals: list[tuple[date, int]], label: str
    ) -> list[shelves.RestockEvent]:
        """Like ``_fire``, but takes precomputed (order date, first arrival position) pairs."""
        # Safe to hold on the driver: each collection has at most one entry per calendar day.
        pending_days = self._scheduled_days - {
            row.restock_date for row in self.fired.read(before=label).collect()
        }
        restock_events = [
            shelves.RestockEvent(arrival, day)
            for day, arrival in first_arrivals
            if day in pending_days
        ]
        if restock_events:
            self.fired.append(
                create_parameter_table(
                    self.spark, restock_events, _RESTOCK_EVENTS_SCHEMA
                ).coalesce(1),
                label,
            ).compact(MAX_PARTS)
        return restock_events

    def _bookings(self, restock_events: list[shelves.RestockEvent]) -> DataFrame:
        """Filter the schedule to the triggered restock dates. The scan is skipped if there are none."""
        return self.schedule.filter(
            F.col("restock_date").isin([restock.day for restock in restock_events])
        )

    def _write_log(
        self, deliveries: DataFrame, label: str, *discards: DataFrame
    ) -> None:
        entries = union_all(
            [to_log_entries(deliveries, RESTOCK, "restock_date", "units"), *discards]
        )
        self.log.append(assign_random_offer(entries, self.vendor_offers), label)


class RestockTrigger(RestockScheduleJob):
    """Appends a scheduled date's stock batches to the inventory when its first order line arrives."""

    @cached_property
    def inventory(self) -> Table:
        """The table of all stock batches received so far."""
        return self.table("inventory", STOCK_BATCHES_SCHEMA)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        if restock_events := self._fire(batch_df, label):
            self.inventory.append(
                get_scheduled_batches(self._bookings(restock_events), self.products),
                label,
            )
            self._write_log(
                get_scheduled_deliveries(self._bookings(restock_events), self.products),
                label,
            )

    def fired_restocks(self) -> DataFrame:
        """Summarize the stock received on each triggered restock date, including dates with no receipts."""
        return (
            self.inventory.read()
            .unionByName(
                self.fired.read().select("restock_date"), allowMissingColumns=True
            )
            .groupBy("restock_date")
            .agg(
                F.count("product_id").alias("batches"),
                F.count_distinct("product_id").alias("products"),
                sum_units("on_hand_qty").alias("units"),
                F.min("expiry_date").alias("first_expiry"),
            )
        )


class StockUpdater(RestockScheduleJob):
    """Updates each product's stock by applying scheduled restocks, expiry and order deductions.

    Micro-batches are processed in the order they land, and the lines within each by ``arrival``. A late
    line is deducted from the stock on hand when it arrives, and may trigger a missed restock.
    """

    schema = extend_schema(ORDER_LINES_SCHEMA, arrived_at=TIMESTAMP_NTZ)

    @cached_property
    def stock(self) -> Table:
        """The table of totals and lots. Each product's highest ``revision`` is its current row; see ``current_stock``."""
        return self.table("stock", REVISED_STOCK_SCHEMA)

    @cached_property
    def deducted(self) -> Table:
        """The table of order lines already deducted, used to deduplicate across micro-batches."""
        schema = make_schema(
            line_order_id=STRING,
            product_id=STRING,
            quantity=INT,
            arrival=LONG,
            order_date=DATE,
        )
        return self.table("deducted_lines", schema, partition_by="order_date")

    def current_stock(self) -> DataFrame:
        """Return the latest totals and lots for each product."""
        return StockTable(self.stock, self.products).current()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        restock_events, lines = self._take_in(batch_df, label)
        deliveries = get_scheduled_deliveries(
            self._bookings(restock_events), self.products
        )
        stock_table = StockTable(self.stock, self.products)
        if not restock_events:
            stock_table.advance(lines, deliveries, restock_events, label)
            return
        num_splits = share_count(deliveries)
        with computed_once(deliveries):
            stock_table.advance(lines, deliveries, restock_events, label, num_splits)
            self._write_log(
                deliveries, label, shelves.build_discard_log(stock_table.revised(label))
            )

    def _take_in(
        self, batch_df: DataFrame, label: str
    ) -> tuple[list[shelves.RestockEvent], DataFrame]:
        """Record and return a micro-batch's restock events and new order lines, scanning its files only once."""
        columns = [
            order_date().alias("order_date"),
            "product_id",
            "quantity",
            self.arrival.alias("arrival"),
        ]
        with computed_once(deduplicate_order_lines(batch_df, *columns)) as lines:
            first_arrivals = lines.groupBy("order_date").agg(F.min("arrival")).collect()
            tasks = {
                "firings": partial(self._fire_days, first_arrivals, label),
                "lines": partial(
                    self._new_lines, lines, [day for day, _ in first_arrivals], label
                ),
            }
            return tuple(run_concurrently(self.spark, tasks).values())

    def _new_lines(
        self, lines: DataFrame, order_dates: list[date], label: str
    ) -> DataFrame:
        if self.deducted.exists():
            # Duplicates share an order date, so only the partitions for this micro-batch's dates are read.
            dates_df = create_parameter_table(
                self.spark,
                [(day,) for day in order_dates],
                make_schema(order_date=DATE),
            )
            lines = anti_join(
                lines,
                read_affected_partitions(self.deducted, dates_df.coalesce(1)),
                ["line_order_id"],
            )
        return self.deducted.append(lines, label).written(label)

    def totals(self) -> DataFrame:
        """Return the units received, sold, lost, expired and on hand for each product."""
        metric_columns = [*MOVEMENT_COLUMNS, "on_hand"]
        product_stock = self.products.select("product_id").join(
            self.current_stock(), "product_id", "left"
        )
        return product_stock.select("product_id", *metric_columns).fillna(
            0, metric_columns
        )

    def lateness(self) -> DataFrame:
        """Return each product's ``late_lines`` count and ``late_received`` units from restocks triggered by late lines.

        A line is late if another line has a later order date and an earlier arrival position.
        """
        lines = self.deducted.read()
        later_days_window = Window.orderBy("order_date").rowsBetween(
            1, Window.unboundedFollowing
        )
        # The unpartitioned window and the broadcasts are safe: they have only one row per calendar day.
        first_arrivals = lines.groupBy("order_date").agg(
            F.min("arrival").alias("opened")
        )
        first_arrivals = first_arrivals.withColumn(
            "overtaken", F.min("opened").over(later_days_window)
        )
        late_lines = lines.join(F.broadcast(first_arrivals), "order_date").filter(
            F.col("arrival") > F.col("overtaken")
        )
        late_days = first_arrivals.filter(F.col("opened") > F.col("overtaken")).select(
            F.col("order_date").alias("log_date")
        )
        late_restocks = (
            self.log.read()
            .filter(F.col("reason") == RESTOCK)
            .join(F.broadcast(late_days), "log_date")
        )
        return (
            late_lines.unionByName(late_restocks, allowMissingColumns=True)
            .groupBy("product_id")
            .agg(
                F.count("arrival").alias("late_lines"),
                sum_units("log_quantity").alias("late_received"),
            )
        )
