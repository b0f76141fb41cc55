"""Incremental warehouse loads: each inserted order line triggers any due restocks and consumes stock."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import order_date
from tillworks.operators import replay, shelves
from tillworks.operators.groups import deduplicate_by_key
from tillworks.operators.ordering import with_row_number
from tillworks.operators.records import LINE_POSITION_COLUMNS
from tillworks.operators.replay import MOVEMENT_COLUMNS
from tillworks.operators.restocking import (
    RESTOCK,
    to_log_entries,
    get_scheduled_deliveries,
)
from tillworks.sizes import share_count
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import DATE, LONG, STRING, make_schema
from tillworks.sources.stored import Table
from tillworks.warehouse.files import OrderLoader
from tillworks.warehouse.stock_book import REVISED_STOCK_SCHEMA, StockTable
from tillworks.workspace import run_concurrently, stage

_OPENING_LABEL = "opening"
_LOG_SCHEMA = make_schema(
    product_id=STRING, log_date=DATE, reason=STRING, log_quantity=LONG
)


class IncrementalWarehouse:
    """Orders, stock, trading days and the inventory log in ``folder``.

    Every write is labelled with its load ID, and the trading days are written last as a commit marker.
    The next load can therefore detect an interrupted load and finish it before inserting anything. A load
    that triggers no restock writes stock only for the products in its order lines.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schedule: DataFrame, products: DataFrame
    ):
        self.spark = spark
        self.schedule = schedule
        self.products = products
        self.loader = OrderLoader(spark, folder)
        self.stock = StockTable(
            Table(spark, f"{folder}/stock", REVISED_STOCK_SCHEMA), products
        )
        self.log = Table(spark, f"{folder}/inventory_log", _LOG_SCHEMA)
        self.days = Table(
            spark, f"{folder}/trading_days", make_schema(trading_day=DATE)
        )

    def open(self, order_lines: DataFrame) -> None:
        """Initialize the warehouse by replaying ``order_lines``, unless it is already initialized."""
        if self.days.has(_OPENING_LABEL):
            return
        history = replay.replay_history(order_lines, self.schedule, self.products)
        ledger = stage(history.ledger)
        null_position_columns = {
            "file_name": F.lit(None).cast(STRING),
            "line_no": F.lit(None).cast(LONG),
        }
        orders = order_lines.withColumns(null_position_columns)
        writes = {
            "orders": partial(
                self.loader.orders.replace,
                orders,
                _OPENING_LABEL,
                gather=self._without_copies,
            ),
            "stock": partial(
                self.stock.replace,
                shelves.get_stock_from_ledger(ledger),
                _OPENING_LABEL,
            ),
            "log": partial(
                self.log.replace, replay.build_audit_log(ledger), _OPENING_LABEL
            ),
        }
        run_concurrently(self.spark, writes)
        self.days.replace(history.trading_days, _OPENING_LABEL)

    def load(self, landing_lines: DataFrame, load_id: str) -> None:
        """Insert new, valid order lines in file name and line number order, and update the stock."""
        self._move_stock()
        self.loader.load(landing_lines, self.products, load_id)
        self._move_stock()

    def movements(self, load_id: str) -> DataFrame:
        """Return each product's opening stock, inserted line count, stock movements and closing stock for one load."""
        totals = F.struct(*MOVEMENT_COLUMNS, "on_hand")
        stock_before = self.stock.before(load_id).select(
            "product_id", totals.alias("before")
        )
        stock_after = self.stock.revised(load_id).select(
            "product_id", totals.alias("after")
        )
        line_counts = self.loader.orders.written(load_id).groupBy("product_id").count()
        totals_before = {
            name: F.zeroifnull(f"before.{name}")
            for name in (*MOVEMENT_COLUMNS, "on_hand")
        }
        totals_after = {
            name: F.coalesce(f"after.{name}", units)
            for name, units in totals_before.items()
        }
        return (
            self.products.select("product_id")
            .join(stock_before, "product_id", "left")
            .join(stock_after, "product_id", "left")
            .join(line_counts, "product_id", "left")
            .select(
                "product_id",
                totals_before["on_hand"].alias("opening"),
                F.zeroifnull("count").alias("inserted_lines"),
                *[
                    (totals_after[name] - totals_before[name]).alias(name)
                    for name in MOVEMENT_COLUMNS
                ],
                totals_after["on_hand"].alias("on_hand"),
            )
        )

    def _without_copies(self, orders: DataFrame) -> DataFrame:
        """Deduplicate ``orders``, ordered by table partition and ID so that the write reuses the same shuffle.

        Range partitioning keeps tasks balanced even if all IDs fall into one table partition.
        """
        range_columns = [self.loader.orders.partition_by, "line_order_id"]
        partitioned_orders = orders.repartitionByRange(
            share_count(orders), *range_columns
        )
        return deduplicate_by_key(
            partitioned_orders,
            *range_columns,
            *[name for name in orders.columns if name not in range_columns],
        )

    def _move_stock(self) -> None:
        applied_labels = self.days.labels()
        for load_id in (
            label
            for label in self.loader.orders.labels()
            if label not in applied_labels
        ):
            lines = self.loader.orders.written(load_id).select(
                *LINE_POSITION_COLUMNS, "product_id", "quantity", "order_datetime"
            )
            lines = with_row_number(lines, "arrival", order_by=LINE_POSITION_COLUMNS)
            first_arrivals = lines.groupBy(order_date().alias("trading_day")).agg(
                F.min("arrival")
            )
            # Both collect() calls return at most one row per calendar day.
            new_day_arrivals = dict(
                first_arrivals.join(
                    self.days.read(), "trading_day", "left_anti"
                ).collect()
            )
            due_restocks = self.schedule.filter(
                F.col("restock_date").isin(list(new_day_arrivals))
            )
            restock_dates = [
                day
                for (day,) in due_restocks.select("restock_date").distinct().collect()
            ]

            deliveries = get_scheduled_deliveries(due_restocks, self.products)
            restock_events = [
                shelves.RestockEvent(new_day_arrivals[day], day)
                for day in restock_dates
            ]
            self.stock.advance(lines, deliveries, restock_events, load_id)
            restock_entries = to_log_entries(
                deliveries, RESTOCK, "restock_date", "units"
            )
            self.log.append(
                restock_entries.unionByName(
                    shelves.build_discard_log(self.stock.revised(load_id))
                ),
                load_id,
            )
            self.days.append(
                create_parameter_table(
                    self.spark, [(day,) for day in new_day_arrivals], self.days.schema
                ),
                load_id,
            )
