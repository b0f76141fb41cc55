"""Streaming sales jobs: trading days, order line pricing and sales per restock period."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import TRADING_YEAR, month_start, order_date
from tillworks.operators.pricing import apply_stacked_discounts
from tillworks.operators.restocking import period_sales
from tillworks.sources.schemas import (
    DATE,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    TOTAL,
    WIDE_PRICE,
    make_schema,
)
from tillworks.streaming.base import (
    NO_STATE_ROW_COUNT_SETTINGS,
    FileSinkJob,
    MicroBatchJob,
)
from tillworks.streaming.once import deduplicate_stream, deduplicate_skewed_keys
from tillworks.warehouse.merges import merge_aggregates

# Restock periods are anchored at the first opening time of the year.
FIRST_OPENING_TIME = datetime(TRADING_YEAR, 1, 1, 7)


class TradingDayTracker(FileSinkJob):
    """Records each trading day once, when its first order line arrives, regardless of lateness."""

    output = make_schema(trading_day=DATE)

    def plan(self, stream: DataFrame) -> DataFrame:
        return deduplicate_skewed_keys(
            stream.withColumn("trading_day", order_date()),
            ["trading_day"],
            spread_by="line_order_id",
        )


class LinePricer(FileSinkJob):
    """Deduplicates and prices order lines, adding together holiday, promotion and member discounts.

    Products, shoppers and the calendar use stream-static joins, with their data as of job start.
    ``remember`` sets how long line IDs are retained; see ``once.deduplicate_stream``.
    """

    output = make_schema(
        line_order_id=STRING,
        selling_price=WIDE_PRICE,
        applied_discount=WIDE_PRICE,
        discounted_price=TOTAL,
        order_date=DATE,
        month=DATE,
    )
    partition_by = ("month",)
    state_settings = NO_STATE_ROW_COUNT_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        products: DataFrame,
        shoppers: DataFrame,
        calendar_events: DataFrame,
        remember: str | None = None,
    ):
        super().__init__(spark, landing_dir, folder)
        self.static = (products, shoppers, calendar_events)
        self.remember = remember

    def plan(self, stream: DataFrame) -> DataFrame:
        lines = stream.select(
            "line_order_id", "order_datetime", "product_id", "customer_id"
        )
        lines = deduplicate_stream(lines, ["line_order_id"], remember=self.remember)
        priced_lines = apply_stacked_discounts(
            lines, *self.static, keys_from=self.recent_rows()
        )
        return priced_lines.withColumn("month", month_start(F.col("order_date")))


class PeriodSalesAggregator(MicroBatchJob):
    """Aggregates line counts and units by product and restock period. Late lines count in their event-time period."""

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        products: DataFrame,
        anchor: datetime = FIRST_OPENING_TIME,
    ):
        super().__init__(spark, landing_dir, folder)
        self.products, self.anchor = products, anchor
        schema = make_schema(
            product_id=STRING,
            period_start=TIMESTAMP_NTZ,
            period_days=INT,
            lines=LONG,
            total_sold=LONG,
            day=DATE,
        )
        self.sales = self.table("period_sales", schema, partition_by="day")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        updates = period_sales(batch_df, self.products, self.anchor)
        updates = updates.withColumn("day", F.col("period_start").cast("date"))
        merge_aggregates(
            self.sales, updates, {"lines": F.sum, "total_sold": F.sum}, label
        )
