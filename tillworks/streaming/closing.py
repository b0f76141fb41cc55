"""Finalize sales totals per restock period using event-time windows and a watermark.

The watermark is the latest sale time seen so far minus ``watermark_delay``. A period's running totals
stay in the state store until the watermark passes its end. They are then written once and never
updated, so buyers can base orders on them and the state holds only open periods.

Spark drops rows that arrive after their window has closed. This job routes them to a side table,
so closed periods, open periods and late lines always add up to total sales.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.amounts import sum_units
from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.operators.joins import repartition_by_keys, lookup_join
from tillworks.operators.restocking import period_start, get_restock_periods
from tillworks.sources.schemas import (
    TIMESTAMP_LTZ,
    INT,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    extend_schema,
    make_schema,
)
from tillworks.streaming.base import MicroBatchJob, parse_batch_id
from tillworks.streaming.sales import FIRST_OPENING_TIME
from tillworks.workspace import stage

WATERMARK_DELAY = "1 day"

_PERIOD_SCHEMA = make_schema(
    product_id=STRING, period_start=TIMESTAMP_NTZ, period_days=INT
)
PERIOD_SALES_SCHEMA = extend_schema(_PERIOD_SCHEMA, lines=LONG, total_sold=LONG)
LATE_LINES_SCHEMA = extend_schema(
    _PERIOD_SCHEMA, line_order_id=STRING, order_datetime=TIMESTAMP_NTZ, quantity=INT
)
_STATE_SCHEMA = extend_schema(
    _PERIOD_SCHEMA, period_end=TIMESTAMP_LTZ, lines=LONG, total_sold=LONG
)


def _event_time(local_time: Column) -> Column:
    """Interpret store-local time as UTC. Watermarks need an instant, and a cast would use the session time zone."""
    return F.timestamp_micros(
        F.timestamp_diff(
            "microsecond", timestamp_ntz_literal(datetime(1970, 1, 1)), local_time
        )
    )


class PeriodFinalizer(MicroBatchJob):
    """Writes each product's sales for a restock period once, when the watermark passes the period's end.

    All order lines for products with a shelf life are counted, including duplicates. A future-dated
    line counts towards its own period but can't advance the watermark past the current time, so
    clock skew on one till can't close future periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        job_dir: str,
        products: DataFrame,
        watermark_delay: str = WATERMARK_DELAY,
        anchor: datetime = FIRST_OPENING_TIME,
    ):
        super().__init__(spark, landing_dir, job_dir)
        self.products = products
        self.delay = watermark_delay
        self.anchor = anchor
        self.closed = self.table("closed_periods", PERIOD_SALES_SCHEMA)
        self.late = self.table("late_lines", LATE_LINES_SCHEMA)

    def plan(self, stream: DataFrame) -> DataFrame:
        """Union finalized period totals with all order lines, which ``apply`` filters for late arrivals."""
        sales = stream.select(
            "line_order_id", "product_id", "order_datetime", "quantity"
        )
        lines = (
            lookup_join(
                sales,
                get_restock_periods(self.products),
                "product_id",
                "inner",
                keys_from=self.recent_rows(),
            )
            .withColumn("period_start", period_start(self.anchor))
            .withColumn(
                "period_end",
                _event_time(F.col("period_start") + F.make_dt_interval("period_days")),
            )
        )
        capped_event_time = F.least(
            _event_time(F.col("order_datetime")), F.current_timestamp()
        )
        watermarked_df = lines.withColumn("clock", capped_event_time).withWatermark(
            "clock", self.delay
        )
        # window() only supports a fixed duration, so copy the watermark metadata to period_end as window() would.
        windowed_df = watermarked_df.withMetadata(
            "period_end", watermarked_df.schema["clock"].metadata
        )
        period_totals = windowed_df.groupBy(*_PERIOD_SCHEMA.names, "period_end")
        period_totals = period_totals.agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("total_sold")
        )
        return period_totals.drop("period_end").unionByName(
            lines, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        is_period_total = F.col("lines").isNotNull()
        is_late = F.col("period_end") <= self._watermark_of(parse_batch_id(label) - 1)
        staged_df = stage(batch_df.filter(is_period_total | is_late))
        for table, output_df in (
            (self.closed, staged_df.filter(is_period_total)),
            (self.late, staged_df.filter(~is_period_total)),
        ):
            if not output_df.isEmpty():
                table.append(output_df, label)

    def _watermark_of(self, batch_id: int) -> Column:
        """Read a batch's watermark from the checkpoint offset log. Spark uses it to drop late rows in the next batch."""
        if batch_id < 0:
            return F.timestamp_millis(F.lit(0))
        _, metadata_row = self.spark.read.text(
            f"{self.checkpoint_dir}/offsets/{batch_id}"
        ).head(2)
        return F.timestamp_millis(
            F.lit(json.loads(metadata_row.value)["batchWatermarkMs"])
        )

    def open_periods(self) -> DataFrame:
        """Return the running totals for periods that are still open."""
        return self.stored_state(_STATE_SCHEMA).select(*PERIOD_SALES_SCHEMA.names)

    def reconciled(self) -> DataFrame:
        """Return the ``closed`` flag, on-time totals and late totals for every period with at least one order line."""
        late_totals = self.late.read().groupBy(*_PERIOD_SCHEMA.names)
        late_totals = late_totals.agg(
            F.count("*").alias("late_lines"), F.sum("quantity").alias("quantity")
        )
        combined_df = (
            self.closed.read()
            .unionByName(
                self.open_periods().withColumn("open", F.lit(True)),
                allowMissingColumns=True,
            )
            .unionByName(late_totals, allowMissingColumns=True)
        )
        # Each period has at most three rows here and takes far less space in Parquet than an order line.
        return (
            repartition_by_keys(combined_df, *_PERIOD_SCHEMA.names, growth=4)
            .groupBy(*_PERIOD_SCHEMA.names)
            .agg(
                (F.count("open") == 0).alias("closed"),
                *[
                    sum_units(name).alias(name)
                    for name in ("lines", "total_sold", "late_lines")
                ],
                sum_units("quantity").alias("late_sold"),
            )
        )
