"""The inventory and inventory log tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import restocking
from tillworks.operators.vendors import assign_random_offer
from tillworks.sources.schemas import (
    DATE,
    BOOLEAN,
    LONG,
    STOCK_BATCHES_SCHEMA,
    STRING,
    extend_schema,
    make_schema,
)
from tillworks.sources.stored import Table
from tillworks.warehouse.merges import insert_missing

INVENTORY_SCHEMA = extend_schema(STOCK_BATCHES_SCHEMA, is_new=BOOLEAN)
INVENTORY_LOG_SCHEMA = make_schema(
    product_id=STRING,
    log_date=DATE,
    reason=STRING,
    log_quantity=LONG,
    vendor_unique_id=STRING,
)


def append_to_log(
    log: Table, entries: DataFrame, vendor_offers: DataFrame | None
) -> Table:
    """Assign a vendor to each of the ``entries`` and append those whose product, date and reason are not yet logged."""
    return insert_missing(
        log, assign_random_offer(entries, vendor_offers), restocking.LOG_KEY
    )


class Stockroom:
    """An inventory in ``folder``, initialized from ``snapshot`` and updated one restock day at a time."""

    def __init__(self, spark: SparkSession, folder: str, snapshot: DataFrame):
        self.inventory = Table(spark, f"{folder}/inventory", INVENTORY_SCHEMA)
        self.log = Table(spark, f"{folder}/inventory_log", INVENTORY_LOG_SCHEMA)
        self.snapshot = snapshot

    def _before(self, day: date) -> DataFrame:
        return self.inventory.read(before=day.isoformat(), default=self.snapshot)

    def run_day(self, day: date, schedule: DataFrame, products: DataFrame) -> None:
        """Add the day's deliveries and drop empty and expired batches. A day that is already committed is skipped."""
        self.inventory.replace(
            restocking.apply_daily_restock(self._before(day), schedule, products, day),
            day.isoformat(),
        )

    def log_day(
        self,
        day: date,
        schedule: DataFrame,
        products: DataFrame,
        vendor_offers: DataFrame,
    ) -> None:
        """Log the day's deliveries and discards, whether or not ``run_day`` has applied them yet."""
        entries = restocking.build_daily_restock_log(
            self._before(day), schedule, products, day
        )
        append_to_log(self.log, entries, vendor_offers)
