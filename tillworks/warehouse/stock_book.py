"""Versioned stock for all products, updated incrementally for only the products sold in each order load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators import shelves
from tillworks.operators.groups import last_per_key
from tillworks.sources.schemas import INT, extend_schema
from tillworks.sources.stored import MAX_PARTS, Table

REVISED_STOCK_SCHEMA = extend_schema(shelves.STOCK_SCHEMA, revision=INT)


class StockTable:
    """Stock totals and lots in a ``table`` with ``REVISED_STOCK_SCHEMA``. Each product's highest ``revision`` is current."""

    def __init__(self, table: Table, products: DataFrame):
        self.table, self.products = table, products

    def current(self) -> DataFrame:
        """Return each product's current totals and lots."""
        return self._latest(self.table.read())

    def before(self, label: str) -> DataFrame:
        """Return each product's totals and lots as of just before the ``advance`` with this label."""
        return last_per_key(
            self.table.read(before=label), ["product_id"], ["revision"]
        ).drop("revision")

    def revised(self, label: str) -> DataFrame:
        """Return the stock rows written by the ``advance`` with this label. Other products were unchanged."""
        return self.table.written(label).drop("revision")

    def replace(self, stock: DataFrame, label: str) -> None:
        """Overwrite the table with ``stock``, unless a write with this label is already committed."""
        self.table.replace(stock.withColumn("revision", F.lit(0)), label)

    def advance(
        self,
        lines: DataFrame,
        deliveries: DataFrame,
        restock_events: Sequence[shelves.RestockEvent],
        label: str,
        min_partitions: int = 1,
    ) -> None:
        """Apply ``lines`` and the restocks they triggered to the stock, once per label."""
        revision = self.table.parts()
        # A restock affects all products. Other loads append revisions for the products sold until compaction is due.
        if restock_events or not 0 < revision < MAX_PARTS:
            self.replace(
                shelves.advance(
                    self.current(),
                    self.products,
                    lines,
                    deliveries,
                    restock_events,
                    min_partitions,
                ),
                label,
            )
        else:
            sold_product_ids = lines.select("product_id").distinct()
            stock = self.table.read().join(sold_product_ids, "product_id", "left_semi")
            products = self.products.join(sold_product_ids, "product_id", "left_semi")
            updated_stock = shelves.advance(
                self._latest(stock),
                products,
                lines,
                deliveries,
                restock_events,
                min_partitions,
            )
            self.table.append(
                updated_stock.withColumn("revision", F.lit(revision)), label
            )

    def _latest(self, stock: DataFrame) -> DataFrame:
        return (
            last_per_key(stock, ["product_id"], ["revision"])
            if self.table.parts() > 1
            else stock
        ).drop("revision")
