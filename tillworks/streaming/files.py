"""Streaming ingestion of order files from the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.records import ORDER_FILES
from tillworks.sources.landing import assign_line_numbers, scan_text
from tillworks.streaming.base import MicroBatchJob
from tillworks.warehouse.files import OrderLoader


class OrderFileLoader(MicroBatchJob):
    """Ingests CSV files from ``landing_dir``/orders, deduplicating order lines and quarantining rejected records."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, job_dir: str, products: DataFrame
    ):
        super().__init__(spark, landing_dir, job_dir)
        self.products = products
        self.watched_dir = f"{landing_dir}/{ORDER_FILES.folder}"
        self.target = OrderLoader(spark, job_dir, sole_writer=True)

    def source(self) -> DataFrame:
        return scan_text(self.spark.readStream, self.watched_dir)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.target.load(
            assign_line_numbers(batch_df, self.landing_dir), self.products, label
        )
