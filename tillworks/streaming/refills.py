"""Streaming supplier refill requests, each triggered by the order line that takes a product below its threshold.

A product's stock and refills are derived from its cumulative units ordered, a streaming aggregate kept
in the state store. Partial aggregation reduces even a hot product to one row per task before the state
update, and a micro-batch loads and saves only the totals of the products it sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillworks.functions.amounts import null_to_zero
from tillworks.operators import reordering
from tillworks.operators.joins import lookup_join, prefilter_by_keys
from tillworks.sizes import target_file_count
from tillworks.sources.schemas import INT, LONG, STRING, TIMESTAMP_NTZ, make_schema
from tillworks.streaming.base import FileSinkJob, MicroBatchJob
from tillworks.streaming.once import deduplicate_stream
from tillworks.workspace import stage


def _repartition_for_write(df: DataFrame, key: str, like: DataFrame) -> DataFrame:
    """Repartition ``df`` to limit the file count. Coalescing would reduce parallelism in upstream sorts and joins."""
    return df.repartition(target_file_count(like), key)


class DemandFeed(FileSinkJob):
    """Emits deduplicated lines with a product and a positive quantity. For ``remember``, see ``once.deduplicate_stream``."""

    output = make_schema(
        line_order_id=STRING,
        product_id=STRING,
        order_datetime=TIMESTAMP_NTZ,
        quantity=INT,
    )

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        remember: str | None = None,
    ):
        super().__init__(spark, landing_dir, folder)
        self.remember = remember

    def plan(self, stream: DataFrame) -> DataFrame:
        demand_lines = stream.filter(
            (F.col("quantity") > 0) & F.col("product_id").isNotNull()
        )
        return deduplicate_stream(
            demand_lines.select(*self.output.names),
            ["line_order_id"],
            remember=self.remember,
        )


class RefillTrigger(MicroBatchJob):
    """Runs ``reordering.generate_refill_requests`` on a stream, emitting each request exactly once.

    Micro-batches are processed in arrival order, and the lines within each by timestamp and ID. A late
    line is deducted from the stock on hand when it arrives, so requests are never retracted.

    The ``terms``, from ``reordering.build_refill_terms``, are persisted on the first start and then fixed,
    because changing them would reinterpret the existing totals. ``catch_up`` runs ``feed`` and then this job.
    To run them continuously, call ``start`` on both, in that order.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        folder: str,
        terms: DataFrame,
        remember: str | None = None,
    ):
        super().__init__(spark, landing_dir, folder)
        self.feed = DemandFeed(spark, landing_dir, f"{folder}/feed", remember)
        self.first_terms, self.terms = terms, self.table("terms", terms.schema)
        self.requests = self.table("requests", reordering.REQUESTS_SCHEMA)

    def source(self) -> DataFrame:
        return self.spark.readStream.schema(self.feed.output).parquet(
            self.feed.output_dir
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        """Union the updated running totals of the products sold in a micro-batch with its order lines."""
        running_totals = stream.groupBy("product_id").agg(
            F.sum("quantity").alias("ordered")
        )
        return running_totals.unionByName(stream, allowMissingColumns=True)

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return super().sink(df).outputMode("update")

    def start(self, **trigger) -> StreamingQuery:
        self.terms.replace(
            _repartition_for_write(
                self.first_terms, "product_id", like=self.first_terms
            ),
            "first",
        )
        return super().start(**trigger)

    def catch_up(self) -> StreamingQuery:
        self.feed.catch_up()
        return super().catch_up()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        staged = stage(batch_df)
        demand = staged.groupBy("product_id").agg(
            F.max("ordered").alias("ordered"), F.sum("quantity").alias("units")
        )
        demand = stage(_repartition_for_write(demand, "product_id", like=staged))
        terms = prefilter_by_keys(self.terms.read(), demand, ["product_id"]).join(
            demand, "product_id"
        )
        terms = terms.withColumn(
            "supplied", reordering.stock_after(F.col("ordered") - F.col("units"))
        )
        # Only the lines of products that need a refill have to be sorted.
        low_stock = stage(
            _repartition_for_write(
                terms.filter(reordering.cumulative_refill_units(F.col("units")) > 0),
                "product_id",
                like=demand,
            )
        )
        if not low_stock.isEmpty():
            lines = staged.filter(F.col("quantity").isNotNull()).select(
                *self.feed.output.names
            )
            lines = lookup_join(
                lines, low_stock.select("product_id"), "product_id", "left_semi"
            )
            self.requests.append(
                _repartition_for_write(
                    reordering.generate_refill_requests(lines, low_stock),
                    "line_order_id",
                    like=staged,
                ),
                label,
            )

    def stock(self) -> DataFrame:
        """Return each product's ``threshold`` and its units ``ordered``, ``refilled`` and ``on_hand``, based on state."""
        running_totals = self.stored_state(make_schema(product_id=STRING, ordered=LONG))
        units_ordered = null_to_zero("ordered")
        terms_with_totals = self.terms.read(default=self.first_terms).join(
            running_totals, "product_id", "left"
        )
        return terms_with_totals.select(
            "product_id",
            "threshold",
            units_ordered.alias("ordered"),
            reordering.cumulative_refill_units(units_ordered).alias("refilled"),
            reordering.stock_after(units_ordered).alias("on_hand"),
        )
