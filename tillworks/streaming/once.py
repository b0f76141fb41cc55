"""Streaming deduplication by key. Seen keys are kept in the state store, so the output is never scanned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.dates import month_start, order_date
from tillworks.sources.schemas import DATE, ORDER_LINES_SCHEMA, extend_schema
from tillworks.streaming.base import NO_STATE_ROW_COUNT_SETTINGS, FileSinkJob

# Number of salt values per skewed key. Checkpointed state depends on it, so it must not change.
NUM_SHARDS = 1024


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], *, remember: str | None = None
) -> DataFrame:
    """Keep one row per value of ``keys``, including null, from the first micro-batch that contains it.

    Keys are retained indefinitely by default. To bound the state, set ``remember`` to a minimum retention
    period such as "30 days". Retention starts when a key is first read rather than at event time, so no row
    is dropped as late. A duplicate is emitted only if it arrives after its key has been evicted.
    """
    if remember is None:
        return stream.dropDuplicates(list(keys))
    watermarked = stream.withColumn("_read_at", F.current_timestamp()).withWatermark(
        "_read_at", remember
    )
    return watermarked.dropDuplicatesWithinWatermark(list(keys)).drop("_read_at")


def deduplicate_skewed_keys(
    stream: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Return the distinct values of skewed ``keys``, such as a date shared by every row in a micro-batch.

    Spark shuffles all rows for a key to one task to deduplicate them. To avoid that bottleneck, first salt
    by the high-cardinality column ``spread_by`` and deduplicate, so only one row per salt reaches that task.
    """
    salted = stream.select(
        *keys, F.pmod(F.xxhash64(spread_by), F.lit(NUM_SHARDS)).alias("_lane")
    )
    return deduplicate_stream(
        deduplicate_stream(salted, salted.columns).drop("_lane"), keys
    )


class OrderLineDeduplicator(FileSinkJob):
    """Writes deduplicated order lines, partitioned by month, for consumers that can't detect duplicates."""

    output = extend_schema(ORDER_LINES_SCHEMA, month=DATE)
    partition_by = ("month",)
    state_settings = NO_STATE_ROW_COUNT_SETTINGS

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
        lines = deduplicate_stream(stream, ["line_order_id"], remember=self.remember)
        return lines.withColumn("month", month_start(order_date()))
