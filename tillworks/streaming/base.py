"""Base classes for streaming jobs: directory layout, checkpointing, state access and query startup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.session import borrowed_settings
from tillworks.sources import folders, formats
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import ORDER_LINES_SCHEMA
from tillworks.sources.stored import Table
from tillworks.workspace import short_lived_stages

# RocksDB keeps state on executor disks instead of the heap, and changelog checkpointing persists only
# each batch's changes. Values already set on the session take precedence.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    _CHANGELOG_CHECKPOINTING_KEY: "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}
# Spark compacts the changelog into a snapshot only while a query is running. Short-lived queries checkpoint
# the new RocksDB files instead; otherwise every later run would have to reinsert all keys on startup.
CATCH_UP_SETTINGS = {_CHANGELOG_CHECKPOINTING_KEY: "false"}
# Tracking the state row count costs an extra key lookup on every write.
NO_STATE_ROW_COUNT_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}
RECENT_WINDOW = timedelta(days=1)

_BATCH_LABEL_PREFIX = "batch_"


class BaseStream(ABC):
    """Base class for jobs that stream from ``landing_dir`` and store their output and checkpoint in ``job_dir``."""

    schema = ORDER_LINES_SCHEMA
    state_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, landing_dir: str, job_dir: str):
        self.spark = spark
        self.landing_dir = landing_dir
        self.folder = job_dir
        self.checkpoint_dir = f"{job_dir}/checkpoint"

    def source(self) -> DataFrame:
        """Return the input stream, by default order lines in Parquet. Override to use another source."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(recursiveFileLookup=True)
            .parquet(self.landing_dir)
        )

    def recent_rows(self) -> DataFrame:
        """Batch-read recently landed files. Joins use this to detect hot keys, since a stream can't be sampled."""
        if not folders.exists(self.spark, self.landing_dir):
            return create_parameter_table(self.spark, [], self.schema)
        modified_after = f"{datetime.now(UTC) - RECENT_WINDOW:%Y-%m-%dT%H:%M:%S}"
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, timeZone="UTC"
        )
        return reader.parquet(self.landing_dir, modifiedAfter=modified_after)

    def plan(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. The state keys can't change once the query has run."""
        return stream

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the output of ``plan``."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job. ``trigger`` takes Spark's trigger options, such as ``processingTime="1 minute"``."""
        writer = self.sink(self.plan(self.source())).option(
            "checkpointLocation", self.checkpoint_dir
        )
        defaults = {
            **STATE_STORE_SETTINGS,
            **(CATCH_UP_SETTINGS if trigger.get("availableNow") else {}),
            **self.state_settings,
        }
        settings = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        with borrowed_settings(self.spark, settings):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> StreamingQuery:
        """Process all data since the last run, then stop. Return the terminated query for its progress metrics."""
        query = self.start(availableNow=True)
        query.awaitTermination()
        return query

    def stored_state(self, schema: StructType) -> DataFrame:
        """Read the query's only state store as of the last committed batch. ``schema`` lists keys, then values."""
        if not any(
            name.isdigit()
            for name in folders.list_names(self.spark, f"{self.checkpoint_dir}/commits")
        ):
            return create_parameter_table(self.spark, [], schema)
        state = self.spark.read.format("statestore").load(self.checkpoint_dir)
        value_columns = (
            "value.groupState.*"
            if "groupState" in state.schema["value"].dataType.names
            else "value.*"
        )
        return state.select("key.*", value_columns).toDF(*schema.names)


class FileSinkJob(BaseStream):
    """An append-only job that uses Spark's file sink for exactly-once output.

    The sink logs committed files in ``_spark_metadata``. Spark's batch and streaming readers of
    ``output_dir`` follow that log, so they never see partial output from an interrupted batch.
    """

    output: StructType
    partition_by: tuple[str, ...] = ()

    @property
    def output_dir(self) -> str:
        """The file sink's output directory."""
        return f"{self.folder}/output"

    def sink(self, df: DataFrame) -> DataStreamWriter:
        writer = (
            formats.conform_to_schema(df, self.output)
            .writeStream.format("parquet")
            .option("path", self.output_dir)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def read(self) -> DataFrame:
        """Read the output of all committed batches."""
        if not folders.exists(self.spark, self.output_dir):
            return create_parameter_table(self.spark, [], self.output)
        return (
            formats.create_reader(self.spark, "parquet", self.output)
            .load(self.output_dir)
            .select(*self.output.names)
        )


class MicroBatchJob(BaseStream):
    """A job that applies each micro-batch to versioned tables using ``foreachBatch``."""

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return one of the job's tables. The instance caches its listing across batches, so it must be the only writer."""
        return Table(
            self.spark,
            f"{self.folder}/{name}",
            schema,
            partition_by=partition_by,
            sole_writer=True,
        )

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process one micro-batch. Implementations must be idempotent, even after a partial failure.

        In a stateful query, ``batch_df`` must be fully evaluated exactly once, because evaluation updates the state.
        """

    def sink(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.foreachBatch(self._process)

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_stages():
            self.apply(batch_df, f"{_BATCH_LABEL_PREFIX}{batch_id}")


def parse_batch_id(label: str) -> int:
    """Extract Spark's micro-batch ID from a write label."""
    return int(label.removeprefix(_BATCH_LABEL_PREFIX))
