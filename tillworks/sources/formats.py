"""Readers and writers for the table file formats, including a CSV dialect that round-trips every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType, TimestampNTZType

from tillworks.sizes import fits_one_task, target_task_count
from tillworks.sources.schemas import get_columns_of_type

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Values may contain line breaks and multiline CSV is not splittable, so cap the records per file instead.
_CSV_WRITE_OPTIONS = {**_CSV_OPTIONS, "lineSep": "\n", "maxRecordsPerFile": 1_000_000}
# An empty field is always null. A sentinel nullValue prevents a quoted "" from also being read as null.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "\uffff",
}


def create_reader(
    spark: SparkSession,
    file_format: str,
    schema: StructType | None,
    *,
    multi_line: bool = False,
) -> DataFrameReader:
    """Create a reader for ``file_format``. CSV headers must match ``schema``, and malformed values fail the read.

    With ``multi_line``, CSV values may contain line breaks, but each file is read by a single task.
    """
    options = (
        {**_CSV_READ_OPTIONS, "multiLine": multi_line} if file_format == "csv" else {}
    )
    reader = spark.read.format(file_format).options(**options)
    return reader if schema is None else reader.schema(schema)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from ``df``, raising ``TypeError`` unless the types match exactly."""
    df = df.select(*schema.names)
    if df.schema.simpleString() != schema.simpleString():
        raise TypeError(
            f"Expected {schema.simpleString()}, not {df.schema.simpleString()}"
        )
    return df


def create_writer(
    df: DataFrame, file_format: str, partition_by: str | None = None
) -> DataFrameWriter:
    """Create a writer for ``file_format``. CSV timestamps and booleans use the format the order file loader expects."""
    if partition_by is not None:
        return create_writer(
            _repartition_for_write(df, partition_by), file_format
        ).partitionBy(partition_by)
    if file_format != "csv":
        return df.write.format(file_format)
    timestamp_columns = {
        name: F.col(name).cast("string")
        for name in get_columns_of_type(df.schema, TimestampNTZType)
    }
    boolean_columns = {
        name: F.when(F.col(name), "True").when(~F.col(name), "False")
        for name in get_columns_of_type(df.schema, BooleanType)
    }
    return (
        df.withColumns({**timestamp_columns, **boolean_columns})
        .write.format("csv")
        .options(**_CSV_WRITE_OPTIONS)
    )


def _repartition_for_write(df: DataFrame, partition_by: str) -> DataFrame:
    """Repartition by ``partition_by`` to minimize the number of files per output partition.

    Rebalancing splits skewed partitions across tasks. Small tables are repartitioned explicitly, since
    file creation dominates their write time and rebalancing would leave it all to a single task.
    """
    if fits_one_task(df):
        return df.repartition(target_task_count(df), partition_by)
    return df.hint("rebalance", partition_by)
