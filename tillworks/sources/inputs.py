"""Read source tables using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources import folders, formats
from tillworks.sources.schemas import SOURCE_TABLE_SCHEMAS

SOURCE_FORMATS = ("parquet", "csv")
# Session config key for a comma-separated list of CSV tables whose values may contain line breaks.
MULTI_LINE_SETTING = "spark.tillworks.multiLineTables"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the source table exists in ``data_dir``."""
    return any(
        folders.exists(spark, f"{data_dir}/{name}.{file_format}")
        for file_format in SOURCE_FORMATS
    )


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a source table's file or directory path, preferring ``<name>.parquet`` over ``<name>.csv``."""
    for file_format in SOURCE_FORMATS:
        path = f"{data_dir}/{name}.{file_format}"
        if folders.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding the extra scan needed for schema inference.

    Large CSV files are split across tasks unless the table is listed in ``MULTI_LINE_SETTING``.
    """
    path = resolve_table_path(spark, data_dir, name)
    multi_line = name in spark.conf.get(MULTI_LINE_SETTING, "").split(",")
    return formats.create_reader(
        spark,
        path.rpartition(".")[2],
        SOURCE_TABLE_SCHEMAS[name],
        multi_line=multi_line,
    ).load(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple source tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple source tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def create_parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small parameter DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
