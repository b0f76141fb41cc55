"""Read and write landing text files as rows of ``file_name``, ``line_no`` and ``line_text``.

A file's name is its path relative to the landing directory. Producers may split a large file into
part files under a ``file_name=<name>`` directory; the parts are concatenated in name order.

Stored lines may have gaps in their line numbers or characters that plain text lines can't represent.
Such files go under ``form=numbered``, where each line is a JSON object with its line number and text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillworks.operators.joins import lookup_join
from tillworks.sizes import target_task_count
from tillworks.sources import folders
from tillworks.sources.inputs import read_table, resolve_table_path
from tillworks.workspace import stage

LANDING_FOLDER = "landing"

_NUMBERED = "numbered"
# Line breaks and the byte-order mark, which would be stripped on read.
_UNSAFE_CHARS_PATTERN = "[\n\r\ufeff]"


def scan_text(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read all text files under ``folder``, tagging each line with its source ``path`` and ``block`` offset."""
    raw_df = reader.options(recursiveFileLookup=True, lineSep="\n").text(folder)
    return raw_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.rtrim("value", F.lit("\r")).alias("line_text"),
    )


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _file_name(spark: SparkSession, landing_dir: str) -> Column:
    absolute_path = F.regexp_replace("path", r"\A[^:/]+:(//[^/]*)?", "")
    relative_path = _percent_decode(
        F.substr(absolute_path, F.lit(len(folders.to_url_path(spark, landing_dir)) + 2))
    )
    partition_value = F.regexp_extract(relative_path, r"(?:\A|/)file_name=([^/]+)/", 1)
    return F.when(partition_value != "", _percent_decode(partition_value)).otherwise(
        relative_path
    )


def assign_line_numbers(scanned_df: DataFrame, landing_dir: str) -> DataFrame:
    """Assign a file name and per-file line number to each line from ``scan_text``.

    Large files are split across tasks. Each task numbers the lines in its own block, and those numbers
    are then offset by the total line count of the preceding blocks.
    """
    lines = stage(scanned_df.withColumn("read_no", F.monotonically_increasing_id()))
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("path", "block")
    )
    block_offsets = (
        lines.groupBy("path", "block")
        .agg(F.max("read_no").alias("last_read"), F.count("*").alias("lines"))
        .withColumn("file_name", _file_name(scanned_df.sparkSession, landing_dir))
        .select(
            "path",
            "block",
            "file_name",
            (cumulative_lines - F.col("last_read")).alias("shift"),
        )
    )
    plain_line = F.struct(
        (F.col("read_no") + F.col("shift")).alias("line_no"), "line_text"
    )
    is_numbered = F.col("path").contains(f"/form={_NUMBERED}/file_name=")
    line = F.when(
        is_numbered, F.from_json("line_text", "line_no long, line_text string")
    ).otherwise(plain_line)
    return (
        lines.join(stage(block_offsets), ["path", "block"])
        .withColumn("line", line)
        .select("file_name", "line.*")
    )


def get_landing_path(spark: SparkSession, data_dir: str, subdir: str) -> str:
    """Return the path that ``read_landing`` reads for the kind of file stored in ``subdir``."""
    landing_dir = f"{data_dir}/{LANDING_FOLDER}"
    if folders.exists(spark, landing_dir):
        return f"{landing_dir}/{subdir}"
    return resolve_table_path(spark, data_dir, "landing_lines")


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from ``data_dir``/landing if it exists, otherwise from the landing_lines table."""
    landing_dir = f"{data_dir}/{LANDING_FOLDER}"
    if folders.exists(spark, landing_dir):
        return assign_line_numbers(scan_text(spark.read, landing_dir), landing_dir)
    return read_table(spark, data_dir, "landing_lines")


def write_files(landing_lines: DataFrame, folder: str) -> None:
    """Write lines as text files to a new ``folder``, splitting large files into parts. The round trip is lossless."""
    is_contiguous = (F.min("line_no") == 1) & (F.max("line_no") == F.count("*"))
    is_plain = is_contiguous & ~F.bool_or(
        F.col("line_text").rlike(_UNSAFE_CHARS_PATTERN)
    )
    file_formats = stage(
        landing_lines.groupBy("file_name").agg(
            F.when(is_plain, "plain").otherwise(_NUMBERED).alias("form")
        )
    )
    text = F.when(
        F.col("form") == _NUMBERED, F.to_json(F.struct("line_no", "line_text"))
    ).otherwise(F.col("line_text"))
    sort_keys = ["form", "file_name", "line_no"]
    partitioned_df = lookup_join(
        landing_lines, file_formats, "file_name"
    ).repartitionByRange(target_task_count(landing_lines), *sort_keys)
    output_df = partitioned_df.sortWithinPartitions(*sort_keys).select(
        "form", "file_name", text
    )
    output_df.write.partitionBy("form", "file_name").text(folder)
