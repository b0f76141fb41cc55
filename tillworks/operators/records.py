"""Parse raw CSV lines from the landing zone into typed records, tagging invalid ones with a rejection reason."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.amounts import integer_divide
from tillworks.functions.fields import parse_field, split_fields
from tillworks.operators.audits import any_of
from tillworks.operators.groups import first_per_key, last_per_key
from tillworks.operators.joins import flag_orphans, lookup_join, ensure_size_estimate
from tillworks.operators.ordering import with_row_number
from tillworks.sources.constraints import SOURCE_CONSTRAINTS, TableConstraints
from tillworks.sources.schemas import (
    ORDER_LINES_SCHEMA,
    PRICE_RULES_SCHEMA,
    SHOPPERS_SCHEMA,
)

LINE_POSITION_COLUMNS = ["file_name", "line_no"]
DUPLICATE = "duplicate_key"
UNKNOWN_PRODUCT = "unknown_product"


class FileSpec(NamedTuple):
    """Schema and validation rules for the files in one landing zone ``folder``."""

    folder: str
    schema: StructType
    rules: TableConstraints


ORDER_FILES = FileSpec("orders", ORDER_LINES_SCHEMA, SOURCE_CONSTRAINTS["order_lines"])
CUSTOMER_FILES = FileSpec(
    "customers",
    SHOPPERS_SCHEMA,
    TableConstraints(key="customer_id", required=("customer_id",)),
)
MARKUP_FILES = FileSpec(
    "markup",
    PRICE_RULES_SCHEMA,
    TableConstraints(
        key="product_id",
        required=("product_id",),
        links={"product_id": "products"},
        parent="product_id",
    ),
)


def filter_landing_lines(landing_lines: DataFrame, spec: FileSpec) -> DataFrame:
    """Return all lines, including headers, from the files in ``spec.folder``."""
    return landing_lines.filter(F.col("file_name").startswith(f"{spec.folder}/"))


def parse_records(
    landing_lines: DataFrame, spec: FileSpec, products: DataFrame | None = None
) -> DataFrame:
    """Parse each data line into typed columns, source position, raw text and a rejection ``reason`` (null if valid).

    Column positions come from each file's header. Unknown columns are ignored; missing columns
    and empty fields become null. ``products`` is required for files with a foreign key to products.
    """
    column_names = spec.schema.names
    rules = spec.rules
    lines = filter_landing_lines(landing_lines, spec).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name",
        F.array_size("fields").alias("field_count"),
        F.array(
            *[F.array_position("fields", name).cast("int") - 1 for name in column_names]
        ).alias("positions"),
    )

    def get_raw_field(index: int) -> Column:
        return F.nullif(F.get("fields", F.col("positions")[index]), F.lit(""))

    raw_records = lookup_join(
        lines.filter(F.col("line_no") > 1), ensure_size_estimate(headers), "file_name"
    ).select(
        *LINE_POSITION_COLUMNS,
        "line_text",
        F.coalesce(F.array_size("fields") == F.col("field_count"), F.lit(False)).alias(
            "complete"
        ),
        *[
            get_raw_field(index).alias(f"{name}_text")
            for index, name in enumerate(column_names)
        ],
    )
    typed_records = raw_records.withColumns(
        {c.name: parse_field(F.col(f"{c.name}_text"), c.dataType) for c in spec.schema}
    )
    reason = (
        F.when(~F.col("complete"), "field_count")
        .when(
            any_of(F.col(f"{name}_text").isNull() for name in rules.required),
            "missing_value",
        )
        .when(
            any_of(
                F.col(f"{name}_text").isNotNull() & F.col(name).isNull()
                for name in column_names
            ),
            "bad_value",
        )
        .when(
            any_of(
                F.length(name) > max_length for name, max_length in rules.widths.items()
            ),
            "too_long",
        )
    )
    if rules.parent_table == "products":
        typed_records = flag_orphans(typed_records, products, rules.parent)
        reason = reason.when(F.col("orphan"), UNKNOWN_PRODUCT)
    return typed_records.select(
        *column_names, *LINE_POSITION_COLUMNS, "line_text", reason.alias("reason")
    )


def _filter_valid(records: DataFrame) -> DataFrame:
    return records.filter(F.col("reason").isNull()).drop("line_text", "reason")


def get_first_valid_records(records: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the first valid record per key, ordered by file name and line number."""
    return first_per_key(
        _filter_valid(records), [spec.rules.key], LINE_POSITION_COLUMNS
    )


def get_latest_valid_records(records: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the latest valid record per key, ordered by file name and line number."""
    return last_per_key(_filter_valid(records), [spec.rules.key], LINE_POSITION_COLUMNS)


def invalid(records: DataFrame) -> DataFrame:
    """Return the source position, rejection reason and raw text of records that fail validation."""
    return records.filter(F.col("reason").isNotNull()).select(
        *LINE_POSITION_COLUMNS, "reason", "line_text"
    )


def refused(records: DataFrame, loaded: DataFrame, spec: FileSpec) -> DataFrame:
    """Return the source position, rejection reason and raw text of records missing from ``loaded``.

    Valid records that were not loaded are reported as duplicates. A file may be redelivered with
    different content, so a record counts as loaded only if a row matches both its key and position,
    and it has no validation error other than an unknown product.
    """
    is_well_formed = F.col("reason").isNull() | (F.col("reason") == UNKNOWN_PRODUCT)
    keyed_records = records.withColumn(
        spec.rules.key, F.when(is_well_formed, F.col(spec.rules.key))
    )
    return keyed_records.join(
        loaded, [*LINE_POSITION_COLUMNS, spec.rules.key], "left_anti"
    ).select(
        *LINE_POSITION_COLUMNS,
        F.coalesce("reason", F.lit(DUPLICATE)).alias("reason"),
        "line_text",
    )


def assign_batch_numbers(records: DataFrame, batch_size: int) -> DataFrame:
    """Add a 1-based ``batch_no`` that splits each file's records into batches in line order."""
    numbered = with_row_number(
        records, "position", order_by=["line_no"], within=["file_name"]
    )
    batch_no = integer_divide(F.col("position") - 1, batch_size) + 1
    return numbered.select(*records.columns, batch_no.alias("batch_no"))


def find_first_errors(batches: DataFrame, spec: FileSpec) -> DataFrame:
    """Return each file's ``first_bad_line`` and ``failed_batch``. Duplicate keys within a file count as errors."""
    first_valid_lines = (
        _filter_valid(batches)
        .groupBy("file_name", spec.rules.key)
        .agg(F.min("line_no").alias("line_no"))
    )
    return (
        batches.join(first_valid_lines, LINE_POSITION_COLUMNS, "left_anti")
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("first_bad_line"),
            F.min("batch_no").alias("failed_batch"),
        )
    )
