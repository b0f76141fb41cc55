"""Data quality checks of source tables against warehouse constraints: audit reports and row validation for loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

from tillworks.functions.labels import map_label, explode_sections
from tillworks.operators.joins import flag_orphans, lookup_join, union_all
from tillworks.operators.profiling import COLUMN_KEY, aggregate_per_column
from tillworks.sources.constraints import SOURCE_CONSTRAINTS, TableConstraints
from tillworks.sources.schemas import PRICE
from tillworks.workspace import stage


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions, F.lit(False))


def repeated_values(table: str, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find duplicate values in each of ``columns``, with their total and distinct row counts.

    Values are counted first so that full rows are compared only for the few duplicates.
    """
    join_keys = ["section", "label"]
    values = explode_sections({name: F.col(name) for name in columns})
    counts = (
        rows.select(values)
        .dropna()
        .groupBy(*join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    duplicates = stage(counts.filter(F.col("row_count") > 1))
    return (
        lookup_join(
            rows.select(values, F.struct(*rows.columns).alias("row")),
            duplicates,
            join_keys,
            "inner",
        )
        .groupBy(
            F.col("section").alias("column_name"),
            F.col("label").alias("key_value"),
            "row_count",
        )
        .agg(F.count_distinct("row").alias("distinct_rows"))
        .select(F.lit(table).alias("table_name"), "*")
    )


def find_foreign_key_violations(
    tables: Mapping[str, DataFrame],
    rules: Mapping[str, TableConstraints] = SOURCE_CONSTRAINTS,
) -> DataFrame:
    """Find foreign key values that are missing from their parent table. Rows are counted per value before the join."""

    def count_foreign_keys(table: str) -> DataFrame:
        foreign_keys = rules[table].links
        key_values = (
            tables[table]
            .select(explode_sections({name: F.col(name) for name in foreign_keys}))
            .dropna()
        )
        return (
            key_values.groupBy(
                F.col("section").alias("column_name"),
                F.col("label").alias("missing_value"),
            )
            .agg(F.count("*").alias("row_count"))
            .withColumns(
                {
                    "table_name": F.lit(table),
                    "parent": map_label("column_name", foreign_keys),
                }
            )
        )

    child_tables = [table for table in tables if rules[table].links]
    parent_keys = union_all(
        tables[parent].select(
            F.lit(parent).alias("parent"),
            F.col(rules[parent].key).alias("missing_value"),
        )
        for parent in sorted(
            {parent for table in child_tables for parent in rules[table].links.values()}
        )
    )
    orphans = union_all(map(count_foreign_keys, child_tables)).join(
        parent_keys, ["parent", "missing_value"], "left_anti"
    )
    return orphans.select(*COLUMN_KEY, "missing_value", "row_count")


def find_overlong_values(
    table: str, rows: DataFrame, rules: TableConstraints
) -> DataFrame:
    """Count the values that exceed each string column's maximum length, and report the lowest offending row key."""

    def build_aggregates(name: str) -> list[Column]:
        too_long = F.length(name) > rules.widths[name]
        return [
            F.lit(rules.widths[name]).alias("max_width"),
            F.count_if(too_long).alias("too_long"),
            F.min(F.when(too_long, F.col(rules.key))).alias("first_key"),
        ]

    return aggregate_per_column(table, rows, list(rules.widths), build_aggregates)


def _overflows(name: str, target_type: DataType) -> Column:
    return F.col(name).isNotNull() & F.col(name).try_cast(target_type).isNull()


def find_decimal_violations(
    table: str, rows: DataFrame, rules: TableConstraints
) -> DataFrame:
    """Find doubles that would be rounded or overflow when cast to their declared decimal type."""

    def check_column(name: str, target_type: DecimalType) -> Column:
        cast_value = F.col(name).try_cast(target_type)
        is_rounded = cast_value.cast("double") != F.col(name)
        problem = F.when(_overflows(name, target_type), "overflow").when(
            is_rounded, "rounded"
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            cast_value.cast(PRICE).alias("stored_value"),
            problem.alias("problem"),
        )

    check_results = F.inline(
        F.array(*[check_column(*column) for column in rules.decimals.items()])
    )
    checked = rows.select(
        F.lit(table).alias("table_name"),
        F.col(rules.key).alias("row_key"),
        check_results,
    )
    return checked.filter(F.col("problem").isNotNull())


def with_violation_reason(
    rows: DataFrame, rules: TableConstraints, parent_df: DataFrame | None = None
) -> DataFrame:
    """Add a ``reason`` column with the first constraint each row violates, or null. Duplicate keys aren't checked."""
    reason = (
        F.when(any_of(F.col(name).isNull() for name in rules.required), "missing_value")
        .when(
            any_of(F.length(name) > width for name, width in rules.widths.items()),
            "too_long",
        )
        .when(
            any_of(_overflows(*column) for column in rules.decimals.items()), "overflow"
        )
    )
    if parent_df is None:
        return rows.withColumn("reason", reason)
    reason = reason.when(F.col("orphan"), "unknown_parent")
    return flag_orphans(rows, parent_df, rules.parent).select(
        *rows.columns, reason.alias("reason")
    )
