"""Typed warehouse tables with enforced primary key, column length and foreign key constraints."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.functions.dates import order_date
from tillworks.operators.audits import with_violation_reason
from tillworks.operators.groups import (
    find_duplicate_key_hashes,
    deduplicate_mostly_unique,
)
from tillworks.operators.joins import (
    repartition_by_keys,
    lookup_join,
    ensure_size_estimate,
    union_all,
)
from tillworks.operators.profiling import row_counts
from tillworks.sources.constraints import (
    BUILT_CONSTRAINTS,
    BUILT_SOURCE_SCHEMAS,
    SOURCE_CONSTRAINTS,
    TableConstraints,
    get_warehouse_schema,
)
from tillworks.sources.jdbc import append_to_database
from tillworks.sources.schemas import (
    ORDER_LINES_BY_DATE_SCHEMA,
    SOURCE_TABLE_SCHEMAS,
    STRING,
    extend_schema,
)
from tillworks.sources.stored import Table
from tillworks.workspace import run_concurrently, stage

# Tables with this column are partitioned by it.
DATE_COLUMN = "order_date"


class WarehouseLayout(NamedTuple):
    """Warehouse tables grouped into load steps. Tables within a step are independent; their parents are in earlier steps."""

    steps: tuple[tuple[str, ...], ...]
    schemas: Mapping[str, StructType]
    rules: Mapping[str, TableConstraints]

    @property
    def names(self) -> tuple[str, ...]:
        """All table names in dependency order, parents first."""
        return tuple(name for step in self.steps for name in step)


SOURCE_LAYOUT = WarehouseLayout(
    (
        ("stores", "shoppers"),
        ("employees", "products"),
        ("vendor_offers", "restock_schedule"),
        ("order_lines",),
    ),
    {**SOURCE_TABLE_SCHEMAS, "order_lines": ORDER_LINES_BY_DATE_SCHEMA},
    SOURCE_CONSTRAINTS,
)
BUILT_LAYOUT = WarehouseLayout(
    (
        (
            "stores",
            "customers",
            "holiday_lookup",
            "holiday_dates",
            "discount_dates",
            "restock_dates",
        ),
        ("staffing", "assortment", "products"),
        ("vendor_prices", "markup_discount", "inventory_lookup"),
        ("orders",),
    ),
    BUILT_SOURCE_SCHEMAS,
    BUILT_CONSTRAINTS,
)
WAREHOUSE_TABLES = SOURCE_LAYOUT.names


def with_order_dates(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the source tables with the warehouse's date partition column added to the order lines."""
    return {
        **sources,
        "order_lines": sources["order_lines"].withColumn(DATE_COLUMN, order_date()),
    }


def get_partition_column(schema: StructType) -> str | None:
    """Return the partition column for a warehouse table with this schema, if any."""
    return DATE_COLUMN if DATE_COLUMN in schema.names else None


def validate_unique_keys(
    sources: Mapping[str, DataFrame], rules: Mapping[str, TableConstraints]
) -> None:
    """Raise a ``ValueError`` listing the tables with duplicate keys, if there are any."""
    keys_by_table = {
        name: [constraints.key, *constraints.key_with]
        for name, constraints in rules.items()
        if constraints.key and name in sources
    }
    key_dfs = {
        name: sources[name].select(*key_columns).dropna()
        for name, key_columns in keys_by_table.items()
    }
    duplicate_candidates = [
        find_duplicate_key_hashes(df, *df.columns).select(F.lit(name).alias("name"))
        for name, df in key_dfs.items()
    ]

    def has_duplicates(df: DataFrame) -> bool:
        return (
            not repartition_by_keys(df, *df.columns)
            .groupBy(*df.columns)
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    # Hashes can collide, so confirm duplicates against the actual keys.
    if invalid_tables := sorted(
        name
        for (name,) in union_all(duplicate_candidates).distinct().collect()
        if has_duplicates(key_dfs[name])
    ):
        raise ValueError(f"A key is repeated in {', '.join(invalid_tables)}")


class Warehouse:
    """The typed tables in ``folder``, each with a quarantine table for rejected rows."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: WarehouseLayout = SOURCE_LAYOUT
    ):
        self.spark, self.design = spark, layout
        self.tables, self.quarantines = {}, {}
        for name in layout.names:
            schema = layout.schemas[name]
            warehouse_schema = get_warehouse_schema(schema, layout.rules[name])
            self.tables[name] = Table(
                spark,
                f"{folder}/{name}",
                warehouse_schema,
                partition_by=get_partition_column(schema),
            )
            self.quarantines[name] = Table(
                spark,
                f"{folder}/quarantine/{name}",
                extend_schema(schema, reason=STRING),
            )

    def load(self, sources: Mapping[str, DataFrame], load_id: str) -> DataFrame:
        """Overwrite every table from its source, parents first, so that rejections cascade to child rows.

        Tables last written by ``load_id`` are skipped, so a restart completes only the remaining
        work. Returns ``rows_read``, ``rows_loaded``, ``rows_rejected`` and ``rows_duplicate`` per table.
        """
        input_dfs = {}
        for step in self.design.steps:
            loads = {
                name: partial(self._load_table, name, sources[name], load_id)
                for name in step
            }
            input_dfs |= run_concurrently(self.spark, loads)
        counts = row_counts(
            rows_read=input_dfs,
            rows_loaded={name: table.read() for name, table in self.tables.items()},
            rows_rejected={
                name: table.read() for name, table in self.quarantines.items()
            },
        )
        return counts.withColumn(
            "rows_duplicate",
            F.col("rows_read") - F.col("rows_loaded") - F.col("rows_rejected"),
        )

    def _load_table(self, name: str, df: DataFrame, load_id: str) -> DataFrame:
        """Validate and load one table, reading its source once. Return the source rows in a form that is cheap to count."""
        rules = self.design.rules[name]
        table = self.tables[name]
        if table.is_at(load_id) and self.quarantines[name].is_at(load_id):
            return df
        parent_df = self.tables[rules.parent_table].read() if rules.parent else None
        checked_df = stage(with_violation_reason(df, rules, parent_df))
        valid_df = checked_df.filter(F.col("reason").isNull()).withColumns(
            {
                column: F.col(column).try_cast(decimal_type)
                for column, decimal_type in rules.decimals.items()
            }
        )
        key_columns = (rules.key, *rules.key_with)
        deduplicated_df = (
            deduplicate_mostly_unique(valid_df, *key_columns) if rules.key else valid_df
        )
        writes = {
            "accepted": partial(table.reset, deduplicated_df, load_id),
            "refused": partial(
                self.quarantines[name].reset,
                checked_df.filter(F.col("reason").isNotNull()),
                load_id,
            ),
        }
        run_concurrently(self.spark, writes)
        return checked_df

    def publish(
        self,
        url: str,
        properties: Mapping[str, str] | None = None,
        batch_size: int = 50_000,
    ) -> None:
        """Insert each table over JDBC into an empty database table of the same name, parents first."""
        for name, table in self.tables.items():
            df = (
                table.read().drop(DATE_COLUMN)
                if name == "order_lines"
                else table.read()
            )
            append_to_database(df, url, name, properties, batch_size=batch_size)


def get_dependent_tables(root_table: str) -> list[list[str]]:
    """Return ``root_table`` and its descendants, grouped by dependency level."""
    levels = [[root_table]]
    while children := [
        name
        for name, rules in SOURCE_CONSTRAINTS.items()
        if rules.parent_table in levels[-1]
    ]:
        levels.append(children)
    return levels


def delete_with_dependents(
    sources: Mapping[str, DataFrame],
    targets: Mapping[str, Table],
    root_table: str,
    condition: Column,
) -> None:
    """Write ``sources`` to ``targets``, cascade-deleting the ``root_table`` rows that match ``condition``.

    Child tables are written before their parents, so parent rows still exist after a failure and a
    rerun on the partially updated tables finds the same rows to delete.
    """
    levels = get_dependent_tables(root_table)
    keys_to_delete = {
        root_table: ensure_size_estimate(
            sources[root_table]
            .filter(condition)
            .select(SOURCE_CONSTRAINTS[root_table].key)
        )
    }
    retained_dfs = {
        root_table: sources[root_table].filter(~F.coalesce(condition, F.lit(False)))
    }
    for name in (name for level in levels[1:] for name in level):
        df = sources[name]
        rules = SOURCE_CONSTRAINTS[name]
        parent_keys_to_delete = keys_to_delete[rules.parent_table].toDF(rules.parent)
        retained_dfs[name] = lookup_join(
            df, parent_keys_to_delete, rules.parent, "left_anti"
        ).select(*df.columns)
        if len(get_dependent_tables(name)) > 1:
            keys_to_delete[name] = ensure_size_estimate(
                lookup_join(
                    df, parent_keys_to_delete, rules.parent, "left_semi"
                ).select(rules.key)
            )
    for level in reversed(levels):
        writes = {
            name: partial(targets[name].replace, retained_dfs[name]) for name in level
        }
        run_concurrently(sources[root_table].sparkSession, writes)
