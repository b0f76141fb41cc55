"""Insert and merge new rows into a versioned table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.bloom import apply_bloom_filter
from tillworks.operators.joins import anti_join
from tillworks.sources.stored import Table
from tillworks.workspace import materialize


def insert_missing(
    table: Table, df: DataFrame, keys: Sequence[str], label: str | None = None
) -> Table:
    """Append rows whose ``keys`` are not in the table, leaving existing rows unchanged. ``df`` must be unique by ``keys``."""
    return table.append(
        anti_join(df, table.read(), keys) if table.exists() else df, label
    )


def find_skipped_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``insert_missing`` would skip, with ``differs_in`` listing the columns that differ.

    ``df`` must be unique by ``keys``, and rows of ``existing_df`` that share a key must be exact
    duplicates. A Bloom filter limits the shuffle to existing rows that may match.
    """
    value_columns = [name for name in existing_df.columns if name not in keys]
    candidates_df = (
        apply_bloom_filter(existing_df, df, keys)
        .distinct()
        .select(*keys, F.struct(*value_columns).alias("_stored"))
    )
    diff_exprs = [
        F.when(~F.col(name).eqNullSafe(F.col("_stored")[name]), name)
        for name in value_columns
    ]
    return df.join(candidates_df, list(keys)).select(
        *df.columns, F.array_compact(F.array(*diff_exprs)).alias("differs_in")
    )


def read_affected_partitions(table: Table, df: DataFrame) -> DataFrame:
    """Read only the table partitions that occur in ``df``.

    Partitions fragmented by many small writes are compacted first, so only the table's writer should call this.
    """
    partition_expr = (
        F.col(table.partition_by)
        if table.partition_value is None
        else table.partition_value
    )
    affected_partitions = [
        value for (value,) in df.select(partition_expr).distinct().collect()
    ]
    return table.compact_partitions(affected_partitions).read_partitions(
        affected_partitions
    )


def merge_aggregates(
    table: Table,
    changes: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    label: str,
) -> Table:
    """Merge ``changes`` into a partitioned summary table, once per ``label``.

    ``measures`` maps each measure to its aggregate function; all other columns form the grouping key.
    Only the affected partitions are read and written.
    """
    if table.has(label):
        return table
    if not table.exists():
        return table.replace(changes, label)
    changes = materialize(changes)
    table.schema = table.schema or changes.schema
    merged_df = (
        read_affected_partitions(table, changes)
        .unionByName(changes)
        .groupBy(*[name for name in changes.columns if name not in measures])
        .agg(
            *[
                agg_func(name).cast(changes.schema[name].dataType).alias(name)
                for name, agg_func in measures.items()
            ]
        )
    )
    return table.replace_partitions(merged_df, label)
