"""Row numbers and running totals over groups of any size.

A window sorts each group in a single task, and an unpartitioned window sorts the whole table in one.
These operators range-partition the rows evenly by sort order, regardless of group size.
Each partition is summed independently, and only the subtotals are broadcast as offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.hot_keys import HotKeys
from tillworks.operators.joins import repartition_by_keys
from tillworks.workspace import materialize

# monotonically_increasing_id() stores the row index in this many low bits, with the partition ID above them.
_ROW_BITS = 33


def with_running_total(
    df: DataFrame,
    value: Column,
    name: str,
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with the running total of non-null ``value`` per group, including the current row.

    ``order_by`` must be unique within a group. Nulls in ``within`` compare equal. If ``hot`` lists all the
    hot keys of ``within``, only those groups are range-partitioned, which saves a shuffle for the others.
    """
    if hot is None or not hot.complete:
        return _range_partitioned_running_total(df, value, name, order_by, within)
    small_groups = repartition_by_keys(df.filter(~hot.test()), *within).withColumn(
        name, _cumulative_sum(value, order_by, within)
    )
    if not hot.hashes:
        return small_groups
    return small_groups.unionByName(
        _range_partitioned_running_total(
            df.filter(hot.test()), value, name, order_by, within
        )
    )


def _cumulative_sum(
    value: Column | str, order_by: Sequence[str], within: Sequence[str], up_to: int = 0
) -> Column:
    running_window = (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, up_to)
    )
    return F.sum(value).over(running_window)


def _range_partitioned_running_total(
    df: DataFrame,
    value: Column,
    name: str,
    order_by: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    # Range boundaries are sampled, so materialize to give both passes the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    join_key = F.struct("_range", *within).alias("_piece")
    offsets = (
        partitioned.groupBy("_range", *within)
        .agg(F.sum(value).alias("_total"))
        .select(
            join_key,
            _cumulative_sum("_total", ["_range"], within, up_to=-1).alias("_carried"),
        )
        .filter(F.col("_carried").isNotNull())
    )
    return (
        partitioned.repartitionById(
            max(partitioned.rdd.getNumPartitions(), 1), "_range"
        )
        .select(
            "*",
            join_key,
            _cumulative_sum(value, order_by, ["_range", *within]).alias("_so_far"),
        )
        # Only a partition's first group can start in an earlier one, so there is at most one offset per partition.
        .join(F.broadcast(offsets), "_piece", "left")
        .select(
            *df.columns,
            (F.col("_so_far") + F.coalesce("_carried", F.lit(0))).alias(name),
        )
    )


def with_row_number(
    df: DataFrame,
    name: str,
    *,
    order_by: Sequence[str],
    within: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add column ``name`` with consecutive 1-based row numbers, per group or across the whole table."""
    if within:
        return with_running_total(
            df, F.lit(1), name, order_by=order_by, within=within, hot=hot
        )

    # Without groups, a row's index in its sorted partition is available without a second shuffle for a window.
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        ordered.withColumn("_id", F.monotonically_increasing_id())
    )
    partitioned = partitioned.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    preceding_count = _cumulative_sum("count", ["_range"], ()) - F.col("count")
    # One row per shuffle partition.
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_before"))
    )
    row_number = F.col("_before") + F.col("_id") % 2**_ROW_BITS + 1
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, row_number.alias(name)
    )
