"""Per-group deduplication, row selection and shares. Groups are reduced before the shuffle to limit skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import repartition_by_keys, lookup_join
from tillworks.sizes import is_auto_broadcast_enabled
from tillworks.workspace import stage

# Maximum number of duplicate key hashes to broadcast (32 MB).
MAX_REPEATS = 1 << 22


def deduplicate_order_lines(
    order_lines: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select ``line_order_id`` and ``columns`` from the order lines and drop duplicate rows."""
    return repartition_by_keys(
        order_lines.select("line_order_id", *columns), "line_order_id"
    ).distinct()


def deduplicate_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark also applies the window limit pre-shuffle, faster than an aggregate."""
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return (
        rows.withColumn("_copy_no", row_number)
        .filter(F.col("_copy_no") == 1)
        .drop("_copy_no")
    )


def find_duplicate_key_hashes(rows: DataFrame, *key: str) -> DataFrame:
    """Return the xxhash64 of each duplicated ``key`` as ``_hash``, including hash collisions between distinct keys."""
    hashes = rows.select(F.xxhash64(*key).alias("_hash"))
    # All duplicates of a key are shuffled to one task, but that task only counts them.
    return (
        repartition_by_keys(hashes, "_hash")
        .groupBy("_hash")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )


def deduplicate_mostly_unique(rows: DataFrame, *key: str) -> DataFrame:
    """Apply ``deduplicate_by_key`` to stored, mostly unique rows, shuffling full rows only for candidate duplicates."""
    if is_auto_broadcast_enabled(rows):
        duplicate_hashes = stage(find_duplicate_key_hashes(rows, *key))
        if (hash_count := duplicate_hashes.count()) == 0:
            return rows
        if hash_count <= MAX_REPEATS:
            join_condition = F.xxhash64(*key) == F.col("_hash")
            unique_rows, candidates = (
                rows.join(F.broadcast(duplicate_hashes), join_condition, how)
                for how in ("left_anti", "left_semi")
            )
            return unique_rows.union(
                deduplicate_by_key(repartition_by_keys(candidates, *key), *key)
            )
    return deduplicate_by_key(repartition_by_keys(rows, *key), *key)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return _select_row_per_key(rows, keys, order_by, F.max_by)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    selected = rows.groupBy(*keys).agg(
        agg_func(non_key_struct, F.struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*rows.columns)


def with_share(
    rows: DataFrame, weight_col: str, name: str, *, within: Sequence[str]
) -> DataFrame:
    """Add column ``name`` with ``weight_col`` as a fraction of its group total, or null if that total is 0."""
    totals = rows.groupBy(*within).agg(F.sum(weight_col).cast("double").alias("_total"))
    share = F.try_divide(F.col(weight_col).cast("double"), F.col("_total"))
    return lookup_join(rows, totals, within).select(*rows.columns, share.alias(name))
