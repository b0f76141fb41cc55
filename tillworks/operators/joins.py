"""Skew-tolerant joins for data where one key, such as the carrier bag product, accounts for a third of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.bloom import apply_bloom_filter
from tillworks.operators.hot_keys import find_hot_keys
from tillworks.sizes import (
    is_auto_broadcast_enabled,
    fits_broadcast,
    share_count,
    get_shuffle_partitions,
    target_task_count,
)
from tillworks.workspace import stage


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    keys_from: DataFrame | None = None,
    once_per: str | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``dimension`` with few rows per key.

    The dimension is broadcast if it is small enough. Otherwise, hot keys (including null) are salted
    across all partitions, and only the dimension rows for those keys are replicated for each salt.
    If ``facts`` is expensive to compute, pass the source table of its join keys as ``keys_from``.
    Streaming input requires ``keys_from``, whose size determines the join's partition count.

    If facts sharing an ID are exact duplicates, pass that column as ``once_per`` to deduplicate in the join's shuffle.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops fact rows; it can't be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)

    def maybe_deduplicate(df: DataFrame) -> DataFrame:
        return df.distinct() if once_per else df

    def shuffle_join(
        left: DataFrame, right: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        if facts.isStreaming:
            # Adaptive query execution doesn't apply to stateful streams, so sorting a large batch would spill to disk.
            num_partitions = max(
                share_count(keys_from), get_shuffle_partitions(facts.sparkSession)
            )
            left = left.repartition(num_partitions, *join_keys)
            right = right.repartition(num_partitions, *join_keys)
        return maybe_deduplicate(left.join(right, join_keys, how))

    if fits_broadcast(dimension):
        return maybe_deduplicate(facts).join(F.broadcast(dimension), keys, how)

    hot_keys = find_hot_keys(facts if keys_from is None else keys_from, keys)
    if not hot_keys.hashes:
        return shuffle_join(facts, dimension, keys)
    num_salts = get_shuffle_partitions(facts.sparkSession)
    # The salt must be deterministic across task retries, so it can't depend on row order.
    salt_inputs = [
        F.spark_partition_id(),
        *[name for name in facts.columns if name not in keys][:1],
    ]
    salt = F.pmod(
        F.hash(once_per) if once_per else F.hash(*salt_inputs), F.lit(num_salts)
    )
    salted_facts = facts.withColumn("_salt", F.when(hot_keys.test(), salt).otherwise(0))
    max_salt = F.when(hot_keys.test(), num_salts - 1).otherwise(0)
    salted_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return shuffle_join(salted_facts, salted_dimension, [*keys, "_salt"]).drop("_salt")


def _exceeds_broadcast_threshold(df: DataFrame) -> bool:
    return is_auto_broadcast_enabled(df) and not fits_broadcast(df)


def ensure_size_estimate(dimension: DataFrame) -> DataFrame:
    """Return ``dimension`` with a reliable size estimate for ``lookup_join``.

    Spark estimates a filter or an aggregate to be as large as its input. If that estimate rules out a
    broadcast, the DataFrame is staged once so that its actual size is used.
    """
    return stage(dimension) if _exceeds_broadcast_threshold(dimension) else dimension


def flag_orphans(facts: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add an ``orphan`` flag for rows whose non-null ``key`` is missing from ``parents``, where it must be unique.

    If the parent keys are too large to broadcast, the distinct fact keys are anti-joined to them instead.
    Usually few keys are missing, so the fact rows themselves still aren't shuffled.
    """
    lookup_keys = parents.select(key)
    use_orphan_keys = _exceeds_broadcast_threshold(lookup_keys)
    if use_orphan_keys:
        lookup_keys = stage(
            facts.select(key).distinct().join(lookup_keys, key, "left_anti")
        )
    flagged = lookup_join(facts, lookup_keys.withColumn("_listed", F.lit(True)), key)
    is_orphan = F.col(key).isNotNull() & (
        F.col("_listed").isNotNull() == use_orphan_keys
    )
    return flagged.select(*facts.columns, is_orphan.alias("orphan"))


def prefilter_by_keys(
    existing: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``existing`` to rows whose ``keys`` may occur in ``df``, to reduce the shuffle in a later join.

    The keys are broadcast directly if small enough, otherwise as a Bloom filter, which allows false positives.
    """
    lookup_keys = df.select(*keys)
    if fits_broadcast(lookup_keys):
        return existing.join(F.broadcast(lookup_keys), list(keys), "left_semi")
    return apply_bloom_filter(existing, lookup_keys, keys)


def anti_join(df: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys don't occur in ``existing``. ``df`` must be unique by ``keys``.

    An anti join can only broadcast its right side, so a large ``existing`` is prefiltered.
    """
    existing_keys = existing.select(*keys)
    if fits_broadcast(existing_keys):
        return df.join(F.broadcast(existing_keys), list(keys), "left_anti")
    return df.join(
        prefilter_by_keys(existing_keys, df, keys).distinct(), list(keys), "left_anti"
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition for full parallelism before a step that explodes rows or is expensive per row.

    Spark sizes tasks by input bytes, so it would otherwise run such a step in too few tasks.
    """
    return df.repartition(target_task_count(df), *keys)


def repartition_by_keys(df: DataFrame, *keys: str, growth: int = 1) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with input size, before a step that buffers rows.

    An aggregation or window on these keys, or a superset, then needs no further shuffle. Otherwise each task
    would first buffer a whole file split, and then one of the session's fixed number of shuffle partitions.
    """
    return df.repartition(share_count(df, growth), *keys)


def shuffle_hash_join(
    left: DataFrame, right: DataFrame, key: str, how: str
) -> DataFrame:
    """Join two large tables without hot keys, scaling the partition count with their size to avoid spills.

    Each task builds a hash table from its partition of ``right`` and probes it with ``left``, without sorting.
    """
    num_partitions = max(
        share_count(left), share_count(right), get_shuffle_partitions(left.sparkSession)
    )
    return left.repartition(num_partitions, key).join(
        right.repartition(num_partitions, key).hint("shuffle_hash"), key, how
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)
