"""DataFrame size estimates from query plan statistics, for choosing join strategies and partition counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows expand to roughly 20x their Parquet size in a hash table or a sort.
CHUNKS_PER_SPLIT = 16
# Above this count, shuffle blocks become too small. A higher session shuffle partition count still takes precedence.
MAX_CHUNKS = 1 << 15


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def _estimate_size_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def is_auto_broadcast_enabled(rows: DataFrame) -> bool:
    """Return whether automatic broadcast joins are enabled for the session."""
    return _get_sql_conf(rows).autoBroadcastJoinThreshold() > 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_sql_conf(rows).autoBroadcastJoinThreshold()
    return _estimate_size_bytes(rows._jdf.queryExecution().optimizedPlan()) <= threshold


def estimate_input_splits(rows: DataFrame) -> int:
    """How many times ``spark.sql.files.maxPartitionBytes`` all inputs of ``rows`` are together, rounded up."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    total_bytes = sum(
        _estimate_size_bytes(leaves.apply(index)) for index in range(leaves.size())
    )
    return -(-total_bytes // _get_sql_conf(rows).filesMaxPartitionBytes())


def fits_one_task(rows: DataFrame) -> bool:
    """Whether all inputs of ``rows`` together are within ``spark.sql.files.maxPartitionBytes``."""
    return estimate_input_splits(rows) <= 1


def target_file_count(rows: DataFrame) -> int:
    """Return the target output file count: one per input split of ``rows``, and at least one per core."""
    return min(
        max(
            estimate_input_splits(rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        ),
        2**31 - 1,
    )


def coalesce_for_write(rows: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Coalesce ``rows`` to its ``target_file_count``, or to that of ``like`` if given.

    This keeps output files reasonably sized regardless of the session's shuffle partition count.
    """
    return rows.coalesce(target_file_count(rows if like is None else like))


def target_task_count(rows: DataFrame) -> int:
    """Return the shuffle partition count, capped at one per core if the inputs of ``rows`` are small."""
    spark = rows.sparkSession
    if fits_one_task(rows):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


def target_bytes_per_task(rows: DataFrame) -> int:
    """Return the target number of input file bytes for a task that must hold its rows in memory."""
    return max(_get_sql_conf(rows).filesMaxPartitionBytes() // CHUNKS_PER_SPLIT, 1)


def share_count(rows: DataFrame, growth: int = 1) -> int:
    """Return ``target_task_count``, increased if the input per task would exceed ``target_bytes_per_task``.

    ``growth`` is the approximate number of output rows per input row. Only file sources are counted,
    since Spark can overestimate the size of other inputs by an arbitrary factor.
    """
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    total_bytes = sum(
        _estimate_size_bytes(leaf)
        for leaf in inputs
        if leaf.nodeName() == "LogicalRelation"
    )
    return max(
        target_task_count(rows),
        min(-(-total_bytes * growth // target_bytes_per_task(rows)), MAX_CHUNKS),
    )
