"""Backfill a streaming job's tables by replaying historical data before the job goes live.

The history is split into deliveries, with each row appearing unchanged in exactly one. Each delivery
is moved into the landing directory, and the job resumes from its checkpoint to process it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import timestamp_ntz_literal
from tillworks.functions.draws import random_int64
from tillworks.sources import folders
from tillworks.sources.landing import write_files
from tillworks.streaming.base import BaseStream
from tillworks.streaming.files import OrderFileLoader
from tillworks.workspace import run_concurrently

DEFAULT_NUM_DELIVERIES = 3


def split_unordered(
    order_lines: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split order lines into roughly equal deliveries that each span the full history."""
    delivery_index = F.pmod(
        random_int64("delivery", "line_order_id"), F.lit(num_deliveries)
    )
    return [order_lines.filter(delivery_index == i) for i in range(num_deliveries)]


def split_by_range(
    df: DataFrame, split_key: Column, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_deliveries`` similarly sized, consecutive ranges of a non-null numeric key."""
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries, min_key = df.agg(
        F.percentile_approx(split_key, quantiles, 100), F.min(split_key)
    ).first()
    return _split_at_boundaries(
        df,
        split_key,
        (
            [min_key, *[bound for bound in boundaries if bound > min_key]]
            if boundaries
            else []
        ),
    )


def split_by_time(
    df: DataFrame, timestamp: Column, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` on a non-null ``timestamp`` into one delivery per cutoff, plus one for the remaining rows."""
    delivery_index = sum(
        (
            (timestamp >= timestamp_ntz_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )
    return [df.filter(delivery_index == i) for i in range(len(cutoffs) + 1)]


def split_by_file_name(
    landing_lines: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> list[DataFrame]:
    """Split lines into up to ``num_deliveries`` consecutive file name ranges, keeping each file intact."""
    file_names = (
        landing_lines.select("file_name")
        .distinct()
        .repartitionByRange(num_deliveries, "file_name")
    )
    lower_bounds = (
        file_names.withColumn("range", F.spark_partition_id())
        .groupBy("range")
        .agg(F.min("file_name"))
    )
    return _split_at_boundaries(
        landing_lines, F.col("file_name"), [name for _, name in lower_bounds.collect()]
    )


def _split_at_boundaries(
    df: DataFrame, split_key: Column, lower_bounds: list
) -> list[DataFrame]:
    lower_bounds = sorted(set(lower_bounds))
    bounded_splits = [
        df.filter((split_key >= start) & (split_key < end))
        for start, end in zip(lower_bounds, lower_bounds[1:])
    ]
    return bounded_splits + [
        df.filter(split_key >= start) for start in lower_bounds[-1:]
    ]


def _feed_deliveries(
    job: BaseStream,
    deliveries: Iterable[DataFrame],
    write_fn: Callable[[DataFrame, str], None],
    watched_dir: str,
) -> None:
    """Write all deliveries concurrently to a staging directory, then move and process them one at a time.

    If any delivery has already landed, a rerun resumes that backfill and ignores ``deliveries``.
    """
    spark = job.spark
    staging_dir = f"{job.landing_dir}-waiting"
    landed_names = [
        name
        for name in folders.list_names(spark, watched_dir)
        if name.startswith("backfill-")
    ]
    if landed_names:
        backfill_id = landed_names[0].rpartition("-")[0]
        job.catch_up()
    else:
        backfill_id = f"backfill-{uuid.uuid4().hex}"
        deliveries_by_path = {
            f"{staging_dir}/{backfill_id}-{i:06d}": df
            for i, df in enumerate(deliveries)
        }
        run_concurrently(
            spark,
            {
                path: partial(write_fn, df, path)
                for path, df in deliveries_by_path.items()
            },
        )
    for name in folders.list_names(spark, staging_dir):
        if name.startswith(backfill_id):
            folders.move(spark, {f"{staging_dir}/{name}": f"{watched_dir}/{name}"})
            job.catch_up()


def feed_order_lines(job: BaseStream, deliveries: Iterable[DataFrame]) -> None:
    """Write each delivery of order lines to the landing directory as Parquet and process it with ``job``."""
    _feed_deliveries(
        job, deliveries, lambda df, path: df.write.parquet(path), job.landing_dir
    )


def feed_files(job: OrderFileLoader, deliveries: Iterable[DataFrame]) -> None:
    """Write each delivery of stored text lines to the watched directory as CSV and process it with ``job``."""
    _feed_deliveries(job, deliveries, write_files, job.watched_dir)
