"""Shared storage for intermediate results, so that jobs tolerate executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillworks.session import borrowed_settings
from tillworks.sizes import target_bytes_per_task, share_count
from tillworks.sources.folders import Scratch

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_staged_folders: ContextVar[list[Scratch]] = ContextVar("staged")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder. On a cluster such a
    folder would be invisible to the other machines, so the missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="tillworks-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, defaulting to a new path in shared storage for callers that only need the job's result."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, truncating their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet, so downstream steps get accurate size statistics and read only what they need."""
    spark = rows.sparkSession
    temp_folder = Scratch(spark, get_shared_folder(spark))
    _staged_folders.get([]).append(temp_folder)
    rows.write.parquet(f"{temp_folder.path}/rows")
    return spark.read.schema(rows.schema).parquet(f"{temp_folder.path}/rows")


def stage_in_small_tasks(rows: DataFrame) -> DataFrame:
    """Stage a grouped result that needs partial aggregation but may have as many groups as input rows.

    Scan and shuffle partition counts scale with the input, which keeps each task's hash table bounded.
    """
    partition_bytes = str(target_bytes_per_task(rows))
    settings = {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_bytes,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            share_count(rows)
        ),
    }
    with borrowed_settings(rows.sparkSession, settings):
        return stage(rows)


@contextmanager
def short_lived_stages() -> Iterator[None]:
    """Delete data staged inside the block on exit, so that a stream's temporary storage doesn't grow."""
    temp_folders: list[Scratch] = []
    token = _staged_folders.set(temp_folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for temp_folder in temp_folders:
            temp_folder.release()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist ``rows`` to executor disk until the block exits. Lost partitions are recomputed."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that small jobs use the task slots that large ones leave idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}
