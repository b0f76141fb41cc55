"""Directory utilities for any Hadoop-compatible file system (local, HDFS or an object store)."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import SparkSession


def _to_hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _to_hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_status(spark: SparkSession, path: str):
    file_system, hadoop_path = _locate(spark, path)
    return (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def make_dir(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def _extract_paths(spark: SparkSession, entries) -> list[str]:
    """Return the paths in a listing, fetched as a single string to avoid a JVM round trip per entry."""
    if not entries:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
    return (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(paths)
        .mkString("\0")
        .split("\0")
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the direct children of ``folder``, or an empty list if it does not exist."""
    return sorted(
        path.rpartition("/")[2]
        for path in _extract_paths(spark, _list_status(spark, folder))
    )


def list_completed_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subdirectories of ``folder`` that contain a ``_SUCCESS`` marker."""
    file_system, success_glob = _locate(spark, f"{folder}/*/_SUCCESS")
    return [
        path.split("/")[-2]
        for path in _extract_paths(spark, file_system.globStatus(success_glob))
    ]


def list_partition_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the partition directories in ``folder``, such as ``order_date=2024-01-31``."""
    return [name for name in list_names(spark, folder) if "=" in name]


def _walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int, int]]:
    for entry in _list_status(spark, path):
        if entry.isDirectory():
            yield from _walk_files(spark, entry.getPath().toString())
        else:
            yield entry.getPath().toString(), entry.getLen(), entry.getModificationTime()


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the names, sizes and modification times of all files under ``paths`` to identify an input batch."""
    listing = sorted(
        file_info for path in paths for file_info in _walk_files(spark, path)
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()[:16]


def url(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including its scheme, for use with other libraries."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def to_url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, percent-encoded path of a directory, without scheme or host."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/")


class Scratch:
    """A unique temporary directory in ``parent``. It is deleted on release or application exit; ``parent`` is kept."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._location = _locate(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Rename each completed directory to its target so its files appear together. Targets must not already exist."""
    if not targets:
        return
    file_system, _ = _locate(spark, next(iter(targets)))
    for parent in {target.rpartition("/")[0] for target in targets.values()}:
        file_system.mkdirs(_to_hadoop_path(spark, parent))
    for folder, target in targets.items():
        target_path = _to_hadoop_path(spark, target)
        if file_system.exists(target_path) or not file_system.rename(
            _to_hadoop_path(spark, folder), target_path
        ):
            raise OSError(f"Could not move {folder} to {target}")
