"""Versioned output tables that stay consistent when a job is interrupted.

Spark's overwrite mode deletes existing files before writing new ones, and append mode duplicates
rows on a rerun. Each write therefore goes to a new subdirectory of the table, such as
``version=000003-append-batch_7``, which is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is ever deleted; ``Table.superseded`` lists the paths a retention policy may remove.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources import folders, formats
from tillworks.sources.inputs import create_parameter_table

# Compaction threshold, in versions, for tables or partitions that are read on every write.
MAX_PARTS = 16

_REPLACE = "replace"
_APPEND = "append"
_PARTITIONS = "partitions"
_VERSION_NAME_PATTERN = re.compile(
    rf"version=(\d+)-({_REPLACE}|{_APPEND}|{_PARTITIONS})(?:-([\w-]+))?", re.ASCII
)

_RepartitionFn = Callable[[DataFrame], DataFrame]


class _Version(NamedTuple):
    number: int
    mode: str
    label: str | None
    folder: str


class Table:
    """A Parquet table with atomic writes.

    A write may have a ``label`` identifying its unit of work, such as a day or a micro-batch. Later
    writes with the same label are skipped, which makes reruns idempotent. Reading a table requires
    only its path.

    ``partition_by`` names either an existing column or a derived one computed by ``partition_value``.
    With ``sole_writer``, the instance assumes exclusive write access and caches the version listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.partition_value = partition_value
        self.sole_writer = sole_writer
        self._attempts: list[_Version] = []
        self._finished: list[_Version] | None = None
        self._partition_names: dict[_Version, set[str]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels()

    def is_at(self, label: str) -> bool:
        """Return whether the latest committed write has this label."""
        return any(version.label == label for version in self._versions()[-1:])

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [version.label for version in self._versions() if version.label]

    def parts(self) -> int:
        """Return the number of active versions in the current snapshot."""
        return len(_get_active_versions(self._versions()))

    def read(
        self, *, before: str | None = None, default: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding the write labelled ``before``.

        If nothing had been committed at that point, return ``default`` if given, otherwise an empty DataFrame.
        """
        versions = self._versions()
        labels = [version.label for version in versions]
        visible_paths = self._visible(
            versions[: labels.index(before)]
            if before and before in labels
            else versions
        )
        return (
            default
            if not visible_paths and default is not None
            else self._load(visible_paths)
        )

    def read_partitions(self, values: Collection) -> DataFrame:
        """Read the partitions with the given date or numeric values, without listing files in other partitions."""
        return self._load(self._folders_of(values))

    def written(self, label: str) -> DataFrame:
        """Return the rows from the latest write with this label, or no rows if it hasn't been committed."""
        return self._load(
            [version.folder for version in self._versions() if version.label == label][
                -1:
            ]
        )

    def replace(
        self,
        df: DataFrame,
        label: str | None = None,
        *,
        gather: _RepartitionFn | None = None,
    ) -> Table:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        Partitioned writes shuffle to limit the files per partition. A caller that needs a shuffle anyway can pass it
        as ``gather`` instead. The function receives ``df`` with the partition column, and its result is written as is.
        """
        return self._write_once(df, _REPLACE, label, gather)

    def reset(self, df: DataFrame, label: str) -> Table:
        """Overwrite the table like ``replace``, but skip only if the latest committed write has this label."""
        return self if self.is_at(label) else self._write(df, _REPLACE, label)

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append ``df`` to the table."""
        return self._write_once(df, _APPEND, label)

    def replace_partitions(self, df: DataFrame, label: str | None = None) -> Table:
        """Atomically overwrite the partitions present in ``df``, leaving the others unchanged."""
        if self.partition_by is None:
            raise ValueError(f"{self.path} has no partition column")
        return self._write_once(df, _PARTITIONS, label)

    def compact(self, min_versions: int = 1) -> Table:
        """Compact the table into one version if at least ``min_versions`` are active, preserving its partitioning."""
        active_versions = _get_active_versions(self._versions())
        if len(active_versions) < min_versions:
            return self
        partitions = (
            name for version in active_versions for name in self._partitions(version)
        )
        self.partition_by = self.partition_by or next(
            (name.partition("=")[0] for name in partitions), None
        )
        return self.replace(self.read())

    def compact_partitions(self, values: Collection) -> Table:
        """Compact the given partitions if they average more than ``MAX_PARTS`` directories each."""
        is_fragmented = len(self._folders_of(values)) > MAX_PARTS * len(values)
        return (
            self.replace_partitions(self.read_partitions(values))
            if is_fragmented
            else self
        )

    def current_folders(self) -> list[str]:
        """Return the directories in the current snapshot, for tools that read the files directly."""
        return self._visible(self._versions())

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions and partitions that ``read`` no longer uses.

        Deleting a version also removes its label, so retain versions whose writes might be rerun.
        """
        versions = self._versions()
        active_versions = _get_active_versions(versions)
        visible_paths = set(self._visible(versions))
        stale_paths = [
            version.folder
            for version in self._attempts
            if active_versions and version.number < active_versions[-1].number
        ]
        for version in (
            version
            for version in reversed(active_versions)
            if version.folder not in visible_paths
        ):
            stale_paths += sorted(
                {f"{version.folder}/{name}" for name in self._partitions(version)}
                - visible_paths
            )
        return stale_paths

    def _versions(self) -> list[_Version]:
        """Return the committed versions, oldest first."""
        if self._finished is None or not self.sole_writer:
            matches = filter(
                None,
                map(
                    _VERSION_NAME_PATTERN.fullmatch,
                    folders.list_names(self.spark, self.path),
                ),
            )
            self._attempts = sorted(
                _Version(int(m[1]), m[2], m[3], f"{self.path}/{m[0]}") for m in matches
            )
            committed_dirs = (
                set(folders.list_completed_dirs(self.spark, self.path))
                if self._attempts
                else set()
            )
            self._finished = [
                version
                for version in self._attempts
                if version.folder.rpartition("/")[2] in committed_dirs
            ]
        return self._finished

    def _partitions(self, version: _Version) -> set[str]:
        if version not in self._partition_names:
            self._partition_names[version] = set(
                folders.list_partition_dirs(self.spark, version.folder)
            )
        return self._partition_names[version]

    def _folders_of(self, values: Collection) -> list[str]:
        return self._visible(
            self._versions(), {f"{self.partition_by}={value}" for value in values}
        )

    def _visible(
        self, versions: list[_Version], partition_filter: set[str] | None = None
    ) -> list[str]:
        active_versions = _get_active_versions(versions)
        visible_paths: list[str] = []
        replaced_partitions: set[str] = set()
        for version in active_versions:
            if replaced_partitions or partition_filter is not None:
                names = (
                    self._partitions(version)
                    if partition_filter is None
                    else self._partitions(version) & partition_filter
                )
                visible_paths += [
                    f"{version.folder}/{name}"
                    for name in sorted(names - replaced_partitions)
                ]
            else:
                visible_paths.append(version.folder)
            if version.mode == _PARTITIONS and version is not active_versions[-1]:
                replaced_partitions |= self._partitions(version)
        return visible_paths

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"{self.path} holds no finished write")
        if not paths:
            return create_parameter_table(self.spark, [], self.schema)
        df = (
            formats.create_reader(self.spark, "parquet", self.schema)
            .option("basePath", self.path)
            .load(paths)
        )
        return (
            df.drop("version") if self.schema is None else df.select(*self.schema.names)
        )

    def _write_once(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        gather: _RepartitionFn | None = None,
    ) -> Table:
        self.schema = self.schema or df.schema
        return (
            self
            if label is not None and self.has(label)
            else self._write(df, mode, label, gather)
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        label: str | None,
        gather: _RepartitionFn | None = None,
    ) -> Table:
        committed_versions = self._versions()
        version_number = self._attempts[-1].number + 1 if self._attempts else 1
        dir_name = f"version={version_number:06d}-{mode}" + (
            "" if label is None else f"-{label}"
        )
        if not _VERSION_NAME_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', unlike {label!r}"
            )
        df = formats.conform_to_schema(df, self.schema or df.schema)
        if self.partition_value is not None:
            df = df.withColumn(self.partition_by, self.partition_value)
        version = _Version(version_number, mode, label, f"{self.path}/{dir_name}")
        # Invalidate the cache: if the write fails, only a fresh listing shows what it left behind.
        self._finished = None
        if gather is None:
            writer = formats.create_writer(df, "parquet", self.partition_by)
        else:
            writer = formats.create_writer(gather(df), "parquet").partitionBy(
                self.partition_by
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version.folder
        )
        self._attempts, self._finished = [*self._attempts, version], [
            *committed_versions,
            version,
        ]
        return self


def _get_active_versions(versions: list[_Version]) -> list[_Version]:
    """Return the versions from the latest full overwrite onwards, newest first."""
    active_versions = []
    for version in reversed(versions):
        active_versions.append(version)
        if version.mode == _REPLACE:
            break
    return active_versions
