"""Parquet storage for a tokenised corpus, optimised for small token range reads and metadata-only reads.

``documents`` holds one file (a shard) per document id range; file names and rows are sorted by id. Each row
has a list of token ids, the token count, and the token offset within the shard. ``shards`` is the manifest of
files and their offsets in the corpus. It is written last, so a store without it is incomplete.

Tasks write to a staging folder, and only files from successful attempts are moved into ``documents``.
Any Parquet reader therefore sees each document exactly once, even if an executor was lost mid-write.

Reads prune shards using the manifest, row groups using their statistics, and pages using the page index.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillworks.llm import ragged
from tillworks.llm.batches import ddl_to_arrow_schema, select_id_and_text, slice_batches
from tillworks.llm.tokenizing import ENCODE_BYTES, checksums, broadcast_library_encoder
from tillworks.operators.joins import ensure_size_estimate, spread
from tillworks.sizes import fits_broadcast, fits_one_task, target_task_count
from tillworks.sources import folders
from tillworks.workspace import stage

_STORAGE_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_WRITE_RESULT_SCHEMA = "file string, first_id long, last_id long, shard_tokens long"
_TOKENS_PER_READER = 100_000_000
# Sentinel for a null document id in the shard manifest.
_NO_ID = -(2**63)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout settings. Smaller pages make small reads cheaper at the cost of a larger page index."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_tokens: int = 2_000_000
    page_bytes: int = 256 << 10
    page_documents: int = 256
    compression: str = "snappy"

    def options(self) -> dict:
        """Return the Parquet writer options. Document ids and offsets are sorted, so they are always delta encoded."""
        dictionary_columns = {"dictionary": ["ids.list.element"], "delta": []}[
            self.encoding
        ]
        delta_columns = {
            "doc_id",
            "start_in_shard",
            "n_tokens",
            "ids.list.element",
        }.difference(dictionary_columns)
        return {
            "use_dictionary": dictionary_columns,
            "column_encoding": dict.fromkeys(delta_columns, "DELTA_BINARY_PACKED"),
            "compression": self.compression,
            "data_page_size": self.page_bytes,
            "max_rows_per_page": self.page_documents,
            "write_page_index": True,
        }


class TokenStore:
    """A token store at ``path``, which tasks must be able to open with pyarrow (shared mount, HDFS, S3, GCS or Azure)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        *,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> TokenStore:
        """Tokenise and store each text, appending ``end_id``. Raise ``FileExistsError`` if a complete store exists.

        A null or empty text is stored as just ``end_id``. Rows with a null id sort first. Rows with duplicate
        ids are all stored, in unspecified order. Each text is stored as a single list, without truncation.
        Other columns are ignored, and empty input produces an empty store.
        """
        if folders.exists(self.spark, f"{self.path}/shards/_SUCCESS"):
            raise FileExistsError(f"A token store already exists in {self.path}")
        staging_folder = folders.Scratch(self.spark, self.path)
        try:
            staging_url = self._url(staging_folder.path)
            self._finish(
                self._write_shards(docs, staging_url, tokenizer_path, end_id, layout),
                staging_url,
            )
        finally:
            staging_folder.release()
        return self

    def shards(self) -> DataFrame:
        """Return the manifest: each ``file`` with its ``first_id``, ``last_id``, token count and global token offset."""
        return self.spark.read.schema(
            f"{_WRITE_RESULT_SCHEMA}, shard_start long"
        ).parquet(f"{self.path}/shards")

    def documents(
        self, first_id: int | None = None, last_id: int | None = None
    ) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` per document, optionally from ``first_id`` to ``last_id`` inclusive.

        ``start`` is the document's global token offset. The ``ids`` column is only read if it is selected.
        """

        def overlaps_id_range(min_col: str, max_col: str) -> Column:
            meets_lower_bound = (
                F.lit(True) if first_id is None else F.col(max_col) >= first_id
            )
            return (
                meets_lower_bound
                if last_id is None
                else meets_lower_bound & (F.col(min_col) <= last_id)
            )

        rows = self._rows(overlaps_id_range("first_id", "last_id"))
        return rows.filter(overlaps_id_range("doc_id", "doc_id")).drop("start_in_shard")

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return ``doc_id, start, ids`` for each document's slice of the global token range ``[start, stop)``."""

        def overlaps(start_col: str, count_col: str) -> Column:
            return (F.col(start_col) < stop) & (
                F.col(start_col) + F.col(count_col) > start
            )

        rows = self._rows(overlaps("shard_start", "shard_tokens")).filter(
            overlaps("start", "n_tokens")
        )
        # Derive a range filter from the metadata that can be pushed down to the page index, so other pages are skipped.
        offset_bounds = rows.agg(
            F.min("start_in_shard"), F.max("start_in_shard")
        ).first()
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop))
        sliced_ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        rows = rows.filter(F.col("start_in_shard").between(*offset_bounds))
        return rows.select(
            "doc_id", slice_start.alias("start"), sliced_ids.alias("ids")
        )

    def checksums(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids_crc32``, computing counts and checksums from the stored token ids."""
        schema_ddl = "doc_id long, start long, n_tokens long, ids_crc32 long"
        schema = ddl_to_arrow_schema(schema_ddl)
        folder = self._url(f"{self.path}/documents")

        def compute_checksums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, path = FileSystem.from_uri(folder)
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                with pq.ParquetFile(
                    f"{path}/{shard['file']}", filesystem=file_system
                ) as file:
                    for rows in file.iter_batches(512, use_threads=False):
                        ids, offsets = ragged.from_lists(rows["ids"])
                        starts = (
                            shard["shard_start"] + rows["start_in_shard"].to_numpy()
                        )
                        stats = [starts, np.diff(offsets), checksums(ids, offsets)]
                        yield pa.record_batch([rows["doc_id"], *stats], schema)

        n_shards, n_tokens = (
            self.shards().agg(F.count("*"), F.sum("shard_tokens")).first()
        )
        n_tasks = max(
            (n_tokens or 0) // _TOKENS_PER_READER,
            self.spark.sparkContext.defaultParallelism,
        )
        return (
            self.shards()
            .repartition(max(min(n_tasks, n_shards), 1))
            .mapInArrow(compute_checksums, schema_ddl)
        )

    def _write_shards(
        self,
        docs: DataFrame,
        folder: str,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout,
    ) -> DataFrame:
        """Write shards to ``folder`` and return a manifest of files that together contain each document exactly once."""
        encoder = broadcast_library_encoder(self.spark, tokenizer_path)
        storage_schema = ddl_to_arrow_schema(_STORAGE_SCHEMA)
        result_schema = ddl_to_arrow_schema(_WRITE_RESULT_SCHEMA)

        def encode_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for rows in slice_batches(batches, "text", ENCODE_BYTES):
                ids, offsets = encoder.get().encode(rows["text"], end_id)
                token_columns = [
                    token_offset + offsets[:-1],
                    np.diff(offsets),
                    ragged.to_lists(ids, offsets),
                ]
                yield pa.record_batch([rows["doc_id"], *token_columns], storage_schema)
                token_offset += len(ids)

        def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            row_groups = _iter_row_groups(
                encode_batches(batches), layout.row_group_tokens
            )
            if (first_group := next(row_groups, None)) is not None:
                yield pa.RecordBatch.from_pylist(
                    [_write_file(folder, first_group, row_groups, layout)],
                    result_schema,
                )

        def write_shards(rows: DataFrame) -> DataFrame:
            return stage(
                rows.sortWithinPartitions("doc_id")
                .mapInArrow(write_shard, _WRITE_RESULT_SCHEMA)
                .repartition(1)
            )

        # Skip the shuffle for a large input that is already range-partitioned by id. Recheck the written
        # shards for overlap, since Spark may partition the input differently on each evaluation.
        docs = select_id_and_text(docs)
        shards = (
            None
            if fits_one_task(docs) or _any_overlap(_partition_id_ranges(docs))
            else write_shards(docs)
        )
        return (
            write_shards(_repartition_by_id_range(docs))
            if shards is None or _any_overlap(shards)
            else shards
        )

    def _finish(self, shards: DataFrame, staging_url: str) -> None:
        """Commit the write by moving the listed files into ``documents`` and then writing the manifest."""
        folder = self._url(f"{self.path}/documents")

        def publish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _publish(batch["file"].to_pylist(), staging_url, folder)
                yield batch

        # Distribute the moves across tasks, since object stores implement a move as a copy.
        published = spread(shards, "file").mapInArrow(publish, _WRITE_RESULT_SCHEMA)
        # The unpartitioned window only sees one row per write task.
        shard_start = F.sum("shard_tokens").over(
            Window.orderBy("first_id", "last_id", "file")
        ) - F.col("shard_tokens")
        published.withColumn("shard_start", shard_start).write.mode("append").parquet(
            f"{self.path}/shards"
        )

    def _url(self, folder: str) -> str:
        return re.sub("^s3[an]:", "s3:", folders.url(self.spark, folder))

    def _rows(self, shard_filter: Column) -> DataFrame:
        shards = ensure_size_estimate(
            self.shards().filter(shard_filter).select("file", "shard_start")
        )
        # Collecting is safe: the driver holds the name of every file a query reads, however the files are listed.
        files = [
            f"{self.path}/documents/{name}"
            for (name,) in shards.select("file").collect()
        ]
        rows = (
            self.spark.read.schema(_STORAGE_SCHEMA)
            .parquet(*files)
            .withColumn("file", F.col("_metadata.file_name"))
        )
        start = (F.col("shard_start") + F.col("start_in_shard")).alias("start")
        shard_starts = F.broadcast(shards) if fits_broadcast(shards) else shards
        return rows.join(shard_starts, "file").select(
            "doc_id", start, "n_tokens", "ids", "start_in_shard"
        )


def _partition_id_ranges(docs: DataFrame) -> DataFrame:
    doc_id = F.coalesce("doc_id", F.lit(_NO_ID))
    return docs.groupBy(F.spark_partition_id()).agg(
        F.min(doc_id).alias("first_id"), F.max(doc_id).alias("last_id")
    )


def _repartition_by_id_range(docs: DataFrame) -> DataFrame:
    # Salt with the source partition id so that a heavily skewed document id can be split across shards.
    salted_docs = docs.withColumn("origin", F.spark_partition_id())
    return salted_docs.repartitionByRange(
        target_task_count(docs), "doc_id", "origin"
    ).drop("origin")


def _any_overlap(id_ranges: DataFrame) -> bool:
    """Return whether any per-task id ranges overlap. A shared endpoint does not count as an overlap."""
    prev_last_id = F.lag("last_id").over(Window.orderBy("first_id", "last_id"))
    return (
        not id_ranges.withColumn("reached", prev_last_id)
        .filter(F.col("first_id") < F.col("reached"))
        .isEmpty()
    )


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch], tokens: int
) -> Iterator[pa.Table]:
    """Yield row groups of whole documents, starting a new group when the offset reaches the next multiple of ``tokens``."""
    pending, current_group_id = [], 0
    for batch in batches:
        group_ids = batch["start_in_shard"].to_numpy() // tokens
        for group_id, start, count in zip(
            *np.unique(group_ids, return_index=True, return_counts=True)
        ):
            if group_id != current_group_id:
                yield pa.Table.from_batches(pending)
                pending, current_group_id = [], group_id
            pending.append(batch.slice(start, count))
    if pending:
        yield pa.Table.from_batches(pending)


def _write_file(
    folder: str,
    first_group: pa.Table,
    remaining_groups: Iterable[pa.Table],
    layout: StorageLayout,
) -> dict:
    """Write row groups to a file whose name is unique to this task attempt, and return its manifest entry."""
    file_system, path = FileSystem.from_uri(folder)
    file_system.create_dir(path)
    first_id = first_group["doc_id"].fill_null(_NO_ID)[0].as_py()
    name = f"from-{first_id - _NO_ID:016x}-{uuid.uuid4().hex}.parquet"
    with pq.ParquetWriter(
        f"{path}/{name}", first_group.schema, filesystem=file_system, **layout.options()
    ) as writer:
        for group in chain([first_group], remaining_groups):
            writer.write_table(group)
    shard_tokens = group["start_in_shard"][-1].as_py() + group["n_tokens"][-1].as_py()
    last_id = group["doc_id"].fill_null(_NO_ID)[-1].as_py()
    return {
        "file": name,
        "first_id": first_id,
        "last_id": last_id,
        "shard_tokens": shard_tokens,
    }


def _publish(file_names: Iterable[str], source: str, target: str) -> None:
    """Move files from ``source`` to ``target``. Idempotent, since another task attempt may already have moved some."""
    (file_system, source_path), (_, target_path) = FileSystem.from_uri(
        source
    ), FileSystem.from_uri(target)
    file_system.create_dir(target_path)
    for name in file_names:
        try:
            file_system.move(f"{source_path}/{name}", f"{target_path}/{name}")
        except OSError:
            if file_system.get_file_info(f"{target_path}/{name}").type != FileType.File:
                raise
