"""CSV exports for downstream tools. Each export directory contains exactly the current rows.

New files are written to a staging directory and moved into place once complete. Replaced files are
archived under ``csv-replaced`` rather than deleted, so an interruption at any point loses no data.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources import folders, formats


class CsvExport:
    """A CSV export at ``<out_dir>/csv/<name>``, optionally partitioned by ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self.path, self._incoming, self._replaced = (
            f"{out_dir}/{subdir}/{name}"
            for subdir in ("csv", "csv-incoming", "csv-replaced")
        )

    def read(self) -> DataFrame:
        """Read the published rows with the declared schema."""
        df = formats.create_reader(
            self.spark, "csv", self.schema, multi_line=True
        ).load(self.path)
        return df.select(*self.schema.names)

    def publish(self, df: DataFrame) -> CsvExport:
        """Overwrite the export with ``df``. If partitioned, overwrite only the partitions present in ``df``.

        ``df`` may be derived from the export itself.
        """
        run_id = f"{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        staging_dir = f"{self._incoming}/{run_id}"
        archive_dir = f"{self._replaced}/{run_id}"
        formats.create_writer(
            formats.conform_to_schema(df, self.schema), "csv", self.partition_by
        ).save(staging_dir)
        subpaths = (
            [
                f"/{name}"
                for name in folders.list_partition_dirs(self.spark, staging_dir)
            ]
            if self.partition_by
            else [""]
        )
        if folders.exists(self.spark, self.path):
            existing_subpaths = {
                "",
                *(
                    f"/{name}"
                    for name in folders.list_partition_dirs(self.spark, self.path)
                ),
            }
            folders.move(
                self.spark,
                {
                    self.path + subpath: archive_dir + subpath
                    for subpath in subpaths
                    if subpath in existing_subpaths
                },
            )
        else:
            subpaths = [""]
        folders.move(
            self.spark,
            {staging_dir + subpath: self.path + subpath for subpath in subpaths},
        )
        return self

    def superseded(self) -> list[str]:
        """Return the archive directories of overwritten data, oldest first."""
        return [
            f"{self._replaced}/{name}"
            for name in folders.list_names(self.spark, self._replaced)
        ]
