"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery

from tillworks.sources.schemas import SOURCE_TABLE_SCHEMAS
from tillworks.sources.stored import Table
from tillworks.streaming.base import BaseStream

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def _to_arrow_table(table_name: str, rows: Iterable) -> pa.Table:
    schema = SOURCE_TABLE_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, table_name: str, rows: Iterable) -> DataFrame:
    """Create a source table DataFrame from dicts or tuples; omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), SOURCE_TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write source tables to ``data_dir`` as Parquet and return the path to pass to a job."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read the rows of a source table without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def line(
    line_number: int,
    product_id: str | None,
    timestamp: str,
    quantity: int = 1,
    **extra_fields,
) -> dict:
    """Build an order line record."""
    fields = {
        "product_id": product_id,
        "order_datetime": datetime.fromisoformat(timestamp),
        "quantity": quantity,
    }
    return {"line_order_id": f"LN_{line_number}", **fields, **extra_fields}


def make_landing_rows(files: Mapping[str, Iterable[str]]) -> list[tuple]:
    """Build ``landing_lines`` rows from the text lines of each file."""
    return [
        (name, line_number, text)
        for name, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its schema, with Spark type names, and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        schema = connection.execute(f"DESCRIBE {sql}").fetchall()
        return [
            (name, _to_spark_type(dtype.lower())) for name, dtype, *_ in schema
        ], connection.execute(sql).fetchall()


def _to_spark_type(dtype: str) -> str:
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPE_NAMES.get(dtype, dtype)
    )


def _is_float(value) -> bool:
    return (
        isinstance(value, float)
        or isinstance(value, list)
        and any(map(_is_float, value))
    )


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not _is_float(value)])


def _values_match(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(a)
            and math.isnan(b)
        )
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(map(_values_match, a, b))
    return a == b


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, ignoring order and comparing floats with a tolerance."""
    collected = [
        rows.collect() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    ]
    got, wanted = (sorted(map(tuple, rows), key=_sort_key) for rows in collected)
    mismatches = [pair for pair in zip(got, wanted) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(got)} rows for {len(wanted)}; (got, wanted): {mismatches[:3]}"
    assert len(got) == len(
        wanted
    ), f"extra: {got[len(wanted):][:3]}, missing: {wanted[len(got):][:3]}"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_before_writing(table_name: str):
    """Simulate a crash just before the enclosed job writes to ``table_name``, and assert that it occurs."""
    original_write = Table._write

    def write_or_crash(self, *args):
        if self.path.endswith(f"/{table_name}"):
            raise SimulatedCrash(self.path)
        return original_write(self, *args)

    with mock.patch.object(Table, "_write", write_or_crash), pytest.raises(
        Exception, match=table_name
    ):
        yield


def ingest_lines(job: BaseStream, lines_df: DataFrame) -> StreamingQuery:
    """Append ``lines_df`` to the landing directory and restart the streaming job to process it."""
    lines_df.write.mode("append").parquet(job.landing_dir)
    return job.catch_up()


def simulate_crash_before_commit(job: BaseStream, *sink_logs: str) -> None:
    """Delete the last batch's commit log entries to simulate a crash between writing its files and committing."""
    log_dirs = [Path(job.checkpoint_dir, "commits"), *map(Path, sink_logs)]
    last_batch_id = max(
        int(entry.name) for entry in log_dirs[0].iterdir() if entry.name.isdigit()
    )
    for log_dir in log_dirs:
        (log_dir / str(last_batch_id)).unlink()
        (log_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Return the number of rows written by each shuffle. ``df`` must already have been collected."""

    def walk_plan(node) -> list[int]:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return walk_plan(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return walk_plan(node.plan())
        counts = (
            [node.metrics().apply("shuffleRecordsWritten").value()]
            if node_type == "ShuffleExchangeExec"
            else []
        )
        return counts + [
            count
            for i in range(node.children().size())
            for count in walk_plan(node.children().apply(i))
        ]

    return walk_plan(df._jdf.queryExecution().executedPlan())


def get_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics, such as ``inputRecords()``, for each of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        store.lastStageAttempt(stage_id)
        for stage_id in sorted(stage_ids)
        if tracker.getStageInfo(stage_id)
    ]
