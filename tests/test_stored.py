"""Tests for atomic writes to versioned tables and lossless CSV round trips."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import assert_rows_equal, table
from tillworks.sources import formats
from tillworks.sources.inputs import (
    MULTI_LINE_SETTING,
    create_parameter_table,
    read_table,
)
from tillworks.sources.schemas import INT, STRING, make_schema
from tillworks.sources.stored import Table

PAIR_SCHEMA = make_schema(name=STRING, part=INT)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_parameter_table(spark, pairs, PAIR_SCHEMA)


def test_append_replace_and_read_by_label(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    assert not versioned_table.exists() and versioned_table.read().count() == 0
    versioned_table.append(rows(("a", 1)), "first").append(
        rows(("again", 1)), "first"
    ).append(rows(("b", 2)), "second")
    assert_rows_equal(versioned_table.read(), [("a", 1), ("b", 2)])
    assert_rows_equal(versioned_table.read(before="second"), [("a", 1)])
    assert_rows_equal(versioned_table.written("second"), [("b", 2)])
    assert_rows_equal(
        versioned_table.replace(versioned_table.read().filter("part = 2")).read(),
        [("b", 2)],
    )
    assert (
        len(versioned_table.superseded()) == 2
        and len(versioned_table.current_folders()) == 1
    )


def test_replace_partitions_preserves_other_partitions(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), PAIR_SCHEMA, partition_by="part")
    versioned_table.replace(rows(("a", 1), ("b", 2))).append(rows(("c", 2), ("d", 3)))
    versioned_table.replace_partitions(rows(("e", 2))).replace_partitions(
        rows()
    ).append(rows(("f", 2)))
    expected = [("a", 1), ("d", 3), ("e", 2), ("f", 2)]
    assert_rows_equal(versioned_table.read(), expected)
    table_from_path = Table(spark, str(tmp_path))
    assert_rows_equal(table_from_path.read(), expected)
    assert len(table_from_path.compact().current_folders()) == 1
    assert_rows_equal(
        versioned_table.replace_partitions(rows(("g", 1))).read(),
        [("g", 1), *expected[1:]],
    )


def test_failed_write_is_not_visible_and_can_be_retried(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), PAIR_SCHEMA).replace(rows(("old", 1)))
    failing_df = spark.range(0, 4, 1, 4).select(
        F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("new").alias("name"),
        F.lit(1).alias("part"),
    )
    with pytest.raises(Exception, match="lost"):
        versioned_table.replace(failing_df, "update")
    assert_rows_equal(versioned_table.read(), [("old", 1)])

    # Simulate a killed job, which leaves data files behind without a _SUCCESS marker.
    (version_dir,) = versioned_table.replace(
        rows(("half", 1)), "update"
    ).current_folders()
    (Path(version_dir) / "_SUCCESS").unlink()
    assert_rows_equal(versioned_table.read(), [("old", 1)])
    assert_rows_equal(
        versioned_table.replace(rows(("new", 1)), "update").read(), [("new", 1)]
    )


def test_rejects_invalid_types_and_labels(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), PAIR_SCHEMA)
    with pytest.raises(TypeError):
        versioned_table.append(rows().withColumn("part", F.lit("text")))
    with pytest.raises(ValueError):
        versioned_table.append(rows(), "../elsewhere")
    with pytest.raises(ValueError):
        versioned_table.replace_partitions(rows())


@pytest.mark.parametrize("name", ["shoppers", "order_lines", "products"])
def test_csv_round_trips_as_source_table(strained, tmp_path, name):
    session = strained.newSession()
    session.conf.set(MULTI_LINE_SETTING, "employees,shoppers")
    original_df = table(strained, name, awkward.TABLES[name])
    formats.create_writer(original_df, "csv").save(f"{tmp_path}/{name}.csv")
    assert_rows_equal(read_table(session, str(tmp_path), name), original_df)


def test_large_csv_file_is_split_across_tasks(spark, tmp_path):
    records = [f"PR_{n},2024-01-01,{n}" for n in range(2000)]
    (tmp_path / "restock_schedule.csv").write_text(
        "\n".join(["product_id,restock_date,prod_lookup_qty", *records])
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    schedule_df = read_table(session, str(tmp_path), "restock_schedule").withColumn(
        "task", F.spark_partition_id()
    )
    num_tasks, total_qty = schedule_df.agg(
        F.count_distinct("task"), F.sum("prod_lookup_qty")
    ).first()
    assert num_tasks > 5 and total_qty == sum(range(2000))


def test_replaced_partitions_are_listed_as_superseded(spark, rows, tmp_path):
    versioned_table = Table(spark, str(tmp_path), PAIR_SCHEMA, partition_by="part")
    versioned_table.replace_partitions(rows(("a", 1), ("b", 2))).replace_partitions(
        rows(("c", 2))
    )
    assert versioned_table.superseded() == [
        f"{tmp_path}/version=000001-partitions/part=2"
    ]
    assert_rows_equal(versioned_table.read_partitions([2, 3]), [("c", 2)])


def test_compact_partitions_merges_small_files_in_target_partition(
    spark, rows, tmp_path
):
    versioned_table = Table(
        spark, str(tmp_path), PAIR_SCHEMA, partition_by="part", sole_writer=True
    ).replace(rows(("a", 1), ("b", 2)))
    with mock.patch("tillworks.sources.stored.MAX_PARTS", 2):
        for name in "cd":
            versioned_table.append(rows((name, 2))).compact_partitions([2])
    assert len(versioned_table.read_partitions([2]).inputFiles()) == 1
    assert_rows_equal(
        Table(spark, str(tmp_path)).read(), [("a", 1), ("b", 2), ("c", 2), ("d", 2)]
    )
