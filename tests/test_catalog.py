"""Tests for publishing the warehouse as bucketed tables in the Spark catalog."""

from __future__ import annotations

import uuid
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_rows_equal,
    line,
    get_shuffle_row_counts,
    stop_before_writing,
    table,
)
from tillworks.operators.sales import compute_product_profitability
from tillworks.sizes import fits_one_task
from tillworks.warehouse.catalog import Catalog

BUCKETS = 8
PRODUCT_IDS = ["bag", *map(str, range(300))]
PRODUCTS = [
    {"product_id": product_id, "cost_price": Decimal(2), "markup": Decimal(1)}
    for product_id in PRODUCT_IDS
]
# Skewed join key: a third of the lines are carrier bags, and a sixth have a null product_id.
LINES = [
    line(
        n,
        "bag" if n % 3 == 0 else None if n % 6 == 1 else str(n % 307),
        "2024-01-01",
        2,
        final_price=Decimal(n % 5),
    )
    for n in range(6000)
]
MATCHED_LINE_IDS = [
    (row["line_order_id"],)
    for row in LINES
    if row["product_id"] in {p["product_id"] for p in PRODUCTS}
]


def _create_tables(spark, lines=LINES):
    return {
        "order_lines": table(spark, "order_lines", lines),
        "products": table(spark, "products", PRODUCTS),
    }


def _create_catalog(spark, path):
    return Catalog(spark, str(path), f"test_{uuid.uuid4().hex}")


@pytest.fixture(scope="module")
def published(strained, tmp_path_factory):
    return _create_catalog(strained, tmp_path_factory.mktemp("it's here")).publish(
        _create_tables(strained), "first", BUCKETS
    )


def test_bucketed_join_avoids_shuffle_and_sort(strained, published):
    sales_df = strained.sql(
        f"SELECT line_order_id FROM {published.database}.sales WHERE cost_price = 2"
    )
    assert_rows_equal(sales_df, MATCHED_LINE_IDS)
    plan = sales_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Sort" not in plan and "Bucketed: true" in plan


def test_skewed_products_are_distributed_across_buckets(published):
    bucket_sizes = dict(published.bucket_sizes().collect())
    assert (
        len(bucket_sizes) == BUCKETS
        and max(bucket_sizes.values()) < 1.6 * len(LINES) / BUCKETS
    )
    partition_ids_df = (
        published.table("sales")
        .filter("product_id = 'bag'")
        .selectExpr("spark_partition_id() AS task")
    )
    assert (
        max(row["count"] for row in partition_ids_df.groupBy("task").count().collect())
        < len(LINES) / 3 / 3
    )
    assert_rows_equal(
        published.table("split_products").select("product_id"), [("bag",), (None,)]
    )


def test_product_report_shuffles_only_partial_aggregates(published):
    profitability_df = compute_product_profitability(published.table("sales"))
    bag_rows = [row for row in profitability_df.collect() if row.product_id == "bag"]
    assert_rows_equal(
        bag_rows,
        [
            (
                "bag",
                None,
                2000,
                800,
                1600,
                4000,
                Decimal(8000),
                Decimal(8000),
                Decimal(0),
            )
        ],
    )
    assert sum(get_shuffle_row_counts(profitability_df)) <= len(PRODUCTS) + BUCKETS


def test_views_match_source_rows_and_length_limits_are_enforced(strained, published):
    for name, source_df in _create_tables(strained).items():
        assert_rows_equal(published.table(name), source_df)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        published.insert_lines(
            table(
                strained,
                "order_lines",
                [line(-1, "bag", "2024-01-01", order_id="x" * 26)],
            )
        )


def test_attach_registers_tables_from_stored_definitions(strained, published):
    sales_df = (
        _create_catalog(strained, published.folder)
        .attach()
        .table("sales")
        .select("line_order_id")
    )
    assert_rows_equal(sales_df, MATCHED_LINE_IDS)
    assert not get_shuffle_row_counts(sales_df)


def test_inserts_preserve_bucketing_and_interrupted_publish_has_no_effect(
    strained, tmp_path
):
    catalog = _create_catalog(strained, tmp_path).publish(
        _create_tables(strained, LINES[:4000]), "first", BUCKETS
    )
    for _ in range(2):
        catalog.insert_lines(table(strained, "order_lines", LINES[3000:]))
    with stop_before_writing("definitions"):
        catalog.publish(_create_tables(strained, LINES[:1]), "second")
    sales_df = catalog.publish({}, "first").table("sales").select("line_order_id")
    assert_rows_equal(sales_df, MATCHED_LINE_IDS)
    assert not get_shuffle_row_counts(sales_df)


def test_month_filter_prunes_partitions_and_joins_without_shuffle(strained, tmp_path):
    catalog = _create_catalog(strained, tmp_path).publish(
        _create_tables(strained), "first", BUCKETS
    )
    catalog.insert_lines(
        table(strained, "order_lines", [line(-1, "bag", "2024-02-29 23:59"), LINES[0]])
    )
    january_files = list(tmp_path.rglob("month=2024-01-01/*.parquet"))
    for path in january_files:
        # Corrupt the January files so that any scan of that partition fails.
        path.write_bytes(b"not Parquet")
    for current_catalog in (catalog, _create_catalog(strained, tmp_path).attach()):
        february_df = (
            current_catalog.table("sales")
            .filter("month = DATE '2024-02-01'")
            .select("line_order_id")
        )
        assert_rows_equal(february_df, [("LN_-1",)])
        assert len(january_files) == BUCKETS and not get_shuffle_row_counts(february_df)
        assert fits_one_task(current_catalog.table("order_lines"))


def test_reorganise_rebalances_newly_skewed_product_and_preserves_rows(
    strained, tmp_path
):
    tables = {
        **_create_tables(strained),
        "stores": table(strained, "stores", [{"store_id": "ST_1"}]),
    }
    catalog = _create_catalog(strained, tmp_path).publish(tables, "first", BUCKETS)
    skewed_lines = [line(-n, "7", "2024-01-02") for n in range(1, 6000)]
    catalog.insert_lines(table(strained, "order_lines", skewed_lines))
    store_files = catalog.table("stores").inputFiles()
    with stop_before_writing("definitions"):
        catalog.reorganise(BUCKETS)
    assert max(dict(catalog.bucket_sizes().collect()).values()) > len(skewed_lines)

    sales_df = (
        catalog.reorganise(BUCKETS)
        .publish({}, "first")
        .table("sales")
        .select("line_order_id")
    )
    assert_rows_equal(
        sales_df, MATCHED_LINE_IDS + [(row["line_order_id"],) for row in skewed_lines]
    )
    assert (
        not get_shuffle_row_counts(sales_df)
        and catalog.table("stores").inputFiles() == store_files
    )
    assert (
        max(dict(catalog.bucket_sizes().collect()).values())
        < 2 * len(LINES + skewed_lines) / BUCKETS
    )
    location = (
        catalog.definitions.read()
        .filter("name = 'order_lines_by_product'")
        .first()
        .location
    )
    assert len(list(Path(location).rglob("*.parquet"))) == BUCKETS


def test_attach_does_not_drop_conflicting_managed_table(strained, published):
    other_catalog = _create_catalog(strained, published.folder)
    other_catalog._create_database()
    strained.range(3).write.saveAsTable(f"{other_catalog.database}.split_products")
    with pytest.raises(ValueError, match="of its own"):
        other_catalog.attach()
    assert other_catalog.table("split_products").count() == 3


def test_bucket_is_written_by_multiple_tasks_with_one_file_per_month(
    strained, tmp_path
):
    lines = [line(n, str(n % 7), f"2024-{n % 12 + 1:02d}-01") for n in range(240)]
    original_save = DataFrameWriter.saveAsTable
    with mock.patch.object(
        DataFrameWriter, "saveAsTable", autospec=True, side_effect=original_save
    ) as mock_save:
        catalog = _create_catalog(strained, tmp_path).publish(
            _create_tables(strained, lines), "first", 1
        )
    written_df = next(
        call.args[0]._df
        for call in mock_save.call_args_list
        if "month" in call.args[0]._df.columns
    )
    assert written_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert (
        len(list(tmp_path.rglob("month=*/*.parquet"))) == 12
        and catalog.table("sales").count() == 240
    )
