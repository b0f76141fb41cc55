"""Test the output tables of the build jobs, including after reruns and failures."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.support import assert_rows_equal, line, run_sql, write_tables
from tillworks.plans import load_sql
from tillworks.plans.build import jobs
from tillworks.sources import folders
from tillworks.sources.exports import CsvExport
from tillworks.sources.schemas import BUILT_TABLE_SCHEMAS
from tillworks.sources.stored import Table


def _csv_export(spark, output_dir, table_name):
    return CsvExport(
        spark, str(output_dir), table_name, BUILT_TABLE_SCHEMAS[table_name]
    )


def _read_csv_column(csv_dir, column):
    """Return the sorted values of a column from all CSV files under ``csv_dir``, as an external reader sees them."""
    buffers = (
        io.StringIO(path.read_text(encoding="utf-8")) for path in csv_dir.rglob("*.csv")
    )
    return sorted(
        record[column] for buffer in buffers for record in csv.DictReader(buffer)
    )


def test_build_overwrites_existing_tables_and_exports_exact_csv_values(
    spark, awkward_dir, tmp_path
):
    _csv_export(spark, tmp_path, "discount_dates").publish(
        spark.range(2).select(F.current_date().alias("discount_date"))
    )
    jobs.build_all_tables(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        _csv_export(spark, tmp_path, "discount_dates").read(),
        [(date(2024, 3, 4),), (date(2024, 3, 11),)],
    )
    assert _read_csv_column(tmp_path / "csv/discount_dates", "discount_date") == [
        "2024-03-04",
        "2024-03-11",
    ]
    assert_rows_equal(
        _csv_export(spark, tmp_path, "stores").read(),
        [(*store[:6], store[7]) for store in awkward.STORES],
    )
    job_by_table = {
        "orders": "order_line_pricing",
        "assortment": "product_assortment_build",
        "staffing": "staffing_plan",
    }
    for table_name, job in job_by_table.items():
        assert_rows_equal(
            _csv_export(spark, tmp_path, table_name).read(),
            run_sql(awkward_dir, load_sql(job))[1],
        )


def test_failure_while_filtering_customers_loses_no_rows(spark, awkward_dir, tmp_path):
    def failing_filter(shoppers_df, _):
        return shoppers_df.withColumn("name", F.raise_error("disk full").cast("string"))

    with mock.patch.object(
        jobs.customers, "who_ordered", failing_filter
    ), pytest.raises(Exception, match="disk full"):
        jobs.active_customers(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        _csv_export(spark, tmp_path, "customers").read(), awkward.SHOPPERS
    )


def test_rerun_after_crash_mid_swap_exports_only_active_customers(
    spark, awkward_dir, tmp_path
):
    def crash_after_moving_old_files(session, targets, move=folders.move):
        move(session, targets)
        if "csv-replaced" in str(targets):
            raise OSError

    with mock.patch.object(
        folders, "move", crash_after_moving_old_files
    ), pytest.raises(OSError):
        jobs.active_customers(spark, awkward_dir, str(tmp_path))
    customer_ids = sorted(shopper[0] for shopper in awkward.SHOPPERS)
    assert _read_csv_column(tmp_path / "csv-replaced", "customer_id") == customer_ids
    jobs.active_customers(spark, awkward_dir, str(tmp_path))
    assert _read_csv_column(tmp_path / "csv/customers", "customer_id") == [
        cid for cid in customer_ids if cid != "cu_1"
    ]


def test_reexport_overwrites_only_matching_date_partition(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "first",
        order_lines=[line(1, "A", "2024-01-01", 1), line(2, "A", "2024-01-02", 2)],
    )
    second_dir = write_tables(
        tmp_path / "second", order_lines=[line(3, "A", "2024-01-02", 5)]
    )
    jobs.export_order_lines(spark, first_dir, str(tmp_path))
    totals_df = jobs.export_order_lines(spark, second_dir, str(tmp_path))
    assert_rows_equal(
        totals_df.select("order_date", "quantity"),
        [(date(2024, 1, 1), 1), (date(2024, 1, 2), 5)],
    )
    partitions = {
        path.name: _read_csv_column(path, "quantity")
        for path in (tmp_path / "csv/order_lines").glob("*/")
    }
    assert partitions == {
        "order_date=2024-01-01": ["1"],
        "order_date=2024-01-02": ["5"],
    }


def test_holiday_extrapolation_fills_missing_years_and_is_idempotent(spark, tmp_path):
    events = [
        (3, "holiday", "Leap", date(2024, 2, 29), -3),
        (5, "holiday", "Fair", date(2027, 5, 1), -3),
        (6, "holiday", "Fair", date(2025, 6, 1), -3),
        (9, "discount", "Sale", date(2025, 7, 1), 0),
    ]
    data_dir = write_tables(tmp_path, calendar_events=events)
    calendar_df = jobs.extend_holiday_calendar(
        spark, data_dir, str(tmp_path), 2026, 2028
    )
    expected = [
        (date(2026, 6, 4), "Fair", 10),
        (date(2028, 3, 3), "Leap", 11),
        (date(2028, 6, 4), "Fair", 12),
    ]
    assert_rows_equal(
        calendar_df.filter("is_new").select("calendar_day", "holiday_name", "event_no"),
        expected,
    )
    assert jobs.calendar.extrapolate_holidays(
        Table(spark, f"{tmp_path}/calendar_events").read(), 2026, 2028
    ).isEmpty()


def test_pricing_applies_promotion_to_markup_and_member_discount_to_price_idempotently(
    spark, tmp_path
):
    rates = {
        "cost_price": "10",
        "markup": "1.50",
        "normal_day_discount": "0.10",
        "holiday_discount": "0.30",
    }
    data_dir = write_tables(
        tmp_path / "data",
        products=[
            {"product_id": "A", **{name: Decimal(rate) for name, rate in rates.items()}}
        ],
        shoppers=awkward.SHOPPERS,
        calendar_events=awkward.CALENDAR_EVENTS,
        order_lines=[
            line(1, "A", "2024-03-05"),
            line(2, "A", "2024-03-04"),
            line(3, "A", "2024-03-11", 70, customer_id="CU_1"),
            line(4, "A", "2024-03-11", 71),
        ],
    )
    jobs.order_line_pricing(spark, data_dir, str(tmp_path))
    priced_df = jobs.order_line_pricing(spark, data_dir, str(tmp_path)).select(
        "day_type", "unit_price"
    )
    assert_rows_equal(
        priced_df,
        [
            ("normal", Decimal("25.00")),
            ("discount", Decimal("23.50")),
            ("holiday", Decimal("17.43")),
        ],
    )


def test_basket_category_cap_either_retains_or_drops_each_line(
    spark, awkward_dir, tmp_path
):
    dropped_df = jobs.basket_category_cap(spark, awkward_dir, str(tmp_path)).select(
        "line_order_id"
    )
    retained_df = (
        Table(spark, f"{tmp_path}/limited_baskets")
        .read()
        .filter("stays")
        .select("line_order_id")
    )
    assert_rows_equal(
        dropped_df.union(retained_df),
        {(row["line_order_id"],) for row in awkward.ORDER_LINES},
    )
