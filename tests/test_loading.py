"""Tests for load and merge jobs: row rejection reasons, idempotency and recovery from interrupted runs."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward
from tests.by_hand import Stockroom, sort_by_time
from tests.support import (
    assert_rows_equal,
    make_landing_rows,
    line,
    read_records,
    run_sql,
    stop_before_writing,
    table,
    write_tables,
)
from tillworks.plans import load_sql
from tillworks.plans.loading import jobs
from tillworks.sources.inputs import read_tables
from tillworks.sources.landing import read_landing
from tillworks.sources.stored import Table
from tillworks.warehouse.running import IncrementalWarehouse
from tillworks.warehouse.tables import WAREHOUSE_TABLES, Warehouse


def _run_reference_sql(data_dir, job):
    return run_sql(data_dir, load_sql(job.__name__))[1]


@pytest.mark.parametrize(
    "job", [jobs.load_order_files, jobs.merge_order_files, jobs.merge_customer_files]
)
def test_reloading_same_files_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        job(spark, awkward_dir, str(tmp_path)), _run_reference_sql(awkward_dir, job)
    )


def test_quarantine_records_first_rejection_reason_after_interrupted_load(
    spark, awkward_dir, tmp_path
):
    with stop_before_writing("order_quarantine"):
        jobs.load_order_files(spark, awkward_dir, str(tmp_path))
    rejected_df = jobs.load_order_quarantine(spark, awkward_dir, str(tmp_path)).filter(
        "file_name = 'orders/a.csv'"
    )
    line_numbers = {
        "duplicate_key": [3, 4],
        "field_count": [5, 7, 8],
        "missing_value": [9],
        "bad_value": [6, 10, 11, 12, 13, 14, 15, 17, 18, 19],
        "too_long": [20],
        "unknown_product": [22],
    }
    raw_lines = awkward.ORDER_FILES["orders/a.csv"]
    expected = [
        ("orders/a.csv", n, reason, raw_lines[n - 1])
        for reason, numbers in line_numbers.items()
        for n in numbers
    ]
    assert_rows_equal(rejected_df, expected)


def test_corrected_or_resent_line_is_either_loaded_or_quarantined(spark, tmp_path):
    def load_orders(run_name, product_ids, *records):
        raw_lines = [
            "line_order_id,product_id,quantity,order_datetime",
            *[f"{r},2025-01-01 08:00:00" for r in records],
        ]
        data_dir = write_tables(
            tmp_path / run_name,
            landing_lines=make_landing_rows({"orders/a": raw_lines}),
            products=list(zip(product_ids)),
        )
        rejected_df = jobs.load_order_quarantine(spark, data_dir, str(tmp_path)).select(
            "line_no", "reason"
        )
        loaded_df = (
            Table(spark, f"{tmp_path}/loaded_orders").read().select("line_order_id")
        )
        return sorted(row[0] for row in loaded_df.collect()), sorted(
            map(tuple, rejected_df.collect())
        )

    assert load_orders("first", "A", "LN_1,A,1", "LN_2,B,1") == (
        ["LN_1"],
        [(3, "unknown_product")],
    )
    assert load_orders("repaired", "AB", "LN_1,A,1", "LN_2,B,1") == (
        ["LN_1", "LN_2"],
        [],
    )
    assert load_orders("resent", "AB", "LN_1,A,x", "LN_1,A,1") == (
        ["LN_1", "LN_2"],
        [(2, "bad_value"), (3, "duplicate_key")],
    )


def test_reloading_earlier_source_restores_data_partitioned_by_date(spark, tmp_path):
    def write_source(name, **tables):
        return write_tables(
            tmp_path / name, **{**dict.fromkeys(WAREHOUSE_TABLES, ()), **tables}
        )

    lines = [line(1, None, "2024-01-01"), line(2, None, "2024-01-02")]
    original_dir = write_source("a", stores=[("ST_1",), ("ST_2",)], order_lines=lines)
    for data_dir in (original_dir, write_source("b", stores=[("ST_3",)]), original_dir):
        report_df = jobs.load_warehouse(spark, data_dir, str(tmp_path))
    tables = Warehouse(spark, f"{tmp_path}/warehouse").tables
    loaded_counts_df = report_df.filter("rows_loaded > 0").select(
        "table_name", "rows_loaded"
    )
    assert_rows_equal(loaded_counts_df, [("stores", 2), ("order_lines", 2)])
    assert_rows_equal(
        tables["stores"].read().select("store_id"), [("ST_1",), ("ST_2",)]
    )
    one_day_df = tables["order_lines"].read().filter("order_date = '2024-01-02'")
    assert re.search(
        r"PartitionFilters: \[[^\]]*order_date",
        one_day_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_load_built_tables_enforces_constraints_and_reports_same_counts_on_rerun(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        stores=[("ST_1", "North"), ("ST_2", "Far Too Long")],
        employees=[],
        shoppers=[("CU_1", "n" * 51)],
        master_catalogue=[],
        calendar_events=[
            (1, "holiday", "Thaw", date(2024, 3, 11), 0),
            (2, "discount", "Sale", date(2024, 3, 4), 0),
        ],
        products=[
            dict(
                product_id=product_id,
                store_id=store_id,
                subcategory="Tea",
                cost_price=Decimal(cost),
                markup=Decimal(1),
            )
            for product_id, store_id, cost in [
                ("A", "ST_1", 2),
                ("B", "ST_2", 2),
                ("C", None, 60_000_000),
            ]
        ],
        order_lines=[
            line(n, product_id, "2024-05-01", customer_id="CU_1")
            for n, product_id in enumerate("ABC")
        ],
    )
    # Rejecting B's store cascades to B and its dependent rows; C's price doubles and overflows its column.
    expected = [
        ("stores", 2, 1, 1),
        ("customers", 1, 0, 1),
        ("orders", 3, 1, 2),
        ("discount_dates", 1, 1, 0),
    ]
    expected += [
        (name, 3, 2, 1) for name in ("products", "vendor_prices", "markup_discount")
    ]
    expected += [(name, 4, 4, 0) for name in ("holiday_lookup", "holiday_dates")]
    for _ in range(2):
        assert_rows_equal(
            jobs.load_built_tables(spark, data_dir, str(tmp_path)).filter(
                "rows_read > 0"
            ),
            expected,
        )


def test_inserted_lines_update_stock_exactly_once_after_interrupted_load(
    spark, tmp_path
):
    history = sort_by_time(
        [
            row
            for row in awkward.ORDER_LINES
            if row["order_datetime"] < datetime(2024, 3, 5)
        ]
    )
    records = [
        f"{row['line_order_id']},{row['product_id'] or ''},{row['order_datetime']:%F %T},{row['quantity']}"
        for row in awkward.ORDER_LINES
    ]
    header = "line_order_id,product_id,order_datetime,quantity"
    landing_rows = make_landing_rows(
        {"orders/a": [header, *records[:90]], "orders/b": [header, *records[90:]]}
    )
    data_dir = write_tables(
        tmp_path / "data",
        **{**awkward.TABLES, "order_lines": history, "landing_lines": landing_rows},
    )

    static_tables = read_records(data_dir, "restock_schedule"), read_records(
        data_dir, "products"
    )
    valid_product_ids = {None, *[product[0] for product in awkward.PRODUCTS]}
    new_lines = {
        r["line_order_id"]: r
        for r in awkward.ORDER_LINES
        if r["product_id"] in valid_product_ids and r not in history
    }.values()
    insert_counts = Counter(row["product_id"] for row in new_lines)
    expected = [
        (
            before[0],
            before[5],
            insert_counts[before[0]],
            *[after[n] - before[n] for n in range(1, 5)],
            after[5],
        )
        for before, after in zip(
            Stockroom(history, *static_tables).totals(),
            Stockroom([*history, *new_lines], *static_tables).totals(),
        )
    ]
    lines_df, schedule_df, products_df = read_tables(
        spark, data_dir, "order_lines", "restock_schedule", "products"
    )
    IncrementalWarehouse(
        spark, f"{tmp_path}/running_warehouse", schedule_df, products_df
    ).open(lines_df)
    with stop_before_writing("inventory_log"):
        jobs.load_orders_update_stock(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        jobs.load_orders_update_stock(spark, data_dir, str(tmp_path)), expected
    )
    log_df = Table(spark, f"{tmp_path}/running_warehouse/inventory_log").read()
    assert_rows_equal(log_df, Stockroom([*history, *new_lines], *static_tables).log())


def test_load_without_restock_writes_only_affected_products(spark, tmp_path):
    products_df = table(
        spark,
        "products",
        [{"product_id": product_id, "shelf_life": 2} for product_id in "ABC"],
    )
    schedule = [
        ("A", date(2024, 1, 1), 10),
        ("B", date(2024, 1, 1), 5),
        ("C", date(2024, 1, 8), 4),
    ]
    warehouse = IncrementalWarehouse(
        spark, str(tmp_path), table(spark, "restock_schedule", schedule), products_df
    )
    warehouse.open(table(spark, "order_lines", [line(1, "A", "2024-01-01 09:00")]))

    def load_order(label, record):
        files = {
            f"orders/{label}": [
                "line_order_id,product_id,order_datetime,quantity",
                record,
            ]
        }
        warehouse.load(table(spark, "landing_lines", make_landing_rows(files)), label)

    with stop_before_writing("trading_days"):
        load_order("quiet", "LN_2,A,2024-01-02 09:00:00,3")
    load_order("restock", "LN_3,C,2024-01-08 09:00:00,6")

    assert_rows_equal(
        warehouse.stock.revised("quiet").select("product_id", "on_hand"), [("A", 6)]
    )
    expected_without_restock = [
        ("A", 9, 1, 0, 3, 0, 0, 6),
        ("B", 5, 0, 0, 0, 0, 0, 5),
        ("C", 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows_equal(warehouse.movements("quiet"), expected_without_restock)
    expected_with_restock = [
        ("A", 6, 0, 0, 0, 0, 6, 0),
        ("B", 5, 0, 0, 0, 0, 5, 0),
        ("C", 0, 1, 4, 4, 2, 0, 0),
    ]
    assert_rows_equal(warehouse.movements("restock"), expected_with_restock)
    assert [dtype for _, dtype in warehouse.movements("quiet").dtypes] == [
        "string",
        *["bigint"] * 7,
    ]


def test_only_batches_before_first_error_in_each_file_are_staged(strained, tmp_path):
    def make_csv_lines(*quantities):
        return [
            "line_order_id,order_datetime,quantity",
            *[f"LN_{n},2025-01-01 08:00:00,{n}" for n in quantities],
        ]

    files = {
        "orders/clean": make_csv_lines(1, 2, 3, 4, 5),
        "orders/bad_value": make_csv_lines(1, 2, 3, 4, "x", 6, 7),
        "orders/repeat": make_csv_lines(1, 2, 3, 1, 5),
        "orders/at_once": make_csv_lines("x", 2),
        "orders/empty": make_csv_lines(),
    }
    data_dir = write_tables(
        tmp_path / "data", landing_lines=make_landing_rows(files), products=[]
    )
    assert_rows_equal(
        jobs.load_batch_rollback(strained, data_dir, str(tmp_path), batch_size=2),
        [
            ("orders/clean", 5, 5, 3, None, "complete"),
            ("orders/bad_value", 7, 4, 2, 6, "stopped"),
            ("orders/repeat", 5, 2, 1, 5, "stopped"),
            ("orders/at_once", 2, 0, 0, 2, "stopped"),
            ("orders/empty", 0, 0, 0, None, "complete"),
        ],
    )
    staged_df = (
        Table(strained, f"{tmp_path}/staged_orders")
        .read()
        .filter("file_name = 'orders/bad_value'")
    )
    assert_rows_equal(
        staged_df.select("quantity", "batch_no"), [(1, 1), (2, 1), (3, 2), (4, 2)]
    )


def test_load_resume_appends_no_rows_on_rerun(spark, awkward_dir, tmp_path):
    appended_count = jobs.load_resume(spark, awkward_dir, str(tmp_path)).count()
    assert jobs.load_resume(spark, awkward_dir, str(tmp_path)).count() == 0
    assert (
        Table(spark, f"{tmp_path}/resumed_orders").read().count()
        == len(awkward.ORDER_LINES) + appended_count
    )


def test_upserted_price_rules_persist_after_source_files_are_removed(spark, tmp_path):
    products = [
        {"product_id": product_id, "markup": Decimal("1.00")} for product_id in "ABC"
    ]
    for run_no, record in enumerate(["A,2", "B,", "B,"]):
        landing_rows = make_landing_rows(
            {f"markup/{min(run_no, 1)}": ["product_id,markup", record, "D,1"]}
        )
        data_dir = write_tables(
            tmp_path / f"data{run_no}", products=products, landing_lines=landing_rows
        )
        rules_df = jobs.upsert_markup_files(spark, data_dir, str(tmp_path))
    expected = [
        ("A", Decimal("2.00"), "markup/0"),
        ("B", None, "markup/1"),
        ("C", Decimal("1.00"), None),
    ]
    assert_rows_equal(rules_df.select("product_id", "markup", "source_file"), expected)
    assert Table(spark, f"{tmp_path}/markup_quarantine").read().count() == 2


def test_monthly_summary_includes_lines_journalled_before_interruption(
    spark, awkward_dir, tmp_path
):
    baseline_dir = write_tables(
        tmp_path / "data", **{**awkward.TABLES, "landing_lines": []}
    )
    jobs.product_month_summary(spark, baseline_dir, str(tmp_path))
    with stop_before_writing("product_month_summary"):
        jobs.product_month_summary(spark, awkward_dir, str(tmp_path))
    summary_df = jobs.product_month_summary(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        summary_df, _run_reference_sql(awkward_dir, jobs.product_month_summary)
    )


def test_restarted_warehouse_load_completes_and_supports_publish_and_cascade_delete(
    spark, awkward_dir, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with stop_before_writing("vendor_offers"):
        jobs.load_warehouse(spark, awkward_dir, str(tmp_path))
    assert (
        warehouse.tables["products"].exists()
        and not warehouse.tables["order_lines"].exists()
    )
    assert_rows_equal(
        jobs.load_warehouse(spark, awkward_dir, str(tmp_path)),
        _run_reference_sql(awkward_dir, jobs.load_warehouse),
    )
    assert all(
        len(versioned_table.labels()) == 1
        for versioned_table in warehouse.tables.values()
    )
    assert dict(warehouse.tables["products"].read().dtypes)["rating"] == "decimal(3,1)"
    assert_rows_equal(
        warehouse.quarantines["employees"].read().select("emp_id", "reason"),
        [("EM_3", "overflow"), ("EM_4", "too_long"), ("EM_6", "overflow")],
    )

    with mock.patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        warehouse.publish("jdbc:made-up", batch_size=10)
    assert [call.args[1] for call in mock_jdbc.call_args_list] == list(WAREHOUSE_TABLES)
    assert mock_jdbc.call_args.kwargs["properties"]["batchsize"] == "10"

    jobs.cascade_delete(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(
        warehouse.tables["stores"].read().select("store_id"),
        [("ST_1",), ("ST_10",), ("ST_4",)],
    )
    assert warehouse.tables["products"].read().filter("store_id = 'ST_2'").count() == 0


def test_interrupted_cascade_delete_removes_all_dependent_rows_on_retry(
    spark, awkward_dir, tmp_path
):
    with stop_before_writing("products"):
        jobs.cascade_delete(spark, awkward_dir, str(tmp_path))
    expected_counts = [
        (name, rows_after)
        for name, _, _, rows_after in _run_reference_sql(
            awkward_dir, jobs.cascade_delete
        )
    ]
    assert_rows_equal(
        jobs.cascade_delete(spark, awkward_dir, str(tmp_path)).select(
            "table_name", "rows_after"
        ),
        expected_counts,
    )
    assert_rows_equal(
        jobs.cascade_delete(spark, awkward_dir, str(tmp_path)),
        [(name, n, 0, n) for name, n in expected_counts],
    )


def test_read_landing_preserves_line_numbers_across_input_splits(spark, tmp_path):
    files = {
        "orders/big.csv": [f"line {n}" * (n % 4) for n in range(400)],
        "markup/é 1%+.csv": ["only"],
    }
    for file_name, raw_lines in files.items():
        path = tmp_path / "two words" / "landing" / file_name
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(raw_lines), encoding="utf-8")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    assert_rows_equal(
        read_landing(session, str(tmp_path / "two words")), make_landing_rows(files)
    )


def test_load_built_tables_raises_on_duplicate_key_before_writing(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        **{**awkward.TABLES, "stores": awkward.STORES + awkward.STORES[:1]},
    )
    with pytest.raises(ValueError, match="A key is repeated in .*stores"):
        jobs.load_built_tables(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "built_warehouse").exists()
