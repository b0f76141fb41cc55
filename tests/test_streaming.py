"""Tests for streaming jobs: arbitrary micro-batch boundaries, late and duplicate lines, and crashes between writes."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime
from unittest import mock

import pytest

from tests import awkward
from tests.by_hand import Stockroom, sort_by_time
from tests.support import (
    assert_rows_equal,
    ingest_lines,
    line,
    read_records,
    run_sql,
    simulate_crash_before_commit,
    stop_before_writing,
    table,
    write_tables,
)
from tillworks.plans import load_sql
from tillworks.plans.streams import jobs
from tillworks.sources import folders
from tillworks.sources.inputs import read_table, read_tables
from tillworks.sources.stored import Table
from tillworks.streaming.files import OrderFileLoader
from tillworks.streaming.sales import (
    TradingDayTracker,
    LinePricer,
    PeriodSalesAggregator,
)
from tillworks.streaming.stock import RestockTrigger, StockUpdater, line_number_order
from tillworks.warehouse.files import OrderLoader


def _build_reference_model(data_dir, lines):
    return Stockroom(
        lines,
        read_records(data_dir, "restock_schedule"),
        read_records(data_dir, "products"),
    )


def _get_stream_dirs(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


def _run_reference_sql(data_dir, query_name):
    return run_sql(data_dir, load_sql(query_name))[1]


@pytest.fixture
def halves(spark):
    """Split the edge-case order lines into two random micro-batches so that duplicates span both."""
    lines = random.Random(1).sample(awkward.ORDER_LINES, len(awkward.ORDER_LINES))
    return table(spark, "order_lines", lines[:150]), table(
        spark, "order_lines", lines[150:]
    )


def test_stock_by_date_matches_full_history_replay(spark, sample_dir, tmp_path):
    expected = _build_reference_model(
        sample_dir, sort_by_time(read_records(sample_dir, "order_lines"))
    )
    assert_rows_equal(
        jobs.stream_inventory(spark, sample_dir, str(tmp_path)), expected.totals()
    )
    log = Table(spark, f"{tmp_path}/streams/stock_by_date/inventory_log").read()
    assert_rows_equal(log.drop("vendor_unique_id"), expected.log())


def test_stock_by_arrival_processes_out_of_order_dates_by_line_number(
    strained, tmp_path
):
    without_arrivals = {
        name: rows for name, rows in awkward.TABLES.items() if name != "order_arrivals"
    }
    data_dir = write_tables(tmp_path, **without_arrivals)
    lines = sorted(
        read_records(data_dir, "order_lines"),
        key=lambda row: int(row["line_order_id"][3:]),
    )
    reference_model = _build_reference_model(data_dir, lines)
    assert sorted(reference_model.totals()) != sorted(
        _build_reference_model(data_dir, sort_by_time(lines)).totals()
    )

    late_line_counts = Counter()
    is_late_by_day = {}
    latest_day = date.min
    for row in {row["line_order_id"]: row for row in lines}.values():
        day = row["order_datetime"].date()
        late_line_counts[row["product_id"]] += day < latest_day
        is_late_by_day.setdefault(day, day < latest_day)
        latest_day = max(latest_day, day)
    late_received = Counter()
    for product, day, reason, units in reference_model.log():
        late_received[product] += (
            units if reason == "Restock" and is_late_by_day[day] else 0
        )
    expected = [
        (*totals, late_line_counts[totals[0]], late_received[totals[0]])
        for totals in reference_model.totals()
    ]
    assert_rows_equal(jobs.stream_inventory_late_orders(strained, data_dir), expected)


def test_late_line_triggers_missed_restock_and_consumes_oldest_lot_first(
    spark, tmp_path
):
    products = table(spark, "products", [{"product_id": "milk", "shelf_life": 3}])
    schedule = table(
        spark, "restock_schedule", [("milk", date(2024, 1, day), 10) for day in (1, 8)]
    )
    job = StockUpdater(
        spark,
        *_get_stream_dirs(tmp_path),
        schedule,
        products,
        arrival=line_number_order(),
    )
    lines = [line(1, "milk", "2024-01-08", 4), line(2, "milk", "2024-01-01", 3)]
    job.apply(table(spark, "order_lines", lines), "batch_0")
    assert_rows_equal(
        job.stock.read().first().lots, [(date(2024, 1, 4), 7), (date(2024, 1, 11), 6)]
    )


def test_stock_updater_handles_crash_between_writes_and_date_split_across_batches(
    spark, awkward_dir, tmp_path
):
    lines = sort_by_time(awkward.ORDER_LINES)
    job = StockUpdater(
        spark,
        *_get_stream_dirs(tmp_path),
        *read_tables(spark, awkward_dir, "restock_schedule", "products"),
    )
    ingest_lines(job, table(spark, "order_lines", lines[:200]))
    with stop_before_writing("inventory_log"):
        ingest_lines(job, table(spark, "order_lines", lines[195:]))
    job.catch_up()
    expected = _build_reference_model(awkward_dir, lines)
    assert_rows_equal(job.totals(), expected.totals())
    assert_rows_equal(job.log.read().drop("vendor_unique_id"), expected.log())


def test_stock_updater_scans_each_micro_batch_once_and_leaves_nothing_cached(
    spark, tmp_path
):
    products = table(spark, "products", [{"product_id": "milk", "shelf_life": 3}])
    schedule = table(
        spark, "restock_schedule", [("milk", date(2024, 1, day), 10) for day in (1, 8)]
    )
    job = StockUpdater(spark, *_get_stream_dirs(tmp_path), schedule, products)
    initial_lines = [line(1, "milk", "2024-01-01", 4), line(2, None, "2024-01-01")]
    null_id_line = {**line(3, "milk", "2024-01-08", 3), "line_order_id": None}
    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    for lines in (2 * initial_lines, [], [*initial_lines, null_id_line, null_id_line]):
        query = ingest_lines(job, table(spark, "order_lines", lines))
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            lines
        )
    assert_rows_equal(job.totals(), [("milk", 20, 7, 0, 6, 7)])
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


def test_restock_triggers_once_when_job_crashes_after_recording_day(
    spark, awkward_dir, halves, tmp_path
):
    job = RestockTrigger(
        spark,
        *_get_stream_dirs(tmp_path),
        *read_tables(spark, awkward_dir, "restock_schedule", "products"),
    )
    with stop_before_writing("inventory"):
        ingest_lines(job, halves[0])
    ingest_lines(job, halves[1])
    assert_rows_equal(
        job.fired_restocks(), _run_reference_sql(awkward_dir, "stream_restock_trigger")
    )
    restocks = [
        entry
        for entry in _build_reference_model(awkward_dir, awkward.ORDER_LINES).log()
        if entry[2] == "Restock"
    ]
    assert_rows_equal(job.log.read().drop("vendor_unique_id"), restocks)


def _apply_with_a_replayed_batch(job, batches):
    for batch_id in (0, 1, 1):
        job.apply(batches[batch_id], f"batch_{batch_id}")


def _ingest_with_a_replayed_batch(job, batches):
    ingest_lines(job, batches[0])
    ingest_lines(job, batches[1])
    simulate_crash_before_commit(job)
    job.catch_up()


def test_days_are_recorded_once(spark, awkward_dir, halves, tmp_path):
    job = TradingDayTracker(spark, *_get_stream_dirs(tmp_path))
    _ingest_with_a_replayed_batch(job, halves)
    assert_rows_equal(job.read(), _run_reference_sql(awkward_dir, "stream_day_tracker"))


def test_lines_are_priced_once(spark, awkward_dir, halves, tmp_path):
    static_tables = read_tables(
        spark, awkward_dir, "products", "shoppers", "calendar_events"
    )
    job = LinePricer(spark, *_get_stream_dirs(tmp_path), *static_tables)
    _ingest_with_a_replayed_batch(job, halves)
    assert_rows_equal(
        job.read().drop("order_date", "month"),
        _run_reference_sql(awkward_dir, "stream_line_discounts"),
    )


def test_period_sales_count_each_micro_batch_once(spark, awkward_dir, halves, tmp_path):
    job = PeriodSalesAggregator(
        spark, *_get_stream_dirs(tmp_path), read_table(spark, awkward_dir, "products")
    )
    _apply_with_a_replayed_batch(job, halves)
    assert_rows_equal(
        job.sales.read().drop("day"),
        _run_reference_sql(awkward_dir, "stream_period_sales"),
    )


def test_interrupted_backfill_ingests_each_batch_once(spark, awkward_dir, tmp_path):
    with stop_before_writing("period_sales"):
        jobs.stream_period_sales(spark, awkward_dir, str(tmp_path))
    sales = jobs.stream_period_sales(spark, awkward_dir, str(tmp_path))
    assert_rows_equal(sales, _run_reference_sql(awkward_dir, "stream_period_sales"))


def test_live_job_resumes_from_backfill_checkpoint(spark, awkward_dir, tmp_path):
    history = jobs.stream_day_tracker(spark, awkward_dir, str(tmp_path)).collect()
    job_dir = f"{tmp_path}/streams/day_tracker"
    job = TradingDayTracker(spark, f"{job_dir}/landing", job_dir)
    new_lines = [line(900, None, "2025-02-01"), line(901, None, "2024-03-04")]
    table(spark, "order_lines", new_lines).write.mode("append").parquet(job.landing_dir)
    query = job.start(processingTime="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read(), [*history, (date(2025, 2, 1),)])


def test_landing_files_are_loaded_once_despite_crash(spark, awkward_dir, tmp_path):
    def write_landing_files(file_names):
        for file_name in file_names:
            path = tmp_path / "landing" / file_name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                "".join(
                    f"{text}\r\n" for text in awkward.ORDER_FILES[file_name]
                ).encode()
            )

    job = OrderFileLoader(
        spark, *_get_stream_dirs(tmp_path), read_table(spark, awkward_dir, "products")
    )
    file_names = sorted(awkward.ORDER_FILES)
    write_landing_files(file_names[:1])
    job.catch_up()
    write_landing_files(file_names[1:])
    with stop_before_writing("order_quarantine"):
        job.catch_up()
    job.catch_up()
    assert_rows_equal(
        job.target.orders.read(), _run_reference_sql(awkward_dir, "load_order_files")
    )
    rejected_rows = [
        row
        for row in _run_reference_sql(awkward_dir, "load_order_quarantine")
        if row[0] in file_names
    ]
    assert_rows_equal(job.target.quarantine.read(), rejected_rows)


def test_backfill_preserves_line_numbers_and_raw_text(spark, tmp_path):
    header = "line_order_id,order_datetime,quantity"
    record_template = "LN_{},2025-01-01 08:00:00,1"
    raw_lines = [
        ("orders/gap", 1, header),
        ("orders/gap", 5, record_template.format(1)),
    ]
    raw_lines += [
        ("orders/return", 1, header),
        ("orders/return", 2, record_template.format(2) + "\r"),
    ]
    data_dir = write_tables(tmp_path / "data", landing_lines=raw_lines, products=[])
    jobs.stream_order_file_load(spark, data_dir, str(tmp_path))
    target = OrderLoader(spark, f"{tmp_path}/streams/order_files")
    assert_rows_equal(
        target.orders.read().select("line_order_id", "line_no"), [("LN_1", 5)]
    )
    assert_rows_equal(
        target.quarantine.read(), [("orders/return", 2, "bad_value", raw_lines[-1][2])]
    )


def test_recorded_arrival_times_determine_processing_order(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[("milk",)],
        restock_schedule=[("milk", date(2024, 1, 1), 10)],
        order_lines=[
            line(1, "milk", "2024-01-01", 3),
            line(2, "milk", "2024-01-02", 4),
        ],
        order_arrivals=[("LN_1", datetime(2024, 1, 9))],
    )
    assert_rows_equal(
        jobs.stream_inventory_late_orders(spark, data_dir),
        [("milk", 10, 3, 4, 0, 7, 1, 10)],
    )


def test_filesystem_calls_per_micro_batch_do_not_grow_with_history(spark, tmp_path):
    products = table(spark, "products", [(f"PR_{n}",) for n in range(50)])
    schedule = table(spark, "restock_schedule", [("PR_1", date(2024, 1, 1), 10)])
    call_counts = {}
    for num_versions in (10, 1000):
        for version in range(num_versions):
            version_dir = (
                tmp_path
                / f"{num_versions}/job/deducted_lines/version={version:06d}-append-earlier_{version}"
            )
            version_dir.mkdir(parents=True)
            (version_dir / "_SUCCESS").touch()
        job = StockUpdater(
            spark, *_get_stream_dirs(tmp_path / str(num_versions)), schedule, products
        )
        job.apply(
            table(spark, "order_lines", [line(1, "PR_1", "2024-01-01")]), "batch_0"
        )
        with mock.patch.object(folders, "_locate", wraps=folders._locate) as locate_spy:
            job.apply(
                table(spark, "order_lines", [line(2, "PR_1", "2024-01-02", 3)]),
                "batch_1",
            )
        call_counts[num_versions] = locate_spy.call_count
        assert_rows_equal(
            job.stock.written("batch_1").select("product_id", "on_hand"), [("PR_1", 6)]
        )
    assert call_counts[10] == call_counts[1000] < 5
    assert_rows_equal(job.totals().filter("received > 0"), [("PR_1", 10, 4, 0, 0, 6)])
