"""Tests for stateful streaming jobs: deduplication keys, open periods and per-product inventory lots."""

from __future__ import annotations

import random
import time
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from tests import awkward
from tests.by_hand import Batch, Stockroom, sort_by_time
from tests.support import (
    assert_rows_equal,
    ingest_lines,
    line,
    read_records,
    run_sql,
    simulate_crash_before_commit,
    stop_before_writing,
    table,
)
from tillworks.operators import hot_keys, replay
from tillworks.plans import load_sql
from tillworks.plans.inventory.jobs import inventory_replay
from tillworks.sources.inputs import read_table, read_tables
from tillworks.streaming import live_stock
from tillworks.streaming.closing import PeriodFinalizer
from tillworks.streaming.live_stock import LiveStock, StockCount
from tillworks.streaming.once import NUM_SHARDS, OrderLineDeduplicator
from tillworks.streaming.sales import TradingDayTracker, LinePricer
from tillworks.streaming.stock import line_number_order

SHUFFLED_LINES = random.Random(2).sample(awkward.ORDER_LINES, len(awkward.ORDER_LINES))


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


def _send_lines(job, lines):
    return ingest_lines(job, table(job.spark, "order_lines", lines).coalesce(2))


def _get_state_metrics(query, metric_name):
    return [operator[metric_name] for operator in query.lastProgress["stateOperators"]]


def _build_reference_model(data_dir, lines):
    return Stockroom(
        lines,
        read_records(data_dir, "restock_schedule"),
        read_records(data_dir, "products"),
    )


def test_deduplicates_lines_without_reading_output(strained, place):
    job = OrderLineDeduplicator(strained, *place)
    _send_lines(job, [line(1, "tea", "2024-03-01"), line(1, "tea", "2024-03-01")])
    original_files = {
        path: path.read_bytes()
        for path in Path(job.output_dir).glob("month=*/*.parquet")
    }
    for path in original_files:
        # Corrupt the file so that any read of the output would fail.
        path.write_bytes(b"not Parquet")
    _send_lines(
        OrderLineDeduplicator(strained, *place),
        [line(1, "tea", "2024-03-01"), line(2, None, "1969-01-01")],
    )
    for path, content in original_files.items():
        path.write_bytes(content)
    assert_rows_equal(job.read().select("line_order_id"), [("LN_1",), ("LN_2",)])


def test_state_ttl_evicts_keys_without_dropping_late_lines(strained, tmp_path):
    def get_ids_after_duplicate(ttl):
        job = OrderLineDeduplicator(
            strained, f"{tmp_path}/{len(ttl)}/landing", f"{tmp_path}/{len(ttl)}", ttl
        )
        _send_lines(job, [line(1, "tea", "2024-03-01")])
        time.sleep(0.01)
        _send_lines(job, [line(2, "tea", "1999-01-01")])
        _send_lines(job, [line(1, "tea", "2024-03-01")])
        return sorted(row.line_order_id for row in job.read().collect())

    assert get_ids_after_duplicate("30 days") == ["LN_1", "LN_2"]
    assert get_ids_after_duplicate("1 millisecond") == ["LN_1", "LN_1", "LN_2"]


def test_day_tracker_deduplicates_per_shard_then_globally(strained, place):
    job = TradingDayTracker(strained, *place)
    query = _send_lines(
        job, [line(number, None, "2024-03-01") for number in range(20_000)]
    )
    assert _get_state_metrics(query, "numRowsTotal") == [1, NUM_SHARDS]
    assert_rows_equal(job.read(), [(date(2024, 3, 1),)])


def test_pricing_uses_stream_static_join_and_ignores_uncommitted_files(
    strained, awkward_dir, place
):
    job = LinePricer(
        strained,
        *place,
        *read_tables(strained, awkward_dir, "products", "shoppers", "calendar_events"),
    )
    _send_lines(job, SHUFFLED_LINES[:150])
    _send_lines(job, SHUFFLED_LINES[150:])
    simulate_crash_before_commit(job, f"{job.output_dir}/_spark_metadata")
    # The restart detects hot keys where earlier runs found none; the checkpointed state must stay valid.
    with mock.patch.object(hot_keys, "SAMPLE_FRACTION", 1.0):
        plan = job.catch_up()._jsq.explainInternal(False)

    expected = run_sql(awkward_dir, load_sql("stream_line_discounts"))[1]
    assert_rows_equal(
        strained.read.parquet(job.output_dir).drop("order_date", "month"), expected
    )
    assert strained.read.parquet(f"{job.output_dir}/month=*").count() > len(expected)
    assert not list(Path(job.folder).rglob("version=*"))
    assert (
        "StreamingDeduplicate" in plan
        and "SortMergeJoin [product_id" in plan
        and "_salt" in plan
    )


def test_period_closes_once_and_late_lines_go_to_side_table(strained, place):
    job = PeriodFinalizer(
        strained,
        *place,
        table(strained, "products", [{"product_id": "milk", "shelf_life": 2}]),
    )
    first_start = datetime(2024, 3, 7, 7)
    second_start = datetime(2024, 3, 10, 7)

    _send_lines(
        job,
        [
            line(1, "milk", "2024-03-10 02:30", 2),
            line(2, "milk", "2024-03-11 06:59:59", 3),
        ],
    )
    assert_rows_equal(job.closed.read(), [])
    _send_lines(
        job,
        [
            line(3, "milk", "2024-03-07 07:00", 4),
            line(4, "milk", "2024-03-11 07:00", 5),
        ],
    )
    assert_rows_equal(job.closed.read(), [("milk", first_start, 3, 2, 6)])
    query = _send_lines(
        job,
        [
            line(5, "milk", "2024-03-10 06:59:59", 7),
            line(6, "milk", "2024-03-10 07:00", -1),
        ],
    )

    assert_rows_equal(job.closed.read(), [("milk", first_start, 3, 2, 6)])
    assert_rows_equal(
        job.late.read(),
        [("milk", first_start, 3, "LN_5", datetime(2024, 3, 10, 6, 59, 59), 7)],
    )
    assert_rows_equal(job.open_periods(), [("milk", second_start, 3, 3, 7)])
    assert _get_state_metrics(query, "numRowsTotal") == [1]


def test_outlier_timestamps_do_not_close_periods_early_or_drop_lines(strained, place):
    job = PeriodFinalizer(
        strained,
        *place,
        table(strained, "products", [{"product_id": "salt", "shelf_life": 900}]),
    )
    _send_lines(job, [line(1, "salt", "2999-01-01"), line(2, "salt", "1960-01-01")])
    _send_lines(job, [line(3, "salt", datetime.now().isoformat())])
    assert_rows_equal(job.late.read().select("line_order_id"), [("LN_2",)])
    assert job.open_periods().count() == 2


def test_periods_and_late_lines_sum_to_batch_totals_after_crashes(
    strained, awkward_dir, place
):
    job = PeriodFinalizer(
        strained, *place, read_table(strained, awkward_dir, "products")
    )
    before_april = [
        row for row in SHUFFLED_LINES if row["order_datetime"] < datetime(2024, 4, 1)
    ]
    _send_lines(job, before_april[:150])
    with stop_before_writing("late_lines"):
        _send_lines(job, before_april[150:300])
    with stop_before_writing("closed_periods"):
        _send_lines(
            job,
            before_april[300:]
            + [row for row in SHUFFLED_LINES if row not in before_april],
        )
    job.catch_up()
    simulate_crash_before_commit(job)
    job.catch_up()

    periods = (
        job.closed.read()
        .union(job.open_periods())
        .select("product_id", "period_start")
        .collect()
    )
    assert len(periods) == len(set(periods)) and job.late.read().count() > 50
    totals = job.reconciled().selectExpr(
        "product_id",
        "period_start",
        "period_days",
        "lines + late_lines",
        "total_sold + late_sold",
    )
    assert_rows_equal(totals, run_sql(awkward_dir, load_sql("stream_period_sales"))[1])


def test_live_stock_matches_batch_replay_after_crashes_in_both_queries(
    strained, awkward_dir, place
):
    def create_job():
        return LiveStock(
            strained,
            *place,
            *read_tables(strained, awkward_dir, "restock_schedule", "products"),
        )

    lines = sort_by_time(awkward.ORDER_LINES)
    with stop_before_writing("fired_days"):
        _send_lines(create_job(), lines[:200])
    job = create_job()
    _send_lines(job, lines[195:])
    simulate_crash_before_commit(job)
    simulate_crash_before_commit(
        job.shelves, f"{job.shelves.output_dir}/_spark_metadata"
    )
    create_job().catch_up()

    expected = _build_reference_model(awkward_dir, lines)
    assert_rows_equal(job.inventory(), inventory_replay(strained, awkward_dir))
    assert_rows_equal(job.totals(), expected.totals())
    assert_rows_equal(job.inventory_log().drop("vendor_unique_id"), expected.log())


def test_live_stock_processes_out_of_order_dates_in_arrival_order(
    strained, awkward_dir, place
):
    static_tables = read_tables(strained, awkward_dir, "restock_schedule", "products")
    job = LiveStock(strained, *place, *static_tables, arrival=line_number_order())
    lines = awkward.ORDER_LINES[:360]
    _send_lines(job, lines[:12])
    _send_lines(job, lines[5:])
    expected = _build_reference_model(awkward_dir, lines)
    assert_rows_equal(job.inventory(), expected.closing())
    assert_rows_equal(job.totals(), expected.totals())


def test_micro_batch_without_restock_only_accesses_state_for_its_products(
    strained, place
):
    products = table(
        strained,
        "products",
        [{"product_id": f"PR_{n}", "shelf_life": 3} for n in range(50)],
    )
    restocks = [(f"PR_{n}", date(2024, 1, 1), 10) for n in range(50)] + [
        ("PR_404", date(2024, 1, 8), 1)
    ]
    schedule = table(strained, "restock_schedule", restocks)
    job = LiveStock(strained, *place, schedule, products)
    _send_lines(job, [line(1, "PR_1", "2024-01-01")])

    with mock.patch.multiple(job, products=None, schedule=None):
        query = _send_lines(
            job, [line(1, "PR_1", "2024-01-01"), line(2, "PR_2", "2024-01-06", 12)]
        )
    assert (
        _get_state_metrics(query, "numRowsUpdated"),
        _get_state_metrics(query, "numRowsTotal"),
    ) == ([1], [50])
    assert (
        _get_state_metrics(query, "customMetrics")[0][
            "rocksdbTotalBytesReadThroughIterator"
        ]
        == 0
    )

    table(strained, "order_lines", [line(3, None, "2024-01-08")]).write.mode(
        "append"
    ).parquet(job.landing_dir)
    queries = [job.start(), job.shelves.start()]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    expected = [
        ("PR_0", 10, 0, 0, 10, 0),
        ("PR_1", 10, 1, 0, 9, 0),
        ("PR_2", 10, 10, 2, 0, 0),
    ]
    assert_rows_equal(
        job.totals().where("product_id IN ('PR_0', 'PR_1', 'PR_2')"), expected
    )


def test_products_in_same_state_bucket_keep_separate_stock(
    strained, awkward_dir, place
):
    job = LiveStock(
        strained,
        *place,
        *read_tables(strained, awkward_dir, "restock_schedule", "products"),
    )
    lines = sort_by_time(awkward.ORDER_LINES)
    with mock.patch.object(live_stock, "RACKS", 2):
        _send_lines(job, lines[:200])
        query = _send_lines(job, lines[200:])
    assert _get_state_metrics(query, "numRowsTotal") == [2]
    expected = _build_reference_model(awkward_dir, lines)
    assert_rows_equal(job.inventory(), expected.closing())
    assert_rows_equal(job.totals(), expected.totals())
    assert_rows_equal(job.inventory_log().drop("vendor_unique_id"), expected.log())


def test_live_stock_initializes_from_stock_count_and_skips_already_counted_events(
    strained, awkward_dir, place
):
    lines = sort_by_time(awkward.ORDER_LINES)
    cutoff = lines[len(lines) // 3]["order_datetime"].date()
    stock_count = StockCount(read_table(strained, awkward_dir, "stock_batches"), cutoff)
    static_tables = read_tables(strained, awkward_dir, "restock_schedule", "products")
    _send_lines(
        LiveStock(strained, *place, *static_tables, count=stock_count),
        lines[20 : len(lines) // 2],
    )
    job = LiveStock(strained, *place, *static_tables, count=stock_count)
    _send_lines(job, lines)

    initial_lots = [
        (product, Batch(min(restock_date or cutoff, cutoff), expiry, units))
        for product, units, restock_date, expiry in awkward.STOCK_BATCHES
        if units > 0
    ]
    expected = Stockroom(
        [row for row in lines if row["order_datetime"].date() > cutoff],
        [
            row
            for row in read_records(awkward_dir, "restock_schedule")
            if (row["restock_date"] or cutoff) > cutoff
        ],
        read_records(awkward_dir, "products"),
        sorted(initial_lots, key=lambda entry: entry[1].restock_date),
    )
    assert_rows_equal(job.inventory(), expected.closing())
    assert_rows_equal(job.inventory_log().drop("vendor_unique_id"), expected.log())
    assert_rows_equal(
        job.totals().drop("received"),
        [(product, *rest) for product, _, *rest in expected.totals()],
    )
    assert any(restock_date <= cutoff for _, restock_date, _, _ in expected.closing())
    for mismatched_count in (None, stock_count._replace(day=date(2020, 1, 1))):
        with pytest.raises(ValueError, match="stock count that it began with"):
            LiveStock(strained, *place, *static_tables, count=mismatched_count).start()


def test_stockout_spans_first_lost_sale_to_next_restock(spark):
    daily_totals = [
        (1, 0, 2),
        (2, 5, 0),
        (3, 0, 1),
        (5, 0, 4),
        (6, 3, 7),
        (7, 9, 0),
        (8, 1, 0),
        (9, 0, 6),
    ]
    rows = [
        ("tea", date(2024, 1, day), received, lost)
        for day, received, lost in daily_totals
    ]
    stockouts = replay.find_stockouts(
        spark.createDataFrame(
            rows, "product_id string, day date, received long, lost long"
        )
    )
    assert_rows_equal(
        stockouts.selectExpr(
            "day(first_day)",
            "day(last_day)",
            "days_with_loss",
            "lost",
            "day(restocked_on)",
        ),
        [(1, 1, 1, 2, 2), (3, 5, 2, 5, 6), (6, 6, 1, 7, 7), (9, 9, 1, 6, None)],
    )


def _needs_key_replay(job) -> bool:
    """Return whether a restart would have to reinsert state store keys because a snapshot is missing."""
    suffixes = {
        path.suffix for path in Path(job.checkpoint_dir, "state").rglob("[0-9]*.*")
    }
    return ".changelog" in suffixes or ".zip" not in suffixes


def test_catch_up_snapshots_line_ids_to_avoid_key_replay_on_restart(strained, place):
    job = OrderLineDeduplicator(strained, *place)
    _send_lines(job, [line(number, "tea", "2024-03-01") for number in range(50)])
    assert not _needs_key_replay(job)
    query = _send_lines(
        job, [line(number, "tea", "2024-03-01") for number in range(45, 55)]
    )
    assert _get_state_metrics(query, "customMetrics")[0]["rocksdbGetCount"] == 10

    table(
        strained, "order_lines", [line(n, "tea", "2024-03-01") for n in (54, 55)]
    ).write.parquet(f"{place[0]}/live")
    query = job.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert _needs_key_replay(job)
    _send_lines(job, [line(number, "tea", "2024-03-01") for number in (1, 55, 56)])
    assert_rows_equal(
        job.read().select("line_order_id"), [(f"LN_{number}",) for number in range(57)]
    )


def test_state_update_parses_triggered_restock_days_once_for_all_products(strained):
    restock_days = list(range(100, 400))
    rows = [
        (
            f"PR_{n}",
            0,
            restock_days,
            [(1, 0, None, 100, 9, 102), (2, 2, 101, 101, 4, None)],
        )
        for n in range(20)
    ]
    events = (
        strained.createDataFrame(rows, live_stock._EVENTS_SCHEMA)
        .select(live_stock._events_to_json().alias("events"))
        .toPandas()
    )
    with mock.patch.object(
        live_stock.json, "loads", wraps=live_stock.json.loads
    ) as loads_spy:
        (ledger,) = live_stock._make_state_update_fn()(
            (0,), [events], mock.Mock(exists=False)
        )
    assert loads_spy.call_count == len(rows) + 1
    movements = [
        (100, 9, 0, 0, 0, True),
        (101, 0, 4, 0, 0, False),
        (103, 0, 0, 0, 5, False),
    ]
    assert list(ledger.itertuples(index=False, name=None)) == [
        (row[0], 0, *movement) for row in rows for movement in movements
    ]


def test_live_stock_with_initial_count_needs_no_key_replay_on_restart(
    strained, awkward_dir, place
):
    stock_count = StockCount(
        read_table(strained, awkward_dir, "stock_batches"), date(2024, 1, 1)
    )
    job = LiveStock(
        strained,
        *place,
        *read_tables(strained, awkward_dir, "restock_schedule", "products"),
        count=stock_count,
    )
    _send_lines(job, SHUFFLED_LINES[:30])
    assert (
        job.inventory().count() > 0
        and not _needs_key_replay(job)
        and not _needs_key_replay(job.shelves)
    )
