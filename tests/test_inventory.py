"""Tests for inventory replay, daily restocking, allocation and reordering against reference implementations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.by_hand import Stockroom, sort_by_time
from tests.support import (
    assert_rows_equal,
    line,
    read_records,
    run_sql,
    stop_before_writing,
    table,
    write_tables,
)
from tillworks.operators import fifo, restocking
from tillworks.plans import load_sql
from tillworks.plans.inventory import jobs
from tillworks.sources.inputs import read_tables
from tillworks.sources.stored import Table


def _build_reference_model(data_dir, schedule=None):
    lines = sort_by_time(read_records(data_dir, "order_lines"))
    return Stockroom(
        lines,
        schedule or read_records(data_dir, "restock_schedule"),
        read_records(data_dir, "products"),
    )


def _assert_vendors_supply_their_products(log, data_dir):
    offer_ids_by_product = defaultdict(set)
    for offer in read_records(data_dir, "vendor_offers"):
        offer_ids_by_product[offer["product_id"]].add(offer["vendor_unique_id"])
    assert all(
        entry.vendor_unique_id in (offer_ids_by_product[entry.product_id] or {None})
        for entry in log
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_replay_batches_and_log_match_reference_model(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    reference = _build_reference_model(data_dir)
    assert_rows_equal(
        jobs.inventory_replay(spark, data_dir, str(tmp_path)), reference.closing()
    )
    assert_rows_equal(Table(spark, f"{tmp_path}/replay/log").read(), reference.log())
    trading_days = {
        (row["order_datetime"].date(),) for row in read_records(data_dir, "order_lines")
    }
    assert_rows_equal(
        Table(spark, f"{tmp_path}/replay/trading_days").read(), trading_days
    )


def test_replay_log_is_idempotent_and_references_valid_vendors(
    strained, awkward_dir, tmp_path
):
    jobs.inventory_replay_log(strained, awkward_dir, str(tmp_path))
    log = jobs.inventory_replay_log(strained, awkward_dir, str(tmp_path)).collect()
    assert_rows_equal(
        [entry[:4] for entry in log], _build_reference_model(awkward_dir).log()
    )
    _assert_vendors_supply_their_products(log, awkward_dir)


def test_monthly_trend_includes_inactive_months_and_carries_stock_forward(
    strained, awkward_dir
):
    category_by_product = {
        row["product_id"]: row["category"]
        for row in read_records(awkward_dir, "products")
    }
    movements = Counter()
    for (product_id, day, movement_type), units in _build_reference_model(
        awkward_dir
    ).moves.items():
        movements[
            category_by_product[product_id], day.replace(day=1), movement_type
        ] += units
    months = sorted(
        {
            row["order_datetime"].date().replace(day=1)
            for row in read_records(awkward_dir, "order_lines")
        }
    )
    expected = []
    for category in set(category_by_product.values()) - {None}:
        stock = 0
        for month in months:
            received, sold, lost, expired = (
                movements[category, month, k]
                for k in ("received", "sold", "lost", "expired")
            )
            stock += received - sold - expired
            expected.append((category, month, received, sold, lost, expired, stock))
    assert_rows_equal(jobs.inventory_trend(strained, awkward_dir), expected)


def test_restock_plan_backtest_matches_reference_model(spark, awkward_dir):
    columns, rows = run_sql(awkward_dir, load_sql("restock_plan"))
    plan = [dict(zip(dict(columns), row)) for row in rows]
    period_by_product = {row["product_id"]: row["period_days"] for row in plan}
    totals = _build_reference_model(awkward_dir, plan).totals()
    expected = []
    for period_days in set(period_by_product.values()):
        group = [
            metrics
            for product_id, *metrics in totals
            if period_by_product.get(product_id) == period_days
        ]
        received, sold, lost, expired, on_hand = map(sum, zip(*group))
        rates = (sold / (sold + lost), expired / received)
        expected.append(
            (period_days, len(group), received, sold, lost, expired, on_hand, *rates)
        )
    assert_rows_equal(jobs.restock_plan_backtest(spark, awkward_dir), expected)


def test_restock_periods_are_aligned_to_first_sale_timestamp(spark):
    lines = [
        line(1, "A", "2024-01-01 15:00:00", 60),
        line(2, "A", "2024-01-31 14:59:59", 40),
        line(3, "A", "2024-01-31 15:00:00", -1),
    ]
    plan_df = restocking.build_restock_plan(
        table(spark, "order_lines", lines),
        table(spark, "products", [{"product_id": "A", "shelf_life": 31}]),
    )
    assert_rows_equal(
        plan_df,
        [("A", date(2024, 1, 1), 30, 100, 113), ("A", date(2024, 1, 31), 30, -1, -1)],
    )


def test_fifo_allocation_matches_reference_sql_across_block_boundaries(
    strained, awkward_dir
):
    allocated_df = fifo.allocate_stock(
        *read_tables(strained, awkward_dir, "order_lines", "stock_batches"),
        block_units=4,
    )
    assert_rows_equal(
        allocated_df, run_sql(awkward_dir, load_sql("fifo_allocation"))[1]
    )


def test_threshold_reorder_matches_sequential_simulation(strained, awkward_dir):
    shelf_life = {
        row["product_id"]: row["shelf_life"]
        for row in read_records(awkward_dir, "products")
    }
    stock = Counter()
    for batch in read_records(awkward_dir, "stock_batches"):
        stock[batch["product_id"]] += max(batch["on_hand_qty"], 0)
    reorder_qty = {product_id: max(stock[product_id], 24) for product_id in shelf_life}
    offers = read_records(awkward_dir, "vendor_offers")
    offers = [
        offer
        for offer in offers
        if offer["vendor_id"] and offer["per_item_cost"] is not None
    ]
    offers.sort(
        key=lambda offer: (offer["per_item_cost"], offer["vendor_unique_id"]),
        reverse=True,
    )
    cheapest_offers = {
        offer["product_id"]: offer for offer in offers if offer["per_item_cost"] >= 0
    }

    expected = []
    for row in {
        row["line_order_id"]: row
        for row in sort_by_time(read_records(awkward_dir, "order_lines"))
    }.values():
        product_id, sold_at = row["product_id"], row["order_datetime"]
        if product_id not in shelf_life or row["quantity"] <= 0:
            continue
        threshold = math.ceil(reorder_qty[product_id] / 5)
        stock[product_id] = stock_after_sale = stock[product_id] - row["quantity"]
        while stock[product_id] < threshold:
            stock[product_id] += reorder_qty[product_id]
        if ordered_qty := stock[product_id] - stock_after_sale:
            expiry = (
                None
                if shelf_life[product_id] is None
                else sold_at.date() + timedelta(shelf_life[product_id])
            )
            vendor_terms = (None, None, None)
            if offer := cheapest_offers.get(product_id):
                cost = ordered_qty * offer["per_item_cost"] + (
                    offer["delivery_fee"] or 0
                )
                vendor_terms = (offer["vendor_id"], offer["vendor_unique_id"], cost)
            reorder_fields = (
                threshold,
                stock_after_sale,
                ordered_qty,
                stock[product_id],
                expiry,
            )
            expected.append(
                (
                    row["line_order_id"],
                    product_id,
                    sold_at,
                    *reorder_fields,
                    *vendor_terms,
                )
            )
    assert len(expected) > 20
    assert_rows_equal(jobs.threshold_reorder(strained, awkward_dir), expected)


DAY = date(2024, 7, 1)


@pytest.fixture
def stockroom_dir(tmp_path):
    yesterday = DAY - timedelta(1)
    return write_tables(
        tmp_path / "data",
        products=[
            {"product_id": "milk", "shelf_life": 2},
            {"product_id": "booked", "shelf_life": 5},
            {"product_id": "salt", "shelf_life": None},
            {"product_id": "nothing", "shelf_life": 1},
        ],
        stock_batches=[
            ("milk", 4, None, yesterday),
            ("milk", 4, None, yesterday),
            ("milk", -9, None, yesterday),
            ("milk", 3, None, DAY),
            ("booked", 0, None, DAY + timedelta(5)),
            ("nothing", 0, None, yesterday),
            ("salt", 1, None, None),
            ("unknown", 7, None, yesterday),
        ],
        restock_schedule=[
            ("milk", DAY, 10),
            ("milk", DAY, -1),
            ("booked", DAY, 6),
            ("salt", DAY, 2),
            ("nothing", DAY, 0),
            ("unknown", DAY, 5),
            ("salt", DAY + timedelta(4), None),
        ],
        vendor_offers=[
            ("VO_1", "VE_1", None, None, "milk"),
            ("VO_2", "VE_2", None, None, "milk"),
        ],
    )


def test_daily_restock_is_idempotent_and_carries_state_forward(
    spark, stockroom_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    with stop_before_writing("inventory"):
        jobs.restock_and_cleanup_day(spark, stockroom_dir, output_dir)
    for _ in range(2):
        assert_rows_equal(
            jobs.restock_and_cleanup_day(spark, stockroom_dir, output_dir),
            [
                ("milk", 3, None, DAY, False),
                ("milk", 10, DAY, DAY + timedelta(2), True),
                ("salt", 1, None, None, False),
                ("salt", 2, DAY, None, True),
            ],
        )
        log = jobs.restock_and_cleanup_log(spark, stockroom_dir, output_dir).collect()
        delivered_units = {"milk": 10, "booked": 6, "salt": 2, "nothing": 0}
        expected_restocks = [
            (product_id, "Restock", DAY, None, units)
            for product_id, units in delivered_units.items()
        ]
        assert_rows_equal(
            [entry[:5] for entry in log],
            [*expected_restocks, ("milk", "Expired", None, DAY, 8)],
        )
        _assert_vendors_supply_their_products(log, stockroom_dir)

    later_day = DAY + timedelta(4)
    log = jobs.restock_and_cleanup_log(
        spark, stockroom_dir, output_dir, later_day
    ).drop("vendor_unique_id")
    assert_rows_equal(log, [("milk", "Expired", None, later_day, 13)])
