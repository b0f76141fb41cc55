"""Tests for supplier refill requests from the order stream against a row-by-row reference implementation."""

from __future__ import annotations

import random

import pytest

from tests import awkward
from tests.by_hand import sort_by_time
from tests.support import (
    assert_rows_equal,
    ingest_lines,
    line,
    simulate_crash_before_commit,
    stop_before_writing,
    table,
)
from tillworks.operators import reordering
from tillworks.streaming.refills import RefillTrigger

THRESHOLD, REFILL = 5, 12


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "landing"), str(tmp_path / "job")


def _build_refill_terms(session, opening_stock, threshold=THRESHOLD):
    products_df = table(
        session,
        "products",
        [{"product_id": product_id} for product_id in opening_stock],
    )
    policy_df = products_df.selectExpr(
        "product_id", f"{threshold}L AS threshold", f"{REFILL}L AS refill_qty"
    )
    stock_df = table(session, "stock_batches", opening_stock.items())
    offers_df = table(session, "vendor_offers", [])
    return reordering.build_refill_terms(stock_df, products_df, offers_df, policy_df)


def _send_lines(job, lines):
    return ingest_lines(job, table(job.spark, "order_lines", lines).coalesce(2))


def _simulate_refills(batches, opening_stock):
    stock = dict(opening_stock)
    seen_line_ids = set()
    requests = []
    for row in (row for batch in batches for row in sort_by_time(batch)):
        product_id = row["product_id"]
        if (
            row["line_order_id"] not in seen_line_ids
            and product_id in stock
            and row["quantity"] > 0
        ):
            remaining_stock = stock[product_id] = stock[product_id] - row["quantity"]
            while stock[product_id] < THRESHOLD:
                stock[product_id] += REFILL
            if stock[product_id] > remaining_stock:
                requests.append(
                    (
                        row["line_order_id"],
                        remaining_stock,
                        stock[product_id] - remaining_stock,
                    )
                )
        seen_line_ids.add(row["line_order_id"])
    return requests, stock


def test_late_and_duplicate_lines_emit_requests_exactly_once_across_restarts(
    strained, place
):
    product_ids = sorted({row["product_id"] for row in awkward.ORDER_LINES} - {None})[
        1:
    ]
    opening_stock = {product_id: 3 * i for i, product_id in enumerate(product_ids)}
    shuffled_lines = random.Random(5).sample(
        awkward.ORDER_LINES, len(awkward.ORDER_LINES)
    )
    batches = [shuffled_lines[:200], shuffled_lines[150:]]
    with stop_before_writing("requests"):
        _send_lines(
            RefillTrigger(
                strained, *place, _build_refill_terms(strained, opening_stock)
            ),
            batches[0],
        )
    job = RefillTrigger(
        strained, *place, _build_refill_terms(strained, opening_stock, threshold=1000)
    )
    _send_lines(job, batches[1])
    simulate_crash_before_commit(job)
    job.catch_up()

    expected_requests, expected_stock = _simulate_refills(batches, opening_stock)
    assert len(expected_requests) > 20
    assert_rows_equal(
        job.requests.read().select("line_order_id", "stock_left", "order_qty"),
        expected_requests,
    )
    assert_rows_equal(
        job.stock().select("product_id", "on_hand"), expected_stock.items()
    )


def test_micro_batch_updates_state_only_for_its_products(spark, place):
    job = RefillTrigger(
        spark, *place, _build_refill_terms(spark, {f"PR_{n}": 10 for n in range(50)})
    )
    assert_rows_equal(
        job.stock().filter("product_id = 'PR_7'"), [("PR_7", 5, 0, 0, 10)]
    )
    _send_lines(job, [line(n, f"PR_{n}", "2024-01-02", 5) for n in range(50)])
    assert not job.requests.exists()

    (state_metrics,) = _send_lines(
        job, [line(50, "PR_7", "2024-01-01", 13)]
    ).lastProgress["stateOperators"]
    assert (state_metrics["numRowsUpdated"], state_metrics["numRowsTotal"]) == (1, 50)
    assert_rows_equal(
        job.requests.read().select("line_order_id", "stock_left", "order_qty"),
        [("LN_50", -8, 24)],
    )
    assert_rows_equal(
        job.stock().filter("product_id = 'PR_7'"), [("PR_7", 5, 18, 24, 16)]
    )
