"""Tests for jobs that use random sampling: exact deterministic values and uniform, reproducible samples."""

from __future__ import annotations

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests import awkward
from tests.support import assert_rows_equal, read_records, run_sql, table
from tillworks.models.features import random_split
from tillworks.operators import pricing, vendors
from tillworks.plans import load_sql
from tillworks.plans.build import jobs
from tillworks.sources.stored import Table


def test_markups_use_latest_catalogue_entry_per_subcategory(strained, awkward_dir):
    expected_rules = {
        "Bread": ("1.50", False, True),
        "Glass": ("1.15", False, True),
        "Cookies": ("0.12", True, True),
    }
    subcategory_by_product = {
        row["product_id"]: row["subcategory"]
        for row in read_records(awkward_dir, "products")
    }
    rows = jobs.markup_table_build(strained, awkward_dir).collect()
    assert sorted(row.product_id for row in rows) == sorted(subcategory_by_product)
    for row in rows:
        markup, normal_day, holiday = expected_rules.get(
            subcategory_by_product[row.product_id], ("1.15", False, False)
        )
        assert row[1:4] == (Decimal(markup), normal_day, holiday)
        assert (row.normal_day_discount > 0, row.holiday_discount > 0) == (
            normal_day,
            holiday,
        )


def test_discount_rates_are_uniform_independent_and_invariant_to_row_order(spark):
    products = [
        {"product_id": f"PR_{n}", "subcategory": "Cookies"} for n in range(6000)
    ]
    catalogue_df = table(spark, "master_catalogue", awkward.MASTER_CATALOGUE)
    rules = pricing.price_rules(
        table(spark, "products", products), catalogue_df
    ).collect()
    rate_pair_counts = Counter(
        (row.normal_day_discount, row.holiday_discount) for row in rules
    )
    assert set(rate_pair_counts) == {
        (a, b) for a in pricing.NORMAL_DAY_RATES for b in pricing.HOLIDAY_RATES
    }
    assert all(420 < count < 580 for count in rate_pair_counts.values())
    assert_rows_equal(
        pricing.price_rules(
            table(spark, "products", products[::-1]).repartition(3), catalogue_df
        ),
        rules,
    )


def test_vendor_and_offer_ids_are_consecutive(strained, awkward_dir):
    codes = {
        subcategory: code
        for subcategory, _, code in run_sql(awkward_dir, load_sql("subcategory_codes"))[
            1
        ]
    }
    products = sorted(
        read_records(awkward_dir, "products"), key=lambda row: row["product_id"]
    )
    products = [row for row in products if row["subcategory"] is not None]
    vendor_numbers = {
        name: n
        for n, name in enumerate(
            dict.fromkeys(row["subcategory"] for row in products), 1
        )
    }
    products.sort(key=lambda row: vendor_numbers[row["subcategory"]])

    offers = {
        row.product_id: row
        for row in jobs.vendor_price_list(strained, awkward_dir).collect()
    }
    assert len(offers) == len(products)
    for offer_no, product in enumerate(products, 1):
        offer, subcategory, cost = (
            offers[product["product_id"]],
            product["subcategory"],
            product["cost_price"],
        )
        assert (offer.vendor_unique_id, offer.vendor_id) == (
            f"VO_{offer_no}",
            f"VE_{codes[subcategory]}_{vendor_numbers[subcategory]}",
        )
        assert (
            offer.per_item_cost is None
            if cost is None
            else 10 <= 100 * (cost - offer.per_item_cost) <= 30
        )
    vendor_fees = {(offer.vendor_id, offer.delivery_fee) for offer in offers.values()}
    assert len(vendor_fees) == len(vendor_numbers) and {
        fee for _, fee in vendor_fees
    } <= set(vendors.DELIVERY_FEES)


def test_discount_windows_exclude_holidays_and_fifteen_are_sampled(
    spark, awkward_dir, tmp_path
):
    holidays = {row[0] for row in run_sql(awkward_dir, load_sql("holiday_calendar"))[1]}

    def date_range(start, length):
        return {start + timedelta(offset) for offset in range(length)}

    windows = jobs.discount_windows(spark, awkward_dir, str(tmp_path)).collect()
    expected = [
        (s, n, max(date_range(s, n)))
        for s in date_range(date(2024, 1, 1), 366)
        for n in (1, 3, 7)
        if not date_range(s, n) & holidays
    ]
    assert_rows_equal([row[:3] for row in windows], expected)
    sampled_windows = [row for row in windows if row.picked]
    assert len(sampled_windows) == 15
    sampled_dates = {
        (day,)
        for row in sampled_windows
        for day in date_range(row.start_date, row.length_days)
    }
    assert_rows_equal(
        Table(spark, f"{tmp_path}/drawn_discount_dates").read(), sampled_dates
    )


@pytest.mark.parametrize(("visits", "held_out"), [(1, 1), (5, 1), (6, 2)])
def test_random_split_holds_out_twenty_percent_rounded_up(spark, visits, held_out):
    assert (
        random_split(spark.range(visits).toDF("visit_id"))
        .filter("subset = 'test'")
        .count()
        == held_out
    )


def test_random_split_is_uniform_over_ids_and_invariant_to_partitioning(
    spark, strained
):
    split_rows = random_split(spark.range(0, 40_000, 5).toDF("visit_id")).collect()
    quartile_counts = Counter(
        row.visit_id // 10_000 for row in split_rows if row.subset == "test"
    )
    assert quartile_counts.total() == 1600 and all(
        340 < count < 460 for count in quartile_counts.values()
    )
    assert_rows_equal(
        random_split(strained.range(0, 40_000, 5).repartition(7).toDF("visit_id")),
        split_rows,
    )
