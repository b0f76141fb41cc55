"""Billing, buying, reordering by planned levels, seasonal scenarios and suggestions."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.by_hand import sort_by_time
from tests.support import (
    assert_rows_equal,
    line,
    read_records,
    run_sql,
    get_shuffle_row_counts,
    get_stage_metrics,
    table,
    write_tables,
)
from tillworks.operators import purchasing, suggestions
from tillworks.plans import load_sql
from tillworks.plans.inventory.jobs import planned_level_reorder
from tillworks.plans.reports.jobs import frequent_subcategory_sets, seasonal_what_if
from tillworks.plans.trade import jobs
from tillworks.sources.stored import Table
from tillworks.workspace import stage


def _make_product(name, category, **more):
    return {
        "product_id": name,
        "category": category,
        "cost_price": Decimal(5),
        "markup": Decimal(1),
        **more,
    }


def test_fixed_prices_hold_and_a_second_billing_run_doubles_nothing(spark, tmp_path):
    goods = ["stamp", "cake", "odd", "unknown"]
    data_dir = write_tables(
        tmp_path / "data",
        products=[
            _make_product(
                "stamp", "Post", subcategory="Stamps", holiday_discount=Decimal("0.30")
            ),
            _make_product(
                "cake", "Bakery", subcategory="Stamps", holiday_discount=Decimal("0.30")
            ),
            {"product_id": "odd"},
        ],
        master_catalogue=[
            (1, "Post", "Stamps", None, None, False, False),
            (2, "Bakery", "Stamps", None, None, False),
        ],
        shoppers=[{"customer_id": "CU_1", "recurring": "Recurring", "membership": 1}],
        calendar_events=[(1, "holiday", "Fair", date(2024, 6, 1), 0)],
        order_lines=[
            line(n, name, "2024-06-01", order_id="OR_1", customer_id="CU_1")
            for n, name in enumerate(goods)
        ]
        + [line(9, "cake", "2024-06-01")],
    )
    for _ in range(2):
        assert_rows_equal(
            jobs.order_billing(spark, data_dir, str(tmp_path)),
            [("OR_1", 2, 2, 1, 0, 20, 16)],
        )
    billed = Table(spark, f"{tmp_path}/billing/billed_lines").read()
    set_aside = Table(spark, f"{tmp_path}/billing/lines_set_aside").read()
    assert_rows_equal(
        billed.select("product_id", "applied_discount"),
        [("stamp", 0), ("cake", Decimal("0.40"))],
    )
    reasons = [("LN_2", "no_price"), ("LN_3", "unknown_product"), ("LN_9", "no_order")]
    assert_rows_equal(set_aside.select("line_order_id", "reason"), reasons)


def test_the_cheapest_vendor_depends_on_the_quantity(spark):
    offers = [
        ("near", "VE_1", None, None, "tea", Decimal(2)),
        ("far", "VE_2", None, Decimal(45), "tea", Decimal(1)),
    ]
    bookings = [(1, 9), (8, 4), (14, 6), (15, 49), (22, 25), (22, 25), (29, 51)]
    schedule = table(
        spark,
        "restock_schedule",
        [("tea", date(2024, 1, day), units) for day, units in bookings],
    )
    breaks = purchasing.price_breaks(table(spark, "vendor_offers", offers))
    orders = purchasing.build_purchase_orders(
        purchasing.aggregate_weekly_demand(schedule), breaks
    )
    assert_rows_equal(
        orders.selectExpr("units", "vendor_unique_id", "double(total_cost)"),
        [
            (9, "near", 19.8),
            (10, "near", 20.0),
            (49, "far", 94.0),
            (50, "far", 90.0),
            (51, "far", 90.9),
        ],
    )


def test_a_stronger_season_shifts_the_mix_but_not_the_units(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        products=[_make_product("seed", "Garden"), _make_product("loaf", None)],
        master_catalogue=[{"entry_no": 1, "category": "Garden", "season": "Spring"}],
        order_lines=[
            line(1, "seed", "2024-04-01", 3),
            line(2, "loaf", "2024-04-01", 4),
        ],
        shoppers=[],
        calendar_events=[],
    )
    scenarios = seasonal_what_if(spark, data_dir).filter("season_weight IN (1.5, 2)")
    assert_rows_equal(
        scenarios.selectExpr("string(season_weight)", "category", "units", "margin"),
        [("1.50", "Garden", 3.0, 15.0), ("1.50", "Unknown", 4.0, 20.0)]
        + [("2.00", "Garden", 3.5, 17.5), ("2.00", "Unknown", 3.5, 17.5)],
    )


def test_reordering_by_planned_levels_equals_a_walk_through_the_lines(
    spark, awkward_dir
):
    levels = {
        row[:2]: row[3:6]
        for row in run_sql(awkward_dir, load_sql("stock_level_plan"))[1]
    }
    day_types = {
        row[0]: row[1] for row in run_sql(awkward_dir, load_sql("event_days"))[1]
    }
    stock, expected = {}, []
    for row in {
        row["line_order_id"]: row
        for row in sort_by_time(read_records(awkward_dir, "order_lines"))
    }.values():
        key = row["product_id"], day_types.get(row["order_datetime"].date(), "normal")
        if row["quantity"] > 0 and key in levels:
            threshold, target, opening = levels[key]
            left = after = stock.get(key[0], opening) - row["quantity"]
            while after <= threshold:
                after += target - threshold
            stock[key[0]] = after
            if after > left:
                expected.append((row["line_order_id"], left, after))
                assert after <= target
    requests = planned_level_reorder(spark, awkward_dir)
    assert_rows_equal(
        requests.select("line_order_id", "stock_left", "stock_after"), expected
    )


def test_a_set_of_subcategories_is_frequent_from_five_baskets_on(spark, tmp_path):
    baskets = ["abc"] * 4 + ["aab", "ac", "d", "x"]
    items = [(order, name) for order, basket in enumerate(baskets) for name in basket]
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            line(n, name, "2024-01-01", order_id=str(order))
            for n, (order, name) in enumerate(items)
        ],
        products=[{"product_id": name, "subcategory": name.upper()} for name in "abcd"],
    )
    expected = {"A": 6, "B": 5, "C": 5, "AB": 5, "AC": 5}
    rows = [
        (list(names), len(names), count, count / 7) for names, count in expected.items()
    ]
    assert_rows_equal(frequent_subcategory_sets(spark, data_dir), rows)


def _generate_baskets() -> list[set[str]]:
    """Baskets around a few themes, most with a bag, and six bulk orders."""
    chance = random.Random(4)
    names = [f"PR_{n}" for n in range(150)]
    staples = ["bag", "bag", *names[:3]]
    themed = [
        {*chance.sample(names[4 * (n % 15) :][:5], 2), *chance.sample(staples, 2)}
        for n in range(300)
    ]
    return themed + [set(chance.sample(names, 125)) for _ in range(6)]


@pytest.mark.parametrize("bulk_products", [2, 100])
def test_rules_equal_a_count_of_all_pairs_wherever_bulk_orders_begin(
    strained, bulk_products
):
    baskets = _generate_baskets()
    own = Counter(name for basket in baskets for name in basket)
    both = Counter(pair for basket in baskets for pair in permutations(basket, 2))
    expected = [
        (a, b, count, count / own[a])
        for (a, b), count in both.items()
        if count >= 5
        and 10 * count >= own[a]
        and count * len(baskets) >= 2 * own[a] * own[b]
    ]
    rows = [
        {"order_id": str(number), "product_id": name}
        for number, basket in enumerate(baskets)
        for name in basket
    ]
    assert_rows_equal(
        suggestions.mine_association_rules(
            table(strained, "order_lines", rows), bulk_products
        ),
        expected,
    )


def test_a_customer_gets_the_ten_surest_products_that_are_new_to_them(spark, tmp_path):
    items = [
        (number, name)
        for number, basket in enumerate(_generate_baskets())
        for name in sorted(basket)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            line(
                n,
                name,
                "2024-01-01",
                order_id=f"OR_{order}",
                customer_id=f"CU_{order % 70}",
            )
            for n, (order, name) in enumerate(items)
        ],
        products=[(name,) for name in {name for _, name in items} - {"PR_7"}],
        shoppers=[(f"CU_{n}",) for n in range(60)],
    )
    picks = jobs.likely_purchases(spark, data_dir).collect()
    assert_rows_equal(picks, run_sql(data_dir, load_sql("likely_purchases"))[1])
    assert max(row.pick_rank for row in picks) == 10


def test_pairs_are_counted_without_being_shuffled(spark):
    rows = [
        {"order_id": str(n), "product_id": f"PR_{n % 3}_{item}"}
        for n in range(30)
        for item in range(20)
    ]
    staged = []

    def noting(result):
        result.collect()
        staged.append((result.columns, get_shuffle_row_counts(result)))
        return stage(result)

    with mock.patch.object(suggestions, "stage", noting):
        assert (
            suggestions.mine_association_rules(
                table(spark, "order_lines", rows)
            ).count()
            == 3 * 20 * 19
        )
    (shuffles,) = [
        counts
        for columns, counts in staged
        if "suggested" in columns and "unasked" in columns
    ]
    assert sum(shuffles) <= 2 * len(rows) + 3 * 20 * 19 + 100


def test_lanes_for_best_sellers_and_for_heavy_buyers_change_no_pick(strained, tmp_path):
    items = [
        (number, name)
        for number, basket in enumerate(_generate_baskets())
        for name in sorted(basket)
    ]
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            line(
                n,
                name,
                "2024-01-01",
                order_id=f"OR_{order}",
                customer_id=f"CU_{order % 70}",
            )
            for n, (order, name) in enumerate(items)
        ],
        products=[(name,) for name in {name for _, name in items}],
        shoppers=[(f"CU_{n}",) for n in range(70)],
    )
    everyone = mock.Mock(**{"test.return_value": F.lit(True)})
    with mock.patch.multiple(
        suggestions, LANE_BASKETS=7, find_hot_keys=lambda *_: everyone
    ):
        assert_rows_equal(
            jobs.likely_purchases(strained, data_dir),
            run_sql(data_dir, load_sql("likely_purchases"))[1],
        )


def test_suggestions_take_few_passes_over_the_lines_also_with_a_bulk_order(
    strained, tmp_path
):
    items = [
        (order, f"PR_{(order + item) % 40}")
        for order in range(2000)
        for item in range(3)
    ]
    items += [(2000, f"PR_{n}") for n in range(120)]
    data_dir = write_tables(
        tmp_path,
        order_lines=[
            line(
                n,
                name,
                "2024-01-01",
                order_id=f"OR_{order}",
                customer_id=f"CU_{order % 40}",
            )
            for n, (order, name) in enumerate(items)
        ],
        products=[(f"PR_{n}",) for n in range(120)],
        shoppers=[(f"CU_{n}",) for n in range(40)],
    )
    stages = get_stage_metrics(
        strained, lambda: jobs.likely_purchases(strained, data_dir, f"{tmp_path}/out")
    )
    assert sum(stage.inputRecords() for stage in stages) < 10 * len(items)
    picks = Table(strained, f"{tmp_path}/out/suggestions/picks").read()
    assert_rows_equal(picks, run_sql(data_dir, load_sql("likely_purchases"))[1])


def test_picks_hold_with_missing_ids_repeated_rows_and_orders_that_customers_share(
    spark, tmp_path
):
    items = [
        (number, name)
        for number, basket in enumerate(_generate_baskets())
        for name in sorted(basket)
    ]
    lines = [
        line(
            n,
            name,
            "2024-01-01",
            order_id=f"OR_{order}",
            customer_id=f"CU_{(order + n % 2) % 70}",
        )
        for n, (order, name) in enumerate(items)
    ]
    for start, column in enumerate(["order_id", "customer_id", "product_id"]):
        for row in lines[start::17]:
            row[column] = None
    data_dir = write_tables(
        tmp_path,
        order_lines=lines + lines[::3],
        products=2 * [(name,) for name in {name for _, name in items}],
        shoppers=2 * [(None,), *[(f"CU_{n}",) for n in range(60)]],
    )
    expected = run_sql(data_dir, load_sql("likely_purchases"))[1]
    assert expected
    assert_rows_equal(jobs.likely_purchases(spark, data_dir), expected)


def test_no_baskets_give_no_picks(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, order_lines=[], products=[("PR_1",)], shoppers=[("CU_1",)]
    )
    assert jobs.likely_purchases(spark, data_dir).isEmpty()
