"""Test reports, profiles and plans against hand-computed values for a tiny retail chain dataset.

All names and addresses are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, write_tables
from tillworks.plans import get_all_jobs

# A Monday without an event, a Tuesday with a promotion, and a Saturday that is a holiday.
MON = date(2024, 1, 1)
TUE = date(2024, 1, 2)
SAT = date(2024, 6, 1)


def _make_order_line(
    line_number,
    order_id,
    customer_id,
    product_id,
    store_id,
    cashier_id,
    day,
    quantity,
    price,
    returned_at=None,
):
    ordered_at = datetime(day.year, day.month, day.day, 8 + line_number)
    price = None if price is None else Decimal(price)
    return (
        f"LN_{line_number}",
        order_id,
        customer_id,
        product_id,
        store_id,
        cashier_id,
        ordered_at,
        quantity,
        price,
        returned_at,
        True,
    )


# The pricing rules give unit prices of 4.00, 17.00 (member), 3.80 (promotion), 15.00 (holiday) and 3.40 (holiday).
LINES = [
    _make_order_line(
        1, "OR_9", "CU_2", "tea", "ST_1", "EM_1", MON, 2, 4, datetime(2024, 1, 8, 8, 59)
    ),
    _make_order_line(
        2, "OR_9", "CU_1", "pot", "ST_1", "EM_1", MON, 1, 18, datetime(2024, 1, 8, 10)
    ),
    _make_order_line(
        3, "OR_2", "CU_2", "tea", "ST_2", "EM_1", TUE, 3, None, datetime(1900, 1, 1)
    ),
    _make_order_line(
        4, "OR_3", "CU_2", "pot", "ST_1", "EM_2", SAT, 1, 15, datetime(2024, 1, 1)
    ),
    _make_order_line(5, "OR_3", "CU_404", "tea", "ST_1", "EM_2", SAT, 5, 3),
]
TABLES = {
    "order_lines": [*LINES, LINES[0]],
    "products": [
        (
            "tea",
            "ST_1",
            "Drinks",
            "Teas",
            "Tea",
            "Loose",
            Decimal(2),
            5,
            4.15,
            *map(Decimal, ("1", "0.1", "0.3")),
        ),
        (
            "pot",
            "ST_1",
            "Home",
            "Glass",
            "Pot",
            "Big",
            Decimal(10),
            400,
            3.0,
            *map(Decimal, ("1", "0", "0.5")),
        ),
        ("tin", "ST_1", "Drinks", "Teas", "Tea", "Tin", None, None, 1.0),
    ],
    "stores": [
        ("ST_1", "North", "Quay", 9, "Small", "Spacious", "High"),
        ("ST_2", "Far South", None, 5, "Large"),
    ],
    "shoppers": [
        (
            "CU_1",
            "Al Bo",
            18,
            "Male",
            "1-2",
            "a@X.example",
            "#1, Row, Quay, North, Town",
            "Non-Recurring",
            1,
        ),
        (
            "CU_2",
            "albo1",
            33,
            "Male",
            "2",
            "b@x.example",
            "North, Town",
            "One Time Customer",
            0,
        ),
        ("CU_3", None, 48, "Female", "2", None, None, "Non-Recurring", 0),
    ],
    "employees": [
        {
            "emp_id": "EM_1",
            "store_id": "ST_1",
            "department": "Checkout",
            "role": "Till",
            "hourly_rate": 10.0,
        },
        {
            "emp_id": "EM_2",
            "store_id": "ST_1",
            "department": "Office",
            "role": "Clerk",
            "hourly_rate": 15.0,
        },
    ],
    "vendor_offers": [
        ("VO_1", "VE_1", "A", Decimal(20), "tea", Decimal(2)),
        ("VO_2", "VE_2", "B", None, "tea", Decimal(1)),
    ],
    "restock_schedule": [("tea", MON, 7), ("pot", SAT, 2)],
    "stock_batches": [
        ("tea", 3, None, SAT),
        ("tea", 3, None, None),
        ("pot", 9, None, None),
        ("pot", -1, None, MON),
    ],
    "calendar_events": [
        (1, "holiday", "Fair", SAT, 0, 2.0, 1.5, ["Home"]),
        (2, "discount", "Sale", TUE, 0),
    ],
    "master_catalogue": [
        (
            1,
            "Drinks",
            "Teas",
            "2 weeks",
            *[None] * 4,
            [{"name": "Tea", "cost": Decimal(3)}, {"name": "Mate"}],
        )
    ],
    "cart_visits": [
        (n, MON, 10 * n, 2, "High", n % 2, "Normal Day", size)
        for n, size in enumerate([1, 2, 3, 4, 20])
    ],
}


def _md5_to_int(text, digits):
    return int(hashlib.md5(text.encode()).hexdigest()[:digits], 16)


def _first_density_point(values, smoothing):
    mean = sum(values) / len(values)
    bandwidth = (
        smoothing
        * math.sqrt(sum((v - mean) ** 2 for v in values) / (len(values) - 1))
        * len(values) ** -0.2
    )
    x = min(values) - 3 * bandwidth
    kernel_values = [math.exp(-(((x - v) / bandwidth) ** 2) / 2) for v in values]
    return x, sum(kernel_values) / len(values) / bandwidth / math.sqrt(2 * math.pi)


_LOOSE, _TIN = (
    ((1 + _md5_to_int(f"ST_1|Drinks|Teas|Tea|{variant}", 8)) / 2**32) ** 3.5
    for variant in ("Loose", "Tin")
)

# Job name -> (row filter, columns to select or None for all, expected rows). Decimals are written as floats.
CASES = {
    "store_month_margin": (
        "store_id = 'ST_1'",
        None,
        [
            ("ST_1", MON, "North", 2, 1, 3, 25.0, 14.0, 11.0, 0.44, 1.0),
            ("ST_1", SAT, "North", 2, 1, 6, 32.0, 20.0, 12.0, 0.375, -2.0),
        ],
    ),
    "price_what_if": (
        "member_discount = 0.05",
        None,
        [(0.05, True, 70.4, 30.4, 2.0), (0.05, False, 79.0, 39.0, 10.6)],
    ),
    "sales_report": (
        "label IN ('January', 'Fall')",
        None,
        [
            ("month", "January", 4, 3, 8, 26.0, 34.0),
            ("season", "Fall", None, None, None, None, None),
        ],
    ),
    "daily_sales_trend": (
        "day_index = 2",
        None,
        [(SAT, 2, 2, 18.0, -0.5, 1.5, -4.0, 44 / 3 - 4)],
    ),
    "day_flags": (
        "lines > 0",
        None,
        [
            (MON, "Normal Day", 0, "Winter", 0, 3),
            (TUE, "Normal Day", 1, "Winter", 1, 1),
            (SAT, "Fair", 1, "Summer", 5, 2),
        ],
    ),
    "category_store_sales": (
        "category = 'Drinks'",
        None,
        [
            ("ST_1", "Drinks", 2, 7, 23.0, 23 / 56, 2),
            ("ST_2", "Drinks", 1, 3, 0.0, None, 1),
        ],
    ),
    "return_rates": (
        "true",
        None,
        [("Drinks", 3, 1, 0, 0, 1, 8.0, 1 / 3), ("Home", 2, 0, 1, 1, 0, 0.0, 0.0)],
    ),
    "order_totals": (
        "order_id = 'OR_9'",
        None,
        [("OR_9", datetime(2024, 1, 1, 9), 2, 2, 3, 22.0, 26.0)],
    ),
    "basket_holiday_vs_normal": (
        "true",
        None,
        [("Normal Day", 2, 4, 4.0, 4.0, 5, 13.0), ("Holiday", 1, 2, 6.0, 6.0, 6, 18.0)],
    ),
    "basket_size_density": (
        "point_no = 0 AND series != 'Normal Day'",
        "x, density",
        [_first_density_point([5, 3, 6], 1.5)],
    ),
    "top_customers": (
        "measure = 'revenue'",
        "place, customer_id, amount",
        [(1, "CU_2", 23.0), (2, "CU_1", 18.0), (3, "CU_404", 3.0)],
    ),
    "customer_report": (
        "label IN ('Male', 'North')",
        None,
        [("gender", "Male", 2, 2 / 3), ("region", "North", 1, 1.0)],
    ),
    "membership_share_pivot": (
        "true",
        None,
        [("Non-Recurring", 2, 0.5, 0.5), ("One Time Customer", 1, 1.0, None)],
    ),
    "customer_purchase_patterns": (
        "customer_id = 'CU_2'",
        None,
        [("CU_2", "One Time Customer", 0, 3, 3, 6, 23.0, SAT, 76.0, "ST_1")],
    ),
    "customer_segments": (
        "true",
        "customer_id, segment, segment_size",
        [("CU_1", "111", 1), ("CU_2", "333", 1), ("CU_3", "inactive", 1)],
    ),
    "age_band_expansion": (
        "population = 'shoppers' AND age = 18",
        None,
        [("shoppers", 18, 0.22 / 5 / 0.98, 1, 1 / 3)],
    ),
    "employee_report": (
        "label IN ('ST_1', 'Till')",
        None,
        [("store_id", "ST_1", 2, 1.0, 12.5), ("role", "Till", 1, 0.5, 10.0)],
    ),
    "assortment_report": (
        "section = 'region'",
        None,
        [("region", "North", 1, 3, 2), ("region", "Far South", 1, 0, 0)],
    ),
    "markup_report": (
        "rate_name LIKE 'normal%'",
        "discounted, products, null_rates, mean_rate",
        [(True, 2, 1, 0.1), (False, 1, 0, 0.0)],
    ),
    "profile_numeric": (
        "column_name = 'cart_size'",
        None,
        [("cart_visits", "cart_size", 5, 6.0, 62.5**0.5, 1.0, 2.0, 3.0, 4.0, 20.0)],
    ),
    "profile_text": (
        "column_name = 'order_id'",
        None,
        [("order_lines", "order_id", 6, 3, 3, "OR_9", 3)],
    ),
    "profile_nulls": (
        "column_name = 'final_price'",
        None,
        [("order_lines", "final_price", 9, 6, 1, False, False)],
    ),
    "profile_longest_values": (
        "table_name = 'shoppers' AND column_name = 'name'",
        "max_length, longest_value",
        [(5, "Al Bo")],
    ),
    "value_histograms": (
        "series = 'shoppers.age' AND frequency > 0",
        "bin_no, bin_low, series_mean",
        [(1, 18.0, 33.0), (8, 32.0, 33.0), (15, 46.0, 33.0)],
    ),
    "value_densities": (
        "series = 'income' AND point_no = 0",
        "x, density",
        [_first_density_point([0, 10, 20, 30, 40], 1)],
    ),
    "audit_unique_keys": (
        "true",
        None,
        [
            ("order_lines", "line_order_id", "LN_1", 2, 1),
            ("shoppers", "phone_number", "2", 2, 2),
        ],
    ),
    "audit_foreign_keys": ("true", None, [("order_lines", "customer_id", "CU_404", 1)]),
    "audit_text_width": ("too_long > 0", None, [("stores", "region", 7, 1, "ST_2")]),
    "audit_decimal_fit": (
        "true",
        None,
        [("products", "tea", "rating", 4.15, 4.2, "rounded")],
    ),
    "fifo_allocation": (
        "product_id = 'tea'",
        "line_order_id, lot_no, allocated_qty",
        [("LN_1", 1, 2), ("LN_3", 1, 1), ("LN_3", 2, 2), ("LN_5", 2, 1)],
    ),
    "fifo_remaining_stock": (
        "true",
        None,
        [
            ("tea", 1, SAT, 3, 3, 0),
            ("tea", 2, None, 3, 3, 0),
            ("pot", 1, None, 9, 2, 7),
        ],
    ),
    "fifo_shortage": (
        "true",
        None,
        [("tea", 6, 10, 4, 1, "LN_5", datetime(2024, 6, 1, 13))],
    ),
    "supplier_order_requests": ("true", None, [("VE_2", MON, 1, 7, 7.0, 0.0, 7.0)]),
    "stock_level_plan": (
        "day_type = 'holiday'",
        None,
        [
            ("tea", "holiday", 3, 5, 22, 3, 19),
            ("pot", "holiday", 90, 1, 105, 9, 0),
            ("tin", "holiday", 90, 0, 0, 0, 0),
        ],
    ),
    "inventory_trend": (
        "category = 'Drinks'",
        None,
        [("Drinks", MON, 7, 5, 0, 0, 2), ("Drinks", SAT, 0, 0, 5, 2, 0)],
    ),
    "restock_plan": (
        "product_id = 'tea'",
        None,
        [("tea", MON, 3, 7, 8), ("tea", date(2024, 5, 30), 3, 5, 6)],
    ),
    "restock_plan_backtest": (
        "period_days = 3",
        None,
        [(3, 1, 8, 8, 2, 0, 0, 0.8, 0.0)],
    ),
    "store_traffic_forecast": (
        "calendar_day = '2024-06-01'",
        "store_id, expected_customers",
        [("ST_1", 110), ("ST_2", 86)],
    ),
    "category_weights": (
        "calendar_day = '2024-06-04'",
        "category, probability",
        [("Drinks", 1 / 2.4), ("Home", 1.4 / 2.4)],
    ),
    "demand_by_day_type": (
        "product_id = 'tea'",
        "day_type, units",
        [("normal", 2), ("discount", 3), ("holiday", 5)],
    ),
    "hierarchy_probabilities": (
        "variant = 'Tin'",
        "product_prob, path_prob",
        [(1.0, _TIN / (_LOOSE + _TIN))],
    ),
    "weighted_product_pick": (
        "order_id != 'OR_9'",
        "product_id, probability",
        [
            (None, None),
            ("pot", 1 / 3) if _md5_to_int("OR_3", 15) % 6 < 2 else ("tea", 2 / 3),
        ],
    ),
    "range_product_pick": (
        "true",
        None,
        [("ST_1", "Drinks", "tea", 10, 1.0), ("ST_1", "Home", "pot", 2, 1.0)],
    ),
    "cashier_assignment": (
        "true",
        "order_id, status",
        [("OR_9", "till_staff"), ("OR_2", "other_store"), ("OR_3", "other_department")],
    ),
    "customer_pool_assignment": (
        "true",
        None,
        [("OR_9", 0, "CU_1", 1), ("OR_2", 1, "CU_2", 1), ("OR_3", 2, "CU_3", 1)],
    ),
    "cart_report": (
        "section = 'discount' AND label = '1'",
        None,
        [("discount", "1", 2, 3.0, 3.0, 2**0.5)],
    ),
    "cart_box_stats": (
        "section = 'family_size'",
        None,
        [("family_size", "2", 5, 2.0, 3.0, 4.0, 1, 4, 1)],
    ),
    "cart_day_kind_density": (
        "point_no = 0",
        None,
        [("Normal Day", 0, *_first_density_point([1, 2, 3, 4, 20], 1))],
    ),
    "cart_correlation": (
        "column_a = 'income' AND column_b LIKE '%size'",
        "column_b, correlation",
        [("cart_size", 0.8), ("family_size", None)],
    ),
    "cart_feature_matrix": (
        "visit_id = 1",
        None,
        [(1, [2, 1], [0.0, 0.6 / 0.24**0.5], 2)],
    ),
    "subcategory_codes": (
        "true",
        "subcategory, code",
        [("Teas", "T"), ("Glass", "GLSS")],
    ),
    "renumber_order_lines": (
        "line_order_id < 'LN_4'",
        "new_line_id, new_order_id",
        [("LN_1", "OR_1"), ("LN_2", "OR_1"), ("LN_3", "OR_2")],
    ),
    "unique_emails": (
        "true",
        "login_email",
        [("albo12@x.example",), ("albo12_1@x.example",), ("2@post.example",)],
    ),
    "variant_rating_balance": ("product_id = 'tin'", None, [("tin", 2, 4.15, 4.15)]),
    "price_endings": (
        "product_id = 'tea'",
        "string(ending), shelf_price",
        [("0.29", 3.29), ("0.49", 3.49), ("0.99", 2.99)],
    ),
    # The 5% member discount reduces the pot to 19.00, and the 40% discount cap keeps its holiday price at 12.00.
    "order_billing": (
        "true",
        None,
        [
            ("OR_9", 2, 0, 0, 0, 28.0, 27.0),
            ("OR_2", 1, 0, 0, 0, 12.0, 10.8),
            ("OR_3", 2, 0, 0, 1, 40.0, 26.0),
        ],
    ),
    "weekly_purchase_orders": (
        "true",
        None,
        [
            ("tea", MON, 7, "VO_2", "VE_2", 1.1, 7.7),
            ("pot", date(2024, 5, 27), 2, None, None, None, None),
        ],
    ),
    "seasonal_what_if": (
        "season_weight = 2 AND season = 'Summer'",
        "category, units, sales, margin, base_sales",
        [("Drinks", 5.0, 17.0, 7.0, 17.0), ("Home", 1.0, 15.0, 5.0, 15.0)],
    ),
    # Tea has an opening stock of 3 units. It is restocked with 7 on Monday and 17 on the holiday; 5 remain on Tuesday.
    "planned_level_reorder": (
        "true",
        "line_order_id, threshold, stock_left, order_qty, total_cost",
        [("LN_1", 2, 1, 7, 7.0), ("LN_5", 5, 0, 17, 17.0)],
    ),
    "staffing_plan": (
        "role = 'Clerk'",
        "emp_id",
        [("EM_ST_1_7",), ("EM_ST_2_9",), ("EM_ST_2_10",)],
    ),
    "product_assortment_build": (
        "true",
        None,
        [("PR_ST_2_0001", "ST_2", "Drinks", "Teas", "Tea", "N/A", 3.0, 14)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(name):
        condition, columns, _ = CASES[name]
        df = (
            get_all_jobs()[name](spark, data_dir)
            .filter(condition)
            .selectExpr(*(columns or "*").split(", "))
        )
        return [
            [float(value) if isinstance(value, Decimal) else value for value in row]
            for row in df.collect()
        ]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_output_matches_hand_computed_values(results, name):
    assert_rows_equal(results[name].result(), CASES[name][2])
