"""A small retail chain dataset covering the edge cases of every business rule.

All names, phone numbers, addresses and malformed lines are synthetic test data.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import make_landing_rows, line

_rng = random.Random(7)
_choice = _rng.choice


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


LONG_ID = "X" * 24 + "_1"
HOT_PRODUCT = "PR_1"

STORES = [
    ("ST_1", "North", "Old Town", 900, "Large", "Spacious", "High", 100),
    ("ST_2", "North", "Quay, East", 500, "Medium", "Limited", "Low", 101),
    ("ST_10", "South", ' "Hill" ', 200, "Small", "Very Limited", "Medium", 102),
    ("ST_4", None, None, None, None, None, None, None),
    ("ST_5", "Far Too Long", "", 0, "large", "Roof", "low", -1),
    ("ST_6", "Üpland😀", "No Goods", 1, "Large", "Adequate", "Low", 103),
]

_SHELF_LIVES = [2, 5, 6, 12, 13, 30, 31, 90, 91, 0, None, -1]
_SUBCATEGORIES = [
    "Cookies",
    "Glass",
    "Berries",
    "Gluten-Free Cookies",
    "",
    "Crème 2",
    "Bread",
    "Breads",
    "茶",
    None,
]
_SUBCATEGORIES += [" Oats ", "B-r-d"]
_CATEGORIES = [
    "Bakery",
    "Bakery",
    "Freezer Treats",
    "Keepsakes",
    "Garden",
    "bakery",
    None,
]
_RATINGS = [
    4.15,
    4.1,
    1.005,
    5.0,
    1.0,
    3.333,
    4.9,
    2.0,
    0.99,
    99.94,
    99.95,
    math.nan,
    math.inf,
    None,
]
_COSTS = ["3.43", "3.44", "3.99", "4.00", "0.05", "12.35", "0.00", "-1.10", None]

PRODUCTS = [
    (
        f"PR_{n}",
        (
            "ST_1"
            if n == 1
            else _choice(["ST_1", "ST_1", "ST_2", "ST_10", "ST_5", "ST_404", None])
        ),
        _CATEGORIES[n % len(_CATEGORIES)],
        _SUBCATEGORIES[n % len(_SUBCATEGORIES)],
        _choice(["Loaf", "Loaf", "LOAF", "n" * 61, None]),
        _choice(["N/A", "Large", "a|b", None]),
        _to_decimal("0.35" if n == 1 else _choice(_COSTS)),
        _SHELF_LIVES[(n - 1) % len(_SHELF_LIVES)],
        _RATINGS[n % len(_RATINGS)],
        _to_decimal(
            _choice(["1.50", "0.95", "2.14", "0.33", None]) if n > 1 else "1.50"
        ),
        _to_decimal(_choice(["0.00", "0.05", "0.15", None])),
        _to_decimal(_choice(["0.00", "0.30", "0.45", None])),
    )
    for n in range(1, 37)
]
# Two variant families; the last rating in the second would have to exceed 5.
PRODUCTS += [
    (
        f"PR_{n}",
        "ST_1",
        "Bakery",
        "Bread",
        name,
        f"v{n % 3}",
        _to_decimal("2.00"),
        3,
        rating,
        _to_decimal("1.00"),
    )
    for n, (name, rating) in enumerate(
        [
            ("Bun", 3.0),
            ("Bun", 4.5),
            ("Bun", 3.1),
            ("Bun", 1.0),
            ("Roll", 4.9),
            ("Roll", 2.0),
            ("Roll", 4.0),
        ],
        40,
    )
]
_PRODUCT_IDS = [row[0] for row in PRODUCTS] + ["PR_404", "pr_1", None]

SHOPPERS = [
    ("CU_0", "Walk-in", None, None, None, None, None, None, 0),
    (
        "CU_1",
        "Ann Lee",
        18,
        "Female",
        "+0(10)-1",
        "a@Post.Example",
        "#1, Row, Quay, North, Town",
        "Recurring",
        1,
    ),
    (
        "CU_10",
        "ANN  LEE",
        22,
        "female",
        "0101",
        "b@x@post.example",
        "#1, Row, Quay, North, Town",
        "Recurring",
        0,
    ),
    (
        "CU_2",
        "annlee0",
        23,
        "Male",
        "101",
        "no-at-sign",
        "Quay, North, Town",
        "Non-Recurring",
        0,
    ),
    (
        "CU_3",
        ' Zoë "Z", Jr. 😀',
        70,
        "Male",
        "n/a\r",
        "z@",
        "North, Town",
        "One Time Customer",
        2,
    ),
    ("CU_4", "Two\nLines\r\nHere", 71, "", "n/a", "", "a, , , b", "recurring", None),
    ("CU_5", "", 17, None, None, "z@", "x" * 101, "Recurring", 1),
    ("CU_6", None, 45, "Male", "\\", None, "#,no,spaces,here", None, 1),
    ("cu_1", "#Never Ordered", 45, "Male", None, None, None, "One Time Customer", 0),
    ("", "Empty Id", 30, "Male", None, None, None, "Non-Recurring", 0),
]

EMPLOYEES = [
    ("EM_1", "ST_1", "Bo", 30, "Male", None, None, None, "Checkout", "Till", 16.4),
    ("EM_2", "ST_1", "Cy", 30, "Female", None, None, None, "Checkout", "Till", 15.005),
    (
        "EM_3",
        "ST_2",
        "Di",
        30,
        "female",
        None,
        None,
        None,
        "Stockroom",
        "Porter",
        math.nan,
    ),
    ("EM_4", "ST_404", "Ed", 30, None, None, None, None, "Safety", "r" * 25, 1e9),
    ("EM_5", None, "Fa", None, "Male", None, None, None, "Office", "Clerk", None),
    ("EM_6", "ST_5", "Gu", 30, "Male", None, None, None, None, "Clerk", -math.inf),
    (
        "EM_7",
        "ST_10",
        "Ha",
        30,
        "Male",
        None,
        None,
        None,
        "Checkout",
        "Lead",
        99999999.99,
    ),
]

CALENDAR_EVENTS = [
    (1, "holiday", "Hidden", date(2024, 3, 10), 1, 1.5, 1.1, ["Garden"]),
    (2, "holiday", "Thaw", date(2024, 3, 11), 3, 1.3, None, ["Bakery", "Bakery", None]),
    (3, "holiday", "Overlap", date(2024, 3, 15), 1, None, 1.4, None),
    (4, "holiday", "Turn", date(2025, 1, 2), 2, 0.1, 0.0, []),
    (5, "holiday", "Empty", date(2024, 6, 28), -4, 2.0, 2.0, None),
    (6, "holiday", "One Day", date(2024, 8, 1), -3, 2.0, 2.0, ["Keepsakes"]),
    (7, "discount", "Sale", date(2024, 3, 4), 5, 9.0, 9.0, ["Bakery"]),
    (8, "discount", "Sale", date(2024, 3, 4), 0, None, None, None),
    (9, "discount", "Inside", date(2024, 3, 11), 0, None, None, None),
    (10, "Holiday", "Wrong Kind", date(2024, 3, 1), 0, 3.0, 3.0, None),
]


def _make_catalogue_items(count: int) -> list:
    return [
        {"name": f"Good {n}", "cost": _to_decimal(_choice(_COSTS))}
        for n in range(count)
    ]


_VARIANTS = [
    {"name": "Half", "multiplier": _to_decimal("0.50")},
    {"name": None, "multiplier": None},
    None,
]

MASTER_CATALOGUE = [
    (
        1,
        "Bakery",
        "Bread",
        "6 days",
        _to_decimal("1.10"),
        True,
        False,
        None,
        _make_catalogue_items(6),
        _VARIANTS,
    ),
    (
        10,
        "Garden",
        "Bread",
        "3 weeks",
        _to_decimal("1.30"),
        False,
        True,
        "Summer",
        _make_catalogue_items(5),
        [],
    ),
    (
        2,
        "Garden",
        "Glass",
        "Indefinite",
        None,
        None,
        True,
        "Spring",
        [None, *_make_catalogue_items(4)],
        None,
    ),
    (
        3,
        "Bakery",
        "Cookies",
        "12 months",
        _to_decimal("0.10"),
        True,
        True,
        None,
        _make_catalogue_items(2),
        _VARIANTS[:1],
    ),
    (
        4,
        "Keepsakes",
        "Cards",
        "1 week",
        None,
        None,
        None,
        None,
        _make_catalogue_items(2),
        None,
    ),
    (
        5,
        "Keepsakes",
        "Mugs",
        "1234567 years",
        None,
        None,
        None,
        None,
        _make_catalogue_items(2),
        None,
    ),
    (
        6,
        "Keepsakes",
        "Pins",
        "2  years",
        None,
        None,
        None,
        None,
        _make_catalogue_items(2),
        None,
    ),
    (7, "Keepsakes", "Pens", None, None, None, None, None, None, _VARIANTS),
    (8, "Keepsakes", "Toys", "2 years", None, None, None, None, [], _VARIANTS),
]

# Three weeks that include a day with no sales and the start of daylight saving time in some time zones.
_DAYS = [date(2024, 2, 26) + timedelta(offset) for offset in range(21)]
_CLOSED_DAY = date(2024, 3, 6)
_NEVER_RETURNED = datetime(1900, 1, 1)


def _random_order_line(line_number: int) -> dict:
    day = _choice([day for day in _DAYS if day != _CLOSED_DAY])
    sold_at = datetime.fromisoformat(
        f"{day} {_choice(['02:30:00', '06:59:59', '07:00:00', '12:00:00.000001', '23:59:59'])}"
    )
    return_delays = [
        timedelta(seconds=seconds) for seconds in (-1, 0, 604_799, 604_800)
    ]
    return line(
        line_number,
        HOT_PRODUCT if line_number % 3 == 0 else _choice(_PRODUCT_IDS),
        sold_at.isoformat(),
        _choice([1, 1, 2, 3, 5, 0, -2, 70, 71]),
        order_id=_choice(
            ["OR_1"] * 10 + [f"OR_{n}" for n in range(2, 22)] + [None, 'OR,"odd"', ""]
        ),
        customer_id=_choice(
            [row[0] for row in SHOPPERS if row[0] != "cu_1"]
            + ["CU_404", "CU_1 ", LONG_ID, None]
        ),
        store_id=_choice(["ST_1", "ST_1", "ST_2", "ST_10", "ST_4", "ST_404", None]),
        cashier_id=_choice(["EM_1", "EM_404", None]),
        final_price=_to_decimal(
            _choice(["0.00", "0.99", "1.00", "4.35", "15.00", None])
        ),
        return_time=_choice(
            [
                _NEVER_RETURNED,
                _NEVER_RETURNED,
                None,
                *[sold_at + delay for delay in return_delays],
            ]
        ),
        money_return=_choice([True, False, None]),
    )


ORDER_LINES = [_random_order_line(line_number) for line_number in range(1, 361)]
ORDER_LINES += ORDER_LINES[:20] + ORDER_LINES[:2]
ORDER_LINES += [
    line(400, HOT_PRODUCT, "2023-12-31 23:59:59", order_id="OR_90"),
    line(401, HOT_PRODUCT, "2024-01-01 00:00:00", order_id="OR_90"),
    line(402, "PR_8", "2024-12-31 23:59:59", 100, order_id="OR_91", store_id="ST_6"),
    line(403, HOT_PRODUCT, "2025-01-01 00:00:00", order_id="OR_92", store_id="ST_2"),
    line(0, HOT_PRODUCT, "2024-07-01 09:00:00", line_order_id="LN_" + "9" * 19),
]

# Two products that co-occur in just enough baskets to be recommended together, and a customer who bought only one.
PRODUCTS += [
    (f"PR_{n}", "ST_2", "Garden", "Glass", f"Jar {n}", "N/A", _to_decimal("1.00"), 9)
    for n in (50, 51)
]
ORDER_LINES += [
    line(
        361 + n,
        f"PR_{50 + n % 2}",
        "2024-03-05 12:00",
        order_id=f"OR_3{n // 2}",
        customer_id=f"CU_{n // 10}",
    )
    for n in range(11)
]

RESTOCK_SCHEDULE = [
    (
        _choice([HOT_PRODUCT, _choice(_PRODUCT_IDS), _choice(_PRODUCT_IDS)]),
        day,
        _choice([10, 40, 150, 0, -3, None]),
    )
    for day in [*_DAYS[::3], date(2024, 7, 1), date(2024, 7, 1), None]
    for _ in range(24)
]
RESTOCK_SCHEDULE += RESTOCK_SCHEDULE[:9] + [
    ("PR_404", date(2024, 3, 1), 5),
    (HOT_PRODUCT, date(2025, 1, 1), 9),
]

_EXPIRY_DATES = [
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 7, 3),
    date(2024, 7, 6),
    date(2025, 1, 1),
    None,
]
_BATCH_SIZES = [1, 7, 30, 200, 0, -5]
STOCK_BATCHES = [
    (
        _choice([HOT_PRODUCT, _choice(_PRODUCT_IDS)]),
        _choice(_BATCH_SIZES),
        _choice([*_DAYS, None]),
        _choice(_EXPIRY_DATES),
    )
    for _ in range(90)
]
STOCK_BATCHES += STOCK_BATCHES[:6]

VENDOR_OFFERS = [
    (
        f"VO_{n}",
        _choice(["VE_1", "VE_2", "VE_3", None]),
        _choice(["Firm", "f" * 51, None]),
        _to_decimal(_choice(["20.00", "22.50", None])),
        _choice(_PRODUCT_IDS[:20] + _PRODUCT_IDS[-3:]),
        _to_decimal(_choice(["1.00", "1.00", "0.00", "2.50", "-0.10", None])),
    )
    for n in range(60)
]
VENDOR_OFFERS += VENDOR_OFFERS[:5]

CART_VISITS = [
    (
        n,
        _choice([*_DAYS, None]),
        _choice([20_000, 49_999, 50_000, 99_999, 100_000, None]),
        _choice([1, 2, 3, 5, None]),
        _choice(["High", "Low", "Medium", "", None]),
        _choice([0, 0, 1, None]),
        _choice(
            [
                "Normal Day",
                "Normal Day",
                "Normal Day",
                "normal day",
                "Thaw",
                "～",
                "😀",
                None,
            ]
        ),
        _choice([*range(1, 12), 60, None]),
    )
    for n in range(-10, 290)
]
CART_VISITS += [
    (1000, date(2024, 12, 1), None, 9, "High", 1, "Once", 4),
    (1001, None, None, 8, "Unseen", 0, "Thaw", None),
]

_HEADER = "line_order_id,order_id,customer_id,product_id,store_id,cashier_id,order_datetime,quantity,final_price"
_SOLD_AT = "2025-01-02 10:00:00"
ORDER_FILES = {
    "orders/a.csv": [
        _HEADER + ",return_time,money_return",
        f'LN_1000,OR_1,CU_1,PR_1,ST_1,"Desk ""B"", left","{_SOLD_AT}",002,1.005,1900-01-01 00:00:00,False',
        f'LN_1001,"",,,,,{_SOLD_AT},-2147483648,-0.005,,True',
        f"LN_1000,OR_2,CU_1,PR_1,ST_1,EM_1,{_SOLD_AT},9,1,,",
        "",
        _HEADER + ",return_time,money_return",
        f'LN_1002,OR_1,CU_1,PR_1,ST_1,EM_1,"{_SOLD_AT},1,1,,',
        f"LN_1003,OR_1,CU_1,PR_1,ST_1,EM_1,{_SOLD_AT},1,1,,,extra",
        f",OR_1,CU_1,PR_1,ST_1,EM_1,{_SOLD_AT},x,1,,",
        "LN_1004,,,,,,2025-02-30 10:00:00,1,1,,",
        "LN_1005,,,,,,2025-01-02T10:00:00,1,1,,",
        "LN_1006,,,,,,2025-01-02 24:00:00,1,1,,",
        f"LN_1007,,,,,,{_SOLD_AT},2147483648,1,,",
        f"LN_1008,,,,,,{_SOLD_AT}, 1,1,,",
        f"LN_1009,,,,,,{_SOLD_AT},1,99999999.995,,",
        f"LN_1010,,,,,,{_SOLD_AT},1,99999999.994,,",
        f"LN_1011,,,,,,{_SOLD_AT},1,1e2,,",
        f"LN_1012,,,,,,{_SOLD_AT},1,1.,,",
        f"LN_1013,,,,,,{_SOLD_AT},1,1,,true",
        f"LN_1014,{LONG_ID},,PR_404,,,{_SOLD_AT},1,1,,",
        f"LN_1015,{'😀' * 25},,PR_2,,,{_SOLD_AT},1,1,,",
        f"LN_1016,,,PR_404,,,{_SOLD_AT},1,1,,",
        f"LN_1016,,,PR_2,,,{_SOLD_AT},1,1,,",
    ],
    "orders/B 100%+.csv": [
        'quantity,note,"order_datetime",line_order_id,product_id',
        "4,sent again,2024-03-10 02:30:00,LN_5,PR_1",
        "4,fills a gap,2024-03-10 02:30:00,LN_399,PR_1",
        f"4,first by name,{_SOLD_AT},LN_1001,PR_3",
        f"4,no number,{_SOLD_AT},LN1200,PR_3",
        f"4,same number,{_SOLD_AT},XX_01001,PR_3",
    ],
    "orders/late/only_header.csv": [_HEADER],
    "orders/repeats.csv": [
        "line_order_id,order_datetime,quantity",
        f"LN_2000,{_SOLD_AT},1",
        f"LN_2000,{_SOLD_AT},2",
    ],
}
LANDING_LINES = make_landing_rows(
    {
        **ORDER_FILES,
        "orders.csv": [_HEADER, f"LN_9000,,,,,,{_SOLD_AT},1,1"],
        "customers/a.csv": [
            "name,customer_id,age,membership,address",
            "Changed,CU_1,99,0,",
            '" New ""N"", Jr.",CU_100,-4,1,"#1, Row"',
            "Second,CU_100,5,0,",
            "Bad Age,CU_101,4.0,0,",
            f"{'n' * 80},CU_101,,,",
            "No Id,,4,0,",
            '"Open,CU_102,4,0,',
        ],
        "markup/a.csv": [
            "markup,product_id,holiday_discount",
            "1.005,PR_1,0.3",
            "2,PR_2,",
            "999.995,PR_3,0",
            "1,PR_404,0",
            "1,,0",
        ],
        "markup/b.csv": [
            "product_id,markup,normal_day_discount,holiday_discount",
            "PR_2,,-0.1,0",
            "PR_1,x,0,0",
        ],
    }
)
LANDING_LINES += [("orders/no_header.csv", 2, f"LN_3000,,,,,,{_SOLD_AT},1,1")]

# Some order lines arrive months late, some have a null arrival time, and some have no arrival record.
_ARRIVAL_TIMES = [
    datetime(2024, 4, 30, 23, 59),
    datetime(2024, 5, 1),
    datetime(2024, 9, 1),
    None,
    None,
]
ORDER_ARRIVALS = [
    (f"LN_{line_number}", _choice(_ARRIVAL_TIMES)) for line_number in range(1, 500, 2)
]

TABLES = {
    "stores": STORES,
    "products": PRODUCTS,
    "shoppers": SHOPPERS,
    "employees": EMPLOYEES,
    "calendar_events": CALENDAR_EVENTS,
    "master_catalogue": MASTER_CATALOGUE,
    "order_lines": ORDER_LINES,
    "restock_schedule": RESTOCK_SCHEDULE,
    "stock_batches": STOCK_BATCHES,
    "vendor_offers": VENDOR_OFFERS,
    "cart_visits": CART_VISITS,
    "landing_lines": LANDING_LINES,
    "order_arrivals": ORDER_ARRIVALS,
}
