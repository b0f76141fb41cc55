"""Edge-case tests for row-level functions."""

from __future__ import annotations

import csv
import io
import random
from bisect import bisect_right
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tests.support import assert_rows_equal
from tillworks.functions.arrays import count_up_to, scan
from tillworks.functions.fields import split_fields
from tillworks.functions.text import id_number, shelf_life_days, stock_code
from tillworks.operators import calendar
from tillworks.sources.inputs import create_parameter_table
from tillworks.sources.schemas import INT, STRING, make_schema


def _apply_function(spark, function, values, data_type=STRING):
    df = create_parameter_table(
        spark, [(value,) for value in values], make_schema(value=data_type)
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            stock_code,
            {
                "Berries": "BRRY",
                "Glass": "GLSS",
                "Pies": "PYS",
                "Oats ": "OTS",
                "Éggs 2": "GGS",
                "7": "",
            },
        ),
        (
            shelf_life_days,
            {
                "6 days": 6,
                "3 weeks": 21,
                "1 week": 1,
                "Indefinite": 1000,
                "2 years\n": None,
                "": None,
            },
        ),
        (
            id_number,
            {
                "LN_007": 7,
                "A_1_22": 22,
                "LN7": None,
                "LN_7\n": None,
                "LN_" + "1" * 19: None,
                None: None,
            },
        ),
    ],
)
def test_text_functions_handle_edge_cases(spark, function, cases):
    assert _apply_function(spark, function, cases) == list(cases.values())


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(5)
    records = [
        ["".join(rng.choices('ab ,"\\é', k=rng.randint(0, 6))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['x",' * 50_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    assert _apply_function(
        spark, split_fields, [*buffer.getvalue().splitlines(), "", 'a,"b']
    ) == [*records, None, None]


def test_scan_and_binary_search_handle_varying_array_lengths(spark):
    arrays = [list(range(0, 2 * size, 2)) for size in (0, 1, 31, 32, 33, 64, 100)]
    prefix_sums = _apply_function(
        spark,
        lambda col: scan(col, F.lit(0), lambda acc, x: acc + x),
        arrays,
        ArrayType(INT),
    )
    assert prefix_sums == [list(accumulate(items, initial=0)) for items in arrays]
    counts = _apply_function(
        spark, lambda col: count_up_to(col, F.lit(126), 100), arrays, ArrayType(INT)
    )
    assert counts == [bisect_right(items, 126) for items in arrays]


def test_holiday_rules_expand_per_year_and_later_rules_take_precedence(spark):
    rules_df = create_parameter_table(
        spark,
        [(1, "Leap", 2, 29, 0), (2, "Thaw", 3, 2, 1)],
        make_schema(rule_no=INT, name=STRING, month=INT, day=INT, days_before=INT),
    )
    holidays_df = calendar.holiday_lookup(
        calendar.expand_holiday_rules(rules_df, 2023, 2024)
    )
    thaw_rows = [
        (date(year, 3, day), "Thaw") for year in (2023, 2024) for day in range(1, 6)
    ]
    assert_rows_equal(
        holidays_df.select("calendar_day", "holiday_name"),
        [(date(2024, 2, 29), "Leap"), *thaw_rows],
    )
