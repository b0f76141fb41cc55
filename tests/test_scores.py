"""Tests for cart and basket scores against hand-calculated values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, line, table
from tillworks.functions.amounts import truncate_to_count
from tillworks.models import effects
from tillworks.operators import demand
from tillworks.sources.inputs import create_parameter_table, read_tables
from tillworks.sources.schemas import DOUBLE, STRING, make_schema


def test_cart_scores_use_supplied_effects_table(spark):
    effects_df = create_parameter_table(
        spark,
        [
            ("income", "High", 0.5),
            ("weekday", "0", 0.25),
            ("holiday", "Thaw", -3.0),
            ("month", "0", 9.0),
        ],
        make_schema(factor=STRING, level=STRING, effect=DOUBLE),
    )
    monday = date(2024, 1, 1)
    visits_df = table(
        spark,
        "cart_visits",
        [(1, monday, 100_000), (2,), {"visit_id": 3, "holiday": "Thaw"}],
    )
    assert_rows_equal(
        effects.score(visits_df, effects_df),
        [(1, 14.0, 14), (2, 8.0, 8), (3, -16.0, 1)],
    )


def test_basket_score_for_member_on_holiday_monday_in_popular_store(spark, awkward_dir):
    order_line = line(
        1, None, "2024-03-11", order_id="OR_1", store_id="ST_1", customer_id="CU_1"
    )
    dimension_dfs = read_tables(
        spark, awkward_dir, "stores", "shoppers", "calendar_events"
    )
    scored_df = demand.basket_scores(
        table(spark, "order_lines", [order_line]), *dimension_dfs
    )
    assert scored_df.first().raw_score == pytest.approx(
        15 * (0.95 * 1.15 * 1.15 + 1.5 * 0.3 + 1.25 * 0.2)
    )


def test_truncate_to_count_raises_on_overflow(spark):
    assert (
        spark.range(1).select(truncate_to_count(F.lit(-1e12), at_least=1)).first()[0]
        == 1
    )
    with pytest.raises(Exception, match="Too large"):
        spark.range(1).select(truncate_to_count(F.lit(1e12), at_least=1)).collect()
