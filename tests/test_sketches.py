"""Tests that approximate aggregates stay within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.support import read_records
from tillworks.plans.quality import jobs


@pytest.fixture(params=["awkward", "larger"])
def data_dir(request, awkward_dir):
    return (
        awkward_dir
        if request.param == "awkward"
        else request.getfixturevalue("larger_dir")
    )


def _scopes(data_dir, with_months):
    rows_by_scope = defaultdict(list)
    for row in read_records(data_dir, "order_lines"):
        rows_by_scope["all"].append(row)
        if row["store_id"] is not None:
            rows_by_scope[f"store:{row['store_id']}"].append(row)
        if with_months:
            rows_by_scope[f"month:{row['order_datetime']:%Y-%m}"].append(row)
    return rows_by_scope


def test_approx_quartiles_are_within_rank_tolerance(spark, data_dir):
    series = {
        (scope, column): values
        for scope, rows in _scopes(data_dir, with_months=False).items()
        for column in ("quantity", "final_price")
        if (
            values := sorted(
                float(row[column]) for row in rows if row[column] is not None
            )
        )
    }
    results = jobs.approx_order_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(series)
    for row in results:
        values = series[row.scope, row.column_name]
        n, tolerance = len(values), len(values) / 1000 + 1
        assert (row.value_count, row.min_value, row.max_value) == (
            n,
            values[0],
            values[-1],
        )
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * n <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir):
    rows_by_scope = _scopes(data_dir, with_months=True)
    results = jobs.approx_distinct_customers(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == sorted(
        (scope, len(rows)) for scope, rows in rows_by_scope.items()
    )
    for row in results:
        for estimate, column in zip(
            row[2:], ("customer_id", "order_id", "product_id"), strict=True
        ):
            assert estimate == pytest.approx(
                len({line[column] for line in rows_by_scope[row.scope]} - {None}),
                rel=0.03,
            )
